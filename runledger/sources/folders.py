"""List and read log files on a mounted disk, HDFS or an object store.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, strip
byte-order marks, truncate modification times to milliseconds and cannot report which file was
unreadable. All of that matters to an audit, so executors list and read the folders through Arrow
instead. The task functions are nested so that they are pickled by value and executors do not need
this package installed.
"""

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runledger.functions.text import PARENT_DIR_PATTERN
from runledger.sources.listing import (
    LISTING_SCHEMA,
    LogFolderDataSource,
    iter_listing_batches,
)
from runledger.sources.storage import to_arrow_uri, materialize

BLOCK_BYTES = 1 << 20

_TASK_BYTES = 1 << 28
_OPEN_COST_BYTES = 1 << 16
_BATCH_BYTES = 1 << 20
_PROBE_BYTES = 1 << 14
_LINE_END = re.compile(rb"\r\n?|\n")
_REQUIRED_READ_COLUMNS = ["folder_uri", "file_path", "size", "block_no", "known_digest"]

# Schema of a file inventory table, such as an object store's inventory report.
INVENTORY_SCHEMA = "file_path string, modified_at timestamp_ntz, size long"


def list_folders(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    file_times_path: str | None = None,
    inventory_path: str | None = None,
    tasks_per_folder: int = 1,
) -> tuple[DataFrame, list[str]]:
    """Return a non-recursive listing of the folders' files, and the folders that do not exist.

    Relative folders are resolved against ``root``. The listing is a materialized snapshot, so later
    changes to the folders do not affect it. For millions of files in one folder, increase
    ``tasks_per_folder`` on a mounted disk. On other stores, set ``inventory_path`` to a Parquet
    table with ``INVENTORY_SCHEMA``, which is read instead of listing the folders. See
    :func:`override_modified_times` for ``file_times_path``.
    """
    uris = {}
    for folder, uri in _folder_uris(root, folders).items():
        file_system, path = fs.FileSystem.from_uri(uri)
        if file_system.get_file_info(path).type == fs.FileType.Directory:
            uris[folder] = uri
    shards = [
        (*folder, shard) for shard in range(tasks_per_folder) for folder in uris.items()
    ]

    def list_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            yield from iter_listing_batches(*shards[shard_id], tasks_per_folder)

    if inventory_path:
        listing = _filter_inventory_by_folders(
            spark.read.schema(INVENTORY_SCHEMA).parquet(inventory_path), uris
        )
    else:
        num_tasks = max(
            min(len(shards), spark.sparkContext.defaultParallelism), tasks_per_folder
        )
        listing = spark.range(len(shards), numPartitions=num_tasks).mapInArrow(
            list_shards, LISTING_SCHEMA
        )
    missing_folders = [folder for folder in folders if folder not in uris]
    return (
        materialize(override_modified_times(listing, file_times_path), "listing"),
        missing_folders,
    )


def stream_folders(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    inventory_path: str | None = None,
    tasks_per_folder: int = 1,
) -> DataFrame:
    """Return a streaming listing of the folders with at-least-once delivery of each file version.

    With ``inventory_path``, stream the files added to that table instead of listing the folders.
    """
    uris = _folder_uris(root, folders)
    if inventory_path:
        return _filter_inventory_by_folders(
            spark.readStream.schema(INVENTORY_SCHEMA).parquet(inventory_path), uris
        )
    spark.dataSource.register(LogFolderDataSource)
    reader = spark.readStream.format(LogFolderDataSource.name())
    return reader.load(folders=json.dumps(uris), shards=tasks_per_folder)


def override_modified_times(
    listing: DataFrame, file_times_path: str | None
) -> DataFrame:
    """Override listed modification times from an optional ``file_path``, ``modified_at`` table.

    Logs lose their original modification times when they are copied to an object store.
    """
    if not file_times_path:
        return listing
    overrides = listing.sparkSession.read.parquet(file_times_path).select(
        "file_path", "modified_at"
    )
    return (
        listing.join(overrides.toDF("file_path", "true_time"), "file_path", "left")
        .withColumn("modified_at", F.coalesce("true_time", "modified_at"))
        .drop("true_time")
    )


def _folder_uris(root: str, folders: Sequence[str]) -> dict[str, str]:
    return {
        path: to_arrow_uri(path if "://" in path else os.path.join(root, path))
        for path in folders
    }


def _filter_inventory_by_folders(
    inventory: DataFrame, uris: Mapping[str, str]
) -> DataFrame:
    """Return the inventory rows for files directly under the folders, in the listing schema."""
    uri_map = F.create_map(*(F.lit(value) for pair in uris.items() for value in pair))
    folder_uri = uri_map.cast("map<string, string>")[
        F.regexp_extract("file_path", PARENT_DIR_PATTERN, 1)
    ]
    listing = inventory.select(
        "file_path", "modified_at", folder_uri.alias("folder_uri"), "size"
    )
    return listing.dropna()


def describe_files(paths: DataFrame, root: str) -> DataFrame:
    """Return a materialized listing with one row per distinct ``file_path``.

    Missing files have a null ``modified_at`` and ``size``.
    """
    root_uri = to_arrow_uri(root)

    def stat_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @cache
        def resolve_folder(folder: str) -> tuple[str, fs.FileSystem, str]:
            uri = os.path.join(root_uri, folder)
            if "://" in folder:
                uri = quote(folder, safe=":/@")
            elif not uri.startswith("/"):
                uri = f"{root_uri}/{quote(folder)}"
            return uri, *fs.FileSystem.from_uri(uri)

        for batch in batches:
            uris, files = [], []
            for folder, name in map(os.path.split, batch["file_path"].to_pylist()):
                uri, file_system, path = resolve_folder(folder)
                file_info = file_system.get_file_info(f"{path}/{name}")
                uris.append(uri)
                files.append(file_info if file_info.is_file else None)
            columns = {
                "file_path": batch["file_path"],
                "modified_at": pa.array(
                    [f and f.mtime_ns // 1000 for f in files], "timestamp[us]"
                ),
                "folder_uri": pa.array(uris, "string"),
                "size": pa.array([f and f.size for f in files], "int64"),
            }
            yield pa.record_batch(columns)

    distinct_paths = paths.select("file_path").dropna().distinct()
    return materialize(distinct_paths.mapInArrow(stat_files, LISTING_SCHEMA), "listing")


def read_blocks(
    files: DataFrame,
    errors: str = "replace",
    block_bytes: int = BLOCK_BYTES,
    known: DataFrame | None = None,
) -> tuple[DataFrame, bool]:
    """Return the files as ``block_no``, ``block_text`` rows, and whether any spans multiple blocks.

    Files are decoded as UTF-8, up to their listed size. With ``errors="replace"``, invalid bytes
    become U+FFFD. The text is null if the file is missing, access is denied or, with ``"strict"``,
    decoding fails. Any other error, such as a timeout, may be transient, so it fails the task and
    Spark retries it.

    Each block of a multi-block file has a ``digest``. ``known`` optionally supplies the
    ``known_digest`` of previously read blocks, with its other columns as the join key. Blocks whose
    digest is unchanged are returned with empty text.
    """
    spark = files.sparkSession

    def find_line_start(file: pa.NativeFile, position: int, limit: int) -> int:
        """Return the offset of the first line start at or after ``position``, up to ``limit``."""
        if position == 0:
            return 0
        for offset in range(position - 1, limit - 1, _PROBE_BYTES):
            # Read one extra byte to detect a CRLF that spans the probe boundary.
            line_end = _LINE_END.search(file.read_at(_PROBE_BYTES + 1, offset))
            if line_end and line_end.start() < _PROBE_BYTES:
                return min(offset + line_end.end(), limit)
        return limit

    def read_block(row: dict, file_system: fs.FileSystem, folder: str) -> tuple:
        """Return the text and digest of the complete lines that start in the block's byte range."""
        block_start = row["block_no"] * block_bytes
        block_end = min(block_start + block_bytes, row["size"])
        name = row["file_path"].rpartition("/")[2]
        try:
            with file_system.open_input_file(f"{folder}/{name}") as file:
                read_start = find_line_start(file, block_start, block_end)
                if read_start >= block_end:
                    return "", None
                read_end = find_line_start(file, block_end, row["size"])
                data = file.read_at(read_end - read_start, read_start)
            digest = (
                hashlib.sha256(data).digest() if row["size"] > block_bytes else None
            )
            is_unchanged = digest and digest == row["known_digest"]
            return "" if is_unchanged else data.decode("utf-8", errors), digest
        except (FileNotFoundError, PermissionError, UnicodeDecodeError):
            return None, None

    def read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolve_folder = cache(fs.FileSystem.from_uri)
        for batch in batches:
            rows = batch.select(_REQUIRED_READ_COLUMNS).to_pylist()
            # Buffer small files into one output batch to amortize the per-batch overhead.
            blocks, buffered_size = [], 0
            for rows_read, row in enumerate(rows, 1):
                blocks.append(read_block(row, *resolve_folder(row["folder_uri"])))
                buffered_size += len(blocks[-1][0] or "")
                if buffered_size >= _BATCH_BYTES or rows_read == len(rows):
                    texts, digests = zip(*blocks)
                    out_batch = batch.slice(rows_read - len(blocks), len(blocks))
                    out_batch = out_batch.append_column(
                        "block_text", pa.array(texts, "string")
                    )
                    yield out_batch.append_column("digest", pa.array(digests, "binary"))
                    blocks, buffered_size = [], 0

    # Listing rows are tiny, so Spark cannot infer a suitable partition count from their size.
    total_bytes, max_size = files.agg(
        F.sum(F.col("size") + _OPEN_COST_BYTES), F.max("size")
    ).first()
    num_tasks = max(
        spark.sparkContext.defaultParallelism, (total_bytes or 0) // _TASK_BYTES
    )
    last_block = F.greatest(F.ceil(F.col("size") / block_bytes) - 1, F.lit(0))
    ranges = files.withColumn("block_no", F.explode(F.sequence(F.lit(0), last_block)))
    if known is None:
        ranges = ranges.withColumn("known_digest", F.lit(None).cast("binary"))
    else:
        ranges = ranges.join(known, known.drop("known_digest").columns, "left")
    schema = (
        StructType([*ranges.schema]).add("block_text", "string").add("digest", "binary")
    )
    blocks = ranges.repartition(num_tasks, "file_path", "block_no").mapInArrow(
        read_ranges, schema
    )
    return blocks, (max_size or 0) > block_bytes
