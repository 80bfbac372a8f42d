"""Batch and streaming listing of log folders inside Spark tasks.

Spark's file source does not detect modified files or files that arrive with an old modification
time, and both are common with logs. ``LogFolderDataSource`` is a streaming source whose offset is a
digest of the file names, modification times and sizes in each folder. While the digests are
unchanged Spark triggers no micro-batch, so no job runs, no table is read and no file is written.
Each micro-batch lists only the folders whose digest has changed.

Large folders are sharded by file name hash, with one digest and one task per shard. Entries on a
mounted disk are iterated lazily, so the full listing is never held in memory.
"""

import hashlib
import json
import os
import sys
import zlib
from collections.abc import Iterator
from contextlib import suppress
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = (
    "file_path string, modified_at timestamp_ntz, folder_uri string, size long"
)

_BATCH_FILES = 10_000


def get_shard_index(name: str, shards: int) -> int:
    """Return the index of the shard that a file name hashes to."""
    return zlib.crc32(name.encode()) % shards


def iter_folder_entries(
    uri: str, shard: int = 0, shards: int = 1
) -> Iterator[tuple[str, int, int]]:
    """Yield the name, modification time (microseconds) and size of each file in a shard.

    Yields nothing if the folder is missing. On a mounted disk, ``stat`` calls dominate the cost, so
    each shard only stats its own files. Other stores return the full listing in one call; use an
    inventory if that is too large.
    """
    file_system, path = fs.FileSystem.from_uri(uri)
    if not isinstance(file_system, fs.LocalFileSystem):
        for entry in file_system.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        ):
            if entry.is_file and get_shard_index(entry.base_name, shards) == shard:
                yield entry.base_name, entry.mtime_ns // 1000, entry.size
        return
    with suppress(FileNotFoundError, NotADirectoryError), os.scandir(path) as entries:
        for entry in entries:
            # A non-UTF-8 name cannot be opened once sanitized, so the file is reported in a notice.
            name = entry.name.encode(errors="replace").decode()
            if get_shard_index(name, shards) == shard and entry.is_file():
                with suppress(FileNotFoundError):
                    file_stat = entry.stat()
                    yield name, file_stat.st_mtime_ns // 1000, file_stat.st_size


def iter_listing_batches(
    folder: str, uri: str, shard: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's files as size-limited record batches with ``LISTING_SCHEMA``."""
    entries = iter_folder_entries(uri, shard, shards)
    while batch := list(islice(entries, _BATCH_FILES)):
        names, mtimes, sizes = zip(*batch)
        columns = {
            "file_path": pa.array([f"{folder}/{name}" for name in names], "string"),
            "modified_at": pa.array(mtimes, "timestamp[us]"),
            "folder_uri": pa.array([uri] * len(names), "string"),
            "size": pa.array(sizes, "int64"),
        }
        yield pa.record_batch(columns)


class LogFolderDataSource(DataSource):
    """Streaming source of folder listings.

    Options: ``folders``, a JSON object mapping folders to URIs, and ``shards``, the number of
    shards per folder.
    """

    @classmethod
    def name(cls) -> str:
        return "log_folders"

    def schema(self) -> str:
        return LISTING_SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return LogFolderStreamReader(
            json.loads(self.options["folders"]), int(self.options["shards"])
        )


class LogFolderStreamReader(DataSourceStreamReader):
    """Emits all files in each changed shard, giving at-least-once delivery of file versions.

    A replayed batch lists its shards in their current state. No version that is still readable is
    lost, but downstream consumers must deduplicate versions they have already processed.
    """

    def __init__(self, uris: dict[str, str], shards: int):
        self.uris, self.shards = uris, shards

    def initialOffset(self) -> dict[str, str]:
        return {}

    def latestOffset(self) -> dict[str, str]:
        offset = {}
        for folder, uri in self.uris.items():
            digests = [0] * self.shards
            for entry in iter_folder_entries(uri):
                entry_digest = hashlib.blake2b(
                    repr(entry).encode(), digest_size=12
                ).digest()
                digests[get_shard_index(entry[0], self.shards)] ^= int.from_bytes(
                    entry_digest
                )
            offset |= {
                f"{shard}:{folder}": f"{digest:x}"
                for shard, digest in enumerate(digests)
            }
        return offset

    def partitions(
        self, start: dict[str, str], end: dict[str, str]
    ) -> list[InputPartition]:
        return [
            InputPartition((folder, uri, shard))
            for folder, uri in self.uris.items()
            for shard in range(self.shards)
            if start.get(f"{shard}:{folder}") != end.get(f"{shard}:{folder}")
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return iter_listing_batches(*partition.value, self.shards)
