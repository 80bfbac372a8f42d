"""Appends and copy-on-write updates for Parquet tables with concurrent readers.

Parquet rows cannot be updated in place. Affected partitions are therefore rewritten under the
table's ``_versions`` directory, and the catalog is then pointed at them with ``ALTER TABLE ... SET
LOCATION``. An unpartitioned table is rewritten in full. The catalog is the single source of truth
for the current version, so readers only need ``spark.table(name)``.

Each partition is swapped atomically, but a failure between swaps leaves a mix of old and new ones.
Jobs order their steps so that no rows are lost and a retry completes the update. No files are
deleted: in-flight queries finish on the old directories, and ``unused_paths`` lists those that can
be removed afterwards.

Callers must hold the table's lease, or rows that another run appends to an old directory are lost.
"""

import hashlib
import json
import posixpath
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runledger import schemas
from runledger.sources.leases import ensure_leases_held, exclusive
from runledger.sources.lookups import KeyLookup, bloom_filter_options
from runledger.sources.storage import (
    Table,
    hadoop_path,
    materialize,
    read_or_empty,
    new_work_folder,
)

VERSIONS_DIR = "_versions"

# Files below SMALL_FILE_BYTES are worth compacting into files of up to about TARGET_FILE_BYTES.
SMALL_FILE_BYTES = 1 << 23
TARGET_FILE_BYTES = 1 << 27

# A dataset directory, or a mapping from table name to location (a path or a ``Table``).
Dataset = str | Mapping[str, str]


@dataclass(frozen=True)
class TableLayout:
    """A table's storage layout: its schema, lookup ``key`` and SQL partition expressions.

    An existing table keeps its own partitioning; partition columns with these names are populated.
    """

    schema: StructType
    key: str | None = None
    partitions: Mapping[str, str] = field(default_factory=dict)

    @property
    def options(self) -> dict[str, str]:
        """The Parquet write options for this layout."""
        return bloom_filter_options(self.key) if self.key else {}

    def with_partitions(self, rows: DataFrame) -> DataFrame:
        """Populate missing or null partition columns. Stored rows stay in their partition."""
        values = {
            name: F.coalesce(name, F.expr(sql)) if name in rows.columns else F.expr(sql)
            for name, sql in self.partitions.items()
        }
        return rows.withColumns(values)


RESULTS_BY_DAY_LAYOUT = TableLayout(
    schemas.RESULTS, "id", {"scan_day": "to_date(scan_timestamp)"}
)
RESULTS_LAYOUT = TableLayout(
    schemas.RESULTS,
    "id",
    {**RESULTS_BY_DAY_LAYOUT.partitions, "system": "upper(system_type)"},
)
AUDIT_LAYOUT = TableLayout(schemas.AUDIT, "logscan_id")

# Only an audit table in the catalog can be corrected. This layout limits the rewrite to one week.
AUDIT_BY_WEEK_LAYOUT = TableLayout(
    schemas.AUDIT, "logscan_id", {"audit_week": "trunc(to_date(lastupdated), 'week')"}
)

_LAYOUTS = {"logscan_results": RESULTS_LAYOUT, "audit_records": AUDIT_LAYOUT}


# Reading and registering tables


def get_table_location(data_dir: Dataset, name: str) -> str:
    """Return the path or ``Table`` for one of a dataset's tables."""
    return (
        data_dir[name]
        if isinstance(data_dir, Mapping)
        else f"{data_dir}/{name}.parquet"
    )


def read_table(spark: SparkSession, data_dir: Dataset, name: str) -> DataFrame:
    """Read a dataset's current ``logscan_results`` or ``audit_records`` with the standard schema."""
    location = get_table_location(data_dir, name)
    schema = _LAYOUTS[name].schema
    if isinstance(location, Table):
        spark.catalog.refreshTable(location)
        return spark.table(location).select(schema.names)
    return spark.read.schema(schema).parquet(location)


def name_folder(spark: SparkSession, path: str, table: Table) -> None:
    """Register a Parquet directory as an external table. Afterwards, access it by name only."""
    file_system, location = hadoop_path(spark, path)
    path = file_system.makeQualified(location).toString()
    spark.catalog.createTable(table, path, "parquet", mergeSchema="true")
    if _describe_table(spark, table).get("partition_columns"):
        spark.catalog.recoverPartitions(table)


def copy_to_new_table(
    rows: DataFrame, purpose: str, layout: TableLayout, path: str | None = None
) -> Table:
    """Copy rows to a new, uniquely named table, for example to test a change."""
    table = Table(f"{purpose}_{uuid.uuid4().hex}")
    create(rows, table, layout, path or new_work_folder(rows.sparkSession, purpose))
    return table


def get_table_for_path(purpose: str, path: str) -> Table:
    """Return the deterministic name of the table associated with one of a job's directories."""
    return Table(f"{purpose}_{hashlib.sha256(path.encode()).hexdigest()[:24]}")


def get_table_root(spark: SparkSession, table: Table) -> str:
    """Return the table's original directory, which contains all its versions."""
    return _describe_table(spark, table)["location"].partition(f"/{VERSIONS_DIR}/")[0]


def require_rewritable(spark: SparkSession, *tables: str) -> None:
    """Fail fast if any table is not in the catalog form required for copy-on-write updates.

    Each must be given as a ``Table`` and, if it exists, be an unbucketed Parquet table.
    """
    for table in tables:
        if not isinstance(table, Table):
            raise TypeError(
                f"Rows can only change under a name; see name_folder for {table!r}."
            )
        if spark.catalog.tableExists(table):
            metadata = _describe_table(spark, table)
            storage_format = (
                f"{metadata.get('provider')} {metadata.get('serde_library')}".lower()
            )
            if "parquet" not in storage_format or metadata.get("bucket_columns"):
                raise ValueError(f"{table} is not a Parquet table without buckets.")


# Adding rows and columns


def create(
    rows: DataFrame, table: Table, layout: TableLayout, path: str | None = None
) -> None:
    """Save rows as a new table at ``path``, or in the warehouse by default."""
    writer = layout.with_partitions(rows).write.partitionBy(*layout.partitions)
    writer.saveAsTable(
        table, "parquet", **layout.options, **({"path": path} if path else {})
    )


def append(rows: DataFrame, location: str, layout: TableLayout) -> None:
    """Append rows to a directory or a ``Table``, creating it if needed.

    An existing table keeps its schema: missing columns are set to null and extra ones are dropped.
    """
    spark = rows.sparkSession
    ensure_leases_held()
    if not isinstance(location, Table):
        writer = layout.with_partitions(rows).write.options(**layout.options)
        writer.partitionBy(*layout.partitions).parquet(location, mode="append")
    elif not spark.catalog.tableExists(location):
        create(rows, location, layout)
    else:
        # Unlike ``insertInto``, the SQL statement forwards write options.
        options = ", ".join(
            f"'{name}' = '{value}'" for name, value in layout.options.items()
        )
        spark.sql(
            f"INSERT INTO IDENTIFIER(:name) {options and f'WITH ({options})'} TABLE {{rows}}",
            {"name": str(location)},
            rows=_align_to_table_schema(layout.with_partitions(rows), location),
        )


def add_missing_columns(spark: SparkSession, table: Table, schema: StructType) -> None:
    """Add the columns of ``schema`` that the table lacks. They read as null in existing rows."""
    existing_columns = {name.lower() for name in spark.table(table).columns}
    missing_fields = StructType(
        [column for column in schema if column.name.lower() not in existing_columns]
    )
    if missing_fields.names:
        _alter(spark, table, f"ADD COLUMNS ({missing_fields.toNullable().toDDL()})")


# Updating rows


def partition_name_column(spark: SparkSession, table: Table) -> Column:
    """Return a column that identifies each row's partition, as ``rewrite_partitions`` expects."""
    partition_columns = _describe_table(spark, table).get("partition_columns", [])
    # Spark writes empty strings to the null partition.
    values = [
        F.nullif(F.col(name).cast("string"), F.lit("")) for name in partition_columns
    ]
    return F.to_json(F.array(*values).cast("array<string>")).alias("partition")


def rewrite_partitions(
    table: Table,
    partitions_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    layout: TableLayout,
    rebalance: bool = True,
) -> None:
    """Rewrite each ``partition`` listed in ``partitions_df`` by applying ``transform`` to the rows.

    Other partitions are neither read nor written, and output rows that belong to them are dropped.
    This is a no-op if no partitions are listed. A partition left without rows keeps an empty
    directory: if it were dropped, a late-arriving row would recreate it at its original location
    and bring the stale rows back.

    A narrow transformation does not need ``rebalance``: each input file then yields about one
    output file, and nothing is shuffled.
    """
    spark = partitions_df.sparkSession
    # Collects one name per partition, which the driver loads from the catalog anyway.
    partition_names = [
        name for (name,) in partitions_df.select("partition").distinct().collect()
    ]
    if not partition_names:
        return
    partition_columns = _describe_table(spark, table).get("partition_columns", [])
    partition = partition_name_column(spark, table)
    rows = _align_to_table_schema(
        transform(spark.table(table).where(partition.isin(partition_names))), table
    )
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    version_dir = f"{get_table_root(spark, table)}/{VERSIONS_DIR}/{version}"

    if not partition_columns:
        rows.write.options(**layout.options).parquet(version_dir)
        _alter(spark, table, "SET LOCATION :folder", folder=version_dir)
        return

    rows = rows.where(partition.isin(partition_names)).withColumn(
        "partition_digest", F.md5(partition)
    )
    rows = rows.drop(*partition_columns)
    if rebalance:
        rows = rows.hint("rebalance", "partition_digest")
    rows.write.options(**layout.options).partitionBy("partition_digest").parquet(
        version_dir
    )
    partition_spec = ", ".join(
        f"`{column}` = :value{i}" for i, column in enumerate(partition_columns)
    )
    for name in sorted(partition_names):
        values = {f"value{i}": value for i, value in enumerate(json.loads(name))}
        partition_dir = (
            f"{version_dir}/partition_digest={hashlib.md5(name.encode()).hexdigest()}"
        )
        file_system, location = hadoop_path(spark, partition_dir)
        file_system.mkdirs(location)
        alter_clause = f"PARTITION ({partition_spec}) SET LOCATION :folder"
        _alter(spark, table, alter_clause, folder=partition_dir, **values)


def upsert(rows: DataFrame, table: Table, layout: TableLayout) -> None:
    """Replace whole rows that match on the layout's key, and insert the rest.

    ``rows`` must be materialized and unique per key: a lazy query on the target table would see
    the table change during the upsert.
    """
    spark, key = rows.sparkSession, layout.key
    lookup = KeyLookup(rows.select(key))
    if not lookup:
        return
    if not spark.catalog.tableExists(table):
        create(rows, table, layout)
        return
    add_missing_columns(spark, table, rows.schema)
    rows, partition = _align_to_table_schema(
        layout.with_partitions(rows), table
    ), partition_name_column(spark, table)
    matched_df = lookup.narrow(
        read_or_empty(spark, table, layout.schema).select(key, partition)
    )
    matched_df = materialize(lookup.find(matched_df), "replaced-rows")

    # A row that changes partition is appended to the new one before the old one is rewritten.
    inserts_df = rows.select("*", partition).join(
        matched_df, [key, "partition"], "left_anti"
    )
    is_full_rewrite = (
        not _describe_table(spark, table).get("partition_columns")
        and not matched_df.isEmpty()
    )
    if not is_full_rewrite and not inserts_df.isEmpty():
        append(inserts_df, table, layout)
    rewrite_partitions(
        table,
        matched_df,
        lambda existing_df: lookup.split(existing_df)[1].unionByName(rows),
        layout,
    )


def replace(
    rows: DataFrame, table: Table, layout: TableLayout, path: str | None = None
) -> None:
    """Atomically overwrite an unpartitioned table, or create it at ``path`` if it is missing."""
    spark = rows.sparkSession
    if not spark.catalog.tableExists(table):
        create(rows, table, layout, path)
        return
    if _describe_table(spark, table).get("partition_columns"):
        raise ValueError(f"{table} has partitions, and so cannot be replaced at once.")
    add_missing_columns(spark, table, rows.schema)
    rewrite_partitions(
        table,
        spark.range(1).select(partition_name_column(spark, table)),
        lambda _: rows,
        layout,
    )


def compact_small_files(
    spark: SparkSession, table: Table, layout: TableLayout, min_files: int
) -> DataFrame:
    """Compact partitions with at least ``min_files`` small files and a small average file size.

    Only small files are opened to find candidates. Returns the ``rows``, ``files`` and ``bytes`` of
    each compacted ``partition``, suffixed ``_before`` and ``_after``. Empty files are not counted.
    """
    partition_columns = _describe_table(spark, table).get("partition_columns", [])
    partition = partition_name_column(spark, table)
    n_files = F.col("files_before")

    def get_partition_stats(predicate: Column, suffix: str) -> DataFrame:
        rows = read_or_empty(spark, table, layout.schema).where(predicate)
        files_df = rows.select(
            *partition_columns, "_metadata.file_path", "_metadata.file_size"
        )
        metrics = {
            "rows": F.sum("count"),
            "files": F.count("*"),
            "bytes": F.sum("file_size"),
        }
        by_partition = files_df.groupBy(files_df.columns).count().groupBy(partition)
        return by_partition.agg(
            *(metric.alias(f"{name}_{suffix}") for name, metric in metrics.items())
        )

    small_file_stats = get_partition_stats(
        F.col("_metadata.file_size") < SMALL_FILE_BYTES, "before"
    )
    candidates = [
        name
        for (name,) in small_file_stats.where(n_files >= min_files)
        .select("partition")
        .collect()
    ]
    is_fragmented = F.col("bytes_before") < n_files * SMALL_FILE_BYTES
    fragmented_df = materialize(
        get_partition_stats(partition.isin(candidates), "before").where(is_fragmented),
        "crowded",
    )

    def coalesce_if_unpartitioned(rows: DataFrame) -> DataFrame:
        # Partitioned tables are rebalanced on write. An unpartitioned table needs no shuffle.
        if partition_columns:
            return rows
        return rows.coalesce(
            fragmented_df.first().bytes_before // TARGET_FILE_BYTES + 1
        )

    rewrite_partitions(table, fragmented_df, coalesce_if_unpartitioned, layout)
    stats_after = get_partition_stats(partition.isin(candidates), "after")
    return materialize(
        fragmented_df.join(stats_after, "partition", "left"), "merged-partitions"
    )


def unused_paths(spark: SparkSession, table: Table) -> list[str]:
    """List the unreferenced directories and files under the table root, for its owner to expire.

    This waits for any rewrite in progress, whose new directories look unused until the swap.
    """
    with exclusive(spark, table):
        return _unused_paths(spark, table)


def _unused_paths(spark: SparkSession, table: Table) -> list[str]:
    spark.catalog.refreshTable(table)
    active_dirs = {
        posixpath.dirname(unquote(urlparse(f).path))
        for f in spark.table(table).inputFiles()
    }
    active_dirs.add(
        hadoop_path(spark, _describe_table(spark, table)["location"])[1]
        .toUri()
        .getPath()
    )
    active_dirs.update(_empty_partition_paths(spark, table))
    ancestor_dirs = {
        path[:i] for path in active_dirs for i, char in enumerate(path) if char == "/"
    }

    file_system, root = hadoop_path(spark, get_table_root(spark, table))
    unused, pending_dirs = [], [root]
    while pending_dirs:
        directory = pending_dirs.pop()
        is_active_dir = directory.toUri().getPath() in active_dirs
        for entry in file_system.listStatus(directory):
            name, path = entry.getPath().getName(), entry.getPath().toUri().getPath()
            is_hidden = name.startswith(("_", ".")) and name != VERSIONS_DIR
            if path in ancestor_dirs:
                pending_dirs.append(entry.getPath())
            elif not (
                is_hidden or path in active_dirs or is_active_dir and entry.isFile()
            ):
                if file_system.getContentSummary(entry.getPath()).getFileCount():
                    unused.append(entry.getPath().toString())
    return sorted(unused)


def _empty_partition_paths(spark: SparkSession, table: Table) -> Iterator[str]:
    """Yield empty partition directories, which ``inputFiles`` misses but late rows may need."""
    file_system, versions_dir = hadoop_path(
        spark, f"{get_table_root(spark, table)}/{VERSIONS_DIR}"
    )
    for version in (
        file_system.listStatus(versions_dir) if file_system.exists(versions_dir) else []
    ):
        for entry in file_system.listStatus(version.getPath()):
            if entry.isDirectory() and not file_system.listStatus(entry.getPath()):
                yield entry.getPath().toUri().getPath()


def _align_to_table_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Select and cast columns to match the table's schema, filling missing ones with null."""
    source_columns = {name.lower() for name in rows.columns}
    columns = []
    for column in rows.sparkSession.table(table).schema:
        value = (
            F.col(column.name) if column.name.lower() in source_columns else F.lit(None)
        )
        columns.append(value.cast(column.dataType).alias(column.name))
    return rows.select(columns)


def _describe_table(spark: SparkSession, table: Table) -> dict:
    statement = "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON"
    return json.loads(spark.sql(statement, {"name": str(table)}).collect()[0][0])


def _alter(
    spark: SparkSession, table: Table, action: str, **values: str | None
) -> None:
    ensure_leases_held()
    spark.sql(f"ALTER TABLE IDENTIFIER(:name) {action}", {"name": str(table), **values})
