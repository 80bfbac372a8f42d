"""Append-only state tables, which every run reads and appends a file to.

Running every minute would leave half a million files to open after a year. The rows can therefore
be compacted into a catalog table, so a run reads only that table and the files written since.
The table is only an optimization: all files are retained, and are read if it is not in the catalog.
"""

import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runledger.sources import tables
from runledger.sources.storage import Table, hadoop_path, path_exists, read_or_empty

# A hidden subdirectory of the state path, so resetting the state also resets the compacted data.
_MERGED_SUFFIX = "_merged"


def read_state(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all state rows at a path. Rows written shortly before a compaction may be duplicated."""
    compacted_df, compacted_at = _read_last_compaction(spark, path, schema)
    appended_df = read_or_empty(spark, path, schema, compacted_at)
    return (
        appended_df if compacted_df is None else appended_df.unionByName(compacted_df)
    )


def merge_state(
    spark: SparkSession,
    path: str,
    layout: tables.TableLayout,
    compact: Callable[[DataFrame], DataFrame],
    min_files: int,
) -> int:
    """Apply ``compact`` to all state rows, store the result and return the number of new files.

    If fewer than ``min_files`` files were added since the last compaction, write nothing and
    return 0. The caller must hold the state directory's lease.
    """
    if not path_exists(spark, path):
        return 0
    started_at = datetime.now(UTC)
    _, compacted_at = _read_last_compaction(spark, path, layout.schema)
    appended_df = read_or_empty(spark, path, layout.schema)
    if compacted_at:
        appended_df = appended_df.where(
            F.col("_metadata.file_modification_time") > compacted_at
        )
    n_files = appended_df.select("_metadata.file_path").distinct().count()
    if n_files < min_files:
        return 0

    compacted_df = compact(read_state(spark, path, layout.schema))
    timestamped_df = compacted_df.withColumn("merged_at", F.lit(started_at.isoformat()))
    tables.replace(
        timestamped_df,
        _get_state_table(spark, path),
        layout,
        f"{path}/{_MERGED_SUFFIX}/{uuid.uuid4().hex}",
    )
    return n_files


def _read_last_compaction(
    spark: SparkSession, path: str, schema: StructType
) -> tuple[DataFrame, datetime] | tuple[None, None]:
    """Return the compacted rows and the compaction's start time, or ``(None, None)``.

    Both are stored in the same table, so they are always consistent.
    """
    table = _get_state_table(spark, path)
    if spark.catalog.tableExists(table) and path_exists(
        spark, f"{path}/{_MERGED_SUFFIX}"
    ):
        compacted_df = read_or_empty(spark, table, schema)
        if row := compacted_df.select("merged_at").first():
            return compacted_df.select(schema.names), datetime.fromisoformat(
                row.merged_at
            )
    return None, None


def _get_state_table(spark: SparkSession, path: str) -> Table:
    """Derive the table name from the fully qualified path.

    Teams that share a catalog may use the same relative path.
    """
    file_system, location = hadoop_path(spark, path)
    return tables.get_table_for_path(
        "state", file_system.makeQualified(location).toString()
    )
