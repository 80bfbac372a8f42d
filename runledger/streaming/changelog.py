"""Append-only upserts into plain Parquet for ``foreachBatch``. No file is rewritten or deleted.

Each micro-batch appends its changed rows under ``batch_id=<n>``, so write cost is proportional to
batch size, and readers take the latest batch for each key. After a restart, Spark replays an
unfinished batch with the same id and rows; only the missing rows are then appended.

Jobs look up a batch's keys through Bloom filters. To keep the number of files read from growing
over time, earlier batches are periodically compacted into a catalog table. That table is only an
optimization: if it is missing from the catalog, the batches are read instead.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runledger.sources import tables
from runledger.sources.lookups import bloom_filter_options
from runledger.sources.storage import path_exists, read_or_empty

# Process all available data, then stop. Pass {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

# Pick up files regardless of directory depth or age on arrival. A backlog is processed in bounded
# batches, so a failure loses little progress.
ALL_FILES_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
READ_OPTIONS = {**ALL_FILES_OPTIONS, "maxFilesPerTrigger": "5000"}

# Compact only after this many batches, and once they cost as much to read as the compacted table,
# to limit write amplification. Opening a batch is estimated to cost FILE_OPEN_COST_ROWS rows.
COMPACT_AFTER_BATCHES = 10
FILE_OPEN_COST_ROWS = 100_000


def upsert_batch(
    spark: SparkSession, rows: DataFrame, batch_id: int, path: str, key: Sequence[str]
) -> DataFrame:
    """Write a batch's rows, superseding earlier rows with the same keys; return them as stored."""
    batch_dir = f"{path}/batch_id={batch_id}"
    if path_exists(spark, batch_dir):
        existing_df = spark.read.schema(rows.schema).parquet(batch_dir)
        rows = rows.join(
            existing_df,
            [rows[name].eqNullSafe(existing_df[name]) for name in key],
            "left_anti",
        )
    rows.write.options(**bloom_filter_options(key[0])).parquet(batch_dir, mode="append")
    return spark.read.schema(rows.schema).parquet(batch_dir).select(rows.columns)


def read_previous_batches(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_id: int,
    compact: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Read the rows written before ``batch_id``, for lookups on the schema's first column.

    Each row includes its ``batch_id``. When compaction is due, ``compact`` reduces the rows to
    those still needed, and later calls read that result instead of the compacted batches.
    """
    stored_schema = StructType([*schema]).add("batch_id", "long")
    table = tables.get_table_for_path("compacted", path)
    compacted_df = read_or_empty(
        spark, table, StructType([*stored_schema]).add("next_batch", "long")
    )
    start_batch_id = (compacted_df.select("next_batch").first() or [0])[0]

    batch_dirs = [f"{path}/batch_id={i}" for i in range(start_batch_id, batch_id)]
    recent_df = compacted_df.select(stored_schema.names).limit(0)
    if batch_dirs := [
        batch_dir for batch_dir in batch_dirs if path_exists(spark, batch_dir)
    ]:
        recent_df = (
            spark.read.schema(stored_schema)
            .option("basePath", path)
            .parquet(*batch_dirs)
        )
    history_df = recent_df.unionByName(
        compacted_df.dropna(subset=["batch_id"]).drop("next_batch")
    )

    has_enough_batches = len(batch_dirs) >= COMPACT_AFTER_BATCHES
    if (
        has_enough_batches
        and len(batch_dirs) * FILE_OPEN_COST_ROWS + recent_df.count()
        >= compacted_df.count()
    ):
        retained_df = compact(history_df).select(
            *schema.names, F.lit(batch_id - 1).alias("batch_id")
        )
        # A sentinel row with a null batch_id records next_batch even if no other rows remain.
        null_batch_id = F.lit(None).cast("long").alias("batch_id")
        sentinel_df = spark.range(1, numPartitions=1).select(null_batch_id)
        rows = retained_df.unionByName(sentinel_df, allowMissingColumns=True)
        tables.replace(
            rows.withColumn("next_batch", F.lit(batch_id).cast("long")),
            table,
            tables.TableLayout(stored_schema, schema.names[0]),
            f"{path}-compacted/{uuid.uuid4().hex}",
        )
    return history_df


def get_latest_rows(history_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows with the highest ``batch_id`` for each key. Null counts as a regular key."""
    latest_first = Window.partitionBy(*key).orderBy(F.desc("batch_id"))
    ranked_df = history_df.withColumn("age", F.rank().over(latest_first))
    return ranked_df.where(F.col("age") == 1).drop("age", "batch_id")


def read_current_snapshot(
    spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
) -> DataFrame:
    """Read the table's current snapshot, which is empty before the first batch."""
    history_df = read_or_empty(
        spark, path, StructType([*schema]).add("batch_id", "long")
    )
    return get_latest_rows(history_df, key).select(schema.names)
