"""Streaming jobs that incrementally update the results and audit tables.

Each job reads a table's Parquet files as a stream, writes its own tables and checkpoint under
``output_path``, and returns the stored output. Rerunning with the same path resumes from the
checkpoint and processes only new files. Input may arrive out of order; late rows are never dropped.

Table names are wrapped in glob braces so that a table can be either a single file or a directory.
"""

import hashlib
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger import schemas
from runledger.plans.audit import (
    audit_records,
    preaggregate_parsed_lines,
    line_readings,
)
from runledger.plans.audit_upkeep import filter_lines_by_sessions
from runledger.plans.results_upkeep import (
    LINE_KEY,
    get_earliest_lines,
    find_duplicate_candidates,
)
from runledger.plans.scan import (
    MATCHED_LINE_COLUMNS,
    append_missing_lines,
    extract_matched_lines,
    join_logs_to_systems,
    session_id,
)
from runledger.sources import tables
from runledger.sources.leases import exclusive
from runledger.sources.lookups import KeyLookup, BloomFilter
from runledger.sources.settings import load_systems
from runledger.sources.storage import (
    Table,
    materialize,
    read_or_empty,
    scratch_folder,
    new_work_folder,
)
from runledger.streaming.changelog import (
    ALL_FILES_OPTIONS,
    READ_OPTIONS,
    AVAILABLE_NOW_TRIGGER,
    read_current_snapshot,
    read_previous_batches,
    upsert_batch,
)


def stream_scan_files(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Scan each file version once, on first arrival, regardless of its modification time."""
    config = spark.read.schema(schemas.SCAN_CONFIG).parquet(
        f"{data_dir}/scan_config.parquet"
    )
    systems = load_systems(config)
    output_path = output_path or new_work_folder(spark, "scan-stream")
    results_path = f"{output_path}/results"
    versions_path = f"{output_path}/versions"
    version_key = ["file_path", "modified_at"]

    # Duplicates are resolved by arrival order. Each batch reads all available files, so an update
    # cannot be processed ahead of files that are still pending.
    reader = spark.readStream.schema(schemas.LOG_FILES).options(**ALL_FILES_OPTIONS)
    order_cols = [
        "_metadata.file_modification_time",
        "_metadata.file_path",
        "_metadata.row_index",
    ]
    files = reader.parquet(f"{data_dir}/{{log_files.parquet}}").withColumn(
        "arrival", F.struct(F.lit(False).alias("is_update"), *order_cols)
    )
    updates = reader.parquet(f"{data_dir}/{{log_file_updates.parquet}}").withColumn(
        "arrival", F.struct(F.lit(True).alias("is_update"), *order_cols)
    )

    def scan_batch(batch: DataFrame, _batch_id: int) -> None:
        """Append the lines of new file versions, and only then mark those versions as seen."""
        incoming = join_logs_to_systems(batch, systems).withColumn("id", session_id())
        min_modified_at = incoming.agg(F.min("modified_at")).first()[0] or datetime.max
        seen_versions = (
            read_or_empty(spark, versions_path, schemas.LOG_FILES)
            .where(
                F.col("modified_at") >= F.to_timestamp_ntz(F.lit(str(min_modified_at)))
            )
            .select(*version_key, F.lit(True).alias("seen"))
            .distinct()
        )
        # Detect duplicates from paths and timestamps only. There are usually few, and materializing
        # them gives Spark their size, so the anti join can avoid shuffling the file contents.
        arrival_window = Window.partitionBy("id").orderBy("arrival")
        duplicates = (
            incoming.select("id", "arrival", *version_key)
            .withColumn("place", F.row_number().over(arrival_window))
            .join(seen_versions, version_key, "left")
            .where(F.col("seen") | (F.col("place") > 1))
            .select("id", "arrival")
        )
        with exclusive(spark, results_path), scratch_folder(spark, "scan-batch"):
            logs = incoming.join(
                materialize(duplicates, "copied-files"), ["id", "arrival"], "left_anti"
            )
            lines, _ = extract_matched_lines(logs, systems)
            append_missing_lines(
                lines,
                logs.select("id"),
                min_modified_at,
                results_path,
                datetime.now(UTC),
            )
            logs.select(version_key).write.parquet(versions_path, mode="append")

    (
        files.unionByName(updates)
        .writeStream.foreachBatch(scan_batch)
        .option("checkpointLocation", f"{output_path}/checkpoint")
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )
    results = read_or_empty(spark, results_path, schemas.SCANNED_RESULTS)
    return results.select(*MATCHED_LINE_COLUMNS, "modified_at")


def ingest_deduplicated_lines(
    spark: SparkSession,
    deliveries_path: str,
    results: Table,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> None:
    """Stream delivered lines into a catalog results table, keeping the earliest row per line key.

    After every batch, reading the table by name returns no duplicates; other applications need a
    ``REFRESH TABLE``, as after any write. Duplicates may arrive days apart, so the table itself is
    the deduplication state; a state store would have to retain every line indefinitely.

    Each batch looks up its own sessions and compares only lines that are duplicated within the
    batch or already stored. Earlier rows are appended first, then only the partitions containing a
    superseded row are rewritten, at the cost of one day's rows each regardless of table size. All
    other lines are appended last so that they are written only once.

    The table is created if it does not exist. The checkpoint is stored in the table's directory so
    that the two stay in sync.
    """
    tables.require_rewritable(spark, results)
    if not spark.catalog.tableExists(results):
        tables.create(
            read_or_empty(spark, results, schemas.RESULTS),
            results,
            tables.RESULTS_LAYOUT,
        )
    scan_ts = F.col("scan_timestamp")

    def append_lines(lines: DataFrame) -> None:
        if not lines.isEmpty():
            with_partition_cols = tables.RESULTS_LAYOUT.with_partitions(lines)
            rebalanced = with_partition_cols.hint(
                "rebalance", *tables.RESULTS_LAYOUT.partitions
            )
            tables.append(rebalanced, results, tables.RESULTS_LAYOUT)
            # Batches write in the stream's own SparkSession, so the caller's file listing is stale.
            spark.catalog.refreshTable(results)

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        with exclusive(spark, results), scratch_folder(
            spark, "unique-lines"
        ) as work_dir:
            batch.select(LINE_KEY).write.parquet(f"{work_dir}/keys")
            keys = spark.read.schema(batch.select(LINE_KEY).schema).parquet(
                f"{work_dir}/keys"
            )
            existing = read_or_empty(spark, results, schemas.RESULTS).select(
                *LINE_KEY, scan_ts, tables.partition_name_column(spark, results)
            )
            existing = KeyLookup(keys.select("id")).narrow(existing)
            counts = (
                find_duplicate_candidates(keys.union(existing.select(LINE_KEY)))
                .groupBy(LINE_KEY)
                .count()
            )
            duplicate_filter = BloomFilter(counts.where(F.col("count") > 1), LINE_KEY)

            get_earliest_lines(duplicate_filter.passing(batch)).write.parquet(
                f"{work_dir}/offered"
            )
            candidates = spark.read.schema(schemas.RESULTS).parquet(
                f"{work_dir}/offered"
            )
            candidate_times = candidates.select(*LINE_KEY, scan_ts.alias("offered_at"))
            matches = materialize(
                duplicate_filter.passing(existing).join(candidate_times, LINE_KEY),
                "stored-copies",
            )
            inserts = candidates.join(
                matches.where(scan_ts <= F.col("offered_at")), LINE_KEY, "left_anti"
            )
            superseded = matches.where(scan_ts > F.col("offered_at"))
            unique_lines = duplicate_filter.stopped(batch)
            if superseded.isEmpty():
                append_lines(unique_lines.unionByName(inserts))
                return

            def drop_superseded(df: DataFrame) -> DataFrame:
                join_keys = [*LINE_KEY, "scan_timestamp"]
                retained = duplicate_filter.passing(df).join(
                    superseded, join_keys, "left_anti"
                )
                return duplicate_filter.stopped(df).unionByName(retained)

            append_lines(inserts)
            tables.rewrite_partitions(
                results, superseded, drop_superseded, tables.RESULTS_LAYOUT
            )
            append_lines(unique_lines)

    source_hash = hashlib.sha256(deliveries_path.encode()).hexdigest()[:24]
    (
        spark.readStream.schema(schemas.RESULTS)
        .options(**READ_OPTIONS)
        .parquet(deliveries_path)
        .writeStream.foreachBatch(write_batch)
        .option(
            "checkpointLocation",
            f"{tables.get_table_root(spark, results)}/_checkpoints/{source_hash}",
        )
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )


def stream_dedup_lines(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
    table: str | None = None,
) -> DataFrame:
    """Run :func:`ingest_deduplicated_lines` on a dataset's lines and read ``table`` back by name.

    If the table is not in the catalog, it is created in a new directory under ``output_path`` and
    backfilled from the first delivery. The default table name is derived from ``output_path``.
    """
    output_path = output_path or new_work_folder(spark, "unique-lines")
    results = Table(table or tables.get_table_for_path("unique_lines", output_path))
    if not spark.catalog.tableExists(results):
        empty_df = read_or_empty(spark, results, schemas.RESULTS)
        dir_name = uuid.uuid4().hex
        tables.create(
            empty_df,
            results,
            tables.RESULTS_BY_DAY_LAYOUT,
            f"{output_path}/lines/{dir_name}",
        )
    ingest_deduplicated_lines(
        spark, f"{data_dir}/{{logscan_results.parquet}}", results, trigger
    )
    return spark.table(results).select(
        *LINE_KEY,
        "file_name",
        "line_timestamp",
        "matching_line",
        "system_type",
        "scan_timestamp",
    )


def stream_session_audit(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Upsert the audit record of every session that a batch adds lines to.

    Each line is parsed once. The parsed lines are stored pre-aggregated and audit records are
    recomputed from them, so a late line can still change a status, a first value or the table a
    statistics line belongs to. Each batch looks up only its own sessions. Compaction re-aggregates
    across batches, so the ordinary lines of a long session remain a single row.
    """
    reader = spark.readStream.schema(schemas.RESULTS).options(**READ_OPTIONS)
    lines = reader.parquet(f"{data_dir}/{{logscan_results.parquet}}")
    output_path = output_path or new_work_folder(spark, "audit-stream")
    parsed_path = f"{output_path}/readings"
    audit_path = f"{output_path}/audit"

    def compact(history: DataFrame) -> DataFrame:
        return preaggregate_parsed_lines(history.drop("batch_id"))

    def audit_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = upsert_batch(
            spark,
            preaggregate_parsed_lines(batch),
            batch_id,
            parsed_path,
            ["id", "position"],
        )
        with scratch_folder(spark, "touched-sessions"):
            if batch_id > 0:
                previous = read_previous_batches(
                    spark, parsed_path, parsed.schema, batch_id, compact
                )
                sessions = parsed.select(F.col("id").alias("logscan_id")).distinct()
                session_history = filter_lines_by_sessions(
                    previous.drop("batch_id"), sessions
                )
                parsed = materialize(
                    preaggregate_parsed_lines(parsed.unionByName(session_history)),
                    "readings",
                )
            upsert_batch(
                spark, audit_records(parsed), batch_id, audit_path, ["logscan_id"]
            )

    (
        line_readings(lines)
        .writeStream.foreachBatch(audit_batch)
        .option("checkpointLocation", f"{output_path}/checkpoint")
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )
    return read_current_snapshot(spark, audit_path, schemas.AUDIT, ["logscan_id"])
