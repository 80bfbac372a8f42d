"""Results table maintenance: deduplication, archiving and profiling.

Jobs that take a ``Table`` update it in place and rewrite only the partitions with rows to delete.
Rows are always written to their destination before being deleted from the source, so an interrupted
job loses no data, and a retry produces the same tables as an uninterrupted run.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger import schemas
from runledger.functions.text import WHITE_SPACE
from runledger.operators.ordered import with_running_values
from runledger.plans.audit import PART_LINES
from runledger.plans.audit_upkeep import (
    filter_lines_by_sessions,
    merge_records,
    with_merge_actions,
)
from runledger.sources import tables
from runledger.sources.leases import exclusive
from runledger.sources.lookups import KeyLookup, BloomFilter, bit_mask
from runledger.sources.settings import TIMESTAMP_FORMAT
from runledger.sources.storage import (
    Table,
    materialize,
    read_or_empty,
    scratch_folder,
    new_work_folder,
)
from runledger.sources.tables import Dataset, read_table

# 2**14 registers give a standard error of 0.8% in at most 16 KiB per sketch.
SKETCH_PRECISION = 14

LINE_KEY = ["id", "line_number"]


def compact_results(
    spark: SparkSession, data_dir: Dataset, output_path: str | None = None
) -> DataFrame:
    """Write the earliest copy of each line to a new table and return row counts before and after.

    The new table is partitioned by scan day and system. The source table is not modified, so
    readers can switch over once the counts have been verified.
    """
    lines = read_table(spark, data_dir, "logscan_results")
    partition_columns = {
        "scan_day": F.to_date("scan_timestamp"),
        "system": F.upper("system_type"),
    }

    # Rebalance to get evenly sized files and to spread large partitions across tasks.
    output_path = output_path or new_work_folder(spark, "compacted")
    rebalanced = (
        get_earliest_lines(lines)
        .withColumns(partition_columns)
        .hint("rebalance", *partition_columns)
    )
    rebalanced.write.partitionBy(*partition_columns).parquet(output_path)
    compacted = spark.read.schema(schemas.RESULTS).parquet(output_path)

    group_keys = [
        partition_columns["scan_day"].alias("scan_day"),
        partition_columns["system"].alias("system_type"),
    ]
    counts_before = lines.groupBy(*group_keys).agg(F.count("*").alias("rows_before"))
    counts_after = compacted.groupBy(*group_keys).agg(
        F.count("*").alias("rows_after"), F.count_distinct("id").alias("sessions_after")
    )
    count_columns = ["rows_before", "rows_after", "sessions_after"]
    return (
        counts_before.unionByName(counts_after, allowMissingColumns=True)
        .groupBy("scan_day", "system_type")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns))
    )


def deduplicate_lines(
    spark: SparkSession, results: Table, archived: DataFrame | None = None
) -> None:
    """Keep the earliest copy of each line and delete any line that is already in ``archived``.

    Duplicates are detected from three narrow columns. Line text is read only for partitions with
    rows to delete, and shuffled only for likely duplicates.
    """
    tables.require_rewritable(spark, results)
    with exclusive(spark, results), scratch_folder(spark, "repeated-lines"):
        if not spark.catalog.tableExists(results):
            return
        scan_time = F.col("scan_timestamp")
        partition = tables.partition_name_column(spark, results)
        lines = read_or_empty(spark, results, schemas.RESULTS).select(
            *LINE_KEY, scan_time, partition
        )
        # Archived copies get a null timestamp, which makes kept_scan null and drops all live copies.
        copies = lines.select(*LINE_KEY, scan_time)
        if archived is not None:
            copies = copies.unionByName(
                archived.select(LINE_KEY), allowMissingColumns=True
            )
        kept_scan = F.when(F.bool_and(scan_time.isNotNull()), F.min(scan_time)).alias(
            "kept_scan"
        )
        duplicate_keys = materialize(
            find_duplicate_candidates(copies)
            .groupBy(LINE_KEY)
            .agg(F.count("*").alias("copies"), kept_scan)
            .where(F.col("copies") > 1)
            .drop("copies"),
            "repeats",
        )
        bloom_filter = BloomFilter(duplicate_keys, LINE_KEY)
        is_kept = scan_time.eqNullSafe(F.col("kept_scan"))
        affected_partitions = (
            bloom_filter.passing(lines)
            .join(duplicate_keys, LINE_KEY)
            .groupBy(*LINE_KEY, is_kept.alias("is_kept"))
            .agg(
                F.count("*").alias("copies"),
                F.collect_set("partition").alias("partitions"),
            )
            .where(~F.col("is_kept") | (F.col("copies") > 1))
            .select(F.explode("partitions").alias("partition"))
        )

        def drop_duplicate_lines(df: DataFrame) -> DataFrame:
            candidates = bloom_filter.passing(df).withColumn("_place", partition)
            earliest = (
                candidates.join(duplicate_keys, LINE_KEY)
                .where(is_kept)
                .dropDuplicates(LINE_KEY)
            )
            deduped = candidates.join(
                duplicate_keys, LINE_KEY, "left_anti"
            ).unionByName(earliest.drop("kept_scan"))
            rebalanced = deduped.hint("rebalance", "_place").drop("_place")
            return bloom_filter.stopped(df).unionByName(rebalanced)

        tables.rewrite_partitions(
            results,
            affected_partitions,
            drop_duplicate_lines,
            tables.RESULTS_LAYOUT,
            rebalance=False,
        )


def archive_lines(
    spark: SparkSession, results: Table, audit_path: str, archive_path: str, cutoff: str
) -> DataFrame:
    """Move fully audited sessions that ended before the cutoff to the archive.

    The audit table and the archive may be paths or ``Table``s. Returns one row per previously live
    session, with its ``outcome`` and its final row counts in the live and archive tables.
    """
    tables.require_rewritable(spark, results)
    latest_scan = F.col("newest_scan")
    part_key = ["id", "part"]
    outcome = (
        F.when(latest_scan >= _timestamp_literal(cutoff), "recent")
        .when(F.col("lastupdated").isNull(), "unaudited")
        .when(latest_scan > F.col("lastupdated"), "audit_behind")
        .otherwise("archived")
    )
    part = F.floor(F.col("line_number") / PART_LINES)
    plan_path = new_work_folder(spark, "archive-plan")

    with exclusive(spark, results, archive_path), scratch_folder(spark, "archiving"):
        lines = read_or_empty(spark, results, schemas.RESULTS).withColumn("part", part)
        audit = read_or_empty(spark, audit_path, schemas.AUDIT)
        (
            lines.groupBy(part_key)
            .agg(F.max("scan_timestamp").alias("newest_scan"))
            .withColumn(
                "newest_scan", F.max(latest_scan).over(Window.partitionBy("id"))
            )
            .join(
                audit.select(F.col("logscan_id").alias("id"), "lastupdated"),
                "id",
                "left",
            )
            .select(*part_key, latest_scan, outcome.alias("outcome"))
            .write.parquet(plan_path)
        )
        plan = spark.read.parquet(plan_path)
        keys_to_archive = plan.where(F.col("outcome") == "archived").select(part_key)

        if key_lookup := KeyLookup(keys_to_archive):
            lines_to_archive, _ = key_lookup.split(
                lines.where(F.col("scan_timestamp") < _timestamp_literal(cutoff))
            )
            missing_lines = lines_to_archive.select(schemas.RESULTS.names)
            archive = read_or_empty(spark, archive_path, schemas.RESULTS).withColumn(
                "part", part
            )
            already_archived = key_lookup.find(key_lookup.narrow(archive)).select(
                missing_lines.columns
            )
            # Only a retry needs to compare line text, so that each duplicate is moved exactly once.
            if is_resumed := not already_archived.isEmpty():
                missing_lines = materialize(
                    missing_lines.exceptAll(already_archived), "missing-lines"
                )
            if not missing_lines.isEmpty():
                partitioned = tables.RESULTS_LAYOUT.with_partitions(missing_lines)
                # Rows read directly from daily partitions are already clustered by day.
                if is_resumed or "scan_day" not in lines.columns:
                    partitioned = partitioned.hint(
                        "rebalance", *tables.RESULTS_LAYOUT.partitions
                    )
                tables.append(partitioned, archive_path, tables.RESULTS_LAYOUT)

            def drop_archived_lines(df: DataFrame) -> DataFrame:
                return key_lookup.split(df.withColumn("part", part))[1]

            affected_partitions = lines_to_archive.select(
                tables.partition_name_column(spark, results)
            )
            tables.rewrite_partitions(
                results,
                affected_partitions,
                drop_archived_lines,
                tables.RESULTS_LAYOUT,
                rebalance=False,
            )

    sessions = plan.drop("part").distinct().withColumnRenamed("id", "logscan_id")
    return _with_row_counts(sessions, live_rows=results, archived_rows=archive_path)


def archive_audited_lines(
    spark: SparkSession, data_dir: Dataset, cutoff: str = "2024-10-21 00:00:00"
) -> DataFrame:
    """Dry-run archiving on a copy of the results table and return the outcome for each session."""
    lines = read_table(spark, data_dir, "logscan_results").select(schemas.RESULTS.names)
    results = tables.copy_to_new_table(lines, "results", tables.RESULTS_BY_DAY_LAYOUT)
    archive = tables.copy_to_new_table(
        lines.limit(0), "archive", tables.RESULTS_BY_DAY_LAYOUT
    )
    audit = tables.get_table_location(data_dir, "audit_records")
    return archive_lines(spark, results, audit, archive, cutoff)


def maintain_tables(
    spark: SparkSession, results: Table, audit: Table, archive_path: str, cutoff: str
) -> DataFrame:
    """Run nightly maintenance: deduplicate lines, upsert audit records and archive old sessions.

    A live session may have archived lines if it became active again or archiving was interrupted.
    Those lines are included in its audit record, and live copies of them are treated as duplicates.
    Returns the updated audit table with each record's ``merge_action``, ``live_rows`` and
    ``archived_rows``.
    """
    tables.require_rewritable(spark, results, audit)
    # Fail fast on a malformed cutoff, before any table is modified.
    _timestamp_literal(cutoff)
    with exclusive(spark, results, audit, archive_path):
        live_ids = read_or_empty(spark, results, schemas.RESULTS).select(
            F.col("id").alias("logscan_id")
        )
        archive = read_or_empty(spark, archive_path, schemas.RESULTS)
        archived = filter_lines_by_sessions(archive, live_ids.distinct()).select(
            schemas.RESULTS.names
        )

        deduplicate_lines(spark, results, archived)
        lines = read_or_empty(spark, results, schemas.RESULTS).select(
            schemas.RESULTS.names
        )
        merge_actions = merge_records(lines.union(get_earliest_lines(archived)), audit)
        archive_lines(spark, results, audit, archive_path, cutoff)

    records = with_merge_actions(spark, audit, merge_actions)
    return _with_row_counts(records, live_rows=results, archived_rows=archive_path)


def get_earliest_lines(lines: DataFrame) -> DataFrame:
    """Return the row with the earliest scan timestamp for each session and line number."""
    earliest_row = F.min_by(F.struct(*schemas.RESULTS.names), "scan_timestamp").alias(
        "first"
    )
    return lines.groupBy(LINE_KEY).agg(earliest_row).select("first.*")


def find_duplicate_candidates(lines: DataFrame) -> DataFrame:
    """Return all copies of duplicate lines, plus a few false positives, without a per-line shuffle.

    Each block of 64 line numbers in a session is aggregated into a bitmap of the numbers present.
    A block contains a duplicate if it has more rows than set bits.
    """
    line_number = F.col("line_number")
    block_id = F.shiftright(line_number, 6)
    blocks_with_duplicates = (
        lines.groupBy("id", block_id.alias("stretch"))
        .agg(
            F.count("*").alias("rows"), F.bit_or(bit_mask(line_number)).alias("numbers")
        )
        .where(F.col("rows") > F.zeroifnull(F.bit_count("numbers")))
    )
    return BloomFilter(blocks_with_duplicates, ["id", "stretch"]).passing(
        lines, ["id", block_id]
    )


def _timestamp_literal(text: str) -> Column:
    return F.to_timestamp_ntz(F.lit(str(datetime.strptime(text, TIMESTAMP_FORMAT))))


def _with_row_counts(sessions: DataFrame, **locations: str) -> DataFrame:
    """Add one column per table in ``locations`` with its row count for each ``logscan_id``."""
    for name, location in locations.items():
        stored = read_or_empty(sessions.sparkSession, location, schemas.RESULTS)
        counts = stored.groupBy(F.col("id").alias("logscan_id")).agg(
            F.count("*").alias(name)
        )
        sessions = sessions.join(counts, "logscan_id", "left").fillna({name: 0})
    return sessions


def scan_lag(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Summarise the lag from a session's last log timestamp to its last scan, by system and day."""
    lines = read_table(spark, data_dir, "logscan_results")

    first_system = F.min_by("system_type", F.struct("line_number", "scan_timestamp"))
    sessions = lines.groupBy("id").agg(
        F.upper(first_system).alias("system_type"),
        F.to_date(F.max("scan_timestamp")).alias("scan_day"),
        (F.max("scan_timestamp") - F.max("line_timestamp")).cast("long").alias("lag"),
    )
    return sessions.groupBy("system_type", "scan_day").agg(
        F.count("*").alias("sessions"),
        F.count_if(F.col("lag").isNull()).alias("untimed_sessions"),
        F.avg("lag").alias("mean_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
    )


def rescanned_sessions(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Classify each rescan of a file as identical, grown or changed relative to the previous scan.

    Each line appears in at most two comparisons, once as the newer side and once as the older.
    Grouping by comparison and line finds the differences without a line-level self-join.
    """
    lines = read_table(spark, data_dir, "logscan_results")
    lines = lines.withColumn("part", F.floor(F.col("line_number") / PART_LINES))
    work_dir = new_work_folder(spark, "rescans")

    parts = lines.groupBy("file_name", "id", "part").agg(
        F.min("scan_timestamp").alias("first")
    )
    parts = parts.checkpoint()
    scans = with_running_values(
        parts.groupBy("file_name", "id").agg(F.min("first").alias("first_scan")),
        ["file_name"],
        ["first_scan", "id"],
        latest={"previous_id": F.col("id")},
        inclusive=False,
    )
    comparison_parts = (
        scans.where(F.col("previous_id").isNotNull())
        .select("file_name", F.col("id").alias("logscan_id"), "previous_id")
        .withColumn("id", F.explode(F.array("logscan_id", "previous_id")))
        .join(parts.drop("first"), ["file_name", "id"])
    )
    comparison_parts.write.parquet(work_dir)
    comparison_parts = spark.read.schema(comparison_parts.schema).parquet(work_dir)

    comparison_key = ["file_name", "logscan_id", "previous_id"]
    is_newer = F.col("id") == F.col("logscan_id")
    has_text = F.col("matching_line").isNotNull()
    change_kind = (
        F.when(F.col("removed_lines") > 0, "changed")
        .when(F.col("added_lines") > 0, "grown")
        .otherwise("identical")
    )
    return (
        lines.join(comparison_parts, ["file_name", "id", "part"])
        .groupBy(*comparison_key, "line_number", "matching_line")
        .agg(
            F.bool_and(is_newer).alias("only_newer"),
            F.bool_and(~is_newer).alias("only_older"),
        )
        .groupBy(*comparison_key)
        .agg(
            F.count_if(has_text & F.col("only_newer")).alias("added_lines"),
            F.count_if(has_text & F.col("only_older")).alias("removed_lines"),
        )
        .withColumn("change_kind", change_kind)
    )


def approx_daily_distincts(
    spark: SparkSession, data_dir: Dataset, output_path: str | None = None
) -> DataFrame:
    """Estimate distinct sessions, files and lines per system, daily and overall (null day).

    Daily HyperLogLog sketches are stored at ``output_path``. They can be merged over any period
    without double-counting values that appear on multiple days.
    """
    lines = read_table(spark, data_dir, "logscan_results")

    # Hash the values first because the sketch ignores empty strings.
    metric_columns = {
        "sessions": "id",
        "files": "file_name",
        "distinct_lines": "matching_line",
    }
    hashes = {
        name: F.when(F.col(column).isNotNull(), F.xxhash64(column))
        for name, column in metric_columns.items()
    }
    sketches = (
        lines.withColumns(hashes)
        .groupBy(
            F.upper("system_type").alias("system_type"),
            F.to_date("scan_timestamp").alias("scan_day"),
        )
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.hll_sketch_agg(name, SKETCH_PRECISION).alias(name)
                for name in metric_columns
            ),
        )
    )
    output_path = output_path or new_work_folder(spark, "daily-sketches")
    sketches.write.parquet(output_path)

    return (
        spark.read.schema(sketches.schema)
        .parquet(output_path)
        .groupingSets(
            [["system_type", "scan_day"], ["system_type"]], "system_type", "scan_day"
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in metric_columns
            ),
        )
    )


def frequent_line_shapes(
    spark: SparkSession, data_dir: Dataset, one_in: int = 1000
) -> DataFrame:
    """Return digit-masked line patterns that make up at least one in ``one_in`` non-blank rows.

    These patterns are candidates for more selective keywords. The counts are exact: partial
    aggregation reduces a frequent pattern to one row per task before the shuffle.
    """
    lines = read_table(spark, data_dir, "logscan_results")

    shape = F.regexp_replace(
        F.lower(F.btrim("matching_line", F.lit(WHITE_SPACE))), "[0-9]+", "#"
    )
    counts = lines.groupBy(shape.alias("shape")).agg(
        F.count("*").alias("estimated_rows")
    )
    counts_path = new_work_folder(spark, "line-shapes")
    counts.write.parquet(counts_path)
    counts = (
        spark.read.schema(counts.schema)
        .parquet(counts_path)
        .where(F.col("shape") != "")
    )

    total_rows = counts.agg(F.sum("estimated_rows")).scalar()
    return counts.where(F.col("estimated_rows") * one_in >= total_rows)
