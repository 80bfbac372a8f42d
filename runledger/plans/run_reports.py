"""Reports on the runs in the audit table, for dashboards and task owners.

A run is one audit record. It is *timed* if it has a start time and an end time that is not before
it. Durations are truncated to whole seconds. A run's day is its start date, falling back to its
audit date. System types are upper-cased because scans store them with inconsistent casing.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.functions.json_text import parse_string_array, parse_json_strict
from runledger.operators.ordered import with_running_values
from runledger.schemas import AUDIT, FAILED_CODE, NOT_AVAILABLE, WIDE_COUNT
from runledger.sources.settings import TIMESTAMP_FORMAT
from runledger.sources.storage import new_work_folder
from runledger.sources.tables import Dataset, read_table

# The relative rank error of approximate percentiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Number of salt buckets per table, to mitigate skew from tables that most runs write to.
NUM_SALTS = 256

# RFC 4180 quoting, with no trimming or truncation, so that every value round-trips unchanged.
EXPORT_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


# Dashboard reports


def daily_run_summary(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Aggregate runs, failures, warnings, rows and duration by day and system, with subtotals."""
    audit = read_table(spark, data_dir, "audit_records")
    start = F.col("session_start_ts")
    end = F.col("session_end_ts")
    is_failed = F.col("run_status_code") == FAILED_CODE
    has_errors = F.col("error_message") != NOT_AVAILABLE

    # Pre-aggregate to daily totals, because the cube expands each input row into four.
    daily_totals = audit.groupBy(
        F.to_date(F.coalesce(start, "lastupdated")).alias("run_day"),
        F.upper("system_type").alias("system_type"),
    ).agg(
        F.count("*").alias("runs"),
        F.count_if(is_failed).alias("failed_runs"),
        F.count("warnings").alias("warned_runs"),
        F.count_if(~is_failed & has_errors).alias("succeeded_with_errors"),
        F.sum(F.zeroifnull("target_success_rowcnt").cast(WIDE_COUNT)).alias(
            "rows_written"
        ),
        F.sum(F.when(end >= start, (end - start).cast("long"))).alias("run_seconds"),
    )
    totals = daily_totals.cube("run_day", "system_type").agg(
        F.sum("runs").alias("runs"),
        F.sum("failed_runs").alias("failed_runs"),
        (F.sum("failed_runs") / F.sum("runs")).alias("failure_rate"),
        F.sum("warned_runs").alias("warned_runs"),
        F.sum("succeeded_with_errors").alias("succeeded_with_errors"),
        F.sum("rows_written").try_cast("long").alias("rows_written"),
        F.zeroifnull(F.sum("run_seconds")).alias("run_seconds"),
        F.lit(["day_system", "day", "system", "all"])[F.grouping_id()].alias("grain"),
    )
    return totals.select("grain", *totals.drop("grain").columns)


def approx_duration_quantiles(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return approximate p50, p90 and p99 run durations per system and week (starting Monday)."""
    audit = read_table(spark, data_dir, "audit_records")
    start = F.col("session_start_ts")
    end = F.col("session_end_ts")

    run_day = F.to_date(start)
    quantiles = F.percentile_approx(
        (end - start).cast("long"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return (
        audit.where(end >= start)
        .groupBy(
            F.upper("system_type").alias("system_type"),
            F.date_sub(run_day, F.weekday(run_day)).alias("week_start"),
        )
        .agg(
            F.count("*").alias("runs"),
            quantiles[0].alias("p50_seconds"),
            quantiles[1].alias("p90_seconds"),
            quantiles[2].alias("p99_seconds"),
        )
    )


def peak_concurrency(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return the number of active runs and the peak concurrency per system and hour.

    Uses a sweep line (+1 at each start, -1 at each end) to avoid comparing runs pairwise. The
    running sum is computed within each minute first, and then across the per-minute aggregates.
    """
    audit = read_table(spark, data_dir, "audit_records")
    start = F.col("session_start_ts")
    end = F.col("session_end_ts")
    time = F.col("time")
    # Bucket minutes and hours by offset from a fixed origin, as date_trunc is time zone dependent.
    origin = F.to_timestamp_ntz(F.lit("0001-01-01"))
    hour_start = origin + F.make_dt_interval(hours=F.col("hour"))
    frame = (Window.unboundedPreceding, Window.currentRow)

    deltas = (
        audit.where(end > start)
        .select(
            F.upper("system_type").alias("system_type"),
            F.stack(F.lit(2), start, F.lit(1), end, F.lit(-1)).alias("time", "step"),
        )
        .groupBy("system_type", "time")
        .agg(
            F.sum("step").alias("change"),
            F.count_if(F.col("step") == 1).alias("starts"),
        )
        .withColumn("minute", F.floor((time - origin).cast("long") / 60))
        .withColumn("hour", F.floor(F.col("minute") / 60).cast("int"))
    )
    time_window = (
        Window.partitionBy("system_type", "minute").orderBy("time").rowsBetween(*frame)
    )
    ends_on_hour = F.when(
        time == hour_start, F.col("starts") - F.col("change")
    ).otherwise(0)
    minute_stats = (
        deltas.withColumn("rise", F.sum("change").over(time_window))
        .groupBy("system_type", "minute", "hour")
        .agg(
            F.sum("change").alias("change"),
            F.sum("starts").alias("starts"),
            F.max("rise").alias("rise"),
            F.sum(ends_on_hour).alias("ends_on_hour"),
        )
    )

    # End times are exclusive: a run that ends exactly on the hour is not active in the new hour.
    minute_window = (
        Window.partitionBy("system_type").orderBy("minute").rowsBetween(*frame)
    )
    carried_over = F.min_by("before", "minute") - F.sum("ends_on_hour")
    hourly_stats = (
        minute_stats.withColumn("after", F.sum("change").over(minute_window))
        .withColumn("before", F.col("after") - F.col("change"))
        .groupBy("system_type", "hour")
        .agg(
            (carried_over + F.sum("starts")).alias("active"),
            F.greatest(carried_over, F.max(F.col("before") + F.col("rise"))).alias(
                "peak"
            ),
            F.max_by("after", "minute").alias("final"),
        )
        .withColumnRenamed("hour", "changed_hour")
    )

    # Forward-fill hours without events with the runs still active at the end of the previous hour.
    hour_window = Window.partitionBy("system_type").orderBy("changed_hour")
    last_fill_hour = F.when(
        F.col("final") > 0, F.lead("changed_hour").over(hour_window) - 1
    )
    is_filled = F.col("hour") > F.col("changed_hour")
    return (
        hourly_stats.withColumn(
            "last_covered", F.coalesce(last_fill_hour, "changed_hour")
        )
        .withColumn("hour", F.explode(F.sequence("changed_hour", "last_covered")))
        .select(
            "system_type",
            hour_start.alias("hour_start"),
            F.when(is_filled, F.col("final"))
            .otherwise(F.col("active"))
            .alias("active_runs"),
            F.when(is_filled, F.col("final"))
            .otherwise(F.col("peak"))
            .alias("peak_runs"),
        )
        .where(F.col("active_runs") > 0)
    )


def audit_latest_per_file(
    spark: SparkSession, data_dir: Dataset, output_path: str | None = None
) -> DataFrame:
    """Write the latest record per file and system, so that reports don't double-count rescans."""
    audit = read_table(spark, data_dir, "audit_records")

    latest_record = F.max_by(
        F.struct(*AUDIT.names), F.struct("lastupdated", "logscan_id")
    )
    deduplicated = (
        audit.groupBy("file_name", F.upper("system_type"))
        .agg(latest_record.alias("latest"), (F.count("*") - 1).alias("superseded"))
        .select("latest.*", "superseded")
    )

    output_path = output_path or new_work_folder(spark, "latest-audit")
    deduplicated.write.parquet(output_path)
    return spark.read.schema(deduplicated.schema).parquet(output_path)


def export_audit_report(
    spark: SparkSession, data_dir: Dataset, output_path: str | None = None
) -> DataFrame:
    """Export the runs as flat CSV files partitioned by day, and return the data read back."""
    audit = read_table(spark, data_dir, "audit_records")
    start = F.col("session_start_ts")
    end = F.col("session_end_ts")

    report = audit.select(
        "logscan_id",
        F.to_date(F.coalesce(start, "lastupdated")).alias("run_day"),
        "task_name",
        "username",
        "run_status",
        "session_start_ts",
        (end - start).cast("long").alias("run_seconds"),
        F.array_join(parse_string_array(F.col("source_name")), "; ").alias("sources"),
        F.array_join(parse_string_array(F.col("target_name")), "; ").alias("targets"),
        F.array_join(parse_string_array(F.col("error_message")), "\n").alias("errors"),
        F.col("target_success_rowcnt").alias("rows_written"),
    ).replace("", None)

    output_path = output_path or new_work_folder(spark, "export")
    writer = report.hint("rebalance", "run_day").write.partitionBy("run_day")
    writer.options(**EXPORT_OPTIONS).csv(output_path, quoteAll=True)
    return (
        spark.read.options(**EXPORT_OPTIONS)
        .csv(output_path, report.schema, multiLine=True, mode="FAILFAST")
        .select(report.columns)
    )


# Task reports


def task_scorecard(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return run, failure and rejected row counts and exact duration percentiles per task.

    Runs are pre-aggregated into a duration histogram before the shuffle. Each window partition has
    one row per distinct duration in seconds, so it is bounded by the time range, not the run count.
    """
    audit = read_table(spark, data_dir, "audit_records")
    start = F.col("session_start_ts")
    end = F.col("session_end_ts")
    seconds = F.col("seconds")
    rejected_rows = F.zeroifnull("source_error_rowcnt").cast(WIDE_COUNT)
    rejected_rows += F.zeroifnull("target_error_rowcnt")

    histogram = (
        audit.where(F.col("task_name").isNotNull())
        .withColumn("seconds", F.when(end >= start, (end - start).cast("long")))
        .groupBy("task_name", "seconds")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(F.col("run_status_code") == FAILED_CODE).alias("failed_runs"),
            F.count("seconds").alias("timed_runs"),
            F.sum(rejected_rows).alias("rejected_rows"),
        )
    )
    task_window = Window.partitionBy("task_name")
    cumulative_runs = F.col("reached")
    total_runs = F.col("total")
    return (
        histogram.withColumn(
            "reached", F.sum("timed_runs").over(task_window.orderBy("seconds"))
        )
        .withColumn("total", F.sum("timed_runs").over(task_window))
        .groupBy("task_name")
        .agg(
            F.sum("runs").alias("runs"),
            F.sum("failed_runs").alias("failed_runs"),
            F.sum("timed_runs").alias("timed_runs"),
            F.min(F.when(cumulative_runs * 2 >= total_runs, seconds)).alias(
                "median_seconds"
            ),
            F.min(F.when(cumulative_runs * 100 >= total_runs * 95, seconds)).alias(
                "p95_seconds"
            ),
            F.max(seconds).alias("max_seconds"),
            F.sum("rejected_rows").try_cast("long").alias("rejected_rows"),
        )
    )


def task_outages(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return each streak of consecutive failures per task, and when the task recovered.

    Uses gaps-and-islands grouping: an outage's failures and the success that ends it all have the
    same number of preceding successes.
    """
    audit = read_table(spark, data_dir, "audit_records")
    order_cols = ["session_start_ts", "logscan_id"]
    start = F.col("session_start_ts")
    is_failed = F.col("run_status_code") == FAILED_CODE

    runs = audit.dropna(subset=["task_name", "session_start_ts"])
    running_counts = with_running_values(
        runs.select("task_name", *order_cols, "run_status_code"),
        ["task_name"],
        order_cols,
        sums={"successes_before": (~is_failed).cast("long")},
        inclusive=False,
    )
    recovery_seconds = (F.col("recovered_at") - F.col("outage_start")).cast("long")
    return (
        running_counts.groupBy("task_name", "successes_before")
        .agg(
            F.min_by("logscan_id", F.struct(*order_cols)).alias("first_id"),
            F.min(start).alias("outage_start"),
            F.count_if(is_failed).alias("failed_runs"),
            F.min(F.when(~is_failed, start)).alias("recovered_at"),
        )
        .where(F.col("failed_runs") > 0)
        .select("first_id", "task_name", "outage_start", "failed_runs", "recovered_at")
        .withColumn("recovery_seconds", recovery_seconds)
    )


def slow_runs(
    spark: SparkSession,
    data_dir: Dataset,
    factor: float = 2,
    history: int = 10,
    min_history: int = 5,
    page_size: int = 1_024,
) -> DataFrame:
    """Return successful runs that took over ``factor`` times their task's trailing median."""
    audit = read_table(spark, data_dir, "audit_records")
    start = F.col("session_start_ts")
    end = F.col("session_end_ts")

    timed_runs = (
        audit.where(F.col("task_name").isNotNull() & (end >= start))
        .where(F.col("run_status_code") != FAILED_CODE)
        .select(
            "logscan_id",
            "task_name",
            start,
            (end - start).cast("long").alias("run_seconds"),
        )
    )
    return (
        _with_trailing_median(
            timed_runs, "run_seconds", history, min_history, page_size
        )
        .where(F.col("run_seconds") > factor * F.col("median"))
        .withColumnRenamed("median", "baseline_seconds")
    )


def _with_trailing_median(
    runs: DataFrame,
    value_col: str,
    history: int,
    min_history: int,
    page_size: int = 1_024,
) -> DataFrame:
    """Add a ``median`` column: the median of ``value_col`` over the previous ``history`` runs.

    The median is computed per task, and is null with fewer than ``min_history`` previous values.
    To avoid skew, each task's runs are numbered and split into pages that Spark can process in
    parallel. The last runs of each page are replicated into the next as lookback rows.
    """
    order_cols = ["session_start_ts", "logscan_id"]
    numbered_runs = with_running_values(
        runs, ["task_name"], order_cols, sums={"number": F.lit(1)}
    )

    own_page = F.floor(F.col("number") / page_size)
    last_page = F.floor((F.col("number") + history) / page_size)
    lookback = (
        Window.partitionBy("task_name", "page")
        .orderBy("number")
        .rowsBetween(-history, -1)
    )
    values = F.col("recent").cast("array<double>")
    count = F.size("recent")
    median = (
        values[((count - 1) / 2).cast("int")] + values[(count / 2).cast("int")]
    ) / 2
    return (
        numbered_runs.withColumn("page", F.explode(F.sequence(own_page, last_page)))
        .withColumn("recent", F.sort_array(F.collect_list(value_col).over(lookback)))
        .where(F.col("page") == own_page)
        .select(*runs.columns, F.when(count >= min_history, median).alias("median"))
    )


def missed_runs(
    spark: SparkSession, data_dir: Dataset, factor: float = 1.5, min_gaps: int = 5
) -> DataFrame:
    """Return gaps of an hour or more between a task's starts, over ``factor`` times its median."""
    audit = read_table(spark, data_dir, "audit_records")
    gap_seconds = F.col("gap_seconds")

    start_times = audit.select(
        "task_name", F.col("session_start_ts").alias("gap_end")
    ).dropna()
    gaps = with_running_values(
        start_times.distinct(),
        ["task_name"],
        ["gap_end"],
        latest={"gap_start": F.col("gap_end")},
        inclusive=False,
    ).withColumn("gap_seconds", (F.col("gap_end") - F.col("gap_start")).cast("long"))

    # Compute the exact median from a histogram of gap lengths. The time range bounds both the
    # histogram size and the number of long gaps, regardless of how often a task runs.
    task_window = Window.partitionBy("task_name")
    median_gaps = (
        gaps.where(gap_seconds.isNotNull())
        .groupBy("task_name", "gap_seconds")
        .count()
        .withColumn("reached", F.sum("count").over(task_window.orderBy("gap_seconds")))
        .withColumn("total", F.sum("count").over(task_window))
        .where((F.col("total") >= min_gaps) & (F.col("reached") * 2 >= F.col("total")))
        .groupBy("task_name")
        .agg(F.min(gap_seconds).alias("usual_seconds"))
    )
    return (
        gaps.where(gap_seconds >= 3_600)
        .join(median_gaps, "task_name")
        .where(gap_seconds > factor * F.col("usual_seconds"))
        .select("task_name", "gap_start", "gap_end", "gap_seconds", "usual_seconds")
    )


# Table and row count reports


def row_count_reconciliation(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return runs that rejected rows, or whose read, written and rejected counts don't add up."""
    audit = read_table(spark, data_dir, "audit_records")
    rows_read = F.col("source_success_rowcnt")
    rows_written = F.col("target_success_rowcnt")
    rows_rejected = F.col("target_error_rowcnt")

    rows_processed = rows_written.cast(WIDE_COUNT) + rows_rejected
    finding = (
        F.when(rows_read > rows_processed, "lost")
        .when(rows_read < rows_processed, "gained")
        .when((rows_rejected > 0) | (F.col("source_error_rowcnt") > 0), "rejected")
    )
    return audit.where(finding.isNotNull()).select(
        "logscan_id",
        "task_name",
        "run_status",
        rows_read.alias("rows_read"),
        rows_written.alias("rows_written"),
        rows_rejected.alias("rows_rejected"),
        (rows_read - rows_processed).try_cast("long").alias("unaccounted"),
        F.try_divide(rows_rejected, rows_processed.cast("double")).alias("reject_rate"),
        finding.alias("finding"),
    )


def shrunken_loads(
    spark: SparkSession,
    data_dir: Dataset,
    percent: int = 25,
    history: int = 10,
    min_history: int = 5,
) -> DataFrame:
    """Return successful runs that wrote less than ``percent`` of their task's usual row count.

    This catches empty extracts and incorrect filters, which raise no error and pass reconciliation.
    ``usual_rows`` is the median of the task's previous successful runs, so a single large backfill
    does not cause false positives.
    """
    audit = read_table(spark, data_dir, "audit_records")

    successful_runs = (
        audit.dropna(subset=["task_name", "session_start_ts"])
        .where(F.col("run_status_code") != FAILED_CODE)
        .withColumnRenamed("target_success_rowcnt", "rows_written")
        .select("logscan_id", "task_name", "session_start_ts", "rows_written")
    )
    return (
        _with_trailing_median(successful_runs, "rows_written", history, min_history)
        .where(F.col("rows_written") * 100.0 < F.col("median") * percent)
        .withColumnRenamed("median", "usual_rows")
    )


def table_load_volumes(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return daily rows read from and written to each table, with the day-over-day change."""
    audit = read_table(spark, data_dir, "audit_records")

    detail_entries = F.map_entries(
        parse_json_strict(F.col("detail"), "map<string, variant>")
    )
    loads = (
        audit.select(
            F.to_date(F.coalesce("session_start_ts", "lastupdated")).alias("run_day"),
            F.col("source_row_detail").alias("source"),
            F.col("target_row_detail").alias("target"),
        )
        .unpivot("run_day", ["source", "target"], "side", "detail")
        .where(F.col("detail").contains('"'))
        .select(
            "side", "run_day", F.inline(detail_entries).alias("table_name", "numbers")
        )
    )
    output_rows, applied_rows, rejected_rows = (
        F.zeroifnull(F.try_variant_get("numbers", f"$.{name}", "bigint")).cast(
            WIDE_COUNT
        )
        for name in ("output", "applied", "rejected")
    )
    success_rows = F.when(F.col("side") == "source", output_rows).otherwise(
        applied_rows
    )
    daily_totals = loads.groupBy("side", "table_name", "run_day").agg(
        F.count("*").alias("loads"),
        F.sum(success_rows).try_cast("long").alias("good_rows"),
        F.sum(rejected_rows).try_cast("long").alias("rejected_rows"),
    )

    # Each window partition has one row per day, so it stays small even for the busiest table.
    day_window = Window.partitionBy("side", "table_name").orderBy("run_day")
    is_consecutive_day = F.datediff("run_day", F.lag("run_day").over(day_window)) == 1
    day_change = F.try_subtract("good_rows", F.lag("good_rows").over(day_window))
    return daily_totals.withColumn("day_change", F.when(is_consecutive_day, day_change))


def table_freshness(
    spark: SparkSession, data_dir: Dataset, moment: str = "2024-10-14 00:00:00"
) -> DataFrame:
    """Return each target table's last successful load and the failures since, as of ``moment``."""
    as_of = F.to_timestamp_ntz(F.lit(str(datetime.strptime(moment, TIMESTAMP_FORMAT))))
    audit = read_table(spark, data_dir, "audit_records")
    end = F.col("session_end_ts")
    is_failed = F.col("run_status_code") == FAILED_CODE

    targets = F.array_except(parse_string_array(F.col("target_name")), F.lit([""]))
    loads = (
        audit.where(end <= as_of)
        .withColumn("table_name", F.explode(targets))
        .withColumn(
            "salt", F.when(is_failed, F.pmod(F.hash("logscan_id"), F.lit(NUM_SALTS)))
        )
    )
    # Copy each table's last success to all its salt buckets, so failures can be counted per bucket.
    success = F.when(
        ~is_failed, F.struct(end.alias("ts"), F.col("logscan_id").alias("id"))
    )
    last_success_by_salt = (
        loads.groupBy("table_name", "salt")
        .agg(F.max(success).alias("success"))
        .withColumn("success", F.max("success").over(Window.partitionBy("table_name")))
    )
    failures = loads.where(is_failed).select(
        "table_name", "salt", end.alias("failed_at")
    )

    last_success_ts = F.col("success.ts")
    is_after_last_success = last_success_ts.isNull() | (
        F.col("failed_at") > last_success_ts
    )
    return (
        last_success_by_salt.join(failures, ["table_name", "salt"], "left")
        .groupBy("table_name", "success")
        .agg(
            F.count(F.when(is_after_last_success, F.col("failed_at"))).alias(
                "failures_since"
            )
        )
        .select(
            "table_name",
            last_success_ts.alias("last_success_ts"),
            F.col("success.id").alias("last_success_id"),
            (as_of - last_success_ts).cast("long").alias("age_seconds"),
            "failures_since",
        )
    )


def overlapping_target_writes(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """For each run and target table, count the runs from other files that wrote it concurrently.

    A run's overlap count is the number of runs that started before its end, minus those that had
    ended by its start, so running counts replace a self-join. Each run is counted in two scopes:
    per table with weight 1, and per table and file with weight -1, which cancels out the run itself
    and its duplicate audit records.
    """
    audit = read_table(spark, data_dir, "audit_records")
    start = F.col("session_start_ts")
    end = F.col("session_end_ts")
    is_start = F.col("is_start")

    targets = F.array_except(parse_string_array(F.col("target_name")), F.lit([""]))
    weighted_scopes = F.stack(F.lit(2), F.lit(1), F.lit(""), F.lit(-1), "file_name")
    endpoints = F.stack(F.lit(2), start, F.lit(True), end, F.lit(False))
    partition_cols = ["table_name", "weight", "scope"]
    events = (
        audit.where(end > start)
        .withColumn("table_name", F.explode(targets))
        .select("*", weighted_scopes.alias("weight", "scope"))
        .select(
            *partition_cols,
            "logscan_id",
            "task_name",
            endpoints.alias("time", "is_start"),
        )
    )
    running_counts = with_running_values(
        events,
        partition_cols,
        ["time", "is_start", "logscan_id"],
        sums={"started": is_start.cast("long"), "ended": (~is_start).cast("long")},
    )
    signed_count = F.when(is_start, -F.col("ended")).otherwise(F.col("started"))
    return (
        running_counts.groupBy("logscan_id", "table_name", "task_name")
        .agg(F.sum(F.col("weight") * signed_count).alias("clashing_runs"))
        .where(F.col("clashing_runs") > 0)
    )
