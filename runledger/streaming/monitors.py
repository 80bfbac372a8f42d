"""Streaming monitors: failure alerts, error rates and bursts, inactive sessions and task status.

Each job reads the Parquet files of a dataset's table as a stream, writes its tables and checkpoint
under ``output_path``, and returns the stored output. Rerunning with the same path resumes from the
checkpoint and processes only new files. There is no watermark, so late rows are never dropped.

State is small and fixed-size per group, and Spark partially aggregates before the shuffle, so a
high-volume session does not cause skew. Table names are wrapped in glob braces so that a table can
be either a single file or a directory.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from runledger import schemas
from runledger.functions.json_text import parse_json_strict
from runledger.functions.text import WHITE_SPACE, any_of
from runledger.plans.audit import (
    ERROR_LEVELS,
    FAILURE_MARKERS,
    RECORD_SYSTEMS,
    START_MARKERS,
    SUCCESS_MARKERS,
    is_error_line,
)
from runledger.sources.lookups import KeyLookup
from runledger.sources.storage import path_exists, scratch_folder, new_work_folder
from runledger.streaming.changelog import (
    READ_OPTIONS,
    AVAILABLE_NOW_TRIGGER,
    read_current_snapshot,
    read_previous_batches,
    get_latest_rows,
    upsert_batch,
)

# Maximum gap between errors in a burst, and the inactivity timeout for flagging a session.
BURST_GAP_SECONDS = 300
SILENCE_SECONDS = 3_600

# Number of salt buckets, to avoid join skew from the failures of a task that never succeeds.
NUM_SALTS = 256

RUN_SCHEMA = StructType(
    [StructField("start", TimestampNTZType()), StructField("id", StringType())]
)
TASK_STATUS_SCHEMA = StructType(
    [
        StructField("task_name", StringType()),
        StructField("runs", LongType()),
        StructField("last_run", RUN_SCHEMA),
        StructField("last_status", StringType()),
        StructField("last_success", RUN_SCHEMA),
        StructField("failures_since", LongType()),
    ]
)


def stream_failure_alerts(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Emit one alert per failed session, in the batch where the failure is first detected.

    The ``alerts`` table is append-only and has no duplicates. The returned ``evidence`` table holds
    each session's first failure by line number, which a late line may still replace.
    """
    reader = spark.readStream.schema(schemas.RESULTS).options(**READ_OPTIONS)
    lines = reader.parquet(f"{data_dir}/{{logscan_results.parquet}}")
    output_path = output_path or new_work_folder(spark, "failure-alerts")
    alerts_path = f"{output_path}/alerts"
    evidence_path = f"{output_path}/evidence"

    # Classify each row independently, by its system type: JSON records by level, text by markers.
    text = F.col("text")
    value = F.col("value")
    level = F.col("level")
    lower_text = F.col("lower")
    is_record = F.upper(F.coalesce("system_type", F.lit(""))).isin(*RECORD_SYSTEMS)
    is_object = is_record & text.startswith("{") & text.endswith("}")
    level_value = F.when(
        is_object, parse_json_strict(text, "struct<level: variant>")["level"]
    )
    level_text = F.when(
        F.schema_of_variant(value) == "STRING", F.upper(value.cast("string"))
    )
    has_error_level = any_of(
        level.contains(error_level) for error_level in ERROR_LEVELS
    )
    has_marker = any_of(lower_text.contains(marker) for marker in FAILURE_MARKERS)
    # Use a generator (inline) so that the parsing is not re-evaluated for each filter predicate.
    parsed_fields = F.struct(
        level_text.alias("level"), F.when(~is_record, F.lower(text)).alias("lower")
    )
    alert_fields = F.struct("file_name", "system_type", "line_number", "matching_line")
    first_failures = (
        lines.withColumn("text", F.btrim("matching_line", F.lit(WHITE_SPACE)))
        .withColumn("value", level_value)
        .select(*schemas.RESULTS.names, F.inline(F.array(parsed_fields)))
        .where(has_marker | has_error_level)
        .groupBy(F.col("id").alias("logscan_id"))
        .agg(
            F.min_by(alert_fields, F.struct("line_number", "scan_timestamp")).alias(
                "first"
            )
        )
        .select("logscan_id", "first.*")
    )

    def write_alerts(batch: DataFrame, batch_id: int) -> None:
        alerts = upsert_batch(spark, batch, batch_id, evidence_path, ["logscan_id"])
        if path_exists(spark, alerts_path):
            existing_alerts = spark.read.schema(alerts.schema).parquet(alerts_path)
            alerts = alerts.join(existing_alerts, "logscan_id", "left_anti")
        alerts.write.parquet(alerts_path, mode="append")

    (
        first_failures.writeStream.outputMode("update")
        .foreachBatch(write_alerts)
        .option("checkpointLocation", f"{output_path}/checkpoint")
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )
    return read_current_snapshot(
        spark, evidence_path, first_failures.schema, ["logscan_id"]
    )


def stream_error_rates(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Compute each system's error rate over a one-hour window that slides every 15 minutes.

    The event time is ``line_timestamp``, falling back to ``scan_timestamp`` when it is null.
    """
    reader = spark.readStream.schema(schemas.RESULTS).options(**READ_OPTIONS)
    lines = reader.parquet(f"{data_dir}/{{logscan_results.parquet}}")
    output_path = output_path or new_work_folder(spark, "error-rates")
    rates_path = f"{output_path}/rates"
    key = ["system_type", "window_start"]

    sliding_window = F.window(
        F.coalesce("line_timestamp", "scan_timestamp"), "1 hour", "15 minutes"
    )
    rates = (
        lines.withColumn("lower", F.lower("matching_line"))
        .withColumn("is_error", is_error_line(F.col("lower")))
        .withColumn("system_type", F.upper("system_type"))
        .groupBy("system_type", sliding_window)
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("is_error").alias("error_count"),
        )
        .select(
            "system_type",
            F.col("window.start").alias("window_start"),
            "line_count",
            "error_count",
            (F.col("error_count") / F.col("line_count")).alias("error_rate"),
        )
    )

    (
        rates.writeStream.outputMode("update")
        .foreachBatch(
            lambda batch, batch_id: upsert_batch(
                spark, batch, batch_id, rates_path, key
            )
        )
        .option("checkpointLocation", f"{output_path}/checkpoint")
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )
    return read_current_snapshot(spark, rates_path, rates.schema, key)


def stream_error_bursts(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Group each session's error lines into bursts, so that each incident is reported once.

    Spark's session windows require a watermark, which would drop late lines. Instead, lines are
    counted in fixed time buckets (the ``cell`` column) as wide as the maximum gap. A bucket never
    spans two bursts, so bursts are built by merging adjacent buckets, and a session has at most 288
    buckets per day regardless of log volume. Each batch looks up only its own sessions' buckets.
    """
    reader = spark.readStream.schema(schemas.RESULTS).options(**READ_OPTIONS)
    lines = reader.parquet(f"{data_dir}/{{logscan_results.parquet}}")
    output_path = output_path or new_work_folder(spark, "error-bursts")
    buckets_path = f"{output_path}/cells"
    bursts_path = f"{output_path}/bursts"
    event_time = F.col("line_timestamp")
    bucket_key = ["logscan_id", "cell"]

    seconds = (event_time - F.to_timestamp_ntz(F.lit("0001-01-01"))).cast("long")
    buckets = (
        lines.where(event_time.isNotNull())
        # Use a generator (explode) so that lower() is not re-evaluated for each filter predicate.
        .withColumn("lower", F.explode(F.array(F.lower("matching_line"))))
        .where(is_error_line(F.col("lower")))
        .withColumn("cell", F.floor(seconds / BURST_GAP_SECONDS))
        .groupBy(F.col("id").alias("logscan_id"), "cell")
        .agg(
            F.min(event_time).alias("burst_start"),
            F.max(event_time).alias("burst_end"),
            F.count("*").alias("error_count"),
            F.min("line_number").alias("first_line"),
        )
    )

    def get_latest_buckets(history: DataFrame) -> DataFrame:
        return get_latest_rows(history, bucket_key)

    def update_bursts(batch: DataFrame, batch_id: int) -> None:
        """Upsert changed buckets and recompute their sessions' bursts, which may have merged."""
        changed = upsert_batch(spark, batch, batch_id, buckets_path, bucket_key)
        previous = read_previous_batches(
            spark, buckets_path, buckets.schema, batch_id, get_latest_buckets
        )
        history = KeyLookup(changed.select("logscan_id").distinct()).find(previous)
        history = history.unionByName(changed.withColumn("batch_id", F.lit(batch_id)))
        bucket_window = Window.partitionBy("logscan_id").orderBy("cell")
        gap = F.col("burst_start") - F.lag("burst_end").over(bucket_window)
        bursts = (
            get_latest_buckets(history)
            .withColumn(
                "after_pause", gap > F.make_dt_interval(secs=F.lit(BURST_GAP_SECONDS))
            )
            .withColumn("burst", F.count_if("after_pause").over(bucket_window))
            .groupBy("logscan_id", "burst")
            .agg(
                F.min("burst_start").alias("burst_start"),
                F.max("burst_end").alias("burst_end"),
                F.sum("error_count").alias("error_count"),
                F.min("first_line").alias("first_line"),
            )
            .drop("burst")
        )
        upsert_batch(
            spark, bursts, batch_id, bursts_path, ["logscan_id", "burst_start"]
        )

    (
        buckets.writeStream.outputMode("update")
        .foreachBatch(update_bursts)
        .option("checkpointLocation", f"{output_path}/checkpoint")
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )
    return read_current_snapshot(
        spark, bursts_path, buckets.drop("cell").schema, ["logscan_id"]
    )


def stream_unfinished_sessions(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Flag sessions that started and then became inactive without an end marker.

    The audit would report many of them as successful. Inactivity is measured against the latest
    scan timestamp in the stream rather than wall-clock time, and a late end marker clears the flag.
    """
    reader = spark.readStream.schema(schemas.RESULTS).options(**READ_OPTIONS)
    lines = reader.parquet(f"{data_dir}/{{logscan_results.parquet}}")
    output_path = output_path or new_work_folder(spark, "unfinished-sessions")
    table_path = f"{output_path}/progress"
    key = ["logscan_id"]

    lower_text = F.col("lower")
    has_start_marker = any_of(lower_text.contains(marker) for marker in START_MARKERS)
    has_end_marker = any_of(
        lower_text.contains(marker) for marker in SUCCESS_MARKERS + FAILURE_MARKERS
    )
    progress = (
        lines.withColumn("lower", F.lower(F.coalesce("matching_line", F.lit(""))))
        .groupBy(F.col("id").alias("logscan_id"))
        .agg(
            F.bool_or(has_start_marker).alias("begun"),
            F.bool_or(has_end_marker).alias("ended"),
            F.max("scan_timestamp").alias("last_scan"),
            F.max("line_number").alias("last_line"),
        )
    )

    (
        progress.writeStream.outputMode("update")
        .foreachBatch(
            lambda batch, batch_id: upsert_batch(
                spark, batch, batch_id, table_path, key
            )
        )
        .option("checkpointLocation", f"{output_path}/checkpoint")
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )
    sessions = read_current_snapshot(spark, table_path, progress.schema, key)
    timeout = F.make_dt_interval(secs=F.lit(SILENCE_SECONDS))
    cutoff = sessions.select(F.max("last_scan") - timeout).scalar()
    is_inactive = F.col("begun") & ~F.col("ended") & (F.col("last_scan") < cutoff)
    return sessions.where(is_inactive).select("logscan_id", "last_scan", "last_line")


def stream_task_board(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Track each task's latest status and failure count since its last success, by start time.

    A late-arriving success may fall between failures that were already counted, so the failures
    after a task's last success are stored as rows in a separate table, which can hold any number of
    them. Each batch looks up only its own tasks, both in that table and in the status table.
    """
    reader = spark.readStream.schema(schemas.AUDIT).options(**READ_OPTIONS)
    audit = reader.parquet(f"{data_dir}/{{audit_records.parquet}}")
    output_path = output_path or new_work_folder(spark, "task-board")
    status_path = f"{output_path}/board"
    failures_path = f"{output_path}/failures"
    key = ["task_name"]

    # Project each run to a single-run status row so that it can be merged with the stored rows.
    run = F.struct(
        F.col("session_start_ts").alias("start"), F.col("logscan_id").alias("id")
    )
    runs = audit.dropna(subset=["task_name", "session_start_ts"]).select(
        "task_name",
        F.lit(1).cast("long").alias("runs"),
        run.alias("last_run"),
        F.col("run_status").alias("last_status"),
        F.when(F.col("run_status_code") != schemas.FAILED_CODE, run).alias(
            "last_success"
        ),
    )

    def get_latest_tasks(history: DataFrame) -> DataFrame:
        return get_latest_rows(history, key)

    def update_task_status(batch: DataFrame, batch_id: int) -> None:
        """Merge the batch into its tasks' pre-batch state, so that retries are idempotent."""
        task_lookup = KeyLookup(batch.select(key).distinct())
        previous = read_previous_batches(
            spark, status_path, TASK_STATUS_SCHEMA, batch_id, get_latest_tasks
        )

        def filter_unresolved(failures: DataFrame) -> DataFrame:
            return _failures_since_last_success(failures, get_latest_tasks(previous))

        tasks = (
            get_latest_tasks(task_lookup.find(previous))
            .drop("failures_since")
            .unionByName(batch)
            .groupBy("task_name")
            .agg(
                F.sum("runs").alias("runs"),
                F.max("last_run").alias("last_run"),
                F.max_by("last_status", "last_run").alias("last_status"),
                F.max("last_success").alias("last_success"),
            )
        )
        with scratch_folder(spark, "changed-tasks") as tasks_path:
            tasks.write.parquet(tasks_path)
            tasks = spark.read.schema(tasks.schema).parquet(tasks_path)

            failed = batch.where(F.col("last_success").isNull())
            new_failures = _failures_since_last_success(
                failed.select("task_name", F.col("last_run").alias("run")), tasks
            )
            new_failures = upsert_batch(
                spark, new_failures, batch_id, failures_path, ["task_name", "run"]
            )

            stored_failures = read_previous_batches(
                spark, failures_path, new_failures.schema, batch_id, filter_unresolved
            )
            stored_failures = task_lookup.narrow(stored_failures).drop("batch_id")
            failures = _failures_since_last_success(
                stored_failures.unionByName(new_failures), tasks
            )
            counts = failures.groupBy("task_name").agg(
                F.count("*").alias("failures_since")
            )
            changed = tasks.join(counts, "task_name", "left").fillna(
                {"failures_since": 0}
            )
            upsert_batch(spark, changed, batch_id, status_path, key)

    (
        runs.writeStream.foreachBatch(update_task_status)
        .option("checkpointLocation", f"{output_path}/checkpoint")
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )
    return read_current_snapshot(spark, status_path, TASK_STATUS_SCHEMA, key).select(
        "task_name",
        "runs",
        F.col("last_run.id").alias("last_id"),
        F.col("last_run.start").alias("last_start"),
        "last_status",
        F.col("last_success.start").alias("last_success_start"),
        "failures_since",
    )


def _failures_since_last_success(failures: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return the given tasks' failures whose ``run`` is later than the task's ``last_success``."""
    salted = failures.withColumn("salt", F.pmod(F.hash("run"), F.lit(NUM_SALTS)))
    salts_in_use = salted.select("task_name", "salt").distinct()
    successes = salts_in_use.join(
        tasks.select("task_name", "last_success"), "task_name"
    )
    return (
        salted.join(successes, ["task_name", "salt"])
        .where(F.col("last_success").isNull() | (F.col("run") > F.col("last_success")))
        .select("task_name", "run")
    )
