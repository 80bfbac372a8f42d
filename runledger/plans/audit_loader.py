"""Incrementally load pending sessions into the audit table and check audit coverage.

A session is pending if it has a row stored after the audit watermark. Its record is inserted only
if its id is absent, and the watermark is committed after the records it covers, so an interrupted
load can safely be rerun. Concurrent loads are serialized.

The cost of a load scales with its pending sessions, not with the full history. Session ids are
looked up in the audit table and in an index of the days on which each session has rows, and only
those days are read. Lines are filtered at the scan, so their text is never shuffled. Parsing rules
skip almost all already audited sessions, and a load with nothing to do leaves no files behind.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger import schemas
from runledger.functions.text import UNICODE_FLAGS
from runledger.operators.ordered import with_running_values
from runledger.plans.audit import (
    PART_LINES,
    audit_records,
    in_mixed_session,
    line_readings,
    read_field_rules,
    stored_readings,
    with_mapped_fields,
)
from runledger.plans.scan import run_scan, filter_scanned_after
from runledger.sources import tables
from runledger.sources.leases import ensure_leases_held, exclusive
from runledger.sources.lookups import MAX_LISTED_KEYS, KeyLookup
from runledger.sources.settings import EPOCH, TIMESTAMP_FORMAT, read_current_watermarks
from runledger.sources.state import read_state
from runledger.sources.storage import (
    Table,
    materialize,
    read_or_empty,
    scratch_folder,
    new_work_folder,
)

# The loader's key in the watermark table, and the default number of sessions per batch.
AUDIT_WATERMARK_KEY = "__audit__"
BATCH_SIZE = 100

# Aggregate up to this many parsed lines in one task, which saves a small batch a dozen shuffles.
_SMALL_BATCH_MAX_ROWS = 10_000

# State subfolders for the session-day index and its watermarks (scan and file modification time).
INDEX = "session-days"
INDEX_REACH = "session-days-reach"
INDEX_LAYOUT = tables.TableLayout(schemas.SESSION_DAYS, "id")
INDEX_COVERAGE_LAYOUT = tables.TableLayout(schemas.INDEX_WATERMARK)


class MalformedWatermarkError(ValueError):
    """The audit watermark is not a valid timestamp, so pending sessions cannot be determined."""


def audit_watermark(spark: SparkSession, watermarks_path: str) -> datetime:
    """Return the current audit watermark, or the epoch if it is missing or empty."""
    watermarks = read_current_watermarks(spark, watermarks_path, [AUDIT_WATERMARK_KEY])
    raw_value = (watermarks.get(AUDIT_WATERMARK_KEY) or "").strip()
    try:
        return datetime.strptime(raw_value, TIMESTAMP_FORMAT) if raw_value else EPOCH
    except ValueError as error:
        raise MalformedWatermarkError(
            f"The audit watermark {raw_value!r} is not a time."
        ) from error


# Incremental loading


def load_batch(
    spark: SparkSession,
    results_path: str,
    audit_path: str,
    state_path: str,
    batch_size: int = BATCH_SIZE,
    rules_path: str | None = None,
) -> DataFrame:
    """Audit the oldest pending sessions; return each one's ``outcome`` and the ``new_watermark``.

    The watermark is a single timestamp with second precision, so it cannot separate sessions that
    share a scan time. Use :func:`catch_up` if such sessions may exceed the batch size.
    """
    if batch_size < 1:
        raise ValueError(f"The batch size must be at least 1, not {batch_size}.")
    with loader_turn(spark, results_path, audit_path, state_path):
        watermark = audit_watermark(spark, f"{state_path}/watermarks")
        unindexed = find_unindexed_locations(spark, results_path, state_path, watermark)
        if unindexed is None:
            schema = "logscan_id string, outcome string, new_watermark string"
            return spark.createDataFrame([], schema)

        results = read_or_empty(spark, results_path, schemas.RESULTS)
        batch = find_backlog(unindexed, audit_path, state_path, watermark, batch_size)
        # Collect the report (at most ``batch_size`` rows) before the scratch tables are deleted.
        report = insert_records(results, batch, audit_path, rules_path).toArrow()
        max_scan_time = max(report["newest"].drop_null().to_pylist(), default=watermark)
        watermark = _advance_watermark(spark, state_path, watermark, max_scan_time)
        _extend_index(unindexed, state_path, watermark)
    outcomes = spark.createDataFrame(report.drop_columns("newest"))
    return outcomes.withColumn("new_watermark", F.lit(str(watermark)))


def catch_up(
    spark: SparkSession,
    results_path: str,
    audit_path: str,
    state_path: str,
    batch_size: int | None = None,
    rules_path: str | None = None,
) -> datetime:
    """Audit all pending sessions, at once or in batches, and return the new watermark.

    ``results_path`` and ``audit_path`` each accept a ``Table``. Given a JSON file of field rules at
    ``rules_path``, new records also get ``mapped_fields``: a JSON object mapping field names to
    arrays of values.
    """
    if batch_size is not None and batch_size < 1:
        raise ValueError(f"The batch size must be at least 1, not {batch_size}.")
    with loader_turn(spark, results_path, audit_path, state_path):
        watermark = audit_watermark(spark, f"{state_path}/watermarks")
        unindexed = find_unindexed_locations(spark, results_path, state_path, watermark)
        if unindexed is None:
            return watermark

        # Sessions within the watermark's second stay pending. Skip audited ones, which are no-ops.
        next_second = F.to_timestamp_ntz(F.lit(str(watermark + timedelta(seconds=1))))
        backlog = find_backlog(unindexed, audit_path, state_path, watermark).where(
            ~F.col("audited") | (F.col("newest_scan") >= next_second)
        )
        results, max_scan_time = (
            read_or_empty(spark, results_path, schemas.RESULTS),
            watermark,
        )
        for batch, upper_bound in _iter_batches(backlog, batch_size):
            outcomes = insert_records(results, batch, audit_path, rules_path)
            max_scan_time = max(
                max_scan_time, outcomes.agg(F.max("newest")).first()[0] or watermark
            )
            watermark = _advance_watermark(
                spark, state_path, watermark, min(max_scan_time, upper_bound)
            )
        _extend_index(unindexed, state_path, watermark)
        return watermark


def scan_and_audit(
    spark: SparkSession,
    config_path: str,
    state_path: str,
    results_path: str,
    audit_path: str,
    rules_path: str | None = None,
    **scan_options,
) -> DataFrame:
    """Scan the new log files, then audit all pending sessions from the stored lines.

    ``results_path`` and ``audit_path`` each accept a ``Table``. ``scan_options`` are passed to
    ``run_scan``. Returns the scan journal.
    """
    journal = run_scan(spark, config_path, state_path, results_path, **scan_options)
    catch_up(spark, results_path, audit_path, state_path, rules_path=rules_path)
    return journal


@contextmanager
def loader_turn(
    spark: SparkSession, results_path: str, audit_path: str, state_path: str
) -> Iterator[None]:
    """Acquire exclusive leases for a load, and delete its scratch tables on exit.

    Results in a catalog table are locked too, as a job that modifies them leaves them briefly
    inconsistent.
    """
    results_tables = [results_path] if isinstance(results_path, Table) else []
    with exclusive(spark, state_path, audit_path, *results_tables), scratch_folder(
        spark, "load"
    ):
        yield


def furthest_reach(reach: DataFrame) -> DataFrame:
    """Return a single row with the maximum index watermarks across all loads."""
    return reach.agg(
        F.max("reach").alias("reach"), F.zeroifnull(F.max("written")).alias("written")
    )


def find_unindexed_locations(
    spark: SparkSession, results_path: str, state_path: str, watermark: datetime
) -> DataFrame | None:
    """Return each ``id``, ``part`` and ``day`` the index may lack; ``None`` if nothing is pending.

    A row can arrive long after its scan time. Late-arriving rows are in files newer than the index,
    which Spark selects from the file listing without opening the others.
    """
    index_watermarks = read_state(
        spark, f"{state_path}/{INDEX_REACH}", schemas.INDEX_WATERMARK
    )
    scan_watermark, file_watermark = furthest_reach(index_watermarks).first()
    since = scan_watermark and min(scan_watermark, watermark)
    files_since = since and min(since, EPOCH + timedelta(microseconds=file_watermark))
    results = read_or_empty(spark, results_path, schemas.RESULTS, files_since)
    if filter_scanned_after(results, watermark).isEmpty():
        return None

    file_mtime = F.unix_micros("_metadata.file_modification_time")
    columns = ["id", "line_number", "scan_timestamp", file_mtime.alias("written")]
    rows = results.select(columns)
    if since:
        is_older = F.col("scan_timestamp") <= F.to_timestamp_ntz(F.lit(str(since)))
        late_rows = results.where(is_older & (file_mtime > file_watermark))
        rows = (
            filter_scanned_after(results, since)
            .select(columns)
            .union(late_rows.select(columns))
        )
    locations = rows.groupBy(
        "id",
        F.floor(F.col("line_number") / PART_LINES).alias("part"),
        F.to_date("scan_timestamp").alias("day"),
    ).agg(
        F.min("scan_timestamp").alias("first_scan"),
        F.max("scan_timestamp").alias("newest_scan"),
        F.max("written").alias("written"),
    )
    return materialize(locations, "recent-places")


def find_backlog(
    unindexed: DataFrame,
    audit_path: str,
    state_path: str,
    watermark: datetime,
    max_sessions: int | None = None,
) -> DataFrame:
    """Return the row locations of all pending sessions, or of the oldest ``max_sessions``.

    One row per ``id``, ``part`` and ``day``, with the session's ``newest_scan`` and whether it is
    already ``audited``. ``unindexed`` is the result of :func:`find_unindexed_locations`.
    """
    spark = unindexed.sparkSession
    sessions = (
        unindexed.where(
            F.col("newest_scan") > F.to_timestamp_ntz(F.lit(str(watermark)))
        )
        .groupBy("id")
        .agg(F.max("newest_scan").alias("newest_scan"))
    )
    if max_sessions:
        sessions = sessions.orderBy("newest_scan", "id").limit(max_sessions)
    pending_lookup = KeyLookup(sessions.select("id"))

    audit = pending_lookup.find(
        read_or_empty(spark, audit_path, schemas.AUDIT), "logscan_id"
    )
    audited = audit.select(
        F.col("logscan_id").alias("id"), F.lit(True).alias("audited")
    )
    index = pending_lookup.find(
        read_state(spark, f"{state_path}/{INDEX}", schemas.SESSION_DAYS)
    )
    locations = unindexed.select(index.columns).unionByName(index)
    backlog = locations.join(sessions.join(audited, "id", "left"), "id").fillna(
        {"audited": False}
    )
    return materialize(backlog, "backlog")


def _iter_batches(
    backlog: DataFrame, size: int | None
) -> Iterator[tuple[DataFrame, datetime]]:
    """Yield backlog batches, oldest sessions first, each with an upper bound for the watermark."""
    if size is None:
        yield backlog, datetime.max
        return
    sort_keys = ["newest_scan", "id"]
    sessions = backlog.select(sort_keys).distinct()
    if sessions.isEmpty():
        return
    ranked_sessions = with_running_values(
        sessions, [], sort_keys, sums={"place": F.lit(1)}
    )
    queue = materialize(
        backlog.join(ranked_sessions, sort_keys).sort("place"), "audit-queue"
    )
    for offset in range(0, queue.agg(F.max("place")).first()[0], size):
        # Keep the watermark below the next queued session, so it is still pending after a restart.
        next_session = queue.where(F.col("place") == offset + size + 1).first()
        upper_bound = (
            next_session.newest_scan - timedelta.resolution
            if next_session
            else datetime.max
        )
        yield queue.where(
            F.col("place").between(offset + 1, offset + size)
        ), upper_bound


def has_content() -> Column:
    """Return whether a stored line contains a non-whitespace character."""
    return F.col("matching_line").rlike(UNICODE_FLAGS + r"\S")


def insert_records(
    results: DataFrame,
    backlog: DataFrame,
    audit_path: str,
    rules_path: str | None = None,
) -> DataFrame:
    """Append audit records for unaudited backlog sessions, each built from all rows of its session.

    Returns each session's ``outcome`` and, unless it is blank, its ``newest`` scan time.
    """
    spark = results.sparkSession
    audited = F.col("audited")
    backlog_stats = (
        backlog.groupBy(audited).agg(F.collect_set("day"), F.count("*")).collect()
    )
    days_by_status = {is_audited: days for is_audited, days, _ in backlog_stats}
    is_large = any(
        count > MAX_LISTED_KEYS
        for is_audited, _, count in backlog_stats
        if not is_audited
    )

    lookups = {
        status: KeyLookup(backlog.where(audited == status).select("id"))
        for status in days_by_status
    }

    def get_candidate_lines(is_audited: bool) -> DataFrame:
        """Return these sessions' lines, plus a few false positives dropped after aggregation."""
        if is_audited not in days_by_status:
            return results.limit(0)
        lines = results
        if "scan_day" in lines.columns:
            lines = lines.where(F.col("scan_day").isin(days_by_status[is_audited]))
        first_day = F.to_timestamp_ntz(F.lit(str(min(days_by_status[is_audited]))))
        return lookups[is_audited].narrow(
            lines.where(F.col("scan_timestamp") >= first_day)
        )

    # Audited sessions only need a blank check, since blank sessions do not advance the watermark.
    non_blank_ids = get_candidate_lines(True).where(has_content()).select("id")
    lines = get_candidate_lines(False)
    # Blank sessions stay pending. Checking for content first lets a small batch skip parsing;
    # for a large batch, the check would cost a second scan.
    if is_large or not lines.where(has_content()).isEmpty():
        is_mixed_session = in_mixed_session(lines) if is_large else None
        parsed_lines = stored_readings(line_readings(lines, is_mixed_session))
        new_non_blank_ids = parsed_lines.where(F.col("has_content")).select("id")
        non_blank_ids = non_blank_ids.union(new_non_blank_ids)
        if not is_large and parsed_lines.count() <= _SMALL_BATCH_MAX_ROWS:
            parsed_lines = parsed_lines.coalesce(1)
        if not (is_large and new_non_blank_ids.isEmpty()):
            records = lookups[False].find(audit_records(parsed_lines), "logscan_id")
            _append_records(records, lines, audit_path, rules_path)

    outcome = (
        F.when(F.count("filled") == 0, "blank")
        .when(F.bool_or(audited), "already_audited")
        .otherwise("inserted")
    )
    max_scan_time = F.when(F.count("filled") > 0, F.max("newest_scan"))
    return (
        backlog.select("id", audited, "newest_scan")
        .unionByName(
            non_blank_ids.withColumn("filled", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(F.col("id").alias("logscan_id"))
        .agg(
            outcome.alias("outcome"),
            max_scan_time.alias("newest"),
            F.count(audited).alias("places"),
        )
        .where(F.col("places") > 0)
        .drop("places")
    )


def _append_records(
    records: DataFrame, lines: DataFrame, audit_path: str, rules_path: str | None
) -> None:
    """Append records to the audit table, adding ``mapped_fields`` if ``rules_path`` is set."""
    spark = records.sparkSession
    if rules_path:
        records = with_mapped_fields(
            records, lines, read_field_rules(spark, rules_path)
        )
    if not isinstance(audit_path, Table):
        tables.append(records, audit_path, tables.AUDIT_LAYOUT)
        return
    if spark.catalog.tableExists(audit_path):
        tables.add_missing_columns(spark, audit_path, records.schema)
    tables.append(records, audit_path, tables.AUDIT_BY_WEEK_LAYOUT)


def _extend_index(unindexed: DataFrame, state_path: str, watermark: datetime) -> None:
    """Index the locations at or before the watermark, so that later loads do not rescan them."""
    watermark_ts = F.to_timestamp_ntz(F.lit(str(watermark)))
    new_entries = unindexed.where(F.col("first_scan") <= watermark_ts).select(
        schemas.SESSION_DAYS.names
    )
    if not new_entries.isEmpty():
        tables.append(new_entries, f"{state_path}/{INDEX}", INDEX_LAYOUT)
        index_watermark = unindexed.agg(
            watermark_ts.alias("reach"), F.max("written").alias("written")
        )
        index_watermark.write.parquet(f"{state_path}/{INDEX_REACH}", mode="append")


def _advance_watermark(
    spark: SparkSession, state_path: str, watermark: datetime, moment: datetime
) -> datetime:
    """Commit ``moment``, truncated to seconds, if it is later; return the resulting watermark."""
    moment = moment.replace(microsecond=0)
    if moment <= watermark:
        return watermark
    ensure_leases_held()
    entry = spark.range(1, numPartitions=1).select(
        F.lit(AUDIT_WATERMARK_KEY).alias("system_type"),
        F.lit(str(moment)).alias("last_run"),
        F.current_timestamp().alias("stored_at"),
    )
    entry.write.parquet(f"{state_path}/watermarks", mode="append")
    return moment


# Loads that run on copies of a dataset's audit table and watermarks


def audit_load_batch(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Load one batch of the oldest pending sessions; return their outcomes and stored values."""
    # Fail fast on a malformed watermark, before anything is copied.
    audit_watermark(spark, f"{data_dir}/run_watermarks.parquet")
    audit = spark.read.schema(schemas.AUDIT).parquet(
        f"{data_dir}/audit_records.parquet"
    )
    watermarks = spark.read.parquet(f"{data_dir}/run_watermarks.parquet")
    work_dir = new_work_folder(spark, "loader")
    audit.write.parquet(f"{work_dir}/audit")
    watermarks.write.parquet(f"{work_dir}/state/watermarks")

    results_path = f"{data_dir}/logscan_results.parquet"
    outcomes = load_batch(
        spark, results_path, f"{work_dir}/audit", f"{work_dir}/state", batch_size
    )
    stored = spark.read.schema(schemas.AUDIT).parquet(f"{work_dir}/audit")
    return outcomes.join(stored, "logscan_id", "left").select(
        "logscan_id",
        "outcome",
        "task_name",
        "run_status",
        "error_message",
        "target_success_rowcnt",
        "new_watermark",
    )


def audit_catch_up(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Process the entire backlog and return the resulting audit table."""
    audit = spark.read.schema(schemas.AUDIT).parquet(
        f"{data_dir}/audit_records.parquet"
    )
    watermarks = spark.read.parquet(f"{data_dir}/run_watermarks.parquet")
    work_dir = new_work_folder(spark, "loader")
    audit.write.parquet(f"{work_dir}/audit")
    watermarks.write.parquet(f"{work_dir}/state/watermarks")

    results_path = f"{data_dir}/logscan_results.parquet"
    catch_up(spark, results_path, f"{work_dir}/audit", f"{work_dir}/state", batch_size)
    return spark.read.schema(schemas.AUDIT).parquet(f"{work_dir}/audit")


# Audit completeness checks


def pending_sessions(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return the pending sessions, ranked oldest first, with their new and total row counts."""
    watermark = audit_watermark(spark, f"{data_dir}/run_watermarks.parquet")
    lines = spark.read.schema(schemas.RESULTS).parquet(
        f"{data_dir}/logscan_results.parquet"
    )

    is_new = F.col("scan_timestamp") > F.to_timestamp_ntz(F.lit(str(watermark)))
    pending = (
        lines.groupBy(F.col("id").alias("logscan_id"))
        .agg(
            F.max("scan_timestamp").alias("newest_scan"),
            F.count_if(is_new).alias("new_rows"),
            F.count("*").alias("total_rows"),
        )
        .where(F.col("new_rows") > 0)
    )
    queue = with_running_values(
        pending, [], ["newest_scan", "logscan_id"], sums={"queue_position": F.lit(1)}
    )
    return queue.withColumn("batch_no", F.ceil(F.col("queue_position") / batch_size))


def audit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each session as blank, audited, pending or missed (skipped by the watermark)."""
    watermark = audit_watermark(spark, f"{data_dir}/run_watermarks.parquet")
    lines = spark.read.schema(schemas.RESULTS).parquet(
        f"{data_dir}/logscan_results.parquet"
    )
    audit = spark.read.schema(schemas.AUDIT).parquet(
        f"{data_dir}/audit_records.parquet"
    )

    lines = lines.withColumn("part", F.floor(F.col("line_number") / PART_LINES))
    audited_parts = (
        lines.select("id", "part")
        .distinct()
        .join(audit.select(F.col("logscan_id").alias("id"), "lastupdated"), "id")
    )
    distinct_rows = lines.groupBy("id", "part", "line_number", "scan_timestamp").agg(
        F.count("*").alias("copies"),
        F.count_if(has_content()).alias("filled"),
    )
    # The join partitions by (id, part), so distinct line numbers can be counted within each task.
    is_after_audit = F.col("scan_timestamp") > F.col("lastupdated")
    sessions = (
        distinct_rows.join(audited_parts, ["id", "part"], "left")
        .groupBy("id", "part")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum("filled").alias("filled_rows"),
            F.count_distinct("line_number").alias("line_count"),
            F.max("scan_timestamp").alias("newest_scan"),
            F.sum(F.col("copies") * is_after_audit.cast("int")).alias(
                "rows_after_audit"
            ),
        )
        .groupBy("id")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("filled_rows").alias("filled_rows"),
            F.sum("line_count").alias("line_count"),
            F.max("newest_scan").alias("newest_scan"),
            F.sum("rows_after_audit").alias("rows_after_audit"),
        )
    )

    coverage_status = (
        F.when(F.col("filled_rows") == 0, "blank")
        .when(F.col("rows_after_audit").isNotNull(), "audited")
        .when(
            F.col("newest_scan") > F.to_timestamp_ntz(F.lit(str(watermark))), "pending"
        )
        .otherwise("missed")
    )
    return sessions.select(
        F.col("id").alias("logscan_id"),
        "row_count",
        (F.col("row_count") - F.col("line_count")).alias("repeated_rows"),
        (F.col("row_count") - F.col("filled_rows")).alias("blank_rows"),
        coverage_status.alias("verdict"),
        "rows_after_audit",
    )
