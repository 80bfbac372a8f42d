"""Maintenance jobs for the live audit table: upserts, keyword backfills and field rule deployment.

The loader is insert-only. These jobs update records in place, under the same table name, so the
loader, reports and alerts all see the change. Each job computes the changed records and writes
only those. The jobs are idempotent and can safely be rerun after an interruption.
Custom columns added to the audit table keep their values.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from runledger import schemas
from runledger.plans.alerts import append_failure_alerts
from runledger.plans.audit import (
    PART_LINES,
    ROW_TOTALS,
    audit_records,
    line_readings,
    read_field_rules,
    stored_readings,
    with_mapped_fields,
)
from runledger.plans.audit_loader import audit_watermark, catch_up, loader_turn
from runledger.plans.scan import (
    append_missing_lines,
    extract_matched_lines,
    join_logs_to_systems,
    read_results_since,
    session_id,
)
from runledger.sources import tables
from runledger.sources.folders import list_folders
from runledger.sources.leases import exclusive
from runledger.sources.lookups import KeyLookup
from runledger.sources.settings import TIMESTAMP_FORMAT, read_systems
from runledger.sources.storage import (
    Table,
    materialize,
    read_or_empty,
    scratch_folder,
    new_work_folder,
)
from runledger.sources.tables import Dataset, read_table

# Placeholder strings that represent a missing value in an audit record.
BLANK_VALUES = ("", schemas.NOT_AVAILABLE, "[]", "{}")

VALUE_COLUMNS = [
    name for name in schemas.AUDIT.names if name not in ("logscan_id", "lastupdated")
]


# Upserting recomputed records


def merge_records(
    lines: DataFrame, audit: Table, written_at: str | None = None
) -> DataFrame:
    """Upsert a recomputed record per session in ``lines``, never overwriting a value with a blank.

    Changed records get ``written_at`` (default: the current time) as their ``lastupdated``. Returns
    the ``logscan_id`` and ``merge_action`` of each ``inserted`` or ``updated`` record.
    """
    spark = lines.sparkSession
    tables.require_rewritable(spark, audit)
    updated_at = written_at and datetime.strptime(written_at, TIMESTAMP_FORMAT)
    actions_path = new_work_folder(spark, "merge-actions")

    with exclusive(spark, audit), scratch_folder(spark, "merge"):
        parsed_lines = stored_readings(line_readings(lines))
        recomputed = audit_records(parsed_lines)
        if updated_at:
            recomputed = recomputed.withColumn(
                "lastupdated", F.to_timestamp_ntz(F.lit(str(updated_at)))
            )
        stored = read_or_empty(spark, audit, schemas.AUDIT)
        stored = KeyLookup(parsed_lines.select("id")).narrow(stored, "logscan_id")
        custom_columns = stored.drop(*schemas.AUDIT.names).columns
        stored = stored.select(
            "logscan_id", F.struct(*VALUE_COLUMNS).alias("stored"), *custom_columns
        )

        old_values = F.col("stored")
        is_new = F.col("stored").isNull()
        merged_values = [
            F.when(is_new | _is_populated(name), F.col(name))
            .otherwise(old_values[name])
            .alias(name)
            for name in VALUE_COLUMNS
        ]
        changes = materialize(
            recomputed.join(stored, "logscan_id", "left")
            .withColumn("merged", F.struct(*merged_values))
            .where(~F.col("merged").eqNullSafe(old_values))
            .withColumn("merge_action", F.when(is_new, "inserted").otherwise("updated"))
            .select(
                "logscan_id", "merged.*", "lastupdated", *custom_columns, "merge_action"
            ),
            "changed-records",
        )
        tables.upsert(changes.drop("merge_action"), audit, tables.AUDIT_BY_WEEK_LAYOUT)
        changes.select("logscan_id", "merge_action").write.parquet(actions_path)
    return spark.read.parquet(actions_path)


def with_merge_actions(
    spark: SparkSession, audit: Table, actions: DataFrame
) -> DataFrame:
    """Return the full audit table with each record's ``merge_action``."""
    records = read_or_empty(spark, audit, schemas.AUDIT).select(schemas.AUDIT.names)
    return records.join(actions, "logscan_id", "left").fillna(
        {"merge_action": "unchanged"}
    )


def audit_merge_keep_filled(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Run the merge on a copy of a dataset's audit table and return the merged copy."""
    existing_records = read_table(spark, data_dir, "audit_records")
    audit = tables.copy_to_new_table(
        existing_records, "audit", tables.AUDIT_BY_WEEK_LAYOUT
    )
    actions = merge_records(read_table(spark, data_dir, "logscan_results"), audit)
    return with_merge_actions(spark, audit, actions)


def _is_populated(name: str) -> Column:
    """Return whether an audit column is non-blank and may therefore overwrite a stored value."""
    value = F.col(name)
    if name in ROW_TOTALS:
        return value.isNotNull() & (value != 0)
    if schemas.AUDIT[name].dataType == StringType():
        return value.isNotNull() & ~value.isin(*BLANK_VALUES)
    return value.isNotNull()


def stale_audit_fields(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return one row per audited session and ``field`` whose stored and recomputed values differ.

    ``would_merge`` is false where the recomputed value is blank, as a merge keeps the stored one.
    """
    lines = read_table(spark, data_dir, "logscan_results")
    audit = read_table(spark, data_dir, "audit_records")
    recomputed = _recompute_audit_records(lines, audit)

    string_values = F.array(*(F.col(name).cast("string") for name in VALUE_COLUMNS))
    would_merge = F.array(*map(_is_populated, VALUE_COLUMNS)).alias("would_merge")
    field_names = F.lit(VALUE_COLUMNS).alias("field")
    fields = F.arrays_zip(field_names, "stored_value", "fresh_value", "would_merge")
    return (
        audit.select("logscan_id", string_values.alias("stored_value"))
        .join(
            recomputed.select(
                "logscan_id", string_values.alias("fresh_value"), would_merge
            ),
            "logscan_id",
        )
        .select("logscan_id", F.inline(fields))
        .where(~F.col("stored_value").eqNullSafe(F.col("fresh_value")))
    )


def filter_lines_by_sessions(lines: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each ``logscan_id``'s lines. Few reach the join, which uses ``part`` to avoid skew."""
    session_lookup = KeyLookup(sessions.select(F.col("logscan_id").alias("id")))
    lines = lines.withColumn("part", F.floor(F.col("line_number") / PART_LINES))
    parts = materialize(
        session_lookup.find(lines.select("id", "part").distinct()), "session-parts"
    )
    return KeyLookup(parts).split(lines)[0].drop("part")


def _recompute_audit_records(lines: DataFrame, sessions: DataFrame) -> DataFrame:
    """Recompute the audit records of the given sessions, filtering their lines before parsing."""
    return audit_records(
        stored_readings(line_readings(filter_lines_by_sessions(lines, sessions)))
    )


# Keyword backfills and field rule deployment


def backfill_keywords(
    spark: SparkSession,
    config_path: str,
    results_path: str,
    audit: Table,
    *,
    alerts_path: str | None = None,
    rules_path: str | None = None,
    log_root: str = ".",
    file_times_path: str | None = None,
    errors: str = "replace",
) -> DataFrame:
    """Backfill flat-file lines that match new keywords, and replace their sessions' audit records.

    All flat files are rescanned, and no watermark is read or advanced. Alerts for newly detected
    failures are appended to ``alerts_path``. If ``rules_path`` is set, mapped fields are recomputed
    too. Returns the new records with their ``added_lines`` and ``old_status``.

    Records older than their session's latest line are also replaced, so a rerun completes a
    backfill that was interrupted between its two writes.
    """
    tables.require_rewritable(spark, audit)
    systems = read_systems(spark, config_path)
    folders = sorted({system.folder for system in systems})
    affected_sessions_path = new_work_folder(spark, "grown-sessions")

    alert_paths = [alerts_path] if alerts_path else []
    with exclusive(spark, results_path, audit, *alert_paths), scratch_folder(
        spark, "backfill"
    ):
        listing, _ = list_folders(spark, log_root, folders, file_times_path)
        logs = join_logs_to_systems(listing, systems).where(~F.col("is_csv"))
        logs = logs.withColumn("id", session_id())
        min_modified_at = logs.agg(F.min("modified_at")).first()[0] or datetime.max
        lines, _ = extract_matched_lines(logs, systems, errors)
        counts = append_missing_lines(
            lines, logs, min_modified_at, results_path, datetime.now(UTC)
        )

        stored = read_or_empty(spark, audit, schemas.AUDIT)
        custom_columns = stored.drop(*schemas.AUDIT.names).columns
        (
            counts.withColumnsRenamed(
                {"id": "logscan_id", "stored_lines": "added_lines"}
            )
            .join(
                stored.withColumnRenamed("run_status", "old_status"),
                "logscan_id",
                "left",
            )
            .where(
                F.col("lastupdated").isNull()
                | (F.col("newest_scan") > F.col("lastupdated"))
            )
            .select("logscan_id", "added_lines", "old_status", *custom_columns)
            .write.parquet(affected_sessions_path)
        )
        affected_sessions = spark.read.parquet(affected_sessions_path)

        results = read_results_since(spark, results_path, min_modified_at)
        custom_values = affected_sessions.select("logscan_id", *custom_columns)
        recomputed = _recompute_audit_records(results, affected_sessions).join(
            custom_values, "logscan_id"
        )
        if rules_path:
            rules = read_field_rules(spark, rules_path)
            session_lines = filter_lines_by_sessions(results, affected_sessions)
            recomputed = with_mapped_fields(
                recomputed.drop("mapped_fields"), session_lines, rules
            )
        tables.upsert(
            materialize(recomputed, "renewed-records"),
            audit,
            tables.AUDIT_BY_WEEK_LAYOUT,
        )
        if alerts_path:
            append_failure_alerts(spark, audit, alerts_path)

    records = read_or_empty(spark, audit, schemas.AUDIT).select(schemas.AUDIT.names)
    return records.join(
        affected_sessions.select("logscan_id", "added_lines", "old_status"),
        "logscan_id",
    )


def deploy_field_rules(
    spark: SparkSession,
    results_path: str,
    audit: Table,
    state_path: str,
    rules_path: str,
) -> None:
    """Apply a field rules file to both stored records and pending sessions.

    Adds the ``mapped_fields`` column if it is missing and recomputes it for every record whose
    session still has lines; no other column changes. A record without lines keeps its current
    value, which is null if it was never set. The backlog is then loaded with the same rules.
    """
    tables.require_rewritable(spark, audit)
    with loader_turn(spark, results_path, audit, state_path):
        # Fail fast on a malformed watermark or rule, before anything is modified.
        audit_watermark(spark, f"{state_path}/watermarks")
        if spark.catalog.tableExists(audit):
            results = read_or_empty(spark, results_path, schemas.RESULTS)
            audit_lookup = KeyLookup(
                read_or_empty(spark, audit, schemas.AUDIT).select("logscan_id")
            )
            sessions = audit_lookup.find(
                results.select(F.col("id").alias("logscan_id")).distinct()
            )
            sessions = materialize(sessions, "audited-sessions")
            session_lookup = KeyLookup(sessions)
            lines = session_lookup.narrow(results, "id")
            mapped_fields = with_mapped_fields(
                sessions, lines, read_field_rules(spark, rules_path)
            )

            tables.add_missing_columns(spark, audit, schemas.MAPPED_AUDIT)
            changes = (
                session_lookup.narrow(spark.table(audit))
                .withColumnRenamed("mapped_fields", "earlier_fields")
                .join(mapped_fields, "logscan_id")
                .where(~F.col("mapped_fields").eqNullSafe(F.col("earlier_fields")))
                .drop("earlier_fields")
            )
            tables.upsert(
                materialize(changes, "changed-records"),
                audit,
                tables.AUDIT_BY_WEEK_LAYOUT,
            )
        catch_up(spark, results_path, audit, state_path, rules_path=rules_path)
