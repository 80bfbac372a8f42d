"""Test the audit queries against a plain Python reference model."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from runledger.catalog import load_duckdb_sql
from runledger.plans import audit, audit_loader, audit_upkeep
from tests.support import audit_model as model
from tests.support.scan_model import watermarks_to_dict
from tests.support.tables import assert_same_rows, group_rows, collect_rows


def get_pending_sessions(dataset):
    watermark = datetime.fromisoformat(
        watermarks_to_dict(dataset.run_watermarks)["__audit__"].strip()
    )
    pending = [
        s
        for s in model.build_sessions(dataset.logscan_results)
        if s.newest_scan > watermark
    ]
    return sorted(pending, key=lambda session: (session.newest_scan, session.id))


def index_by_id(records):
    return {record["logscan_id"]: record for record in records}


def test_audit_records(spark, dataset):
    expected = model.audit_records(dataset.logscan_results)
    assert_same_rows(
        audit.audit_sessions(spark, dataset.path), expected, ignore=["lastupdated"]
    )


@pytest.mark.parametrize(
    "query",
    [
        audit.session_identity,
        audit.session_times,
        audit.session_status,
        audit.session_row_counts,
    ],
)
def test_one_row_per_session(spark, dataset, query):
    expected = [
        session.record for session in model.build_sessions(dataset.logscan_results)
    ]
    assert_same_rows(query(spark, dataset.path), expected)


@pytest.mark.parametrize(
    ("query", "kind"),
    [(audit.session_errors, "errors"), (audit.session_warnings, "warnings")],
)
def test_messages(spark, dataset, query, kind):
    expected = [
        {"logscan_id": session.id, "message": message, "first_line": line}
        for session in model.build_sessions(dataset.logscan_results)
        for message, line in getattr(session, kind).items()
    ]
    assert_same_rows(query(spark, dataset.path), expected)


def test_sources_and_targets(spark, dataset):
    expected = [
        {"logscan_id": session.id, "side": side, "table_name": name}
        for session in model.build_sessions(dataset.logscan_results)
        for side in ("source", "target")
        for name in session.tables(side)
    ]
    assert_same_rows(audit.session_sources_targets(spark, dataset.path), expected)


def test_statistics_lines(spark, dataset):
    expected = [
        line
        for s in model.build_sessions(dataset.logscan_results)
        for line in s.statistics
    ]
    assert_same_rows(audit.load_stat_lines(spark, dataset.path), expected)


def test_structured_records(spark, dataset):
    records = [
        record
        for s in model.build_sessions(dataset.logscan_results)
        for record in s.records
    ]
    assert_same_rows(
        audit.structured_records(spark, dataset.path), model.distinct(records)
    )


def test_error_lines(spark, dataset):
    expected = [
        {**row, "logscan_id": row["id"], "is_error": model.is_error(row)}
        for row in model.distinct(dataset.logscan_results)
        if model.row_matches(model.ERROR_PATTERN, row)
    ]
    assert_same_rows(audit.error_lines(spark, dataset.path), expected)


def test_first_error_context(spark, dataset):
    expected = []
    for session in model.build_sessions(dataset.logscan_results):
        deduped_rows = [
            group[0] for group in group_rows(session.flat_rows, "line_number").values()
        ]
        error_indices = [
            index for index, row in enumerate(deduped_rows) if model.is_error(row)
        ]
        if error_indices and session.record["run_status"] == "Failed":
            expected += [
                {**row, "logscan_id": session.id, "distance": distance}
                for distance, row in enumerate(deduped_rows, -error_indices[0])
                if abs(distance) <= 3
            ]
    assert_same_rows(audit.first_error_context(spark, dataset.path), expected)


def test_mapped_fields(spark, dataset):
    rules = sorted(dataset.field_mappings, key=lambda rule: rule["rule_id"])

    def rule_applies(rule, row):
        rule_system = rule["system_type"]
        return (
            rule_system is None
            or rule_system.upper() == (row["system_type"] or "").upper()
        )

    candidates = [
        {
            **rule,
            "logscan_id": session.id,
            "field_value": value,
            "first_line": row["line_number"],
        }
        for session in model.build_sessions(dataset.logscan_results)
        for row in session.rows
        for rule in rules
        for value in model.extract_captures(
            [rule["field_regex"]], model.text_of(row).lower()
        )
        if value and rule_applies(rule, row)
    ]
    selected = [
        candidate
        for (*_, keep_all), group in group_rows(
            candidates, "logscan_id", "field_name", "keep_all"
        ).items()
        for candidate in (group if keep_all else group[:1])
    ]
    expected = [
        min(group, key=lambda candidate: candidate["first_line"])
        for group in group_rows(
            selected, "logscan_id", "field_name", "field_value"
        ).values()
    ]
    assert_same_rows(audit.mapped_session_fields(spark, dataset.path), expected)


def test_load_single_batch(spark, dataset):
    stored = index_by_id(dataset.audit_records)
    batch = get_pending_sessions(dataset)[:100]
    watermark = max(session.newest_scan for session in batch if session.has_content)
    expected = []
    for session in batch:
        outcome = "already_audited" if session.id in stored else "inserted"
        record = session.record
        if not session.has_content:
            outcome, record = "blank", dict.fromkeys(record)
        report = {
            "logscan_id": session.id,
            "outcome": outcome,
            "new_watermark": f"{watermark:%F %T}",
        }
        expected.append({**stored.get(session.id, record), **report})
    assert_same_rows(audit_loader.audit_load_batch(spark, dataset.path), expected)


def test_catch_up(spark, dataset):
    new_records = [
        session.record
        for session in get_pending_sessions(dataset)
        if session.has_content
    ]
    expected = list(
        (index_by_id(new_records) | index_by_id(dataset.audit_records)).values()
    )
    audit_df = audit_loader.audit_catch_up(spark, dataset.path)
    assert_same_rows(audit_df, expected, ignore=["lastupdated"])


def test_merge_preserves_populated_values(spark, dataset):
    expected = model.merged_records(dataset.audit_records, dataset.logscan_results)
    merged_df = audit_upkeep.audit_merge_keep_filled(spark, dataset.path)
    assert_same_rows(merged_df, expected, ignore=["lastupdated"])
    duckdb_rows = dataset.sql(
        load_duckdb_sql(audit_upkeep.merge_records, "merged_records")
    )
    assert_same_rows(merged_df, duckdb_rows, ignore=["lastupdated"])
    unchanged = [record for record in expected if record["merge_action"] == "unchanged"]
    assert_same_rows(merged_df.where(F.col("merge_action") == "unchanged"), unchanged)


def test_stale_fields(spark, dataset):
    stored = index_by_id(dataset.audit_records)
    expected = [
        {**fresh, "field": name, "stored_value": value, "fresh_value": fresh[name]}
        | {"would_merge": fresh[name] not in (None, 0, "", "NA", "[]", "{}")}
        for fresh in model.audit_records(dataset.logscan_results)
        for name, value in stored.get(fresh["logscan_id"], {}).items()
        if fresh.get(name, value) != value
    ]
    stale = collect_rows(audit_upkeep.stale_audit_fields(spark, dataset.path))
    assert_same_rows(stale, expected, ignore=["stored_value", "fresh_value"])
    assert_same_rows(
        *(group_rows(rows, "field")["source_name"] for rows in (stale, expected))
    )
