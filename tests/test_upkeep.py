"""Test table maintenance jobs for catalog visibility, idempotency and crash recovery."""

import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from runledger import schemas
from runledger.plans.alerts import append_failure_alerts
from runledger.plans.audit_loader import catch_up, scan_and_audit
from runledger.plans.audit_upkeep import (
    backfill_keywords,
    merge_records,
    deploy_field_rules,
)
from runledger.plans.publishing import refresh_reports
from runledger.plans.results_upkeep import (
    archive_lines,
    deduplicate_lines,
    maintain_tables,
)
from runledger.plans.run_reports import daily_run_summary, task_scorecard
from runledger.sources import tables
from runledger.sources.storage import Table
from tests.support import audit_model
from tests.support.builders import (
    START,
    new_name,
    make_audit_row,
    fail_on_alter_table,
    make_result_row,
    write_config,
    write_log,
)
from tests.support.tables import assert_same_rows, make_df, collect_rows

STATISTICS_LINE = "target load summary table: [t] output rows [5] [5] [5] [0]"


def day(offset):
    return START + timedelta(days=offset)


def make_results_table(spark, lines):
    return tables.copy_to_new_table(
        make_df(spark, lines, schemas.RESULTS), "results", tables.RESULTS_BY_DAY_LAYOUT
    )


def make_audit_table(spark, records, layout=tables.AUDIT_BY_WEEK_LAYOUT):
    return tables.copy_to_new_table(
        make_df(spark, records, schemas.AUDIT), "audit", layout
    )


def list_table_files(spark, *table_names):
    return {file for name in table_names for file in spark.table(name).inputFiles()}


def read_audit_column(spark, audit_table, column):
    return sorted(
        map(tuple, spark.table(audit_table).select("logscan_id", column).collect())
    )


def test_removes_duplicates_from_catalog_table(spark, awkward_data, as_if_large):
    lines = [*awkward_data.logscan_results, make_result_row("calm", 1, "x", day(-400))]
    results_table = make_results_table(
        spark, [*lines, make_result_row("calm", 1, "x", day(400))]
    )
    unaffected_files = {
        file
        for file in list_table_files(spark, results_table)
        if f"{day(-400):%F}" in file
    }

    deduplicate_lines(spark, results_table)
    assert_same_rows(
        spark.table(results_table).drop("scan_day"),
        audit_model.get_earliest_lines(lines),
    )
    files = list_table_files(spark, results_table)
    deduplicate_lines(spark, results_table)
    assert unaffected_files and unaffected_files < files == list_table_files(
        spark, results_table
    )


def test_resumed_archiving_adds_no_duplicates_and_is_idempotent(spark, tmp_path):
    lines = [make_result_row("a", 1, "x")] * 3 + [make_result_row("b", 1, "x")]
    results_table = make_results_table(spark, lines)
    audit_table = make_audit_table(spark, [make_audit_row("a")])
    archive_table = make_results_table(spark, lines[:1])

    report_df = archive_lines(
        spark, results_table, audit_table, archive_table, str(day(1))
    )
    assert sorted(report_df.collect()) == [
        ("a", START, "archived", 0, 3),
        ("b", START, "unaudited", 1, 0),
    ]
    assert_same_rows(spark.table(results_table).drop("scan_day"), lines[3:])

    files = list_table_files(spark, results_table, archive_table)
    archive_lines(spark, results_table, audit_table, archive_table, str(day(1)))
    assert list_table_files(spark, results_table, archive_table) == files


@pytest.mark.parametrize("switch", [2, 4])
def test_resumed_maintenance_matches_uninterrupted_run(spark, switch):
    # ALTER TABLE call 1 deduplicates, 2 merges, and 3 and 4 each remove the session from one day.
    old_lines = [
        make_result_row("old", number, STATISTICS_LINE, day(number))
        for number in (1, 2)
    ]
    new_lines = [make_result_row("new", 1, "fatal", day(9))]
    results_table = make_results_table(
        spark, [*old_lines, *new_lines, {**old_lines[0], "scan_timestamp": day(9)}]
    )
    audit_table = make_audit_table(spark, [make_audit_row("old", task_name="kept")])
    archive_table = new_name("archive")

    with fail_on_alter_table(switch), pytest.raises(InterruptedError):
        maintain_tables(spark, results_table, audit_table, archive_table, str(day(5)))
    assert (
        spark.table(results_table).where("id = 'old'").count() == {2: 2, 4: 1}[switch]
    )

    report_df = maintain_tables(
        spark, results_table, audit_table, archive_table, str(day(5))
    )
    count_columns = ["target_success_rowcnt", "live_rows", "archived_rows"]
    assert sorted(
        report_df.select("logscan_id", "task_name", *count_columns).collect()
    ) == [("new", None, 0, 1, 0), ("old", "kept", 10, 0, 2)]
    assert_same_rows(
        spark.table(archive_table).select(schemas.RESULTS.names), old_lines
    )


def test_merge_rewrites_one_partition_keeps_extra_columns_and_alerts_once(
    spark, tmp_path
):
    records = [
        make_audit_row("a", task_name="known"),
        make_audit_row("long ago", failed=True, lastupdated=day(-30)),
    ]
    history_df = make_df(spark, records, schemas.AUDIT).withColumn(
        "ticket", F.lit("OPS-1")
    )
    audit_table = tables.copy_to_new_table(
        history_df, "audit", tables.AUDIT_BY_WEEK_LAYOUT
    )
    append_failure_alerts(spark, audit_table, f"{tmp_path}/alerts")
    files_before = list_table_files(spark, audit_table)

    lines_df = make_df(
        spark,
        [make_result_row("a", 1, "fatal"), make_result_row("b", 1, "x")],
        schemas.RESULTS,
    )
    assert sorted(merge_records(lines_df, audit_table).collect()) == [
        ("a", "updated"),
        ("b", "inserted"),
    ]
    assert read_audit_column(spark, audit_table, "ticket") == [
        ("a", "OPS-1"),
        ("b", None),
        ("long ago", "OPS-1"),
    ]
    files_after = list_table_files(spark, audit_table)
    assert len(files_after & files_before) == 1
    assert (
        merge_records(lines_df, audit_table).isEmpty()
        and list_table_files(spark, audit_table) == files_after
    )

    for _ in range(2):
        append_failure_alerts(spark, audit_table, f"{tmp_path}/alerts")
    alerts_df = spark.read.parquet(f"{tmp_path}/alerts").select(
        "logscan_id", "task_name"
    )
    assert sorted(alerts_df.collect()) == [("a", "known"), ("long ago", None)]


def test_backfill_stores_failure_and_alerts_once(spark, tmp_path):
    def write_keyword_config(keywords):
        system = {
            "system_type": "A",
            "key_words": keywords,
            "log_file_path": f"{tmp_path}/logs",
        }
        return write_config(tmp_path / "config.json", [system])

    write_log(tmp_path, "logs/bad.log", "task name: bad\naborted")
    write_log(tmp_path, "logs/good.log", "task name: good")
    results_path = f"{tmp_path}/results"
    audit_table = new_name("audit")
    alerts_table = new_name("alerts")
    scan_and_audit(
        spark,
        write_keyword_config("task"),
        f"{tmp_path}/state",
        results_path,
        audit_table,
    )

    def run_backfill():
        return backfill_keywords(
            spark,
            write_keyword_config("task,aborted"),
            results_path,
            audit_table,
            alerts_path=alerts_table,
        )

    with fail_on_alter_table(1), pytest.raises(InterruptedError):
        run_backfill()
    assert run_backfill().select("task_name", "old_status").collect() == [
        ("bad", "Success")
    ]
    statuses_df = spark.table(audit_table).select("task_name", "run_status")
    assert sorted(statuses_df.collect()) == [("bad", "Failed"), ("good", "Success")]

    files = list_table_files(spark, audit_table, alerts_table)
    assert (
        run_backfill().isEmpty()
        and list_table_files(spark, audit_table, alerts_table) == files
    )
    assert spark.table(alerts_table).select("task_name").collect() == [("bad",)]
    assert spark.read.parquet(results_path).count() == 3


def test_deploy_field_rules_updates_existing_records(spark, tmp_path):
    def write_rules(*field_names):
        rules = [
            {
                "rule_id": rule_id,
                "field_name": name,
                "field_regex": rf"{name}=(\w+)",
                "keep_all": False,
            }
            for rule_id, name in enumerate(field_names)
        ]
        (tmp_path / "rules.json").write_text(json.dumps(rules))
        return f"{tmp_path}/rules.json"

    lines = [
        make_result_row("old", 1, "host=a code=1"),
        make_result_row("new", 1, "host=b"),
    ]
    results_table = make_results_table(spark, lines)
    state_path = f"{tmp_path}/state"
    audit_table = make_audit_table(
        spark, [make_audit_row("old"), make_audit_row("gone")], tables.AUDIT_LAYOUT
    )
    original_rows = collect_rows(spark.table(audit_table))

    catch_up(
        spark, results_table, audit_table, state_path, rules_path=write_rules("host")
    )
    expected_fields = [("gone", None), ("new", '{"host": ["b"]}'), ("old", None)]
    assert read_audit_column(spark, audit_table, "mapped_fields") == expected_fields

    deploy_field_rules(
        spark, results_table, audit_table, state_path, write_rules("code")
    )
    expected_fields = [("gone", None), ("new", "{}"), ("old", '{"code": ["1"]}')]
    assert read_audit_column(spark, audit_table, "mapped_fields") == expected_fields
    assert_same_rows(
        original_rows, spark.table(audit_table).where("logscan_id <> 'new'")
    )

    files = list_table_files(spark, audit_table)
    deploy_field_rules(
        spark, results_table, audit_table, state_path, write_rules("code")
    )
    with pytest.raises(ValueError, match="invalid pattern"):
        deploy_field_rules(
            spark, results_table, audit_table, state_path, write_rules("*")
        )
    assert list_table_files(spark, audit_table) == files


def test_refreshed_reports_reflect_audit_corrections(spark):
    audit_table = make_audit_table(
        spark,
        [
            make_audit_row("a", task_name="wrong"),
            make_audit_row("b", task_name="right"),
        ],
    )
    scorecard_table = new_name("board")
    daily_table = Table(f"default.{new_name('days')}")
    reports = {scorecard_table: task_scorecard, daily_table: daily_run_summary}
    assert refresh_reports(spark, audit_table, reports) == [
        scorecard_table,
        daily_table,
    ]
    assert refresh_reports(spark, audit_table, reports) == []

    correction = make_result_row("a", 1, "task name: right", system_type=None)
    merge_records(make_df(spark, [correction], schemas.RESULTS), audit_table)
    assert refresh_reports(spark, Table(f"default.{audit_table}"), reports) == [
        scorecard_table
    ]
    assert spark.table(scorecard_table).select(
        "task_name", "runs", "rejected_rows"
    ).collect() == [("right", 2, 0)]
    with pytest.raises(ValueError, match="place of the audit table"):
        refresh_reports(
            spark, audit_table, {Table(f"default.{audit_table}"): task_scorecard}
        )
