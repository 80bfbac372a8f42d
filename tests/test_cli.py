"""End-to-end CLI tests, from log directories to reports."""

import json
from random import Random

from runledger.cli import main
from runledger.plans.run_reports import export_audit_report
from runledger.sources.settings import read_current_watermarks
from tests.support.builders import new_name, make_audit_row, write_config, write_log
from tests.support.tables import Dataset, collect_rows

# Synthetic log of a single load.
LOAD_LOG = """\
2025-05-05 10:00:00.000 Run ID: 042
2025-05-05 10:00:01.000 Task Name: m_load
==== error recap ====
Importing Source Definition: SRC_OPT_1.
TARGET LOAD SUMMARY
Table: [tgt]
Output Rows [8], Affected Rows [8], Applied Rows [7], Rejected Rows [1]
<Warning> : slow réader
2025-05-06 11:02:03.999 Session completed
"""


def test_run_and_query_end_to_end(spark, tmp_path, capsys):
    def run_cli(*args, **locations):
        options = [f"--{name}={tmp_path / path}" for name, path in locations.items()]
        main([*map(str, args), *options], spark)
        return capsys.readouterr().out

    write_log(tmp_path, "logs/load.log", LOAD_LOG)
    keywords = "run id,task name,definition:,summary,table:,rows,warning,error,session"
    write_config(
        tmp_path / "config.json",
        [{"system_type": "ETL", "key_words": keywords, "log_file_path": "logs"}],
    )
    (tmp_path / "marks.json").write_text(
        json.dumps({"ETL": "2020-01-01 00:00:00", "OLD": None})
    )
    (tmp_path / "mark.txt").write_text("2020-01-01 00:00:00\n")
    tables = {
        "results": "data/logscan_results.parquet",
        "audit": "data/audit_records.parquet",
    }

    run_cli("adopt", "scan-watermarks", tmp_path / "marks.json", tmp_path / "state")
    run_cli("adopt", "audit-watermark", tmp_path / "mark.txt", tmp_path / "state")
    assert len(read_current_watermarks(spark, f"{tmp_path}/state/watermarks")) == 3

    for expected_count in (8, 0):
        output = run_cli(
            "run",
            f"--log-root={tmp_path}",
            config="config.json",
            state="state",
            **tables,
        )
        assert f"stored lines: {expected_count}" in output
    [record] = collect_rows(spark.read.parquet(str(tmp_path / tables["audit"])))
    assert record.items() >= {
        ("task_run_id", "042"),
        ("task_name", "m_load"),
        ("source_name", '["src"]'),
        ("warnings", json.dumps(["slow réader"])),
        ("total_duration", "1 day, 1:02:03"),
        (
            "target_row_detail",
            '{"tgt": {"output": 8, "affected": 8, "applied": 7, "rejected": 1}}',
        ),
        ("target_success_rowcnt", 7),
        ("error_message", "NA"),
        ("run_status", "Success"),
    }

    assert "unchanged" in run_cli("query", "audit_merge_keep_filled", data="data")
    assert "m_load" in run_cli("query", "task_scorecard", data="data")
    run_cli("query", "compact_results", data="data", output="compacted")
    assert spark.read.parquet(f"{tmp_path}/compacted").count() == 8
    run_cli(
        "query", "frequent_line_shapes", "--set=one_in=4", data="data", output="shapes"
    )
    assert spark.read.parquet(f"{tmp_path}/shapes").isEmpty()
    run_cli("query", "export_audit_report", data="data", output="export")
    assert (
        spark.read.csv(f"{tmp_path}/export", header=True).first()["rows_written"] == "7"
    )
    run_cli("query", "stream_error_rates", data="data", output="live")
    assert spark.read.parquet(f"{tmp_path}/live/rates").count() == 12


def test_watch_and_publish_reports_end_to_end(spark, tmp_path, capsys):
    def run_cli(*args, **options):
        main([*args, *(f"--{name}={value}" for name, value in options.items())], spark)
        return capsys.readouterr().out

    def create_config(keywords):
        system = {
            "system_type": "ETL",
            "key_words": keywords,
            "log_file_path": f"{tmp_path}/logs",
        }
        return write_config(tmp_path / "config.json", [system])

    write_log(tmp_path, "logs/load.log", f"{LOAD_LOG}Job aborted\n")
    live_dir = f"{tmp_path}/live"
    results, audit, archive, scorecard = map(
        new_name, ("results", "audit", "archive", "board")
    )
    run_cli(
        "watch",
        "--once",
        config=create_config("task name"),
        output=live_dir,
        audit=f"table:{audit}",
    )
    run_cli("name", f"{live_dir}/results", results)

    tables = {"results": f"table:{results}", "audit": f"table:{audit}"}
    extended_config = create_config("task name,aborted")
    assert "Failed: 1" in run_cli(
        "backfill", config=extended_config, alerts=f"{live_dir}/alerts", **tables
    )
    assert spark.read.parquet(f"{live_dir}/alerts").select("task_name").collect() == [
        ("m_load",)
    ]

    assert "m_load" in run_cli("query", "task_scorecard", audit=tables["audit"])
    assert scorecard in run_cli(
        "reports", f"task_scorecard={scorecard}", audit=tables["audit"]
    )
    assert spark.table(scorecard).select("task_name", "failed_runs").collect() == [
        ("m_load", 1)
    ]

    archive_options = {"archive": f"table:{archive}", "cutoff": "2999-01-01 00:00:00"}
    assert "unchanged: 1" in run_cli("maintain", **tables, **archive_options)
    assert (spark.table(results).count(), spark.table(archive).count()) == (0, 2)
    assert f"{live_dir}/results/scan_day=" in run_cli("unused", results)


def test_export_round_trips_special_characters(spark, tmp_path):
    rng = Random(2)
    # Generate task names from tokens that a CSV writer or reader might mishandle.
    special_tokens = [*'""\\,\n\r \t\0#\'\ufeff\x85é', "null"]
    task_names = {
        f"r{n}": "".join(rng.choices(special_tokens, k=rng.randint(1, 6)))
        for n in range(3000)
    }
    rows = [
        make_audit_row(logscan_id, task_name=task, errors=[task])
        for logscan_id, task in task_names.items()
    ]
    exported = collect_rows(
        export_audit_report(spark, Dataset.write(tmp_path, audit_records=rows).path)
    )
    for column in ("task_name", "errors"):
        assert {row["logscan_id"]: row[column] for row in exported} == task_names
