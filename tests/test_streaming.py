"""Test streaming jobs with out-of-order input and crashes after a micro-batch is written."""

from collections import Counter
from datetime import timedelta
from itertools import pairwise
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StringType, StructField, StructType

from runledger.sources.storage import ensure_checkpoint_dir
from runledger.sources.tables import get_table_for_path
from runledger.streaming import changelog, ingest, monitors
from runledger.streaming.changelog import (
    read_current_snapshot,
    read_previous_batches,
    get_latest_rows,
    upsert_batch,
)
from tests.support import audit_model, scan_model
from tests.support.builders import (
    START,
    make_audit_row,
    corrupt_parquet_rows,
    fail_on_alter_table,
    fail_on_write,
    make_result_row,
)
from tests.support.tables import (
    TABLE_SCHEMAS,
    assert_same_rows,
    make_df,
    group_rows,
    collect_rows,
)

PAIR_SCHEMA = StructType(
    [StructField("name", StringType()), StructField("value", LongType())]
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to a streaming source table as one Parquet file."""

    def append_rows(table, rows):
        writer = make_df(spark, rows, TABLE_SCHEMAS[table]).coalesce(1).write
        writer.parquet(f"{tmp_path}/data/{table}.parquet", mode="append")

    return append_rows


@pytest.fixture
def replay(spark, tmp_path, settings, deliver):
    """Run a job on each input batch. The last batch fails before its commit and is retried."""
    settings({"spark.sql.shuffle.partitions": "2"})

    def run_batches(job, batches, crash=None, table="logscan_results"):
        for batch_number, batch in enumerate(batches, 1):
            for table_name, rows in (
                batch.items() if isinstance(batch, dict) else [(table, batch)]
            ):
                deliver(table_name, rows)
            if batch_number == len(batches):
                expect_failure = pytest.raises(
                    StreamingQueryException, match="InterruptedError"
                )
                with crash or fail_after_batch_write(), expect_failure:
                    job(spark, f"{tmp_path}/data", f"{tmp_path}/output")
            result = job(spark, f"{tmp_path}/data", f"{tmp_path}/output")
        return result

    return run_batches


def fail_after_batch_write():
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise InterruptedError

        return original_foreach_batch(writer, write_then_fail)

    return mock.patch.object(DataStreamWriter, "foreachBatch", failing_foreach_batch)


def split_in_two(rows):
    return [rows[::2], rows[1::2]]


def sort_lines(rows):
    return sorted(rows, key=lambda row: (row["line_number"], row["scan_timestamp"]))


def test_file_versions_are_scanned_once(deliver, replay, awkward_data):
    files = awkward_data.log_files
    updates = awkward_data.log_file_updates
    deliver("scan_config", awkward_data.scan_config)
    batches = [
        {"log_files": files[:80]},
        {"log_file_updates": updates, "log_files": files[80:]},
    ]
    result = replay(ingest.stream_scan_files, batches)
    unique_files = [
        group[0]
        for group in group_rows(files + updates, "file_path", "modified_at").values()
    ]
    logs = scan_model.select_logs(awkward_data.scan_config, unique_files)
    assert_same_rows(result, scan_model.extract_matched_lines(logs))


@pytest.mark.parametrize("switch", [None, 1])
def test_dedup_keeps_earliest_copy_of_each_line(
    spark, tmp_path, replay, awkward_data, switch
):
    lines = awkward_data.logscan_results
    expected = [
        group[0]
        for group in group_rows(sort_lines(lines), "id", "line_number").values()
    ]
    result = replay(
        ingest.stream_dedup_lines,
        split_in_two(lines),
        switch and fail_on_alter_table(switch),
    )
    assert_same_rows(result, expected)
    catalog_df = spark.table(get_table_for_path("unique_lines", f"{tmp_path}/output"))
    assert_same_rows(catalog_df, expected, ignore=["scan_day"])


def test_catalog_table_is_deduplicated_and_temp_files_are_removed(
    spark, tmp_path, deliver
):
    table = get_table_for_path("unique_lines", f"{tmp_path}/output")

    def ingest_and_read(*lines):
        deliver("logscan_results", list(lines))
        ingest.stream_dedup_lines(spark, f"{tmp_path}/data", f"{tmp_path}/output")
        return spark.table(table).where(F.col("id") == "b").drop("scan_day")

    checkpoint_dir = Path(urlparse(ensure_checkpoint_dir(spark)).path)
    entries_before = set(checkpoint_dir.iterdir())
    ingest_and_read(make_result_row("a", 1, "x"), make_result_row("c", 1, "x"))
    # Corrupt the other sessions' rows so that reading them or rewriting their partition fails.
    (unrelated_file,) = tmp_path.glob("output/**/*.parquet")
    corrupt_parquet_rows(unrelated_file)

    late_rows = [
        make_result_row("b", 1, "x", START + timedelta(days=2)),
        make_result_row("b", 2, "y"),
    ]
    assert_same_rows(ingest_and_read(*late_rows), late_rows)
    earliest_rows = [make_result_row("b", 1, "x"), late_rows[1]]
    assert_same_rows(ingest_and_read(earliest_rows[0]), earliest_rows)
    assert set(checkpoint_dir.iterdir()) == entries_before

    # An in-memory catalog loses the table when its session ends, so the job must recreate it.
    spark.sql(f"DROP TABLE {table}")
    assert_same_rows(ingest_and_read(), earliest_rows)


def timed_error(session, minute):
    return make_result_row(
        session, minute, "error", line_timestamp=START + timedelta(minutes=minute)
    )


def failed_run(task, minute):
    return make_audit_row(
        f"{task}-{minute}",
        START + timedelta(minutes=minute),
        failed=True,
        task_name=task,
    )


@pytest.mark.parametrize(
    ("job", "table", "make_row", "column", "expected"),
    [
        (
            ingest.stream_session_audit,
            "logscan_results",
            timed_error,
            "total_duration",
            "0:01:00",
        ),
        (
            monitors.stream_error_bursts,
            "logscan_results",
            timed_error,
            "error_count",
            2,
        ),
        (monitors.stream_task_board, "audit_records", failed_run, "failures_since", 2),
    ],
)
def test_batch_reads_only_rows_for_its_keys(
    spark, tmp_path, deliver, job, table, make_row, column, expected
):
    deliver(table, [make_row("b", 1)])
    job(spark, f"{tmp_path}/data", f"{tmp_path}/output")
    files = tmp_path.glob("output/*/batch_id=0/*.parquet")
    unrelated_files = {file: file.read_bytes() for file in files}
    assert unrelated_files

    # Corrupt the other key's rows so that any batch reading them fails.
    for file in unrelated_files:
        corrupt_parquet_rows(file)
    for minute in (1, 2):
        deliver(table, [make_row("a", minute)])
        job(spark, f"{tmp_path}/data", f"{tmp_path}/output")

    for file, content in unrelated_files.items():
        file.write_bytes(content)
    first, second = sorted(
        job(spark, f"{tmp_path}/data", f"{tmp_path}/output").collect()
    )
    assert (first[0], first[column], second[0]) == ("a", expected, "b")


@pytest.mark.parametrize(
    ("job", "table", "make_row", "column", "expected"),
    [
        (
            ingest.stream_session_audit,
            "logscan_results",
            timed_error,
            "total_duration",
            "0:04:00",
        ),
        (
            monitors.stream_error_bursts,
            "logscan_results",
            timed_error,
            "error_count",
            5,
        ),
        (monitors.stream_task_board, "audit_records", failed_run, "failures_since", 5),
    ],
)
def test_compacted_batches_are_not_reread(
    spark, tmp_path, monkeypatch, replay, job, table, make_row, column, expected
):
    monkeypatch.setattr(changelog, "COMPACT_AFTER_BATCHES", 2)
    batches = [[make_row("a", minute)] for minute in range(1, 6)]
    replay(job, batches[:3], table=table)

    # Corrupt the compacted batches so that reading anything older than the snapshot fails.
    files = tmp_path.glob("output/*/batch_id=[01]/*.parquet")
    compacted_files = {file: file.read_bytes() for file in files}
    assert compacted_files
    for file in compacted_files:
        file.write_bytes(b"not Parquet")
    replay(job, batches[3:], fail_on_alter_table(1), table)

    for file, content in compacted_files.items():
        file.write_bytes(content)
    (row,) = job(spark, f"{tmp_path}/data", f"{tmp_path}/output").collect()
    assert row[column] == expected


def test_compaction_keeps_failures_of_tasks_absent_from_batch(monkeypatch, replay):
    monkeypatch.setattr(changelog, "COMPACT_AFTER_BATCHES", 1)
    batches = [[failed_run("a", 1)], [failed_run("b", 2)], [failed_run("a", 3)]]
    board_df = replay(monitors.stream_task_board, batches, table="audit_records")
    assert dict(board_df.select("task_name", "failures_since").collect()) == {
        "a": 2,
        "b": 1,
    }


def test_compaction_bounds_number_of_files_read(spark, tmp_path):
    path, file_counts = f"{tmp_path}/table", []

    def get_latest_by_name(history_df):
        return get_latest_rows(history_df, ["name"])

    for batch_id in range(24):
        pairs = [{"name": name, "value": batch_id} for name in ("a", "b")]
        upsert_batch(
            spark, make_df(spark, pairs, PAIR_SCHEMA), batch_id, path, ["name"]
        )
        history_df = read_previous_batches(
            spark, path, PAIR_SCHEMA, batch_id, get_latest_by_name
        ).where(F.col("name") == "a")
        rows = sorted(
            history_df.select(
                "batch_id", "name", "value", F.input_file_name()
            ).collect()
        )
        assert [row[1:3] for row in rows[-1:]] == [("a", batch_id - 1)] * bool(batch_id)
        file_counts.append(len({row[3] for row in rows}))
    assert file_counts == [*range(11), *range(2, 12), 2, 3, 4]


def test_streaming_audit_matches_batch_audit(replay, awkward_data):
    lines = awkward_data.logscan_results
    result = replay(ingest.stream_session_audit, split_in_two(lines))
    assert_same_rows(result, audit_model.audit_records(lines), ignore=["lastupdated"])


def test_failure_alerts(spark, tmp_path, replay, awkward_data):
    def is_failure(row):
        if (row["system_type"] or "").upper() not in audit_model.RECORD_SYSTEMS:
            return audit_model.row_matches(audit_model.FAILURE_PATTERN, row)
        level = (audit_model.parse_json_object(row) or {}).get("level")
        return isinstance(level, str) and any(
            keyword in level.upper() for keyword in ("ERROR", "EXCEPTION", "FAIL")
        )

    def get_first_failures(rows):
        return {
            row["id"]: {**row, "logscan_id": row["id"]}
            for row in sort_lines(filter(is_failure, rows))[::-1]
        }

    first_batch, second_batch = split_in_two(awkward_data.logscan_results)
    result = replay(monitors.stream_failure_alerts, [first_batch, second_batch])
    assert_same_rows(
        result, list(get_first_failures(first_batch + second_batch).values())
    )
    alerts_df = spark.read.parquet(f"{tmp_path}/output/alerts")
    assert_same_rows(
        alerts_df,
        list(
            (
                get_first_failures(second_batch) | get_first_failures(first_batch)
            ).values()
        ),
    )


def test_error_rates(replay, awkward_data):
    line_counts, error_counts = Counter(), Counter()
    for row in awkward_data.logscan_results:
        event_time = row["line_timestamp"] or row["scan_timestamp"]
        slide = timedelta(minutes=15)
        for offset in range(4):
            window = (
                row["system_type"] and row["system_type"].upper(),
                event_time - (event_time - START) % slide - offset * slide,
            )
            line_counts[window] += 1
            error_counts[window] += audit_model.is_error(row)
    result = replay(
        monitors.stream_error_rates, split_in_two(awkward_data.logscan_results)
    )
    expected = Counter(
        (*window, count, error_counts[window], error_counts[window] / count)
        for window, count in line_counts.items()
    )
    assert Counter(tuple(row.values()) for row in collect_rows(result)) == expected


def test_error_bursts(replay, awkward_data):
    lines = awkward_data.logscan_results
    errors = [
        row for row in lines if row["line_timestamp"] and audit_model.is_error(row)
    ]
    bursts = []
    for rows in group_rows(
        sorted(errors, key=lambda row: row["line_timestamp"]), "id"
    ).values():
        bursts.append(rows[:1])
        for previous, row in pairwise(rows):
            if row["line_timestamp"] - previous["line_timestamp"] > timedelta(
                minutes=5
            ):
                bursts.append([])
            bursts[-1].append(row)
    expected = [
        {
            "logscan_id": rows[0]["id"],
            "burst_start": rows[0]["line_timestamp"],
            "burst_end": rows[-1]["line_timestamp"],
            "error_count": len(rows),
            "first_line": min(row["line_number"] for row in rows),
        }
        for rows in bursts
    ]
    assert_same_rows(
        replay(monitors.stream_error_bursts, split_in_two(lines)), expected
    )


def test_late_line_merges_two_bursts(replay):
    first, middle, last = (
        make_result_row(
            "a",
            line_number,
            "error",
            line_timestamp=START + timedelta(minutes=5 * line_number),
        )
        for line_number in (1, 2, 3)
    )
    result = replay(monitors.stream_error_bursts, [[first, last], [middle]])
    assert [burst["error_count"] for burst in collect_rows(result)] == [3]


def test_unfinished_sessions(replay, awkward_data):
    lines = awkward_data.logscan_results
    cutoff = max(row["scan_timestamp"] for row in lines) - timedelta(hours=1)
    expected = [
        {
            "logscan_id": session.id,
            "last_scan": session.newest_scan,
            "last_line": session.rows[-1]["line_number"],
        }
        for session in audit_model.build_sessions(lines)
        if any(
            audit_model.row_matches("task name|starting ingestion job", row)
            for row in session.rows
        )
        and not any(
            audit_model.row_matches(
                f"{audit_model.SUCCESS_PATTERN}|{audit_model.FAILURE_PATTERN}", row
            )
            for row in session.rows
        )
        and session.newest_scan < cutoff
    ]
    assert_same_rows(
        replay(monitors.stream_unfinished_sessions, split_in_two(lines)), expected
    )


@pytest.mark.parametrize("crash", [None, fail_on_write("output/board")])
def test_task_board(replay, awkward_data, crash):
    # The successful run arrives last, but its start time is between the two failures.
    out_of_order_runs = [
        make_audit_row(
            name,
            START + timedelta(hours=hour),
            failed=name != "late",
            task_name="made-up",
        )
        for name, hour in [("first", 1), ("late", 2), ("last", 3)]
    ]
    records = out_of_order_runs + awkward_data.audit_records
    started_runs = [
        row
        for row in records
        if row["task_name"] is not None and row["session_start_ts"]
    ]
    started_runs.sort(
        key=lambda row: (row["session_start_ts"], row["logscan_id"]), reverse=True
    )
    expected = []
    for task, runs_desc in group_rows(started_runs, "task_name").items():
        consecutive_failures = [
            *(row["run_status_code"] == 3 for row in runs_desc),
            False,
        ].index(False)
        start_times = [*(row["session_start_ts"] for row in runs_desc), None]
        expected.append(
            {
                "task_name": task,
                "runs": len(runs_desc),
                "last_id": runs_desc[0]["logscan_id"],
                "last_start": start_times[0],
                "last_status": runs_desc[0]["run_status"],
                "last_success_start": start_times[consecutive_failures],
                "failures_since": consecutive_failures,
            }
        )
    board_df = replay(
        monitors.stream_task_board, split_in_two(records), crash, table="audit_records"
    )
    assert_same_rows(board_df, expected)


def test_stream_scan_files_on_sample_data(spark, sample):
    file_versions = group_rows(
        sample.log_files + sample.log_file_updates, "file_path", "modified_at"
    )
    logs = scan_model.select_logs(
        sample.scan_config, [group[0] for group in file_versions.values()]
    )
    assert_same_rows(
        ingest.stream_scan_files(spark, sample.path),
        scan_model.extract_matched_lines(logs),
    )


def test_stream_session_audit_on_sample_data(spark, sample):
    expected = audit_model.audit_records(sample.logscan_results)
    result = ingest.stream_session_audit(spark, sample.path)
    assert_same_rows(result, expected, ignore=["lastupdated"])


@pytest.mark.parametrize(
    "job",
    [ingest.stream_scan_files, ingest.stream_dedup_lines, monitors.stream_error_rates],
)
def test_stream_starts_without_input_files(spark, tmp_path, deliver, job):
    deliver("scan_config", [])
    assert job(spark, f"{tmp_path}/data").isEmpty()


@pytest.fixture
def upsert(spark, tmp_path):
    """Return a function that upserts (name, value) pairs and returns the table's sorted rows."""

    def upsert_and_read(batch_id, *pairs):
        batch_df = make_df(
            spark, [dict(zip(PAIR_SCHEMA.names, pair)) for pair in pairs], PAIR_SCHEMA
        )
        upsert_batch(spark, batch_df, batch_id, f"{tmp_path}/a table", ["name"])
        snapshot_df = read_current_snapshot(
            spark, f"{tmp_path}/a table", PAIR_SCHEMA, ["name"]
        )
        return sorted(map(tuple, snapshot_df.collect()), key=repr)

    return upsert_and_read


def test_upsert_keeps_latest_batch_per_key(upsert):
    upsert(2, ("a", 1), ("b", 1), (None, 1))
    upsert(9, ("a", 2), (None, 2))
    assert upsert(10, ("a", 3), ("a", 4)) == [("a", 3), ("a", 4), ("b", 1), (None, 2)]


def test_retry_completes_partial_batch_without_duplicates(upsert):
    upsert(0, ("a", 1), (None, 1))
    assert upsert(0, ("a", 1), (None, 1), ("b", 1)) == [("a", 1), ("b", 1), (None, 1)]


def test_failed_write_leaves_table_unchanged(spark, tmp_path, upsert):
    upsert(0, ("a", 1))
    value = F.when(F.col("id") == 0, F.raise_error("made up for the test")).otherwise(
        F.col("id")
    )
    failing_df = spark.range(2).select(F.lit("a").alias("name"), value.alias("value"))
    with pytest.raises(PySparkException):
        upsert_batch(spark, failing_df, 1, f"{tmp_path}/a table", ["name"])
    assert upsert(1) == [("a", 1)]
    assert upsert(1, ("a", 2)) == [("a", 2)]
