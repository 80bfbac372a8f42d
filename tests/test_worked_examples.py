"""Test reports against hand-computed results on small datasets: ties, nulls and boundaries."""

import json
from collections import Counter
from datetime import date, timedelta

import pytest

from runledger.catalog import QUERIES
from runledger.plans.audit import ROW_TOTALS
from tests.support.builders import START, make_audit_row, make_result_row
from tests.support.tables import Dataset

DAY_1 = date(2024, 10, 1)
DAY_2 = date(2024, 10, 2)
DAY_4 = date(2024, 10, 4)
TICK = timedelta.resolution
ZERO_ROW_COUNTS = {
    **dict.fromkeys(ROW_TOTALS, 0),
    "source_row_detail": "{}",
    "target_row_detail": "{}",
}


def hours_after_start(hours):
    return START + timedelta(hours=hours)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on the given audit records and log lines.

    The audit watermark is set to hour 1. Result rows are returned as a Counter of tuples.
    """

    def run_query(query_name, runs=(), lines=(), columns="*", **query_params):
        dataset = Dataset.write(
            tmp_path,
            audit_records=[ZERO_ROW_COUNTS | record for record in runs],
            logscan_results=list(lines),
            run_watermarks=[
                {"system_type": "__audit__", "last_run": str(hours_after_start(1))}
            ],
        )
        result_df = QUERIES[query_name](spark, dataset.path, **query_params).select(
            columns
        )
        return Counter(map(tuple, result_df.collect()))

    return run_query


def test_pending_sessions(report):
    scans = [
        ("on", hours_after_start(1)),
        ("c", hours_after_start(2)),
        ("b", hours_after_start(2)),
        ("z", hours_after_start(1) + TICK),
        ("z", hours_after_start(1)),
    ]
    lines = [
        make_result_row(logscan_id, line_number, "x", scan_time)
        for line_number, (logscan_id, scan_time) in enumerate(scans)
    ]
    assert report("pending_sessions", lines=lines, batch_size=2) == Counter(
        [
            ("z", hours_after_start(1) + TICK, 1, 2, 1, 1),
            ("b", hours_after_start(2), 1, 1, 2, 1),
            ("c", hours_after_start(2), 1, 1, 3, 2),
        ]
    )


def test_audit_coverage(report):
    lines = [
        make_result_row("done", 1, "x"),
        make_result_row("done", 1, "x", START + TICK),
        make_result_row("done", 2, None),
        make_result_row("empty", 1, " ", hours_after_start(5)),
        make_result_row("lost", 1, "x", hours_after_start(1)),
        make_result_row("next", 1, "x", hours_after_start(1) + TICK),
    ]
    assert report("audit_coverage", [make_audit_row("done")], lines) == Counter(
        [
            ("done", 3, 1, 1, "audited", 1),
            ("empty", 1, 0, 1, "blank", None),
            ("lost", 1, 0, 0, "missed", None),
            ("next", 1, 0, 0, "pending", None),
        ]
    )


def test_daily_run_summary(report):
    runs = [
        make_audit_row(
            "a",
            system_type="etl",
            errors=["x"],
            warnings='["w"]',
            target_success_rowcnt=5,
        ),
        make_audit_row(
            "b", hours_after_start(24) - TICK, -1, failed=True, system_type="ETL"
        ),
        make_audit_row("c", None),
        make_audit_row("d", hours_after_start(24), 1.9),
    ]
    assert report("daily_run_summary", runs) == Counter(
        [
            ("day_system", DAY_1, "ETL", 2, 1, 0.5, 1, 1, 5, 60),
            ("day_system", DAY_1, None, 1, 0, 0, 0, 0, 0, 0),
            ("day_system", DAY_2, None, 1, 0, 0, 0, 0, 0, 1),
            ("day", DAY_1, None, 3, 1, 1 / 3, 1, 1, 5, 60),
            ("day", DAY_2, None, 1, 0, 0, 0, 0, 0, 1),
            ("system", None, "ETL", 2, 1, 0.5, 1, 1, 5, 60),
            ("system", None, None, 2, 0, 0, 0, 0, 0, 1),
            ("all", None, None, 4, 1, 0.25, 1, 1, 5, 61),
        ]
    )


def test_task_scorecard(report):
    runs = [
        make_audit_row(f"r{i}", seconds=i, failed=i == 3, task_name="t")
        for i in range(20)
    ]
    runs += [
        make_audit_row(
            "u", None, task_name="u", source_error_rowcnt=1, target_error_rowcnt=2
        ),
        make_audit_row("x"),
    ]
    assert report("task_scorecard", runs) == Counter(
        [("t", 20, 1, 20, 9, 18, 19, 0), ("u", 1, 0, 0, None, None, None, 3)]
    )


def test_task_outages(report):
    run_history = [("a", 0, True), ("b", 1, True), ("c", 2, False), ("d", 2, True)]
    runs = [
        make_audit_row(
            logscan_id, hours_after_start(hour), failed=failed, task_name="t"
        )
        for logscan_id, hour, failed in run_history
    ]
    assert report("task_outages", [*runs, make_audit_row("x", failed=True)]) == Counter(
        [
            ("a", "t", hours_after_start(0), 2, hours_after_start(2), 7200),
            ("d", "t", hours_after_start(2), 1, None, None),
        ]
    )


def test_slow_runs(report):
    durations_by_task = {
        "on": [10] * 5 + [20],
        "over": [1, 9, 10, 11, 99, 21],
        "young": [10] * 4 + [99],
    }
    runs = [
        make_audit_row(f"{task}{i}", hours_after_start(i), duration, task_name=task)
        for task, durations in durations_by_task.items()
        for i, duration in enumerate(durations)
    ]
    failed_run = make_audit_row(
        "failed", hours_after_start(9), 999, failed=True, task_name="on"
    )
    assert report("slow_runs", [*runs, failed_run]) == Counter(
        [("over5", "over", hours_after_start(5), 21, 10)]
    )


def test_missed_runs(report):
    start_hours_by_task = {
        "t": [0, 0, 2, 4, 6, 9, 13],
        "young": [0, 1, 2, 3, 50],
        "fast": [0, 0.25, 0.5, 0.75, 1.5, 2.5],
    }
    runs = [
        make_audit_row(f"{task}{i}", hours_after_start(hour), task_name=task)
        for task in start_hours_by_task
        for i, hour in enumerate(start_hours_by_task[task])
    ]
    assert report("missed_runs", runs) == Counter(
        [
            ("t", hours_after_start(9), hours_after_start(13), 14_400, 7_200),
            ("fast", hours_after_start(1.5), hours_after_start(2.5), 3_600, 900),
        ]
    )


def test_row_count_reconciliation(report):
    row_counts = {
        "even": (4, 0, 4, 0),
        "l": (5, 0, 3, 1),
        "g": (3, 0, 4, 0),
        "r": (0, 1, 0, 0),
    }
    runs = [
        make_audit_row(logscan_id, **dict(zip(ROW_TOTALS, totals)))
        for logscan_id, totals in row_counts.items()
    ]
    assert report("row_count_reconciliation", runs) == Counter(
        [
            ("l", None, "Success", 5, 3, 1, 1, 0.25, "lost"),
            ("g", None, "Success", 3, 4, 0, -1, 0, "gained"),
            ("r", None, "Success", 0, 0, 0, 0, None, "rejected"),
        ]
    )


def test_shrunken_loads_baseline_is_not_skewed_by_backfill(report):
    row_counts = [100, 1, 100, 100_000, 100, 100, 25, 24, 100]
    runs = [
        make_audit_row(
            f"r{i}",
            hours_after_start(i),
            task_name="t",
            target_success_rowcnt=row_count,
        )
        for i, row_count in enumerate(row_counts)
    ]
    assert report("shrunken_loads", runs) == Counter(
        [("r7", "t", hours_after_start(7), 24, 100)]
    )


def test_table_load_volumes(report):
    row_detail = json.dumps(
        {"t": {"output": 9, "affected": 8, "applied": 7, "rejected": 1}}
    )
    runs = [
        make_audit_row(
            f"r{hour}", hours_after_start(hour), target_row_detail=row_detail
        )
        for hour in (0, 24, 25, 72)
    ]
    assert report(
        "table_load_volumes",
        [*runs, make_audit_row("s", None, source_row_detail=row_detail)],
    ) == Counter(
        [
            ("target", "t", DAY_1, 1, 7, 1, None),
            ("target", "t", DAY_2, 2, 14, 2, 7),
            ("target", "t", DAY_4, 1, 7, 1, None),
            ("source", "t", DAY_1, 1, 9, 1, None),
        ]
    )


def test_table_freshness(report):
    load_history = [
        ("a", hours_after_start(1), False),
        ("b", hours_after_start(1), False),
        ("c", hours_after_start(1), True),
        ("d", hours_after_start(3), True),
    ]
    runs = [
        make_audit_row(logscan_id, end_time, 0, failed, writes=["t"])
        for logscan_id, end_time, failed in load_history
    ]
    runs += [
        make_audit_row("late", hours_after_start(3) + TICK, 0, writes=["t"]),
        make_audit_row("e", failed=True, writes=["u", ""]),
    ]
    assert report("table_freshness", runs, moment=str(hours_after_start(3))) == Counter(
        [("t", hours_after_start(1), "b", 7200, 1), ("u", None, None, None, 1)]
    )


def test_peak_concurrency(report):
    runs = [
        make_audit_row("a", hours_after_start(0), 1800),
        make_audit_row("b", hours_after_start(0.5), 1800),
        make_audit_row("c", hours_after_start(0.75), 8100),
        make_audit_row("z", seconds=0),
    ]
    assert report("peak_concurrency", runs) == Counter(
        [
            (None, hours_after_start(0), 3, 2),
            (None, hours_after_start(1), 1, 1),
            (None, hours_after_start(2), 1, 1),
        ]
    )


def test_overlapping_target_writes(report):
    runs = [
        make_audit_row("a", hours_after_start(0), 3600, writes=["t"]),
        make_audit_row(
            "a again", hours_after_start(0), 3600, writes=["t"], file_name="logs/a.log"
        ),
        make_audit_row("b", hours_after_start(1), 3600, writes=["t"]),
        make_audit_row("c", hours_after_start(2) - TICK, writes=["t", "u"]),
    ]
    expected = [("b", "t", None, 1), ("c", "t", None, 1)]
    assert report("overlapping_target_writes", runs) == Counter(expected)


def test_top_error_signatures(report):
    runs = [
        make_audit_row(
            "a",
            errors=["10:00:00.123] Row 1", "row 22", "b", "a"],
            task_name="t",
            system_type="x",
        ),
        make_audit_row("b", errors=["ROW 3"], system_type="X"),
        make_audit_row("c", errors=["b", ""]),
    ]
    assert report("top_error_signatures", runs, places=2) == Counter(
        [("X", 1, "row #", 2, 1), ("X", 2, "a", 1, 1), (None, 1, "b", 1, 0)]
    )


def test_new_error_signatures(report):
    runs = [
        make_audit_row("old", hours_after_start(1) - TICK, errors=["known 1"]),
        make_audit_row(
            "b", hours_after_start(1), errors=["known 2", "fresh"], failed=True
        ),
        make_audit_row("a", None, errors=["Fresh"], lastupdated=hours_after_start(1)),
    ]
    actual = report("new_error_signatures", runs, moment=str(hours_after_start(1)))
    assert actual == Counter([("fresh", hours_after_start(1), "a", 2, 1)])


def test_warnings_before_failures_ignores_duplicate_audits(report):
    warning_fields = {"task_name": "t", "warnings": '["Disk 91", "disk 92"]'}
    runs = [
        make_audit_row("a", **warning_fields),
        make_audit_row("a again", **warning_fields),
        make_audit_row("b", hours_after_start(1), failed=True, **warning_fields),
    ]
    runs += [
        make_audit_row("c", hours_after_start(2), task_name="t"),
        make_audit_row("d", hours_after_start(3), **warning_fields),
    ]
    assert report("warnings_before_failures", runs) == Counter(
        [("disk #", 1, 1, 1, 0.5)]
    )


def test_scan_lag(report):
    lines = [
        make_result_row(
            "a",
            1,
            "x",
            hours_after_start(1),
            line_timestamp=hours_after_start(0),
            system_type="etl",
        ),
        make_result_row("a", 2, "x", hours_after_start(2), system_type="other"),
        make_result_row(
            "b", 1, "x", hours_after_start(1), line_timestamp=hours_after_start(2)
        ),
        make_result_row("c", 1, "x"),
        make_result_row("d", 1, "x", hours_after_start(24), system_type=None),
    ]
    assert report("scan_lag", lines=lines) == Counter(
        [("ETL", DAY_1, 3, 1, 1800, 7200), (None, DAY_2, 1, 1, None, None)]
    )


def test_rescanned_sessions(report):
    texts_by_session = {"a": "x", "b": "x", "c": "xy", "d": "xz"}
    lines = [
        make_result_row(logscan_id, line_number, text, file_name="f")
        for logscan_id, texts in texts_by_session.items()
        for line_number, text in enumerate(texts)
    ]
    assert report("rescanned_sessions", lines=lines + lines[:1]) == Counter(
        [
            ("f", "b", "a", 0, 0, "identical"),
            ("f", "c", "b", 1, 0, "grown"),
            ("f", "d", "c", 1, 1, "changed"),
        ]
    )


def test_compact_results(report):
    lines = [
        make_result_row("a", 1, "x", scan_time)
        for scan_time in (
            hours_after_start(0),
            hours_after_start(0),
            hours_after_start(24),
        )
    ]
    lines += [
        make_result_row("b", 1, None),
        make_result_row("b", 2, "x", system_type=None),
    ]
    assert report("compact_results", lines=lines) == Counter(
        [(DAY_1, "ETL", 3, 2, 2), (DAY_2, "ETL", 1, 0, 0), (DAY_1, None, 1, 1, 1)]
    )


def test_archive_audited_lines(report):
    scan_times = {
        "moves": hours_after_start(1),
        "behind": hours_after_start(1) + TICK,
        "unknown": hours_after_start(0),
        "on": hours_after_start(2),
    }
    lines = [
        make_result_row(logscan_id, 1, None, scan_time)
        for logscan_id, scan_time in scan_times.items()
    ]
    runs = [
        make_audit_row(logscan_id, lastupdated=hours_after_start(1))
        for logscan_id in ("moves", "behind", "on")
    ]
    assert report(
        "archive_audited_lines", runs, lines * 2, cutoff=str(hours_after_start(2))
    ) == Counter(
        [
            ("moves", hours_after_start(1), "archived", 0, 2),
            ("behind", hours_after_start(1) + TICK, "audit_behind", 2, 0),
            ("unknown", hours_after_start(0), "unaudited", 2, 0),
            ("on", hours_after_start(2), "recent", 2, 0),
        ]
    )


def test_audit_latest_per_file(report):
    audits = [("z", "x", 0), ("a", "X", 1), ("b", "x", 1), ("n", None, 0)]
    runs = [
        make_audit_row(
            logscan_id,
            file_name="f",
            system_type=system_type,
            lastupdated=hours_after_start(hour),
        )
        for logscan_id, system_type, hour in audits
    ]
    actual = report("audit_latest_per_file", runs, columns=["logscan_id", "superseded"])
    assert actual == Counter([("b", 2), ("n", 0)])


def test_lineage_edges(report):
    runs = [
        make_audit_row(
            "a",
            hours_after_start(0),
            3600,
            reads=["s", "s", ""],
            writes=["t", "s"],
            task_name="one",
        ),
        make_audit_row(
            "b", hours_after_start(5), failed=True, reads=["s", "r"], writes=["t"]
        ),
        make_audit_row("c", writes=["t"]),
    ]
    assert report("lineage_edges", runs) == Counter(
        [
            ("s", "t", 2, 1, 1, hours_after_start(1)),
            ("s", "s", 1, 0, 1, hours_after_start(1)),
            ("r", "t", 1, 1, 0, None),
        ]
    )


def test_user_table_access(report):
    runs = [
        make_audit_row(
            "a", hours_after_start(1), reads=["t", "t"], writes=["t"], username="Kim"
        ),
        make_audit_row(
            "b", hours_after_start(2), failed=True, reads=["t"], username="KIM"
        ),
        make_audit_row("c", None, reads=["t", ""]),
    ]
    assert report("user_table_access", runs) == Counter(
        [
            ("kim", "source", "t", 2, 1, hours_after_start(1), hours_after_start(2)),
            ("kim", "target", "t", 1, 0, hours_after_start(1), hours_after_start(1)),
            (None, "source", "t", 1, 0, None, None),
        ]
    )


def test_unread_tables(report):
    runs = [
        make_audit_row("r", reads=["idle", "used", "raw"]),
        make_audit_row("w", hours_after_start(7 * 24), writes=["used", "never"]),
    ]
    assert report(
        "unread_tables",
        [*runs, make_audit_row("later", hours_after_start(8 * 24), writes=["idle"])],
    ) == Counter(
        [("never", 1, date(2024, 10, 8), None), ("idle", 1, date(2024, 10, 9), DAY_1)]
    )


def test_upstream_failure_exposure(report):
    upstream_runs = [
        make_audit_row("bad", hours_after_start(0), 3600, True, writes=["t"]),
        make_audit_row("good", hours_after_start(1), 3600, writes=["t"]),
    ]
    start_times = {
        "too early": hours_after_start(1),
        "first": hours_after_start(1) + TICK,
        "last": hours_after_start(2),
        "safe": hours_after_start(2) + TICK,
    }
    downstream_runs = [
        make_audit_row(logscan_id, start_time, reads=["t"])
        for logscan_id, start_time in start_times.items()
    ]
    assert report(
        "upstream_failure_exposure", upstream_runs + downstream_runs
    ) == Counter(
        (logscan_id, "t", "Success", "bad", hours_after_start(1))
        for logscan_id in ("first", "last")
    )


def test_stale_audit_fields_flags_values_a_merge_would_update(report):
    audit_record = make_audit_row(
        "a", None, system_type="ETL", task_name="old", username="kim"
    )
    assert report(
        "stale_audit_fields",
        [audit_record],
        [make_result_row("a", 1, "task name: new")],
    ) == Counter(
        [("a", "task_name", "old", "new", True), ("a", "username", "kim", None, False)]
    )


def test_learn_system_type_does_not_leak_holdout_labels(report):
    training_lines = [
        make_result_row(f"f{i}", 1, text, system_type=text)
        for i, text in enumerate(["aa", "bb"])
    ]

    def get_predictions(label):
        holdout_lines = [
            make_result_row(f"0{i}", 1, "aa", system_type=label) for i in range(5)
        ]
        return report(
            "learn_system_type",
            lines=training_lines + holdout_lines,
            columns="predicted_system",
        )

    assert get_predictions("bb") == get_predictions("cc") == Counter({("AA",): 5})


def test_track_flows_across_tools(report):
    runs = [
        make_audit_row(
            "extract", hours_after_start(0), 600, writes=["raw"], system_type="infa"
        ),
        make_audit_row("lookup", hours_after_start(0), 300, writes=["codes"]),
        make_audit_row(
            "model",
            hours_after_start(1),
            600,
            True,
            ["raw", "codes"],
            ["mart"],
            system_type="DBT",
        ),
        make_audit_row(
            "side", hours_after_start(1), 60, reads=["raw"], system_type="INFA"
        ),
        make_audit_row("export", hours_after_start(2), 30, reads=["mart"]),
        make_audit_row(
            "too early",
            hours_after_start(1) + timedelta(seconds=600),
            5,
            reads=["mart"],
        ),
        make_audit_row("untimed", None, writes=["mart"]),
    ]
    assert report("track_flows_across_tools", runs) == Counter(
        [
            ("extract", 4, 1, 2, "export", 7230, 3, 1230, "model"),
            ("lookup", 1, 0, 0, "lookup", 300, 1, 300, "lookup"),
            ("too early", 1, 0, 0, "too early", 5, 1, 5, "too early"),
        ]
    )
