"""Test ML models and approximate queries: holdout accuracy, error bounds and injected patterns."""

import json
import re
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from math import ceil, floor, log1p
from random import Random
from statistics import fmean, median

import pytest

from runledger import schemas
from runledger.plans import forecasts, log_mining
from runledger.plans.error_reports import cluster_error_messages, match_known_errors
from runledger.plans.results_upkeep import approx_daily_distincts, frequent_line_shapes
from runledger.plans.run_reports import approx_duration_quantiles
from tests.support.builders import START, make_audit_row, make_result_row
from tests.support.tables import Dataset, make_df, group_rows, collect_rows

CUTOFF = datetime(2024, 10, 4)


def with_uppercase_system(rows):
    return [
        {**row, "system_type": row["system_type"] and row["system_type"].upper()}
        for row in rows
    ]


def get_runs_with_duration(dataset):
    return [
        {**row, "seconds": (end - start) // timedelta(seconds=1)}
        for row in with_uppercase_system(dataset.audit_records)
        if (start := row["session_start_ts"])
        and (end := row["session_end_ts"])
        and end >= start
    ]


def test_system_classifier_beats_majority_baseline(spark, large_sample):
    scored = collect_rows(log_mining.learn_system_type(spark, large_sample.path))
    labelled = [row for row in scored if row["actual_system"]]
    baseline_accuracy = max(
        Counter(row["actual_system"] for row in labelled).values()
    ) / len(labelled)
    assert (
        fmean(row["actual_system"] == row["predicted_system"] for row in labelled)
        > baseline_accuracy + 0.25
    )
    assert all(row["predicted_system"] for row in scored)


def test_failure_model_exceeds_auc_threshold(spark, large_sample):
    scored = forecasts.predict_run_failure(spark, large_sample.path).toPandas()
    n_failures = scored["failed"].sum()
    ranks = scored["failure_probability"].rank()
    concordant_pairs = ranks[scored["failed"]].sum() - n_failures * (n_failures + 1) / 2
    assert concordant_pairs / n_failures / (len(scored) - n_failures) > 0.75


def test_duration_model_beats_median_baseline(spark, large_sample):
    training_runs = [
        row
        for row in get_runs_with_duration(large_sample)
        if row["session_end_ts"] < CUTOFF
    ]
    baseline = median(
        row["seconds"] for row in training_runs if row["run_status_code"] != 3
    )
    scored = collect_rows(forecasts.predict_run_duration(spark, large_sample.path))
    log_mae = fmean(
        abs(log1p(row["predicted_seconds"]) - log1p(row["run_seconds"]))
        for row in scored
    )
    assert log_mae < 0.5 * fmean(
        abs(log1p(baseline) - log1p(row["run_seconds"])) for row in scored
    )


def test_forecasts_handle_edge_case_runs(spark, awkward_data):
    holdout_runs = [
        row
        for row in awkward_data.audit_records
        if (row["session_start_ts"] or START) >= CUTOFF
    ]
    failure_predictions = collect_rows(
        forecasts.predict_run_failure(spark, awkward_data.path)
    )
    assert sorted(row["logscan_id"] for row in failure_predictions) == sorted(
        row["logscan_id"] for row in holdout_runs
    )
    assert all(0 <= row["failure_probability"] <= 1 for row in failure_predictions)
    duration_predictions = collect_rows(
        forecasts.predict_run_duration(spark, awkward_data.path)
    )
    assert all(0 <= row["predicted_seconds"] < 1e11 for row in duration_predictions)


@pytest.mark.parametrize(
    "forecast", [forecasts.predict_run_failure, forecasts.predict_run_duration]
)
@pytest.mark.parametrize("history", [0, 1, 3])
def test_forecast_with_minimal_history(spark, tmp_path, forecast, history):
    rows = [
        make_audit_row(f"r{day}", START + timedelta(days=day))
        for day in [*range(history), 9]
    ]
    [scored] = forecast(
        spark, Dataset.write(tmp_path, audit_records=rows).path
    ).collect()
    assert 0 <= scored[-1] <= 61


@pytest.mark.parametrize(
    "examples", [forecasts.failure_examples, forecasts.duration_examples]
)
def test_features_do_not_leak_from_unfinished_runs(spark, examples):
    def build_features(seconds, failed):
        shared_fields = {"task_name": "t", "reads": ["x"], "writes": ["x"]}
        start = START + timedelta(hours=1)
        rows = [
            make_audit_row("earlier", **shared_fields),
            make_audit_row(
                "just ended",
                start - timedelta(seconds=seconds),
                seconds,
                failed,
                **shared_fields,
            ),
            make_audit_row("subject", start, seconds, **shared_fields),
        ]
        features_df = examples(make_df(spark, rows, schemas.AUDIT)).select(
            "logscan_id", "features"
        )
        return dict(features_df.collect())["subject"]

    assert build_features(5, False) == build_features(900, True)


def test_errors_with_same_cause_are_clustered_together(spark, tmp_path):
    families = [
        [
            "duplicate key on a_1, column b_id",
            "10:00:00.000 ERROR: duplicate key on c_2, column d_id (deferred check)",
        ],
        [
            "queue birch is full, 7 messages lost",
            "queue kelp is full, 12 messages lost",
        ],
        [
            "connection to db1.example.invalid refused",
            "Connection to mq.example.invalid refused",
        ],
        ["connection to db1.example.invalid timed out"],
        ["列"],
    ]
    rows = [
        make_audit_row(f"r{number}", errors=messages)
        for number, messages in enumerate(families)
    ]
    dataset = Dataset.write(tmp_path, audit_records=rows)
    clusters = group_rows(
        collect_rows(cluster_error_messages(spark, dataset.path)), "family"
    )
    assert {family: len(members) for family, members in clusters.items()} == {
        "duplicate key on <*>, column <*>": 2,
        "queue birch is full, <*> messages lost": 2,
        "connection to <*> refused": 2,
        "connection to <*> timed out": 1,
        "列": 1,
    }


def test_mines_templates_and_suggests_keywords_and_regexes(spark, tmp_path):
    pools = "amber birch cobalt dune ember fjord".split()
    texts = {
        "new/a.log": "".join(
            f"[2024-10-01 10:00:0{n}.000] Pool {p} (size: {n})\r\n"
            for n, p in enumerate(pools)
        ),
        "new/b.log": "\x1b[0m10:00:00  Pool amber (size: 9)\n\nHalt",
        "new/c.csv": 'level,message\nINFO,"Loaded t_1"\nINFO,Loaded t_2\n',
        "new/d.json": '{"message": "Loaded t_3"}',
        "new/unreadable.log": None,
    }
    files = [{"file_path": path, "file_text": text} for path, text in texts.items()]
    templates_df = log_mining.mine_log_templates(
        spark, Dataset.write(tmp_path, log_files=files).path
    )
    mined = {row["template"]: row for row in collect_rows(templates_df)}
    assert {
        name: (row["lines"], row["files"], row["slots"]) for name, row in mined.items()
    } == {
        "pool <*> (size: <*>)": (7, 2, 2),
        "halt": (1, 1, 0),
        '"level": "info"': (2, 1, 0),
        '"message": "loaded <*>"': (3, 2, 1),
    }
    assert all(
        re.search(row["keyword"], row["example"].lower()) for row in mined.values()
    )
    assert (
        re.search(mined["pool <*> (size: <*>)"]["field_regex"], "pool x (size: 42)")[1]
        == "42"
    )


def test_anomalous_sessions_rank_first(spark, tmp_path):
    normal_lines = ["start job_1", "read 5 rows", "wrote 5 rows", "done"]
    sessions = {f"usual{number}": normal_lines for number in range(30)}
    anomalies = {
        "cut off": normal_lines[:2],
        "stray line": [*normal_lines[:2], "disk nearly full", *normal_lines[2:]],
        "reversed": normal_lines[::-1],
    }
    lines = [
        make_result_row(name, number, text)
        for name, texts in (sessions | anomalies | {"blank": [None, " "]}).items()
        for number, text in enumerate(texts, 1)
    ]
    dataset = Dataset.write(tmp_path, logscan_results=lines + lines[:9])
    ranked = collect_rows(log_mining.unusual_sessions(spark, dataset.path))
    assert sorted(row["rank"] for row in ranked) == list(range(1, 34))
    assert {row["logscan_id"] for row in ranked if row["rank"] <= 3} == set(anomalies)
    assert group_rows(ranked, "logscan_id")["stray line"][0]["rarest_line"] == 3


def test_approx_distinct_counts(spark, dataset):
    lines = [
        {**row, "scan_day": row["scan_timestamp"].date()}
        for row in with_uppercase_system(dataset.logscan_results)
    ]
    groups = group_rows(
        lines + [{**row, "scan_day": None} for row in lines], "system_type", "scan_day"
    )
    estimates = collect_rows(approx_daily_distincts(spark, dataset.path))
    assert len(estimates) == len(groups)
    for estimate in estimates:
        rows = groups[estimate["system_type"], estimate["scan_day"]]
        assert estimate["row_count"] == len(rows)
        for metric, source_column in [
            ("sessions", "id"),
            ("files", "file_name"),
            ("distinct_lines", "matching_line"),
        ]:
            assert estimate[metric] == pytest.approx(
                len({r[source_column] for r in rows} - {None}), rel=0.05, abs=2
            )


def test_duration_quantiles(spark, dataset):
    def get_week_start(row):
        return row["session_start_ts"].date() - timedelta(
            days=row["session_start_ts"].weekday()
        )

    groups = group_rows(
        (
            {**row, "week_start": get_week_start(row)}
            for row in get_runs_with_duration(dataset)
        ),
        "system_type",
        "week_start",
    )
    estimates = collect_rows(approx_duration_quantiles(spark, dataset.path))
    assert len(estimates) == len(groups)
    for estimate in estimates:
        seconds = sorted(
            row["seconds"]
            for row in groups[estimate["system_type"], estimate["week_start"]]
        )
        assert estimate["runs"] == len(seconds)
        for percentile in (50, 90, 99):
            low, high = (
                (percentile + tolerance) / 100 * len(seconds)
                for tolerance in (-0.5, 0.5)
            )
            assert (
                estimate[f"p{percentile}_seconds"]
                in seconds[max(floor(low) - 1, 0) : ceil(high)]
            )


def test_frequent_line_shapes(spark, dataset):
    texts = (
        (row["matching_line"] or "").strip().lower() for row in dataset.logscan_results
    )
    shapes = Counter(re.sub("[0-9]+", "#", text) for text in texts if text)
    expected = {
        shape: count
        for shape, count in shapes.items()
        if count * 1000 >= shapes.total()
    }
    assert dict(frequent_line_shapes(spark, dataset.path).collect()) == expected


def test_new_errors_match_similar_known_errors(spark, dataset):
    known, recent = set(), set()
    for row in dataset.audit_records:
        is_known = (row["session_start_ts"] or row["lastupdated"]) < datetime(
            2024, 10, 7
        )
        messages = (
            json.loads(row["error_message"])
            if row["error_message"].endswith("]")
            else []
        )
        for message in (message for message in messages if isinstance(message, str)):
            without_timestamp = re.sub(
                r"^\d\d:\d\d:\d\d\.\d{3}\]? *", "", message.lower()
            )
            (known if is_known else recent).add(
                re.sub("[0-9]+", "#", without_timestamp)
            )

    def jaccard(left, right):
        return len(set(left.split()) & set(right.split())) / (
            len({*left.split(), *right.split()}) or 1
        )

    matches = match_known_errors(spark, dataset.path).collect()
    expected = [
        new for new in recent - known if any(jaccard(new, old) >= 0.7 for old in known)
    ]
    assert sorted(match["signature"] for match in matches) == sorted(expected) != []
    assert all(
        old in known and score == jaccard(new, old) >= 0.7
        for new, old, score in matches
    )


@pytest.mark.usefixtures("as_if_large")
def test_known_error_matching_has_no_false_negatives(spark, tmp_path):
    rng = Random(5)
    texts = {
        " ".join(rng.sample("abcdefghijklmn", rng.randrange(11))) for _ in range(400)
    }
    known = sorted(texts)[::2]
    new = sorted(texts)[1::2]
    rows = [
        make_audit_row("known", errors=known),
        make_audit_row("new", datetime(2024, 10, 7), errors=new),
    ]

    def jaccard(left, right):
        left_tokens = set(left.split())
        right_tokens = set(right.split())
        return Fraction(
            len(left_tokens & right_tokens), len(left_tokens | right_tokens) or 1
        )

    matches = match_known_errors(
        spark, Dataset.write(tmp_path, audit_records=rows).path
    ).collect()
    expected = [
        text
        for text in new
        if any(jaccard(text, old) >= Fraction(7, 10) for old in known)
    ]
    assert sorted(text for text, _, _ in matches) == expected
    assert all(
        old in known and score == float(jaccard(text, old))
        for text, old, score in matches
    )
    assert min(score for _, _, score in matches) >= 0.7
