"""Test the scan queries against a plain Python reference implementation."""

import re
from collections import Counter
from datetime import datetime
from itertools import groupby

import pytest

from runledger.plans import scan, scan_reports
from tests.support import scan_model as model
from tests.support.audit_model import is_error
from tests.support.builders import write_config
from tests.support.tables import Dataset, assert_same_rows, group_rows, collect_rows


def get_logs(dataset, files=None, csv=None):
    logs = model.select_logs(
        dataset.scan_config, dataset.log_files if files is None else files
    )
    return [log for log in logs if csv in (None, model.is_csv(log))]


def get_new_logs(dataset):
    return model.select_new_logs(
        dataset.scan_config,
        dataset.log_files,
        model.watermarks_to_dict(dataset.run_watermarks),
    )


def test_flat_scan(spark, dataset):
    expected = model.extract_matched_lines(get_logs(dataset, csv=False))
    assert_same_rows(scan.scan_flat_logs(spark, dataset.path), expected)


def test_csv_scan(spark, dataset):
    expected = model.extract_matched_lines(get_logs(dataset, csv=True))
    assert_same_rows(scan.scan_csv_logs(spark, dataset.path), expected)


def test_flat_scan_of_blocks(spark, dataset):
    expected = model.extract_matched_lines(
        get_logs(dataset, model.reassemble_blocks(dataset.log_blocks), csv=False)
    )
    assert_same_rows(scan.scan_large_flat_logs(spark, dataset.path), expected)


def test_csv_scan_of_blocks(spark, dataset):
    expected = model.extract_matched_lines(
        get_logs(dataset, model.reassemble_blocks(dataset.log_blocks), csv=True)
    )
    assert_same_rows(scan.scan_large_csv_logs(spark, dataset.path), expected)


def test_time_range_is_inclusive_and_keeps_null_timestamps(spark, dataset):
    start = datetime(2024, 10, 27)
    end = datetime(2024, 10, 29)
    lines = model.extract_matched_lines(get_logs(dataset))
    expected = [
        line for line in lines if start <= (line["line_timestamp"] or start) <= end
    ]
    assert_same_rows(scan.scan_time_range(spark, dataset.path), expected)


def test_time_range_bounds_are_optional(spark, awkward_data):
    start = datetime(2024, 10, 29)
    lines = model.extract_matched_lines(get_logs(awkward_data))
    lines_since_start = [
        line for line in lines if (line["line_timestamp"] or start) >= start
    ]
    assert_same_rows(scan.scan_time_range(spark, awkward_data.path, None, None), lines)
    assert_same_rows(
        scan.scan_time_range(spark, awkward_data.path, str(start), None),
        lines_since_start,
    )


def test_malformed_bound_is_rejected_before_reading(spark):
    with pytest.raises(ValueError, match="27/10/2024"):
        scan.scan_time_range(spark, "no-such-folder", start="27/10/2024")


def test_check_keywords(spark, dataset, tmp_path):
    expected = [
        {
            "system_type": system["system_type"],
            "keyword": keyword,
            "first_position": model.parse_keywords(system).index(keyword) + 1,
            "times_listed": count,
            "valid_pattern": model.compiled(keyword) is not None,
        }
        for system in dataset.scan_config
        for keyword, count in Counter(model.parse_keywords(system)).items()
    ]
    config_path = write_config(tmp_path / "config.json", dataset.scan_config)
    assert_same_rows(scan_reports.check_keywords(spark, config_path), expected)


def test_select_new_files_classifies_each_file(spark, dataset):
    watermarks = model.watermarks_to_dict(dataset.run_watermarks)

    def classify_file(file):
        reasons = {
            "wrong_extension": not model.has_log_extension(file["file_path"]),
            "not_modified": file["modified_at"] <= model.since(watermarks, file),
            "unreadable": file["file_text"] is None,
            "csv": model.is_csv(file),
        }
        return next((reason for reason, applies in reasons.items() if applies), "flat")

    configured_files = model.join_files_to_systems(
        dataset.scan_config, dataset.log_files
    )
    unconfigured_paths = {file["file_path"] for file in dataset.log_files} - {
        file["file_path"] for file in configured_files
    }
    expected = [
        {
            **file,
            "since_ts": model.since(watermarks, file),
            "verdict": classify_file(file),
        }
        for file in configured_files
    ]
    expected += [
        {
            "file_path": path,
            "system_type": None,
            "since_ts": None,
            "verdict": "unconfigured",
        }
        for path in unconfigured_paths
    ]
    assert_same_rows(scan_reports.select_new_files(spark, dataset.path), expected)


def test_watermarks_advance_only_for_systems_with_new_logs(spark, dataset):
    new_logs = get_new_logs(dataset)
    advanced_systems = {log["system_type"] for log in new_logs}
    expected = [
        {
            "system_type": name,
            "last_run": last_run,
            "advanced": name in advanced_systems,
        }
        for name, last_run in model.advance_watermarks(
            model.watermarks_to_dict(dataset.run_watermarks), new_logs
        ).items()
    ]
    assert_same_rows(
        scan_reports.advance_scan_watermarks(spark, dataset.path), expected
    )


def test_late_arriving_files(spark, dataset):
    watermarks = model.advance_watermarks(
        model.watermarks_to_dict(dataset.run_watermarks), get_new_logs(dataset)
    )
    text_by_path = {file["file_path"]: file["file_text"] for file in dataset.log_files}
    expected = [
        {
            **log,
            "since_ts": model.since(watermarks, log),
            "change_kind": "changed" if log["file_path"] in text_by_path else "new",
        }
        for log in get_logs(dataset, dataset.log_file_updates)
        if log["modified_at"] <= model.since(watermarks, log)
        and (log["file_path"], log["file_text"]) not in text_by_path.items()
    ]
    assert_same_rows(scan_reports.missed_late_files(spark, dataset.path), expected)


def test_registry_mode(spark, dataset):
    outcomes = {row["file_name"]: "registered" for row in dataset.processed_logfiles}
    expected = []
    for log in sorted(
        get_new_logs(dataset), key=lambda log: (log["system_type"], log["file_path"])
    ):
        base_name = log["file_path"].rpartition("/")[2]
        outcome = outcomes.get(base_name, "scanned")
        line_count = (
            len(model.extract_matched_lines([log])) if outcome == "scanned" else 0
        )
        expected.append(
            {
                **log,
                "base_name": base_name,
                "outcome": outcome,
                "stored_lines": line_count,
            }
        )
        outcomes.setdefault(base_name, "name_taken")
    assert_same_rows(scan.scan_skip_processed(spark, dataset.path), expected)


def test_rejected_records(spark, dataset):
    expected = []
    for log in get_logs(dataset, csv=True):
        header, *records = model.records_of(log["file_text"]) or [[]]
        for number, cells in enumerate(records, 1):
            if not 0 < len(cells) == len(header):
                mismatch = (
                    "too_few_cells" if len(cells) < len(header) else "too_many_cells"
                )
                counts = {"cell_count": len(cells), "header_count": len(header)}
                location = {"file_name": log["file_path"], "line_number": number}
                expected.append(
                    {
                        **log,
                        **location,
                        **counts,
                        "reason": mismatch if cells else "empty",
                    }
                )
    assert_same_rows(scan_reports.csv_rejected_records(spark, dataset.path), expected)


def test_header_variants(spark, dataset):
    def add_header_info(log):
        header = model.records_of(log["file_text"])[0]
        required = ("level", "message", "serviceName", "timestamp", "userId")
        missing = ",".join(name for name in required if name not in header)
        return {**log, "header_text": "|".join(header), "missing_fields": missing}

    non_empty_logs = [
        add_header_info(log) for log in get_logs(dataset, csv=True) if log["file_text"]
    ]
    expected = [
        {
            **logs[0],
            "file_count": len(logs),
            "kept_records": len(model.extract_matched_lines(logs)),
            "first_modified": min(log["modified_at"] for log in logs),
            "last_modified": max(log["modified_at"] for log in logs),
        }
        for logs in group_rows(
            non_empty_logs, "system_type", "header_text", "missing_fields"
        ).values()
    ]
    assert_same_rows(scan_reports.csv_header_variants(spark, dataset.path), expected)


def test_files_without_matches(spark, dataset):
    def get_reason(log):
        default_reason = "no_valid_record" if model.is_csv(log) else "no_keyword"
        return {None: "unreadable", "": "empty"}.get(log["file_text"], default_reason)

    expected = [
        {**log, "file_name": log["file_path"], "reason": get_reason(log)}
        for log in get_logs(dataset)
        if not model.extract_matched_lines([log])
    ]
    assert_same_rows(scan_reports.files_without_matches(spark, dataset.path), expected)


def test_keyword_hit_counts(spark, dataset):
    flat_logs = group_rows(get_logs(dataset, csv=False), "system_type")
    expected = []
    for system in dataset.scan_config:
        keywords = set(model.parse_keywords(system))
        lines = [
            (
                log["file_path"],
                line,
                {keyword for keyword in keywords if model.hits(keyword, line)},
            )
            for log in flat_logs.get(system["system_type"], [])
            for _, line in model.searchable_lines(log["file_text"])
        ]
        for keyword in keywords:
            matches = [entry for entry in lines if keyword in entry[2]]
            counts = {
                "hit_lines": len(matches),
                "hit_files": len({path for path, _, _ in matches}),
                "pattern_only_lines": sum(
                    keyword not in line for _, line, _ in matches
                ),
                "sole_lines": sum(
                    len(matched_keywords) == 1 for _, _, matched_keywords in matches
                ),
            }
            expected.append({**system, "keyword": keyword, **counts})
    assert_same_rows(scan_reports.keyword_hit_counts(spark, dataset.path), expected)


def test_system_detection(spark, dataset):
    keywords_by_system = {
        system["system_type"]: set(model.parse_keywords(system)) - {""}
        for system in dataset.scan_config
    }
    expected = []
    for file in dataset.log_files:
        lines = [line for _, line in model.searchable_lines(file["file_text"])]
        scores = {
            name: sum(
                any(model.hits(keyword, line) for line in lines) for keyword in keywords
            )
            for name, keywords in keywords_by_system.items()
        }
        max_score = max(scores.values())
        top_systems = sorted(
            name for name, score in scores.items() if score == max_score > 0
        ) or [None]
        expected.append(
            {
                **file,
                "detected_system": top_systems[0],
                "score": max_score,
                "tied": len(top_systems) > 1,
            }
        )
    assert_same_rows(scan_reports.detect_system_type(spark, dataset.path), expected)


def get_text_logs(dataset):
    return [
        file
        for file in dataset.log_files
        if file["file_path"].endswith((".log", ".txt"))
    ]


def test_line_timestamps(spark, dataset):
    expected = [
        {**file, "line_number": number, "line_ts": timestamp, "ts_source": source}
        for file in get_text_logs(dataset)
        for number, line in enumerate(model.split_lines(file["file_text"]), 1)
        for timestamp, source in [model.extract_timestamp(line, file["modified_at"])]
    ]
    assert_same_rows(scan_reports.line_timestamps(spark, dataset.path), expected)


def test_stack_traces(spark, dataset):
    def is_trace_line(numbered_line):
        return re.match(r"[ \t]+at |Caused by: ", numbered_line[1]) is not None

    expected = []
    for file in get_text_logs(dataset):
        lines = dict(enumerate(model.split_lines(file["file_text"]), 1))
        for trace in [
            dict(group)
            for is_trace, group in groupby(lines.items(), is_trace_line)
            if is_trace
        ]:
            causes = [
                line[11:].strip()
                for line in trace.values()
                if line.startswith("Caused")
            ]
            event = {
                "first_line": min(trace),
                "last_line": max(trace),
                "frames": len(trace) - len(causes),
                "headline": lines[min(trace) - 1].strip() if min(trace) > 1 else None,
                "root_cause": causes[-1] if causes else None,
            }
            expected += [{**file, **event}] if event["frames"] else []
    assert_same_rows(scan_reports.stack_trace_events(spark, dataset.path), expected)


def test_blind_spots_report_lines_missed_by_keywords(spark, tmp_path):
    texts = [
        "Run ID: 1\nERROR x\nJob aborted \nidle",
        "fatal y\r\n==== aborted\rWorker terminated",
        None,
    ]
    dataset = Dataset.write(
        tmp_path,
        scan_config=[
            {"system_type": "A", "key_words": "error,run id", "log_file_path": "a"}
        ],
        log_files=[
            {"file_path": f"a/{n}.log", "file_text": text}
            for n, text in enumerate(texts)
        ],
    )
    assert set(
        map(tuple, scan_reports.keyword_blind_spots(spark, dataset.path).collect())
    ) == {
        ("A", "run_id", 1, 0, 0, None),
        ("A", "error", 3, 2, 1, "fatal y"),
        ("A", "failure_marker", 2, 2, 2, "job aborted"),
    }


def test_error_lines_are_either_matched_or_reported_as_missed(spark, dataset):
    matched_errors = filter(
        is_error, model.extract_matched_lines(get_logs(dataset, csv=False))
    )
    blind_spots = group_rows(
        collect_rows(scan_reports.keyword_blind_spots(spark, dataset.path)), "evidence"
    )
    matched_counts = Counter(
        {
            row["system_type"]: row["lines"] - row["lost_lines"]
            for row in blind_spots["error"]
        }
    )
    assert matched_counts == Counter(line["system_type"] for line in matched_errors)
