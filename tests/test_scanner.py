"""End-to-end scanner tests on real folders: stored results, warnings and failure recovery."""

import os
from datetime import datetime, timedelta
from functools import partial
from unittest import mock

import pytest
from pyspark.sql import functions as F

from runledger import schemas
from runledger.plans import scan
from runledger.plans.audit_loader import scan_and_audit
from runledger.plans.scan import run_scan
from runledger.sources import listing, tables
from runledger.sources.folders import list_folders
from runledger.sources.settings import read_current_watermarks
from tests.support import scan_model as model
from tests.support.builders import (
    START,
    snapshot_storage,
    corrupt_parquet_rows,
    write_config,
    write_log,
)
from tests.support.tables import assert_same_rows, make_df, group_rows, collect_rows

SYSTEMS = [
    {"system_type": "A", "key_words": "error", "log_file_path": "a"},
    {"system_type": "B", "key_words": "error", "log_file_path": "b"},
]


@pytest.fixture
def scanner(spark, tmp_path):
    config_path = write_config(tmp_path / "config.json", SYSTEMS)
    paths = config_path, f"{tmp_path}/state", f"{tmp_path}/results"
    return partial(run_scan, spark, *paths, log_root=str(tmp_path))


def stored_lines(spark, tmp_path):
    return collect_rows(
        spark.read.parquet(f"{tmp_path}/results").drop("scan_day", "system")
    )


def read_line_locations(spark, tmp_path):
    return sorted(
        (row["file_name"], row["line_number"]) for row in stored_lines(spark, tmp_path)
    )


def collect_warnings(journal):
    warnings_df = journal.select("system_type", "notice", "subject").dropna(
        subset=["notice"]
    )
    return set(map(tuple, warnings_df.collect()))


@pytest.mark.parametrize("block_bytes", [1 << 20, 41])
def test_scan_handles_edge_case_folders(
    spark, awkward_data, scanner, tmp_path, block_bytes
):
    for file in awkward_data.log_files:
        # Simulate an unreadable file with synthetic bytes that are not valid UTF-8.
        content = (
            b"error\n" * 20 + b"\xff"
            if file["file_text"] is None
            else file["file_text"]
        )
        write_log(tmp_path, file["file_path"], content, file["modified_at"])
    write_config(tmp_path / "config.json", awkward_data.scan_config)
    watermarks_path = f"{tmp_path}/state/watermarks"
    make_df(spark, awkward_data.run_watermarks, schemas.WATERMARKS).write.parquet(
        watermarks_path
    )

    journal = scanner(errors="strict", block_bytes=block_bytes)

    initial_watermarks = model.watermarks_to_dict(awkward_data.run_watermarks)
    logs = model.select_new_logs(
        awkward_data.scan_config, awkward_data.log_files, initial_watermarks
    )
    lines = stored_lines(spark, tmp_path)
    assert_same_rows(
        lines, model.extract_matched_lines(logs), ignore=["id", "scan_timestamp"]
    )
    assert {line["scan_timestamp"] for line in lines} == {journal.first()["scanned_at"]}
    sessions = group_rows(lines, "id", "system_type", "file_name")
    files = group_rows(lines, "system_type", "file_name")
    assert len(sessions) == len(group_rows(lines, "id")) == len(files)
    assert read_current_watermarks(spark, watermarks_path) == model.advance_watermarks(
        initial_watermarks, logs
    )
    file_warnings = {
        (
            log["system_type"],
            "unreadable_file" if log["file_text"] is None else "no_match",
            log["file_path"],
        )
        for log in logs
        if not model.extract_matched_lines([log])
    }
    assert collect_warnings(journal) == file_warnings | {
        ("WEB", "malformed_watermark", "27/10/2024"),
        ("WEB", "invalid_pattern", "step [3"),
        ("WEB", "invalid_pattern", "*stop*"),
        ("GONE", "missing_folder", "logs/gone"),
    }


def test_incremental_scan_reads_only_modified_files(spark, scanner, tmp_path):
    # The watermark is truncated to seconds, so this file stays newer than it.
    write_log(tmp_path, "a/same.log", "error\n", START + timedelta(milliseconds=500))
    write_log(tmp_path, "b/grows.log", "error\n")
    scanner()
    write_log(tmp_path, "b/grows.log", "error\nerror\n", START + timedelta(hours=1))
    write_log(
        tmp_path,
        "a/same.log",
        "rewritten\nerror\n",
        START + timedelta(milliseconds=500),
    )
    write_log(tmp_path, "b/late.log", "error\n", START)

    journal = scanner()

    assert read_line_locations(spark, tmp_path) == [
        ("a/same.log", 1),
        *[("b/grows.log", number) for number in (1, 1, 2)],
    ]
    assert len(group_rows(stored_lines(spark, tmp_path), "id")) == 3
    assert collect_warnings(journal) == set()


def test_restart_recovers_from_partial_write(spark, scanner, tmp_path):
    write_log(tmp_path, "a/x.log", "error\nfine\nerror\nerror")
    original_append = scan.append_missing_lines

    def append_partial_then_fail(lines, *args):
        original_append(lines.where(F.col("line_number") == 3), *args)
        raise InterruptedError

    with mock.patch.object(scan, "append_missing_lines", append_partial_then_fail):
        with pytest.raises(InterruptedError):
            scanner()
    assert read_current_watermarks(spark, f"{tmp_path}/state/watermarks") == {}

    scanner()
    assert read_current_watermarks(spark, f"{tmp_path}/state/watermarks") == {
        "A": str(START)
    }
    assert read_line_locations(spark, tmp_path) == [
        ("a/x.log", 1),
        ("a/x.log", 3),
        ("a/x.log", 4),
    ]


def test_registered_file_names_are_not_rescanned(spark, scanner, tmp_path):
    registry_path = f"{tmp_path}/registry"
    write_log(tmp_path, "a/x.log", "error")
    write_log(tmp_path, "b/x.log", "error")
    write_log(tmp_path, "b/quiet.log", "fine")
    scanner(registry_path=registry_path)
    write_log(tmp_path, "b/quiet.log", "error", datetime(2025, 1, 1))

    journal = scanner(registry_path=registry_path)

    assert [entry["outcome"] for entry in collect_rows(journal)] == ["registered"]
    watermarks = read_current_watermarks(spark, f"{tmp_path}/state/watermarks")
    assert watermarks == {"A": str(START), "B": "2025-01-01 00:00:00"}
    assert read_line_locations(spark, tmp_path) == [("a/x.log", 1)]
    registered = [
        row["file_name"] for row in collect_rows(spark.read.parquet(registry_path))
    ]
    assert sorted(registered) == ["quiet.log", "x.log"]


def test_time_range_keeps_lines_in_range_or_without_timestamp(spark, scanner, tmp_path):
    timestamps = ["2024-10-01 09:59:59.999", "2024-10-01 10:00:00.000", "some time"]
    write_log(
        tmp_path, "a/x.log", "".join(f"{timestamp} error\n" for timestamp in timestamps)
    )
    scanner(start="2024-10-01 10:00:00", registry_path=f"{tmp_path}/registry")
    assert read_line_locations(spark, tmp_path) == [("a/x.log", 2), ("a/x.log", 3)]

    scanner(registry_path=f"{tmp_path}/registry")
    assert read_line_locations(spark, tmp_path) == [
        ("a/x.log", number) for number in (1, 2, 3)
    ]


def test_transient_read_error_causes_no_data_loss(spark, scanner, tmp_path):
    write_log(tmp_path, "a/x.log", "error\n")
    (tmp_path / "outage" / "x.log").mkdir(parents=True)
    original_read = scan.read_blocks

    def read_during_outage(files, *args):
        return original_read(
            files.withColumn("folder_uri", F.lit(f"{tmp_path}/outage")), *args
        )

    with mock.patch.object(scan, "read_blocks", read_during_outage):
        with pytest.raises(Exception, match="OSError"):
            scanner()
    scanner()
    assert read_line_locations(spark, tmp_path) == [("a/x.log", 1)]


def test_unreadable_file_can_be_retried(spark, scanner, tmp_path):
    # The invalid UTF-8 byte is synthetic test data.
    write_log(tmp_path, "a/old.log", b"error \xff")
    write_log(tmp_path, "a/new.log", "error", START + timedelta(hours=1))
    assert ("A", "unreadable_file", "a/old.log") in collect_warnings(
        scanner(errors="strict")
    )

    scanner(retry_unreadable=True)
    assert read_line_locations(spark, tmp_path) == [("a/new.log", 1), ("a/old.log", 1)]
    assert read_current_watermarks(spark, f"{tmp_path}/state/watermarks") == {
        "A": "2024-10-01 01:00:00"
    }


def test_ad_hoc_file_scan_is_stateless(spark, tmp_path):
    # The invalid UTF-8 byte is synthetic test data.
    files = {
        "x.out": "fine\n[Warning] a",
        "b/y.CSV": "h\n1",
        "quiet": "warning",
        "bad": b"\xff",
    }
    for path, content in files.items():
        write_log(tmp_path, path, content)
    scan_args = [*files, "gone/z.log"], ["[WARNING]"], "ADHOC", f"{tmp_path}/results"
    report = scan.scan_files(spark, *scan_args, log_root=str(tmp_path), errors="strict")
    assert sorted(report.collect()) == [
        ("b/y.CSV", 1, None),
        ("bad", 0, "unreadable_file"),
        ("gone/z.log", 0, "missing_file"),
        ("quiet", 0, "no_match"),
        ("x.out", 1, None),
    ]
    assert read_line_locations(spark, tmp_path) == [("b/y.CSV", 1), ("x.out", 2)]


def test_invalid_utf8_and_substring_mode(spark, tmp_path):
    # The invalid UTF-8 byte is synthetic test data.
    write_log(tmp_path, "a/x.log", b"a.b \xff\na-b\n")
    system = {
        "log_file_path": str(tmp_path / "a"),
        "key_words": "a.b",
        "system_type": "A",
    }
    config_path = write_config(tmp_path / "config.json", [system])
    run_scan(
        spark,
        config_path,
        f"{tmp_path}/state",
        f"{tmp_path}/results",
        use_patterns=False,
    )
    assert [row["matching_line"] for row in stored_lines(spark, tmp_path)] == ["a.b �"]


@pytest.mark.parametrize("names", [["A", "A"], [None]])
def test_invalid_config_is_rejected(spark, tmp_path, names):
    systems = [
        {"system_type": name, "key_words": "x", "log_file_path": "a"} for name in names
    ]
    with pytest.raises(ValueError, match="System"):
        run_scan(
            spark, write_config(tmp_path / "config.json", systems), "unused", "unused"
        )


def test_runs_without_new_data_leave_storage_unchanged(spark, tmp_path):
    # Both files stay newer than the watermark, which is truncated to seconds.
    write_log(tmp_path, "a/x.log", "error", START + timedelta(milliseconds=5))
    write_log(tmp_path, "a/quiet.log", "fine", START + timedelta(milliseconds=6))
    config_path = write_config(tmp_path / "config.json", SYSTEMS)
    paths = [
        config_path,
        *(f"{tmp_path}/{name}" for name in ("state", "results", "audit")),
    ]
    scan_and_audit(spark, *paths, log_root=str(tmp_path))

    before = snapshot_storage(spark, tmp_path)
    for _ in range(2):
        journal = scan_and_audit(spark, *paths, log_root=str(tmp_path))
        assert collect_warnings(journal) == {("B", "missing_folder", "b")}
    assert snapshot_storage(spark, tmp_path) == before


def test_scan_skips_historical_data_in_catalog_table(spark, tmp_path):
    old_timestamp = F.to_timestamp_ntz(F.lit("2020-01-01"))
    history_df = make_df(
        spark, [{"id": digit * 32} for digit in "0f"], schemas.RESULTS
    ).coalesce(1)
    history_df = history_df.withColumn("scan_timestamp", old_timestamp)
    results_table = tables.copy_to_new_table(
        history_df, "results", tables.TableLayout(history_df.schema), f"{tmp_path}/t"
    )
    (old_file,) = tmp_path.glob("t/*.parquet")
    corrupt_parquet_rows(old_file)
    os.utime(old_file, (datetime(2020, 1, 1).timestamp(),) * 2)

    write_log(tmp_path, "a/x.log", "error\nerror")
    config_path = write_config(tmp_path / "config.json", SYSTEMS[:1])
    journal = run_scan(
        spark, config_path, f"{tmp_path}/state", results_table, log_root=str(tmp_path)
    )
    assert [entry.stored_lines for entry in journal.collect()] == [2]


def test_only_changed_blocks_of_growing_file_are_scanned(spark, scanner, tmp_path):
    original_read = scan.read_blocks
    scanned_blocks = []

    def spy_read_blocks(*args):
        blocks, any_large = original_read(*args)
        scanned_blocks.append(
            {block.block_no for block in blocks.collect() if block.block_text}
        )
        return blocks, any_large

    def scan_version(hour, lines, keywords="error"):
        modified_at = START + timedelta(hours=hour)
        system = {**SYSTEMS[0], "key_words": keywords}
        file = {
            "file_path": "a/x.log",
            "file_text": "".join(lines),
            "modified_at": modified_at,
        }
        write_log(tmp_path, *file.values())
        write_config(tmp_path / "config.json", [system])
        with mock.patch.object(scan, "read_blocks", spy_read_blocks):
            scanner(block_bytes=100)
        actual = [
            row
            for row in stored_lines(spark, tmp_path)
            if row["modified_at"] == modified_at
        ]
        expected = model.extract_matched_lines(model.select_logs([system], [file]))
        assert_same_rows(actual, expected, ignore=["id", "scan_timestamp"])
        return scanned_blocks.pop()

    # Each block holds ten lines. The edit keeps the byte length but shifts later line numbers by one.
    lines = [
        f"{'other' if number % 3 else 'error'} {number:03}\n" for number in range(75)
    ]
    assert scan_version(0, lines[:45]) == {0, 1, 2, 3, 4}
    lines[13] = "error\nnew\n"
    assert scan_version(1, lines) == {1, 4, 5, 6, 7}
    assert scan_version(2, lines, "error,other 00") == set(range(8))


def test_sharded_and_inventory_listings_match_direct_listing(
    spark, tmp_path, monkeypatch
):
    for number in range(30):
        write_log(
            tmp_path,
            f"a/{number}.log",
            "x" * number,
            START + timedelta(microseconds=number),
        )
    write_log(tmp_path, "a/below/other.log", "")
    monkeypatch.setattr(listing, "_BATCH_FILES", 4)
    batches = listing.iter_listing_batches("a", f"{tmp_path}/a", 0, 3)
    assert max(batch.num_rows for batch in batches) == 4

    direct_df, missing_folders = list_folders(spark, str(tmp_path), ["a", "gone"])
    sharded_df, _ = list_folders(
        spark, str(tmp_path), ["a", "gone"], tasks_per_folder=3
    )
    assert (direct_df.count(), missing_folders, len(sharded_df.inputFiles())) == (
        30,
        ["gone"],
        3,
    )
    assert_same_rows(sharded_df, direct_df)

    subfolder_df = direct_df.withColumn(
        "file_path", F.replace("file_path", F.lit("/"), F.lit("/below/"))
    )
    direct_df.union(subfolder_df).drop("folder_uri").write.parquet(
        f"{tmp_path}/inventory"
    )
    inventory_df, _ = list_folders(
        spark, str(tmp_path), ["a"], inventory_path=f"{tmp_path}/inventory"
    )
    assert_same_rows(inventory_df, direct_df)
