"""Test the audit loader's handling of batches, timestamp ties, blank sessions and restarts."""

import os
from datetime import timedelta
from pathlib import Path
from typing import NamedTuple
from unittest import mock

import pytest
from pyspark.sql import functions as F

from runledger import schemas
from runledger.plans import audit_loader
from runledger.plans.audit_loader import (
    AUDIT_WATERMARK_KEY,
    MalformedWatermarkError,
    audit_watermark,
    catch_up,
    load_batch,
)
from runledger.plans.audit_upkeep import audit_merge_keep_filled
from runledger.sources import lookups
from runledger.sources.settings import EPOCH, read_current_watermarks
from tests.support.builders import (
    START,
    snapshot_storage,
    corrupt_parquet_rows,
    fail_on_write,
    make_result_row,
)
from tests.support.tables import Dataset, assert_same_rows, make_df, collect_rows

NEXT_DAY = START + timedelta(days=1)


class Paths(NamedTuple):
    results: str
    audit: str
    state: str


@pytest.fixture
def paths(tmp_path):
    names = ("logscan_results.parquet", "audit_records.parquet", "state")
    return Paths(*(str(tmp_path / name) for name in names))


def add_lines(spark, paths, *lines):
    df = make_df(spark, list(lines), schemas.RESULTS)
    writer = df.withColumn("scan_day", F.to_date("scan_timestamp")).write
    writer.parquet(paths.results, mode="append", partitionBy="scan_day")


def set_watermarks(spark, paths, watermarks):
    entries = [
        {"system_type": name, "last_run": str(timestamp)}
        for name, timestamp in watermarks.items()
    ]
    make_df(spark, entries, schemas.WATERMARKS).write.parquet(
        f"{paths.state}/watermarks"
    )


def read_statuses(spark, paths):
    status_df = spark.read.parquet(paths.audit).select("logscan_id", "run_status")
    return sorted(map(tuple, status_df.collect()))


def test_restart_between_batches_loads_sessions_with_tied_timestamps(spark, paths):
    non_blank_rows = [make_result_row(name, 1, "ok") for name in "bcd"]
    add_lines(spark, paths, make_result_row("a", 1, " "), *non_blank_rows)

    with fail_on_write("state/watermarks", after_writing=True), pytest.raises(
        InterruptedError
    ):
        catch_up(spark, *paths, batch_size=2)
    assert read_statuses(spark, paths) == [("b", "Success")]
    assert audit_watermark(spark, f"{paths.state}/watermarks") < START

    assert catch_up(spark, *paths, batch_size=3) == START
    assert read_statuses(spark, paths) == [(name, "Success") for name in "bcd"]


def test_load_includes_rows_before_watermark_and_is_insert_only(spark, paths, tmp_path):
    set_watermarks(spark, paths, {AUDIT_WATERMARK_KEY: NEXT_DAY, "ETL": START})
    add_lines(
        spark, paths, make_result_row("old", 1, "x"), make_result_row("a", 1, "fatal")
    )
    add_lines(
        spark, paths, make_result_row("a", 2, "x", NEXT_DAY + timedelta(milliseconds=1))
    )
    assert load_batch(spark, *paths).collect() == [("a", "inserted", str(NEXT_DAY))]
    assert read_statuses(spark, paths) == [("a", "Failed")]

    add_lines(
        spark,
        paths,
        make_result_row("a", 3, "session completed", NEXT_DAY + timedelta(hours=1)),
    )
    assert load_batch(spark, *paths).collect() == [
        ("a", "already_audited", "2024-10-02 01:00:00")
    ]
    assert read_statuses(spark, paths) == [("a", "Failed")]
    assert read_current_watermarks(spark, f"{paths.state}/watermarks") == {
        AUDIT_WATERMARK_KEY: "2024-10-02 01:00:00",
        "ETL": "2024-10-01 00:00:00",
    }

    merged_df = audit_merge_keep_filled(spark, str(tmp_path))
    assert sorted(
        merged_df.select("logscan_id", "merge_action", "run_status").collect()
    ) == [
        ("a", "updated", "Success"),
        ("old", "inserted", "Success"),
    ]
    lines = collect_rows(spark.read.parquet(paths.results))
    records = collect_rows(merged_df)
    merged_dataset = Dataset.write(
        tmp_path / "next", logscan_results=lines, audit_records=records
    )
    unchanged_df = merged_df.withColumn("merge_action", F.lit("unchanged"))
    assert_same_rows(audit_merge_keep_filled(spark, merged_dataset.path), unchanged_df)


def test_historical_partitions_are_scanned_only_once(spark, paths):
    days = [START + timedelta(days=offset) for offset in range(12)]
    add_lines(spark, paths, make_result_row("long", 1, "fatal"))
    add_lines(
        spark,
        paths,
        *(make_result_row(f"old {day}", 1, "x", day) for day in days[1:10]),
    )
    set_watermarks(spark, paths, {AUDIT_WATERMARK_KEY: days[9]})
    add_lines(spark, paths, make_result_row("a", 1, "x", days[10]))
    catch_up(spark, *paths)

    # Corrupt the intermediate partitions so that the load fails if it reads them.
    for day in days[1:9]:
        for file in Path(paths.results).glob(f"scan_day={day.date()}/*.parquet"):
            mtime_ns = file.stat().st_mtime_ns
            file.write_bytes(b"not Parquet")
            os.utime(file, ns=(mtime_ns, mtime_ns))
    add_lines(spark, paths, make_result_row("long", 2, "x", days[11]))
    assert catch_up(spark, *paths, batch_size=1) == days[11]
    assert read_statuses(spark, paths) == [("a", "Success"), ("long", "Failed")]


def test_late_arriving_row_is_included(spark, paths):
    add_lines(spark, paths, make_result_row("a", 1, "x", NEXT_DAY))
    catch_up(spark, *paths)
    add_lines(spark, paths, make_result_row("b", 1, "fatal"))
    add_lines(spark, paths, make_result_row("b", 2, "x", NEXT_DAY + timedelta(days=1)))
    catch_up(spark, *paths)
    assert read_statuses(spark, paths) == [("a", "Success"), ("b", "Failed")]


def test_batch_avoids_full_scan_of_audit_table_and_index(spark, paths, tmp_path):
    add_lines(
        spark,
        paths,
        *(make_result_row(f"{number:04}", 1, "x") for number in range(1500)),
    )
    catch_up(spark, *paths)
    # The new IDs sort between the old ones, so only the Bloom filters can prune these files.
    for file in [
        *tmp_path.glob("audit*/part*"),
        *tmp_path.glob("state/session-days/part*"),
    ]:
        corrupt_parquet_rows(file)

    new_rows = [
        make_result_row(f"{15 * number:04} new", 1, "x", NEXT_DAY)
        for number in range(100)
    ]
    add_lines(spark, paths, *new_rows)
    assert [row.outcome for row in load_batch(spark, *paths).collect()] == [
        "inserted"
    ] * 100


def test_lookup_falls_back_to_join_for_many_sessions(
    spark, paths, as_if_large, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_LISTED_KEYS", 1)
    add_lines(spark, paths, *(make_result_row(name, 1, "x") for name in "ab"))
    add_lines(
        spark,
        paths,
        make_result_row("c", 1, " "),
        make_result_row("d", 1, "fatal", EPOCH),
    )
    catch_up(spark, *paths)
    add_lines(
        spark, paths, *(make_result_row(name, 20_000, "x", NEXT_DAY) for name in "abcd")
    )
    assert catch_up(spark, *paths) == NEXT_DAY
    assert read_statuses(spark, paths) == [
        *((name, "Success") for name in "abc"),
        ("d", "Failed"),
    ]


def test_idle_loads_skip_parsing_and_leave_storage_unchanged(spark, paths, tmp_path):
    # Both stay pending indefinitely: "a" is in the same second as the watermark, "b" is blank.
    just_after = START + timedelta(milliseconds=1)
    add_lines(spark, paths, make_result_row("a", 1, "x", just_after))
    add_lines(spark, paths, make_result_row("b", 1, " ", NEXT_DAY))
    catch_up(spark, *paths)

    before = snapshot_storage(spark, tmp_path)
    with mock.patch.object(audit_loader, "line_readings", side_effect=AssertionError):
        assert catch_up(spark, *paths) == catch_up(spark, *paths) == START
        outcomes = sorted(load_batch(spark, *paths).collect())
    assert outcomes == [
        ("a", "already_audited", str(START)),
        ("b", "blank", str(START)),
    ]
    assert snapshot_storage(spark, tmp_path) == before


def test_blank_batch_does_not_advance_watermark(spark, paths):
    add_lines(spark, paths, make_result_row("a", 1, None))
    assert load_batch(spark, *paths).collect() == [("a", "blank", str(EPOCH))]
    assert not os.path.exists(paths.state)


def test_load_without_pending_sessions_writes_nothing(spark, paths):
    assert load_batch(spark, *paths).isEmpty()
    assert catch_up(spark, *paths) == EPOCH
    add_lines(spark, paths, make_result_row("a", 1, "x", EPOCH))
    assert load_batch(spark, *paths).isEmpty()
    assert catch_up(spark, *paths) == catch_up(spark, *paths, batch_size=5) == EPOCH
    assert not os.path.exists(paths.audit) and not os.path.exists(paths.state)


def test_malformed_watermark_raises_before_any_write(spark, paths):
    add_lines(spark, paths, make_result_row("a", 1, "x"))
    set_watermarks(spark, paths, {AUDIT_WATERMARK_KEY: "yesterday"})
    with pytest.raises(MalformedWatermarkError):
        load_batch(spark, *paths)
    assert not os.path.exists(paths.audit)
