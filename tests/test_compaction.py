"""Test that small-file compaction preserves rows and reduces the files later runs read."""

import os
import time
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from runledger import schemas
from runledger.cli import main
from runledger.plans.audit_loader import AUDIT_WATERMARK_KEY, catch_up
from runledger.plans.compaction import compact_state, compact_tables
from runledger.plans.scan import run_scan
from runledger.sources import tables
from runledger.sources.settings import read_current_watermarks
from tests.support.builders import (
    START,
    snapshot_storage,
    make_audit_row,
    fail_on_alter_table,
    make_result_row,
    write_config,
    write_log,
)
from tests.support.tables import assert_same_rows, make_df

DAYS = [START + timedelta(days=offset) for offset in range(4)]
COUNT_COLUMNS = [
    "partition",
    "rows_before",
    "rows_after",
    "files_before",
    "files_after",
]


def make_fragmented_results(spark):
    """Create two four-file partitions of duplicated rows and one single-file partition."""
    lines = [
        make_result_row(f"s{n % 5}", n, "x", day) for day in DAYS[:2] for n in range(40)
    ] * 2
    lines.append(make_result_row("alone", 1, None, DAYS[2]))
    df = make_df(spark, lines, schemas.RESULTS).repartition(4, "line_number")
    return tables.copy_to_new_table(df, "results", tables.RESULTS_BY_DAY_LAYOUT), lines


def corrupt_state_files(tmp_path):
    """Corrupt the state files appended by earlier runs and backdate them by one day."""
    yesterday = time.time() - 86_400
    for file in tmp_path.glob("state/*/part-*"):
        file.write_bytes(b"not Parquet")
        os.utime(file, (yesterday, yesterday))


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(spark):
    results, lines = make_fragmented_results(spark)
    records_df = make_df(
        spark, [make_audit_row(f"r{n}") for n in range(40)], schemas.AUDIT
    )
    records_df = records_df.withColumn("owner", F.lit("team")).repartition(
        4, "logscan_id"
    )
    audit = tables.copy_to_new_table(records_df, "audit", tables.AUDIT_LAYOUT)
    in_flight_df = spark.table(audit)
    old_files = set(spark.table(results).inputFiles())

    assert sorted(
        compact_tables(spark, [results, audit], 3).select(COUNT_COLUMNS).collect()
    ) == [
        ('["2024-10-01"]', 80, 80, 4, 1),
        ('["2024-10-02"]', 80, 80, 4, 1),
        ("[]", 40, 40, 4, 1),
    ]
    assert_same_rows(spark.table(results).drop("scan_day"), lines)
    assert_same_rows(spark.table(audit), records_df)
    assert in_flight_df.count() == 40

    files = set(spark.table(results).inputFiles())
    assert (len(files), len(files & old_files)) == (3, 1)
    assert compact_tables(spark, [results], 3).isEmpty()
    assert set(spark.table(results).inputFiles()) == files


def test_compaction_skips_large_files_and_preserves_rows_if_interrupted(
    spark, monkeypatch, capsys
):
    results, lines = make_fragmented_results(spark)
    with monkeypatch.context() as patch:
        patch.setattr(tables, "SMALL_FILE_BYTES", 100)
        assert compact_tables(spark, [results], 3).isEmpty()

    with fail_on_alter_table(2), pytest.raises(InterruptedError):
        compact_tables(spark, [results], 3)
    assert_same_rows(spark.table(results).drop("scan_day"), lines)
    main(["compact", results, "--min-files=3"], spark)
    assert f"{results}: 4 files merged into 1" in capsys.readouterr().out
    assert_same_rows(spark.table(results).drop("scan_day"), lines)


def test_load_skips_state_files_written_before_compaction(spark, tmp_path):
    results, audit, state = (
        f"{tmp_path}/{name}" for name in ("results", "audit", "state")
    )

    def append_and_load(*lines):
        tables.append(
            make_df(spark, list(lines), schemas.RESULTS),
            results,
            tables.RESULTS_BY_DAY_LAYOUT,
        )
        return catch_up(spark, results, audit, state)

    entry = {"system_type": AUDIT_WATERMARK_KEY, "last_run": str(DAYS[1])}
    make_df(spark, [entry], schemas.WATERMARKS).write.parquet(f"{state}/watermarks")
    append_and_load(
        make_result_row("long", 1, "fatal"), make_result_row("a", 1, "x", DAYS[2])
    )
    compacted = {
        folder for folder, n_files in compact_state(spark, state, 1).items() if n_files
    }
    assert compacted == {"watermarks", "session-days", "session-days-reach"}
    before = snapshot_storage(spark, tmp_path)
    assert not any(compact_state(spark, state, 1).values())
    assert snapshot_storage(spark, tmp_path) == before

    # After this, only the compacted index records the first scan day of session "long".
    corrupt_state_files(tmp_path)
    assert append_and_load(make_result_row("long", 2, "x", DAYS[3])) == DAYS[3]
    status_df = spark.read.parquet(audit).select("logscan_id", "run_status")
    assert sorted(status_df.collect()) == [("a", "Success"), ("long", "Failed")]
    assert compact_state(spark, state, 1)["watermarks"] == 1
    assert read_current_watermarks(spark, f"{state}/watermarks") == {
        AUDIT_WATERMARK_KEY: str(DAYS[3])
    }


def test_scan_detects_stored_files_from_compacted_journal(spark, tmp_path):
    system = {
        "system_type": "ETL",
        "key_words": "error",
        "log_file_path": f"{tmp_path}/logs",
    }
    config = write_config(tmp_path / "config.json", [system])
    state = f"{tmp_path}/state"
    # The file's mtime is in the same second as the watermark, so only the journal marks it stored.
    write_log(tmp_path, "logs/a.log", "error", START + timedelta(milliseconds=1))
    run_scan(spark, config, state, f"{tmp_path}/results")
    assert compact_state(spark, state, 1)["journal"]

    corrupt_state_files(tmp_path)
    write_log(tmp_path, "logs/b.log", "error", DAYS[1])
    journal_df = run_scan(spark, config, state, f"{tmp_path}/results")
    assert sorted(row.outcome for row in journal_df.collect()) == [
        "already_stored",
        "scanned",
    ]
    assert spark.read.parquet(f"{tmp_path}/results").count() == 2


def test_compacted_state_does_not_change_watermark_reads(spark, tmp_path):
    def append_watermarks(**watermarks):
        entries = [
            {"system_type": name, "last_run": text} for name, text in watermarks.items()
        ]
        df = make_df(spark, entries, schemas.WATERMARKS)
        df = df.withColumn("stored_at", F.current_timestamp())
        df.write.parquet(f"{tmp_path}/state/watermarks", mode="append")

    append_watermarks(A="late", B=None)
    compact_state(spark, f"{tmp_path}/state", 1)
    append_watermarks(A="earlier")
    assert read_current_watermarks(spark, f"{tmp_path}/state/watermarks") == {
        "A": "earlier",
        "B": None,
    }

    # A moved directory has no catalog entry, and a new one at the old path inherits no state.
    (tmp_path / "state").rename(tmp_path / "moved")
    assert read_current_watermarks(spark, f"{tmp_path}/moved/watermarks") == {
        "A": "earlier",
        "B": None,
    }
    append_watermarks(C="new")
    assert read_current_watermarks(spark, f"{tmp_path}/state/watermarks") == {
        "C": "new"
    }
    compact_state(spark, f"{tmp_path}/state", 1)
    assert read_current_watermarks(spark, f"{tmp_path}/state/watermarks") == {
        "C": "new"
    }
