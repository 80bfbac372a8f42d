"""Test that jobs shuffle keys and parsed values, and as little raw log text as possible."""

import hashlib
import json
from contextlib import contextmanager, suppress
from datetime import timedelta
from itertools import pairwise
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from runledger import schemas
from runledger.plans.audit import line_readings, stored_readings
from runledger.plans.audit_loader import catch_up
from runledger.plans.audit_upkeep import deploy_field_rules
from runledger.plans.lineage import lineage_reload_order
from runledger.plans.results_upkeep import maintain_tables
from runledger.sources import lookups, tables
from runledger.streaming.ingest import ingest_deduplicated_lines
from tests.support.builders import START, new_name, make_audit_row, make_result_row
from tests.support.tables import Dataset, assert_same_rows, make_df

SESSIONS, LINES, LINE_BYTES = 20, 20, 10_000
TEXT_BYTES = SESSIONS * LINES * LINE_BYTES
NEXT_DAY = START + timedelta(days=1)


@pytest.fixture
def many_keys(as_if_large, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_LISTED_KEYS", 1)


@pytest.fixture
def lines():
    """Return synthetic hex lines that compress poorly, so shuffling them is measurable."""
    return [
        make_result_row(
            f"s{session}", number, hashlib.shake_128(seed).hexdigest(LINE_BYTES // 2)
        )
        for session in range(SESSIONS)
        for number in range(1, LINES + 1)
        for seed in [bytes([session, number])]
    ]


@contextmanager
def shuffling_less_than(spark, limit):
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(folder) for folder in block_manager.localDirsString()]

    def list_shuffle_files():
        return {
            file for folder in local_dirs for file in folder.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    yield
    sizes = []
    for file in list_shuffle_files() - existing_files:
        # Spark may clean up the files of a completed shuffle at any time.
        with suppress(FileNotFoundError):
            sizes.append(file.stat().st_size)
    assert sum(sizes) < limit


def make_named_table(spark, rows, layout):
    return tables.copy_to_new_table(
        make_df(spark, rows, layout.schema), "table", layout
    )


@pytest.mark.usefixtures("many_keys")
def test_streaming_ingest_shuffles_new_text_only_for_table_layout(
    spark, tmp_path, lines
):
    results_table = make_named_table(spark, [], tables.RESULTS_BY_DAY_LAYOUT)
    next_day_scan = {"scan_timestamp": NEXT_DAY}
    with shuffling_less_than(spark, 1.5 * TEXT_BYTES):
        for batch in (
            [lines[0] | next_day_scan],
            [*lines, lines[0] | next_day_scan, lines[1], lines[2] | next_day_scan],
        ):
            make_df(spark, batch, schemas.RESULTS).write.parquet(
                f"{tmp_path}/in", mode="append"
            )
            ingest_deduplicated_lines(spark, f"{tmp_path}/in", results_table)
    assert_same_rows(spark.table(results_table).drop("scan_day"), lines)


@pytest.mark.usefixtures("many_keys")
@pytest.mark.parametrize("words", [1, lookups.SIEVE_WORDS])
def test_audit_load_shuffles_no_text_and_ignores_false_positives(
    spark, tmp_path, monkeypatch, lines, words
):
    # A one-word Bloom filter lets many other sessions through as false positives.
    monkeypatch.setattr(lookups, "SIEVE_WORDS", words)
    existing_records = [make_audit_row(f"known{number}") for number in range(30)]
    audited_lines = [
        make_result_row(record["logscan_id"], 1, "fatal") for record in existing_records
    ]
    results_table = make_named_table(
        spark, lines + audited_lines, tables.RESULTS_BY_DAY_LAYOUT
    )
    audit_table = make_named_table(spark, existing_records, tables.AUDIT_LAYOUT)
    with shuffling_less_than(spark, TEXT_BYTES / 4):
        catch_up(spark, results_table, audit_table, f"{tmp_path}/state")
    statuses = spark.table(audit_table).select("logscan_id", "run_status").collect()
    assert sorted(statuses) == sorted(
        {(row["id"], "Success") for row in lines + audited_lines}
    )


@pytest.mark.usefixtures("many_keys")
@pytest.mark.parametrize("words", [1, 8, lookups.SIEVE_WORDS])
def test_split_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(lookups, "SIEVE_WORDS", words)
    df = spark.range(600).select(F.nullif(F.col("id") % 300, F.lit(0)).alias("id"))
    matched_df, unmatched_df = lookups.KeyLookup(spark.range(1, 100)).split(df)
    assert sorted(row.id for row in matched_df.collect()) == sorted(
        [*range(1, 100)] * 2
    )
    assert sorted(row.id or 0 for row in unmatched_df.collect()) == sorted(
        [0, *range(100, 300)] * 2
    )


@pytest.mark.usefixtures("many_keys")
def test_maintenance_shuffles_text_only_for_duplicates(spark, lines):
    old = lines[:-LINES]
    recent = [row | {"scan_timestamp": NEXT_DAY} for row in lines[-LINES:]]
    results_table = make_named_table(
        spark, [*old, *recent, old[0], recent[0]], tables.RESULTS_BY_DAY_LAYOUT
    )
    audit_table = make_named_table(spark, [make_audit_row("s0")], tables.AUDIT_LAYOUT)
    archive_table = new_name("archive")
    with shuffling_less_than(spark, TEXT_BYTES / 4):
        maintain_tables(spark, results_table, audit_table, archive_table, str(NEXT_DAY))
    assert_same_rows(spark.table(results_table).drop("scan_day"), recent)
    assert_same_rows(spark.table(archive_table).select(schemas.RESULTS.names), old)


def test_reload_order_uses_no_broadcasts(spark, tmp_path):
    runs = [
        make_audit_row(source, reads=[source], writes=[target])
        for source, target in pairwise("abcbd")
    ]
    original_write = DataFrameWriter.parquet
    plans = []

    def get_physical_plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        order_df = lineage_reload_order(
            spark, Dataset.write(tmp_path, audit_records=runs).path
        )
    assert sorted(order_df.collect()) == [
        ("a", "a", False, 0),
        ("b", "b", True, 1),
        ("c", "b", True, 1),
        ("d", "d", False, 2),
    ]
    assert not [
        plan for plan in [*plans, get_physical_plan(order_df)] if "Broadcast" in plan
    ]


@pytest.mark.usefixtures("many_keys")
def test_rule_deployment_does_not_shuffle_lines_or_unchanged_records(
    spark, tmp_path, lines
):
    rule = {
        "rule_id": 1,
        "field_name": "start",
        "field_regex": r"^(\w)",
        "keep_all": False,
    }
    (tmp_path / "rules.json").write_text(json.dumps([rule]))
    history = [
        make_audit_row(f"gone{n}", warnings=row["matching_line"])
        for n, row in enumerate(lines)
    ]
    results_table = make_named_table(spark, lines, tables.RESULTS_BY_DAY_LAYOUT)
    audit_table = make_named_table(
        spark,
        history + [make_audit_row(f"s{n}") for n in range(SESSIONS)],
        tables.AUDIT_LAYOUT,
    )
    with shuffling_less_than(spark, TEXT_BYTES / 4):
        deploy_field_rules(
            spark,
            results_table,
            audit_table,
            f"{tmp_path}/state",
            f"{tmp_path}/rules.json",
        )
    expected = {
        row["id"]: json.dumps({"start": [row["matching_line"][0]]})
        for row in lines[::LINES]
    }
    expected |= {record["logscan_id"]: None for record in history}
    actual = spark.table(audit_table).select("logscan_id", "mapped_fields").collect()
    assert sorted(actual) == sorted(expected.items())


def test_parsed_lines_are_colocated_by_session(spark, as_if_large):
    errors = [
        make_result_row(name, n, f"error {n}") for name in "abcd" for n in range(1, 30)
    ]
    parsed_df = stored_readings(
        line_readings(make_df(spark, errors * 2, schemas.RESULTS))
    )
    assert parsed_df.groupBy("copies").count().collect() == [(2, len(errors))]
    assert parsed_df.select("id", "_metadata.file_path").distinct().count() == 4
