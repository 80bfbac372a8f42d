"""Test catalog table updates and key lookups."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F

from runledger.sources import lookups, tables
from runledger.sources.leases import WAIT_SETTING, LeaseTimeoutError, exclusive
from runledger.sources.lookups import KeyLookup
from runledger.sources.storage import materialize
from tests.support.builders import new_name, corrupt_parquet_rows, fail_on_alter_table

SCHEMA = "name string, value long, kind string"
SPECIAL_CHARS_KIND = "it's a/b=%20 \\"
ROWS = [
    ("a", 1, "x"),
    ("b", 2, "x"),
    ("c", 3, None),
    ("d", 4, SPECIAL_CHARS_KIND),
    ("e", 5, "untouched"),
]


def make_layout(partitioned=True):
    return tables.TableLayout(SCHEMA, "name", {"kind": "kind"} if partitioned else {})


def make_work_table(spark, rows):
    return materialize(spark.createDataFrame(rows, SCHEMA).coalesce(1), "rows")


def read_sorted_rows(spark, table):
    return sorted(map(tuple, spark.table(table).collect()), key=repr)


def list_table_files(spark, table):
    return {
        Path(unquote(urlparse(file).path)) for file in spark.table(table).inputFiles()
    }


@pytest.mark.parametrize("external", [True, False])
def test_upsert_rewrites_only_affected_partitions_and_keeps_old_files(
    spark, tmp_path, external
):
    table = new_name("things")
    tables.create(
        make_work_table(spark, ROWS),
        table,
        make_layout(),
        f"{tmp_path}/a b%20" * external,
    )
    files_before = list_table_files(spark, table)

    changes = [
        ("a", 10, "x"),
        ("c", 30, "new"),
        ("d", 40, SPECIAL_CHARS_KIND),
        ("f", 6, "x"),
    ]
    tables.upsert(make_work_table(spark, changes), table, make_layout())
    tables.append(make_work_table(spark, [("g", 7, "x")]), table, make_layout())
    assert read_sorted_rows(spark, table) == sorted(
        [*changes, ROWS[1], ROWS[4], ("g", 7, "x")]
    )

    (unchanged_file,) = files_before & list_table_files(spark, table)
    assert unchanged_file.parent.name == "kind=untouched" and all(
        file.exists() for file in files_before
    )
    unused_paths = {
        Path(path.removeprefix("file:")) for path in tables.unused_paths(spark, table)
    }
    assert {file.parent for file in files_before - {unchanged_file}} <= unused_paths
    assert not any(
        unused_paths & {file, *file.parents} for file in list_table_files(spark, table)
    )

    # The upsert emptied the null partition. Appending to it must not restore its old rows.
    tables.append(make_work_table(spark, [("h", 8, None)]), table, make_layout())
    assert spark.table(table).where("kind IS NULL").collect() == [("h", 8, None)]


@pytest.mark.parametrize(("partitioned", "switch"), [(False, 1), (True, 1), (True, 2)])
def test_interrupted_upsert_loses_no_rows_and_can_be_retried(
    spark, partitioned, switch
):
    table = tables.copy_to_new_table(
        make_work_table(spark, ROWS), "things", make_layout(partitioned)
    )
    changes = [("a", 10, SPECIAL_CHARS_KIND), ("d", 40, "x"), ("f", 6, "x")]

    with fail_on_alter_table(switch), pytest.raises(InterruptedError):
        tables.upsert(make_work_table(spark, changes), table, make_layout(partitioned))
    assert {name for name, _, _ in read_sorted_rows(spark, table)} >= set("abcde")
    assert partitioned or read_sorted_rows(spark, table) == ROWS

    tables.upsert(make_work_table(spark, changes), table, make_layout(partitioned))
    assert read_sorted_rows(spark, table) == sorted([*changes, *ROWS[1:3], ROWS[4]])


def test_replace_preserves_reader_snapshot_and_allows_new_columns(spark):
    table = tables.copy_to_new_table(
        make_work_table(spark, ROWS), "things", make_layout(False)
    )
    snapshot_df = spark.table(table)
    table_root = tables.get_table_root(spark, table)
    for note in ("first", "second"):
        with_note_df = make_work_table(spark, ROWS[:1]).withColumn("note", F.lit(note))
        tables.replace(with_note_df, table, make_layout(False))
    assert read_sorted_rows(spark, table) == [(*ROWS[0], "second")]
    assert (snapshot_df.count(), tables.get_table_root(spark, table)) == (
        len(ROWS),
        table_root,
    )
    assert len(tables.unused_paths(spark, table)) == 2


def test_unused_paths_excludes_live_data_and_requires_lease(spark):
    table = tables.copy_to_new_table(
        make_work_table(spark, ROWS), "things", make_layout()
    )
    partitions_df = (
        spark.table(table)
        .where("kind = 'x'")
        .select(tables.partition_name_column(spark, table))
    )
    tables.rewrite_partitions(
        table, partitions_df, lambda df: df.limit(0), make_layout()
    )
    assert [Path(path).name for path in tables.unused_paths(spark, table)] == ["kind=x"]

    no_wait_session = spark.newSession()
    no_wait_session.conf.set(WAIT_SETTING, "0")
    with exclusive(spark, table), ThreadPoolExecutor(1) as executor, pytest.raises(
        LeaseTimeoutError
    ):
        executor.submit(tables.unused_paths, no_wait_session, table).result()


def test_require_rewritable_rejects_unsupported_tables(spark, tmp_path):
    bucketed_table = new_name("bucketed")
    json_table = new_name("json")
    spark.range(1).write.bucketBy(2, "id").saveAsTable(bucketed_table)
    spark.range(1).write.saveAsTable(json_table, "json")
    for table in (bucketed_table, json_table):
        with pytest.raises(ValueError, match="Parquet"):
            tables.require_rewritable(spark, table)
    with pytest.raises(TypeError, match="name_folder"):
        tables.require_rewritable(spark, str(tmp_path))


def test_key_lookup_pushdown_skips_unrelated_row_groups(spark, tmp_path, monkeypatch):
    name_col = F.md5(F.col("id").cast("string")).alias("name")
    df = spark.range(0, 80_000, 1, 8).select(name_col, "id")
    tables.append(df, f"{tmp_path}/rows", make_layout(False))
    missing_keys_df = spark.range(-990, 0).select(name_col)
    keys_df = df.where("id < 10").select("name").union(missing_keys_df)

    def lookup_ids():
        stored_df = spark.read.parquet(f"{tmp_path}/rows")
        return sorted(row.id for row in KeyLookup(keys_df).find(stored_df).collect())

    with monkeypatch.context() as force_join:
        force_join.setattr(lookups, "MAX_LISTED_KEYS", 999)
        assert lookup_ids() == [*range(10)]
    for file in sorted(tmp_path.glob("rows/*.parquet"))[1:]:
        corrupt_parquet_rows(file)
    assert lookup_ids() == [*range(10)]
    assert not KeyLookup(keys_df.limit(0))
