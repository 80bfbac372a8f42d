"""Work that is spread over many tasks, against the plain windows and loops that it replaces."""

import re
from datetime import timedelta
from itertools import pairwise
from random import Random
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from runledger import schemas
from runledger.catalog import QUERIES, load_duckdb_sql
from runledger.operators import ordered
from runledger.plans import audit, audit_loader, lineage, results_upkeep
from runledger.plans.run_reports import slow_runs
from runledger.plans.scan import (
    parse_csv_block_records,
    parse_csv_records,
    scan_large_csv_logs,
)
from tests.support import audit_model, awkward
from tests.support.builders import START, make_audit_row, make_result_row
from tests.support.scan_model import records_of
from tests.support.tables import (
    Dataset,
    assert_same_rows,
    make_df,
    group_rows,
    collect_rows,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

SMALL_GRAPH_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.shuffle.partitions": "2",
}


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("by_sorting", [True, False])
def test_running_values_equal_a_window(spark, monkeypatch, by_sorting, inclusive):
    monkeypatch.setattr(ordered, "SLICE_BITS", 4)
    # Half of the rows share one key, and most values are null.
    number, value = F.col("id"), F.col("value")
    skewed = spark.range(600).withColumns(
        {"key": number % 2 * (number % 37), "value": F.when(number % 23 < 2, number)}
    )

    result = ordered.with_running_values(
        skewed,
        ["key"],
        ["id"],
        sums={"total": value},
        latest={"last": value},
        inclusive=inclusive,
        slices=None if by_sorting else F.floor(number / 10),
    )

    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(-1000, 0 if inclusive else -1)
    )
    expected = {
        "total": F.zeroifnull(F.sum(value).over(window)),
        "last": F.last(value, True).over(window),
    }
    rows = collect_rows(result.withColumn("task", F.spark_partition_id()))
    assert_same_rows(rows, skewed.withColumns(expected), ignore=["task"])
    assert max(map(len, group_rows(rows, "key", "task").values())) < 200


def test_history_of_slow_runs_crosses_pages(spark, awkward_data):
    result = slow_runs(spark, awkward_data.path, page_size=7)
    assert_same_rows(result, awkward_data.sql(load_duckdb_sql(slow_runs)))


@pytest.fixture
def tiny_parts(monkeypatch):
    for module in (audit, audit_loader, results_upkeep):
        monkeypatch.setattr(module, "PART_LINES", 3)
    monkeypatch.setattr(audit, "COPIES_PER_TASK", 2)


@pytest.mark.usefixtures("tiny_parts")
@pytest.mark.parametrize(
    "name",
    [
        "audit_coverage",
        "first_error_context",
        "load_stat_lines",
        "rescanned_sessions",
        "session_errors",
        "structured_records",
    ],
)
def test_results_do_not_depend_on_how_sessions_are_cut(spark, awkward_data, name):
    query = QUERIES[name]
    assert_same_rows(
        query(spark, awkward_data.path), awkward_data.sql(load_duckdb_sql(query))
    )


@pytest.mark.usefixtures("tiny_parts")
def test_loaded_records_do_not_depend_on_how_sessions_are_cut(
    spark, awkward_data, tmp_path
):
    lines = awkward_data.logscan_results
    loaded = audit_loader.audit_catch_up(
        spark, Dataset.write(tmp_path, logscan_results=lines).path
    )
    assert_same_rows(loaded, audit_model.audit_records(lines), ignore=["lastupdated"])


def test_every_copy_of_a_statistics_line_gives_a_row(spark, tmp_path):
    counts = {"a": 1, "b": 4096, "c": 4097, "d": 10_000}
    text = "target load summary table: [t] output rows [1] [2] [3] [4]"
    lines = [
        make_result_row(name, 1, text)
        for name, copies in counts.items()
        for _ in range(copies)
    ]
    found = audit.load_stat_lines(
        spark, Dataset.write(tmp_path, logscan_results=lines).path
    )
    assert dict(found.groupBy("logscan_id").count().collect()) == counts


def test_csv_records_equal_the_standard_reader_however_cut(spark):
    random = Random(3)
    texts = {
        f"f{number}": awkward.random_csv_text(random, random.randrange(80))
        for number in range(400)
    }
    texts["long cell"] = 'a,b\n"' + 'x""\n' * 20_000 + '",y\n'
    expected = sorted(
        (path, number, cells, header)
        for path, text in texts.items()
        for header, *records in [records_of(text)]
        for number, cells in enumerate(records, 1)
    )
    whole = [{"file_path": path, "file_text": text} for path, text in texts.items()]
    blocks = [
        block
        for item in texts.items()
        for block in awkward.split_into_blocks(random, *item)
    ]
    blocks = make_df(spark, blocks, schemas.LOG_BLOCKS).withColumn(
        "system_type", F.lit("A")
    )
    for result in (
        parse_csv_records(make_df(spark, whole, schemas.LOG_FILES)),
        parse_csv_block_records(blocks, blocks_per_slice=3),
    ):
        records = result.where(F.col("line_number") > 0)
        found = records.select("file_path", "line_number", "cells", "header").collect()
        assert sorted(map(tuple, found)) == expected

    checked = parse_csv_block_records(blocks, blocks_per_slice=3, check_widths=True)
    fitting = checked.where(
        (F.col("line_number") > 0) & (F.size("cells") == F.size("header"))
    )
    found = fitting.select("file_path", "line_number", "cells", "header").collect()
    assert sorted(map(tuple, found)) == [
        row for row in expected if len(row[2]) == len(row[3])
    ]


def test_rest_of_a_file_after_an_unclosed_quote_is_not_assembled(spark):
    texts = [
        'a,b,c\n1,"two,\n',
        'lines",3\n4,"never closed,6\n',
        *["7,8,9\n" * 50] * 200,
    ]
    blocks = [
        {"file_path": "f", "block_no": number, "block_text": text}
        for number, text in enumerate(texts)
    ]
    blocks = make_df(spark, blocks, schemas.LOG_BLOCKS).withColumn(
        "system_type", F.lit("A")
    )
    found = (
        parse_csv_block_records(blocks, check_widths=True)
        .select("line_number", "cells")
        .collect()
    )
    assert dict(found) == {0: ["a", "b", "c"], 1: ["1", "two,\nlines", "3"]}


def test_no_exchange_carries_the_text_of_blocks(
    spark, awkward_data, as_if_large, capsys
):
    def explained(write):
        def explain_and_write(writer, *arguments, **options):
            writer._df.explain("formatted")
            write(writer, *arguments, **options)

        return mock.patch.object(DataFrameWriter, write.__name__, explain_and_write)

    with explained(DataFrameWriter.parquet), explained(DataFrameWriter.saveAsTable):
        scan_large_csv_logs(spark, awkward_data.path)
    carried = re.findall(r"Exchange\nInput (.*)", capsys.readouterr().out)
    assert len(carried) > 5 and not any("block_text" in columns for columns in carried)


def test_paths_through_a_hub_take_several_tasks(spark):
    name = F.col("id").cast("string")
    hub = F.lit("hub")
    inward = spark.range(60).select(
        name.alias("source"), hub.alias("target"), F.lit(1).alias("hops")
    )
    outward = inward.toDF("target", "source", "hops")
    paths = lineage.extend_paths(inward.checkpoint(), outward.checkpoint())
    per_task = [
        count for _, count in paths.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(per_task) == 3600 and max(per_task) < 2400


def find_reachable_nodes(edges, start):
    seen, frontier = set(), {start}
    while frontier:
        seen |= frontier
        frontier = {target for source, target in edges if source in frontier} - seen
    return seen


def compute_reload_order(spark, folder, edges, memory):
    runs = [
        make_audit_row(f"r{n}", reads=[one], writes=[other])
        for n, (one, other) in enumerate(edges)
    ]
    dataset = Dataset.write(folder, audit_records=runs)
    return collect_rows(lineage.lineage_reload_order(spark, dataset.path, memory))


def test_cycles_and_waves_do_not_depend_on_memory(spark, settings, tmp_path):
    settings(SMALL_GRAPH_CONF)
    random = Random(11)
    edges = [
        (f"{random.randrange(20):02}", f"{random.randrange(20):02}") for _ in range(28)
    ]
    reach = {node: find_reachable_nodes(edges, node) for edge in edges for node in edge}
    cycles = {
        frozenset(other for other in reach[node] if node in reach[other])
        for node in reach
    }
    assert max(map(len, cycles)) > 2
    units = group_rows(
        compute_reload_order(spark, tmp_path / "cyclic", edges, memory=2), "unit_name"
    )
    assert {
        frozenset(row["table_name"] for row in rows) for rows in units.values()
    } == cycles

    forward = sorted({(min(edge), max(edge)) for edge in edges if edge[0] != edge[1]})
    depths = {node: 0 for edge in forward for node in edge}
    for source, target in forward:
        depths[target] = max(depths[target], depths[source] + 1)
    waves = compute_reload_order(spark, tmp_path / "forward", forward, memory=1)
    assert {row["table_name"]: row["wave"] for row in waves} == depths


def test_long_chain_takes_few_passes(spark, settings, tmp_path):
    settings(SMALL_GRAPH_CONF)
    length = 300
    names = [f"{number:03}" for number in range(length + 1)]
    runs = [
        make_audit_row(
            one,
            START + timedelta(hours=int(one)),
            failed=True,
            reads=[one],
            writes=[other],
        )
        for one, other in pairwise(names)
    ]
    chain = Dataset.write(tmp_path, audit_records=runs).path

    def rows_and_writes(job):
        spy = mock.patch.object(
            DataFrameWriter,
            "parquet",
            autospec=True,
            side_effect=DataFrameWriter.parquet,
        )
        with spy as write:
            return job(spark, chain).collect(), write.call_count

    paths, path_writes = rows_and_writes(lineage.lineage_downstream)
    assert len(paths) == length * (length + 1) // 2
    assert all(hops == int(target) - int(source) for source, target, hops in paths)
    groups, group_writes = rows_and_writes(lineage.lineage_groups)
    assert sorted(groups) == [(name, "000", length + 1) for name in names]
    roots, root_writes = rows_and_writes(lineage.failure_root_causes)
    assert {(row.logscan_id, row.root_id, row.depth) for row in roots} == {
        (name, "000", int(name)) for name in names[:-1]
    }
    assert path_writes + group_writes + root_writes < 40

    waves, wave_writes = rows_and_writes(lineage.lineage_reload_order)
    assert sorted(waves) == [(name, name, False, int(name)) for name in names]
    assert wave_writes < 40
