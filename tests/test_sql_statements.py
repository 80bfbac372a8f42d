"""Test each query that has a reference SQL statement against DuckDB's result for that statement."""

import pytest

from runledger.catalog import QUERIES, load_duckdb_sql
from tests.support.tables import RESULT_COLUMNS, assert_same_rows, format_schema

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if load_duckdb_sql(query)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_duckdb_reference(spark, dataset, name):
    result = QUERIES[name](spark, dataset.path)
    expected = dataset.sql(load_duckdb_sql(QUERIES[name]))
    assert result.columns == list(expected[0])
    assert format_schema(result) == RESULT_COLUMNS[name]
    assert_same_rows(result, expected)
