"""Convert test rows (lists of dicts) to and from Parquet, Spark and DuckDB."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from runledger import schemas

TABLE_SCHEMAS = {
    "scan_config": schemas.SCAN_CONFIG,
    "run_watermarks": schemas.WATERMARKS,
    "field_mappings": schemas.FIELD_MAPPINGS,
    "log_files": schemas.LOG_FILES,
    "log_file_updates": schemas.LOG_FILES,
    "log_blocks": schemas.LOG_BLOCKS,
    "processed_logfiles": schemas.REGISTRY,
    "logscan_results": schemas.RESULTS,
    "audit_records": schemas.AUDIT,
}

# Expected output schema (column names and types) for each job.
RESULT_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)


class Dataset:
    """A directory of Parquet tables that exposes each table's rows as an attribute."""

    def __init__(self, folder: Path):
        self.path = str(folder)

    @classmethod
    def write(cls, folder: Path, **tables: list[dict]) -> "Dataset":
        """Write all tables to Parquet, leaving any that are not provided empty."""
        folder.mkdir(exist_ok=True)
        for name, schema in TABLE_SCHEMAS.items():
            table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
            pq.write_table(table, f"{folder}/{name}.parquet")
        return cls(folder)

    def __getattr__(self, name: str) -> list[dict]:
        if name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return pq.read_table(f"{self.path}/{name}.parquet").to_pylist()

    def sql(self, statement: str) -> list[dict]:
        """Run DuckDB SQL over the tables."""
        with duckdb.connect() as connection:
            for name in TABLE_SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{self.path}/{name}.parquet'"
                )
            result = connection.sql(statement)
            return [dict(zip(result.columns, row)) for row in result.fetchall()]


def make_df(spark, rows, schema):
    """Create a DataFrame from a list of dicts. Missing keys become nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def format_schema(df) -> str:
    """Format a DataFrame's column names and types as in ``RESULT_COLUMNS``."""
    return ", ".join(" ".join(column) for column in df.dtypes)


def collect_rows(result) -> list[dict]:
    """Collect a DataFrame as a list of dicts. A list is returned unchanged."""
    return result if isinstance(result, list) else result.toArrow().to_pylist()


def assert_same_rows(actual, expected, ignore=()):
    """Assert that rows are equal as multisets on the columns of ``actual``.

    Floats are compared to 12 significant digits. Job output schemas are checked separately
    against ``result_columns.txt``.
    """
    actual, expected = collect_rows(actual), collect_rows(expected)
    columns = [
        name for row in (actual + expected)[:1] for name in row if name not in ignore
    ]

    def to_multiset(rows):
        return Counter(
            tuple(_normalize_value(row[name]) for name in columns) for row in rows
        )

    extra = to_multiset(actual) - to_multiset(expected)
    missing = to_multiset(expected) - to_multiset(actual)
    assert not extra and not missing, (
        f"columns {columns}\n{extra.total()} surplus: {sorted(extra, key=repr)[:3]}"
        f"\n{missing.total()} missing: {sorted(missing, key=repr)[:3]}"
    )


def group_rows(rows, *columns) -> dict:
    """Group rows by the given columns. Keys are scalars for one column and tuples otherwise."""
    groups = {}
    for row in rows:
        key = tuple(row[name] for name in columns)
        groups.setdefault(key[0] if len(columns) == 1 else key, []).append(row)
    return groups


def _normalize_value(value):
    return float(f"{value:.12g}") if isinstance(value, float) else value
