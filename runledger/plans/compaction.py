"""Compact the small files written by frequent runs, so that later runs open fewer files.

A Bloom filter lets a lookup skip a file's rows, but the file must still be opened, and every run
adds files to the tables and the state folder. These jobs modify no rows and delete no files. They
hold exclusive leases, are safe to interrupt, and write nothing if there are too few small files.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger import schemas
from runledger.plans.audit_loader import (
    INDEX,
    INDEX_LAYOUT,
    INDEX_REACH,
    INDEX_COVERAGE_LAYOUT,
    furthest_reach,
)
from runledger.plans.scan import JOURNAL_LAYOUT
from runledger.sources import tables
from runledger.sources.leases import exclusive
from runledger.sources.settings import latest_entries
from runledger.sources.state import merge_state
from runledger.sources.storage import Table

# Minimum number of files that justifies a rewrite.
MIN_FILES = 8

# Lookup key columns: one for result lines, one for audit records and alerts.
_TABLE_KEYS = (tables.RESULTS_LAYOUT.key, tables.AUDIT_LAYOUT.key)


def compact_tables(
    spark: SparkSession, table_names: Sequence[Table], min_files: int = MIN_FILES
) -> DataFrame:
    """Compact small files in the given results, archive, audit or alert tables, one at a time.

    Returns one row per ``table_name`` and compacted ``partition``, with its row, file and byte
    counts before and after compaction, as read through the catalog table.
    """
    if not table_names or min_files < 2:
        raise ValueError("Merging needs a table, and at least two files.")
    tables.require_rewritable(spark, *table_names)
    reports = []
    for table, schema in {
        name: spark.table(name).schema for name in table_names
    }.items():
        layout = tables.TableLayout(
            schema, next((key for key in _TABLE_KEYS if key in schema.names), None)
        )
        with exclusive(spark, table):
            partition_stats = tables.compact_small_files(
                spark, table, layout, min_files
            )
        reports.append(
            partition_stats.select(F.lit(str(table)).alias("table_name"), "*")
        )
    return reduce(DataFrame.unionByName, reports)


def compact_state(
    spark: SparkSession, state_path: str, min_files: int = MIN_FILES
) -> dict[str, int]:
    """Compact the watermarks, journal and index; return the count of new files merged for each."""
    folders = {
        "watermarks": (tables.TableLayout(schemas.WATERMARK_HISTORY), latest_entries),
        "journal": (JOURNAL_LAYOUT, DataFrame.distinct),
        INDEX: (INDEX_LAYOUT, DataFrame.distinct),
        INDEX_REACH: (INDEX_COVERAGE_LAYOUT, furthest_reach),
    }
    with exclusive(spark, state_path):
        return {
            name: merge_state(
                spark, f"{state_path}/{name}", layout, compact_fn, min_files
            )
            for name, (layout, compact_fn) in folders.items()
        }
