"""Publish reports as catalog tables that dashboards can query at any time."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from runledger.sources import tables
from runledger.sources.leases import exclusive
from runledger.sources.storage import Table, materialize, read_or_empty, scratch_folder

Report = Callable[[SparkSession, tables.Dataset], DataFrame]


def refresh_reports(
    spark: SparkSession, audit: str, reports: Mapping[Table, Report]
) -> list[Table]:
    """Refresh each report table from the current audit table and return the tables that changed.

    A report is any job that reads only the audit table, such as ``run_reports.task_scorecard``.
    Reports are fully recomputed because a corrected record may have moved to another day, task or
    status, and percentiles cannot be updated incrementally. Audit records do not change during the
    refresh, so all reports reflect the same snapshot. If any report fails, none is published.

    Each table is replaced atomically, so readers never see a missing or partial report. Unchanged
    reports are not rewritten.
    """
    tables.require_rewritable(spark, *reports)
    if isinstance(audit, Table):
        report_roots = [
            tables.get_table_root(spark, table)
            for table in reports
            if spark.catalog.tableExists(table)
        ]
        if tables.get_table_root(spark, audit) in report_roots:
            raise ValueError(
                f"A report cannot take the place of the audit table {audit}."
            )

    audit_tables = [audit] if isinstance(audit, Table) else []
    with exclusive(spark, *audit_tables, *reports), scratch_folder(spark, "reports"):
        report_dfs = {
            table: materialize(report(spark, {"audit_records": audit}), "report")
            for table, report in reports.items()
        }
        changed_tables = [
            table
            for table, df in report_dfs.items()
            if not _table_matches_rows(table, df)
        ]
        for table in changed_tables:
            tables.replace(
                report_dfs[table], table, tables.TableLayout(report_dfs[table].schema)
            )
        return changed_tables


def _table_matches_rows(table: Table, df: DataFrame) -> bool:
    """Return whether the table exists and contains exactly the rows in ``df``."""
    spark = df.sparkSession
    stored = read_or_empty(spark, table, df.schema)
    if not spark.catalog.tableExists(table) or not set(df.dtypes) <= set(stored.dtypes):
        return False
    return (
        df.count() == stored.count()
        and df.exceptAll(stored.select(df.columns)).isEmpty()
    )
