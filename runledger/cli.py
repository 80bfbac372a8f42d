"""Command-line interface for the scanner, the audit loader, table maintenance and other jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.catalog import QUERIES
from runledger.plans.alerts import append_failure_alerts
from runledger.plans.audit_loader import (
    AUDIT_WATERMARK_KEY,
    BATCH_SIZE,
    catch_up,
    load_batch,
    scan_and_audit,
)
from runledger.plans.audit_upkeep import backfill_keywords, deploy_field_rules
from runledger.plans.compaction import MIN_FILES, compact_state, compact_tables
from runledger.plans.publishing import refresh_reports
from runledger.plans.results_upkeep import archive_lines, maintain_tables
from runledger.plans.scan import run_scan, scan_files
from runledger.sources import tables
from runledger.sources.storage import Table, scratch_folder
from runledger.streaming.changelog import AVAILABLE_NOW_TRIGGER
from runledger.streaming.ingest import ingest_deduplicated_lines
from runledger.streaming.watch import watch_folders

# Spark session config for the CLI. No job depends on these settings.
SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even when that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods; above this limit Spark generates smaller ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A single audit run generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Logs are highly compressible, so even small files and shuffles benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Rule sets contain hundreds of expressions; capturing a call site for each slows planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand, creating a Spark session if none is provided."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    if spark is None:
        builder = SparkSession.builder.appName("runledger").config(map=SPARK_SETTINGS)
        spark = (builder.master(args.master) if args.master else builder).getOrCreate()

    match args.command:
        case "scan" | "run":
            scan_options = {
                "log_root": args.log_root,
                "file_times_path": args.file_times,
                "inventory_path": args.inventory,
                "listing_tasks": args.listing_tasks,
                "retry_unreadable": args.retry_unreadable,
                "registry_path": args.registry,
                "start": args.start,
                "end": args.end,
                "use_patterns": not args.substrings_only,
            }
            paths = [args.config, args.state, args.results]
            if args.command == "scan":
                journal_df = run_scan(spark, *paths, **scan_options)
            else:
                journal_df = scan_and_audit(
                    spark, *paths, args.audit, args.rules, **scan_options
                )
            _print_counts(journal_df, "outcome")
            _print_counts(journal_df, "notice")
            print(
                f"stored lines: {journal_df.agg(F.sum('stored_lines')).first()[0] or 0}"
            )

        case "audit":
            paths = [args.results, args.audit, args.state]
            if args.one_batch:
                outcomes_df = load_batch(
                    spark, *paths, args.batch_size or BATCH_SIZE, args.rules
                )
                _print_counts(outcomes_df, "outcome")
            else:
                print(
                    f"audited up to {catch_up(spark, *paths, args.batch_size, args.rules)}"
                )

        case "files":
            keywords = [keyword.strip() for keyword in args.keywords.split(",")]
            filter_options = {
                "use_patterns": args.patterns,
                "start": args.start,
                "end": args.end,
            }
            scan_args = [args.paths, keywords, args.system]
            scan_files(spark, *scan_args, args.results, **filter_options).show(
                truncate=False
            )

        case "watch":
            if not args.once:
                spark.conf.set(
                    "spark.sql.streaming.stateStore.providerClass",
                    ROCKSDB_STATE_STORE_PROVIDER,
                )
            watch_folders(
                spark,
                args.config,
                args.output,
                None if args.once else args.every,
                results_path=args.results,
                audit_path=args.audit,
                alerts_path=args.alerts,
                rules_path=args.rules,
                log_root=args.log_root,
                file_times_path=args.file_times,
                inventory_path=args.inventory,
                listing_tasks=args.listing_tasks,
            )

        case "ingest":
            trigger = (
                {"processingTime": args.interval}
                if args.interval
                else AVAILABLE_NOW_TRIGGER
            )
            ingest_deduplicated_lines(spark, args.deliveries, args.results, trigger)

        case "adopt":
            source_df = spark.read.text(args.source, wholetext=True)
            if args.kind == "scan-watermarks":
                watermark_map = F.from_json(
                    "value", "map<string, string>", {"mode": "FAILFAST"}
                )
            else:
                watermark_map = F.create_map(F.lit(AUDIT_WATERMARK_KEY), "value")
            watermarks_df = source_df.select(
                F.explode(watermark_map).alias("system_type", "last_run"),
                F.current_timestamp().alias("stored_at"),
            )
            watermarks_df.write.parquet(f"{args.state}/watermarks", mode="append")

        case "query":
            _run_query(spark, args)

        case _:
            with scratch_folder(spark, args.command):
                _run_maintenance_command(spark, args)


def _run_maintenance_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a maintenance subcommand on catalog tables."""
    match args.command:
        case "maintain":
            locations = [args.results, args.audit, args.archive]
            _print_counts(
                maintain_tables(spark, *locations, args.cutoff), "merge_action"
            )
            if args.alerts:
                append_failure_alerts(spark, args.audit, args.alerts)

        case "archive":
            locations = [args.results, args.audit, args.archive]
            _print_counts(archive_lines(spark, *locations, args.cutoff), "outcome")

        case "backfill":
            backfilled_df = backfill_keywords(
                spark,
                args.config,
                args.results,
                args.audit,
                alerts_path=args.alerts,
                rules_path=args.rules,
                log_root=args.log_root,
                file_times_path=args.file_times,
            )
            _print_counts(backfilled_df, "run_status")

        case "roll-out":
            deploy_field_rules(spark, args.results, args.audit, args.state, args.rules)

        case "reports":
            for table in refresh_reports(spark, args.audit, dict(args.reports)):
                print(f"published {table}")

        case "compact":
            _run_compaction(spark, args)

        case "name":
            tables.name_folder(spark, args.folder, args.table)

        case "unused":
            for path in tables.unused_paths(spark, args.table):
                print(path)


def _run_compaction(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files in the given tables and state directory, and print the file counts."""
    if not (args.tables or args.state):
        raise SystemExit("compact takes the names of tables, or --state, or both")
    if args.tables:
        stats_by_table = compact_tables(spark, args.tables, args.min_files).groupBy(
            "table_name"
        )
        for table, before, after in sorted(
            stats_by_table.sum("files_before", "files_after").collect()
        ):
            print(f"{table}: {before} files merged into {after}")
    if args.state:
        for folder, n_files in compact_state(spark, args.state, args.min_files).items():
            print(f"{folder}: {n_files} files merged")


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job with the given parameters, writing its result unless it writes its own output."""
    query = QUERIES[args.name]
    query_params = inspect.signature(query).parameters
    kwargs = {}
    for name, _, value in (setting.partition("=") for setting in args.set):
        param_type = query_params[name].annotation if name in query_params else str
        convert = (
            int
            if param_type in (int, int | None)
            else float if param_type is float else str
        )
        kwargs[name] = convert(value)
    if args.interval:
        kwargs["trigger"] = {"processingTime": args.interval}
        # Late rows are never dropped, so the state of a long-running stream outgrows the heap.
        spark.conf.set(
            "spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE_PROVIDER
        )
    if unknown_params := kwargs.keys() - query_params.keys():
        raise SystemExit(f"{args.name} takes no {', '.join(sorted(unknown_params))}")

    writes_own_output = "output_path" in query_params
    if writes_own_output:
        kwargs.setdefault("output_path", args.output)
    result_df = query(
        spark, _resolve_dataset(args, query_params["data_dir"].annotation), **kwargs
    )
    if args.output and not writes_own_output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def _resolve_dataset(args: argparse.Namespace, dataset_type: type) -> tables.Dataset:
    """Return the job's dataset directory, or individual table locations if it accepts them."""
    locations = {"logscan_results": args.results, "audit_records": args.audit}
    if args.data and not any(locations.values()):
        return args.data
    if args.data or not any(locations.values()) or dataset_type != tables.Dataset:
        usage_hint = ", or else --results and --audit as far as it reads them"
        raise SystemExit(
            f"{args.name} takes --data{usage_hint * (dataset_type == tables.Dataset)}"
        )
    return {name: location for name, location in locations.items() if location}


def _print_counts(df: DataFrame, column: str) -> None:
    counts_df = df.where(F.col(column).isNotNull()).groupBy(column).count()
    for value, count in sorted(counts_df.collect()):
        print(f"{value}: {count}")


def _parse_table_location(text: str) -> str:
    """Parse a table location: either a directory path or ``table:NAME`` for a catalog table."""
    return Table(text.removeprefix("table:")) if text.startswith("table:") else text


def _name(text: str) -> Table:
    """Parse a catalog table name, for arguments that do not accept a directory path."""
    return Table(text.removeprefix("table:"))


def _parse_report_spec(text: str) -> tuple[Table, Callable]:
    """Parse ``JOB=TABLE`` into the target table and the job that populates it."""
    job, _, table = text.partition("=")
    if job not in QUERIES or not table:
        raise argparse.ArgumentTypeError(f"{text!r} is not JOB=TABLE with a known job")
    return _name(table), QUERIES[job]


def _build_parser() -> argparse.ArgumentParser:
    storage_parent = argparse.ArgumentParser(add_help=False)
    storage_parent.add_argument(
        "--state", required=True, help="folder of the watermarks and the journal"
    )
    storage_parent.add_argument(
        "--results",
        required=True,
        type=_parse_table_location,
        help="folder or table:NAME",
    )

    logs_parent = argparse.ArgumentParser(add_help=False)
    logs_parent.add_argument(
        "--config", required=True, help="JSON file that lists the systems"
    )
    logs_parent.add_argument(
        "--log-root", default=".", help="base of relative log folders"
    )
    logs_parent.add_argument(
        "--file-times", help="table of the true times of copied log files"
    )

    listing_parent = argparse.ArgumentParser(add_help=False, parents=[logs_parent])
    listing_parent.add_argument(
        "--inventory", help="table of the files, to read instead of listing them"
    )
    listing_parent.add_argument(
        "--listing-tasks", type=int, default=1, help="tasks that list one folder"
    )

    scan_parent = argparse.ArgumentParser(add_help=False, parents=[listing_parent])
    scan_parent.add_argument(
        "--retry-unreadable", action="store_true", help="try such files again"
    )
    scan_parent.add_argument(
        "--registry", help="skip the base names in this table, add the rest"
    )
    scan_parent.add_argument(
        "--start", help="keep lines from this time on (YYYY-MM-DD HH:MM:SS)"
    )
    scan_parent.add_argument("--end", help="keep lines up to this time")
    scan_parent.add_argument(
        "--substrings-only", action="store_true", help="keywords are no patterns"
    )

    audit_parent = argparse.ArgumentParser(add_help=False)
    audit_parent.add_argument(
        "--audit",
        required=True,
        type=_parse_table_location,
        help="folder or table:NAME",
    )
    audit_parent.add_argument(
        "--rules", help="JSON file of field rules, to store mapped fields too"
    )

    parser = argparse.ArgumentParser(
        prog="runledger", description="Scan ETL logs and audit runs."
    )
    parser.add_argument(
        "--master", help="Spark master, when not started through spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser(
        "scan", parents=[storage_parent, scan_parent], help="scan new log files"
    )
    subparsers.add_parser(
        "run",
        parents=[storage_parent, scan_parent, audit_parent],
        help="scan, then audit",
    )

    audit = subparsers.add_parser(
        "audit", parents=[storage_parent, audit_parent], help="audit pending sessions"
    )
    audit.add_argument("--batch-size", type=int, help="sessions per batch")
    audit.add_argument(
        "--one-batch", action="store_true", help=f"only the oldest ({BATCH_SIZE})"
    )

    files = subparsers.add_parser(
        "files", help="scan named files, without configuration or state"
    )
    files.add_argument("paths", nargs="+")
    files.add_argument("--keywords", required=True, help="comma-separated")
    files.add_argument(
        "--system", default="ADHOC", help="system type of the stored lines"
    )
    files.add_argument(
        "--results",
        required=True,
        type=_parse_table_location,
        help="folder or table:NAME",
    )
    files.add_argument(
        "--patterns", action="store_true", help="keywords are patterns too"
    )
    files.add_argument(
        "--start", help="keep lines from this time on (YYYY-MM-DD HH:MM:SS)"
    )
    files.add_argument("--end", help="keep lines up to this time")

    watch = subparsers.add_parser(
        "watch", parents=[listing_parent], help="scan, audit and alert, live"
    )
    watch.add_argument(
        "--output", required=True, help="folder of the state, and of the tables"
    )
    for flag in ("--results", "--audit", "--alerts"):
        watch.add_argument(
            flag, type=_parse_table_location, help="another folder, or table:NAME"
        )
    watch.add_argument(
        "--rules", help="JSON file of field rules, to store mapped fields too"
    )
    watch.add_argument(
        "--every", type=float, default=60, help="seconds between two looks"
    )
    watch.add_argument("--once", action="store_true", help="stop when it has caught up")

    ingest = subparsers.add_parser(
        "ingest", help="feed delivered lines into a table, each once"
    )
    ingest.add_argument(
        "deliveries", help="folder in which Parquet files of lines arrive"
    )
    ingest.add_argument(
        "--results", required=True, type=_name, help="name of the table"
    )
    ingest.add_argument(
        "--interval", help="keep running, with a batch every '1 minute'"
    )

    _add_maintenance_commands(subparsers, storage_parent, logs_parent)

    adopt = subparsers.add_parser(
        "adopt", help="take over a watermark file that you already have"
    )
    adopt.add_argument("kind", choices=["scan-watermarks", "audit-watermark"])
    adopt.add_argument(
        "source", help="JSON object from system to time, or text file with one time"
    )
    adopt.add_argument("state", help="state folder to add the watermarks to")

    query = subparsers.add_parser(
        "query", help="run a report, model or stream on a dataset folder"
    )
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of %(choices)s"
    )
    query.add_argument("--data", help="dataset folder")
    for flag in ("--results", "--audit"):
        query.add_argument(
            flag,
            type=_parse_table_location,
            help="folder or table:NAME, in place of --data",
        )
    query.add_argument("--output", help="folder to write to; a stream resumes from it")
    query.add_argument(
        "--interval", help="keep a stream running, with a batch every '1 minute'"
    )
    query.add_argument("--set", action="append", default=[], metavar="PARAMETER=VALUE")
    return parser


def _add_maintenance_commands(
    subparsers,
    storage_parent: argparse.ArgumentParser,
    logs_parent: argparse.ArgumentParser,
) -> None:
    audit_table_parent = argparse.ArgumentParser(add_help=False)
    audit_table_parent.add_argument(
        "--audit", required=True, type=_name, help="name of the audit table"
    )

    alerts_parent = argparse.ArgumentParser(
        add_help=False, parents=[audit_table_parent]
    )
    alerts_parent.add_argument(
        "--alerts", type=_parse_table_location, help="where to announce new failures"
    )

    archive_parent = argparse.ArgumentParser(add_help=False)
    archive_parent.add_argument(
        "--results", required=True, type=_name, help="name of the results table"
    )
    archive_parent.add_argument(
        "--archive",
        required=True,
        type=_parse_table_location,
        help="folder or table:NAME",
    )
    archive_parent.add_argument("--cutoff", required=True, help="YYYY-MM-DD HH:MM:SS")

    subparsers.add_parser(
        "maintain",
        parents=[archive_parent, alerts_parent],
        help="drop repeats, merge, archive",
    )
    archive = subparsers.add_parser(
        "archive", parents=[archive_parent], help="move old sessions' lines"
    )
    archive.add_argument(
        "--audit",
        required=True,
        type=_parse_table_location,
        help="folder or table:NAME",
    )

    backfill = subparsers.add_parser(
        "backfill", parents=[logs_parent, alerts_parent], help="apply new keywords"
    )
    backfill.add_argument(
        "--results",
        required=True,
        type=_parse_table_location,
        help="folder or table:NAME",
    )
    backfill.add_argument(
        "--rules", help="JSON file of field rules, to renew mapped fields too"
    )

    roll_out = subparsers.add_parser(
        "roll-out",
        parents=[storage_parent, audit_table_parent],
        help="apply field rules",
    )
    roll_out.add_argument("--rules", required=True, help="JSON file of field rules")

    reports = subparsers.add_parser(
        "reports", help="publish reports of the audit table as tables"
    )
    reports.add_argument(
        "reports", nargs="+", type=_parse_report_spec, metavar="JOB=TABLE"
    )
    reports.add_argument(
        "--audit",
        required=True,
        type=_parse_table_location,
        help="folder or table:NAME",
    )

    compact = subparsers.add_parser(
        "compact", help="merge the small files that runs have left"
    )
    compact.add_argument("tables", nargs="*", type=_name, metavar="table")
    compact.add_argument(
        "--state", help="state folder whose watermarks and index to merge too"
    )
    compact.add_argument(
        "--min-files", type=int, default=MIN_FILES, help="leave fewer alone"
    )

    name = subparsers.add_parser("name", help="put a Parquet folder into the catalog")
    name.add_argument("folder")
    name.add_argument("table", type=_name)

    unused = subparsers.add_parser(
        "unused", help="list the paths that a table has left behind"
    )
    unused.add_argument("table", type=_name)
