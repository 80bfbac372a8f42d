"""Watch log folders, scanning and auditing each new or modified file as it appears.

    folder listings -> new file versions -> results table -> audit table -> alert table

Spark's checkpoint stores the folder digests and the file versions already seen, so each batch
receives only new versions and looks up only its own sessions in the tables. Every step writes only
the rows missing from its table, so replaying a batch after a restart neither loses nor duplicates
rows.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from runledger.plans.alerts import append_failure_alerts
from runledger.plans.audit_loader import catch_up
from runledger.plans.scan import scan_new_files, store_watermarks
from runledger.sources.folders import stream_folders, override_modified_times
from runledger.sources.settings import read_systems
from runledger.sources.storage import scratch_folder
from runledger.streaming.changelog import AVAILABLE_NOW_TRIGGER


def start_watch(
    spark: SparkSession,
    config_path: str,
    output_path: str,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
    *,
    results_path: str | None = None,
    audit_path: str | None = None,
    alerts_path: str | None = None,
    rules_path: str | None = None,
    log_root: str = ".",
    file_times_path: str | None = None,
    inventory_path: str | None = None,
    listing_tasks: int = 1,
    use_patterns: bool = True,
    **scan_options,
) -> StreamingQuery:
    """Start watching the configured folders, processing every unseen file version of any age.

    State and the checkpoint are stored under ``output_path``, as are ``results``, ``audit`` and
    ``alerts`` unless a folder or ``Table`` is given for them. Keywords are reloaded for each batch,
    but adding a folder requires a restart. Alerts for failures recorded by other jobs are emitted
    at startup and with each batch. The remaining options are the same as for ``run_scan``.
    """
    state_path = f"{output_path}/state"
    results_path = results_path or f"{output_path}/results"
    audit_path = audit_path or f"{output_path}/audit"
    alerts_path = alerts_path or f"{output_path}/alerts"

    def process_batch(versions: DataFrame, _batch_id: int) -> None:
        with scratch_folder(spark, "watch") as work_dir:
            # Materialize the listing once, since the folders keep changing.
            versions.write.parquet(f"{work_dir}/versions")
            files = spark.read.schema(versions.schema).parquet(f"{work_dir}/versions")
            files = override_modified_times(files, file_times_path)
            systems = read_systems(
                spark, config_path, f"{state_path}/watermarks", use_patterns
            )
            journal = scan_new_files(
                files,
                systems,
                state_path,
                results_path,
                by_version=True,
                **scan_options,
            )
            store_watermarks(journal, systems, state_path)
            catch_up(spark, results_path, audit_path, state_path, rules_path=rules_path)
            append_failure_alerts(spark, audit_path, alerts_path)

    folders = sorted({system.folder for system in read_systems(spark, config_path)})
    append_failure_alerts(spark, audit_path, alerts_path)
    return (
        stream_folders(spark, log_root, folders, inventory_path, listing_tasks)
        .dropDuplicates(["file_path", "modified_at"])
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_path}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def watch_folders(
    spark: SparkSession,
    config_path: str,
    output_path: str,
    interval_seconds: float | None = None,
    **options,
) -> None:
    """Run :func:`start_watch` until it is stopped or, if no interval is given, has caught up."""
    trigger = AVAILABLE_NOW_TRIGGER
    if interval_seconds is not None:
        trigger = {"processingTime": f"{round(interval_seconds * 1000)} milliseconds"}
    query = start_watch(spark, config_path, output_path, trigger, **options)
    query.awaitTermination()
    phases = {
        phase for progress in query.recentProgress for phase in progress.durationMs
    }
    if (
        interval_seconds is None
        and "addBatch" in phases
        and "latestOffset" not in phases
    ):
        # Spark runs a single batch for this source, and this one only replayed an uncommitted batch
        # without polling for changes. Polling lists every file, so rerun only in this case.
        start_watch(
            spark, config_path, output_path, trigger, **options
        ).awaitTermination()
