"""Test the folder watcher's file discovery and idle trigger overhead on real folders."""

import time
from datetime import timedelta
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from runledger.sources.folders import list_folders
from runledger.sources.listing import LogFolderStreamReader, get_shard_index
from runledger.streaming import watch
from tests.support.builders import START, snapshot_storage, write_config, write_log


@pytest.fixture
def places(tmp_path):
    systems = [
        {
            "system_type": name,
            "key_words": "task,error",
            "log_file_path": f"{tmp_path}/{name}",
        }
        for name in "ab"
    ]
    return write_config(tmp_path / "config.json", systems), f"{tmp_path}/live"


def read_task_names(spark, tmp_path, table):
    return sorted(
        row.task_name
        for row in spark.read.parquet(f"{tmp_path}/live/{table}").collect()
    )


def test_only_changed_shards_are_relisted(tmp_path):
    for i in range(40):
        write_log(tmp_path, f"a/{i}.log", "x")
    reader = LogFolderStreamReader(
        {name: f"{tmp_path}/{name}" for name in ("a", "missing")}, shards=4
    )

    def list_paths_since(start_offset):
        partitions = reader.partitions(start_offset, reader.latestOffset())
        batches = [
            batch for partition in partitions for batch in reader.read(partition)
        ]
        return [path for batch in batches for path in batch["file_path"].to_pylist()]

    offset = reader.latestOffset()
    assert (
        len(list_paths_since(reader.initialOffset())),
        list_paths_since(offset),
    ) == (40, [])
    write_log(tmp_path, "a/7.log", "x", START - timedelta(days=9))
    assert "a/7.log" in list_paths_since(offset)
    assert {get_shard_index(path[2:], 4) for path in list_paths_since(offset)} == {
        get_shard_index("7.log", 4)
    }


def test_idle_triggers_run_no_jobs_and_late_file_is_detected(spark, tmp_path, places):
    write_log(tmp_path, "a/x.log", "task name: first")
    get_job_count = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs
    query = watch.start_watch(spark, *places, {"processingTime": "100 milliseconds"})
    try:
        query.processAllAvailable()
        baseline = get_job_count(), snapshot_storage(spark, tmp_path)
        time.sleep(2)
        assert (get_job_count(), snapshot_storage(spark, tmp_path)) == baseline

        # Create the folder atomically mid-stream, with a file older than any scanned so far.
        write_log(
            tmp_path,
            "coming/late.log",
            "task name: late\nerror",
            START - timedelta(days=9),
        )
        (tmp_path / "coming").rename(tmp_path / "b")
        time.sleep(0.5)
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_task_names(spark, tmp_path, "audit") == ["first", "late"]
    assert read_task_names(spark, tmp_path, "alerts") == ["late"]


def test_restarted_watcher_retries_failed_batch_and_continues(spark, tmp_path, places):
    write_log(tmp_path, "a/x.log", "task name: before\nerror")
    fail_on_catch_up = mock.patch.object(
        watch, "catch_up", side_effect=InterruptedError
    )
    with fail_on_catch_up, pytest.raises(StreamingQueryException):
        watch.watch_folders(spark, *places)

    write_log(tmp_path, "b/y.log", "task name: meanwhile\nerror")
    watch.watch_folders(spark, *places)
    assert read_task_names(spark, tmp_path, "alerts") == ["before", "meanwhile"]
    assert spark.read.parquet(f"{tmp_path}/live/results").count() == 4


def test_inventory_replaces_folder_listing(spark, tmp_path, places):
    write_log(tmp_path, "a/x.log", "task name: listed")
    listing_df, _ = list_folders(spark, ".", [f"{tmp_path}/a"])
    listing_df.union(listing_df).drop("folder_uri").write.parquet(
        f"{tmp_path}/inventory"
    )
    write_log(tmp_path, "a/y.log", "task name: not listed yet")
    watch.watch_folders(spark, *places, inventory_path=f"{tmp_path}/inventory")
    assert read_task_names(spark, tmp_path, "audit") == ["listed"]


def test_catch_up_lists_folders_once(spark, tmp_path, places):
    write_log(tmp_path, "a/x.log", "task name: only")
    with mock.patch.object(
        watch, "stream_folders", wraps=watch.stream_folders
    ) as stream_folders_spy:
        watch.watch_folders(spark, *places)
    assert (
        stream_folders_spy.call_count,
        read_task_names(spark, tmp_path, "audit"),
    ) == (1, ["only"])
