"""Test settings loading and shared storage."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from runledger import schemas
from runledger.sources.settings import MAX_SETTINGS, load_systems
from runledger.sources.storage import new_work_folder


def test_oversized_settings_are_rejected_not_truncated(spark):
    columns = {name: F.col("id").cast("string") for name in schemas.SCAN_CONFIG.names}
    with pytest.raises(ValueError, match="systems"):
        load_systems(spark.range(MAX_SETTINGS + 1).withColumns(columns))


def test_work_folder_requires_shared_storage_on_cluster():
    mock_spark, checkpoint_dirs = mock.Mock(), [None]
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir = lambda: checkpoint_dirs[-1]
    mock_spark.sparkContext.setCheckpointDir = lambda path: checkpoint_dirs.append(
        f"{path}application"
    )
    mock_spark.conf = {"spark.sql.warehouse.dir": "file:/local/warehouse"}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_folder(mock_spark, "x")

    mock_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    first = new_work_folder(mock_spark, "x")
    second = new_work_folder(mock_spark, "x")
    assert first != second and first.startswith("hdfs:///shared/application/x-")
    assert checkpoint_dirs == [None, "hdfs:///shared/application"]
