"""Shared fixtures: the SparkSession and the datasets that queries are tested against."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from runledger.cli import SPARK_SETTINGS
from tests.support import awkward
from tests.support.tables import Dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **SPARK_SETTINGS,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving time; results must not depend on the session zone.
        "spark.sql.session.timeZone": "Australia/Sydney",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(settings):
    """Force large-input query plans by disabling auto-broadcast joins and partition coalescing."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )


def get_provided_dataset(size):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Dataset(Path(os.environ["TEST_DATA_DIR"]) / size)


@pytest.fixture(scope="session")
def sample():
    """Return the provided dataset at scale factor 0.01."""
    return get_provided_dataset("sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    """Return the provided dataset at a scale large enough to measure model accuracy."""
    return get_provided_dataset("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    """Return a small synthetic dataset with many ties, nulls, duplicates and malformed strings."""
    return Dataset.write(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=7))


@pytest.fixture(params=["sample", "awkward"])
def dataset(request):
    """Parametrize over both datasets. The edge-case dataset also uses large-input query plans."""
    if request.param == "sample":
        return request.getfixturevalue("sample")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward_data")
