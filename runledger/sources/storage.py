"""Shared storage for intermediate tables, so that completed work survives executor loss."""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime, timedelta
from urllib.parse import quote, urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# How far the storage system's clock may lag behind a job's clock.
STORAGE_CLOCK_SKEW_TOLERANCE = timedelta(hours=1)

_active_scratch_folder: ContextVar[str | None] = ContextVar(
    "open_scratch_folder", default=None
)


class Table(str):
    """A catalog table name, optionally database-qualified, passed in place of a table path."""


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the configured checkpoint directory and return its path.

    If none is configured, fall back to a directory in the warehouse. On a cluster, that must not
    be a local path, which other nodes could not access.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir() or ""
    if (
        configured_dir
        and urlparse(configured_dir).path.rstrip("/") + "/" not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        if urlparse(warehouse_dir).scheme in ("", "file") and not sc.master.startswith(
            "local"
        ):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(f"{warehouse_dir.rstrip('/')}/checkpoints")
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory, and enable ``checkpoint``."""
    checkpoint_dir = ensure_checkpoint_dir(spark)
    return (
        f"{_active_scratch_folder.get() or checkpoint_dir}/{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary parent for all work directories created in the block; delete it on exit.

    This stops recurring jobs from accumulating intermediate data. Results must be stored elsewhere.
    """
    scratch_dir = new_work_folder(spark, purpose)
    token = _active_scratch_folder.set(scratch_dir)
    try:
        yield scratch_dir
    finally:
        _active_scratch_folder.reset(token)
        file_system, location = hadoop_path(spark, scratch_dir)
        file_system.delete(location, True)


def materialize(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back.

    This computes it once, truncates its lineage and gives Spark its actual size.
    """
    path = new_work_folder(df.sparkSession, purpose)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, key: str, purpose: str) -> DataFrame:
    """Materialize a DataFrame bucketed by ``key``, so a join on it shuffles only the other side.

    The write needs no shuffle either, but each task writes up to one file per key that it holds.
    """
    spark = df.sparkSession
    table_name = f"work_{uuid.uuid4().hex}"
    conf_keys = "spark.sql.shuffle.partitions", "spark.sql.sources.bucketing.maxBuckets"
    n_buckets = min(int(spark.conf.get(conf_key)) for conf_key in conf_keys)
    df.write.bucketBy(n_buckets, key).saveAsTable(
        table_name, "parquet", path=new_work_folder(spark, purpose)
    )
    # Bucketing metadata only comes from the catalog. Once the plan has it, the entry can be dropped.
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def read_or_empty(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    written_since: datetime | None = None,
) -> DataFrame:
    """Read a Parquet path or a ``Table``, or return an empty DataFrame if it does not exist yet.

    If ``written_since`` is a UTC time in the past, older files are skipped without being opened,
    allowing for clock skew. Filtering on a timestamp column would not achieve that, because Spark
    does not push predicates on timestamps without a time zone down to Parquet.
    """
    if isinstance(location, Table) and spark.catalog.tableExists(location):
        # Another application may have appended since Spark cached the table's file listing.
        spark.catalog.refreshTable(location)
        df = spark.table(location)
    elif not isinstance(location, Table) and path_exists(spark, location):
        df = spark.read.schema(schema).parquet(location)
    else:
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins with it.
        return spark.createDataFrame([], schema).limit(0)

    if written_since is None or written_since.replace(tzinfo=UTC) > datetime.now(UTC):
        return df
    cutoff = written_since.replace(tzinfo=UTC) - STORAGE_CLOCK_SKEW_TOLERANCE
    return df.where(F.col("_metadata.file_modification_time") >= cutoff)


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path that Spark can read."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists, on any file system that Spark can read."""
    file_system, location = hadoop_path(spark, path)
    return file_system.exists(location)


def to_arrow_uri(path: str) -> str:
    """Convert a Spark path to the form that ``pyarrow.fs.FileSystem.from_uri`` expects."""
    if not re.match(r"[a-z][a-z0-9]*:/", path):
        return os.path.abspath(path)
    return quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/@")
