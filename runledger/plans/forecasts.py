"""Predict a run's failure probability and duration as of its start time.

Features are point-in-time correct: they use only runs that ended before the run started, which
prevents data leakage in training. Each job trains on the runs that ended before a cutoff, saves the
model, and uses the saved model to score the runs that start at or after the cutoff.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.json_text import parse_string_array
from runledger.operators.ordered import with_running_values
from runledger.schemas import FAILED_CODE
from runledger.sources.settings import TIMESTAMP_FORMAT
from runledger.sources.storage import new_work_folder
from runledger.sources.tables import Dataset, read_table

# Prior weights, in runs, for smoothing a short history toward the mean of a broader scope.
FAILURE_PRIOR_RUNS = 8
DURATION_PRIOR_RUNS = 0.2

# Upper bound in log seconds (about 300 years), which keeps predictions finite for any model output.
MAX_LOG_SECONDS = 23.0

EXAMPLE_COLUMNS = ["logscan_id", "session_start_ts", "session_end_ts", "label"]


def predict_run_failure(
    spark: SparkSession,
    data_dir: Dataset,
    cutoff: str = "2024-10-04 00:00:00",
    model_path: str | None = None,
) -> DataFrame:
    """Predict the failure probability of each run that starts at or after ``cutoff``."""
    cutoff_ts = F.to_timestamp_ntz(
        F.lit(str(datetime.strptime(cutoff, TIMESTAMP_FORMAT)))
    )
    audit = read_table(spark, data_dir, "audit_records")
    work_dir = new_work_folder(spark, "failure-forecast")
    model_path = model_path or f"{work_dir}/model"

    examples = failure_examples(audit).checkpoint()
    is_test = F.col("session_start_ts") >= cutoff_ts
    train_df = examples.where(~is_test & (F.col("session_end_ts") < cutoff_ts))
    if train_df.isEmpty():
        predictions = examples.where(is_test).withColumn("prediction", F.lit(0.5))
    else:
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=1e-4, tol=1e-4
        )
        estimator.fit(train_df).save(model_path)
        model = GeneralizedLinearRegressionModel.load(model_path)
        predictions = model.transform(examples.where(is_test))

    return predictions.select(
        "logscan_id",
        (F.col("label") == 1).alias("failed"),
        F.col("prediction").alias("failure_probability"),
    )


def predict_run_duration(
    spark: SparkSession,
    data_dir: Dataset,
    cutoff: str = "2024-10-04 00:00:00",
    model_path: str | None = None,
) -> DataFrame:
    """Predict the duration of each successful run that starts at or after ``cutoff``."""
    cutoff_ts = F.to_timestamp_ntz(
        F.lit(str(datetime.strptime(cutoff, TIMESTAMP_FORMAT)))
    )
    audit = read_table(spark, data_dir, "audit_records")
    work_dir = new_work_folder(spark, "duration-forecast")
    model_path = model_path or f"{work_dir}/model"
    start = F.col("session_start_ts")
    end = F.col("session_end_ts")

    examples = duration_examples(audit).checkpoint()
    train_df = examples.where(end < cutoff_ts)
    test_df = examples.where(start >= cutoff_ts)
    if train_df.isEmpty():
        predictions = test_df.withColumn("prediction", F.lit(0.0))
    else:
        estimator = GeneralizedLinearRegression(
            family="gaussian", regParam=1e-4, tol=1e-4
        )
        estimator.fit(train_df).save(model_path)
        predictions = GeneralizedLinearRegressionModel.load(model_path).transform(
            test_df
        )

    log_seconds = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(MAX_LOG_SECONDS))
    return predictions.select(
        "logscan_id",
        (end - start).cast("long").alias("run_seconds"),
        F.expm1(log_seconds).alias("predicted_seconds"),
    )


def failure_examples(audit: DataFrame) -> DataFrame:
    """Build the ``label`` (1 if failed) and point-in-time ``features`` for each started run.

    The features are the failure rates of the task and of its source tables' loads, whether the
    task's previous run failed, and whether the latest load of any source table failed.
    """
    start = F.col("session_start_ts")
    end = F.col("session_end_ts")
    runs = audit.withColumn(
        "label", (F.col("run_status_code") == FAILED_CODE).cast("double")
    )

    # Runs without a task name are keyed by their system, sources and targets.
    system = F.coalesce(F.upper("system_type"), F.lit(""))
    task = F.coalesce(
        "task_name", F.concat_ws("\n", system, "source_name", "target_name")
    )
    common_scopes = {"task": F.array(task), "system": F.array(system)}
    sources = F.array_except(parse_string_array(F.col("source_name")), F.lit([""]))
    targets = F.array_except(parse_string_array(F.col("target_name")), F.lit([""]))
    history = _prior_run_stats(
        subjects=runs.where(start.isNotNull()),
        finished=runs.where(end >= start),
        asks=common_scopes | {"table": sources},
        tells=common_scopes | {"table": targets},
    )

    system_rate = (F.col("system_total") + 1) / (F.col("system_runs") + 2)
    task_rate = _smoothed_mean("task", system_rate, FAILURE_PRIOR_RUNS)
    features = F.array(
        F.log(task_rate / (1 - task_rate)),
        F.zeroifnull("task_last"),
        F.zeroifnull("table_last"),
        _smoothed_mean("table", system_rate, FAILURE_PRIOR_RUNS),
    )
    return history.select(*EXAMPLE_COLUMNS, array_to_vector(features).alias("features"))


def duration_examples(audit: DataFrame) -> DataFrame:
    """Build the ``label`` (log1p of seconds) and point-in-time ``features`` per successful run.

    The features include the task's smoothed mean and most recent log duration. A new task falls
    back to runs with the same sources and targets, and then to its system.
    """
    start = F.col("session_start_ts")
    end = F.col("session_end_ts")
    runs = audit.where(
        (F.col("run_status_code") != FAILED_CODE) & (end > start)
    ).withColumn("label", F.log1p((end - start).cast("long")))

    system = F.coalesce(F.upper("system_type"), F.lit(""))
    scopes = {
        "task": F.array_compact(F.array("task_name")),
        "route": F.array(F.concat_ws("\n", system, "source_name", "target_name")),
        "system": F.array(system),
    }
    history = _prior_run_stats(subjects=runs, finished=runs, asks=scopes, tells=scopes)

    system_mean = _smoothed_mean("system", F.lit(0), DURATION_PRIOR_RUNS)
    route_mean = _smoothed_mean("route", system_mean, DURATION_PRIOR_RUNS)
    task_mean = _smoothed_mean("task", route_mean, DURATION_PRIOR_RUNS)
    features = F.array(
        task_mean,
        route_mean,
        F.coalesce("task_last", task_mean),
        (F.col("system_runs") == 0).cast("double"),
    )
    return history.select(*EXAMPLE_COLUMNS, array_to_vector(features).alias("features"))


def _prior_run_stats(
    subjects: DataFrame,
    finished: DataFrame,
    asks: Mapping[str, Column],
    tells: Mapping[str, Column],
) -> DataFrame:
    """Aggregate the labels of prior ``finished`` runs for each run in ``subjects``.

    Each scope yields a count (``_runs``), a label sum (``_total``) and a latest label (``_last``).
    ``asks`` maps each scope to the array of keys a run looks up at its start, and ``tells`` to the
    keys a finished run updates at its end. Start and end events are merged into one timeline per
    key, where starts sort before ends with the same timestamp.
    """

    def explode_scope_keys(runs: DataFrame, scopes: Mapping[str, Column]) -> DataFrame:
        keys_by_scope = F.map_from_arrays(
            F.lit(list(scopes)), F.array(*scopes.values())
        )
        scoped = runs.select(
            *EXAMPLE_COLUMNS, F.explode(keys_by_scope).alias("scope", "keys")
        )
        return scoped.select(*EXAMPLE_COLUMNS, "scope", F.explode("keys").alias("key"))

    start_events = explode_scope_keys(subjects, asks).withColumns(
        {"time": F.col("session_start_ts"), "is_end": F.lit(False)}
    )
    end_events = explode_scope_keys(finished, tells).withColumns(
        {"time": F.col("session_end_ts"), "is_end": F.lit(True)}
    )
    outcome = F.when(F.col("is_end"), F.col("label"))
    timeline = with_running_values(
        start_events.unionByName(end_events),
        ["scope", "key"],
        ["time", "is_end", "logscan_id"],
        sums={"runs": F.col("is_end").cast("long"), "total": outcome},
        latest={"last": outcome},
    )

    agg_exprs = [
        agg_func(F.when(F.col("scope") == scope, F.col(stat))).alias(f"{scope}_{stat}")
        for scope in asks
        for stat, agg_func in {"runs": F.sum, "total": F.sum, "last": F.max}.items()
    ]
    return timeline.where(~F.col("is_end")).groupBy(*EXAMPLE_COLUMNS).agg(*agg_exprs)


def _smoothed_mean(scope: str, prior: Column, prior_weight: float) -> Column:
    """Return the mean label of a scope's earlier runs, shrunk toward ``prior`` in small samples."""
    label_sum = F.zeroifnull(f"{scope}_total")
    run_count = F.zeroifnull(f"{scope}_runs")
    return (label_sum + prior * prior_weight) / (run_count + prior_weight)
