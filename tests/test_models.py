"""The two models: one prediction per scored instance, and held-out quality."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.comparison import scale_dir
from runlens.plans import models


@pytest.fixture(scope="module")
def folder():
    return scale_dir("sf0.01")


def test_failure_model_scores_latest_month_with_useful_ranking(spark, folder):
    scored = models.task_failure_model(spark, folder)
    truth = (
        models.failure_features(spark, folder)
        .filter(F.col("execution_date") >= F.lit(models.TRAIN_BEFORE))
        .select(*models.KEY, "label")
    )
    assert scored.count() == truth.count() == scored.select(*models.KEY).distinct().count()
    joined = scored.join(truth, models.KEY)
    assert joined.filter((F.col("p_fail") < 0) | (F.col("p_fail") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_fail", labelCol="label").evaluate(joined)
    assert auc >= 0.65


def test_duration_forecast_median_relative_error(spark, folder):
    predicted = models.task_duration_forecast(spark, folder)
    features = models.duration_features(spark, folder)
    train = features.filter(F.col("execution_date") < F.lit(models.TRAIN_BEFORE))
    test = features.filter(F.col("execution_date") >= F.lit(models.TRAIN_BEFORE))
    assert predicted.count() == test.count()
    assert predicted.filter(F.col("predicted_s") <= 0).count() == 0
    known = train.groupBy("dag_id", "task_id").count().filter("count >= 5").select("dag_id", "task_id")
    judged = test.select(*models.KEY, "duration").join(predicted, models.KEY).join(known, ["dag_id", "task_id"])
    error = judged.select((F.abs(F.col("predicted_s") - F.col("duration")) / F.col("duration")).alias("e"))
    assert error.agg(F.median("e")).collect()[0][0] <= 0.35


def test_history_features_use_only_earlier_runs(spark, folder):
    features = models.failure_features(spark, folder)
    first_dates = features.groupBy("dag_id", "task_id").agg(F.min("execution_date").alias("first"))
    earliest = features.join(first_dates, ["dag_id", "task_id"]).filter(F.col("execution_date") == F.col("first"))
    assert earliest.filter(F.col("task_history") != 0).count() == 0


@pytest.fixture(scope="module")
def small_folder(spark, tmp_path_factory):
    """One task: two runs of one date, a failed attempt on the next, and a later run."""
    folder = str(tmp_path_factory.mktemp("snapshot"))
    day = {"r1": 1, "r2": 1, "r3": 2, "r4": 3}
    at = {run: dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc) for run, d in day.items()}
    instances = [
        ("d", "t", run, -1, at[run], at[run], 1, 1, state, seconds, "op", "p", 1, "q", 1, at[run])
        for run, state, seconds in (("r1", "success", 10.0), ("r2", "failed", 5.0), ("r4", "success", 20.0))
    ]
    spark.createDataFrame(
        instances,
        "dag_id string, task_id string, run_id string, map_index int, start_date timestamp, end_date timestamp, "
        "try_number int, max_tries int, state string, duration double, operator string, pool string, pool_slots int, "
        "queue string, priority_weight int, queued_dttm timestamp",
    ).write.parquet(f"{folder}/task_instance.parquet")
    runs = spark.createDataFrame(
        [("d", run, date) for run, date in at.items()], "dag_id string, run_id string, execution_date timestamp"
    )
    runs.write.parquet(f"{folder}/dag_runs.parquet")
    fails = spark.createDataFrame([("d", "t", "r3")], "dag_id string, task_id string, run_id string")
    fails.write.parquet(f"{folder}/task_fail.parquet")
    return folder


def test_failure_features_reduce_instances_once(spark, small_folder):
    features = models.failure_features(spark, small_folder)
    assert not [f for f in features.inputFiles() if "task_instance.parquet" in f]
    rates = {r.run_id: (r.task_fail_rate, r.task_attempt_fail_rate, r.dag_fail_rate) for r in features.collect()}
    assert rates == {run: pytest.approx((rate,) * 3) for run, rate in (("r1", 0.01), ("r2", 0.01), ("r4", 0.15))}


def test_duration_features_reduce_instances_once(spark, small_folder):
    features = models.duration_features(spark, small_folder)
    assert not [f for f in features.inputFiles() if "task_instance.parquet" in f]
    means = {r.run_id: (r.task_mean_log, r.operator_mean_log) for r in features.collect()}
    assert means == {"r1": (0.0, 0.0), "r4": pytest.approx((math.log(10.0),) * 2)}
