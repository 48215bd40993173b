"""Predictive models over task instances, trained with Spark ML.

Both models predict, at the moment a task instance is queued, something about
how it will end: the probability that it fails, and its run time if it
succeeds.  Features are limited to what is known at that moment: the task's
identity and configuration, the calendar of its queue time, and outcomes of
runs with an earlier logical date.  A task's history is accumulated over its
instances in date order, that of a DAG or an operator over its daily totals,
always up to the date before, so an instance never sees its own run or later
ones.  Instances of runs before :data:`TRAIN_BEFORE` train the model; the
rest are scored.

Instances with their task's history are stored as Parquet in the scratch folder,
since the other histories, training and scoring all read them.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.operators.instances import current_instances
from runlens.session import new_scratch_path, use_utc
from runlens.sources.snapshots import table

TRAIN_BEFORE = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
CATEGORIES = ("operator", "pool", "queue")
KEY = ["dag_id", "task_id", "run_id", "map_index"]


def _stored(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written to the scratch folder and read back, so that it is computed once."""
    path = new_scratch_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _instances_with_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Current instances of runs listed in ``dag_runs``, with the run's logical date."""
    use_utc(spark)
    columns = ["state", "duration", "operator", "pool", "queue", "priority_weight", "max_tries", "queued_dttm"]
    # Dealt out by run, instances are reduced and joined with their runs in one shuffle.
    cur = current_instances(table(spark, folder, "task_instance").repartition("dag_id", "run_id"), columns)
    runs = table(spark, folder, "dag_runs").select("dag_id", "run_id", "execution_date")
    return cur.join(runs, ["dag_id", "run_id"])


def _earlier_totals(daily: DataFrame, keys: list[str], sums: list[str], prefix: str) -> DataFrame:
    """For each key and logical date, totals of ``sums`` over strictly earlier dates."""
    earlier = Window.partitionBy(*keys).orderBy("execution_date").rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(
        *keys,
        "execution_date",
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0.0)).alias(f"{prefix}{c}") for c in sums],
    )


def _with_task_history(rows: DataFrame, sums: list[str], prefix: str) -> DataFrame:
    """Add to each row the totals of ``sums`` over its task's rows of strictly earlier dates."""
    earlier = (
        Window.partitionBy("dag_id", "task_id")
        .orderBy(F.unix_micros("execution_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return rows.select("*", *[F.coalesce(F.sum(c).over(earlier), F.lit(0.0)).alias(f"{prefix}{c}") for c in sums])


def _calendar(frame: DataFrame) -> DataFrame:
    return frame.withColumn("queued_hour", F.coalesce(F.hour("queued_dttm"), F.lit(-1)).cast("double")).withColumn(
        "queued_weekday", F.coalesce(F.dayofweek("queued_dttm"), F.lit(0)).cast("double")
    )


def _categorical_stages(columns=CATEGORIES):
    indexes, vectors = [f"{c}_index" for c in columns], [f"{c}_vector" for c in columns]
    indexer = StringIndexer(
        inputCols=list(columns), outputCols=indexes, handleInvalid="keep", stringOrderType="alphabetAsc"
    )
    # The last index stands for values that training has not seen; it gets no column, which would be constant there.
    return [indexer, OneHotEncoder(inputCols=indexes, outputCols=vectors, dropLast=True)], vectors


def _fill_categories(frame: DataFrame) -> DataFrame:
    return frame.fillna({c: "(none)" for c in CATEGORIES})


# --- failure probability ----------------------------------------------------------------


def failure_features(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled finished instances with their queue-time features."""
    rows = _instances_with_runs(spark, folder).filter(F.col("state").isin("success", "failed"))
    rows = rows.withColumns({"label": (F.col("state") == "failed").cast("double"), "finished": F.lit(1.0)})
    runs = table(spark, folder, "dag_runs").select("dag_id", "run_id", "execution_date")
    attempts = (
        table(spark, folder, "task_fail")
        .join(runs, ["dag_id", "run_id"])
        .groupBy("dag_id", "task_id", "execution_date")
        .agg(F.count(F.lit(1)).cast("double").alias("failed_attempts"))
    )
    # Failed attempts count from their date on, whether or not an instance finished on it.
    events = rows.withColumn("failed", F.col("label")).unionByName(attempts, allowMissingColumns=True)
    known = _with_task_history(events, ["finished", "failed", "failed_attempts"], "task_")
    instances = _stored(known.filter(F.col("label").isNotNull()), "finished-instances")
    per_dag_day = instances.groupBy("dag_id", "execution_date").agg(
        F.sum("finished").alias("finished"), F.sum("failed").alias("failed")
    )
    dag_history = _earlier_totals(per_dag_day, ["dag_id"], ["finished", "failed"], "dag_")
    features = instances.join(dag_history, ["dag_id", "execution_date"], "left").fillna(
        0.0, subset=["dag_finished", "dag_failed"]
    )

    def smoothed(fails: str, total: str):
        # Shrinks rates of short histories towards a small prior rate.
        return (F.col(fails) + 0.05) / (F.col(total) + 5.0)

    return _calendar(_fill_categories(features)).select(
        *KEY,
        "execution_date",
        "label",
        *CATEGORIES,
        smoothed("task_failed", "task_finished").alias("task_fail_rate"),
        smoothed("dag_failed", "dag_finished").alias("dag_fail_rate"),
        ((F.col("task_failed_attempts") + 0.05) / (F.col("task_finished") + 5.0)).alias("task_attempt_fail_rate"),
        F.log1p("task_finished").alias("task_history"),
        F.coalesce(F.col("priority_weight"), F.lit(0)).cast("double").alias("priority_weight"),
        F.coalesce(F.col("max_tries"), F.lit(0)).cast("double").alias("max_tries"),
        "queued_hour",
        "queued_weekday",
    )


def task_failure_model(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each instance of the latest month ends failed, from a logistic model."""
    data = _stored(failure_features(spark, folder), "failure-features")
    stages, vectors = _categorical_stages()
    numeric = [
        "task_fail_rate", "dag_fail_rate", "task_attempt_fail_rate", "task_history",
        "priority_weight", "max_tries", "queued_hour", "queued_weekday",
    ]
    assembler = VectorAssembler(inputCols=numeric + vectors, outputCol="features")
    model = LogisticRegression(maxIter=100, regParam=0.001, elasticNetParam=0.0)
    train_before = F.lit(TRAIN_BEFORE)
    fitted = Pipeline(stages=[*stages, assembler, model]).fit(data.filter(F.col("execution_date") < train_before))
    scored = fitted.transform(data.filter(F.col("execution_date") >= train_before))
    return scored.select(*KEY, vector_to_array("probability")[1].alias("p_fail"))


# --- run time ---------------------------------------------------------------------------


def duration_features(spark: SparkSession, folder: str) -> DataFrame:
    """Successful instances with positive run time, their queue-time features and log target."""
    rows = _instances_with_runs(spark, folder).filter((F.col("state") == "success") & (F.col("duration") > 0))
    log_duration = F.log("duration")
    rows = _fill_categories(rows).withColumns(
        {"n": F.lit(1.0), "log_sum": log_duration, "log_sq": log_duration * log_duration}
    )
    instances = _stored(_with_task_history(rows, ["n", "log_sum", "log_sq"], "prior_"), "successful-instances")
    per_op_day = instances.groupBy("operator", "execution_date").agg(
        F.sum("n").alias("n"), F.sum("log_sum").alias("log_sum")
    )
    op_history = _earlier_totals(per_op_day, ["operator"], ["n", "log_sum"], "op_")
    joined = instances.join(op_history, ["operator", "execution_date"], "left")
    prior_n = F.col("prior_n")
    op_mean = F.when(F.col("op_n") > 0, F.col("op_log_sum") / F.col("op_n"))
    task_mean = F.when(prior_n > 0, F.col("prior_log_sum") / prior_n)
    task_var = F.when(prior_n > 1, F.col("prior_log_sq") / prior_n - task_mean * task_mean)
    return _calendar(joined).select(
        *KEY,
        "execution_date",
        "duration",
        F.col("log_sum").alias("log_duration"),
        *CATEGORIES,
        F.coalesce(task_mean, op_mean, F.lit(0.0)).alias("task_mean_log"),
        F.coalesce(op_mean, F.lit(0.0)).alias("operator_mean_log"),
        F.coalesce(task_var, F.lit(0.0)).alias("task_var_log"),
        F.log1p(prior_n).alias("task_history"),
        F.coalesce(F.col("priority_weight"), F.lit(0)).cast("double").alias("priority_weight"),
        "queued_hour",
        "queued_weekday",
    )


def task_duration_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted run time of each successful instance of the latest month (gradient-boosted trees)."""
    data = _stored(duration_features(spark, folder), "duration-features")
    stages, vectors = _categorical_stages()
    numeric = [
        "task_mean_log", "operator_mean_log", "task_var_log", "task_history",
        "priority_weight", "queued_hour", "queued_weekday",
    ]
    assembler = VectorAssembler(inputCols=numeric + vectors, outputCol="features")
    model = GBTRegressor(labelCol="log_duration", maxIter=60, maxDepth=5, stepSize=0.1, seed=7)
    train_before = F.lit(TRAIN_BEFORE)
    train = data.filter(F.col("execution_date") < train_before)
    prepare = Pipeline(stages=[*stages, assembler]).fit(train)
    # Some three hundred passes follow one another, so every core gets an equal share of the rows.
    shares = 2 * spark.sparkContext.defaultParallelism
    points = prepare.transform(train).select("features", "log_duration").repartition(shares)
    points = points.persist(StorageLevel.DISK_ONLY)
    fitted = model.fit(points)
    points.unpersist()
    scored = fitted.transform(prepare.transform(data.filter(F.col("execution_date") >= train_before)))
    return scored.select(*KEY, F.exp("prediction").alias("predicted_s"))
