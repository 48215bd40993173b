"""Both reports as stored tables that batches of new rows keep up to date.

Counts per day and owner, and sums per task, are kept beside the reports.  A batch is added to
them and the reports are made anew from them, so no update reads earlier batches.  Batches are
numbered from 0.  One that was stopped is handed over again under its number, and one that is
finished changes nothing when it comes again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.columns import round_half_even_2
from runlens.operators.normalize import normalize_logs, normalize_task_instances
from runlens.plans.reports import arg_max_smallest_tie, daily_owner_activity
from runlens.session import use_utc
from runlens.streaming.state import merge_batch
from runlens.warehouse.catalog import create_database, quote, table_exists

DAILY, TASKS = "stored_most_active_user_per_day", "stored_tasks_metrics"

#: Nearly every batch has rows for all parts of the counts, so dividing them would save nothing.
BUCKETS = 1

_DAILY_COUNTS = "day date, log_owner string, owners_activity bigint"
_TASK_SUMS = "task string, instances bigint, duration double, log_rows bigint"


def _summed(keys: list[str], values: list[str]):
    return lambda rows: rows.groupBy(*keys).agg(*[F.sum(value).alias(value) for value in values])


def _point(spark: SparkSession, name: str, exists: bool, rows: DataFrame, folder: str) -> None:
    """Write a report to a folder and let its table read from there."""
    rows.coalesce(1).write.mode("overwrite").parquet(folder)
    place = folder.replace("'", "\\'")
    if exists:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{place}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{place}'")


def finished_batches(spark: SparkSession, state: str, database: str) -> int:
    """How many batches both reports hold."""
    if not table_exists(spark, database, TASKS):
        return 0
    held = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(database, TASKS)}").where("col_name = 'Location'").first()["data_type"]
    return int(held.rstrip("/").rpartition("=")[2]) + 1


def update_report_tables(
    spark: SparkSession,
    batch_id: int,
    state: str,
    database: str,
    *,
    audit_log: DataFrame | None = None,
    task_instance: DataFrame | None = None,
) -> None:
    """Add a batch of source rows, of either table or both, to the stored reports of ``database``.

    ``state`` is a folder for the counts; it belongs to the database.
    """
    use_utc(spark)
    create_database(spark, database)
    done = finished_batches(spark, state, database)
    if batch_id < done:
        return
    if batch_id > done:
        raise ValueError(f"batch {done} comes before batch {batch_id}")

    daily, tasks = spark.createDataFrame([], _DAILY_COUNTS), spark.createDataFrame([], _TASK_SUMS)
    none = F.lit(0).cast("bigint")
    if audit_log is not None:
        logs = normalize_logs(audit_log)
        daily = daily_owner_activity(logs)
        tasks = tasks.unionByName(logs.select(F.col("log_task_id").alias("task"), none.alias("instances"), F.lit(0.0).alias("duration"), F.lit(1).cast("bigint").alias("log_rows")))
    if task_instance is not None:
        rows = normalize_task_instances(task_instance)
        tasks = tasks.unionByName(rows.select(F.col("task_instance_task_id").alias("task"), F.lit(1).cast("bigint").alias("instances"), F.col("task_instance_duration").alias("duration"), none.alias("log_rows")))
    counts = merge_batch(daily, batch_id, f"{state}/daily", ["day", "log_owner"], _summed(["day", "log_owner"], ["owners_activity"]), BUCKETS)
    sums = merge_batch(tasks, batch_id, f"{state}/tasks", ["task"], _summed(["task"], ["instances", "duration", "log_rows"]), BUCKETS)

    winners = counts.groupBy("day").agg(arg_max_smallest_tie("log_owner", "owners_activity").alias("owner_with_max_activity"))
    metrics = sums.where("instances > 0").select(
        F.col("task").alias("task_instance_task_id"),
        (F.col("instances") * F.greatest("log_rows", F.lit(1))).alias("log_count"),
        round_half_even_2(F.col("duration") / F.col("instances")).alias("avg_duration"),
    )
    for table, rows in ((DAILY, winners), (TASKS, metrics)):  # the last one tells that the batch is finished
        _point(spark, quote(database, table), table_exists(spark, database, table), rows, f"{state}/{table}/batch_id={batch_id}")
