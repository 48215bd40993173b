"""The two report views: most active owner per day, and per-task activity.

Each report is written once as Spark SQL with table placeholders.  The same
text runs over DataFrames (``spark.sql(text, logs=df)``) when a report is
computed straight from source snapshots, and over warehouse table names when
it is stored as a catalog view.

Semantics kept on purpose:

* Ties for the most active owner go to the bytewise-smallest owner name.
* The task report joins on the task id alone, so same-named tasks of
  different DAGs merge, and a task with ``i`` instances and ``l`` audit rows
  reports ``i * l`` joined rows.  A task without audit rows still reports
  ``i``, because its unmatched join rows carry a default log id that the count
  sees; ``fill_unmatched=False`` gives the standard outer-join count, 0.
* Missing durations enter the mean as 0.0, and the mean is scaled by 100,
  rounded half to even and scaled back.

The task report is aggregated before the join (eager aggregation): the
literal join produces ``sum(i * l)`` rows, quadratic in history length,
while both aggregated sides hold one row per task id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.columns import epoch, round_half_even_2
from runlens.operators.normalize import normalize_logs, normalize_task_instances
from runlens.operators.ordered import with_position
from runlens.session import use_utc
from runlens.sources.snapshots import table

# Rows written by each owner on each day, over the cleaned logs.
DAILY_OWNER_ACTIVITY_SQL = """
SELECT to_date(log_dttm) AS day, log_owner, count(*) AS owners_activity
FROM {logs}
WHERE log_owner IS NOT NULL
GROUP BY to_date(log_dttm), log_owner
"""

# The owner with the most rows of each day, over those counts; ties to the smallest name.
MOST_ACTIVE_USER_PER_DAY_VIEW_SQL = """
SELECT day, min_by(log_owner, struct(-owners_activity, log_owner)) AS owner_with_max_activity
FROM {daily_owner_activity}
GROUP BY day
"""


def tasks_metrics_view_sql(fill_unmatched: bool = True) -> str:
    """Task report over cleaned tables ``{task_instances}`` and ``{logs}``."""
    unmatched = "1" if fill_unmatched else "0"
    return f"""
SELECT i.task_instance_task_id,
       i.instances * coalesce(l.log_rows, {unmatched}) AS log_count,
       rint(i.mean_duration * 100) / 100 AS avg_duration
FROM (SELECT task_instance_task_id,
             count(*) AS instances,
             avg(task_instance_duration) AS mean_duration
      FROM {{task_instances}}
      GROUP BY task_instance_task_id) AS i
LEFT JOIN (SELECT log_task_id, count(*) AS log_rows
           FROM {{logs}}
           GROUP BY log_task_id) AS l
  ON i.task_instance_task_id = l.log_task_id
"""


TASKS_METRICS_VIEW_SQL = tasks_metrics_view_sql(True)


# Expected rows, as DuckDB SQL over the raw source tables, for most_active_user_per_day.
MOST_ACTIVE_USER_PER_DAY_SQL = """
SELECT day, owner AS owner_with_max_activity
FROM (SELECT COALESCE(CAST(dttm AS DATE), DATE '1970-01-01') AS day, owner, COUNT(*) AS n
      FROM audit_log WHERE owner IS NOT NULL GROUP BY 1, 2)
QUALIFY ROW_NUMBER() OVER (PARTITION BY day ORDER BY n DESC, owner) = 1
"""

# Expected rows, as DuckDB SQL, for tasks_metrics, written as the literal join.
TASKS_METRICS_SQL = """
SELECT t.task_id AS task_instance_task_id,
       COUNT(*) AS log_count,
       ROUND_EVEN(AVG(COALESCE(t.duration, 0)) * 100, 0) / 100 AS avg_duration
FROM task_instance t
LEFT JOIN audit_log l ON t.task_id = COALESCE(l.task_id, '')
GROUP BY 1
"""

# Expected rows, as DuckDB SQL, for tasks_metrics_unfilled.
TASKS_METRICS_UNFILLED_SQL = """
SELECT t.task_id AS task_instance_task_id,
       COUNT(l.id) AS log_count,
       ROUND_EVEN(AVG(COALESCE(t.duration, 0)) * 100, 0) / 100 AS avg_duration
FROM task_instance t
LEFT JOIN audit_log l ON t.task_id = COALESCE(l.task_id, '')
GROUP BY 1
"""

# Expected rows, as DuckDB SQL, for sort_daily_activity.
SORT_DAILY_ACTIVITY_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY day, owners_activity, log_owner) AS position,
       day, log_owner, owners_activity
FROM (SELECT COALESCE(CAST(dttm AS DATE), DATE '1970-01-01') AS day,
             owner AS log_owner, COUNT(*) AS owners_activity
      FROM audit_log WHERE owner IS NOT NULL GROUP BY 1, 2)
"""


# --- operators over cleaned DataFrames ------------------------------------


def daily_owner_activity(logs: DataFrame) -> DataFrame:
    """Rows per (day, owner) of cleaned logs; NULL owners are not counted."""
    return logs.sparkSession.sql(DAILY_OWNER_ACTIVITY_SQL, logs=logs)


def most_active_user_per_day_from_logs(logs: DataFrame) -> DataFrame:
    """For each day, the owner with the most cleaned log rows."""
    return logs.sparkSession.sql(MOST_ACTIVE_USER_PER_DAY_VIEW_SQL, daily_owner_activity=daily_owner_activity(logs))


def arg_max_smallest_tie(value: str, weight: str):
    """Aggregate: ``value`` of the row with the largest ``weight``; ties to the smallest value."""
    return F.min_by(F.col(value), F.struct(-F.col(weight), F.col(value)))


def tasks_metrics_from_tables(
    task_instances: DataFrame, logs: DataFrame, fill_unmatched: bool = True
) -> DataFrame:
    """Per task id with instances: joined-row count and rounded mean duration."""
    spark = task_instances.sparkSession
    return spark.sql(
        tasks_metrics_view_sql(fill_unmatched), task_instances=task_instances, logs=logs
    )


def left_join_defaults(task_instances: DataFrame, logs: DataFrame) -> DataFrame:
    """The literal many-to-many join of the task report, with typed defaults.

    Unmatched log columns get 0, ``''`` or the epoch instead of NULL, as the
    report's source database fills them.  Its size is ``sum(i * max(l, 1))``;
    use it for checks on small inputs, and :func:`tasks_metrics_from_tables`
    for the report itself.
    """
    joined = task_instances.join(
        logs, task_instances["task_instance_task_id"] == logs["log_task_id"], "left"
    )
    defaults = {
        "log_id": F.lit(0).cast("bigint"),
        "log_dttm": epoch(),
        "log_dag_id": F.lit(""),
        "log_task_id": F.lit(""),
        "log_event": F.lit(""),
        "log_execution_date": epoch(),
        "log_owner": F.lit(""),
    }
    return joined.select(
        *[task_instances[c] for c in task_instances.columns],
        *[F.coalesce(logs[c], d).alias(c) for c, d in defaults.items() if c in logs.columns],
    )


def tasks_metrics_by_direct_join(task_instances: DataFrame, logs: DataFrame) -> DataFrame:
    """The task report computed over the literal join (quadratic; for checks)."""
    return (
        left_join_defaults(task_instances, logs)
        .groupBy("task_instance_task_id")
        .agg(
            F.count("log_id").alias("log_count"),
            round_half_even_2(F.avg("task_instance_duration")).alias("avg_duration"),
        )
    )


# --- queries over a snapshot folder ----------------------------------------


def most_active_user_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """For each day with audit activity, the owner with the most audit rows."""
    use_utc(spark)
    logs = normalize_logs(table(spark, folder, "audit_log"))
    return most_active_user_per_day_from_logs(logs)


def tasks_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Task report: instance-log join row count and rounded mean duration per task id."""
    use_utc(spark)
    ti = normalize_task_instances(table(spark, folder, "task_instance"))
    logs = normalize_logs(table(spark, folder, "audit_log"))
    return tasks_metrics_from_tables(ti, logs, fill_unmatched=True)


def tasks_metrics_unfilled(spark: SparkSession, folder: str) -> DataFrame:
    """Task report with standard outer-join counting (0 for tasks without audit rows)."""
    use_utc(spark)
    ti = normalize_task_instances(table(spark, folder, "task_instance"))
    logs = normalize_logs(table(spark, folder, "audit_log"))
    return tasks_metrics_from_tables(ti, logs, fill_unmatched=False)


def sort_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day, per-owner counts in order of day, count and owner, with positions."""
    use_utc(spark)
    activity = daily_owner_activity(normalize_logs(table(spark, folder, "audit_log")))
    ordered = with_position(activity, ["day", "owners_activity", "log_owner"])
    return ordered.select(
        F.col("position").cast("bigint"), "day", "log_owner", "owners_activity"
    )
