"""The individual steps of the warehouse load and the two reports, each runnable alone.

Every step reads whole snapshot tables, so it can be inspected, timed and
checked on its own: source scan, cleaning, the NULL defaults, the time and
rounding functions, the partial aggregates of the reports, the sorted
month-partitioned write, appends and view definitions.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.columns import (
    epoch_to_timestamp,
    fill_null_double,
    fill_null_string,
    fill_null_timestamp,
    format_timestamp,
    month_key,
    parse_epoch_seconds,
    round_half_even_2,
    to_day,
    whole_seconds,
)
from runlens.jobs.load import load_table
from runlens.jobs.refresh import REPORT_VIEWS, define_views, refresh_warehouse
from runlens.operators.normalize import clean_logs, normalize_logs, normalize_task_instances
from runlens.operators.ordered import with_position
from runlens.plans.reports import daily_owner_activity, tasks_metrics
from runlens.session import new_scratch_path, run_suffix, use_utc
from runlens.specs import AUDIT_LOG_SOURCE, DAILY_WINNER_VIEW, LOGS_TABLE, TASKS_METRICS_VIEW, WAREHOUSE_DATABASE
from runlens.sources.snapshots import read_snapshot, source_path, table
from runlens.warehouse.catalog import create_database, replace_view, view_scan
from runlens.warehouse.tables import full_refresh, partition_summary, typed_append


def _audit(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return table(spark, folder, "audit_log")


def _instances(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return table(spark, folder, "task_instance")


def _scratch_spec(spark: SparkSession, label: str):
    """A logs-table spec in a database of this run's own under the shared scratch folder."""
    database = f"{WAREHOUSE_DATABASE}_{label}_{run_suffix()}"
    create_database(spark, database, new_scratch_path(spark, f"{label}-warehouse"))
    return dataclasses.replace(LOGS_TABLE, database=database)


# --- scan, cleaning, defaults --------------------------------------------------------


def snapshot_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every audit-log row, unfiltered, with the declared source columns only."""
    use_utc(spark)
    snapshot = read_snapshot(spark, source_path(folder, "audit_log"))
    return snapshot.select(*[f.name for f in AUDIT_LOG_SOURCE.fields])


SNAPSHOT_SCAN_SQL = "SELECT id, dttm, dag_id, task_id, event, execution_date, owner FROM audit_log"


def normalize_logs_step(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows cleaned to the seven warehouse columns."""
    return normalize_logs(_audit(spark, folder))


NORMALIZE_LOGS_SQL = """
SELECT id AS log_id,
       COALESCE(date_trunc('second', dttm), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS log_dttm,
       COALESCE(dag_id, '') AS log_dag_id, COALESCE(task_id, '') AS log_task_id, event AS log_event,
       COALESCE(date_trunc('second', execution_date), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS log_execution_date,
       owner AS log_owner
FROM audit_log
"""


def normalize_task_instances_step(spark: SparkSession, folder: str) -> DataFrame:
    """Task-instance rows cleaned to the four warehouse columns."""
    return normalize_task_instances(_instances(spark, folder))


NORMALIZE_TASK_INSTANCES_SQL = """
SELECT task_id AS task_instance_task_id,
       COALESCE(date_trunc('second', start_date), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS task_instance_start_date,
       COALESCE(duration, 0.0) AS task_instance_duration, run_id AS task_instance_run_id
FROM task_instance
"""


def fill_null_string_step(spark: SparkSession, folder: str) -> DataFrame:
    """DAG and task ids of every audit row, missing ones as ``''``."""
    audit = _audit(spark, folder)
    return audit.select(
        "id",
        "dag_id",
        fill_null_string(F.col("dag_id")).alias("dag_id_filled"),
        "task_id",
        fill_null_string(F.col("task_id")).alias("task_id_filled"),
    )


FILL_NULL_STRING_SQL = """
SELECT id, dag_id, COALESCE(dag_id, '') AS dag_id_filled, task_id, COALESCE(task_id, '') AS task_id_filled
FROM audit_log
"""


def fill_null_double_step(spark: SparkSession, folder: str) -> DataFrame:
    """Duration of every task instance, a missing one as 0.0 (NaN kept)."""
    ti = _instances(spark, folder)
    return ti.select(
        "dag_id", "task_id", "run_id", "map_index", "duration",
        fill_null_double(F.col("duration")).alias("duration_filled"),
    )


FILL_NULL_DOUBLE_SQL = """
SELECT dag_id, task_id, run_id, map_index, duration, COALESCE(duration, 0.0) AS duration_filled
FROM task_instance
"""


def fill_null_timestamp_step(spark: SparkSession, folder: str) -> DataFrame:
    """Event time of every audit row, a missing one as the epoch."""
    audit = _audit(spark, folder)
    return audit.select("id", "dttm", fill_null_timestamp(F.col("dttm")).alias("dttm_filled"))


FILL_NULL_TIMESTAMP_SQL = """
SELECT id, dttm, COALESCE(dttm, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS dttm_filled FROM audit_log
"""


# --- scalar time and rounding functions -------------------------------------------------


def format_timestamp_step(spark: SparkSession, folder: str) -> DataFrame:
    """Event time of every audit row as ``YYYY-MM-DD HH:MM:SS`` text."""
    audit = _audit(spark, folder)
    return audit.select("id", "dttm", format_timestamp(F.col("dttm")).alias("dttm_text"))


FORMAT_TIMESTAMP_SQL = "SELECT id, dttm, strftime(dttm, '%Y-%m-%d %H:%M:%S') AS dttm_text FROM audit_log"


def parse_epoch_seconds_step(spark: SparkSession, folder: str) -> DataFrame:
    """That text parsed back as UTC epoch seconds."""
    audit = _audit(spark, folder)
    text = format_timestamp(F.col("dttm"))
    return audit.select("id", text.alias("dttm_text"), parse_epoch_seconds(text).alias("epoch_seconds"))


PARSE_EPOCH_SECONDS_SQL = """
SELECT id, strftime(dttm, '%Y-%m-%d %H:%M:%S') AS dttm_text,
       CAST(epoch(date_trunc('second', dttm)) AS BIGINT) AS epoch_seconds
FROM audit_log
"""


def epoch_to_timestamp_step(spark: SparkSession, folder: str) -> DataFrame:
    """Epoch seconds of every audit row turned back into a timestamp."""
    audit = _audit(spark, folder)
    seconds = F.unix_seconds(whole_seconds(F.col("dttm")))
    return audit.select("id", seconds.alias("epoch_seconds"), epoch_to_timestamp(seconds).alias("dttm_seconds"))


EPOCH_TO_TIMESTAMP_SQL = """
SELECT id, CAST(epoch(date_trunc('second', dttm)) AS BIGINT) AS epoch_seconds,
       date_trunc('second', dttm) AS dttm_seconds
FROM audit_log
"""


def to_day_step(spark: SparkSession, folder: str) -> DataFrame:
    """UTC calendar day of every audit row's event time."""
    audit = _audit(spark, folder)
    return audit.select("id", "dttm", to_day(F.col("dttm")).alias("day"))


TO_DAY_SQL = "SELECT id, dttm, CAST(dttm AS DATE) AS day FROM audit_log"


def month_key_step(spark: SparkSession, folder: str) -> DataFrame:
    """``year * 100 + month`` of every audit row's logical date."""
    audit = _audit(spark, folder)
    return audit.select("id", "execution_date", month_key(F.col("execution_date")).alias("month"))


MONTH_KEY_SQL = """
SELECT id, execution_date, CAST(year(execution_date) * 100 + month(execution_date) AS INTEGER) AS month
FROM audit_log
"""


def round_half_even_step(spark: SparkSession, folder: str) -> DataFrame:
    """Every task-instance duration rounded to two places, halves to even after scaling."""
    ti = _instances(spark, folder)
    return ti.select(
        "dag_id", "task_id", "run_id", "map_index", "duration",
        round_half_even_2(F.col("duration")).alias("duration_rounded"),
    )


ROUND_HALF_EVEN_SQL = """
SELECT dag_id, task_id, run_id, map_index, duration, ROUND_EVEN(duration * 100, 0) / 100 AS duration_rounded
FROM task_instance
"""


# --- partial aggregates of the reports ---------------------------------------------------


def daily_owner_activity_step(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (day, owner) of the cleaned audit log."""
    return daily_owner_activity(normalize_logs(_audit(spark, folder)))


DAILY_OWNER_ACTIVITY_SQL = """
SELECT COALESCE(CAST(dttm AS DATE), DATE '1970-01-01') AS day, owner AS log_owner, COUNT(*) AS owners_activity
FROM audit_log WHERE owner IS NOT NULL GROUP BY 1, 2
"""


def task_log_count(spark: SparkSession, folder: str) -> DataFrame:
    """Joined-row count per task id of the task report (eager aggregation)."""
    return tasks_metrics(spark, folder).select("task_instance_task_id", "log_count")


TASK_LOG_COUNT_SQL = """
SELECT t.task_id AS task_instance_task_id, COUNT(*) AS log_count
FROM task_instance t LEFT JOIN audit_log l ON t.task_id = COALESCE(l.task_id, '') GROUP BY 1
"""


def task_avg_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded mean duration per task id, missing durations as 0.0."""
    ti = normalize_task_instances(_instances(spark, folder))
    return ti.groupBy("task_instance_task_id").agg(F.avg("task_instance_duration").alias("mean_duration"))


TASK_AVG_DURATION_SQL = """
SELECT task_id AS task_instance_task_id, AVG(COALESCE(duration, 0.0)) AS mean_duration
FROM task_instance GROUP BY 1
"""


def sort_by_task(spark: SparkSession, folder: str) -> DataFrame:
    """The task report in bytewise task-id order, with each row's position."""
    report = tasks_metrics(spark, folder)
    return with_position(report, ["task_instance_task_id"]).select(
        F.col("position").cast("bigint"), "task_instance_task_id", "log_count", "avg_duration"
    )


SORT_BY_TASK_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY task_instance_task_id) AS position, * FROM (
  SELECT t.task_id AS task_instance_task_id, COUNT(*) AS log_count,
         ROUND_EVEN(AVG(COALESCE(t.duration, 0)) * 100, 0) / 100 AS avg_duration
  FROM task_instance t LEFT JOIN audit_log l ON t.task_id = COALESCE(l.task_id, '') GROUP BY 1)
"""


# --- writes, appends and views ----------------------------------------------------------


def monthly_sorted_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned logs by month, sorted by id; row count and id range per month."""
    spec = _scratch_spec(spark, "layout")
    written = full_refresh(clean_logs(_audit(spark, folder)), spec)
    return partition_summary(written, spec.sort_key)


MONTHLY_SORTED_WRITE_SQL = """
SELECT CAST(COALESCE(year(execution_date) * 100 + month(execution_date), 197001) AS INTEGER) AS part_month,
       COUNT(*) AS row_count, MIN(id) AS min_key, MAX(id) AS max_key
FROM audit_log GROUP BY 1
"""


def typed_append_step(spark: SparkSession, folder: str) -> DataFrame:
    """The logs table after the cleaned snapshot was appended twice (duplicates kept)."""
    spec = _scratch_spec(spark, "append")
    cleaned = clean_logs(_audit(spark, folder))
    typed_append(cleaned, spec)
    return typed_append(cleaned.select(*reversed(cleaned.columns)), spec)


TYPED_APPEND_SQL = """
SELECT id AS log_id,
       COALESCE(date_trunc('second', dttm), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS log_dttm,
       COALESCE(dag_id, '') AS log_dag_id, COALESCE(task_id, '') AS log_task_id, event AS log_event,
       COALESCE(date_trunc('second', execution_date), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS log_execution_date,
       owner AS log_owner,
       CAST(COALESCE(year(execution_date) * 100 + month(execution_date), 197001) AS INTEGER) AS part_month
FROM audit_log, range(2)
"""


def full_refresh_step(spark: SparkSession, folder: str) -> DataFrame:
    """The logs table after replacing it twice from the same validated snapshot."""
    spec = _scratch_spec(spark, "refresh")
    snapshot = read_snapshot(spark, source_path(folder, "audit_log"))
    load_table(snapshot, spec)
    return load_table(snapshot, spec)


def replace_view_step(spark: SparkSession, folder: str) -> DataFrame:
    """Define the most-active-user view over a freshly loaded logs table; read it."""
    spec = _scratch_spec(spark, "views")
    snapshot = read_snapshot(spark, source_path(folder, "audit_log"))
    load_table(snapshot, spec)
    replace_view(spark, spec.database, DAILY_WINNER_VIEW.view, "SELECT 1 AS placeholder")
    define_views(spark, [dataclasses.replace(view, database=spec.database) for view in REPORT_VIEWS[:2]], [spec])
    return view_scan(spark, spec.database, DAILY_WINNER_VIEW.view)


def view_scan_step(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the warehouse, then read the task report view as it stands."""
    refresh_warehouse(spark, folder)
    return view_scan(spark, WAREHOUSE_DATABASE, TASKS_METRICS_VIEW.view)
