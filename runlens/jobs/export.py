"""Report export: both report views as headerless CSV files.

``most_active_users_per_day.csv`` is sorted by day and ``tasks_metrics.csv``
by task id (bytewise).  Each export replaces the previous one.  Dates are
``YYYY-MM-DD``, counts plain integers, and mean durations the shortest
decimal text of the double (``5.0``, ``0.12``, ``10000000.0``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.text import csv_field, shortest_double_text
from runlens.plans.reports import most_active_user_per_day, tasks_metrics
from runlens.session import new_scratch_path, use_utc
from runlens.specs import DAILY_WINNER_VIEW, TASKS_METRICS_VIEW, WAREHOUSE_DATABASE
from runlens.warehouse.catalog import view_scan
from runlens.warehouse.export import write_csv_file


def report_lines(report: DataFrame, view: str) -> DataFrame:
    """``(_key, line)`` rows of one report, ``_key`` being its sort key."""
    if view == DAILY_WINNER_VIEW.view:
        key = F.col("day")
        fields = [F.date_format("day", "yyyy-MM-dd"), F.col("owner_with_max_activity")]
    else:
        key = F.col("task_instance_task_id")
        fields = [
            F.col("task_instance_task_id"),
            F.col("log_count").cast("string"),
            shortest_double_text(F.col("avg_duration")),
        ]
    return report.select(
        key.alias("_key"), F.concat_ws(",", *[csv_field(f) for f in fields]).alias("line")
    )


def export_reports_to(
    spark: SparkSession, reports: dict[str, DataFrame], folder: str
) -> DataFrame:
    """Write each report (keyed by view name) to ``folder``; return the lines written."""
    use_utc(spark)
    written = []
    for spec in (DAILY_WINNER_VIEW, TASKS_METRICS_VIEW):
        lines = report_lines(reports[spec.view], spec.view)
        written.append(write_csv_file(lines, ["_key"], folder, spec.export_file))
    return written[0].unionByName(written[1])


def export_views(spark: SparkSession, folder: str, database: str = WAREHOUSE_DATABASE) -> DataFrame:
    """Export the warehouse's report views to ``folder``."""
    reports = {
        spec.view: view_scan(spark, database, spec.view)
        for spec in (DAILY_WINNER_VIEW, TASKS_METRICS_VIEW)
    }
    return export_reports_to(spark, reports, folder)


def export_reports(spark: SparkSession, source_folder: str, out_folder: str | None = None) -> DataFrame:
    """Compute both reports from a snapshot folder and export them as CSV.

    Without ``out_folder`` the files go to a new folder under the shared
    scratch folder.
    """
    use_utc(spark)
    folder = out_folder or new_scratch_path(spark, "exports")
    reports = {
        DAILY_WINNER_VIEW.view: most_active_user_per_day(spark, source_folder),
        TASKS_METRICS_VIEW.view: tasks_metrics(spark, source_folder),
    }
    return export_reports_to(spark, reports, folder)


# Expected rows, as DuckDB SQL, for the exported lines: both reports, encoded and numbered.
EXPORT_REPORTS_SQL = """
WITH daily AS (
  SELECT day, owner FROM (
    SELECT COALESCE(CAST(dttm AS DATE), DATE '1970-01-01') AS day, owner, COUNT(*) AS n
    FROM audit_log WHERE owner IS NOT NULL GROUP BY 1, 2)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY day ORDER BY n DESC, owner) = 1),
metrics AS (
  SELECT t.task_id, COUNT(*) AS log_count,
         ROUND_EVEN(AVG(COALESCE(t.duration, 0)) * 100, 0) / 100 AS avg_duration
  FROM task_instance t LEFT JOIN audit_log l ON t.task_id = COALESCE(l.task_id, '') GROUP BY 1),
fields AS (
  SELECT 'most_active_users_per_day.csv' AS file_name, CAST(day AS VARCHAR) AS sort_key,
         [strftime(day, '%Y-%m-%d'), owner] AS parts FROM daily
  UNION ALL
  SELECT 'tasks_metrics.csv', task_id,
         [task_id, CAST(log_count AS VARCHAR), CAST(avg_duration AS VARCHAR)] FROM metrics)
SELECT file_name,
       ROW_NUMBER() OVER (PARTITION BY file_name ORDER BY sort_key) AS line_number,
       array_to_string(list_transform(parts, lambda p:
         CASE WHEN contains(p, ',') OR contains(p, '"') OR contains(p, chr(13)) OR contains(p, chr(10))
              THEN '"' || replace(p, '"', '""') || '"' ELSE p END), ',') AS line
FROM fields
"""
