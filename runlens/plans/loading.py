"""Queries about the load path: snapshot validation and ad hoc warehouse SQL."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from runlens.jobs.refresh import refresh_warehouse
from runlens.operators.validate import validation_report
from runlens.session import use_utc
from runlens.specs import LOGS_TABLE, TASK_INSTANCES_TABLE
from runlens.sources.snapshots import read_snapshot, source_path
from runlens.warehouse.catalog import sql_query

# An analyst's parameterized question over a view and a table of the
# warehouse: how many rows each day's most active owner wrote since a date.
WINNER_ACTIVITY_SINCE_SQL = """
SELECT d.day, d.owner_with_max_activity, count(*) AS owner_rows
FROM orchestration.most_active_user_per_day AS d
JOIN orchestration.orchestration_logs AS l
  ON to_date(l.log_dttm) = d.day AND l.log_owner = d.owner_with_max_activity
WHERE d.day >= :since
GROUP BY d.day, d.owner_with_max_activity
"""


def validate_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Per source table and rule, how many values break the warehouse rules.

    Reads both snapshots, writes nothing; always eleven rows.
    """
    use_utc(spark)
    reports = [
        validation_report(read_snapshot(spark, source_path(folder, spec.source)), spec)
        for spec in (LOGS_TABLE, TASK_INSTANCES_TABLE)
    ]
    return reports[0].unionByName(reports[1])


def ad_hoc_sql(
    spark: SparkSession, folder: str, query: str | None = None, args: Mapping[str, Any] | None = None
) -> DataFrame:
    """Refresh the warehouse from ``folder``, then run ``query`` on it with ``args`` bound to its parameters.

    Without a query, counts the rows that each day's most active owner has written since 2024.
    """
    refresh_warehouse(spark, folder)
    if query is None:
        query, args = WINNER_ACTIVITY_SINCE_SQL, {"since": dt.date(2024, 1, 1)}
    return sql_query(spark, query, args)


# Expected rows, as DuckDB SQL, for validate_snapshots on tables whose columns have the declared types.
VALIDATE_SNAPSHOTS_SQL = """
WITH a AS (
  SELECT COUNT(*) FILTER (WHERE id IS NULL) AS null_id,
         COUNT(*) FILTER (WHERE event IS NULL) AS null_event,
         COUNT(*) FILTER (WHERE owner IS NULL) AS null_owner,
         COUNT(*) FILTER (WHERE id < 0 OR id > 4294967295) AS range_id,
         COUNT(*) FILTER (WHERE epoch(date_trunc('second', dttm)) NOT BETWEEN 0 AND 4294967295) AS range_dttm,
         COUNT(*) FILTER (WHERE epoch(date_trunc('second', execution_date)) NOT BETWEEN 0 AND 4294967295)
           AS range_execution_date
  FROM audit_log),
t AS (
  SELECT COUNT(*) FILTER (WHERE task_id IS NULL) AS null_task_id,
         COUNT(*) FILTER (WHERE run_id IS NULL) AS null_run_id,
         COUNT(*) FILTER (WHERE epoch(date_trunc('second', start_date)) NOT BETWEEN 0 AND 4294967295)
           AS range_start_date
  FROM task_instance)
SELECT 'audit_log' AS table_name, 'schema' AS rule, 0 AS violations
UNION ALL SELECT 'audit_log', 'null:id', null_id FROM a
UNION ALL SELECT 'audit_log', 'null:event', null_event FROM a
UNION ALL SELECT 'audit_log', 'null:owner', null_owner FROM a
UNION ALL SELECT 'audit_log', 'range:id', range_id FROM a
UNION ALL SELECT 'audit_log', 'range:dttm', range_dttm FROM a
UNION ALL SELECT 'audit_log', 'range:execution_date', range_execution_date FROM a
UNION ALL SELECT 'task_instance', 'schema', 0
UNION ALL SELECT 'task_instance', 'null:task_id', null_task_id FROM t
UNION ALL SELECT 'task_instance', 'null:run_id', null_run_id FROM t
UNION ALL SELECT 'task_instance', 'range:start_date', range_start_date FROM t
"""

# Expected rows, as DuckDB SQL, for ad_hoc_sql: each day's winner and its rows, since 2024-01-01.
WINNER_ACTIVITY_SINCE_EXPECTED_SQL = """
SELECT day, owner AS owner_with_max_activity, n AS owner_rows FROM (
  SELECT day, owner, n, ROW_NUMBER() OVER (PARTITION BY day ORDER BY n DESC, owner) AS rank
  FROM (SELECT COALESCE(CAST(dttm AS DATE), DATE '1970-01-01') AS day, owner, COUNT(*) AS n
        FROM audit_log WHERE owner IS NOT NULL GROUP BY 1, 2))
WHERE rank = 1 AND day >= DATE '2024-01-01'
"""
