"""Warehouse refresh: reload all tables, then redefine the views over them.

Each table is loaded with its own validation; a rejected snapshot keeps that
table's previous contents and does not stop the other load.  The views are
redefined only after both loads have finished, and they read the live tables,
so they always reflect the current contents.  Re-running the job is safe:
every step either overwrites or replaces.
"""

from __future__ import annotations

import logging
import string
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.jobs.load import load_table
from runlens.operators.validate import SnapshotRejected
from runlens.plans.reports import DAILY_OWNER_ACTIVITY_SQL, MOST_ACTIVE_USER_PER_DAY_VIEW_SQL, TASKS_METRICS_VIEW_SQL
from runlens.session import use_utc
from runlens.specs import (
    DAILY_ACTIVITY_VIEW,
    DAILY_WINNER_VIEW,
    LOGS_TABLE,
    TASK_INSTANCES_TABLE,
    TASKS_METRICS_VIEW,
    TableSpec,
    ViewSpec,
)
from runlens.sources.snapshots import read_snapshot, source_path
from runlens.warehouse.catalog import create_database, quote, replace_view, table_exists

_log = logging.getLogger(__name__)

TABLES: tuple[TableSpec, ...] = (LOGS_TABLE, TASK_INSTANCES_TABLE)

REPORT_VIEWS: tuple[ViewSpec, ...] = (
    replace(DAILY_ACTIVITY_VIEW, query=DAILY_OWNER_ACTIVITY_SQL.format(logs="{orchestration_logs}")),
    replace(DAILY_WINNER_VIEW, query=MOST_ACTIVE_USER_PER_DAY_VIEW_SQL),
    replace(
        TASKS_METRICS_VIEW,
        query=TASKS_METRICS_VIEW_SQL.format(logs="{orchestration_logs}", task_instances="{orchestration_task_instances}"),
    ),
)


@dataclass
class RefreshResult:
    """Partition row counts after the refresh, and any rejected snapshots."""

    partitions: DataFrame
    rejected: dict[str, SnapshotRejected] = field(default_factory=dict)


def define_views(spark: SparkSession, views: Sequence[ViewSpec], tables: Sequence[TableSpec]) -> None:
    """(Re)define the views, in order, whose tables all exist."""
    names = {spec.table: quote(spec.database, spec.table) for spec in tables if table_exists(spark, spec.database, spec.table)}
    for view in views:
        used = {name for _, name, _, _ in string.Formatter().parse(view.query) if name}
        if used <= set(names):
            replace_view(spark, view.database, view.view, view.query.format(**names))
            names[view.view] = quote(view.database, view.view)
        else:
            _log.warning("view %s waits for %s", view.view, ", ".join(sorted(used - set(names))))


def partition_counts(spark: SparkSession, tables: Sequence[TableSpec] = TABLES) -> DataFrame:
    """Rows per non-empty month partition of each warehouse table."""
    result = spark.createDataFrame([], "table_name string, part_month int, row_count bigint")
    for spec in tables:
        if table_exists(spark, spec.database, spec.table):
            months = spark.table(quote(spec.database, spec.table)).groupBy("part_month").agg(F.count("*").alias("row_count"))
            result = result.unionByName(months.select(F.lit(spec.table).alias("table_name"), "part_month", "row_count"))
    return result


def refresh_from_snapshots(
    spark: SparkSession,
    snapshots: dict[str, DataFrame],
    *,
    tables: Sequence[TableSpec] = TABLES,
    views: Sequence[ViewSpec] = REPORT_VIEWS,
    stage: bool = False,
) -> RefreshResult:
    """Load every table from the snapshot of its source, then redefine the views."""
    use_utc(spark)
    for database in {spec.database for spec in (*tables, *views)}:
        create_database(spark, database)
    rejected: dict[str, SnapshotRejected] = {}
    for spec in tables:
        try:
            load_table(snapshots[spec.source], spec, stage=stage)
        except SnapshotRejected as err:
            _log.warning("%s kept its previous contents: %s", spec.table, err)
            rejected[spec.source] = err
    define_views(spark, views, tables)
    return RefreshResult(partition_counts(spark, tables), rejected)


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the warehouse from the snapshot folder; return partition row counts."""
    snapshots = {s.source: read_snapshot(spark, source_path(folder, s.source)) for s in TABLES}
    return refresh_from_snapshots(spark, snapshots).partitions


# Expected rows, as DuckDB SQL, for the partition row counts after a refresh.
REFRESH_WAREHOUSE_SQL = """
SELECT 'orchestration_logs' AS table_name,
       CAST(COALESCE(year(execution_date) * 100 + month(execution_date), 197001) AS INTEGER) AS part_month,
       COUNT(*) AS row_count
FROM audit_log GROUP BY 2
UNION ALL
SELECT 'orchestration_task_instances',
       CAST(COALESCE(year(start_date) * 100 + month(start_date), 197001) AS INTEGER), COUNT(*)
FROM task_instance GROUP BY 2
"""
