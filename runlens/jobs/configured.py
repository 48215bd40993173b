"""Refresh of the tables and views that a configuration names."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from runlens.configuration import read_configuration
from runlens.jobs.refresh import RefreshResult, refresh_from_snapshots
from runlens.session import use_utc
from runlens.sources.snapshots import read_snapshot, source_path
from runlens.specs import second_or_epoch
from runlens.warehouse.catalog import view_scan

#: What failed attempts cost, by task: the failures as a further table, and a view over it and the task instances.
FAILURE_COST: dict[str, Any] = {
    "tables": [
        {
            "source": "task_instance",
            "table": "orchestration_task_instances",
            "source_columns": {"task_id": "string", "start_date": "timestamp", "duration": "double", "run_id": "string"},
            "columns": {
                "task_instance_task_id": "task_id",
                "task_instance_start_date": second_or_epoch("start_date"),
                "task_instance_duration": "coalesce(duration, 0D)",
                "task_instance_run_id": "run_id",
            },
            "month_of": "task_instance_start_date",
            "sort_by": "task_instance_task_id",
            "not_null": ["task_id", "run_id"],
            "epoch_seconds": ["start_date"],
        },
        {
            "source": "task_fail",
            "table": "orchestration_task_fails",
            "source_columns": {"task_id": "string", "start_date": "timestamp", "duration": "int"},
            "columns": {
                "fail_task_id": "task_id",
                "fail_start_date": second_or_epoch("start_date"),
                "fail_duration": "coalesce(duration, 0)",
            },
            "month_of": "fail_start_date",
            "sort_by": "fail_task_id",
            "not_null": ["task_id"],
            "epoch_seconds": ["start_date"],
        },
    ],
    "views": {
        "task_failure_cost": """
            SELECT failures.task_id, failed_attempts, lost_s, coalesce(instance_rows, 0) AS instance_rows
            FROM (SELECT fail_task_id AS task_id, count(*) AS failed_attempts, sum(fail_duration) AS lost_s
                  FROM {orchestration_task_fails} GROUP BY fail_task_id) AS failures
            LEFT JOIN (SELECT task_instance_task_id AS task_id, count(*) AS instance_rows
                       FROM {orchestration_task_instances} GROUP BY task_instance_task_id) AS instances
              ON failures.task_id = instances.task_id
        """
    },
}


def refresh_configured(spark: SparkSession, folder: str, settings: Mapping[str, Any]) -> RefreshResult:
    """Load every configured table from its snapshot in ``folder``, then define the configured views."""
    use_utc(spark)
    configuration = read_configuration(spark, settings)
    snapshots = {spec.source: read_snapshot(spark, source_path(folder, spec.source)) for spec in configuration.tables}
    return refresh_from_snapshots(spark, snapshots, tables=configuration.tables, views=configuration.views)


def refresh_from_configuration(
    spark: SparkSession, folder: str, settings: Mapping[str, Any] = FAILURE_COST
) -> DataFrame:
    """Refresh from a configuration and read its last view."""
    rejected = refresh_configured(spark, folder, settings).rejected
    if rejected:
        raise next(iter(rejected.values()))
    last = read_configuration(spark, settings).views[-1]
    return view_scan(spark, last.database, last.view)


# Expected rows, as DuckDB SQL, for the view of what failed attempts cost.
REFRESH_FROM_CONFIGURATION_SQL = """
SELECT task_id, COUNT(*) AS failed_attempts, CAST(SUM(COALESCE(duration, 0)) AS BIGINT) AS lost_s,
       (SELECT COUNT(*) FROM task_instance AS t WHERE t.task_id = f.task_id) AS instance_rows
FROM task_fail AS f GROUP BY task_id
"""
