"""Cleaning of source rows into the warehouse schemas.

One output row per input row; nothing is filtered or deduplicated.  Missing
strings become ``''``, missing durations 0.0 and missing timestamps the epoch;
timestamps lose their fraction of a second.  Strings are kept byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.columns import month_key
from runlens.specs import LOGS_TABLE, TASK_INSTANCES_TABLE, TableSpec


def normalize(source: DataFrame, spec: TableSpec) -> DataFrame:
    """Source rows as the columns of a warehouse table, without the partition column."""
    return source.select(*[F.expr(made).alias(name) for name, made in spec.columns.items()])


def clean(source: DataFrame, spec: TableSpec) -> DataFrame:
    """Warehouse rows of any table, partition column included."""
    return with_part_month(normalize(source, spec), spec.partition_source)


def normalize_logs(audit_log: DataFrame) -> DataFrame:
    """Audit-log rows as the seven ``log_*`` warehouse columns."""
    return normalize(audit_log, LOGS_TABLE)


def normalize_task_instances(task_instance: DataFrame) -> DataFrame:
    """Task-instance rows as the four ``task_instance_*`` warehouse columns.

    The DAG id is not kept, so same-named tasks of different DAGs share rows
    in every report built on this table.
    """
    return normalize(task_instance, TASK_INSTANCES_TABLE)


def with_part_month(cleaned: DataFrame, timestamp_column: str) -> DataFrame:
    """Add the ``part_month`` partition column, year * 100 + month."""
    return cleaned.withColumn("part_month", month_key(F.col(timestamp_column)))


def clean_logs(audit_log: DataFrame) -> DataFrame:
    """Warehouse rows of the logs table, partition column included."""
    return clean(audit_log, LOGS_TABLE)


def clean_task_instances(task_instance: DataFrame) -> DataFrame:
    """Warehouse rows of the task-instance table, partition column included."""
    return clean(task_instance, TASK_INSTANCES_TABLE)
