"""Declared schemas of the sources and of the warehouse tables, plus table and view specs.

A load reads its source under the declared columns, and any column missing or of another
type rejects the load.  A spec holds all that a load needs: further tables and views are
specs too, written here or read from a configuration (:mod:`runlens.configuration`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

WAREHOUSE_DATABASE = "orchestration"

# Columns of the audit log that the warehouse keeps, with their declared types.
AUDIT_LOG_SOURCE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("dttm", T.TimestampType()),
        T.StructField("dag_id", T.StringType()),
        T.StructField("task_id", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("execution_date", T.TimestampType()),
        T.StructField("owner", T.StringType()),
    ]
)

# Columns of the task-instance table that the warehouse keeps.
TASK_INSTANCE_SOURCE = T.StructType(
    [
        T.StructField("task_id", T.StringType()),
        T.StructField("start_date", T.TimestampType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("run_id", T.StringType()),
    ]
)

ORCHESTRATION_LOGS = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("log_dttm", T.TimestampType()),
        T.StructField("log_dag_id", T.StringType()),
        T.StructField("log_task_id", T.StringType()),
        T.StructField("log_event", T.StringType()),
        T.StructField("log_execution_date", T.TimestampType()),
        T.StructField("log_owner", T.StringType()),
        T.StructField("part_month", T.IntegerType()),
    ]
)

ORCHESTRATION_TASK_INSTANCES = T.StructType(
    [
        T.StructField("task_instance_task_id", T.StringType()),
        T.StructField("task_instance_start_date", T.TimestampType()),
        T.StructField("task_instance_duration", T.DoubleType()),
        T.StructField("task_instance_run_id", T.StringType()),
        T.StructField("part_month", T.IntegerType()),
    ]
)

# Largest value of the warehouse's unsigned 32-bit id and epoch-second columns.
MAX_UINT32 = 4_294_967_295


def second_or_epoch(column: str) -> str:
    """SQL for a timestamp without its fraction of a second, and 1970-01-01 in place of NULL."""
    return f"coalesce(date_trunc('SECOND', {column}), timestamp_seconds(0))"


@dataclass(frozen=True)
class TableSpec:
    """How one source table becomes one warehouse table.

    ``source`` names the snapshot, ``table`` the warehouse table, ``columns`` its columns
    with the SQL that makes them from the source's (all but ``part_month``),
    ``partition_source`` the cleaned timestamp whose month partitions the table
    and ``sort_key`` the column each file is sorted by.  The last three fields
    are the validation rules: source columns that must not be NULL, that must
    fit an unsigned 32-bit integer, and timestamps that must fit 32-bit epoch
    seconds once truncated to whole seconds.
    """

    source: str
    table: str
    source_schema: T.StructType
    target_schema: T.StructType
    columns: dict[str, str]
    partition_source: str
    sort_key: str
    not_null: tuple[str, ...] = ()
    uint32_columns: tuple[str, ...] = ()
    epoch_columns: tuple[str, ...] = ()
    database: str = WAREHOUSE_DATABASE
    split_by: str | None = None  # source column by which a database's table is read in parallel

    @property
    def qualified_name(self) -> str:
        return f"`{self.database}`.`{self.table}`"


@dataclass(frozen=True)
class ViewSpec:
    """A named view.

    ``query`` is its SQL, in which ``{name}`` stands for the table or earlier view of that name.
    The other fields say how the view is exported, if it is.
    """

    view: str
    export_file: str = ""
    order_by: tuple[str, ...] = ()
    query: str = ""
    database: str = WAREHOUSE_DATABASE

    @property
    def qualified_name(self) -> str:
        return f"`{self.database}`.`{self.view}`"


LOGS_TABLE = TableSpec(
    source="audit_log",
    table="orchestration_logs",
    source_schema=AUDIT_LOG_SOURCE,
    target_schema=ORCHESTRATION_LOGS,
    columns={
        "log_id": "id",
        "log_dttm": second_or_epoch("dttm"),
        "log_dag_id": "coalesce(dag_id, '')",
        "log_task_id": "coalesce(task_id, '')",
        "log_event": "event",
        "log_execution_date": second_or_epoch("execution_date"),
        "log_owner": "owner",
    },
    partition_source="log_execution_date",
    sort_key="log_id",
    not_null=("id", "event", "owner"),
    uint32_columns=("id",),
    epoch_columns=("dttm", "execution_date"),
    split_by="id",
)

TASK_INSTANCES_TABLE = TableSpec(
    source="task_instance",
    table="orchestration_task_instances",
    source_schema=TASK_INSTANCE_SOURCE,
    target_schema=ORCHESTRATION_TASK_INSTANCES,
    columns={
        "task_instance_task_id": "task_id",
        "task_instance_start_date": second_or_epoch("start_date"),
        "task_instance_duration": "coalesce(duration, 0D)",
        "task_instance_run_id": "run_id",
    },
    partition_source="task_instance_start_date",
    sort_key="task_instance_task_id",
    not_null=("task_id", "run_id"),
    epoch_columns=("start_date",),
    split_by="start_date",
)

DAILY_ACTIVITY_VIEW = ViewSpec(view="daily_owner_activity")

DAILY_WINNER_VIEW = ViewSpec(
    view="most_active_user_per_day",
    export_file="most_active_users_per_day.csv",
    order_by=("day",),
)

TASKS_METRICS_VIEW = ViewSpec(
    view="tasks_metrics",
    export_file="tasks_metrics.csv",
    order_by=("task_instance_task_id",),
)
