"""Warehouse tables and views from a configuration, so that further ones need no code.

A configuration is a mapping, for example from a JSON file::

    {"tables": [{"source": "task_fail", "table": "orchestration_task_fails",
                 "source_columns": {"task_id": "string", "start_date": "timestamp", "duration": "int"},
                 "columns": {"fail_task_id": "task_id",
                             "fail_start_date": "coalesce(start_date, timestamp_seconds(0))",
                             "fail_duration": "coalesce(duration, 0)"},
                 "month_of": "fail_start_date", "sort_by": "fail_task_id",
                 "not_null": ["task_id"], "epoch_seconds": ["start_date"]}],
     "views": {"lost_time": "SELECT fail_task_id, sum(fail_duration) AS lost_s FROM {orchestration_task_fails} GROUP BY 1"}}

``columns`` and views are Spark SQL.  In a view, ``{name}`` is a table of the configuration or an
earlier view.  ``database`` is optional, as are the validation rules ``not_null``, ``uint32`` and
``epoch_seconds``, which name source columns.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.specs import WAREHOUSE_DATABASE, TableSpec, ViewSpec

_TABLE_KEYS = {"source", "table", "source_columns", "columns", "month_of", "sort_by", "not_null", "uint32", "epoch_seconds"}
_NEEDED = _TABLE_KEYS - {"not_null", "uint32", "epoch_seconds"}


@dataclass(frozen=True)
class Configuration:
    tables: tuple[TableSpec, ...]
    views: tuple[ViewSpec, ...]


def _table(spark: SparkSession, entry: Mapping[str, Any], database: str) -> TableSpec:
    name = entry.get("table", "?")
    if wrong := sorted((_NEEDED - set(entry)) | (set(entry) - _TABLE_KEYS)):
        raise ValueError(f"table {name}: missing or unknown settings {', '.join(wrong)}")
    source = T.StructType()
    for column, kind in entry["source_columns"].items():
        source = source.add(column, T.DataType.fromDDL(kind))
    # Spark tells the types of the columns, and so whether their SQL fits the source
    made = spark.createDataFrame([], source).select(*[F.expr(sql).alias(to) for to, sql in entry["columns"].items()])
    if missing := {entry["month_of"], entry["sort_by"]} - set(made.columns):
        raise ValueError(f"table {name}: no column {', '.join(sorted(missing))}")
    fields = [T.StructField(field.name, field.dataType) for field in made.schema.fields]
    return TableSpec(
        source=entry["source"],
        table=entry["table"],
        source_schema=source,
        target_schema=T.StructType([*fields, T.StructField("part_month", T.IntegerType())]),
        columns=dict(entry["columns"]),
        partition_source=entry["month_of"],
        sort_key=entry["sort_by"],
        not_null=tuple(entry.get("not_null", ())),
        uint32_columns=tuple(entry.get("uint32", ())),
        epoch_columns=tuple(entry.get("epoch_seconds", ())),
        database=database,
    )


def read_configuration(spark: SparkSession, settings: Mapping[str, Any]) -> Configuration:
    """Table and view specs of a configuration; a mistake in it raises an error before any data is read."""
    database = settings.get("database", WAREHOUSE_DATABASE)
    tables = tuple(_table(spark, entry, database) for entry in settings.get("tables", ()))
    views = tuple(ViewSpec(view=name, query=query, database=database) for name, query in settings.get("views", {}).items())
    return Configuration(tables, views)
