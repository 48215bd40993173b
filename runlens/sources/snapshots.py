"""Snapshot readers: Parquet dumps of the metadata tables.

A snapshot folder holds one Parquet file (or folder) per metadata table, named
after the table.  Readers stay lazy: Catalyst prunes unused columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The orchestrator's metadata tables this package reads.
SOURCE_TABLES = (
    "audit_log",
    "task_instance",
    "dag_runs",
    "task_fail",
    "dag_catalog",
    "serialized_dag",
    "slot_pools",
)


def source_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside snapshot folder ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def as_utc_instants(frame: DataFrame) -> DataFrame:
    """Read wall-clock timestamps (``timestamp_ntz``) as UTC instants.

    Dumps written by other tools often store UTC times without a zone; the
    cast uses the session zone, which the jobs set to UTC.
    """
    wall_clock = [f.name for f in frame.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    if not wall_clock:
        return frame
    return frame.withColumns({c: F.col(c).cast("timestamp") for c in wall_clock})


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one metadata table of a snapshot folder; timestamps as UTC instants."""
    return as_utc_instants(spark.read.parquet(source_path(folder, name)))


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read every row of a file snapshot, unfiltered and unordered.

    The stored schema is kept as it is so that validation can report missing
    or mistyped columns instead of failing inside the reader.
    """
    return spark.read.parquet(path)
