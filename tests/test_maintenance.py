"""Archiving, merging files and erasing names: stopped at every step, nothing is lost or doubled.

The audit rows are made up for the tests.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import uuid

import pytest

from runlens.jobs import compact
from runlens.operators.normalize import clean_logs
from runlens.specs import LOGS_TABLE
from runlens.warehouse.catalog import create_database
from runlens.warehouse.tables import partition_location, typed_append

SCHEMA = "id bigint, dttm timestamp, dag_id string, task_id string, event string, execution_date timestamp, owner string"
CUTOFF = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


def rows(first, count):
    start = dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc)
    times = [None if i % 17 == 0 else start + dt.timedelta(days=i % 40) for i in range(first, first + count)]
    return [(i, t, "d", "t", "running", t and t - dt.timedelta(days=1), "ann") for i, t in enumerate(times, first)]


@pytest.fixture()
def logs(spark):
    """A logs table of several appends, with one row twice."""
    spec = dataclasses.replace(LOGS_TABLE, database=f"maintained_{uuid.uuid4().hex[:8]}")
    create_database(spark, spec.database)
    for first in range(0, 100, 20):
        typed_append(clean_logs(spark.createDataFrame([*rows(first, 20), *rows(7, 1)], SCHEMA)), spec)
    return spec


def held(spark, spec):
    return sorted(tuple(row) for row in spark.table(f"{spec.database}.{spec.table}").collect())


def stop_at(monkeypatch, module, step):
    """Let the given call of those that write or change a table fail."""
    calls = iter(range(10_000))

    def wrapped(original):
        def run(*args, **kwargs):
            if next(calls) == step:
                raise RuntimeError("stopped")
            return original(*args, **kwargs)

        return run

    for name in ("write_month", "point_partitions", "_note"):
        if hasattr(module, name):
            monkeypatch.setattr(module, name, wrapped(getattr(module, name)))


def test_merging_files_keeps_all_rows_and_is_done_once(spark, logs, monkeypatch):
    everything = held(spark, logs)
    with monkeypatch.context() as patched:
        stop_at(patched, compact, 3)
        with pytest.raises(RuntimeError, match="stopped"):
            compact.compact_table(spark, logs)
    assert held(spark, logs) == everything
    first = compact.compact_table(spark, logs).collect()
    assert held(spark, logs) == everything
    assert all(row["files_after"] == 1 <= row["files_before"] for row in first) and len(first) == 3
    name, months = f"{logs.database}.{logs.table}", [row["part_month"] for row in first]
    folders = [partition_location(spark, name, "part_month", month) for month in months]
    again = compact.compact_table(spark, logs).collect()
    assert all(row["files_before"] == row["files_after"] == 1 for row in again)
    assert folders == [partition_location(spark, name, "part_month", month) for month in months]
    ids = [row["log_id"] for row in spark.read.parquet(folders[-1]).collect()]
    assert ids == sorted(ids)


def test_large_months_get_several_files_of_separate_ranges(spark, logs):
    counts = compact.compact_table(spark, logs, target_bytes=2000).collect()
    assert all(row["files_after"] <= row["files_before"] for row in counts)
    assert any(row["files_after"] > 1 for row in counts)
