"""Stored reports after batches in any order, stopped ones and ones that come again.

The source rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import uuid

import pytest

from runlens.jobs import report_tables
from runlens.jobs.preview import changes_by_month
from runlens.operators.normalize import normalize_logs, normalize_task_instances
from runlens.plans.reports import most_active_user_per_day_from_logs, tasks_metrics_from_tables

LOGS = "id bigint, dttm timestamp, dag_id string, task_id string, event string, execution_date timestamp, owner string"
INSTANCES = "task_id string, start_date timestamp, duration double, run_id string"
DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def held(frame):
    return sorted((tuple(row) for row in frame.collect()), key=repr)


def test_reports_equal_those_over_all_rows(spark, tmp_path, monkeypatch):
    chosen = random.Random(5)
    logs = [(i, DAY + dt.timedelta(days=chosen.randint(0, 5)), "d", chosen.choice(["a", "b", None]), "x", None, chosen.choice(["ann", "bob", None])) for i in range(200)]
    runs = [(chosen.choice(["a", "c"]), None, chosen.choice([None, 1.25, 7.5]), "r") for _ in range(80)]
    batches = [("audit_log", spark.createDataFrame(logs[i::3], LOGS)) for i in range(3)]
    batches += [("task_instance", spark.createDataFrame(runs[i::2], INSTANCES)) for i in range(2)]
    chosen.shuffle(batches)
    database, state = f"reports_{uuid.uuid4().hex[:8]}", str(tmp_path / "state")
    for number, (source, rows) in enumerate(batches):
        for stop in (0, 1):  # stopped before one of the reports is written, then handed over again
            with monkeypatch.context() as patched:
                calls, point = iter(range(9)), report_tables._point
                patched.setattr(report_tables, "_point", lambda *given: point(*given) if next(calls) != stop else 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    report_tables.update_report_tables(spark, number, state, database, **{source: rows})
        for _ in range(2):
            report_tables.update_report_tables(spark, number, state, database, **{source: rows})
    everything = normalize_logs(spark.createDataFrame(logs, LOGS)), normalize_task_instances(spark.createDataFrame(runs, INSTANCES))
    assert held(spark.table(f"{database}.{report_tables.DAILY}")) == held(most_active_user_per_day_from_logs(everything[0]))
    assert held(spark.table(f"{database}.{report_tables.TASKS}")) == held(tasks_metrics_from_tables(everything[1], everything[0]))
    with pytest.raises(ValueError, match="batch 5 comes before batch 9"):
        report_tables.update_report_tables(spark, 9, state, database)


def test_changes_count_repeated_rows_by_their_difference(spark):
    schema = "part_month int, x double, s string"
    loaded = spark.createDataFrame([(1, float("nan"), "a")] * 3 + [(1, None, None), (2, 1.0, "a")], schema)
    snapshot = spark.createDataFrame([(1, float("nan"), "a"), (1, None, None), (1, None, None), (3, 1.0, "a")], schema)
    assert held(changes_by_month(loaded, snapshot)) == [(1, 4, 3, 1, 2), (2, 1, 0, 0, 1), (3, 0, 1, 1, 0)]
