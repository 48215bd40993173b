"""The twelve-row hand fixture, from source rows to the exact CSV bytes."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from runlens.jobs.export import export_reports_to
from runlens.operators.normalize import clean_logs, clean_task_instances, normalize_logs
from runlens.plans.reports import (
    most_active_user_per_day_from_logs,
    tasks_metrics_by_direct_join,
    tasks_metrics_from_tables,
)
from runlens.warehouse.export import write_csv_file
from runlens.specs import DAILY_WINNER_VIEW, TASKS_METRICS_VIEW

UTC = dt.timezone.utc
LOG_SCHEMA = (
    "id bigint, dttm timestamp, dag_id string, task_id string, event string, "
    "execution_date timestamp, owner string"
)
TI_SCHEMA = "task_id string, start_date timestamp, duration double, run_id string"


def ts(*parts):
    return dt.datetime(*parts, tzinfo=UTC)


@pytest.fixture(scope="module")
def logs(spark):
    rows = [
        (1, ts(2022, 12, 8, 9, 0, 0, 900000), "etl", "extract", "running", ts(2022, 12, 8), "alice"),
        (2, ts(2022, 12, 8, 10), "etl", "extract", "success", ts(2022, 12, 8), "alice"),
        (3, ts(2022, 12, 8, 23, 59, 59, 999999), "other", "extract", "failed", ts(2022, 11, 30), "bob"),
        (4, ts(2022, 12, 9), "etl", "load", "success", ts(2022, 12, 8), "carol"),
        (5, ts(2022, 12, 9, 8), None, None, "cli", None, "bob"),
        (6, None, "etl", "orphan", "running", None, 'ops, "night"'),
    ]
    return spark.createDataFrame(rows, LOG_SCHEMA)


@pytest.fixture(scope="module")
def instances(spark):
    rows = [
        ("extract", ts(2022, 12, 8, 9, 0, 0, 500000), 10.0, "r1"),
        ("extract", ts(2023, 1, 2, 9), None, "r2"),
        ("load", ts(2022, 12, 9), 0.125, "r1"),
        ("nolog", None, None, "r1"),
        ("nolog", ts(2022, 12, 10), 3.0, "r2"),
        ("scale", ts(2022, 12, 10), 1.015, "r1"),
    ]
    return spark.createDataFrame(rows, TI_SCHEMA)


def test_cleaned_times_are_whole_epoch_seconds(logs):
    seconds = [
        r[0] for r in normalize_logs(logs).orderBy("log_id").select(F.unix_seconds("log_dttm")).collect()
    ]
    assert seconds == [1670490000, 1670493600, 1670543999, 1670544000, 1670572800, 0]


def test_rows_per_month_partition(logs, instances):
    def counts(frame):
        return {r["part_month"]: r["count"] for r in frame.groupBy("part_month").count().collect()}

    assert counts(clean_logs(logs)) == {197001: 2, 202211: 1, 202212: 3}
    assert counts(clean_task_instances(instances)) == {197001: 1, 202212: 4, 202301: 1}


def test_most_active_user_per_day(logs):
    got = {r["day"]: r["owner_with_max_activity"] for r in most_active_user_per_day_from_logs(normalize_logs(logs)).collect()}
    assert got == {
        dt.date(1970, 1, 1): 'ops, "night"',
        dt.date(2022, 12, 8): "alice",
        dt.date(2022, 12, 9): "bob",
    }


def test_task_report_counts_products_and_rounds_half_even(logs, instances):
    ti = clean_task_instances(instances)
    lg = clean_logs(logs)
    got = {r[0]: (r[1], r[2]) for r in tasks_metrics_from_tables(ti, lg).collect()}
    assert got == {"extract": (6, 5.0), "load": (1, 0.12), "nolog": (2, 1.5), "scale": (1, 1.01)}
    direct = {r[0]: (r[1], r[2]) for r in tasks_metrics_by_direct_join(ti, lg).collect()}
    assert direct == got


def test_unfilled_report_counts_zero_without_logs(logs, instances):
    ti = clean_task_instances(instances)
    got = {r[0]: r[1] for r in tasks_metrics_from_tables(ti, clean_logs(logs), fill_unmatched=False).collect()}
    assert got == {"extract": 6, "load": 1, "nolog": 0, "scale": 0}


def test_task_instance_with_empty_task_id_matches_log_without_task(spark, logs):
    ti = clean_task_instances(spark.createDataFrame([("", None, 2.0, "r9")], TI_SCHEMA))
    got = tasks_metrics_from_tables(ti, clean_logs(logs)).collect()
    assert [(r[0], r[1]) for r in got] == [("", 1)]


def test_no_logs_gives_instance_counts(spark, instances):
    empty = clean_logs(spark.createDataFrame([], LOG_SCHEMA))
    got = {r[0]: r[1] for r in tasks_metrics_from_tables(clean_task_instances(instances), empty).collect()}
    assert got == {"extract": 2, "load": 1, "nolog": 2, "scale": 1}
    assert most_active_user_per_day_from_logs(empty).count() == 0


def test_export_bytes(spark, logs, instances, tmp_path):
    lg = clean_logs(logs)
    reports = {
        DAILY_WINNER_VIEW.view: most_active_user_per_day_from_logs(lg),
        TASKS_METRICS_VIEW.view: tasks_metrics_from_tables(clean_task_instances(instances), lg),
    }
    lines = export_reports_to(spark, reports, str(tmp_path))

    def file_bytes(name):
        with open(os.path.join(tmp_path, name), "rb") as file:
            return file.read()

    assert file_bytes("most_active_users_per_day.csv") == (
        b'1970-01-01,"ops, ""night"""\r\n2022-12-08,alice\r\n2022-12-09,bob\r\n'
    )
    assert file_bytes("tasks_metrics.csv") == (
        b"extract,6,5.0\r\nload,1,0.12\r\nnolog,2,1.5\r\nscale,1,1.01\r\n"
    )
    got = sorted((r[0], r[1], r[2]) for r in lines.collect())
    assert got[:3] == [
        ("most_active_users_per_day.csv", 1, '1970-01-01,"ops, ""night"""'),
        ("most_active_users_per_day.csv", 2, "2022-12-08,alice"),
        ("most_active_users_per_day.csv", 3, "2022-12-09,bob"),
    ]
    assert len(got) == 7


def test_export_replaces_a_file_and_keeps_line_ends_inside_quotes(spark, tmp_path):
    first = spark.createDataFrame([(i, f"old {i}") for i in range(5)], "at int, line string")
    write_csv_file(first, ["at"], str(tmp_path), "report.csv")
    second = spark.createDataFrame([(2, "b"), (1, '"a\r\na"')], "at int, line string").repartition(2)
    lines = write_csv_file(second, ["at"], str(tmp_path), "report.csv")
    assert (tmp_path / "report.csv").read_bytes() == b'"a\r\na"\r\nb\r\n'
    assert sorted(tuple(r) for r in lines.collect()) == [("report.csv", 1, '"a\r\na"'), ("report.csv", 2, "b")]
    assert [p.name for p in tmp_path.iterdir() if not p.name.startswith(".")] == ["report.csv"]
