"""Physical plans: pruning, pushdown, no Python on hot paths, aggregation before joins."""

from __future__ import annotations

import dataclasses
import datetime as dt
import uuid

from tests.comparison import scale_dir
from runlens.plans import audit, reports, runs


def executed(frame) -> str:
    frame.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return frame._jdf.queryExecution().executedPlan().toString()


def scans(plan: str) -> list[str]:
    return [line for line in plan.split("\n") if "FileScan" in line]


def test_reports_have_no_python_and_read_only_needed_columns(spark):
    folder = scale_dir("sf0.01")
    daily = executed(reports.most_active_user_per_day(spark, folder))
    tasks = executed(reports.tasks_metrics(spark, folder))
    for plan in (daily, tasks):
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert all("ReadSchema: struct<dttm:timestamp,owner:string>" in s for s in scans(daily))
    assert any("ReadSchema: struct<task_id:string,duration:double>" in s for s in scans(tasks))
    assert any("ReadSchema: struct<task_id:string>" in s for s in scans(tasks))


def test_task_report_aggregates_below_its_join(spark):
    plan = reports.tasks_metrics(spark, scale_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.split("\n")
    join_at = next(i for i, line in enumerate(lines) if "Join" in line)
    below = "\n".join(lines[join_at + 1:])
    assert below.count("Aggregate") >= 2


def test_search_pushes_filters_into_the_scan(spark):
    plan = executed(audit.log_search(spark, scale_dir("sf0.01")))
    scan = scans(plan)[0]
    assert "PushedFilters" in scan and "EqualTo(dag_id,partner_feed_sensor_poll)" in scan
    assert "GreaterThanOrEqual(dttm" in scan


def test_recovery_looks_up_later_runs_without_rescanning_them(spark, tmp_path):
    """A window that reaches ahead to the end is worked out anew for each row, so its time grows with the square."""
    start = dt.datetime(2024, 1, 30)
    made_up = [("failed", 0), ("success", 0), ("failed", 1), ("failed", 5), ("success", 5), ("success", 6), ("failed", 7)]
    rows = [("d", f"r{i}", state, start + dt.timedelta(days=day), start + dt.timedelta(days=day, seconds=i)) for i, (state, day) in enumerate(made_up)]
    runs_schema = "dag_id string, run_id string, state string, execution_date timestamp, end_date timestamp"
    spark.createDataFrame(rows, runs_schema).write.parquet(f"{tmp_path}/dag_runs.parquet")
    found = runs.time_to_recover(spark, str(tmp_path))
    assert "unboundedfollowing" not in executed(found).lower()
    day = 86400.0
    assert {row["run_id"]: (row["recovered_by_run_id"], row["recovery_s"]) for row in found.collect()} == {
        "r0": ("r4", 5 * day + 4),  # the success of the same logical date is not a later one
        "r2": ("r4", 4 * day + 2),
        "r3": ("r5", day + 2),
        "r6": (None, None),
    }
