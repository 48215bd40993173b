"""A refresh that rejects a snapshot says so in the log and keeps the old table.

The rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import logging

from runlens.jobs.refresh import refresh_from_snapshots

UTC = dt.timezone.utc
LOG_SCHEMA = (
    "id bigint, dttm timestamp, dag_id string, task_id string, event string, "
    "execution_date timestamp, owner string"
)
TI_SCHEMA = "task_id string, start_date timestamp, duration double, run_id string"


def test_rejected_snapshot_is_logged(spark, caplog):
    logs = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1, tzinfo=UTC), "d", "t", "running", None, "ann")], LOG_SCHEMA
    )
    good = spark.createDataFrame([("t", dt.datetime(2024, 1, 1, tzinfo=UTC), 1.0, "r")], TI_SCHEMA)
    refresh_from_snapshots(spark, {"audit_log": logs, "task_instance": good})
    bad = spark.createDataFrame([("t", None, 1.0, None)], TI_SCHEMA)
    with caplog.at_level(logging.WARNING, logger="runlens.jobs.refresh"):
        result = refresh_from_snapshots(spark, {"audit_log": logs, "task_instance": bad})
    assert "task_instance" in result.rejected
    assert any("orchestration_task_instances kept its previous contents" in m for m in caplog.messages)
    assert spark.table("orchestration.orchestration_task_instances").count() == 1
