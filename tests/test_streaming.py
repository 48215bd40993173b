"""Streaming jobs over several arriving files, with restarts and late rows.

The audit rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from runlens.plans.audit import owner_sessions
from runlens.streaming import jobs, sums
from runlens.streaming.source import AUDIT_LOG_STREAM_SCHEMA, audit_stream, read_batches, run_until_caught_up
from runlens.warehouse.catalog import create_database

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 2, 1, tzinfo=UTC)
COLUMNS = [f.name for f in AUDIT_LOG_STREAM_SCHEMA.fields]
ARROW_SCHEMA = pa.schema(
    [
        ("id", pa.int64()),
        ("dttm", pa.timestamp("us", tz="UTC")),
        ("dag_id", pa.string()),
        ("task_id", pa.string()),
        ("map_index", pa.int32()),
        ("event", pa.string()),
        ("execution_date", pa.timestamp("us", tz="UTC")),
        ("owner", pa.string()),
        ("extra", pa.string()),
    ]
)


def row(i, minutes, event="grid", owner="ann", dag="d1", task="t1", day=0):
    when = None if minutes is None else BASE + dt.timedelta(minutes=minutes)
    return (i, when, dag, task, -1, event, BASE + dt.timedelta(days=day), owner, None)


def add_file(folder, index, rows, modified=None):
    target = os.path.join(folder, "audit_log.parquet")
    os.makedirs(target, exist_ok=True)
    frame = pd.DataFrame(rows, columns=COLUMNS)
    table = pa.Table.from_pandas(frame, schema=ARROW_SCHEMA, preserve_index=False)
    path = os.path.join(target, f"part-{index:05d}.parquet")
    pq.write_table(table, path)
    if modified is not None:
        os.utime(path, (modified, modified))


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


FIRST = [row(1, 0), row(2, 1), row(3, 2, owner="bob"), row(4, 40), row(5, 10 * 60 + 5, event="failed")]
# Arrives after a restart: a copy of id 2, a late row that bridges ann's two
# sessions, failures that make an alert, and a row without event time.
SECOND = [
    row(2, 1),
    row(6, 20),
    row(7, 10 * 60 + 6, event="failed"),
    row(8, 10 * 60 + 7, event="up_for_retry"),
    row(9, None, owner="carl"),
]


# A month older than the rest, and a failure that belongs to the same window as those above.
THIRD = [row(10, -30 * 24 * 60), row(11, 10 * 60 + 8, event="failed"), row(1, 0), row(12, -45, event="success")]


@pytest.fixture()
def folders(tmp_path):
    return str(tmp_path / "source"), str(tmp_path / "state")


def run_by_file(spark, source, write, state):
    stream = audit_stream(spark, source, max_files_per_trigger=1)
    run_until_caught_up(jobs.batch_writer(stream, write, state), f"{state}/checkpoint")


@pytest.mark.parametrize("name", sorted(jobs.BATCH_JOBS))
def test_any_file_order_and_a_restart_give_the_batch_answer(spark, folders, tmp_path, name):
    write, read = jobs.BATCH_JOBS[name]
    source, state = folders
    add_file(source, 2, FIRST, modified=1_700_000_000)
    add_file(source, 0, SECOND, modified=1_700_000_100)
    run_by_file(spark, source, write, state)
    add_file(source, 1, THIRD, modified=1_700_000_200)
    run_by_file(spark, source, write, state)
    at_once = str(tmp_path / "at-once")
    add_file(at_once, 0, FIRST + SECOND + THIRD)
    assert rows_of(read(spark, state)) == rows_of(getattr(jobs, f"stream_{name}")(spark, at_once))


@pytest.mark.parametrize("name", ["event_counts_per_minute", "sliding_dag_activity"])
def test_counts_are_merged_and_read_from_the_latest_generation(spark, folders, tmp_path, monkeypatch, name):
    monkeypatch.setattr(sums, "GENERATION_BATCHES", 2)
    write, read = jobs.BATCH_JOBS[name]
    source, state = folders
    parts = [FIRST, SECOND, THIRD, FIRST, SECOND]
    for index, rows in enumerate(parts):
        add_file(source, index, rows, modified=1_700_000_000 + 100 * index)
    run_by_file(spark, source, write, state)
    at_once = str(tmp_path / "at-once")
    add_file(at_once, 0, sum(parts, []))
    wanted = rows_of(getattr(jobs, f"stream_{name}")(spark, at_once))
    assert rows_of(read(spark, state)) == wanted
    assert all("generation=2" in file for file in read(spark, state).inputFiles())
    # the last batch, which merged the others before it, is tried again
    write(spark.read.schema(AUDIT_LOG_STREAM_SCHEMA).parquet(f"{source}/audit_log.parquet/part-00004.parquet"), 4, state)
    assert rows_of(read(spark, state)) == wanted


def test_event_counts_of_old_rows(spark, folders):
    source, state = folders
    add_file(source, 0, FIRST)
    jobs.stream_event_counts_per_minute(spark, source, state)
    add_file(source, 1, SECOND + THIRD)
    got = jobs.stream_event_counts_per_minute(spark, source, state)
    counts = {(r["window_start"], r["event"]): r["row_count"] for r in got.collect()}
    assert sum(counts.values()) == len(FIRST + SECOND + THIRD) - 1  # one row has no time
    assert counts[(dt.datetime(2024, 1, 2), "grid")] == 1
    assert counts[(dt.datetime(2024, 2, 1), "grid")] == 2


def test_sessions_equal_the_batch_query(spark, folders):
    source, state = folders
    for index, rows in enumerate([FIRST, SECOND, THIRD]):
        add_file(source, index, rows)
        got = jobs.stream_owner_sessions(spark, source, state)
    assert rows_of(got) == rows_of(owner_sessions(spark, source))
    assert ("ann", dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 1, 0, 40), 6) in rows_of(got)


def test_ids_are_forwarded_once(spark, folders):
    source, state = folders
    for index, rows in enumerate([FIRST, SECOND, THIRD]):
        add_file(source, index, rows)
        got = jobs.stream_dedup_audit_log(spark, source, state)
    assert sorted(r["id"] for r in got.collect()) == list(range(1, 13))


def test_late_earlier_event_keeps_the_latest_state(spark, folders):
    source, state = folders
    add_file(source, 0, [row(1, 60, event="success", task="x")])
    jobs.stream_latest_task_state(spark, source, state)
    add_file(source, 1, [row(2, 0, event="running", task="x"), row(1, 60, event="success", task="x")])
    got = jobs.stream_latest_task_state(spark, source, state).collect()
    assert [(r["last_event"], r["events"]) for r in got] == [("success", 2)]


def test_alert_is_written_once(spark, folders):
    source, state = folders
    for index, rows in enumerate([FIRST, SECOND, THIRD]):
        add_file(source, index, rows)
        final = jobs.stream_failure_alerts(spark, source, state)
    alerts = read_batches(spark, f"{state}/alerts").collect()
    assert [(r["dag_id"], r["failures"], r["batch_id"]) for r in alerts] == [("d1", 3, 1)]
    assert [r["failures"] for r in final.collect()] == [4]


def test_bad_batch_is_not_written_and_stops_the_job(spark, folders, tmp_path):
    source, state = folders
    create_database(spark, "streamed", str(tmp_path / "streamed"))
    add_file(source, 0, FIRST)
    jobs.stream_logs_to_warehouse(spark, source, "streamed", state)
    add_file(source, 1, [row(2, 1)])
    table = jobs.stream_logs_to_warehouse(spark, source, "streamed", state)
    assert sorted(r["log_id"] for r in table.collect()) == [1, 2, 2, 3, 4, 5]
    add_file(source, 2, [row(20, 5, owner=None)])
    with pytest.raises(Exception, match="null:owner"):
        jobs.stream_logs_to_warehouse(spark, source, "streamed", state)
    assert spark.table("streamed.orchestration_logs").count() == 6


def test_a_batch_that_is_tried_again_counts_once(spark, folders):
    source, state = folders
    add_file(source, 0, FIRST)
    add_file(source, 1, [row(7, 700, event="failed"), row(8, 701, event="success", task="y")])
    files = [spark.read.schema(AUDIT_LOG_STREAM_SCHEMA).parquet(f"{source}/audit_log.parquet/part-0000{i}.parquet") for i in (0, 1)]
    for batch_id in (0, 0, 1, 1):
        jobs.write_task_states(files[batch_id], batch_id, state)
    got = {r["task_id"]: (r["last_event"], r["events"]) for r in jobs.read_task_states(spark, state).collect()}
    assert got == {"t1": ("failed", 2), "y": ("success", 1)}
    assert read_batches(spark, f"{state}/states/buckets").where("batch_id = 1").count() == 2  # buckets, one per instance
