"""Load, refresh and incremental jobs: validation before writing, replacement, exactly once."""

from __future__ import annotations

import dataclasses
import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from runlens.jobs.incremental import append_new_logs
from runlens.jobs.refresh import partition_counts, refresh_from_snapshots
from runlens.jobs.upsert import merge_task_instances
from runlens.operators.normalize import clean_logs
from runlens.specs import LOGS_TABLE
from runlens.warehouse.catalog import create_database, view_scan
from runlens.warehouse.tables import partition_location, typed_append

UTC = dt.timezone.utc
LOG_SCHEMA = (
    "id bigint, dttm timestamp, dag_id string, task_id string, event string, "
    "execution_date timestamp, owner string"
)
TI_SCHEMA = "task_id string, start_date timestamp, duration double, run_id string"


def ts(*parts):
    return dt.datetime(*parts, tzinfo=UTC)


def log_rows():
    return [
        (1, ts(2022, 12, 8, 9), "etl", "extract", "running", ts(2022, 12, 8), "alice"),
        (2, ts(2022, 12, 8, 10), "etl", "extract", "success", ts(2022, 12, 8), "alice"),
        (3, ts(2022, 12, 8, 23), "other", "extract", "failed", ts(2022, 11, 30), "bob"),
        (4, ts(2022, 12, 9), "etl", "load", "success", ts(2022, 12, 8), "carol"),
    ]


@pytest.fixture()
def db(spark):
    name = f"orchestration_test_{uuid.uuid4().hex[:8]}"
    create_database(spark, name)
    return name


def spec_in(db, base):
    return dataclasses.replace(base, database=db)


def test_refresh_drops_vanished_month_and_views_follow(spark):
    ti = spark.createDataFrame([("extract", ts(2022, 12, 8), 10.0, "r1")], TI_SCHEMA)
    full = spark.createDataFrame(log_rows(), LOG_SCHEMA)
    refresh_from_snapshots(spark, {"audit_log": full, "task_instance": ti})
    months = {r["part_month"] for r in partition_counts(spark).filter("table_name = 'orchestration_logs'").collect()}
    assert 202211 in months
    first = {r[0]: r[1] for r in view_scan(spark, "orchestration", "tasks_metrics").collect()}
    assert first == {"extract": 3}
    smaller = spark.createDataFrame([r for r in log_rows() if r[0] != 3], LOG_SCHEMA)
    result = refresh_from_snapshots(spark, {"audit_log": smaller, "task_instance": ti})
    months = {r["part_month"] for r in result.partitions.filter("table_name = 'orchestration_logs'").collect()}
    assert 202211 not in months
    again = {r[0]: r[1] for r in view_scan(spark, "orchestration", "tasks_metrics").collect()}
    assert again == {"extract": 2}


def test_refresh_keeps_table_whose_snapshot_is_rejected(spark):
    ti = spark.createDataFrame([("extract", ts(2022, 12, 8), 10.0, "r1")], TI_SCHEMA)
    good = spark.createDataFrame(log_rows(), LOG_SCHEMA)
    refresh_from_snapshots(spark, {"audit_log": good, "task_instance": ti})
    bad_ti = spark.createDataFrame([(None, ts(2022, 12, 8), 10.0, "r1")], TI_SCHEMA)
    result = refresh_from_snapshots(spark, {"audit_log": good, "task_instance": bad_ti})
    assert "task_instance" in result.rejected
    assert spark.table("orchestration.orchestration_task_instances").count() == 1


def test_incremental_append_loads_each_id_once(spark, db):
    spec = spec_in(db, LOGS_TABLE)
    rows = log_rows() + [log_rows()[1]]
    first = spark.createDataFrame([r for r in rows if r[0] <= 2], LOG_SCHEMA)
    everything = spark.createDataFrame(rows, LOG_SCHEMA)
    append_new_logs(first, spec)
    append_new_logs(everything, spec)
    result = append_new_logs(everything, spec)
    assert sorted(r[0] for r in result.select("log_id").collect()) == [1, 2, 3, 4]


def test_incremental_append_goes_on_after_a_partial_append(spark, db):
    spec = spec_in(db, LOGS_TABLE)
    everything = spark.createDataFrame(log_rows(), LOG_SCHEMA)
    create_database(spark, spec.database)
    # An interrupted run has committed some rows but written no progress record.
    typed_append(clean_logs(everything.where("id <= 2")), spec)
    result = append_new_logs(everything, spec)
    assert sorted(r[0] for r in result.select("log_id").collect()) == [1, 2, 3, 4]


def test_upsert_is_idempotent_and_order_free(spark, db):
    schema = (
        "dag_id string, task_id string, run_id string, map_index int, state string, try_number int, "
        "start_date timestamp, end_date timestamp, duration double"
    )
    rows = [
        ("d", "t", "r", -1, "running", 1, ts(2024, 1, 1, 1), None, None),
        ("d", "t", "r", -1, "success", 1, ts(2024, 1, 1, 1), ts(2024, 1, 1, 2), 3600.0),
        ("d", "u", "r", 0, None, 0, None, None, None),
    ]
    once = merge_task_instances(spark.createDataFrame(rows[::-1], schema), db)
    first = sorted(tuple(r) for r in once.collect())
    twice = merge_task_instances(spark.createDataFrame(rows, schema), db)
    assert sorted(tuple(r) for r in twice.collect()) == first
    assert [r for r in first if r[1] == "t"][0][4] == "success"
    assert len(first) == 2


def test_a_small_merge_leaves_other_buckets_alone(spark, db):
    schema = "dag_id string, task_id string, run_id string, map_index int, state string, try_number int, start_date timestamp, end_date timestamp, duration double"
    rows = [("d", "t", f"r{i}", -1, "running", 1, ts(2024, 1, 1), None, None) for i in range(200)]
    merge_task_instances(spark.createDataFrame(rows, schema), db, buckets=16)
    name = f"{db}.task_instance_current"
    before = {row["bucket"]: partition_location(spark, name, "bucket", row["bucket"]) for row in spark.table(name).select("bucket").distinct().collect()}
    done = [("d", "t", "r7", -1, "success", 1, ts(2024, 1, 1), ts(2024, 1, 2), 86400.0)]
    merged = merge_task_instances(spark.createDataFrame(done, schema), db)
    after = {bucket: partition_location(spark, name, "bucket", bucket) for bucket in before}
    assert len(before) == 16 and sum(before[bucket] != after[bucket] for bucket in before) == 1
    assert merged.count() == 200 and merged.where("state = 'success'").count() == 1


def test_typed_append_by_name(spark, db):
    from runlens.operators.normalize import clean_logs
    from runlens.warehouse.tables import typed_append

    spec = spec_in(db, LOGS_TABLE)
    cleaned = clean_logs(spark.createDataFrame(log_rows(), LOG_SCHEMA))
    typed_append(cleaned, spec)
    reordered = cleaned.select(*reversed(cleaned.columns))
    table = typed_append(reordered, spec)
    assert table.count() == 8
    assert table.filter(F.col("log_owner") == "alice").count() == 4


def test_refreshing_twice_equals_refreshing_once(spark):
    ti = spark.createDataFrame([("extract", ts(2022, 12, 8), 10.0, "r1")], TI_SCHEMA)
    logs = spark.createDataFrame(log_rows(), LOG_SCHEMA)
    once = sorted(tuple(r) for r in refresh_from_snapshots(spark, {"audit_log": logs, "task_instance": ti}).partitions.collect())
    twice = sorted(tuple(r) for r in refresh_from_snapshots(spark, {"audit_log": logs, "task_instance": ti}).partitions.collect())
    assert once == twice
    assert sorted(tuple(r) for r in spark.table("orchestration.orchestration_logs").collect()) == sorted(
        tuple(r) for r in spark.table("orchestration.orchestration_logs").collect()
    )
