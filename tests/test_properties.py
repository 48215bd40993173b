"""Properties of the reports: input order and partitioning never change the answer.

The audit rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from runlens.operators.normalize import clean_logs, clean_task_instances
from runlens.plans.reports import most_active_user_per_day_from_logs, tasks_metrics_from_tables

LOG_SCHEMA = (
    "id bigint, dttm timestamp, dag_id string, task_id string, event string, "
    "execution_date timestamp, owner string"
)
TI_SCHEMA = "task_id string, start_date timestamp, duration double, run_id string"
BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

owners = st.sampled_from(["ann", "Ann", "ann ", "bob", "cé", "cé"])
tasks_ = st.sampled_from(["a", "b", "c", None])
log_rows = st.lists(
    st.tuples(
        st.integers(0, 50),
        st.one_of(st.none(), st.integers(0, 72)),
        tasks_,
        owners,
    ),
    min_size=1,
    max_size=40,
)
ti_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "d", ""]), st.one_of(st.none(), st.integers(0, 4096))),
    min_size=1,
    max_size=20,
)


def build_logs(spark, rows, partitions):
    data = [
        (i, None if h is None else BASE + dt.timedelta(hours=h), "dag", t, "grid", None, o)
        for i, h, t, o in rows
    ]
    return clean_logs(spark.createDataFrame(data, LOG_SCHEMA).repartition(partitions))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=log_rows, instances=ti_rows)
def test_reports_ignore_order_and_partitioning(spark, rows, instances):
    ti = [(t, BASE, None if d is None else d / 1024, "r") for t, d in instances]
    ti_frame = clean_task_instances(spark.createDataFrame(ti, TI_SCHEMA))
    results = []
    for order, partitions in ((rows, 1), (list(reversed(rows)), 3)):
        logs = build_logs(spark, order, partitions)
        winners = sorted(tuple(r) for r in most_active_user_per_day_from_logs(logs).collect())
        report = sorted(tuple(r) for r in tasks_metrics_from_tables(ti_frame, logs).collect())
        results.append((winners, report))
    assert results[0] == results[1]
