"""Current instances do not depend on row order or partitioning, ties included.

The task-instance rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from runlens.operators.instances import current_instances

SCHEMA = (
    "dag_id string, task_id string, run_id string, map_index int, state string, "
    "try_number int, start_date timestamp, end_date timestamp, hostname string"
)
BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
moments = st.one_of(st.none(), st.integers(0, 3).map(lambda h: BASE + dt.timedelta(hours=h)))
rows = st.lists(
    st.tuples(
        st.sampled_from(["t1", "t2"]),
        st.sampled_from(["r1", "r2"]),
        st.sampled_from(["success", "failed", "running", None]),
        st.one_of(st.none(), st.integers(1, 3)),
        moments,
        moments,
        st.sampled_from(["h1", "h2", None]),
    ),
    min_size=1,
    max_size=30,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_current_rows_ignore_order_and_partitioning(spark, data):
    full = [("d", t, r, -1, s, n, a, b, h) for t, r, s, n, a, b, h in data]
    columns = ["state", "try_number", "start_date", "end_date", "hostname"]
    results = []
    for order, parts in ((full, 1), (list(reversed(full)), 4)):
        frame = spark.createDataFrame(order, SCHEMA).repartition(parts)
        results.append(sorted(tuple(r) for r in current_instances(frame, columns).collect()))
    assert results[0] == results[1]
    keys = {(t, r) for t, r, *_ in data}
    assert len(results[0]) == len(keys)
