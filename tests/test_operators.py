"""Distributed operators against brute-force Python on small, awkward inputs."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from runlens.operators.graph import longest_path_depth, reachable_pairs
from runlens.operators.instances import current_instances
from runlens.operators.intervals import hour_slices, peak_overlap_per_day, regular_grid
from runlens.operators.ordered import (
    group_sizes_and_ranks,
    nearest_rank_values,
    with_position,
    with_running_total,
)
from runlens.operators.sessions import sessionize
from runlens.operators.sketches import frequent_items

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 1, 1, tzinfo=UTC)


def test_with_position_is_a_dense_global_order(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", None]), rng.randint(0, 50), i) for i in range(500)]
    frame = spark.createDataFrame(rows, "g string, v int, i int").repartition(7)
    got = with_position(frame, [F.col("g").asc_nulls_first(), "v", "i"]).collect()
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1], r[2]))
    by_pos = sorted(got, key=lambda r: r["position"])
    assert [r["position"] for r in by_pos] == list(range(1, 501))
    assert [(r["g"], r["v"], r["i"]) for r in by_pos] == expected


def test_ranks_and_nearest_rank_values(spark):
    rng = random.Random(3)
    rows = [("hot", float(rng.randint(0, 1000))) for _ in range(900)]
    rows += [("cold", float(v)) for v in (5, 1, 3)] + [(None, 2.0)]
    frame = spark.createDataFrame(rows, "k string, v double")
    ranked = group_sizes_and_ranks(frame, ["k"], ["v"], "r", "n").collect()
    assert {(r["k"], r["n"]) for r in ranked} == {("hot", 900), ("cold", 3), (None, 1)}
    quantiles = {"p50": (1, 2), "p90": (9, 10), "p99": (99, 100)}
    got = {r["k"]: r for r in nearest_rank_values(frame, ["k"], "v", quantiles).collect()}
    for key in ("hot", "cold", None):
        values = sorted(v for k, v in rows if k == key)
        n = len(values)
        for name, (a, b) in quantiles.items():
            assert got[key][name] == values[math.ceil(a * n / b) - 1]


def test_running_total_matches_prefix_sums(spark):
    rows = [(i, (i * 7) % 5 - 2) for i in range(300)]
    frame = spark.createDataFrame(rows, "i int, d int").repartition(5)
    got = {r["i"]: r["t"] for r in with_running_total(frame, ["i"], "d", "t").collect()}
    total = 0
    for i, d in rows:
        total += d
        assert got[i] == total


def _brute_peaks(intervals):
    peaks = {}
    for pool, s, e in intervals:
        day = dt.datetime(s.year, s.month, s.day, tzinfo=UTC)
        while day < e:
            start = max(s, day)
            points = {start} | {x for _, x, _ in intervals if start <= x < min(e, day + dt.timedelta(days=1))}
            for t in points:
                if t < day or t >= day + dt.timedelta(days=1):
                    continue
                n = sum(1 for p, a, b in intervals if p == pool and a <= t < b)
                peaks[(pool, day.date())] = max(peaks.get((pool, day.date()), 0), n)
            day += dt.timedelta(days=1)
    return peaks


def test_peak_overlap_per_day(spark):
    h = dt.timedelta(hours=1)
    intervals = [
        ("p", BASE + 1 * h, BASE + 3 * h),
        ("p", BASE + 3 * h, BASE + 4 * h),  # starts exactly when the first ends
        ("p", BASE + 2 * h, BASE + 50 * h),  # spans three days
        ("q", BASE + 23 * h, BASE + 25 * h),
        (None, BASE, BASE + h),
    ]
    frame = spark.createDataFrame(intervals, "pool string, s timestamp, e timestamp")
    got = {(r["pool"], r["day"]): r["peak"] for r in peak_overlap_per_day(frame, "pool", "s", "e").collect()}
    assert got == _brute_peaks(intervals)


def test_hour_slices_cover_the_interval(spark):
    s = BASE + dt.timedelta(minutes=30)
    e = BASE + dt.timedelta(hours=2, minutes=15)
    frame = spark.createDataFrame([(s, e)], "s timestamp, e timestamp")
    got = sorted((r["hour"], r["overlap_s"]) for r in hour_slices(frame, "s", "e").collect())
    assert [x[1] for x in got] == [1800.0, 3600.0, 900.0]


def test_regular_grid_in_chunks(spark):
    frame = spark.createDataFrame([("a", 0, 100, 7)], "k string, lo long, hi long, step long")
    got = sorted(r["x"] for r in regular_grid(frame, ["k"], "lo", "hi", "step", "x", chunk=3).collect())
    assert got == list(range(0, 101, 7))


def test_sessionize_matches_brute_force(spark):
    rng = random.Random(11)
    events = []
    for who in ("ann", "bob"):
        t = BASE
        for _ in range(200):
            t += dt.timedelta(minutes=rng.choice([1, 5, 29, 30, 31, 90, 60 * 24]))
            events.append((who, t))
    events.append(("ann", events[3][1]))  # a repeated action counts twice
    frame = spark.createDataFrame(events, "who string, ts timestamp")
    got = sorted(tuple(r) for r in sessionize(frame, "who", "ts", 30 * 60 * 1_000_000).collect())
    expected = []
    for who in ("ann", "bob"):
        times = sorted(t for w, t in events if w == who)
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev > dt.timedelta(minutes=30):
                expected.append((who, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        expected.append((who, start, prev, n))
    naive = [(w, a.replace(tzinfo=None), b.replace(tzinfo=None), n) for w, a, b, n in expected]
    assert got == sorted(naive)


def test_frequent_items_guarantees(spark):
    rng = random.Random(5)
    keys = ["hot"] * 3000 + ["warm"] * 150 + ["edge"] * 60 + [f"k{i}" for i in range(4000)]
    rng.shuffle(keys)
    frame = spark.createDataFrame([(k,) for k in keys] + [(None,)] * 50, "task_id string").repartition(6)
    got = {r["task_id"]: r["est_rows"] for r in frequent_items(frame, "task_id", 0.01, 0.0025).collect()}
    n = len(keys)
    assert "hot" in got and "warm" in got
    assert all(keys.count(k) >= 0.005 * n for k in got)
    assert all(abs(got[k] - keys.count(k)) <= 0.005 * n for k in got)


def test_current_instances_prefers_finished_latest_attempt(spark):
    schema = "dag_id string, task_id string, run_id string, map_index int, state string, try_number int, start_date timestamp, end_date timestamp"
    h = dt.timedelta(hours=1)
    rows = [
        ("d", "t", "r", -1, "running", 2, BASE + h, None),
        ("d", "t", "r", -1, "success", 1, BASE, BASE + h),
        ("d", "u", "r", -1, "queued", 1, None, None),
        ("d", "u", "r", -1, "failed", 1, BASE, None),
        ("d", "v", "r", -1, "a", 1, BASE, BASE + h),
        ("d", "v", "r", -1, "b", 2, BASE, BASE + h),
    ]
    got = {r["task_id"]: r["state"] for r in current_instances(spark.createDataFrame(rows, schema), ["state"]).collect()}
    assert got == {"t": "success", "u": "failed", "v": "b"}


def _random_graph(rng, nodes, edges, cyclic):
    pairs = set()
    while len(pairs) < edges:
        u, d = rng.sample(range(nodes), 2)
        if not cyclic and u > d:
            u, d = d, u
        pairs.add((f"t{u}", f"t{d}"))
    return sorted(pairs)


@pytest.mark.parametrize("cyclic", [False, True])
def test_depth_and_reachability_match_brute_force(spark, cyclic):
    rng = random.Random(17 if cyclic else 4)
    nodes = 12
    edges = _random_graph(rng, nodes, 18, cyclic)
    names = [f"t{i}" for i in range(nodes)]
    tasks = spark.createDataFrame([("g", n) for n in names], "dag_id string, task_id string")
    edge_frame = spark.createDataFrame([("g", u, d) for u, d in edges], "dag_id string, u string, d string")
    succ = {n: {d for u, d in edges if u == n} for n in names}
    reach = {}
    for n in names:
        seen, todo = set(), list(succ[n])
        while todo:
            x = todo.pop()
            if x not in seen:
                seen.add(x)
                todo.extend(succ[x])
        reach[n] = seen
    got_pairs = {(r["u"], r["d"]) for r in reachable_pairs(edge_frame).collect()}
    assert got_pairs == {(u, d) for u in names for d in reach[u]}
    on_cycle = {n for n in names if n in reach[n]}
    below_cycle = {n for n in names if any(c in on_cycle and n in reach[c] for c in names)} | on_cycle
    preds = {n: [u for u, d in edges if d == n] for n in names}
    depth = {}

    def longest(n):
        if n not in depth:
            depth[n] = max((longest(u) + 1 for u in preds[n]), default=0)
        return depth[n]

    expected = {n: (None if n in below_cycle else longest(n)) for n in names}
    got = {r["task_id"]: r["depth"] for r in longest_path_depth(tasks, edge_frame).collect()}
    assert got == expected


def test_wall_clock_timestamps_read_as_utc(spark, tmp_path):
    from runlens.sources.snapshots import table

    frame = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5),)], "dttm timestamp_ntz")
    frame.write.parquet(str(tmp_path / "audit_log.parquet"))
    read = table(spark, str(tmp_path), "audit_log")
    assert read.schema["dttm"].dataType.typeName() == "timestamp"
    assert read.select(F.unix_seconds("dttm")).collect()[0][0] == 1704164645
