"""Approximate and random queries, checked against exact answers within their bounds."""

from __future__ import annotations

import math

import pytest

from tests.comparison import duck, scale_dir
from runlens.plans import audit, tasks

CURRENT = """
WITH current AS (
  SELECT * FROM task_instance
  QUALIFY ROW_NUMBER() OVER (
    PARTITION BY dag_id, task_id, run_id, map_index
    ORDER BY end_date IS NOT NULL DESC, end_date DESC, start_date IS NOT NULL DESC,
             start_date DESC, try_number DESC NULLS LAST) = 1)
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_owners_within_five_percent(spark, folder):
    exact = dict(
        duck(scale_dir(folder)).execute(
            "SELECT COALESCE(CAST(dttm AS DATE), DATE '1970-01-01'), COUNT(DISTINCT owner) "
            "FROM audit_log WHERE owner IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = {r["day"]: r["approx_owners"] for r in audit.approx_distinct_owners_per_day(spark, scale_dir(folder)).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= max(2, 0.05 * exact[d]) for d in exact)


def test_heavy_hitters_bounds(spark):
    con = duck(scale_dir("sf0.01"))
    counts = dict(con.execute("SELECT task_id, COUNT(*) FROM audit_log WHERE task_id IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r["task_id"]: r["est_rows"] for r in audit.approx_heavy_hitter_tasks(spark, scale_dir("sf0.01")).collect()}
    assert {t for t, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[t] >= 0.005 * n for t in got)
    assert all(abs(got[t] - counts[t]) <= 0.005 * n for t in got)


def test_approx_percentiles_rank_error(spark):
    con = duck(scale_dir("sf0.01"))
    rows = con.execute(
        CURRENT + "SELECT dag_id, task_id, list(duration ORDER BY duration) FROM current "
        "WHERE state = 'success' AND duration IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    values = {(d, t): v for d, t, v in rows}
    got = tasks.approx_task_duration_percentiles(spark, scale_dir("sf0.01")).collect()
    assert len(got) == len(values)
    for r in got:
        sorted_values = values[(r["dag_id"], r["task_id"])]
        n = len(sorted_values)
        assert r["n"] == n
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            if n < 100:
                assert r[name] == sorted_values[math.ceil(q * n) - 1]
            else:
                ranks = [i + 1 for i, v in enumerate(sorted_values) if v == r[name]]
                assert ranks and any(abs(k - q * n) <= 0.01 * n for k in ranks)


def test_stratified_sample_sizes_and_membership(spark):
    con = duck(scale_dir("sf0.01"))
    strata = dict(con.execute("SELECT state, COUNT(*) FROM task_instance GROUP BY state").fetchall())
    sample = tasks.stratified_sample_task_instances(spark, scale_dir("sf0.01"), seed=13).collect()
    per_state = {}
    for r in sample:
        per_state[r["state"]] = per_state.get(r["state"], 0) + 1
    assert per_state == {s: math.ceil(0.01 * n) for s, n in strata.items()}
    population = {}
    for key in con.execute("SELECT task_id, dag_id, run_id, map_index, state FROM task_instance").fetchall():
        population[key] = population.get(key, 0) + 1
    drawn = {}
    for r in sample:
        key = tuple(r)
        drawn[key] = drawn.get(key, 0) + 1
    assert all(drawn[k] <= population.get(k, 0) for k in drawn)
