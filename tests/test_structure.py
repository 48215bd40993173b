"""DAG-structure queries against brute-force pandas over the same snapshot."""

from __future__ import annotations

import json
import math
import os

import pandas as pd
import pytest

from tests.comparison import scale_dir
from runlens.plans import structure

LIFECYCLE = {"running", "success", "failed", "up_for_retry", "up_for_reschedule"}


def read(name):
    return pd.read_parquet(os.path.join(scale_dir("sf0.01"), f"{name}.parquet"))


@pytest.fixture(scope="module")
def current():
    ti = read("task_instance")
    ti = ti.assign(
        _e=ti["end_date"].notna(), _s=ti["start_date"].notna(), _try=ti["try_number"].fillna(-1)
    ).sort_values(["_e", "end_date", "_s", "start_date", "_try"], na_position="first")
    return ti.groupby(["dag_id", "task_id", "run_id", "map_index"], as_index=False).tail(1)


@pytest.fixture(scope="module")
def graphs():
    out = {}
    for dag_id, data in zip(read("serialized_dag")["dag_id"], read("serialized_dag")["data"]):
        try:
            tasks = json.loads(data)["dag"]["tasks"]
        except (TypeError, ValueError, KeyError):
            continue
        names = {t.get("task_id") for t in tasks if t.get("task_id") is not None}
        edges = {(t["task_id"], d) for t in tasks if t.get("task_id") for d in (t.get("downstream_task_ids") or [])}
        out[dag_id] = (names, edges)
    return out


def depths(names, edges):
    inner = {(u, d) for u, d in edges if u in names and d in names}
    preds = {n: {u for u, d in inner if d == n} for n in names}
    depth, changed = {}, True
    while changed:
        changed = False
        for n in names:
            if n not in depth and all(p in depth for p in preds[n]):
                depth[n] = max((depth[p] + 1 for p in preds[n]), default=0)
                changed = True
    return {n: depth.get(n) for n in names}, preds


def collect(frame):
    return frame.toPandas()


def test_task_depth(spark, graphs):
    got = {(r.dag_id, r.task_id): (None if pd.isna(r.depth) else int(r.depth)) for r in collect(structure.task_depth(spark, scale_dir("sf0.01"))).itertuples()}
    want = {(dag, n): d for dag, (names, edges) in graphs.items() for n, d in depths(names, edges)[0].items()}
    assert got == want


def test_transitive_downstream_counts(spark, graphs):
    got = {(r.dag_id, r.task_id): r.descendants for r in collect(structure.transitive_downstream_counts(spark, scale_dir("sf0.01"))).itertuples()}
    want = {}
    for dag, (names, edges) in graphs.items():
        succ = {n: {d for u, d in edges if u == n and d in names} for n in names}
        for n in names:
            seen, todo = set(), list(succ[n])
            while todo:
                x = todo.pop()
                if x not in seen:
                    seen.add(x)
                    todo.extend(succ[x])
            want[(dag, n)] = len(seen - {n})
    assert got == want


def test_critical_path_per_run(spark, graphs, current):
    got = {(r.dag_id, r.run_id): r.critical_s for r in collect(structure.critical_path_per_run(spark, scale_dir("sf0.01"))).itertuples()}
    runs = read("dag_runs")
    runs = runs[runs["state"].isin(["success", "failed"])]
    weight = (
        current.assign(w=current["duration"].fillna(0).clip(lower=0))
        .groupby(["dag_id", "run_id", "task_id"])["w"].max().to_dict()
    )
    want = {}
    for dag, run in zip(runs["dag_id"], runs["run_id"]):
        if dag not in graphs:
            continue
        depth, preds = depths(*graphs[dag])
        if any(v is None for v in depth.values()) or not depth:
            continue
        chain = {}
        for n in sorted(depth, key=depth.get):
            chain[n] = weight.get((dag, run, n), 0.0) + max((chain[p] for p in preds[n]), default=0.0)
        want[(dag, run)] = max(chain.values())
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-9) for k in want)


def test_dag_definition_drift(spark, graphs):
    got = {tuple(r) for r in collect(structure.dag_definition_drift(spark, scale_dir("sf0.01"))).itertuples(index=False)}
    ran = read("task_instance").groupby("dag_id")["task_id"].agg(set).to_dict()
    want = set()
    for dag, (names, _) in graphs.items():
        if dag in ran:
            want |= {(dag, t, "run_not_defined") for t in ran[dag] - names}
            want |= {(dag, t, "defined_not_run") for t in names - ran[dag]}
    assert got == want


def test_upstream_failure_blame(spark, graphs, current):
    got = {tuple(None if pd.isna(v) else v for v in r) for r in collect(structure.upstream_failure_blame(spark, scale_dir("sf0.01"))).itertuples(index=False)}
    failed = {(r.dag_id, r.run_id, r.task_id) for r in current[current["state"] == "failed"].itertuples()}
    want = set()
    for r in current[current["state"] == "upstream_failed"].itertuples():
        if r.dag_id not in graphs or r.task_id not in graphs[r.dag_id][0]:
            continue
        edges = graphs[r.dag_id][1]
        preds = {}
        for u, d in edges:
            preds.setdefault(d, set()).add(u)
        seen, todo = set(), list(preds.get(r.task_id, ()))
        while todo:
            x = todo.pop()
            if x not in seen:
                seen.add(x)
                todo.extend(preds.get(x, ()))
        causes = {c for c in seen if (r.dag_id, r.run_id, c) in failed}
        key = (r.dag_id, r.run_id, r.task_id, r.map_index)
        want |= {key + (c,) for c in causes} or {key + (None,)}
    assert got == want


def test_instance_event_reconciliation(spark, current):
    got = {
        (r.dag_id, r.task_id, r.run_id, r.map_index): (r.events, r.last_event, r.consistent)
        for r in collect(structure.instance_event_reconciliation(spark, scale_dir("sf0.01"))).itertuples()
    }
    runs = read("dag_runs")[["dag_id", "run_id", "execution_date"]]
    audit = read("audit_log").drop_duplicates("id")
    audit = audit[audit["event"].isin(LIFECYCLE)]
    audit = audit.assign(_t=audit["dttm"].notna()).sort_values(["_t", "dttm", "id"], na_position="first")
    grouped = audit.groupby(["dag_id", "task_id", "map_index", "execution_date"])
    events = grouped.size().to_dict()
    last = grouped["event"].last().to_dict()
    fin = current[current["state"].isin(["success", "failed"])].merge(runs, on=["dag_id", "run_id"])
    want = {}
    for r in fin.itertuples():
        k = (r.dag_id, r.task_id, r.map_index, r.execution_date)
        ev = last.get(k)
        want[(r.dag_id, r.task_id, r.run_id, r.map_index)] = (events.get(k, 0), ev, ev == r.state)
    assert got == want


def test_drift_counts_dags_whose_definition_has_no_task(spark, tmp_path):
    from runlens.plans.structure import dag_definition_drift

    definition = '{"dag": {"tasks": [{"task_id": "a"}, {"task_id": "b"}]}}'
    serialized = [("whole", definition), ("empty", None), ("idle", definition)]
    ran = [("whole", "a"), ("whole", "old"), ("whole", "old"), ("empty", "x"), ("undefined", "y")]
    spark.createDataFrame(serialized, "dag_id string, data string").write.parquet(str(tmp_path / "serialized_dag.parquet"))
    spark.createDataFrame(ran, "dag_id string, task_id string").write.parquet(str(tmp_path / "task_instance.parquet"))
    assert {tuple(row) for row in dag_definition_drift(spark, str(tmp_path)).collect()} == {
        ("whole", "old", "run_not_defined"),
        ("whole", "b", "defined_not_run"),
        ("empty", "x", "run_not_defined"),
    }
