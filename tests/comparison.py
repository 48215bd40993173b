"""Helpers of the tests: the data folders, DuckDB over the same tables, and comparison of rows."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("audit_log", "task_instance", "dag_runs", "task_fail", "dag_catalog", "serialized_dag", "slot_pools")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_dir(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(v):
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0))
        elif isinstance(v, float):
            out.append((1, "nan") if math.isnan(v) else (2, float(f"{v:.6g}")))
        else:
            out.append((3, v))
    return tuple(out)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        # Sums in another order may differ in the last bits.
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def sorted_rows(rows):
    return sorted((tuple(_plain(v) for v in r) for r in rows), key=_sort_key)


def assert_same_rows(df, con, sql):
    got = sorted_rows(df.collect())
    want = sorted_rows(con.execute(sql).fetchall())
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(a, b) for a, b in zip(g, w)), f"row {g} != {w}"
