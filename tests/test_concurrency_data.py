"""Peak pool concurrency on real snapshot rows against a direct count."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd

from tests.comparison import scale_dir
from runlens.plans import tasks

DAY_US = 86_400_000_000


def current_intervals():
    ti = pd.read_parquet(os.path.join(scale_dir("sf0.01"), "task_instance.parquet"))
    ti = ti.assign(
        _e=ti["end_date"].notna(), _s=ti["start_date"].notna(), _try=ti["try_number"].fillna(-1)
    ).sort_values(["_e", "end_date", "_s", "start_date", "_try"], na_position="first")
    cur = ti.groupby(["dag_id", "task_id", "run_id", "map_index"], as_index=False).tail(1)
    cur = cur[cur["start_date"].notna() & cur["end_date"].notna() & (cur["end_date"] > cur["start_date"])]
    return cur.assign(s=_micros(cur["start_date"]), e=_micros(cur["end_date"]))[["pool", "s", "e"]]


def _micros(times: pd.Series) -> pd.Series:
    return times.astype("datetime64[us, UTC]").astype("int64")


def test_peak_concurrency_matches_direct_count(spark):
    spans = current_intervals()
    expected = {}
    for pool, group in spans.groupby("pool"):
        s, e = group["s"].to_numpy(), group["e"].to_numpy()
        for day in range(int(s.min() // DAY_US), int((e.max() - 1) // DAY_US) + 1):
            lo, hi = day * DAY_US, (day + 1) * DAY_US
            if not ((s < hi) & (e > lo)).any():
                continue
            points = np.concatenate([[lo], s[(s >= lo) & (s < hi)]])
            open_at = ((s[None, :] <= points[:, None]) & (e[None, :] > points[:, None])).sum(axis=1)
            expected[(pool, pd.Timestamp(lo, unit="us").date())] = int(open_at.max())
    got = {(r["pool"], r["day"]): r["peak_running"] for r in tasks.peak_concurrency_per_pool(spark, scale_dir("sf0.01")).collect()}
    assert got == expected
