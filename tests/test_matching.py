"""The as-of join and the time that no interval covers, against trying all pairs; one key holds most rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from runlens.operators.intervals import uncovered_time
from runlens.operators.ordered import with_extreme_before


def keyed(seed, count):
    """Rows of (key, map, time, id); most have the same key, and times repeat."""
    chosen = random.Random(seed)
    return [(chosen.choice("aaaaaabc"), chosen.choice([1, 1, 1, None]), chosen.randint(0, 400), i) for i in range(count)]


@pytest.mark.parametrize("least", [False, True])
def test_extreme_before_each_row(spark, least):
    rows = keyed(1, 900)
    frame = spark.createDataFrame(rows, "k string, m int, t int, id int").withColumn("v", F.when(F.col("id") % 5 > 0, (F.col("id") * 37) % 1000))
    found = with_extreme_before(frame, ["k", "m"], ["t", "id"], "v", "best", least=least).collect()
    assert len(found) == len(rows)
    for row in found:
        before = [(i * 37) % 1000 for k, m, t, i in rows if i % 5 and (k, m) == (row["k"], row["m"]) and (t, i) < (row["t"], row["id"])]
        assert row["best"] == ((min if least else max)(before) if before else None)


def test_uncovered_time_equals_marking_every_step(spark):
    chosen = random.Random(4)
    outer = [(i, chosen.randint(0, 50), chosen.randint(60, 120)) for i in range(40)]
    inner = [(chosen.choice([0, 0, 0, 0, 5, 6, 7, 99]), a := chosen.randint(-10, 130), a + chosen.randint(-2, 9)) for _ in range(200)]
    inner += [(0, None, 5), (0, 5, None)]
    times = [F.timestamp_micros(c).alias(c) for c in ("s", "e")]
    frames = [spark.createDataFrame(rows, "k int, s long, e long").select("k", *times) for rows in (outer, inner)]
    found = {row["k"]: tuple(row)[1:] for row in uncovered_time(*frames, ["k"], "s", "e").collect()}
    for key, start, end in outer:
        free = "".join(" x"[any(k == key and None not in (a, b) and a <= t < b for k, a, b in inner)] for t in range(start, end))
        assert found[key] == (end - start, free.count(" "), max(map(len, free.split("x"))))
