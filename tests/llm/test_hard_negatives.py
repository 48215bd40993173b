"""Hard negatives against a comparison with all rows, and properties of the curve and the bounds."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from runlens.llm import hard_negatives


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_the_curve_steps_from_cell_to_next_cell(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = hard_negatives.hilbert_keys(cells, bits)
    assert len(set(keys)) == len(cells)
    along = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()


def test_score_ranges_hold_all_scores():
    random = np.random.default_rng(1)
    rows, asked = random.integers(-50, 50, (40, 6)).astype(float), random.integers(-50, 50, (30, 6)).astype(float)
    least, most = hard_negatives.score_ranges(asked, rows.min(axis=0)[None], rows.max(axis=0)[None])
    scores = asked @ rows.T
    assert (least <= scores).all() and (scores <= most).all()
    single = hard_negatives.score_ranges(asked, rows, rows)
    assert (single[0] == scores).all() and (single[1] == scores).all()


def all_rows_compared(rows, anchors, positives=5, negatives=3):
    found = []
    whole = {i: np.floor(256 * np.array(v, np.float64)).astype(int) for i, v, _ in rows}
    label = {i: own for i, _, own in rows}
    for anchor in anchors:
        scores = {i: int(whole[anchor] @ v) for i, v in whole.items() if i != anchor}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in order if label[i] == label[anchor]][:positives]:
            top = scores[positive]
            fits = [i for i in order if label[i] != label[anchor] and 50 * top <= 100 * scores[i] <= 95 * top]
            found += [(anchor, positive, rank + 1, i, top, scores[i]) for rank, i in enumerate(fits[:negatives])]
    return sorted(found)


@pytest.mark.parametrize(("block", "tile", "windows"), [(512, 65_536, 65_536), (8, 64, 40)])
def test_equal_to_comparing_all_rows(spark, monkeypatch, block, tile, windows):
    for name, value in (("BLOCK_ROWS", block), ("TILE_ROWS", tile), ("TILE_WINDOWS", windows), ("PAGE_TILES", 3)):
        monkeypatch.setattr(hard_negatives, name, value)
    random = np.random.default_rng(2)
    centres = random.normal(size=(6, 8))
    vectors = (centres[random.integers(0, 6, 700)] + 0.4 * random.normal(size=(700, 8))).astype(np.float32)
    vectors[100:300] = vectors[100]  # one very common vector
    rows = [(7 * i - 900, vector.tolist(), int(random.integers(0, 4))) for i, vector in enumerate(vectors)]
    odd = [(5000, None, 1), (5010, [float("nan")] * 8, 1), (5020, [None] * 8, 1), (5030, [1.0] * 3, 1), (5040, [1.0] * 8, None), (None, [1.0] * 8, 1)]
    table = spark.createDataFrame([*rows, *rows[:20], *odd], "vec_id long, embedding array<float>, label int").withColumn("window", F.lit("w"))
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == all_rows_compared(rows, [i for i, _, _ in rows if i % 10 == 0])


def test_tables_without_rows_or_partners(spark):
    schema = "vec_id long, embedding array<float>, label int"
    for rows in ([], [(0, [1.0, 2.0], 1)], [(0, [1.0, 2.0], 1), (1, [1.0, 2.0], 2)]):
        assert hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, schema), F.col("vec_id") == 0).isEmpty()
