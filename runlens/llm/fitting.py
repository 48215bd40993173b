"""Fitting models: a bounded sample of rows, and one executor task that works on it."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Model = TypeVar("Model")

_STEPS = 1 << 30


def sample_rows(rows: DataFrame, limit: int, key: str) -> DataFrame:
    """About ``limit`` rows, or all if there are fewer, chosen by a hash of ``key``.

    The choice is a filter, so no row is moved for it.  Rows with equal keys go together.
    """
    share = limit / max(limit, rows.count())
    return rows.where(F.pmod(F.xxhash64(key), F.lit(_STEPS)) < int(share * _STEPS))


def fit_in_task(sample: DataFrame, fit: Callable[[pa.Table], Model], otherwise: Model) -> Model:
    """What ``fit`` makes of all rows of ``sample``, or ``otherwise`` without any row.

    The rows meet in one task, so there must be a bound on them; only the model comes back.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [batch for batch in batches if batch.num_rows]
        if filled:
            yield pa.record_batch([pa.array([pickle.dumps(fit(pa.Table.from_batches(filled)))], pa.binary())], ["model"])

    row = sample.repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(row["model"]) if row else otherwise
