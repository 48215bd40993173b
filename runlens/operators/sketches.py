"""Frequent items in bounded memory, from Spark's mergeable frequency sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SKETCH_ERROR = 3.5  # the sketch's estimates are off by at most this share of the rows, over its size


def frequent_items(frame: DataFrame, key: str, support: float, error: float) -> DataFrame:
    """Items whose share of the non-NULL ``key`` values is at least ``support``.

    Every item with share >= ``support`` is returned, none with share below
    ``support - error``, and ``est_rows`` exceeds the true count by at most ``error * n``.
    ``error`` must be at most ``support / 2``.
    """
    if not 0 < error <= support / 2:
        raise ValueError("error must lie in (0, support / 2]")
    most, tracked = math.ceil(1 / (support - error)), math.ceil(_SKETCH_ERROR / error)
    values = frame.select(F.col(key).alias("_item")).where("_item IS NOT NULL")
    top = values.agg(F.expr(f"approx_top_k(_item, {most}, {tracked})").alias("_top"), F.count("*").alias("_n"))
    items = top.select(F.explode("_top").alias("_found"), "_n")
    return items.where(F.col("_found.count") >= support * F.col("_n")).select(
        F.col("_found.item").alias(key), F.col("_found.count").cast("bigint").alias("est_rows")
    )
