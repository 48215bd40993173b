"""Tables of vectors: which rows can be used, and their values as a matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether a vector has components and none of them is NULL, infinite or not a number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def usual_length(rows: DataFrame, vector: str) -> int:
    """The length that most vectors have, the greater one of equally common ones; 0 without any row."""
    lengths = rows.groupBy(F.size(vector).alias("length")).count()
    found = lengths.agg(F.max(F.struct("count", "length")).alias("most")).first()["most"]
    return found["length"] if found else 0


def matrix(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """The vectors of an Arrow column of equally long lists, one in each row."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
