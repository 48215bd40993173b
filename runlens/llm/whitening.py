"""Embedding whitening: projection on the leading components, each scaled to unit variance.

The covariance is summed up over all tasks from centred vectors.  Its leading eigenvalues
come from bisection on Sturm counts of a tridiagonal form, and its components from inverse
iteration, in which the vectors of close eigenvalues are kept orthogonal.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from runlens.llm.vectors import matrix, usual_length
from runlens.session import new_scratch_path

#: Eigenvalues nearer to each other than this share of the largest belong to one cluster.
CLUSTER = 1e-3
#: Components with less than this share of the largest eigenvalue are rounding noise and left out.
NEGLIGIBLE = 1e-12


# --- eigenvalues and eigenvectors of a symmetric matrix ---------------------------------


def tridiagonalise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the Householder vectors that bring a symmetric matrix to that form."""
    work, mirrors = np.array(values, np.float64), []
    for k in range(len(work) - 2):
        mirror = work[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        size = np.linalg.norm(mirror)
        mirror = mirror / size if size else mirror
        inner = work[k + 1 :, k + 1 :]
        pull = inner @ mirror
        pull -= (mirror @ pull) * mirror
        inner -= 2 * (np.outer(mirror, pull) + np.outer(pull, mirror))
        work[k + 1 :, k] -= 2 * mirror * (mirror @ work[k + 1 :, k])
        mirrors.append(mirror)
    return np.diag(work).copy(), np.diag(work, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each shift (signs of the Sturm sequence)."""
    least = np.finfo(float).tiny / np.finfo(float).eps
    pivot = diagonal[0] - shifts
    below = (pivot < 0).astype(int)
    for i in range(1, len(diagonal)):
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        pivot = diagonal[i] - shifts - off[i - 1] ** 2 / pivot
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` greatest eigenvalues of a tridiagonal matrix in falling order, each by halving its interval."""
    size = len(diagonal)
    reach = np.abs(np.concatenate([off, [0]])) + np.abs(np.concatenate([[0], off]))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    low, high = low - 1e-12 * np.abs(low) - 1e-300, high + 1e-12 * np.abs(high) + 1e-300
    above = size - np.arange(count)  # eigenvalue k from the top is below a shift if so many are
    for _ in range(120):
        middle = (low + high) / 2
        beyond = count_below(diagonal, off, middle) >= above
        low, high = np.where(beyond, low, middle), np.where(beyond, middle, high)
    return (low + high) / 2


def _solve(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve the shifted tridiagonal system by elimination with row exchanges."""
    size, scale = len(diagonal), (np.abs(diagonal).max() + np.abs(off).max(initial=0)) or 1.0
    rows = np.zeros((size + 1, 3))  # the pivot and the two values to its right
    main, upper, x = diagonal - shift, np.append(off, 0.0), right.copy()
    current = np.array([main[0], upper[0], 0.0])
    for i in range(size - 1):
        below = np.array([off[i], main[i + 1], upper[i + 1]])
        if abs(below[0]) > abs(current[0]):
            current, below = below, current
            x[i], x[i + 1] = x[i + 1], x[i]
        if abs(current[0]) < 1e-16 * scale:
            current[0] = 1e-16 * scale
        factor = below[0] / current[0]
        rows[i] = current
        current = np.array([below[1] - factor * current[1], below[2] - factor * current[2], 0.0])
        x[i + 1] -= factor * x[i]
    rows[size - 1] = current if abs(current[0]) >= 1e-16 * scale else (1e-16 * scale, 0, 0)
    x = np.append(x, [0.0, 0.0])
    for i in range(size - 1, -1, -1):
        x[i] = (x[i] - rows[i, 1] * x[i + 1] - rows[i, 2] * x[i + 2]) / rows[i, 0]
    return x[:size]


def leading_components(values: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues of a symmetric matrix in falling order, and unit eigenvectors as columns."""
    diagonal, off, mirrors = tridiagonalise(values)
    found = leading_eigenvalues(diagonal, off, count)
    random, vectors = np.random.default_rng(0), np.zeros((len(values), count))
    for k, value in enumerate(found):
        cluster = [j for j in range(k) if found[j] - value <= CLUSTER * np.abs(found).max()]
        vector = random.normal(size=len(values))
        for _ in range(5):
            vector = _solve(diagonal, off, value, vector / np.linalg.norm(vector))
            vector /= np.linalg.norm(vector)
            for _ in range(2):
                vector -= vectors[:, cluster] @ (vectors[:, cluster].T @ vector)
        vectors[:, k] = vector / np.linalg.norm(vector)
    for k in range(len(mirrors) - 1, -1, -1):
        vectors[k + 1 :] -= 2 * np.outer(mirrors[k], mirrors[k] @ vectors[k + 1 :])
    return found, vectors


# --- over a table of vectors ------------------------------------------------------------


@dataclass
class Whitening:
    """What is needed to whiten vectors: sums over ``count`` fitted ones, eigenvalues and components (columns)."""

    count: int
    sums: np.ndarray
    variance: float  # over all dimensions
    eigenvalues: np.ndarray
    components: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less the mean; whole numbers lose nothing, however great they are."""
        if np.issubdtype(vectors.dtype, np.integer):
            whole, rest = np.divmod(self.sums, self.count)
            return (vectors - whole).astype(np.float64) - rest / self.count
        return vectors - self.sums / self.count

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components / np.sqrt(self.eigenvalues)


def _sums(rows: DataFrame, vector: str, length: int, change) -> np.ndarray:
    """Sum of a matrix that ``change`` makes of the vectors of each batch, over all rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = change(matrix(batch.column(vector), length))
                total = part if total is None else total + part
        if total is not None:
            places = np.indices(total.shape).reshape(2, -1).astype(np.int32)
            yield pa.record_batch([*map(pa.array, places), pa.array(total.ravel())], ["i", "j", "value"])

    whole = rows.schema[vector].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    kind = "bigint" if whole and change is _column_sums else "double"
    parts = rows.select(vector).mapInArrow(add, f"i int, j int, value {kind}")
    found = parts.groupBy("i", "j").agg(F.sum("value").alias("value")).orderBy("i", "j").toArrow()
    return found["value"].to_numpy().reshape(found["i"].to_numpy().max() + 1, -1)


def _column_sums(values: np.ndarray) -> np.ndarray:
    wide = np.int64 if np.issubdtype(values.dtype, np.integer) else np.float64
    return values.astype(wide).sum(axis=0, keepdims=True)


def _products(values: np.ndarray) -> np.ndarray:
    """Inner products of all pairs of columns, and in the last row the columns' sums."""
    return np.vstack([values.T @ values, values.sum(axis=0)])


def _covariance(sums: np.ndarray, count: int) -> np.ndarray:
    """Covariance of nearly centred values from their products; what is left of the mean is taken off."""
    rest = sums[-1] / count
    return sums[:-1] / count - np.outer(rest, rest)


def fit_whitening(vectors: DataFrame, *, components: int = 16, vector: str = "embedding") -> tuple[Whitening, float]:
    """Fit on all distinct vectors; also how far their covariance is from the identity once they are whitened.

    ``vectors`` holds arrays of numbers, none of them NULL or not finite.  NULL vectors and
    those of another length than most take no part.  There are fewer components if fewer
    have any variance, and none without rows.
    """
    length = usual_length(vectors.where(F.col(vector).isNotNull()), vector)
    folder = new_scratch_path(vectors.sparkSession, "distinct-vectors")
    vectors.where(F.size(vector) == length).select(vector).distinct().write.parquet(folder)
    rows = vectors.sparkSession.read.parquet(folder)
    count = rows.count()
    if not count or not length:
        return Whitening(0, np.zeros(length), 0.0, np.zeros(0), np.zeros((length, 0))), 0.0
    model = Whitening(count, _sums(rows, vector, length, _column_sums)[0], 0.0, np.zeros(0), np.zeros((length, 0)))
    covariance = _covariance(_sums(rows, vector, length, lambda values: _products(model.centred(values))), count)
    eigenvalues, found = leading_components(covariance, min(components, length))
    kept = eigenvalues > NEGLIGIBLE * max(eigenvalues[0], 0)
    fitted = Whitening(count, model.sums, float(np.trace(covariance)), eigenvalues[kept], found[:, kept])
    if not kept.any():
        return fitted, 0.0
    whitened = _covariance(_sums(rows, vector, length, lambda values: _products(fitted.whiten(values))), count)
    return fitted, float(np.abs(whitened - np.eye(len(whitened))).max())


def whiten(vectors: DataFrame, model: Whitening, *, vector: str = "embedding", name: str = "whitened") -> DataFrame:
    """All rows and columns, with ``name``, an array with one number for each component.

    A column of that name is replaced.  It is NULL for vectors that are NULL or have another
    length than the fitted ones.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(model)
    rest = vectors.drop(name)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(vector)
            usable = np.array(pc.fill_null(pc.equal(pc.list_value_length(column), len(model.sums)), False))
            values = shared.value.whiten(matrix(column.filter(pa.array(usable)), len(model.sums)))
            ends = np.concatenate([[0], np.cumsum(usable * values.shape[1])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, values.ravel(), mask=pa.array(~usable))
            yield pa.record_batch([*batch.columns, lists], [*batch.schema.names, name])

    return rest.mapInArrow(project, StructType([*rest.schema.fields, StructField(name, ArrayType(DoubleType()))]))
