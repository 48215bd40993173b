"""Document quality by ordinal regression on graded ratings.

A cumulative-link model gives each document one score from hashed features of its
words, with weights shared by all grades, and compares it with ordered thresholds:
``P(grade >= k) = sigmoid(score - threshold_k)``.  From these follow the expected
grade and the chance of at least an acceptable one, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from runlens.llm.fitting import fit_in_task, sample_rows
from runlens.llm.words import LETTERS, slices, split_words

#: About how many rated documents a model is fitted on at most, chosen by a hash of their key.
FIT_DOCUMENTS = 12_000
FEATURES = 1 << 18
#: Pull of the weights towards zero; toxic words are rare, so it has to be weak.
PENALTY = 1e-4
#: Every word has a style but few are telling, so styles count less; this keeps the fit steady.
STYLE_SCALE = 0.1

_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_LOWER = np.array([97 <= b <= 122 for b in range(256)])
_MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_STYLES = 64  # the first features tell how words are written, the others which words there are


def word_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two feature ids for each word, and the words per text: what it says and how it is written.

    The first hashes the word without case and punctuation.  The second combines
    whether it has no letters or digits, shouts, repeats the word before it, and how
    many punctuation marks it has.
    """
    words = split_words(column)
    letters = words.hashes(LETTERS)
    marks = np.minimum(words.counts(_MARKS), 4)
    shouts = (words.counts(_UPPER) > 1) & (words.counts(_LOWER) == 0)
    repeats = np.zeros(len(letters), bool)
    repeats[1:] = (letters[1:] == letters[:-1]) & (words.text[1:] == words.text[:-1])
    bare = marks == words.end - words.start
    style = marks + 5 * shouts + 10 * repeats + 20 * bare
    content = (letters % np.uint64(FEATURES - _STYLES)).astype(np.int64) + _STYLES
    return content, style, words.sizes()


@dataclass
class GradeModel:
    """Weights of the hashed features and thresholds in ascending order; thresholds[k-1] is for grade k."""

    weights: np.ndarray
    thresholds: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        """Weights summed over all words of each text, over the square root of their number."""
        content, style, sizes = word_features(column)
        total = np.concatenate([[0.0], np.cumsum(self.weights[content] + STYLE_SCALE * self.weights[style], dtype=np.float64)])
        ends = np.cumsum(sizes)
        return (total[ends] - total[ends - sizes]) / np.sqrt(np.maximum(sizes, 1))

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """``P(grade >= k)`` for k from 1, one column each."""
        return _sigmoid(scores[:, None] - self.thresholds[None, :])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * values))


def fit_grades(
    rated: DataFrame, grades: int, *, limit: int = FIT_DOCUMENTS, key: str = "doc_id", text: str = "text", grade: str = "grade"
) -> GradeModel:
    """Fit a model on rows with a text and a ``grade`` from 0 to ``grades - 1``.

    Rows whose text or grade is NULL are left out.  About ``limit`` rows are used at most; one
    task fits the model on their word counts.  Without any row all documents get the middle
    of the scale.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            content, style, sizes = word_features(batch.column(text))
            ends = np.cumsum(sizes)
            ids, counts = [], []
            for end, size in zip(ends, sizes, strict=True):
                both = np.concatenate([content[end - size : end], style[end - size : end]])
                found, count = np.unique(both, return_counts=True)
                ids.append(found.astype("<i4").tobytes())
                scale = np.where(found < _STYLES, STYLE_SCALE, 1.0) / np.sqrt(max(size, 1))
                counts.append((count * scale).astype("<f4").tobytes())
            columns = [batch.column("_order"), batch.column(grade), pa.array(ids, pa.binary()), pa.array(counts, pa.binary())]
            yield pa.record_batch(columns, ["place", "grade", "ids", "counts"])

    def fit(rows: pa.Table) -> GradeModel:
        rows = rows.sort_by([("place", "ascending"), ("grade", "ascending")])
        ids = [np.frombuffer(value, "<i4") for value in rows["ids"].to_pylist()]
        counts = np.concatenate([np.frombuffer(value, "<f4") for value in rows["counts"].to_pylist()])
        sizes = np.array([len(value) for value in ids])
        return _descend(np.concatenate(ids), counts, sizes, rows["grade"].to_numpy(), grades)

    usable = rated.where(F.col(text).isNotNull() & F.col(grade).between(0, grades - 1))
    sample = sample_rows(usable, limit, key).select(F.col(grade).cast("int").alias(grade), text, F.xxhash64(key).alias("_order"))
    rows = sample.mapInArrow(features, "place bigint, grade int, ids binary, counts binary")
    return fit_in_task(rows, fit, GradeModel(np.zeros(FEATURES, np.float32), np.linspace(-1.0, 1.0, grades - 1)))


def _descend(
    ids: np.ndarray, counts: np.ndarray, sizes: np.ndarray, grade: np.ndarray, grades: int, steps: int = 250
) -> GradeModel:
    """Maximise the penalised likelihood of the grades by Adam steps over all rows.

    Only features that several rows share are fitted.
    """
    shared = np.flatnonzero(np.bincount(ids, minlength=FEATURES) >= 5)
    place = np.full(FEATURES, -1)
    place[shared] = np.arange(len(shared))
    keep = place[ids] >= 0
    column, value, row = place[ids[keep]], counts[keep].astype(np.float64), np.repeat(np.arange(len(sizes)), sizes)[keep]
    del ids, counts, keep
    weights, gaps = np.zeros(len(shared)), np.zeros(grades - 1)
    gaps[0] = -1.0
    moments = [np.zeros(len(shared) + grades - 1) for _ in range(2)]
    for step in range(1, steps + 1):
        thresholds = gaps[0] + np.concatenate([[0.0], np.cumsum(np.exp(gaps[1:]))])
        score = np.bincount(row, weights[column] * value, len(sizes))
        tails = _sigmoid(score[:, None] - thresholds[None, :])
        upper = np.column_stack([np.ones(len(grade)), tails])
        lower = np.column_stack([tails, np.zeros(len(grade))])
        chance = np.maximum(np.take_along_axis(upper - lower, grade[:, None], 1), 1e-9)
        slopes = tails * (1 - tails)
        own = np.zeros_like(tails)  # change of the log-likelihood with each threshold's margin
        for k in range(1, grades):
            own[:, k - 1] = slopes[:, k - 1] * ((grade == k) * 1.0 - (grade == k - 1)) / chance[:, 0]
        pull = own.sum(axis=1)
        to_weights = np.bincount(column, pull[row] * value, len(shared)) / len(grade) - PENALTY * weights
        to_thresholds = -own.mean(axis=0)
        to_gaps = np.array([to_thresholds.sum(), *(to_thresholds[k:].sum() * np.exp(gaps[k]) for k in range(1, grades - 1))])
        slope = np.concatenate([to_weights, to_gaps])
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope**2
        move = 0.3 * (1 - 0.95 * step / steps) * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-6)
        weights += move[: len(shared)]
        gaps += move[len(shared) :]
    full = np.zeros(FEATURES, np.float32)
    full[shared] = weights
    return GradeModel(full, gaps[0] + np.concatenate([[0.0], np.cumsum(np.exp(gaps[1:]))]))


def grade_documents(docs: DataFrame, model: GradeModel, acceptable: int, *, text: str = "text") -> DataFrame:
    """Add ``expected_grade`` and ``p_acceptable``, the chance of grade ``acceptable`` or better.

    All rows and columns stay; columns of those two names are replaced.  A NULL or empty
    text has a score of 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = ("expected_grade", "p_acceptable")
    rest = docs.drop(*added)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            tails = shared.value.tails(shared.value.scores(batch.column(text)))
            columns = [*batch.columns, pa.array(tails.sum(axis=1)), pa.array(tails[:, acceptable - 1])]
            yield pa.record_batch(columns, [*batch.schema.names, *added])

    schema = StructType([*rest.schema.fields, *(StructField(name, DoubleType()) for name in added)])
    return rest.mapInArrow(grade, schema)


def select_documents(
    docs: DataFrame, model: GradeModel, acceptable: int, *, least: float = 0.5, text: str = "text"
) -> DataFrame:
    """The rows whose chance of grade ``acceptable`` or better is ``least`` or more, with the columns they have."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            chances = shared.value.tails(shared.value.scores(batch.column(text)))[:, acceptable - 1]
            yield batch.filter(pa.array(chances >= least))

    return docs.mapInArrow(select, docs.schema)


#: Grades made of the two ratings of a labelled document.
HARMFUL, POOR, GOOD = range(3)


def rated_documents(docs: DataFrame, labels: DataFrame, *, limit: int = FIT_DOCUMENTS) -> DataFrame:
    """Texts of about ``limit`` labelled documents with a grade: harmful if rated toxic, else good or poor by quality.

    Documents with several labels get the worst one; a NULL rating counts as fine.  The
    documents are chosen among the labels, so no text is moved to find them.
    """
    grade = F.when(F.col("toxic") == 1, HARMFUL).when(F.col("quality") == 0, POOR).otherwise(GOOD)
    worst = labels.groupBy("doc_id").agg(F.min(grade).alias("grade"))
    return docs.select("doc_id", "text").join(F.broadcast(sample_rows(worst, limit, "doc_id")), "doc_id")
