"""Near-duplicate documents by MinHash, confirmed on their full shingle sets.

Documents with equal sets stand for one another.  Of the rest, those that share a
band of minima form families; within a family, signatures tell which pairs are worth
comparing, the full sets decide, and confirmed links make the groups.

How many bands there are, and of how many minima, follows from the similarity asked for,
so that two documents just as similar share no band less than once in a million times.
Where even that is too often, documents can share any of their least shingles instead:
of two sets with a similarity of s, the least ``size * (1 - s) + 1`` shingles of each by
any order have one in common.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.components import connected_components
from runlens.llm.key_filter import rows_among
from runlens.llm.words import FOLDED, mix, runs, slices, split_words, whole_runs
from runlens.session import new_scratch_path

SHINGLE_WORDS = 5
#: Chance that two documents as similar as asked for share no band, and most minima of a signature.
MISSED, MINIMA = 1e-6, 128
#: Members of a family that are compared in one task; larger families are compared in pairs of such blocks.
BLOCK_MEMBERS = 1024

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 1 << 63, MINIMA, np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 1 << 63, MINIMA, np.uint64)


@cache
def band_plan(percent: int) -> tuple[int, int]:
    """Number of bands and of minima in each: the longest bands that keep to ``MISSED`` and ``MINIMA``.

    The lowest similarity that 128 minima suffice for is 11 percent.
    """
    for rows in range(MINIMA, 0, -1):
        equal = (percent / 100) ** rows
        bands = 1 if equal == 1 else math.ceil(math.log(MISSED) / math.log1p(-equal))
        if bands * rows <= MINIMA:
            return bands, rows
    raise ValueError(f"a similarity of {percent} percent is too low for {MINIMA} minima; ask for an exact search")


@cache
def least_agreement(percent: int, rows: int, chance: float = 1e-8) -> int:
    """The number of ``rows`` minima below which two sets as similar as asked for agree with less than ``chance``."""
    share, total = percent / 100, 0.0
    for same in range(rows + 1):
        total += math.comb(rows, same) * share**same * (1 - share) ** (rows - same)
        if total >= chance:
            return same
    return rows


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the distinct shingles of each text, one text after the other, and their number.

    A text of fewer words than a shingle has its whole sequence as one.
    """
    words = split_words(column)
    hashes, sizes = words.hashes(FOLDED), words.sizes()
    starts = whole_runs(words, SHINGLE_WORDS)
    values, text = [runs(hashes, SHINGLE_WORDS)[starts]], [words.text[starts]]
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(sizes == size)
        if len(short):
            values.append(mix(runs(hashes, size)[words.first[short]] + np.uint64(size)))
            text.append(short)
    value, owner = np.concatenate(values), np.concatenate(text)
    order = np.lexsort([value, owner])
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], np.bincount(owner[new], minlength=len(column))


def minima(values: np.ndarray, sizes: np.ndarray, rows: int) -> np.ndarray:
    """The least value of each of ``rows`` universal hashes over each set; sets must not be empty."""
    first = np.cumsum(sizes) - sizes
    found = np.empty((len(sizes), rows), np.uint32)
    for i, (factor, offset) in enumerate(zip(_FACTORS[:rows], _OFFSETS[:rows], strict=True)):
        found[:, i] = np.minimum.reduceat(values * factor + offset, first) >> np.uint64(32)
    return found


def _bands(values: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """One hash for each band of each set, and their number per set; sets must not be empty."""
    bands, rows = band_plan(percent)
    least = minima(values, sizes, bands * rows).astype(np.uint64).reshape(len(sizes), bands, rows)
    total = np.arange(bands, dtype=np.uint64)[None, :].repeat(len(sizes), 0)
    for row in range(rows):
        total = mix(total + least[:, :, row])
    return total.ravel(), np.full(len(sizes), bands)


def _least_shingles(values: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """So many of the least shingles of each set that two sets as similar as asked for have one in common."""
    kept = sizes - -(-sizes * percent // 100) + 1
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return values[place < np.repeat(kept, sizes)], kept


def _signatures(percent: int, exact: bool):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values, sizes = shingle_sets(batch.column("text"))
            filled = np.flatnonzero(sizes)
            marks, lengths = np.zeros((2, len(sizes)), np.uint64), np.zeros(len(sizes), np.int64)
            bands = np.zeros(0, np.uint64)
            if len(filled):
                first = (np.cumsum(sizes) - sizes)[filled]
                marks[0, filled] = np.add.reduceat(mix(values), first)
                marks[1, filled] = np.add.reduceat(mix(values ^ np.uint64(0x5851F42D4C957F2D)), first)
                bands, lengths[filled] = (_least_shingles if exact else _bands)(values, sizes[filled], percent)
            ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, np.ascontiguousarray(bands).view(np.int64))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), *map(pa.array, marks.view(np.int64)), lists]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "mark", "second_mark", "bands"])

    return sign


def _similar(a: np.ndarray, b: np.ndarray, least: int) -> bool:
    """Whether two sorted sets have a Jaccard similarity of at least ``least`` percent."""
    if 100 * min(len(a), len(b)) < least * max(len(a), len(b)):
        return False
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    shared = int((b[at] == a).sum())
    return 100 * shared >= least * (len(a) + len(b) - shared)


def group_members(ids: np.ndarray, texts: pa.Array, least: int, exact: bool = False) -> np.ndarray:
    """For each text, the smallest id of those it is linked with inside this group.

    Pairs are tried from the most similar signatures down; a pair that is already
    linked through others needs no comparison.  Unless ``exact``, pairs whose signatures
    agree so little that it happens to a true link less than once in 10^8 are left out.
    """
    values, sizes = shingle_sets(texts)
    sets = np.split(values, np.cumsum(sizes)[:-1])
    signature = minima(values, sizes, MINIMA)
    needed = 0 if exact else least_agreement(least, MINIMA)
    label = np.arange(len(ids))
    pairs, agreement = [], []
    for i in range(len(ids) - 1):
        same = (signature[i + 1 :] == signature[i]).sum(axis=1)
        close = np.flatnonzero(same >= needed)
        pairs.append(np.column_stack([np.full(len(close), i), close + i + 1]))
        agreement.append(same[close])
    if pairs:
        pending = np.concatenate(pairs)[np.argsort(-np.concatenate(agreement), kind="stable")]
        while len(pending):
            for i, j in pending[:64]:
                if label[i] != label[j] and _similar(sets[i], sets[j], least):
                    label[label == label[j]] = label[i]
            pending = pending[64:]
            pending = pending[label[pending[:, 0]] != label[pending[:, 1]]]
    smallest = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(smallest, label, ids)
    return smallest[label]


def group_near_duplicates(
    docs: DataFrame, *, percent: int = 85, exact: bool = False, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id among all that a document is linked with.

    Documents are linked if their shingle sets have a Jaccard similarity of at least
    ``percent`` percent.  Letters A-Z count as a-z.  NULL and empty texts have an empty set and
    are linked with nothing.  Ids are integers; rows that repeat an id count as one
    document if their texts agree, and link both texts' groups if not.

    A link just at ``percent`` is missed less than once in a million times, and hardly ever if
    it is closer.  With ``exact`` none is; that takes longer, the more so the lower ``percent`` is.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    folder = new_scratch_path(spark, "signatures")
    schema = "doc_id bigint, n_shingles bigint, mark bigint, second_mark bigint, bands array<bigint>"
    rows.mapInArrow(_signatures(percent, exact), schema).write.parquet(folder)
    signed = spark.read.schema(schema).parquet(folder)

    equal = ["n_shingles", "mark", "second_mark"]
    classes = signed.where("n_shingles > 0").groupBy(*equal).agg(F.min(F.struct("doc_id", "bands")).alias("least"))
    buckets = classes.select("least.doc_id", F.explode("least.bands").alias("band"))
    centres = buckets.groupBy("band").agg(F.min("doc_id").alias("centre"), F.count("*").alias("n")).where("n > 1")
    meetings = buckets.join(centres, "band").where("doc_id != centre").select("doc_id", "centre").distinct()
    families = connected_components(meetings).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))

    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_MEMBERS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    placed = families.join(sizes, "family").select("doc_id", "family", own.alias("own"), other)
    placed = placed.select("doc_id", "family", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "text"])
        linked = group_members(group["doc_id"].to_numpy(), pa.array(group["text"], pa.string()), percent, exact)
        return pd.DataFrame({"a": group["doc_id"].to_numpy(), "b": linked})

    filled = rows.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    members = rows_among(filled, families.select("doc_id"), "doc_id").join(placed, "doc_id")
    links = members.groupBy("family", "x", "y").applyInPandas(compare, "a bigint, b bigint")
    grouped = connected_components(links.where("a != b"))

    named = classes.select(*equal, F.col("least.doc_id").alias("node")).join(grouped, "node", "left")
    named = named.select(*equal, F.coalesce("component", "node").alias("component_id"))
    return signed.join(named, equal, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
