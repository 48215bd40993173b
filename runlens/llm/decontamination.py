"""Finding benchmark passages in documents by greedy string tiling.

Seeds, runs of a few tokens that a document shares with a benchmark item, point to
the pairs worth comparing.  In each pair the longest common passage is marked again
and again, without overlap, until none of the minimal length is left.  Passages are
found by running Karp-Rabin hashes, so an item is recognised even if its parts
come in another order.  What counts is how much of the item is covered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.words import LETTERS, RunningHashes, runs, slices, split_words, whole_runs

#: Words of the shortest passage that is marked, and the share of an item that must be covered.
PASSAGE_WORDS = 5
COVERAGE = 0.5
#: Characters of benchmark text that are sent to the executors at once; a larger benchmark takes several passes.
BLOCK_CHARACTERS = 32_000_000

_FILTER_BITS = 22


@dataclass
class Benchmark:
    """Word hashes of the items of one block, and where each seed occurs in them."""

    items: list
    words: list[np.ndarray]
    seeds: np.ndarray  # sorted hashes
    seed_item: np.ndarray
    seen: np.ndarray  # flags by the low bits of the seeds

    @classmethod
    def of(cls, items: list, texts: pa.Array, length: int) -> Benchmark:
        words = split_words(texts)
        hashes = words.hashes(LETTERS)
        starts = whole_runs(words, length)
        seeds = runs(hashes, length)[starts]
        order = np.argsort(seeds, kind="stable")
        seen = np.zeros(1 << _FILTER_BITS, bool)
        seen[_low_bits(seeds)] = True
        parts = [hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        return cls(items, parts, seeds[order], words.text[starts][order], seen)

    def shared(self, seeds: np.ndarray) -> np.ndarray:
        """Indexes of the given seeds that occur in some item."""
        maybe = np.flatnonzero(self.seen[_low_bits(seeds)])
        if not len(self.seeds):
            return maybe[:0]
        at = np.minimum(np.searchsorted(self.seeds, seeds[maybe]), len(self.seeds) - 1)
        return maybe[self.seeds[at] == seeds[maybe]]

    def items_with(self, seeds: np.ndarray) -> np.ndarray:
        """Items that hold any of the given seeds, all of which occur."""
        seeds = np.unique(seeds)
        low, high = np.searchsorted(self.seeds, seeds), np.searchsorted(self.seeds, seeds, "right")
        return np.unique(np.concatenate([self.seed_item[a:b] for a, b in zip(low, high, strict=True)]))


def _low_bits(values: np.ndarray) -> np.ndarray:
    return (values & np.uint64((1 << _FILTER_BITS) - 1)).astype(np.int64)


class _Words:
    """A sequence of words, of which those in marked passages are no longer free."""

    def __init__(self, words: np.ndarray) -> None:
        self.words, self.hashes, self.free = words, RunningHashes(words), np.ones(len(words), bool)

    def passages(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where runs of ``length`` free words start, and their hashes."""
        starts = np.flatnonzero(_all_free(self.free, length))
        return starts, self.hashes.of(starts, length)


def _longest_common(item: _Words, document: _Words, shortest: int, longest: int) -> int:
    """Length of the longest passage that both have free, or less than ``shortest`` if there is none.

    A common passage holds shorter ones, so the length is found by halving the range.
    """
    low, high = shortest - 1, longest
    while low < high:
        length = (low + high + 1) // 2
        if np.isin(item.passages(length)[1], document.passages(length)[1]).any():
            low = length
        else:
            high = length - 1
    return low


def tile(item: np.ndarray, document: np.ndarray, shortest: int) -> int:
    """Number of words of ``item`` that common passages of at least ``shortest`` words cover.

    The longest passage goes first.  Passages never overlap, in the item or in the
    document; of equally long ones the first in the item, then in the document, is
    marked.  The hashes of all lengths come from one running sum.
    """
    own, other = _Words(item), _Words(document)
    length = min(len(item), len(document))
    while (length := _longest_common(own, other, shortest, length)) >= shortest:
        starts, hashes = own.passages(length)
        places, ranked = other.passages(length)
        order = np.argsort(ranked, kind="stable")
        places, ranked = places[order], ranked[order]
        for i, value in zip(starts, hashes, strict=True):
            low, high = np.searchsorted(ranked, value), np.searchsorted(ranked, value, "right")
            if low == high or not own.free[i : i + length].all():
                continue
            for j in places[low:high]:
                if other.free[j : j + length].all() and (item[i : i + length] == document[j : j + length]).all():
                    own.free[i : i + length] = other.free[j : j + length] = False
                    break
        length = min(length - 1, _longest_run(own.free), _longest_run(other.free))
    return int((~own.free).sum())


def _all_free(free: np.ndarray, length: int) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(free)])
    return total[length:] - total[:-length] == length


def _longest_run(free: np.ndarray) -> int:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], free.astype(np.int8), [0]])))
    return int((edges[1::2] - edges[::2]).max(initial=0))


def _near_seeds(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The words that shared seeds cover, with a break between separate stretches.

    Words outside cannot belong to any common passage, so leaving them out changes
    no result and makes very long documents cheap.
    """
    covered = np.unique((starts[:, None] + np.arange(length)[None, :]).ravel())
    breaks = np.flatnonzero(np.diff(covered) > 1) + 1
    never = np.arange(1, len(breaks) + 1, dtype=np.uint64)  # not a hash of any word, but for chance
    return np.insert(hashes[covered], breaks, never)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    coverage: float = COVERAGE,
    shortest: int = PASSAGE_WORDS,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Pairs of documents and benchmark items that they contain.

    Returns ``doc_id``, ``item_id``, ``covered`` (words of the item found in the document),
    ``n_words`` (of the item) and ``coverage``, where that is at least the given one.
    Words are compared without case and punctuation.  Items and documents of fewer than
    ``shortest`` words, or without text, match nothing; repeated documents or items give a
    row each.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // block_characters
    kinds = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}"
    schema = f"{kinds}, covered bigint, n_words bigint, coverage double"
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        texts = part["text"].combine_chunks() if part.num_rows else pa.array([], pa.string())
        shared = spark.sparkContext.broadcast(Benchmark.of(part["item_id"].to_pylist(), texts, shortest))
        search = _search(shared, coverage, shortest)
        pairs = docs.select("doc_id", "text").mapInArrow(search, schema)
        found = pairs if found is None else found.unionByName(pairs)
    return found


def _search(shared, coverage: float, shortest: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: Benchmark = shared.value
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            hashes = words.hashes(LETTERS)
            starts = whole_runs(words, shortest)
            seeds = runs(hashes, shortest)[starts]
            hits = block.shared(seeds)
            starts, seeds = starts[hits], seeds[hits]
            rows = []
            for text in np.unique(words.text[starts]):
                own = words.text[starts] == text
                near = _near_seeds(hashes, starts[own], shortest)
                for i in block.items_with(seeds[own]):
                    covered, size = tile(block.words[i], near, shortest), len(block.words[i])
                    if covered >= coverage * size:
                        rows.append((int(text), block.items[i], covered, size, covered / size))
            if rows:
                at, *columns = map(list, zip(*rows, strict=True))
                yield pa.record_batch(
                    [batch.column("doc_id").take(pa.array(at)), *map(pa.array, columns)],
                    ["doc_id", "item_id", "covered", "n_words", "coverage"],
                )

    return search
