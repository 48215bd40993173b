"""Removing passages that occur more than once, found with prefix-partitioned suffix trees.

Each window of consecutive words is looked up under a prefix: the run of a few words in
it with the least hash.  Equal windows have equal prefixes at the same place, so all
copies of a window meet in the subtree of that prefix, and prefixes that occur once need
no tree.  A subtree holds what follows and what precedes its prefix, sorted, with the
lengths that neighbours share; nodes as deep as a window are repeats.

A prefix that is too common for one task is split: its windows are looked up under prefixes
of twice the length, and so on.  Windows that are still too many under the longest prefix
are only counted.  As a prefix depends on nothing but the window's words, all copies of a
window take the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.words import Words, mix, runs, slices, split_words, whole_runs
from runlens.session import new_scratch_path

PREFIX_WORDS = 8
#: Places of one prefix that a task compares in memory; more common prefixes are lengthened.
SUBTREE_PLACES = 50_000
#: Words of 64 bits in the filter that tells common prefixes from others: 1 MB.
FILTER_WORDS = 1 << 17

_PLACE = "key bigint, doc_id bigint, mark bigint, at int, lead int, passage binary"


def prefix_lengths(window: int) -> list[int]:
    """The lengths of prefixes that windows are looked up under, each twice the one before."""
    lengths = [PREFIX_WORDS]
    while 2 * lengths[-1] < window:
        lengths.append(2 * lengths[-1])
    return lengths


def prefixes(words: Words, window: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of the words' windows, where its prefix of ``length`` words is and the prefix's hash."""
    windows = whole_runs(words, window)
    if not len(windows):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = runs(words.hashes(), length)
    where = np.arange(len(least))
    width, wanted = 1, window - length + 1
    while width < wanted:  # the first least value among the next `width` runs, for growing widths
        step = min(width, wanted - width)
        later = least[step:] < least[:-step]
        where = np.where(later, where[step:], where[:-step])
        least = np.where(later, least[step:], least[:-step])
        width += step
    return where[windows], least[windows]


def _served(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last window of each prefix, given where each window's prefix is."""
    new = np.flatnonzero(np.diff(place, prepend=-1))
    return new, np.append(new[1:], len(place))[: len(new)] - 1


def _per_document(batch: pa.RecordBatch, text: np.ndarray, key: np.ndarray) -> pa.RecordBatch:
    """Count how often each text of the batch has each key."""
    order = np.lexsort([key, text])
    key, text = key[order], text[order]
    new = np.ones(len(key) + 1, bool)
    new[1:-1] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    ids = batch.column("doc_id").take(pa.array(text[first[:-1]]))
    return pa.record_batch([pa.array(key[first[:-1]].view(np.int64)), ids, pa.array(np.diff(first))], ["key", "doc_id", "places"])


def _keys(window: int, common: np.ndarray | None = None):
    """The shortest prefixes of each document or, with a filter of the ``common`` ones, the longer prefixes below those."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            place, key = prefixes(words, window, PREFIX_WORDS)
            if common is None:
                first, _ = _served(place)
                yield _per_document(batch, words.text[place[first]], key[first])
                continue
            bits = common[key & np.uint64(FILTER_WORDS - 1)] >> (key // np.uint64(FILTER_WORDS) & np.uint64(63))
            below = np.flatnonzero(bits & np.uint64(1))
            for length in prefix_lengths(window)[1:] if len(below) else ():
                place, key = (part[below] for part in prefixes(words, window, length))
                first, _ = _served(place)
                yield _per_document(batch, words.text[place[first]], key[first])

    return find


def _key_filter(keys: DataFrame) -> np.ndarray:
    """Bits that are set for each of the keys, and for few others; of the same size for any number of keys."""
    word = F.pmod(F.col("key"), F.lit(FILTER_WORDS))
    bit = F.shiftrightunsigned("key", FILTER_WORDS.bit_length() - 1).bitwiseAND(F.lit(63)).cast("int")
    single = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    found = np.zeros(FILTER_WORDS, np.int64)
    for word, bits in keys.groupBy(word.alias("word")).agg(F.bit_or(single)).toLocalIterator():
        found[word] = bits
    return found.view(np.uint64)


def _listing(column: pa.Array) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A test whether keys are in the lists of their texts."""
    counts = np.where(column.is_valid().to_numpy(False), np.diff(column.offsets.to_numpy()), 0)
    # a key counts only in the texts that list it, so both are hashed together
    listed = mix(column.flatten().to_numpy().view(np.uint64) + np.repeat(_salt(len(counts)), counts))
    return lambda key, text: np.isin(mix(key + _salt(len(counts))[text]), listed)


def _places(window: int, common: bool):
    """Passages around prefixes that occur again, or the single windows whose prefixes are all too ``common``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column = "common" if common else "repeated"
        listing = (batch.filter(pc.greater(pc.list_value_length(batch.column(column)), 0)) for batch in batches)
        for batch in slices(listing, "text"):
            words = split_words(batch.column("text"))
            is_repeated, is_common = _listing(batch.column("repeated")), _listing(batch.column("common"))
            windows = whole_runs(words, window)
            live = np.arange(len(windows))  # windows whose shorter prefixes are too common
            for length in prefix_lengths(window):
                if not len(live):
                    break
                place, key = (part[live] for part in prefixes(words, window, length))
                text = words.text[place]
                if not common:
                    hit = is_repeated(key, text)
                    first, last = _served(place[hit])
                    yield _rows(batch, words, key[hit][first], place[hit][first], windows[live[hit][first]], windows[live[hit][last]] + window)
                live = live[is_common(key, text)]
            if common:
                first = windows[live]
                yield _rows(batch, words, runs(words.hashes(), window)[first], first, first, None)

    return find


def _rows(
    batch: pa.RecordBatch, words: Words, key: np.ndarray, place: np.ndarray, first: np.ndarray, end: np.ndarray | None
) -> pa.RecordBatch:
    """Rows for the places of keys, with the passages from word ``first`` to before ``end``, or without passages."""
    text, data = words.text[first], words.data.tobytes()
    spans = [] if end is None else zip(words.start[first].tolist(), words.end[end - 1].tolist(), strict=True)
    passages = pa.nulls(len(first), pa.binary()) if end is None else pa.array([data[a:b] for a, b in spans], pa.binary())
    return pa.record_batch(
        [
            pa.array(key.view(np.int64)),
            batch.column("doc_id").take(pa.array(text)),
            batch.column("mark").take(pa.array(text)),
            pa.array((place - words.first[text]).astype(np.int32)),
            pa.array((place - first).astype(np.int32)),
            passages,
        ],
        ["key", "doc_id", "mark", "at", "lead", "passage"],
    )


def _salt(count: int) -> np.ndarray:
    return mix(np.arange(1, count + 1, dtype=np.uint64))


def _nodes(rows: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of word hashes under their key; the order, and how many words each shares with the row before.

    Rows of different keys share -1 words.  These are the leaves of the keys' subtrees in
    order, and the depths of the nodes that join them.
    """
    order = np.lexsort([*rows.T[::-1], key])
    differ = np.ones((len(rows), rows.shape[1] + 1), bool)
    differ[1:, :-1] = rows[order[1:]] != rows[order[:-1]]
    depth = differ.argmax(axis=1)
    depth[0] = -1
    depth[1:][key[order[1:]] != key[order[:-1]]] = -1
    return order, depth


def repeats(key: np.ndarray, lead: np.ndarray, passages: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray]:
    """How many words before and after each prefix's start repeated windows reach; both 0 without any.

    ``lead`` is the number of words before the prefix in each passage.
    """
    words = split_words(passages)
    hashes, sizes = np.concatenate([words.hashes(), [np.uint64(0)]]), words.sizes()
    start = words.first[:-1] + lead
    most = window - PREFIX_WORDS
    after = np.arange(window)[None, :]
    right = hashes[np.where(after < (sizes - lead)[:, None], start[:, None] + after, -1)]
    before = np.arange(1, most + 1)[None, :]
    left = hashes[np.where(before <= lead[:, None], start[:, None] - before, -1)]
    right_order, right_depth = _nodes(right, key)
    left_order, left_depth = _nodes(left, key)
    reach_left, reach_right = np.zeros(len(key), np.int64), np.zeros(len(key), np.int64)
    node, other = np.empty(len(key), np.int64), np.empty(len(key), np.int64)
    for offset in range(most + 1):  # windows that start so many words before their prefix
        node[right_order] = np.cumsum(right_depth < window - offset)
        other[left_order] = np.cumsum(left_depth < offset)
        present = np.flatnonzero((lead >= offset) & (sizes - lead >= window - offset))
        joint = node[present] * (len(key) + 1) + other[present]
        _, inverse, count = np.unique(joint, return_inverse=True, return_counts=True)
        again = present[count[inverse] > 1]
        reach_left[again] = offset
        reach_right[again] = np.maximum(reach_right[again], window - offset)
    return reach_left, reach_right


def _whole_keys(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Join sorted batches to tables of at least ``rows`` rows that do not cut a key's rows apart."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(part.num_rows for part in held) >= rows:
            table = pa.Table.from_batches(held)
            keys = table["key"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _subtrees(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_keys(batches, 20_000):
            if not table.num_rows:
                continue
            passages = table["passage"].combine_chunks().cast(pa.large_binary()).view(pa.large_string())
            at, lead = table["at"].to_numpy(), table["lead"].to_numpy().astype(np.int64)
            left, right = repeats(table["key"].to_numpy(), lead, passages, window)
            found = pa.array(np.flatnonzero(right))
            start, stop = (at - left).astype(np.int32), (at + right).astype(np.int32)
            columns = [table["doc_id"], table["mark"], pa.array(start), pa.array(stop)]
            part = pa.table(columns, names=["doc_id", "mark", "start", "stop"]).take(found)
            yield from part.combine_chunks().to_batches()

    return find


def _removal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = split_words(batch.column("text"))
        change = np.zeros(len(words.start) + 1, np.int64)
        marks = batch.column("mark").to_pylist()
        for i, (ranges, mark) in enumerate(zip(batch.column("ranges"), marks, strict=True)):
            if ranges.is_valid:
                found = ranges.values
                own = found.field("mark").to_numpy() == mark
                np.add.at(change, found.field("start").to_numpy()[own] + words.first[i], 1)
                np.add.at(change, found.field("stop").to_numpy()[own] + words.first[i], -1)
        kept = np.cumsum(change)[:-1] == 0
        data = words.data.tobytes()
        texts, removed = [], []
        for first, last in zip(words.first[:-1], words.first[1:], strict=True):
            own = np.flatnonzero(kept[first:last]) + first
            texts.append(b" ".join([data[a:b] for a, b in zip(words.start[own].tolist(), words.end[own].tolist(), strict=True)]))
            removed.append(last - first - len(own))
        columns = [batch.column("doc_id"), pa.array(words.sizes()), pa.array(removed, pa.int64())]
        kept_text = pa.array(texts, pa.binary()).cast(pa.string())
        yield pa.record_batch([*columns, kept_text], ["doc_id", "n_words", "n_removed", "kept"])


def _written(frame: DataFrame, label: str) -> DataFrame:
    """Write a step's rows to the shared folder, so that later steps read them instead of repeating the work."""
    folder = new_scratch_path(frame.sparkSession, label)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def remove_repeats(docs: DataFrame, *, window: int = 35, subtree_places: int = SUBTREE_PLACES) -> DataFrame:
    """Remove every word that lies in a window of ``window`` words whose sequence starts anywhere else too.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other words joined by one
    space, for each row of ``docs``.  All copies go, the first one as well, and repeats within
    a document count.  Words are runs of characters other than ASCII white space, compared
    as they are.  NULL texts have no words.  Rows that repeat an id are documents of their own.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text"), F.xxhash64("text").alias("mark")
    )
    counts = "key bigint, doc_id bigint, places bigint"
    keys = _written(texts.mapInArrow(_keys(window), counts), "prefixes")
    rare = F.col("n") <= subtree_places

    def repeated(keys: DataFrame) -> DataFrame:
        return keys.groupBy("key").agg(F.sum("places").alias("n")).where("n > 1")

    common = _key_filter(repeated(keys).where(~rare))
    if common.any():
        keys = keys.unionByName(_written(texts.mapInArrow(_keys(window, common), counts), "longer-prefixes"))
    again = repeated(keys)
    wanted = keys.join(again, "key").groupBy("doc_id").agg(
        F.collect_set(F.when(rare, F.col("key"))).alias("repeated"),
        F.collect_set(F.when(~rare, F.col("key"))).alias("common"),
    )
    wanted = _written(wanted, "repeated-prefixes")
    marked = texts.join(wanted, "doc_id", "left")
    places = marked.mapInArrow(_places(window, common=False), _PLACE).repartition("key").sortWithinPartitions("key")
    found = places.mapInArrow(_subtrees(window), "doc_id bigint, mark bigint, start int, stop int")
    if not wanted.where(F.size("common") > 0).isEmpty():
        # from the same join as above, so that Spark shuffles the texts once for both
        windows = marked.mapInArrow(_places(window, common=True), _PLACE).drop("passage")
        counted = windows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
        stop = (F.col("at") + window).alias("stop")
        found = found.unionByName(windows.join(counted, "key").select("doc_id", "mark", F.col("at").alias("start"), stop))
    ranges = found.groupBy("doc_id").agg(F.collect_list(F.struct("mark", "start", "stop")).alias("ranges"))
    schema = "doc_id bigint, n_words bigint, n_removed bigint, kept string"
    return texts.join(ranges, "doc_id", "left").mapInArrow(_removal, schema)
