"""Vectorised word splitting and hashing over Arrow text columns.

Words are runs of bytes other than the six ASCII white-space characters.  All
work is done on the column's own UTF-8 buffer, so no Python string is made per
word.  Hashes are 64-bit and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one step of vectorised work takes on; a longer text is one step of its own.
SLICE_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the splitmix64 generator)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _table(keep) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
    return np.where([keep(b) for b in range(256)], codes, np.uint64(0))


#: Code of each byte: as it is, with A-Z folded to a-z, and folded with ASCII punctuation ignored.
EXACT = _table(lambda b: True)
FOLDED = EXACT[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]
LETTERS = np.where([b >= 128 or chr(b).isalnum() for b in range(256)], FOLDED, np.uint64(0))


def _geometric(base: int, size: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < size:
        known = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if size <= 4 * SLICE_BYTES:
            _powers[base] = known
    return known[:size]


@dataclass
class Words:
    """Words of several texts: byte positions in ``data``, and the text each belongs to."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray  # index of each word's text
    first: np.ndarray  # index of each text's first word; one longer than the texts

    def hashes(self, codes: np.ndarray = EXACT) -> np.ndarray:
        """A hash of each word's bytes under a code table; 0 for words with no coded byte."""
        size = len(self.data) + 1
        total = np.zeros(size, np.uint64)
        np.cumsum(codes[self.data] * _geometric(_MULTIPLIER, size)[:-1], out=total[1:])
        plain = (total[self.end] - total[self.start]) * _geometric(_INVERSE, size)[self.start]
        return mix(plain)

    def counts(self, wanted: np.ndarray) -> np.ndarray:
        """How many bytes of each word are marked in ``wanted``, a table of 256 flags."""
        total = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(wanted[self.data], out=total[1:])
        return total[self.end] - total[self.start]

    def position(self) -> np.ndarray:
        """Index of each word in its own text."""
        return np.arange(len(self.start)) - self.first[self.text]

    def sizes(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its values; NULL counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(column: pa.Array) -> Words:
    """Find the words of every text of a column."""
    data, bounds = text_buffer(column)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    filled = np.flatnonzero(np.diff(bounds))
    begins[bounds[filled]] = inside[bounds[filled] + 1]
    ends[bounds[filled + 1] - 1] = inside[bounds[filled + 1]]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, bounds)
    return Words(data, start, end, np.repeat(np.arange(len(column)), np.diff(first)), first)


def runs(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive values, by the index of the first one."""
    count = max(0, len(values) - length + 1)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = total * np.uint64(_MULTIPLIER) + values[i : i + count]
    return mix(total)


class RunningHashes:
    """Hashes of runs of any length, each taken from the same running sum over the values."""

    def __init__(self, values: np.ndarray) -> None:
        size = len(values) + 1
        self.total = np.zeros(size, np.uint64)
        np.cumsum(values * _geometric(_MULTIPLIER, size)[:-1], out=self.total[1:])

    def of(self, starts: np.ndarray, length: int) -> np.ndarray:
        """The hash of the ``length`` values from each start on."""
        return (self.total[starts + length] - self.total[starts]) * _geometric(_INVERSE, len(self.total))[starts]


def whole_runs(words: Words, length: int) -> np.ndarray:
    """Indexes of the words that start a run of ``length`` words within their text."""
    index = np.arange(max(0, len(words.start) - length + 1))
    return index[words.text[index] == words.text[index + length - 1]]


def slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``SLICE_BYTES`` of text, and one row at least."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(False)
        total, at = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]), 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(total, total[at] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
