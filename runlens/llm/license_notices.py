"""Short license notices in texts, also misspelt ones.

Texts and notices are compared as their words in lower case, one space apart.  A notice may
differ in a few letters.  Cut into one piece more than that, it has at least one piece that
occurs unchanged, so exact pieces point to all places worth looking at.  There, bounded-error
matching of the ``regex`` library decides, counts the edits and gives the span.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: A notice may have one edit for so many letters, up to the given number.
LETTERS_PER_EDIT, MOST_EDITS = 10, 3

# Digits, letters in lower case and all bytes of other characters make words.
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


@dataclass(frozen=True)
class Notice:
    """Words that tell of a license, and the license's label."""

    label: str
    words: str

    @property
    def edits(self) -> int:
        return min(MOST_EDITS, len(self.words) // LETTERS_PER_EDIT)

    @cached_property
    def pattern(self) -> regex.Pattern:
        """The notice between two spaces, with the fewest edits that a place allows."""
        return regex.compile(f"(?b) (?:{regex.escape(self.words, literal_spaces=True)}){{e<={self.edits}}} ")

    def pieces(self) -> list[tuple[int, str]]:
        """One piece more than the edits allowed, with their places in the notice."""
        cuts = [i * len(self.words) // (self.edits + 1) for i in range(self.edits + 2)]
        return [(a, self.words[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


NOTICES = (
    Notice("gpl", "gnu general public license"),
    Notice("apache", "apache license"),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license"),
    Notice("agpl", "gnu affero general public license"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("bsd", "bsd license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("cc-by", "creative commons attribution"),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "creative commons attribution noncommercial"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc0", "cc0 1 0 universal"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    Notice("mpl", "mozilla public license"),
)


@dataclass(frozen=True)
class Place:
    """A notice in a text: the first and last word, the span in code points, and the edits."""

    notice: int
    first_word: int
    last_word: int
    start: int
    end: int
    edits: int


class NoticeSearch:
    """Search texts for all notices at once."""

    def __init__(self, notices: Sequence[Notice]) -> None:
        self.notices = notices
        self.seeds = ahocorasick.Automaton()
        places = defaultdict(list)
        for i, notice in enumerate(notices):
            for offset, piece in notice.pieces():
                places[piece].append((i, offset + len(piece)))
        for piece, found in places.items():
            self.seeds.add_word(piece, found)
        self.seeds.make_automaton()

    def matches(self, line: str) -> dict[tuple[int, int], tuple[int, int]]:
        """End and edits by notice and start, for ``line``, words with spaces between and around them."""
        tried = {(i, end + 1 - to) for end, found in self.seeds.iter(line) for i, to in found}
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for i, start in tried:
            notice, slack = self.notices[i], self.notices[i].edits
            match = notice.pattern.search(line, max(0, start - slack - 1), start + len(notice.words) + 2 * slack + 1)
            if match:
                best[i, match.start() + 1] = match.end() - 1, sum(match.fuzzy_counts)
        return best

    def places(self, text: str) -> tuple[int, list[Place]]:
        """The number of words of a text, and its notices in order; of overlapping places of one notice, the closest."""
        data = text.encode("utf-8", "replace")
        plain = data.translate(_LOWER)
        words = plain.split()
        matches = self.matches(f" {b' '.join(words).decode('latin-1')} ") if words else {}
        if not matches:
            return len(words), []
        spaces = np.cumsum([0, *(len(word) + 1 for word in words)]) + 1  # where each word starts in the line
        inside = np.concatenate([[False], np.frombuffer(plain, np.uint8) != 32, [False]])
        begins, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
        points = np.concatenate([[0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)])
        found: list[Place] = []
        taken: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for (i, start), (end, edits) in sorted(matches.items(), key=lambda item: (item[1][1], item[0])):
            if any(start < b and a < end for a, b in taken[i]) and edits:
                continue
            taken[i].append((start, end))
            first, last = int(np.searchsorted(spaces, start)), int(np.searchsorted(spaces, end)) - 1
            found.append(Place(i, first, last, int(points[begins[first]]), int(points[ends[last]]), edits))
        return len(words), sorted(found, key=lambda place: (place.first_word, place.notice))


def find_notices(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``n_words`` and ``places``, the license notices of every row's text in order.

    A place has the notice's ``label`` and ``words``, its ``first_word`` and ``last_word``
    (counted from 0), ``start`` and ``end`` in code points (exclusive), the ``edits`` and their
    complement ``score``, which is 1 for an exact notice.  NULL and empty texts have none.
    """
    parts = [("label", "string"), ("words", "string"), ("first_word", "bigint"), ("last_word", "bigint")]
    parts += [("start", "bigint"), ("end", "bigint"), ("edits", "int"), ("score", "double")]
    arrow = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64()}
    places_type = pa.list_(pa.struct([(name, arrow[kind]) for name, kind in parts]))

    def row(place: Place) -> dict:
        notice = notices[place.notice]
        values = (notice.label, notice.words, place.first_word, place.last_word, place.start, place.end, place.edits)
        return dict(zip((name for name, _ in parts), (*values, 1 - place.edits / len(notice.words)), strict=True))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NoticeSearch(notices)
        for batch in batches:
            found = [search.places(value.as_py() or "") for value in batch.column(text)]
            counts = pa.array([words for words, _ in found], pa.int64())
            places = pa.array([[row(place) for place in places] for _, places in found], places_type)
            yield pa.record_batch([batch.column(key), counts, places], [key, "n_words", "places"])

    kind = docs.schema[key].dataType.simpleString()
    struct = ",".join(f"{name}:{kind}" for name, kind in parts)
    return docs.select(key, text).mapInArrow(find, f"`{key}` {kind}, n_words bigint, places array<struct<{struct}>>")
