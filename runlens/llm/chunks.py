"""Encoding texts through a cache of their space-separated chunks.

Byte-level BPE encodes each match of a split pattern by itself, and a space
between two characters that are not white space always starts a new match.  So
a text may be cut at such spaces and each distinct chunk encoded once.
"""

from __future__ import annotations

import re
from collections.abc import Callable

#: Distinct chunks that an encoder remembers before it starts afresh; this bounds its memory.
CACHE_SIZE = 800_000

_PLAIN_SPACE = re.compile(r"(?<=\S) (?=\S)")


class ChunkEncoder:
    """Encode texts by ``encode``, a function from a chunk to the bytes of its ids."""

    def __init__(self, encode: Callable[[str], bytes], cache_size: int = CACHE_SIZE) -> None:
        self.encode = encode
        self.cache_size = cache_size
        self.known: dict[str, bytes] = {}

    def _chunk(self, chunk: str) -> bytes:
        """The ids of a chunk that follows a space."""
        found = self.known.get(chunk)
        if found is None:
            if len(self.known) >= self.cache_size:
                self.known.clear()
            found = self.known[chunk] = self.encode(" " + chunk)
        return found

    def __call__(self, text: str) -> bytes:
        head, *rest = text.split(" ")
        ids = list(map(self.known.get, rest))
        missing = [i for i, found in enumerate(ids) if found is None]
        if all(rest[i] and not rest[i][0].isspace() for i in missing):
            for i in missing:
                ids[i] = self._chunk(rest[i])
        else:  # a run of white space is split as a whole; chunks that start with some are never remembered
            head, *rest = _PLAIN_SPACE.split(text)
            ids = list(map(self._chunk, rest))
        return self.encode(head) + b"".join(ids)
