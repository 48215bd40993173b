"""Byte-level BPE encoding and decoding through a sentencepiece model made from a vocabulary.

A ranked byte vocabulary is written out as a sentencepiece BPE model: each
byte stands as one character, each token as a piece scored by its negative
rank, and normalisation is the identity.  Merging the best-scored neighbours is
then the same as merging those of the lowest rank.  Decoding maps ids back to
the bytes of their tokens.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from runlens.llm.chunks import ChunkEncoder
from runlens.llm.words import slices

#: How texts are split before BPE merges within each match.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_FIRST_CHARACTER = 0x100
_TO_CHARACTER = {byte: chr(_FIRST_CHARACTER + byte) for byte in range(256)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _number(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _message(field: int, content: bytes) -> bytes:
    return _number(field << 3 | 2) + _number(len(content)) + content


def _integer(field: int, value: int) -> bytes:
    return _number(field << 3) + _number(value)


def _piece(text: str, score: float, kind: int) -> bytes:
    scored = _message(1, text.encode()) + _number(2 << 3 | 5) + struct.pack("<f", score)
    return _message(1, scored + _integer(3, kind))


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """Write a ranked byte vocabulary as a sentencepiece BPE model (protocol buffer fields).

    Ids are the ranks, which must run from 0 without gaps; the unknown piece that
    the format asks for follows them and is never produced.
    """
    ordered = sorted(ranks, key=ranks.__getitem__)
    if [ranks[token] for token in ordered] != list(range(len(ordered))):
        raise ValueError("ranks must run from 0 without gaps")
    normal, unknown, bpe = 1, 2, 2
    pieces = [
        _piece(token.decode("latin-1").translate(_TO_CHARACTER), -float(rank), normal)
        for rank, token in enumerate(ordered)
    ]
    trainer = _message(2, _integer(3, bpe) + _integer(40, len(ordered)))
    untouched = b"".join(_integer(field, 0) for field in (3, 4, 5))  # no dummy prefix, no white-space changes
    normaliser = _message(3, _message(1, b"identity") + untouched)
    return b"".join([*pieces, _piece("<unk>", 0.0, unknown), trainer, normaliser])


class ByteBpe:
    """Encoder and decoder of one vocabulary, for use inside a task."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        import regex
        import sentencepiece

        self.ranks = ranks
        self.tokens = sorted(ranks, key=ranks.__getitem__)
        self.split = regex.compile(pattern).findall
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(ranks))
        self.encode = ChunkEncoder(self._encode_chunk)

    def _encode_chunk(self, chunk: str) -> bytes:
        ids: list[int] = []
        for match in self.split(chunk):
            raw = match.encode()
            whole = self.ranks.get(raw)  # a token of the vocabulary is never split
            if whole is None:
                ids += self.model.encode(raw.decode("latin-1").translate(_TO_CHARACTER))
            else:
                ids.append(whole)
        return np.array(ids, "<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        """The bytes that little-endian unsigned 32-bit ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_and_decode(
    docs: DataFrame, ranks_path: str, *, key: str = "doc_id", text: str = "text", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode every text and decode its ids again.

    Returns ``key``, ``ids`` (little-endian unsigned 32-bit integers) and
    ``decoded`` (bytes) for each row of ``docs``; other columns play no part.  NULL
    and empty texts have no ids.  Repeated rows are encoded each by itself.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(ranks.value, pattern)
        for batch in slices(batches, text):
            ids = [bpe.encode(value or "") for value in batch.column(text).to_pylist()]
            decoded = [bpe.decode(value) for value in ids]
            yield pa.record_batch(
                [batch.column(key), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())],
                [key, "ids", "decoded"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(encode, f"`{key}` {kind}, ids binary, decoded binary")


def vocabulary_path(folder: str | None = None) -> str:
    """The ranked byte vocabulary in a folder of tokenizers, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

