"""Token-id files: ids of fixed bit width in blocks that can be read at random.

A token file is a Parquet folder with one row per block.  A block holds the ids
of whole documents, in ascending order of their key, each id in the fewest bits
that hold the vocabulary (least significant bit first).  Beside the packed bytes
it has the keys of its documents and where each one's ids begin, so a reader can
fetch one document from one block, or unpack a whole block with numpy.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.llm.chunks import ChunkEncoder

#: A block is closed once it holds so many ids; one longer document is a block of its own.
BLOCK_IDS = 1 << 18

_WORD = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?|#$%&*]*)")

BLOCK_SCHEMA = (
    "shard int, block int, bits int, n_ids long, keys array<bigint>, offsets array<bigint>, packed binary"
)


def bit_width(vocabulary_size: int) -> int:
    """The fewest bits that hold every id below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids of ``bits`` bits each, without gaps."""
    if bits == 16:
        return ids.astype("<u2").tobytes()
    spread = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(spread[:, :bits], bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, first: int, count: int) -> np.ndarray:
    """Ids ``first`` to ``first + count`` of packed bytes, reading only the bytes that hold them."""
    start, stop = first * bits, (first + count) * bits
    part = np.frombuffer(packed, np.uint8)[start // 8 : -(-stop // 8)]
    if bits == 16:
        return part.view("<u2").astype(np.uint32)
    flat = np.unpackbits(part, bitorder="little")[start % 8 :][: count * bits]
    wide = np.zeros((count, 32), np.uint8)
    wide[:, :bits] = flat.reshape(count, bits)
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


@lru_cache(maxsize=1)  # a worker's next tasks go on with the chunks that it knows
def byte_level_encoder(tokenizer_json: str) -> tuple[ChunkEncoder, int]:
    """An encoder by the tokenizers library, and its vocabulary's size.

    It takes byte-level BPE without a normaliser.  Special tokens written in a text
    are ordinary text.
    """
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    tokenizer = Tokenizer.from_str(tokenizer_json)
    if tokenizer.normalizer is not None or not isinstance(tokenizer.pre_tokenizer, ByteLevel):
        raise ValueError("token files need a byte-level BPE tokenizer without a normaliser")
    split, merge = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize
    alphabet = set(ByteLevel.alphabet())  # a character for each byte: its own one if printable, else the next free one
    free = iter(sorted(alphabet - set(map(chr, range(256)))))
    to_character = {byte: chr(byte) if chr(byte) in alphabet else next(free) for byte in range(256)}

    def encode(chunk: str) -> bytes:
        word = _WORD.fullmatch(chunk)
        if word:  # most chunks are one word and some marks, which need no splitting by pattern
            parts = [part.encode().decode("latin-1").translate(to_character) for part in word.groups() if part]
        else:
            parts = [part for part, _ in split(chunk)]
        return array("I", [token.id for part in parts for token in merge(part)]).tobytes()

    return ChunkEncoder(encode), tokenizer.get_vocab_size()


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_json: str, *, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode every text, append ``end_id`` and write a token file to a new ``folder``.

    NULL and empty texts consist of the end id alone.  Rows with equal keys are
    written one after the other.  Rows are spread by key range, so the blocks of
    the shards, taken in order, hold all documents in ascending order of key.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, size = byte_level_encoder(shared.value)
        bits, end = bit_width(max(size, end_id + 1)), np.array([end_id], "<u4").tobytes()
        shard, block = TaskContext.get().partitionId(), 0
        keys: list[int] = []
        parts: list[bytes] = []
        held = 0

        def close() -> pa.RecordBatch:
            lengths = np.array([len(part) // 4 for part in parts], np.int64)
            row = {
                "shard": shard,
                "block": block,
                "bits": bits,
                "n_ids": int(lengths.sum()),
                "keys": keys,
                "offsets": (np.cumsum(lengths) - lengths).tolist(),
                "packed": pack(np.frombuffer(b"".join(parts), "<u4"), bits),
            }
            return pa.RecordBatch.from_pylist([row], schema=_ARROW)

        for batch in batches:
            for number, value in zip(batch.column(key), batch.column(text), strict=True):
                keys.append(number.as_py())
                parts.append(encoder(value.as_py() or "") + end)
                held += len(parts[-1]) // 4
                if held >= BLOCK_IDS:
                    yield close()
                    keys, parts, held, block = [], [], 0, block + 1
        if parts:
            yield close()

    rows = docs.select(F.col(key).cast("bigint").alias(key), text)
    ordered = rows.repartitionByRange(key).sortWithinPartitions(key)
    ordered.mapInArrow(encode, BLOCK_SCHEMA).write.parquet(folder)


_ARROW = pa.schema(
    [
        ("shard", pa.int32()),
        ("block", pa.int32()),
        ("bits", pa.int32()),
        ("n_ids", pa.int64()),
        ("keys", pa.list_(pa.int64())),
        ("offsets", pa.list_(pa.int64())),
        ("packed", pa.binary()),
    ]
)


def read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks of a token file, each with ``start``: the number of ids in all blocks before it.

    Sums run within each shard first, then over one row per shard.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(folder)
    sizes = blocks.select("shard", "block", "n_ids")
    shards = sizes.groupBy("shard").agg(F.sum("n_ids").alias("_ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("_ids").over(before), F.lit(0)).alias("_shard_start"))
    within = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "block", F.coalesce(F.sum("n_ids").over(within), F.lit(0)).alias("_start"))
    starts = starts.join(shards, "shard").select(
        "shard", "block", (F.col("_shard_start") + F.col("_start")).alias("start")
    )
    return blocks.join(starts, ["shard", "block"])


def token_digests(blocks: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document of a token file: ``key``, ``start``, ``n_tokens`` and ``ids_crc32``.

    The checksum is over the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ids = unpack(block["packed"], block["bits"], 0, block["n_ids"]).astype("<u4")
                bounds = [*block["offsets"], block["n_ids"]]
                spans = list(zip(bounds[:-1], bounds[1:], strict=True))
                yield pa.record_batch(
                    [
                        pa.array(block["keys"], pa.int64()),
                        pa.array([block["start"] + a for a, _ in spans], pa.int64()),
                        pa.array([b - a for a, b in spans], pa.int64()),
                        pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in spans], pa.int64()),
                    ],
                    [key, "start", "n_tokens", "ids_crc32"],
                )

    schema = f"`{key}` bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    columns = ("bits", "n_ids", "keys", "offsets", "packed", "start")
    return blocks.select(*columns).mapInArrow(read, schema)


def read_document(blocks: DataFrame, document: int) -> list[int]:
    """The ids of one document: a single block is fetched, and only its own bytes are unpacked."""
    row = blocks.where(F.array_contains("keys", document)).select("bits", "n_ids", "keys", "offsets", "packed").first()
    if row is None:
        raise KeyError(document)
    at = row["keys"].index(document)
    stop = [*row["offsets"], row["n_ids"]][at + 1]
    return unpack(row["packed"], row["bits"], row["offsets"][at], stop - row["offsets"][at]).tolist()
