"""Operators on whole texts against brute-force versions, exact round trips and library results."""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from runlens.llm import byte_bpe, decontamination, near_duplicates, packed_tokens, repeated_passages
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def without_repeats(texts, window):
    words = [WORD.findall(text or "") for text in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    kept = []
    for w in words:
        gone = {i + j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(window)}
        kept.append(" ".join(word for i, word in enumerate(w) if i not in gone))
    return kept


@pytest.mark.parametrize("subtree_places", [1, 50_000])
def test_repeated_passages_equal_brute_force(make_docs, odd_texts, subtree_places):
    shared = prose(3, 50)
    texts = [*odd_texts, f"{prose(4, 20)} {shared} {prose(5, 9)}", f"{shared} {prose(6, 40)}", f"{shared[5:]} end"]
    rows = repeated_passages.remove_repeats(make_docs(*texts), window=35, subtree_places=subtree_places).collect()
    assert [row["kept"] for row in sorted(rows)] == without_repeats(texts, 35)
    assert all(row["n_words"] - row["n_removed"] == len(WORD.findall(row["kept"])) for row in rows)


@pytest.mark.parametrize("subtree_places", [1, 2, 4, 9, 30])
def test_common_prefixes_are_lengthened_in_steps(make_docs, subtree_places):
    chosen = random.Random(subtree_places)
    # passages of 9, 18 and 40 words, put together in many ways, so that few prefixes are rare at first
    parts = [prose(seed, size) for size in (9, 18, 40) for seed in range(size, size + 3)]
    texts = [" ".join(chosen.choices(parts, k=chosen.randint(1, 9))) for _ in range(40)]
    rows = repeated_passages.remove_repeats(make_docs(*texts), window=35, subtree_places=subtree_places).collect()
    assert [row["kept"] for row in sorted(rows)] == without_repeats(texts, 35)


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [4, 1024])
def test_near_duplicate_groups_equal_all_pairs(make_docs, odd_texts, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", block)
    base = prose(7, 120).split()
    copies = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in range(0, 120, 11)]
    texts = [*odd_texts, *copies, " ".join(base[:90]), prose(8, 100).upper(), prose(8, 100), "WORD"]
    sets = [shingles(text) for text in texts]
    group = list(range(len(texts)))
    for i, j in combinations(group[:], 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    rows = sorted(near_duplicates.group_near_duplicates(make_docs(*texts)).collect())
    assert [(row["n_shingles"], row["component_id"]) for row in rows] == [(len(s), g) for s, g in zip(sets, group, strict=True)]


def at_similarity(percent, seed, size=400):
    """Two made-up texts whose shingle sets are just as similar as asked for, or hardly more."""
    shared = size * percent // 100
    while 100 * shared < percent * (2 * size - shared):
        shared += 1
    tail = size - shared
    base = prose(seed, size + 4).split()
    return " ".join(base), " ".join([*base[: shared + 4], *prose(seed + 100_000, tail).split()])


@pytest.mark.parametrize("percent", [50, 80, 85])
@pytest.mark.parametrize("exact", [False, True])
def test_no_borderline_pair_is_missed(make_docs, percent, exact):
    pairs = [at_similarity(percent, seed) for seed in range(100)]
    sets = [[shingles(text) for text in pair] for pair in pairs]
    assert all(percent <= 100 * len(a & b) / len(a | b) < percent + 1 for a, b in sets)
    rows = near_duplicates.group_near_duplicates(make_docs(*[t for pair in pairs for t in pair]), percent=percent, exact=exact)
    assert all(row["component_id"] == row["doc_id"] // 2 * 2 for row in rows.collect())


def test_bands_keep_to_the_chance_of_a_miss():
    for percent in range(12, 101):
        bands, rows = near_duplicates.band_plan(percent)
        assert bands * rows <= near_duplicates.MINIMA
        assert (1 - (percent / 100) ** rows) ** bands <= near_duplicates.MISSED


def test_byte_bpe_equals_tiktoken_and_decodes(make_docs, odd_texts):
    import tiktoken

    ranks = byte_bpe.read_ranks(byte_bpe.vocabulary_path())
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = sorted(byte_bpe.encode_and_decode(make_docs(*odd_texts), byte_bpe.vocabulary_path()).collect())
    for text, row in zip(odd_texts, rows, strict=True):
        assert np.frombuffer(row["ids"], "<u4").tolist() == plain.encode_ordinary(text or "")
        assert row["decoded"].decode() == (text or "")


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 31])
def test_packing_is_exact_at_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 101).astype(np.uint32)
    packed = packed_tokens.pack(ids, bits)
    assert len(packed) == -(-101 * bits // 8)
    assert packed_tokens.unpack(packed, bits, 13, 50).tolist() == ids[13:63].tolist()


def test_token_file_equals_the_tokenizer(spark, make_docs, odd_texts, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packed_tokens, "BLOCK_IDS", 100)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as lines:
        text_of_tokenizer = lines.read()
    tokenizer = Tokenizer.from_str(text_of_tokenizer)
    packed_tokens.write_tokens(make_docs(*odd_texts), str(tmp_path / "tokens"), text_of_tokenizer, end_id=2)
    blocks = packed_tokens.read_blocks(spark, str(tmp_path / "tokens"))
    start = 0
    for i, (text, row) in enumerate(zip(odd_texts, sorted(packed_tokens.token_digests(blocks).collect()), strict=True)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(row) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert packed_tokens.read_document(blocks, 3) == [*tokenizer.encode("word").ids, 2]


def test_benchmark_passages_are_found_in_any_order(spark, make_docs, odd_texts):
    item = prose(9, 40).split()
    moved = " ".join([*item[20:], "between", *item[:20]])
    texts = [*odd_texts, f"{prose(10, 30)} {moved} {prose(11, 9)}", " ".join(item[:12]), " ".join(item).upper()]
    items = [(1, " ".join(item)), (2, None), (3, "short one"), (4, prose(12, 40))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (10, 1_000_000):  # in several blocks, and in one
        rows = decontamination.find_contamination(make_docs(*texts), benchmark, block_characters=size).collect()
        found = defaultdict(set)
        for row in rows:
            found[row["item_id"]].add((row["doc_id"], row["covered"]))
        assert found == {1: {(len(odd_texts), 40), (len(odd_texts) + 2, 40)}}


def test_tiling_marks_the_longest_passages_first_and_never_twice():
    item = np.array([1, 2, 3, 4, 5, 6, 7, 8], np.uint64)
    document = np.array([3, 4, 5, 6, 7, 9, 1, 2, 3, 9, 1, 2, 3], np.uint64)
    assert decontamination.tile(item, document, 2) == 7
    assert decontamination.tile(item, document, 6) == 0


def slow_tiles(item, document, shortest):
    """Mark the longest common free passage again and again, trying every pair of places."""
    free = [[True] * len(item), [True] * len(document)]
    for length in range(min(len(item), len(document)), shortest - 1, -1):
        for i in range(len(item) - length + 1):
            for j in range(len(document) - length + 1):
                if all(free[0][i : i + length]) and all(free[1][j : j + length]) and item[i : i + length] == document[j : j + length]:
                    free[0][i : i + length] = free[1][j : j + length] = [False] * length
    return free[0].count(False)


def test_tiling_equals_trying_all_places_and_is_quick_on_long_texts():
    random = np.random.default_rng(5)
    for _ in range(300):
        item, document = (random.integers(0, 4, random.integers(1, 25)).astype(np.uint64) for _ in range(2))
        assert decontamination.tile(item, document, 3) == slow_tiles(item.tolist(), document.tolist(), 3)
    item = random.integers(0, 1 << 60, 20_000).astype(np.uint64)
    document = item.copy()
    document[np.cumsum(np.arange(5, 195))] = 0
    start = time.monotonic()
    assert decontamination.tile(item, document, 5) == 20_000 - 190
    assert time.monotonic() - start < 30


def test_empty_tables(make_docs, spark):
    none = make_docs("x").limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert repeated_passages.remove_repeats(none).isEmpty()
    assert near_duplicates.group_near_duplicates(none).isEmpty()
    assert byte_bpe.encode_and_decode(none, byte_bpe.vocabulary_path()).isEmpty()
    assert decontamination.find_contamination(make_docs("some words"), benchmark).isEmpty()
