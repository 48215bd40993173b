"""Small document tables, made up for the tests, with the odd rows that real tables have."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, key string, mark string, family string"


def prose(seed: int, words: int) -> str:
    """Made-up words; equal seeds give equal texts."""
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdefghij", k=chosen.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def make_docs(spark):
    """Turn texts into documents 0, 1, ...; further columns have names that operators might use themselves."""

    def make(*texts, lang="en"):
        rows = [(i, text, lang, "k", "m", "f") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """NULL, empty and blank texts, one word, ties, repeated rows, odd white space and a very long text."""
    same = prose(1, 60)
    return [None, "", " \n\t ", "word", same, same, "a  b\n c \n\n d  ", "it's \x1c “q” ß 漢字", "so " * 5000, prose(2, 30_000)]
