"""License notices against a plain search for their words, and misspelt ones."""

from __future__ import annotations

import random
import re

from runlens.llm import license_notices, queries
from runlens.llm.license_notices import NOTICES, NoticeSearch
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def exact_places(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    parts = [(i, notice.words.split()) for i, notice in enumerate(NOTICES)]
    return len(words), {(i, at) for i, own in parts for at in range(len(words)) if words[at : at + len(own)] == own}


def edited(words, edits, seed):
    """``words`` with so many letters changed, left out or added, all inside of words."""
    chosen, letters = random.Random(seed), list(words)
    inner = [i for i in range(1, len(words) - 1) if " " not in words[i - 1 : i + 2]]
    for i in sorted(chosen.sample(inner, edits), reverse=True):
        letters[i : i + 1] = chosen.choice([["q"], [], ["q", letters[i]]])
    return "".join(letters)


def test_exact_notices_equal_a_plain_search():
    search = NoticeSearch(NOTICES)
    pieces = ["MIT", "license", "License,", "apache", "cc", "by", "by-nc", "GNU", "general public", "é", "x", "\n", "permit", "gnu general public license"]
    for seed in range(2000):
        text = random.Random(seed).choice([" ", "-", "  "]).join(random.Random(seed).choices(pieces, k=25))
        count, places = search.places(text)
        assert (count, {(p.notice, p.first_word) for p in places if not p.edits}) == exact_places(text), text


def test_every_notice_is_found_with_all_the_edits_it_allows():
    search = NoticeSearch(NOTICES)
    for i, notice in enumerate(NOTICES):
        for seed in range(60):
            edits = seed % (notice.edits + 1)
            before, after = prose(seed, 30), prose(seed + 900, 30)
            text = f"{before}\n\n{edited(notice.words, edits, seed).title()}. {after}"
            own = [place for place in search.places(text)[1] if place.notice == i]
            assert len(own) == 1 and own[0].edits <= edits
            assert (own[0].first_word, own[0].start) == (30, len(before) + 2)
            assert own[0].end == len(text) - len(after) - 2
    assert not search.places("limit licensed cc bye " + prose(1, 5000))[1]


def test_spans_count_code_points():
    text = "漢字 é — „MIT Lícense“ and MIT  Licence"
    found = NoticeSearch(NOTICES).places(text)[1]
    assert [text[place.start : place.end] for place in found if NOTICES[place.notice].label == "mit"][-1] == "MIT  Licence"


def test_labels_of_odd_documents(spark, make_docs, odd_texts, tmp_path):
    texts = [*odd_texts, "Released under the MIT License. mit license", "Licensed under CC BY-NC 4.0.", "the apache licence"]
    make_docs(*texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(queries.license_labels(spark, str(tmp_path)).collect())
    assert [row["n_words"] for row in rows] == [exact_places(text)[0] for text in texts]
    assert all(tuple(row)[2:] == (0, None, None, "", "", 0.0) for row in rows[: len(odd_texts)])
    assert tuple(rows[-3])[2:] == (2, 3, 5, "mit", "mit", 1.0)
    assert tuple(rows[-2])[2:] == (1, 2, 2, "cc-by", "cc-by,cc-by-nc", 1.0)
    assert tuple(rows[-1])[2:7] == (0, None, None, "", "apache") and 0.9 < rows[-1]["score"] < 1
    assert license_notices.find_notices(make_docs("x").limit(0)).isEmpty()
