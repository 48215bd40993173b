"""Learned operators by held-out accuracy, and searches against exact ones."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from runlens.llm import components, key_filter, language, nearest_neighbours, personal_data, quality, url_rules
from tests.llm.conftest import prose


def test_grades_on_held_out_documents(spark, odd_texts):
    chosen, rows = random.Random(0), []
    for i in range(600):
        words, grade = prose(i, chosen.randint(20, 200)).split(), i % 3
        if grade == quality.HARMFUL:
            words[::15] = ["nasty"] * len(words[::15])
        if grade == quality.POOR:
            words = [f"{word.upper()}!!" for word in words]
        rows.append((i, " ".join(words), grade))
    rows += [(1000 + i, text, None) for i, text in enumerate(odd_texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.fit_grades(docs.where("doc_id < 300"), grades=3)
    assert (np.diff(model.thresholds) > 0).all()
    graded = quality.grade_documents(docs.withColumn("p_acceptable", F.lit("clash")), model, acceptable=quality.GOOD)
    assert graded.count() == len(rows)
    right = graded.where("doc_id between 300 and 999").where("(p_acceptable >= 0.5) = (grade = 2)").count()
    assert right >= 290
    assert not quality.fit_grades(docs.limit(0), grades=3).weights.any()


def test_languages_of_held_out_and_mixed_texts(spark):
    words = {"en": "the of and that with this".split(), "fr": "le des que pour dans une".split(), "de": "der die und nicht auf ein".split()}
    rows = []
    for i in range(240):
        name = list(words)[i % 3]
        rows.append((i, " ".join(random.Random(i).choices(words[name], k=30)) + ".", name))
    odd = [(900, None, "en"), (901, "", None), (902, "12 34 !!", "fr"), (903, "the " * 20_000, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id < 120"))
    found = {row["doc_id"]: row for row in language.label_languages(docs, model).collect()}
    assert all(found[i]["lang_pred"] == name for i, _, name in rows)
    assert [found[i]["lang_pred"] for i in (900, 901, 902, 903)] == ["und", "und", "und", "en"]
    assert all(0 <= row["score"] <= 1 for row in found.values())
    nothing = language.fit_languages(docs.limit(0))
    assert {row["lang_pred"] for row in language.label_languages(docs, nothing).collect()} == {"und"}


def test_languages_change_within_a_text(spark):
    words = {"en": "the of and that with this".split(), "fr": "le des que pour dans une".split(), "de": "der die und nicht auf ein".split()}
    chosen, rows = random.Random(9), []
    for i in range(240):
        name = list(words)[i % 3]
        rows.append((i, " ".join(chosen.choices(words[name], k=30)) + ".", name))
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed, truth = [], []
    for i in range(60):
        parts = [(chosen.choice(list(words)), chosen.randint(4, 12)) for _ in range(5)]
        mixed.append((i, " ".join(word for name, size in parts for word in chosen.choices(words[name], k=size)), None))
        truth.append([name for name, size in parts for _ in range(size)])
    table = spark.createDataFrame([*mixed, (90, None, "passages"), (91, " ", None)], "doc_id long, text string, passages string")
    found = {row["doc_id"]: row["passages"] for row in language.label_passages(table, model).collect()}
    right = total = 0
    for i, own in enumerate(truth):
        labels = [part["lang"] for part in found[i] for _ in range(part["first_word"], part["last_word"] + 1)]
        assert len(labels) == len(own) and all(a["lang"] != b["lang"] for a, b in zip(found[i], found[i][1:]))
        right, total = right + sum(a == b for a, b in zip(labels, own, strict=True)), total + len(own)
    assert right >= 0.97 * total
    assert found[90] == found[91] == []


def test_patterns_of_personal_data():
    """The addresses and numbers are made up for the test."""
    text = "a@b.co x@y@z.example.com 1.2.3.4.5.6.7.8 300.1.1.1 4111 1111 1111 1111 4111111111111112 +1 (201) 555-0123 +12"
    found = [(kind, text[start:end]) for kind, start, end in personal_data.pattern_spans(text)]
    assert found == [
        ("email", "a@b.co"),
        ("email", "y@z.example.com"),
        ("ip", "1.2.3.4"),
        ("ip", "5.6.7.8"),
        ("phone", "+1 (201) 555-0123"),
    ]
    card = "pay 4111-1111 1111-1111, or call"
    assert personal_data.pattern_spans(card) == [("card", 4, 23)]
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for seed in range(3000):
        mixed = "".join(random.Random(seed).choices("ab1.@ -", k=30))
        own = [(start, end) for kind, start, end in personal_data.pattern_spans(mixed) if kind == "email"]
        assert own == [match.span() for match in email.finditer(mixed)], mixed


def test_tagger_adds_numbers_in_other_forms(spark, odd_texts):
    """The phone numbers are made up for the test."""
    chosen = random.Random(1)
    number = lambda: f"({chosen.randint(200, 999)}) 555-{chosen.randint(1000, 9999)}"
    texts = [f"{prose(i, 20)} +1 {number()} {prose(i + 900, 20)} {chosen.randint(1, 99)} {prose(i + 5000, 9)}" for i in range(400)]
    unseen = [f"{prose(i, 12)} {number()} {prose(i + 77, 12)}" for i in range(10_000, 10_040)]
    docs = spark.createDataFrame(list(enumerate([*texts, *unseen, *odd_texts])), "doc_id long, text string")
    tagger = personal_data.fit_tagger(docs.where("doc_id < 400"))
    rows = sorted(personal_data.find_personal_data(docs, tagger).collect())
    assert all(len(row["base"]) == 1 for row in rows[:400])
    assert sum(len(row["spans"]) == 1 for row in rows[400:440]) >= 32
    assert not any(row["spans"] for row in rows[440:])
    masked = {row["doc_id"]: row["text"] for row in personal_data.mask_documents(docs, tagger).collect()}
    assert "<phone>" in masked[0] and "555" not in masked[0] and masked[440] is None


def test_url_rules_go_by_site_then_pattern(spark):
    urls = ["https://A.Example.com/en/x?q#f", "http://www.example.com/en/", "x://example.com", "ftp://notexample.com/en/", None, "nohost", "http://b.org/ads/1", "http://b.org/x/ads"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [url_rules.Rule("allow", "com/"), url_rules.Rule("block", "example.com/en/"), url_rules.Rule("allow", "www.example.com/en/"), url_rules.Rule("block", "*/ads/*", wildcard=True)]
    found = [tuple(row)[1:5] for row in sorted(url_rules.judge_urls(pages, rules).collect(), key=lambda row: row["page_id"])]
    assert found == [
        ("a.example.com", "/en/x", "example.com/en/", "block"),
        ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("example.com", "", None, "allow"),
        ("notexample.com", "/en/", "com/", "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("b.org", "/ads/1", None, "block"),
        ("b.org", "/x/ads", None, "allow"),
    ]


def test_thousands_of_url_rules_equal_trying_all(spark):
    chosen = random.Random(3)
    name = lambda: "".join(chosen.choices("abc", k=chosen.randint(1, 4)))
    rules = [url_rules.Rule(chosen.choice(["allow", "block"]), f"{name()}.{name()}/{name()}") for _ in range(1500)]
    rules += [url_rules.Rule("block", f"*{name()}{chosen.choice('./-')}{name()}/*", wildcard=True) for _ in range(1500)]
    rules = list({rule.pattern: rule for rule in rules}.values())
    urls = [f"http://{name()}.{name()}.{name()}/{name()}/{name()}?{name()}" for _ in range(1500)]
    pages = spark.createDataFrame([(i, url, "r") for i, url in enumerate([*urls, None, ""])], "page_id long, url string, rule string")
    found = {row["page_id"]: (row["verdict"], row["rule"] or row["pattern"]) for row in url_rules.judge_urls(pages, rules).collect()}
    expressions = [(rule, rule.expression()) for rule in sorted(rules, key=url_rules.Rule.order)]
    for i, url in enumerate(urls):
        site = "".join(url_rules.host_and_path(url))
        fits = (rule for rule, expression in expressions if (expression.search(site) if rule.wildcard else expression.match(site)))
        first = next(fits, None)
        assert found[i] == ((first.verdict, first.pattern) if first else ("allow", None)), url
    assert sum(pattern is not None for _, pattern in found.values()) > 300


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 200), (None, 1)]
    rows = components.connected_components(spark.createDataFrame(edges, "x long, y long")).collect()
    assert {row["node"]: row["component"] for row in rows} == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)}


def test_neighbours_equal_exact_search(spark, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "SHARD_VECTORS", 300)
    random_numbers = np.random.default_rng(0)
    vectors = random_numbers.normal(size=(900, 12)).astype(np.float32)
    vectors[:200] = vectors[0]  # one very common vector
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    rows += [(1000, None), (1020, [0.0] * 12), (1040, [float("nan")] * 12), (1060, [None] * 12), (1080, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect()
    exact, hits = vectors.astype(float), 0
    for query in range(0, 900, 20):
        scores = exact @ exact[query]
        own = sorted((row["rank"], row["vec_id"], row["score"]) for row in found if row["query_id"] == query)
        assert [rank for rank, _, _ in own] == list(range(1, 21))
        assert np.allclose([score for _, _, score in own], [scores[i] for _, i, _ in own])
        best = [i for i in np.lexsort([np.arange(900), -scores.round(9)]) if i != query][:20]
        hits += len(set(best) & {i for _, i, _ in own})
    assert hits >= 0.9 * 45 * 20
    assert {row["query_id"] for row in found} == set(range(0, 900, 20))


def test_long_numbers_are_no_addresses():
    """The address-like texts are made up for the test."""
    zeros = "0" * 5000
    assert personal_data.pattern_spans(f"{zeros}1.2.3.4") == [("ip", 0, 5007)]
    assert not [span for span in personal_data.pattern_spans(f"{'7' * 5000}.2.3.4") if span[0] == "ip"]


def test_joins_through_the_key_filter(spark, monkeypatch):
    monkeypatch.setattr(key_filter, "WORDS", 2)  # so few bits that many keys share one
    rows = spark.createDataFrame([(i % 300 if i % 7 else None, i, "w") for i in range(600)], "id long, n long, _word string")
    keys = spark.createDataFrame([(i,) for i in range(0, 300, 30)], "id long")
    among = {row["n"] for row in key_filter.rows_among(rows, keys, "id").collect()}
    others = key_filter.rows_not_among(rows, keys, "id")
    assert among == {i for i in range(600) if i % 7 and i % 30 == 0}
    assert others.columns == rows.columns
    assert sorted(row["n"] for row in others.collect()) == sorted(set(range(600)) - among)
    assert key_filter.rows_not_among(rows, keys.limit(0), "id").count() == 600
