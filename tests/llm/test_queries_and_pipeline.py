"""Operators and pipeline over whole folders of tables: empty ones, clashing columns, and what each stage does."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from runlens.llm import language, nearest_neighbours, packed_tokens, personal_data, queries, url_rules
from tests.llm.conftest import prose

FOLDER_QUERIES = (
    queries.select_by_quality,
    queries.token_file_digests,
    queries.byte_bpe_digests,
    queries.benchmark_passages,
    queries.page_verdicts,
    queries.document_languages,
    queries.document_personal_data,
    queries.near_duplicate_groups,
    queries.unrepeated_text_digests,
    queries.embedding_neighbours,
    queries.license_labels,
    corpus_pipeline.run,
)


def write_tables(spark, folder, documents, labels=(), benchmark=()):
    """The tables that the queries read; documents have columns with names that operators use themselves."""
    docs = spark.createDataFrame(documents, "doc_id long, text string, lang string, source string")
    clashes = ("p_acceptable", "expected_grade", "spans", "component_id", "kept", "ids", "_word")
    docs.select("*", *[F.lit(name).alias(name) for name in clashes]).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(benchmark), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "page_id long, url string").write.parquet(f"{folder}/pages.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")


@pytest.mark.parametrize("query", FOLDER_QUERIES, ids=lambda query: query.__name__)
def test_empty_tables(spark, tmp_path, query):
    write_tables(spark, str(tmp_path), [])
    assert query(spark, str(tmp_path)).isEmpty()


def test_every_stage_keeps_clean_documents_and_columns(spark, tmp_path):
    """The address is made up for the test."""
    chosen = {i: prose(i, 60 + i % 40) for i in range(300)}
    poor = {i: " ".join(f"{word.upper()}!!" for word in text.split()) for i, text in chosen.items() if i % 3 == 0}
    item = prose(900, 60)
    texts = chosen | poor | {400: chosen[1] + " end", 401: chosen[1], 402: f"{prose(5000, 30)} {item}", 403: None, 404: "ask ann@example.com"}
    labels = [(i, int(i not in poor), 0) for i in range(0, 200)]
    write_tables(spark, str(tmp_path), [(i, text, "en", "web") for i, text in texts.items()], labels, [(1, item)])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == columns
        assert docs.select("p_acceptable", "_word").distinct().collect() == [("p_acceptable", "_word")]
        kept[name] = {row["doc_id"]: row["text"] for row in docs.collect()}
    good = set(chosen) - set(poor)
    assert len(good - set(kept["quality"])) <= 4 and len(set(poor) & set(kept["quality"])) <= 4
    assert set(kept["quality"]) - set(kept["near duplicates"]) == {400, 401} & set(kept["quality"])
    assert set(kept["near duplicates"]) - set(kept["benchmark passages"]) == {402} & set(kept["near duplicates"])
    masked = kept["personal data"]
    assert set(masked) == set(kept["benchmark passages"])
    assert all(masked[i] == text for i, text in kept["benchmark passages"].items() if i != 404)
    assert 404 not in masked or masked[404] == "ask <email>"
    coded = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert {row["doc_id"]: row["text"] for row in coded} == {i: text or "" for i, text in masked.items()}


def test_columns_with_names_of_an_operators_own(spark):
    docs = spark.createDataFrame([(1, "some text 12", "en", "x")], "doc_id long, text string, lang_pred string, spans string")
    assert language.label_languages(docs, language.fit_languages(docs.withColumn("lang", F.lit("en")))).columns == ["doc_id", "lang_pred", "score"]
    assert personal_data.find_personal_data(docs, personal_data.fit_tagger(docs)).columns == ["doc_id", "base", "spans"]
    pages = spark.createDataFrame([(1, "http://a.com/", "h")], "page_id long, url string, host string")
    assert url_rules.judge_urls(pages, []).first()["host"] == "a.com"
    vectors = [(i, np.eye(3)[i % 3].tolist(), "s") for i in range(9)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, score string")
    assert nearest_neighbours.nearest_neighbours(table, F.col("vec_id") == 0).count() == 8


def test_personal_data_of_all_kinds_in_other_forms(spark):
    """All addresses and numbers are made up for the test."""
    random = np.random.default_rng(6)
    digits = lambda count: "".join(map(str, random.integers(0, 10, count)))

    def card():
        body = "4" + digits(14)
        return next(body + last for last in "0123456789" if personal_data._luhn(body + last))

    usual = {
        "email": lambda: f"{prose(int(random.integers(1e6)), 1)}@{prose(int(random.integers(1e6)), 1)}.org",
        "ip": lambda: ".".join(map(str, random.integers(10, 250, 4))),
        "card": card,
        "phone": lambda: f"+1 ({random.integers(200, 999)}) 555-{digits(4)}",
    }
    other = {
        "email": lambda value: value.replace("@", " @ "),
        "ip": lambda value: value.replace(".", "[.]"),
        "card": lambda value: ".".join(value[i : i + 4] for i in range(0, 16, 4)),
        "phone": lambda value: value.removeprefix("+1 "),
    }
    wrap = lambda value: f"{prose(int(random.integers(1e6)), 15)} {value} {prose(int(random.integers(1e6)), 15)}"
    fitted = [(i, wrap(usual[kind]())) for i, kind in enumerate([*usual] * 300)]
    tagger = personal_data.fit_tagger(spark.createDataFrame(fitted, "doc_id long, text string"))
    for kind in usual:
        unseen = spark.createDataFrame([(i, wrap(other[kind](usual[kind]()))) for i in range(100)], "doc_id long, text string")
        rows = personal_data.find_personal_data(unseen, tagger).collect()
        found = sum(any(span["kind"] == kind for span in row["spans"]) for row in rows)
        assert found >= 90, kind
