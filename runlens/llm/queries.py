"""The operators applied to a folder of tables, one Parquet dataset per table.

Each function takes ``(spark, folder)`` and works on all rows of its tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm import (
    byte_bpe,
    decontamination,
    language,
    license_notices,
    near_duplicates,
    nearest_neighbours,
    packed_tokens,
    personal_data,
    quality,
    repeated_passages,
    url_rules,
)
from runlens.session import new_scratch_path

END_OF_TEXT = 2

SITE_RULES = (
    url_rules.Rule("allow", "com/"),
    url_rules.Rule("block", "example.com/en/"),
    url_rules.Rule("allow", "www.example.com/en/"),
    url_rules.Rule("block", "net/es/"),
    url_rules.Rule("block", "net/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def select_by_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are likely to be of the good grade, with their expected grade and that chance."""
    docs = _table(spark, folder, "documents")
    rated = quality.rated_documents(docs, _table(spark, folder, "labels"))
    model = quality.fit_grades(rated, grades=3)
    graded = quality.grade_documents(docs.select("doc_id", "text"), model, acceptable=quality.GOOD)
    return graded.where(F.col("p_acceptable") >= 0.5).drop("text")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token file and read it back: where each one's ids start, their number and checksum."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as lines:
        tokenizer = lines.read()
    target = new_scratch_path(spark, "tokens")
    packed_tokens.write_tokens(_table(spark, folder, "documents"), target, tokenizer, end_id=END_OF_TEXT)
    return packed_tokens.token_digests(packed_tokens.read_blocks(spark, target))


def byte_bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of ids of every document, and digests of the ids and of the bytes they decode to."""
    coded = byte_bpe.encode_and_decode(_table(spark, folder, "documents"), byte_bpe.vocabulary_path())
    return coded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain at least half of a benchmark item, with the items."""
    return decontamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL: site rules first, then patterns of spam, advertisements and tracking."""
    return url_rules.judge_urls(_table(spark, folder, "pages"), [*SITE_RULES, *url_rules.SPAM_PATTERNS])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the documents, chosen by their id, is kept out of the fit."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit_languages(docs.where(~held_out))
    return language.label_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def _joined(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number_of(kind: str) -> Column:
    return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what patterns find, and all spans."""
    docs = _table(spark, folder, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit_tagger(docs))
    counts = [_number_of(kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined("base"), 256).alias("base_sha256"), _joined("spans").alias("spans"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document is in, and whether it is the one to keep."""
    groups = near_duplicates.group_near_duplicates(_table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def unrepeated_text_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in repeated passages, and a digest of the text without them."""
    cleaned = repeated_passages.remove_repeats(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document: places and labels of the four most common exact ones, and all labels."""
    common = F.array(*[F.lit(notice.words) for notice in license_notices.NOTICES[:4]])
    exact = F.filter("places", lambda place: (place["edits"] == 0) & F.array_contains(common, place["words"]))
    found = license_notices.find_notices(_table(spark, folder, "documents")).withColumn("exact", exact)

    def labels(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda place: place["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("exact").cast("long").alias("n_base"),
        F.array_min(F.transform("exact", lambda place: place["first_word"])).alias("first_word"),
        F.array_max(F.transform("exact", lambda place: place["first_word"])).alias("last_word"),
        labels("exact").alias("base_labels"),
        labels("places").alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda place: place["score"])), F.lit(0.0)).alias("score"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
