"""Prepare a document table for language-model training, stage by stage.

Each stage takes ``(spark, docs, folder)``, works on all that the stage before it kept
and is written to shared storage before the next one starts.  ``folder`` holds the
labels and the benchmark.  All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm import byte_bpe, decontamination, near_duplicates, personal_data, quality
from runlens.llm.key_filter import rows_not_among
from runlens.session import new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely harmful or poor than good; the fit uses the labelled ones among ``docs``."""
    rated = quality.rated_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.select_documents(docs, quality.fit_grades(rated, grades=3), acceptable=quality.GOOD)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    groups = near_duplicates.group_near_duplicates(docs, percent=80)
    return rows_not_among(docs, groups.where("doc_id != component_id").select("doc_id").checkpoint(), "doc_id")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    found = decontamination.find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return rows_not_among(docs, found.select("doc_id").distinct().checkpoint(), "doc_id")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind of personal data in place of each piece of it."""
    return personal_data.mask_documents(docs, personal_data.fit_tagger(docs))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    coded = byte_bpe.encode_and_decode(docs, byte_bpe.vocabulary_path())
    ids = coded.withColumn("text", F.decode("decoded", "UTF-8"))
    return ids.select("doc_id", "text", "ids", (F.length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        target = new_scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
