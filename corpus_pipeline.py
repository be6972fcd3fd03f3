"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the folder of
the tables, and works on all documents that the stage before it kept.  All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import decontamination, language_id, packing, personal_data, simhash
from reelhouse.session import Scratch
from reelhouse.sources.catalogue import read_table


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and those in none of the languages that ``docs`` names; without names, only the former."""
    return docs.where(language_id.in_known_language(F.col("text"), language_id.fit(docs, F.lit(True))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return decontamination.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and bring the length up to date."""
    return personal_data.redacted(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents' tokens in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", drop_unknown_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``; each stage's result is stored before the next reads it."""
    docs, scratch = read_table(spark, sf_dir, "documents"), Scratch(spark, "pipeline")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
        scratch.drop(keep=1)
    return docs
