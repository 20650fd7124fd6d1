"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written
before the next stage reads it. All stages but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.llm import language, near_copies, quality
from shopflow.llm.packing import packed
from shopflow.llm.queries import documents, vocabulary_file
from shopflow.session import fresh_path


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of good quality, as the labelled ones among them show it."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality.good_only(docs, quality.trained(docs, labels))


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the corpus states."""
    return language.accepted_only(docs, language.trained(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with nearly the same text."""
    return near_copies.one_of_each(docs)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each document's tokens in sequences of 2048 tokens."""
    return packed(docs, vocabulary_file("byte_bpe_50k.json"), 2048, 0)


STAGES = [
    ("quality", good_documents),
    ("language", known_languages),
    ("near copies", without_near_copies),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the documents of a folder."""
    result = documents(spark, folder)
    for _, stage in STAGES:
        path = fresh_path(spark, "stage")
        stage(spark, result, folder).write.parquet(path)
        result = spark.read.parquet(path)
    return result
