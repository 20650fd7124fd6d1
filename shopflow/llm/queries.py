"""The operators applied to whole tables of a folder, with production settings.

Each function takes ``(spark, folder)`` and returns one DataFrame. Vocabulary files are
looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shopflow.llm import language, near_copies, quality
from shopflow.llm.neighbours import nearest
from shopflow.llm.packing import packed
from shopflow.llm.secrets import KINDS, secrets
from shopflow.llm.sharding import shards
from shopflow.llm.sentence_pieces import encoded_and_decoded
from shopflow.llm.token_counts import token_counts
from shopflow.llm.web_archives import read_pages, write_pages
from shopflow.session import fresh_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(divisor: int) -> Column:
    """By what a document's id deals it into training or held-out rows."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(0))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a language."""
    docs = documents(spark, folder)
    found = language.trained(docs.where(_remainder(4) != 2))
    return language.identified(docs, found).select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score", "accepted")


def byte_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and the longest prefix of up to 1024 tokens."""
    return token_counts(documents(spark, folder), vocabulary_file("byte_bpe_50k.json"), 1024)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of each hundredth one, by Euclidean distance."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0, 10)


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded with a merge-type SentencePiece vocabulary."""
    return encoded_and_decoded(documents(spark, folder), vocabulary_file("piece_bpe_32k.model"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives in the shared folder and read back from there."""
    archive = fresh_path(spark, "pages")
    write_pages(spark.read.parquet(f"{folder}/pages.parquet"), archive)
    return read_pages(spark, archive, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of up to 2048 tokens, each document closed by id 0."""
    return packed(documents(spark, folder), vocabulary_file("byte_bpe_50k.json"), 2048, 0)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, copies of a text together."""
    placed = shards(documents(spark, folder), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(_remainder(5) != 0)
    found = quality.scored(docs, quality.trained(docs, labels))
    return found.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents with nearly the same text to which each document belongs."""
    return near_copies.groups(documents(spark, folder))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind every document holds, where they stand, and how many of the patterns' findings the network confirms."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("spans", lambda s: s["kind"].isin(*KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return secrets(documents(spark, folder)).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS], F.sha2(listed(known), 256).alias("base_sha256"), listed("spans").alias("spans"),
        F.size(F.filter(known, lambda s: s["confirmed"])).cast("long").alias("n_confirmed"))
