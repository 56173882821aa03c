"""The corpus operators with their production settings, on whole tables.

Each function reads its tables from a folder and returns one narrow row for each
document, conversation or piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm import (
    exact_dedup,
    language_id,
    licenses,
    mixing,
    near_dedup,
    packing,
    pieces,
    quality_classifier,
    quality_rules,
    substring_dedup,
    whitening,
)
from telemetra.llm.store import held_out


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document; a quarter is kept out of training."""
    docs = table(spark, folder, "documents")
    test = held_out("doc_id", 4, 2)
    return language_id.identify(docs.select("doc_id", "text", "lang"), ~test).select(
        "doc_id", test.alias("held_out"), "lang_pred", "score"
    )


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line statistics of each document, and whether it passes."""
    return quality_rules.apply_rules(table(spark, folder, "documents"), table(spark, folder, "labels"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the training mix takes of each document, and when, in the order of training.

    Documents come by their first reading; those that the mix leaves out come last.
    """
    return mixing.mix(table(spark, folder, "documents")).orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which of the equal texts stays."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document's tokens in the training sequences."""
    return packing.pack(table(spark, folder, "documents"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document; a third is kept out of training."""
    docs, test = table(spark, folder, "documents"), held_out("doc_id", 3, 1)
    return quality_classifier.classify(docs.select("doc_id", "text"), table(spark, folder, "labels"), ~test).select(
        "doc_id", test.alias("held_out"), "score", "predicted"
    )


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and detected licenses of each document."""
    return licenses.scan(table(spark, folder, "documents")).drop("detections")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, its group of similar texts and whether it stays."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when strings that occur again are removed."""
    return substring_dedup.remove_repeats(table(spark, folder, "documents"), with_bytes=False)


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's piece ids, and of the text that they decode to."""
    return pieces.piece_digests(table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their eight main axes, at unit variance."""
    return whitening.whiten(table(spark, folder, "embeddings"))
