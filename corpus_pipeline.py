"""From raw documents to packed training sequences, stage by stage.

Each stage takes all rows that the one before it kept, and its result is written as
Parquet before the next one reads it. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from telemetra.llm import exact_dedup, language_id, mixing, near_dedup, packing
from telemetra.llm.store import held_out, written


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; texts without a letter go.

    Only these go as well if no row has a language to learn from.
    """
    learn_from = ~held_out("doc_id", 4, 2)
    if language_id.labelled(docs).where(learn_from).isEmpty():
        return docs.where(language_id.has_letter("text"))
    language = language_id.predictor(docs, learn_from)["lang_pred"]
    return docs.where(language != language_id.UNDETERMINED)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, repeated as the mix of sources asks for."""
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's tokens and their place in the training sequences."""
    return packing.pack(docs, digest_only=False)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("exact_duplicates", distinct_texts),
    ("near_duplicates", distinct_contents),
    ("source_mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
