"""Exact deduplication that keeps frequent texts out of the shuffle.

Texts are equal when they are the same after all white space is deleted. A few
texts (licence pages, error pages, empty texts) can make up much of a corpus, and
an ordinary shuffle would send all copies of one to a single task. So the digests
are split:

1. a Misra-Gries summary, combined from one per task, names every digest that
   more than ``support`` of the rows have, and at most ``1 / support`` in all;
2. an exact count of these, aggregated before it is shuffled, finds the row of
   each that stays; this table is broadcast, and the copies are told on the side
   where they are read;
3. the rows of all other digests are shuffled by digest.

Everything runs as built-in functions. Texts are read once: what follows works on
a table of ids, lengths and digests.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.store import written
from telemetra.llm.text import WHITESPACE


def squeezed(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return reduce(
        lambda t, c: F.replace(t, F.lit(c), F.lit("")), WHITESPACE, F.coalesce(text, F.lit(""))
    )


def exact_duplicates(docs: DataFrame, support: float = 0.001) -> DataFrame:
    """Groups of equal texts, one output row for each row of ``docs``.

    Returns ``doc_id``, ``keep_id`` (the row that stays: most code points, then
    smallest ``doc_id``), ``group_size``, ``kept`` and ``text_sha256``. A null text
    is empty. Rows with the same id and text tie: exactly one of them is kept. A
    row without id stays only if no equal text of that length has one. Other
    columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    rows = written(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.sha2(squeezed(F.col("text")), 256).alias("digest"),
            F.struct(
                F.char_length(F.coalesce("text", F.lit(""))).alias("points"),
                F.bitwise_not(F.col("doc_id").cast("long")).alias("reversed_id"),
                F.monotonically_increasing_id().alias("row"),
            ).alias("rank"),
        )
    )
    candidates = rows.stat.freqItems(["digest"], support).select(
        F.explode(F.array_distinct("digest_freqItems")).alias("digest")
    )
    best = [F.max("rank").alias("best"), F.count(F.lit(1)).alias("group_size")]
    frequent = rows.join(F.broadcast(candidates), "digest").groupBy("digest").agg(*best)
    told = rows.join(F.broadcast(frequent), "digest", "left")
    same = Window.partitionBy("digest")
    others = told.where(F.col("best").isNull()).select(
        "doc_id",
        "digest",
        "rank",
        F.max("rank").over(same).alias("best"),
        F.count(F.lit(1)).over(same).alias("group_size"),
    )
    return (
        told.where(F.col("best").isNotNull())
        .select(others.columns)
        .union(others)
        .select(
            "doc_id",
            F.bitwise_not("best.reversed_id").alias("keep_id"),
            "group_size",
            (F.col("rank.row") == F.col("best.row")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of equal texts, with all its columns.

    Rows are found again by id and digest, which spreads the copies of a frequent
    text; where rows share both, the longest stays.
    """
    digest, key = F.sha2(squeezed(F.col("text")), 256), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1))
    kept = exact_duplicates(docs).where("kept").select(key.alias("key"), F.col("text_sha256").alias("digest"))
    # Whole rows travel as one column, so that no column of theirs can clash.
    rows = docs.select(key.alias("key"), digest.alias("digest"), F.struct(*docs.columns).alias("row"))
    length = F.char_length(F.coalesce("row.text", F.lit("")))
    first = Window.partitionBy("key", "digest").orderBy(length.desc(), F.col("row.doc_id").asc_nulls_last())
    return rows.join(kept, ["key", "digest"]).withColumn("place", F.row_number().over(first)).where("place = 1").select("row.*")
