"""Narrow intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.session import small_batches, stored


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Later plans start from the files, so a lost executor costs a reread and
    never a recomputation, and each of them reads only the columns it needs.
    """
    small_batches(df.sparkSession)
    return stored(df)


def bounded_sample(df: DataFrame, by: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``df``, the same ones on every run.

    Rows are taken in the order of a hash of column ``by``; each task passes on
    no more than ``rows`` of its own.
    """
    return df.orderBy(F.xxhash64(by), by).limit(rows)


def held_out(by: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of ``by`` as text leaves ``fold`` modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(by).cast("string")) % folds == fold, F.lit(False))


def joined_with_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of their group; rows without a group go.

    ``groups`` has one row for each ``key``, and in ``n`` how many rows have that key. Keys
    of more than a thousandth of all rows are fewer than a thousand. These are broadcast, so
    that the rows of a very large group stay where they are; all others are shuffled.
    """
    least = F.lit((groups.agg(F.sum("n")).first()[0] or 0) / 1000)
    told = rows.join(F.broadcast(groups.where(F.col("n") > least)), key, "left")
    others = told.where("n is null").select(rows.columns).join(groups.where(F.col("n") <= least), key)
    return told.where("n is not null").select(others.columns).union(others)


def possibly_in(df: DataFrame, column: str, keys: DataFrame, bits: int = 26) -> DataFrame:
    """Rows of ``df`` whose long ``column`` may be in the only column of ``keys``.

    Filters rows with wide columns before a join shuffles them. A table of at most
    ``2 ** bits`` bits (8 MB) tells the keys by their hashes, whatever their number;
    with very many keys more rows pass that the join then drops. No key is missed.
    """
    place = F.pmod(F.xxhash64(keys.columns[0]), F.lit(1 << bits))
    words = keys.select(place.alias("place")).select(
        F.shiftright("place", 3).alias("at"), F.expr("shiftleft(1, cast(place & 7 as int))").alias("bit")
    )
    found = words.groupBy("at").agg(F.bit_or("bit").alias("bits")).toPandas()
    table = np.zeros(1 << (bits - 3), np.uint8)
    table[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.uint8)
    shared = df.sparkSession.sparkContext.broadcast(table)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("_place").to_numpy()
            yield batch.filter(pa.array(shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1 > 0)).drop_columns(["_place"])

    marked = df.where(F.col(column).isNotNull()).withColumn("_place", F.pmod(F.xxhash64(column), F.lit(1 << bits)))
    return marked.mapInArrow(keep, df.schema)
