"""Frames: telemetry rows with the arrival bookkeeping removed.

Replayed batches repeat rows exactly and redelivery repeats a frame with a
later ``ingest_time``. Every summary counts a frame once.

Deduplicating on the 58 fields themselves would ship every field, including
cell lists of hundreds of values, through the shuffle even when a job reads
three fields. Instead frames are keyed by a 128-bit content fingerprint (two
independently seeded 64-bit xxHash values over all fields plus explicit
null-position masks, so a null in another place gives another key). The
shuffle then carries only the fingerprint and the columns the job reads;
Catalyst prunes the rest. Two different frames merge only on a 128-bit hash
collision (about n²/2^129 for n frames). ``exact_distinct_frames`` compares
the fields themselves where a job needs every field anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.schemas import FRAME_COLUMNS, FRAME_SCHEMA

FP1, FP2 = "_fp1", "_fp2"


def _null_mask(field: T.StructField) -> list[Column]:
    c = F.col(field.name)
    masks = [c.isNull()]
    dt = field.dataType
    if isinstance(dt, T.ArrayType):
        el = dt.elementType
        if isinstance(el, T.StructType):
            masks.append(
                F.transform(c, lambda m: F.array(m.isNull(), *[m[f.name].isNull() for f in el.fields]))
            )
        else:
            masks.append(F.transform(c, lambda x: x.isNull()))
    return masks


def fingerprint() -> list[Column]:
    """Two 64-bit hashes of a frame's fields and null positions."""
    inputs: list[Column] = [F.col(c) for c in FRAME_COLUMNS]
    for field in FRAME_SCHEMA.fields:
        inputs.extend(_null_mask(field))
    return [F.xxhash64(*inputs).alias(FP1), F.xxhash64(F.lit("frame"), *inputs).alias(FP2)]


def distinct_frames(readings: DataFrame) -> DataFrame:
    """One row per distinct frame, keyed by its content fingerprint."""
    keyed = readings.select(*FRAME_COLUMNS, *fingerprint())
    return keyed.dropDuplicates([FP1, FP2]).drop(FP1, FP2)


def first_arrivals(readings: DataFrame) -> DataFrame:
    """Distinct frames with the earliest ``ingest_time`` of their copies."""
    keyed = readings.select(*FRAME_COLUMNS, "ingest_time", *fingerprint())
    g = keyed.groupBy(FP1, FP2).agg(
        F.min("ingest_time").alias("ingest_time"),
        *[F.first(c).alias(c) for c in FRAME_COLUMNS],
    )
    return g.select(*FRAME_COLUMNS, "ingest_time")


def exact_distinct_frames(readings: DataFrame) -> DataFrame:
    """One row per distinct frame, comparing all 58 fields (nulls equal)."""
    return readings.select(*FRAME_COLUMNS).distinct()


def dedup_with_arrival(readings: DataFrame) -> DataFrame:
    """Distinct frames (all fields compared) with the first arrival time and
    the number of copies.

    Whole frames are held while they are compared. So they are dealt to tasks before that,
    four for each part of the input that one task reads, however large the input is.
    """
    spark = readings.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions") or 1), 4 * readings.rdd.getNumPartitions())
    return readings.repartition(tasks, *FRAME_COLUMNS).groupBy(*FRAME_COLUMNS).agg(
        F.min("ingest_time").alias("first_ingest_time"),
        F.count(F.lit(1)).alias("copies"),
    )


def write_clean_frames(frames: DataFrame, path: str) -> None:
    """Write deduplicated frames as the clean telemetry table, one folder per
    UTC day of ``timestamp``; later jobs read only the columns and days they
    need from it."""
    day = F.to_date(F.timestamp_millis(F.col("timestamp")))
    frames.withColumn("day", day).write.mode("overwrite").partitionBy("day").parquet(path)
