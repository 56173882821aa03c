"""Repeated frames dropped once, before any summary job reads them.

A frame is a repeat if an equal one arrived at most ``ttl`` before it. Equal frames have
the same timestamp and fingerprint, so the state is kept per hour of timestamp and part of
the fingerprints. The parts are of equal size, also if one vehicle sends a large share of all
telemetry, and few enough that each call has many frames to look at. A state is dropped when ``ttl`` has passed without a frame, so the state stops growing.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from telemetra.operators.frames import FP1, FP2, fingerprint
from telemetra.schemas import FRAME_COLUMNS, FRAME_SCHEMA

HOUR_MS = 3_600_000
#: Parts into which the frames of an hour are dealt by their fingerprint.
PARTS = 256


def without_repeats(source: DataFrame, ttl_ms: int = HOUR_MS, disorder: str = "1 minute") -> DataFrame:
    """The stream ``source`` of landed frames without repeats, all columns unchanged.

    Frames come in the order of ``ingest_time``, give or take ``disorder``. ``ttl_ms``
    should exceed the longest summary window and its delay.
    """
    # Python sees the fingerprint and arrival only; the frame travels as one text.
    packed = source.withWatermark("ingest_time", disorder).select(
        F.floor(F.col("timestamp") / HOUR_MS).alias("hour"),
        "ingest_time",
        F.unix_micros("ingest_time").alias("arrival"),
        *fingerprint(),
        F.to_json(F.struct(*FRAME_COLUMNS)).alias("frame"),
    ).withColumn("part", F.pmod(FP1, F.lit(PARTS)))

    def first_ones(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        firsts, seconds, times = state.get if state.exists else ([], [], [])
        last = dict(zip(zip(firsts, seconds), times))
        found = [[c.tolist() for _, c in part[["arrival", FP1, FP2, "frame"]].items()] for part in parts]
        rows = sorted((row for part in found for row in zip(*part)), key=itemgetter(0))
        new = []
        for arrival, first, second, frame in rows:
            before = last.get((first, second))
            if before is None or arrival - before > 1000 * ttl_ms:
                new.append((arrival, frame))
            last[first, second] = arrival
        newest = max(last.values())
        last = {frame: t for frame, t in last.items() if newest - t <= 1000 * ttl_ms}
        state.update(([a for a, _ in last], [b for _, b in last], list(last.values())))
        state.setTimeoutTimestamp(newest // 1000 + ttl_ms + 1)
        if new:
            yield pd.DataFrame(new, columns=["arrival", "frame"])

    kept = packed.groupBy("hour", "part").applyInPandasWithState(
        first_ones,
        "arrival long, frame string",
        "firsts array<long>, seconds array<long>, times array<long>",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    # As a generator's row, the frame is parsed once and not again for each of its fields.
    typed = kept.select(F.inline(F.array(F.from_json("frame", FRAME_SCHEMA))), F.timestamp_micros("arrival").alias("ingest_time"))
    return typed.select(*FRAME_COLUMNS, "ingest_time")


def start_clean_frames(
    source: DataFrame, path: str, checkpoint: str, ttl_ms: int = HOUR_MS, trigger: dict | None = None
) -> StreamingQuery:
    """Write the frames of ``source`` without repeats as files under ``path``.

    Summary jobs read them with ``jobs.read_readings`` and start with ``clean=True``.
    """
    writer = without_repeats(source, ttl_ms).writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", path).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "3 seconds"})).start()
