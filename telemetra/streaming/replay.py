"""What a continuous telemetry job emits, computed over a landed log.

A live job sees frames in arrival (``ingest_time``) order. Its rules:

- a frame equal to an earlier one (``ingest_time`` aside) is ignored, so each
  distinct frame arrives at its first ``ingest_time``;
- frames stamped more than ``fault_ms`` after their arrival are clock faults
  and are discarded;
- the watermark at an arrival is the largest ``timestamp`` among frames that
  arrived strictly earlier, minus the job's delay;
- a frame whose window ends at or before that watermark is late: it still
  feeds the vehicle's state but no window;
- vehicle state takes frames in arrival order, frames arriving together in
  timestamp order.

This module computes exactly that result in batch, for backfills, for
checking a live job, and for measuring what a delay costs. A frame's lateness needs no
watermark of its own: a window closes with the first frame that lies the delay or more
past its end, whichever vehicle sends it. So one row per window end tells which arrivals
still count, and that table stays small however many frames there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.functions.timefmt import window_end_ms, window_start_ms
from telemetra.operators.frames import first_arrivals
from telemetra.operators.scan import MAX_BEFORE, MIN_AFTER, Scan, ordered_scan
from telemetra.operators.windows import ARRIVAL, CLOSED, WINDOW_END, flag_late
from telemetra.session import cut_lineage

CLOCK_FAULT_MS = 10 * 60_000
# Arrival slices for the watermark scan, in microseconds: one minute of
# arrivals of the whole fleet per window partition.
ARRIVAL_SLICE_US = 60_000_000


def arrivals(readings: DataFrame, fault_ms: int = CLOCK_FAULT_MS) -> DataFrame:
    """Distinct frames at their first arrival (``_arrival``, epoch µs), clock
    faults removed."""
    return timed(first_arrivals(readings), fault_ms)


def timed(first: DataFrame, fault_ms: int = CLOCK_FAULT_MS) -> DataFrame:
    """``arrivals`` of frames that carry their first ``ingest_time`` already."""
    fault = F.col("timestamp") > F.unix_millis(F.col("ingest_time")) + F.lit(fault_ms)
    return first.where(~F.coalesce(fault, F.lit(False))).withColumn(ARRIVAL, F.unix_micros(F.col("ingest_time")))


def closings(frames: DataFrame, size_ms: int, delay_ms: int) -> DataFrame:
    """For each window end (``_window_end``, epoch ms) the last arrival (``_closed``,
    epoch µs) that still counts; null for windows that stay open.

    A running minimum over window ends of the first arrival whose ``timestamp`` reaches
    them. Ends grow with the time span only. The table is written once, so that each use
    reads it and its measured size decides how it is joined.
    """
    stamped = frames.where(F.col("timestamp").isNotNull())
    reached = window_start_ms(F.col("timestamp") - F.lit(delay_ms), size_ms)
    both = F.array(
        F.struct(reached.alias(WINDOW_END), F.col(ARRIVAL).alias("_first")),
        F.struct(window_end_ms(F.col("timestamp"), size_ms).alias(WINDOW_END), F.lit(None).cast("long").alias("_first")),
    )
    ends = stamped.select(F.inline(both)).groupBy(WINDOW_END).agg(F.min("_first").alias("_first"))
    scan = Scan(MIN_AFTER, "_first", CLOSED)
    return cut_lineage(
        ordered_scan(ends, [], WINDOW_END, [WINDOW_END], [scan], slice_width=1000 * size_ms).select(WINDOW_END, CLOSED)
    )


def live_frames(readings: DataFrame, size_ms: int, delay_ms: int) -> tuple[DataFrame, DataFrame]:
    """Arrived frames and the closings of their windows: what the summaries in
    ``operators.windows`` need to run in arrival order."""
    frames = arrivals(readings)
    return frames, closings(frames, size_ms, delay_ms)


def late_frames(readings: DataFrame, timings: dict[str, tuple[int, int]]) -> DataFrame:
    """Frames that jobs of the given window sizes and delays leave out as late.

    One row per frame and job: ``job``, ``vin``, ``timestamp``, ``ingest_time``,
    ``watermark`` and how far behind it the frame was (``lag_ms = watermark + delay -
    timestamp``). The log is read once for all jobs, and only late frames are given a
    watermark.
    """
    arrived = arrivals(readings).select("vin", "timestamp", "ingest_time", ARRIVAL)
    frames = cut_lineage(arrived.where(F.col("vin").isNotNull() & F.col("timestamp").isNotNull()))
    flagged, flags = frames, {}
    for size, delay in dict.fromkeys(timings.values()):
        flags[size, delay] = f"_late_{size}_{delay}"
        flagged = flag_late(flagged, closings(frames, size, delay), size, flags[size, delay])
    jobs = [
        F.when(F.col(flags[timing]), F.struct(F.lit(job).alias("job"), F.lit(timing[1]).cast("long").alias("_delay")))
        for job, timing in timings.items()
    ]
    late = flagged.select(*frames.columns, F.inline(F.array_compact(F.array(*jobs))))
    # The newest timestamp that arrived earlier, per arrival instant.
    newest = ordered_scan(
        frames.groupBy(ARRIVAL).agg(F.max("timestamp").alias("_newest")),
        [],
        ARRIVAL,
        [ARRIVAL],
        [Scan(MAX_BEFORE, "_newest", "_seen")],
        slice_width=ARRIVAL_SLICE_US,
    )
    return late.join(newest.select(ARRIVAL, "_seen"), ARRIVAL).select(
        "job",
        "vin",
        "timestamp",
        "ingest_time",
        (F.col("_seen") - F.col("_delay")).alias("watermark"),
        (F.col("_seen") - F.col("timestamp")).alias("lag_ms"),
    )
