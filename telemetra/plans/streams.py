"""Results of the continuous summary jobs once their input has ended.

Each job here equals what its Structured Streaming counterpart
(``telemetra.streaming.jobs``) has emitted after consuming the whole log,
open windows included: frames in arrival order, late frames feeding state
but no window, register attributes as they stood when each window ended.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.timefmt import minutes
from telemetra.operators import windows
from telemetra.operators.dimensions import change_images, enrich_as_of, register_history
from telemetra.operators.frames import first_arrivals
from telemetra.plans import summaries as cols
from telemetra.plans.backfill import SUMMARY_INPUTS
from telemetra.schemas import DIM3, DIM5
from telemetra.session import checkpoint_dir, stored
from telemetra.sources import tables
from telemetra.sources.dimension_store import latest_snapshot
from telemetra.streaming import clean_frames, fleet_board, jobs, replay

# Window size and watermark delay of each continuous summary job.
JOB_TIMING = {
    "alert_count": (minutes(30), minutes(10)),
    "battery_heat": (minutes(30), minutes(20)),
    "motor_heat": (minutes(30), minutes(10)),
    "motor_current": (minutes(10), 3_000),
    "charge_totals": (minutes(3), 30_000),
    "discharge_totals": (minutes(3), 30_000),
    "voltage_spread": (minutes(5), 30_000),
    "charge_cycles": (minutes(10), minutes(1)),
    "distance": (minutes(3), 30_000),
}


def _live(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, DataFrame]:
    return replay.live_frames(tables.readings(spark, data_dir), *JOB_TIMING[job])


def _at_close(spark: SparkSession, data_dir: str, summary: DataFrame, attrs: list[str]) -> DataFrame:
    history = register_history(change_images(tables.car_changes(spark, data_dir), "car_info"))
    return enrich_as_of(summary, history, attrs, at="edt")


def alert_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous alert-onset counts per vehicle, level and 30 minutes."""
    frames, closings = _live(spark, data_dir, "alert_count")
    s = windows.alert_counts(frames, live=closings)
    return _at_close(spark, data_dir, s, DIM5).select(*cols.ALERT_COUNT_COLUMNS)


def battery_heat_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous 30-minute battery heat summary."""
    frames, closings = _live(spark, data_dir, "battery_heat")
    s = windows.battery_heat(frames, live=closings)
    return _at_close(spark, data_dir, s, DIM5).select(*cols.BATTERY_HEAT_COLUMNS)


def motor_heat_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous 30-minute motor temperature summary."""
    frames, closings = _live(spark, data_dir, "motor_heat")
    s = windows.motor_heat(frames, live=closings)
    return _at_close(spark, data_dir, s, DIM5).select(*cols.MOTOR_HEAT_COLUMNS)


def motor_current_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous 10-minute sum of two-motor mean currents."""
    frames, closings = _live(spark, data_dir, "motor_current")
    s = windows.motor_current(frames, live=closings)
    return s.select(*cols.MOTOR_CURRENT_COLUMNS)


def charge_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous 3-minute charging totals."""
    frames, closings = _live(spark, data_dir, "charge_totals")
    s = windows.charge_totals(frames, live=closings)
    return _at_close(spark, data_dir, s, DIM3).select(*cols.ELECTRIC_TOTAL_COLUMNS)


def discharge_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous 3-minute discharge totals."""
    frames, closings = _live(spark, data_dir, "discharge_totals")
    s = windows.discharge_totals(frames, live=closings)
    return _at_close(spark, data_dir, s, DIM3).select(*cols.ELECTRIC_TOTAL_COLUMNS)


def voltage_spread_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous 5-minute voltage spread with event-time latch expiry."""
    frames, closings = _live(spark, data_dir, "voltage_spread")
    s = windows.voltage_spread(frames, live=closings)
    return s.select(*cols.VOLTAGE_SPREAD_COLUMNS)


def charge_cycles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous 10-minute charge-cycle counts with event-time expiry."""
    frames, closings = _live(spark, data_dir, "charge_cycles")
    s = windows.charge_cycles(frames, live=closings)
    return s.select(*cols.CHARGE_CYCLE_COLUMNS)


def distance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous 3-minute distance with the odometer mark kept throughout."""
    frames, closings = _live(spark, data_dir, "distance")
    s = windows.distance(frames, live=closings)
    return s.select(*cols.DISTANCE_COLUMNS)


def late_frames_dropped(
    spark: SparkSession, data_dir: str, size_ms: int = minutes(3), delay_ms: int = 30_000
) -> DataFrame:
    """Frames a windowed job of this size and delay leaves out as late."""
    return replay.late_frames(tables.readings(spark, data_dir), {"": (size_ms, delay_ms)}).drop("job")


def late_frame_counts(
    spark: SparkSession, data_dir: str, sizes_ms: list[int], delays_ms: list[int]
) -> DataFrame:
    """Number of late frames per window size and delay."""
    timings = {f"{size} {delay}": (size, delay) for size in sizes_ms for delay in delays_ms}
    return _per_job(spark, data_dir, timings).select("size_ms", "delay_ms", "late_frames")


def _per_job(spark: SparkSession, data_dir: str, timings: dict[str, tuple[int, int]]) -> DataFrame:
    late = replay.late_frames(tables.readings(spark, data_dir), timings)
    counts = late.groupBy("job").agg(F.count(F.lit(1)).alias("late_frames"), F.max("lag_ms").alias("max_lag_ms"))
    rows = [(job, size, delay) for job, (size, delay) in timings.items()]
    every = spark.createDataFrame(rows, "job string, size_ms long, delay_ms long")
    return every.join(counts, "job", "left").fillna(0, ["late_frames"])


def late_frames_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per continuous summary job, the frames its window size and watermark
    delay leave out as late (before the job's own filter), and the largest
    lag behind the watermark: what each delay costs."""
    return _per_job(spark, data_dir, JOB_TIMING)


SUMMARIES = {
    "alert_count": windows.alert_counts,
    "battery_heat": windows.battery_heat,
    "motor_heat": windows.motor_heat,
    "motor_current": windows.motor_current,
    "charge_totals": windows.charge_totals,
    "discharge_totals": windows.discharge_totals,
    "voltage_spread": windows.voltage_spread,
    "charge_cycles": windows.charge_cycles,
    "distance": windows.distance,
}


def differences(recomputed: DataFrame, live: DataFrame) -> DataFrame:
    """Per ``cur_date``, how many recomputed ``windows`` there are, and how many of them
    are ``missing`` in ``live`` or have ``changed`` measures there.

    Both have the same columns: a window's key and its measures. Nulls equal each other.
    Rows of equal key meet in one aggregate, which needs no join.
    """
    key = [c for c in ("cur_date", "stt", "vin", "alert_level") if c in recomputed.columns]
    measures = F.struct(*[c for c in recomputed.columns if c not in (*key, "edt")])
    rows = recomputed.select(*key, measures.alias("_full")).unionByName(
        live.select(*key, measures.alias("_live")), allowMissingColumns=True
    )
    pairs = rows.groupBy(*key).agg(F.max("_full").alias("_full"), F.max("_live").alias("_live")).where("_full is not null")
    missing = F.col("_live").isNull()
    return pairs.groupBy("cur_date").agg(
        F.count(F.lit(1)).alias("windows"),
        F.count_if(missing).alias("missing"),
        F.count_if(~missing & ~F.col("_full").eqNullSafe(F.col("_live"))).alias("changed"),
    )


def live_summary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days on which late frames left a live summary wrong, so that a backfill must
    mend them: all nine summaries against their full recomputation.

    The log is read once; both sides of every summary start from its distinct frames.
    """
    frames = stored(first_arrivals(tables.readings(spark, data_dir)).select(*SUMMARY_INPUTS, "ingest_time"))
    arrived = replay.timed(frames)
    timings = dict.fromkeys(JOB_TIMING.values())
    closings = {timing: replay.closings(arrived, *timing) for timing in timings}
    found = [
        differences(summary(frames), summary(arrived, live=closings[JOB_TIMING[name]])).select(F.lit(name).alias("summary"), "*")
        for name, summary in SUMMARIES.items()
    ]
    return reduce(DataFrame.unionByName, found)


def _consumed(spark: SparkSession, data_dir: str, start) -> str:
    """Let a continuous job consume the landed readings, into a new folder under the
    session's checkpoint folder; returns that folder.

    All files that have landed make up one batch. So they share all tasks, the job's state
    is written once, and the order in which the files are listed doesn't matter.
    """
    root = f"{checkpoint_dir(spark).rstrip('/')}/stream-{uuid.uuid4().hex}"
    source = tables.read_stream(spark, data_dir, "readings", jobs.READINGS_SCHEMA)
    start(source, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return f"{root}/table"


def vehicle_latest_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fleet board as its continuous job has left it: each vehicle's latest known state."""
    now = {"availableNow": True}
    board = _consumed(spark, data_dir, lambda source, *to: fleet_board.start_fleet_board(spark, source, *to, trigger=now))
    return latest_snapshot(spark, board)


def clean_frames_stream(spark: SparkSession, data_dir: str, ttl_ms: int = clean_frames.HOUR_MS) -> DataFrame:
    """The landed frames as the continuous job passes them on, without repeats."""
    now = {"availableNow": True}
    return spark.read.schema(jobs.READINGS_SCHEMA).parquet(
        _consumed(spark, data_dir, lambda source, *to: clean_frames.start_clean_frames(source, *to, ttl_ms, trigger=now))
    )
