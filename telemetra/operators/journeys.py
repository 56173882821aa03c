"""What a vehicle's frames say about its trips and about its battery.

Both jobs follow a vehicle's frames in order of time through sliced scans, so that no
vehicle's history meets in one task, and then sum up each trip or charging session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.operators.episodes import CHARGE_REARM_CODES, CHARGE_START_CODES
from telemetra.operators.scan import MAX_BEFORE, PREV, SUM_THROUGH, Scan, ordered_scan

RUNNING, STOPPED = 1, 2
TRIP_GAP_MS = 10 * 60_000
CHARGE_GAP_MS = 5 * 60_000
MIN_GAIN = 10


def _charge_level() -> Column:
    """The charge level in percent; other codes are no levels."""
    return F.when(F.col("soc").between(0, 100), F.col("soc"))


def trips(frames: DataFrame, max_gap_ms: int = TRIP_GAP_MS) -> DataFrame:
    """One row per trip of each vehicle.

    A trip is a longest run of running frames without a stopped one between them and
    without a gap above ``max_gap_ms``. ``distance`` counts what the odometer gains over
    the vehicle's highest earlier reading, on whichever trip that was. Charge levels are
    those at the first and last time at which the trip has one. ``frames`` must be
    distinct.
    """
    running = F.col("car_status") == RUNNING
    rows = (
        frames.where("vin is not null and timestamp is not null")
        .where(F.col("car_status").isin(RUNNING, STOPPED))
        .select("vin", "timestamp", "car_status", F.when(running, F.col("mileage")).cast("long").alias("mileage"), "velocity", _charge_level().alias("soc"))
    )
    before = [Scan(PREV, "timestamp", "_before"), Scan(PREV, "car_status", "_status"), Scan(MAX_BEFORE, "mileage", "_high")]
    seen = ordered_scan(rows, ["vin"], "timestamp", ["timestamp", "car_status", "mileage"], before).where(running)
    goes_on = (F.col("_status") == RUNNING) & (F.col("timestamp") - F.col("_before") <= max_gap_ms)
    gain = F.greatest(F.col("mileage") - F.coalesce("_high", "mileage"), F.lit(0))
    # Of frames with one timestamp, the one that starts the trip goes first.
    started = seen.select("*", gain.alias("_gain"), F.coalesce(goes_on, F.lit(False)).cast("int").alias("_goes_on")).withColumn(
        "_start", F.when(F.col("_goes_on") == 0, F.col("timestamp"))
    )
    placed = ordered_scan(started, ["vin"], "timestamp", ["timestamp", "_goes_on"], [Scan(MAX_BEFORE, "_start", "_earlier")])
    level, at = F.col("soc"), F.col("timestamp")
    return (
        placed.groupBy("vin", F.coalesce("_start", "_earlier").alias("_trip"))
        .agg(
            F.max(at).alias("_end"),
            F.count(F.lit(1)).alias("frames"),
            F.coalesce(F.sum("_gain"), F.lit(0)).cast("long").alias("distance"),
            F.max("velocity").cast("int").alias("max_velocity"),
            F.min_by(level, F.when(level.isNotNull(), F.struct(at, -level))).cast("int").alias("start_soc"),
            F.max_by(level, F.when(level.isNotNull(), F.struct(at, level))).cast("int").alias("end_soc"),
        )
        .select("vin", F.timestamp_millis("_trip").alias("start_time"), F.timestamp_millis("_end").alias("end_time"), "frames", "distance", "max_velocity", "start_soc", "end_soc")
    )


def charge_per_percent(frames: DataFrame, min_gain: int = MIN_GAIN, max_gap_ms: int = CHARGE_GAP_MS) -> DataFrame:
    """Per vehicle, the charge (current times seconds) that its battery takes for each
    percent of charge level, over its charging sessions.

    Sessions are those of ``episodes.charge_sessions``. One counts if its level rises by
    ``min_gain`` percent or more and no two neighbouring frames are more than
    ``max_gap_ms`` apart. ``frames`` must be distinct.
    """
    status = F.col("charge_status")
    rows = (
        frames.where("vin is not null and timestamp is not null and electric_current is not null")
        .where(status.isin(*CHARGE_START_CODES, *CHARGE_REARM_CODES))
        .select("vin", "timestamp", "charge_status", "electric_current", _charge_level().alias("soc"))
        .withColumn("_rearm", status.isin(*CHARGE_REARM_CODES).cast("long"))
    )
    scans = [
        Scan(SUM_THROUGH, "_rearm", "_session"),
        Scan(PREV, "timestamp", "_before"),
        Scan(PREV, "electric_current", "_current"),
        Scan(PREV, "_rearm", "_rearmed"),
    ]
    seen = ordered_scan(rows, ["vin"], "timestamp", ["timestamp", "charge_status", "electric_current"], scans)
    since = F.when(F.col("_rearmed") == 0, F.col("timestamp") - F.col("_before"))
    sessions = (
        seen.where(status.isin(*CHARGE_START_CODES))
        .groupBy("vin", "_session")
        .agg(
            F.coalesce(F.sum(since * F.col("_current").cast("long")), F.lit(0)).alias("charge_ms"),
            F.coalesce(F.max(since), F.lit(0)).alias("gap"),
            (F.max("soc") - F.min("soc")).cast("long").alias("gain"),
        )
        .where((F.col("gain") >= min_gain) & (F.col("gain") > 0) & (F.col("gap") <= max_gap_ms))
    )
    return sessions.groupBy("vin").agg(
        F.count(F.lit(1)).alias("sessions"), (F.sum("charge_ms") / 1000 / F.sum("gain")).alias("charge_per_percent")
    )


def beside_category(per_vehicle: DataFrame, register: DataFrame) -> DataFrame:
    """``charge_per_percent`` beside the exact median of the vehicle's category.

    Vehicles that the register lacks, or that have no category there, form one group. The
    median takes one number per vehicle, counted by value first.
    """
    known = per_vehicle.join(register.select(F.col("id").alias("vin"), "category"), "vin", "left")
    amounts = known.groupBy("category", "charge_per_percent").agg(F.count(F.lit(1)).alias("vehicles"))
    medians = amounts.groupBy(F.col("category").alias("_category")).agg(F.expr("percentile(charge_per_percent, 0.5, vehicles)").alias("category_median"))
    ratio = F.when(F.col("category_median") != 0, F.col("charge_per_percent") / F.col("category_median"))
    return known.join(medians, F.col("category").eqNullSafe(F.col("_category"))).select(
        "vin", "category", "sessions", "charge_per_percent", "category_median", ratio.alias("ratio")
    )
