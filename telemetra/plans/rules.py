"""Per-frame results of the vehicle state rules and motor folds.

Each job counts a frame once (distinct frames) and returns one row per frame
the rule sees, with its flag or measure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.timefmt import local_text, minutes, window_bounds
from telemetra.operators import details, episodes, windows
from telemetra.plans.common import frames, keyed_frames


def alert_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-alert flag per alert frame."""
    return episodes.alert_onsets(keyed_frames(spark, data_dir)).select(
        "vin", "timestamp", "alarm_level", "alarm_sign", "alert_ct"
    )


def overheat_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overheating onset flag per frame."""
    return episodes.overheat_onsets(keyed_frames(spark, data_dir)).select(
        "vin", "timestamp", "max_temperature", "battery_abnormal_ct"
    )


def overvoltage_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over-voltage onsets with a latch that never expires."""
    return episodes.overvoltage_onsets(keyed_frames(spark, data_dir), ttl_ms=None).select(
        "vin", "timestamp", "max_voltage", "battery_voltage_warn_times"
    )


def overvoltage_onsets_expiring(
    spark: SparkSession, data_dir: str, ttl_ms: int = episodes.LATCH_TTL_MS
) -> DataFrame:
    """Over-voltage onsets whose latch also re-arms ``ttl_ms`` after a trigger."""
    return episodes.overvoltage_onsets(keyed_frames(spark, data_dir), ttl_ms=ttl_ms).select(
        "vin", "timestamp", "max_voltage", "battery_voltage_warn_times"
    )


CHARGE_COLUMNS = [
    "vin",
    "timestamp",
    "charge_status",
    "electric_current",
    "charge_cycles",
    "charge_slow_cycles",
    "charge_fast_cycles",
]


def charge_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge-cycle starts split fast and slow, latch without expiry."""
    return episodes.charge_onsets(keyed_frames(spark, data_dir), ttl_ms=None).select(*CHARGE_COLUMNS)


def charge_onsets_expiring(
    spark: SparkSession, data_dir: str, ttl_ms: int = episodes.LATCH_TTL_MS
) -> DataFrame:
    """Charge-cycle starts whose latch also re-arms ``ttl_ms`` after a start."""
    return episodes.charge_onsets(keyed_frames(spark, data_dir), ttl_ms=ttl_ms).select(*CHARGE_COLUMNS)


def odometer_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance gained per running frame and the odometer high-water mark."""
    return episodes.odometer_deltas(keyed_frames(spark, data_dir)).select(
        "vin", "timestamp", "raw_mileage", "mileage", "one_count"
    )


def motor_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Motor temperature maxima, sums and motor count per running frame."""
    return windows.motor_rows(frames(spark, data_dir, F.col("car_status") == details.RUNNING))


def motor_mean_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean current of the first two motors per running frame."""
    return windows.mean_current_rows(frames(spark, data_dir, F.col("car_status") == details.RUNNING))


def window_labels_local(
    spark: SparkSession, data_dir: str, size_ms: int = minutes(30), zone: str = "+08:00"
) -> DataFrame:
    """Each frame's tumbling window with start, end and day as local text."""
    f = frames(spark, data_dir).where(F.col("vin").isNotNull() & F.col("timestamp").isNotNull())
    stt, edt, _ = window_bounds(F.col("timestamp"), size_ms)
    x = f.select("vin", "timestamp", stt, edt)
    return x.select(
        "vin",
        "timestamp",
        "stt",
        "edt",
        local_text(F.col("stt"), zone).alias("stt_text"),
        local_text(F.col("edt"), zone).alias("edt_text"),
        local_text(F.col("stt"), zone, "yyyyMMdd").alias("cur_date"),
    )
