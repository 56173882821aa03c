"""Detail streams published from landed telemetry.

Each job keeps every readings row (repeats included) that passes its filter,
with the stream's columns. ``sources.messages.publish_json`` writes any of
them as one JSON message per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.timefmt import local_bound_ms
from telemetra.operators import details
from telemetra.sources import tables


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.readings(spark, data_dir)


def alert_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames carrying an alert, all 58 fields."""
    return details.alerts(_readings(spark, data_dir))


def battery_temperature_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battery temperature extremes of every frame."""
    return details.battery_temperatures(_readings(spark, data_dir))


def motor_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Motor lists of running vehicles."""
    return details.motors(_readings(spark, data_dir))


def charging_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charging frames with electrical measures."""
    return details.charging(_readings(spark, data_dir))


def discharging_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames driving on electric power with electrical measures."""
    return details.discharging(_readings(spark, data_dir))


def cell_voltage_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell-voltage extremes of every frame."""
    return details.cell_voltages(_readings(spark, data_dir))


def pile_cell_voltages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell-voltage extremes of stopped vehicles at a charging pile."""
    return details.cell_voltages(_readings(spark, data_dir), at_pile=True)


def energy_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core fields and insulation resistance of every frame."""
    return details.energy(_readings(spark, data_dir))


def battery_electrics_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battery electrics stream: the energy stream's rows and columns."""
    return details.battery_electrics(_readings(spark, data_dir))


def driving_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running frames with the core fields."""
    return details.driving(_readings(spark, data_dir))


def telemetry_time_range(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-06-02",
    end: str = "2025-06-03",
    zone: str = "+08:00",
) -> DataFrame:
    """Readings with ``start <= timestamp < end``; bounds are local text in
    ``zone`` (a date alone is local midnight). The bounds fold to constants,
    so the range reaches the Parquet scan as pushed filters."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    lo = local_bound_ms(start, zone)
    hi = local_bound_ms(end, zone)
    r = _readings(spark, data_dir)
    return r.where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi))
