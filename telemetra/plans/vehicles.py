"""Jobs that follow single vehicles: their trips, their batteries, what comes next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from telemetra.operators import forecast, journeys
from telemetra.plans.common import register
from telemetra.sources import tables
from telemetra.streaming.replay import arrivals

FORECAST_FROM = dt.datetime(2025, 6, 3, tzinfo=dt.timezone.utc)


def vehicle_trips(spark: SparkSession, data_dir: str, max_gap_ms: int = journeys.TRIP_GAP_MS) -> DataFrame:
    """The trip log: when each trip began and ended, how far and fast it went, and the
    charge level at both ends. Frames of failed clocks are left out."""
    return journeys.trips(arrivals(tables.readings(spark, data_dir)), max_gap_ms)


def battery_capacity_check(spark: SparkSession, data_dir: str, min_gain: int = journeys.MIN_GAIN, max_gap_ms: int = journeys.CHARGE_GAP_MS) -> DataFrame:
    """The charge that each vehicle's battery takes per percent of charge level, beside the
    median of its category: a worn battery takes less. Frames of failed clocks are left out."""
    per_vehicle = journeys.charge_per_percent(arrivals(tables.readings(spark, data_dir)), min_gain, max_gap_ms)
    return journeys.beside_category(per_vehicle, register(spark, data_dir))


def overheat_forecast(spark: SparkSession, data_dir: str, split: dt.datetime = FORECAST_FROM) -> DataFrame:
    """How likely each battery is to overheat within ten minutes of each frame from
    ``split`` on, and whether it did. Frames of failed clocks are left out."""
    return forecast.forecast(arrivals(tables.readings(spark, data_dir)), int(split.timestamp() * 1000))
