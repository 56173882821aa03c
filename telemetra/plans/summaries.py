"""The nine window summaries, batch form, from landed telemetry.

Each job dedups the frames, applies its per-vehicle rule and window, then
attaches register attributes from the register after the whole change log.
Columns come in the order of the summary tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators import details, windows
from telemetra.operators.dimensions import enrich
from telemetra.plans.common import frames, keyed_frames, register
from telemetra.schemas import DIM3, DIM5, WINDOW_KEY

ALERT_COUNT_COLUMNS = [*WINDOW_KEY, *DIM5, "alert_level", "alert_ct"]
BATTERY_HEAT_COLUMNS = [*WINDOW_KEY, *DIM5, "max_temperature", "battery_abnormal_ct"]
MOTOR_HEAT_COLUMNS = [
    *WINDOW_KEY,
    *DIM5,
    "motor_max_temperature",
    "control_max_temperature",
    "motor_acc_temperature",
    "control_acc_temperature",
    "motor_acc_ct",
]
MOTOR_CURRENT_COLUMNS = [*WINDOW_KEY, "sum_electric", "electric_count"]
ELECTRIC_TOTAL_COLUMNS = [
    *WINDOW_KEY,
    *DIM3,
    "total_vol",
    "total_electric_current",
    "total_insulation_resistance",
    "num",
]
VOLTAGE_SPREAD_COLUMNS = [
    *WINDOW_KEY,
    "battery_max_voltage",
    "battery_max_diff_voltage",
    "battery_voltage_warn_times",
]
CHARGE_CYCLE_COLUMNS = [*WINDOW_KEY, "charge_cycles", "charge_slow_cycles", "charge_fast_cycles"]
DISTANCE_COLUMNS = [*WINDOW_KEY, "mileage", "one_count"]


def alert_count_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """New alert onsets per vehicle, alarm level and 30-minute window."""
    s = windows.alert_counts(keyed_frames(spark, data_dir))
    return enrich(s, register(spark, data_dir), DIM5).select(*ALERT_COUNT_COLUMNS)


def battery_heat_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest battery temperature and overheating onsets per 30 minutes."""
    s = windows.battery_heat(keyed_frames(spark, data_dir))
    return enrich(s, register(spark, data_dir), DIM5).select(*BATTERY_HEAT_COLUMNS)


def motor_heat_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Motor and controller temperatures per running vehicle and 30 minutes."""
    s = windows.motor_heat(frames(spark, data_dir, F.col("car_status") == details.RUNNING))
    return enrich(s, register(spark, data_dir), DIM5).select(*MOTOR_HEAT_COLUMNS)


def motor_current_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of two-motor mean currents per running vehicle and 10 minutes."""
    return windows.motor_current(frames(spark, data_dir, F.col("car_status") == details.RUNNING)).select(*MOTOR_CURRENT_COLUMNS)


def charge_totals_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charging sums and frame count per vehicle and 3 minutes."""
    s = windows.charge_totals(frames(spark, data_dir, F.col("charge_status").isin(*details.CHARGING_CODES)))
    return enrich(s, register(spark, data_dir), DIM3).select(*ELECTRIC_TOTAL_COLUMNS)


def discharge_totals_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Electric-driving sums and frame count per vehicle and 3 minutes."""
    s = windows.discharge_totals(frames(spark, data_dir, F.col("car_status") == details.RUNNING))
    return enrich(s, register(spark, data_dir), DIM3).select(*ELECTRIC_TOTAL_COLUMNS)


def voltage_spread_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell-voltage maximum, spread and over-voltage onsets per 5 minutes."""
    return windows.voltage_spread(keyed_frames(spark, data_dir)).select(*VOLTAGE_SPREAD_COLUMNS)


def charge_cycles_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge-cycle starts (fast and slow) per vehicle and 10 minutes."""
    return windows.charge_cycles(keyed_frames(spark, data_dir)).select(*CHARGE_CYCLE_COLUMNS)


def distance_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odometer high-water mark and distance per running vehicle and 3 minutes."""
    return windows.distance(keyed_frames(spark, data_dir)).select(*DISTANCE_COLUMNS)
