"""Detail streams: filtered projections of the telemetry frames.

Each function keeps the rows a downstream rule needs and only the columns it
reads, so the filter and the projection reach the Parquet scan. A comparison
with a null drops the row, as in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.schemas import CORE, FRAME_COLUMNS

ALERT_COLUMNS = FRAME_COLUMNS
BATTERY_TEMPERATURE_COLUMNS = [
    *CORE,
    "max_temperature_subsystem_id",
    "max_temperature_probe_id",
    "max_temperature",
    "min_temperature_subsystem_id",
    "min_temperature_probe_id",
    "min_temperature",
]
MOTOR_COLUMNS = ["vin", "timestamp", "motor_count", "motor_list"]
ELECTRIC_COLUMNS = ["vin", "timestamp", "voltage", "electric_current", "insulation_resistance"]
# The cell-voltage stream carries the minimum-temperature subsystem id among
# the voltage extremes, as the published stream does.
CELL_VOLTAGE_COLUMNS = [
    "vin",
    "timestamp",
    "max_voltage_battery_pack_id",
    "max_voltage_battery_id",
    "max_voltage",
    "min_temperature_subsystem_id",
    "min_voltage_battery_id",
    "min_voltage",
]
ENERGY_COLUMNS = [*CORE, "insulation_resistance"]
DRIVING_COLUMNS = CORE

# Codes of the frame fields.
RUNNING = 1
STOPPED = 2
FUEL_MODE = 3
NOT_CHARGING = 3
CHARGING_CODES = (1, 2, 4)
PILE_CODES = (1, 4)


def is_alert() -> Column:
    return F.col("alarm_level") > 0


def is_running() -> Column:
    return F.col("car_status") == RUNNING


def is_charging() -> Column:
    return F.col("charge_status").isin(*CHARGING_CODES)


def is_discharging() -> Column:
    """Driving on electric power and not charging."""
    return is_running() & (F.col("execution_mode") != FUEL_MODE) & (F.col("charge_status") == NOT_CHARGING)


def electric_columns() -> list[Column]:
    """The electric columns, with insulation resistance widened to 64 bits."""
    widened = F.col("insulation_resistance").cast("long").alias("insulation_resistance")
    return [widened if c == "insulation_resistance" else F.col(c) for c in ELECTRIC_COLUMNS]


def alerts(frames: DataFrame) -> DataFrame:
    """Frames carrying an alert: ``alarm_level > 0``, all 58 fields."""
    return frames.where(is_alert()).select(*ALERT_COLUMNS)


def battery_temperatures(frames: DataFrame) -> DataFrame:
    """Every frame: core fields and the six temperature extremes."""
    return frames.select(*BATTERY_TEMPERATURE_COLUMNS)


def motors(frames: DataFrame) -> DataFrame:
    """Motor lists of running vehicles."""
    return frames.where(is_running()).select(*MOTOR_COLUMNS)


def charging(frames: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Charging frames (status 1, 2 or 4); insulation widened to 64 bits."""
    return frames.where(is_charging()).select(*electric_columns(), *(extra or []))


def discharging(frames: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Frames driving on electric power and not charging."""
    return frames.where(is_discharging()).select(*electric_columns(), *(extra or []))


def cell_voltages(frames: DataFrame, at_pile: bool = False) -> DataFrame:
    """Cell-voltage extremes of every frame.

    ``at_pile`` keeps only stopped vehicles at a charging pile (status 1 or 4).
    """
    if at_pile:
        frames = frames.where(
            (F.col("car_status") == STOPPED) & F.col("charge_status").isin(*PILE_CODES)
        )
    return frames.select(*CELL_VOLTAGE_COLUMNS)


def energy(frames: DataFrame) -> DataFrame:
    """Every frame, core fields and insulation resistance (charge cycles)."""
    return frames.select(*ENERGY_COLUMNS)


def battery_electrics(frames: DataFrame) -> DataFrame:
    """Same rows and columns as the energy stream, for its own destination."""
    return energy(frames)


def driving(frames: DataFrame) -> DataFrame:
    """Running frames with the core fields (distance)."""
    return frames.where(is_running()).select(*DRIVING_COLUMNS)


def destinations() -> dict[str, tuple[Column, list[Column]]]:
    """For each destination of the detail streams, which frames it takes and their columns."""
    every = F.lit(True)
    columns = lambda names: [F.col(c) for c in names]
    return {
        "dwd_alert_warn": (is_alert(), columns(ALERT_COLUMNS)),
        "dwd_temp_battery": (every, columns(BATTERY_TEMPERATURE_COLUMNS)),
        "dwd_temp_motor": (is_running(), columns(MOTOR_COLUMNS)),
        "dwd_electric_charging": (is_charging(), electric_columns()),
        "dwd_electric_discharging": (is_discharging(), electric_columns()),
        "dwd_electric_charge_pile": (every, columns(CELL_VOLTAGE_COLUMNS)),
        "dwd_energy_charge": (every, columns(ENERGY_COLUMNS)),
        "dwd_trip_journey": (is_running(), columns(DRIVING_COLUMNS)),
        "dwd_electric_battery": (every, columns(ENERGY_COLUMNS)),
    }
