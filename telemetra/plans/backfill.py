"""Backfills: recompute summaries for a range of days and replace only those
day partitions.

Vehicle state needs each vehicle's earlier history, so the rules run over all
frames before the range end; frames at or after the end cannot change
earlier windows and are pruned at the scan. Frames are deduplicated once and
materialised with the columns that the summaries use, and all summaries read that
copy.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators import details, windows
from telemetra.operators.dimensions import enrich
from telemetra.plans import summaries as cols
from telemetra.plans.common import frames, register
from telemetra.schemas import DIM3, DIM5
from telemetra.session import checkpoint_dir, cut_lineage
from telemetra.sources import summary_store

# Frame fields that the nine summaries read.
SUMMARY_INPUTS = [
    "vin",
    "timestamp",
    "car_status",
    "charge_status",
    "execution_mode",
    "mileage",
    "voltage",
    "electric_current",
    "insulation_resistance",
    "motor_list",
    "alarm_level",
    "alarm_sign",
    "max_voltage",
    "min_voltage",
    "max_temperature",
]


def _day_ms(day: str) -> int:
    d = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
    return int(d.timestamp() * 1000)


def _before(end_day: str) -> Column:
    return F.col("timestamp") < F.lit(_day_ms(end_day))


def distance_backfill(
    spark: SparkSession, data_dir: str, start_day: str = "2025-06-02", end_day: str = "2025-06-03"
) -> DataFrame:
    """Distance summary rows of ``[start_day, end_day)``, equal to a full
    recomputation: the odometer mark uses every earlier frame."""
    running = F.col("car_status") == details.RUNNING
    d = windows.distance(frames(spark, data_dir, _before(end_day) & running))
    return summary_store.in_days(d, start_day, end_day).select(*cols.DISTANCE_COLUMNS)


def replace_distance_days(
    spark: SparkSession, data_dir: str, table_path: str, start_day: str, end_day: str
) -> None:
    """Replace only the range's days in a distance summary table."""
    rows = distance_backfill(spark, data_dir, start_day, end_day)
    summary_store.replace_days(rows, table_path, start_day, end_day)


def all_summaries(
    spark: SparkSession, data_dir: str, start_day: str, end_day: str
) -> dict[str, DataFrame]:
    """The nine summaries for ``[start_day, end_day)`` from one deduplicated,
    materialised copy of the frames."""
    f = cut_lineage(frames(spark, data_dir, _before(end_day)).select(*SUMMARY_INPUTS))
    reg = register(spark, data_dir)
    out = {
        "alert_count": enrich(windows.alert_counts(f), reg, DIM5).select(*cols.ALERT_COUNT_COLUMNS),
        "battery_heat": enrich(windows.battery_heat(f), reg, DIM5).select(*cols.BATTERY_HEAT_COLUMNS),
        "motor_heat": enrich(windows.motor_heat(f), reg, DIM5).select(*cols.MOTOR_HEAT_COLUMNS),
        "motor_current": windows.motor_current(f).select(*cols.MOTOR_CURRENT_COLUMNS),
        "charge_totals": enrich(windows.charge_totals(f), reg, DIM3).select(*cols.ELECTRIC_TOTAL_COLUMNS),
        "discharge_totals": enrich(windows.discharge_totals(f), reg, DIM3).select(
            *cols.ELECTRIC_TOTAL_COLUMNS
        ),
        "voltage_spread": windows.voltage_spread(f).select(*cols.VOLTAGE_SPREAD_COLUMNS),
        "charge_cycles": windows.charge_cycles(f).select(*cols.CHARGE_CYCLE_COLUMNS),
        "distance": windows.distance(f).select(*cols.DISTANCE_COLUMNS),
    }
    return {name: summary_store.in_days(df, start_day, end_day) for name, df in out.items()}


def reload_all_summaries(
    spark: SparkSession, data_dir: str, out_root: str, start_day: str, end_day: str
) -> list[str]:
    """Rebuild the nine summaries for the range and replace its days in the tables
    ``out_root/<summary>``; returns the summaries' names."""
    rebuilt = all_summaries(spark, data_dir, start_day, end_day)
    for name, df in rebuilt.items():
        summary_store.replace_days(df, f"{out_root.rstrip('/')}/{name}", start_day, end_day)
    return list(rebuilt)


def all_summaries_backfill(
    spark: SparkSession,
    data_dir: str,
    start_day: str = "2025-06-01",
    end_day: str = "2025-06-04",
    out_root: str | None = None,
) -> DataFrame:
    """Reload the nine summary tables for a range of days; returns the rows that each
    table then holds per day.

    The tables lie under ``out_root``, by default a new folder in the session's
    checkpoint folder.
    """
    root = out_root or f"{checkpoint_dir(spark)}/summaries-{uuid.uuid4().hex}"
    counts = None
    for name in reload_all_summaries(spark, data_dir, root, start_day, end_day):
        loads = summary_store.read_loads(spark, f"{root.rstrip('/')}/{name}", "cur_date date, load_id long")
        rows = (
            summary_store.in_days(loads, start_day, end_day)
            .groupBy("cur_date")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("summary"), "cur_date", "rows")
        )
        counts = rows if counts is None else counts.unionByName(rows)
    return counts
