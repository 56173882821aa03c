"""Daily fleet and vehicle reports built on the window summaries.

Reports aggregate summaries, never raw frames where a summary carries the
measure: the summaries are already reduced per vehicle and window, so the
reports' shuffles are small. Register attributes come from the register after
the whole change log, joined by exact ``vin``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.functions.timefmt import utc_day
from telemetra.operators import cells, reports, windows
from telemetra.operators.dimensions import enrich
from telemetra.plans import summaries
from telemetra.plans.common import frames, keyed_frames, register
from telemetra.session import cut_lineage
from telemetra.sources import tables


def daily_alert_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """New alerts per UTC day and alert level across the fleet."""
    rows = summaries.alert_count_window(spark, data_dir)
    return reports.alerts_by_level(rows, ["cur_date"]).select("cur_date", "alert_level", "alert_ct")


def daily_heat_by_power_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Motor heat maxima and weighted averages per UTC day and power type."""
    rows = summaries.motor_heat_window(spark, data_dir)
    return reports.heat_by_power_type(rows, ["cur_date"])


def vehicle_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance driven and odometer high-water mark per vehicle and day."""
    rows = summaries.distance_window(spark, data_dir)
    return rows.groupBy("vin", "cur_date").agg(
        F.sum("one_count").cast("long").alias("distance"),
        F.max("mileage").cast("long").alias("max_mileage"),
    )


def vehicle_daily_charge_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge cycles (fast and slow) per vehicle and day."""
    rows = summaries.charge_cycles_window(spark, data_dir)
    return rows.groupBy("vin", "cur_date").agg(
        F.sum("charge_cycles").cast("long").alias("charge_cycles"),
        F.sum("charge_fast_cycles").cast("long").alias("charge_fast_cycles"),
        F.sum("charge_slow_cycles").cast("long").alias("charge_slow_cycles"),
    )


def charging_average_voltage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frame-weighted charging averages per day and charge type, from the
    mergeable sums and counts of the charge summary."""
    rows = summaries.charge_totals_window(spark, data_dir)
    n = F.sum("num")
    return rows.groupBy("cur_date", "charge_type").agg(
        n.cast("long").alias("frames"),
        (F.sum("total_vol") / n).cast("double").alias("avg_voltage"),
        (F.sum("total_electric_current") / n).cast("double").alias("avg_current"),
        (F.sum("total_insulation_resistance") / n).cast("double").alias("avg_insulation_resistance"),
    )


def battery_spread_daily_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widest 5-minute cell-voltage spread and over-voltage onsets per day."""
    rows = summaries.voltage_spread_window(spark, data_dir)
    return rows.groupBy("vin", "cur_date").agg(
        F.max("battery_max_diff_voltage").alias("max_diff_voltage"),
        F.max("battery_max_voltage").alias("max_voltage"),
        F.sum("battery_voltage_warn_times").cast("long").alias("warn_times"),
    )


def alerts_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """New alerts per day, company and brand, and how many vehicles had any."""
    rows = summaries.alert_count_window(spark, data_dir)
    per_vehicle = rows.groupBy("cur_date", "company", "trademark", "vin").agg(
        F.sum("alert_ct").alias("_ct")
    )
    return per_vehicle.groupBy("cur_date", "company", "trademark").agg(
        F.sum("_ct").cast("long").alias("alert_ct"),
        F.count(F.when(F.col("_ct") > 0, F.lit(1))).cast("long").alias("vehicles"),
    )


# Top-k runs in two stages so no single task ranks a whole day: first within
# hash slices of the vehicles, then among the slices' leaders.
TOP_K_SLICES = 64


def top_per_day(per_vehicle: DataFrame, k: int, score: str) -> DataFrame:
    """The ``k`` vehicles with the highest ``score`` per day, ties by vin."""
    order = [F.col(score).desc(), F.col("vin").asc()]
    sliced = per_vehicle.withColumn("_slice", F.pmod(F.xxhash64("vin"), F.lit(TOP_K_SLICES)))
    first = sliced.withColumn(
        "_r", F.row_number().over(Window.partitionBy("cur_date", "_slice").orderBy(*order))
    ).where(F.col("_r") <= k)
    ranked = first.withColumn(
        "rank", F.row_number().over(Window.partitionBy("cur_date").orderBy(*order))
    ).where(F.col("rank") <= k)
    return ranked.select("cur_date", F.col("rank").cast("int").alias("rank"), "vin", score)


def top_alerting_vehicles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per day, the ``k`` vehicles with the most new alerts (above 0)."""
    rows = summaries.alert_count_window(spark, data_dir)
    per_vehicle = (
        rows.groupBy("cur_date", "vin")
        .agg(F.sum("alert_ct").cast("long").alias("alert_ct"))
        .where(F.col("alert_ct") > 0)
    )
    return top_per_day(per_vehicle, k, "alert_ct")


def _power_type(df: DataFrame, reg: DataFrame) -> DataFrame:
    return enrich(df, reg, ["power_type"])


def _day_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    dated = frames(spark, data_dir, F.col("timestamp").isNotNull())
    return dated.withColumn("cur_date", utc_day(F.col("timestamp")))


def _shared_frames(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Distinct frames with the ``columns`` of a report, materialised: the report's
    measures all start from them, and the landed log is read and hashed once."""
    dated = frames(spark, data_dir, F.col("timestamp").isNotNull())
    return cut_lineage(dated.select("vin", "timestamp", *columns))


def _per_vehicle_day(parts: list[DataFrame], sums: list[str], others: list[Column]) -> DataFrame:
    """One row per vehicle and day from measures of several summaries: their rows are
    stacked, so one shuffle brings all measures together. Missing sums are 0."""
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    totals = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in sums]
    return stacked.groupBy("vin", "cur_date").agg(*totals, *others)


def fleet_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and power type: vehicles, frames, distance, new alerts,
    overheating onsets and charge cycles."""
    fr = _shared_frames(
        spark,
        data_dir,
        ["car_status", "mileage", "alarm_level", "alarm_sign", "max_temperature", "charge_status", "electric_current"],
    )
    day = ["vin", "cur_date"]
    counted = fr.select("vin", utc_day(F.col("timestamp")).alias("cur_date")).groupBy(*day)
    sums = ["frames", "distance", "alert_onsets", "overheat_onsets", "charge_cycles"]
    per_vehicle = _per_vehicle_day(
        [
            counted.agg(F.count(F.lit(1)).alias("frames")),
            windows.distance(fr).select(*day, F.col("one_count").alias("distance")),
            windows.alert_counts(fr).select(*day, F.col("alert_ct").alias("alert_onsets")),
            windows.battery_heat(fr).select(*day, F.col("battery_abnormal_ct").alias("overheat_onsets")),
            windows.charge_cycles(fr).select(*day, "charge_cycles"),
        ],
        sums,
        [],
    )
    return (
        _power_type(per_vehicle, register(spark, data_dir))
        .groupBy("cur_date", "power_type")
        .agg(F.count(F.lit(1)).alias("vehicles"), *[F.sum(c).alias(c) for c in sums])
    )


def vehicle_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """One battery and drive health row per vehicle and day."""
    fr = _shared_frames(
        spark,
        data_dir,
        ["car_status", "mileage", "max_temperature", "insulation_resistance", "max_voltage", "min_voltage"],
    )
    day = ["vin", "cur_date"]
    base = fr.withColumn("cur_date", utc_day(F.col("timestamp"))).groupBy(*day).agg(
        F.max("max_temperature").alias("max_temperature"),
        F.min("insulation_resistance").alias("min_insulation_resistance"),
    )
    volt = windows.voltage_spread(fr).select(
        *day,
        F.col("battery_voltage_warn_times").alias("overvoltage_onsets"),
        F.col("battery_max_diff_voltage").alias("max_diff_voltage"),
    )
    rows = _per_vehicle_day(
        [
            base,
            windows.battery_heat(fr).select(*day, F.col("battery_abnormal_ct").alias("overheat_onsets")),
            volt,
            windows.distance(fr).select(*day, F.col("one_count").alias("distance")),
        ],
        ["overheat_onsets", "overvoltage_onsets", "distance"],
        [
            F.max("max_temperature").alias("max_temperature"),
            F.min("min_insulation_resistance").alias("min_insulation_resistance"),
            F.max("max_diff_voltage").alias("max_diff_voltage"),
        ],
    )
    return rows.select(
        *day,
        "max_temperature",
        "min_insulation_resistance",
        "overheat_onsets",
        "overvoltage_onsets",
        "max_diff_voltage",
        "distance",
    )


def active_vehicles_daily_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct vehicles per day and power type (HyperLogLog++).

    Frames shrink to vehicles and days before the register is joined."""
    r = tables.readings(spark, data_dir).where(F.col("timestamp").isNotNull())
    r = r.select("vin", utc_day(F.col("timestamp")).alias("cur_date")).distinct()
    r = _power_type(r, register(spark, data_dir))
    return r.groupBy("cur_date", "power_type").agg(
        F.approx_count_distinct("vin", rsd=0.01).cast("double").alias("vehicles")
    )


# Rank accuracy of the percentile sketches: error at most n / 10000 positions.
SKETCH_ACCURACY = 10_000


def _quantiles(col: Column, qs: list[float]) -> Column:
    return F.percentile_approx(col, qs, SKETCH_ACCURACY)


def battery_temperature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, p95 and p99 of the highest battery temperature per day and power type.

    Frames are counted per temperature before the register is joined, so that a busy
    vehicle adds a few rows only; the counts then give the ranks.
    """
    f = _day_frames(spark, data_dir).where(F.col("max_temperature").isNotNull())
    counted = f.groupBy("vin", "cur_date", "max_temperature").agg(F.count(F.lit(1)).alias("n"))
    group = ["cur_date", "power_type"]
    each = _power_type(counted, register(spark, data_dir)).groupBy(*group, "max_temperature").agg(F.sum("n").alias("n"))
    by_group = Window.partitionBy(*group)
    ranked = each.withColumn("_up_to", F.sum("n").over(by_group.orderBy("max_temperature"))).withColumn("_all", F.sum("n").over(by_group))
    quantile = lambda q: F.min(F.when(F.col("_up_to") >= F.ceil(F.col("_all") * q), F.col("max_temperature")))
    return ranked.groupBy(*group).agg(
        F.sum("n").alias("frames"), quantile(0.5).alias("p50"), quantile(0.95).alias("p95"), quantile(0.99).alias("p99")
    )


def cell_voltage_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th and 95th percentile of single cell voltages per vehicle
    and day, with the exact count and maximum."""
    f = _day_frames(spark, data_dir).where(F.col("vin").isNotNull())
    cells = f.select("vin", "cur_date", F.explode("battery_voltages").alias("v")).where(
        F.col("v").isNotNull()
    )
    g = cells.groupBy("vin", "cur_date").agg(
        F.count(F.lit(1)).alias("cells"),
        _quantiles(F.col("v"), [0.05, 0.95]).alias("_q"),
        F.max("v").alias("max_cell"),
    )
    return g.select(
        "vin", "cur_date", "cells", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p95"), "max_cell"
    )


def charge_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charging sessions per vehicle: start, end, frames, fast or slow start,
    highest current and the sum of voltage × current in device units."""
    from telemetra.operators import episodes

    return episodes.charge_sessions(keyed_frames(spark, data_dir))


def alert_level_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle and day, how often the alarm level rose, the highest level
    and when it first rose: worsening faults."""
    from telemetra.operators import episodes

    return episodes.level_escalations(keyed_frames(spark, data_dir))


def weak_cell_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle and battery cell, its average voltage beside its pack's, and how often it
    was the lowest: cells that fall behind show first here."""
    return cells.cell_averages(frames(spark, data_dir))


def fault_codes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, component and fault code, the frames and vehicles that reported it."""
    return cells.fault_code_counts(frames(spark, data_dir, F.col("timestamp").isNotNull()))
