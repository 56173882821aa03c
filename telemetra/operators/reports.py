"""Dashboard reports over the window summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def level_as_int(text: Column) -> Column:
    """The alert level text read as an integer; null when it is not one."""
    return text.try_cast("int")


def alerts_by_level(summary: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Sum of ``alert_ct`` per alert level text (plus ``groups``), with the
    level read as an integer. Not ordered; see ``order_by_level_text``."""
    g = summary.groupBy(*(groups or []), F.col("alert_level").alias("_lvl")).agg(
        F.sum("alert_ct").cast("long").alias("alert_ct")
    )
    return g.select(*(groups or []), "_lvl", level_as_int(F.col("_lvl")).alias("alert_level"), "alert_ct")


def order_by_level_text(levels: DataFrame) -> DataFrame:
    """Order by the level as text, ascending: '10' sorts before '2'."""
    return levels.orderBy(F.col("_lvl").asc_nulls_first()).select("alert_level", "alert_ct")


def alert_series(summary: DataFrame) -> DataFrame:
    """Per day, levels and totals as two aligned arrays ordered by level text."""
    per_level = alerts_by_level(summary, ["cur_date"])
    per_day = per_level.groupBy("cur_date").agg(
        F.array_sort(F.collect_list(F.struct("_lvl", "alert_level", "alert_ct"))).alias("_s")
    )
    return per_day.select(
        "cur_date",
        F.transform("_s", lambda s: s["alert_level"]).alias("categories"),
        F.transform("_s", lambda s: s["alert_ct"]).alias("data"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def heat_by_power_type(motor_summary: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Maxima and motor-reading-weighted averages per power type."""
    ct = F.sum("motor_acc_ct")
    return motor_summary.groupBy(*(groups or []), "power_type").agg(
        F.max("motor_max_temperature").alias("motor_max_temperature"),
        F.max("control_max_temperature").alias("control_max_temperature"),
        _ratio(F.sum("motor_acc_temperature"), ct).alias("motor_avg_temperature"),
        _ratio(F.sum("control_acc_temperature"), ct).alias("control_avg_temperature"),
    )


# Dashboard order of the four motor heat indicators.
HEAT_INDICATORS = [
    "motor_max_temperature",
    "motor_avg_temperature",
    "control_max_temperature",
    "control_avg_temperature",
]


def heat_indicators(motor_summary: DataFrame) -> DataFrame:
    """Per day and power type, one (position, name, value) row per indicator."""
    h = heat_by_power_type(motor_summary, ["cur_date"])
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(name).alias("name"),
                F.col(name).cast("double").alias("value"),
            )
            for i, name in enumerate(HEAT_INDICATORS)
        ]
    )
    return h.select("cur_date", "power_type", F.inline(entries))
