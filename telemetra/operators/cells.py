"""Reports over the elements of a frame's lists: battery cells and fault codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.functions.timefmt import utc_day

FAULT_LISTS = {
    "battery": "custom_battery_alarm_list",
    "motor": "custom_motor_alarm_list",
    "engine": "custom_engine_alarm_list",
    "other": "other_alarm_list",
}


def cell_averages(frames: DataFrame) -> DataFrame:
    """Per ``vin`` and ``cell`` (its place in ``battery_voltages``, from 1): ``frames`` with
    a voltage for it, ``avg_voltage``, ``avg_pack_voltage`` (mean over these frames of the
    mean of all their cells) and ``lowest_frames``, in which no cell had less.

    Cells without a voltage keep their place and are skipped. Sums combine in the tasks
    that read the frames, so long lists add no rows to the shuffle.
    """
    voltages = F.col("battery_voltages")
    known = F.filter(voltages, lambda v: v.isNotNull())
    total = F.aggregate(known, F.lit(0).cast("long"), lambda total, v: total + v)
    mean = F.try_divide(total, F.size(known))
    packs = frames.select("vin", voltages, mean.alias("_mean"), F.array_min(voltages).alias("_lowest"))
    each = packs.select("vin", "_mean", "_lowest", F.posexplode(voltages).alias("_place", "_voltage"))
    return each.where(F.col("_voltage").isNotNull()).groupBy("vin", (F.col("_place") + 1).alias("cell")).agg(
        F.count(F.lit(1)).alias("frames"),
        F.avg("_voltage").alias("avg_voltage"),
        F.avg("_mean").alias("avg_pack_voltage"),
        F.count_if(F.col("_voltage") == F.col("_lowest")).alias("lowest_frames"),
    )


def fault_code_counts(frames: DataFrame) -> DataFrame:
    """Per ``cur_date``, ``component`` and ``fault_code``: ``vehicles`` and ``frames`` that
    reported it. A code counts once in a list, however often it stands there.

    Frames are counted per vehicle first. Vehicles are then counted as rows, so no task
    holds a set of them, also for a code that the whole fleet sends.
    """
    codes = F.array(
        *[
            F.struct(F.lit(component).alias("component"), F.array_distinct(column).alias("_codes"))
            for component, column in FAULT_LISTS.items()
        ]
    )
    lists = frames.select("vin", utc_day(F.col("timestamp")).alias("cur_date"), F.inline(codes))
    each = lists.select("vin", "cur_date", "component", F.explode("_codes").alias("fault_code"))
    key = ["cur_date", "component", "fault_code"]
    per_vehicle = each.where(F.col("fault_code").isNotNull()).groupBy(*key, "vin").agg(F.count(F.lit(1)).alias("n"))
    return per_vehicle.groupBy(*key).agg(F.count(F.lit(1)).alias("vehicles"), F.sum("n").alias("frames"))
