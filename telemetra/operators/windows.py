"""Tumbling event-time window summaries per vehicle.

Windows are epoch-aligned ``[stt, edt)``; ``cur_date`` is the UTC day of the
window start. Each summary is a grouped aggregate over (window, vin), which
Spark runs as a partial aggregate before the shuffle, so a vehicle with many
frames adds rows to a map-side buffer, not to one reducer's input. Register
attributes are attached after aggregation (``dimensions.enrich``).

Empty windows give no row; a window whose flags are all 0 does.

Every summary also runs in arrival order for the continuous jobs: pass
frames carrying ``_arrival`` and the table of window closings as ``live``
(``streaming.replay``). State then follows arrival order, and rows that arrive
after their window has closed feed the state but no window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.motors import mean_current, motor_fold_columns
from telemetra.functions.timefmt import minutes, window_bounds, window_end_ms
from telemetra.operators import details, episodes

ARRIVAL = "_arrival"
# Columns of the table of closings: a window's end, and the last arrival (epoch µs) that
# still counts for it.
WINDOW_END, CLOSED = "_window_end", "_closed"

ALERT_WINDOW = minutes(30)
BATTERY_HEAT_WINDOW = minutes(30)
MOTOR_HEAT_WINDOW = minutes(30)
MOTOR_CURRENT_WINDOW = minutes(10)
CHARGE_WINDOW = minutes(3)
DISCHARGE_WINDOW = minutes(3)
VOLTAGE_WINDOW = minutes(5)
CYCLE_WINDOW = minutes(10)
DISTANCE_WINDOW = minutes(3)


def tumble(
    rows: DataFrame,
    size_ms: int,
    measures: list[Column],
    keys: list[Column] | None = None,
    live: DataFrame | None = None,
) -> DataFrame:
    """Group ``rows`` by window of ``timestamp`` and ``vin`` (plus ``keys``).

    With ``live``, rows that arrive after their window has closed are left out.
    """
    if live is not None:
        rows = in_time(rows, live, size_ms)
    groups = [*window_bounds(F.col("timestamp"), size_ms), F.col("vin"), *(keys or [])]
    return rows.groupBy(*groups).agg(*measures)


def flag_late(rows: DataFrame, closings: DataFrame, size_ms: int, out: str) -> DataFrame:
    """Add ``out``: whether a row arrives after its window has closed.

    ``closings`` has one row per window end, so it is small next to the rows whatever
    the fleet's size.
    """
    ended = rows.withColumn(WINDOW_END, window_end_ms(F.col("timestamp"), size_ms))
    late = F.coalesce(F.col(ARRIVAL) > F.col(CLOSED), F.lit(False))
    return ended.join(closings, WINDOW_END, "left").select(*rows.columns, late.alias(out))


def in_time(rows: DataFrame, closings: DataFrame, size_ms: int) -> DataFrame:
    """Rows that arrive before their window is closed."""
    return flag_late(rows, closings, size_ms, "_late").where("not _late").drop("_late")


def _rule_args(live: DataFrame | None) -> dict:
    return {} if live is None else {"seq": [ARRIVAL]}


def _live_columns(live: DataFrame | None) -> list[str]:
    return [] if live is None else [ARRIVAL]


def alert_counts(frames: DataFrame, size_ms: int = ALERT_WINDOW, live: DataFrame | None = None) -> DataFrame:
    """New alerts per vehicle, alarm level (as text) and window."""
    k = episodes.alert_onsets(frames, **_rule_args(live))
    return tumble(
        k,
        size_ms,
        [F.sum("alert_ct").cast("long").alias("alert_ct")],
        [F.col("alarm_level").cast("string").alias("alert_level")],
        live,
    )


def battery_heat(frames: DataFrame, size_ms: int = BATTERY_HEAT_WINDOW, live: DataFrame | None = None) -> DataFrame:
    """Highest battery temperature and overheating onsets per window."""
    k = episodes.overheat_onsets(frames, **_rule_args(live))
    return tumble(
        k,
        size_ms,
        [
            F.max("max_temperature").alias("max_temperature"),
            F.sum("battery_abnormal_ct").cast("long").alias("battery_abnormal_ct"),
        ],
        live=live,
    )


def motor_rows(frames: DataFrame, live: DataFrame | None = None) -> DataFrame:
    """Running frames with a non-empty motor list, folded per frame."""
    m = frames.where(F.col("car_status") == details.RUNNING).where(
        F.col("vin").isNotNull() & F.col("timestamp").isNotNull() & (F.size("motor_list") > 0)
    )
    return m.select("vin", "timestamp", *motor_fold_columns(), *_live_columns(live))


def motor_heat(frames: DataFrame, size_ms: int = MOTOR_HEAT_WINDOW, live: DataFrame | None = None) -> DataFrame:
    """Motor and controller temperature maxima and sums over all motors."""
    return tumble(
        motor_rows(frames, live),
        size_ms,
        [
            F.max("motor_max_temperature").alias("motor_max_temperature"),
            F.max("control_max_temperature").alias("control_max_temperature"),
            F.sum("motor_acc_temperature").cast("long").alias("motor_acc_temperature"),
            F.sum("control_acc_temperature").cast("long").alias("control_acc_temperature"),
            F.sum("motor_acc_ct").cast("long").alias("motor_acc_ct"),
        ],
        live=live,
    )


def mean_current_rows(frames: DataFrame, live: DataFrame | None = None) -> DataFrame:
    """Running frames with two leading motors, and their mean current."""
    m = frames.where(F.col("car_status") == details.RUNNING).where(
        F.col("vin").isNotNull() & F.col("timestamp").isNotNull()
    )
    return m.select(
        "vin", "timestamp", mean_current().alias("mean_current"), *_live_columns(live)
    ).where(F.col("mean_current").isNotNull())


def motor_current(frames: DataFrame, size_ms: int = MOTOR_CURRENT_WINDOW, live: DataFrame | None = None) -> DataFrame:
    """Sum of the two-motor mean currents and the number of frames summed."""
    return tumble(
        mean_current_rows(frames, live),
        size_ms,
        [
            F.sum("mean_current").alias("sum_electric"),
            F.count(F.lit(1)).cast("int").alias("electric_count"),
        ],
        live=live,
    )


def _electric_totals(rows: DataFrame, size_ms: int, live: DataFrame | None = None) -> DataFrame:
    rows = rows.where(
        F.col("vin").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("voltage").isNotNull()
        & F.col("electric_current").isNotNull()
        & F.col("insulation_resistance").isNotNull()
    )
    return tumble(
        rows,
        size_ms,
        [
            F.sum(F.col("voltage").cast("long")).alias("total_vol"),
            F.sum(F.col("electric_current").cast("long")).alias("total_electric_current"),
            F.sum(F.col("insulation_resistance").cast("long")).alias("total_insulation_resistance"),
            F.count(F.lit(1)).alias("num"),
        ],
        live=live,
    )


def charge_totals(frames: DataFrame, size_ms: int = CHARGE_WINDOW, live: DataFrame | None = None) -> DataFrame:
    """Sums of voltage, current and insulation and the count while charging."""
    rows = details.charging(frames, extra=_live_columns(live))
    return _electric_totals(rows, size_ms, live)


def discharge_totals(frames: DataFrame, size_ms: int = DISCHARGE_WINDOW, live: DataFrame | None = None) -> DataFrame:
    """The same totals while driving on electric power."""
    rows = details.discharging(frames, extra=_live_columns(live))
    return _electric_totals(rows, size_ms, live)


def voltage_spread(
    frames: DataFrame,
    size_ms: int = VOLTAGE_WINDOW,
    ttl_ms: int | None = episodes.LATCH_TTL_MS,
    live: DataFrame | None = None,
) -> DataFrame:
    """Highest cell voltage, window spread (max - min) and over-voltage onsets."""
    args = _rule_args(live)
    args["keep"] = ["min_voltage", *args.get("keep", [])]
    k = episodes.overvoltage_onsets(frames, ttl_ms=ttl_ms, **args)
    return tumble(
        k,
        size_ms,
        [
            F.max("max_voltage").alias("battery_max_voltage"),
            (F.max("max_voltage") - F.min("min_voltage")).alias("battery_max_diff_voltage"),
            F.sum("battery_voltage_warn_times").cast("int").alias("battery_voltage_warn_times"),
        ],
        live=live,
    )


def charge_cycles(
    frames: DataFrame,
    size_ms: int = CYCLE_WINDOW,
    ttl_ms: int | None = episodes.LATCH_TTL_MS,
    live: DataFrame | None = None,
) -> DataFrame:
    """Charge-cycle starts per window, split fast and slow."""
    k = episodes.charge_onsets(frames, ttl_ms=ttl_ms, **_rule_args(live))
    return tumble(
        k,
        size_ms,
        [
            F.sum("charge_cycles").cast("int").alias("charge_cycles"),
            F.sum("charge_slow_cycles").cast("int").alias("charge_slow_cycles"),
            F.sum("charge_fast_cycles").cast("int").alias("charge_fast_cycles"),
        ],
        live=live,
    )


def distance(frames: DataFrame, size_ms: int = DISTANCE_WINDOW, live: DataFrame | None = None) -> DataFrame:
    """Odometer high-water mark and distance gained per window."""
    k = episodes.odometer_deltas(frames, **_rule_args(live))
    return tumble(
        k,
        size_ms,
        [
            F.max("mileage").cast("long").alias("mileage"),
            F.sum("one_count").cast("long").alias("one_count"),
        ],
        live=live,
    )
