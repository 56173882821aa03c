"""Per-vehicle state rules: one output row per input frame.

Each rule is keyed by ``vin`` (compared exactly), orders a vehicle's frames by
timestamp and then by the fields it reads, and carries its state across
window boundaries. All run on the sliced scan (``operators.scan``), so a
vehicle with a large share of all rows is still spread over many tasks.

Thresholds are parameters; the defaults are the fleet's alarm limits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.operators.frames import FP1, FP2
from telemetra.operators.latch import latch_onsets
from telemetra.operators.scan import MAX_BEFORE, PREV, SUM_THROUGH, Scan, drop_repeats_by, ordered_scan

# Alarm limits in device units: battery overheating above 350, cell
# over-voltage above 35 (exactly 35 neither triggers nor re-arms), fast
# charging above 180; latches re-arm 30 minutes after their last trigger.
OVERHEAT_LIMIT = 350
OVERVOLTAGE_LIMIT = 35
FAST_CHARGE_CURRENT = 180
LATCH_TTL_MS = 30 * 60_000

CHARGE_START_CODES = (1, 2)
CHARGE_REARM_CODES = (3, 4)


def _nonnull(df: DataFrame, *cols: str) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def _select(frames: DataFrame, cols: list[str]) -> tuple[DataFrame, list[str] | None]:
    """Project ``cols``, keeping the frame fingerprint when ``frames`` carries
    one: such frames are not yet deduplicated, and the rule counts each
    fingerprint once inside its own shuffle."""
    fp = drop_repeats_by(frames, [FP1, FP2])
    return frames.select(*dict.fromkeys([*cols, *(fp or [])])), fp


def _seq(seq: list[str] | None) -> tuple[str, list[str]]:
    """Slicing column and order prefix: event time by default, or an explicit
    sequence (such as arrival) followed by event time."""
    if seq:
        return seq[0], [*seq, "timestamp"]
    return "timestamp", ["timestamp"]


def alert_onsets(
    frames: DataFrame, keep: list[str] | None = None, seq: list[str] | None = None
) -> DataFrame:
    """``alert_ct`` = 1 on a vehicle's first alert frame and whenever the alarm
    sign differs from its previous alert frame's; frames without an alert are
    never seen, so a sign repeated after a quiet spell is not new."""
    cols = ["vin", "timestamp", "alarm_level", "alarm_sign", *(keep or []), *(seq or [])]
    f = _nonnull(frames.where(F.col("alarm_level") > 0), "vin", "timestamp", "alarm_sign")
    f, fp = _select(f, cols)
    tcol, order = _seq(seq)
    s = ordered_scan(
        f,
        ["vin"],
        tcol,
        [*order, "alarm_sign", "alarm_level"],
        [Scan(PREV, "alarm_sign", "_prev_sign")],
        distinct_on=fp,
    )
    new = F.col("_prev_sign").isNull() | (F.col("_prev_sign") != F.col("alarm_sign"))
    return s.select(*f.columns, new.cast("int").alias("alert_ct"))


def overheat_onsets(
    frames: DataFrame,
    limit: int = OVERHEAT_LIMIT,
    keep: list[str] | None = None,
    seq: list[str] | None = None,
) -> DataFrame:
    """``battery_abnormal_ct`` = 1 when ``max_temperature`` rises above the limit
    after a frame at or below it (or as the vehicle's first frame)."""
    cols = ["vin", "timestamp", "max_temperature", *(keep or []), *(seq or [])]
    f, fp = _select(_nonnull(frames, "vin", "timestamp", "max_temperature"), cols)
    f = f.withColumn("_hot", (F.col("max_temperature") > limit).cast("int"))
    tcol, order = _seq(seq)
    s = ordered_scan(
        f,
        ["vin"],
        tcol,
        [*order, "max_temperature"],
        [Scan(PREV, "_hot", "_prev_hot")],
        distinct_on=fp,
    )
    onset = (F.col("_hot") == 1) & (F.coalesce(F.col("_prev_hot"), F.lit(0)) == 0)
    return s.select(*[c for c in f.columns if c != "_hot"], onset.cast("int").alias("battery_abnormal_ct"))


def overvoltage_onsets(
    frames: DataFrame,
    ttl_ms: int | None = None,
    limit: int = OVERVOLTAGE_LIMIT,
    keep: list[str] | None = None,
    seq: list[str] | None = None,
) -> DataFrame:
    """``battery_voltage_warn_times`` = 1 at an over-voltage onset.

    The latch starts armed; above the limit an armed latch triggers and
    disarms; below the limit re-arms; exactly the limit changes nothing. With
    ``ttl_ms``, a trigger ``ttl_ms`` or more after the previous one since the
    last re-arm also counts, so long episodes are counted again.
    """
    cols = ["vin", "timestamp", "max_voltage", *(keep or []), *(seq or [])]
    f, fp = _select(_nonnull(frames, "vin", "timestamp", "max_voltage"), cols)
    v = F.col("max_voltage")
    tcol, order = _seq(seq)
    return latch_onsets(
        f,
        ["vin"],
        tcol,
        [*order, "max_voltage"],
        rearm=v < limit,
        candidate=v > limit,
        ttl=ttl_ms,
        out="battery_voltage_warn_times",
        distinct_on=fp,
    )


def charge_onsets(
    frames: DataFrame,
    ttl_ms: int | None = None,
    fast_current: int = FAST_CHARGE_CURRENT,
    keep: list[str] | None = None,
    seq: list[str] | None = None,
) -> DataFrame:
    """Charge-cycle starts with fast/slow split by the starting frame's current.

    Status 1 or 2 starts a cycle when the latch is armed (or, with ``ttl_ms``,
    when the last start since the last re-arm is ``ttl_ms`` or more before);
    status 3 or 4 re-arms; other codes change nothing.
    """
    cols = ["vin", "timestamp", "charge_status", "electric_current", *(keep or []), *(seq or [])]
    f, fp = _select(_nonnull(frames, "vin", "timestamp", "charge_status", "electric_current"), cols)
    st = F.col("charge_status")
    tcol, order = _seq(seq)
    x = latch_onsets(
        f,
        ["vin"],
        tcol,
        [*order, "charge_status", "electric_current"],
        rearm=st.isin(*CHARGE_REARM_CODES),
        candidate=st.isin(*CHARGE_START_CODES),
        ttl=ttl_ms,
        out="charge_cycles",
        distinct_on=fp,
    )
    fast = F.col("electric_current") > fast_current
    return x.select(
        *[c for c in f.columns if c not in (FP1, FP2)],
        "charge_cycles",
        F.when(fast, 0).otherwise(F.col("charge_cycles")).alias("charge_slow_cycles"),
        F.when(fast, F.col("charge_cycles")).otherwise(0).alias("charge_fast_cycles"),
    )


def odometer_deltas(
    frames: DataFrame, keep: list[str] | None = None, seq: list[str] | None = None
) -> DataFrame:
    """Distance gained over the vehicle's highest earlier reading.

    The first frame gains 0. A dip or a zero reading gains 0 and never lowers
    the high-water mark ``mileage``; ``raw_mileage`` is the frame's reading.
    """
    cols = ["vin", "timestamp", "mileage", *(keep or []), *(seq or [])]
    f = _nonnull(frames.where(F.col("car_status") == 1), "vin", "timestamp", "mileage")
    f, fp = _select(f, cols)
    tcol, order = _seq(seq)
    s = ordered_scan(
        f,
        ["vin"],
        tcol,
        [*order, "mileage"],
        [Scan(MAX_BEFORE, "mileage", "_high")],
        distinct_on=fp,
    )
    m, high = F.col("mileage").cast("long"), F.col("_high").cast("long")
    gain = F.when(high.isNull(), F.lit(0).cast("long")).otherwise(
        F.greatest(m - high, F.lit(0).cast("long"))
    )
    level = F.greatest(m, high)
    rest = [c for c in f.columns if c not in ("vin", "timestamp", "mileage", FP1, FP2)]
    return s.select(
        "vin",
        "timestamp",
        F.col("mileage").alias("raw_mileage"),
        level.alias("mileage"),
        gain.alias("one_count"),
        *rest,
    )


def charge_sessions(frames: DataFrame, fast_current: int = FAST_CHARGE_CURRENT) -> DataFrame:
    """Charging sessions per vehicle.

    A session runs from a cycle start (status 1 or 2 while the latch is armed)
    to the next status 3 or 4, and covers the status 1 and 2 frames in
    between. Each is one grouped aggregate over (vehicle, episode), combined
    map-side, so a long session is never gathered in one place.
    """
    cols = ["vin", "timestamp", "charge_status", "electric_current", "voltage"]
    f = _nonnull(frames, "vin", "timestamp", "charge_status", "electric_current")
    f, fp = _select(f, cols)
    st = F.col("charge_status")
    f = f.withColumn("_rearm", st.isin(*CHARGE_REARM_CODES).cast("long"))
    order = ["timestamp", "charge_status", "electric_current"]
    s = ordered_scan(f, ["vin"], "timestamp", order, [Scan(SUM_THROUGH, "_rearm", "_ep")], distinct_on=fp)
    charging = s.where(st.isin(*CHARGE_START_CODES))
    first = F.struct(*order)
    g = charging.groupBy("vin", "_ep").agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("frames"),
        F.min_by("electric_current", first).alias("_start_current"),
        F.max("electric_current").alias("max_current"),
        F.sum(F.col("voltage").cast("long") * F.col("electric_current").cast("long")).alias(
            "energy_proxy"
        ),
    )
    return g.select(
        "vin",
        F.to_date(F.timestamp_millis(F.col("session_start"))).alias("cur_date"),
        "session_start",
        "session_end",
        "frames",
        (F.col("_start_current") > fast_current).alias("fast"),
        "max_current",
        "energy_proxy",
    )


def level_escalations(frames: DataFrame) -> DataFrame:
    """Per vehicle and UTC day: frames whose alarm level rises above the
    vehicle's previous frame's level, the highest level and the first rise.

    Every frame with a level counts, alert or not, in order of timestamp then
    level; the previous frame may lie on an earlier day.
    """
    f = _nonnull(frames, "vin", "timestamp", "alarm_level")
    f, fp = _select(f, ["vin", "timestamp", "alarm_level"])
    s = ordered_scan(
        f,
        ["vin"],
        "timestamp",
        ["timestamp", "alarm_level"],
        [Scan(PREV, "alarm_level", "_prev_level")],
        distinct_on=fp,
    )
    rises = F.col("_prev_level").isNotNull() & (F.col("alarm_level") > F.col("_prev_level"))
    day = F.to_date(F.timestamp_millis(F.col("timestamp")))
    return s.groupBy("vin", day.alias("cur_date")).agg(
        F.count(F.when(rises, F.lit(1))).alias("escalations"),
        F.max("alarm_level").alias("max_level"),
        F.min(F.when(rises, F.col("timestamp"))).alias("first_escalation"),
    )
