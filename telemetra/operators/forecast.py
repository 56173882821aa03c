"""Forecast of overheating batteries, learnt from how earlier frames went on.

Frames that look alike (temperature, and how it moved since the frame before) are
counted together, and the share of them that overheated soon is the forecast. Kinds
that were seen rarely lean on the share of their temperature, and that on the share
of all frames. The counts are one small table, whatever the number of frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.operators.episodes import OVERHEAT_LIMIT
from telemetra.operators.scan import MIN_AFTER, PREV, Scan, ordered_scan

HORIZON_MS = 10 * 60_000
#: Temperatures and their changes are told apart in steps of this.
STEP = 10
#: Furthest steps below the limit, and of a change, that are told apart.
STEPS_BELOW, STEPS_MOVED = 20, 5
#: Frames that the wider group's share weighs as much as.
PRIOR_FRAMES = 50


def outcomes(frames: DataFrame, limit: int = OVERHEAT_LIMIT, horizon_ms: int = HORIZON_MS) -> DataFrame:
    """Frames at or below ``limit`` and whether the vehicle has a later one above it
    within ``horizon_ms``, with the steps (``_below``, ``_moved``) that forecasts use.

    ``frames`` must be distinct. One with the same timestamp is not later.
    """
    hot = F.col("max_temperature") > limit
    rows = (
        frames.where("vin is not null and timestamp is not null and max_temperature is not null")
        .select("vin", "timestamp", "max_temperature")
        .select("*", F.when(hot, F.col("timestamp")).alias("_hot_at"), (~hot).cast("int").alias("_cool"))
    )
    # Hot frames go first within a timestamp, so those after a cool frame are later.
    scans = [Scan(MIN_AFTER, "_hot_at", "_next_hot"), Scan(PREV, "max_temperature", "_previous")]
    seen = ordered_scan(rows, ["vin"], "timestamp", ["timestamp", "_cool", "max_temperature"], scans).where(~hot)
    soon = F.coalesce(F.col("_next_hot") - F.col("timestamp") <= horizon_ms, F.lit(False))
    below = F.least(F.floor((F.lit(limit) - F.col("max_temperature")) / STEP), F.lit(STEPS_BELOW))
    moved = F.round((F.col("max_temperature") - F.col("_previous")) / STEP)
    moved = F.greatest(F.least(moved, F.lit(STEPS_MOVED)), F.lit(-STEPS_MOVED))
    # A first frame has moved by an amount of its own.
    return seen.select(
        "vin", "timestamp", "max_temperature", soon.alias("overheated"), below.cast("int").alias("_below"), F.coalesce(moved, F.lit(STEPS_MOVED + 1)).cast("int").alias("_moved")
    )


def learn(known: DataFrame) -> dict[tuple[int, int], float]:
    """The share of frames that overheated soon, for every kind of frame.

    ``known`` are ``outcomes``. The driver gets one row of counts per kind, of which there
    are ``(STEPS_BELOW + 1) * (2 * STEPS_MOVED + 2)`` at most.
    """
    counts = {
        (r["_below"], r["_moved"]): (r["hot"], r["frames"])
        for r in known.groupBy("_below", "_moved").agg(F.count_if("overheated").alias("hot"), F.count(F.lit(1)).alias("frames")).collect()
    }
    below, moved = range(STEPS_BELOW + 1), range(-STEPS_MOVED, STEPS_MOVED + 2)

    def share(kinds: list[tuple[int, int]], wider: float) -> float:
        hot, frames = (sum(counts[k][i] for k in kinds if k in counts) for i in (0, 1))
        return (hot + PRIOR_FRAMES * wider) / (frames + PRIOR_FRAMES)

    overall = share(list(counts), 0.5)
    at_level = {b: share([(b, m) for m in moved], overall) for b in below}
    return {(b, m): share([(b, m)], at_level[b]) for b in below for m in moved}


def forecast(frames: DataFrame, split_ms: int, limit: int = OVERHEAT_LIMIT, horizon_ms: int = HORIZON_MS) -> DataFrame:
    """Forecasts for the frames from ``split_ms`` on, learnt from those before it.

    Frames whose ten minutes reach past the split teach nothing, since their outcome was
    not known then. Without earlier frames every score is 0.5.
    """
    rows = outcomes(frames, limit, horizon_ms)
    shares = learn(rows.where(F.col("timestamp") + horizon_ms < split_ms))
    table = frames.sparkSession.createDataFrame([(*kind, share) for kind, share in shares.items()], "_below int, _moved int, score double")
    later = rows.where(F.col("timestamp") >= split_ms).join(F.broadcast(table), ["_below", "_moved"])
    return later.select("vin", "timestamp", "max_temperature", "overheated", "score")
