"""Ordered per-key scans that never put one key's whole history in one task.

The per-vehicle rules (new alerts, overheating, latches, odometer) look at the
rows before each row of the same vehicle. A plain window partitioned by ``vin``
sends all of a vehicle's rows to one task, and one vehicle can carry a large
share of all telemetry. Here the time axis is cut into fixed slices: each
(key, slice) is scanned on its own, and what a slice needs from the slices
before or after it comes from a small per-slice summary (one row per key and
non-empty slice, so its size is bounded by the time span, not by the data). A
slice holds one vehicle's rows of one short period only.

Values scanned must be functions of the ordering columns wherever rows tie on
all ordering columns, so that tied rows are interchangeable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of a time slice in the units of the slicing column (milliseconds). A vehicle
# sends a few frames a minute: much shorter slices would hold hardly more than one row
# each, and their summary would be nearly as long as the data.
SLICE_MS = 600_000
# Arrival order counts microseconds; its slices are ten minutes long as well.
SLICE_WIDTHS = {"_arrival": 600_000_000}

PREV = "prev"  # value on the previous row; null on the first row
PREV_NONNULL = "prev_nonnull"  # last non-null value among earlier rows
MAX_BEFORE = "max_before"  # maximum over earlier rows
SUM_THROUGH = "sum_through"  # running sum including the current row
MIN_AFTER = "min_after"  # minimum over the current and later rows
IS_FIRST = "is_first"  # true on the key's first row


@dataclass(frozen=True)
class Scan:
    kind: str
    source: str | None
    out: str


def ordered_scan(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    order: list[str],
    scans: list[Scan],
    slice_width: int | None = None,
    distinct_on: list[str] | None = None,
) -> DataFrame:
    """Add the requested scans to ``df``.

    ``keys`` and ``time_col`` must be non-null; ``order`` starts with
    ``time_col`` and lists ascending sort columns. With ``distinct_on``,
    rows repeating those columns count once: the rows are hash-partitioned
    by (keys, slice) a single time, and both the dedup and the scan reuse
    that partitioning (repeats share keys and time, hence the slice).
    """
    sl = "_slice"
    slice_width = slice_width or SLICE_WIDTHS.get(time_col, SLICE_MS)
    x = df.withColumn(sl, F.floor(F.col(time_col) / F.lit(slice_width)))
    if distinct_on:
        x = x.repartition(*keys, sl).dropDuplicates([*keys, sl, *distinct_on])
    inner = Window.partitionBy(*keys, sl).orderBy(*order)
    before = inner.rowsBetween(Window.unboundedPreceding, -1)
    through = inner.rowsBetween(Window.unboundedPreceding, 0)
    after = inner.rowsBetween(0, Window.unboundedFollowing)
    rank = "_rank_in_slice"
    last_key = F.struct(*order)

    local: list[Column] = [F.row_number().over(inner).alias(rank)]
    summary: list[Column] = [F.count(F.lit(1)).alias("_n")]
    for s in scans:
        if s.kind == IS_FIRST:
            continue
        c = F.col(s.source)
        if s.kind == PREV:
            local.append(F.lag(c).over(inner).alias(f"_in_{s.out}"))
            summary.append(F.max_by(c, last_key).alias(f"_sum_{s.out}"))
        elif s.kind == PREV_NONNULL:
            local.append(F.last(c, ignorenulls=True).over(before).alias(f"_in_{s.out}"))
            summary.append(
                F.max_by(c, F.when(c.isNotNull(), last_key)).alias(f"_sum_{s.out}")
            )
        elif s.kind == MAX_BEFORE:
            local.append(F.max(c).over(before).alias(f"_in_{s.out}"))
            summary.append(F.max(c).alias(f"_sum_{s.out}"))
        elif s.kind == SUM_THROUGH:
            local.append(F.sum(c).over(through).alias(f"_in_{s.out}"))
            summary.append(F.sum(c).alias(f"_sum_{s.out}"))
        elif s.kind == MIN_AFTER:
            local.append(F.min(c).over(after).alias(f"_in_{s.out}"))
            summary.append(F.min(c).alias(f"_sum_{s.out}"))
        else:
            raise ValueError(f"unknown scan kind {s.kind}")

    scanned = x.select("*", *local)

    per_slice = x.groupBy(*keys, sl).agg(*summary)
    across = Window.partitionBy(*keys).orderBy(sl)
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    later = across.rowsBetween(1, Window.unboundedFollowing)
    carry: list[Column] = [F.sum("_n").over(earlier).alias("_rows_before")]
    for s in scans:
        if s.kind == IS_FIRST:
            continue
        v = F.col(f"_sum_{s.out}")
        if s.kind == PREV:
            carry.append(F.lag(v).over(across).alias(f"_carry_{s.out}"))
        elif s.kind == PREV_NONNULL:
            carry.append(F.last(v, ignorenulls=True).over(earlier).alias(f"_carry_{s.out}"))
        elif s.kind == MAX_BEFORE:
            carry.append(F.max(v).over(earlier).alias(f"_carry_{s.out}"))
        elif s.kind == SUM_THROUGH:
            carry.append(F.sum(v).over(earlier).alias(f"_carry_{s.out}"))
        elif s.kind == MIN_AFTER:
            carry.append(F.min(v).over(later).alias(f"_carry_{s.out}"))
    carried = per_slice.select(*keys, sl, *carry)

    joined = scanned.join(carried, on=[*keys, sl], how="left")
    first_in_slice = F.col(rank) == 1
    outputs: list[Column] = []
    for s in scans:
        inn, car = F.col(f"_in_{s.out}"), F.col(f"_carry_{s.out}")
        if s.kind == PREV:
            val = F.when(first_in_slice, car).otherwise(inn)
        elif s.kind == PREV_NONNULL:
            val = F.coalesce(inn, car)
        elif s.kind == MAX_BEFORE:
            val = F.greatest(inn, car)
        elif s.kind == SUM_THROUGH:
            zero = F.lit(0)
            val = F.when(inn.isNull() & car.isNull(), F.lit(None)).otherwise(
                F.coalesce(inn, zero) + F.coalesce(car, zero)
            )
        elif s.kind == MIN_AFTER:
            val = F.least(inn, car)
        else:
            val = first_in_slice & (F.coalesce(F.col("_rows_before"), F.lit(0)) == 0)
        outputs.append(val.alias(s.out))
    return joined.select(*df.columns, *outputs)


def drop_repeats_by(df: DataFrame, fingerprint_cols: list[str]) -> list[str] | None:
    """The fingerprint columns to deduplicate on, when ``df`` carries them."""
    return fingerprint_cols if all(c in df.columns for c in fingerprint_cols) else None
