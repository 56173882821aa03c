"""Window bounds, day labels and local-time range bounds.

Telemetry time is epoch milliseconds. Tumbling windows are aligned to the
epoch; bounds are timestamps (UTC session) and the day of a window is the day
of its start.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000


def minutes(n: int) -> int:
    return n * MINUTE_MS


def window_start_ms(ts_ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned window of length ``size_ms`` holding ts."""
    return ts_ms - F.pmod(ts_ms, F.lit(size_ms))


def window_end_ms(ts_ms: Column, size_ms: int) -> Column:
    """End of the epoch-aligned window of length ``size_ms`` holding ts."""
    return window_start_ms(ts_ms, size_ms) + F.lit(size_ms)


def window_bounds(ts_ms: Column, size_ms: int) -> list[Column]:
    """``stt``, ``edt`` (timestamps) and ``cur_date`` (UTC day of stt)."""
    start = window_start_ms(ts_ms, size_ms)
    stt = F.timestamp_millis(start)
    return [
        stt.alias("stt"),
        F.timestamp_millis(start + F.lit(size_ms)).alias("edt"),
        F.to_date(stt).alias("cur_date"),
    ]


def utc_day(ts_ms: Column) -> Column:
    """UTC date of an epoch-millisecond instant (session zone is UTC)."""
    return F.to_date(F.timestamp_millis(ts_ms))


def local_text(ts: Column, zone: str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """A UTC timestamp written as local time in ``zone``."""
    return F.date_format(F.from_utc_timestamp(ts, zone), fmt)


def local_bound_ms(text: str, zone: str) -> Column:
    """Epoch ms of local ``yyyy-MM-dd[ HH:mm:ss]`` text read in ``zone``.

    A date alone means local midnight.
    """
    local = F.coalesce(
        F.try_to_timestamp(F.lit(text), F.lit("yyyy-MM-dd HH:mm:ss")),
        F.try_to_timestamp(F.lit(text), F.lit("yyyy-MM-dd")),
    )
    return F.unix_millis(F.to_utc_timestamp(local, zone))
