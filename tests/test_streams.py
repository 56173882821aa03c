"""Continuous-job results against a sequential model of a live job.

The model walks frames one arrival at a time, keeps the watermark and the
vehicle state as a live job would, and drops late frames from their window.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import duckdb
import pytest

from telemetra.plans import streams

import models


def arrivals(data_dir: str, columns: list[str]) -> list[tuple]:
    """(arrival_us, *columns) per distinct frame, clock faults removed."""
    cols = ", ".join(f'"{c}"' for c in columns)
    sql = f"""
        with first as (
            select * exclude (ingest_time), min(ingest_time) as ingest_time
            from read_parquet('{data_dir}/readings.parquet')
            group by all
        )
        select epoch_us(ingest_time) as arrival, {cols} from first
        where not coalesce(timestamp > epoch_ms(ingest_time) + 600000, false)
    """
    return duckdb.connect().execute(sql).fetchall()


def watermarks(rows: list[tuple], ts_index: int, delay: int) -> dict[int, int | None]:
    newest_by_arrival: dict[int, int] = {}
    for r in rows:
        ts = r[ts_index]
        if ts is None:
            continue
        a = r[0]
        newest_by_arrival[a] = max(newest_by_arrival.get(a, ts), ts)
    marks, seen = {}, None
    for a in sorted({r[0] for r in rows}):
        marks[a] = None if seen is None else seen - delay
        if a in newest_by_arrival:
            seen = newest_by_arrival[a] if seen is None else max(seen, newest_by_arrival[a])
    return marks


def is_late(ts: int, size: int, mark: int | None) -> bool:
    return mark is not None and models.window_start(ts, size) + size <= mark


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def test_distance_stream(spark, data):
    delay, size = 30_000, 180_000
    rows = arrivals(data, ["vin", "timestamp", "car_status", "mileage"])
    marks = watermarks(rows, 2, delay)
    per_vin = defaultdict(list)
    for a, vin, ts, status, m in rows:
        if status == 1 and vin is not None and ts is not None and m is not None:
            per_vin[vin].append((a, ts, m))
    want: dict = {}
    for vin, frames in per_vin.items():
        frames.sort()
        high = None
        for a, ts, m in frames:
            gain = 0 if high is None else max(m - high, 0)
            high = m if high is None else max(high, m)
            if is_late(ts, size, marks[a]):
                continue
            k = (vin, models.window_start(ts, size))
            cur = want.get(k, (None, 0))
            want[k] = (high if cur[0] is None else max(cur[0], high), cur[1] + gain)
    got = {
        (r["vin"], int(r["stt"].timestamp() * 1000)): (r["mileage"], r["one_count"])
        for r in streams.distance_stream(spark, data).collect()
    }
    assert got == want


def test_voltage_spread_stream(spark, data):
    delay, size, ttl = 30_000, 300_000, 1_800_000
    rows = arrivals(data, ["vin", "timestamp", "max_voltage", "min_voltage"])
    marks = watermarks(rows, 2, delay)
    per_vin = defaultdict(list)
    for a, vin, ts, v, lo in rows:
        if vin is not None and ts is not None and v is not None:
            per_vin[vin].append((a, ts, v, lo))
    want: dict = {}
    for vin, frames in per_vin.items():
        frames.sort(key=lambda r: (r[0], r[1], r[2]))
        armed, last = True, None
        for a, ts, v, lo in frames:
            flag = 0
            if v < 35:
                armed, last = True, None
            elif v > 35 and (armed or (last is not None and last <= ts - ttl)):
                flag, armed, last = 1, False, ts
            if is_late(ts, size, marks[a]):
                continue
            k = (vin, models.window_start(ts, size))
            hi, mn, n = want.get(k, (None, None, 0))
            hi = v if hi is None else max(hi, v)
            mn = lo if mn is None else (mn if lo is None else min(mn, lo))
            want[k] = (hi, mn, n + flag)
    want = {k: (hi, None if mn is None else hi - mn, n) for k, (hi, mn, n) in want.items()}
    got = {
        (r["vin"], int(r["stt"].timestamp() * 1000)): (
            r["battery_max_voltage"],
            r["battery_max_diff_voltage"],
            r["battery_voltage_warn_times"],
        )
        for r in streams.voltage_spread_stream(spark, data).collect()
    }
    assert got == want


def test_late_frames_dropped(spark, data):
    delay, size = 30_000, 180_000
    rows = arrivals(data, ["vin", "timestamp"])
    rows = [r for r in rows if r[1] is not None and r[2] is not None]
    marks = watermarks(rows, 2, delay)
    want = Counter()
    for a, vin, ts in rows:
        if is_late(ts, size, marks[a]):
            want[(vin, ts, marks[a], marks[a] + delay - ts)] += 1
    got = Counter(
        (r["vin"], r["timestamp"], r["watermark"], r["lag_ms"])
        for r in streams.late_frames_dropped(spark, data).collect()
    )
    assert got == want
    assert sum(want.values()) > 0


def test_arrival_ordered_latch_with_short_expiry(spark, data):
    # A 3-minute expiry makes long trigger chains in arrival order, where
    # event times can step back.
    from telemetra.operators import episodes
    from telemetra.sources import tables
    from telemetra.streaming import replay

    ttl = 180_000
    rows = arrivals(data, ["vin", "timestamp", "max_voltage"])
    want = Counter()
    per_vin = defaultdict(list)
    for a, vin, ts, v in rows:
        if vin is not None and ts is not None and v is not None:
            per_vin[vin].append((a, ts, v))
    for vin, frames in per_vin.items():
        frames.sort()
        armed, last = True, None
        for a, ts, v in frames:
            flag = 0
            if v < 35:
                armed, last = True, None
            elif v > 35 and (armed or (last is not None and last <= ts - ttl)):
                flag, armed, last = 1, False, ts
            want[(vin, ts, v, flag)] += 1
    live = replay.arrivals(tables.readings(spark, data))
    got = episodes.overvoltage_onsets(live, ttl_ms=ttl, seq=["_arrival"])
    assert Counter(
        (r["vin"], r["timestamp"], r["max_voltage"], r["battery_voltage_warn_times"]) for r in got.collect()
    ) == want


def test_late_frames_by_job_counts_each_jobs_late_frames(spark, data):
    rows = arrivals(data, ["vin", "timestamp"])
    rows = [r for r in rows if r[1] is not None and r[2] is not None]
    got = {r["job"]: (r["late_frames"], r["max_lag_ms"]) for r in streams.late_frames_by_job(spark, data).collect()}
    assert set(got) == set(streams.JOB_TIMING)
    for job, (size, delay) in streams.JOB_TIMING.items():
        marks = watermarks(rows, 2, delay)
        lags = [marks[a] + delay - ts for a, _, ts in rows if is_late(ts, size, marks[a])]
        assert got[job] == (len(lags), max(lags) if lags else None)
