"""Brute-force sequential models of the vehicle state rules.

They read the frames with DuckDB (independent of Spark), then walk each
vehicle's frames one by one in plain Python, exactly as the rules are stated.
The Spark jobs must produce the same multiset of rows.
"""

from __future__ import annotations

from collections import defaultdict

import duckdb


def distinct_frames(data_dir: str, columns: list[str], where: str = "true") -> list[tuple]:
    con = duckdb.connect()
    cols = ", ".join(f'"{c}"' for c in columns)
    sql = (
        f"select {cols} from (select distinct * exclude (ingest_time) "
        f"from read_parquet('{data_dir}/readings.parquet')) where {where}"
    )
    return con.execute(sql).fetchall()


def by_vehicle(rows: list[tuple], sort_key) -> dict[str, list[tuple]]:
    groups: dict[str, list[tuple]] = defaultdict(list)
    for r in rows:
        groups[r[0]].append(r)
    for v in groups.values():
        v.sort(key=sort_key)
    return groups


def alert_onsets(data_dir: str) -> list[tuple]:
    rows = distinct_frames(
        data_dir,
        ["vin", "timestamp", "alarm_level", "alarm_sign"],
        "alarm_level > 0 and vin is not null and timestamp is not null and alarm_sign is not null",
    )
    out = []
    for vin, frames in by_vehicle(rows, lambda r: (r[1], r[3], r[2])).items():
        prev = None
        for _, ts, level, sign in frames:
            out.append((vin, ts, level, sign, 1 if prev is None or prev != sign else 0))
            prev = sign
    return out


def overheat_onsets(data_dir: str, limit: int = 350) -> list[tuple]:
    rows = distinct_frames(
        data_dir,
        ["vin", "timestamp", "max_temperature"],
        "vin is not null and timestamp is not null and max_temperature is not null",
    )
    out = []
    for vin, frames in by_vehicle(rows, lambda r: (r[1], r[2])).items():
        prev_hot = False
        for _, ts, temp in frames:
            hot = temp > limit
            out.append((vin, ts, temp, 1 if hot and not prev_hot else 0))
            prev_hot = hot
    return out


def overvoltage_onsets(data_dir: str, ttl: int | None, limit: int = 35) -> list[tuple]:
    rows = distinct_frames(
        data_dir,
        ["vin", "timestamp", "max_voltage"],
        "vin is not null and timestamp is not null and max_voltage is not null",
    )
    out = []
    for vin, frames in by_vehicle(rows, lambda r: (r[1], r[2])).items():
        armed, last = True, None
        for _, ts, v in frames:
            flag = 0
            if v < limit:
                armed, last = True, None
            elif v > limit:
                if armed or (ttl is not None and last is not None and last <= ts - ttl):
                    flag, armed, last = 1, False, ts
            out.append((vin, ts, v, flag))
    return out


def charge_onsets(data_dir: str, ttl: int | None, fast: int = 180) -> list[tuple]:
    rows = distinct_frames(
        data_dir,
        ["vin", "timestamp", "charge_status", "electric_current"],
        "vin is not null and timestamp is not null and charge_status is not null "
        "and electric_current is not null",
    )
    out = []
    for vin, frames in by_vehicle(rows, lambda r: (r[1], r[2], r[3])).items():
        armed, last = True, None
        for _, ts, st, cur in frames:
            start = 0
            if st in (3, 4):
                armed, last = True, None
            elif st in (1, 2):
                if armed or (ttl is not None and last is not None and last <= ts - ttl):
                    start, armed, last = 1, False, ts
            is_fast = cur > fast
            out.append((vin, ts, st, cur, start, 0 if is_fast else start, start if is_fast else 0))
    return out


def odometer_deltas(data_dir: str) -> list[tuple]:
    rows = distinct_frames(
        data_dir,
        ["vin", "timestamp", "mileage"],
        "car_status = 1 and vin is not null and timestamp is not null and mileage is not null",
    )
    out = []
    for vin, frames in by_vehicle(rows, lambda r: (r[1], r[2])).items():
        high = None
        for _, ts, m in frames:
            if high is None:
                out.append((vin, ts, m, m, 0))
                high = m
            else:
                out.append((vin, ts, m, max(m, high), max(m - high, 0)))
                high = max(high, m)
    return out


def window_start(ts: int, size: int) -> int:
    return ts - ts % size


def utc_day(ts_ms: int):
    import datetime as dt

    return dt.datetime.fromtimestamp(ts_ms / 1000, dt.timezone.utc).date()
