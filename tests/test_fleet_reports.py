"""Fleet reports, approximate sketches and message quarantine against exact
answers computed independently (DuckDB, Python's json module, the
sequential rule models)."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import duckdb
import pytest

from telemetra.plans import fleet, messages

import models

TTL = 30 * 60_000


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def con_for(data_dir):
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for t in ("readings", "car_changes", "telemetry_messages"):
        con.execute(f"create view {t} as select * from read_parquet('{data_dir}/{t}.parquet')")
    return con


def test_quarantine_matches_python_json(spark, data):
    rows = con_for(data).execute(
        "select kafka_partition, kafka_offset, value from telemetry_messages"
    ).fetchall()
    want = {}
    for p, o, v in rows:
        if v is None:
            continue
        try:
            obj = json.loads(v)
        except ValueError:
            want[(p, o)] = "not_json"
            continue
        if not isinstance(obj, dict):
            want[(p, o)] = "not_object"
        elif not isinstance(obj.get("vin"), str):
            want[(p, o)] = "no_vin"
    got = {
        (r["kafka_partition"], r["kafka_offset"]): r["reason"]
        for r in messages.bad_message_quarantine(spark, data).collect()
    }
    assert got == want


def within_rank(values, q, got):
    n = len(values)
    target = math.ceil(q * n)
    return any(values[i - 1] == got for i in range(1, n + 1) if abs(i - target) <= 0.01 * n)


def test_cell_voltage_quantiles_hit_allowed_ranks(spark, data):
    rows = models.distinct_frames(
        data, ["vin", "timestamp", "battery_voltages"], "vin is not null and timestamp is not null"
    )
    groups = defaultdict(list)
    for vin, ts, cells in rows:
        groups[(vin, models.utc_day(ts))].extend(v for v in (cells or []) if v is not None)
    groups = {k: sorted(v) for k, v in groups.items() if v}
    got = fleet.cell_voltage_quantiles_approx(spark, data).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r["vin"], r["cur_date"])]
        assert r["cells"] == len(vals) and r["max_cell"] == vals[-1]
        assert within_rank(vals, 0.05, r["p05"]) and within_rank(vals, 0.95, r["p95"])


def spread_windows(data):
    """Per (vin, 5-minute window): max of max_voltage and min of min_voltage."""
    rows = models.distinct_frames(
        data,
        ["vin", "timestamp", "max_voltage", "min_voltage"],
        "vin is not null and timestamp is not null and max_voltage is not null",
    )
    w = {}
    for vin, ts, hi, lo in rows:
        k = (vin, models.window_start(ts, 300_000))
        cur_hi, cur_lo = w.get(k, (None, None))
        cur_hi = hi if cur_hi is None else max(cur_hi, hi)
        cur_lo = lo if cur_lo is None else (cur_lo if lo is None else min(cur_lo, lo))
        w[k] = (cur_hi, cur_lo)
    return {k: (hi, None if lo is None else hi - lo) for k, (hi, lo) in w.items()}


def test_battery_spread_daily_max(spark, data):
    warn = defaultdict(int)
    for vin, ts, _, flag in models.overvoltage_onsets(data, TTL):
        warn[(vin, models.utc_day(ts))] += flag
    want = {}
    for (vin, stt), (hi, diff) in spread_windows(data).items():
        k = (vin, models.utc_day(stt))
        d0, h0, _ = want.get(k, (None, None, 0))
        d0 = diff if d0 is None else (d0 if diff is None else max(d0, diff))
        want[k] = (d0, hi if h0 is None else max(h0, hi), warn[k])
    got = {
        (r["vin"], r["cur_date"]): (r["max_diff_voltage"], r["max_voltage"], r["warn_times"])
        for r in fleet.battery_spread_daily_max(spark, data).collect()
    }
    assert got == want


def test_vehicle_daily_charge_cycles(spark, data):
    want = defaultdict(lambda: [0, 0, 0])
    for vin, ts, _, _, c, slow, fast in models.charge_onsets(data, TTL):
        g = want[(vin, models.utc_day(ts))]
        g[0] += c
        g[1] += fast
        g[2] += slow
    got = {
        (r["vin"], r["cur_date"]): [r["charge_cycles"], r["charge_fast_cycles"], r["charge_slow_cycles"]]
        for r in fleet.vehicle_daily_charge_cycles(spark, data).collect()
    }
    assert got == dict(want)


def test_vehicle_health_daily(spark, data):
    base = {}
    for vin, ts, temp, ins in models.distinct_frames(
        data, ["vin", "timestamp", "max_temperature", "insulation_resistance"], "timestamp is not null"
    ):
        k = (vin, models.utc_day(ts))
        t0, i0 = base.get(k, (None, None))
        t0 = temp if t0 is None else (t0 if temp is None else max(t0, temp))
        i0 = ins if i0 is None else (i0 if ins is None else min(i0, ins))
        base[k] = (t0, i0)
    heat, volt, dist, diff = defaultdict(int), defaultdict(int), defaultdict(int), {}
    for vin, ts, _, ct in models.overheat_onsets(data):
        heat[(vin, models.utc_day(ts))] += ct
    for vin, ts, _, ct in models.overvoltage_onsets(data, TTL):
        volt[(vin, models.utc_day(ts))] += ct
    for vin, ts, _, _, gain in models.odometer_deltas(data):
        dist[(vin, models.utc_day(ts))] += gain
    for (vin, stt), (_, d) in spread_windows(data).items():
        k = (vin, models.utc_day(stt))
        if d is not None:
            diff[k] = d if diff.get(k) is None else max(diff[k], d)
    want = {k: (t, i, heat[k], volt[k], diff.get(k), dist[k]) for k, (t, i) in base.items()}
    got = {
        (r["vin"], r["cur_date"]): (
            r["max_temperature"], r["min_insulation_resistance"], r["overheat_onsets"],
            r["overvoltage_onsets"], r["max_diff_voltage"], r["distance"],
        )
        for r in fleet.vehicle_health_daily(spark, data).collect()
    }
    assert got == want


def test_charge_sessions_match_model(spark, data):
    rows = models.distinct_frames(
        data,
        ["vin", "timestamp", "charge_status", "electric_current", "voltage"],
        "vin is not null and timestamp is not null and charge_status is not null "
        "and electric_current is not null",
    )
    want = []
    for vin, frames in models.by_vehicle(rows, lambda r: (r[1], r[2], r[3])).items():
        cur = None
        for _, ts, st, c, v in frames + [(vin, None, 3, 0, None)]:
            if st in (3, 4):
                if cur:
                    want.append((vin, cur[0], cur[1], cur[2], cur[3] > 180, cur[4], cur[5]))
                cur = None
            elif st in (1, 2):
                e = None if v is None else v * c
                if cur is None:
                    cur = [ts, ts, 1, c, c, e]
                else:
                    cur[1], cur[2], cur[4] = ts, cur[2] + 1, max(cur[4], c)
                    cur[5] = e if cur[5] is None else (cur[5] if e is None else cur[5] + e)
    got = [
        (r["vin"], r["session_start"], r["session_end"], r["frames"], r["fast"], r["max_current"], r["energy_proxy"])
        for r in fleet.charge_sessions(spark, data).collect()
    ]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_alert_level_escalations_match_model(spark, data):
    rows = models.distinct_frames(
        data, ["vin", "timestamp", "alarm_level"], "vin is not null and timestamp is not null and alarm_level is not null"
    )
    want = {}
    for vin, frames in models.by_vehicle(rows, lambda r: (r[1], r[2])).items():
        prev = None
        for _, ts, level in frames:
            k = (vin, models.utc_day(ts))
            n, hi, first = want.get(k, (0, None, None))
            rose = prev is not None and level > prev
            want[k] = (
                n + (1 if rose else 0),
                level if hi is None else max(hi, level),
                ts if rose and first is None else first,
            )
            prev = level
    got = {
        (r["vin"], r["cur_date"]): (r["escalations"], r["max_level"], r["first_escalation"])
        for r in fleet.alert_level_escalations(spark, data).collect()
    }
    assert got == want
