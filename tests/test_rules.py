"""The per-vehicle state rules against brute-force sequential models."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from telemetra.plans import rules, summaries

import models

TTL = 30 * 60_000


def rows_of(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def test_alert_onsets(spark, data):
    assert rows_of(rules.alert_onsets(spark, data)) == Counter(models.alert_onsets(data))


def test_overheat_onsets(spark, data):
    assert rows_of(rules.overheat_onsets(spark, data)) == Counter(models.overheat_onsets(data))


def test_overvoltage_onsets(spark, data):
    assert rows_of(rules.overvoltage_onsets(spark, data)) == Counter(
        models.overvoltage_onsets(data, None)
    )


def test_overvoltage_onsets_expiring(spark, data):
    assert rows_of(rules.overvoltage_onsets_expiring(spark, data)) == Counter(
        models.overvoltage_onsets(data, TTL)
    )


def test_overvoltage_short_ttl_exercises_chains(spark, sf001):
    # A 3-minute expiry gives many triggers per episode, so the chain walk
    # needs several doubling rounds.
    short = 3 * 60_000
    got = rows_of(rules.overvoltage_onsets_expiring(spark, sf001, ttl_ms=short))
    assert got == Counter(models.overvoltage_onsets(sf001, short))


def test_charge_onsets(spark, data):
    assert rows_of(rules.charge_onsets(spark, data)) == Counter(models.charge_onsets(data, None))


def test_charge_onsets_expiring(spark, data):
    got = rows_of(rules.charge_onsets_expiring(spark, data))
    assert got == Counter(models.charge_onsets(data, TTL))
    for r in got:
        assert r[4] == r[5] + r[6]


def test_odometer_deltas(spark, data):
    got = rules.odometer_deltas(spark, data)
    assert rows_of(got) == Counter(models.odometer_deltas(data))


def test_distance_sums_to_odometer_span(spark, data):
    per_vin = defaultdict(list)
    for vin, ts, raw, _, _ in models.odometer_deltas(data):
        per_vin[vin].append((ts, raw))
    want = {}
    for vin, rows in per_vin.items():
        rows.sort()
        want[vin] = max(r for _, r in rows) - rows[0][1]
    got = defaultdict(int)
    for r in summaries.distance_window(spark, data).collect():
        got[r["vin"]] += r["one_count"]
    assert dict(got) == want


def test_charge_cycle_windows_match_model(spark, data):
    want = defaultdict(lambda: [0, 0, 0])
    for vin, ts, _, _, c, slow, fast in models.charge_onsets(data, TTL):
        k = (vin, models.window_start(ts, 600_000))
        want[k][0] += c
        want[k][1] += slow
        want[k][2] += fast
    got = {}
    for r in summaries.charge_cycles_window(spark, data).collect():
        k = (r["vin"], int(r["stt"].timestamp() * 1000))
        got[k] = [r["charge_cycles"], r["charge_slow_cycles"], r["charge_fast_cycles"]]
    assert got == dict(want)
