"""Trips, battery checks and forecasts against plain walks over the same frames.

The frames are made up: a few vehicles with random codes, ties, gaps and nulls.
"""

from __future__ import annotations

import random
from itertools import groupby
from statistics import median

import pytest
from pyspark.sql import functions as F

from telemetra.operators import forecast, journeys
from telemetra.plans import vehicles

FIELDS = ("vin", "timestamp", "car_status", "charge_status", "electric_current", "mileage", "velocity", "soc", "max_temperature")
SCHEMA = ", ".join(f"{f} {'string' if f == 'vin' else 'long' if f == 'timestamp' else 'int'}" for f in FIELDS)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(5)
    found, at = set(), 0
    for _ in range(1500):
        at += r.choice([0, 10_000, 20_000] * 20 + [300_000, 300_001, 600_000, 600_001])
        found.add((
            r.choice("ABC"), r.choice([at] * 30 + [None]), r.choice([1] * 9 + [2, 3, None]), r.choice([1] * 12 + [2, 3, 4, 5, None]),
            r.choice([10, 20, 200, None]), r.choice([at // 60_000 + r.randint(0, 3), 0, None]), r.randint(0, 90), r.choice([r.randint(0, 100), 254, None]), r.randint(300, 355),
        ))
    return [dict(zip(FIELDS, x)) for x in found]


@pytest.fixture(scope="module")
def frames(spark, rows):
    return spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMA)


def walked(rows, *order):
    """Each vehicle's frames in order; nulls first."""
    ranked = sorted(rows, key=lambda r: (r["vin"], *((r[f] is not None, r[f] or 0) for f in order)))
    return [(vin, list(of)) for vin, of in groupby(ranked, lambda r: r["vin"])]


def levels(of):
    return [(r["timestamp"], r["soc"]) for r in of if r["soc"] is not None and r["soc"] <= 100]


def test_trips_match_a_walk(frames, rows):
    want = []
    for vin, of in walked([r for r in rows if r["timestamp"] is not None], "timestamp", "car_status", "mileage"):
        trips, last, high = [], None, None
        for r in of:
            if r["car_status"] == 2:
                last = None
            if r["car_status"] != 1:
                continue
            if last is None or r["timestamp"] - last > 600_000:
                trips.append({"frames": [], "distance": 0})
            last = r["timestamp"]
            trips[-1]["frames"].append(r)
            if r["mileage"] is not None:
                trips[-1]["distance"] += max(r["mileage"] - high, 0) if high is not None else 0
                high = max(r["mileage"], high or 0)
        for t in trips:
            f, soc = t["frames"], levels(t["frames"])
            ends = [max(s for at, s in soc if at == end) for end in (min(soc)[0], max(soc)[0])] if soc else [None, None]
            want.append((vin, f[0]["timestamp"], f[-1]["timestamp"], len(f), t["distance"], max(r["velocity"] for r in f), *ends))
    ms = [F.unix_millis(c).alias(c) for c in ("start_time", "end_time")]
    got = journeys.trips(frames).select("vin", *ms, "frames", "distance", "max_velocity", "start_soc", "end_soc").collect()
    assert len(want) > 50 and sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_charge_per_percent_matches_a_walk(spark, frames, rows):
    usable = [r for r in rows if None not in (r["timestamp"], r["charge_status"], r["electric_current"])]
    want = {}
    for vin, of in walked(usable, "timestamp", "charge_status", "electric_current"):
        sessions = [[]]
        for r in of:
            if r["charge_status"] in (3, 4):
                sessions.append([])
            elif r["charge_status"] in (1, 2):
                sessions[-1].append(r)
        taken = []
        for s in sessions:
            soc, pairs = [x for _, x in levels(s)], list(zip(s, s[1:]))
            if soc and max(soc) - min(soc) >= 10 and all(b["timestamp"] - a["timestamp"] <= 300_000 for a, b in pairs):
                taken.append((sum(a["electric_current"] * (b["timestamp"] - a["timestamp"]) for a, b in pairs) / 1000, max(soc) - min(soc)))
        if taken:
            want[vin] = (len(taken), pytest.approx(sum(c for c, _ in taken) / sum(g for _, g in taken)))
    per_vehicle = journeys.charge_per_percent(frames)
    assert {r["vin"]: tuple(r)[1:] for r in per_vehicle.collect()} == want and len(want) == 3
    # Vehicles outside the register have a median of their own.
    register = spark.createDataFrame([("A", "bus"), ("B", "bus")], "id string, category string")
    amount = {r["vin"]: r["charge_per_percent"] for r in per_vehicle.collect()}
    middle = {r["vin"]: (r["category"], r["category_median"]) for r in journeys.beside_category(per_vehicle, register).collect()}
    assert middle["A"] == middle["B"] == ("bus", pytest.approx(median([amount["A"], amount["B"]]))) and middle["C"] == (None, amount["C"])


def test_outcomes_match_all_pairs(frames, rows):
    usable = [r for r in rows if r["timestamp"] is not None]
    hot = {(r["vin"], r["timestamp"]) for r in usable if r["max_temperature"] > 350}
    want = sorted(
        (r["vin"], r["timestamp"], r["max_temperature"], any(v == r["vin"] and 0 < at - r["timestamp"] <= 600_000 for v, at in hot))
        for r in usable if r["max_temperature"] <= 350
    )
    got = forecast.outcomes(frames).select("vin", "timestamp", "max_temperature", "overheated").collect()
    assert sorted(map(tuple, got)) == want


def test_forecasts_beat_the_constant_share(spark, sf001):
    found = vehicles.overheat_forecast(spark, sf001).toPandas()
    happened = found["overheated"].astype(float)
    assert found["score"].between(0, 1).all()
    assert ((found["score"] - happened) ** 2).mean() < ((happened.mean() - happened) ** 2).mean()


def test_vehicle_jobs_without_frames(frames):
    none = frames.where("false")
    assert journeys.trips(none).count() == journeys.charge_per_percent(none).count() == 0
    # Nothing to learn from, so every score is the prior.
    assert {r["score"] for r in forecast.forecast(frames, 0).collect()} == {0.5}


def test_trips_and_batteries_of_odd_tables_have_one_row_per_key(spark, odd):
    for job, key in ((vehicles.vehicle_trips, ["vin", "start_time"]), (vehicles.battery_capacity_check, ["vin"])):
        found = job(spark, odd)
        assert found.count() == found.dropDuplicates(key).count()
