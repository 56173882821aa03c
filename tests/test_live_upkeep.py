"""Clean frames, the fleet board, merged loads and the audit of live summaries.

Small rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from telemetra.operators.frames import dedup_with_arrival
from telemetra.plans import messages, streams, summaries
from telemetra.sources import  tables
from telemetra.streaming import fleet_board, jobs

NOW = {"availableNow": True}


def read(spark, folder):
    return jobs.read_readings(spark, str(folder), recursiveFileLookup="true", maxFilesPerTrigger="1")


def test_endless_memory_gives_the_distinct_frames(spark, sf0001):
    clean = streams.clean_frames_stream(spark, sf0001, ttl_ms=10**9).withColumnRenamed("ingest_time", "first_ingest_time")
    want = messages.reading_dedup(spark, sf0001).drop("copies").select(clean.columns)
    assert clean.exceptAll(want).isEmpty() and want.exceptAll(clean).isEmpty()


def test_board_of_the_landed_readings(spark, odd):
    rows = [r for r in tables.readings(spark, odd).select("vin", "timestamp", "ingest_time", *fleet_board.FIELDS).collect()
            if r.timestamp is not None and r.timestamp <= r.ingest_time.timestamp() * 1000 + 600_000]
    want = {}
    for r in rows:
        known = want.setdefault(r.vin, {"last": r.timestamp})
        known["last"] = max(known["last"], r.timestamp)
        for c in fleet_board.FIELDS:
            if r[c] is not None:
                known[c] = max(known.get(c, (r.timestamp, r[c])), (r.timestamp, r[c]))
    got = {r.vin: tuple(r)[1:] for r in streams.vehicle_latest_state_stream(spark, odd).collect()}
    assert got == {v: (k["last"], *(k[c][1] if c in k else None for c in fleet_board.FIELDS)) for v, k in want.items()}


def test_audit_finds_planted_differences(spark):
    schema = "cur_date string, stt long, vin string, edt long, a int, b int"
    full = [("1", 0, "A", 9, 1, None), ("1", 1, "A", 9, 2, 2), ("1", 2, "A", 9, None, 3), ("2", 0, "A", 9, 4, 4)]
    live = [("1", 0, "A", 9, 1, None), ("1", 1, "A", 9, 2, 1), ("2", 0, "A", 8, 4, 4)]
    found = streams.differences(spark.createDataFrame(full, schema), spark.createDataFrame(live, schema))
    assert sorted(map(tuple, found.collect())) == [("1", 3, 1, 1), ("2", 1, 0, 0)]


def test_audit_agrees_with_the_summaries(spark, sf0001):
    audit = streams.live_summary_audit(spark, sf0001)
    assert audit.inputFiles()  # its frames lie in files, of which each summary reads its own columns
    found = {(r.summary, r.cur_date): (r.windows, r.missing, r.changed) for r in audit.collect()}
    assert {s for s, _ in found} == set(streams.JOB_TIMING)
    for name in ("distance", "charge_totals"):
        key, hidden = ["stt", "vin"], {"edt", "trademark", "charge_type", "category"}
        rows = lambda df: {tuple(r[k] for k in key): {k: v for k, v in r.asDict().items() if k not in hidden} for r in df.collect()}
        full = rows(getattr(summaries, f"{name}_window")(spark, sf0001))
        live = rows(getattr(streams, f"{name}_stream")(spark, sf0001))
        for day in {r["cur_date"] for r in full.values()}:
            keys = [k for k, r in full.items() if r["cur_date"] == day]
            missing = sum(k not in live for k in keys)
            assert found[name, day] == (len(keys), missing, sum(k in live and live[k] != full[k] for k in keys))
    assert sum(missing + changed for _, missing, changed in found.values()) > 0


def test_frames_are_dealt_to_more_tasks_than_read_them(spark, sf0001):
    read = tables.readings(spark, sf0001).repartition(20)
    assert dedup_with_arrival(read).rdd.getNumPartitions() == 80
