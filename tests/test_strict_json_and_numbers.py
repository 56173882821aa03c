"""Malformed JSON, and loads by jobs with a new checkpoint. All texts are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from telemetra.operators.dimensions import normalise_changes
from telemetra.operators.scan import PREV, Scan, ordered_scan
from telemetra.sources import messages
from telemetra.streaming.jobs import typed_frames

VALUES = {
    '{"vin":"A"} junk': "not_json",
    '{"vin":"A"}{"vin":"B"}': "not_json",
    "[1] x": "not_json",
    "{'vin':'A'}": "not_json",
    '{"vin":"A\tB"}': "not_json",
    '{"vin":"A"': "not_json",
    "": "not_json",
    "1],[2": "not_json",
    "1,2": "not_json",
    "NaN": "not_json",
    "[1]": "not_object",
    ' "x" ': "not_object",
    "null": "not_object",
    '{"vin":7}': "no_vin",
    "{}": "no_vin",
    '{"vin":"A","soc":1,"soc":2}': None,
    ' {"vin":"A"} ': None,
}


@pytest.fixture(scope="module")
def topic(spark):
    rows = [(0, i, v) for i, v in enumerate([*VALUES, None])]
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, value string")


def test_malformed_messages_are_told_apart(topic):
    found = {r["value"]: r["reason"] for r in messages.quarantine(topic).collect()}
    assert found == {v: r for v, r in VALUES.items() if r}


def test_live_topic_accepts_what_batch_accepts(topic):
    raw = topic.select(F.col("value").cast("binary").alias("value"), F.current_timestamp().alias("timestamp"))
    assert [r["vin"] for r in typed_frames(raw).collect()] == ["A", "A"]


def test_malformed_images_have_no_row_key(spark):
    rows = [(i, "c", None, v, ("db", "car_info", 1)) for i, v in enumerate(['{"id":"A"}', '{"id":"A"} junk', "{'id':'B'}", "[1]"])]
    changes = spark.createDataFrame(rows, "seq long, op string, before string, after string, source struct<db string, table string, ts_ms long>")
    assert {r["seq"]: r["row_key"] for r in normalise_changes(changes).collect()} == {0: "A", 1: None, 2: None, 3: None}


def test_arrival_slices_are_a_minute_long(spark):
    """Frames a second apart for an hour fall into 60 slices, not 3,600."""
    rows = spark.range(3600).select(F.lit("V").alias("vin"), (F.col("id") * 1_000_000).alias("_arrival"), "id")
    scanned = ordered_scan(rows, ["vin"], "_arrival", ["_arrival"], [Scan(PREV, "id", "before")])
    assert scanned.where("id > 0 and before = id - 1").count() == 3599
    assert "60000000" in scanned._jdf.queryExecution().toString()
