"""Round trips through files: published detail messages and summary loads."""

from __future__ import annotations

import json
import tempfile
from collections import Counter

from telemetra.operators import details
from telemetra.schemas import FRAME_SCHEMA
from telemetra.sources import messages, tables


def as_key(row):
    def norm(v):
        if isinstance(v, list):
            return tuple(norm(x) for x in v)
        if hasattr(v, "asDict"):
            return tuple(norm(x) for x in v)
        return v

    return tuple(norm(v) for v in row)


def test_alert_details_survive_a_json_round_trip(spark, odd):
    alerts = details.alerts(tables.readings(spark, odd))
    out = tempfile.mkdtemp(prefix="published-")
    messages.publish_json(alerts, out)
    back = messages.read_published(spark, out, FRAME_SCHEMA)
    assert Counter(as_key(r) for r in back.collect()) == Counter(as_key(r) for r in alerts.collect())
    line = spark.read.text(out).first()["value"]
    assert set(json.loads(line)) == set(FRAME_SCHEMA.fieldNames())


def test_streamed_alert_messages_equal_batch_details(spark, sf0001):
    from telemetra.streaming import jobs

    root = tempfile.mkdtemp(prefix="publish-stream-")
    source = tables.read_stream(spark, sf0001, "readings", jobs.READINGS_SCHEMA)
    q = jobs.start_detail_publisher(
        spark, source, details.alerts, f"{root}/out", f"{root}/ckpt", trigger={"availableNow": True}
    )
    q.awaitTermination()
    back = messages.read_published(spark, f"{root}/out", FRAME_SCHEMA)
    want = details.alerts(tables.readings(spark, sf0001))
    assert Counter(as_key(r) for r in back.collect()) == Counter(as_key(r) for r in want.collect())


def test_clean_table_and_quarantine_tables(spark, sf001):
    from telemetra.operators.frames import distinct_frames, write_clean_frames

    root = tempfile.mkdtemp(prefix="clean-")
    frames = distinct_frames(tables.readings(spark, sf001))
    write_clean_frames(frames, f"{root}/clean")
    assert spark.read.parquet(f"{root}/clean").count() == frames.count()
    rejected = messages.quarantine(tables.telemetry_messages(spark, sf001))
    messages.write_quarantine(rejected, f"{root}/quarantine")
    assert spark.read.parquet(f"{root}/quarantine").count() == rejected.count()
