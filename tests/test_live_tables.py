"""Continuous jobs over the raw topic and the change log.

All messages and change envelopes are made up for the tests. Every job runs once in one
go and once in single batches with a stop between them; both must leave the same rows.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from telemetra.operators import details, windows
from telemetra.plans import messages as message_plans
from telemetra.sources import messages, tables
from telemetra.streaming import jobs, topic

NOW = {"availableNow": True}


def landed(spark, folder, schema, batches):
    """Write each batch as one file; return a stream that reads one file at a time."""
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/b{i:03d}")
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    return reader.option("maxFilesPerTrigger", 1).parquet(str(folder))


def message(offset, value):
    text = json.dumps(value) if isinstance(value, dict) else value
    return (0, offset, dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc), text)


MESSAGES = [
    message(0, {"vin": "A", "timestamp": 5, "car_status": 1, "execution_mode": 1, "charge_status": 3, "voltage": 7}),
    message(1, None),
    message(2, "{broken"),
    message(3, {"vin": "A", "alarm_level": 2, "charge_status": 4, "insulation_resistance": 9}),
    message(4, {"timestamp": 5}),
    message(5, {"vin": "A", "timestamp": 5, "car_status": 1, "execution_mode": 1, "charge_status": 3, "voltage": 7}),
]
EVERY = {"dwd_temp_battery", "dwd_electric_charge_pile", "dwd_energy_charge", "dwd_electric_battery"}
DRIVING = {"dwd_temp_motor", "dwd_electric_discharging", "dwd_trip_journey"}


def test_topic_reaches_each_destination_once(spark, tmp_path):
    stream = landed(spark, tmp_path / "in", message_plans.MESSAGES_SCHEMA, [MESSAGES[:3], MESSAGES[3:5]])
    run = lambda: topic.start_topic_publisher(spark, stream, f"{tmp_path}/out", f"{tmp_path}/ck", NOW).awaitTermination()
    run()
    landed(spark, tmp_path / "in" / "later", message_plans.MESSAGES_SCHEMA, [MESSAGES[5:]])
    run()  # goes on from the checkpoint
    found = topic.read_destinations(spark, f"{tmp_path}/out").collect()
    assert sorted((r.kafka_offset, r.destination) for r in found) == sorted(
        [(n, d) for n in (0, 5) for d in EVERY | DRIVING]
        + [(3, d) for d in EVERY | {"dwd_alert_warn", "dwd_electric_charging"}]
        + [(2, "quarantine"), (4, "quarantine")]
    )
    assert {(r.kafka_offset, r.message, r.reason) for r in found if r.vin is None} == {
        (2, "{broken", "not_json"), (4, '{"timestamp": 5}', "no_vin")
    }
    charging = next(json.loads(r.message) for r in found if r.destination == "dwd_electric_charging")
    assert charging == {"vin": "A", "timestamp": None, "voltage": None, "electric_current": None, "insulation_resistance": 9}
    # A batch that is tried again replaces what its first attempt left.
    topic.deal_messages(spark.createDataFrame(MESSAGES[5:], message_plans.MESSAGES_SCHEMA)).write.mode(
        "overwrite"
    ).partitionBy("destination").parquet(f"{tmp_path}/out/batch=2")
    assert topic.read_destinations(spark, f"{tmp_path}/out").count() == len(found)


def test_all_landed_messages_make_up_one_batch(spark, tmp_path):
    for part in (MESSAGES[:2], MESSAGES[2:4], MESSAGES[4:]):
        spark.createDataFrame(part, message_plans.MESSAGES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/telemetry_messages.parquet")
    published = message_plans.telemetry_topic_stream(spark, str(tmp_path))
    assert {r.kafka_offset for r in published.select("kafka_offset").collect()} == {0, 2, 3, 4, 5}
    assert len({name.split("/batch=")[1].split("/")[0] for name in published.inputFiles()}) == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_topic_rows_equal_the_detail_streams(spark, sf001, odd, folder):
    data = odd if folder == "odd" else sf001
    published = message_plans.telemetry_topic_stream(spark, data).persist()
    frames = message_plans.telemetry_frames(spark, data)
    for name, detail in {
        "dwd_alert_warn": details.alerts,
        "dwd_temp_battery": details.battery_temperatures,
        "dwd_temp_motor": details.motors,
        "dwd_electric_charging": details.charging,
        "dwd_electric_discharging": details.discharging,
        "dwd_electric_charge_pile": details.cell_voltages,
        "dwd_energy_charge": details.energy,
        "dwd_trip_journey": details.driving,
        "dwd_electric_battery": details.battery_electrics,
    }.items():
        want = messages.to_messages(detail(frames))
        got = published.where(F.col("destination") == name).select("message")
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty(), name
    bad = messages.quarantine(tables.telemetry_messages(spark, data)).select("kafka_partition", "kafka_offset", "value")
    got = published.where("destination = 'quarantine'").select("kafka_partition", "kafka_offset", "message")
    assert got.exceptAll(bad).isEmpty() and bad.exceptAll(got).isEmpty()
    published.unpersist()


def change(seq, op, image, ts=None, table="car_info"):
    text = json.dumps(image) if isinstance(image, dict) else image
    before, after = (text, None) if op == "d" else (None, text)
    return (seq, op, before, after, {"db": "db", "table": table, "ts_ms": seq if ts is None else ts}, None)


CHANGES = [
    [change(1, "r", {"id": "A", "company": "c1", "wheels": 4}), change(2, "r", {"id": "B", "company": "c2"}),
     change(3, "r", {"dic_id": 7, "dic_code": "0101", "rate": 1.50}, table="car_date_code"), change(4, "r", {"x": 1}, table="other")],
    [change(5, "u", {"id": "A", "company": None, "wheels": 6, "electric": True}), change(6, "d", {"id": "B", "company": "c2"}),
     change(2, "r", {"id": "B", "company": "c2"}), change(7, "c", "[1]"), change(8, "c", {"company": "no key"})],
    [change(9, "c", {"id": "B", "category": "bus"}), change(6, "d", {"id": "B", "company": "c2"}),
     change(10, "d", {"dic_id": 7}, table="car_date_code"), change(11, "c", {"dic_id": 8}, table="car_date_code")],
]
TABLES_AFTER = {
    ("dim_car_info", "A", "id", "A"), ("dim_car_info", "A", "company", "c1"), ("dim_car_info", "A", "wheels", "6"),
    ("dim_car_info", "A", "electric", "true"), ("dim_car_info", "B", "id", "B"), ("dim_car_info", "B", "category", "bus"),
    ("dim_car_date_code", "8", "dic_id", "8"),
}
