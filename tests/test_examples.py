"""Worked examples on thresholds and window edges, one vehicle each.

All frames here are made up for the test. ``t`` is seconds after
2024-01-01 00:00:00 UTC; a window is named by its start in seconds.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from telemetra.plans import fleet, messages, rules, summaries
from telemetra.schemas import FRAME_COLUMNS
from telemetra.streaming.jobs import READINGS_SCHEMA

T0 = 1_704_067_200_000
CHANGES_SCHEMA = (
    "seq bigint, op string, before string, after string, "
    "source struct<db:string,table:string,ts_ms:bigint>, ts_ms timestamp"
)


def frame(t, **fields):
    row = {c: None for c in FRAME_COLUMNS}
    row.update(vin="VIN0000000000001", timestamp=T0 + t * 1000, car_status=1, execution_mode=1)
    row.update(fields)
    row["ingest_time"] = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=t)
    return row


def land(spark, frames, changes=()):
    d = tempfile.mkdtemp(prefix="examples-")
    spark.createDataFrame(frames, READINGS_SCHEMA).write.parquet(f"{d}/readings.parquet")
    spark.createDataFrame(list(changes), CHANGES_SCHEMA).write.parquet(f"{d}/car_changes.parquet")
    return d


def by_window(df, *measures):
    return {
        int(r["stt"].replace(tzinfo=dt.timezone.utc).timestamp() * 1000 - T0) // 1000: tuple(
            r[m] for m in measures
        )
        for r in df.collect()
    }


def test_alert_counts_per_level(spark):
    pts = [(0, 1, 5), (60, 1, 5), (120, 0, 0), (180, 1, 5), (240, 2, 5), (300, 1, 6), (1800, 1, 6), (1860, 3, 7)]
    d = land(spark, [frame(t, alarm_level=lv, alarm_sign=s) for t, lv, s in pts])
    got = {
        (int(r["stt"].replace(tzinfo=dt.timezone.utc).timestamp()) - T0 // 1000, r["alert_level"]): r["alert_ct"]
        for r in summaries.alert_count_window(spark, d).collect()
    }
    assert got == {(0, "1"): 2, (0, "2"): 0, (1800, "1"): 0, (1800, "3"): 1}
    levels = {(r["alert_level"], r["alert_ct"]) for r in fleet.daily_alert_levels(spark, d).collect()}
    assert levels == {(1, 2), (2, 0), (3, 1)}


def test_overheat_rearms_at_the_limit(spark):
    pts = [(0, 351), (60, 360), (120, 350), (180, 400), (1800, 401), (1860, 300)]
    d = land(spark, [frame(t, max_temperature=v) for t, v in pts])
    flags = sorted((r["timestamp"], r["battery_abnormal_ct"]) for r in rules.overheat_onsets(spark, d).collect())
    assert [f for _, f in flags] == [1, 0, 0, 1, 0, 0]
    w = by_window(summaries.battery_heat_window(spark, d), "max_temperature", "battery_abnormal_ct")
    assert w == {0: (400, 2), 1800: (401, 0)}


def test_overvoltage_ignores_exactly_the_limit(spark):
    pts = [(0, 36, 30), (30, 35, 31), (60, 37, 32), (90, 34, 29), (120, 36, 33), (300, 38, 30)]
    d = land(spark, [frame(t, max_voltage=v, min_voltage=lo) for t, v, lo in pts])
    flags = sorted((r["timestamp"], r["battery_voltage_warn_times"]) for r in rules.overvoltage_onsets(spark, d).collect())
    assert [f for _, f in flags] == [1, 0, 0, 0, 1, 0]
    w = by_window(
        summaries.voltage_spread_window(spark, d),
        "battery_max_voltage",
        "battery_max_diff_voltage",
        "battery_voltage_warn_times",
    )
    assert w == {0: (37, 8, 2), 300: (38, 8, 0)}


def test_charge_cycles_fast_above_180(spark):
    pts = [(0, 1, 180), (60, 1, 250), (120, 4, 0), (180, 2, 181), (240, 0, 0), (300, 1, 200), (600, 3, 0), (660, 1, 100)]
    d = land(spark, [frame(t, charge_status=s, electric_current=c) for t, s, c in pts])
    w = by_window(
        summaries.charge_cycles_window(spark, d), "charge_cycles", "charge_slow_cycles", "charge_fast_cycles"
    )
    assert w == {0: (2, 1, 1), 600: (1, 1, 0)}


@pytest.mark.parametrize("expiring", [True, False])
def test_latch_expiry_counts_long_episodes_again(spark, expiring):
    d = land(spark, [frame(t, max_voltage=36) for t in (0, 1200, 1800, 3000, 3660)])
    job = rules.overvoltage_onsets_expiring if expiring else rules.overvoltage_onsets
    fired = sorted(
        (r["timestamp"] - T0) // 1000 for r in job(spark, d).collect() if r["battery_voltage_warn_times"]
    )
    assert fired == ([0, 1800, 3660] if expiring else [0])


def test_odometer_ignores_dips(spark):
    pts = [(0, 100), (30, 105), (60, 103), (90, 110), (180, 108), (210, 115)]
    d = land(spark, [frame(t, mileage=m) for t, m in pts])
    deltas = sorted((r["timestamp"], r["one_count"]) for r in rules.odometer_deltas(spark, d).collect())
    assert [x for _, x in deltas] == [0, 5, 0, 5, 0, 5]
    assert by_window(summaries.distance_window(spark, d), "mileage", "one_count") == {0: (110, 10), 180: (115, 5)}


def motor(temp, ctrl, cur):
    return {
        "id": 1, "status": 1, "controller_temperature": ctrl, "rev": 0, "torque": 0,
        "temperature": temp, "voltage": 0, "electric_current": cur,
    }


def test_motor_folds(spark):
    d = land(
        spark,
        [
            frame(0, motor_list=[motor(60, 40, 10), motor(70, 50, 15)]),
            frame(60, motor_list=[motor(80, 45, 20), motor(50, 55, 30), motor(90, 35, 99)]),
        ],
    )
    heat = by_window(
        summaries.motor_heat_window(spark, d),
        "motor_max_temperature",
        "control_max_temperature",
        "motor_acc_temperature",
        "control_acc_temperature",
        "motor_acc_ct",
    )
    assert heat == {0: (90, 55, 350, 225, 5)}
    assert by_window(summaries.motor_current_window(spark, d), "sum_electric", "electric_count") == {0: (37.5, 2)}
    avg = fleet.daily_heat_by_power_type(spark, d).collect()[0]
    assert (avg["motor_avg_temperature"], avg["control_avg_temperature"]) == (70.0, 45.0)


def test_electrical_totals(spark):
    pts = [(0, 1, 300, 10, 1000), (60, 4, 310, 20, 2000), (120, 3, 320, 30, 3000)]
    d = land(
        spark,
        [frame(t, charge_status=s, voltage=v, electric_current=c, insulation_resistance=i) for t, s, v, c, i in pts],
    )
    m = ("total_vol", "total_electric_current", "total_insulation_resistance", "num")
    assert by_window(summaries.charge_totals_window(spark, d), *m) == {0: (610, 30, 3000, 2)}
    assert by_window(summaries.discharge_totals_window(spark, d), *m) == {0: (320, 30, 3000, 1)}


def envelope(seq, op, key, trademark, company):
    image = json.dumps({"id": key, "trademark": trademark, "company": company})
    before, after = (image, None) if op == "d" else (None, image)
    src = {"db": "vehicle_db", "table": "car_info", "ts_ms": 1_000 + seq}
    return (seq, op, before, after, src, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))


def test_bad_messages_are_quarantined_with_a_reason(spark):
    # Made-up raw messages: valid, quoted number, unknown field, truncated,
    # junk bytes, a bare array, a number, an object without a string vin.
    values = [
        '{"vin":"A","soc":5}', '{"vin":"A","soc":"x"}', '{"vin":"A","z":1}', '{"vin":"A","soc":',
        "junk", "[1]", " 42 ", '{"vin":7}', None, "",
    ]
    d = tempfile.mkdtemp(prefix="messages-")
    rows = [(0, i, dt.datetime(2024, 1, 1), v) for i, v in enumerate(values)]
    spark.createDataFrame(
        rows, "kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp, value string"
    ).write.parquet(f"{d}/telemetry_messages.parquet")
    reasons = {r["kafka_offset"]: r["reason"] for r in messages.bad_message_quarantine(spark, d).collect()}
    assert reasons == {3: "not_json", 4: "not_json", 5: "not_object", 6: "not_object", 7: "no_vin", 9: "not_json"}
    parsed = sorted((r["kafka_offset"], r["vin"], r["soc"]) for r in messages.telemetry_frames(spark, d).collect())
    assert parsed == [(0, "A", 5), (1, "A", None), (2, "A", None)]


def test_window_labels_in_a_local_zone(spark):
    d = land(spark, [dict(frame(0), timestamp=1_690_322_940_000)])
    r = rules.window_labels_local(spark, d).collect()[0]
    assert r["stt_text"] == "2023-07-26 06:00:00"
    assert r["edt_text"] == "2023-07-26 06:30:00"
    assert r["cur_date"] == "20230726"
