"""Reports over battery cells and fault codes against plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from telemetra.operators import cells
from telemetra.plans import fleet, messages


def test_cells_by_hand(spark):
    # Made-up voltages: ties for the lowest cell, a missing element, lists without any.
    lists = [("A", [3, 1, 1]), ("A", [5, None, 3]), ("A", []), ("A", None), ("A", [None]), ("B", [2])]
    found = cells.cell_averages(spark.createDataFrame(lists, "vin string, battery_voltages array<int>")).collect()
    assert sorted(map(tuple, found)) == [
        ("A", 1, 2, 4.0, pytest.approx((5 / 3 + 4) / 2), 0), ("A", 2, 1, 1.0, pytest.approx(5 / 3), 1),
        ("A", 3, 2, 2.0, pytest.approx((5 / 3 + 4) / 2), 2), ("B", 1, 1, 2.0, 2.0, 1),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_on_the_landed_readings(spark, sf001, odd, folder):
    data = odd if folder == "odd" else sf001
    lists = list(cells.FAULT_LISTS.values())
    frames = messages.reading_dedup(spark, data).selectExpr(
        "vin", "battery_voltages", "timestamp is not null stamped", "to_date(timestamp_millis(timestamp)) day", *lists
    ).collect()
    sums, codes = defaultdict(lambda: [0, 0, 0.0, 0]), defaultdict(list)
    for r in frames:
        known = [v for v in r.battery_voltages or [] if v is not None]
        for place, v in enumerate(r.battery_voltages or [], 1):
            if v is not None:
                s = sums[r.vin, place]
                s[0], s[1], s[2], s[3] = s[0] + 1, s[1] + v, s[2] + sum(known) / len(known), s[3] + (v == min(known))
        for component, column in cells.FAULT_LISTS.items():
            for code in {c for c in r[column] or [] if c is not None and r.stamped}:
                codes[r.day, component, code].append(r.vin)
    got = {(r.vin, r.cell): (r.frames, r.avg_voltage, r.avg_pack_voltage, r.lowest_frames) for r in fleet.weak_cell_report(spark, data).collect()}
    assert got.keys() == sums.keys()
    assert all(got[k] == pytest.approx((n, total / n, packs / n, low)) for k, (n, total, packs, low) in sums.items())
    found = {tuple(r)[:3]: (r.vehicles, r.frames) for r in fleet.fault_codes_daily(spark, data).collect()}
    assert found == {k: (len(set(vins)), len(vins)) for k, vins in codes.items()} and found
