"""Jobs on some frames filter them at the scan, before repeats are dropped."""

from __future__ import annotations

import pytest

from telemetra.plans import summaries


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (summaries.motor_heat_window, "car_status"),
        (summaries.motor_current_window, "car_status"),
        (summaries.charge_totals_window, "charge_status"),
        (summaries.discharge_totals_window, "car_status"),
    ],
)
def test_status_filter_reaches_the_scan(spark, sf0001, job, column):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any(column in line.partition("PushedFilters")[2].partition("ReadSchema")[0] for line in pushed)
