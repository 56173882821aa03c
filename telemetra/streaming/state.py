"""Per-vehicle state functions for ``applyInPandasWithState``.

Each function receives one vehicle's rows of a micro-batch, takes them in
arrival order (``ingest_time``, then ``timestamp``, then the rule's fields),
continues from the state left by earlier batches and emits one row per frame
with the rule's flag or measure. Only one vehicle's rows of one micro-batch
meet here, so the work per call is bounded by the trigger size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import types as T

from telemetra.operators.episodes import (
    CHARGE_REARM_CODES,
    CHARGE_START_CODES,
    FAST_CHARGE_CURRENT,
    OVERHEAT_LIMIT,
    OVERVOLTAGE_LIMIT,
)


@dataclass(frozen=True)
class Rule:
    """A state rule: input columns, flag columns, state schema and fold."""

    name: str
    inputs: list[str]
    flags: list[tuple[str, T.DataType]]
    state: T.StructType
    fold: object


def _ordered(pdfs: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    pdf = pd.concat(list(pdfs), ignore_index=True)
    return pdf.sort_values(["ingest_time", *order], kind="mergesort").reset_index(drop=True)


def _alert(rows: pd.DataFrame, st: tuple | None):
    prev = st[0] if st else None
    out = []
    for sign in rows["alarm_sign"].tolist():
        out.append(1 if prev is None or prev != sign else 0)
        prev = sign
    return {"alert_ct": out}, (prev,)


def _overheat(rows: pd.DataFrame, st: tuple | None, limit: int = OVERHEAT_LIMIT):
    prev_hot = bool(st[0]) if st else False
    out = []
    for temp in rows["max_temperature"].tolist():
        hot = temp > limit
        out.append(1 if hot and not prev_hot else 0)
        prev_hot = hot
    return {"battery_abnormal_ct": out}, (prev_hot,)


def _latch(values, times, starts, rearms, st, ttl):
    armed, last = (st[0], st[1]) if st else (True, None)
    out = []
    for v, t in zip(values, times):
        fire = 0
        if rearms(v):
            armed, last = True, None
        elif starts(v) and (armed or (ttl is not None and last is not None and last <= t - ttl)):
            fire, armed, last = 1, False, t
        out.append(fire)
    return out, (armed, last)


def overvoltage_fold(ttl: int | None, limit: int = OVERVOLTAGE_LIMIT):
    def fold(rows: pd.DataFrame, st: tuple | None):
        out, new = _latch(
            rows["max_voltage"].tolist(),
            rows["timestamp"].tolist(),
            lambda v: v > limit,
            lambda v: v < limit,
            st,
            ttl,
        )
        return {"battery_voltage_warn_times": out}, new

    return fold


def charge_fold(ttl: int | None, fast: int = FAST_CHARGE_CURRENT):
    def fold(rows: pd.DataFrame, st: tuple | None):
        out, new = _latch(
            rows["charge_status"].tolist(),
            rows["timestamp"].tolist(),
            lambda s: s in CHARGE_START_CODES,
            lambda s: s in CHARGE_REARM_CODES,
            st,
            ttl,
        )
        is_fast = (rows["electric_current"] > fast).tolist()
        return {
            "charge_cycles": out,
            "charge_slow_cycles": [0 if f else c for c, f in zip(out, is_fast)],
            "charge_fast_cycles": [c if f else 0 for c, f in zip(out, is_fast)],
        }, new

    return fold


def _odometer(rows: pd.DataFrame, st: tuple | None):
    high = st[0] if st else None
    gains, levels = [], []
    for m in rows["mileage"].tolist():
        if high is None:
            gains.append(0)
            high = m
        else:
            gains.append(max(m - high, 0))
            high = max(high, m)
        levels.append(high)
    return {"one_count": gains, "level": levels}, (high,)


INT, LONG, BOOL = T.IntegerType(), T.LongType(), T.BooleanType()

ALERT = Rule(
    "alert",
    ["alarm_level", "alarm_sign"],
    [("alert_ct", INT)],
    T.StructType([T.StructField("prev_sign", INT)]),
    _alert,
)
OVERHEAT = Rule(
    "overheat",
    ["max_temperature"],
    [("battery_abnormal_ct", INT)],
    T.StructType([T.StructField("prev_hot", BOOL)]),
    _overheat,
)
ODOMETER = Rule(
    "odometer",
    ["mileage"],
    [("one_count", LONG), ("level", LONG)],
    T.StructType([T.StructField("high", LONG)]),
    _odometer,
)
LATCH_STATE = T.StructType([T.StructField("armed", BOOL), T.StructField("last", LONG)])


def overvoltage_rule(ttl: int | None) -> Rule:
    return Rule(
        "overvoltage",
        ["max_voltage", "min_voltage"],
        [("battery_voltage_warn_times", INT)],
        LATCH_STATE,
        overvoltage_fold(ttl),
    )


def charge_rule(ttl: int | None) -> Rule:
    return Rule(
        "charge",
        ["charge_status", "electric_current"],
        [("charge_cycles", INT), ("charge_slow_cycles", INT), ("charge_fast_cycles", INT)],
        LATCH_STATE,
        charge_fold(ttl),
    )


def state_function(rule: Rule, order: list[str], passthrough: list[str]):
    """The ``applyInPandasWithState`` function for ``rule``."""

    def run(key, pdfs, state):
        rows = _ordered(pdfs, order)
        previous = state.get if state.exists else None
        flags, new_state = rule.fold(rows, previous)
        state.update(new_state)
        out = rows[passthrough].copy()
        for name, _ in rule.flags:
            out[name] = flags[name]
        yield out

    return run
