"""Folds over a frame's motor list, as built-in array expressions.

They stay inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _field_max_floor_zero(motor_list: Column, field: str) -> Column:
    # Maxima start at 0, so a list of colder (or missing) readings reports 0.
    return F.greatest(F.lit(0), F.array_max(F.transform(motor_list, lambda m: m[field])))


def _field_sum(motor_list: Column, field: str) -> Column:
    return F.aggregate(
        motor_list,
        F.lit(0).cast("long"),
        lambda acc, m: acc + F.coalesce(m[field].cast("long"), F.lit(0).cast("long")),
    )


def motor_fold_columns(list_col: str = "motor_list") -> list[Column]:
    """Temperature maxima, 64-bit sums and the entry count of ``motor_list``.

    Null fields inside an entry are skipped in maxima and sums; every entry
    counts.
    """
    motor_list = F.col(list_col)
    return [
        _field_max_floor_zero(motor_list, "temperature").alias("motor_max_temperature"),
        _field_max_floor_zero(motor_list, "controller_temperature").alias(
            "control_max_temperature"
        ),
        _field_sum(motor_list, "temperature").alias("motor_acc_temperature"),
        _field_sum(motor_list, "controller_temperature").alias("control_acc_temperature"),
        F.size(motor_list).alias("motor_acc_ct"),
    ]


def first_two_currents(list_col: str = "motor_list") -> tuple[Column, Column]:
    motor_list = F.col(list_col)
    return (
        F.get(motor_list, 0)["electric_current"],
        F.get(motor_list, 1)["electric_current"],
    )


def mean_current(list_col: str = "motor_list") -> Column:
    """Mean current of the first two motors as a double; later motors are
    ignored. Null when either is missing."""
    a, b = first_two_currents(list_col)
    return (a.cast("double") + b.cast("double")) / F.lit(2.0)
