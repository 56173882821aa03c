"""Inputs shared by the jobs: distinct frames and the vehicle register."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from telemetra.operators.dimensions import car_register
from telemetra.operators.frames import distinct_frames, fingerprint
from telemetra.schemas import FRAME_COLUMNS
from telemetra.sources import tables


def frames(spark: SparkSession, data_dir: str, where: Column | None = None) -> DataFrame:
    """Distinct telemetry frames of the landed readings.

    Equal frames pass ``where`` alike, so it is applied at the scan and only the
    frames that a job needs are shuffled.
    """
    readings = tables.readings(spark, data_dir)
    return distinct_frames(readings if where is None else readings.where(where))


def keyed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed frames with their content fingerprint, not yet deduplicated.

    The per-vehicle rules deduplicate inside the shuffle that also orders
    each vehicle's rows, so frames cross the network once.
    """
    return tables.readings(spark, data_dir).select(*FRAME_COLUMNS, *fingerprint())


def register(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vehicle register after the whole change log."""
    return car_register(tables.car_changes(spark, data_dir))
