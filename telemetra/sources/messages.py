"""Telemetry and detail messages as JSON text.

Raw frames arrive as one JSON object per message. A message is accepted when
it is a JSON object with a string ``vin``; everything else (other than a null
tombstone, which is skipped) goes to a quarantine table with its reason.
Accepted messages are typed with the declared 58-field schema; a value of the
wrong type (a number sent as text) becomes null and the other fields stay.

Detail streams are published as one JSON message per row with null fields
written out, and read back with their declared schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.functions.json_text import has_text_field, is_json, is_object
from telemetra.schemas import FRAME_SCHEMA

NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
NO_VIN = "no_vin"


def rejection_reason(value: Column) -> Column:
    """Why a message is no telemetry frame; null for one that is."""
    return (
        F.when(~is_json(value), F.lit(NOT_JSON))
        .when(~is_object(value), F.lit(NOT_OBJECT))
        .when(~has_text_field(value, "vin"), F.lit(NO_VIN))
    )


def quarantine(messages: DataFrame) -> DataFrame:
    """Rejected messages with ``reason``; tombstones are skipped."""
    m = messages.where(F.col("value").isNotNull())
    return m.select(
        "kafka_partition", "kafka_offset", "value", rejection_reason(F.col("value")).alias("reason")
    ).where(F.col("reason").isNotNull())


def accepted(messages: DataFrame) -> DataFrame:
    """Messages that are JSON objects with a string vin."""
    m = messages.where(F.col("value").isNotNull())
    return m.where(rejection_reason(F.col("value")).isNull())


def parse_frames(messages: DataFrame, schema: T.StructType = FRAME_SCHEMA) -> DataFrame:
    """Accepted messages typed with ``schema`` plus their topic position."""
    a = accepted(messages)
    parsed = a.select(
        "kafka_partition",
        "kafka_offset",
        "kafka_timestamp",
        F.from_json(F.col("value"), schema).alias("_f"),
    )
    return parsed.select(*[F.col(f"_f.{n}").alias(n) for n in schema.fieldNames()],
                         "kafka_partition", "kafka_offset", "kafka_timestamp")


def to_messages(rows: DataFrame) -> DataFrame:
    """One JSON message (``value``) per row, null fields written as null."""
    return rows.select(
        F.to_json(F.struct(*[F.col(c) for c in rows.columns]), {"ignoreNullFields": "false"}).alias(
            "value"
        )
    )


def from_messages(messages: DataFrame, schema: T.StructType) -> DataFrame:
    """Typed rows from JSON messages; null messages are skipped."""
    m = messages.where(F.col("value").isNotNull())
    parsed = m.select(F.from_json(F.col("value"), schema).alias("_r"))
    return parsed.select(*[F.col(f"_r.{n}").alias(n) for n in schema.fieldNames()])


def publish_json(rows: DataFrame, path: str) -> None:
    """Write a detail stream as JSON-lines messages under ``path``."""
    to_messages(rows).write.mode("overwrite").text(path)


def read_published(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read published messages back with the stream's declared schema."""
    return from_messages(spark.read.text(path), schema)


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Append rejected messages to the quarantine table, one folder per
    reason."""
    rejected.write.mode("append").partitionBy("reason").parquet(path)
