"""Jobs over raw telemetry messages and the landed frames' bookkeeping."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from telemetra.operators import details
from telemetra.operators.frames import dedup_with_arrival
from telemetra.schemas import FRAME_SCHEMA
from telemetra.session import checkpoint_dir
from telemetra.sources import messages, tables
from telemetra.streaming import topic

MESSAGES_SCHEMA = "kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp, value string"


def bad_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unreadable telemetry message with the reason it was rejected."""
    return messages.quarantine(tables.telemetry_messages(spark, data_dir))


def telemetry_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted telemetry messages typed into frames."""
    return messages.parse_frames(tables.telemetry_messages(spark, data_dir))


def detail_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert detail stream written as JSON messages and read back typed."""
    alerts = details.alerts(tables.readings(spark, data_dir))
    return messages.from_messages(messages.to_messages(alerts), FRAME_SCHEMA)


def reading_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct frame with its first arrival and copy count."""
    return dedup_with_arrival(tables.readings(spark, data_dir))


def telemetry_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the continuous publisher sends to each destination for the whole raw topic.

    Runs the stream into a new folder under the session's checkpoint folder. All files that
    have landed make up one batch, which all tasks share.
    """
    root = f"{checkpoint_dir(spark).rstrip('/')}/topic-{uuid.uuid4().hex}"
    source = tables.read_stream(spark, data_dir, "telemetry_messages", MESSAGES_SCHEMA)
    topic.start_topic_publisher(
        spark, source, f"{root}/published", f"{root}/checkpoint", trigger={"availableNow": True}
    ).awaitTermination()
    return topic.read_destinations(spark, f"{root}/published").select(
        "destination", "kafka_partition", "kafka_offset", "vin", "message"
    )
