"""The raw telemetry topic, read once for every detail stream.

Each micro-batch parses its messages a single time and deals them to ten
destinations: the nine detail streams and the quarantine for unreadable messages::

    <root>/batch=<n>/destination=<name>/   kafka_partition, kafka_offset, vin, message, reason

A batch owns its folder. When a failed batch is retried, the folder is written anew as a
whole, so that each message reaches each destination once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemetra.operators.details import destinations
from telemetra.schemas import FRAME_SCHEMA
from telemetra.sources.messages import rejection_reason
from telemetra.sources.summary_store import first_number

QUARANTINE = "quarantine"
PUBLISHED_SCHEMA = (
    "kafka_partition int, kafka_offset bigint, vin string, message string, reason string, "
    "batch bigint, destination string"
)


def deal_messages(messages: DataFrame) -> DataFrame:
    """One row for each message and destination that takes it.

    ``message`` is the detail row as a JSON object with null fields written out. A
    message that is no telemetry frame goes unchanged to ``quarantine``, with its
    ``reason`` and a null ``vin``. Null messages are skipped.
    """
    # As a generator's row, the frame is parsed once and not again for each field that is read.
    typed = messages.where(F.col("value").isNotNull()).select(
        "kafka_partition",
        "kafka_offset",
        "value",
        rejection_reason(F.col("value")).alias("reason"),
        F.inline(F.array(F.from_json("value", FRAME_SCHEMA))),
    )

    def published(name, vin, message):
        return F.struct(F.lit(name).alias("destination"), vin.alias("vin"), message.alias("message"))

    details = [
        F.when(takes, published(name, F.col("vin"), F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})))
        for name, (takes, columns) in destinations().items()
    ]
    rejected = published(QUARANTINE, F.lit(None).cast("string"), F.col("value"))
    dealt = F.when(F.col("reason").isNull(), F.array_compact(F.array(*details))).otherwise(F.array(rejected))
    return typed.select("kafka_partition", "kafka_offset", "reason", F.inline(dealt)).select(
        "destination", "kafka_partition", "kafka_offset", "vin", "message", "reason"
    )


def start_topic_publisher(
    spark: SparkSession, messages: DataFrame, root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Deal the stream ``messages`` (``kafka_partition``, ``kafka_offset``, ``value``) to
    the destinations under ``root``."""
    first = first_number(spark, root, "batch", checkpoint)

    def publish(batch: DataFrame, batch_id: int) -> None:
        dealt = deal_messages(batch)
        dealt.write.mode("overwrite").partitionBy("destination").parquet(f"{root}/batch={first + batch_id}")

    writer = messages.writeStream.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "3 seconds"})).foreachBatch(publish).start()


def read_destinations(spark: SparkSession, root: str) -> DataFrame:
    """All that was published under ``root``; a filter on ``destination`` reads its folders only."""
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(root)
