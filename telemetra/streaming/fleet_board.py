"""Each vehicle's latest known state, kept current for a fleet board."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemetra.sources.dimension_store import SnapshotWriter, latest_snapshot, snapshot_numbers
from telemetra.sources.summary_store import first_number
from telemetra.streaming.jobs import without_faults

FIELDS = ["car_status", "charge_status", "soc", "mileage", "alarm_level"]
BOARD_SCHEMA = "vin string, last_timestamp bigint, " + ", ".join(f"{c} int" for c in FIELDS)


def latest_states(frames: DataFrame) -> DataFrame:
    """Per ``vin`` its ``last_timestamp``, and each field's newest non-null value.

    Fields are taken one by one, so a frame that leaves some out replaces only the others.
    Of several values at one timestamp the greatest counts. Frames without a timestamp and
    those with a failed clock are ignored. The result doesn't depend on the order of arrival.
    """
    newest = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct("timestamp", c)))[c].alias(c)
    stamped = without_faults(frames).where(F.col("timestamp").isNotNull())
    return stamped.groupBy("vin").agg(F.max("timestamp").alias("last_timestamp"), *map(newest, FIELDS))


def start_fleet_board(
    spark: SparkSession, frames: DataFrame, root: str, checkpoint: str, trigger: dict | None = None, keep: int = 20
) -> StreamingQuery:
    """Keep the board under ``root`` current from the stream ``frames``.

    The state has one row per vehicle. A batch brings the whole new rows of the vehicles
    that it heard of, and these replace the ones on the board. Read it with
    ``dimension_store.latest_snapshot``.
    """
    writer = SnapshotWriter(root, keep)
    if not snapshot_numbers(spark, root):
        writer.publish(spark.createDataFrame([], BOARD_SCHEMA), 0)
    first = first_number(spark, root, "snapshot", checkpoint)

    def replace(batch: DataFrame, batch_id: int) -> None:
        before = latest_snapshot(batch.sparkSession, root, before=first + batch_id)
        rows = before.withColumn("_heard", F.lit(0)).unionByName(batch.withColumn("_heard", F.lit(1)))
        newest = rows.groupBy("vin").agg(F.max_by(F.struct(*before.columns[1:]), "_heard").alias("_row"))
        writer.publish(newest.select("vin", "_row.*"), first + batch_id)

    stream = latest_states(frames).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return stream.trigger(**(trigger or {"processingTime": "3 seconds"})).foreachBatch(replace).start()
