"""Structured Streaming jobs for the nine window summaries.

Pipeline of a summary job::

    readings stream → drop repeated frames (fingerprint) → drop clock faults
      → job filter → per-vehicle state (applyInPandasWithState, arrival order)
      → watermark on the event time of all arrived frames, also those that the
        filter drops → tumbling window per vehicle (append)
      → foreachBatch: attach the register attributes valid when each window ended,
        load into the day-partitioned table replacing by key

The load id of a micro-batch is the time of its load, so a job with a new checkpoint
overwrites nothing, and a retried batch replaces the rows of the failed attempt key by
key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from telemetra.functions.motors import mean_current, motor_fold_columns
from telemetra.operators import details
from telemetra.operators.dimensions import enrich_as_of
from telemetra.operators.frames import FP1, FP2, fingerprint
from telemetra.schemas import DIM3, DIM5, FRAME_SCHEMA
from telemetra.sources import summary_store
from telemetra.sources.messages import accepted
from telemetra.streaming import state as rules
from telemetra.streaming.dimension_sync import history_of
from telemetra.streaming.replay import CLOCK_FAULT_MS

READINGS_SCHEMA = T.StructType([*FRAME_SCHEMA.fields, T.StructField("ingest_time", T.TimestampType())])


def read_readings(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Landed readings files as a stream (declared schema, no inference)."""
    return spark.readStream.format(fmt).schema(READINGS_SCHEMA).options(**options).load(path)


def read_kafka_frames(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Telemetry frames from a message topic, arrival time from the broker."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "latest")
        .load()
    )
    return typed_frames(raw)


def typed_frames(raw: DataFrame) -> DataFrame:
    """Frames of a topic (``value``, ``timestamp``) that batch reads accept too."""
    messages = raw.select(F.col("value").cast("string").alias("value"), F.col("timestamp").alias("ingest_time"))
    parsed = accepted(messages).select(F.from_json("value", FRAME_SCHEMA).alias("_f"), "ingest_time")
    return parsed.select("_f.*", "ingest_time")


def arrived(stream: DataFrame, fault_ms: int = CLOCK_FAULT_MS) -> DataFrame:
    """Frames at their first arrival, clock faults removed. Repeats are
    recognised by content fingerprint across the whole stream."""
    keyed = stream.select("*", *fingerprint()).dropDuplicates([FP1, FP2]).drop(FP1, FP2)
    return without_faults(keyed, fault_ms)


def without_faults(stream: DataFrame, fault_ms: int = CLOCK_FAULT_MS) -> DataFrame:
    """Frames not stamped more than ``fault_ms`` after their arrival."""
    fault = F.col("timestamp") > F.unix_millis(F.col("ingest_time")) + F.lit(fault_ms)
    return stream.where(~F.coalesce(fault, F.lit(False)))


@dataclass
class SummarySpec:
    """How one summary is computed from arrived frames."""

    size_ms: int
    delay_ms: int
    rows: Callable[[DataFrame], DataFrame]
    measures: Callable[[], list[Column]]
    rule: rules.Rule | None = None
    rule_order: list[str] = field(default_factory=list)
    keys: Callable[[], list[Column]] = lambda: []
    attrs: list[str] = field(default_factory=list)


def _nonnull(df: DataFrame, *cols: str) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def _electric(rows: DataFrame) -> DataFrame:
    return _nonnull(rows, "vin", "timestamp", "voltage", "electric_current", "insulation_resistance")


def _electric_measures() -> list[Column]:
    return [
        F.sum(F.col("voltage").cast("long")).alias("total_vol"),
        F.sum(F.col("electric_current").cast("long")).alias("total_electric_current"),
        F.sum(F.col("insulation_resistance").cast("long")).alias("total_insulation_resistance"),
        F.count(F.lit(1)).alias("num"),
    ]


def _specs(ttl_ms: int) -> dict[str, SummarySpec]:
    return {
        "alert_count": SummarySpec(
            30 * 60_000,
            10 * 60_000,
            lambda f: _nonnull(f.where(F.col("alarm_level") > 0), "vin", "timestamp", "alarm_sign"),
            lambda: [F.sum("alert_ct").cast("long").alias("alert_ct")],
            rules.ALERT,
            ["timestamp", "alarm_sign", "alarm_level"],
            lambda: [F.col("alarm_level").cast("string").alias("alert_level")],
            DIM5,
        ),
        "battery_heat": SummarySpec(
            30 * 60_000,
            20 * 60_000,
            lambda f: _nonnull(f, "vin", "timestamp", "max_temperature"),
            lambda: [
                F.max("max_temperature").alias("max_temperature"),
                F.sum("battery_abnormal_ct").cast("long").alias("battery_abnormal_ct"),
            ],
            rules.OVERHEAT,
            ["timestamp", "max_temperature"],
            attrs=DIM5,
        ),
        "motor_heat": SummarySpec(
            30 * 60_000,
            10 * 60_000,
            lambda f: _nonnull(f.where(F.col("car_status") == 1), "vin", "timestamp")
            .where(F.size("motor_list") > 0)
            .select("vin", "timestamp", "ingest_time", *motor_fold_columns()),
            lambda: [
                F.max("motor_max_temperature").alias("motor_max_temperature"),
                F.max("control_max_temperature").alias("control_max_temperature"),
                F.sum("motor_acc_temperature").cast("long").alias("motor_acc_temperature"),
                F.sum("control_acc_temperature").cast("long").alias("control_acc_temperature"),
                F.sum("motor_acc_ct").cast("long").alias("motor_acc_ct"),
            ],
            attrs=DIM5,
        ),
        "motor_current": SummarySpec(
            10 * 60_000,
            3_000,
            lambda f: _nonnull(f.where(F.col("car_status") == 1), "vin", "timestamp")
            .select("vin", "timestamp", "ingest_time", mean_current().alias("mean_current"))
            .where(F.col("mean_current").isNotNull()),
            lambda: [
                F.sum("mean_current").alias("sum_electric"),
                F.count(F.lit(1)).cast("int").alias("electric_count"),
            ],
        ),
        "charge_totals": SummarySpec(
            3 * 60_000,
            30_000,
            lambda f: _electric(details.charging(f, extra=["ingest_time"])),
            _electric_measures,
            attrs=DIM3,
        ),
        "discharge_totals": SummarySpec(
            3 * 60_000,
            30_000,
            lambda f: _electric(details.discharging(f, extra=["ingest_time"])),
            _electric_measures,
            attrs=DIM3,
        ),
        "voltage_spread": SummarySpec(
            5 * 60_000,
            30_000,
            lambda f: _nonnull(f, "vin", "timestamp", "max_voltage"),
            lambda: [
                F.max("max_voltage").alias("battery_max_voltage"),
                (F.max("max_voltage") - F.min("min_voltage")).alias("battery_max_diff_voltage"),
                F.sum("battery_voltage_warn_times").cast("int").alias("battery_voltage_warn_times"),
            ],
            rules.overvoltage_rule(ttl_ms),
            ["timestamp", "max_voltage"],
        ),
        "charge_cycles": SummarySpec(
            10 * 60_000,
            60_000,
            lambda f: _nonnull(f, "vin", "timestamp", "charge_status", "electric_current"),
            lambda: [
                F.sum("charge_cycles").cast("int").alias("charge_cycles"),
                F.sum("charge_slow_cycles").cast("int").alias("charge_slow_cycles"),
                F.sum("charge_fast_cycles").cast("int").alias("charge_fast_cycles"),
            ],
            rules.charge_rule(ttl_ms),
            ["timestamp", "charge_status", "electric_current"],
        ),
        "distance": SummarySpec(
            3 * 60_000,
            30_000,
            lambda f: _nonnull(f.where(F.col("car_status") == 1), "vin", "timestamp", "mileage"),
            lambda: [
                F.max("level").cast("long").alias("mileage"),
                F.sum("one_count").cast("long").alias("one_count"),
            ],
            rules.ODOMETER,
            ["timestamp", "mileage"],
        ),
    }


SUMMARIES = tuple(_specs(30 * 60_000))


def summary_rows(source: DataFrame, name: str, ttl_ms: int = 30 * 60_000, clean: bool = False) -> DataFrame:
    """The windowed summary ``name`` over a stream of landed frames (before
    register attributes). With ``clean``, the stream has no repeated frames
    (``streaming.clean_frames``), and this job needs to remember none.

    Every arrived frame advances the watermark, also one that the summary's filter
    drops. Such frames join the rows as bare times, and go after the watermark. Spark
    compares a micro-batch with the watermark that the batch before it began with, so a
    frame may still count when its window closed only one batch earlier.
    """
    frames = without_faults(source) if clean else arrived(source)
    spec = _specs(ttl_ms)[name]
    rows = spec.rows(frames)
    if spec.rule is not None:
        inputs = [c for c in spec.rule.inputs if c not in ("vin", "timestamp")]
        rows = rows.select("vin", "timestamp", "ingest_time", *inputs)
        passthrough = rows.columns
        out_schema = T.StructType(
            [*rows.schema.fields, *[T.StructField(n, t) for n, t in spec.rule.flags]]
        )
        rows = rows.groupBy("vin").applyInPandasWithState(
            rules.state_function(spec.rule, spec.rule_order, passthrough),
            out_schema,
            spec.rule.state,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    times = without_faults(source).select("timestamp", F.lit(False).alias("_counts"))
    timed = (
        rows.withColumn("_counts", F.lit(True))
        .unionByName(times, allowMissingColumns=True)
        .withColumn("event_time", F.timestamp_millis(F.col("timestamp")))
        .withWatermark("event_time", f"{spec.delay_ms} milliseconds")
        # Reads the event time: other filters move below the watermark.
        .where(F.when(F.col("_counts"), F.col("event_time")).isNotNull())
    )
    w = F.window("event_time", f"{spec.size_ms // 1000} seconds")
    agg = timed.groupBy(w.alias("w"), "vin", *spec.keys()).agg(*spec.measures())
    return agg.select(
        F.col("w.start").alias("stt"),
        F.col("w.end").alias("edt"),
        F.to_date(F.col("w.start")).alias("cur_date"),
        *[c for c in agg.columns if c != "w"],
    )


def start_summary(
    spark: SparkSession,
    source: DataFrame,
    name: str,
    table_path: str,
    checkpoint: str,
    register_root: str | None = None,
    trigger: dict | None = None,
    clean: bool = False,
) -> StreamingQuery:
    """Run summary ``name`` continuously and load each micro-batch's closed
    windows into ``table_path``, replacing by key.

    ``register_root`` is where ``dimension_sync`` keeps the vehicle register. Windows
    get the attributes that were valid when they ended. For ``clean`` see ``summary_rows``.
    """
    spec = _specs(30 * 60_000)[name]
    rows = summary_rows(source, name, clean=clean)

    def load(batch: DataFrame, batch_id: int) -> None:
        out = batch.persist()
        if spec.attrs and register_root is not None:
            history = history_of(batch.sparkSession, register_root, batch.select(F.col("vin").alias("id")))
            out = enrich_as_of(batch, history, spec.attrs)
        summary_store.write_load(out, table_path, summary_store.load_number(batch.sparkSession, table_path))
        batch.unpersist()

    writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "3 seconds"}))
    return writer.foreachBatch(load).start()


def start_detail_publisher(
    spark: SparkSession,
    source: DataFrame,
    detail: Callable[[DataFrame], DataFrame],
    target: str,
    checkpoint: str,
    fmt: str = "text",
    trigger: dict | None = None,
    **options: str,
) -> StreamingQuery:
    """Publish a detail stream continuously: one JSON message per row (null
    fields written), appended to files (``fmt='text'``, ``target`` a folder)
    or to a topic (``fmt='kafka'``, ``target`` the topic name)."""
    from telemetra.sources.messages import to_messages

    out = to_messages(detail(source))
    writer = out.writeStream.outputMode("append").format(fmt).option("checkpointLocation", checkpoint)
    writer = writer.option("topic" if fmt == "kafka" else "path", target).options(**options)
    return writer.trigger(**(trigger or {"processingTime": "3 seconds"})).start()
