"""Mixing sources by a curriculum whose weights change during training.

Every source has a schedule of weights over training time, piecewise linear from
0 to 1. Its integral is the source's share of the whole mix. Reading a source's
documents one after another, its cumulative words are the demand met so far;
inverting the integral of the schedule gives the time at which the mix reaches each
document. Documents sorted by that time make up the training order.

All steps work on one narrow row for each document. Running sums within a source
go over hash buckets first, so that no source is ever read by one task alone.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.store import written
from telemetra.llm.text import WORD

#: Weights at evenly spaced times from start to end of training, dealt to the
#: sources in order. On average over time they weigh 3, 1 and 2: the first kind
#: fades out, the second comes in late, the third stays level.
SCHEDULES = ((4.0, 3.0, 2.0), (0.0, 1.0, 2.0), (2.0, 2.0, 2.0))
#: Words of the mix for each word of the corpus.
SHARE = 1.5
#: How often a document may be read at most.
MAX_EPOCHS = 2
#: Parts into which each source is cut for running sums.
BUCKETS = 1024


def mean_weight(schedule: Sequence[float]) -> float:
    """The integral of a schedule over training time."""
    return (sum(schedule) - (schedule[0] + schedule[-1]) / 2) / (len(schedule) - 1)


def time_of(part: Column, schedule: Sequence[float]) -> Column:
    """When a schedule has met ``part`` (0 to 1) of its whole demand."""
    steps, total = len(schedule) - 1, mean_weight(schedule)
    need, before, out = part * F.lit(total * steps), 0.0, F.lit(1.0)
    found = []
    for k, (a, b) in enumerate(zip(schedule, schedule[1:])):
        rest = F.greatest(need - F.lit(before), F.lit(0.0))
        # Within a step the demand is a*x + (b-a)*x*x/2; this form of its root also
        # holds for level steps.
        root = F.sqrt(F.greatest(F.lit(a * a) + F.lit(2 * (b - a)) * rest, F.lit(0.0)))
        x = F.when(rest > 0, 2 * rest / (F.lit(a) + root)).otherwise(0.0)
        before += (a + b) / 2
        found.append((need <= F.lit(before), (F.lit(float(k)) + F.least(x, F.lit(1.0))) / steps))
    for reached, time in reversed(found):
        out = F.when(reached, time).otherwise(out)
    return out


def source_targets(
    sizes: DataFrame, schedules: Sequence[Sequence[float]], share: float, max_epochs: float
) -> DataFrame:
    """Words that the mix takes from each source.

    ``sizes`` has ``source_key``, ``source`` and ``source_size``, one row for each
    source. Sources in order of their names, null last, get the schedules in turn.
    They split ``share`` times all words by weight; one that would pass
    ``max_epochs`` times its size stops there, and the others split the excess in
    the same way. So there is one level ``x`` with target = min(cap, weight * x),
    found by going through the sources in the order in which they reach their caps.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last(), "source_key")
    slot = (F.row_number().over(by_name) - 1) % len(schedules)
    weight = F.element_at(F.array(*(F.lit(float(mean_weight(s))) for s in schedules)), F.col("slot") + 1)
    fills = everything.orderBy(F.col("cap") / F.col("weight"), "source_key")
    up_to = fills.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    level = (F.col("all_words") - F.col("capped") + F.col("cap")) / (F.col("weights") - F.col("capped_weight") + F.col("weight"))
    return (
        sizes.withColumn("slot", slot.cast("int"))
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("all_words", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("weights", F.sum("weight").over(everything))
        .withColumn("capped", F.sum("cap").over(up_to))
        .withColumn("capped_weight", F.sum("weight").over(up_to))
        .withColumn("level", level)
        # The first source that doesn't reach its cap fixes the level for all.
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything))
        .withColumn("target", F.coalesce(F.least("cap", F.col("level") * F.col("weight")), "cap"))
        .select("source_key", "slot", "source_size", "target")
    )


def mix(
    docs: DataFrame,
    schedules: Sequence[Sequence[float]] = SCHEDULES,
    share: float = SHARE,
    max_epochs: int = MAX_EPOCHS,
    buckets: int = BUCKETS,
) -> DataFrame:
    """How much the mix takes of each row of ``docs``, and when.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (both of its
    source), ``taken`` (words the mix takes of it, repeats counted) and
    ``positions`` (a training time from 0 to 1 for each time that it is read).
    Documents are taken whole. Within a source they come in hash order, which is
    the same on every run. A null text has no words and is never taken; rows
    without source form a source of their own; rows that repeat count each time.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    rows = written(
        docs.select(
            "doc_id",
            "source",
            key.alias("source_key"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64("doc_id", F.lit(17)).alias("place"),
        ).withColumn("bucket", F.pmod("place", F.lit(buckets)).cast("int"))
    )
    by_bucket = rows.groupBy("source_key", "source", "bucket").agg(F.sum("size").alias("bucket_size"))
    earlier = Window.partitionBy("source_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_bucket.select(
        "source_key", "bucket", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("before_bucket")
    )
    sizes = by_bucket.groupBy("source_key", "source").agg(F.sum("bucket_size").alias("source_size"))
    starts = offsets.join(source_targets(sizes, schedules, share, max_epochs), "source_key")
    within = Window.partitionBy("source_key", "bucket").orderBy("place", "doc_id", "size")
    before = F.col("before_bucket") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    # A reading belongs to the mix if the middle of the document is within demand.
    middle = F.col("before") + F.col("size") / 2
    readings = [
        F.when((F.col("size") > 0) & (middle + epoch * F.col("source_size") <= F.col("target")), (middle + epoch * F.col("source_size")) / F.col("target"))
        for epoch in range(math.ceil(max_epochs))
    ]
    time = lambda part: F.coalesce(
        *(F.when(F.col("slot") == k, time_of(part, s)) for k, s in enumerate(schedules))
    )
    return (
        rows.join(starts, ["source_key", "bucket"])
        .withColumn("before", before)
        .withColumn("parts", F.array_compact(F.array(*readings)))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.size("parts") * F.col("size")).alias("taken"),
            F.transform("parts", time).alias("positions"),
        )
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated as often as it reads them.

    They are range-partitioned and sorted by training time. Columns stay the same.
    """
    times = mix(docs, **settings).where("taken > 0").groupBy("doc_id").agg(F.max("positions").alias("_positions"))
    return (
        docs.join(times, "doc_id")
        .withColumn("_position", F.explode("_positions"))
        .orderBy("_position", "doc_id")
        .select(*docs.columns)
    )
