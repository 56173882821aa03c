"""Latches that re-arm a set time after their last trigger.

An episode is the run of a vehicle's rows between two re-arm rows. Within an
episode the first candidate row triggers; after that a candidate triggers
again only once it lies ``ttl`` or more after the previous trigger. Each
trigger depends on the one before it, so no window frame expresses the rule.

The triggers form a chain through the episode's distinct candidate times:
``next(t)`` is the first candidate at or after ``t + ttl``, and the triggers
are the episode's first candidate followed by ``next``, ``next(next)``, ... .
``next`` is an as-of lookup done with the sliced scan, and the chain is
followed by pointer doubling: jump tables ``next^(2^k)`` are built by
self-joins and the set of reached triggers doubles every round. Rounds grow
with the logarithm of the longest chain; no episode is ever gathered in one
task or one row. Rows taken in arrival order use the same chain over their
sequence positions (``_chain_in_sequence``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.operators.scan import (
    MAX_BEFORE,
    MIN_AFTER,
    PREV_NONNULL,
    SUM_THROUGH,
    Scan,
    ordered_scan,
)
from telemetra.session import cut_lineage, stored


def latch_onsets(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    order: list[str],
    rearm: Column,
    candidate: Column,
    ttl: int | None,
    out: str,
    event_time: str = "timestamp",
    distinct_on: list[str] | None = None,
) -> DataFrame:
    """Add ``out`` (int 0/1): whether each row triggers the latch.

    The latch starts armed, ``rearm`` rows re-arm it, and an armed
    ``candidate`` row triggers and disarms it. With ``ttl`` set, a candidate
    also triggers when the last trigger since the last re-arm lies ``ttl`` or
    more before it. Rows that are neither change nothing. Expiry compares
    ``event_time`` values; rows are taken in ``order``. ``distinct_on`` counts
    rows repeating those columns once (see ``ordered_scan``).
    """
    state = F.when(candidate, F.lit(1)).when(rearm, F.lit(0))
    if ttl is None:
        x = df.withColumn("_state", state)
        x = ordered_scan(
            x, keys, time_col, order, [Scan(PREV_NONNULL, "_state", "_before")], distinct_on=distinct_on
        )
        fire = candidate & (F.coalesce(F.col("_before"), F.lit(0)) == 0)
        return x.withColumn(out, fire.cast("int")).drop("_state", "_before")

    columns = [c for c in df.columns if c not in (distinct_on or [])]
    x = df.withColumn("_rearm", F.when(rearm, F.lit(1)).otherwise(F.lit(0)).cast("long"))
    x = x.withColumn("_cand", F.coalesce(candidate, F.lit(False)))
    x = ordered_scan(
        x, keys, time_col, order, [Scan(SUM_THROUGH, "_rearm", "_ep")], distinct_on=distinct_on
    )
    ek = [*keys, "_ep"]
    # The chain needs several passes over the candidates and the final flags
    # one more over all rows: materialise the scanned rows once, without the
    # fingerprints that have done their work.
    x = stored(x.drop(*(distinct_on or [])))
    # Only candidates can trigger; the other rows need neither the sort nor the join.
    others = x.where(~F.col("_cand")).select(*columns, F.lit(0).alias(out))
    x = x.where(F.col("_cand"))
    if order[0] != event_time:
        return _chain_in_sequence(x, ek, order, event_time, ttl, out).select(*columns, out).union(others)

    cands = x.select(*ek, F.col(time_col).alias("_t")).distinct()
    # An episode whose candidates all lie within ``ttl`` of its first one only
    # triggers once; only longer episodes need the chain.
    spans = cands.groupBy(*ek).agg(F.min("_t").alias("_t"), F.max("_t").alias("_last"))
    roots = spans.select(*ek, "_t")
    long_eps = spans.where(F.col("_last") - F.col("_t") >= F.lit(ttl)).select(*ek)
    fires = roots
    if not long_eps.isEmpty():
        chained = trigger_chain(cands.join(long_eps, on=ek, how="left_semi"), ek, ttl)
        fires = roots.unionByName(chained).distinct()

    # Among candidates sharing a timestamp only the first in order can trigger.
    first = (
        Window.partitionBy(*ek, time_col).orderBy(*order[1:])
        if len(order) > 1
        else None
    )
    flagged = x.withColumn(
        "_first_at_t",
        F.row_number().over(first) == 1 if first is not None else F.lit(True),
    )
    flagged = flagged.join(
        fires.withColumn("_fire_hit", F.lit(True)).withColumnRenamed("_t", time_col),
        on=[*ek, time_col],
        how="left",
    )
    fire = F.col("_first_at_t") & F.coalesce(F.col("_fire_hit"), F.lit(False))
    return flagged.select(*columns, fire.cast("int").alias(out)).union(others)


def trigger_chain(
    cands: DataFrame, ek: list[str], ttl: int, node: str = "_t", coord: str = "_t"
) -> DataFrame:
    """Candidates ``(ek, node, coord, _t)`` → the nodes that trigger, as
    ``(ek, node)``.

    ``node`` identifies a candidate and orders the episode's sequence;
    ``coord`` is non-decreasing along that sequence. ``next(c)`` is the first
    candidate whose ``coord`` reaches ``_t(c) + ttl``.
    """
    node_type = cands.schema[node].dataType
    probes = cands.select(
        *ek,
        (F.col("_t") + F.lit(ttl)).alias("_at"),
        F.lit(0).alias("_kind"),
        F.col(node).alias("_src"),
        F.lit(None).cast(node_type).alias("_c"),
    )
    marks = cands.select(
        *ek,
        F.col(coord).cast("long").alias("_at"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast(node_type).alias("_src"),
        F.col(node).alias("_c"),
    )
    lookup = ordered_scan(
        probes.unionByName(marks),
        ek,
        "_at",
        ["_at", "_kind", "_c"],
        [Scan(MIN_AFTER, "_c", "_nxt")],
    )
    # Candidates without a next one end their chain and need no place in the table.
    jump = cut_lineage(
        lookup.where((F.col("_kind") == 0) & F.col("_nxt").isNotNull()).select(*ek, F.col("_src").alias(node), "_nxt")
    )

    parts = [cands.groupBy(*ek).agg(F.min(node).alias(node))]
    while True:
        reached = _union(parts)
        step = (
            reached.join(jump, on=[*ek, node], how="inner")
            .select(*ek, F.col("_nxt").alias(node))
        )
        step = cut_lineage(step)
        if step.isEmpty():
            return reached
        parts.append(step)
        a, b = jump.alias("a"), jump.alias("b")
        cond = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in ek] + [
            F.col("a._nxt") == F.col(f"b.{node}")
        ]
        jump = cut_lineage(
            a.join(b, on=cond, how="inner").select(
                *[F.col(f"a.{k}").alias(k) for k in ek],
                F.col(f"a.{node}").alias(node),
                F.col("b._nxt").alias("_nxt"),
            )
        )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _chain_in_sequence(
    x: DataFrame, ek: list[str], order: list[str], event_time: str, ttl: int, out: str
) -> DataFrame:
    """Triggers among the candidates ``x`` when rows are taken in an order other than
    event time.

    Event times need not rise along the sequence, but a trigger never lies
    ``ttl`` or more below the largest event time before it in its episode
    (otherwise an earlier candidate would have triggered in between). So the
    next trigger after ``c`` is the first candidate whose running maximum
    event time reaches ``t(c) + ttl``: a lookup on a non-decreasing
    coordinate, and the same chain walk applies with candidates keyed by
    their position in the sequence.
    """
    cand = x.select(*ek, *order)
    cand = cand.withColumn("_pos", F.struct(*order))
    scanned = ordered_scan(
        cand, ek, order[0], order, [Scan(MAX_BEFORE, event_time, "_seen")]
    )
    nodes = scanned.select(
        *ek,
        "_pos",
        F.col(event_time).alias("_t"),
        F.greatest(F.col(event_time), F.col("_seen")).alias("_m"),
    ).distinct()
    nodes = cut_lineage(nodes)
    spans = nodes.groupBy(*ek).agg(
        F.min("_pos").alias("_pos"),
        F.min_by("_t", "_pos").alias("_t0"),
        F.max("_t").alias("_last"),
    )
    roots = spans.select(*ek, "_pos")
    long_eps = spans.where(F.col("_last") - F.col("_t0") >= F.lit(ttl)).select(*ek)
    fires = roots
    if not long_eps.isEmpty():
        chained = trigger_chain(
            nodes.join(long_eps, on=ek, how="left_semi"), ek, ttl, node="_pos", coord="_m"
        )
        fires = roots.unionByName(chained).distinct()
    fires = fires.withColumn("_fire_hit", F.lit(True))

    rows = x.withColumn("_pos", F.struct(*order))
    first = Window.partitionBy(*ek, "_pos").orderBy(*order)
    rows = rows.withColumn("_first_at_pos", F.row_number().over(first) == 1)
    rows = rows.join(fires, on=[*ek, "_pos"], how="left")
    fire = F.col("_first_at_pos") & F.coalesce(F.col("_fire_hit"), F.lit(False))
    return rows.withColumn(out, fire.cast("int"))
