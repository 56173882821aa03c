"""Connected components of links that are spread over a cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.store import written

#: Links that a task contracts at once.
CHUNK_LINKS = 500_000


def contract(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components with one link for each id but the smallest of its component."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    low = np.arange(len(ids))
    while True:
        new, least = low.copy(), np.minimum(low[x], low[y])
        np.minimum.at(new, low[x], least)
        np.minimum.at(new, low[y], least)
        while (new[new] != new).any():
            new = new[new]
        if (new == low).all():
            break
        low = new
    linked = low != np.arange(len(ids))
    return ids[linked], ids[low[linked]]


def _contracted(pairs: DataFrame) -> DataFrame:
    """``pairs`` with the components that each task finds among its own contracted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def send() -> pa.RecordBatch:
            found = contract(*(np.concatenate([b.column(c).to_numpy() for b in held]) for c in ("a", "b")))
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], names=["a", "b"])

        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= CHUNK_LINKS:
                yield send()
                held, n = [], 0
        if n:
            yield send()

    return pairs.select("a", "b").mapInArrow(run, "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for each linked id.

    ``links`` has the long columns ``a`` and ``b``. Each task contracts what its own links
    join, and as soon as no more than ``CHUNK_LINKS`` are left, one task joins these. Until
    then, each round points every id and its neighbours at the smallest id among them: first
    the greater neighbours, then the smaller ones. Only aggregated minima and pairs are
    shuffled, and each round starts from a written table.
    """
    pairs = written(_contracted(written(links.where("a <> b").select("a", "b"))))
    while pairs.count() > CHUNK_LINKS:
        pairs = written(_contracted(pairs))
        # Done when every id is linked to one smaller id only, which has no link itself.
        ends = pairs.selectExpr("inline(array(struct(a id, b low, 0 down), struct(b id, cast(null as long) low, 1 down)))")
        each = ends.groupBy("id").agg(F.min("low").alias("low"), F.max("low").alias("high"), F.max("down").alias("down"))
        if each.where("low <> high or low is not null and down = 1").isEmpty():
            break
        # Greater neighbours, from both ends of a pair, get the smallest neighbour.
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = written(large.where("a <> b").distinct())
        # Smaller neighbours get it too.
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        pairs = written(small.where("a <> b").distinct())
    else:
        pairs = _contracted(pairs.coalesce(1))
    return pairs.selectExpr("inline(array(struct(a id, b component), struct(b id, b component)))").distinct()
