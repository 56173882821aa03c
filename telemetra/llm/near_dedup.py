"""Near-duplicate detection by a chosen-path set similarity join.

Two texts are linked if their sets of word shingles are similar enough. All pairs that
are can be found without comparing all texts:

1. texts with the same set are one; a representative stands for them;
2. trees branch the representatives by the minwise hash of one coordinate after
   another. Similar texts agree in a coordinate as often as they are similar, so they
   mostly take the same path. A node with few texts is compared exhaustively, on short
   sketches; one with many branches further. Independent trees repeat this until hardly
   any similar pair can have been parted in all of them;
3. texts that such comparisons join make up clusters. Within a cluster, links are
   confirmed on the full sets of shingles. A search visits the texts from link to link
   and compares each only with those not reached yet; so a group of thousands of near
   copies takes few comparisons, gives one row for each text, and loses no link. A large
   cluster is cut into blocks that share a few texts. Texts which these searches leave
   apart from most of their cluster are compared with all of it, block by block;
4. the links' connected components are the groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.components import connected_components
from telemetra.llm.store import joined_with_groups, possibly_in, written
from telemetra.llm.text import mixed, slices, windows, word_hashes

#: Words in a shingle.
SHINGLE_WORDS = 5
#: Least similarity of linked texts, in percent.
SIMILARITY = 85
#: Most texts in a node that is compared exhaustively, and most levels of a tree.
NODE_TEXTS, LEVELS = 256, 5
#: Independent trees: those that all texts enter, and all. A pair at the least similarity is
#: parted in one with a chance of 15 % at each level. Ten trees lose it with a chance of
#: 3e-6 at two levels, but of 3e-3 at five. Texts in nodes that are still large after two
#: levels therefore enter the other trees as well; all seventeen lose a pair with a chance of
#: 5e-5 at five levels.
FIRST_TREES, TREES = 10, 17
#: Minwise hashes of a text, one for each level of each tree, and how many of them give a
#: byte to its sketch.
COORDINATES, SKETCH = TREES * LEVELS, 64
#: Agreeing sketch bytes of a pair that is looked at on full sets. A pair at the least
#: similarity has 54 on average and fewer than 42 with a chance of 1e-4.
SKETCH_MATCHES = 42
#: Texts in a block of a cluster, and texts of a large cluster that all its blocks get.
BLOCK_TEXTS, ANCHORS = 4_000, 64

_FACTORS = (mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_OFFSETS = (mixed(np.arange(101, COORDINATES + 101, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def shingle_sets(texts: list[str | None], size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A-Z are lower-cased. A text with fewer words than a shingle has its whole sequence
    of words as one; a text without words has none.
    """
    hashes, counts = word_hashes([(t or "").encode().lower() for t in texts])
    out, at = [], 0
    for n in counts.tolist():
        words, at = hashes[at : at + n], at + n
        found = np.sort(windows(words, min(size, n))) if n else words
        out.append(found[np.concatenate(([True], found[1:] != found[:-1]))] if n else found)
    return out


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """One minimum for each coordinate; the set must not be empty."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(COORDINATES, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(short), 4096):  # bounds the table for very long texts
        part = short[start : start + 4096, None] * _FACTORS + _OFFSETS
        part ^= part >> np.uint32(15)
        part *= np.uint32(0x2C1B3C6D)
        np.minimum(out, part.min(0), out=out)
    return out


def describe_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_hash``, ``minwise`` and ``sketch``.

    The last three are null for an empty set.
    """
    schema = "doc_id long, n_shingles long, set_hash binary, minwise binary, sketch binary"

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                sets = shingle_sets(texts)
                digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                minima = [minhashes(s) if len(s) else None for s in sets]
                columns = (
                    digests,
                    [None if m is None else m.astype("<u4").tobytes() for m in minima],
                    [None if m is None else m[:SKETCH].astype(np.uint8).tobytes() for m in minima],
                )
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(map(len, sets), pa.int64()), *(pa.array(c, pa.binary()) for c in columns)],
                    names=["doc_id", "n_shingles", "set_hash", "minwise", "sketch"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(describe, schema)


def branch(rows: DataFrame, levels: range) -> DataFrame:
    """The nodes of each text in its trees: ``doc_id``, ``tree``, ``level``, ``node``, ``leaf``.

    ``rows`` has ``doc_id``, ``minwise`` and ``trees``, in which a bit is set for each tree that
    the text enters. A node is named by the way to it; ``leaf`` is the last one at ``levels``.
    """
    # The coordinates that a tree branches by, one for each level; no two trees share any.
    order = np.arange(TREES * LEVELS).reshape(TREES, LEVELS)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            all_minima = np.frombuffer(b"".join(batch.column("minwise").to_pylist()), "<u4").reshape(-1, COORDINATES)
            entered = batch.column("trees").to_numpy()
            for tree in range(TREES):
                inside = np.flatnonzero(entered >> tree & 1)
                if not len(inside):
                    continue
                ids, minima = batch.column("doc_id").take(pa.array(inside)), all_minima[inside]
                node, nodes = np.full(len(inside), mixed(np.array([tree + 1], np.uint64))[0]), []
                for level in range(levels.stop):
                    node = mixed(node * np.uint64(0x9E3779B97F4A7C15) + minima[:, order[tree, level]])
                    nodes.append(pa.array(node.view(np.int64)))
                for level in levels:
                    numbers = [pa.array(np.full(len(inside), x, np.int32)) for x in (tree, level)]
                    yield pa.RecordBatch.from_arrays([ids, *numbers, nodes[level], nodes[-1]], names=["doc_id", "tree", "level", "node", "leaf"])

    return rows.mapInArrow(step, "doc_id long, tree int, level int, node long, leaf long")


def sketch_links(ids: np.ndarray, sketches: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect all texts of a node whose sketches agree enough.

    A text is compared only with those not reached yet, so there are fewer links than
    texts.
    """
    left = np.arange(len(ids))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = (sketches[left] == sketches[at]).sum(1) >= SKETCH_MATCHES
            for other in left[near].tolist():
                yield int(ids[at]), int(ids[other])
                reached.append(other)
            left = left[~near]


def compare_nodes(nodes: DataFrame) -> DataFrame:
    """Candidate links ``a``, ``b`` within each node, sorted rows streaming through."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch]).combine_chunks()
            node = table.column("node").to_numpy()
            edges = np.flatnonzero(node[1:] != node[:-1]) + 1
            done = int(edges[-1]) if len(edges) else 0
            rest = table.slice(done)
            yield from links(table.slice(0, done), node[:done])
        if rest is not None:
            yield from links(rest, rest.column("node").to_numpy())

    def links(table: pa.Table, node: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not len(node):
            return
        starts = np.flatnonzero(np.concatenate(([True], node[1:] != node[:-1])))
        sizes = np.diff(np.append(starts, len(node)))
        found = []
        for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            part = table.slice(start, size)
            sketches = np.frombuffer(b"".join(part.column("sketch").to_pylist()), np.uint8).reshape(size, SKETCH)
            found += sketch_links(part.column("doc_id").to_numpy(), sketches)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])

    return nodes.repartition("node").sortWithinPartitions("node").select("doc_id", "node", "sketch").mapInArrow(compare, "a long, b long")


def shared_nodes(rows: DataFrame, levels: range) -> DataFrame:
    """What ``branch`` returns for nodes of several texts, with their number ``n`` and the ``first``.

    Texts that are alone in a node are done with there. Only ids and nodes are shuffled to
    find that out; sketches follow for the texts that are left.
    """
    nodes = written(branch(rows, levels))
    sizes = written(nodes.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first")).where("n > 1"))
    return written(joined_with_groups(nodes, sizes, "node"))


def candidate_links(representatives: DataFrame) -> DataFrame:
    """Links whose connected components hold every similar pair, as far as ``TREES`` tells.

    All texts enter the first level of the first trees. Those in large nodes go through all
    further levels at once, and are compared in the first node on their way that is small.
    Nodes that are still large at the last level hold texts that agree in ``LEVELS``
    coordinates. Their members are all linked to the first, without a look at their
    sketches, which adds candidates and drops none.
    """
    texts, large = representatives.select("doc_id", "minwise"), F.col("n") > NODE_TEXTS
    first_trees = (1 << FIRST_TREES) - 1
    top = shared_nodes(texts.withColumn("trees", F.lit(first_trees)), range(1))
    small = top.where(~large).select("doc_id", "node")
    crowded = top.where(large).groupBy("doc_id").agg(F.expr("bit_or(shiftleft(1, tree))").alias("trees"))
    if crowded.isEmpty():
        return compare_nodes(small.join(representatives.select("doc_id", "sketch"), "doc_id"))
    below = shared_nodes(texts.join(crowded, "doc_id"), range(1, LEVELS))
    deep = below.where(large & (F.col("level") == 1)).select("doc_id")
    if not deep.isEmpty():
        others = texts.join(deep, "doc_id", "left_semi").withColumn("trees", F.lit((1 << TREES) - 1 - first_trees))
        below = below.union(shared_nodes(others, range(LEVELS)))
    reached = below.where(~large).groupBy("doc_id", "leaf").agg(F.min(F.struct("level", "node")).alias("least"))
    small = small.union(reached.select("doc_id", "least.node"))
    alike = below.where(large & (F.col("level") == LEVELS - 1)).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    return compare_nodes(small.join(representatives.select("doc_id", "sketch"), "doc_id")).union(alike)


def set_links(ids: list[int], sets: list[np.ndarray], percent: int = SIMILARITY) -> Iterator[tuple[int, int]]:
    """Links that connect the texts as all links between similar sets would.

    Intersections are counted exactly. A text is compared only with texts not reached
    yet; those it reaches are searched from in turn.
    """
    sizes = np.array([len(s) for s in sets])
    _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    owner_start = np.cumsum(sizes) - sizes
    marked = np.zeros(int(numbers.max()) + 1, np.int32)
    left = np.arange(len(ids))
    values, starts, held = numbers, owner_start, left  # of texts that were left a while ago
    waiting: list[int] = []
    while len(left):
        if not waiting:
            waiting, left = [int(left[0])], left[1:]
            if not len(left):
                return
        at = waiting.pop()
        if 2 * len(left) < len(held):
            values = np.concatenate([numbers[owner_start[i] : owner_start[i] + sizes[i]] for i in left])
            held, starts = left, np.cumsum(sizes[left]) - sizes[left]
        own = numbers[owner_start[at] : owner_start[at] + sizes[at]]
        marked[own] = 1
        shared = np.add.reduceat(marked[values], starts)[np.searchsorted(held, left)]
        marked[own] = 0
        near = 100 * shared >= percent * (sizes[left] + sizes[at] - shared)
        for other in left[near].tolist():
            yield ids[at], ids[other]
            waiting.append(other)
        left = left[~near]


def search_blocks(docs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` on full sets among the texts that each task is dealt.

    ``tasks`` has a row for each text (``doc_id``) in each pair of blocks (``x``, ``y``) of
    its cluster (``component``).
    """

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets = None, [], []
        for batch in batches:
            for part, texts in slices(batch):
                found = []
                keys = zip(*(part.column(c).to_pylist() for c in ("component", "x", "y")))
                for now, doc_id, shingles in zip(keys, part.column("doc_id").to_pylist(), shingle_sets(texts)):
                    if now != key:
                        if len(ids) > 1:
                            found += set_links(ids, sets)
                        key, ids, sets = now, [], []
                    if len(shingles):
                        ids.append(doc_id)
                        sets.append(shingles)
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])
        found = list(set_links(ids, sets)) if len(ids) > 1 else []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])

    texts = possibly_in(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "doc_id", tasks.select("doc_id"))
    texts = texts.join(tasks, "doc_id").select("component", "x", "y", "doc_id", "text")
    return texts.repartition("component", "x", "y").sortWithinPartitions("component", "x", "y").mapInArrow(confirm, "a long, b long")


def blocks_apart(clusters: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs of blocks that may hold links which ``links`` doesn't make needless.

    In each cluster (``id``, ``component``), the texts that ``links`` join to the largest
    group need no comparison with each other. They make up blocks of their own, and only
    the blocks of other texts are paired, with these and among themselves.
    """
    groups = connected_components(links.join(clusters.select(F.col("id").alias("a")), "a"))
    grouped = written(
        clusters.join(groups.select("id", F.col("component").alias("joined")), "id", "left").withColumn("joined", F.coalesce("joined", "id"))
    )
    sizes = grouped.groupBy("component", "joined").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("component").agg(F.max(F.struct("n", "joined")).alias("most"), F.sum("n").alias("n")).where("n > most.n")
    blocks = largest.select(
        "component",
        F.col("most.joined").alias("largest"),
        F.ceil(F.col("most.n") / BLOCK_TEXTS).cast("int").alias("inner"),
        F.ceil((F.col("n") - F.col("most.n")) / BLOCK_TEXTS).cast("int").alias("outer"),
    )
    inside, place = F.col("joined") == F.col("largest"), F.xxhash64("id")
    block = F.when(inside, F.pmod(place, F.col("inner"))).otherwise(F.col("inner") + F.pmod(place, F.col("outer"))).cast("int")
    others = F.sequence(F.when(inside, F.col("inner")).otherwise(0), F.col("inner") + F.col("outer") - 1)
    return (
        grouped.join(blocks, "component")
        .withColumn("block", block)
        .select(F.col("id").alias("doc_id"), "component", "block", F.explode(others).alias("other"))
        .where("block <> other")
        .select("doc_id", "component", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))
    )


def confirmed_links(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` on full sets within clusters (``id``, ``component``).

    Clusters of more than ``BLOCK_TEXTS`` texts are cut into blocks by a hash. Each block is
    searched along with about ``ANCHORS`` texts of the cluster that all its blocks get,
    which joins near copies across blocks. Texts that are still apart from most of their
    cluster are then compared with all of it.
    """
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    sized = written(joined_with_groups(clusters, written(sizes), "component"))
    blocks = F.ceil(F.col("n") / BLOCK_TEXTS).cast("int")
    own = F.array(F.pmod(F.xxhash64("id"), blocks).cast("int"))
    anchor = (F.col("n") > BLOCK_TEXTS) & (F.pmod(F.xxhash64("id", F.lit(1)), F.col("n")) < ANCHORS)
    dealt = F.explode(F.when(anchor, F.sequence(F.lit(0), blocks - 1)).otherwise(own))
    links = written(search_blocks(docs, sized.select(F.col("id").alias("doc_id"), "component", dealt.alias("x")).withColumn("y", F.col("x"))))
    large = sized.where(F.col("n") > BLOCK_TEXTS).select("id", "component")
    if large.isEmpty():
        return links
    return links.union(search_blocks(docs, written(blocks_apart(large, links))))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of similar texts, one output row for each row of ``docs``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest ``doc_id`` that links
    lead to, its own included) and ``kept`` (whether that is its own). Texts without
    words are linked with nothing. Rows that share a ``doc_id`` are linked through it. A
    row without one is never linked; its ``component_id`` is null and it is kept.
    """
    sets = written(describe_sets(docs))
    comparable = F.col("set_hash").isNotNull() & F.col("doc_id").isNotNull()
    rows = sets.where(comparable).select("doc_id", "n_shingles", "set_hash")
    same = sets.where(comparable).groupBy("set_hash").agg(F.min(F.struct("doc_id", "minwise", "sketch")).alias("least"), F.count(F.lit(1)).alias("n"))
    representatives = written(same.select("set_hash", "n", "least.*"))
    clusters = written(connected_components(candidate_links(representatives)))
    # Copies follow their representative, which has the smallest id among them, so only
    # ids that stand for several sets add links.
    of_set = representatives.select("set_hash", "n", F.col("doc_id").alias("a"))
    several = rows.groupBy("doc_id").agg(F.min("set_hash").alias("x"), F.max("set_hash").alias("y")).where("x <> y").select("doc_id")
    by_id = rows.join(several, "doc_id").join(of_set, "set_hash").select("a", F.col("doc_id").alias("b"))
    groups = connected_components(confirmed_links(docs, clusters).union(by_id)).withColumnRenamed("id", "a")
    found = written(of_set.join(groups, "a", "left").select("set_hash", "n", F.coalesce("component", "a").alias("component_id")))
    grouped = joined_with_groups(rows, found, "set_hash").select("doc_id", "n_shingles", "component_id")
    alone = sets.where(~comparable).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.union(alone).withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay: one text of each group, with all columns.

    Rows that share a ``doc_id`` stay or go together.
    """
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
