"""Removal of byte strings that occur more than once in a corpus.

A string of ``length`` bytes is repeated exactly if two suffixes of the corpus agree in
their first ``length`` bytes, that is, if they stand together in a suffix array. The
suffixes of a large corpus don't fit into memory, nor into a shuffle, so they are sorted
in blocks:

1. a cover sample marks places in each text, such that any two equal strings of
   ``length`` bytes have a marked place at the same distance from their starts. A place
   is marked where the hash of the next ``ANCHOR`` bytes is the lowest within reach. This
   depends on the bytes alone, so that one place in 60 is enough;
2. the sample is ranked: equal marks get together, and marks that occur once are dropped,
   with all suffixes that lead to them. In most corpora that is nearly everything;
3. the other suffixes are sorted bucket by bucket. A bucket holds the suffixes that lead to
   equal marks; the ties that long repeats cause are resolved within it. A task holds a
   bounded part of its buckets at a time. A bucket that very many texts share is dealt to
   many tasks by the strings themselves;
4. the places found are carried back to their texts, where the bytes they cover are cut.

Whole texts that occur more than once take no part in this: their copies are told by a
digest, and one of them stands for all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.store import joined_with_groups, possibly_in, written
from telemetra.llm.text import mixed, slices

#: Bytes of a string that may not be repeated.
LENGTH = 200
#: Bytes that a mark of the cover sample is known by.
ANCHOR = 80
#: Bytes of segments that a task sorts at once.
BLOCK_BYTES = 4 << 20
#: Texts in a bucket that one task sorts.
BUCKET_TEXTS = 10_000

#: Places that fit into the low bits of a number.
_PLACES = 1 << 24
_BASE = 0x100000001B3
_BYTE = mixed(np.arange(1, 257, dtype=np.uint64))


def fingerprints(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit number for each string of ``size`` bytes in ``data``, in order.

    Strings of powers of two are put together from halves, longer ones from these.
    """
    if len(data) < size:
        return np.zeros(0, np.uint64)
    n = len(data) - size + 1
    power, width, done = _BYTE[data], 1, 0
    out = np.zeros(n, np.uint64)
    while True:
        if size & width:
            out = out * np.uint64(pow(_BASE, width, 1 << 64)) + power[done : done + n]
            done += width
        if 2 * width > size:
            return mixed(out)
        power = power[:-width] * np.uint64(pow(_BASE, width, 1 << 64)) + power[width:]
        width *= 2


def lowest_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """The minimum of each ``reach`` values in a row."""
    width = 1
    while 2 * width <= reach:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = reach - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def segments(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings that share a marked place: the mark, first and last start.

    Each string of ``length`` bytes leads to the lowest mark within it, and to the first
    of these if there are several. So equal strings lead to equal marks.
    """
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(data) > _PLACES:  # in parts that overlap, so that a place fits into its bits
        step = _PLACES - length + 1
        parts = [(segments(data[i : i + _PLACES], length), i) for i in range(0, len(data) - length + 1, step)]
        return tuple(np.concatenate([p[k] + p[k].dtype.type(i * (k > 0)) for p, i in parts]) for k in range(3))
    numbers = fingerprints(data, ANCHOR)
    places = np.uint64(_PLACES - 1)
    ordered = (numbers & ~places) | np.arange(len(numbers), dtype=np.uint64)
    place = (lowest_in_reach(ordered, length - ANCHOR + 1) & places).astype(np.int64)
    starts = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    return numbers[place[starts]], starts, np.append(starts[1:], len(place)) - 1


def _rows(schema: str, columns: list) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "array<long>": pa.list_(pa.int64()), "binary": pa.binary(), "string": pa.string()}
    fields = [x.split() for x in schema.split(", ")]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], names=[n for n, _ in fields])


def repeated_marks(texts: DataFrame) -> DataFrame:
    """The marks of each text that some text has again: ``row`` and ``marks``.

    A mark counts once for each place, and copies of a text count as one text.
    """
    schema = "row long, mark long, twice boolean"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in slices(batch):
                each = [np.unique(segments(np.frombuffer(t.encode(), np.uint8))[0], return_counts=True) for t in found]
                rows = np.repeat(part.column("row").to_numpy(), [len(m) for m, _ in each])
                found_marks = np.concatenate([m for m, _ in each]).view(np.int64)
                twice = np.concatenate([n > 1 for _, n in each])
                yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(found_marks), pa.array(twice)], names=["row", "mark", "twice"])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of rows sorted by mark and row, those whose mark is not alone."""
        held: tuple[int, int, bool, bool] | None = None  # mark, row, repeated so far, row passed on
        for batch in batches:
            out: list[tuple[int, int]] = []
            for row, mark, twice in zip(*(c.to_pylist() for c in batch.columns)):
                if held is None or held[0] != mark:
                    held = mark, row, twice, twice
                    if twice:
                        out.append((row, mark))
                elif held[1] != row:
                    if not held[3]:
                        out.append((held[1], mark))
                    out.append((row, mark))
                    held = mark, row, True, True
            if out:
                yield _rows("row long, mark long", list(zip(*out)))

    found = texts.select("row", "text").mapInArrow(find, schema)
    ranked = found.repartition("mark").sortWithinPartitions("mark", "row").mapInArrow(rank, "row long, mark long")
    return ranked.groupBy("row").agg(F.collect_set("mark").alias("marks"))


def suffix_buckets(texts: DataFrame) -> DataFrame:
    """The segments whose marks are repeated: ``mark``, ``row``, ``starts``, ``bytes``.

    ``texts`` has ``row``, ``text`` and ``marks``, the repeated marks of the text. A
    segment that a text has again and again is given once, with all its starts.
    """
    schema = "mark long, row long, starts array<long>, bytes binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in slices(batch):
                out: list[tuple] = []
                for row, text, wanted in zip(part.column("row").to_pylist(), found, part.column("marks").to_pylist()):
                    raw = text.encode()
                    mark, first, last = segments(np.frombuffer(raw, np.uint8))
                    mark = mark.view(np.int64)
                    chosen = np.flatnonzero(np.isin(mark, np.array(wanted, np.int64)))
                    ends = last[chosen] + LENGTH
                    starts: dict[tuple[int, bytes], list[int]] = {}
                    for m, a, b in zip(mark[chosen].tolist(), first[chosen].tolist(), ends.tolist()):
                        starts.setdefault((m, raw[a:b]), []).append(a)
                    out += [(m, row, places, content) for (m, content), places in starts.items()]
                if out:
                    yield _rows(schema, list(zip(*out)))

    return texts.select("row", "text", "marks").mapInArrow(cut, schema)


def string_keys(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """What identifies each string of ``LENGTH`` bytes in the parts, and their numbers."""
    joined = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.array([len(p) for p in parts])
    begins, counts = np.cumsum(sizes) - sizes, sizes - LENGTH + 1
    places = np.arange(counts.sum()) + np.repeat(begins - (np.cumsum(counts) - counts), counts)
    return fingerprints(joined, LENGTH)[places], counts


def repeated_starts(parts: list[bytes], copies: np.ndarray) -> list[np.ndarray]:
    """Where in each part a string starts that is found again, in any part.

    ``copies`` tells how often each part itself occurs. Suffixes are sorted by what
    identifies their first ``LENGTH`` bytes; repeated ones are then neighbours.
    """
    keys, counts = string_keys(parts)
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    repeated = np.repeat(copies > 1, counts)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return [np.flatnonzero(x) for x in np.split(repeated, np.cumsum(counts)[:-1])]


def _runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers."""
    edges = np.flatnonzero(np.diff(starts) > 1)
    return starts[np.concatenate(([0], edges + 1))], starts[np.append(edges, len(starts) - 1)]


def sort_buckets(buckets: DataFrame) -> DataFrame:
    """Repeated strings as runs of starts: ``row``, ``first``, ``last``.

    Buckets stream through a task in order of their marks, and are sorted in blocks of
    about ``BLOCK_BYTES`` that never part a bucket. Of equal segments, one is sorted for
    all, so a passage that very many texts share takes no more room than it is long.
    """
    schema = "row long, first long, last long"

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: dict[bytes, set[tuple[int, int]]] = {}
        held, mark = 0, None
        for batch in batches:
            for now, row, starts, part in zip(*(c.to_pylist() for c in batch.columns)):
                if now != mark and held >= BLOCK_BYTES:
                    yield from flush(block)
                    block, held = {}, 0
                mark = now
                if part not in block:
                    block[part], held = set(), held + len(part)
                block[part].update((row, start) for start in starts)
        yield from flush(block)

    def flush(block: dict[bytes, set[tuple[int, int]]]) -> Iterator[pa.RecordBatch]:
        if not block:
            return
        found = repeated_starts(list(block), np.array([len(x) for x in block.values()]))
        out: list[tuple] = []
        for starts, owners in zip(found, block.values()):
            if len(starts):
                runs = list(zip(*(x.tolist() for x in _runs(starts))))
                out += [(row, at + a, at + b) for row, at in owners for a, b in runs]
        if out:
            yield _rows(schema, list(zip(*out)))

    return buckets.repartition("mark").sortWithinPartitions("mark").select("mark", "row", "starts", "bytes").mapInArrow(sort, schema)


def count_strings(buckets: DataFrame) -> DataFrame:
    """What ``sort_buckets`` returns, for buckets too large for a task.

    Each string goes its own way, and equal ones are counted before they are shuffled.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):  # bounds the strings held at once
                part = batch.slice(at, 1000)
                found = [(row, start, content) for row, starts, content in zip(*(c.to_pylist() for c in part.columns)) for start in starts]
                rows, starts, contents = zip(*found)
                keys, counts = string_keys(list(contents))
                within = np.arange(len(keys)) - np.repeat(np.cumsum(counts) - counts, counts)
                yield _rows("key long, row long, first long", [pa.array(keys.view(np.int64)), pa.array(np.repeat(rows, counts)), pa.array(np.repeat(starts, counts) + within)])

    strings = written(buckets.select("row", "starts", "bytes").mapInArrow(split, "key long, row long, first long"))
    repeated = written(strings.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    return joined_with_groups(strings, repeated, "key").select("row", "first", F.col("first").alias("last"))


def repeated_runs(buckets: DataFrame, marks: DataFrame) -> DataFrame:
    """Repeated strings of all buckets: ``row``, ``first``, ``last``.

    ``marks`` is what ``repeated_marks`` returns.
    """
    sizes = marks.select(F.explode("marks").alias("mark")).groupBy("mark").agg(F.count(F.lit(1)).alias("n"))
    large = written(sizes.where(F.col("n") > BUCKET_TEXTS).select("mark"))
    if large.isEmpty():
        return sort_buckets(buckets)
    buckets = written(buckets)
    return sort_buckets(buckets.join(large, "mark", "left_anti")).union(count_strings(buckets.join(large, "mark", "left_semi")))


def cut_texts(texts: DataFrame, with_bytes: bool) -> DataFrame:
    """Texts (``row``, ``text``, ``runs`` of repeated starts) without what is repeated."""
    schema = "row long, n_removed long, n_spans long, kept_sha256 string" + (", kept binary" if with_bytes else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in slices(batch):
                out = []
                for row, text, runs in zip(part.column("row").to_pylist(), found, part.column("runs").to_pylist()):
                    raw, at, pieces, spans = text.encode(), 0, [], 0
                    for first, last in sorted((r["first"], r["last"]) for r in runs):
                        if first > at or not spans:
                            pieces.append(raw[at:first])
                            spans += 1
                        at = max(at, last + LENGTH)
                    kept = b"".join([*pieces, raw[at:]])
                    out.append((row, len(raw) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
                yield _rows(schema, list(zip(*out))[: schema.count(",") + 1])

    return texts.select("row", "text", "runs").mapInArrow(cut, schema)


def remove_repeats(docs: DataFrame, with_bytes: bool = True) -> DataFrame:
    """What is left of each row of ``docs`` without its repeated strings.

    Returns ``doc_id``, ``n_bytes`` of the text in UTF-8, ``n_removed`` bytes in
    ``n_spans`` runs, ``kept_sha256`` and, if ``with_bytes``, ``kept``: the bytes left, in a
    row (a cut may part a character). A null text is empty, and texts shorter than
    ``LENGTH`` stay whole. Repeated rows are copies of each other like any others, and lose
    every byte. Without ``with_bytes``, only texts that share a mark with others are
    shuffled.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.sha2("text", 256)).withColumn("row", F.xxhash64("digest"))
    each = written(texts.select("doc_id", "row", F.octet_length("text").cast("long").alias("n_bytes"), "digest"))
    groups = written(each.groupBy("row").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first_id")))
    counted = written(joined_with_groups(each, groups, "row"))
    # Of texts with very many copies (fewer than a thousand), only the first goes on.
    frequent = groups.where(F.col("n") > each.count() / 1000).where("n > 1").select("row", "first_id")
    long_texts = texts.where(F.octet_length("text") >= LENGTH).join(F.broadcast(frequent), "row", "left")
    long_texts = long_texts.where("first_id is null or first_id <=> doc_id").select("row", "text")

    marks = written(repeated_marks(long_texts))
    shared = possibly_in(long_texts, "row", marks.select("row")).join(marks, "row")
    runs = written(repeated_runs(suffix_buckets(shared), marks))
    parts = runs.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    cut = cut_texts(possibly_in(long_texts, "row", runs.select("row")).join(parts, "row"), with_bytes).dropDuplicates(["row"])

    # Long texts with copies lose everything, short texts nothing; others may have been cut.
    single = (F.col("n") == 1) & (F.col("n_bytes") >= LENGTH)
    whole = (F.col("n") > 1) & (F.col("n_bytes") >= LENGTH)
    left = counted.where(single).join(cut, "row", "left").select(
        "doc_id",
        "row",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("kept_sha256", "digest").alias("kept_sha256"),
        *(["kept"] if with_bytes else []),
    )
    others = counted.where(~single).select(
        "doc_id",
        "row",
        "n_bytes",
        F.when(whole, F.col("n_bytes")).otherwise(0).alias("n_removed"),
        F.when(whole, 1).otherwise(0).cast("long").alias("n_spans"),
        F.when(whole, F.sha2(F.lit(""), 256)).otherwise(F.col("digest")).alias("kept_sha256"),
        *([F.when(whole, F.lit(b"")).alias("kept")] if with_bytes else []),
    )
    out = left.union(others)
    if not with_bytes:
        return out.drop("row")
    # Texts that lost nothing come from the input.
    full = long_texts.union(texts.where(F.octet_length("text") < LENGTH).select("row", "text")).dropDuplicates(["row"])
    return out.join(full, "row").withColumn("kept", F.coalesce("kept", F.encode("text", "UTF-8"))).drop("row", "text")
