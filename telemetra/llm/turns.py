"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation may begin with a system turn and then alternates between user and
assistant, who has the last word. As a string of role initials it is ``(s?(ua)+)?``. A
conversation is repaired by the cheapest edits of its turns that give such a string:

====== ==== ==========================================================
letter cost edit
====== ==== ==========================================================
K      0    keep the turn; 3 if it is cut off
R      3    give the turn to the user or the assistant; 6 if it is cut off
D      4    delete the turn; blank and repeated turns must go
I      3    insert an empty turn of the user or the assistant
====== ==== ==========================================================

This is an alignment by Wagner and Fischer with every target length that may win. Targets
end alike, so one table of what remains serves all of them, and Ukkonen's bands around its
diagonal leave out what the best cost known so far rules out.

Texts never meet in one task. What an alignment needs to know of a turn is one byte, and
repaired texts stream through a running digest.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.store import written
from telemetra.llm.text import WHITESPACE_CLASS

RETYPE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
BLANK, REPEATED, TRUNCATED = 1, 2, 3
#: Greater than any cost.
NEVER = 1 << 40


def align(initials: bytes, faults: np.ndarray) -> tuple[int, str]:
    """The least cost of a repair, and its edits in order; of equally cheap ones the
    first in ASCII order.

    ``initials`` has the first letter of each turn's role (any other byte for none) and
    ``faults`` the turn's fault or 0.
    """
    n = len(initials)
    letters = np.frombuffer(initials, np.uint8)
    stays = np.where((faults == BLANK) | (faults == REPEATED), NEVER, np.where(faults == TRUNCATED, CUT_OFF, 0))
    # What matching each turn costs if the user is due, and if the assistant is.
    match = {due: stays + np.where(letters == ord(due), 0, RETYPE) for due in "ua"}

    # Some repair as the cost to beat: keep turns that are due, delete others, and let the
    # assistant answer at the end.
    best, due = 0, "u"
    for i in range(n):
        if match[due][i] <= DELETE:
            best, due = best + int(match[due][i]), "a" if due == "u" else "u"
        else:
            best += DELETE
    best += INSERT if due == "a" else 0

    # remaining(i)[r - low(i)]: the least cost of turning the turns from i on into the last
    # r letters of a target. Only an r that ``best`` allows can lie on the way.
    below, above = best // DELETE, best // INSERT
    low = lambda i: max(n - i - below, 0)
    width = below + above + 2
    places = np.arange(width)

    def row_before(i: int, after: np.ndarray) -> np.ndarray:
        """The costs from turn ``i`` on, given those from the next turn on."""
        at = places + low(i) - low(i + 1)
        padded = np.concatenate([[NEVER, NEVER], after, [NEVER, NEVER]])
        matched = np.where((places + low(i)) % 2 == 0, match["u"][i], match["a"][i])
        row = np.minimum(padded[at + 2] + DELETE, padded[at + 1] + matched)
        # Insertions: the least over all smaller r, plus their number.
        return np.minimum(np.minimum.accumulate(row - INSERT * places) + INSERT * places, NEVER)

    # Rows are kept at intervals, and those between them worked out again when needed, so
    # that a very long conversation fits in memory.
    interval = math.isqrt(n) + 1
    kept, row = {n: INSERT * places}, INSERT * places
    systems: dict[int, np.ndarray] = {}
    for i in range(n - 1, -1, -1):
        if letters[i] == ord("s") and stays[i] < NEVER and i <= below:
            systems[i] = row  # A system turn can only be kept first: those before it go.
        row = row_before(i, row)
        if i % interval == 0:
            kept[i] = row

    @lru_cache(maxsize=2)
    def block(number: int) -> list[np.ndarray]:
        last = min((number + 1) * interval, n)
        rows = [kept[last]]
        for i in range(last - 1, number * interval - 1, -1):
            rows.append(row_before(i, rows[-1]))
        return rows[::-1]

    def cost_of(i: int, r: int) -> int:
        at = r - low(i)
        if not 0 <= at < width:
            return NEVER
        return int(kept[n][at] if i == n else block(i // interval)[i % interval][at])

    # Targets that cost the least: the turn that stays as the system's, or -1, and how many
    # letters follow it. Their number is even, and at least two after a system turn.
    targets = [(int(row[at]), -1, at + low(0)) for at in range(low(0) % 2, width, 2)]
    for first, costs in systems.items():
        start = low(first + 1)
        spent = DELETE * first + int(stays[first])
        targets += [(spent + int(costs[at]), first, at + start) for at in range(start % 2, width, 2) if at + start >= 2]
    least = min(cost for cost, _, _ in targets)
    ways = {(first, r) for cost, first, r in targets if cost == least}

    # All of these are traced together. Those whose next edit comes first in ASCII order go
    # on; having had the same edits, they are at the same turn.
    audit, i = [], 0
    while i < n or any(r for _, r in ways):
        following: dict[str, set[tuple[int, int]]] = {}
        for first, r in ways:
            if i <= first:
                letter = "K" if i == first else "D"
            elif i < n and cost_of(i, r) == cost_of(i + 1, r) + DELETE:
                letter = "D"
            elif r and cost_of(i, r) == cost_of(i, r - 1) + INSERT:
                letter = "I"
            elif i < n and r:
                letter = "K" if letters[i] == ord("ua"[r % 2]) else "R"
            else:
                continue
            following.setdefault(letter, set()).add((first, r - (letter != "D" and i > first)))
        letter = min(following)
        ways = following[letter]
        audit.append(letter)
        i += letter != "I"
        if i == n and any(r == 0 for _, r in ways):
            break
    return least, "".join(audit)


def _ordered(turns: DataFrame) -> DataFrame:
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "part", F.asc_nulls_first("turn"), "role", "digest")


def repairs(turns: DataFrame) -> DataFrame:
    """How each conversation is repaired; one row per ``conv_id``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and texts are
    empty, and other columns are ignored. Turns without a number come first. Turns of equal
    number are taken by role, then in the order of a digest of their text.

    Returns ``blank``, ``duplicate`` and ``truncated`` (turns by their first fault),
    ``illegal`` (neighbours whose roles don't follow each other), ``gaps`` (numbers missing
    between the first and the last turn), ``cost`` and ``audit`` (the edits in order).
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    said = F.regexp_replace(text, WHITESPACE_CLASS, "")
    facts = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        role.alias("role"),
        F.md5(text).alias("digest"),
        F.right(said, F.lit(1)).alias("last"),
    )
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = (
        F.when(F.col("last") == "", BLANK).when(again, REPEATED).when(~F.col("last").isin(".", "!", "?"), TRUNCATED).otherwise(0)
    )
    rows = _ordered(facts.withColumn("fault", fault).withColumn("part", F.lit(0))).select("conv_id", "turn", "role", "fault")
    schema = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    names = [c.split()[0] for c in schema.split(", ")]
    types = [*[pa.int64()] * 7, pa.string()]

    def repaired(conv: int, turn: list[np.ndarray], roles: list[bytes], fault: list[np.ndarray]) -> tuple:
        initials, faults, numbers = b"".join(roles), np.concatenate(fault), np.concatenate(turn)
        numbers = numbers[~np.isnan(numbers)]
        gaps = int(numbers.max() - numbers.min()) + 1 - len(np.unique(numbers)) if len(numbers) else 0
        pairs = sum(initials[i : i + 2] not in (b"su", b"ua", b"au") for i in range(len(initials) - 1))
        counts = [int((faults == kind).sum()) for kind in (BLANK, REPEATED, TRUNCATED)]
        return (conv, gaps, *counts, pairs, *align(initials, faults))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts = None, ([], [], [])
        for batch in batches:
            done = []
            convs = batch.column("conv_id").to_numpy(zero_copy_only=False)
            turn = batch.column("turn").cast(pa.float64()).to_numpy(zero_copy_only=False)
            fault = batch.column("fault").to_numpy(zero_copy_only=False)
            roles = b"".join(r[:1].encode() if r[:1].isascii() and r else b"?" for r in batch.column("role").to_pylist())
            edges = [0, *(np.flatnonzero(np.diff(convs)) + 1).tolist(), len(convs)]
            for a, b in zip(edges, edges[1:]):
                if b > a:
                    if parts[0] and convs[a] != now:
                        done.append(repaired(now, *parts))
                        parts = ([], [], [])
                    now = int(convs[a])
                    for kept, new in zip(parts, (turn[a:b], roles[a:b], fault[a:b])):
                        kept.append(new)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=names)
        if parts[0]:
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(repaired(now, *parts), types)], names=names)

    return rows.mapInArrow(run, schema)


def repaired_turns(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The turns of all conversations after repair: ``conv_id``, ``place`` (from 0),
    ``role`` and ``text``.

    ``found`` is what ``repairs`` returns for the same ``turns``. A conversation streams
    through its task behind its edits.
    """
    schema = "conv_id long, place long, role string, text string"
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    said = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("part"), F.col("turn").cast("long").alias("turn"),
        role.alias("role"), F.md5(text).alias("digest"), text.alias("text"),
    )
    edits = found.select(
        "conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
        F.lit("").alias("digest"), F.col("audit").alias("text"),
    )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place = "", 0, 0

        def due() -> str:
            # After a system turn, users speak at odd places.
            return ("user", "assistant")[(place - system) % 2]

        system = 0
        for batch in batches:
            out = []
            for conv, part, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "part", "role", "text"))):
                if part == 0:
                    audit, at, place = text, 0, 0
                    length = len(audit) - audit.count("D")
                    system = length % 2
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        out.append((conv, place, role if edit == "K" else due(), text))
                        place += 1
                # Inserted turns follow at once, before the next turn is read.
                while audit[at : at + 1] == "I":
                    out.append((conv, place, due(), ""))
                    at, place = at + 1, place + 1
            if out:
                columns = zip(zip(*out), (pa.int64(), pa.int64(), pa.string(), pa.string()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names=["conv_id", "place", "role", "text"])

    return _ordered(said.union(edits)).select("conv_id", "part", "role", "text").mapInArrow(apply, schema)


def repair_digests(turns: DataFrame) -> DataFrame:
    """What ``repairs`` returns, with ``repaired_sha256``: the digest of the repaired
    turns, each as ``role:text``, joined by line feeds (of nothing if none is left)."""
    found = written(repairs(turns))
    schema = "conv_id long, repaired_sha256 string"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, running = None, None
        send = lambda rows: pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["conv_id", "repaired_sha256"])
        for batch in batches:
            done = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv != now:
                    if running is not None:
                        done.append((now, running.hexdigest()))
                    now, running = conv, hashlib.sha256()
                    running.update(f"{role}:{text}".encode())
                else:
                    running.update(f"\n{role}:{text}".encode())
            if done:
                yield send(done)
        if running is not None:
            yield send([(now, running.hexdigest())])

    # The repaired turns come in order already, each conversation within one task.
    digests = repaired_turns(turns, found).mapInArrow(digest, schema)
    nothing = F.lit(hashlib.sha256().hexdigest())
    return found.join(digests, "conv_id", "left").withColumn("repaired_sha256", F.coalesce("repaired_sha256", nothing))
