"""Packing tokenised documents into training sequences of a fixed length.

Documents are never cut unless they are longer than a sequence. What matters for
packing is only how many pieces there are of each length, and that table has at
most as many rows as a sequence has tokens, however large the corpus. So:

1. tasks tokenise the documents and cut those that are too long;
2. the counts by length go to ``plan_sequences``, which finds fillings by bin
   completion: it takes the longest piece left, enumerates the undominated ways to
   fill the rest of its sequence, and searches them by branch and bound, with
   best fit as the first solution to beat. A filling is applied to as many
   sequences at once as the counts allow;
3. every piece gets its rank among pieces of its length, and with it a place.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.store import written
from telemetra.llm.text import slices
from telemetra.llm.word_memory import WordMemory, shared

#: Tokens in a sequence.
SEQUENCE = 4096
#: The id that ends each document.
END_ID = 1
#: Words of which a task remembers the tokens, in each of two generations.
REMEMBERED_WORDS = 300_000
#: Parts into which pieces of one length are dealt for ranking.
RANK_PARTS = 64
#: Partial fillings that the search looks at for one longest piece.
SEARCH_NODES = 400


class WordTokens:
    """Token ids of texts, as little-endian 32-bit numbers, looked up by word.

    For tokenizers that lower-case, and never join characters across a space, a
    line feed, or between a letter and a punctuation mark. A text's ids are then
    those of its words in a row, and most words are known from earlier texts.
    """

    #: Words joined to one text to be encoded, and what stands between them meanwhile.
    GROUP, MARK = 1000, "\x00"
    #: Such texts encoded at once. The tokenizer needs far more memory for tokens than their ids take.
    GROUPS = 4
    #: A mark that ends a word and follows a letter or digit, so that nothing joins it to the word.
    LAST_MARK = re.compile(r"[.,](?<=[^\W_].)(?= )")

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.mark_id = self.tokenizer.encode(self.MARK, add_special_tokens=False).ids
        self.known = WordMemory(self._learn, REMEMBERED_WORDS)

    def _learn(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Encode words joined to longer texts, which costs less for each."""
        plain = [w for w in words if self.MARK not in w] if len(self.mark_id) == 1 else []
        odd = [w for w in words if self.MARK in w] if plain else words
        for i in range(0, len(odd), self.GROUP):
            group = odd[i : i + self.GROUP]
            for word, found in zip(group, self.tokenizer.encode_batch_fast(group, add_special_tokens=False)):
                yield word, np.array(found.ids, "<u4").tobytes()
        groups = [plain[i : i + self.GROUP] for i in range(0, len(plain), self.GROUP)]
        for i in range(0, len(groups), self.GROUPS):
            joined = [f" {self.MARK} ".join(g) for g in groups[i : i + self.GROUPS]]
            for group, found in zip(groups[i:], self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
                ids = np.array(found.ids, "<u4")
                marks, data = np.flatnonzero(ids == self.mark_id[0]) * 4, ids.tobytes()
                starts, stops = [0, *(marks + 4).tolist()], [*marks.tolist(), len(data)]
                yield from zip(group, (data[a:b] for a, b in zip(starts, stops)))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        # Marks at the end of words become words, so that fewer different ones are left.
        words = [self.LAST_MARK.sub(r" \g<0>", f"{t} ".replace("\n", " ")).split(" ") if t else [] for t in texts]
        known = self.known.results(set().union(*words))
        return [b"".join(map(known.__getitem__, w)) for w in words]


def tokenised_pieces(
    docs: DataFrame, tokenizer_path: str | None = None, sequence: int = SEQUENCE, digest_only: bool = False
) -> DataFrame:
    """The token ids of each document, in pieces of at most ``sequence`` tokens.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before
    it), ``length``, ``ids_crc32`` and ``ids`` (32-bit little-endian numbers;
    left out with ``digest_only``). A null text is empty; every document ends in
    ``END_ID``, so each has at least one piece. The tokenizer file defaults to
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end, width = np.array([END_ID], "<u4").tobytes(), 4 * sequence
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ("" if digest_only else ", ids binary")
    names = [x.split()[0] for x in schema.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        with shared(WordTokens, path) as words:
            for batch in batches:
                for part, texts in slices(batch):
                    rows = []
                    for doc_id, ids in zip(part.column("doc_id").to_pylist(), words.encode(texts)):
                        ids += end
                        for at in range(0, len(ids), width):
                            piece = ids[at : at + width]
                            rows.append((doc_id, at // width, at // 4, len(piece) // 4, zlib.crc32(piece), piece))
                    columns = list(zip(*rows))[: len(names)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, schema)


class Completions:
    """Ways to fill sequences, given how many pieces of each length are left."""

    def __init__(self, counts: dict[int, int], sequence: int) -> None:
        self.sequence = sequence
        self.left = np.zeros(sequence + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n

    def longest(self, most: int) -> int:
        """The greatest length up to ``most`` that is left, or 0."""
        found = np.flatnonzero(self.left[1 : most + 1])
        return int(found[-1]) + 1 if len(found) else 0

    def best_fit(self, room: int) -> list[int]:
        """Always the longest piece that fits."""
        out: list[int] = []
        while room and (length := self.longest(room)):
            self.left[length] -= 1
            out.append(length)
            room -= length
        for length in out:
            self.left[length] += 1
        return out

    def fill(self, room: int) -> list[int]:
        """Lengths that leave the least of ``room`` empty.

        Fillings are enumerated in falling order of length, longest first, which
        skips dominated ones: no piece left over could take the place of a shorter
        piece in them. A branch ends where the pieces left can't beat the best
        filling found; ``SEARCH_NODES`` bounds the search, and best fit stands if
        nothing better is found.
        """
        best = self.best_fit(room)
        waste, nodes = room - sum(best), 0
        stack: list[tuple[int, int, list[int]]] = [(room, room, [])]
        while stack and waste and nodes < SEARCH_NODES:
            rest, most, chosen = stack.pop()
            nodes += 1
            length = self.longest(min(rest, most))
            while length and self.left[length] <= chosen.count(length):
                length = self.longest(length - 1)
            if not length:
                if rest < waste:
                    best, waste = chosen, rest
                continue
            if self.left[rest] > chosen.count(rest):
                return [*chosen, rest]
            # Without this length, shorter pieces have to fill the room.
            if length > 1:
                stack.append((rest, length - 1, chosen))
            stack.append((rest - length, length, [*chosen, length]))
            if rest - length < waste:
                best, waste = [*chosen, length], rest - length
        return best


def best_fit_plan(counts: dict[int, int], sequence: int = SEQUENCE) -> list[tuple[list[int], int]]:
    """A plan by best fit: each piece, longest first, goes where it leaves the least room.

    Equal sequences are filled together. One that has just taken a piece is the best fit
    for the next one of that length, so it takes as many as it can at once.
    """
    rooms: dict[int, list[tuple[list[int], int]]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        for room in sorted(r for r in rooms if r >= length):
            fits, waiting = room // length, rooms.pop(room)
            while waiting and left:
                filling, times = waiting.pop()
                whole = min(times, left // fits)
                parts = [(fits, whole)]
                if whole < times and left - whole * fits:
                    parts.append((left - whole * fits, 1))
                for pieces, n in parts:
                    if n:
                        rooms.setdefault(room - pieces * length, []).append((filling + [length] * pieces, n))
                        left, times = left - pieces * n, times - n
                if times:
                    waiting.append((filling, times))
            if waiting:
                rooms.setdefault(room, []).extend(waiting)
            if not left:
                break
        fits = sequence // length
        for pieces, n in ((fits, left // fits), (left % fits, 1)):
            if pieces and n:
                rooms.setdefault(sequence - pieces * length, []).append(([length] * pieces, n))
    return [group for groups in rooms.values() for group in groups]


def plan_sequences(counts: dict[int, int], sequence: int = SEQUENCE) -> list[tuple[list[int], int]]:
    """Fillings (lists of lengths) and to how many sequences each applies.

    ``counts`` has the number of pieces by length. All pieces are placed, and each
    filling uses up the pieces of one length or more, so that the work depends on
    the number of lengths and not on that of pieces. If best fit needs fewer sequences
    in all, its plan is taken.
    """
    state, plan = Completions(counts, sequence), []
    while length := state.longest(sequence):
        state.left[length] -= 1
        filling = [length, *state.fill(sequence - length)]
        state.left[length] += 1
        each = {x: filling.count(x) for x in filling}
        times = min(int(state.left[x]) // n for x, n in each.items())
        for x, n in each.items():
            state.left[x] -= n * times
        plan.append((filling, times))
    return min(plan, best_fit_plan(counts, sequence), key=lambda p: sum(times for _, times in p))


def place_pieces(pieces: DataFrame, sequence: int = SEQUENCE, rank_parts: int = RANK_PARTS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place in the sequence.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``sequence``) and is
    read more than once, so it should come from a table. Sequences have no gaps.
    Pieces of equal length are ranked in hash order, each length in several parts,
    so that one frequent length is shared by many tasks. An empty table gives an
    empty result.
    """
    spark = pieces.sparkSession
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(rank_parts)).cast("int"))
    sizes = dealt.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))  # at most sequence x rank_parts rows
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}

    # A run: pieces of one length, by rank, that fill the same place of one filling.
    runs, used, first = [], dict.fromkeys(counts, 0), 0
    for filling, times in plan_sequences(counts, sequence):
        at = 0
        for length in filling:
            runs.append((length, used[length], first, at))
            used[length] += times
            at += length
        first += times
    runs.sort()
    table = np.array(runs or [(0, 0, 0, 0)], np.int64)
    shared = spark.sparkContext.broadcast(table)  # a few rows for each length
    columns = [f for f in pieces.schema.fields]
    out_schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in columns), "sequence_id long", "offset long"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = shared.value
        keys = (runs[:, 0] << 48) + runs[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_rank"))
            run = np.searchsorted(keys, (length.astype(np.int64) << 48) + rank, "right") - 1
            ids = runs[run, 2] + rank - runs[run, 1]
            kept = [batch.column(f.name) for f in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(ids), pa.array(runs[run, 3])], names=[*(f.name for f in columns), "sequence_id", "offset"])

    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = dealt.join(offsets, ["length", "part"]).withColumn("_rank", (F.col("before") + F.row_number().over(order) - 1).cast("long"))
    return ranked.select(*pieces.columns, "_rank").mapInArrow(place, out_schema)


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id``, ``length`` and ``ids``.

    ``placed`` is what ``place_pieces`` returns for pieces that carry their ids. A
    sequence has at most as many pieces as tokens, so none outgrows a task.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return placed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts")).select(
        "sequence_id", "length", F.unhex(F.array_join("parts.ids", "")).alias("ids")
    )


def pack(
    docs: DataFrame, tokenizer_path: str | None = None, sequence: int = SEQUENCE, digest_only: bool = True
) -> DataFrame:
    """Where each piece of each document goes; with ``digest_only``, ids are given as their CRC-32 alone."""
    return place_pieces(written(tokenised_pieces(docs, tokenizer_path, sequence, digest_only)), sequence)
