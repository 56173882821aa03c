"""Encoding texts into the pieces of a merge-type SentencePiece model, and back.

Such a model starts from single characters and always joins the two neighbours whose
joint piece has the best score. The same pieces can be found from left to right: take
the longest piece that fits, and step back where the text can't be continued. A piece
fits after another one if their joint text, merged by itself, gives just these two. An
Aho-Corasick automaton finds the pieces that begin at each place, and places from which
no way led on are marked, so that none is tried twice.

No piece goes on after a space, so words are encoded one by one, and each task remembers
the words that it has met.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.text import slices
from telemetra.llm.word_memory import WordMemory, shared

#: What stands for a space in pieces.
SPACE = "▁"
#: The letters of Latin alphabets, as ranges of a regular expression's class.
LETTERS = "A-Za-z\u00c0-\u024f"
#: Words of which a task remembers the pieces, in each of two generations.
REMEMBERED_WORDS = 400_000
#: Neighbours of which a task remembers whether they fit.
REMEMBERED_PAIRS = 1_000_000

codecs.register_error("one_mark_per_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceModel:
    """The pieces of a model file, with encoding and decoding.

    Takes merge-type models with byte fallback that leave texts as they are, apart from
    spaces. Any other model fails with a ``ValueError``.
    """

    def __init__(self, path: str) -> None:
        import ahocorasick
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules, kinds = model.normalizer_spec, model.SentencePiece
        plain = rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces
        known = {kinds.NORMAL, kinds.BYTE, kinds.CONTROL, kinds.UNKNOWN}
        if (
            model.trainer_spec.model_type != model.trainer_spec.BPE
            or not model.trainer_spec.byte_fallback
            or model.trainer_spec.treat_whitespace_as_suffix
            or not plain
            or rules.precompiled_charsmap
            or not {p.type for p in model.pieces} <= known
        ):
            raise ValueError(f"{path} is no plain merge-type model with byte fallback")

        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        self.scores = {p: model.pieces[i].score for p, i in self.ids.items()}
        self.byte_ids = [i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE]
        self.bytes = [p.piece.replace(SPACE, " ").encode() for p in model.pieces]
        for value, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([value])
        for i, p in enumerate(model.pieces):
            if p.type == kinds.CONTROL:
                self.bytes[i] = b""
            elif p.type == kinds.UNKNOWN:
                self.bytes[i] = model.trainer_spec.unk_surface.encode()
        self.by_decimal = {str(i): b for i, b in enumerate(self.bytes)}
        self.after_space = {str(i) for p, i in self.ids.items() if p.startswith(SPACE)}

        # Of equal scores, the leftmost place is joined first, which no two neighbours can
        # tell. Such pieces have a length of 0 here.
        values, counts = np.unique(list(self.scores.values()), return_counts=True)
        shared = set(values[counts > 1].tolist())
        self.finder = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            if len(piece) > 1:
                self.finder.add_word(piece, 0 if score in shared else len(piece))
        self.finder.make_automaton()

        neighbours = {p[i : i + 2] for p in self.ids for i in range(len(p) - 1)}
        if any(b[1] == SPACE != b[0] for b in neighbours):
            raise ValueError(f"{path} has pieces that go on after a space")
        ends_words = not any(re.match(f"[{LETTERS}][^{LETTERS}]", b) for b in neighbours)
        others = f"[^{LETTERS}{SPACE}\n]"
        #: Parts of a text between which no piece lies.
        self.parts = re.compile(
            f"{SPACE}*{others}*[{LETTERS}]+|{SPACE}*{others}+|{SPACE}+|\n"
            if ends_words and not any("\n" in b for b in neighbours)
            else f"{SPACE}+[^{SPACE}]*"
        )
        self.fitting: dict[tuple[str, str], bool] = {}
        self.words = WordMemory(self._learn, REMEMBERED_WORDS)

    def merged(self, text: str) -> list[str]:
        """The pieces of ``text`` by joining neighbours, best score first, then leftmost."""
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        waiting: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < len(parts):
                joint = parts[left] + parts[after[left]]
                if joint in self.scores:
                    heapq.heappush(waiting, (-self.scores[joint], left, joint))

        for i in range(len(parts) - 1):
            offer(i)
        while waiting:
            _, left, joint = heapq.heappop(waiting)
            right = after[left]
            if parts[left] is None or right >= len(parts) or parts[left] + parts[right] != joint:
                continue  # One of the two has been joined with another neighbour.
            parts[left], parts[right], after[left] = joint, None, after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return [p for p in parts if p is not None]

    def fits(self, first: str, second: str) -> bool:
        """Whether ``second`` may follow ``first`` (empty at the start of a part)."""
        pair = (first, second)
        found = self.fitting.get(pair)
        if found is None:
            if len(self.fitting) >= REMEMBERED_PAIRS:
                self.fitting.clear()
            found = self.fitting[pair] = self.merged(first + second) == [p for p in pair if p]
        return found

    def pieces(self, part: str) -> list[str]:
        """The pieces of a part of a text, by stepping forward and back."""
        # The ends of the pieces that begin at each place, longest last. A character
        # that is no piece stands for its bytes.
        ends: list[list[int]] = [[i + 1] for i in range(len(part))]
        for last, length in self.finder.iter(part):
            if not length:
                return self.merged(part)
            ends[last + 1 - length].append(last + 1)
        found, before, at, failed = [], "", 0, bytearray(len(part) + 1)
        while at < len(part):
            while ends[at]:
                end = ends[at].pop()
                piece = part[at:end]
                if not failed[end] and self.fits(before, piece):
                    found.append(piece)
                    before, at = piece, end
                    break
            else:
                failed[at] = 1
                at -= len(found.pop())
                before = found[-1] if found else ""
        return found

    def _learn(self, parts: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        for part in parts:
            ids: list[int] = []
            for piece in self.pieces(part):
                found = self.ids.get(piece)
                ids += [found] if found is not None else [self.byte_ids[b] for b in piece.encode()]
            yield part, ",".join(map(str, ids))

    def encode_decimal(self, texts: list[str | None]) -> list[str]:
        """The ids of each text as decimal numbers, joined by commas."""
        parts = [self.parts.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        known = self.words.results(set().union(*parts))
        return [",".join(map(known.__getitem__, p)) for p in parts]

    def encode(self, text: str | None) -> list[int]:
        found = self.encode_decimal([text])[0]
        return [int(i) for i in found.split(",")] if found else []

    def decode_decimal(self, ids: str) -> str:
        """The text of ids that are given as ``encode_decimal`` gives them."""
        if not ids:
            return ""
        each = ids.split(",")
        text = b"".join(map(self.by_decimal.__getitem__, each))
        # The space before the first word is the model's own.
        return text[each[0] in self.after_space :].decode(errors="one_mark_per_byte")

    def decode(self, ids: Iterable[int]) -> str:
        return self.decode_decimal(",".join(map(str, ids)))


def model_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and the piece ids (``ids``, a list of int) of each whole text.

    Null and empty texts have no ids. The model file defaults to ``piece_bpe_32k.model``
    in the folder that TOKENIZER_DIR names. Other columns of ``docs`` are ignored, and
    equal rows each give a row.
    """
    file = model_path(path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with shared(PieceModel, file) as model:
            for batch in batches:
                for part, texts in slices(batch):
                    ids = [np.array(x.split(","), np.int32) if x else np.zeros(0, np.int32) for x in model.encode_decimal(texts)]
                    yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` from the ids that ``encode_documents`` returns.

    Without ids (null or none) the text is empty.
    """
    file = model_path(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with shared(PieceModel, file) as model:
            for batch in batches:
                texts = [model.decode(ids or []) for ids in batch.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids").mapInArrow(decode, "doc_id long, text string")


def piece_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """What encoding and decoding each text gives, as digests.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas)
    and ``decoded_sha256`` (of the text decoded from these ids).
    """
    file = model_path(path)
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with shared(PieceModel, file) as model:
            sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()
            for batch in batches:
                for part, texts in slices(batch):
                    ids = model.encode_decimal(texts)
                    columns = [
                        pa.array([x.count(",") + 1 if x else 0 for x in ids], pa.int64()),
                        pa.array([sha256(x) for x in ids], pa.string()),
                        pa.array([sha256(model.decode_decimal(x)) for x in ids], pa.string()),
                    ]
                    yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(digest, schema)
