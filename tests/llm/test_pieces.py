"""Piece ids and decoded texts equal those of the sentencepiece library."""

from __future__ import annotations

import hashlib
import random
import time
import weakref

import pytest
import sentencepiece

from telemetra.llm import pieces, word_memory
from telemetra.llm.word_memory import WordMemory

ODD = [None, "", " ", "   ", "a  b ", "▁x ▁", "\x00a\nb\r\n", "ﬁ é é 日本𠮷", "_a_ x². <s></s><unk>", "the" * 20_000, " " * 3001 + "x"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=pieces.model_path())


def test_random_texts(library):
    model, draw = pieces.PieceModel(pieces.model_path()), random.Random(5)
    letters = " ▁  ab.,'\n\t\x00éñ日𠮷the ing\r-_012()́ﬁ�"
    for _ in range(20_000):
        text = "".join(draw.choice(letters) for _ in range(draw.randint(0, 30)))
        ids = library.encode(text)
        assert model.encode(text) == ids
        assert model.decode(ids) == library.decode(ids)


def test_whole_documents_and_odd_texts(spark, sf0001, library):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    rows = [tuple(r) for r in docs.collect()] + [(-i, t) for i, t in enumerate(ODD, 1)] * 2
    table = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, ids string")
    sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for doc_id, text in rows:
        ids = library.encode(text or "")
        want.append((doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(library.decode(ids))))
    assert sorted(map(tuple, pieces.piece_digests(table).collect())) == sorted(want)
    # There and back: only the model's own sign for a space doesn't return.
    texts = pieces.decode_documents(pieces.encode_documents(table)).collect()
    assert sorted(map(tuple, texts)) == sorted((d, (t or "").replace("▁", " ")) for d, t in rows)
    assert pieces.piece_digests(table.limit(0)).count() == 0


def test_word_memory_keeps_frequent_words():
    learned = []
    memory = WordMemory(lambda words: [(w, learned.append(w)) for w in words], most=10)
    for i in range(100):
        assert {"often", f"w{i}"} <= memory.results({"often", f"w{i}"}).keys()
    assert learned.count("often") == 1 and len(memory.young) + len(memory.old) <= 24


def test_idle_workers_give_up_what_their_tasks_share(monkeypatch):
    class Model:
        def __init__(self, path: str) -> None:
            self.itself = self  # only the garbage collector can free it

    monkeypatch.setattr(word_memory, "IDLE_SECONDS", 60.0)
    with word_memory.shared(Model, "x") as model:
        first = weakref.ref(model)
    monkeypatch.setattr(word_memory, "IDLE_SECONDS", 0.05)
    with word_memory.shared(Model, "x") as model:
        assert model is first()
    del model
    end = time.monotonic() + 10
    while first() is not None and time.monotonic() < end:
        time.sleep(0.05)
    assert first() is None
