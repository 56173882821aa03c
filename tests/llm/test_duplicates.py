"""Exact, near and substring duplicates against brute-force versions on small rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from telemetra.llm import components, exact_dedup, near_dedup, store, substring_dedup
from telemetra.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _key string, row string"


def frame(spark, rows):
    """Rows of id and text, with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "en", None, None, "k", "r") for i, t in rows], SCHEMA)


def words(seed: int, n: int) -> list[str]:
    """Random words made up for the test."""
    r = random.Random(seed)
    return ["".join(r.choices("abcdefgh", k=r.randint(1, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus():
    """Copies, near copies in a chain, periodic, empty, null and very long texts."""
    base = words(1, 400)
    rows = [(1, " ".join(base)), (2, "\n".join(base)), (3, " ".join(base) + "  ")]
    chain = list(base)
    for k in range(12):
        chain[30 * k + 7] = f"new{k}"
        rows.append((10 + k, " ".join(chain).upper() if k == 3 else " ".join(chain)))
    rows += [(40 + k, " ".join(words(50 + k, 60) + base[100:160] + words(90 + k, 60))) for k in range(6)]
    rows += [(60, "und " * 300), (61, ""), (62, None), (63, " \n "), (64, "one two"), (65, "One  two"), (66, "one two three")]
    rows += [(70, " ".join(words(7, 40_000))), (71, "é" * 150), (72, "é" * 150 + "x"), (-5, "one two three")]
    return rows


def test_exact_groups_match_brute_force(spark, corpus):
    rows = corpus + [(61, ""), (None, "one two three")]
    found = exact_dedup.exact_duplicates(frame(spark, rows)).collect()
    squeeze = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    groups: dict[str, list] = {}
    for i, t in rows:
        groups.setdefault(squeeze(t), []).append((-len(t or ""), i is None, i or 0))
    assert len(found) == len(rows)
    assert sum(r["kept"] for r in found) == len(groups)
    texts = {hashlib.sha256(k.encode()).hexdigest(): v for k, v in groups.items()}
    for r in found:
        group = texts[r["text_sha256"]]
        assert (r["keep_id"], r["group_size"]) == (min(group)[2], len(group))


def test_exact_frequent_and_other_digests_agree(spark, corpus):
    docs = frame(spark, corpus)
    all_frequent, none = (sorted(map(tuple, exact_dedup.exact_duplicates(docs, s).collect())) for s in (0.001, 0.9))
    assert all_frequent == none


def test_dropping_exact_duplicates_keeps_rows_and_columns(spark, corpus):
    docs = frame(spark, corpus + corpus[:3])
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    ids = [r["doc_id"] for r in left.collect()]
    assert len(ids) == len(set(ids)) and 3 in ids and not {1, 2} & set(ids)


def brute_components(rows):
    sets = {}
    for i, t in rows:
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if x]
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                    label[a] = label[b] = min(label[a], label[b])
    return {i: (len(s), label[i], label[i] == i) for i, s in sets.items()}


@pytest.mark.parametrize("settings", [{}, {"NODE_TEXTS": 2, "LEVELS": 2, "BLOCK_TEXTS": 3, "ANCHORS": 1}])
def test_near_groups_match_brute_force(spark, corpus, monkeypatch, settings):
    """Also with tiny nodes and blocks, which take the ways for large groups."""
    for name, value in settings.items():
        monkeypatch.setattr(near_dedup, name, value)
    found = near_dedup.near_duplicates(frame(spark, corpus)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == brute_components(corpus)


def test_trees_keep_similar_pairs_down_to_their_last_level(spark, monkeypatch):
    """Pairs of sets with 85 % in common, in nodes that all count as large."""
    monkeypatch.setattr(near_dedup, "NODE_TEXTS", 1)
    pairs, r = 8_000, np.random.default_rng(1)
    rows = []
    for i in range(pairs):
        shingles = r.integers(0, 2**64, 200, np.uint64)
        for doc_id, own in ((2 * i, shingles[:185]), (2 * i + 1, shingles[15:])):
            minima = near_dedup.minhashes(own)
            rows.append((doc_id, minima.astype("<u4").tobytes(), minima[:64].astype(np.uint8).tobytes()))
    links = near_dedup.candidate_links(spark.createDataFrame(rows, "doc_id long, minwise binary, sketch binary"))
    joined = links.where("a <> b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct().where("a % 2 = 0 AND b = a + 1").count()
    assert pairs - joined <= pairs * 1e-4


def test_large_nodes_go_through_all_levels_at_once(spark, monkeypatch):
    """However many levels there are, texts that stay together take three passes of three tables."""
    tables = []
    monkeypatch.setattr(near_dedup, "NODE_TEXTS", 1)
    monkeypatch.setattr(near_dedup, "written", lambda df: tables.append(df.columns) or store.written(df))
    minima = near_dedup.minhashes(np.arange(1, 50, dtype=np.uint64) << np.uint64(32)).astype("<u4").tobytes()
    texts = spark.createDataFrame([(i, minima, minima[:64]) for i in range(5)], "doc_id long, minwise binary, sketch binary")
    links = near_dedup.candidate_links(texts).collect()
    assert {r["a"] for r in links} == set(range(5)) and {r["b"] for r in links} == {0}
    assert len(tables) == 9


def test_near_duplicates_of_rows_without_id(spark):
    found = near_dedup.near_duplicates(frame(spark, [(None, "a b c d e f"), (4, "a b c d e f")])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in found) == [(0, None, True), (4, 4, True)]


def test_near_duplicates_of_rows_that_share_an_id(spark):
    rows = [(4, "a b c d e f"), (4, "g h i j k l"), (2, "g h i j k l"), (9, "a b c d e f"), (9, ""), (7, "m n o p q r")]
    found = near_dedup.near_duplicates(frame(spark, rows)).collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == [(2, 2, 2), (4, 2, 2), (4, 2, 2), (7, 2, 7), (9, 0, 9), (9, 2, 2)]


@pytest.mark.parametrize("chunk", [components.CHUNK_LINKS, 4])
def test_components_of_a_long_path(spark, monkeypatch, chunk):
    """Also with more links than one task takes."""
    monkeypatch.setattr(components, "CHUNK_LINKS", chunk)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, 3), (3, 7), (5, 5), (9, 7)]
    random.Random(3).shuffle(links)
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 100 for i in range(100, 161)} | {3: 3, 7: 3, 9: 3}


def brute_substrings(rows, length=200):
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[k : k + length] for _, t in data for k in range(len(t) - length + 1))
    out = []
    for i, t in data:
        covered = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if seen[t[k : k + length]] > 1:
                covered[k : k + length] = b"\1" * length
        kept = bytes(b for b, c in zip(t, covered) if not c)
        spans = [x for x in bytes(covered).split(b"\0") if x]
        out.append((i, len(t), sum(covered), len(spans), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("bucket_texts", [substring_dedup.BUCKET_TEXTS, 2])
def test_removed_substrings_match_brute_force(spark, corpus, monkeypatch, bucket_texts):
    """Also with tiny buckets, which take the way for passages that very many texts share."""
    monkeypatch.setattr(substring_dedup, "BUCKET_TEXTS", bucket_texts)
    rows = [x for x in corpus if x[0] != 70] + [(70, " ".join(words(7, 3_000))), (80, " ".join(words(7, 3_000)[900:1000]))]
    docs = frame(spark, rows)
    want = brute_substrings(rows)
    columns = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert sorted(map(tuple, substring_dedup.remove_repeats(docs, with_bytes=False).select(columns).collect())) == want
    kept = {r["doc_id"]: hashlib.sha256(bytes(r["kept"])).hexdigest() for r in substring_dedup.remove_repeats(docs).collect()}
    assert kept == {x[0]: x[4] for x in want}


def test_empty_tables(spark, corpus):
    none = frame(spark, corpus).where("false")
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert exact_dedup.drop_exact_duplicates(none).count() == 0
    assert near_dedup.near_duplicates(none).count() == 0
    assert near_dedup.drop_near_duplicates(none).count() == 0
    assert substring_dedup.remove_repeats(none).count() == 0
