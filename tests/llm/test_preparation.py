"""Language, quality, licenses, chat, mixing and packing on small rows made for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from telemetra.llm import chat, language_id, licenses, mixing, packing, quality_classifier, quality_rules

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string, row string"
#: Common words of four languages, enough to tell them apart.
COMMON = {
    "en": "the of and to in is that with for are this have from which they",
    "de": "der die und das nicht ein ist von mit auch werden eine nach zwischen",
    "fr": "le les des est dans une pour que sur avec plus cette mais être où",
    "es": "el los las una por con para más como pero este también está ser",
}


def documents(spark, rows):
    """Rows of id, text, language and source, with extra columns of clashing names."""
    return spark.createDataFrame([(i, t, lang, source, None, "x", "y") for i, t, lang, source in rows], DOCUMENTS)


def prose(language: str, seed: int, n: int = 60) -> str:
    r = random.Random(f"{language}{seed}")
    return " ".join(r.choice(COMMON[language].split()) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def corpus(spark):
    """Good prose, and bad texts of symbols; odd rows at the end."""
    rows = [(i, prose(x, i), x, f"s{i % 4}") for i in range(120) for x in [list(COMMON)[i % 4]]]
    rows += [(200 + i, re.sub(r"(\w+)", r"\1### $$$", prose("en", i)), "en", "s1") for i in range(30)]
    rows += [(300, None, "en", "s1"), (301, "", None, None), (302, "12 + 34 !", "de", None), (303, "the of " * 20_000, "en", "s2"), (1, prose("fr", 9), "fr", "s1")]
    return documents(spark, rows).cache()


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(i, 1, 0) for i in range(120)] + [(200 + i, 0, 0) for i in range(30)] + [(None, 1, 0), (3, None, 1), (5, 1, 1)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_languages_of_held_out_texts(corpus):
    held = F.col("doc_id") % 3 == 0
    found = {r["doc_id"]: r for r in language_id.identify(corpus, ~held).where("doc_id <> 1").collect()}
    assert all(found[i]["lang_pred"] == found[i]["lang"] for i in range(0, 120, 3))
    assert {found[i]["lang_pred"] for i in (300, 301, 302)} == {"und"}
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_languages_with_nothing_to_learn_from(corpus):
    found = language_id.identify(corpus, F.lit(False))
    assert {(r["lang_pred"], r["score"]) for r in found.collect()} == {("und", 0.0)}


def test_rule_statistics_match_plain_counts():
    repeated = " ".join("abcdefghij") + " x " + " ".join("abcdefghij")
    texts = ["a# b\nc d\na# b\n\n \n", repeated, "é|é\x0b<ü>", None]
    counts, _ = quality_rules.measure(texts)
    assert counts.tolist() == [[6, 8, 2, 1, 0], [21, 21, 0, 0, 20], [2, 6, 3, 0, 0], [0] * 5]


def test_rules_keep_prose_and_reject_symbols(corpus, labels):
    found = {r["doc_id"]: r for r in quality_rules.apply_rules(corpus, labels).collect()}
    assert all(found[i]["kept"] for i in range(120) if not found[i]["base_failed"])
    assert not any(found[200 + i]["kept"] for i in range(30))
    assert found[300]["base_failed"] and found[303]["base_failed"]


def test_forest_weighs_all_statistics_together():
    """Made-up shares: good texts have few of each; no single share gives the last row away."""
    r = np.random.default_rng(3)
    good, bad = np.sqrt(r.beta(1, 60, (2000, 5))), np.sqrt(r.beta(1, 60, (200, 5)))
    bad[:, 0] = np.sqrt(r.uniform(0.2, 0.6, 200))
    forest = quality_rules.IsolationForest(good[:1000])
    known = np.concatenate([good[:1000], bad[:100]])
    most = quality_rules.threshold(forest.score(known), np.arange(1100) < 1000)
    assert (forest.score(good[1000:]) > most).mean() < 0.02 and (forest.score(bad[100:]) > most).mean() > 0.98
    usual = np.sqrt(np.full(5, 0.01))
    alone = np.where(np.eye(5, dtype=bool), np.sqrt(0.09), usual)
    assert (forest.score(alone) <= most).all() and forest.score(np.full((1, 5), np.sqrt(0.09)))[0] > most


def test_rejections_of_held_out_texts(corpus, labels):
    known = labels.where("doc_id % 2 = 0")
    found = quality_rules.apply_rules(corpus, known).where("doc_id % 2 = 1 and doc_id < 230 and not base_failed").collect()
    assert found and all(r["kept"] == (r["doc_id"] < 200) for r in found)


def test_threshold_without_both_labels():
    assert quality_rules.threshold(np.array([0.4, 0.9]), np.array([True, True])) == 1
    assert quality_rules.threshold(np.zeros(0), np.zeros(0, bool)) == 1
    assert quality_rules.threshold(np.array([0.2, 0.4, 0.8]), np.array([True, True, False])) == pytest.approx(0.6)


def test_quality_of_held_out_texts(corpus, labels):
    held = F.col("doc_id") % 3 == 1
    found = quality_classifier.classify(corpus.drop("score"), labels, ~held).where("doc_id % 3 = 1 and doc_id < 300").collect()
    assert all(r["predicted"] == (r["doc_id"] < 200) for r in found)


def test_quality_of_texts_that_differ_in_wording_alone(spark):
    """Made-up words; good and bad texts have the same outline and number of words."""
    r = random.Random(2)
    vocabulary = [[f"{a}{b}{c}" for a in start for b in "aeiou" for c in "lmnrst"] for start in ("bd", "kp")]
    rows = [(i, " ".join(r.sample(vocabulary[i % 2], 30)), None, None) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    found = quality_classifier.classify(documents(spark, rows).drop("score"), labels, F.col("doc_id") < 120).where("doc_id >= 120").collect()
    assert all(x["predicted"] == x["doc_id"] % 2 for x in found)


def test_quality_without_labels_or_rows(corpus, labels):
    docs = corpus.drop("score")
    assert {r["score"] for r in quality_classifier.classify(docs, labels.where("false"), F.lit(True)).collect()} == {0.5}
    assert quality_classifier.classify(docs.where("false"), labels, F.lit(True)).count() == 0
    assert quality_rules.apply_rules(docs.where("false"), labels).count() == 0


def test_license_phrases_and_suppression(spark):
    texts = [
        "All RIGHTS,\nreserved. cc-by cc by",
        "Licensed under the Apache License, Version 2.0. More text follows",
        "released under the GNU General Public License, version 3",
        "Licensed under CC BY-NC 4.0",
        "nothing to see",
        "accby rights all reserved",
        None,
    ]
    found = licenses.scan(documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])).orderBy("doc_id").collect()
    short = [tuple(r)[1:7] for r in found]
    assert short[0] == (7, 3, 0, 5, "cc-by,reserved", "cc-by,reserved")
    assert short[1] == (11, 0, None, None, "", "apache-2.0")
    assert short[2] == (9, 1, 4, 4, "gpl", "gpl,gpl-3")
    assert short[3] == (7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc-4.0")
    assert [s[5] for s in short[4:]] == ["", "", ""] and short[6][0] == 0


def test_license_rules_are_many_and_ordered():
    rules = licenses.signature_rules()
    assert len(rules) > 200 and [r.place for r in rules] == list(range(len(rules)))


def shortest_match(pattern: str) -> str:
    """The pattern without its optional parts, and with the first of all alternatives."""
    text = re.sub(r"(.)\?(?!:)", lambda m: m[0] if m[1] in "()" else "", pattern).replace("[sc]", "s").replace(r"\d\d", "24")
    while "(" in text:
        text = re.sub(r"\(\?:([^()]*)\)(\??)", lambda m: "" if m[2] or m[1].endswith("|") else m[1].split("|")[0], text)
    return text


def test_each_license_rule_finds_its_shortest_match(spark):
    rules = licenses.signature_rules()
    texts = [shortest_match(r.pattern) for r in rules]
    assert all(re.fullmatch(r.pattern, t) for r, t in zip(rules, texts))
    found = licenses.scan(documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])).collect()
    missed = [texts[r["doc_id"]] for r in found if [(d["start"], d["end"]) for d in r["detections"]] != [(0, r["n_words"])]]
    assert missed == []


def test_license_mentions_without_the_word_license(spark):
    texts = ["It is distributed under the GPL.", "Released under Apache 2.0", "Creative Commons Attribution 4.0", "now in the public\n  domain"]
    found = licenses.scan(documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])).orderBy("doc_id").collect()
    assert [r["labels"] for r in found] == ["gpl", "apache-2.0", "cc-by-4.0", "public-domain"]


def test_license_mentions_close_to_each_other(spark):
    texts = ["licensed under the GPL version 2; its manual is licensed under the GPL", "MIT license or MIT license", "the GPL, GPL 3, MIT"]
    found = licenses.scan(documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])).orderBy("doc_id").collect()
    spans = [[(d["start"], d["end"], d["label"]) for d in r["detections"]] for r in found]
    assert spans == [[(0, 6, "gpl-2"), (9, 13, "gpl")], [(0, 2, "mit"), (3, 5, "mit")], [(2, 4, "gpl-3")]]


#: How common licenses and their notices begin, and the labels that they get.
OPENINGS = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal": "mit",
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above": "isc",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.": "0bsd",
    "Apache License\n Version 2.0, January 2004\n http://www.apache.org/licenses/": "apache-2.0",
    "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007": "gpl,gpl-3",
    "modify it under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.": "gpl,gpl-3-or-later",
    "modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License.": "gpl,lgpl-2.1",
    "subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
    "made available under the terms of the Eclipse Public License v1.0": "epl-1.0",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "The python license of the zoo is for any person obtaining a copy of the key for a fee.": "",
}


def test_license_texts_and_notices(spark):
    long = "word " * 200_000 + next(iter(OPENINGS))
    found = licenses.scan(documents(spark, [(i, t, None, None) for i, t in enumerate([*OPENINGS, long])])).orderBy("doc_id").collect()
    assert [r["labels"] for r in found] == [*OPENINGS.values(), "mit"]
    assert licenses.scan(documents(spark, [(0, "", None, None)]).where("false")).count() == 0


def test_license_phrases_match_a_plain_search(spark):
    r = random.Random(4)
    words = [w for p in licenses.PHRASES for w in p.split()] + ["CC", "É"]
    texts = ["".join(r.choice(words) + r.choice([" ", "-", ", "]) for _ in range(r.choice([1, 5, 60]))) for _ in range(150)]
    want = []
    for text in texts:
        plain = re.findall("[^\\x00-/:-`{-\\x7f]+", text.replace("CC", "cc"))
        places = [(i, label) for i in range(len(plain)) for p, label in licenses.PHRASES.items() if plain[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in places] or [None]
        want.append((len(plain), len(places), min(starts), max(starts), ",".join(sorted({x for _, x in places}))))
    found = licenses.scan(documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])).orderBy("doc_id").collect()
    assert [tuple(x)[1:6] for x in found] == want and any(n for _, n, *_ in want)


@pytest.mark.parametrize("text", ["", "<|im_end|>", "<\\|", "<\\\\|x<|", "a\n<|im_start|>user\n", "\\<|"])
def test_control_strings_come_back(text):
    rendered, start, end = chat.render("assistant", text)
    assert chat.parse(rendered) == ("assistant", text)
    assert chat.unescape(rendered[start:end]) == text
    assert "<|" not in chat.escape(text)


def test_events_fold_into_final_messages(spark):
    """A conversation made up for the test, with drafts, edits and odd rows."""
    log = [
        (1, 0, 0, "start", "user", None), (1, 0, 1, "delta", None, "Hel"), (1, 0, 2, "delta", None, "lo"),
        (1, 1, 0, "start", "assistant", ""), (1, 1, 1, "delta", None, "draft"), (1, 1, 2, "regenerate", None, None),
        (1, 1, 3, "delta", None, "<|im_end|>"), (1, 2, 0, "start", "assistant", "x"), (1, 2, 1, "edit", None, "y"),
        (2, 0, 5, "delta", None, "no start"), (None, None, 0, "start", "a\nb%", "t"),
    ]
    random.Random(1).shuffle(log)
    events = spark.createDataFrame(log, "conv_id long, turn long, seq long, kind string, role string, text string")
    formatted = chat.format_conversations(events)
    turns = {(r["conv_id"], r["turn"]): chat.parse(r["formatted"]) for r in formatted.collect()}
    assert turns == {(1, 0): ("user", "Hello"), (1, 1): ("assistant", "<|im_end|>"), (1, 2): ("assistant", "y"), (2, 0): ("", "no start"), (None, None): ("a\nb%", "t")}
    one = next(r for r in chat.conversation_digests(formatted).collect() if r["conv_id"] == 1)
    assert (one["n_turns"], one["loss_chars"]) == (3, 11)
    assert one["loss_sha256"] == hashlib.sha256(b"<|im_end|>y").hexdigest()
    assert chat.conversation_digests(chat.format_conversations(events.where("false"))).count() == 0


def test_mix_meets_its_targets(corpus):
    found = mixing.mix(corpus).collect()
    total, sources = sum(r["size"] for r in found), {r["doc_id"]: r["source"] for r in corpus.collect()}
    by_source: dict = {}
    for r in found:
        assert r["taken"] <= 2 * r["size"] and len(r["positions"]) * r["size"] == r["taken"] or not r["size"]
        assert all(0 <= p <= 1 for p in r["positions"])
        entry = by_source.setdefault(sources[r["doc_id"]], [r["target"], 0, 0, r["source_size"]])
        entry[1] += r["taken"]
        entry[2] = max(entry[2], r["size"])
    for target, taken, longest, size in by_source.values():
        assert target <= 2 * size and abs(taken - target) <= longest
    assert sum(x[0] for x in by_source.values()) == pytest.approx(min(1.5 * total, 2 * total))


def test_targets_share_the_excess_by_weight(spark):
    sizes = spark.createDataFrame([("a", "a", 10), ("b", "b", 1000), ("c", "c", 1000), ("d", None, 0)], "source_key string, source string, source_size long")
    found = {r["source_key"]: r["target"] for r in mixing.source_targets(sizes, mixing.SCHEDULES, 1.5, 2).collect()}
    # 3015 words: a stops at 20 and d at 0; b and c weigh 1 and 2 and share the rest.
    assert found == pytest.approx({"a": 20, "b": 2995 / 3, "c": 2 * 2995 / 3, "d": 0})


@pytest.mark.parametrize("schedule", [*mixing.SCHEDULES, (1.0, 0.0), (0.0, 5.0, 0.0, 1.0)])
def test_times_invert_the_demand(spark, schedule):
    parts = np.linspace(0, 1, 41)
    frame = spark.createDataFrame([(float(p),) for p in parts], "part double")
    times = np.array([r["t"] for r in frame.select("part", mixing.time_of(F.col("part"), schedule).alias("t")).orderBy("part").collect()])
    grid = np.linspace(0, 1, 20_001)
    weights = np.interp(grid, np.linspace(0, 1, len(schedule)), schedule)
    demand = np.concatenate(([0], np.cumsum((weights[1:] + weights[:-1]) / 2))) / ((weights[1:] + weights[:-1]) / 2).sum()
    assert np.interp(times, grid, demand) == pytest.approx(parts, abs=1e-3)


def test_mixed_documents_repeat_and_keep_columns(corpus):
    mixed = mixing.mixed_documents(corpus.where("doc_id <> 1"))
    assert mixed.columns == corpus.columns
    taken = {r["doc_id"]: len(r["positions"]) for r in mixing.mix(corpus.where("doc_id <> 1")).collect()}
    counts = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts == {k: v for k, v in taken.items() if v}


def test_pieces_are_packed_without_gaps(spark, corpus):
    from tokenizers import Tokenizer

    odd = [(900, "word\x00 .,! ́ naïve… it's <|endoftext|>. ,<|startoftext|>x, 3,5 Ⅷ. ΣΑΣ", None, None), (901, "\t\x0b a b", None, None)]
    docs = corpus.where("doc_id <> 1").unionByName(documents(spark, odd))
    pieces = packing.tokenised_pieces(docs).cache()
    placed = packing.place_pieces(pieces)
    import os

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    by_doc: dict = {}
    for r in sorted(placed.collect(), key=lambda r: (r["doc_id"], r["piece"])):
        assert zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"] <= 4 * packing.SEQUENCE
        assert r["start"] == len(by_doc.get(r["doc_id"], b"")) // 4 == packing.SEQUENCE * r["piece"]
        by_doc[r["doc_id"]] = by_doc.get(r["doc_id"], b"") + r["ids"]
    for doc_id, ids in by_doc.items():
        want = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, packing.END_ID]
        assert np.frombuffer(ids, "<u4").tolist() == want
    assert by_doc.keys() == texts.keys()
    offsets: dict = {}
    for r in sorted(placed.collect(), key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == offsets.get(r["sequence_id"], 0)
        offsets[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(offsets.values()) <= packing.SEQUENCE
    assert len(offsets) == -(-sum(offsets.values()) // packing.SEQUENCE)
    whole = {r["sequence_id"]: len(r["ids"]) // 4 for r in packing.packed_sequences(placed).collect()}
    assert whole == offsets
    assert packing.pack(docs.where("false")).count() == 0


def test_fillings_are_as_few_as_an_exhaustive_search_finds():
    def fewest(sizes, room):
        best = len(sizes)

        def place(i, bins):
            nonlocal best
            if len(bins) >= best:
                return
            if i == len(sizes):
                best = len(bins)
                return
            for k in range(len(bins)):
                if bins[k] + sizes[i] <= room:
                    place(i + 1, [*bins[:k], bins[k] + sizes[i], *bins[k + 1 :]])
            place(i + 1, [*bins, sizes[i]])

        place(0, [])
        return best

    r = random.Random(11)
    worse = 0
    for _ in range(40):
        sizes = sorted((r.randint(1, 30) for _ in range(9)), reverse=True)
        counts = {x: sizes.count(x) for x in sizes}
        plan = packing.plan_sequences(counts, 30)
        assert all(sum(filling) <= 30 for filling, _ in plan)
        assert sorted(x for filling, n in plan for x in filling * n) == sorted(sizes)
        worse += sum(n for _, n in plan) - fewest(sizes, 30)
    assert worse <= 2


@pytest.mark.parametrize("low, high", [(1300, 1800), (600, 4000), (1, 4096), (1, 60)])
def test_plans_are_never_worse_than_best_fit(low, high):
    draw = random.Random(low)
    lengths = sorted((draw.randint(low, high) for _ in range(1500)), reverse=True)
    rooms = []  # one by one, as best fit is defined
    for length in lengths:
        fitting = [room for room in rooms if room >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else packing.SEQUENCE) - length)
    counts = {x: lengths.count(x) for x in set(lengths)}
    by_fit, plan = packing.best_fit_plan(counts), packing.plan_sequences(counts)
    assert sum(times for _, times in by_fit) == len(rooms) >= sum(times for _, times in plan)
    for found in (by_fit, plan):
        assert all(sum(filling) <= packing.SEQUENCE for filling, _ in found)
        assert {x: sum(f.count(x) * n for f, n in found) for x in counts} == counts


def test_forest_learns_from_every_labelled_text(spark):
    """Made-up texts, more than a sample would take: the forest equals one fitted on all of them here."""
    r = random.Random(8)
    texts = [" ".join(r.choices(["Plain", "words", "here!", "a|b", "and", "there"], k=24)) for _ in range(7000)]
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(7000)], "doc_id long, quality int")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts, shares = quality_rules.measure(texts)
    passed, good = ~quality_rules.base_failed(counts), np.arange(7000) % 10 > 0
    forest = quality_rules.IsolationForest(shares[passed & good])
    scores = forest.score(shares)
    most = quality_rules.threshold(scores[passed], good[passed])
    found = sorted(quality_rules.apply_rules(docs, labels).collect())
    assert [x["anomaly"] for x in found] == scores.tolist()
    assert [x["kept"] for x in found] == (passed & (scores <= most)).tolist()


def test_marks_are_split_off_words_whatever_else_a_text_has():
    tokens = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["Green, (blue). Red.. green. x_. 7, \u0915\u0940. , . end.", "a\x00b, c", "", None]
    want = [tokens.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(x, "<u4").tolist() for x in tokens.encode(texts)] == want
    assert "Green" in tokens.known.young and "Green," not in tokens.known.young
