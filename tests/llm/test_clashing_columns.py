"""Tables with columns that the operators use themselves, and characters that are no letters.

All texts are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from telemetra.llm import exact_dedup, language_id, quality_classifier, quality_rules

SCHEMA = "doc_id long, text string, lang string, quality string, key string, digest string, _key string, place long"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "q", "k", "d", "_k", i + 7) for i, t in enumerate(texts)], SCHEMA)


def test_numerals_are_no_letters(spark):
    docs = table(spark, ["the cat and the dog", "² ½ ① 7", "", None, "7 é"])
    found = {r.doc_id: r.lang_pred for r in language_id.identify(docs, F.lit(True)).collect()}
    assert found == {0: "en", 1: "und", 2: "und", 3: "und", 4: "en"}
    kept = docs.where(language_id.has_letter("text")).select("doc_id").collect()
    assert sorted(r.doc_id for r in kept) == [0, 4]


def test_rows_keep_clashing_columns(spark):
    docs = table(spark, ["a b", "a  b", "c", None])
    found = sorted(map(tuple, exact_dedup.drop_exact_duplicates(docs).collect()))
    assert found == sorted((i, t, "en", "q", "k", "d", "_k", i + 7) for i, t in ((1, "a  b"), (2, "c"), (3, None)))


def test_labels_are_told_from_a_column_of_that_name(spark):
    docs = table(spark, ["Some plain words about a garden and a house. " * 5, "### $$$ *** " * 30] * 10)
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    assert quality_rules.apply_rules(docs, labels).count() == 20
    found = quality_classifier.classify(docs, labels, F.lit(True)).select("doc_id", "predicted").collect()
    assert all(r.predicted == 1 - r.doc_id % 2 for r in found)
