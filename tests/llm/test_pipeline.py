"""The stages of the corpus pipeline on a small corpus made for the test."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from telemetra.llm import packing, queries


def test_stages_hand_on_what_they_keep(spark, tmp_path):
    r = random.Random(4)
    text = lambda: " ".join("".join(r.choices("etaoinshr", k=r.randint(2, 8))) for _ in range(80))
    rows = [(i, text(), "en", f"s{i % 3}", 1, "extra") for i in range(60)]
    near = rows[0][1].replace(" ", "\n", 3).rsplit(" ", 1)[0] + " end"
    rows += [(100, rows[1][1] + " ", None, None, 1, None), (101, near, "en", "s0", None, None), (102, None, None, None, None, None), (103, "12 ?", "en", "s1", 1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        left.append({x["doc_id"] for x in docs.select("doc_id").collect()})
    everyone = set(range(60)) | {100, 101}
    assert left[0] == everyone
    assert left[1] == everyone - {1}  # the longer of two equal texts stays
    assert left[2] == everyone - {1, 101}
    assert left[3] <= left[2] and len(left[3]) > 40
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {x["doc_id"] for x in packed.collect()} == left[3]
    sequences = packing.packed_sequences(packed).collect()
    assert sequences and all(len(x["ids"]) == 4 * x["length"] for x in sequences)


def test_documents_stay_if_no_language_is_known(spark):
    rows = [(1, "plain words", None), (2, "été", None), (3, "12 ?", None), (4, None, None), (None, "more words", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["text"] for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {"plain words", "été", "more words"}


def test_mix_comes_in_the_order_of_training(spark, tmp_path):
    rows = [(i, "word " * (i % 7), f"s{i % 3}") for i in range(90)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    firsts = [min(r["positions"], default=2) for r in queries.source_mix(spark, str(tmp_path)).collect()]
    assert len(firsts) == 90 and firsts == sorted(firsts) and firsts[0] < 1 < firsts[-1]


def test_stages_hand_over_long_texts_in_small_parts(spark):
    """Made-up texts of 100 kB: none of the batches that Python gets has more than a few MB."""
    docs = spark.range(200).select("id", F.repeat(F.lit("word "), 20_000).alias("text")).coalesce(1)
    sizes = lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches)
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    corpus_pipeline.known_language(spark, docs.selectExpr("id as doc_id", "text", "'en' as lang"), "")
    found = [r["size"] for r in docs.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 20_000_000 and max(found) < 5_000_000
