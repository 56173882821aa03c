"""A quality classifier: a support vector machine on naive Bayes features.

A text is the set of n-grams that occur in it. Each n-gram counts with the logarithm
of how much likelier it is in good than in bad texts, and a linear machine with hinge
loss is fitted on these values by dual coordinate descent.

N-grams run over the outline of a text: capitals, other letters, digits and white
space each become one sign for a run of any length, and marks stand for themselves.
That carries over to words that the sample lacks. Single words and pairs of words tell
texts of the same outline apart. Runs of equal words and the number of words (by powers
of two) count as n-grams of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.linear import hinge_weights, logistic
from telemetra.llm.store import bounded_sample
from telemetra.llm.text import mixed, slices, windows, word_hashes

#: Labelled texts that the classifier is fitted on.
SAMPLE_ROWS = 10_000
#: Signs in the n-grams of a text's outline.
SIZES = (1, 2, 3, 5, 7)
#: Words in the n-grams of its wording.
WORD_SIZES = (1, 2)
#: Buckets for n-grams (a power of two, 1 << 16 at most).
FEATURES = 1 << 16
#: Added to the number of texts with an n-gram.
SMOOTHING = 1.0

_CAPITAL, _LETTER, _DIGIT, _SPACE = 1, 2, 3, 4
_SIGN = np.arange(256, dtype=np.uint8)
_SIGN[65:91], _SIGN[97:123], _SIGN[128:], _SIGN[48:58] = _CAPITAL, _LETTER, _LETTER, _DIGIT
_SIGN[[9, 11, 12, 13, 32]] = _SPACE
_REPEATS = mixed(np.arange(900, 907, dtype=np.uint64))
_WORDS = mixed(np.arange(1000, 1064, dtype=np.uint64))


def ngrams(texts: list[str | None]) -> list[np.ndarray]:
    """The sorted n-gram numbers that occur in each text; null counts as empty."""
    data = [(t or "").encode() for t in texts]
    hashes, counts = word_hashes(data)
    out, at = [], 0
    for raw, n in zip(data, counts.tolist()):
        words, at = hashes[at : at + n], at + n
        signs = _SIGN[np.frombuffer(raw, np.uint8)]
        if len(signs):
            signs = signs[np.concatenate(([True], (signs[1:] != signs[:-1]) | (signs[1:] > _SPACE)))]
        outline = mixed(signs.astype(np.uint64) + np.uint64(1))
        found = [windows(outline, k) + np.uint64(k) for k in SIZES]
        found += [windows(words, k) + np.uint64(100 + k) for k in WORD_SIZES]
        same, k = words[1:] == words[:-1], 0
        while same.any() and k < len(_REPEATS):
            found.append(_REPEATS[k : k + 1])
            same, k = same[1:] & same[:-1], k + 1
        found.append(_WORDS[n.bit_length() : n.bit_length() + 1])
        present = np.zeros(FEATURES, bool)
        present[(mixed(np.concatenate(found)) % np.uint64(FEATURES)).astype(np.int64)] = True
        out.append(np.flatnonzero(present))
    return out


class QualityModel:
    """Weights for n-grams that are already scaled by their log-count ratios."""

    def __init__(self, rows: list[np.ndarray], labels: np.ndarray) -> None:
        texts = np.full((2, FEATURES), SMOOTHING)
        for row, label in zip(rows, labels):
            texts[int(label), row] += 1
        shares = texts / texts.sum(1, keepdims=True)
        ratios = np.log(shares[1] / shares[0])
        scale = lambda row: ratios[row] / max(np.sqrt(len(row)), 1.0)
        if len(set(labels.tolist())) < 2:
            self.weights = np.zeros(FEATURES + 1)
            self.weights[-1] = 0.0 if not len(labels) else 2.0 * labels[0] - 1.0
            return
        found = hinge_weights([(r, scale(r)) for r in rows], np.where(labels > 0, 1, -1), FEATURES)
        self.weights = np.append(found[:-1] * ratios, found[-1])

    def score(self, row: np.ndarray) -> float:
        return float(logistic(2 * (self.weights[row].sum() / max(np.sqrt(len(row)), 1.0) + self.weights[-1])))


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """A model from at most ``sample_rows`` labelled texts.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Rows without either are
    passed over; of several labels for one document the lowest counts.
    """
    marks = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = F.broadcast(bounded_sample(marks, "doc_id", sample_rows))

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                rows = [r.astype("<u2").tobytes() for r in ngrams(texts)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("quality"), pa.array(rows, pa.binary())], names=["doc_id", "quality", "row"])

    found = (
        docs.select("doc_id", "text").join(chosen, "doc_id")
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"), "text")
        .mapInArrow(featurise, "doc_id long, quality int, row binary")
        .toPandas()
        .sort_values("doc_id", kind="stable")
    )
    return QualityModel([np.frombuffer(r, "<u2").astype(np.int64) for r in found["row"]], found["quality"].to_numpy())


def classify(docs: DataFrame, labels: DataFrame, learn_from: Column, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher for better texts) and ``predicted``.

    The model learns from labels where ``learn_from`` holds and scores whole texts; a
    null text is scored as an empty one. With labels of one kind only, or none, every
    text gets the same score.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels.where(learn_from), sample_rows))

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = slices(pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"]))
            yield pd.Series([model.value.score(r) for _, part in parts for r in ngrams(part)], dtype=float)

    scored = docs.withColumn("score", F.pandas_udf(score, "double")("text"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
