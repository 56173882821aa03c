"""Language identification in two steps.

First the language family is told, then pairwise linear support vector machines
separate the languages within it, which resemble each other most. Texts are seen as
frequencies of byte triples of the lower-cased UTF-8 text.

The machines are fitted on a bounded sample of labelled texts; every text is
classified whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.linear import hinge_weights, logistic
from telemetra.llm.store import bounded_sample
from telemetra.llm.text import slices
from telemetra.session import small_batches

#: Families by language code; a language that is not listed is its own family.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nl no nb nn sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indic": "as bn gu hi mr ne or pa sa si ur",
    "uralic": "et fi hu se",
    "turkic": "az kk ky tk tr tt ug uz",
    "semitic": "am ar he mt",
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
#: The answer for texts without a letter.
UNDETERMINED = "und"
#: Labelled texts that the machines are fitted on.
SAMPLE_ROWS = 4_000
#: Buckets for byte triples (a power of two).
FEATURES = 1 << 12

_SHIFT = np.uint32(32 - (FEATURES.bit_length() - 1))


def family_of(language: str) -> str:
    return _FAMILY.get(language.lower().split("-")[0], language)


def triple_frequencies(text: str) -> np.ndarray:
    """Roots of the frequencies of byte triples; the squares add up to 1."""
    data = np.frombuffer(f" {text} ".lower().encode(), np.uint8).astype(np.uint32)
    triples = ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)) >> _SHIFT
    return np.sqrt(np.bincount(triples, minlength=FEATURES) / len(triples))


class LanguageModel:
    """Weights of all machines; ``languages`` are the labels seen in training."""

    def __init__(self, rows: np.ndarray, languages: list[str]) -> None:
        names = np.array(languages, dtype=object)
        self.members: dict[str, list[str]] = {}
        for language in sorted(set(languages)):
            self.members.setdefault(family_of(language), []).append(language)
        sparse = [(at := np.flatnonzero(r), 8 * r[at]) for r in rows]
        families = np.array([family_of(x) for x in languages], dtype=object)
        fit = lambda chosen, yes: hinge_weights([sparse[i] for i in np.flatnonzero(chosen)], np.where(yes[chosen], 1, -1), FEATURES)
        everyone = np.ones(len(rows), bool)
        self.families = list(self.members)
        self.family_weights = np.array([fit(everyone, families == f) for f in self.families]).reshape(-1, FEATURES + 1)
        self.pairs = {(a, b): fit((names == a) | (names == b), names == a) for group in self.members.values() for a, b in combinations(group, 2)}

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a whole text, and how sure that is, from 0 to 1."""
        if not text or not self.families or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        row = np.append(8 * triple_frequencies(text), 1.0)
        margins = self.family_weights @ row
        best = int(margins.argmax())
        group, sure = self.members[self.families[best]], float(logistic(2 * margins[best]))
        if len(group) == 1:
            return group[0], sure
        votes, lowest = dict.fromkeys(group, 0.0), dict.fromkeys(group, 1.0)
        for a, b in combinations(group, 2):
            for_a = float(logistic(2 * (self.pairs[a, b] @ row)))
            votes[a] += for_a > 0.5
            votes[b] += for_a <= 0.5
            lowest[a], lowest[b] = min(lowest[a], for_a), min(lowest[b], 1 - for_a)
        language = max(group, key=lambda x: (votes[x], lowest[x]))
        return language, sure * lowest[language]


def labelled(docs: DataFrame) -> DataFrame:
    """Rows that a model can learn from."""
    return docs.where("text is not null and lang is not null and doc_id is not null")


def has_letter(column: str) -> Column:
    """Whether a text has a letter; false for null."""

    @F.pandas_udf("boolean")
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([any(map(str.isalpha, t or "")) for t in texts], dtype=bool)

    return search(column)


def fit(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """A model from at most ``sample_rows`` rows of ``docs`` with text and lang."""
    known = labelled(docs)
    chosen = F.broadcast(bounded_sample(known.select("doc_id"), "doc_id", sample_rows).distinct())

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                rows = [triple_frequencies(t).astype("<f2").tobytes() for t in texts]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("lang"), pa.array(rows, pa.binary())], names=["doc_id", "lang", "row"])

    found = (
        known.join(chosen, "doc_id")
        .select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "text")
        .mapInArrow(featurise, "doc_id long, lang string, row binary")
        .toPandas()
        .sort_values(["doc_id", "lang"], kind="stable")
    )
    rows = np.frombuffer(b"".join(found["row"]), "<f2").reshape(-1, FEATURES)
    return LanguageModel(rows.astype(np.float32), found["lang"].tolist())


def predictor(docs: DataFrame, learn_from: Column, sample_rows: int = SAMPLE_ROWS) -> Column:
    """``lang_pred`` and ``score`` of the column ``text``, as one column.

    The model learns from rows of ``docs`` where ``learn_from`` holds, and predicts from
    the text alone. A text that is null or has no letter, and every text if there is
    nothing to learn from, gives ``und`` with score 0.
    """
    small_batches(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(fit(docs.where(learn_from), sample_rows))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict("text")


def identify(docs: DataFrame, learn_from: Column, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` of each row, see ``predictor``.

    These two replace columns of the same names; others stay as they are.
    """
    others = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.withColumn("_found", predictor(docs, learn_from, sample_rows)).select(*others, "_found.lang_pred", "_found.score")
