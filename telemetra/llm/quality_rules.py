"""Document quality rules joined by an isolation forest.

Base rules reject very short texts and texts that repeat themselves. Further
statistics of a text go to an isolation forest: random splits of random statistics
part an unusual text from good ones after few steps, so a short mean path marks an
anomaly. Labelled texts fix the path length from which a text is rejected; no
statistic has a limit of its own.

Every text is measured whole, once. The forest counts all texts labelled good, and its
threshold all labelled ones: tasks count them, and only the counts are brought together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.store import written
from telemetra.llm.text import WHITESPACE, slices, windows, word_hashes

#: Fewest words of a text, and most percent of words in repeated windows.
MIN_WORDS, MAX_REPEATED = 20, 30
#: Words in a window that may not come again.
WINDOW = 8
#: Characters that are symbols rather than prose.
SYMBOLS = "#*$%&|<>"
#: Trees, and splits on each path.
TREES, DEPTH = 100, 12
#: Scores are whole multiples of one part in so many, so few different ones occur.
SCORE_STEPS = 1 << 16

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What the forest splits, each from 0 to 1: symbols and capitals among the characters
#: in words, exclamation marks and repeats of the word before for each word, and lines
#: that came before. As square roots, since most differences lie near 0.
SHARES = ("symbols", "capitals", "exclamations", "doubled", "duplicate_lines")


def repeated_words(words: np.ndarray, size: int = WINDOW) -> int:
    """Words covered by windows of ``size`` words that occur twice or more."""
    found = windows(words, size)
    if len(found) < 2:
        return 0
    order = np.argsort(found, kind="stable")
    equal = found[order[1:]] == found[order[:-1]]
    if not equal.any():
        return 0
    repeated = np.zeros(len(found), bool)
    repeated[order[1:][equal]] = True
    repeated[order[:-1][equal]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:-size] += repeated
    edges[size:] -= repeated
    return int((np.cumsum(edges) > 0).sum())


def measure(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """``COUNTS`` and the roots of ``SHARES`` of each text, one row for each."""
    data = [(t or "").encode() for t in texts]
    hashes, sizes = word_hashes(data)
    counts, shares = np.zeros((len(texts), len(COUNTS)), np.int64), np.zeros((len(texts), len(SHARES)))
    at = 0
    for i, (text, raw, n) in enumerate(zip(texts, data, sizes.tolist())):
        words, at = hashes[at : at + n], at + n
        if not n:
            continue
        of = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
        points = int(of[:128].sum() + of[192:].sum())  # bytes 128 to 191 continue a character
        chars = points - int(of[[ord(c) for c in WHITESPACE]].sum())
        symbols = int(of[[ord(c) for c in SYMBOLS]].sum())
        lines = [x for x in text.split("\n") if x.strip(WHITESPACE)]
        duplicates, repeats = len(lines) - len(set(lines)), repeated_words(words)
        counts[i] = n, chars, symbols, duplicates, repeats
        shares[i] = (
            symbols / chars,
            of[65:91].sum() / chars,
            of[33] / n,
            (words[1:] == words[:-1]).sum() / n,
            duplicates / len(lines),
        )
    return counts, np.sqrt(np.minimum(shares, 1))


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Texts that are very short or repeat themselves."""
    return (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED * counts[:, 0])


class IsolationForest:
    """Random trees over rows of numbers from 0 to 1; unusual rows end after few splits.

    A split may fall anywhere in the space that a node covers, not only between its rows.
    So rows unlike all that the forest was fitted on are parted from them early, even
    where those are all alike. It also means that the splits are drawn before any row is
    seen: fitting only counts the rows that reach each leaf, and counts of parts add up.

    Nodes are stored level by level: node ``k`` has the children ``2k+1`` and ``2k+2``.
    A path ends at the first node with fewer than two rows. Each leaf holds the length of
    its path, with the mean depth of a random tree over the rows that share it added.
    """

    def __init__(self, rows: np.ndarray | None = None, columns: int = len(SHARES), trees: int = TREES, depth: int = DEPTH, seed: int = 7) -> None:
        random = np.random.default_rng(seed)
        self.depth, self.trees = depth, trees
        least, most = np.zeros((trees, 1, columns)), np.ones((trees, 1, columns))
        chosen, splits = [], []
        for level in range(depth):
            column = random.integers(columns, size=(trees, 1 << level))
            here = np.arange(columns) == column[..., None]
            split = random.uniform(least[here], most[here]).reshape(column.shape)
            chosen.append(column)
            splits.append(split)
            at = split[..., None]
            least = np.stack([least, np.where(here, at, least)], 2).reshape(trees, -1, columns)
            most = np.stack([np.where(here, at, most), most], 2).reshape(trees, -1, columns)
        self.column, self.split = np.concatenate(chosen, 1), np.concatenate(splits, 1)
        self.learn(self.count(np.zeros((0, columns)) if rows is None else rows))

    @staticmethod
    def mean_path(n: np.ndarray) -> np.ndarray:
        """Mean length of an unsuccessful search in a random tree of ``n`` rows."""
        many = np.maximum(n, 2)
        return np.where(n > 2, 2 * (np.log(many - 1) + 0.5772156649) - 2 * (many - 1) / many, np.where(n == 2, 1.0, 0.0))

    def _leaves(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, the leaf that each row reaches."""
        each = np.arange(len(rows))
        for column, split in zip(self.column, self.split):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[each, column[node]] > split[node])
            yield node - len(column)

    def count(self, rows: np.ndarray) -> np.ndarray:
        """How many of ``rows`` reach each leaf, one line for each tree."""
        return np.array([np.bincount(found, minlength=1 << self.depth) for found in self._leaves(rows)])

    def learn(self, counts: np.ndarray) -> None:
        """Take the rows that ``counts`` tells of as the usual ones."""
        self.path = self.depth + self.mean_path(counts)
        for level in reversed(range(self.depth)):
            below = (self.trees, 1 << level, -1)
            self.path.reshape(below)[counts.reshape(below).sum(2) < 2] = level
        self.usual = max(float(self.mean_path(counts[0].sum())), 1.0)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """From near 0 (usual) to 1 (isolated at once), in multiples of 1 / ``SCORE_STEPS``."""
        total = np.zeros(len(rows))
        for path, found in zip(self.path, self._leaves(rows)):
            total += path[found]
        return np.round(2.0 ** (-total / self.trees / self.usual) * SCORE_STEPS) / SCORE_STEPS


def threshold(scores: np.ndarray, good: np.ndarray, counts: np.ndarray | None = None) -> float:
    """The score that parts good from bad texts with the smallest sum of both error rates.

    ``counts`` tells how many texts each entry stands for, one if left out. The score lies
    in the middle of the gap that it falls into. Without texts of both kinds it is 1, which
    no score exceeds.
    """
    if good.all() or not good.any():
        return 1.0
    counts = np.ones(len(scores), np.int64) if counts is None else counts
    levels, at = np.unique(scores, return_inverse=True)
    lost = 1 - np.cumsum(np.bincount(at, counts * good)) / counts[good].sum()
    missed = np.cumsum(np.bincount(at, counts * ~good)) / counts[~good].sum()
    best = int((lost + missed).argmin())
    return float(levels[best : best + 2].mean())


def _shares(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("shares").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(SHARES))


def fit(measured: DataFrame, labels: DataFrame) -> tuple[IsolationForest, float]:
    """A forest, and the score above which a text is rejected.

    Both come from all labelled texts, less those that the base rules reject. The forest
    learns from the texts labelled 1, the ``threshold`` from all; of several labels for
    one document the lowest counts. Without texts of both labels nothing is rejected
    beyond the base rules. The driver gets one number for each leaf and each score.
    """
    marks = labels.where("doc_id is not null and quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    good = (F.min("quality").cast("int") == 1).alias("good")
    known = written(measured.where("not base_failed").select("doc_id", "shares").join(marks.agg(good), "doc_id").select("good", "shares"))
    forest = IsolationForest()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sum((forest.count(_shares(b)) for b in batches), np.zeros(forest.path.shape, np.int64))
        leaves = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(leaves), pa.array(np.ravel(found)[leaves])], names=["leaf", "n"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array(forest.score(_shares(batch)))], names=["good", "score"])

    reached = known.where("good").mapInArrow(count, "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(forest.path.shape, np.int64)
    counts.reshape(-1)[reached["leaf"].to_numpy(np.int64)] = reached["n"].to_numpy(np.int64)
    forest.learn(counts)
    scores = known.mapInArrow(score, "good boolean, score double").groupBy("good", "score").agg(F.count(F.lit(1)).alias("n")).toPandas()
    return forest, threshold(scores["score"].to_numpy(float), scores["good"].to_numpy(bool), scores["n"].to_numpy(np.int64))


def measured_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``COUNTS``, ``base_failed`` and ``shares`` for each row of ``docs``."""
    names = ["doc_id", *COUNTS, "base_failed", "shares"]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                counts, shares = measure(texts)
                columns = [part.column("doc_id"), *map(pa.array, counts.T.copy()), pa.array(base_failed(counts)), pa.array(list(shares), pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, shares array<double>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(found, schema)


def apply_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict for each row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept`` and ``anomaly`` (the forest's score).
    A null text has no words and fails the base rules. Repeated rows are judged each.
    """
    measured = written(measured_texts(docs))
    forest, most = fit(measured, labels)
    names = ["doc_id", *COUNTS, "base_failed"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            failed, score = batch.column("base_failed").to_numpy(zero_copy_only=False), forest.score(_shares(batch))
            columns = [*(batch.column(c) for c in names), pa.array(~failed & (score <= most)), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "kept", "anomaly"])

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean, anomaly double"
    return measured.mapInArrow(judge, schema)
