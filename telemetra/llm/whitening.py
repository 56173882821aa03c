"""Whitening of embeddings along their main axes.

The axes are eigenvectors of the covariance, which is never formed: all that is asked of
the vectors is their centred product with a few directions at a time, one Spark job that
adds up small matrices in a tree. Around it, the Jacobi-Davidson method keeps a subspace
on the driver:

1. Rayleigh-Ritz gives the best approximations that the subspace holds;
2. those whose residual has reached double precision are locked;
3. for the others, a few steps of MINRES solve the correction equation, projected away
   from all approximations, and the corrections extend the subspace.

All axes are worked on at once, so that one job serves them all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.store import written

#: Entries become whole numbers: floor(SCALE * entry) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Axes that are kept.
COMPONENTS = 8
#: Residuals, relative to the largest eigenvalue, that count as double precision.
PRECISION = 1e-13
#: Steps of MINRES for one correction.
INNER_STEPS = 4
#: Vectors multiplied at once in a task.
BLOCK_ROWS = 8192


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the entries as whole numbers, of all usable vectors.

    Vectors that are null or empty, or have a null or non-finite entry, are left out, and
    so are those whose length isn't the most frequent one (of equally frequent ones, the
    greatest).
    """
    entry = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    usable = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("_v")).where(
        (F.size("_v") > 0) & F.forall("_v", entry)
    )
    x = F.transform("_v", lambda c: F.floor(c * SCALE).cast("long") + SHIFT)
    vectors = written(usable.select("vec_id", x.alias("x")))
    sizes = vectors.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1)
    length = sizes.first()
    return vectors.where(F.size("x") == (length["size"] if length else 0))


def _matrices(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            yield batch.column("x").slice(start, BLOCK_ROWS).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def summed(vectors: DataFrame, dimensions: int, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of what ``work`` gives for blocks of the vectors; None without any.

    Each task sends one small matrix, and these are added up in a tree.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for x in _matrices(batches, dimensions):
            part = work(x)
            total = part if total is None else total + part
        if total is not None:
            shape = pa.array([list(total.shape)], pa.list_(pa.int64()))
            kind = pa.array([total.dtype.str])
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), shape, kind], names=["m", "shape", "kind"])

    sums = vectors.select("x").mapInArrow(partial, "m binary, shape array<long>, kind string")
    read = lambda r: [np.frombuffer(bytes(r["m"]), r["kind"]).reshape(r["shape"])]
    join = lambda a, b: [a[0] + b[0]] if a and b else a or b
    found = sums.rdd.map(read).treeAggregate([], join, join)
    return found[0] if found else None


def minres(apply: Callable[[np.ndarray], np.ndarray], b: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``apply(x) = b`` for a symmetric ``apply``.

    Each column of ``b`` is a problem of its own with its own Krylov space; ``apply`` gets
    the columns of all of them together, once for each step. Steps are few, so the basis is
    kept and made orthogonal as a whole, not by recurrence.
    """
    norm = np.linalg.norm(b, axis=0)
    basis, images = [b / np.where(norm > 0, norm, 1)], []
    for step in range(steps):
        image = apply(basis[-1])
        images.append(image)
        if step + 1 < steps:
            following = image.copy()
            for _ in range(2):  # The second pass removes what rounding has left.
                for v in basis:
                    following -= v * np.sum(v * following, axis=0)
            length = np.linalg.norm(following, axis=0)
            basis.append(np.where(length > 1e-12 * np.linalg.norm(image, axis=0), following / np.where(length > 0, length, 1), 0))
    # The least residual over each space.
    out = np.empty_like(b)
    for k in range(b.shape[1]):
        y = np.linalg.lstsq(np.stack([a[:, k] for a in images], 1), b[:, k], rcond=None)[0]
        out[:, k] = np.stack([v[:, k] for v in basis], 1) @ y
    return out


def _orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Directions that ``new`` adds to the orthonormal ``basis``."""
    lengths = np.linalg.norm(new, axis=0)
    new = new[:, lengths > 0] / lengths[lengths > 0]
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
        lengths = np.linalg.norm(new, axis=0)
        new = new[:, lengths > 1e-10] / lengths[lengths > 1e-10]
        if not new.shape[1]:
            return new
        u, s, _ = np.linalg.svd(new, full_matrices=False)
        new = u[:, s > 1e-8 * s[0]]
    return new


def largest_eigenpairs(
    product: Callable[[np.ndarray], np.ndarray], dimensions: int, count: int, precision: float = PRECISION, inner_steps: int = INNER_STEPS
) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric positive matrix, and unit eigenvectors.

    The matrix is known by its ``product`` with a few columns. Eigenvalues come in falling
    order. One more pair than asked for is sought, which keeps the last one apart from
    what follows.
    """
    count = min(count, dimensions)
    sought = min(count + 1, dimensions)
    most = max(8 * sought, 40)
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((dimensions, min(2 * sought, dimensions))))[0]
    images = product(basis)
    while True:
        values, turns = np.linalg.eigh((basis.T @ images + images.T @ basis) / 2)
        order = np.argsort(values)[::-1]
        values, turns = values[order], turns[:, order]
        ritz, ritz_images = basis @ turns[:, :sought], images @ turns[:, :sought]
        residuals = ritz_images - ritz * values[:sought]
        rough = np.linalg.norm(residuals, axis=0) > precision * max(values[0], np.finfo(float).tiny)
        rough[count:] = False
        if not rough.any() or basis.shape[1] == dimensions:
            return values[:count], ritz[:, :count]
        away = lambda t: t - ritz @ (ritz.T @ t)
        # Locked pairs stay in ``ritz``, so that corrections keep away from them too.
        shifts = values[:sought][rough]
        corrections = minres(lambda t: away(product(t) - t * shifts), -away(residuals[:, rough]), inner_steps)
        if basis.shape[1] + corrections.shape[1] > most:
            kept = min(3 * sought, basis.shape[1])
            basis = np.linalg.qr(basis @ turns[:, :kept])[0]
            images = product(basis)  # Afresh, since rounding errors add up in sums of old ones.
        new = _orthonormal(np.concatenate([corrections, away(residuals[:, rough])], 1), basis)
        if not new.shape[1]:
            return values[:count], ritz[:, :count]
        basis, images = np.concatenate([basis, new], 1), np.concatenate([images, product(new)], 1)


@dataclass
class Axes:
    """What whitening needs: count and sums of the vectors, eigenvectors (columns),
    eigenvalues and the sum of all eigenvalues."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    trace: float


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Differences from the mean, exact until the division."""
    return (n * x - sums) / n


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Axes | None:
    """The main axes of the vectors that ``whole_vectors`` gives; None without any."""
    first = vectors.select(F.size("x").alias("d")).first()
    if first is None:
        return None
    d = first["d"]
    counted = summed(vectors, d, lambda x: np.concatenate([[len(x)], x.sum(axis=0)]))
    n, sums = int(counted[0]), counted[1:]
    trace = float(summed(vectors, d, lambda x: np.array([np.square(_centred(x, n, sums)).sum()]))[0]) / n

    def product(directions: np.ndarray) -> np.ndarray:
        def work(x: np.ndarray) -> np.ndarray:
            c = _centred(x, n, sums)
            return c.T @ (c @ directions)

        return summed(vectors, d, work) / n

    if not trace:
        return Axes(n, sums, np.zeros((d, 0)), np.zeros(0), 0.0)
    values, axes = largest_eigenpairs(product, d, components)
    real = values > 1e-12 * values[0]
    return Axes(n, sums, axes[:, real], values[real], trace)


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each usable vector along the main axes, scaled to unit variance.

    ``embeddings`` has ``vec_id`` and ``embedding``; other columns are ignored, and equal
    rows each count. One row per vector and axis: ``vec_id``, ``component`` (from 1, by
    falling variance), ``n`` (vectors in all), ``deviation`` (n² times the squared distance
    from the mean), ``whitened``, ``explained`` (the axis's share of the variance) and
    ``identity_error`` (how far the covariance of the results is from the identity).

    An axis along which nothing varies can't be scaled and is left out. So an empty
    table, a single vector and equal vectors give no rows. The sign of an axis is free, and
    so are the axes themselves where variances are equal.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    vectors = whole_vectors(embeddings)
    axes = fit(vectors, components)
    if axes is None or not len(axes.values):
        return embeddings.sparkSession.createDataFrame([], schema)
    n, sums, d, k = axes.n, axes.sums, len(axes.sums), len(axes.values)
    scaled = axes.vectors / np.sqrt(axes.values)

    def moments(x: np.ndarray) -> np.ndarray:
        w = _centred(x, n, sums) @ scaled
        return np.concatenate([w.T @ w, w.sum(axis=0)[None]])

    found = summed(vectors, d, moments) / n
    error = float(np.abs(found[:k] - np.outer(found[k], found[k]) - np.eye(k)).max())
    explained = axes.values / axes.trace

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                x = next(_matrices(iter([part]), d))
                rows = len(x)
                columns = [
                    np.repeat(part.column("vec_id").to_numpy(zero_copy_only=False), k),
                    np.tile(np.arange(1, k + 1, dtype=np.int32), rows),
                    np.full(rows * k, n),
                    np.repeat(np.square(n * x - sums).sum(axis=1), k),
                    (_centred(x, n, sums) @ scaled).ravel(),
                    np.tile(explained, rows),
                    np.full(rows * k, error),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[c.split()[0] for c in schema.split(", ")])

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(project, schema)
