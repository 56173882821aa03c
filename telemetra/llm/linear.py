"""Linear support vector machines on sparse rows, for samples of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def hinge_weights(
    rows: Sequence[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, features: int, cost: float = 1.0, passes: int = 12, seed: int = 5
) -> np.ndarray:
    """Weights of a linear machine with hinge loss, by dual coordinate descent.

    A row is its feature numbers and their values; ``signs`` are 1 or -1. Each step
    solves the dual problem for one row exactly and keeps its multiplier between 0
    and ``cost``. The last weight belongs to a constant feature. A pass that moves
    no multiplier ends the descent.
    """
    weights = np.zeros(features + 1)
    multipliers = np.zeros(len(rows))
    norms = np.array([v @ v + 1.0 for _, v in rows])
    random = np.random.default_rng(seed)
    for _ in range(passes):
        moved = 0.0
        for i in random.permutation(len(rows)):
            at, values = rows[i]
            slope = signs[i] * (weights[at] @ values + weights[-1]) - 1.0
            new = min(max(multipliers[i] - slope / norms[i], 0.0), cost)
            step = (new - multipliers[i]) * signs[i]
            if step:
                weights[at] += step * values
                weights[-1] += step
                moved = max(moved, abs(step))
                multipliers[i] = new
        if moved < 1e-4:
            break
    return weights


def logistic(margins: np.ndarray) -> np.ndarray:
    """Margins as numbers from 0 to 1; 0 becomes one half."""
    return 1.0 / (1.0 + np.exp(-np.clip(margins, -30, 30)))
