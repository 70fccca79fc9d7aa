"""Small linear support vector machines fitted on a bounded sample."""

from __future__ import annotations

import numpy as np


def fit_linear_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 200) -> np.ndarray:
    """Weights (the last one is the intercept) that separate the rows of ``x`` marked ``positive`` from the others.

    Minimises the squared hinge loss, both classes weighing the same, by accelerated gradient steps.
    Rows of ``x`` have length 1 at most, which bounds the step size.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    side = np.where(positive, 1.0, -1.0).astype(x.dtype)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(x.dtype)
    weights = ahead = np.zeros(x.shape[1], x.dtype)
    for step in range(steps):
        slack = np.maximum(0, 1 - side * (x @ ahead))
        moved = ahead - 0.25 * (penalty * ahead - 2 * ((share * side * slack) @ x))
        ahead, weights = moved + step / (step + 3) * (moved - weights), moved
    return weights
