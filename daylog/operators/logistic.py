"""Multinomial logistic regression by Newton steps.

The fit minimizes the sum of cross-entropies plus half the squared norm of the weights;
intercepts are not penalized. A step needs the loss, its gradient and its Hessian, which
are sums over the rows: a cluster adds them up in one pass, and a single person's rows in
one call. Newton steps do not depend on the features' scales, so that unscaled features
converge in tens of steps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Sums = tuple[float, np.ndarray, np.ndarray]


def cross_entropy_sums(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> Sums:
    """Loss, gradient and Hessian over rows of features that end in a constant 1.

    ``weights`` has one row per class. The Hessian is over the flattened weights.
    """
    k, q = weights.shape
    scores = x @ weights.T
    scores -= scores.max(axis=1, keepdims=True)
    p = np.exp(scores)
    total = p.sum(axis=1, keepdims=True)
    loss = float((np.log(total[:, 0]) - scores[np.arange(len(y)), y]).sum())
    p /= total
    gradient = (p - np.eye(k)[y]).T @ x
    weighted = (p[:, :, None] * x[:, None, :]).reshape(len(x), k * q)
    hessian = -(weighted.T @ weighted)
    for a in range(k):
        own = slice(a * q, (a + 1) * q)
        hessian[own, own] += weighted[:, own].T @ x
    return loss, gradient.ravel(), hessian


def newton_fit(sums: Callable[[np.ndarray], Sums], k: int, q: int, max_steps: int = 200, tol: float = 1e-8) -> np.ndarray:
    """Weights (k classes, q features with the constant last) that minimize the penalized loss.

    A step that does not lower the loss is halved. The fit ends when a step promises to
    lower it by less than ``tol`` of its value.
    """
    penalty = np.ones((k, q))
    penalty[:, -1] = 0.0
    penalty = penalty.ravel()
    # Adding one number to all intercepts changes no probability; this term fixes that number.
    intercepts = 1.0 - penalty
    curve = np.diag(penalty) + np.outer(intercepts, intercepts)

    def penalized(flat: np.ndarray) -> Sums:
        loss, gradient, hessian = sums(flat.reshape(k, q))
        return (
            loss + 0.5 * float(penalty @ flat**2),
            gradient + penalty * flat,
            hessian + curve,
        )

    weights = np.zeros(k * q)
    loss, gradient, hessian = penalized(weights)
    size = 1.0
    step = None
    for _ in range(max_steps):
        if step is None:
            scale = 1.0 / np.sqrt(np.diag(hessian))
            step = scale * np.linalg.solve(hessian * np.outer(scale, scale), scale * gradient)
            if gradient @ step <= tol * (1.0 + abs(loss)):
                break
        trial = penalized(weights - size * step)
        if trial[0] <= loss - 1e-4 * size * (gradient @ step):
            weights, (loss, gradient, hessian) = weights - size * step, trial
            step, size = None, 1.0
        else:
            size /= 2.0
            if size < 1e-8:
                break
    return weights.reshape(k, q)


def feature_matrix(columns: list[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Columns of numbers side by side, followed by the constant 1."""
    parts = [c.to_numpy(zero_copy_only=False) if isinstance(c, pa.Array) else c.to_numpy() for c in columns]
    return np.column_stack([*parts, np.ones(len(parts[0]))]).astype(float)


def distributed_fit(rows: DataFrame, features: list[str], code: str, k: int, tol: float) -> np.ndarray:
    """The fit over all ``rows``; every step is one pass in which only sums leave the tasks."""
    q = len(features) + 1
    width = k * q

    def sums(weights: np.ndarray) -> Sums:
        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(1 + width + width * width)
            for batch in batches:
                if batch.num_rows:
                    x = feature_matrix([batch[f] for f in features])
                    loss, gradient, hessian = cross_entropy_sums(x, batch[code].to_numpy(), weights)
                    total += np.concatenate([[loss], gradient, hessian.ravel()])
            yield pa.record_batch({"place": pa.array(np.arange(len(total))), "value": pa.array(total)})

        added = rows.mapInArrow(partial, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
        table = added.toArrow()
        total = np.zeros(1 + width + width * width)
        total[table["place"].to_numpy()] = table["value"].to_numpy()
        return total[0], total[1 : 1 + width], total[1 + width :].reshape(width, width)

    return newton_fit(sums, k, q, tol=tol)
