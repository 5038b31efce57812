"""Logistic regression by Newton's method, using partial sums computed per partition and aggregated by Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Features, binary (0/1) labels and sample weights.
Examples = tuple[np.ndarray, np.ndarray, np.ndarray]

_MAX_STEPS = 50


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit(examples: Examples, prior: np.ndarray, penalty: float) -> np.ndarray:
    """Fit coefficients to in-memory examples with an L2 `penalty` toward `prior`. Return `prior` if there are no examples."""
    return _minimize_newton(
        lambda coefficients: _compute_loss_and_derivatives(examples, coefficients),
        prior,
        prior,
        penalty,
        1e-6,
    )


def fit_table(
    rows: DataFrame,
    examples_of: Callable[[pa.RecordBatch], Examples],
    start: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit coefficients to a DataFrame from `start`, with an L2 `penalty` toward zero. Each step runs one Spark job."""

    def aggregate_sums(coefficients: np.ndarray) -> np.ndarray:
        def compute_partition_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.ravel(
                sum(
                    (
                        _compute_loss_and_derivatives(examples_of(batch), coefficients)
                        for batch in batches
                    ),
                    0.0,
                )
            )
            yield pa.record_batch(
                {"cell": np.flatnonzero(sums), "value": sums[sums != 0]}
            )

        cells = (
            rows.mapInArrow(compute_partition_sums, "cell bigint, value double")
            .groupBy("cell")
            .agg(F.sum("value"))
            .toArrow()
        )
        sums = np.zeros((len(coefficients) + 1,) * 2)
        sums.flat[cells[0].to_numpy()] = cells[1].to_numpy()
        return sums

    return _minimize_newton(aggregate_sums, start, np.zeros_like(start), penalty, 1e-2)


def _compute_loss_and_derivatives(
    examples: Examples, coefficients: np.ndarray
) -> np.ndarray:
    """Return one matrix with the log loss Hessian at top left, the gradient in the last row and the loss in the last cell."""
    features, labels, weights = examples
    logits = features @ coefficients
    probs = sigmoid(logits)
    sums = np.zeros((len(coefficients) + 1,) * 2)
    scaled_features = features * np.sqrt(weights * probs * (1 - probs))[:, None]
    sums[:-1, :-1] = scaled_features.T @ scaled_features
    sums[-1, :-1] = (weights * (probs - labels)) @ features
    sums[-1, -1] = weights @ (np.logaddexp(0, logits) - labels * logits)
    return sums


def _minimize_newton(
    compute_sums: Callable[[np.ndarray], np.ndarray],
    start: np.ndarray,
    prior: np.ndarray,
    penalty: float,
    tolerance: float,
) -> np.ndarray:
    """Iterate until the expected relative improvement is within `tolerance`, halving any step that increases the loss."""
    best_coefficients = start
    best_loss = np.inf
    step = np.zeros_like(start)
    for _ in range(_MAX_STEPS):
        candidate = best_coefficients - step
        sums = compute_sums(candidate)
        loss = sums[-1, -1] + penalty / 2 * np.square(candidate - prior).sum()
        if loss > best_loss:
            step = step / 2
            continue
        best_coefficients = candidate
        best_loss = loss
        gradient = sums[-1, :-1] + penalty * (candidate - prior)
        step = np.linalg.solve(
            sums[:-1, :-1] + penalty * np.eye(len(best_coefficients)), gradient
        )
        if gradient @ step / 2 <= tolerance * max(loss, 1):
            return best_coefficients - step
    return best_coefficients
