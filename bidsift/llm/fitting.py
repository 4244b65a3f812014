"""Helpers for aggregating fixed-size corpus statistics with Spark and fitting small models on them."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bidsift.operators.array_sums import sum_arrays

_MAX_NEWTON_ITERATIONS = 100
_TOLERANCE = 1e-9


def distributed_bincount(
    df: DataFrame,
    get_bin_indices: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    n_bins: int,
) -> np.ndarray:
    """Count the occurrences of each of `n_bins` indices in the arrays that `get_bin_indices` yields per batch."""

    def update_counts(batches: Iterable[pa.RecordBatch], counts: np.ndarray) -> None:
        for batch in batches:
            for bin_indices in get_bin_indices(batch):
                np.add.at(counts, bin_indices, 1)

    return sum_arrays(df, update_counts, n_bins, np.int64)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a weighted, L2-regularised logistic regression with Newton's method. Targets must be in [0, 1]."""

    def compute_loss(coefficients: np.ndarray) -> float:
        margins = features @ coefficients
        return (
            weights @ (np.logaddexp(0, margins) - targets * margins)
            + penalty / 2 * coefficients @ coefficients
        )

    coef = np.zeros(features.shape[1])
    for _ in range(_MAX_NEWTON_ITERATIONS):
        probabilities = sigmoid(features @ coef)
        gradient = features.T @ (weights * (probabilities - targets)) + penalty * coef
        hessian = (
            features.T * (weights * probabilities * (1 - probabilities))
        ) @ features + penalty * np.eye(len(coef))
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(coef)
        if gradient @ step <= _TOLERANCE * (1 + current_loss):
            break
        while compute_loss(coef - step) > current_loss:
            step /= 2
        coef -= step
    return coef
