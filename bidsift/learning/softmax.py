"""Logistic regression using MLlib's formulation, sharing data passes with the other linear models."""

from collections.abc import Generator
from dataclasses import dataclass

import numpy as np

from bidsift.learning.classifiers import Softmax
from bidsift.learning.descent import OptimizerState, minimize_lbfgs, dot
from bidsift.learning.training_set import TrainingBudget, TrainingSet

# Logit assigned to classes that are absent from the training data.
_ABSENT_CLASS_LOGIT = -1e30
# Rounding tolerance: a feature is constant if its squared deviations are below this fraction of its sum of squares.
_EPSILON = 1e-12


@dataclass(frozen=True)
class SoftmaxProblem:
    """Mean log loss with an elastic net `penalty` on the standardized coefficients. `l1_share` is the L1 ratio."""

    data: TrainingSet
    penalty: float
    l1_share: float


def solve_softmax(
    problem: SoftmaxProblem, shape: tuple[int, int], budget: TrainingBudget
) -> Generator:
    """Fit the model as a `margins.Solver`. In the binary case, the first class's coefficients are fixed at 0."""
    counts = problem.data.class_sizes
    weights = np.zeros(shape)
    labels = np.flatnonzero(counts)
    n_rows = counts.sum()
    width = problem.data.width
    if len(labels) == 2:
        trainable, priors = labels[1:] if len(weights) > 1 else [0], np.log(
            counts[labels[1]] / counts[labels[0]]
        )
    else:
        trainable, priors = (
            labels,
            np.log1p(counts[labels]) - np.log1p(counts[labels]).mean(),
        )
    weights[np.flatnonzero(counts == 0), -1], weights[trainable, -1] = (
        _ABSENT_CLASS_LOGIT,
        priors,
    )
    penalties = np.append(np.full(shape[1] - 1, problem.penalty), 0)
    l1 = problem.l1_share * penalties
    l2 = (1 - problem.l1_share) * penalties

    initial_sums = yield weights, False
    feature_sums, sum_squares = initial_sums[-2:, :-1]
    means = np.append(feature_sums[:-1] / n_rows, 0)
    squared_deviations = sum_squares - feature_sums * means
    scales = np.zeros(shape[1])
    has_variance = squared_deviations > _EPSILON * sum_squares
    scales[has_variance], scales[-1] = (
        np.sqrt((n_rows - 1) / squared_deviations[has_variance]),
        1,
    )

    def unstandardize(coefficients: np.ndarray) -> np.ndarray:
        unscaled = coefficients * scales
        unscaled[:, -1] -= np.einsum("cs,s->c", unscaled, means)
        return unscaled

    def build_state(coefficients: np.ndarray, sums: np.ndarray) -> OptimizerState:
        averages = sums[trainable] / n_rows
        l2_grad = l2 * coefficients
        loss = sums[0, -1] / n_rows + dot(l2_grad, coefficients) / 2
        gradient = (averages[:, :-1] - averages[:, -2:-1] * means) * scales + l2_grad
        l1_grad = l1 * np.sign(coefficients)
        pseudo_gradient = (
            gradient + l1_grad - (coefficients == 0) * gradient.clip(-l1, l1)
        )
        return OptimizerState(
            coefficients,
            loss,
            gradient,
            loss + dot(l1_grad, coefficients),
            pseudo_gradient,
        )

    def evaluate(coefficients: np.ndarray) -> Generator:
        weights[trainable] = unstandardize(coefficients)
        return build_state(coefficients, (yield weights, False))

    fitted = unstandardize(
        (
            yield from minimize_lbfgs(
                evaluate,
                build_state(weights[trainable], initial_sums),
                l1.any(),
                budget,
            )
        )
    )
    if len(labels) == 2:
        fitted = np.vstack([np.zeros_like(fitted), fitted])
    else:
        fitted[:, -1] -= fitted[:, -1].mean()
    return Softmax(fitted[:, :width].copy(), fitted[:, -1].copy(), labels, len(counts))


def log_loss_residuals(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Overwrite `margins` (problem, class, row) with their log loss gradients and return the loss per problem."""
    if margins.shape[1] == 1:
        signs = 1.0 - 2 * labels
        wrong_class_logits = margins * signs
        odds = np.exp(-np.abs(wrong_class_logits))
        margins[:] = signs * np.maximum(wrong_class_logits > 0, odds) / (1 + odds)
        return (np.maximum(wrong_class_logits, 0) + np.log(1 + odds)).sum(axis=(1, 2))
    label_idx = (..., labels, np.arange(len(labels)))
    margins -= margins.max(axis=1, keepdims=True)
    true_class_logits = margins[label_idx]
    exp_sums = np.exp(margins, out=margins).sum(axis=1)
    margins *= 1 / exp_sums[:, None]
    margins[label_idx] -= 1
    return (np.log(exp_sums) - true_class_logits).sum(axis=1)
