"""One-vs-rest ridge classifiers and linear support vector machines.

MLlib would need a separate fit for every class, penalty and fold. Here they all share each pass
over the sparse vectors, as do the logistic models, and L-BFGS updates them in lockstep.
"""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Generator, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bidsift.learning.classifiers import Classifier, LinearClassifier
from bidsift.learning.softmax import SoftmaxProblem, log_loss_residuals, solve_softmax
from bidsift.learning.training_set import (
    TrainingBudget,
    TrainingSet,
    group_batches_by_set,
    cached_entries,
)
from bidsift.operators.array_sums import sum_arrays
from bidsift.operators.batches import unpack

log = logging.getLogger(__name__)

# Models are batched to share passes over the data, up to 32 MB of coefficients per batch. Logistic models
# keep a longer L-BFGS history, so they add at most half as many coefficients to each batch.
_SHARED_NUMBERS = 2**22
_BLOCK_ROWS = 96
# Up to this many margins per training set, building dense blocks costs more than the matrix products save.
_FEW_MARGINS = 4
_SPARSE_ROWS = 2**10
_REMEMBERED_STEPS = 4

# A solver yields weights by class and slot (intercept last), and whether it can stop without evaluating them.
# It is sent their `_compute_gradient_sums` result, or None to stop, and returns the fitted model.
Solver = Generator[tuple[np.ndarray, bool], np.ndarray | None, Classifier]


@dataclass(frozen=True)
class MarginProblem:
    """Least squares on targets of 1 and -1 with an L2 `penalty`. If `hinge` is set, uses squared hinge loss."""

    data: TrainingSet
    penalty: float
    hinge: bool


Problem = MarginProblem | SoftmaxProblem


def fit_margins(
    problems: Sequence[Problem], budget: TrainingBudget
) -> list[Classifier]:
    """Fit one classifier per problem. All problems must have the same classes."""
    max_model_size = max(
        (
            len(problem.data.class_sizes) * (problem.data.width + 1)
            for problem in problems
        ),
        default=1,
    )

    def batch_problems(problem_type: type, max_coefficients: int) -> Iterator[tuple]:
        return batched(
            (problem for problem in problems if isinstance(problem, problem_type)),
            max(1, max_coefficients // max_model_size),
        )

    models, batches_by_type = {}, (
        batch_problems(MarginProblem, _SHARED_NUMBERS),
        batch_problems(SoftmaxProblem, _SHARED_NUMBERS // 2),
    )
    for margin_problems, logistic in zip_longest(*batches_by_type, fillvalue=()):
        models |= _solve_problems(margin_problems, logistic, budget)
    return [models[problem] for problem in problems]


def _solve_problems(
    margin_problems: Sequence[MarginProblem],
    logistic: Sequence[SoftmaxProblem],
    budget: TrainingBudget,
) -> dict[Problem, Classifier]:
    """Fit on one cached copy of the training sets. Margin problems stop together, logistic ones independently."""
    training_sets = list(
        dict.fromkeys(problem.data for problem in (*margin_problems, *logistic))
    )
    n_classes = len(training_sets[0].class_sizes)
    labels = np.arange(1 if n_classes == 2 else 0, n_classes)
    shape = (len(labels), max(data.width for data in training_sets) + 1)
    solvers = {
        problem: _minimize_squared_loss(problem, shape, budget)
        for problem in margin_problems
    }
    solvers |= {problem: solve_softmax(problem, shape, budget) for problem in logistic}
    pending = {problem: next(solver) for problem, solver in solvers.items()}
    models = {}
    is_first_pass = True

    def advance_solvers(sums_by_problem: dict[Problem, np.ndarray | None]) -> None:
        for problem, sums in sums_by_problem.items():
            try:
                pending[problem] = solvers[problem].send(sums)
            except StopIteration as stop:
                models[problem] = stop.value
                del pending[problem]

    columns = {
        "slots": lambda _, slots, values: slots,
        "values": lambda _, slots, values: values,
    }
    with cached_entries(training_sets, **columns) as rows:
        while pending:
            advance_solvers(
                _aggregate_gradients(
                    rows,
                    training_sets,
                    {problem: weights for problem, (weights, _) in pending.items()},
                    labels,
                    is_first_pass,
                )
            )
            running, is_first_pass = [
                problem for problem in margin_problems if problem in pending
            ], False
            if all(pending[problem][1] for problem in running):
                advance_solvers(dict.fromkeys(running))
    return models


def _aggregate_gradients(
    rows: DataFrame,
    training_sets: Sequence[TrainingSet],
    weights: dict[Problem, np.ndarray],
    labels: np.ndarray,
    measure: bool,
) -> dict[Problem, np.ndarray]:
    """Aggregate `_compute_gradient_sums` per problem. Tasks only read the broadcasts for training sets they process."""
    problems_by_set: dict[int, list[Problem]] = {}
    for problem in weights:
        problems_by_set.setdefault(training_sets.index(problem.data), []).append(
            problem
        )
    ordered_problems, inputs_by_set = [], {}
    for set_index, problems in problems_by_set.items():
        broadcast_weights = rows.sparkSession.sparkContext.broadcast(
            np.stack([weights[problem] for problem in problems])
        )
        hinge = np.array(
            [
                problem.hinge
                for problem in problems
                if isinstance(problem, MarginProblem)
            ],
            bool,
        )
        inputs_by_set[set_index] = (
            slice(len(ordered_problems), len(ordered_problems) + len(problems)),
            broadcast_weights,
            hinge,
        )
        ordered_problems += problems
    n_classes, n_slots = weights[ordered_problems[0]].shape
    shape = (len(ordered_problems), n_classes + 2 * measure, n_slots + 1)

    def accumulate_gradients(
        batches: Iterable[pa.RecordBatch], sums: np.ndarray
    ) -> None:
        for set_index, set_batches in group_batches_by_set(batches):
            if set_index in inputs_by_set:
                problem_slice, broadcast_weights, hinge = inputs_by_set[set_index]
                compute_sums = (
                    _compute_sparse_gradient_sums
                    if len(broadcast_weights.value) * n_classes <= _FEW_MARGINS
                    else _compute_gradient_sums
                )
                sums.reshape(shape)[problem_slice] += compute_sums(
                    set_batches, broadcast_weights.value, hinge, labels, measure
                )

    sums = sum_arrays(rows, accumulate_gradients, int(np.prod(shape))).reshape(shape)
    for _, broadcast_weights, _ in inputs_by_set.values():
        broadcast_weights.destroy()
    return dict(zip(ordered_problems, sums))


def _minimize_squared_loss(
    problem: MarginProblem, shape: tuple[int, int], budget: TrainingBudget
) -> Solver:
    """Run L-BFGS on half the sum of squared error and L2 penalty. With two classes, one margin negates the other."""
    weights = np.zeros(shape)
    penalties = np.append(np.full(shape[1] - 1, problem.penalty), 0)
    sums = yield weights, False
    feature_sums, sums_of_squares = sums[-2:, :-1]
    means = np.append(feature_sums[:-1] / feature_sums[-1], 0)
    hessian_diag = sums_of_squares - feature_sums * means + penalties

    def compute_objective(
        trial_weights: np.ndarray, sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each margin's regularized loss and gradient."""
        penalty_gradient = penalties * trial_weights
        class_sums = sums[: len(trial_weights)]
        return (
            class_sums[:, -1:] + _rowwise_dot(penalty_gradient, trial_weights)
        ) / 2, class_sums[:, :-1] + penalty_gradient

    def precondition(gradient: np.ndarray) -> np.ndarray:
        """Return the Newton step, assuming the centred features are uncorrelated."""
        step = (gradient - means * gradient[:, -1:]) / hessian_diag
        step[:, -1] -= np.einsum("cs,s->c", step, means)
        return step

    loss, gradient = compute_objective(weights, sums)
    history = deque(maxlen=_REMEMBERED_STEPS)
    step_size = np.ones_like(loss)
    scale = 1.0
    for _ in range(budget.max_iterations):
        direction, alphas = gradient.copy(), []
        for step, gradient_delta, rho in reversed(history):
            alphas.append(rho * _rowwise_dot(step, direction))
            direction -= alphas[-1] * gradient_delta
        direction = scale * precondition(direction)
        for step, gradient_delta, rho in history:
            direction += (
                alphas.pop() - rho * _rowwise_dot(gradient_delta, direction)
            ) * step

        step = -step_size * direction
        trial_weights = weights + step
        sums = (
            yield trial_weights,
            bool(history)
            and _rowwise_dot(direction, gradient).sum()
            <= budget.tolerance * loss.sum(),
        )
        if sums is None:
            break
        new_loss, new_gradient = compute_objective(trial_weights, sums)
        gradient_delta = new_gradient - gradient
        curvature = _rowwise_dot(step, gradient_delta)
        history.append(
            (step, gradient_delta, _safe_divide(1.0, curvature, otherwise=0))
        )
        scale = _safe_divide(
            curvature,
            _rowwise_dot(gradient_delta, precondition(gradient_delta)),
            otherwise=1,
        )
        # Backtrack: if a margin's loss increased, reject its step and halve its step size.
        accepted = new_loss <= loss
        weights += accepted * step
        loss, gradient = np.minimum(loss, new_loss), np.where(
            accepted, new_gradient, gradient
        )
        step_size = np.where(accepted, 1, step_size / 2)
    else:
        log.debug("A margin model used all its %d passes", budget.max_iterations)
    if len(weights) < len(problem.data.class_sizes):
        weights = np.vstack([-weights, weights])
    return LinearClassifier(
        weights[:, : problem.data.width].copy(), weights[:, -1].copy()
    )


def _rowwise_dot(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.einsum("cs,cs->c", one, other)[:, None]


def _safe_divide(
    numerator: np.ndarray | float, denominator: np.ndarray, otherwise: float
) -> np.ndarray:
    return np.divide(
        numerator,
        denominator,
        out=np.full_like(denominator, otherwise),
        where=denominator > 1e-100,
    )


def _sort_by_last_slots(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Sort rows by their last slots (the terms). This clusters them by topic, so each block has fewer active slots."""
    offsets, slots = unpack(rows["slots"], np.int32)
    if not len(slots):
        return rows
    return rows.take(
        np.lexsort(
            [slots.take(offsets[1:] - from_end, mode="clip") for from_end in (3, 2, 1)]
        )
    )


def _dense_blocks(
    batches: Iterable[pa.RecordBatch], n_slots: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of rows, yield its labels, its active slots and a dense matrix restricted to those slots."""
    slot_to_column = np.zeros(n_slots, np.intp)
    for rows in map(_sort_by_last_slots, batches):
        (offsets, slots), (_, values) = unpack(rows["slots"], np.int32), unpack(
            rows["values"], np.float64
        )
        labels = rows["label"].to_numpy()
        for start in range(0, len(rows), _BLOCK_ROWS):
            block_offsets = offsets[start : start + _BLOCK_ROWS + 1]
            block_slots = slots[block_offsets[0] : block_offsets[-1]].astype(np.intp)
            is_active = np.zeros(n_slots, bool)
            is_active[block_slots] = is_active[-1] = True
            (active_slots,) = is_active.nonzero()
            slot_to_column[active_slots] = np.arange(len(active_slots))
            block = np.zeros((len(block_offsets) - 1, len(active_slots)))
            flat_indices = (
                np.arange(0, block.size, len(active_slots)).repeat(
                    block_offsets[1:] - block_offsets[:-1]
                )
                + slot_to_column[block_slots]
            )
            block.ravel()[flat_indices], block[:, -1] = (
                values[block_offsets[0] : block_offsets[-1]],
                1,
            )
            yield labels[start : start + _BLOCK_ROWS], active_slots, block


def _compute_residuals(
    margins: np.ndarray, row_labels: np.ndarray, hinge: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Convert margins of shape (problem, class, row) to residuals in place, and return the loss per problem and class.

    Problems after the first `len(hinge)` are logistic; their total loss is stored under the first class.
    """
    losses = np.zeros(margins.shape[:2])
    residuals = margins[: len(hinge)]
    if len(hinge):
        targets = np.where(row_labels == labels[:, None], 1.0, -1.0)
        residuals -= targets
        if hinge.any():
            residuals *= targets
            np.minimum(
                residuals, np.where(hinge, 0, np.inf)[:, None, None], out=residuals
            )
            residuals *= targets
        losses[: len(hinge)] = np.einsum("pcr,pcr->pc", residuals, residuals)
    if len(hinge) < len(losses):
        losses[len(hinge) :, 0] = log_loss_residuals(margins[len(hinge) :], row_labels)
    return losses


def _compute_gradient_sums(
    batches: Iterable[pa.RecordBatch],
    weights: np.ndarray,
    hinge: np.ndarray,
    labels: np.ndarray,
    measure: bool,
) -> np.ndarray:
    """Return the gradient and loss per problem and class. If `measure`, append each slot's sum and sum of squares."""
    n_problems, n_classes, n_slots = weights.shape
    weights_by_slot = weights.reshape(-1, n_slots).T.copy()
    gradient = np.zeros_like(weights_by_slot)
    losses = np.zeros(weights_by_slot.shape[1])
    moments = np.zeros((2, n_slots + 1))
    for row_labels, active_slots, block in _dense_blocks(batches, n_slots):
        residuals = weights_by_slot.take(active_slots, axis=0).T @ block.T
        losses += _compute_residuals(
            residuals.reshape(n_problems, n_classes, -1), row_labels, hinge, labels
        ).ravel()
        gradient[active_slots] += block.T @ residuals.T
        if measure:
            moments[:, active_slots] += block.sum(axis=0), np.einsum(
                "rs,rs->s", block, block
            )

    sums = np.vstack([gradient, losses]).T.reshape(n_problems, n_classes, -1)
    return (
        np.concatenate([sums, np.tile(moments, (n_problems, 1, 1))], axis=1)
        if measure
        else sums
    )


def _compute_sparse_gradient_sums(
    batches: Iterable[pa.RecordBatch],
    weights: np.ndarray,
    hinge: np.ndarray,
    labels: np.ndarray,
    measure: bool,
) -> np.ndarray:
    """Return the same result as `_compute_gradient_sums`, computed one margin at a time from the sparse entries."""
    n_problems, n_classes, n_slots = weights.shape
    sums = np.zeros((n_problems, n_classes + 2 * measure, n_slots + 1))
    chunk_size = max(_SPARSE_ROWS, n_slots // 8)
    for rows in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        (offsets, slots), (_, values) = unpack(rows["slots"], np.int32), unpack(
            rows["values"], np.float64
        )
        slots, row_lengths = slots.astype(np.intp), np.diff(offsets)
        nonempty_rows = np.flatnonzero(row_lengths)
        residuals = weights[..., -1:].repeat(len(rows), axis=2)
        for index in np.ndindex(n_problems, n_classes):
            residuals[index][nonempty_rows] += np.add.reduceat(
                weights[index].take(slots) * values, offsets[nonempty_rows]
            )
        sums[:, :n_classes, -1] += _compute_residuals(
            residuals, rows["label"].to_numpy(), hinge, labels
        )
        sums[:, :n_classes, -2] += residuals.sum(axis=2)
        for index in np.ndindex(n_problems, n_classes):
            sums[index][:-2] += np.bincount(
                slots, residuals[index].repeat(row_lengths) * values, n_slots - 1
            )
        if measure:
            sums[:, -2:, :-2] += [
                np.bincount(slots, moment, n_slots - 1)
                for moment in (values, values * values)
            ]
            sums[:, -2:, -2] += len(rows)
    return sums
