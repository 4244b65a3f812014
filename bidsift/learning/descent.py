"""Generator-based L-BFGS (Nocedal and Wright, 2006) and its L1 variant, OWL-QN (Andrew and Gao, 2007).

An optimiser yields whenever it needs to evaluate the objective, so many fits can share one pass over the data.
Step sizes and stopping criteria follow MLlib, so results match MLlib's even if the budget stops a fit early.
"""

import math
from collections import deque
from collections.abc import Callable, Generator, Sequence
from typing import NamedTuple

import numpy as np

from bidsift.learning.training_set import TrainingBudget

_LBFGS_HISTORY_SIZE = 10
_LOSS_HISTORY_SIZE = 20
_MAX_BRACKET_ITERATIONS = 10
_MAX_BACKTRACKING_ITERATIONS = 20
# Wolfe condition constants: sufficient decrease (c1) and curvature (c2).
_DECREASE, _FLATNESS = 1e-4, 0.9
_MIN_STEP_SIZE = 1e-10
_GRADIENT_TOLERANCE = 1e-8


class OptimizerState(NamedTuple):
    """Coefficients with their smooth `loss` and `gradient`. `value` and `ascent` are the L1-penalised equivalents."""

    coefficients: np.ndarray
    loss: float
    gradient: np.ndarray
    value: float
    ascent: np.ndarray


class _LineSearchPoint(NamedTuple):
    length: float
    value: float
    slope: float


ObjectiveFunction = Callable[[np.ndarray], Generator[object, object, OptimizerState]]


def dot(a: np.ndarray, b: np.ndarray) -> float:
    """Return the Frobenius inner product of two matrices without starting BLAS threads."""
    return np.einsum("cs,cs->", a, b)


def minimize_lbfgs(
    evaluate: ObjectiveFunction,
    start: OptimizerState,
    has_l1: bool,
    budget: TrainingBudget,
) -> Generator[object, object, np.ndarray]:
    """Minimise the objective and return the coefficients. A failed line search is retried once with an empty history."""
    line_search = _orthant_line_search if has_l1 else _wolfe_line_search
    state = start
    n_iterations = 0
    has_failed = False
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    objective_history = deque([math.inf], _LOSS_HISTORY_SIZE)
    while (
        n_iterations < budget.max_iterations
        and abs(state.value - max(objective_history))
        > budget.tolerance * abs(start.value)
        and _norm(state.ascent)
        > max(budget.tolerance * abs(state.value), _GRADIENT_TOLERANCE)
    ):
        next_state = None
        if all(curvature > 0 for *_, curvature in history):
            next_state = yield from line_search(
                evaluate,
                state,
                _search_direction(state.ascent, history),
                not n_iterations,
            )
        if next_state:
            step = next_state.coefficients - state.coefficients
            gradient_delta = next_state.gradient - state.gradient
            history.append((step, gradient_delta, dot(step, gradient_delta)))
            objective_history.append(next_state.value)
            state = next_state
            n_iterations = n_iterations + 1
            has_failed = False
        elif has_failed:
            break
        else:
            history.clear()
            has_failed = True
    return state.coefficients


def _norm(matrix: np.ndarray) -> float:
    return np.sqrt(dot(matrix, matrix))


def _search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray, float]]
) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(dot(step, direction) / curvature)
        direction -= alphas[-1] * gradient_delta
    if history:
        _, gradient_delta, curvature = history[-1]
        direction *= curvature / dot(gradient_delta, gradient_delta)
    for step, gradient_delta, curvature in history:
        direction += (alphas.pop() - dot(gradient_delta, direction) / curvature) * step
    return direction


def _wolfe_line_search(
    evaluate: ObjectiveFunction,
    start: OptimizerState,
    direction: np.ndarray,
    is_first: bool,
) -> Generator[object, object, OptimizerState | None]:
    """Increase the step size to bracket a minimum, then zoom in until the strong Wolfe conditions hold."""
    slope = dot(start.gradient, direction)
    step_size = 1 / _norm(direction) if is_first else 1.0
    low = _LineSearchPoint(0.0, start.value, slope)
    high = None
    attempts_left = _MAX_BRACKET_ITERATIONS
    while attempts_left and slope <= 0:
        state = yield from evaluate(start.coefficients + step_size * direction)
        trial = _LineSearchPoint(step_size, state.value, dot(state.gradient, direction))
        was_unbracketed = high is None
        no_improvement = trial.value >= low.value and (
            low.length or not was_unbracketed
        )
        if trial.value > start.value + _DECREASE * step_size * slope or no_improvement:
            high = trial
        elif abs(trial.slope) <= _FLATNESS * abs(slope):
            return (
                state if step_size * _norm(start.gradient) >= _MIN_STEP_SIZE else None
            )
        else:
            is_past_minimum = (
                trial.slope * (1 if was_unbracketed else high.length - low.length) >= 0
            )
            low, high = trial, low if is_past_minimum else high
        attempts_left = (
            _MAX_BRACKET_ITERATIONS if was_unbracketed and high else attempts_left - 1
        )
        step_size = _cubic_minimum(*sorted([low, high])) if high else 1.5 * step_size
    return None


def _cubic_minimum(left: _LineSearchPoint, right: _LineSearchPoint) -> float:
    """Return the minimiser of the cubic interpolating two points, clamped to the middle 80% of the interval."""
    width = right.length - left.length
    d1 = left.slope + right.slope - 3 * (right.value - left.value) / width
    d2 = math.sqrt(max(d1 * d1 - left.slope * right.slope, 0))
    fraction = 1 - (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2 or 1)
    return left.length + width * min(max(fraction, 0.1), 0.9)


def _orthant_line_search(
    evaluate: ObjectiveFunction,
    start: OptimizerState,
    direction: np.ndarray,
    is_first: bool,
) -> Generator[object, object, OptimizerState | None]:
    """Shrink or grow the step size, projecting each step onto the current orthant so no coefficient changes sign."""
    direction = direction * (direction * start.ascent < 0)
    orthant = np.sign(
        np.where(start.coefficients != 0, start.coefficients, -start.ascent)
    )
    slope = dot(start.ascent, direction)
    step_size, shrink_factor = (
        (0.5 / _norm(start.gradient), 0.1) if is_first else (1.0, 0.5)
    )
    for attempt in range(_MAX_BACKTRACKING_ITERATIONS):
        trial_coefficients = start.coefficients + step_size * direction
        state = yield from evaluate(
            trial_coefficients * (trial_coefficients * orthant > 0)
        )
        value = state.value if attempt else start.loss
        trial_slope = dot(state.ascent, direction)
        if (
            value > start.value + _DECREASE * step_size * slope
            or trial_slope > -_FLATNESS * slope
        ):
            step_size *= shrink_factor
        elif trial_slope < _FLATNESS * slope:
            step_size *= 2.1
        else:
            break
        if not _MIN_STEP_SIZE <= step_size <= 1 / _MIN_STEP_SIZE:
            return None
    return state
