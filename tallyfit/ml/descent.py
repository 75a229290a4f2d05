"""Full-batch gradient descent: ``w -= rate * mean(z (z·w - y))`` with ``z = (1, x)``.

The first weight is always the intercept. No feature scaling, regularisation or momentum is applied.
"""

import math
from collections.abc import Callable
from typing import NamedTuple, Protocol

import numpy as np

from tallyfit.errors import DivergedError

Gradient = Callable[[np.ndarray], np.ndarray]


class Schedule(NamedTuple):
    """The number of steps and the learning rate applied to the mean gradient."""

    n_steps: int
    rate: float

    @classmethod
    def of_iters(cls, iters: int, lr: float) -> "Schedule":
        """Build the estimator's schedule: iterations 0 to ``iters`` inclusive, on half the mean squared error."""
        return cls(_validate_schedule_args(iters, lr) + 1, lr)

    @classmethod
    def of_epochs(cls, epochs: int, lr: float) -> "Schedule":
        """Build the cross-validation schedule: ``epochs`` steps on the full MSE, which doubles the gradient."""
        return cls(_validate_schedule_args(epochs, lr), 2 * lr)


def _validate_schedule_args(n_steps: int, lr: float) -> int:
    if n_steps < 0 or not 0 < lr < math.inf:
        raise ValueError(
            f"need at least 0 steps and a positive learning rate, not {n_steps} and {lr}"
        )
    return n_steps


class Objective(Protocol):
    """Interface for evaluating the mean gradient over the training data at any weights."""

    @property
    def width(self) -> int:
        """The number of features."""

    @property
    def n_rows(self) -> int:
        """The number of training rows."""

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        """Return the mean gradient at ``weights``."""

    def mean_squares(self) -> np.ndarray:
        """Return the element-wise mean of ``z²``."""


class DescentResult(NamedTuple):
    """The final weights, step count and convergence status of a gradient descent run."""

    weights: np.ndarray
    n_steps: int
    converged: bool


def run_gradient_descent(
    objective: Objective,
    schedule: Schedule,
    initial_weights: np.ndarray | None = None,
    tolerance: float | None = None,
) -> DescentResult:
    """Run gradient descent for the given schedule, starting from ``initial_weights`` (zeros by default).

    If ``tolerance`` is set, stop early after the first step in which no weight changes by more than that. Raises
    ``DivergedError`` as soon as a weight is not finite.
    """
    weights = (
        np.zeros(objective.width + 1)
        if initial_weights is None
        else np.asarray(initial_weights, dtype=float)
    )
    return run_descent_steps(objective.gradient, schedule, weights, tolerance)


def run_descent_steps(
    gradient: Gradient,
    schedule: Schedule,
    weights: np.ndarray,
    tolerance: float | None = None,
) -> DescentResult:
    """Run the update loop of ``run_gradient_descent`` on weights of any shape, such as one row per model."""
    for step in range(1, schedule.n_steps + 1):
        with np.errstate(over="ignore", invalid="ignore"):
            prev_weights, weights = weights, weights - schedule.rate * gradient(weights)
            max_delta = np.abs(weights - prev_weights).max()
        if not np.isfinite(weights).all():
            raise DivergedError(
                f"weights are not finite after step {step}; lower the learning rate or scale the features"
            )
        if tolerance is not None and max_delta <= tolerance:
            return DescentResult(weights, step, True)
    return DescentResult(weights, schedule.n_steps, False)


def run_vectorized_descent(products: np.ndarray, schedule: Schedule) -> np.ndarray:
    """Run gradient descent on a stack of ``CrossProducts`` matrices at once. Diverged models yield non-finite rows."""
    means = products / products[:, :1, :1]
    mean_zz = means[:, :-1, :-1]
    mean_zy = means[:, :-1, -1]
    weights = np.zeros_like(mean_zy)
    with np.errstate(over="ignore", invalid="ignore"):
        for _ in range(schedule.n_steps):
            weights -= schedule.rate * (
                np.einsum("nij,nj->ni", mean_zz, weights) - mean_zy
            )
    return weights
