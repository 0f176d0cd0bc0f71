"""Numerical solvers for small count tables already aggregated by Spark."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from stencilmart.session import pickle_module_by_value

pickle_module_by_value(__name__)

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-12
_MIN_STEP_SIZE = 1e-10


def fit_logistic(
    features: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> list[float] | None:
    """Fit an L2-regularised logistic regression and return the intercept and weights.

    Row ``i`` represents ``trials[i]`` observations, of which ``successes[i]`` are positive.
    Minimises the total log loss plus half the sum of squared weights using Newton's method with
    step halving. Returns None unless both classes are present, since no minimum exists otherwise.
    """
    if not 0 < successes.sum() < trials.sum():
        return None
    design = np.column_stack([np.ones(len(trials)), features])
    penalty = np.array([0.0] + [1.0] * features.shape[1])

    def objective(coefficients: np.ndarray) -> float:
        z = design @ coefficients
        loss = successes @ np.logaddexp(0, -z) + (trials - successes) @ np.logaddexp(
            0, z
        )
        return loss + penalty @ coefficients**2 / 2

    beta = np.zeros(len(penalty))
    beta[0] = np.log(successes.sum() / (trials.sum() - successes.sum()))
    for _ in range(_MAX_ITERATIONS):
        probs = np.exp(-np.logaddexp(0, -design @ beta))
        gradient = design.T @ (trials * probs - successes) + penalty * beta
        hessian = (design.T * (trials * probs * (1 - probs))) @ design + np.diag(
            penalty
        )
        step = np.linalg.lstsq(hessian, gradient)[0]
        current_loss = objective(beta)
        if gradient @ step <= _TOLERANCE * current_loss:
            break
        step_size = 1.0
        while (
            step_size > _MIN_STEP_SIZE
            and objective(beta - step_size * step) > current_loss
        ):
            step_size /= 2
        beta -= step_size * step
    return beta.tolist()


def fit_isotonic(counts: Iterable[tuple[int, int]]) -> list[float]:
    """Fit non-decreasing rates to ordered ``(trials, successes)`` by weighted least squares.

    Uses the pool adjacent violators algorithm (PAVA).
    """
    pools: list[tuple[int, int, int]] = []
    for trials, successes in counts:
        size = 1
        while pools and pools[-1][1] * trials > successes * pools[-1][0]:
            prev_trials, prev_successes, prev_size = pools.pop()
            trials, successes, size = (
                trials + prev_trials,
                successes + prev_successes,
                size + prev_size,
            )
        pools.append((trials, successes, size))
    return [
        successes / trials for trials, successes, size in pools for _ in range(size)
    ]
