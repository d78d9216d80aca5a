"""Numerical utilities shared by the lightweight models."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def minimize_adam(
    weights: Weights, gradient_fn: Callable[[Weights], Weights], steps: int, rate: float
) -> Weights:
    """Run Adam (Kingma and Ba), decaying the learning rate linearly to zero over the second half of the steps."""
    weights = {name: values.copy() for name, values in weights.items()}
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1):
        step_size = (
            rate
            * min(1, 2 * (steps + 1 - step) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in gradient_fn(weights).items():
            first_moments[name] += 0.1 * (grad - first_moments[name])
            second_moments[name] += 0.01 * (grad * grad - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights
