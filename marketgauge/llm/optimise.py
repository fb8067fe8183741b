"""L-BFGS optimisation for fitting small models on a bounded sample."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

LBFGS_HISTORY_SIZE = 10
SUFFICIENT_DECREASE, SHORTEST_STEP = 1e-4, 1e-10


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int = 200,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimise a strictly convex function using L-BFGS (Liu and Nocedal, 1989).

    ``objective`` returns the value and gradient. Stops once the relative improvement is at most ``tolerance``.
    """
    x, (value, gradient), history = x0, objective(x0), deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        direction = _lbfgs_direction(gradient, history)
        step_size = 1.0
        armijo_slope = SUFFICIENT_DECREASE * (gradient @ direction)
        while (trial := objective(x + step_size * direction))[
            0
        ] > value + step_size * armijo_slope:
            if (step_size := step_size / 2) < SHORTEST_STEP:
                return x
        x = x + step_size * direction
        improvement = value - trial[0]
        history.append((step_size * direction, trial[1] - gradient))
        value, gradient = trial
        if improvement <= tolerance * abs(value):
            break
    return x


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the descent direction by two-loop recursion over recent steps ``s`` and gradient differences ``y``."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = -gradient, []
    for s, y in reversed(history):
        alphas.append(s @ direction / (s @ y))
        direction = direction - alphas[-1] * y
    s, y = history[-1]
    direction = direction * (s @ y) / (y @ y)
    for (s, y), alpha in zip(history, reversed(alphas)):
        direction = direction + s * (alpha - y @ direction / (s @ y))
    return direction
