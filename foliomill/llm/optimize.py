"""Minimise a smooth convex loss in few evaluations, since each one may run a Spark job."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 20
_MIN_STEP_SIZE = 1e-9


def minimise(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    size: int,
    tolerance: float,
) -> np.ndarray:
    """Run L-BFGS (Nocedal, 1980) from zero until the gradient norm is at most ``tolerance``."""
    point = np.zeros(size)
    loss, gradient = loss_and_gradient(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    while np.linalg.norm(gradient) > tolerance:
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := loss_and_gradient(point + step))[0] > loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
            if np.linalg.norm(step) < _MIN_STEP_SIZE:
                return point
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        point, (loss, gradient) = point + step, trial
    return point


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    result, alphas = vector.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_diff @ result / (step @ grad_diff)) * step
    return result
