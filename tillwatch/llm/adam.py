"""Adam optimiser (Kingma and Ba, 2015) for small models trained in NumPy."""

from collections.abc import Callable, Sequence

import numpy as np


def minimise(
    params: Sequence[np.ndarray],
    grad_fn: Callable[[], Sequence[np.ndarray]],
    num_steps: int,
    learning_rate: float,
) -> None:
    """Update `params` in place with gradients from `grad_fn`, decaying the learning rate linearly to zero."""
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / num_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, exp_avg, exp_avg_sq in zip(
            params, grad_fn(), exp_avgs, exp_avg_sqs, strict=True
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad * grad - exp_avg_sq)
            param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
