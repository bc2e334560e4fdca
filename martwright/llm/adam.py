"""The Adam optimiser (Kingma and Ba, 2015) for a NumPy array."""

import numpy as np


class Adam:
    """Adam optimiser that updates `params` in place."""

    def __init__(self, params: np.ndarray):
        self._values = params
        self._mean = np.zeros_like(params)
        self._square = np.zeros_like(params)
        self._steps = 0

    def step(
        self,
        gradient: np.ndarray,
        learning_rate: float,
        l1_penalty: np.ndarray | None = None,
    ) -> None:
        """Take one gradient descent step, applying `l1_penalty` by soft thresholding if given."""
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_sizes = learning_rate / (
            np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-8
        )
        self._values -= step_sizes * self._mean / (1 - 0.9**self._steps)
        if l1_penalty is not None:
            step_sizes *= l1_penalty
            self._values -= np.clip(self._values, -step_sizes, step_sizes)
