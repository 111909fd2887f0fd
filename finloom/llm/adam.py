"""The Adam optimizer (Kingma and Ba, 2015)."""

import math

import numpy as np

BETA1 = 0.9
BETA2 = 0.99
# Added to every gradient, so that the moments of zero-gradient weights never decay into slow subnormal floats.
EPSILON = 1e-15


class Adam:
    """Adam optimizer that updates a flat weight vector in place."""

    def __init__(self, weights: np.ndarray, epsilon: float = 1e-6):
        self._weights = weights
        self._epsilon = epsilon
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        gradient = gradient + EPSILON
        self._steps += 1
        self._mean += (1 - BETA1) * (gradient - self._mean)
        self._square += (1 - BETA2) * (gradient * gradient - self._square)
        step_size = (
            learning_rate * math.sqrt(1 - BETA2**self._steps) / (1 - BETA1**self._steps)
        )
        self._weights -= (
            step_size * self._mean / (np.sqrt(self._square) + self._epsilon)
        )
