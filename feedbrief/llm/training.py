"""Shared training utilities for the small NumPy models."""

from collections.abc import Mapping

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the named parameter arrays in place."""

    def __init__(self, parameters: Mapping[str, np.ndarray]):
        self._parameters = parameters
        self._means = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._squares = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._steps = 0

    def step(self, gradients: Mapping[str, np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient * gradient - self._squares[name])
            denominator = np.sqrt(self._squares[name] / (1 - 0.99**self._steps)) + 1e-6
            self._parameters[name] -= (
                learning_rate * self._means[name] / (1 - 0.9**self._steps) / denominator
            )
