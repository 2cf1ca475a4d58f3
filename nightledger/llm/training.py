"""Gradient descent for the small NumPy models."""

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """In-place Adam optimizer with the default hyperparameters of Kingma and Ba, "Adam" (2015)."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._mean = {name: np.zeros_like(value) for name, value in weights.items()}
        self._square = {name: np.zeros_like(value) for name, value in weights.items()}

    def descend(self, gradients: Weights, rate: float) -> None:
        self._steps += 1
        rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment = self._mean[name]
            second_moment = self._square[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            self._weights[name] -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)
