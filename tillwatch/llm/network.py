"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from typing import NamedTuple

import numpy as np

_CLIP = 8.0
_STEPS = 1500
_BATCH_ROWS = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.25, 8.0, 101)


class Network(NamedTuple):
    """Parameters for feature standardization, a hidden ReLU layer, a linear output layer and temperature scaling."""

    center: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def standardized(self, features: np.ndarray) -> np.ndarray:
        """Standardize and clip the features for input to the hidden layer."""
        return np.clip((features - self.center) / self.spread, -_CLIP, _CLIP)

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logits."""
        hidden = np.maximum(
            self.standardized(features) @ self.hidden_weights + self.hidden_bias, 0
        )
        return hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.logits(features) / self.temperature)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden_units: int, seed: int
) -> Network:
    """Train the layers on 80% of the rows and fit the temperature on the held-out 20%.

    If either class is missing, the network predicts the smoothed positive rate for every row (0.5 for empty input).
    """
    n_features = features.shape[1]
    rng = np.random.default_rng(seed)
    network = Network(
        center=np.zeros(n_features),
        spread=np.ones(n_features),
        hidden_weights=rng.normal(
            0, np.sqrt(1 / n_features), (n_features, hidden_units)
        ),
        hidden_bias=np.zeros(hidden_units),
        output_weights=np.zeros(hidden_units),
        output_bias=np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)]),
    )
    if len(np.unique(labels)) < 2:
        return network
    network = network._replace(center=features.mean(0), spread=features.std(0) + 1e-6)
    is_holdout = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
    _train_with_adam(
        network, network.standardized(features[~is_holdout]), labels[~is_holdout], rng
    )
    return network._replace(
        temperature=fit_temperature(
            network.logits(features[is_holdout]), labels[is_holdout]
        )
    )


def _train_with_adam(
    network: Network, inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> None:
    """Minimize log loss with Adam on random mini-batches, updating the weights and biases in place."""
    parameters = (
        network.hidden_weights,
        network.hidden_bias,
        network.output_weights,
        network.output_bias,
    )
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        indices = rng.integers(len(labels), size=_BATCH_ROWS)
        hidden = np.maximum(
            inputs[indices] @ network.hidden_weights + network.hidden_bias, 0
        )
        error = (
            _sigmoid(hidden @ network.output_weights + network.output_bias)
            - labels[indices]
        ) / _BATCH_ROWS
        hidden_error = np.outer(error, network.output_weights) * (hidden > 0)
        gradients = (
            inputs[indices].T @ hidden_error,
            hidden_error.sum(0),
            hidden.T @ error,
            error.sum(),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for parameter, gradient, m, v in zip(
            parameters, gradients, first_moments, second_moments, strict=True
        ):
            gradient = gradient + _WEIGHT_DECAY * parameter
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the candidate temperature that minimizes log loss, or 1 for empty input.

    Labels are smoothed as in Platt scaling to avoid overconfidence on a small, separable sample.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    losses = [
        np.mean(np.logaddexp(0, logits / t) - targets * logits / t)
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])
