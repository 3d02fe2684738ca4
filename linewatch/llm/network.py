"""A two-layer network with temperature scaling (Guo et al., "On Calibration of Modern Neural Networks", 2017)."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
TRAINING_STEPS = 800
BATCH_SIZE = 256
LEARNING_RATE = 0.02
WEIGHT_DECAY = 1e-4
CALIBRATION_FOLDS = 4
TEMPERATURES = np.geomspace(0.1, 10, 101)


@dataclass(frozen=True)
class Network:
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def activations(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(features @ self.hidden + self.hidden_bias, 0)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self.activations(features) @ self.output + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_calibrated(features: np.ndarray, labels: np.ndarray) -> Network:
    """Train a network on all rows and calibrate its temperature on out-of-fold logits."""
    folds = np.empty(len(labels), int)
    folds[np.argsort(labels, kind="stable")] = (
        np.arange(len(labels)) % CALIBRATION_FOLDS
    )
    oof_logits = np.zeros(len(labels))
    for fold in np.unique(folds):
        is_held_out = folds == fold
        oof_logits[is_held_out] = _fit(
            features[~is_held_out], labels[~is_held_out]
        ).logits(features[is_held_out])
    return replace(
        _fit(features, labels), temperature=fit_temperature(oof_logits, labels)
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss.

    Platt's label smoothing prevents overconfidence on small, separable samples.
    """
    n_positives = labels.sum()
    n_negatives = (1 - labels).sum()
    targets = np.where(
        labels == 1, (n_positives + 1) / (n_positives + 2), 1 / (n_negatives + 2)
    )
    scaled_logits = logits / TEMPERATURES[:, None]
    return float(
        TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def _fit(features: np.ndarray, labels: np.ndarray) -> Network:
    """Minimise log loss with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(0)
    weights = [
        rng.normal(0, features.shape[1] ** -0.5, (features.shape[1], HIDDEN_UNITS)),
        np.full(HIDDEN_UNITS, 0.1),
        rng.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS),
        np.zeros(1),
    ]
    network = Network(*weights)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(labels), size=BATCH_SIZE)
        inputs = features[batch_indices]
        activations = network.activations(inputs)
        output_grad = (
            _sigmoid(activations @ network.output + network.output_bias)
            - labels[batch_indices]
        ) / BATCH_SIZE
        hidden_grad = np.outer(output_grad, network.output) * (activations > 0)
        gradients = [
            inputs.T @ hidden_grad + WEIGHT_DECAY * network.hidden,
            hidden_grad.sum(axis=0),
            activations.T @ output_grad + WEIGHT_DECAY * network.output,
            output_grad.sum(),
        ]
        step_size = (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
