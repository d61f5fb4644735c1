"""Shared utilities for the small classifiers: softmax, temperature scaling and Adam."""

from collections.abc import Callable, Sequence

import numpy as np

_TEMPERATURES = np.geomspace(1, 100, 60)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature (at least 1) that maximises the likelihood of held-out labels."""

    def negative_log_likelihood(temperature: float) -> float:
        label_probs = softmax(logits / temperature)[np.arange(len(labels)), labels]
        return -np.log(label_probs + 1e-6).sum()

    return float(min(_TEMPERATURES, key=negative_log_likelihood))


def descend(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[np.ndarray], Sequence[np.ndarray]],
    batches: np.ndarray,
    rate: float,
) -> None:
    """Update parameters in place with Adam, one step per row of example indices in ``batches``."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step, batch in enumerate(batches, start=1):
        lr_decay = 1 - (step - 1) / len(batches)
        step_size = rate * lr_decay * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        for param, grad, m, v in zip(
            parameters, gradient_fn(batch), first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad * grad - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
