"""Shared utilities for the NumPy models: bounded sampling, softmax and the Adam optimizer."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Weights = dict[str, np.ndarray]

_HASH_RANGE = 2**48


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows, selected and ordered by a hash of ``key``.

    All rows are returned if there are no more than ``max_rows``.
    """
    uniform_hash = F.pmod(F.xxhash64(key), F.lit(_HASH_RANGE)) / _HASH_RANGE
    fraction = (2 * max_rows + 32) / max(1, df.count())
    return (
        df.filter(uniform_hash < fraction)
        .orderBy(uniform_hash, *df.columns)
        .limit(max_rows)
    )


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    """Compute the numerically stable softmax of ``logits`` along ``axis``."""
    probs = logits - logits.max(axis, keepdims=True)
    np.exp(probs, out=probs)
    probs *= 1 / probs.sum(axis, keepdims=True)
    return probs


def scatter_add(indices: np.ndarray, values: np.ndarray, num_rows: int) -> np.ndarray:
    """Sum ``values`` into an array of ``num_rows`` rows, at the rows given by ``indices``."""
    sums = np.zeros((num_rows, *values.shape[1:]), values.dtype)
    target, updates = sums, np.ascontiguousarray(values)
    if values.ndim == 2 and values.shape[1] % 2 == 0:
        # View as complex so that each addition handles two adjacent columns.
        target, updates = (
            array.view(np.result_type(array, np.complex64))
            for array in (target, updates)
        )
    flat_indices = np.arange(target.size).reshape(target.shape).take(indices, axis=0)
    np.add.at(target.reshape(-1), flat_indices.ravel(), updates.ravel())
    return sums


def sum_outer_products(inputs: np.ndarray, grad_outputs: np.ndarray) -> np.ndarray:
    """Compute the weight gradient of a linear layer, summed over the first two axes."""
    return inputs.reshape(-1, inputs.shape[2]).T @ grad_outputs.reshape(
        -1, grad_outputs.shape[2]
    )


class Adam:
    """Adam optimizer: gradient descent with first and second moment estimates (Kingma and Ba, 2015)."""

    def __init__(self, weights: Weights) -> None:
        self.weights = {name: value.copy() for name, value in weights.items()}
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self.steps = 0

    def step(self, gradients: Weights, rate: float) -> None:
        """Update ``weights`` in place from the loss gradients, with learning rate ``rate``."""
        self.steps += 1
        rate *= (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self.weights[name] -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def fit(
    weights: Weights, grad_fn: Callable[[Weights], Weights], steps: int, rate: float
) -> Weights:
    """Return the weights after ``steps`` Adam updates, decaying ``rate`` linearly towards 0."""
    optimizer = Adam(weights)
    for step in range(steps):
        optimizer.step(grad_fn(optimizer.weights), rate * (1 - step / steps))
    return optimizer.weights
