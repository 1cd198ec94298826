"""A dense neural network with ReLU activations, trained with cross-entropy loss.

MLlib's multilayer perceptron does not support row weights and would scan the full table in every epoch.
This implementation trains on the deduplicated, weighted examples, summing the exact full-batch gradient
across partitions in each epoch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulab.models.training import (
    WeightedExamples,
    apply_matrix_function,
    iter_row_blocks,
    sum_over_partitions,
)

# Adam's learning rate and its first and second moment decay rates (Kingma and Ba 2015).
_RATE, _MOMENTUM, _SCALE_MEMORY = 0.01, 0.8, 0.99


@dataclass(frozen=True)
class Network:
    """A network's layer widths, feature scaling statistics, and flat vector of weights and biases."""

    inputs: tuple[str, ...]
    widths: tuple[int, ...]
    means: np.ndarray
    deviations: np.ndarray
    parameters: np.ndarray

    def probability(self) -> Column:
        """Return the probability of label 1."""
        logits = apply_matrix_function(
            lambda rows: self._activations(rows)[-1][:, 0], self.inputs
        )
        return 1 / (1 + F.exp(-logits))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and 0/1 ``prediction`` columns."""
        scored_df = df.withColumn("probability", self.probability())
        return scored_df.withColumn("prediction", F.expr("int(probability > 0.5D)"))

    def loss_and_gradient(self, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        """Return the total weighted cross-entropy followed by its gradient, as one vector."""
        return sum(map(self._backpropagate, iter_row_blocks(batches)))

    def _layers(self) -> list[np.ndarray]:
        """Return each layer's weight matrix, with the biases as the last row."""
        shapes = [(fan_in + 1, fan_out) for fan_in, fan_out in pairwise(self.widths)]
        chunks = np.split(self.parameters, np.cumsum(np.prod(shapes, axis=1))[:-1])
        return [chunk.reshape(shape) for chunk, shape in zip(chunks, shapes)]

    def _activations(self, rows: np.ndarray) -> list[np.ndarray]:
        *hidden_layers, output_layer = self._layers()
        activations = [(rows - self.means) / self.deviations]
        for layer in hidden_layers:
            activations.append(np.maximum(activations[-1] @ layer[:-1] + layer[-1], 0))
        return [*activations, activations[-1] @ output_layer[:-1] + output_layer[-1]]

    def _backpropagate(self, rows: np.ndarray) -> np.ndarray:
        label, weight = rows[:, -2:-1], rows[:, -1:]
        *activations, logits = self._activations(rows[:, :-2])
        log_normaliser = np.logaddexp(0, logits)
        error = weight * (np.exp(logits - log_normaliser) - label)
        gradients = []
        for layer, activation in zip(reversed(self._layers()), reversed(activations)):
            gradients.insert(
                0, np.vstack([activation.T @ error, error.sum(axis=0)]).ravel()
            )
            error = (error @ layer[:-1].T) * (activation > 0)
        return np.concatenate(
            [[np.sum(weight * (log_normaliser - label * logits))], *gradients]
        )


def fit_network(
    examples: WeightedExamples,
    hidden: Sequence[int] = (64, 64),
    max_epochs: int = 150,
    seed: int = 1234,
    patience: int | None = None,
    min_progress: float = 0.005,
) -> Network:
    """Train on standardised features and return the network from the epoch with the lowest loss.

    Setting ``patience`` enables early stopping: training ends once the loss has improved by less than
    the fraction ``min_progress`` over that many epochs. Otherwise all ``max_epochs`` are run.
    """
    widths = (len(examples.inputs), *hidden, 1)
    means, variances = examples.means_and_variances()
    std_devs = np.sqrt(np.where(variances > 0, variances, 1))
    network = Network(
        examples.inputs, widths, means, std_devs, _init_weights(widths, seed)
    )
    best_network, best_losses = network, [np.inf]
    first_moment = second_moment = 0.0
    for epoch in range(1, max_epochs + 1):
        loss, gradient = np.split(
            sum_over_partitions(examples.rows, network.loss_and_gradient), [1]
        )
        if loss[0] < best_losses[-1]:
            best_network = network
        best_losses.append(min(loss[0], best_losses[-1]))
        if (
            patience
            and best_losses[-1]
            > (1 - min_progress) * best_losses[max(epoch - patience, 0)]
        ):
            break
        first_moment = (
            _MOMENTUM * first_moment + (1 - _MOMENTUM) * gradient / examples.n
        )
        second_moment = (
            _SCALE_MEMORY * second_moment
            + (1 - _SCALE_MEMORY) * (gradient / examples.n) ** 2
        )
        gradient_rms = np.sqrt(second_moment / (1 - _SCALE_MEMORY**epoch)) + 1e-8
        step = _RATE * first_moment / (1 - _MOMENTUM**epoch) / gradient_rms
        network = replace(network, parameters=network.parameters - step)
    return best_network


def _init_weights(widths: Sequence[int], seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return np.concatenate(
        [
            rng.uniform(-1, 1, (fan_in + 1) * fan_out) / np.sqrt(fan_in)
            for fan_in, fan_out in pairwise(widths)
        ]
    )
