"""One long short-term memory layer (Hochreiter and Schmidhuber 1997) with a linear output, in a task.

A step's input is sparse: some ``slots`` with their ``values``, and one more one-hot input that is
the same at every step of a sequence. The caller looks up that one's weights and passes them as ``own``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Lstm(NamedTuple):
    """The numbers of slots and of ``units``. The weights are a vector that the caller keeps."""

    width: int
    units: int

    def initial(self, seed: int) -> np.ndarray:
        """Small random weights, and gates that begin by remembering."""
        size = (self.width + self.units + 1) * 4 * self.units + self.units + 1
        weights = np.random.default_rng(seed).uniform(-1, 1, size) / np.sqrt(self.units)
        _, _, biases, output = self._parts(weights)
        biases[:], output[-1] = np.repeat([0, 1, 0, 0], self.units), 0
        return weights

    def predict(
        self,
        weights: np.ndarray,
        slots: np.ndarray,
        values: np.ndarray,
        own: np.ndarray,
    ) -> np.ndarray:
        """The output after the last step. ``slots`` and ``values`` are by sequence, step and entry."""
        *_, (*_, hidden) = self._steps(weights, slots, values, own)
        output = self._parts(weights)[-1]
        return hidden @ output[:-1] + output[-1]

    def gradients(
        self,
        weights: np.ndarray,
        slots: np.ndarray,
        values: np.ndarray,
        own: np.ndarray,
        labels: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Of the mean squared error, for the weights and for each sequence's ``own``."""
        _, recurrent, _, output = self._parts(weights)
        steps = list(self._steps(weights, slots, values, own))
        gradient = np.zeros_like(weights)
        of_kernel, of_recurrent, of_biases, of_output = self._parts(gradient)
        last = steps[-1][-1]
        error = 2 * (last @ output[:-1] + output[-1] - labels) / len(labels)
        of_output[:] = *(error @ last), error.sum()
        of_hidden = np.outer(error, output[:-1])
        of_memory = 0
        of_own = 0
        for inputs, hidden, memory, gates, offered, shown, _ in reversed(steps):
            admit, retain, reveal = np.split(gates, 3, axis=1)
            of_memory = of_memory + of_hidden * reveal * (1 - shown**2)
            of_gates = np.hstack(
                [of_memory * offered, of_memory * memory, of_hidden * shown]
            )
            of_sums = np.hstack(
                [of_gates * gates * (1 - gates), of_memory * admit * (1 - offered**2)]
            )
            of_kernel += inputs.T @ of_sums
            of_recurrent += hidden.T @ of_sums
            of_hidden = of_sums @ recurrent.T
            of_memory = of_memory * retain
            of_own = of_own + of_sums
        of_biases[:] = of_own.sum(axis=0)
        return gradient, of_own

    def _steps(
        self,
        weights: np.ndarray,
        slots: np.ndarray,
        values: np.ndarray,
        own: np.ndarray,
    ) -> Iterator:
        """Each step's inputs, the state before it, its gates and activations, and the hidden state after."""
        kernel, recurrent, biases, _ = self._parts(weights)
        hidden = memory = np.zeros((len(own), self.units), weights.dtype)
        for step in range(slots.shape[1]):
            inputs = np.zeros((len(own), self.width), weights.dtype)
            np.put_along_axis(inputs, slots[:, step], values[:, step], axis=1)
            sums = inputs @ kernel + hidden @ recurrent + biases + own
            gates = (1 + np.tanh(sums[:, : -self.units] / 2)) / 2
            offered = np.tanh(sums[:, -self.units :])
            admit, retain, reveal = np.split(gates, 3, axis=1)
            before = hidden, memory
            memory = retain * memory + admit * offered
            shown = np.tanh(memory)
            hidden = reveal * shown
            yield inputs, *before, gates, offered, shown, hidden

    def _parts(self, weights: np.ndarray) -> tuple[np.ndarray, ...]:
        """Views of the input and recurrent weights, the biases, and the output's weights with its bias."""
        layer = weights[: -self.units - 1].reshape(-1, 4 * self.units)
        return (
            layer[: self.width],
            layer[self.width : -1],
            layer[-1],
            weights[-self.units - 1 :],
        )
