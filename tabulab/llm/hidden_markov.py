"""A hidden Markov model over integer symbols, trained with Baum-Welch (Rabiner 1989).

Each task runs the scaled forward-backward algorithm on its partition, vectorised over each block of
sequences. Spark aggregates the expected counts across tasks, and only the totals are collected.

Long sequences are split into short segments that are processed together. Per-segment matrix products
first propagate both recursions to the segment boundaries, so results match a single sequential pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tabulab.llm.arrays import (
    offsets_from_counts,
    concat_ranges,
    to_byte_buffer,
    segment_sums,
    slices_by_size,
)
from tabulab.llm.tasks import broadcast_factory

SYMBOL_DTYPE = np.dtype("<u2")

_BLOCK_SYMBOLS = 2**19
_SEGMENT_LENGTH = 512
# A high initial value makes states specialise in long spans of text, such as a language or a style.
_INITIAL_SELF_TRANSITION_PROB = 0.99


class _SegmentBoundaries(NamedTuple):
    """Boundary conditions for each segment.

    ``is_first`` and ``goes_on`` flag whether it starts its sequence and whether another segment follows.
    ``entering`` is the distribution of its first state given the preceding symbols. ``beyond`` is
    proportional to the likelihood of the remaining symbols given the next segment's first state.
    """

    is_first: np.ndarray
    goes_on: np.ndarray
    entering: np.ndarray
    beyond: np.ndarray


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM parameters: ``start[state]``, ``transition[state, next state]`` and ``emission[symbol, state]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def fit(
        cls,
        sequences: DataFrame,
        background: np.ndarray,
        states: int,
        passes: int,
        seed: int = 0,
    ) -> HiddenMarkovModel:
        """Run ``passes`` Baum-Welch iterations over the binary ``symbols`` column of a staged DataFrame.

        ``background`` assigns each symbol a positive probability, and is used to initialise and
        smooth the emission probabilities.
        """
        noise = np.random.default_rng(seed).lognormal(size=(len(background), states))
        emission = background[:, None] * noise
        transition = (
            _INITIAL_SELF_TRANSITION_PROB * np.eye(states)
            + (1 - _INITIAL_SELF_TRANSITION_PROB) / states
        )
        model = cls(
            np.full(states, 1 / states), transition, emission / emission.sum(axis=0)
        )
        for _ in range(passes):
            model = cls.of_counts(model.corpus_counts(sequences), background)
        return model

    @classmethod
    def of_counts(cls, counts: np.ndarray, background: np.ndarray) -> HiddenMarkovModel:
        """Estimate a model from expected counts (the M-step), with smoothing to avoid zero probabilities."""
        num_states = counts.shape[1]
        state_probs = counts[: 1 + num_states] + 1 / num_states
        state_probs /= state_probs.sum(axis=1, keepdims=True)
        emission_counts = (
            counts[1 + num_states :]
            + background[:, None] * len(background) / num_states
        )
        return cls(
            state_probs[0],
            state_probs[1:],
            emission_counts / emission_counts.sum(axis=0),
        )

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths."""
        scales = [
            np.concatenate(
                [scale for _, scale in self._forward(steps, boundaries.entering)]
            )[positions]
            for boundaries, positions, steps in self._blocks(
                symbols, offsets, _SEGMENT_LENGTH
            )
        ]
        return segment_sums(np.log10(np.concatenate(scales)), offsets)

    def expected_counts(
        self, symbols: np.ndarray, offsets: np.ndarray, stretch: int = _SEGMENT_LENGTH
    ) -> np.ndarray:
        """Return stacked rows of expected start, transition and emission counts, with one column per state.

        ``stretch`` is the segment length and does not affect the result.
        """
        return sum(
            self._block_counts(boundaries, steps)
            for boundaries, _, steps in self._blocks(symbols, offsets, stretch)
        )

    def corpus_counts(
        self, sequences: DataFrame, stretch: int = _SEGMENT_LENGTH
    ) -> np.ndarray:
        """Aggregate ``expected_counts`` over all sequences of a DataFrame in a single pass."""
        state_cols = [f"state_{state}" for state in range(len(self.start))]
        schema = ", ".join(["line long", *(f"{name} double" for name in state_cols)])
        count_partition = partial(
            _partition_expected_counts,
            broadcast_factory(lambda: self),
            stretch,
            state_cols,
        )
        totals = (
            sequences.mapInArrow(count_partition, schema)
            .groupBy("line")
            .sum(*state_cols)
            .toArrow()
        )
        counts = np.zeros((1 + len(state_cols) + len(self.emission), len(state_cols)))
        counts[totals["line"].to_numpy()] = np.column_stack(totals.columns[1:])
        return counts

    def _block_counts(
        self, boundaries: _SegmentBoundaries, steps: list[np.ndarray]
    ) -> np.ndarray:
        forward = list(self._forward(steps, boundaries.entering))
        transition_weights = np.zeros_like(self.transition)
        next_message = np.empty((0, len(self.start)))
        for observed, (alpha, scale) in zip(reversed(steps), reversed(forward)):
            transition_weights += alpha[: len(next_message)].T @ next_message
            if len(observed) > len(next_message):
                ending_rows = slice(len(next_message), len(observed))
                final_alpha = alpha[ending_rows]
                end_message = boundaries.beyond[ending_rows]
                end_message = end_message / (
                    final_alpha @ self.transition * end_message
                ).sum(axis=1, keepdims=True)
                transition_weights += (
                    final_alpha.T * boundaries.goes_on[ending_rows] @ end_message
                )
                next_message = np.concatenate([next_message, end_message])
            beta = next_message @ self.transition.T
            alpha *= beta
            next_message = self.emission.take(observed, axis=0) / scale[:, None] * beta
        posterior = np.concatenate([gamma for gamma, _ in forward])
        observed = np.concatenate(steps)
        emission_counts = [
            np.bincount(observed, weights, len(self.emission))
            for weights in posterior.T
        ]
        start_counts = boundaries.is_first @ posterior[: len(steps[0])]
        return np.vstack(
            [
                start_counts,
                transition_weights * self.transition,
                np.transpose(emission_counts),
            ]
        )

    def _blocks(
        self, symbols: np.ndarray, offsets: np.ndarray, stretch: int
    ) -> Iterator[tuple]:
        """Yield bounded blocks of segments, longest first, as boundaries plus ``_to_time_major`` positions and steps."""
        starts = np.flatnonzero(
            concat_ranges(np.zeros(len(offsets) - 1, int), np.diff(offsets)) % stretch
            == 0
        )
        lengths = np.diff(starts, append=len(symbols))
        has_next = ~np.isin(starts + lengths, offsets)
        is_first = ~np.roll(has_next, 1)
        num_states = len(self.start)
        is_split = has_next | ~is_first
        transfer = np.empty((len(starts), num_states, num_states))
        transfer[is_split] = self._products(
            symbols[is_split.repeat(lengths)], lengths[is_split]
        )
        priors = np.tile(self.start, (len(starts), 1))
        end_messages = np.ones((len(starts), num_states))
        for fwd_idx, bwd_idx in zip(
            np.flatnonzero(has_next), np.flatnonzero(has_next)[::-1]
        ):
            forward = priors[fwd_idx] @ transfer[fwd_idx]
            backward = transfer[bwd_idx + 1] @ end_messages[bwd_idx + 1]
            priors[fwd_idx + 1], end_messages[bwd_idx] = (
                forward / forward.sum(),
                backward / backward.sum(),
            )
        for block in slices_by_size(lengths, _BLOCK_SYMBOLS):
            order, *time_major = _to_time_major(
                symbols[starts[block.start] :][: lengths[block].sum()], lengths[block]
            )
            yield _SegmentBoundaries(
                *(
                    field[block][order]
                    for field in (is_first, has_next, priors, end_messages)
                )
            ), *time_major

    def _products(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return transfer matrices, up to a scale factor, indexed by segment, first state and state after its end."""
        (order, _, steps), num_states = _to_time_major(symbols, lengths), len(
            self.start
        )
        products = np.tile(np.eye(num_states), (len(lengths), 1, 1))
        ones = np.ones(num_states**2)
        for observed in steps:
            active = products[: len(observed)]
            active *= (
                self.emission.take(observed, axis=0)
                / active.reshape(len(observed), -1).dot(ones)[:, None]
            )[:, None]
            active[:] = (
                active.reshape(-1, num_states)
                .dot(self.transition)
                .reshape(active.shape)
            )
        return products[order.argsort()]

    def _forward(
        self, steps: list[np.ndarray], prior: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield, per time step, each segment's filtered state distribution and scale factor P(symbol | history)."""
        ones = np.ones(len(self.start))
        for observed in steps:
            alpha = self.emission.take(observed, axis=0)
            alpha *= prior[: len(observed)]
            scale = alpha.dot(ones)
            alpha /= scale[:, None]
            prior = alpha.dot(self.transition)
            yield alpha, scale


def _to_time_major(
    symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Regroup the segments' symbols by time step, with segments sorted by descending length.

    Returns the segment order, each symbol's new position, and one array of symbols per time step.
    """
    order = np.argsort(-lengths, kind="stable")
    time_steps = concat_ranges(np.zeros_like(lengths), lengths)
    step_offsets = offsets_from_counts(np.bincount(time_steps))
    positions = step_offsets[time_steps] + np.repeat(order.argsort(), lengths)
    time_major = np.empty(len(symbols), np.intp)
    time_major[positions] = symbols
    return (
        order,
        positions,
        [time_major[start:end] for start, end in pairwise(step_offsets.tolist())],
    )


def _partition_expected_counts(
    model: Callable[[], HiddenMarkovModel],
    stretch: int,
    states: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def compute_counts(sequences: pa.Array) -> np.ndarray:
        data, offsets = to_byte_buffer(sequences)
        return model().expected_counts(
            data.view(SYMBOL_DTYPE), offsets // SYMBOL_DTYPE.itemsize, stretch
        )

    block_bytes = _BLOCK_SYMBOLS * SYMBOL_DTYPE.itemsize
    counts = sum(
        compute_counts(batch["symbols"][rows])
        for batch in batches
        for rows in slices_by_size(
            pc.binary_length(batch["symbols"]).to_numpy(), block_bytes
        )
    )
    if np.any(counts):
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *counts[nonzero_rows].T], ["line", *states]
        )
