"""Probabilistic automata for string formats, inferred by merging the states of a prefix tree.

Two states are merged if their suffix distributions pass a recursive Hoeffding bound test
(Carrasco and Oncina 1994). Only states at the same depth are compared (Ron, Singer and Tishby 1995).
This preserves a format's literals, the alphabet at each position, and its valid lengths.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

# Groups of characters that are usually interchangeable. The end-of-string symbol has its own class.
CHAR_CLASSES = (
    digits,
    "abcdef",
    ascii_lowercase[6:],
    "ABCDEF",
    ascii_uppercase[6:],
    *"+/_.-",
)
ALPHABET = "".join(CHAR_CLASSES)
END = len(ALPHABET)
NUM_SYMBOLS = END + 1

_SYMBOL_TO_CLASS = np.repeat(
    np.arange(len(CHAR_CLASSES) + 1), [*map(len, CHAR_CLASSES), 1]
)
_SAME_CLASS_MASK = (_SYMBOL_TO_CLASS[:, None] == _SYMBOL_TO_CLASS).astype(float)


@dataclass(frozen=True)
class Automaton:
    """Log2 probabilities (``log_chances``) and next states (``following``), indexed by state and symbol."""

    log_chances: np.ndarray
    following: np.ndarray
    start: int = 0

    @classmethod
    def infer(
        cls, strings: Sequence[np.ndarray], significance: float = 0.001
    ) -> Automaton:
        """Infer an automaton from one or more symbol sequences. A lower ``significance`` merges more states.

        Each state accepts exactly the character classes it has observed, including their unseen members.
        """
        padded = np.full((len(strings), max(map(len, strings)) + 1), END)
        for row, symbols in zip(padded, strings):
            row[: len(symbols)] = symbols
        # Each state is represented by the remaining suffixes of the strings that reach it.
        level, probs, transitions = [padded], [], []
        while level:
            next_level, targets = _merge_child_states(level, significance)
            next_level_offset = len(probs) + len(level)
            for suffixes, state_targets in zip(level, targets):
                counts = _count_next_symbols(suffixes)
                class_mode = (_SAME_CLASS_MASK * counts).argmax(axis=1)
                transitions.append(
                    next_level_offset
                    + np.where(counts > 0, state_targets, state_targets[class_mode])
                )
                probs.append(_smooth_counts(counts))
            level = next_level
        with np.errstate(divide="ignore"):
            return cls(np.log2(probs), np.array(transitions))

    @classmethod
    def chain(cls, pair_counts: np.ndarray) -> Automaton:
        """Build a Markov chain from symbol bigram counts, smoothed so that it accepts any string."""
        probs = (pair_counts + 1) / (pair_counts + 1).sum(axis=1, keepdims=True)
        return cls(
            np.log2(probs), np.tile(np.arange(NUM_SYMBOLS), (NUM_SYMBOLS, 1)), start=END
        )

    def log_likelihoods(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the log2 probability of the string from each start to the next ``END``, or -inf if rejected."""
        totals = np.zeros(len(starts))
        active = np.arange(len(starts))
        positions = starts
        states = np.full(len(starts), self.start)
        while len(active):
            observed = symbols.take(positions)
            edges = states * NUM_SYMBOLS + observed
            log_probs = self.log_chances.take(edges)
            totals[active] += log_probs
            remaining = np.flatnonzero((observed != END) & (log_probs > -np.inf))
            active = active[remaining]
            positions = positions[remaining] + 1
            states = self.following.take(edges[remaining])
        return totals


def _merge_child_states(
    level: list[np.ndarray], significance: float
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the next level's merged states and the target index for each state and observed symbol."""
    children = [
        (suffixes[suffixes[:, 0] == symbol, 1:], state, symbol)
        for state, suffixes in enumerate(level)
        for symbol in np.flatnonzero(_count_next_symbols(suffixes)[:END])
    ]
    merged = []
    targets = np.zeros((len(level), NUM_SYMBOLS), int)
    for suffixes, state, symbol in sorted(children, key=lambda child: -len(child[0])):
        compatible = (
            i
            for i, candidate in enumerate(merged)
            if _are_states_compatible(suffixes, candidate, significance)
        )
        targets[state, symbol] = target = next(compatible, len(merged))
        if target < len(merged):
            merged[target] = np.vstack([merged[target], suffixes])
        else:
            merged.append(suffixes)
    return merged, targets


def _are_states_compatible(
    left: np.ndarray, right: np.ndarray, significance: float
) -> bool:
    """Check recursively that two states' symbol and class frequencies agree within the Hoeffding bound."""
    tolerance = math.sqrt(math.log(2 / significance) / 2) * (
        len(left) ** -0.5 + len(right) ** -0.5
    )
    if tolerance >= 1:
        return True
    left_counts = _count_next_symbols(left)
    right_counts = _count_next_symbols(right)
    freq_diffs = left_counts / len(left) - right_counts / len(right)
    if (
        max(np.abs(freq_diffs).max(), np.abs(_SAME_CLASS_MASK @ freq_diffs).max())
        > tolerance
    ):
        return False
    return all(
        _are_states_compatible(
            left[left[:, 0] == symbol, 1:],
            right[right[:, 0] == symbol, 1:],
            significance,
        )
        for symbol in np.flatnonzero((left_counts * right_counts)[:END])
    )


def _count_next_symbols(suffixes: np.ndarray) -> np.ndarray:
    return np.bincount(suffixes[:, 0], minlength=NUM_SYMBOLS)


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    """Apply Witten-Bell-style smoothing: each distinct symbol adds a pseudo-count split evenly over its class."""
    smoothed = counts + _SAME_CLASS_MASK @ (counts > 0) / _SAME_CLASS_MASK.sum(axis=1)
    return smoothed / smoothed.sum()
