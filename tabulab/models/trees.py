"""Least-squares trees stored as node arrays, shared by forests and boosted models.

For a 0/1 target, least squares and Gini choose the same splits and give the same importances.
"""

from __future__ import annotations

import math

import numpy as np

# Multiple trees share one array. A row whose ``feature`` exceeds the threshold ``cut`` moves to node
# ``child`` + 1, and any other row to ``child``. A leaf is its own child and has an infinite threshold.
NODE_DTYPE = np.dtype(
    [("feature", "<i2"), ("cut", "<f8"), ("child", "<i4"), ("value", "<f4")]
)
UNLIMITED_DEPTH = 2**31 - 1

_TARGET_BITS = 22


def leaves(values: np.ndarray, start_index: int = 0) -> np.ndarray:
    """Create leaf nodes with the given values, numbered from ``start_index``."""
    nodes = np.zeros(len(values), NODE_DTYPE)
    nodes["cut"], nodes["child"], nodes["value"] = (
        np.inf,
        start_index + np.arange(len(values)),
        values,
    )
    return nodes


class NodeArrays:
    """Node fields copied into contiguous arrays for repeated tree traversal."""

    def __init__(self, nodes: np.ndarray):
        self.feature, self.cut, self.child, self.value = (
            nodes[name].copy() for name in NODE_DTYPE.names
        )

    def descend(
        self, features: np.ndarray, rows: np.ndarray, node_indices: np.ndarray
    ) -> np.ndarray:
        """Return the leaf that each row reaches from its starting node.

        ``features`` has shape (num_features, num_rows).
        """
        values = features.ravel("F")
        row_offsets = rows * len(features)
        leaf_indices = node_indices.astype(np.intp)
        active = np.arange(len(node_indices))
        while len(
            non_leaf := np.flatnonzero(
                take_unchecked(self.child, node_indices) != node_indices
            )
        ):
            if len(non_leaf) < len(node_indices):
                active = take_unchecked(active, non_leaf)
                row_offsets = take_unchecked(row_offsets, non_leaf)
                node_indices = take_unchecked(node_indices, non_leaf)
            for _ in range(3):
                goes_right = take_unchecked(
                    values, row_offsets + take_unchecked(self.feature, node_indices)
                ) > take_unchecked(self.cut, node_indices)
                node_indices = np.add(
                    take_unchecked(self.child, node_indices), goes_right, dtype=np.intp
                )
            leaf_indices[active] = node_indices
        return leaf_indices


def descend(
    nodes: np.ndarray, features: np.ndarray, rows: np.ndarray, node_indices: np.ndarray
) -> np.ndarray:
    """Run ``NodeArrays.descend`` on nodes that are traversed only once."""
    return NodeArrays(nodes).descend(features, rows, node_indices)


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at indices known to be valid. Skipping the bounds check saves a third of the time."""
    return values.take(indices, mode="wrap")


def gain(left_weight, left_total, weight, total):
    """Compute a split's reduction in the sum of squared errors, for arrays or Spark columns.

    Both use the same operations, so they round identically and agree on which splits tie.
    """
    scaled_mean_diff = left_total * weight - total * left_weight
    return (
        scaled_mean_diff
        * scaled_mean_diff
        / (left_weight * (weight - left_weight) * weight)
    )


def split_midpoint(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return a threshold between two adjacent values, such that ``low <= threshold < high``."""
    midpoint = low / 2 + high / 2
    return np.where(midpoint < high, midpoint, low)


def quantization_step(max_magnitude: float) -> float:
    """Return the step for rounding targets to about seven digits, so their sums are exact in any order."""
    return 2.0 ** (math.frexp(max_magnitude)[1] - _TARGET_BITS)


def splitmix64(seeds: np.ndarray, counters: range | np.ndarray) -> np.ndarray:
    """Generate a random 64-bit integer per seed and counter, using SplitMix64 (Steele et al. 2014)."""
    bits = (
        seeds.astype(np.uint64)[:, None]
        + (np.array(counters, np.uint64) + 1) * 0x9E3779B97F4A7C15
    )
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return bits ^ bits >> 31
