"""Level-wise tree growth, and local training of subtrees whose rows fit in a single task.

A frontier node (``buds`` in the code) is a leaf that may still be split. Its key seeds its random choices
and determines its children's keys, so a tree is identical regardless of where its nodes are split.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd

from tabulab.models.trees import (
    gain,
    take_unchecked,
    leaves,
    split_midpoint,
    splitmix64,
)

FRONTIER_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("tree", "<i4"),
        ("node", "<i4"),
        ("depth", "<i4"),
        ("tried", "<i4"),
        ("rows", "<i8"),
        ("value", "<f8"),
    ]
)
# Frontier nodes are searched together up to this many rows, so a level's arrays stay in the CPU cache.
_ROWS_AT_ONCE = 2**17
# Rows that reach a leaf stay in the arrays with zero weight until the active fraction drops below this.
_COMPACTION_THRESHOLD = 0.75


class SplitParams(NamedTuple):
    """Split search settings. Nodes try features in random order, ``per_split`` at a time, until one has gain."""

    inputs: int
    per_split: int
    max_depth: int
    is_classifier: bool

    @staticmethod
    def lots(keys: np.ndarray, features: range | np.ndarray) -> np.ndarray:
        """Return a pseudorandom priority per node key and feature. Lower values are tried first."""
        return splitmix64(keys, np.asarray(features) + 2)

    def candidates(self, buds: np.ndarray) -> np.ndarray:
        """Return the features to try next, one column per frontier node. Earlier candidates win ties."""
        order = self.lots(buds["key"], range(self.inputs)).argsort(axis=1)
        ranks = np.minimum(
            buds["tried"] + np.arange(self.per_split)[:, None], self.inputs - 1
        )
        return order.take(ranks + self.inputs * np.arange(len(buds)))

    def may_split(self, buds: Mapping[str, np.ndarray]) -> np.ndarray:
        """Return a mask of the leaves that can still be split, given their ``FRONTIER_DTYPE`` fields."""
        is_pure = self.is_classifier & ((buds["value"] == 0) | (buds["value"] == 1))
        has_candidates = (buds["rows"] > 1) & (buds["tried"] < self.inputs)
        return has_candidates & (buds["depth"] < self.max_depth) & ~is_pure


class Splits(NamedTuple):
    """Each frontier node's best split, between two values of a feature. The gain is 0 if no split helps.

    Includes the distinct row count, weight and weighted target sum of the left child and of the whole node.
    """

    gain: np.ndarray
    feature: np.ndarray
    below: np.ndarray
    above: np.ndarray
    left_rows: np.ndarray
    left_weight: np.ndarray
    left_total: np.ndarray
    rows: np.ndarray
    weight: np.ndarray
    total: np.ndarray


class FeatureEncoding(NamedTuple):
    """Dictionary-encoded features: their sorted distinct ``values``, concatenated, and cardinalities (``widths``).

    ``codes`` has shape (features, rows) and holds each value's index among its feature's distinct values.
    """

    values: np.ndarray
    widths: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, columns: Iterable[np.ndarray]) -> FeatureEncoding:
        """Encode equal-length columns of finite values."""
        distinct_values, codes = [], []
        for column in columns:
            column_codes, values = pd.factorize(np.ascontiguousarray(column), sort=True)
            distinct_values.append(values)
            codes.append(column_codes.astype(np.min_scalar_type(len(values))))
        return cls(
            np.concatenate(distinct_values, dtype=float),
            np.array([*map(len, distinct_values)]),
            np.array(codes),
        )

    def decoded(self, features: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return the original values for the given features and codes."""
        return self.values.take(
            (self.widths.cumsum() - self.widths).take(features) + codes, mode="clip"
        )


class GrowthResult:
    """Nodes grown from roots in consecutive trees, their frontier (``buds``), and ``gains`` per root and feature."""

    def __init__(self, params: SplitParams, roots: np.ndarray):
        self.rules = params
        self.buds = roots.copy()
        self.gains = np.zeros((len(roots), params.inputs))
        self.buds["node"] = np.arange(len(roots))
        self._room = leaves(roots["value"])
        self._size = len(roots)
        self._first_tree = roots["tree"][0]

    @property
    def nodes(self) -> np.ndarray:
        """The nodes grown so far, roots first."""
        return self._room[: self._size]

    def apply(self, splits: Splits, searched: np.ndarray) -> np.ndarray:
        """Split the ``searched`` frontier nodes and return a mask of the children that form the new frontier.

        The mask and the new frontier list all left children, then all right children. A node that was not
        split counts as its own left child.
        """
        num_nodes = len(self.buds)
        children = {
            name: np.concatenate([self.buds[name]] * 2) for name in FRONTIER_DTYPE.names
        }
        children["rows"][num_nodes:], children["rows"][searched] = 0, splits.rows
        children["tried"][searched] += self.rules.per_split
        nonempty = np.flatnonzero(splits.weight > 0)
        children["value"][searched.take(nonempty)] = (
            splits.total[nonempty] / splits.weight[nonempty]
        )
        self._room["value"][children["node"][:num_nodes]] = children["value"][
            :num_nodes
        ]

        improved = np.flatnonzero(splits.gain > 0)
        parents = searched.take(improved)
        best = Splits(*(column[improved] for column in splits))
        keys, trees, nodes, depths = (
            children[name].take(parents) for name in ("key", "tree", "node", "depth")
        )
        child_ids = self._new_nodes(2 * len(parents))
        features = best.feature.astype(np.intp)
        row_counts, weights, totals = (
            _interleave(left, parent - left)
            for left, parent in zip(best[4:7], best[7:])
        )
        child_slots = _interleave(parents, parents + num_nodes)
        means = totals / weights
        child_fields = {
            "key": splitmix64(keys, range(2)).ravel(),
            "node": child_ids,
            "depth": (depths + 1).repeat(2),
        }
        for name, values in (
            child_fields | {"tried": 0, "rows": row_counts, "value": means}
        ).items():
            children[name][child_slots] = values
        split_fields = {
            "feature": features,
            "cut": split_midpoint(best.below, best.above),
            "child": child_ids[::2],
        }
        for name, values in split_fields.items():
            self._room[name][nodes] = values
        self._room["value"][self._size - len(child_ids) : self._size] = means
        np.add.at(
            self.gains.ravel(),
            (trees - self._first_tree) * self.rules.inputs + features,
            best.gain,
        )

        is_frontier = self.rules.may_split(children)
        frontier_slots = np.flatnonzero(is_frontier)
        self.buds = np.empty(len(frontier_slots), FRONTIER_DTYPE)
        for name, values in children.items():
            self.buds[name] = take_unchecked(values, frontier_slots)
        return is_frontier

    def finish(
        self, columns: Iterable[np.ndarray], weights: np.ndarray, targets: np.ndarray
    ) -> None:
        """Grow a single frontier node to completion from all its rows, using exact split search.

        Only each node's candidate features are searched, and rows are dropped once they reach a leaf.
        """
        pending = [
            (
                self.buds,
                FeatureEncoding.of(columns),
                pack_weighted_targets(weights, targets),
                np.zeros(len(weights), int),
            )
        ]
        while pending:
            self.buds, encoding, weighted_targets, assignments = pending.pop()
            if (
                len(assignments) <= _ROWS_AT_ONCE
                and self.rules.per_split == self.rules.inputs > 1
            ):
                self._finish_by_cells(encoding, weighted_targets, assignments)
                continue
            candidates = self.rules.candidates(self.buds)
            splits, child_slots = _best_splits(
                encoding,
                weighted_targets,
                assignments,
                candidates,
                self.rules.is_classifier,
            )
            is_frontier = self.apply(splits, np.arange(len(self.buds)))
            assignments = np.where(is_frontier, is_frontier.cumsum() - 1, -1).take(
                child_slots
            )
            batch_size = (
                len(self.buds) if 0 < self.buds["rows"].sum() <= _ROWS_AT_ONCE else 1
            )
            for start in range(0, len(self.buds), batch_size):
                batch_rows = np.flatnonzero(
                    (start <= assignments) & (assignments < start + batch_size)
                )
                batch_encoding = encoding._replace(
                    codes=encoding.codes.take(batch_rows, axis=1, mode="wrap")
                )
                pending.append(
                    (
                        self.buds[start:][:batch_size],
                        batch_encoding,
                        weighted_targets.take(batch_rows),
                        assignments.take(batch_rows) - start,
                    )
                )

    def _finish_by_cells(
        self, coding: FeatureEncoding, amounts: np.ndarray, at: np.ndarray
    ) -> None:
        """Grow the frontier to completion, sorting rows only once. Used when nodes try all of several features."""
        bins = _HistogramBins(coding, amounts, at)
        is_active = np.ones(len(at))
        while num_nodes := len(self.buds):
            node_sums = scatter_add(at, amounts, num_nodes)
            best_gains, split_bins, left_sums = bins.best_cuts(
                self.rules, self.buds["key"].copy(), node_sums
            )
            goes_right = bins.lie_beyond(split_bins, at)
            child_slots = at + num_nodes * goes_right
            row_counts = np.bincount(child_slots, is_active, 2 * num_nodes).reshape(
                2, num_nodes
            )
            stats = (
                row_counts[0],
                left_sums.real,
                left_sums.imag,
                row_counts.sum(axis=0),
                node_sums.real,
                node_sums.imag,
            )
            is_frontier = self.apply(
                Splits(best_gains, *bins.cuts_after(split_bins), *stats),
                np.arange(num_nodes),
            )

            slot_to_node = np.where(is_frontier, is_frontier.cumsum() - 1, -1)
            at = take_unchecked(slot_to_node, child_slots)
            finished = np.flatnonzero(at < 0)
            at[finished], amounts[finished], is_active[finished] = 0, 0, 0
            if self.buds["rows"].sum() < _COMPACTION_THRESHOLD * len(at):
                active, row_arrays = np.flatnonzero(is_active > 0), (
                    bins.places,
                    at,
                    amounts,
                    is_active,
                    goes_right,
                )
                bins.places, at, amounts, is_active, goes_right = (
                    array.take(active, axis=-1) for array in row_arrays
                )
            bins.divide(amounts, goes_right, slot_to_node)

    def _new_nodes(self, count: int) -> np.ndarray:
        self._size += count
        if self._size > len(self._room):
            self._room = np.concatenate(
                [self._room, leaves(np.zeros(self._size), len(self._room))]
            )
        return np.arange(self._size - count, self._size)


class _HistogramBins:
    """Histogram with one bin per feature, frontier node and distinct value, sorted in that order.

    A split divides each bin into a left and a right bin, preserving the order. ``places`` holds each row's
    bin index per feature. Bin 0 is a sentinel for rows whose feature is constant within their node.
    """

    def __init__(self, coding: FeatureEncoding, amounts: np.ndarray, at: np.ndarray):
        self._values = coding.values
        self._features = np.arange(len(coding.widths)).repeat(coding.widths)
        self.places = np.empty(coding.codes.shape, np.intp)
        bin_nodes = [[0]]
        codes = [[0]]
        end_offsets = [1]
        for row_bins, feature_codes, width, code_end in zip(
            self.places, coding.codes, coding.widths, coding.widths.cumsum()
        ):
            local_bins, bin_keys = pd.factorize(at * width + feature_codes, sort=True)
            row_bins[:] = local_bins + end_offsets[-1]
            bin_nodes.append(bin_keys // width)
            codes.append(bin_keys % width + code_end - width)
            end_offsets.append(end_offsets[-1] + len(bin_keys))
        sums = scatter_add(self.places, amounts, end_offsets[-1])
        bins = np.arange(end_offsets[-1])
        self._varying = np.arange(len(self.places))
        self._keep_varying(
            sums,
            bins,
            np.concatenate(bin_nodes),
            np.concatenate(codes),
            np.array(end_offsets),
        )

    def best_cuts(
        self, params: SplitParams, keys: np.ndarray, node_sums: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each node's best gain, last bin left of the split, and left sums; all 0 if it has no split."""
        candidate_bins = np.flatnonzero(self._has_next)
        last_bins = np.flatnonzero(~self._has_next)[1:-1]
        prefix_sums = self._sums.copy()
        prefix_sums[0] = 0
        np.subtract.at(
            prefix_sums[1:],
            last_bins,
            take_unchecked(node_sums, take_unchecked(self._buds, last_bins)),
        )
        prefix_sums.cumsum(out=prefix_sums)
        nodes = take_unchecked(self._buds, candidate_bins)
        left_sums = take_unchecked(prefix_sums, candidate_bins)
        parent_sums = take_unchecked(node_sums, nodes)
        gains = gain(left_sums.real, left_sums.imag, parent_sums.real, parent_sums.imag)
        best_gains = np.zeros(len(keys))
        np.maximum.at(best_gains, nodes, gains)

        tied = np.flatnonzero(
            gains == take_unchecked(np.where(best_gains > 0, best_gains, -1), nodes)
        )
        nodes = nodes.take(tied)
        features = self._features.take(self._codes.take(candidate_bins.take(tied)))
        priorities = params.lots(keys.take(nodes), features[:, None])[:, 0]
        min_priorities = np.full(len(keys), ~np.uint64(0))
        np.minimum.at(min_priorities, nodes, priorities)
        preferred = np.flatnonzero(priorities == min_priorities.take(nodes))
        best_indices = np.full(len(keys), len(candidate_bins))
        np.minimum.at(best_indices, nodes.take(preferred), tied.take(preferred))
        improved = np.flatnonzero(best_gains > 0)
        split_bins = np.zeros_like(best_indices)
        sums = np.zeros_like(node_sums)
        split_bins[improved], sums[improved] = candidate_bins.take(
            best_indices.take(improved)
        ), left_sums.take(best_indices.take(improved))
        return best_gains, split_bins, sums

    def cuts_after(self, split_bins: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each split bin's feature, its value, and the value of the next bin."""
        codes = self._codes.take([split_bins, split_bins + 1], mode="clip")
        return self._features.take(codes[0]), *self._values.take(codes)

    def lie_beyond(self, split_bins: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Return 1 for rows whose value exceeds that of their node's split bin, otherwise 0."""
        feature_offsets = self._features.take(self._codes.take(split_bins)) * len(at)
        row_bins = take_unchecked(
            self.places, take_unchecked(feature_offsets, at) + np.arange(len(at))
        )
        return (
            row_bins
            > take_unchecked(np.where(split_bins > 0, split_bins, len(self._codes)), at)
        ).astype(np.intp)

    def divide(
        self, amounts: np.ndarray, goes_right: np.ndarray, slot_to_node: np.ndarray
    ) -> None:
        """Split every bin. ``slot_to_node`` gives the new frontier index of all left, then all right children."""
        num_bins = len(self._codes)
        sums = np.zeros(2 * num_bins, complex)
        row_offsets = num_bins * goes_right
        for feature in self._varying:
            np.add.at(
                sums,
                np.add(self.places[feature], row_offsets, out=self.places[feature]),
                amounts,
            )
        nonempty = np.flatnonzero(sums.real > 0)
        side_offsets = np.searchsorted(
            nonempty, [self._ends, self._ends + num_bins]
        ).tolist()
        segments = (
            nonempty[offsets[feature] : offsets[feature + 1]]
            for feature in self._varying
            for offsets in side_offsets
        )
        bins = np.concatenate([[0], *segments])
        end_offsets = np.sum(side_offsets, axis=0)
        bin_nodes = slot_to_node.reshape(2, -1).take(self._buds, axis=1, mode="wrap")
        codes = self._codes.take(bins, mode="wrap")
        self._keep_varying(
            sums,
            bins,
            take_unchecked(bin_nodes, bins),
            codes,
            end_offsets - end_offsets[0] + 1,
        )

    def _keep_varying(
        self,
        sums: np.ndarray,
        bins: np.ndarray,
        buds: np.ndarray,
        codes: np.ndarray,
        end_offsets: np.ndarray,
    ) -> None:
        """Drop bins of features constant within a node and reindex. ``end_offsets`` delimits bin 0, then each feature."""
        has_next = np.append(buds[1:] == buds[:-1], False)
        has_next[end_offsets - 1] = False
        retained = np.flatnonzero(has_next | np.append(True, has_next[:-1]))
        bins = take_unchecked(bins, retained)
        new_indices = np.zeros(len(sums), np.intp)
        new_indices[bins] = np.arange(len(bins))
        for feature in self._varying:
            self.places[feature] = take_unchecked(new_indices, self.places[feature])
        self._buds, self._codes, self._has_next = (
            take_unchecked(array, retained) for array in (buds, codes, has_next)
        )
        self._sums, self._ends = take_unchecked(sums, bins), np.searchsorted(
            retained, end_offsets
        )
        self._varying = np.flatnonzero(self._ends[1:] > self._ends[:-1])


def pack_weighted_targets(weights: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Pack each weight and weighted target into a complex number, so both are gathered and summed in one pass."""
    packed = weights.astype(complex)
    packed.imag = packed.real * targets
    return packed


def scatter_add(indices: np.ndarray, amounts: np.ndarray, size: int) -> np.ndarray:
    """Sum ``amounts`` by index. If ``indices`` is 2D, the amounts are added once for each of its rows."""
    sums = np.zeros(size, complex)
    for index_row in np.atleast_2d(indices):
        np.add.at(sums, index_row, amounts)
    return sums


def _interleave(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    pairs = np.empty(2 * len(left), left.dtype)
    pairs[::2], pairs[1::2] = left, right
    return pairs


def _best_splits(
    coding: FeatureEncoding,
    amounts: np.ndarray,
    at: np.ndarray,
    candidates: np.ndarray,
    is_classifier: bool,
) -> tuple[Splits, np.ndarray]:
    """Return each node's best split and each row's index among all left, then all right children.

    ``at`` maps each row to its frontier node.
    """
    codes = coding.codes
    num_rows = len(at)
    num_nodes = candidates.shape[1]
    row_indices = np.arange(num_rows)
    node_indices = np.arange(num_nodes)
    node_sums = scatter_add(at, amounts, num_nodes)

    def gather_codes(features: np.ndarray) -> np.ndarray:
        return (
            take_unchecked(codes, take_unchecked(features * num_rows, at) + row_indices)
            if num_nodes > 1
            else codes[features[0]]
        )

    # When all features are tried, keep one code array per feature so low-cardinality features stay cheap.
    if len(candidates) == len(codes):
        code_arrays, widths, candidate_to_array = codes, coding.widths, candidates
    else:
        code_arrays, widths = np.array(
            [*map(gather_codes, candidates)]
        ), coding.widths.take(candidates).max(axis=1)
        candidate_to_array = np.arange(len(code_arrays))[:, None]
    block_size = max(_ROWS_AT_ONCE // 4 // num_rows, 1)
    blocks = (
        slice(start, start + block_size)
        for start in range(0, len(code_arrays), block_size)
    )
    encoded_targets = _encode_weighted_targets(amounts, is_classifier)
    histograms = (
        _cumulative_bin_sums(
            code_arrays[block],
            int(widths[block].max()),
            amounts,
            encoded_targets,
            at,
            num_nodes,
        )
        for block in blocks
    )
    block_results = (
        _find_best_thresholds(*histogram, node_sums, is_classifier)
        for histogram in histograms
    )
    gains, threshold_codes = (
        np.concatenate(parts).take(candidate_to_array * num_nodes + node_indices)
        for parts in zip(*block_results)
    )
    best_indices = gains.argmax(axis=0) * num_nodes + node_indices
    best_gains = gains.take(best_indices)
    features = candidates.take(best_indices)
    best_codes = threshold_codes.take(best_indices)

    row_codes = gather_codes(features)
    child_slots = at + num_nodes * (
        row_codes > np.where(best_gains > 0, best_codes, len(coding.values)).take(at)
    )
    min_codes = np.full(2 * num_nodes, row_codes.max())
    np.minimum.at(min_codes, child_slots, row_codes)
    row_counts = np.bincount(child_slots, minlength=2 * num_nodes)
    left_sums = scatter_add(child_slots, amounts, 2 * num_nodes)[:num_nodes]
    bounds = coding.decoded(features, best_codes), coding.decoded(
        features, min_codes[num_nodes:]
    )
    stats = (
        row_counts[:num_nodes],
        left_sums.real,
        left_sums.imag,
        row_counts[:num_nodes] + row_counts[num_nodes:],
        node_sums.real,
        node_sums.imag,
    )
    return Splits(best_gains, features, *bounds, *stats), child_slots


def _encode_weighted_targets(
    amounts: np.ndarray, is_classifier: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``amounts`` as (codes, dictionary). The dictionary is small for low weights and 0/1 targets."""
    dictionary_size = 2 * int(amounts.real.max()) + 2 if is_classifier else len(amounts)
    if dictionary_size >= len(amounts):
        return np.arange(len(amounts)), amounts
    return 2 * amounts.real.astype(np.uint32) + (
        amounts.imag > 0
    ), pack_weighted_targets(*np.divmod(np.arange(dictionary_size), 2))


def _cumulative_bin_sums(
    code_arrays: np.ndarray,
    width: int,
    amounts: np.ndarray,
    encoded_targets: tuple,
    at: np.ndarray,
    buds: int,
) -> tuple[np.ndarray, int, np.ndarray]:
    """Return the non-empty bins sorted by code array, node and code; the bits per code; and prefix sums from 0.

    Uses dense histograms if there are enough rows to fill them. Otherwise sorts the rows, with their
    ``encoded_targets`` codes in the low bits of the sort key. Narrow keys sort several times faster.
    """
    (target_codes, dictionary), bits = encoded_targets, (width - 1).bit_length()
    num_bins = len(code_arrays) * buds << bits
    target_bits = (len(dictionary) - 1).bit_length()
    is_dense = num_bins <= 2 * code_arrays.size
    key_dtype = np.intp if is_dense or num_bins << target_bits > 2**32 else np.uint32
    bins = (
        at.astype(key_dtype)
        + buds * np.arange(len(code_arrays), dtype=key_dtype)[:, None]
    )
    bins <<= bits
    bins |= code_arrays
    if is_dense:
        sums = scatter_add(bins, amounts, num_bins)
        bins = np.flatnonzero(sums.real > 0)
        return bins, bits, np.append(0, take_unchecked(sums, bins).cumsum())
    bins <<= target_bits
    bins |= target_codes.astype(key_dtype)
    bins.sort()
    prefix_sums = take_unchecked(dictionary, bins & (2**target_bits - 1)).cumsum()
    bins = bins.ravel() >> target_bits
    bin_ends = np.flatnonzero(np.append(bins[1:] != bins[:-1], True))
    return (
        take_unchecked(bins, bin_ends),
        bits,
        np.append(0, take_unchecked(prefix_sums, bin_ends)),
    )


def _find_best_thresholds(
    bins: np.ndarray,
    bits: int,
    prefix_sums: np.ndarray,
    node_sums: np.ndarray,
    is_classifier: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best gain and the last code left of that split, per code array and node.

    Ties go to the lowest threshold. Thresholds between two values whose rows all share one class are
    skipped, since they cannot be optimal (Fayyad and Irani 1992).
    """
    group_ids = bins >> bits
    is_candidate = group_ids[1:] == group_ids[:-1]
    group_sums = np.tile(node_sums, int(group_ids[-1]) // len(node_sums) + 1)
    if is_classifier:
        pair_sums = prefix_sums[2:] - prefix_sums[:-2]
        is_candidate &= pair_sums.imag * (pair_sums.real - pair_sums.imag) > 0
    candidates = np.flatnonzero(is_candidate)
    group_ids = take_unchecked(group_ids, candidates).astype(np.intp)
    left_sums = take_unchecked(prefix_sums[1:], candidates) - take_unchecked(
        group_sums.cumsum() - group_sums, group_ids
    )
    parent_sums = take_unchecked(group_sums, group_ids)
    gains = gain(left_sums.real, left_sums.imag, parent_sums.real, parent_sums.imag)
    best_gains = np.zeros(len(group_sums))
    threshold_codes = np.full(len(group_sums), 2**bits)
    np.maximum.at(best_gains, group_ids, gains)
    best_indices = np.flatnonzero(gains == take_unchecked(best_gains, group_ids))
    np.minimum.at(
        threshold_codes,
        group_ids.take(best_indices),
        bins.take(candidates.take(best_indices)) & np.intp(2**bits - 1),
    )
    return best_gains, threshold_codes
