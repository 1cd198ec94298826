"""Exact split search for tree nodes whose rows span many partitions.

Each task builds histograms by node, feature and value. Spark merges them, computes cumulative sums
and keeps the best split per node. Every distinct value is a candidate, and none is collected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tabulab.models.growth import (
    FeatureEncoding,
    SplitParams,
    Splits,
    pack_weighted_targets,
    scatter_add,
)
from tabulab.models.trees import gain, take_unchecked

HISTOGRAM_SCHEMA = "key long, turn long, feature long, part long, value double, rows long, weight double, total double"

_SUM_COLUMNS = ("rows", "weight", "total")


def build_split_histograms(
    params: SplitParams,
    bucket_edges: np.ndarray,
    nodes: np.ndarray,
    encoding: FeatureEncoding,
    targets: np.ndarray,
    assignments: tuple[np.ndarray, np.ndarray, np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Aggregate a block's ``assignments`` (row, node, weight) by node, candidate feature and value.

    The ascending ``bucket_edges`` divide the values into buckets (``part``), so that no task has to
    sort all the values of a feature.
    """
    rows, node_indices, weights = assignments
    has_rows = np.bincount(node_indices, minlength=len(nodes)) > 0
    nodes = nodes[has_rows]
    node_indices = (has_rows.cumsum() - 1).take(node_indices)
    weighted_targets = pack_weighted_targets(weights, targets.take(rows))
    for draw_order, features, codes in (
        _iter_candidate_features(params, nodes, encoding, rows, node_indices)
        if len(rows)
        else []
    ):
        bins_per_node = encoding.widths.take(features).max()
        bin_ids = node_indices * bins_per_node + codes
        is_dense = len(nodes) * bins_per_node < 4 * len(bin_ids)
        unique_bin_ids, bin_indices = (
            (None, bin_ids) if is_dense else np.unique(bin_ids, return_inverse=True)
        )
        counts = np.bincount(bin_indices)
        nonempty_bins = np.flatnonzero(counts)
        bin_nodes, bin_codes = np.divmod(
            nonempty_bins if is_dense else unique_bin_ids, bins_per_node
        )
        values, sums = encoding.decoded(features[bin_nodes], bin_codes), scatter_add(
            bin_indices, weighted_targets, len(counts)
        )
        yield pa.record_batch(
            {
                "key": nodes["key"][bin_nodes],
                "turn": draw_order[bin_nodes],
                "feature": features[bin_nodes],
                "part": np.searchsorted(bucket_edges, values),
                "value": values,
                **{
                    name: stat[nonempty_bins]
                    for name, stat in zip(_SUM_COLUMNS, (counts, sums.real, sums.imag))
                },
            }
        )


def best_splits(histograms_df: DataFrame, is_bucketed: bool) -> DataFrame:
    """Return the best split per ``key``, with the fields of ``Splits``.

    Ties go to the feature drawn first (lowest ``turn``), then to the lower threshold.
    """
    bucket_keys = ["key", "turn", "part"]
    bins_df = histograms_df.groupBy(*bucket_keys, "feature", "value").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    splits_df = _with_cumulative_sums(bins_df, Window.partitionBy(*bucket_keys))
    if is_bucketed:
        buckets_df = bins_df.groupBy(*bucket_keys).agg(
            F.min("value").alias("value"), *(F.sum(x).alias(x) for x in _SUM_COLUMNS)
        )
        bucket_sums_df = _with_cumulative_sums(
            buckets_df, Window.partitionBy("key", "turn")
        )
        splits_df = splits_df.join(
            bucket_sums_df.select(*bucket_keys, F.struct("*").alias("across")),
            bucket_keys,
        ).withColumns(
            {
                "above": F.coalesce("above", "across.above"),
                **{
                    f"left_{name}": F.expr(f"across.left_{name} - {name} + left_{name}")
                    for name in _SUM_COLUMNS
                },
                **{name: F.col(f"across.{name}") for name in _SUM_COLUMNS},
            }
        )
    split_gain = gain(*map(F.col, ("left_weight", "left_total", "weight", "total")))
    scored_df = splits_df.withColumn(
        "gain", F.when(F.col("above").isNotNull(), split_gain).otherwise(0.0)
    )
    best_split = F.expr(
        f"max_by(struct({', '.join(Splits._fields)}), struct(gain, -turn, -below)) AS best"
    )
    return scored_df.groupBy("key").agg(best_split).select("key", "best.*")


def align_splits_to_nodes(
    nodes: np.ndarray, splits: pa.Table | pa.RecordBatch
) -> Splits:
    """Reorder the output of ``best_splits`` to match ``nodes``, with zeros for nodes that have no rows."""
    key_order = nodes["key"].argsort()
    aligned = np.zeros((len(Splits._fields), len(nodes)))
    aligned[:, key_order[np.searchsorted(nodes["key"][key_order], splits["key"])]] = [
        splits[x] for x in Splits._fields
    ]
    return Splits(*aligned)


def _iter_candidate_features(
    params: SplitParams,
    nodes: np.ndarray,
    encoding: FeatureEncoding,
    rows: np.ndarray,
    node_indices: np.ndarray,
) -> Iterator:
    """For each candidate, yield every node's draw order and feature, and every row's code for that feature."""
    candidates = params.candidates(nodes)
    if params.per_split == params.inputs:
        # All nodes can evaluate the same feature at once, which reads sequentially and may need few bins.
        for feature, draw_order in enumerate(candidates.argsort(axis=0)):
            yield draw_order, np.full(len(nodes), feature), take_unchecked(
                encoding.codes[feature], rows
            )
    else:
        for draw_index, features in enumerate(candidates):
            flat_indices = (
                take_unchecked(features * encoding.codes.shape[1], node_indices) + rows
            )
            yield np.full(len(nodes), draw_index), features, take_unchecked(
                encoding.codes, flat_indices
            )


def _with_cumulative_sums(bins_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Turn each ``value`` into a candidate split, with cumulative sums and window partition totals."""
    ordered_window = window.orderBy("value")
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return bins_df.withColumns(
        {
            "above": F.lead("value").over(ordered_window),
            **{
                f"left_{name}": F.sum(name).over(cumulative_window)
                for name in _SUM_COLUMNS
            },
            **{name: F.sum(name).over(full_window) for name in _SUM_COLUMNS},
        }
    ).withColumnRenamed("value", "below")
