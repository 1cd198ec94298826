"""Pairwise second moments, and the correlations and linear regressions derived from them.

Each task reduces its partition to one set of centered sums using a few matrix products, and Spark
merges these partial aggregates. The input rows are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulab.functions.names import array_literal, quoted
from tabulab.functions.numbers import all_finite

_PARTIAL_SCHEMA = (
    "part int, i int, j int, n bigint, mean_x double, mean_y double, sxx double, syy double, "
    "sxy double, min_x double, max_x double, min_y double, max_y double"
)


def pairwise_moments(
    df: DataFrame, columns: Sequence[str], group_col: str | None = None
) -> DataFrame:
    """Compute moments for each ordered pair of columns, using the rows where both are finite.

    ``i`` and ``j`` are the indexes of x and y in ``columns``. Returns ``n``, both means, the min and
    max of x, and the centered sums ``sxx``, ``syy`` and ``sxy`` (exactly 0 for a constant column).
    ``group_col`` is an optional low-cardinality integer column to group by, such as a fold ID.
    """
    cast_exprs = [
        f"double({quoted(name)}) AS x{index}" for index, name in enumerate(columns)
    ]
    numeric_df = df.selectExpr(
        *cast_exprs, f"int({quoted(group_col) if group_col else 0}) AS part"
    )
    partials = numeric_df.mapInArrow(
        _compute_partition_moments, _PARTIAL_SCHEMA
    ).filter("n > 0")

    # Each pair has one row per task here, so the window size is bounded by the number of tasks.
    pair_window = Window.partitionBy("part", "i", "j")
    totals = {
        axis: F.sum(F.col("n") * F.col(f"mean_{axis}")).over(pair_window)
        for axis in "xy"
    }
    offsets = {
        f"d{a}": F.col(f"mean_{a}") - totals[a] / F.sum("n").over(pair_window)
        for a in "xy"
    }
    varies = {axis: f"min(min_{axis}) < max(max_{axis})" for axis in "xy"}
    means = [
        f"if({varies[a]}, sum(n * mean_{a}) / sum(n), min(min_{a})) AS mean_{a}"
        for a in "xy"
    ]
    sums = [
        f"if({varies[a]} AND {varies[b]}, sum(s{a}{b} + n * (d{a} * d{b})), 0) AS s{a}{b}"
        for a, b in ("xx", "yy", "xy")
    ]
    min_max = ["min(min_x) AS min_x", "max(max_x) AS max_x"]
    grouped = partials.withColumns(offsets).groupBy("part", "i", "j")
    return grouped.agg(F.sum("n").alias("n"), *map(F.expr, means + sums + min_max))


def pairwise_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` and the least-squares fit of y on x for each ordered pair of columns.

    ``feature_x`` and ``feature_y`` name the columns at indexes ``i`` and ``j``. Each pair uses the
    ``n`` rows where both are finite. Statistics that are undefined for a constant column are null.
    """
    num_cols = len(columns)
    names = array_literal(columns, "string")
    pair_ids = df.sparkSession.range(num_cols * num_cols, numPartitions=1)
    index_pairs = pair_ids.selectExpr(
        f"int(id DIV {num_cols}) AS i", f"int(id % {num_cols}) AS j"
    )
    # Broadcasting is safe: the moments have at most one row per column pair.
    return index_pairs.join(
        F.broadcast(pairwise_moments(df, columns)), ["i", "j"], "left"
    ).select(
        "i",
        "j",
        F.get(names, "i").alias("feature_x"),
        F.get(names, "j").alias("feature_y"),
        F.expr("coalesce(n, 0) AS n"),
        F.expr("try_divide(sxy, sxx) AS slope"),
        F.expr("mean_y - try_divide(sxy, sxx) * mean_x AS intercept"),
        _clip_correlation(F.expr("try_divide(sxy, sqrt(sxx * syy))")).alias("r"),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n`` and Pearson's ``r`` for each ordered pair of columns."""
    return pairwise_statistics(df, columns).select("feature_x", "feature_y", "n", "r")


@dataclass(frozen=True)
class ScatterStats:
    """Row count, per-column mean, min and max, and the scatter matrix (sums of centered products)."""

    n: int
    means: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    products: np.ndarray

    @property
    def spans(self) -> np.ndarray:
        """The range (max minus min) of each column."""
        return self.highs - self.lows

    def merge(self, other: ScatterStats) -> ScatterStats:
        """Return the combined statistics for both sets of rows."""
        weight = other.n / (self.n + other.n)
        delta = other.means - self.means
        return ScatterStats(
            n=self.n + other.n,
            means=self.means + delta * weight,
            lows=np.minimum(self.lows, other.lows),
            highs=np.maximum(self.highs, other.highs),
            products=self.products
            + other.products
            + np.outer(delta, delta) * self.n * weight,
        )


def compute_scatter_stats(
    df: DataFrame, columns: Sequence[str], group_col: str | None = None
) -> dict[int, ScatterStats]:
    """Compute scatter statistics over complete rows, keyed by ``group_col`` value (0 if ungrouped)."""
    stats_by_group: dict[int, ScatterStats] = {}
    num_cols = len(columns)
    for row in pairwise_moments(
        df.filter(all_finite(columns)), columns, group_col
    ).collect():
        if row.part not in stats_by_group:
            stats_by_group[row.part] = ScatterStats(
                row.n, *np.zeros((3, num_cols)), np.zeros((num_cols, num_cols))
            )
        stats, i = stats_by_group[row.part], row.i
        stats.means[i], stats.lows[i], stats.highs[i] = row.mean_x, row.min_x, row.max_x
        stats.products[i, row.j] = row.sxy
    return stats_by_group


def as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert a batch of numeric columns to a matrix of doubles, with nulls as NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns], float
    ).T


def _clip_correlation(r: Column) -> Column:
    return F.when(F.abs(r) > 1, F.signum(r)).otherwise(r)


class _PairwiseMoments(NamedTuple):
    """Entry [i, j] of each matrix describes column i over the rows where i and j are both finite."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _compute_batch_moments(rows: np.ndarray) -> _PairwiseMoments:
    is_finite = np.isfinite(rows)
    mask = is_finite.astype(float)
    # Center each column on its median to avoid losing precision when values have a large offset.
    shift = np.array(
        [
            np.median(column[valid]) if valid.any() else 0.0
            for column, valid in zip(rows.T, is_finite.T)
        ]
    )
    centered = np.where(is_finite, rows - shift, 0.0)
    n, total = mask.T @ mask, centered.T @ mask
    offset = total / np.maximum(n, 1)
    return _PairwiseMoments(
        n=n,
        mean=shift[:, None] + offset,
        squares=np.maximum((centered * centered).T @ mask - total * offset, 0),
        products=centered.T @ centered - n * (offset * offset.T),
        low=_pairwise_minimum(rows, is_finite),
        high=-_pairwise_minimum(-rows, is_finite),
    )


def _pairwise_minimum(rows: np.ndarray, is_finite: np.ndarray) -> np.ndarray:
    """Return the minimum of column i where j is finite, rescanning only if j is missing at i's argmin."""
    values = np.where(is_finite, rows, np.inf)
    minimums = np.tile(values.min(axis=0)[:, None], rows.shape[1])
    for i, j in np.argwhere(~is_finite[values.argmin(axis=0)]):
        minimums[i, j] = values[:, i].min(where=is_finite[:, j], initial=np.inf)
    return minimums


def _merge_moments(a: _PairwiseMoments, b: _PairwiseMoments) -> _PairwiseMoments:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    weight = b.n / np.maximum(a.n + b.n, 1)
    delta = b.mean - a.mean
    return _PairwiseMoments(
        n=a.n + b.n,
        mean=np.where(a.n > 0, a.mean + delta * weight, b.mean),
        squares=a.squares + b.squares + delta * delta * a.n * weight,
        products=a.products + b.products + delta * delta.T * a.n * weight,
        low=np.minimum(a.low, b.low),
        high=np.maximum(a.high, b.high),
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    moments_by_group: dict[float, _PairwiseMoments] = {}
    for batch in batches:
        columns = as_matrix(batch).T
        for group in np.unique(columns[-1]):
            moments = _compute_batch_moments(
                columns[:-1].compress(columns[-1] == group, axis=1).T
            )
            moments_by_group[group] = (
                _merge_moments(moments_by_group[group], moments)
                if group in moments_by_group
                else moments
            )
    for group, moments in moments_by_group.items():
        i, j = np.indices(moments.n.shape, dtype=np.int32)
        matrices = {
            "part": np.full_like(i, group),
            "i": i,
            "j": j,
            "n": moments.n.astype(np.int64),
            "mean_x": moments.mean,
            "mean_y": moments.mean.T,
            "sxx": moments.squares,
            "syy": moments.squares.T,
            "sxy": moments.products,
            "min_x": moments.low,
            "max_x": moments.high,
            "min_y": moments.low.T,
            "max_y": moments.high.T,
        }
        yield pa.record_batch(
            {name: matrix.ravel() for name, matrix in matrices.items()}
        )
