"""Exact k-nearest-neighbour classification using a grid join."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulab.functions.names import quoted, sql_double_literal
from tabulab.models.training import score_distinct
from tabulab.operators.filters import drop_incomplete_rows
from tabulab.operators.joins import fits_broadcast
from tabulab.operators.reshape import stack
from tabulab.operators.scaling import column_statistics
from tabulab.runtime import stage

_GRID_AXES = 8
# Search radius in cell widths. Below 0.5, a search crosses at most one cell boundary per axis.
_SEARCH_RADIUS_CELLS = 0.499
# A search overlaps roughly this many cells, raised to the power of the number of axes.
_CELLS_PER_AXIS = 1.8
# The cell width is halved until a typical query has at most this many candidates per neighbour.
_POINTS_PER_NEIGHBOUR = 128
_MAX_HALVINGS = 20


@dataclass(frozen=True)
class NearestNeighbours:
    """The training rows eligible to be neighbours, and the grid used to search them.

    Each query is joined only to the cells within its search radius. If the radius contains ``k``
    points, the ``k`` closest are the exact nearest neighbours. Queries in sparser regions are retried
    with double the cell width and radius, so no neighbour is missed.
    """

    inputs: tuple[str, ...]
    k: int
    points: DataFrame | None
    axes: tuple[str, ...] = ()
    cell_width: float = 1.0

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``votes`` for label 1, ``farthest`` (k-th neighbour's squared distance) and ``prediction``."""
        if self.points is None:
            votes_df = df.selectExpr(
                "*", "int(NULL) AS votes", "double(NULL) AS farthest"
            )
        else:
            votes_df = score_distinct(df, self.inputs, self._search)
        return votes_df.withColumn(
            "prediction", (F.col("votes") * 2 > self.k).cast("int")
        )

    def candidates(self, query_df: DataFrame, width: float) -> DataFrame:
        """Join each query to every ``_point`` in the cells of size ``width`` within its search radius."""
        # Bit i of ``_crossed`` is set if the cell lies across the nearest cell boundary on axis i.
        crossing_mask = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(self.axes) - 1)))
        distance_terms, cell_exprs = [], []
        for i, coord in enumerate(_grid_coordinate_exprs(self.axes, width)):
            offset = f"{coord} - rint({coord})"
            crossed = f"getbit(_crossed, {i})"
            distance_terms.append(f"if({crossed} = 1, pow(0.5 - abs({offset}), 2), 0)")
            cell_exprs.append(
                f"rint({coord}) + if({crossed} = 1, signum({offset}), 0) AS _cell{i}"
            )
        query_cells = query_df.withColumn("_crossed", crossing_mask).filter(
            f"{' + '.join(distance_terms)} < 0.25"
        )
        point_cells = self.points.selectExpr("_point", *_cells(self.axes, width))
        joined_df = query_cells.selectExpr("*", *cell_exprs).join(
            point_cells, point_cells.columns[1:]
        )
        return joined_df.drop("_crossed", *point_cells.columns[1:])

    def _search(self, query_df: DataFrame) -> DataFrame:
        query_df = stage(query_df)
        width = self.cell_width
        resolved_dfs = []
        while True:
            votes_df = stage(
                query_df.join(
                    self._vote_within(query_df, width), list(self.inputs), "left"
                )
            )
            resolved_dfs.append(votes_df.filter("votes IS NOT NULL"))
            query_df = votes_df.filter("votes IS NULL").select(*self.inputs)
            if query_df.isEmpty():
                return stack(resolved_dfs)
            width *= 2

    def _vote_within(self, query_df: DataFrame, width: float) -> DataFrame:
        distance_sql = " + ".join(
            f"pow(double({x}) - _point.{x}, 2)" for x in map(quoted, self.inputs)
        )
        candidates_df = self.candidates(query_df, width).withColumn(
            "_distance", F.expr(distance_sql)
        )
        radius = _SEARCH_RADIUS_CELLS * width
        in_radius_df = candidates_df.filter(F.col("_distance") <= radius * radius)
        return (
            _top_k_per_input(
                in_radius_df, self.inputs, ["_distance", "_point._id"], self.k
            )
            .groupBy(*self.inputs)
            .agg(
                F.count("*").alias("_found"),
                F.sum("_point._label").cast("int").alias("votes"),
                F.max("_distance").alias("farthest"),
            )
            .filter(F.col("_found") == self.k)
            .drop("_found")
        )


def fit_neighbours(
    df: DataFrame, inputs: Sequence[str], label: str, key: str, k: int = 3
) -> NearestNeighbours:
    """Fit a k-nearest-neighbour classifier using Euclidean distance, breaking ties by smallest ``key``.

    Among rows with identical features, only the ``k`` smallest keys can be selected, so the rest are
    dropped. With fewer than ``k`` training rows, the model predicts null.
    """
    labelled_df = df.filter(F.col(label).isin(0, 1))
    train_df = labelled_df.select(
        *inputs, F.col(key).alias("_id"), F.col(label).alias("_label")
    )
    pruned_df = stage(
        _top_k_per_input(drop_incomplete_rows(train_df, inputs), inputs, ["_id"], k)
    )
    count = pruned_df.count()
    if count < k:
        return NearestNeighbours(tuple(inputs), k, None)
    feature_stats = sorted(
        column_statistics(pruned_df, inputs).collect(),
        key=lambda row: -row.population_std,
    )
    axes = tuple(row.feature for row in feature_stats[:_GRID_AXES])
    # Start at twice the side length of a hypercube that would hold k uniformly distributed points.
    spans = [row.span for row in feature_stats if row.span > 0] or [1.0]
    width = 2 * math.exp((sum(map(math.log, spans)) + math.log(k / count)) / len(spans))
    points = pruned_df.select(F.struct("*").alias("_point"))
    for _ in range(_MAX_HALVINGS):
        # Subtract k because up to k points in a cell can be duplicates, which smaller cells cannot separate.
        expected_candidates = (
            _mean_cell_occupancy(points, axes, width) - k
        ) * _CELLS_PER_AXIS ** len(axes)
        if expected_candidates <= _POINTS_PER_NEIGHBOUR * k:
            break
        width /= 2
    # If the points are too large to broadcast, use a sort-merge join so AQE can split skewed partitions.
    points = F.broadcast(points) if fits_broadcast(pruned_df) else points.hint("merge")
    return NearestNeighbours(tuple(inputs), k, points, axes, width)


def _grid_coordinate_exprs(
    axes: Sequence[str], width: float, prefix: str = ""
) -> list[str]:
    return [f"({prefix}{quoted(name)} / {sql_double_literal(width)})" for name in axes]


def _cells(axes: Sequence[str], width: float) -> list[str]:
    return [
        f"rint({coord}) AS _cell{i}"
        for i, coord in enumerate(_grid_coordinate_exprs(axes, width, "_point."))
    ]


def _mean_cell_occupancy(points: DataFrame, axes: Sequence[str], width: float) -> float:
    """Return the number of points in each point's cell, averaged over all points."""
    cells_df = points.selectExpr(*_cells(axes, width))
    counts_df = cells_df.groupBy(cells_df.columns).agg(F.count("*").alias("n"))
    return counts_df.selectExpr("sum(pow(n, 2)) / sum(n)").first()[0]


def _top_k_per_input(
    df: DataFrame, inputs: Sequence[str], order_by: list[str], k: int
) -> DataFrame:
    """Keep the first ``k`` rows for each distinct feature vector.

    Spark applies the rank limit within each task first, so a hot key is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*inputs).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") <= k).drop("_place")
    )
