"""Gaussian kernel density estimation (KDE) on a grid, using Scott's rule for the bandwidth.

No sampling is used. Rows are first aggregated into bins much narrower than the kernel, each
represented by its centroid, and a bin is evaluated only at grid points within the kernel radius.
The approximation error stays within about 0.1% of the exact peak density.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulab.functions.names import array_literal
from tabulab.functions.numbers import finite_or_null
from tabulab.operators.joins import lookup_join
from tabulab.operators.quantiles import (
    QUARTILES,
    count_values,
    rank_value_counts,
    summarize_ranked,
)
from tabulab.runtime import target_partition_count, stage

_CELLS_PER_BANDWIDTH = 32
_PLANE_CELLS_PER_BANDWIDTH = 16
# Truncation radius in bandwidths. At this distance the kernel has decayed to 1e-14 of its peak.
_KERNEL_RADIUS = 8
# Two columns are treated as collinear if their unexplained variance ratio is below this value.
_SINGULARITY_TOLERANCE = 1e-12


def estimate_density_curves(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    grid_size: int = 100,
    cut: float = 3.0,
) -> DataFrame:
    """Estimate each group's ``density`` at evenly spaced ``x``, with its ``n`` and exact quartiles.

    The grid extends ``cut`` bandwidths beyond the min and max. Constant groups produce no rows.
    """
    value_counts = stage(count_values(df, column, by))
    summary = summarize_ranked(rank_value_counts(value_counts, by), by, QUARTILES)
    grids = stage(
        summary.filter("std > 0")
        .withColumn("h", F.expr("std * pow(n, -0.2D)"))
        .withColumn("origin", F.col("min_value") - cut * F.col("h"))
        .withColumn(
            "step",
            (F.col("max_value") + cut * F.col("h") - F.col("origin")) / (grid_size - 1),
        )
    )
    bins = (
        lookup_join(value_counts, grids, by, "inner")
        .withColumns({"u": F.expr("(value - origin) / h"), "du": F.expr("step / h")})
        .groupBy(*by, "du", F.floor(F.col("u") * _CELLS_PER_BANDWIDTH))
        .agg(F.sum("ties").alias("mass"), F.expr("sum(u * ties) / sum(ties) AS u"))
    )
    kernel_sums = (
        bins.withColumn("grid_index", _explode_indexes_in_radius("u", "du", grid_size))
        .groupBy(*by, "grid_index")
        .agg(F.expr("sum(mass * exp(-0.5D * pow(grid_index * du - u, 2))) AS height"))
    )
    grid_points = grids.withColumn("grid_index", _explode_grid_indexes(grid_size))
    return grid_points.join(kernel_sums, [*by, "grid_index"], "left").select(
        *by,
        "grid_index",
        "n",
        F.expr("origin + grid_index * step AS x"),
        F.expr("coalesce(height, 0) / (n * h * sqrt(2 * pi())) AS density"),
        *QUARTILES,
    )


def estimate_density_surfaces(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    grid_size: int = 100,
    cut: float = 3.0,
) -> DataFrame:
    """Estimate the joint ``density`` of each column pair on a square grid of ``x`` and ``y``.

    The kernel covariance is proportional to the pair's covariance. Collinear pairs produce no rows.
    """
    coordinates = [
        F.struct(
            F.lit(index).alias("pair"),
            finite_or_null(x).cast("double").alias("x"),
            finite_or_null(y).cast("double").alias("y"),
        )
        for index, (x, y) in enumerate(pairs)
    ]
    values = df.select(F.inline(F.array(*coordinates))).dropna()
    grids = stage(_build_2d_grids(values, grid_size, cut))

    # In (u, v) coordinates the kernel is a standard normal. Broadcasting is safe: one row per pair.
    bins = (
        values.join(F.broadcast(grids), "pair")
        .selectExpr(
            "pair", "(x - x0) / hx AS u", "(y - y0 - slope * (x - x0)) / hv AS v"
        )
        .groupBy(
            "pair",
            *(F.floor(F.col(axis) * _PLANE_CELLS_PER_BANDWIDTH) for axis in "uv"),
        )
        .agg(F.count("*").alias("mass"), F.avg("u").alias("u"), F.avg("v").alias("v"))
        .repartition(target_partition_count(df.sparkSession))
    )
    grid_steps = grids.selectExpr(
        "pair", "dx / hx AS du", "dy / hv AS dv", "slope * dx / hv AS shear"
    )
    kernel_sum_sql = (
        "sum(mass * exp(-0.5D * (pow(x_index * du - u, 2) + pow(y_index * dv - w, 2))))"
    )
    kernel_sums = (
        bins.join(F.broadcast(grid_steps), "pair")
        .withColumn("x_index", _explode_indexes_in_radius("u", "du", grid_size))
        .withColumn("w", F.expr("v + shear * x_index"))
        .withColumn("y_index", _explode_indexes_in_radius("w", "dv", grid_size))
        .groupBy("pair", "x_index", "y_index")
        .agg(F.expr(kernel_sum_sql).alias("height"))
    )
    feature_names = F.get(array_literal(pairs, "array<string>"), "pair")
    grid_points = grids.withColumn("x_index", _explode_grid_indexes(grid_size))
    grid_points = grid_points.withColumn("y_index", _explode_grid_indexes(grid_size))
    return grid_points.join(kernel_sums, ["pair", "x_index", "y_index"], "left").select(
        feature_names[0].alias("feature_x"),
        feature_names[1].alias("feature_y"),
        "x_index",
        "y_index",
        "n",
        F.expr("x0 + x_index * dx AS x"),
        F.expr("y0 + y_index * dy AS y"),
        F.expr("coalesce(height, 0) / (2 * pi() * n * hx * hv) AS density"),
    )


def _build_2d_grids(values: DataFrame, grid_size: int, cut: float) -> DataFrame:
    """Compute each pair's bandwidths (hx, and hv for y given x), slope, grid origin and spacing."""
    return (
        values.groupBy("pair")
        .agg(
            F.count("*").alias("n"),
            F.expr("stddev_samp(x) * pow(count(*), -1D / 6) AS hx"),
            F.expr("stddev_samp(y) * pow(count(*), -1D / 6) AS hy"),
            F.expr(
                "try_divide(covar_samp(x, y), stddev_samp(x) * stddev_samp(y)) AS r"
            ),
            *(F.min(axis).alias(f"min_{axis}") for axis in "xy"),
            *(F.max(axis).alias(f"max_{axis}") for axis in "xy"),
        )
        .filter(F.expr("1 - r * r") > _SINGULARITY_TOLERANCE)
        .selectExpr(
            "pair",
            "n",
            "hx",
            "hy * sqrt(1 - r * r) AS hv",
            "r * hy / hx AS slope",
            *(f"min_{a} - {cut}D * h{a} AS {a}0" for a in "xy"),
            *(
                f"(max_{a} - min_{a} + 2 * {cut}D * h{a}) / {grid_size - 1} AS d{a}"
                for a in "xy"
            ),
        )
    )


def _explode_grid_indexes(grid_size: int) -> Column:
    return F.expr(f"explode(sequence(0, {grid_size - 1}))")


def _explode_indexes_in_radius(
    center_col: str, step_col: str, grid_size: int
) -> Column:
    """Generate one row per grid index within the kernel radius; center and step are in bandwidths."""
    first = f"greatest(ceil(({center_col} - {_KERNEL_RADIUS}) / {step_col}), 0)"
    last = (
        f"least(floor(({center_col} + {_KERNEL_RADIUS}) / {step_col}), {grid_size - 1})"
    )
    return F.expr(
        f"explode(if({first} <= {last}, sequence(int({first}), int({last})), NULL))"
    )
