"""Per-arm summary statistics from which all the hypothesis tests are computed.

An experiment is a combination of the ``by`` columns. Each aggregation returns one row per experiment
and ``arm``; none requires all the rows of an arm, or of a value, to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulab.functions.names import as_column
from tabulab.functions.numbers import finite_or_null
from tabulab.functions.probability import (
    normal_sf,
    polynomial_sql,
    clamp_p_value,
    with_normal_quantile,
)
from tabulab.operators.ordering import expand_runs, with_running_total
from tabulab.operators.quantiles import (
    MEAN_SQL,
    SUM_OF_SQUARES_SQL,
    quantile,
    value_at_index_sql,
)

# Polynomial coefficients, constant term first, from Royston (1995), "Remark AS R94: a remark on
# algorithm AS 181: the W-test for normality": corrections to the two outermost weights, and the
# normalising transformation of W for samples of 4 to 11 values and of 12 or more.
_OUTER_WEIGHT_COEFFS = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_SECOND_WEIGHT_COEFFS = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_SMALL_N_BOUND_COEFFS = (-2.273, 0.459)
_SMALL_N_MEAN_COEFFS = (0.5440, -0.39978, 0.025054, -0.0006714)
_SMALL_N_LOG_STD_COEFFS = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_N_MEAN_COEFFS = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_N_LOG_STD_COEFFS = (-0.4803, -0.082676, 0.0030302)


def select_observations(
    df: DataFrame,
    group: Column | str,
    metric: str,
    arms: Sequence,
    by: Sequence[str] = (),
) -> DataFrame:
    """Select the rows whose ``arm`` is one of ``arms`` and whose ``value`` is finite."""
    value = finite_or_null(metric).cast("double").alias("value")
    observations_df = df.select(*by, as_column(group).alias("arm"), value)
    return observations_df.filter(F.col("arm").isin(*arms)).dropna()


def compute_moments(observations_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``mean`` and ``ss``, the sum of squared deviations from the mean."""
    return observations_df.groupBy(*by, "arm").agg(
        F.count("*").alias("n"),
        F.avg("value").alias("mean"),
        F.expr("var_pop(value) * count(*) AS ss"),
    )


def compute_distribution_stats(ranked_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the moments, the ``median``, and the moments of the absolute deviations from the median."""
    return _with_median_deviations(
        ranked_df.groupBy(*by, "arm").agg(*_distribution_aggregates())
    )


def compute_distribution_stats_with_normality(
    ranked_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the columns of ``compute_distribution_stats``, plus Shapiro-Wilk's ``w`` and ``normality_p``.

    Both are null for a constant arm or one with fewer than three values. Royston calibrated the
    p-value for up to 5,000 values; it is extrapolated for larger samples.
    """
    expanded_df = expand_runs(ranked_df, "below", "ties")
    normal_scores_df = with_normal_quantile(
        expanded_df, F.expr("(below + 0.625D) / (size + 0.25D)"), "z"
    )
    stats_df = normal_scores_df.groupBy(*by, "arm").agg(
        *_distribution_aggregates(),
        F.expr("sum(z * z) AS zz"),
        F.expr("sum(z * (value - centre)) AS zx"),
        F.expr("max(z) AS z1"),
        F.expr("max(if(below = size - 2, z, NULL)) AS z2"),
        F.expr("max(value) - min(value) AS span1"),
        F.expr(
            f"{value_at_index_sql('size - 2')} - {value_at_index_sql('1')} AS span2"
        ),
    )
    return _with_shapiro_wilk(_with_median_deviations(stats_df))


def compute_rank_sums(
    counts_df: DataFrame, arms: Sequence, by: Sequence[str]
) -> DataFrame:
    """Compute ``rank_sum`` and ``rank_ss`` of the pooled, tie-averaged ranks from per-arm value counts.

    Ranks are centred on their mean, so their sum of squares already includes the tie correction.
    """
    arm_counts = [
        F.struct(
            F.lit(arm).cast(counts_df.schema["arm"].dataType).alias("arm"),
            F.sum(F.when(F.col("arm") == arm, F.col("ties"))).alias("rows"),
        )
        for arm in arms
    ]
    pooled_df = counts_df.groupBy(*by, "value").agg(
        F.sum("ties").alias("ties"), F.array(*arm_counts).alias("shares")
    )
    centred_rank = F.expr("below + (ties - total_ties) / 2 AS rank")
    return (
        with_running_total(pooled_df, "ties", ["value"], by)
        .select(*by, centred_rank, F.inline("shares"))
        .filter("rows > 0")
        .groupBy(*by, "arm")
        .agg(
            F.expr("sum(rows * rank) AS rank_sum"),
            F.expr("sum(rows * rank * rank) AS rank_ss"),
        )
    )


def _distribution_aggregates() -> list[Column]:
    # The sum of absolute deviations from the median is the upper half's sum minus the lower half's.
    lower_half_count = "greatest(least(ties, size DIV 2 - below), 0)"
    upper_half_count = "greatest(least(ties, below + ties - (size + 1) DIV 2), 0)"
    return [
        F.max("size").alias("n"),
        F.expr(f"{MEAN_SQL} AS mean"),
        F.expr(f"{SUM_OF_SQUARES_SQL} AS ss"),
        quantile(0.5).alias("median"),
        F.expr(
            f"sum(({upper_half_count} - {lower_half_count}) * (value - centre)) AS distance_sum"
        ),
        F.expr(
            f"min(value) = {value_at_index_sql('(size - 1) DIV 2')} "
            f"AND max(value) = {value_at_index_sql('size DIV 2')} AS equidistant"
        ),
    ]


def _with_median_deviations(stats_df: DataFrame) -> DataFrame:
    ss_around_median = "ss + n * pow(mean - median, 2)"
    deviation_ss = f"if(equidistant, 0, greatest({ss_around_median} - distance_sum * distance_sum / n, 0))"
    deviation_cols = {
        "distance_mean": F.expr("distance_sum / n"),
        "distance_ss": F.expr(deviation_ss),
    }
    return stats_df.withColumns(deviation_cols).drop("distance_sum", "equidistant")


def _with_shapiro_wilk(stats_df: DataFrame) -> DataFrame:
    """Add the Shapiro-Wilk statistic ``w`` and its p-value ``normality_p``.

    The inner weights are the rescaled normal scores z; a1 and a2 replace z1 and z2 at the ends.
    """
    small_n_deviate = (
        f"(-ln({polynomial_sql(_SMALL_N_BOUND_COEFFS, 'n')} - ln(1 - w)) - {polynomial_sql(_SMALL_N_MEAN_COEFFS, 'n')}) "
        f"/ exp({polynomial_sql(_SMALL_N_LOG_STD_COEFFS, 'n')})"
    )
    large_n_deviate = (
        f"(ln(1 - w) - {polynomial_sql(_LARGE_N_MEAN_COEFFS, 'ln(n)')}) "
        f"/ exp({polynomial_sql(_LARGE_N_LOG_STD_COEFFS, 'ln(n)')})"
    )
    column_exprs = {
        "norm": "if(n >= 3 AND ss > 0, sqrt(zz), NULL)",
        "z2": "if(n > 5, z2, 0)",
        "a1": f"z1 / norm + {polynomial_sql(_OUTER_WEIGHT_COEFFS, '1 / sqrt(n)')}",
        "a2": f"if(n > 5, z2 / norm + {polynomial_sql(_SECOND_WEIGHT_COEFFS, '1 / sqrt(n)')}, 0)",
        "rescale": "sqrt(try_divide(1 - 2 * a1 * a1 - 2 * a2 * a2, zz - 2 * z1 * z1 - 2 * z2 * z2))",
        "ax": "CASE WHEN n = 3 THEN sqrt(0.5D) * span1 "
        "ELSE a1 * span1 + a2 * span2 + rescale * (zx - z1 * span1 - z2 * span2) END",
        "w": "if(norm IS NULL, NULL, least(ax * ax / ss, 1))",
        "deviate": f"if(n <= 11, {small_n_deviate}, {large_n_deviate})",
    }
    for name, expr in column_exprs.items():
        stats_df = stats_df.withColumn(name, F.expr(expr))
    p_value = (
        F.when(F.expr("w = 1"), 1.0)
        .when(
            F.expr("w < 1 AND n = 3"), F.expr("6 / pi() * (asin(sqrt(w)) - pi() / 3)")
        )
        .when(F.expr("w < 1"), F.coalesce(normal_sf(F.col("deviate")), F.lit(0.0)))
    )
    temp_cols = {*column_exprs, "zz", "zx", "z1", "span1", "span2"} - {"w"}
    result_df = stats_df.withColumn("normality_p", p_value).drop(*temp_cols)
    return result_df.withColumn("normality_p", clamp_p_value(F.col("normality_p")))
