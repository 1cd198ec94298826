"""Exact ranks, quantiles and summary statistics for groups of any size.

Spark's exact ``percentile`` holds all distinct values of a group in one task. This module instead
builds a frequency table and ranks it across the cluster. A quantile is then an ordinary
aggregate that selects the one or two rows at its position.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulab.functions.names import as_column, sql_double_literal
from tabulab.functions.numbers import is_finite
from tabulab.operators.ordering import with_running_total

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# Aggregates over ranked values. Constant groups are special-cased to give an exact mean and zero variance.
MEAN_SQL = "if(min(value) = max(value), double(min(value)), max(centre))"
SUM_OF_SQUARES_SQL = (
    "if(min(value) = max(value), 0D, sum(ties * (value - centre) * (value - centre)))"
)


def count_values(
    df: DataFrame, value: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences (``ties``) of each distinct finite ``value`` per group."""
    values_df = (
        df.select(*by, as_column(value).alias("value"))
        .filter(is_finite("value"))
        .dropna()
    )
    return values_df.groupBy(*by, "value").agg(F.count("*").alias("ties"))


def rank_value_counts(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank ``count_values`` output, adding the rows ``below`` each value, group ``size`` and mean (``centre``)."""
    weighted_df = counts_df.withColumn("amount", F.expr("double(value) * ties"))
    return with_running_total(
        weighted_df, "ties", ["value"], by, also_total=["amount"]
    ).select(
        *counts_df.columns,
        "below",
        F.col("total_ties").alias("size"),
        F.expr("total_amount / total_ties AS centre"),
    )


def ranked_value_counts(
    df: DataFrame, value: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Build a column's ranked frequency table, from which any order statistic can be computed."""
    return rank_value_counts(count_values(df, value, by), by)


def average_rank() -> Column:
    """Return the 1-based rank, averaged across ties, as an expression over ranked values."""
    return F.expr("below + (ties + 1) / 2")


def value_at_index_sql(index: str) -> str:
    """Return a SQL aggregate over ranked values that selects the sorted group's value at a 0-based index."""
    return f"max(if({index} BETWEEN below AND below + ties - 1, double(value), NULL))"


def quantile(probability: float) -> Column:
    """Return an aggregate over ranked values for the quantile, interpolated at position p * (n - 1)."""
    if not 0 <= probability <= 1:
        raise ValueError(f"A quantile lies between 0 and 1, not at {probability}.")
    p = sql_double_literal(probability)
    low = value_at_index_sql(f"floor({p} * (size - 1))")
    high = value_at_index_sql(f"ceil({p} * (size - 1))")
    return F.expr(f"{low} + ({p} * (max(size) - 1)) % 1 * ({high} - {low})")


def summarize_ranked(
    ranked_df: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Like ``summarize``, but for values that are already ranked."""
    return ranked_df.groupBy(*by).agg(
        F.expr("coalesce(max(size), 0) AS n"),
        F.expr(f"{MEAN_SQL} AS mean"),
        F.expr(f"sqrt(try_divide({SUM_OF_SQUARES_SQL}, max(size) - 1)) AS std"),
        F.min("value").alias("min_value"),
        *(quantile(probability).alias(name) for name, probability in quantiles.items()),
        F.max("value").alias("max_value"),
    )


def summarize(
    df: DataFrame,
    value: Column | str,
    by: Sequence[str] = (),
    quantiles: Mapping[str, float] = MEDIAN,
) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``std``, ``min_value``, the quantiles and ``max_value`` per group."""
    return summarize_ranked(ranked_value_counts(df, value, by), by, quantiles)


def approximate_percentiles(
    df: DataFrame,
    value: Column | str,
    percents: Sequence[int],
    by: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles in one pass using mergeable sketches; the rank error is about n / accuracy."""
    values_df = (
        df.select(*by, as_column(value).alias("value"))
        .filter(is_finite("value"))
        .dropna()
    )
    sketch = F.percentile_approx(
        "value", [percent / 100 for percent in percents], accuracy
    )
    percentiles_df = values_df.groupBy(*by).agg(
        F.count("*").alias("n"), sketch.alias("found")
    )
    percentile_map = F.map_from_arrays(F.lit(list(percents)), "found")
    return percentiles_df.select(
        *by, "n", F.explode(percentile_map).alias("percent_level", "value")
    )
