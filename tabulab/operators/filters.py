"""Row filters based on completeness or on thresholds computed from the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulab.functions.names import as_column
from tabulab.functions.numbers import all_finite, finite_or_null
from tabulab.operators.reshape import with_pushdown_barrier


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all ``columns`` are finite. Every input column is computed, so prune first."""
    return with_pushdown_barrier(df).filter(all_finite(columns))


def drop_max_rows(df: DataFrame, column: str) -> DataFrame:
    """Drop all rows equal to the column's maximum, and rows where it is null or non-finite."""
    value = finite_or_null(column)
    return df.filter(value < df.select(F.max(value)).scalar())


def within_sigmas(df: DataFrame, column: str, sigmas: float = 3.0) -> Column:
    """Return a predicate for values within ``sigmas`` sample standard deviations of the mean.

    The bounds are inclusive. They are computed eagerly to allow predicate pushdown to the file scan.
    """
    value = finite_or_null(column)
    margin = sigmas * F.stddev_samp(value)
    # Floating-point error can make the mean of a constant column differ from its value.
    mean = F.when(margin == 0, F.min(value)).otherwise(F.avg(value))
    return as_column(column).between(*df.select(mean - margin, mean + margin).first())
