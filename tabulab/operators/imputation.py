"""Compute imputation values from one DataFrame and apply them to any batch or streaming DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulab.functions.numbers import finite_or_null, round_to_step
from tabulab.operators.joins import lookup_join
from tabulab.operators.quantiles import summarize
from tabulab.runtime import stage


def exact_median(df: DataFrame, column: str) -> float | None:
    """Return the median of the finite values, or None if there are none."""
    return summarize(df, column).first()["median"]


def group_medians(
    df: DataFrame, column: str, by: Sequence[str], step: float | None = None
) -> DataFrame:
    """Return each group's exact median as ``fill_value``, rounded to a multiple of ``step`` if given."""
    median = F.col("median") if step is None else round_to_step("median", step)
    return stage(summarize(df, column, by).select(*by, median.alias("fill_value")))


def fill_by_group(df: DataFrame, column: str, fill_values: DataFrame) -> DataFrame:
    """Replace null and non-finite values with their group's ``fill_value``, or null if it has none."""
    by = [name for name in fill_values.columns if name != "fill_value"]
    imputed = F.coalesce(finite_or_null(column), "fill_value")
    return (
        lookup_join(df, fill_values, by).withColumn(column, imputed).select(df.columns)
    )
