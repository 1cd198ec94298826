"""Deterministic splits, folds and samples, independent of row order and file layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulab.functions.numbers import bucketize, deterministic_uniform
from tabulab.operators.joins import lookup_join
from tabulab.operators.ordering import with_index, with_position
from tabulab.runtime import stage


def with_holdout(
    df: DataFrame, key: str, test_fraction: float = 0.3, seed: int = 42
) -> DataFrame:
    """Add ``split_name``, assigning each key to 'test' with probability ``test_fraction``, else 'train'."""
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not at {test_fraction}."
        )
    is_test = deterministic_uniform([key], seed) < test_fraction
    return df.withColumn("split_name", F.when(is_test, "test").otherwise("train"))


def with_consecutive_folds(
    df: DataFrame, order_by: Sequence[Column | str], num_folds: int = 5
) -> tuple[DataFrame, int]:
    """Add a ``fold`` column that splits the ordered rows into contiguous folds; also return the row count.

    If the rows do not divide evenly, the first folds each get one extra row.
    """
    indexed_df, row_count = with_position(df, order_by)
    fold_size, remainder = divmod(row_count, num_folds)
    last_positions = [
        fold * fold_size + min(fold, remainder) - 1 for fold in range(1, num_folds)
    ]
    return (
        indexed_df.withColumn("fold", bucketize("position", last_positions)).drop(
            "position"
        ),
        row_count,
    )


def with_stratified_folds(
    df: DataFrame, label: str, key: str, num_folds: int = 5, seed: int = 0
) -> tuple[DataFrame, int]:
    """Assign each row a random ``fold``, stratified by label; also return the row count."""
    randomized_df = df.withColumn("_draw", deterministic_uniform([key], seed))
    indexed_df, row_count = with_position(randomized_df, [label, "_draw", key])
    fold = (F.col("position") % num_folds).cast("int")
    return indexed_df.withColumn("fold", fold).drop("position", "_draw"), row_count


def with_interleaved_folds(
    df: DataFrame, label: str, key: str, num_folds: int = 5
) -> DataFrame:
    """Assign a 0-based ``fold`` round-robin within each label, ordered by the unique ``key``."""
    indexed_df = with_index(df, "fold", [key], by=[label])
    return indexed_df.withColumn("fold", (F.col("fold") % num_folds).cast("int"))


def sample_per_group(
    df: DataFrame, by: Sequence[str], key: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows per group without replacement, adding the group size as ``eligible_rows``."""
    group_sizes_df = stage(df.groupBy(*by).agg(F.count("*").alias("eligible_rows")))
    randomized_df = lookup_join(df, group_sizes_df, by, "inner").withColumn(
        "_draw", deterministic_uniform([key], seed)
    )
    # The sample is the rows with the lowest random values. Pre-filter so that only likely candidates
    # are shuffled: the probability that fewer than ``size`` rows pass this filter is below 1e-40.
    candidates_df = randomized_df.filter(
        F.col("_draw") * F.col("eligible_rows") < 2 * size + 200
    )
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy("_draw", key))
    sampled_df = candidates_df.withColumn("_place", row_number).filter(
        F.col("_place") <= size
    )
    return sampled_df.select(*df.columns, "eligible_rows")
