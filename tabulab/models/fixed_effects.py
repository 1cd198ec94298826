"""Two-way fixed effects least squares, where one categorical column may have millions of levels.

The weights of the high-cardinality (``wide``) column are eliminated from the normal equations level by
level (Frisch and Waugh 1933), leaving a small dense system that is solved exactly. Each eliminated
weight is then recovered as the mean residual of its level and kept in a DataFrame.

Levels with few rows tend to overfit. A ridge penalty on the wide weights is equivalent to adding that many
zero-residual rows to each level, so the same elimination also fits random effects (Henderson 1975).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulab.models.linear import LinearModel
from tabulab.models.training import BLOCK_ROWS, sum_over_partitions
from tabulab.operators.joins import lookup_join
from tabulab.operators.moments import as_matrix
from tabulab.runtime import stage
from tabulab.sources.files import create_literal_df

MAX_NARROW_LEVELS = 2048


@dataclass(frozen=True)
class FixedEffects:
    """A ``linear`` model plus ``effects``: for each categorical column, a table of ``weight`` per level."""

    linear: LinearModel
    effects: Mapping[str, DataFrame]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``prediction`` column. Unseen levels get weight 0, the average across levels."""
        scored_df = self.linear.transform(df)
        for column, weights_df in self.effects.items():
            joined_df = lookup_join(
                scored_df, weights_df.withColumnRenamed("weight", "_effect"), [column]
            )
            prediction = F.expr("prediction + coalesce(_effect, 0)")
            scored_df = joined_df.withColumn("prediction", prediction).drop("_effect")
        return scored_df


def fit_fixed_effects(
    df: DataFrame,
    feature_cols: Sequence[str],
    narrow: str,
    wide: str,
    penalty: float = 0.0,
) -> FixedEffects | None:
    """Fit ``label`` on rows that have no missing values, or return None if the input is empty.

    Each column's weights are centred on 0. The ``narrow`` column may have up to 2,048 levels. If the
    system is rank-deficient, as when two levels only occur together, a small-norm solution is chosen.
    ``penalty`` is the L2 regularization strength for the ``wide`` weights; infinity forces them to 0.
    """
    df = stage(df.select(narrow, wide, *feature_cols, "label"))
    levels = sorted(
        level for (level,) in df.select(narrow).distinct().take(MAX_NARROW_LEVELS + 1)
    )
    if len(levels) > MAX_NARROW_LEVELS:
        raise ValueError(
            f"{narrow} has over {MAX_NARROW_LEVELS} levels; only the wide column may."
        )
    if not levels:
        return None

    def create_level_lookup(values: Sequence, column_ddl: str) -> DataFrame:
        return create_literal_df(
            df.sparkSession,
            zip(levels, values),
            f"{df.schema[:1].toDDL()}, {column_ddl}",
        )

    numeric_cols = [*feature_cols, "label"]
    encoded_df = df.join(
        F.broadcast(create_level_lookup(range(len(levels)), "_code int")), narrow
    )
    singletons_df = encoded_df.selectExpr(
        "array(named_struct('_code', _code, '_rows', 1L)) AS _levels", *numeric_cols
    )
    sum_exprs = [F.sum(name).alias(name) for name in numeric_cols]
    pair_sums_df = encoded_df.groupBy(wide, "_code").agg(
        F.count("*").alias("_rows"), *sum_exprs
    )
    grouped_df = stage(
        pair_sums_df.groupBy(wide).agg(
            F.expr("collect_list(struct(_code, _rows)) AS _levels"), *sum_exprs
        )
    )
    gram_size = len(levels) + len(numeric_cols)
    compute_gram = partial(_products, len(levels), len(numeric_cols))
    total_gram = sum_over_partitions(singletons_df, partial(compute_gram, 0)).reshape(
        gram_size, -1
    )
    between_gram = sum_over_partitions(
        grouped_df.drop(wide), partial(compute_gram, penalty)
    ).reshape(gram_size, -1)

    scale = np.sqrt(np.where(total_gram.diagonal() > 0, total_gram.diagonal(), 1))
    within_gram = (total_gram - between_gram) / np.outer(scale, scale)
    eigenvalues, eigenvectors = np.linalg.eigh(within_gram[:-1, :-1])
    eigenvectors = eigenvectors[:, eigenvalues > 1e-12]
    eigenvalues = eigenvalues[eigenvalues > 1e-12]
    solution = (
        eigenvectors
        @ (within_gram[-1, :-1] @ eigenvectors / eigenvalues)
        * scale[-1]
        / scale[:-1]
    )
    effects = solution[: len(levels)]
    slopes = solution[len(levels) :]

    narrow_effects = {
        narrow: create_level_lookup(effects - effects.mean(), "weight double")
    }
    fitted_df = FixedEffects(
        LinearModel.from_vector(feature_cols, [*slopes, effects.mean()]), narrow_effects
    ).transform(df)
    weight = F.expr("sum(label - prediction)") / (F.count("*") + penalty)
    wide_effects_df = stage(fitted_df.groupBy(wide).agg(weight.alias("weight")))
    mean_weight = wide_effects_df.select(F.avg("weight")).first()[0]
    centred_df = wide_effects_df.withColumn("weight", F.col("weight") - mean_weight)
    intercept = effects.mean() + mean_weight
    return FixedEffects(
        LinearModel.from_vector(feature_cols, [*slopes, intercept]),
        narrow_effects | {wide: centred_df},
    )


def fit_random_effects(
    df: DataFrame, feature_cols: Sequence[str], narrow: str, wide: str
) -> FixedEffects | None:
    """Fit like ``fit_fixed_effects``, shrinking the ``wide`` weights using the estimated variance ratio."""
    df = stage(df.select(narrow, wide, *feature_cols, "label"))
    if (unpenalized := fit_fixed_effects(df, feature_cols, narrow, wide)) is None:
        return None
    without_wide = FixedEffects(
        unpenalized.linear, {narrow: unpenalized.effects[narrow]}
    )
    return fit_fixed_effects(
        df, feature_cols, narrow, wide, variance_ratio(without_wide.transform(df), wide)
    )


def variance_ratio(scored_df: DataFrame, column: str) -> float:
    """Return the ratio of within-level residual variance to the variance of the true level means.

    Both are estimated by one-way ANOVA. The ratio is infinite if the levels differ no more than
    expected by chance, if there is only one level, or if every level has only one row.
    """
    level_stats_df = scored_df.groupBy(column).agg(
        F.expr("double(count(*)) AS n"),
        F.expr("avg(label - prediction) AS mean"),
        F.expr("var_pop(label - prediction) AS variance"),
    )
    agg_exprs = (
        "count(*)",
        "sum(n)",
        "sum(n * n)",
        "sum(n * mean)",
        "sum(n * mean * mean)",
        "sum(n * variance)",
    )
    num_levels, n, sum_sq_sizes, total, sum_sq_means, ss_within = (
        level_stats_df.selectExpr(*agg_exprs).first()
    )
    if num_levels < 2 or n == num_levels:
        return math.inf
    within_var = ss_within / (n - num_levels)
    between_var = (sum_sq_means - total**2 / n - (num_levels - 1) * within_var) / (
        n - sum_sq_sizes / n
    )
    return within_var / between_var if between_var > 0 else math.inf


def _products(
    levels: int, numbers: int, penalty: float, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Sum the outer product of each group's level counts and column sums, divided by its size plus ``penalty``."""
    gram = np.zeros((levels + numbers, levels + numbers))
    for groups in (
        block for batch in batches for block in pa.table(batch).to_batches(BLOCK_ROWS)
    ):
        (codes, row_counts), level_counts = groups[
            "_levels"
        ].flatten().flatten(), np.zeros((len(groups), levels))
        level_counts[
            np.arange(len(groups)).repeat(pc.list_value_length(groups["_levels"])),
            codes,
        ] = row_counts
        sums = np.hstack([level_counts, as_matrix(groups.drop_columns("_levels"))])
        gram += sums.T @ (sums / (level_counts.sum(axis=1, keepdims=True) + penalty))
    return gram.ravel()
