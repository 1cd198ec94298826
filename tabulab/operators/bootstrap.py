"""Percentile bootstrap confidence intervals for group means."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulab.functions.custom import apply_row_udf
from tabulab.functions.names import as_column
from tabulab.operators.joins import lookup_join
from tabulab.operators.quantiles import count_values
from tabulab.runtime import target_partition_count, stage

VALUES_PER_SHARD = 1024

_DOUBLE_ARRAY_TYPE = "array<double>"


def bootstrap_mean_intervals(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    num_resamples: int = 1000,
    confidence_level: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute each group's ``n``, ``mean`` and confidence interval (``ci_low``, ``ci_high``).

    A resample only draws a count for each distinct value, so the cost scales with the number of
    distinct values rather than rows. High-cardinality groups are resampled in shards, each drawing
    a Poisson-distributed number of rows, and the shard sums are added. Results are deterministic
    for the same data and seed.
    """
    counts_df = stage(count_values(df, as_column(value_col).cast("double"), by))
    mean_sql = "least(greatest(sum(value * ties) / sum(ties), min(value)), max(value))"
    group_stats_df = stage(
        counts_df.groupBy(*by).agg(
            F.sum("ties").alias("n"),
            F.expr(mean_sql).alias("mean"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.ceil(F.count("*") / VALUES_PER_SHARD).alias("shards"),
        )
    )
    shards_df = (
        lookup_join(counts_df, group_stats_df, by)
        .withColumn("shard", F.expr("pmod(xxhash64(value), shards)"))
        .repartition(target_partition_count(df.sparkSession), *by, "shard")
        .groupBy(*group_stats_df.columns, "shard")
        .agg(F.expr("sort_array(collect_list(struct(value, ties))) AS cells"))
    )
    resampler = _Resampler(num_resamples, confidence_level)
    udf_args = (
        F.xxhash64(F.lit(seed), *by, "shard"),
        F.col("cells.value"),
        F.col("cells.ties"),
    )
    single_shard_df = shards_df.filter("shards = 1").select(
        *group_stats_df.columns,
        apply_row_udf(resampler.whole_interval, _DOUBLE_ARRAY_TYPE, *udf_args).alias(
            "ends"
        ),
    )
    summed_draws = vector_to_array(Summarizer.sum(array_to_vector(F.col("draws"))))
    multi_shard_df = (
        shards_df.filter("shards > 1")
        .withColumn(
            "draws", apply_row_udf(resampler.shard_draws, _DOUBLE_ARRAY_TYPE, *udf_args)
        )
        .groupBy(*group_stats_df.columns)
        .agg(summed_draws.alias("draws"))
        .select(
            *group_stats_df.columns,
            apply_row_udf(resampler.interval, _DOUBLE_ARRAY_TYPE, "draws").alias(
                "ends"
            ),
        )
    )
    return single_shard_df.unionByName(multi_shard_df).select(
        *by,
        "n",
        "mean",
        F.expr("greatest(least(ends[0], mean), low) AS ci_low"),
        F.expr("least(greatest(ends[1], mean), high) AS ci_high"),
    )


@dataclass(frozen=True)
class _Resampler:
    """Bootstrap resampler. A ``draws`` array holds the sums of all resamples, followed by their sizes."""

    resamples: int
    level: float

    def whole_interval(
        self, seed: int, values: list[float], counts: list[int]
    ) -> np.ndarray:
        rng = np.random.default_rng(seed % 2**64)
        return self.interval(
            self._draws(rng, np.full(self.resamples, sum(counts)), values, counts)
        )

    def shard_draws(
        self, seed: int, values: list[float], counts: list[int]
    ) -> np.ndarray:
        rng = np.random.default_rng(seed % 2**64)
        return self._draws(
            rng, rng.poisson(sum(counts), self.resamples), values, counts
        )

    def interval(self, draws: Sequence[float]) -> np.ndarray:
        sums, sizes = np.reshape(draws, (2, -1))
        return np.quantile(sums / sizes, [(1 - self.level) / 2, (1 + self.level) / 2])

    @staticmethod
    def _draws(
        rng: np.random.Generator,
        sizes: np.ndarray,
        values: list[float],
        counts: list[int],
    ) -> np.ndarray:
        sampled_counts = rng.multinomial(sizes, np.divide(counts, sum(counts)))
        return np.concatenate([sampled_counts @ values, sizes])
