"""Hypothesis tests for any number of experiments at once.

``Experiment`` describes the data. Its rank-based tests share one staged table of value counts, so
running several of them costs little more than running one. All two-arm tests are two-sided.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulab.functions.names import array_literal
from tabulab.functions.probability import (
    chi_squared_sf,
    f_sf,
    normal_sf,
    clamp_p_value,
    t_two_sided_p_value,
)
from tabulab.functions.studentized_range import (
    studentized_range_critical_value,
    studentized_range_sf,
)
from tabulab.operators import arms as arm_statistics
from tabulab.operators.joins import lookup_join, full_outer_join_all
from tabulab.operators.quantiles import count_values, rank_value_counts
from tabulab.runtime import run_concurrently, stage

# Labels for the ``decision`` and ``remark`` output columns.
REJECT, RETAIN = "Reject H0", "Fail to Reject H0"
DIFFERENT = "A/B groups are not similar!"
SIMILAR = "A/B groups are similar!"


@dataclass(frozen=True)
class Experiment:
    """A ``metric`` measured in the listed ``arms`` of a ``group`` column.

    Each combination of the ``by`` columns is a separate experiment. Rows from unlisted arms and
    missing values are excluded, as are arms with fewer than ``min_arm_size`` values.
    """

    df: DataFrame
    group: Column | str
    metric: str
    arms: Sequence
    by: Sequence[str] = ()
    alpha: float = 0.05
    min_arm_size: int = 1

    def normality(self) -> DataFrame:
        """Return the sample size, mean, exact median and Shapiro-Wilk test for each ``arm``."""
        return self._normality().select(
            *self.by,
            "arm",
            "n",
            "mean",
            "median",
            "w",
            F.col("normality_p").alias("p_value"),
        )

    def omnibus_tests(self) -> DataFrame:
        """Test whether the ``k`` arms differ in variance, mean or rank, one row per ``test_name``.

        'levene' is median-centered, 'anova' is one-way and 'kruskal' is corrected for ties.
        The statistic is null if there is only one arm or its denominator is 0.
        """
        totals = self._per_experiment(self._with_ranks(self._shapes)).selectExpr(
            "*",
            f"try_divide({_sum_over_arms_sql('arm.n * arm.mean')}, n) AS mean",
            f"try_divide({_sum_over_arms_sql('arm.n * arm.distance_mean')}, n) AS distance_mean",
        )
        rank_ss_between = _sum_over_arms_sql("arm.rank_sum * arm.rank_sum / arm.n")
        statistics = {
            "levene": _f_ratio_sql("distance_mean", "distance_ss"),
            "anova": _f_ratio_sql("mean", "ss"),
            "kruskal": f"try_divide((n - 1) * {rank_ss_between}, {_sum_over_arms_sql('arm.rank_ss')})",
        }
        stack_args = ", ".join(
            f"'{name}', if(k > 1, {sql}, NULL)" for name, sql in statistics.items()
        )
        tests = totals.select(
            *self.by,
            "k",
            "n",
            F.expr(f"stack(3, {stack_args}) AS (test_name, statistic)"),
        )
        statistic = F.col("statistic")
        k = F.col("k")
        n = F.col("n")
        is_rank_test = F.col("test_name") == "kruskal"
        p_value = F.when(is_rank_test, chi_squared_sf(statistic, k - 1))
        results = _with_p_value(tests, p_value.otherwise(f_sf(statistic, k - 1, n - k)))
        return results.select(*self.by, "test_name", "k", "n", "statistic", "p_value")

    def pair_differences(self) -> DataFrame:
        """Run Tukey's HSD test on every pair of arms. Differences are ``arm_b`` minus ``arm_a``."""
        index_pairs = array_literal(
            list(combinations(range(len(self.arms)), 2)), "array<int>"
        )
        mean_square = f"nullif(try_divide({_sum_over_arms_sql('arm.ss')}, n - k), 0)"
        pairs = (
            self._per_experiment(self._moments())
            .withColumn("places", F.explode(index_pairs))
            .filter("places[1] < k")
            .withColumns(
                {
                    "a": F.expr("get(arms, places[0])"),
                    "b": F.expr("get(arms, places[1])"),
                }
            )
            .withColumn("mean_diff", F.expr("b.mean - a.mean"))
            .withColumn(
                "std_error", F.expr(f"sqrt({mean_square} / 2 * (1 / a.n + 1 / b.n))")
            )
            .withColumn("statistic", F.expr("abs(mean_diff) / std_error"))
        )
        k, dof = F.col("k"), F.expr("n - k")
        results = pairs.withColumns(
            {
                "p_adjusted": studentized_range_sf(F.col("statistic"), k, dof),
                "critical": studentized_range_critical_value(F.lit(self.alpha), k, dof),
            }
        )
        return results.select(
            *self.by,
            F.expr("a.arm AS arm_a"),
            F.expr("b.arm AS arm_b"),
            F.expr("a.n + b.n AS n"),
            "statistic",
            "mean_diff",
            "std_error",
            "p_adjusted",
            F.expr("mean_diff - critical * std_error AS ci_low"),
            F.expr("mean_diff + critical * std_error AS ci_high"),
            (F.col("p_adjusted") < self.alpha).alias("rejected"),
        )

    def two_sample_tests(self) -> DataFrame:
        """Run the 'student', 'welch' and 'mann_whitney' tests, one row per ``method``.

        The statistic is t for the first arm minus the second, or the first arm's U. It is null if
        an arm has fewer than two values or the test's variance is 0.
        """
        pairs = self._two_arms(self._with_ranks(self._moments))
        methods = F.explode(F.lit(["student", "welch", "mann_whitney"]))
        results = _apply_selected_test(pairs.withColumn("method", methods))
        return results.select(
            *self.by, "method", "n_a", "n_b", "statistic", "dof", "p_value"
        )

    def decision(self) -> DataFrame:
        """Compare two arms, selecting the test based on normality and equal-variance checks.

        If both arms pass the normality test, uses Student's t-test, or Welch's when Levene's test
        rejects equal variances. Otherwise uses Mann-Whitney U. If an arm is constant or has fewer
        than three values, only the sample sizes are reported.
        """
        pairs = self._two_arms(self._with_ranks(self._normality))
        levene = F.expr(
            "try_divide(pow(a.distance_mean - b.distance_mean, 2) * (a.n + b.n - 2), "
            "(a.distance_ss + b.distance_ss) * (1 / a.n + 1 / b.n))"
        )
        has_unequal_variance = (
            f_sf(levene, F.lit(1), F.expr("a.n + b.n - 2")) < self.alpha
        )
        is_normal = F.least("a.normality_p", "b.normality_p") >= self.alpha
        method = F.when(
            is_normal, F.when(has_unequal_variance, "welch").otherwise("student")
        )
        is_testable = F.expr("a.w IS NOT NULL AND b.w IS NOT NULL")
        pairs_with_method = pairs.withColumn(
            "method", F.when(is_testable, method.otherwise("mann_whitney"))
        )
        is_rejected = F.col("p_value") < self.alpha
        return _apply_selected_test(pairs_with_method).select(
            *self.by,
            "n_a",
            "n_b",
            _if_else(
                F.expr("method = 'mann_whitney'"),
                "Non-Parametric",
                "Parametric",
                "test_type",
            ),
            F.expr(
                "CASE method WHEN 'student' THEN 'Yes' WHEN 'welch' THEN 'No' END AS homogeneity"
            ),
            "method",
            "statistic",
            "p_value",
            _if_else(is_rejected, REJECT, RETAIN, "decision"),
            _if_else(is_rejected, DIFFERENT, SIMILAR, "remark"),
        )

    @cached_property
    def _observations(self) -> DataFrame:
        observations = arm_statistics.select_observations(
            self.df, self.group, self.metric, self.arms, self.by
        )
        if self.min_arm_size <= 1:
            return observations
        keys = [*self.by, "arm"]
        undersized_arms = (
            observations.groupBy(*keys)
            .count()
            .filter(F.col("count") < self.min_arm_size)
        )
        return lookup_join(
            observations, stage(undersized_arms.select(keys)), keys, "anti"
        )

    @cached_property
    def _frequencies(self) -> DataFrame:
        return stage(count_values(self._observations, "value", [*self.by, "arm"]))

    @cached_property
    def _ranked(self) -> DataFrame:
        return rank_value_counts(self._frequencies, [*self.by, "arm"])

    def _normality(self) -> DataFrame:
        return arm_statistics.compute_distribution_stats_with_normality(
            self._ranked, self.by
        )

    def _moments(self) -> DataFrame:
        return arm_statistics.compute_moments(self._observations, self.by)

    def _shapes(self) -> DataFrame:
        return arm_statistics.compute_distribution_stats(self._ranked, self.by)

    def _with_ranks(self, build_arm_stats: Callable[[], DataFrame]) -> DataFrame:
        value_counts = self._frequencies
        builders = [
            build_arm_stats,
            lambda: arm_statistics.compute_rank_sums(value_counts, self.arms, self.by),
        ]
        return full_outer_join_all(
            [*self.by, "arm"], *run_concurrently(self.df.sparkSession, builders)
        )

    def _per_experiment(self, arm_stats: DataFrame) -> DataFrame:
        """Aggregate to one row per experiment. The ``arms`` array is bounded by ``len(self.arms)``."""
        stat_cols = [
            name for name in arm_stats.columns if name not in (*self.by, "arm")
        ]
        experiments = arm_stats.groupBy(*self.by).agg(
            F.sort_array(F.collect_list(F.struct("arm", *stat_cols))).alias("arms"),
            F.expr("coalesce(sum(n), 0) AS n"),
        )
        return experiments.withColumn("k", F.size("arms"))

    def _two_arms(self, arm_stats: DataFrame) -> DataFrame:
        """Pivot to one row per experiment in the input, with arm statistics in structs ``a`` and ``b``."""
        if len(self.arms) != 2:
            raise ValueError(f"This test compares two arms, not {len(self.arms)}.")
        stats_struct = F.struct(
            *(name for name in arm_stats.columns if name not in self.by)
        )
        if self.by:
            experiment_keys = self.df.select(*self.by).dropna().distinct()
            arm_stats = arm_stats.unionByName(experiment_keys, allowMissingColumns=True)
        a, b = (
            F.first(F.when(F.col("arm") == arm, stats_struct), True)
            for arm in self.arms
        )
        pairs = arm_stats.groupBy(*self.by).agg(a.alias("a"), b.alias("b"))
        return pairs.selectExpr(
            "*", "coalesce(a.n, 0) AS n_a", "coalesce(b.n, 0) AS n_b"
        )


def _sum_over_arms_sql(term: str) -> str:
    return f"aggregate(arms, 0D, (total, arm) -> total + {term})"


def _f_ratio_sql(mean_col: str, ss_col: str) -> str:
    ss_between = _sum_over_arms_sql(f"arm.n * pow(arm.{mean_col} - {mean_col}, 2)")
    return f"try_divide({ss_between} * (n - k), {_sum_over_arms_sql(f'arm.{ss_col}')} * (k - 1))"


def _apply_selected_test(pairs: DataFrame) -> DataFrame:
    """Add ``statistic``, ``dof`` and ``p_value`` for the test named in the ``method`` column."""
    variance = """CASE WHEN n_a < 2 OR n_b < 2 THEN NULL
        WHEN method = 'student' THEN (a.ss + b.ss) / (n_a + n_b - 2) * (1 / n_a + 1 / n_b)
        WHEN method = 'welch' THEN error_a + error_b
        WHEN method = 'mann_whitney'
            THEN (a.rank_ss + b.rank_ss) * n_a / (n_a + n_b) * n_b / (n_a + n_b - 1) END"""
    statistic = """CASE WHEN variance IS NULL THEN NULL
        WHEN method = 'mann_whitney' THEN a.rank_sum + n_a / 2 * n_b
        ELSE (a.mean - b.mean) / sqrt(variance) END"""
    dof = """CASE WHEN variance IS NULL THEN NULL
        WHEN method = 'student' THEN n_a + n_b - 2
        WHEN method = 'welch' THEN
            1 / (pow(error_a / variance, 2) / (n_a - 1) + pow(error_b / variance, 2) / (n_b - 1))
        END"""
    squared_std_errors = {
        f"error_{x}": F.expr(f"try_divide({x}.ss / {x}.n, {x}.n - 1)") for x in "ab"
    }
    results = (
        pairs.withColumns(squared_std_errors)
        .withColumn("variance", F.expr(f"nullif({variance}, 0)"))
        .withColumns({"statistic": F.expr(statistic), "dof": F.expr(dof)})
    )
    continuity_corrected_z = F.expr("(abs(a.rank_sum) - 0.5D) / sqrt(variance)")
    p_value = F.when(
        F.col("method") == "mann_whitney", 2 * normal_sf(continuity_corrected_z)
    )
    return _with_p_value(
        results,
        p_value.otherwise(t_two_sided_p_value(F.col("statistic"), F.col("dof"))),
    )


def _with_p_value(df: DataFrame, p_value: Column) -> DataFrame:
    return df.withColumn("p_value", p_value).withColumn(
        "p_value", clamp_p_value(F.col("p_value"))
    )


def _if_else(condition: Column, if_true: str, if_false: str, name: str) -> Column:
    return F.when(condition, if_true).when(~condition, if_false).alias(name)
