"""End-to-end job that tests for differences in weekly sales between promotions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulab.functions.text import composite_label
from tabulab.operators.experiments import Experiment
from tabulab.operators.profile import profile_columns, describe_numeric
from tabulab.operators.reshape import stack
from tabulab.plans.promotions.reports import (
    compare_promotion_pairs,
    quantile_points,
    summarize_sales,
    build_promotion_experiment,
)
from tabulab.runtime import new_scratch_path
from tabulab.sources.files import read_and_stage_input, table_path, write_reports


def run(spark: SparkSession, weeks_path: str, output: str) -> DataFrame:
    """Check normality and homogeneity of variance, then run omnibus and post hoc tests on the promotions.

    Writes ``columns``, ``numeric_summary``, ``quantile_points``, ``takings``, ``pair_differences``
    and ``tests`` to the output folder, and returns the test results.
    """
    sales_df = read_and_stage_input(spark, weeks_path, "promo_weeks")
    reports = write_reports(
        spark,
        output,
        {
            "tests": lambda: run_statistical_tests(
                build_promotion_experiment(sales_df)
            ),
            "columns": lambda: profile_columns(sales_df),
            "numeric_summary": lambda: describe_numeric(sales_df),
            "quantile_points": lambda: quantile_points(sales_df),
            "takings": lambda: summarize_sales(sales_df),
            "pair_differences": lambda: compare_promotion_pairs(
                build_promotion_experiment(sales_df)
            ),
        },
    )
    return reports["tests"]


def run_statistical_tests(experiment: Experiment) -> DataFrame:
    """Run Shapiro-Wilk per arm, Levene and Kruskal-Wallis across all arms, and Tukey's HSD per pair."""
    normality_df = experiment.normality().withColumns(
        {
            "test_name": F.lit("shapiro"),
            "subject": F.col("arm").cast("string"),
            "statistic": F.col("w"),
        }
    )
    omnibus_df = experiment.omnibus_tests().filter("test_name != 'anova'")
    pairwise_df = experiment.pair_differences().withColumns(
        {
            "test_name": F.lit("tukey"),
            "subject": composite_label("-", "arm_a", "arm_b"),
            "p_value": F.col("p_adjusted"),
        }
    )
    results_df = stack(
        [normality_df, omnibus_df.withColumn("subject", F.lit("all")), pairwise_df]
    )
    is_rejected = (F.col("p_value") < experiment.alpha).alias("rejected")
    return results_df.select(
        "test_name", "subject", "n", "statistic", "p_value", is_rejected
    )


def promotion_experiment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the job on the tables in ``folder`` and return the test results."""
    return run(
        spark,
        table_path(folder, "promo_weeks"),
        new_scratch_path(spark, "promotion-trial"),
    )
