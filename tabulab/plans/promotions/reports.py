"""Summary statistics and hypothesis tests for weekly sales, overall and by market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulab.operators.distributions import qq_points
from tabulab.operators.experiments import Experiment
from tabulab.operators.quantiles import summarize
from tabulab.sources.files import load_table

SALES_COLUMN = "sales_in_thousands"
PROMOTIONS = (1, 2, 3)


def build_promotion_experiment(sales_df: DataFrame, **options) -> Experiment:
    """Build an experiment with the three promotions as its arms."""
    return Experiment(sales_df, "promotion", SALES_COLUMN, PROMOTIONS, **options)


def summarize_sales(sales_df: DataFrame) -> DataFrame:
    """Compute the count, mean and median of sales per promotion, overall and by market size."""
    summary_df = summarize(
        _with_segments(sales_df), SALES_COLUMN, ["segment", "promotion"]
    )
    return summary_df.select("segment", "promotion", "n", "mean", "median")


def quantile_points(sales_df: DataFrame) -> DataFrame:
    """Compute normal Q-Q plot points per promotion, overall and by market size."""
    return qq_points(_with_segments(sales_df), SALES_COLUMN, ["segment", "promotion"])


def compare_promotion_pairs(experiment: Experiment) -> DataFrame:
    """Run Tukey's pairwise comparisons and rename the arm columns to promotion columns."""
    column_mapping = {"arm_a": "promotion_a", "arm_b": "promotion_b"}
    return experiment.pair_differences().withColumnsRenamed(column_mapping)


def promotion_takings_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count, mean and median of sales per promotion, overall and by market size."""
    return summarize_sales(load_table(spark, folder, "promo_weeks"))


def promotion_qq_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return normal Q-Q plot points and the reference line per promotion, overall and by market size."""
    return quantile_points(load_table(spark, folder, "promo_weeks"))


def promotion_normality(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise sales by market and promotion, and test each group for normality."""
    experiment = build_promotion_experiment(
        load_table(spark, folder, "promo_weeks"), by=["market_id"]
    )
    column_mapping = {
        "arm": "promotion",
        "mean": "mean_sales",
        "median": "median_sales",
    }
    normality_df = experiment.normality().withColumnsRenamed(column_mapping)
    return normality_df.withColumn("is_normal", F.col("p_value") >= experiment.alpha)


def market_promotion_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether the promotions differ in variance, mean or rank within each market."""
    experiment = build_promotion_experiment(
        load_table(spark, folder, "promo_weeks"), by=["market_id"], min_arm_size=3
    )
    return experiment.omnibus_tests().filter("k >= 2")


def promotion_pair_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise differences between promotions by market size, with Tukey confidence intervals."""
    experiment = build_promotion_experiment(
        load_table(spark, folder, "promo_weeks"), by=["market_size"]
    )
    return compare_promotion_pairs(experiment).drop("n", "statistic")


def market_ab_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Compare promotions 1 and 2 in each market, using the test whose assumptions that market's data meets."""
    sales_df = load_table(spark, folder, "promo_weeks")
    decisions_df = Experiment(
        sales_df, "promotion", SALES_COLUMN, [1, 2], by=["market_id"]
    ).decision()
    return decisions_df.drop("test_type", "homogeneity", "remark").fillna(
        {"method": "untestable"}
    )


def _with_segments(sales_df: DataFrame) -> DataFrame:
    segment_expr = F.expr("explode(array('all', concat('size=', market_size)))")
    return sales_df.filter(F.col("promotion").isin(*PROMOTIONS)).withColumn(
        "segment", segment_expr
    )
