"""Exploratory reports on the passenger training set and its survival rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulab.functions.numbers import flag
from tabulab.operators.binning import (
    band_means,
    equal_width_edges,
    histogram,
    quantile_edges,
)
from tabulab.operators.bootstrap import bootstrap_mean_intervals
from tabulab.operators.crosstabs import crosstab, means_by_breakdown
from tabulab.operators.ordering import head_and_tail, with_index
from tabulab.operators.profile import (
    most_frequent_value,
    describe_numeric,
    describe_text,
)
from tabulab.operators.reshape import explode_breakdowns, nan_as_null, union_with_label
from tabulab.plans.passengers.features import (
    family_size,
    grouped_title,
    compute_median_ages,
    title,
    impute_ages,
)
from tabulab.runtime import run_concurrently, new_scratch_path
from tabulab.sources.files import load_table, write_csv

FACTORS = (
    "pclass",
    "sex",
    "sibsp",
    "parch",
    "family_size",
    "is_alone",
    "embarked",
    "title",
)
AGE_FACETS = [["survived"], ["pclass", "survived"], ["pclass", "sex"]]


def survival_rates_by_factor(passengers_df: DataFrame) -> DataFrame:
    """Compute the survival rate for each factor level, ranked within its factor."""
    factors_df = passengers_df.withColumns(
        {
            "family_size": family_size(),
            "is_alone": flag(family_size() == 1),
            "embarked": F.coalesce(
                "embarked", F.lit(most_frequent_value(passengers_df, "embarked"))
            ),
            "title": grouped_title(),
        }
    )
    means_df = means_by_breakdown(
        factors_df, "survived", [[factor] for factor in FACTORS]
    )
    rates_df = means_df.toDF("factor", "level_text", "n", "survival_rate")
    ranked_df = with_index(
        rates_df, "place", [F.desc("survival_rate"), "level_text"], ["factor"]
    )
    return ranked_df.withColumn("place", F.expr("int(place + 1)"))


def passenger_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the passengers to CSV with a header and read them back; blanks and NaN become null."""
    passengers_df = nan_as_null(_load_passengers(spark, folder))
    return write_csv(passengers_df, new_scratch_path(spark, "export"), "passengers")


def passenger_head_and_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and last five passengers as a preview of the table."""
    preview_columns = ["passenger_id", "survived", "pclass", "full_name", "sex"]
    return head_and_tail(
        _load_passengers(spark, folder).select(preview_columns), "passenger_id"
    )


def passenger_text_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count, distinct count and mode of each string column."""
    return describe_text(_load_passengers(spark, folder))


def passenger_numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return describe_numeric(_load_passengers(spark, folder).drop("passenger_id"))


def passenger_title_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate the titles extracted from passenger names against sex."""
    titles_df = (
        _load_passengers(spark, folder).select(title().alias("title"), "sex").dropna()
    )
    return crosstab(titles_df, "title", "sex")


def survival_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the levels of eight passenger factors by survival rate."""
    return survival_rates_by_factor(_load_passengers(spark, folder))


def survival_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the survival rate for five equal-width age bins and four equal-frequency fare bins."""
    passengers_df = _load_passengers(spark, folder)

    def compute_rates_by_age() -> DataFrame:
        imputed_df = impute_ages(passengers_df, compute_median_ages(passengers_df))
        return band_means(
            imputed_df, "age", equal_width_edges(imputed_df, "age", 5), "survived"
        )

    def compute_rates_by_fare() -> DataFrame:
        return band_means(
            passengers_df, "fare", quantile_edges(passengers_df, "fare", 4), "survived"
        )

    age_rates_df, fare_rates_df = run_concurrently(
        spark, [compute_rates_by_age, compute_rates_by_fare]
    )
    rates_df = union_with_label("measure", {"age": age_rates_df, "fare": fare_rates_df})
    return rates_df.withColumnRenamed("mean", "survival_rate")


def survival_by_port_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the survival rate by port, class and sex, with a 95% bootstrap confidence interval."""
    rates_df = bootstrap_mean_intervals(
        _load_passengers(spark, folder), "survived", ["embarked", "pclass", "sex"]
    )
    return rates_df.withColumnRenamed("mean", "survival_rate")


def passenger_mean_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean fare by port, survival and sex."""
    breakdowns = [["embarked", "survived", "sex"]]
    fares_df = means_by_breakdown(_load_passengers(spark, folder), "fare", breakdowns)
    return fares_df.withColumnRenamed("mean", "mean_fare")


def age_facet_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 20-bin age histogram for each facet in ``AGE_FACETS``, binned over that facet's range."""
    ages_df = explode_breakdowns(_load_passengers(spark, folder), AGE_FACETS, ["age"])
    histogram_df = histogram(ages_df, "age", 20, ["breakdown", "levels"])
    return histogram_df.withColumnRenamed("levels", "facet").drop("density")


def _load_passengers(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "passengers_train")
