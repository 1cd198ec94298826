"""Impute missing passenger values and encode eight low-cardinality ordinal features."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulab.functions.numbers import bucketize, finite_or_null, flag, truncate
from tabulab.functions.text import first_match, merge_levels, recode
from tabulab.operators.imputation import exact_median, fill_by_group, group_medians
from tabulab.operators.profile import most_frequent_value
from tabulab.operators.reshape import union_with_label
from tabulab.runtime import run_concurrently
from tabulab.sources.files import create_literal_df, load_table, write_table

# The title is the first whole alphabetic word followed by a period.
TITLE_PATTERN = r"(?<![A-Za-z])([A-Za-z]++)\."
# Titles too rare for their own category, followed by the features' ordinal codes and bin edges.
RARE_TITLES = (
    "Lady",
    "Countess",
    "Capt",
    "Col",
    "Don",
    "Dr",
    "Major",
    "Mlle",
    "Mme",
    "Ms",
    "Rev",
    "Sir",
    "Jonkheer",
    "Dona",
)
TITLE_CODES = {"Mr": 1, "Miss": 2, "Mrs": 3, "Master": 4} | dict.fromkeys(
    RARE_TITLES, 5
)
SEX_CODES = {"male": 0, "female": 1}
PORT_CODES = {"S": 0, "C": 1, "Q": 2}
AGE_EDGES = (16, 32, 48, 64)
FARE_EDGES = (7.91, 14.454, 31)

FEATURE_COLUMNS = (
    "pclass",
    "sex_code",
    "age_band",
    "fare_band",
    "port_code",
    "title_code",
    "is_alone",
    "age_class",
)


@dataclass(frozen=True)
class FillValues:
    """Imputation values for a missing age, fare or port."""

    ages: DataFrame
    fare: float | None
    port: str | None

    @classmethod
    def learn(cls, passengers_df: DataFrame) -> FillValues:
        """Compute the median age by sex and class, the median fare and the most frequent port."""
        return cls(
            *run_concurrently(
                passengers_df.sparkSession,
                [
                    lambda: compute_median_ages(passengers_df),
                    lambda: exact_median(passengers_df, "fare"),
                    lambda: most_frequent_value(passengers_df, "embarked"),
                ],
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FillValues:
        """Load the values written by ``save``."""
        fare, port = spark.read.parquet(f"{folder}/fare_and_port").first()
        return cls(spark.read.parquet(f"{folder}/ages"), fare, port)

    def save(self, folder: str) -> None:
        """Write the values as two Parquet tables in the folder."""
        rows = [(self.fare, self.port)]
        write_table(self.ages, folder, "ages")
        fare_and_port_df = create_literal_df(
            self.ages.sparkSession, rows, "fare double, port string"
        )
        write_table(fare_and_port_df, folder, "fare_and_port")

    def apply(self, passengers_df: DataFrame) -> DataFrame:
        """Impute missing values in a batch or streaming DataFrame."""
        return impute_ages(passengers_df, self.ages).withColumns(
            {
                "fare": F.coalesce(finite_or_null("fare"), F.lit(self.fare)),
                "embarked": F.coalesce("embarked", F.lit(self.port)),
            }
        )


def compute_median_ages(passengers_df: DataFrame) -> DataFrame:
    """Compute the median age by sex and class, rounded to the nearest half year."""
    return group_medians(passengers_df, "age", ["sex", "pclass"], step=0.5)


def impute_ages(passengers_df: DataFrame, medians_df: DataFrame) -> DataFrame:
    """Impute missing ages with the group medians, then truncate all ages to whole years."""
    return fill_by_group(passengers_df, "age", medians_df).withColumn(
        "age", truncate("age")
    )


def title() -> Column:
    """Extract the title from the passenger's name, if present."""
    return first_match("full_name", TITLE_PATTERN)


def grouped_title() -> Column:
    """Return the title, with uncommon titles merged into 'Rare'."""
    return merge_levels(title(), RARE_TITLES, "Rare")


def family_size() -> Column:
    """Return the number of family members aboard, including the passenger."""
    return F.expr("bigint(sibsp) + parch + 1")


def with_features(imputed_df: DataFrame) -> DataFrame:
    """Add the feature columns to passenger data that has already been imputed."""
    return imputed_df.withColumns(
        {
            "sex_code": recode("sex", SEX_CODES),
            "age_band": bucketize("age", AGE_EDGES),
            "fare_band": bucketize("fare", FARE_EDGES),
            "port_code": recode("embarked", PORT_CODES),
            "title_code": F.coalesce(recode(title(), TITLE_CODES), F.lit(0)),
            "is_alone": flag(family_size() == 1),
        }
    ).withColumn("age_class", F.try_multiply("age_band", "pclass"))


def impute_train_and_test(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Impute each set with its own medians and the training set's port, then union them with a ``source`` label."""
    fit_tasks = (partial(FillValues.learn, df) for df in (train_df, test_df))
    train_imputer, test_imputer = run_concurrently(train_df.sparkSession, fit_tasks)
    test_imputer = replace(test_imputer, port=train_imputer.port)
    return union_with_label(
        "source",
        {"train": train_imputer.apply(train_df), "test": test_imputer.apply(test_df)},
    )


def encode_train_and_test(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return ``survived`` and the features for both sets, labelled by ``source``."""
    return with_features(impute_train_and_test(train_df, test_df)).select(
        "source", "passenger_id", "survived", *FEATURE_COLUMNS
    )


def passenger_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Return every passenger's age, fare and port, with missing values imputed."""
    imputed_columns = (
        F.col(name).alias(f"{name}_filled") for name in ("age", "fare", "embarked")
    )
    return impute_train_and_test(*_load_train_and_test(spark, folder)).select(
        "source", "passenger_id", *imputed_columns
    )


def passenger_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the eight model features for every training and test passenger."""
    return encode_train_and_test(*_load_train_and_test(spark, folder))


def _load_train_and_test(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [
        load_table(spark, folder, f"passengers_{source}")
        for source in ("train", "test")
    ]
