"""End-to-end job that predicts survival for every test passenger from the input files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulab.functions.numbers import all_finite
from tabulab.models.bagging import BaggingTrainer
from tabulab.models.linear import coefficient_table
from tabulab.models.margin import fit_logistic
from tabulab.operators.profile import profile_columns
from tabulab.operators.reshape import union_with_label
from tabulab.plans.passengers.features import FEATURE_COLUMNS, encode_train_and_test
from tabulab.plans.passengers.models import (
    FOREST,
    logistic_predictions,
    accuracy_percent,
    build_survival_examples,
)
from tabulab.plans.passengers.reports import survival_rates_by_factor
from tabulab.runtime import run_concurrently, new_scratch_path, stage
from tabulab.sources.files import (
    create_literal_df,
    read_and_stage_input,
    table_path,
    write_csv,
    write_reports,
)


def run(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output: str,
    trees: int = FOREST.trees,
    forest_depth: int = FOREST.max_depth,
) -> DataFrame:
    """Impute and encode both datasets, train a random forest, and predict every passenger's survival.

    Writes ``columns``, ``unencodable``, ``survival_rates``, ``logistic_coefficients``,
    ``logistic_predictions``, ``accuracies``, ``predictions`` and the CSV ``submission`` to the
    output folder, and returns the random forest's predictions for the training and test sets.
    """
    train_df = read_and_stage_input(spark, train_path, "passengers_train")
    test_df = read_and_stage_input(spark, test_path, "passengers_test")
    encoded_df = stage(encode_train_and_test(train_df, test_df))
    examples = build_survival_examples(encoded_df.filter("source = 'train'")).required()
    forest, logistic = run_concurrently(
        spark,
        [
            lambda: BaggingTrainer(trees, forest_depth).classify(examples),
            lambda: fit_logistic(examples),
        ],
    )
    models = {"random_forest": forest, "logistic": logistic}
    accuracies = {
        name: accuracy_percent(model, examples)
        for name, model in models.items()
        if model
    }

    def predict() -> DataFrame:
        return forest.transform(encoded_df).select(
            "source",
            "passenger_id",
            F.col("prediction").alias("predicted"),
            F.lit(accuracies["random_forest"]).alias("train_accuracy"),
        )

    column_profiles = {
        "train": profile_columns(train_df),
        "test": profile_columns(test_df),
    }
    predictions_df = write_reports(
        spark,
        output,
        {
            "predictions": predict,
            "columns": lambda: union_with_label("source", column_profiles),
            "unencodable": lambda: encoded_df.filter(~all_finite(FEATURE_COLUMNS)),
            "survival_rates": lambda: survival_rates_by_factor(train_df),
            "logistic_coefficients": lambda: coefficient_table(spark, logistic),
            "logistic_predictions": lambda: logistic_predictions(
                logistic, encoded_df.filter("source = 'test'")
            ),
            "accuracies": lambda: create_literal_df(
                spark, accuracies.items(), "model string, percent double"
            ),
        },
    )["predictions"]
    submission_df = predictions_df.filter("source = 'test'").selectExpr(
        "passenger_id", "predicted AS survived"
    )
    write_csv(submission_df, output, "submission")
    return predictions_df


def passenger_survival_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Run the job on the tables in ``folder`` and return the predictions."""
    input_paths = table_path(folder, "passengers_train"), table_path(
        folder, "passengers_test"
    )
    return run(spark, *input_paths, new_scratch_path(spark, "survival"))
