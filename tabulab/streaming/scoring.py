"""Streaming inference on passenger records, using a saved model and its imputation values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulab.models.linear import LinearClassifier, coefficient_table
from tabulab.models.margin import fit_logistic
from tabulab.plans.passengers.features import FillValues, with_features
from tabulab.plans.passengers.models import build_survival_examples
from tabulab.runtime import new_scratch_path
from tabulab.sources.files import read_input, table_path, write_table
from tabulab.streaming.files import append_stream, read_stream


def train_scorer(spark: SparkSession, train_path: str, output: str) -> DataFrame:
    """Fit the logistic survival model and save its coefficients and imputation values to ``output``."""
    passengers_df = read_input(spark, train_path, "passengers_train")
    fill_values = FillValues.learn(passengers_df)
    model = fit_logistic(
        build_survival_examples(with_features(fill_values.apply(passengers_df)))
    )
    if model is None:
        raise ValueError(
            "The training passengers must include both survivors and victims."
        )
    fill_values.save(output)
    return write_table(coefficient_table(spark, model), output, "coefficients")


def score_arrivals(
    spark: SparkSession,
    model_path: str,
    arrivals_path: str,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Append the survival probability of each incoming passenger record to the ``scores`` table."""
    model = LinearClassifier.from_table(
        spark.read.parquet(f"{model_path}/coefficients")
    )
    passengers_df = read_stream(spark, arrivals_path, "passengers_test")
    features_df = with_features(FillValues.load(spark, model_path).apply(passengers_df))
    scores_df = features_df.select(
        "passenger_id", model.probability().alias("probability")
    )
    predictions_df = scores_df.withColumn(
        "predicted", F.expr("int(probability > 0.5D)")
    )
    return append_stream(predictions_df, output, "scores", every)


def stream_survival_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the model on the training set in ``folder``, then score the test set as a stream."""
    model_path = new_scratch_path(spark, "survival-model")
    output = new_scratch_path(spark, "scores")
    train_scorer(spark, table_path(folder, "passengers_train"), model_path)
    return score_arrivals(
        spark, model_path, table_path(folder, "passengers_test"), output
    )
