"""Classifiers that predict whether a loan goes into collection."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulab.models.kernel import fit_kernel_svms
from tabulab.models.margin import HINGE, MarginProblem, evaluate_models, fit_linear
from tabulab.models.network import fit_network
from tabulab.models.training import WeightedExamples, score_distinct
from tabulab.operators.filters import drop_incomplete_rows
from tabulab.operators.reshape import stack
from tabulab.operators.sampling import with_holdout
from tabulab.plans.loans.features import FEATURE_COLUMNS, encode_loans
from tabulab.runtime import run_concurrently, stage
from tabulab.sources.files import create_literal_df, load_table

# Hyperparameter grids for the SVM sweeps.
PENALTIES = (0.1, 0.5, 1, 5, 10)
GAMMAS = (0.001, 0.01, 0.1, 1, 10)

LANDMARKS = 256
LINEAR_SVMS = [MarginProblem(HINGE, penalty) for penalty in PENALTIES]
TEST_SHARE, SPLIT_SEED = 0.2, 0


def prepare_loans(loans_df: DataFrame) -> DataFrame:
    """Encode loans, drop rows with a missing target or feature, and add ``split_name``."""
    complete_df = drop_incomplete_rows(
        encode_loans(loans_df), ["target", *FEATURE_COLUMNS]
    )
    return with_holdout(complete_df, "loan_id", TEST_SHARE, SPLIT_SEED)


def examples_of(usable: DataFrame, split: str | None = None) -> WeightedExamples:
    """Build weighted examples from all prepared loans or a single split, with label 1 for collection."""
    split_df = usable if split is None else usable.filter(F.col("split_name") == split)
    return WeightedExamples.of(
        split_df, FEATURE_COLUMNS, F.col("target") - 1
    ).required()


def loan_linear_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weights, objective and training accuracy of a linear SVM at five penalty values."""
    examples = examples_of(_load_prepared_loans(spark, folder))
    models = fit_linear(examples, LINEAR_SVMS)
    results = zip(PENALTIES, models, evaluate_models(examples, LINEAR_SVMS, models))
    rows = [
        (index, term, penalty, examples.n, weight, *metrics)
        for index, (penalty, model, metrics) in enumerate(results, start=1)
        for term, weight in model.terms()
    ]
    schema = (
        "grid_index int, term string, penalty_c double, n bigint, weight double, "
        "objective double, train_accuracy double"
    )
    return create_literal_df(spark, rows, schema)


def loan_kernel_svm(
    spark: SparkSession, folder: str, landmarks: int = LANDMARKS
) -> DataFrame:
    """Classify every loan with a kernel SVM at five gamma values; the test split reveals any overfitting.

    Falls back to an exact fit when the kernel is too narrow to approximate with ``landmarks``.
    """
    prepared_df = stage(_load_prepared_loans(spark, folder))
    models = fit_kernel_svms(
        examples_of(prepared_df, "train"), GAMMAS, landmarks=landmarks
    )

    def predict(index: int) -> DataFrame:
        return (
            models[index]
            .with_score(prepared_df)
            .select(
                "loan_id",
                F.lit(index + 1).alias("grid_index"),
                F.lit(float(GAMMAS[index])).alias("gamma"),
                "target",
                "split_name",
                F.col("score").alias("margin"),
                F.expr("if(score > 0, 2, 1) AS predicted"),
            )
        )

    return stack(
        run_concurrently(
            spark, (partial(predict, index) for index in range(len(GAMMAS)))
        )
    )


def loan_neural_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each loan's probability of going into collection with a dense neural network."""
    prepared_df = _load_prepared_loans(spark, folder)
    scored_df = score_distinct(
        prepared_df, FEATURE_COLUMNS, fit_network(examples_of(prepared_df)).transform
    )
    return scored_df.selectExpr(
        "loan_id", "target", "probability", "prediction + 1 AS predicted"
    )


def _load_prepared_loans(spark: SparkSession, folder: str) -> DataFrame:
    return prepare_loans(load_table(spark, folder, "loans"))
