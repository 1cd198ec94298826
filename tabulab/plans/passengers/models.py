"""Nine survival classifiers trained on the same features."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulab.models.bagging import BaggingTrainer, fit_full_tree
from tabulab.models.evaluation import accuracy_upper_bound, evaluate_accuracy
from tabulab.models.kernel import fit_kernel_svms, default_gamma
from tabulab.models.linear import LinearClassifier, coefficient_table
from tabulab.models.margin import (
    HINGE,
    LOGISTIC,
    SQUARED_HINGE,
    MarginProblem,
    evaluate_models,
    fit_linear,
    fit_logistic,
)
from tabulab.models.naive_bayes import fit_naive_bayes
from tabulab.models.neighbours import NearestNeighbours, fit_neighbours
from tabulab.models.perceptron import fit_perceptron
from tabulab.models.training import WeightedExamples, Model
from tabulab.operators.joins import lookup_join
from tabulab.plans.passengers.features import (
    FEATURE_COLUMNS,
    FillValues,
    passenger_features,
    with_features,
)
from tabulab.runtime import run_concurrently, stage
from tabulab.sources.files import create_literal_df, load_table

FOREST = BaggingTrainer(trees=100)
NEIGHBOURS = 3
# L2 regularisation strength: the objective is mean hinge loss + HINGE_L2 * ||w||^2 / 2.
HINGE_L2 = 0.0001


def build_survival_examples(encoded_df: DataFrame) -> WeightedExamples:
    """Build training examples from passengers with complete features and a known label."""
    return WeightedExamples.of(encoded_df, FEATURE_COLUMNS, "survived")


def accuracy_percent(model: Model, examples: WeightedExamples) -> float:
    """Return the model's accuracy as a percentage rounded to two decimal places."""
    return round(100 * evaluate_accuracy(model, examples), 2)


def logistic_predictions(
    model: LinearClassifier | None, encoded_df: DataFrame
) -> DataFrame:
    """Return each passenger's survival ``probability`` and ``predicted`` label; both null if ``model`` is None."""
    probability = model.probability() if model else F.lit(None).cast("double")
    predicted = (probability > 0.5).cast("int")
    return encoded_df.select(
        "passenger_id", probability.alias("probability"), predicted.alias("predicted")
    )


def survival_logistic_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict test set survival with logistic regression, imputing missing values from the test set."""
    train_df, test_df = _load_encoded_train_and_test(spark, folder)
    return logistic_predictions(
        fit_logistic(build_survival_examples(train_df)), test_df
    )


def survival_logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return regularised logistic regression coefficients; positive values increase the odds of survival."""
    examples = build_survival_examples(_load_encoded_train(spark, folder))
    return coefficient_table(spark, fit_logistic(examples)).selectExpr(
        "*", f"{examples.n}L AS n"
    )


def survival_margin_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weights of two linear SVMs, trained with squared hinge loss and hinge loss."""
    examples = build_survival_examples(_load_encoded_train(spark, folder)).required()
    problems = [MarginProblem(SQUARED_HINGE), _mean_hinge_problem(examples)]
    models = fit_linear(examples, problems)
    fit_results = zip(
        problems, models, evaluate_models(examples, problems, models), [1, HINGE_L2]
    )
    rows = [
        (problem.loss, term, examples.n, weight, scale * objective, accuracy)
        for problem, model, (objective, accuracy), scale in fit_results
        for term, weight in model.terms()
    ]
    schema = (
        "model string, term string, n bigint, weight double, objective double, "
        "train_accuracy double"
    )
    return create_literal_df(spark, rows, schema)


def survival_nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Predict test set survival by majority vote of the three nearest neighbours in the training set."""
    train_df, test_df = _load_encoded_train_and_test(spark, folder)
    return (
        _fit_knn(train_df)
        .transform(test_df)
        .selectExpr(
            "passenger_id",
            "votes",
            "prediction AS predicted",
            "try_cast(farthest AS bigint) AS third_squared_distance",
        )
    )


def survival_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each test passenger's survival probability with Gaussian naive Bayes."""
    train_df, test_df = _load_encoded_train_and_test(spark, folder)
    scored_df = fit_naive_bayes(build_survival_examples(train_df)).transform(test_df)
    return scored_df.selectExpr(
        "passenger_id", "probability", "prediction AS predicted"
    )


def survival_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Predict test set survival with an unpruned decision tree and count training rows with identical features."""
    train_df, test_df = _load_encoded_train_and_test(spark, folder)
    examples = build_survival_examples(train_df).required()
    match_counts_df = examples.rows.groupBy(*FEATURE_COLUMNS).agg(
        F.sum("weight").alias("twins")
    )
    return (
        fit_full_tree(examples)
        .transform(lookup_join(test_df, match_counts_df, FEATURE_COLUMNS))
        .selectExpr(
            "passenger_id",
            "if(prediction IS NULL, NULL, coalesce(twins, 0)) AS matching_rows",
            "prediction AS predicted",
        )
    )


def survival_perceptron(spark: SparkSession, folder: str) -> DataFrame:
    """Return the perceptron's margin and predicted label for each test passenger."""
    train_df, test_df = _load_encoded_train_and_test(spark, folder)
    model = fit_perceptron(build_survival_examples(train_df).required())
    return model.transform(test_df).select(
        "passenger_id",
        model.score().alias("margin"),
        F.col("prediction").alias("predicted"),
    )


def survival_model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank nine classifiers by training accuracy and report the upper bound on that accuracy."""
    train_df = _load_encoded_train(spark, folder)
    examples = build_survival_examples(train_df).required()
    trainers = {
        "random_forest": lambda: FOREST.classify(examples),
        "kernel_svm": lambda: fit_kernel_svms(examples, [default_gamma(examples)])[0],
        "nearest_neighbours": lambda: _fit_knn(train_df),
        "perceptron": lambda: fit_perceptron(examples),
        "sgd": lambda: fit_linear(examples, [_mean_hinge_problem(examples)])[0],
        "decision_tree": lambda: fit_full_tree(examples),
        "logistic": lambda: fit_linear(examples, [MarginProblem(LOGISTIC)])[0],
        "linear_svc": lambda: fit_linear(examples, [MarginProblem(SQUARED_HINGE)])[0],
        "naive_bayes": lambda: fit_naive_bayes(examples),
    }

    def fit_and_score(fit: Callable[[], Model]) -> float:
        return accuracy_percent(fit(), examples)

    accuracies = run_concurrently(
        spark, (partial(fit_and_score, fit) for fit in trainers.values())
    )
    ranking = sorted(zip(trainers, accuracies), key=lambda entry: (-entry[1], entry[0]))
    upper_bound = 100 * accuracy_upper_bound(examples)
    rows = [
        (name, examples.n, accuracy, rank, upper_bound)
        for rank, (name, accuracy) in enumerate(ranking, start=1)
    ]
    schema = "model string, n bigint, score double, place int, ceiling_score double"
    return create_literal_df(spark, rows, schema)


def _mean_hinge_problem(examples: WeightedExamples) -> MarginProblem:
    """Build the L2-regularised mean hinge objective, divided by ``HINGE_L2``; the minimiser is unchanged."""
    return MarginProblem(HINGE, 1 / (HINGE_L2 * examples.n))


def _fit_knn(train_df: DataFrame) -> NearestNeighbours:
    return fit_neighbours(
        train_df, FEATURE_COLUMNS, "survived", "passenger_id", NEIGHBOURS
    )


def _load_encoded_train(spark: SparkSession, folder: str) -> DataFrame:
    passengers_df = load_table(spark, folder, "passengers_train")
    return with_features(FillValues.learn(passengers_df).apply(passengers_df))


def _load_encoded_train_and_test(spark: SparkSession, folder: str) -> list[DataFrame]:
    encoded_df = stage(passenger_features(spark, folder))
    return [
        encoded_df.filter(F.col("source") == source) for source in ("train", "test")
    ]
