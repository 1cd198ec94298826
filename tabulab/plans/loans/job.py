"""End-to-end job that reads the loan file and compares models for predicting collection."""

from __future__ import annotations

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulab.models.bagging import BaggingTrainer
from tabulab.models.evaluation import accuracy, evaluate_accuracy
from tabulab.models.forests import predicted_label
from tabulab.models.kernel import fit_kernel_svms
from tabulab.models.margin import fit_linear
from tabulab.models.network import fit_network
from tabulab.models.training import WeightedExamples, Model
from tabulab.models.trees import UNLIMITED_DEPTH
from tabulab.operators.profile import profile_columns, profile_missing_values
from tabulab.plans.loans.features import contradictory_loans
from tabulab.plans.loans.models import (
    GAMMAS,
    LANDMARKS,
    LINEAR_SVMS,
    PENALTIES,
    examples_of,
    prepare_loans,
)
from tabulab.plans.loans.reports import status_by_borrower
from tabulab.runtime import run_concurrently, new_scratch_path
from tabulab.sources.files import (
    create_literal_df,
    read_and_stage_input,
    table_path,
    write_reports,
    write_table,
)

# Tree counts to evaluate, and the number of seeds to run for each.
FOREST_SIZES = (1, 5, 10, 50, 100, 200, 500)
FOREST_RUNS = 5


def run(
    spark: SparkSession,
    loans_path: str,
    output: str,
    forest_sizes: tuple[int, ...] = FOREST_SIZES,
    forest_depth: int = UNLIMITED_DEPTH,
    landmarks: int = LANDMARKS,
) -> DataFrame:
    """Audit and correct loan statuses, then compare random forests, SVMs and a neural network.

    Writes ``columns``, ``missing_values``, ``contradictory_loans``, ``status_by_borrower``,
    ``runs`` and ``comparison`` to the output folder, and returns the comparison.
    """
    loans_df = read_and_stage_input(spark, loans_path, "loans")
    runs_df = write_reports(
        spark,
        output,
        {
            "runs": lambda: evaluate_models(
                prepare_loans(loans_df), forest_sizes, forest_depth, landmarks
            ),
            "columns": lambda: profile_columns(loans_df),
            "missing_values": lambda: profile_missing_values(loans_df),
            "contradictory_loans": lambda: contradictory_loans(loans_df),
            "status_by_borrower": lambda: status_by_borrower(loans_df),
        },
    )["runs"]
    comparison_df = runs_df.groupBy("model", "setting", "scored_on").agg(
        F.count("*").cast("int").alias("runs"),
        F.max("usable_rows").alias("usable_rows"),
        F.max("scored_rows").alias("scored_rows"),
        F.avg("accuracy").alias("mean_accuracy"),
        F.stddev_pop("accuracy").alias("std_accuracy"),
    )
    return write_table(comparison_df, output, "comparison")


def evaluate_models(
    prepared_df: DataFrame, forest_sizes: tuple, forest_depth: int, landmarks: int
) -> DataFrame:
    """Return the accuracy of each fitted model. All but the neural network use the same holdout set."""
    spark = prepared_df.sparkSession
    split_tasks = (
        partial(examples_of, prepared_df, split) for split in ("train", "test")
    )
    train_set, test_set = run_concurrently(spark, split_tasks)
    full_set = WeightedExamples.of(
        train_set.rows.union(test_set.rows), train_set.inputs, "label", "weight"
    )

    def score_model(model_type: str, setting: object, model: Model) -> tuple:
        scored_on, examples = (
            ("train", full_set) if model_type == "network" else ("holdout", test_set)
        )
        return (
            model_type,
            str(setting),
            scored_on,
            1,
            full_set.n,
            examples.n,
            evaluate_accuracy(model, examples),
        )

    def evaluate_network() -> list[tuple]:
        return [score_model("network", "64-64", fit_network(full_set, hidden=(64, 64)))]

    def evaluate_kernel_svms() -> list[tuple]:
        models = fit_kernel_svms(train_set, GAMMAS, landmarks=landmarks)
        return list(map(partial(score_model, "rbf_svm"), GAMMAS, models))

    def evaluate_linear_svms() -> list[tuple]:
        return list(
            map(
                partial(score_model, "linear_svm"),
                PENALTIES,
                fit_linear(train_set, LINEAR_SVMS),
            )
        )

    def evaluate_forests(run_id: int) -> list[tuple]:
        # Train only the largest forest: for a given seed, each smaller forest is a prefix of its trees.
        largest_forest = BaggingTrainer(
            max(forest_sizes), forest_depth, seed=run_id
        ).classify(train_set)
        accuracy_exprs = (
            accuracy("label", predicted_label(index), "weight")
            for index in range(len(forest_sizes))
        )
        scores = zip(
            forest_sizes,
            largest_forest.with_means(test_set.rows, forest_sizes)
            .select(*accuracy_exprs)
            .first(),
        )
        return [
            ("forest", str(n), "holdout", run_id, full_set.n, test_set.n, score)
            for n, score in scores
        ]

    forest_tasks = (
        partial(evaluate_forests, run_id) for run_id in range(1, FOREST_RUNS + 1)
    )
    rows = chain.from_iterable(
        run_concurrently(
            spark,
            [
                evaluate_network,
                evaluate_kernel_svms,
                evaluate_linear_svms,
                *forest_tasks,
            ],
        )
    )
    schema = (
        "model string, setting string, scored_on string, run int, usable_rows bigint, "
        "scored_rows bigint, accuracy double"
    )
    return create_literal_df(spark, rows, schema)


def loan_default_study(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full job on the tables in ``folder`` and return the model comparison."""
    return run(
        spark, table_path(folder, "loans"), new_scratch_path(spark, "loan-study")
    )
