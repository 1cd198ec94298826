"""Cross-validation of the survival models, with imputation fitted per fold to avoid data leakage."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulab.models.bagging import BaggingTrainer
from tabulab.models.evaluation import accuracy
from tabulab.models.forests import Forest
from tabulab.models.linear import LinearClassifier
from tabulab.models.margin import fit_logistic
from tabulab.models.ranking import ranking_scores
from tabulab.models.tuning import cross_fit
from tabulab.operators.reshape import melt
from tabulab.operators.sampling import with_interleaved_folds
from tabulab.plans.passengers.features import FillValues, with_features
from tabulab.plans.passengers.models import FOREST, build_survival_examples
from tabulab.runtime import run_concurrently, new_scratch_path, stage
from tabulab.sources.files import read_and_stage_input, table_path, write_table

FOLDS = 5
MODELS = ("logistic", "forest")


@dataclass(frozen=True)
class SurvivalModels:
    """Imputation values and models fitted on raw passengers. The models are None unless both classes occur."""

    fills: FillValues
    logistic: LinearClassifier | None = None
    forest: Forest | None = None

    @classmethod
    def learn(
        cls, passengers_df: DataFrame, bagging: BaggingTrainer = FOREST
    ) -> SurvivalModels:
        """Compute the imputation values, then fit both models on the imputed data."""
        fill_values = FillValues.learn(passengers_df)
        examples = build_survival_examples(
            with_features(fill_values.apply(passengers_df))
        )
        fit_tasks = [
            partial(fit_logistic, examples),
            partial(bagging.classify, examples),
        ]
        return cls(
            fill_values,
            *run_concurrently(
                passengers_df.sparkSession,
                fit_tasks if examples.has_both_labels else [],
            ),
        )

    def transform(self, passengers_df: DataFrame) -> DataFrame:
        """Add a survival probability column named after each model; null if a feature is missing after imputation."""
        encoded_df = with_features(self.fills.apply(passengers_df))
        if self.forest is None:
            return encoded_df.withColumns(
                dict.fromkeys(MODELS, F.lit(None).cast("double"))
            )
        probabilities = dict(
            zip(MODELS, [self.logistic.probability(), F.col("means")[0]])
        )
        return (
            self.forest.with_means(encoded_df, [self.forest.trees])
            .withColumns(probabilities)
            .drop("means")
        )


def run(
    spark: SparkSession,
    train_path: str,
    output: str,
    trees: int = FOREST.trees,
    folds: int = FOLDS,
) -> DataFrame:
    """Score every labelled passenger using imputation values and models fitted on the other folds.

    Folds are stratified by label and assigned round-robin in passenger ID order. Writes the training
    and held-out ``accuracies`` of each model and fold, and writes and returns the out-of-fold
    ``predictions``. Each prediction includes its model's held-out accuracy across all folds.
    """
    labelled_df = read_and_stage_input(spark, train_path, "passengers_train").filter(
        "survived IN (0, 1)"
    )
    folds_df = stage(
        with_interleaved_folds(
            labelled_df.drop("ticket", "cabin"), "survived", "passenger_id", folds
        )
    )
    id_columns = ["passenger_id", "fold", "split_name", "survived"]
    cross_fit_df = cross_fit(
        folds_df, folds, partial(SurvivalModels.learn, bagging=BaggingTrainer(trees))
    )
    scored_df = melt(
        stage(cross_fit_df.select(*id_columns, *MODELS)), MODELS, id_columns, "model"
    ).selectExpr(
        *id_columns, "model", "value AS probability", "int(value > 0.5D) AS predicted"
    )
    valid_df = scored_df.filter("predicted IS NOT NULL")
    accuracy_expr = accuracy("survived", "predicted")
    metrics = F.count("*").alias("n"), accuracy_expr.alias("accuracy")
    write_table(
        valid_df.groupBy("model", "fold", "split_name").agg(*metrics),
        output,
        "accuracies",
    )
    model_metrics_df = (
        valid_df.filter("split_name = 'test'").groupBy("model").agg(*metrics)
    )
    predictions_df = scored_df.filter("split_name = 'test'").join(
        F.broadcast(model_metrics_df), "model", "left"
    )
    output_columns = [
        "passenger_id",
        "model",
        "fold",
        "survived",
        "probability",
        "predicted",
        "accuracy",
    ]
    return write_table(predictions_df.select(output_columns), output, "predictions")


def survival_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Run the job on the tables in ``folder`` and return the out-of-fold predictions."""
    return run(
        spark,
        table_path(folder, "passengers_train"),
        new_scratch_path(spark, "survival-validation"),
    )


def survival_ranking_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's ranking metrics and optimal threshold from its out-of-fold probabilities."""
    return ranking_scores(
        survival_cross_validation(spark, folder), "probability", "survived", ["model"]
    )
