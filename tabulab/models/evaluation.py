"""Evaluation metrics as aggregate expressions, usable per group or over a whole DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulab.functions.names import as_column, quoted
from tabulab.functions.numbers import finite_or_null, nan_to_number
from tabulab.models.training import WeightedExamples, Model
from tabulab.operators.joins import full_outer_join_all
from tabulab.sources.files import create_literal_df


def rmse(actual: Column | str, predicted: Column | str) -> Column:
    """Return the root mean squared error."""
    error = as_column(actual) - as_column(predicted)
    return F.sqrt(F.avg(error * error))


def rmsle(actual: Column | str, predicted: Column | str) -> Column:
    """Return the root mean squared error of ln(1 + x). Undefined logarithms are treated as 0."""
    logs = (
        nan_to_number(F.log1p(finite_or_null(column))) for column in (actual, predicted)
    )
    return rmse(*logs)


def accuracy(
    actual: Column | str, predicted: Column | str, weight: str | None = None
) -> Column:
    """Return the fraction of correctly predicted rows, optionally weighted."""
    row_weight = F.lit(1) if weight is None else as_column(weight)
    correct_weight = F.when(
        as_column(actual) == as_column(predicted), row_weight
    ).otherwise(0)
    return F.try_divide(F.sum(correct_weight), F.sum(row_weight))


@dataclass(frozen=True)
class Scorer:
    """The objective of a hyperparameter search: any aggregate of the actual and predicted columns."""

    metric: Callable[[Column, Column], Column]
    lower_is_better: bool = True

    def column(self, predicted: Column | str = "prediction") -> Column:
        """Return the metric as an aggregate over ``label`` and the prediction column."""
        return self.metric(F.col("label"), as_column(predicted)).cast("double")

    def of(self, model: Model, df: DataFrame) -> float | None:
        """Evaluate a model on labelled rows."""
        return model.transform(df).select(self.column()).first()[0]

    def best(self, scores: Sequence[float]) -> int:
        """Return the index of the best score, taking the first on ties."""
        return scores.index(min(scores) if self.lower_is_better else max(scores))


RMSE = Scorer(rmse)
ACCURACY = Scorer(accuracy, lower_is_better=False)


def evaluate_accuracy(model: Model, examples: WeightedExamples) -> float | None:
    """Return the model's accuracy on ``examples``, weighted by the number of rows each represents."""
    scored_df = model.transform(examples.rows)
    return scored_df.select(accuracy("label", "prediction", "weight")).first()[0]


def accuracy_upper_bound(examples: WeightedExamples) -> float | None:
    """Return the best achievable accuracy: that of predicting each distinct input's majority label."""
    majority_df = examples.rows.groupBy(*examples.inputs).agg(
        F.max("weight").alias("weight")
    )
    return majority_df.select(F.try_divide(F.sum("weight"), F.lit(examples.n))).first()[
        0
    ]


def confusion_counts(scored_df: DataFrame, levels: Mapping[str, Sequence]) -> DataFrame:
    """Count rows (``n``) for every combination of the given levels, filling missing ones with 0.

    ``levels`` lists the values of ``actual``, ``predicted`` and any grouping columns, such as a
    train/test split. ``accuracy`` is computed per group.
    """
    schema = ", ".join(
        f"{quoted(name)} {dict(scored_df.dtypes)[name]}" for name in levels
    )
    combinations_df = create_literal_df(
        scored_df.sparkSession, product(*levels.values()), schema
    )
    counts_df = (
        scored_df.select(*levels).dropna().groupBy(*levels).agg(F.count("*").alias("n"))
    )
    group_window = Window.partitionBy(
        *(name for name in levels if name not in ("actual", "predicted"))
    )
    num_correct = F.expr("sum(if(actual = predicted, n, 0))").over(group_window)
    confusion_df = full_outer_join_all(list(levels), combinations_df, counts_df).fillna(
        0, ["n"]
    )
    return confusion_df.withColumn(
        "accuracy", F.try_divide(num_correct, F.sum("n").over(group_window))
    )
