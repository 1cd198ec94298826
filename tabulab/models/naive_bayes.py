"""Gaussian naive Bayes."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulab.functions.names import quoted, sql_double_literal
from tabulab.functions.numbers import all_finite
from tabulab.models.training import WeightedExamples
from tabulab.runtime import run_concurrently

VARIANCE_SMOOTHING = 1e-9


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model, stored as a SQL expression for the log odds of label 1. Log space avoids underflow."""

    inputs: tuple[str, ...]
    log_odds: str

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and 0/1 ``prediction`` columns."""
        posterior = F.when(
            all_finite(self.inputs), F.expr(f"1 / (1 + exp(-({self.log_odds})))")
        )
        scored_df = df.withColumn("probability", posterior)
        return scored_df.withColumn("prediction", F.expr("int(probability > 0.5D)"))


def fit_naive_bayes(examples: WeightedExamples) -> NaiveBayes:
    """Estimate the class priors and the per-class mean and variance of each feature.

    Variances are smoothed by adding a small fraction of the largest overall feature variance. If all
    features are constant, the model predicts null.
    """
    counts = {
        0: examples.n - examples.positives,
        1: examples.positives,
        None: examples.n,
    }
    present_labels = [label for label, count in counts.items() if count]
    jobs = (partial(examples.means_and_variances, label) for label in present_labels)
    moments = dict(
        zip(present_labels, run_concurrently(examples.rows.sparkSession, jobs))
    )
    epsilon = VARIANCE_SMOOTHING * moments[None][1].max() if examples.n else 0
    if epsilon == 0:
        return NaiveBayes(examples.inputs, sql_double_literal(None))

    def log_joint_sql(label: int) -> str:
        if label not in moments:
            return sql_double_literal(-math.inf)
        means = moments[label][0]
        variances = moments[label][1] + epsilon
        distance_sql = " + ".join(
            f"pow({quoted(name)} - {sql_double_literal(mean)}, 2) / {sql_double_literal(variance)}"
            for name, mean, variance in zip(examples.inputs, means, variances)
        )
        constant = math.log(counts[label]) - np.log(variances).sum() / 2
        return f"({sql_double_literal(constant)} - ({distance_sql}) / 2)"

    return NaiveBayes(examples.inputs, f"{log_joint_sql(1)} - {log_joint_sql(0)}")
