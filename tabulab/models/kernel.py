"""Support vector machines with a Gaussian (RBF) kernel.

A wide kernel has a dense kernel matrix, but is smooth enough to be approximated from a few landmarks
(the Nystroem method; Williams and Seeger 2001). This reduces training to a linear fit over all rows.
The approximation quality is measured, and poorly approximated kernels fall back to ``sparse_kernel``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulab.functions.numbers import deterministic_uniform
from tabulab.models.margin import HINGE, MarginProblem, minimise
from tabulab.models.sparse_kernel import (
    SparseKernelClassifier,
    fit_sparse_kernel_svm,
    gaussian_kernel,
)
from tabulab.models.training import (
    WeightedExamples,
    apply_matrix_function,
    iter_row_blocks,
    score_distinct,
    sum_over_partitions,
)
from tabulab.runtime import run_concurrently


@dataclass(frozen=True)
class KernelClassifier:
    """A weighted sum of Gaussian kernels centred on the landmarks, plus an intercept."""

    inputs: tuple[str, ...]
    gamma: float
    landmarks: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self) -> Column:
        """Return the decision value; positive values predict label 1."""
        kernel_sum = partial(
            _nystroem_features, self.landmarks, self.gamma, self.weights
        )
        intercept = self.intercept
        return apply_matrix_function(
            lambda rows: kernel_sum(rows) + intercept, self.inputs
        )

    def with_score(self, df: DataFrame) -> DataFrame:
        """Add the decision value as a ``score`` column.

        Rounding in a matrix product depends on a row's position in the block, so each distinct input
        is scored once to give duplicates identical scores.
        """
        return score_distinct(
            df,
            self.inputs,
            lambda distinct_df: distinct_df.withColumn("score", self.score()),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a 0/1 ``prediction`` column."""
        return df.withColumn("prediction", (self.score() > 0).cast("int"))


def fit_kernel_svms(
    examples: WeightedExamples,
    gammas: Sequence[float],
    penalty_c: float = 1.0,
    landmarks: int = 256,
    seed: int = 1,
    min_captured: float = 0.99,
) -> list[KernelClassifier | SparseKernelClassifier]:
    """Fit one classifier per ``gamma``, using the kernel exp(-gamma * squared distance).

    The Nystroem approximation is used if it captures at least the fraction ``min_captured`` of the
    kernel matrix's trace. Otherwise an exact SVM is fitted.
    """
    landmark_points = _sample_landmarks(examples, landmarks, seed)
    whitenings = {
        gamma: _inverse_sqrt(gaussian_kernel(landmark_points, landmark_points, gamma))
        for gamma in gammas
    }
    bases = {
        gamma: partial(_nystroem_features, landmark_points, gamma, whitenings[gamma])
        for gamma in gammas
    }

    def sum_captured_trace(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(len(bases))
        for rows in iter_row_blocks(batches):
            sums += [
                rows[:, -1] @ (basis(rows[:, :-2]) ** 2).sum(axis=1)
                for basis in bases.values()
            ]
        return sums

    trace_ratios = dict(
        zip(bases, sum_over_partitions(examples.rows, sum_captured_trace) / examples.n)
    )
    exact_gammas = [
        gamma
        for gamma in trace_ratios
        if trace_ratios[gamma] < min_captured and examples.has_both_labels
    ]
    approx_gammas = [gamma for gamma in trace_ratios if gamma not in exact_gammas]
    approx_job = partial(
        minimise,
        examples,
        [MarginProblem(HINGE, penalty_c, bases[x]) for x in approx_gammas],
    )
    exact_jobs = (
        partial(fit_sparse_kernel_svm, examples, gamma, penalty_c)
        for gamma in exact_gammas
    )
    solutions, *exact_models = run_concurrently(
        examples.rows.sparkSession, [approx_job, *exact_jobs]
    )
    models = dict(zip(exact_gammas, exact_models)) | {
        gamma: KernelClassifier(
            examples.inputs,
            gamma,
            landmark_points,
            whitenings[gamma] @ coefs[:-1],
            coefs[-1],
        )
        for gamma, coefs in zip(approx_gammas, solutions)
    }
    return [models[gamma] for gamma in gammas]


def default_gamma(examples: WeightedExamples) -> float:
    """Return the conventional gamma: 1 / (number of features * variance of all feature values)."""
    means, variances = examples.means_and_variances()
    return 1 / (float(len(means) * (variances.mean() + means.var())) or 1.0)


def _sample_landmarks(examples: WeightedExamples, count: int, seed: int) -> np.ndarray:
    """Sample distinct feature vectors without replacement, weighted by their row counts."""
    distinct_df = examples.rows.groupBy(*examples.inputs).agg(
        F.sum("weight").alias("weight")
    )
    sampling_key = -F.log1p(-deterministic_uniform(examples.inputs, seed)) / F.col(
        "weight"
    )
    sampled_df = distinct_df.orderBy(sampling_key).limit(count).select(*examples.inputs)
    return np.array(sampled_df.collect(), dtype=float)


def _nystroem_features(
    landmarks: np.ndarray, gamma: float, mixing: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    return gaussian_kernel(rows, landmarks, gamma) @ mixing


def _inverse_sqrt(matrix: np.ndarray) -> np.ndarray:
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    is_significant = eigenvalues > 1e-8 * eigenvalues[-1]
    return eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
