"""The batch perceptron: a linear classifier updated only from misclassified rows."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa

from tabulab.models.linear import LinearClassifier
from tabulab.models.training import (
    WeightedExamples,
    iter_row_blocks,
    sum_over_partitions,
)


def fit_perceptron(examples: WeightedExamples, epochs: int = 30) -> LinearClassifier:
    """Fit a perceptron, updating the weights once per epoch by the signed sum of misclassified rows.

    The online update rule is sequential; the batch form needs one aggregation per epoch and is
    independent of row order. Updates are computed on standardised features. Training never converges
    on non-separable data, so the weights with the fewest errors are kept (Gallant's pocket algorithm).
    """
    means, variances = examples.means_and_variances()
    std_devs = np.sqrt(np.where(variances > 0, variances, 1))
    scaling_matrix = np.diag(np.append(1 / std_devs, 1))
    scaling_matrix[:-1, -1] = -means / std_devs
    coefs = best_coefs = np.zeros(len(means) + 1)
    min_errors = np.inf
    for epoch in range(1, epochs + 1):
        errors, *update = sum_over_partitions(
            examples.rows, partial(_sum_misclassified, coefs)
        )
        if errors < min_errors:
            best_coefs, min_errors = coefs, errors
        if errors == 0:
            break
        coefs = coefs + scaling_matrix.T @ scaling_matrix @ update / (
            examples.n * np.sqrt(epoch)
        )
    return LinearClassifier.from_vector(examples.inputs, best_coefs)


def _sum_misclassified(
    point: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Return the total weight of the misclassified rows, followed by their weighted sum signed by label."""
    totals = np.zeros(len(point) + 1)
    for rows in iter_row_blocks(batches):
        design = np.column_stack([rows[:, :-2], np.ones(len(rows))])
        sign = 2 * rows[:, -2] - 1
        error_weights = rows[:, -1] * (sign * (design @ point) <= 0)
        totals += [error_weights.sum(), *((error_weights * sign) @ design)]
    return totals
