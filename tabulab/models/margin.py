"""Logistic regression and support vector machines fitted with Newton's method.

The objective is half the sum of squared weights plus C times the total loss, with an unpenalised
intercept. Each pass over the data sums the loss, gradient and Hessian across partitions. This takes
about 10 to 40 passes where a first-order method needs hundreds, requires no feature scaling, and
lets any number of hyperparameter settings share the same passes.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tabulab.models.evaluation import accuracy
from tabulab.models.linear import LinearClassifier
from tabulab.models.training import (
    WeightedExamples,
    iter_row_blocks,
    sum_over_partitions,
)

LOGISTIC = "logistic"
SQUARED_HINGE = "squared_hinge"
HINGE = "hinge"

_MAX_STEPS = 300
# Smooth losses are minimised to within rounding error. The hinge loss is smoothed, and the smoothing
# is reduced until the duality gap shows that the objective is within 0.1% of its minimum.
_SMOOTH_TOLERANCE = 1e-11
_HINGE_TOLERANCE = 1e-4
_HINGE_DUALITY_GAP = 1e-3
_SMOOTHING_REDUCTION_FACTOR = 6


@dataclass(frozen=True)
class MarginProblem:
    """A loss function and its penalty C. ``basis`` is an optional feature map applied to the inputs."""

    loss: str
    penalty_c: float = 1.0
    basis: Callable[[np.ndarray], np.ndarray] | None = None

    def __post_init__(self) -> None:
        if self.loss not in (LOGISTIC, SQUARED_HINGE, HINGE):
            raise ValueError(f"Unknown loss {self.loss!r}.")

    def design(self, inputs: np.ndarray) -> np.ndarray:
        """Return the design matrix: the features followed by a column of ones for the intercept."""
        features = inputs if self.basis is None else self.basis(inputs)
        return np.column_stack([features, np.ones(len(features))])


def fit_linear(
    examples: WeightedExamples, problems: Sequence[MarginProblem]
) -> list[LinearClassifier]:
    """Fit one linear classifier per problem."""
    return [
        LinearClassifier.from_vector(examples.inputs, v)
        for v in minimise(examples, problems)
    ]


def fit_logistic(
    examples: WeightedExamples, penalty_c: float = 1.0
) -> LinearClassifier | None:
    """Fit L2-regularised logistic regression. Return None unless both labels are present."""
    if not examples.has_both_labels:
        return None
    return fit_linear(examples, [MarginProblem(LOGISTIC, penalty_c)])[0]


def evaluate_models(
    examples: WeightedExamples,
    problems: Sequence[MarginProblem],
    models: Sequence[LinearClassifier],
) -> list[tuple[float, float]]:
    """Compute each model's exact objective and accuracy on the examples in a single pass."""
    metrics = []
    for problem, model in zip(problems, models):
        margin = model.score() * F.expr("2 * label - 1")
        hinge = F.greatest(1 - margin, F.lit(0.0))
        loss_exprs = {
            HINGE: hinge,
            SQUARED_HINGE: hinge * hinge,
            LOGISTIC: F.log1p(F.exp(-margin)),
        }
        total_loss = F.sum(loss_exprs[problem.loss] * F.col("weight"))
        objective = (
            sum(w * w for w in model.weights) / 2 + problem.penalty_c * total_loss
        )
        weighted_accuracy = accuracy("label", (model.score() > 0).cast("int"), "weight")
        metrics.append(F.array(objective, weighted_accuracy))
    return [tuple(pair) for pair in examples.rows.select(*metrics).first()]


def minimise(
    examples: WeightedExamples, problems: Sequence[MarginProblem]
) -> list[np.ndarray]:
    """Return the optimal weights and intercept for each problem. All solvers share each data pass."""
    dummy_row = np.zeros((1, len(examples.inputs)))
    widths = [problem.design(dummy_row).shape[1] for problem in problems]
    if not examples.has_both_labels:
        return [
            np.append(np.zeros(width - 1), 1 if examples.positives else -1)
            for width in widths
        ]
    solvers = list(map(_damped_newton, problems, widths))
    trials = {index: next(solver) for index, solver in enumerate(solvers)}
    solutions = {}
    while trials:
        for index, result in zip(
            list(trials), _evaluate_trials(examples, list(trials.values()))
        ):
            try:
                trials[index] = solvers[index].send(result)
            except StopIteration as stop:
                solutions[index] = stop.value
                del trials[index]
    return [solutions[index] for index in range(len(problems))]


class _TrialPoint(NamedTuple):
    problem: MarginProblem
    point: np.ndarray
    softness: float


class _TrialResult(NamedTuple):
    value: float
    gap: float
    gradient: np.ndarray
    curvature: np.ndarray


def _damped_newton(
    problem: MarginProblem, width: int
) -> Generator[_TrialPoint, _TrialResult, np.ndarray]:
    """Run Newton's method with a backtracking line search, yielding trial points and receiving results."""
    tolerance = _HINGE_TOLERANCE if problem.loss == HINGE else _SMOOTH_TOLERANCE
    point, smoothing = np.zeros(width), 1.0
    current = yield _TrialPoint(problem, point, smoothing)
    for _ in range(_MAX_STEPS):
        scale = np.sqrt(np.diag(current.curvature)) + 1e-9
        scaled_hessian = current.curvature / np.outer(scale, scale)
        step = np.linalg.lstsq(scaled_hessian, current.gradient / scale)[0] / scale
        expected_decrease = current.gradient @ step
        # The smoothed objective need not be minimised far beyond the error that smoothing introduces.
        if expected_decrease <= max(
            tolerance * max(current.value, 1e-3), current.gap / 10
        ):
            if current.gap <= _HINGE_DUALITY_GAP * max(current.value, 1e-3):
                return point if problem.loss == HINGE else point - step
            smoothing /= _SMOOTHING_REDUCTION_FACTOR
            current = yield _TrialPoint(problem, point, smoothing)
            continue
        for step_size in 0.3 ** np.arange(30):
            candidate = yield _TrialPoint(problem, point - step_size * step, smoothing)
            if candidate.value <= current.value - 0.01 * step_size * expected_decrease:
                break
        point = point - step_size * step
        current = candidate
    raise RuntimeError(
        f"The {problem.loss} fit did not converge in {_MAX_STEPS} steps."
    )


def _evaluate_trials(
    examples: WeightedExamples, trials: list[_TrialPoint]
) -> Iterator[_TrialResult]:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum(
            np.concatenate([_loss_sums(trial, rows) for trial in trials])
            for rows in iter_row_blocks(batches)
        )

    remaining = sum_over_partitions(examples.rows, sum_partition)
    for problem, point, _ in trials:
        width = len(point)
        sums, remaining = np.split(remaining, [2 + width + width * width])
        (loss, gap), gradient, hessian = np.split(
            problem.penalty_c * sums, [2, 2 + width]
        )
        penalty_mask = np.append(np.ones(width - 1), 0)
        yield _TrialResult(
            value=loss + point[:-1] @ point[:-1] / 2,
            gap=gap,
            gradient=gradient + penalty_mask * point,
            curvature=hessian.reshape(width, width) + np.diag(penalty_mask),
        )


def _loss_sums(trial: _TrialPoint, rows: np.ndarray) -> np.ndarray:
    """Return the loss, duality gap, gradient and Hessian, summed over the rows, as one flat vector."""
    design = trial.problem.design(rows[:, :-2])
    sign = 2 * rows[:, -2] - 1
    weight = rows[:, -1]
    margin = sign * (design @ trial.point)
    loss, neg_derivative, second_derivative = _loss_terms(
        trial.problem.loss, margin, trial.softness
    )
    gap = np.maximum(1 - margin, 0) - neg_derivative * (1 - margin)
    totals = [weight @ loss, weight @ gap if trial.problem.loss == HINGE else 0.0]
    gradient = -(weight * neg_derivative * sign) @ design
    scaled_design = design * np.sqrt(weight * second_derivative)[:, None]
    return np.concatenate([totals, gradient, (scaled_design.T @ scaled_design).ravel()])


def _loss_terms(
    loss: str, margin: np.ndarray, smoothing: float
) -> tuple[np.ndarray, ...]:
    """Return each row's loss and its negated first and second derivatives with respect to the margin.

    Only the first derivative is negated.
    """
    if loss == LOGISTIC:
        value = np.logaddexp(0, -margin)
        neg_derivative = np.exp(-margin - value)
        return value, neg_derivative, neg_derivative * (1 - neg_derivative)
    violation = 1 - margin
    if loss == SQUARED_HINGE:
        hinge = np.maximum(violation, 0)
        return hinge * hinge, 2 * hinge, 2.0 * (hinge > 0)
    # The hinge loss is the smallest slack satisfying slack >= 0 and slack >= violation. As in an
    # interior point method, log barriers enforce both constraints.
    root = np.hypot(violation, 2 * smoothing)
    slack = smoothing + (root + violation) / 2
    surplus = smoothing + (root - violation) / 2
    value = slack - smoothing * np.log(slack + surplus)
    return value, smoothing / surplus, smoothing / (slack * slack + surplus * surplus)
