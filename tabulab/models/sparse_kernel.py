"""Exact SVM for a Gaussian kernel that is too narrow for a landmark approximation.

The kernel is negligible beyond a small radius, so a kernel-vector product is a radius join and the
kernel matrix is never materialised. The dual is solved by parallel block minimisation (Hsieh et al.
2017): each block (``page``) of nearby rows optimises its weights with the others held fixed, one join
computes the effect of all the updates, and an exact line search combines them. Newton steps adjust
the intercept until the weights of the two classes balance.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulab.models.training import WeightedExamples, score_distinct
from tabulab.operators.proximity import Cells, as_vectors, squared_distances
from tabulab.runtime import target_partition_count, stage

# Cutoff on gamma * squared distance that sets the join radius; the kernel is 1e-10 at this point.
_NEGLIGIBLE_EXPONENT = 23
_MAX_NEWTON_STEPS = 1000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SparseKernelClassifier:
    """A weighted sum of Gaussian kernels centred on the distinct training inputs, plus an intercept."""

    inputs: tuple[str, ...]
    gamma: float
    bumps: Cells
    intercept: float

    def with_score(self, df: DataFrame) -> DataFrame:
        """Add the decision value as ``score``; a positive score predicts label 1."""

        def compute_scores(distinct_df: DataFrame) -> DataFrame:
            probes = stage(_to_feature_vectors(distinct_df, self.inputs))
            kernel_sums_df = _compute_kernel_sums(
                self.bumps, probes, probes.count(), self.gamma
            )
            decision_value = F.coalesce("effect", F.lit(0.0)) + self.intercept
            return probes.join(kernel_sums_df, "id", "left").select(
                "row.*", decision_value.alias("score")
            )

        return score_distinct(df, self.inputs, compute_scores)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the 0/1 ``prediction`` column."""
        return (
            self.with_score(df)
            .withColumn("prediction", F.expr("int(score > 0)"))
            .drop("score")
        )


def fit_sparse_kernel_svm(
    examples: WeightedExamples,
    gamma: float,
    penalty_c: float = 1.0,
    cell_rows: int = 1536,
    tolerance: float = 0.01,
    max_sweeps: int = 100,
) -> SparseKernelClassifier:
    """Fit the SVM, iterating until every decision value is within ``tolerance`` of its block's optimum.

    ``examples`` must contain both labels. The more the kernel overlaps cell boundaries, the more sweeps
    are needed. Logs a warning if the fit has not converged after ``max_sweeps``.
    """
    bounds = (
        F.expr(f"sum(if(label = {label}, weight, 0))") * float(penalty_c)
        for label in (1, 0)
    )
    distinct_df = examples.rows.groupBy(*examples.inputs).agg(
        F.array(*bounds).alias("_bounds")
    )
    points_df = _to_feature_vectors(distinct_df, examples.inputs).selectExpr(
        "id", "vector", "row._bounds AS bounds"
    )
    # Keep rows that the kernel couples in one cell: the extra sweeps would cost far more than a larger cell.
    cells = Cells.of(points_df, cell_rows, bond=_kernel_radius(gamma))
    num_partitions = min(
        math.ceil(2 * cells.n / cell_rows),
        target_partition_count(points_df.sparkSession),
    )
    # For each point, ``weight`` is the difference of its two labels' multipliers and ``mass`` is their sum.
    # ``value`` is the kernel-weighted sum of all weights.
    state_df = cells.points.withColumns(
        dict.fromkeys(["weight", "mass", "value"], F.lit(0.0))
    )
    intercept = 2 * examples.positives / examples.n - 1
    step_limit = 0.5
    intercept_step = 0.0
    for _ in range(max_sweeps):
        intercept += intercept_step
        blocks = state_df.repartition(num_partitions, "cell", "page").groupBy(
            "cell", "page"
        )
        schema = f"{state_df.schema.toDDL()}, change double, added double, meant double, give double"
        proposed_df = stage(
            blocks.applyInArrow(_make_block_solver(gamma, intercept), schema)
        )
        deltas = replace(
            cells,
            points=proposed_df.selectExpr("cell", "page", "vector", "change AS weight"),
        )
        effects_df = stage(
            proposed_df.join(
                _compute_kernel_sums(deltas, proposed_df, cells.n, gamma), "id"
            )
        )
        (
            slope,
            curvature,
            weight_sum,
            delta_sum,
            sensitivity,
            max_local_effect,
            max_cross_effect,
        ) = effects_df.selectExpr(
            "sum(added - change * value)",
            "sum(change * effect)",
            "sum(weight)",
            "sum(change)",
            "sum(give)",
            "max(abs(meant))",
            "max(abs(effect - meant))",
        ).first()
        step_size = (
            min(max((slope - intercept * delta_sum) / curvature, 0.0), 1.0)
            if curvature > 0
            else 1.0
        )
        delta_cols = {"weight": "change", "mass": "added", "value": "effect"}
        updated_df = effects_df.withColumns(
            {
                name: F.col(name) + step_size * F.col(delta)
                for name, delta in delta_cols.items()
            }
        )
        state_df = updated_df.select(state_df.columns)

        # Locally, the weight sum falls by ``sensitivity`` per unit of intercept.
        # After an overshoot, limit the step to half the previous one.
        newton_step = (weight_sum + step_size * delta_sum) / max(sensitivity, 1e-3)
        step_limit = (
            abs(intercept_step) / 2
            if newton_step * intercept_step < 0
            else min(2 * step_limit, 0.5)
        )
        intercept_step = min(max(newton_step, -step_limit), step_limit)
        error = max(
            (1 - step_size) * max_local_effect + step_size * max_cross_effect,
            abs(intercept_step),
        )
        if error <= tolerance:
            break
    else:
        log.warning(
            "At gamma %g, decision values are still %g off after the last sweep.",
            gamma,
            error,
        )
    centres = replace(cells, points=state_df.select("cell", "page", "vector", "weight"))
    return SparseKernelClassifier(examples.inputs, gamma, centres, intercept)


def gaussian_kernel(rows: np.ndarray, centres: np.ndarray, gamma: float) -> np.ndarray:
    """Return exp(-gamma * squared distance) for every pair of row and centre."""
    exponent = gamma * squared_distances(rows, centres)
    # Flush negligible values to 0, since subnormal numbers would slow down every matrix product.
    return np.exp(-exponent, where=exponent < 50, out=np.zeros_like(exponent))


def solve_dual_block(
    kernel: np.ndarray, offsets: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Solve one block's dual problem with an interior point method.

    ``offsets`` is the part of each decision value that comes from outside the block. ``bounds`` and the
    returned multipliers have one row for label 1 and one for label 0. Also returns each point's
    sensitivity: how much its weight would decrease if all ``offsets`` increased by one.
    """
    signs = np.array([[1.0], [-1.0]])
    scales = 1 + bounds

    def compute_gradient(fractions: np.ndarray) -> np.ndarray:
        return signs * (kernel @ (signs * bounds * fractions).sum(axis=0) + offsets) - 1

    # ``slacks`` holds each multiplier's distance from 0 and from its bound, as fractions of the bound, and
    # ``duals`` the dual variables of both constraints. Long steps require the duals to start above every
    # gradient and to stay balanced against the slacks.
    slacks = np.full((2, *bounds.shape), 0.5)
    duals = (1 + np.abs(compute_gradient(slacks[0]) * scales).max()) / scales / slacks
    for _ in range(_MAX_NEWTON_STEPS):
        duality_gap = (slacks * duals * scales).mean()
        target_duals = duality_gap / 8 / scales / slacks
        barrier_hessian = (duals / slacks).sum(axis=0)
        residual = target_duals[0] - target_duals[1] - compute_gradient(slacks[0])
        inv_hessian = (bounds / barrier_hessian).sum(axis=0)
        lhs = kernel * (inv_hessian / (1 + inv_hessian))[:, None] + np.diag(
            1 / (1 + inv_hessian)
        )
        rhs = (
            np.column_stack(
                [(signs * bounds * residual / barrier_hessian).sum(axis=0), inv_hessian]
            )
            / (1 + inv_hessian)[:, None]
        )
        weight_delta, sensitivity = np.linalg.solve(lhs, rhs).T
        if duality_gap < 1e-6:
            return bounds * slacks[0], sensitivity
        slack_delta = (residual - signs * (kernel @ weight_delta)) / barrier_hessian
        # The division amplifies rounding errors, so correct the deltas to add up to ``weight_delta`` again.
        slack_delta += (
            signs
            * (weight_delta - (signs * bounds * slack_delta).sum(axis=0))
            / (inv_hessian * barrier_hessian)
        )
        slack_delta = np.stack([slack_delta, -slack_delta])
        dual_delta = target_duals - duals - duals * slack_delta / slacks
        step_size = 1 / max(
            1, -1.01 * (slack_delta / slacks).min(), -1.01 * (dual_delta / duals).min()
        )
        slacks = slacks + step_size * slack_delta
        duals = duals + step_size * dual_delta
    raise RuntimeError(
        f"A page of the kernel machine did not converge in {_MAX_NEWTON_STEPS} steps."
    )


def _make_block_solver(
    gamma: float, intercept: float
) -> Callable[[pa.Table], pa.Table]:
    def solve_block(page: pa.Table) -> pa.Table:
        vectors = as_vectors(page["vector"], len(page["vector"][0]))
        weights = page["weight"].to_numpy()
        kernel = gaussian_kernel(vectors, vectors, gamma)
        offsets = page["value"].to_numpy() - kernel @ weights + intercept
        multipliers, sensitivity = solve_dual_block(
            kernel, offsets, as_vectors(page["bounds"], 2).T
        )
        weight_delta = multipliers[0] - multipliers[1] - weights
        update_cols = [
            weight_delta,
            multipliers[0] + multipliers[1] - page["mass"].to_numpy(),
            kernel @ weight_delta,
            sensitivity.copy(),
        ]
        return pa.table(
            [*page.columns, *update_cols],
            [*page.column_names, "change", "added", "meant", "give"],
        )

    return solve_block


def _kernel_radius(gamma: float) -> float:
    return math.sqrt(_NEGLIGIBLE_EXPONENT / gamma)


def _compute_kernel_sums(
    centres: Cells, probes: DataFrame, num_probes: int, gamma: float
) -> DataFrame:
    """Return the weighted kernel sum over all ``centres`` as ``effect``, for each probe ``id``."""
    queries_df = probes.withColumn("reach", F.lit(_kernel_radius(gamma)))
    estimated_pairs = num_probes * min(centres.n, 2**12)
    partial_sums_df = centres.compare(
        queries_df,
        estimated_pairs,
        partial(_compute_block_kernel_sums, gamma),
        "id long, effect double",
    )
    return partial_sums_df.groupBy("id").agg(F.sum("effect").alias("effect"))


def _compute_block_kernel_sums(
    gamma: float, page: dict, probes: np.ndarray
) -> pa.RecordBatch:
    kernel_sums = (
        gaussian_kernel(probes["vector"], page["vector"], gamma) @ page["weight"]
    )
    return pa.record_batch({"id": probes["id"].copy(), "effect": kernel_sums})


def _to_feature_vectors(df: DataFrame, inputs: tuple[str, ...]) -> DataFrame:
    vector = F.array(*inputs).cast("array<double>").alias("vector")
    return df.select(
        F.struct("*").alias("row"), vector, F.monotonically_increasing_id().alias("id")
    )
