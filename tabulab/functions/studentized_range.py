"""The studentized range distribution, integrated numerically once per comparison."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column

from tabulab.functions.custom import apply_row_udf

# The range of k standard normal variables is tabulated on this grid. Both axes use the same step,
# so the normal CDF is only evaluated at grid points.
_GRID_STEP = 0.005
_GRID_LIMIT = 8.0
_SCALE_GRID_POINTS = 801


class StudentizedRange:
    """Computes tail probabilities and critical values, caching results across rows within a task."""

    def __init__(self) -> None:
        self._range_tails: dict[int, np.ndarray] = {}
        self._critical: dict[tuple, float] = {}

    def tail(self, q: float | None, num_groups: int, dof: float) -> float | None:
        """Return the probability that the studentized range exceeds ``q``."""
        if q is None or num_groups < 2 or dof < 1:
            return None
        # The density of the log sample standard deviation peaks at 0 with width 1 / sqrt(2 dof).
        half_width = 9 / math.sqrt(2 * dof)
        log_scale = np.linspace(
            -half_width - 15 / dof, min(half_width, 2.5), _SCALE_GRID_POINTS
        )
        density = np.exp(dof * (log_scale - np.expm1(2 * log_scale) / 2))
        range_sf = self._range_tail(num_groups)
        range_grid = np.arange(len(range_sf)) * _GRID_STEP
        conditional_sf = np.interp(
            q * np.exp(log_scale), range_grid, range_sf, right=0.0
        )
        return float(np.average(conditional_sf, weights=density))

    def critical_value(self, alpha: float, num_groups: int, dof: float) -> float | None:
        """Return the value with upper-tail probability ``alpha``, found by bisection."""
        if num_groups < 2 or dof < 1:
            return None
        if (alpha, num_groups, dof) not in self._critical:
            low, high = 1e-6, 1e9
            while high > low * (1 + 1e-9):
                mid = math.sqrt(low * high)
                is_too_low = self.tail(mid, num_groups, dof) > alpha
                low, high = (mid, high) if is_too_low else (low, mid)
            self._critical[alpha, num_groups, dof] = high
        return self._critical[alpha, num_groups, dof]

    def _range_tail(self, num_groups: int) -> np.ndarray:
        if num_groups not in self._range_tails:
            z = np.arange(-_GRID_LIMIT, _GRID_LIMIT, _GRID_STEP)
            normal_cdf = np.array([math.erfc(-point / math.sqrt(2)) / 2 for point in z])
            upper = np.arange(0, len(z), 20)
            lower = np.maximum(upper - np.arange(len(z))[:, None], 0)
            range_cdf = (normal_cdf[upper] - normal_cdf[lower]) ** (
                num_groups - 1
            ) @ np.exp(-z[upper] ** 2 / 2)
            self._range_tails[num_groups] = np.maximum(1 - range_cdf / range_cdf[-1], 0)
        return self._range_tails[num_groups]


def studentized_range_sf(q: Column, num_groups: Column, dof: Column) -> Column:
    """Return the survival function at ``q`` for the given number of groups and degrees of freedom."""
    return apply_row_udf(StudentizedRange().tail, "double", q, num_groups, dof)


def studentized_range_critical_value(
    alpha: Column, num_groups: Column, dof: Column
) -> Column:
    """Return the critical value with upper-tail probability ``alpha``."""
    return apply_row_udf(
        StudentizedRange().critical_value, "double", alpha, num_groups, dof
    )
