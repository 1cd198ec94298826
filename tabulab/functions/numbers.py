"""Numeric expressions that never raise, whether or not ANSI mode is enabled."""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulab.functions.names import as_column, quoted


def is_finite(column: Column | str) -> Column:
    """Return true for finite values and false for null, NaN and infinities."""
    return (F.abs(as_column(column).cast("double")) < math.inf).eqNullSafe(True)


def finite_or_null(column: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(column), as_column(column))


def all_finite(column_names: Sequence[str]) -> Column:
    """Return true if all the given columns are finite, otherwise false."""
    return all_columns_satisfy(column_names, "abs(double({})) < double('inf')")


def all_columns_satisfy(column_names: Sequence[str], condition: str) -> Column:
    """Return true if an SQL condition ({} stands for the column) holds for all columns, otherwise false.

    This is deliberately a conjunction of per-column predicates: Spark's optimiser takes exponential
    time on a single predicate that references many columns once those columns are aliased.
    """
    return F.expr(
        " AND ".join(
            f"({condition.format(quoted(name))}) IS TRUE" for name in column_names
        )
    )


def positive_or_null(column: Column | str) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    value = as_column(column)
    return F.when((value > 0) & (value < math.inf), value)


def finite_sum(column: Column | str) -> Column:
    """Aggregate function: return the sum of the finite values, or 0 if there are none."""
    return F.coalesce(F.sum(finite_or_null(column)), F.lit(0.0))


def to_number(text: Column | str) -> Column:
    """Parse text as a double, returning null unless it is a finite number."""
    return finite_or_null(as_column(text).try_cast("double"))


def truncate(column: Column | str) -> Column:
    """Truncate toward zero, returning null if the result does not fit in a bigint."""
    return as_column(column).try_cast("bigint")


def round_to_step(column: Column | str, step: float) -> Column:
    """Round to the nearest multiple of ``step``, with ties rounded toward positive infinity."""
    return F.floor(as_column(column) / step + 0.5) * float(step)


def clip_lower(column: Column | str, lower_bound: float = 0.0) -> Column:
    """Clip values to a minimum of ``lower_bound``, preserving missing values."""
    value = as_column(column)
    return F.when(value < lower_bound, lower_bound).otherwise(value)


def nan_to_number(column: Column | str) -> Column:
    """Replace null and NaN with 0, and clamp infinities to the finite double range."""
    value = F.coalesce(F.nanvl(as_column(column), F.lit(0.0)), F.lit(0.0))
    return F.least(
        F.greatest(value, F.lit(-sys.float_info.max)), F.lit(sys.float_info.max)
    )


def bucketize(column: Column | str, upper_edges: Sequence[float]) -> Column:
    """Return the zero-based bucket index for ascending, inclusive upper edges; null if not finite."""
    value = as_column(column)
    bucket = F.when(value == -math.inf, None)
    for index, edge in enumerate(upper_edges):
        bucket = bucket.when(value <= edge, index)
    return bucket.when(value < math.inf, len(upper_edges))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def deterministic_uniform(key_cols: Sequence[str], seed: int) -> Column:
    """Hash the key columns and seed to a deterministic pseudo-random number in [0, 1)."""
    key_hash = F.xxhash64(F.lit(seed), *map(as_column, key_cols))
    return F.shiftrightunsigned(key_hash, 11) / float(1 << 53)
