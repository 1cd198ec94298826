"""Normal quantiles and tail probabilities as column expressions that run in the JVM.

The quantile is evaluated per row, so it uses plain arithmetic that supports code generation. Tail
probabilities are evaluated once per test and call the Commons Math library bundled with Spark.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulab.functions.names import sql_double_literal
from tabulab.functions.numbers import is_finite

MIN_REPORTED_P_VALUE = 1e-12

# Above this many degrees of freedom the F distribution has converged and the beta function loses precision.
_ASYMPTOTIC_DOF = 1e9

# Numerator and denominator coefficients, constant term first, of the three rational approximations in
# Wichura (1988), "Algorithm AS 241: the percentage points of the normal distribution".
_CENTRAL_COEFFS = (
    (
        3.387132872796366608,
        133.14166789178437745,
        1971.5909503065514427,
        13731.693765509461125,
        45921.953931549871457,
        67265.770927008700853,
        33430.575583588128105,
        2509.0809287301226727,
    ),
    (
        1.0,
        42.313330701600911252,
        687.1870074920579083,
        5394.1960214247511077,
        21213.794301586595867,
        39307.89580009271061,
        28729.085735721942674,
        5226.495278852854561,
    ),
)
_NEAR_TAIL_COEFFS = (
    (
        1.42343711074968357734,
        4.6303378461565452959,
        5.7694972214606914055,
        3.64784832476320460504,
        1.27045825245236838258,
        0.24178072517745061177,
        0.0227238449892691846,
        7.7454501427834141e-4,
    ),
    (
        1.0,
        2.05319162663775882187,
        1.6763848301838038494,
        0.68976733498510000455,
        0.14810397642748007459,
        0.0151986665636164572,
        5.475938084995345e-4,
        1.05075007164441684e-9,
    ),
)
_FAR_TAIL_COEFFS = (
    (
        6.6579046435011037772,
        5.4637849111641143699,
        1.7848265399172913358,
        0.29656057182850489123,
        0.02653218952657612309,
        0.0012426609473880784,
        2.7115555687434876e-5,
        2.0103343992922881e-7,
    ),
    (
        1.0,
        0.59983220655588793769,
        0.13692988092273580531,
        0.0148753612908506148525,
        7.868691311456132591e-4,
        1.846318317510054682e-5,
        1.4215117583164459e-7,
        2.04426310338994e-15,
    ),
)


def polynomial_sql(coefficients: Sequence[float], variable: str) -> str:
    """Build SQL for a polynomial in ``variable`` from its coefficients, constant term first."""
    constant, *higher_order = coefficients
    if not higher_order:
        return sql_double_literal(constant)
    return f"({sql_double_literal(constant)} + ({variable}) * {polynomial_sql(higher_order, variable)})"


def with_normal_quantile(
    df: DataFrame, probability: Column, output_col: str
) -> DataFrame:
    """Add a column with the standard normal quantile of a probability strictly between 0 and 1."""

    def rational_sql(coeffs: tuple, variable: str) -> str:
        return f"{polynomial_sql(coeffs[0], variable)} / {polynomial_sql(coeffs[1], variable)}"

    quantile_sql = f"""CASE
        WHEN _depth IS NULL
            THEN (_p - 0.5D) * {rational_sql(_CENTRAL_COEFFS, "0.180625D - (_p - 0.5D) * (_p - 0.5D)")}
        WHEN _depth <= 5 THEN sign(_p - 0.5D) * {rational_sql(_NEAR_TAIL_COEFFS, "_depth - 1.6D")}
        ELSE sign(_p - 0.5D) * {rational_sql(_FAR_TAIL_COEFFS, "_depth - 5D")} END"""
    tail_depth_sql = (
        "CASE WHEN abs(_p - 0.5D) > 0.425D THEN sqrt(-ln(least(_p, 1 - _p))) END"
    )
    return (
        df.withColumn("_p", probability)
        .withColumn("_depth", F.expr(tail_depth_sql))
        .withColumn(output_col, F.expr(quantile_sql))
        .drop("_p", "_depth")
    )


def normal_sf(z: Column) -> Column:
    """Return the survival function (upper-tail probability) of the standard normal distribution."""
    return _call_special_function("Erf", "erfc", z / math.sqrt(2)) / 2


def chi_squared_sf(statistic: Column, dof: Column) -> Column:
    """Return the survival function of the chi-squared distribution."""
    return _call_special_function(
        "Gamma", "regularizedGammaQ", dof / 2.0, statistic / 2.0
    )


def f_sf(statistic: Column, between_dof: Column, within_dof: Column) -> Column:
    """Return the survival function of the F distribution."""
    within_dof = F.when(within_dof > _ASYMPTOTIC_DOF, _ASYMPTOTIC_DOF).otherwise(
        within_dof
    )
    beta_x = F.try_divide(within_dof, within_dof + between_dof * statistic)
    return _call_special_function(
        "Beta", "regularizedBeta", beta_x, within_dof / 2.0, between_dof / 2.0
    )


def t_two_sided_p_value(statistic: Column, dof: Column) -> Column:
    """Return the two-sided p-value under Student's t distribution."""
    return f_sf(statistic * statistic, F.lit(1.0), dof)


def clamp_p_value(p_value: Column) -> Column:
    """Cap a p-value at 1 for reporting, and set values below ``MIN_REPORTED_P_VALUE`` to 0."""
    return (
        F.when(p_value < MIN_REPORTED_P_VALUE, 0.0)
        .when(p_value > 1, 1.0)
        .otherwise(p_value)
    )


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    java_class = F.lit(f"org.apache.commons.math3.special.{class_name}")
    result = F.java_method(
        java_class, F.lit(method), *(arg.cast("double") for arg in args)
    )
    return F.when(is_finite(sum(args)), result.cast("double"))
