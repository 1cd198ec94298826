"""Operators for sparse panel data, with at most one row per series and period.

Both operators reduce each series to one row using conditional aggregation. Nothing is sorted or
collected, so a series can be any length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulab.functions.names import quoted
from tabulab.operators.joins import lookup_join
from tabulab.runtime import stage

_DIRECTION_PREDICATES = {
    "nearest": "true",
    "backward": "{period} <= {probe}",
    "forward": "{period} >= {probe}",
}


def asof_join(
    requests: DataFrame,
    panel: DataFrame,
    keys: Sequence[str],
    period_col: str,
    value_col: str,
    target_periods: Sequence[int],
    direction: str = "nearest",
) -> DataFrame:
    """Return one row per request and target period (``probe``), with the series' nearest value.

    ``nearest_period`` is the closest period with a non-null value; ties go to the earlier period.
    The period and value are null if there is no match. ``direction`` is 'nearest', 'backward' or
    'forward'.
    """
    if direction not in _DIRECTION_PREDICATES:
        raise ValueError(
            f"The direction must be one of {sorted(_DIRECTION_PREDICATES)}, not {direction!r}."
        )
    period = quoted(period_col)
    value = quoted(value_col)
    matches_sql = ", ".join(
        f"struct({_nearest_value_sql(period, period, value, target_period, direction)} AS period, "
        f"{_nearest_value_sql(value, period, value, target_period, direction)} AS value)"
        for target_period in target_periods
    )
    matches = panel.groupBy(*keys).agg(F.expr(f"array({matches_sql}) AS _found"))
    return (
        lookup_join(requests, stage(matches), keys)
        .select("*", F.posexplode(F.lit(list(target_periods))).alias("_slot", "probe"))
        .select(
            *requests.columns,
            "probe",
            F.expr("_found[_slot].period AS nearest_period"),
            F.expr(f"_found[_slot].value AS {value}"),
        )
    )


def sequences(
    panel: DataFrame,
    keys: Sequence[str],
    period_col: str,
    amount_col: str,
    level_col: str,
    anchors: Sequence[int],
    length: int,
) -> DataFrame:
    """Build one row per series and ``anchor``, with gap-filled ``steps`` and the next amount as ``label``.

    Each step is a struct of ``observed``, the amount and the level. Missing amounts, such as units
    sold, are zero-filled. Missing levels, such as prices, are forward-filled from the previous step;
    the first step falls back to the series' nearest level in either direction.
    """
    period = quoted(period_col)
    amount = quoted(amount_col)
    level = quoted(level_col)

    def value_at_sql(column: str, target_period: int) -> str:
        return f"max(if({period} = {target_period}, {column}, NULL))"

    def step_sql(anchor: int, step_period: int) -> str:
        levels_desc = [value_at_sql(level, t) for t in range(step_period, anchor, -1)]
        fill_candidates = ", ".join(
            [*levels_desc, _nearest_value_sql(level, period, level, anchor, "nearest")]
        )
        return (
            f"struct({value_at_sql('1', step_period)} IS NOT NULL AS observed, "
            f"coalesce({value_at_sql(amount, step_period)}, 0) AS {amount}, coalesce({fill_candidates}) AS {level})"
        )

    def sequence_sql(anchor: int) -> str:
        steps = ", ".join(step_sql(anchor, anchor + offset) for offset in range(length))
        label = f"coalesce({value_at_sql(amount, anchor + length)}, 0)"
        return f"struct({anchor} AS anchor, array({steps}) AS steps, {label} AS label)"

    sequences_agg = F.expr(
        f"array({', '.join(map(sequence_sql, anchors))}) AS sequences"
    )
    return panel.groupBy(*keys).agg(sequences_agg).select(*keys, F.inline("sequences"))


def _nearest_value_sql(
    result_col: str, period_col: str, value_col: str, target_period: int, direction: str
) -> str:
    """Build a SQL aggregate for ``result_col`` at the nearest period with a value, the earlier on ties."""
    predicate = _DIRECTION_PREDICATES[direction].format(
        period=period_col, probe=target_period
    )
    distance = f"2 * abs(bigint({period_col}) - ({target_period})) + int({period_col} > {target_period})"
    return f"min_by({result_col}, if({value_col} IS NOT NULL AND {predicate}, {distance}, NULL))"
