"""Counts and means by category, in long format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulab.functions.names import as_column
from tabulab.functions.numbers import finite_or_null
from tabulab.operators.joins import lookup_join, expand_group_levels
from tabulab.operators.reshape import explode_breakdowns, melt, union_with_label
from tabulab.runtime import stage

MARGIN_LABEL = "All"


def crosstab(df: DataFrame, row: str, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Count (``n``) every combination of row and column levels, filling absent combinations with 0.

    A column's levels are all its non-null values in the group, even those only paired with a null.
    """
    keys = [*by, row, column]
    counts_df = stage(df.groupBy(*keys).agg(F.count("*").alias("n")))
    combinations_df = expand_group_levels(
        counts_df.select(*by, row).distinct(), counts_df, column, by
    )
    cells_df = combinations_df.withColumn("n", F.lit(0)).unionByName(counts_df).dropna()
    return cells_df.groupBy(*keys).agg(F.sum("n").alias("n"))


def crosstabs(df: DataFrame, column_pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute several crosstabs in one scan: ``breakdown``, ``category`` and ``hue`` as strings, and ``n``."""
    pair_structs = [
        F.struct(
            F.lit(f"{category},{hue}").alias("breakdown"),
            as_column(category).cast("string").alias("category"),
            as_column(hue).cast("string").alias("hue"),
        )
        for category, hue in column_pairs
    ]
    return crosstab(
        df.select(F.inline(F.array(*pair_structs))), "category", "hue", ["breakdown"]
    )


def crosstab_with_margins(df: DataFrame, row: str, column: str) -> DataFrame:
    """Cross-tabulate the complete rows, with margins and shares of the grand, row and column totals.

    ``kind`` is 'cell', 'row_total', 'column_total' or 'grand_total', so a level that happens to be
    called 'All' is not mistaken for a total. A row or column total's share of itself is null.
    """
    levels_df = df.select(
        *(as_column(name).cast("string") for name in (row, column))
    ).dropna()
    cells_df = stage(crosstab(levels_df, row, column))
    row_totals_df = cells_df.groupBy(row).agg(F.sum("n").alias("_row"))
    column_totals_df = cells_df.groupBy(column).agg(F.sum("n").alias("_column"))
    grand_total_df = cells_df.selectExpr("coalesce(sum(n), 0) AS n")
    grand_total = F.lit(grand_total_df.first().n)
    dfs_by_kind = {
        "cell": lookup_join(
            lookup_join(cells_df, row_totals_df, [row]), column_totals_df, [column]
        ),
        "row_total": row_totals_df.withColumnRenamed("_row", "n").withColumn(
            "_column", grand_total
        ),
        "column_total": column_totals_df.withColumnRenamed("_column", "n").withColumn(
            "_row", grand_total
        ),
        "grand_total": grand_total_df,
    }
    return (
        union_with_label("kind", dfs_by_kind)
        .fillna(MARGIN_LABEL, [row, column])
        .select(
            "kind",
            row,
            column,
            "n",
            F.try_divide("n", grand_total).alias("share_of_all"),
            F.try_divide("n", "_row").alias("share_of_row"),
            F.try_divide("n", "_column").alias("share_of_column"),
        )
    )


def aligned_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each ``value``, compute every column's ``<name>_count`` and ``<name>_ratio`` of all rows.

    The columns must have the same type. Count and ratio are null if a value never occurs in a column.
    """
    value_type = df.schema[columns[0]].dataType.simpleString()
    melted_df = melt(df, columns, value_type=value_type).dropna()
    counts_df = melted_df.groupBy("value").agg(
        *(
            F.sum(F.when(F.col("feature") == name, 1)).alias(f"{name}_count")
            for name in columns
        )
    )
    row_count = df.select(F.count("*")).scalar()
    return counts_df.withColumns(
        {f"{name}_ratio": F.col(f"{name}_count") / row_count for name in columns}
    )


def means_by_breakdown(
    df: DataFrame, measure: str, breakdowns: Sequence[Sequence[str]]
) -> DataFrame:
    """Compute ``n`` and ``mean`` of a numeric or boolean column per ``breakdown`` and ``levels`` in one scan."""
    measure_df = df.withColumn(
        "_measure", finite_or_null(as_column(measure).cast("double"))
    )
    return (
        explode_breakdowns(
            measure_df.filter("_measure IS NOT NULL"), breakdowns, ["_measure"]
        )
        .groupBy("breakdown", "levels")
        .agg(F.count("*").alias("n"), F.avg("_measure").alias("mean"))
    )
