"""Data profiling: table shape, missing values, summary statistics and key uniqueness."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
)

from tabulab.functions.names import as_column, quoted, sql_string_literal
from tabulab.operators.grouping import aggregate_per_key
from tabulab.operators.joins import full_outer_join_all
from tabulab.operators.quantiles import summarize
from tabulab.operators.reshape import melt, numeric_columns, text_columns
from tabulab.sources.files import create_literal_df

DEFAULT_PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

_TYPE_CATEGORIES = {
    IntegralType: "integer",
    FractionalType: "float",
    BooleanType: "boolean",
    StringType: "text",
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type category and missing (null or NaN) count, with the table shape."""
    struct_exprs = []
    for position, field in enumerate(df.schema, start=1):
        category = _type_category(field.dataType)
        name = quoted(field.name)
        non_missing_sql = (
            f"count_if({name} != double('nan'))"
            if category == "float"
            else f"count({name})"
        )
        struct_exprs.append(
            f"struct({sql_string_literal(field.name)} AS column_name, {position} AS column_position, "
            f"{sql_string_literal(category)} AS kind, {non_missing_sql} AS non_missing)"
        )
    counts_df = df.selectExpr(
        "count(*) AS row_count", f"array({', '.join(struct_exprs)}) AS entries"
    )
    return counts_df.selectExpr("row_count", "inline(entries)").selectExpr(
        "column_name",
        "column_position",
        "kind",
        "row_count",
        f"{len(struct_exprs)} AS column_count",
        "non_missing",
        "row_count - non_missing AS missing",
    )


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Return the count and percentage of missing values for each column that has any."""
    missing_df = profile_columns(df).filter("missing > 0")
    return missing_df.selectExpr(
        "column_name", "missing", "100D * missing / row_count AS missing_percent"
    )


def describe_numeric(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    percentiles: Mapping[str, float] = DEFAULT_PERCENTILES,
) -> DataFrame:
    """Return the count, mean, std, min, max and exact percentiles of each numeric column (``feature``)."""
    columns = columns or numeric_columns(df)
    summary_df = summarize(melt(df, columns), "value", ["feature"], percentiles)
    return fill_missing_groups(summary_df, "feature", columns)


def describe_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the count, distinct count and mode (smallest on ties) of each string column."""
    columns = columns or text_columns(df)
    long_df = melt(df, columns, name="column_name", value_type="string")
    summary_df = (
        value_counts(long_df, "column_name", "value")
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("distinct_values"),
            F.expr("min(struct(-n, value)).value AS top_value"),
            F.max("n").alias("top_count"),
        )
    )
    return fill_missing_groups(summary_df, "column_name", columns).fillna(
        0, ["distinct_values"]
    )


def fill_missing_groups(
    summary_df: DataFrame, key: str, expected_groups: Sequence[str]
) -> DataFrame:
    """Add a row for each expected group that is absent, with ``n`` set to 0 and null statistics."""
    groups_df = create_literal_df(
        summary_df.sparkSession, zip(expected_groups), f"{quoted(key)} string"
    )
    return full_outer_join_all([key], summary_df, groups_df).fillna(0, ["n"])


def value_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Count the rows (``n``) for each combination of non-missing values."""
    return df.select(*columns).dropna().groupBy(*columns).agg(F.count("*").alias("n"))


def most_frequent_value(df: DataFrame, column: str):
    """Return the column's mode (smallest on ties), or None if all values are missing."""
    top_row = value_counts(df, column).orderBy(F.desc("n"), as_column(column)).first()
    return None if top_row is None else top_row[column]


def check_key_uniqueness(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row reporting whether the key is unique, with counts of null and duplicate keys."""
    key_not_null = " AND ".join(f"{quoted(name)} IS NOT NULL" for name in key_columns)
    counts_df = aggregate_per_key(
        df,
        key_columns,
        lambda rows: rows.groupBy(*key_columns).agg(F.count("*").alias("_copies")),
    )
    return counts_df.selectExpr(
        "coalesce(sum(_copies), 0) AS row_count",
        f"coalesce(sum(if({key_not_null}, 0, _copies)), 0) AS null_key_rows",
        f"count_if({key_not_null}) AS distinct_keys",
        f"count_if({key_not_null} AND _copies > 1) AS repeated_keys",
    ).withColumn("is_unique", F.expr("distinct_keys = row_count"))


def _type_category(data_type: DataType) -> str:
    matches = (
        category
        for base_type, category in _TYPE_CATEGORIES.items()
        if isinstance(data_type, base_type)
    )
    return next(matches, data_type.simpleString())
