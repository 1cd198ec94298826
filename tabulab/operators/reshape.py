"""Column selection, unions and reshaping of DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from tabulab.functions.names import as_column, quoted
from tabulab.functions.text import composite_label


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise an error if a column does not exist."""
    unknown_columns = sorted(set(columns) - set(df.columns))
    if unknown_columns:
        raise ValueError(f"No such columns: {unknown_columns}")
    return df.drop(*columns)


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [
        f.name for f in df.schema if isinstance(f.dataType, (DoubleType, FloatType))
    ]
    return df.replace(float("nan"), None, float_columns) if float_columns else df


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a column that identifies the source of each row."""
    return stack(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def melt(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    name: str = "feature",
    value_type: str = "double",
) -> DataFrame:
    """Unpivot ``columns`` to long format: the ``id_columns``, the source column's ``name`` and its ``value``."""
    value_exprs = {
        column: F.expr(f"CAST({quoted(column)} AS {value_type})") for column in columns
    }
    return _unpivot(df, value_exprs, id_columns, name, "value")


def explode_breakdowns(
    df: DataFrame, breakdowns: Sequence[Sequence[str]], keep_columns: Sequence[str]
) -> DataFrame:
    """Emit each row once per grouping set, so that all sets share one scan and one shuffle.

    Adds ``breakdown`` (the set's column names) and ``levels`` (the row's values in those columns),
    both comma-separated. A row with a null is excluded only from the sets that use that column.
    """
    labels = {
        ",".join(columns): composite_label(",", *columns) for columns in breakdowns
    }
    return explode_labelled_groups(df, labels, keep_columns)


def explode_labelled_groups(
    df: DataFrame, labels: Mapping[str, Column], keep_columns: Sequence[str]
) -> DataFrame:
    """Like ``explode_breakdowns``, but each grouping is given as a name and a string expression."""
    return _unpivot(df, labels, keep_columns, "breakdown", "levels").filter(
        "levels IS NOT NULL"
    )


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows, blocking predicate pushdown for columns that are expensive to compute.

    Spark pushes a filter down by inlining the column's expression once per reference, so a date parse
    or regex match can run many times per row. Filters are not pushed through a generator.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def _unpivot(
    df: DataFrame,
    value_exprs: Mapping[str, Column],
    id_columns: Sequence[str],
    name_column: str,
    value_column: str,
) -> DataFrame:
    # A column may be both an ID and a value, so give ID columns temporary positional aliases.
    id_exprs = {
        f"_kept{index}": as_column(column) for index, column in enumerate(id_columns)
    }
    wide_df = df.select(
        *(column.alias(alias) for alias, column in {**id_exprs, **value_exprs}.items())
    )
    long_df = wide_df.unpivot(
        list(id_exprs), [quoted(alias) for alias in value_exprs], "_name", "_value"
    )
    return long_df.toDF(*id_columns, name_column, value_column)
