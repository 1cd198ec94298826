"""Quoting and escaping of column names and literals for use in SQL expressions."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name, which may contain spaces and special characters, as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(quoted(column)) if isinstance(column, str) else column


def sql_string_literal(text: str) -> str:
    """Escape and quote a string as an SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_double_literal(value: float | None) -> str:
    """Format a number as a full-precision SQL double."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant array, possibly nested, from a single JSON literal regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of the given DataFrames."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
