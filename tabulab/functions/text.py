"""Text extraction, recoding and labelling. Comparisons are case- and whitespace-sensitive."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulab.functions.names import as_column


def first_match(text: Column | str, pattern: str) -> Column:
    """Extract the first capture group of the first match, or null if it is missing or empty."""
    return F.nullif(F.regexp_extract(as_column(text), pattern, 1), F.lit(""))


def recode(column: Column | str, mapping: Mapping) -> Column:
    """Look up values in ``mapping``, returning null for unmapped values."""
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), as_column(column))


def merge_levels(column: Column | str, levels: Collection[str], label: str) -> Column:
    """Replace the given levels with a single label, leaving other values unchanged."""
    value = as_column(column)
    return F.when(value.isin(*levels), label).otherwise(value)


def composite_label(separator: str, *columns: Column | str) -> Column:
    """Concatenate columns as strings with a separator, returning null if any of them is null."""
    parts = []
    for column in columns:
        parts += [F.lit(separator), as_column(column).cast("string")]
    return F.concat(*parts[1:])


def boolean_label(column: Column | str, null_label: str | None = None) -> Column:
    """Format a boolean as 'True' or 'False', using ``null_label`` for nulls."""
    value = as_column(column)
    return F.when(value, "True").when(~value, "False").otherwise(null_label)
