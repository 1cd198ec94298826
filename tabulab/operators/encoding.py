"""Label encoding and one-hot encoding of categorical columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulab.functions.names import as_column
from tabulab.functions.numbers import flag
from tabulab.functions.text import recode
from tabulab.operators.joins import expand_group_levels
from tabulab.operators.ordering import with_position
from tabulab.operators.reshape import melt


def build_label_codes(
    df: DataFrame, column: str, output_col: str = "code"
) -> tuple[DataFrame, int]:
    """Return the distinct non-null values with dense 0-based codes in sorted order, and their count.

    The vocabulary is never collected, so it can be any size. Join on it to encode or decode.
    """
    vocabulary, num_levels = with_position(
        df.select(column).dropna().distinct(), [column]
    )
    return vocabulary.withColumnRenamed("position", output_col), num_levels


def one_hot_columns(column: str, levels: Mapping[str, object]) -> list[Column]:
    """Return a 0/1 column per level, named by its key. Unknown values and nulls encode as all zeros."""
    return [
        flag(as_column(column) == level).alias(name) for name, level in levels.items()
    ]


def one_hot_encode_long(
    df: DataFrame, id_cols: Sequence[str], baselines: Mapping[str, str | None]
) -> DataFrame:
    """One-hot encode columns in long format, using the levels found in the data.

    ``baselines`` maps each column to the reference level to drop, if any. Returns one row per input
    row, ``source_column`` and ``dummy_name`` (the level prefixed with 'is_'), with a 0/1 ``flag``.
    """
    values = melt(
        df, list(baselines), id_cols, name="source_column", value_type="string"
    )
    levels = values.filter(
        ~F.col("value").eqNullSafe(recode("source_column", baselines))
    )
    levels = levels.withColumnRenamed("value", "level")
    return expand_group_levels(values, levels, "level", ["source_column"]).select(
        *id_cols,
        "source_column",
        F.concat(F.lit("is_"), "level").alias("dummy_name"),
        flag(F.col("value") == F.col("level")).alias("flag"),
    )
