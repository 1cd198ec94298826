"""Joins that handle data skew, where one key accounts for a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType

from tabulab.functions.names import quoted, unique_column_name
from tabulab.operators.reshape import stack
from tabulab.runtime import stage

BROADCAST_BYTES_CONF = "spark.tabulab.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

_STREAM_SALT_BUCKETS = 16
_LEVELS_PER_CHUNK = 1024


def fits_broadcast(df: DataFrame) -> bool:
    """Scan the DataFrame and return whether its estimated size is within the broadcast threshold."""
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
    )
    row_bytes = [f"{8 * (len(df.columns) + 2)}L"] + [
        f"coalesce(octet_length(string({quoted(field.name)})), 0)"
        for field in df.schema
        if not isinstance(field.dataType, (NumericType, BooleanType, DateType))
    ]
    return (
        df.selectExpr(f"coalesce(sum({' + '.join(row_bytes)}), 0)").first()[0]
        <= threshold
    )


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` to a lookup table with one row per key; ``how`` is left, inner, semi or anti.

    The lookup is broadcast if it fits the threshold. Otherwise both sides are shuffled once, and
    adaptive query execution (AQE) splits skewed partitions. ``facts`` is computed once. ``lookup``
    is read twice, so stage it first if it is expensive to compute. With no join keys, it must have
    at most one row, whose columns are added to every fact row.
    """
    keys = list(keys)
    if not keys:
        return _join_single_row(facts, lookup, how)
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), keys, how)
    if facts.isStreaming:
        return _salted_join(facts, lookup, keys, how)
    # AQE splits a skewed partition only if no adjacent operator reuses the join's partitioning.
    # A temporary join key guarantees that none does.
    key_name = unique_column_name("_key", facts, lookup)
    join_key = F.struct(*keys).alias(key_name)
    non_null_lookup = lookup.filter(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in keys)
    )
    non_key_cols = [quoted(name) for name in facts.columns if name not in keys]
    keyed_lookup = non_null_lookup.select(join_key, "*").drop(*keys).hint("merge")
    return (
        facts.select(join_key, *keys, *non_key_cols)
        .join(keyed_lookup, key_name, how)
        .drop(key_name)
    )


def filter_known_keys(facts: DataFrame, reference: DataFrame, key: str) -> DataFrame:
    """Keep the fact rows whose ``key`` exists in ``reference``, preserving duplicates (semi join)."""
    distinct_keys = stage(reference.select(key).distinct())
    return lookup_join(facts, distinct_keys, [key], "semi").select(facts.columns)


def full_outer_join_all(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Full outer join DataFrames that each have one row per key, using a single shuffle."""
    unioned = stack(dfs)
    non_key_cols = [quoted(name) for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(
        *(F.expr(f"first({name}, true) AS {name}") for name in non_key_cols)
    )


def expand_group_levels(
    df: DataFrame, levels: DataFrame, level_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Repeat each row once per distinct non-null ``level_col`` value in its group in ``levels``.

    Use this to build the dense grid for a zero-filled report. Levels are joined in chunks of
    bounded size, so there can be any number of them.
    """
    distinct_levels = stage(levels.select(*by, level_col).dropna().distinct())
    num_chunks = max(1, math.ceil(distinct_levels.count() / _LEVELS_PER_CHUNK))
    chunk_id = F.pmod(F.hash(level_col), F.lit(num_chunks)).alias("_page")
    level_chunks = distinct_levels.groupBy(*by, chunk_id).agg(
        F.collect_list(level_col).alias("_levels")
    )
    replicated = df.withColumn(
        "_page", F.explode(F.sequence(F.lit(0), F.lit(num_chunks - 1)))
    )
    joined = lookup_join(replicated, level_chunks, [*by, "_page"], "inner")
    return joined.select(*df.columns, F.explode("_levels").alias(level_col))


def _join_single_row(facts: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    joined = facts.withColumn("_row", lookup.select(F.struct("*")).scalar())
    if how != "left":
        joined = joined.filter(F.col("_row").isNull() == (how == "anti"))
    if how in ("semi", "anti"):
        return joined.drop("_row")
    return joined.select(*facts.columns, "_row.*")


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join with every key salted, since a stream's hot keys are not known in advance."""
    salt = F.pmod(
        F.hash(F.spark_partition_id(), *facts.columns), F.lit(_STREAM_SALT_BUCKETS)
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(_STREAM_SALT_BUCKETS - 1)))
    salted = facts.withColumn("_salt", salt)
    return salted.join(
        lookup.withColumn("_salt", all_salts), [*keys, "_salt"], how
    ).drop("_salt")
