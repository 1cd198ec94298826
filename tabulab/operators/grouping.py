"""Aggregation on high-cardinality keys, with bounded partition sizes.

Spark runs a partial aggregation in each task and sizes tasks by compressed bytes. With narrow rows
and mostly unique keys, a task holds tens of millions of groups without reducing the shuffle size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulab.functions.names import quoted
from tabulab.runtime import target_partition_count

ROWS_PER_TASK = 2**19


def aggregate_per_key(
    df: DataFrame, keys: Sequence[str], agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the result of ``agg_fn(df)``, where ``agg_fn`` must aggregate each key independently.

    Rows are repartitioned by key before aggregation. Rows that would land in a skewed partition skip this
    and are partially aggregated first. The input is counted, so stage it first if it is expensive to compute.
    """
    num_partitions = math.ceil(df.count() / ROWS_PER_TASK)
    key_cols = list(map(quoted, keys))
    if num_partitions <= 1:
        return agg_fn(df)
    num_partitions = max(num_partitions, target_partition_count(df.sparkSession))
    partition_id = F.pmod(F.hash(*key_cols), F.lit(num_partitions))
    partition_sizes = df.groupBy(partition_id).count()
    skewed_ids = [
        index
        for index, _ in partition_sizes.filter(
            F.col("count") > 4 * ROWS_PER_TASK
        ).collect()
    ]
    unskewed_result = agg_fn(
        df.filter(~partition_id.isin(skewed_ids)).repartition(num_partitions, *key_cols)
    )
    return (
        unskewed_result.union(agg_fn(df.filter(partition_id.isin(skewed_ids))))
        if skewed_ids
        else unskewed_result
    )
