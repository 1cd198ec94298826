"""Distributed row numbers and running totals over a global sort order.

A window over a whole table or group would sort it in a single task. Instead, rows are range
partitioned, each partition is numbered independently, and the sizes of preceding partitions are
added as offsets. Spark resamples range boundaries on every execution, so the partitioned data is
staged before use.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tabulab.functions.names import array_literal, quoted
from tabulab.operators.reshape import union_with_label
from tabulab.runtime import target_partition_count, partition_count, stage

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_BITS = 33
_RUN_CHUNK_SIZE = 16_384


def with_position(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Add a 0-based ``position`` column and return the result with its row count.

    ``order_by`` should end in a unique key. Use ``with_sorted_position`` if rows may be duplicates.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = stage(sorted_df.withColumn("position", F.monotonically_increasing_id()))
    partition_id = F.shiftright("position", _ROW_BITS).cast("int")
    sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
    ]
    local_index = F.col("position").bitwiseAND(2**_ROW_BITS - 1)
    position = F.get(array_literal(offsets, "bigint"), partition_id) + local_index
    return numbered.withColumn("position", position), offsets[-1]


def with_sorted_position(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` and add a 0-based ``position`` in ascending order, nulls last.

    Duplicate rows get consecutive positions. A generated row ID breaks ties, so any number of
    duplicates can be split across range partitions and a single shuffle is enough.
    """
    with_row_id = df.select(*columns, F.monotonically_increasing_id().alias("_place"))
    numbered, _ = with_position(
        with_row_id, [*map(F.asc_nulls_last, columns), "_place"]
    )
    return numbered.drop("_place")


def with_index(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 0-based row index within each group. ``order_by`` must not have ties."""
    ranked = with_running_total(df.withColumn("_one", F.lit(1)), "_one", order_by, by)
    return ranked.select(*df.columns, F.col("below").alias(output_col))


def with_running_total(
    df: DataFrame,
    weight_col: str,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    also_total: Sequence[str] = (),
) -> DataFrame:
    """Add ``below``, the sum of ``weight_col`` over the preceding rows in each group.

    Also adds the group total ``total_<name>`` for ``weight_col`` and each column in ``also_total``.
    ``order_by`` must not have ties.
    """
    sum_cols = [weight_col, *also_total]
    keys = list(by) or ["_whole"]
    partitioned = df.repartitionByRange(*by, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    staged = stage(partitioned if by else partitioned.withColumn("_whole", F.lit(0)))
    num_partitions = max(partition_count(staged), 1)
    join_key = F.struct("_range", *keys).alias("_piece")

    # Each range boundary splits at most one group, so this averages under two rows per partition.
    group_window = Window.partitionBy(*keys).orderBy("_range")
    split_groups = (
        staged.groupBy("_range", *keys)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            join_key,
            F.count("*").over(_unbounded_frame(group_window)).alias("_pieces"),
            F.sum(weight_col)
            .over(_preceding_rows_frame(group_window))
            .alias("_earlier"),
            *(
                F.sum(name).over(_unbounded_frame(group_window)).alias(f"_all_{name}")
                for name in sum_cols
            ),
        )
        .filter(f"{num_partitions} > 1 AND _pieces > 1")
    )

    local_window = Window.partitionBy("_range", *keys).orderBy(*order_by)
    # Hash partitioning on so few range IDs would put several in one task and leave others empty.
    repartitioned = staged.repartitionById(num_partitions, "_range")
    local_totals = repartitioned.select(
        *df.columns,
        join_key,
        F.sum(weight_col).over(_preceding_rows_frame(local_window)).alias("_before"),
        *(
            F.sum(name).over(_unbounded_frame(local_window)).alias(f"_own_{name}")
            for name in sum_cols
        ),
    )
    return local_totals.join(F.broadcast(split_groups), "_piece", "left").select(
        *df.columns,
        F.expr("coalesce(_earlier, 0) + coalesce(_before, 0) AS below"),
        *(
            F.coalesce(f"_all_{name}", f"_own_{name}").alias(f"total_{name}")
            for name in sum_cols
        ),
    )


def expand_runs(df: DataFrame, start_col: str, length_col: str) -> DataFrame:
    """Expand run-length encoded rows into runs of length 1, incrementing ``start_col`` within each run.

    Long runs are first split into chunks and repartitioned, so a hot value does not skew one task.
    """
    start = quoted(start_col)
    length = quoted(length_col)
    chunks = df.filter(f"{length} > 0").withColumn(
        "_from",
        F.expr(
            f"explode(sequence({start}, {start} + {length} - 1, {_RUN_CHUNK_SIZE}))"
        ),
    )
    repartitioned = chunks.repartition(target_partition_count(df.sparkSession))
    explode_sql = f"explode(sequence(_from, least(_from + {_RUN_CHUNK_SIZE}, {start} + {length}) - 1))"
    return (
        repartitioned.withColumn("_member", F.expr(explode_sql))
        .withColumns({start_col: F.col("_member"), length_col: F.lit(1).cast("bigint")})
        .select(df.columns)
    )


def top_rows(df: DataFrame, order_by: Sequence[Column | str], count: int) -> DataFrame:
    """Return the top ``count`` rows with a 1-based ``place`` column, avoiding a full sort."""
    return _with_row_number(df.orderBy(*order_by).limit(count), order_by)


def head_and_tail(df: DataFrame, key: str, count: int = 5) -> DataFrame:
    """Return the first and last ``count`` rows by key, with ``side`` and an ascending ``place`` per side."""
    tail = _with_row_number(df.orderBy(F.desc(key)).limit(count), [key])
    return union_with_label("side", {"head": top_rows(df, [key], count), "tail": tail})


def _with_row_number(
    limited_df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``place`` column using a single partition. Only for small, limited results."""
    sorted_df = limited_df.coalesce(1).sortWithinPartitions(*order_by)
    return sorted_df.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("place"), "*"
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
