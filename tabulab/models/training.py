"""Training data preparation and distributed helpers for models that MLlib does not provide."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulab.functions.names import as_column, quoted, sql_double_literal
from tabulab.functions.numbers import all_finite
from tabulab.operators.filters import drop_incomplete_rows
from tabulab.operators.joins import lookup_join
from tabulab.operators.moments import as_matrix
from tabulab.runtime import partition_count, stage_and_clean_shuffle, stage

# Minimum number of rows that justifies a separate task in an iterative fit.
EXAMPLES_PER_TASK = 4_000
# Tasks process this many rows at a time, so that their temporary arrays stay in the CPU cache.
BLOCK_ROWS = 256

_MERGE_FAN_IN = 64


class Model(Protocol):
    """Interface for fitted models."""

    inputs: Sequence[str]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``prediction`` column."""


@dataclass(frozen=True)
class WeightedExamples:
    """Deduplicated training rows: the input columns, a 0/1 ``label`` and a ``weight``.

    Low-cardinality inputs produce many duplicates. Fitting the weighted rows is equivalent to fitting
    all ``n`` original rows, and only the deduplication scans the full table.
    """

    rows: DataFrame
    inputs: tuple[str, ...]
    n: int
    positives: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        inputs: Sequence[str],
        label: Column | str,
        weight: str | None = None,
    ) -> WeightedExamples:
        """Deduplicate the rows that have every input and a 0/1 label, summing their weights."""
        weight_col = F.lit(1) if weight is None else as_column(weight)
        selected_df = df.select(
            *inputs, as_column(label).alias("label"), weight_col.alias("weight")
        )
        valid_df = drop_incomplete_rows(selected_df, inputs).filter("label IN (0, 1)")
        grouped = valid_df.groupBy(*inputs, F.expr("int(label) AS label"))
        deduplicated_df = stage(grouped.agg(F.sum("weight").alias("weight")))
        num_distinct, n, positives = deduplicated_df.selectExpr(
            "count(*)", "coalesce(sum(weight), 0)", "coalesce(sum(weight * label), 0)"
        ).first()
        return cls(
            ensure_min_partitions(deduplicated_df, num_distinct),
            tuple(inputs),
            n,
            positives,
        )

    @property
    def has_both_labels(self) -> bool:
        """Whether there are both positive and negative examples."""
        return 0 < self.positives < self.n

    def required(self) -> WeightedExamples:
        """Return these examples, or raise ``ValueError`` if there are none."""
        if not self.n:
            raise ValueError(f"No row has a label and all of {', '.join(self.inputs)}.")
        return self

    def means_and_variances(
        self, label: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each input's mean and population variance, optionally for one label only."""
        df = self.rows if label is None else self.rows.filter(F.col("label") == label)

        def compute_weighted_means(exprs: list[str]) -> np.ndarray:
            # Preserve the exact value of a constant column, so that its variance is exactly 0.
            mean_template = (
                "if(min({0}) = max({0}), min({0}), sum({0} * weight) / sum(weight))"
            )
            return np.array(df.selectExpr(*map(mean_template.format, exprs)).first())

        input_exprs = [f"double({quoted(name)})" for name in self.inputs]
        means = compute_weighted_means(input_exprs)
        squared_deviations = [
            f"pow({expr} - {sql_double_literal(mean)}, 2)"
            for expr, mean in zip(input_exprs, means)
        ]
        return means, compute_weighted_means(squared_deviations)


def ensure_min_partitions(
    staged_df: DataFrame, num_rows: int, rows_per_task: int = EXAMPLES_PER_TASK
) -> DataFrame:
    """Repartition a staged DataFrame if it has too few partitions to keep the cluster busy."""
    num_cores = staged_df.sparkSession.sparkContext.defaultParallelism
    min_partitions = min(num_cores, math.ceil(num_rows / rows_per_task))
    return (
        stage_and_clean_shuffle(staged_df.repartition(min_partitions))
        if partition_count(staged_df) < min_partitions
        else staged_df
    )


def sum_over_partitions(
    df: DataFrame, partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray]
) -> np.ndarray:
    """Map each partition to a vector with ``partition_fn`` and sum the vectors, in a single pass.

    With many partitions, a tree aggregation runs on the executors, so only a few vectors are collected.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"vector": [np.asarray(partition_fn(batches), float).tobytes()]}
        )

    def sum_group(group: pa.Table) -> pa.Table:
        return pa.table(
            {"vector": [_sum_vectors(group["vector"].to_pylist()).tobytes()]}
        )

    vectors_df, num_partitions = df.mapInArrow(
        map_partition, "vector binary"
    ), partition_count(df)
    while num_partitions > _MERGE_FAN_IN:
        num_partitions = math.ceil(num_partitions / _MERGE_FAN_IN)
        keyed_df = vectors_df.withColumn(
            "branch", F.spark_partition_id() % num_partitions
        )
        grouped = keyed_df.repartition(num_partitions, "branch").groupBy("branch")
        vectors_df = grouped.applyInArrow(sum_group, "vector binary")
    return _sum_vectors([row.vector for row in vectors_df.collect()])


def iter_row_blocks(
    batches: Iterable[pa.RecordBatch], block_rows: int = BLOCK_ROWS
) -> Iterator[np.ndarray]:
    """Yield numeric record batches as matrices of at most ``block_rows`` rows."""
    for matrix in map(as_matrix, batches):
        for start in range(0, len(matrix), block_rows):
            yield matrix[start : start + block_rows]


def to_matrix_rdd(df: DataFrame, max_rows: int) -> RDD:
    """Convert a numeric DataFrame to an RDD of matrices, so iterative fits avoid replanning each pass."""
    num_cols = len(df.columns)

    def serialise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"rows": [block.tobytes()]})
            for block in iter_row_blocks(batches, max_rows)
        )

    return df.mapInArrow(serialise_blocks, "rows binary").rdd.map(
        lambda row: np.frombuffer(row[0]).reshape(-1, num_cols)
    )


def apply_matrix_function(
    function: Callable[[np.ndarray], np.ndarray],
    inputs: Sequence[str],
    result_type: str = "double",
    block_rows: int = BLOCK_ROWS,
) -> Column:
    """Apply a matrix function to the input columns, returning null where any input is missing.

    The function returns one number per row, or one row of numbers for an array result.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        blocks = iter_row_blocks(
            [pa.record_batch(list(columns), list(inputs))], block_rows
        )
        result = np.concatenate(
            [function(np.where(np.isfinite(x), x, 0)) for x in blocks]
        )
        return pa.array(result if result.ndim == 1 else list(result))

    result_col = F.arrow_udf(apply, result_type)(*map(as_column, inputs))
    return F.when(all_finite(inputs), result_col)


def score_distinct(
    df: DataFrame, inputs: Sequence[str], score_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run an expensive ``score_fn`` once per distinct input and join its new columns back to all rows."""
    distinct_df = drop_incomplete_rows(df.select(*inputs), inputs).distinct()
    return lookup_join(df, stage_and_clean_shuffle(score_fn(distinct_df)), inputs)


def _sum_vectors(vectors: list[bytes]) -> np.ndarray:
    return sum(np.frombuffer(vector) for vector in vectors)
