import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabulab.operators.ordering import (
    expand_runs,
    head_and_tail,
    with_sorted_position,
    with_running_total,
    with_position,
)
from tests.support import from_pandas, collect_sorted, table, to_pandas

pytestmark = pytest.mark.usefixtures("many_ranges")


def test_positions_are_consecutive_across_partitions(spark):
    indexed_df, row_count = with_position(
        spark.range(5000, numPartitions=3), [F.desc("id")]
    )
    assert row_count == 5000
    assert indexed_df.rdd.getNumPartitions() > 1
    assert indexed_df.where("position != 4999 - id").isEmpty()


def test_with_position_handles_empty_table(spark):
    indexed_df, row_count = with_position(table(spark, "x int"), ["x"])
    assert (indexed_df.collect(), row_count) == ([], 0)


def test_running_totals_with_skewed_and_null_groups(spark):
    rng = np.random.default_rng(0)
    groups = rng.choice(["hot", "hot", "hot", None, *"abc"], 4000)
    pdf = pd.DataFrame(
        {"g": groups, "x": np.arange(4000), "w": rng.integers(1, 9, 4000)}
    )
    actual = to_pandas(
        with_running_total(from_pandas(spark, pdf), "w", ["x"], ["g"]), "x"
    )
    weights = pdf.groupby("g", dropna=False).w
    assert actual.below.tolist() == (weights.cumsum() - pdf.w).tolist()
    assert actual.total_w.tolist() == weights.transform("sum").tolist()


def test_running_total_of_single_group_is_evenly_partitioned(spark):
    totals_df = with_running_total(
        spark.range(80_000).withColumn("w", F.lit(1)), "w", ["id"]
    ).checkpoint()
    partition_counts = totals_df.groupBy(F.spark_partition_id()).count()
    assert partition_counts.agg(F.max("count")).first()[0] < 15_000


def test_ties_get_consecutive_positions_and_nulls_sort_last(spark):
    actual = with_sorted_position(table(spark, "x int", 5, None, 1, 5, 5), ["x"])
    assert collect_sorted(actual) == [(1, 0), (5, 1), (5, 2), (5, 3), (None, 4)]


def test_expand_runs_splits_long_run_across_partitions(spark):
    runs = table(spark, "start bigint, length bigint", (0, 1_000_000), (1_000_000, 0))
    expanded_df = expand_runs(runs, "start", "length")
    assert expanded_df.selectExpr("count(DISTINCT start)", "max(start)").first() == (
        10**6,
        10**6 - 1,
    )
    partition_counts = expanded_df.groupBy(F.spark_partition_id()).count()
    max_count, total_count = partition_counts.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert max_count <= 250_000 and total_count == 10**6


def test_head_and_tail_overlap_on_short_table(spark):
    actual = head_and_tail(table(spark, "x int", 3, 1, 2), "x", count=2)
    assert collect_sorted(actual) == [
        ("head", 1, 1),
        ("head", 2, 2),
        ("tail", 1, 2),
        ("tail", 2, 3),
    ]
