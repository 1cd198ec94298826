"""Tests that neighbour search minimises shuffling and cleans up its shuffle files."""

import numpy as np
from tabulab.runtime import collect_as_arrow, stage_and_clean_shuffle
from tests.support import list_shuffle_files, table


def test_stage_and_collect_each_compute_once_and_clean_up_shuffle_files(spark):
    row_counter = spark.sparkContext.accumulator(0)
    files_before = list_shuffle_files(spark)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    counts = (
        spark.range(90)
        .mapInArrow(count_rows, "id long")
        .selectExpr("id % 3 AS key")
        .groupBy("key")
        .count()
    )
    staged_df = stage_and_clean_shuffle(counts)
    arrow_table = collect_as_arrow(counts)
    assert (
        [row["count"] for row in staged_df.collect()]
        == arrow_table["count"].to_pylist()
        == [30] * 3
    )
    assert row_counter.value == 2 * 90 and list_shuffle_files(spark) <= files_before
