"""Test that forest training serializes data compactly and cleans up its shuffle files."""

import numpy as np
from pytest import approx

from tabulab.models import bagging
from tabulab.models.bagging import BaggingTrainer, TrainingSet
from tabulab.models.branches import (
    Subtree,
    RecordLayout,
    unpack_features,
    iter_packed_blocks,
)
from tabulab.operators.parcels import dealt
from tabulab.runtime import stage
from tests.support import list_shuffle_files, collect_sorted, table


def test_decimals_pack_into_narrow_types_and_round_trip(spark):
    rows = [(0.1, 14.37, 0.0009683, 1 / 3, 1e300), (-12.7, 300.0, 21.5, 0.5, 0.25)]
    df = table(spark, "a double, b double, c double, d double, e double", *rows)
    record_dtype = RecordLayout.of(
        "abcde", df.select(RecordLayout.extents("abcde")).first()[0]
    ).record("abcde")
    assert [record_dtype[index].itemsize for index in range(5)] == [1, 2, 4, 8, 8]
    packed = np.concatenate(
        [*iter_packed_blocks(df.toArrow().to_batches(), record_dtype, 1)]
    )
    assert sorted(zip(*unpack_features(packed))) == sorted(rows)


def test_fit_cleans_up_shuffle_files(spark):
    training_set = TrainingSet.of(
        spark.range(300).selectExpr("id AS x", "sin(id) AS label"), ["x"]
    )
    files_before = list_shuffle_files(spark)
    forest = BaggingTrainer(2).fit(training_set)
    assert list_shuffle_files(spark) <= files_before and forest.importances() == {
        "x": 1
    }


def create_sine_df(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "id % 41 AS x", "id div 41 AS y", "sin(id) AS label"
    )


def test_batched_training_limits_shuffle_size_and_builds_same_forest(
    spark, monkeypatch
):
    training_set = TrainingSet.of(create_sine_df(spark, 300), "xy")
    shuffle_sizes = []
    files_before = list_shuffle_files(spark)

    def shuffle_spy(df, *args):
        assert list_shuffle_files(spark) <= files_before
        shuffle_sizes.append(sum(len(row.visits) for row in df.collect()))
        return dealt(df, *args)

    monkeypatch.setattr(bagging, "dealt", shuffle_spy)
    unbatched_forest = BaggingTrainer(15).fit(training_set)
    batched_forest = BaggingTrainer(15, shuffle_bytes=1).fit(training_set)
    assert shuffle_sizes[1:] == approx([shuffle_sizes[0] / 3] * 3, rel=0.1)
    test_df = create_sine_df(spark, 400)
    assert collect_sorted(batched_forest.transform(test_df)) == collect_sorted(
        unbatched_forest.transform(test_df)
    )
    assert batched_forest.importances() == approx(unbatched_forest.importances())


def test_serialized_nodes_average_under_five_bytes(spark):
    subtree_rows = (
        BaggingTrainer(1)
        .regress(create_sine_df(spark, 20_000), "xy")
        .branches.collect()
    )
    assert sum(len(row.nodes) for row in subtree_rows) < 5 * sum(
        len(Subtree.of(row).nodes) for row in subtree_rows
    )
