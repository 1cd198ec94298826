"""Test the cost of forest training: the number of passes and the task output size per pass."""

from dataclasses import replace

import numpy as np
import pytest

from tabulab.models import bagging, growth
from tabulab.models.bagging import BaggingTrainer, TrainingSet
from tabulab.models.growth import FRONTIER_DTYPE, GrowthResult, SplitParams
from tabulab.models.split_search import best_splits
from tabulab.models.trees import UNLIMITED_DEPTH, descend, gain


def track_tallies_per_pass(spark, monkeypatch):
    counts = []

    def best_splits_spy(histogram_df, has_parts):
        counts.append(histogram_df.count())
        return best_splits(histogram_df, has_parts)

    monkeypatch.setattr(bagging, "best_splits", best_splits_spy)
    # The label for each value of `a` dominates those of all lower values, so each level splits off
    # only 1/50 of the rows.
    columns = (
        "id % 50 AS a",
        "id div 50 % 60 AS b",
        "id div 3000 AS c",
        "pow(4, id % 50) AS label",
    )
    training_set = TrainingSet.of(spark.range(120_000).selectExpr(*columns), "abc")
    BaggingTrainer(1, max_depth=4).fit(
        replace(training_set, rows=training_set.rows.coalesce(1)), is_random=False
    )
    return counts


def test_unbalanced_splits_share_a_single_pass(spark, monkeypatch):
    assert len(track_tallies_per_pass(spark, monkeypatch)) == 1


def test_feature_values_are_aggregated_across_batches(spark, monkeypatch):
    assert track_tallies_per_pass(spark, monkeypatch)[0] == 50 + 60 + 40


def fit_single_tree(split_params, columns, weights, targets):
    """Fit a tree as a single task would and return its node count and predictions on unseen rows."""
    root = np.zeros(1, FRONTIER_DTYPE)
    row_indices = np.arange(len(targets))
    root["rows"], root["key"] = len(targets), 11
    tree = GrowthResult(split_params, root)
    tree.finish(columns, weights, targets)
    test_features = np.random.default_rng(0).permuted(columns, axis=1)
    return (
        len(tree.nodes),
        tree.nodes["value"][
            descend(tree.nodes, test_features, row_indices, 0 * row_indices)
        ].tolist(),
    )


@pytest.mark.parametrize("rows_at_once", [150, 2**16])
def test_small_nodes_skip_per_level_sort_with_same_tie_breaking(
    monkeypatch, rows_at_once
):
    rng = np.random.default_rng(1)
    sizes = []
    original_best_splits = growth._best_splits
    columns = rng.integers(0, [2, 1, 5, 5, 900], (600, 5)).T.astype(float)
    fit_args = (
        SplitParams(5, 5, UNLIMITED_DEPTH, False),
        columns,
        rng.integers(1, 4, 600),
        rng.integers(0, 4, 600) / 4,
    )
    monkeypatch.setattr(growth, "_ROWS_AT_ONCE", 0)
    sort_based_result = fit_single_tree(*fit_args)
    monkeypatch.setattr(growth, "_ROWS_AT_ONCE", rows_at_once)
    monkeypatch.setattr(
        growth,
        "_best_splits",
        lambda *args: sizes.append(len(args[1])) or original_best_splits(*args),
    )
    assert fit_single_tree(*fit_args) == sort_based_result
    assert all(size > rows_at_once for size in sizes)


def test_classifier_evaluates_only_class_boundaries_and_matches_exhaustive_search(
    monkeypatch,
):
    rng = np.random.default_rng(2)
    candidate_counts = []
    columns = rng.normal(size=(4, 3000)).round(3)
    train_data = (
        columns,
        rng.integers(1, 4, 3000),
        1.0 * (columns[0] + rng.normal(0, 0.2, 3000) > 0.5),
    )
    monkeypatch.setattr(
        growth,
        "gain",
        lambda *sums: candidate_counts.append(len(sums[0])) or gain(*sums),
    )
    exhaustive_result = fit_single_tree(
        SplitParams(4, 2, UNLIMITED_DEPTH, False), *train_data
    )
    exhaustive_count = sum(candidate_counts)
    candidate_counts.clear()
    assert (
        fit_single_tree(SplitParams(4, 2, UNLIMITED_DEPTH, True), *train_data)
        == exhaustive_result
    )
    assert sum(candidate_counts) < exhaustive_count / 2


def test_large_table_is_scanned_and_sampled_once_across_passes(spark):
    training_set = TrainingSet.of(
        spark.range(2_000).selectExpr("id AS x", "double(id) AS label"), ["x"]
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_set = replace(
        training_set,
        rows=training_set.rows.mapInArrow(count_rows, training_set.rows.schema),
    )
    forest = BaggingTrainer(2, task_rows=200).fit(instrumented_set)
    assert len(forest.crown.buds) >= 16 and rows_read.value == 2_000
