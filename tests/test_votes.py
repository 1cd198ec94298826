"""Tests for compact packing and exact averaging of a forest's per-tree predictions."""

import numpy as np

from tabulab.models.votes import EnsembleVoter


def test_votes_are_packed_into_one_row_per_sample_block():
    sample_ids, tree_ids = np.divmod(np.arange(100 * 20_000), 100)
    packed = EnsembleVoter(100, [1, 10, 100]).cast(
        sample_ids, tree_ids, np.ones(len(sample_ids), np.float32)
    )
    assert packed.num_rows == 2 and packed.nbytes < 6.1 * len(sample_ids)


def test_mean_per_ensemble_size_ignores_trees_without_votes(spark):
    voter = EnsembleVoter(4, [3, 1, 9, 3])
    large_id = 5 * 2**33 + 70_000
    votes = [(0, 0, 1.0), (0, 1, 2.0), (large_id, 3, -4.0), (0, 3, 6.0), (7, 2, 0.0)]
    packed_df = spark.createDataFrame(voter.cast(*map(np.array, zip(*votes))))
    assert dict(voter.means(packed_df, len(votes)).collect()) == {
        0: [1.5, 1, 3, 1.5],
        7: [0, None, 0, 0],
        large_id: [None, None, -4, None],
    }
