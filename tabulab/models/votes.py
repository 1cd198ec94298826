"""Average the per-tree predictions (votes) of a forest for each scored row (probe).

One Spark row per probe and tree would cost more than the prediction itself. Votes are therefore
packed into blocks of consecutive probe IDs, and each task aggregates one block at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tabulab.operators.parcels import dealt, pack_by_target

VOTES_SCHEMA = "block long, votes binary"

_MOST_BLOCK_BITS, _VOTES_PER_BLOCK = 14, 2**22


class EnsembleVoter:
    """Average the votes of the first k out of ``trees`` trees, for each k in ``ensemble_sizes``.

    The trees between two consecutive sizes form a group (panel). Each vote encodes its group and its
    probe in a single ``cell`` index.
    """

    def __init__(self, trees: int, ensemble_sizes: Sequence[int]):
        self._limits, self._panel_of_size = np.unique(
            ensemble_sizes, return_inverse=True
        )
        self._panel_of_tree = np.searchsorted(self._limits, np.arange(trees), "right")
        self._bits = min(
            _MOST_BLOCK_BITS, (_VOTES_PER_BLOCK // trees // 2).bit_length()
        )
        self._cells = len(self._limits) << self._bits
        self._vote = np.dtype(
            [("cell", np.min_scalar_type(self._cells - 1)), ("value", "f4")]
        )
        self._sum = np.dtype(
            [self._vote.descr[0], ("value", "f8"), ("count", np.min_scalar_type(trees))]
        )

    def cast(
        self, probe_ids: np.ndarray, trees: np.ndarray, values: np.ndarray
    ) -> pa.Table:
        """Pack the leaf values of the given (probe, tree) pairs into one row per block."""
        votes = np.empty(len(probe_ids), self._vote)
        votes["cell"] = self._panel_of_tree.take(trees) << self._bits | probe_ids & (
            2**self._bits - 1
        )
        votes["value"] = values
        block_indices, block_ids = pd.factorize(probe_ids >> self._bits)
        return pa.table(
            {"block": block_ids, "votes": pack_by_target(block_indices, votes)[1]}
        )

    def subtotals(self, votes_df: DataFrame, estimated_votes: int) -> DataFrame:
        """Pre-aggregate votes by cell, so that they take little space while other trees are scored."""
        by_block = dealt(votes_df, estimated_votes, ["block"]).groupBy("block")
        return by_block.applyInArrow(
            lambda block: self._subtotals(block), "block long, sums binary"
        )

    def means(self, votes_df: DataFrame, estimated_votes: int) -> DataFrame:
        """Compute the ``means`` of each ``_probe`` that has votes, from raw votes or their ``subtotals``.

        A mean is null if none of its trees voted.
        """
        by_block = dealt(votes_df, estimated_votes, ["block"]).groupBy("block")
        return by_block.applyInArrow(
            lambda block: self._means(block), "_probe long, means array<double>"
        )

    def _sums(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        is_aggregated = "sums" in block.column_names
        col_name, dtype = (
            ("sums", self._sum) if is_aggregated else ("votes", self._vote)
        )
        votes = np.frombuffer(b"".join(block[col_name].to_pylist()), dtype)
        cells = votes["cell"].astype(np.intp)
        counts = votes["count"] if is_aggregated else None
        return np.bincount(cells, counts, self._cells), np.bincount(
            cells, votes["value"], self._cells
        )

    def _subtotals(self, block: pa.Table) -> pa.Table:
        counts, totals = self._sums(block)
        cells = np.flatnonzero(counts)
        sums = np.rec.fromarrays([cells, totals[cells], counts[cells]], self._sum)
        return pa.table({"block": block["block"][:1], "sums": [sums.tobytes()]})

    def _means(self, block: pa.Table) -> pa.Table:
        counts, totals = (
            sums.reshape(len(self._limits), -1).cumsum(axis=0)
            for sums in self._sums(block)
        )
        scored_indices = np.flatnonzero(counts[-1])
        counts, totals = (
            sums[self._panel_of_size, scored_indices[:, None]].ravel()
            for sums in (counts, totals)
        )
        means = pa.array(totals / np.maximum(counts, 1), mask=counts == 0)
        list_offsets = np.arange(len(scored_indices) + 1, dtype=np.int32) * len(
            self._panel_of_size
        )
        probe_ids = block["block"][0].as_py() << self._bits | scored_indices
        return pa.table(
            {
                "_probe": probe_ids,
                "means": pa.ListArray.from_arrays(list_offsets, means),
            }
        )
