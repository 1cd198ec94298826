"""A fitted random forest stored in a Spark DataFrame: prediction, feature importances and persistence."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulab.models.branches import (
    MESSAGE_SCHEMA,
    SHUFFLE_BYTES_PER_CORE,
    Subtree,
    RecordLayout,
    route_to_subtrees,
    iter_packed_blocks,
    pack_messages,
    plan_tree_batches,
)
from tabulab.models.storage import load_model, save_model
from tabulab.models.training import score_distinct
from tabulab.models.votes import VOTES_SCHEMA, EnsembleVoter
from tabulab.operators.reshape import stack
from tabulab.runtime import stage_and_clean_shuffle, stage

# Each row holds either a message for the next tier or the votes for samples that reached a leaf.
_STEP_SCHEMA = f"{MESSAGE_SCHEMA}, {VOTES_SCHEMA}"
_PROBES_PER_COPY = 2**20


class TreeSelector(NamedTuple):
    """Selects which trees score which rows: ``choose`` builds a mask per tree from extra typed ``columns``."""

    columns: dict[str, str]
    choose: Callable[[np.ndarray, range], np.ndarray]


ALL_TREES = TreeSelector({}, lambda rows, trees: np.ones((len(trees), len(rows)), bool))


@dataclass(frozen=True)
class Forest:
    """A forest of ``trees`` trees trained on ``distinct_rows`` rows, stored as subtrees in ``branches``.

    The only subtree in ``tier`` 0 is ``crown``, which holds the top levels of all trees and is bounded in
    size. Subtrees in each later tier, up to ``tiers``, are rooted at the previous tier's frontier nodes.
    """

    branches: DataFrame
    crown: Subtree
    inputs: Sequence[str]
    trees: int
    tiers: int
    distinct_rows: int
    is_classifier: bool

    @classmethod
    def load(cls, spark: SparkSession, folder: str, name: str) -> Forest:
        """Load a forest written by ``save``. Only the top subtree is collected; the rest stay on disk."""
        subtrees_df, settings = load_model(spark, folder, name, "forest")
        return cls(
            subtrees_df, Subtree.of(subtrees_df.filter("tier = 0").first()), **settings
        )

    def save(self, folder: str, name: str) -> None:
        """Save the subtree table and settings for use in other sessions."""
        setting_names = ("inputs", "trees", "tiers", "distinct_rows", "is_classifier")
        save_model(
            self.branches,
            folder,
            name,
            "forest",
            {key: getattr(self, key) for key in setting_names},
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``prediction`` column: the mean over trees, thresholded at 0.5 for a classifier."""
        prediction = predicted_label() if self.is_classifier else F.col("means")[0]
        scored_df = self.with_means(df, [self.trees]).withColumn(
            "prediction", prediction
        )
        return scored_df.select(*dict.fromkeys([*df.columns, "prediction"]))

    def with_means(self, df: DataFrame, ensemble_sizes: Sequence[int]) -> DataFrame:
        """Add ``means``: the mean prediction for each ensemble size, or null if any feature is missing."""

        def score(distinct_df: DataFrame) -> DataFrame:
            staged_df, layout = stage_prediction_rows(distinct_df, self.inputs)
            return staged_df.join(
                self.means(staged_df, layout, ensemble_sizes), "_probe"
            ).drop("_probe")

        return score_distinct(df, self.inputs, score)

    def means(
        self,
        staged_df: DataFrame,
        layout: RecordLayout,
        ensemble_sizes: Sequence[int],
        voters: TreeSelector = ALL_TREES,
    ) -> DataFrame:
        """Compute ``means`` per ``_probe`` ID for rows from ``stage_prediction_rows``, which forests may share.

        Each row traverses only the trees selected by ``voters``. Rows with no selected trees are omitted.
        """
        record_dtype = layout.record(self.inputs, probe="i8")
        num_trees = min(max(ensemble_sizes), self.trees)
        ensemble_voter = EnsembleVoter(num_trees, ensemble_sizes)
        num_cores = staged_df.sparkSession.sparkContext.defaultParallelism
        compute_votes = partial(self._votes, staged_df, layout, ensemble_voter, voters)
        tree_batches = plan_tree_batches(
            num_trees,
            layout.n * record_dtype.itemsize,
            SHUFFLE_BYTES_PER_CORE * num_cores,
        )
        if len(tree_batches) == 1:
            return ensemble_voter.means(
                compute_votes(*tree_batches), num_trees * layout.n
            )
        subtotals = [
            stage_and_clean_shuffle(
                ensemble_voter.subtotals(compute_votes(batch), len(batch) * layout.n)
            )
            for batch in tree_batches
        ]
        return ensemble_voter.means(stack(subtotals), len(tree_batches) * layout.n)

    def importances(self) -> dict[str, float]:
        """Return each feature's mean share of impurity decrease per tree. Sums to 1 if any tree has a split."""
        means = self._shares.mean(axis=0)
        return dict(zip(self.inputs, (means / (means.sum() or 1)).tolist()))

    def importance_spreads(self) -> dict[str, float]:
        """Return the population standard deviation of each feature's importance across trees."""
        return dict(zip(self.inputs, self._shares.std(axis=0).tolist()))

    def _votes(
        self,
        staged_df: DataFrame,
        layout: RecordLayout,
        ballot: EnsembleVoter,
        voters: TreeSelector,
        trees: range,
    ) -> DataFrame:
        record_dtype = layout.record(self.inputs, probe="i8")
        in_batch = F.col("tree").between(trees[0], trees[-1])
        traverse = partial(
            _traverse_top_subtree, self.crown, record_dtype, ballot, trees, voters
        )
        tier_dfs = [
            staged_df.select(*self.inputs, "_probe", *voters.columns).mapInArrow(
                traverse, _STEP_SCHEMA
            )
        ]
        rows_per_replica = _PROBES_PER_COPY * self.distinct_rows / max(layout.n, 1)
        for tier in range(1, self.tiers + 1):
            messages_df = tier_dfs[-1].filter("key IS NOT NULL")
            traverse = partial(_traverse_subtree, record_dtype, ballot)
            subtrees_df = self.branches.filter(in_batch & (F.col("tier") == tier))
            tier_df = route_to_subtrees(
                messages_df,
                subtrees_df,
                len(trees) * layout.n,
                rows_per_replica,
                traverse,
                _STEP_SCHEMA,
            )
            tier_dfs.append(stage(tier_df) if tier < self.tiers else tier_df)
        top_has_leaves = np.isinf(self.crown.nodes["cut"]).sum() > len(self.crown.buds)
        return (
            stack(tier_dfs if top_has_leaves else tier_dfs[1:])
            .filter("key IS NULL")
            .select("block", "votes")
        )

    @cached_property
    def _shares(self) -> np.ndarray:
        """Normalized gains per tree and feature. Aggregated in Spark, so only this small matrix is collected."""
        gains_df = self.branches.select(
            "tree", F.posexplode("gains").alias("place", "gain")
        )
        gain_sums = (
            gains_df.groupBy(F.col("tree") * len(self.inputs) + F.col("place"))
            .sum("gain")
            .toArrow()
        )
        gains = np.bincount(*gain_sums.columns, self.trees * len(self.inputs)).reshape(
            self.trees, -1
        )
        totals = gains.sum(axis=1, keepdims=True)
        return gains / np.where(totals > 0, totals, 1)


def predicted_label(index: int = 0) -> Column:
    """Return the class label obtained by thresholding ``means[index]`` at 0.5."""
    return (F.col("means")[index] > 0.5).cast("int")


def stage_prediction_rows(
    df: DataFrame, feature_cols: Sequence[str]
) -> tuple[DataFrame, RecordLayout]:
    """Stage rows with a unique ``_probe`` ID and infer their record layout. Features must not be missing."""
    staged_df = stage(df.withColumn("_probe", F.monotonically_increasing_id()))
    return staged_df, RecordLayout.of(
        feature_cols, staged_df.select(RecordLayout.extents(feature_cols)).first()[0]
    )


def _traverse_top_subtree(
    crown: Subtree,
    record: np.dtype,
    ballot: EnsembleVoter,
    trees: range,
    voters: TreeSelector,
    batches: Iterator,
) -> Iterator[pa.RecordBatch]:
    for block in iter_packed_blocks(
        batches, np.dtype([*record.descr, *voters.columns.items()]), len(trees)
    ):
        rows_by_tree = [*map(np.flatnonzero, voters.choose(block, trees))]
        row_indices = np.concatenate(rows_by_tree)
        roots = np.repeat(trees, [*map(len, rows_by_tree)])
        yield from _step(
            crown,
            ballot,
            0,
            block[list(record.names)].astype(record),
            row_indices,
            roots,
        )


def _traverse_subtree(
    record: np.dtype, ballot: EnsembleVoter, branch: Subtree, tree: int, visits: bytes
) -> list[pa.RecordBatch]:
    records = np.frombuffer(visits, record)
    row_indices = np.arange(len(records))
    return _step(branch, ballot, tree, records, row_indices, np.zeros_like(row_indices))


def _step(
    branch: Subtree,
    ballot: EnsembleVoter,
    first_tree: int,
    records: np.ndarray,
    row_indices: np.ndarray,
    roots: np.ndarray,
) -> list[pa.RecordBatch]:
    values, frontier_indices = branch.follow(records, row_indices, roots)
    finished = np.flatnonzero(frontier_indices < 0)
    active = np.flatnonzero(frontier_indices >= 0)
    messages = pa.table(
        pack_messages(
            branch.buds,
            frontier_indices.take(active),
            records.take(row_indices.take(active)),
        )
    )
    votes = ballot.cast(
        records["probe"][row_indices.take(finished)],
        first_tree + roots.take(finished),
        values.take(finished),
    )
    return pa.concat_tables([messages, votes], promote_options="default").to_batches()
