"""Distributed training of unpruned random forests too large for one machine, based on PLANET (Panda et al. 2009).

A full tree on a noisy target has about one leaf per row, so its nodes must not be collected. Every split
is the exact best over all of its node's rows, and each level of all trees takes at most one pass:

1. The top subtree, a bounded number of nodes, is grown from histograms built without shuffling the rows.
2. The rows are then shuffled to the frontier nodes they have reached. A node that is still large is
   split using histograms of its messages, which are then routed to its children.
3. Any other node is grown to completion by a single task.

Every tree needs its own copy of the rows. Large forests therefore run steps 2 and 3 in batches of
trees, and each batch's shuffle files are freed before the next begins.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, zip_longest
from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulab.models.branches import (
    SUBTREE_SCHEMA,
    MESSAGE_SCHEMA,
    SHUFFLE_BYTES_PER_CORE,
    SAMPLES_PER_BLOCK,
    Subtree,
    RecordLayout,
    route_to_subtrees,
    make_subtree_row,
    unpack_features,
    iter_packed_blocks,
    pack_messages,
    plan_tree_batches,
)
from tabulab.models.evaluation import RMSE, Scorer
from tabulab.models.forests import Forest
from tabulab.models.growth import (
    FRONTIER_DTYPE,
    FeatureEncoding,
    GrowthResult,
    SplitParams,
)
from tabulab.models.split_search import (
    HISTOGRAM_SCHEMA,
    best_splits,
    align_splits_to_nodes,
    build_split_histograms,
)
from tabulab.models.training import WeightedExamples, ensure_min_partitions
from tabulab.models.trees import UNLIMITED_DEPTH, quantization_step, splitmix64
from tabulab.models.tuning import Folds, Search
from tabulab.operators.parcels import dealt
from tabulab.operators.reshape import stack, union_with_label
from tabulab.runtime import (
    cached,
    run_concurrently,
    collect_as_arrow,
    stage_and_clean_shuffle,
)
from tabulab.sources.files import create_literal_df

# The CDF of Poisson(1), truncated where it reaches 1 in double precision.
_UNIT_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(19)])
# Approximate limit on the number of a feature's distinct values that one task sorts.
_VALUES_PER_PARTITION = 2**22
# Row and draw limits per histogram chunk. Larger chunks mean that a task emits fewer histograms.
_ROWS_PER_CHUNK, _DRAWS_PER_CHUNK = 2**17, 2**24
# Growing a node to completion takes many visits per row, so large nodes should rarely share a task.
_VISITS_PER_FINISHED_ROW = 8
_BOOTSTRAP_SCHEMA = "records binary, draws binary"
_SUMMARY_AGGREGATES = (
    "coalesce(sum(weight), 0)",
    "max(weight)",
    "sum(label * weight) / sum(weight)",
    "min(label)",
    "max(label)",
)


@dataclass(frozen=True)
class TrainingSet:
    """``n`` rows deduplicated into weighted rows, with statistics shared by forests on any of their ``inputs``."""

    rows: DataFrame
    inputs: tuple[str, ...]
    is_classifier: bool
    packing: RecordLayout
    edges: np.ndarray
    n: int
    heaviest: int | None
    mean_label: float | None
    lowest_label: float | None
    highest_label: float | None

    @classmethod
    def of(
        cls, rows: DataFrame, inputs: Sequence[str], is_classifier: bool = False
    ) -> TrainingSet:
        """Build from rows with no missing values and a ``label``, which must be 0 or 1 for a classifier."""
        weighted_rows = stage_and_clean_shuffle(
            rows.groupBy(*inputs, "label").agg(F.count("*").alias("weight"))
        )
        return cls.of_merged(weighted_rows, inputs, is_classifier)

    @classmethod
    def of_merged(
        cls, weighted_rows: DataFrame, inputs: Sequence[str], is_classifier: bool
    ) -> TrainingSet:
        """Build from staged, deduplicated rows that also have a ``weight`` column."""
        extents, *stats = weighted_rows.select(
            RecordLayout.extents(inputs), *map(F.expr, _SUMMARY_AGGREGATES)
        ).first()
        layout = RecordLayout.of(inputs, extents)
        num_ranges = math.ceil(layout.n / _VALUES_PER_PARTITION)
        probabilities = [i / num_ranges for i in range(1, num_ranges)]
        edges = np.unique(
            weighted_rows.approxQuantile(list(inputs), probabilities, 0.1 / num_ranges)
            if probabilities
            else []
        )
        # Bootstrap draws are seeded by the row's values, so they are the same in every pass and partitioning.
        rows = weighted_rows.withColumn("_identity", F.xxhash64(*inputs, "label"))
        return cls(rows, tuple(inputs), is_classifier, layout, edges, *stats)


@dataclass(frozen=True)
class BaggingTrainer:
    """Random forest trainer and its settings.

    A single task completes nodes of up to ``task_rows`` rows. The top subtree has at most ``crown_nodes``
    nodes, or three per tree if that is more. Each batch of trees aims to shuffle at most ``shuffle_bytes``
    per core. None of these settings affects the fitted trees.
    """

    trees: int
    max_depth: int = UNLIMITED_DEPTH
    seed: int = 0
    task_rows: int = 2**20
    crown_nodes: int = 2**15
    shuffle_bytes: float = SHUFFLE_BYTES_PER_CORE

    def shared_by(self, num_fits: int) -> BaggingTrainer:
        """Return a copy whose shuffle budget is divided among ``num_fits`` concurrent fits."""
        return replace(self, shuffle_bytes=self.shuffle_bytes / num_fits)

    def spread_out(self, training: TrainingSet) -> TrainingSet:
        """Ensure the rows have enough partitions for a fit. Otherwise each fit stages its own repartitioned copy."""
        num_samples = training.packing.n * self.trees
        return replace(
            training,
            rows=ensure_min_partitions(training.rows, num_samples, SAMPLES_PER_BLOCK),
        )

    def regress(self, rows: DataFrame, inputs: Sequence[str]) -> Forest:
        """Fit regression trees to the ``label`` of rows with no missing values; every split may use any feature."""
        return self.fit(TrainingSet.of(rows, inputs))

    def classify(self, examples: WeightedExamples) -> Forest:
        """Fit Gini trees to weighted rows; each split considers the square root of the number of features."""
        return self.fit(
            TrainingSet.of_merged(examples.rows, examples.inputs, is_classifier=True)
        )

    def fit(self, training: TrainingSet, is_random: bool = True) -> Forest:
        """Fit the forest. If ``is_random`` is false, each tree uses all rows, and all features at every split."""
        if not training.n:
            raise ValueError("A forest needs at least one row.")
        plan = _FitPlan.of(self, training, is_random)
        step = quantization_step(max(-training.lowest_label, training.highest_label))
        quantized_label = (F.rint(F.col("label") / step) * step).alias("label")
        rows = self.spread_out(training).rows.select(
            *training.inputs, "weight", quantized_label, "_identity"
        )
        roots = np.zeros(self.trees, FRONTIER_DTYPE)
        roots["key"] = splitmix64(np.array([self.seed]), range(1, 1 + self.trees))
        roots["tree"] = range(self.trees)
        roots["rows"], roots["value"] = training.packing.n, training.mean_label
        # The number of passes grows with table size, so a large table is packed and sampled once, then cached.
        is_large = training.packing.n > self.task_rows
        with (
            cached(rows.mapInArrow(plan.draw_rows, _BOOTSTRAP_SCHEMA))
            if is_large
            else nullcontext(rows)
        ) as rows:
            top_row = make_subtree_row(roots[0], self._grow_crown(plan, rows, roots))
            top_subtree = Subtree.of(top_row)
            lower_tiers = self._grow_waves(plan, rows, top_subtree)
        tiers = dict(
            enumerate(
                [
                    create_literal_df(
                        rows.sparkSession, [top_row.values()], SUBTREE_SCHEMA
                    ),
                    *lower_tiers,
                ]
            )
        )
        sizes = self.trees, len(tiers) - 1, training.packing.n
        return Forest(
            union_with_label("tier", tiers),
            top_subtree,
            training.inputs,
            *sizes,
            training.is_classifier,
        )

    def _grow_crown(
        self, plan: _FitPlan, rows: DataFrame, roots: np.ndarray
    ) -> GrowthResult:
        growth = GrowthResult(plan.rules, roots)
        while True:
            # Roots always count as large, so that no task ever holds all of a tree's rows.
            large_indices = np.flatnonzero(
                (growth.buds["rows"] > self.task_rows) | (growth.buds["depth"] == 0)
            )
            if not len(large_indices) or len(growth.nodes) + 2 * len(
                large_indices
            ) > max(self.crown_nodes, 3 * self.trees):
                return growth
            subtree = Subtree(growth.nodes, growth.buds[large_indices])
            splits = best_splits(
                rows.mapInArrow(partial(plan.tally_rows, subtree), HISTOGRAM_SCHEMA),
                plan.has_parts,
            )
            growth.apply(
                align_splits_to_nodes(subtree.buds, collect_as_arrow(splits)),
                large_indices,
            )

    def _grow_waves(
        self, plan: _FitPlan, rows: DataFrame, top_subtree: Subtree
    ) -> list[DataFrame]:
        """Grow all trees below the top subtree in batches, returning one DataFrame of subtrees per tier."""
        budget = self.shuffle_bytes * rows.sparkSession.sparkContext.defaultParallelism
        tiers_by_batch = []
        for tree_batch in plan_tree_batches(
            self.trees,
            top_subtree.buds["rows"].sum() * plan.visit.itemsize / self.trees,
            budget,
        ):
            batch_subtree = Subtree(
                top_subtree.nodes,
                top_subtree.buds[np.isin(top_subtree.buds["tree"], tree_batch)],
            )
            messages = rows.mapInArrow(
                partial(plan.send_rows, batch_subtree), MESSAGE_SCHEMA
            )
            tiers_by_batch.append(
                [*self._grow_tiers(plan, messages, batch_subtree.buds)]
            )
        return [
            stack(df for df in tier if df is not None)
            for tier in zip_longest(*tiers_by_batch)
        ]

    def _grow_tiers(
        self, plan: _FitPlan, messages: DataFrame, buds: np.ndarray
    ) -> Iterator[DataFrame]:
        """Yield each tier of subtrees below the top subtree, grown from the ``messages`` to its frontier nodes."""
        num_samples, max_node_rows = int(buds["rows"].sum()), buds["rows"].max(
            initial=0
        )
        is_large = F.col("rows") > self.task_rows

        def finish_subtrees(small_messages: DataFrame) -> DataFrame:
            by_node = dealt(
                small_messages, _VISITS_PER_FINISHED_ROW * num_samples, ["key"]
            ).groupBy("key")
            return stage_and_clean_shuffle(
                by_node.applyInArrow(lambda own: plan.finish(own), SUBTREE_SCHEMA)
            )

        while max_node_rows > self.task_rows:
            messages = stage_and_clean_shuffle(messages)
            large_messages = messages.filter(is_large)
            splits = best_splits(
                large_messages.mapInArrow(plan.tally_parcels, HISTOGRAM_SCHEMA),
                plan.has_parts,
            )
            split_nodes = splits.join(
                large_messages.select("key", "bud").distinct(), "key"
            ).mapInArrow(plan.fork, SUBTREE_SCHEMA)
            split_nodes = stage_and_clean_shuffle(split_nodes)
            yield split_nodes.union(finish_subtrees(messages.filter(~is_large)))
            num_samples, max_node_rows = split_nodes.select(
                F.sum("rows"), F.max("largest")
            ).first()
            messages = route_to_subtrees(
                large_messages,
                split_nodes,
                num_samples,
                self.task_rows,
                plan.send_on,
                MESSAGE_SCHEMA,
            )
        if max_node_rows:
            yield finish_subtrees(messages)


def fit_full_tree(examples: WeightedExamples) -> Forest:
    """Fit one unpruned Gini tree on all rows and features; a tied leaf predicts 0."""
    training = TrainingSet.of_merged(examples.rows, examples.inputs, is_classifier=True)
    return BaggingTrainer(1).fit(training, is_random=False)


def search_forest_size(
    folds: Folds,
    sizes: Sequence[int],
    depth: int = UNLIMITED_DEPTH,
    scorer: Scorer = RMSE,
    seed: int = 0,
) -> Search:
    """Cross-validate each number of trees and refit the best. Smaller forests are prefixes of the largest."""
    trainer = BaggingTrainer(max(sizes), depth, seed=seed)

    def score_fold(fold: int) -> Sequence[float]:
        train_df, validation_df = folds.split(fold)
        predictions = (
            trainer.shared_by(folds.count)
            .regress(train_df, folds.inputs)
            .with_means(validation_df, sizes)
        )
        return predictions.select(
            *(scorer.column(F.col("means")[i]) for i in range(len(sizes)))
        ).first()

    fold_scores = run_concurrently(
        folds.rows.sparkSession,
        (partial(score_fold, fold) for fold in range(folds.count)),
    )
    scores = list(map(fmean, zip(*fold_scores)))
    best_index = scorer.best(scores)
    return Search(
        sizes,
        scores,
        best_index,
        replace(trainer, trees=sizes[best_index]).regress(folds.rows, folds.inputs),
    )


def poisson_draws(
    row_hashes: np.ndarray, means: np.ndarray, count: int, seed: int, start: int = 0
) -> np.ndarray:
    """Return ``count`` Poisson draws per row, determined only by that row and the seed.

    Draws before index ``start`` are omitted. Most rows have a mean of 1 and are sampled in one
    vectorized step; only the others need their own generator.
    """
    seeds = splitmix64(
        row_hashes.astype(np.uint64) ^ splitmix64(np.array([seed]), range(1))[0],
        range(1),
    )[:, 0]
    draws = np.searchsorted(
        _UNIT_POISSON_CDF, (splitmix64(seeds, range(start, count)) >> 11) * 2.0**-53
    )
    for row in np.flatnonzero(means != 1):
        draws[row] = np.random.default_rng(seeds[row]).poisson(means[row], count)[
            start:
        ]
    return draws


def _iter_bootstrap_samples(
    top_subtree: Subtree, records: np.ndarray, draws: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row, frontier node and weight of a chunk's samples, for a few unfinished trees at a time."""
    active_trees = np.unique(top_subtree.buds["tree"])
    trees_per_block = max(SAMPLES_PER_BLOCK // len(records), 1)
    for start in range(0, len(active_trees), trees_per_block):
        trees = active_trees[start : start + trees_per_block]
        in_bag = np.flatnonzero(draws[trees] > 0)
        tree_indices = in_bag // len(records)
        rows = in_bag - tree_indices * len(records)
        _, node_indices = top_subtree.follow(records, rows, trees.take(tree_indices))
        yield tuple(
            column.compress(node_indices >= 0)
            for column in (rows, node_indices, draws[trees].take(in_bag))
        )


@dataclass(frozen=True)
class _FitPlan:
    """Executor-side logic of one fit. ``row`` and ``visit`` are the record dtypes before and after bootstrapping."""

    rules: SplitParams
    edges: np.ndarray
    trees: int
    bootstrap_seed: int | None
    row: np.dtype
    visit: np.dtype

    @classmethod
    def of(
        cls, bagging: BaggingTrainer, training: TrainingSet, is_random: bool
    ) -> _FitPlan:
        inputs = training.inputs
        make_dtype = training.packing.record
        features_per_split = (
            math.isqrt(len(inputs))
            if is_random and training.is_classifier
            else len(inputs)
        )
        draw_dtype = np.min_scalar_type(math.ceil(2 * training.heaviest) + 100)
        return cls(
            SplitParams(
                len(inputs),
                features_per_split,
                bagging.max_depth,
                training.is_classifier,
            ),
            training.edges,
            bagging.trees,
            bagging.seed if is_random else None,
            make_dtype(inputs, weight="f8", target="f4", identity="i8"),
            make_dtype(inputs, weight=draw_dtype, target="f4"),
        )

    @property
    def has_parts(self) -> bool:
        return len(self.edges) > 0

    def draw_rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records, draws in self._drawn(batches):
            compressed_draws = pa.compress(draws.tobytes(), "zstd", asbytes=True)
            yield pa.record_batch(
                {"records": [records.tobytes()], "draws": [compressed_draws]}
            )

    def tally_rows(
        self, top_subtree: Subtree, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for records, draws in self._drawn(batches):
            yield from self._tally(
                top_subtree.buds,
                records,
                _iter_bootstrap_samples(top_subtree, records, draws),
            )

    def send_rows(
        self, top_subtree: Subtree, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for records, draws in self._drawn(batches):
            unweighted = records[list(self.visit.names)].astype(self.visit)
            for rows, node_indices, weights in _iter_bootstrap_samples(
                top_subtree, records, draws
            ):
                samples = unweighted.take(rows)
                samples["weight"] = weights
                yield pack_messages(top_subtree.buds, node_indices, samples)

    def tally_parcels(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frontier, samples = self._unpacked(batch)
            _, first_indices, inverse = np.unique(
                frontier["key"], return_index=True, return_inverse=True
            )
            node_indices = inverse.repeat(
                pc.binary_length(batch["visits"]).to_numpy() // self.visit.itemsize
            )
            yield from self._tally(
                frontier[first_indices],
                samples,
                [(np.arange(len(node_indices)), node_indices, samples["weight"])],
            )

    def fork(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            node = np.frombuffer(split["bud"][0].as_py(), FRONTIER_DTYPE)
            growth = GrowthResult(self.rules, node)
            growth.apply(align_splits_to_nodes(node, split), np.arange(1))
            yield pa.RecordBatch.from_pylist([make_subtree_row(node[0], growth)])

    def send_on(
        self, subtree: Subtree, _tree: int, chunk: bytes
    ) -> Iterator[pa.RecordBatch]:
        samples = np.frombuffer(chunk, self.visit)
        _, node_indices = subtree.follow(
            samples, np.arange(len(samples)), np.zeros(len(samples), np.intp)
        )
        yield pack_messages(
            subtree.buds,
            node_indices[node_indices >= 0],
            samples.compress(node_indices >= 0),
        )

    def finish(self, own: pa.Table) -> pa.Table:
        frontier, samples = self._unpacked(own)
        growth = GrowthResult(self.rules, frontier[:1])
        growth.finish(unpack_features(samples), samples["weight"], samples["target"])
        return pa.Table.from_pylist([make_subtree_row(frontier[0], growth)])

    def _drawn(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a task's records in chunks with their draws per tree. Accepts raw rows or ``draw_rows`` output."""
        for has_draws, group in groupby(
            batches, lambda batch: "_identity" not in batch.schema.names
        ):
            yield from self._read_draws(group) if has_draws else self._make_draws(group)

    def _read_draws(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        draw_dtype = (self.row if self.bootstrap_seed is None else self.visit)["weight"]
        for packed_records, compressed_draws in (
            chunk for batch in batches for chunk in zip(*batch.columns)
        ):
            records = np.frombuffer(packed_records.as_py(), self.row)
            draws = pa.decompress(
                compressed_draws.as_py(),
                self.trees * len(records) * draw_dtype.itemsize,
                "zstd",
            )
            yield records, np.frombuffer(draws, draw_dtype).reshape(self.trees, -1)

    def _make_draws(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        blocks = []
        chunk_size = min(_ROWS_PER_CHUNK, _DRAWS_PER_CHUNK // self.trees)
        for block in iter_packed_blocks(batches, self.row, self.trees):
            blocks.append(block)
            if sum(map(len, blocks)) >= chunk_size:
                yield np.concatenate(blocks), np.hstack([*map(self._draws, blocks)])
                blocks = []
        if blocks:
            yield np.concatenate(blocks), np.hstack([*map(self._draws, blocks)])

    def _draws(self, records: np.ndarray) -> np.ndarray:
        """Return sample counts per tree: Poisson(w) for a row of weight w, or w itself without bootstrapping."""
        if self.bootstrap_seed is None:
            return np.tile(records["weight"], (self.trees, 1))
        draws = poisson_draws(
            records["identity"], records["weight"], self.trees, self.bootstrap_seed
        )
        return draws.T.astype(self.visit["weight"], order="C")

    def _tally(
        self, buds: np.ndarray, records: np.ndarray, visits: Iterable
    ) -> Iterator[pa.RecordBatch]:
        encoding = FeatureEncoding.of(unpack_features(records))
        targets = records["target"].copy()
        for sample_block in visits:
            yield from build_split_histograms(
                self.rules, self.edges, buds, encoding, targets, sample_block
            )

    def _unpacked(self, messages: pa.Table | pa.RecordBatch) -> Iterator[np.ndarray]:
        dtypes = {"bud": FRONTIER_DTYPE, "visits": self.visit}
        return (
            np.frombuffer(b"".join(messages[name].to_pylist()), dtypes[name])
            for name in dtypes
        )
