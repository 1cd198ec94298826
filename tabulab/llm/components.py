"""Distributed connected components for graphs too large for a single task or machine.

Each task runs union-find on bounded blocks of edges. A node that appears in several blocks connects
their local roots, producing a contracted graph. This repeats until no edges remain, and every level
is materialized.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulab.runtime import stage

_BATCHES_PER_BLOCK = 100


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return the ``root`` of every ``node``, given edges between distinct integers ``a`` and ``b``.

    The root is the smallest node in the component. Edges of high-degree nodes are split across tasks.
    """
    levels = []
    while not levels or not edges_df.isEmpty():
        # Co-locating each node with both its neighbours halves the length of a path at every level.
        symmetric_df = edges_df.selectExpr("stack(2, a, b, b, a) AS (a, b)")
        partitioned_df = symmetric_df.hint("rebalance", "a").sortWithinPartitions("a")
        local_roots_df = stage(
            partitioned_df.mapInArrow(_find_local_roots, "node long, root long")
        )
        levels.append(
            stage(local_roots_df.groupBy("node").agg(F.min("root").alias("root")))
        )
        root_pairs_df = local_roots_df.toDF("node", "a").join(
            levels[-1].toDF("node", "b"), "node"
        )
        edges_df = stage(root_pairs_df.filter("a != b").select("a", "b").distinct())
    roots_df = levels.pop()
    for level_df in reversed(levels):
        joined_df = level_df.join(roots_df.toDF("root", "final"), "root", "left")
        roots_df = stage(
            joined_df.select("node", F.coalesce("final", "root").alias("root"))
        )
    return roots_df


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while block := list(islice(batches, _BATCHES_PER_BLOCK)):
        nodes, endpoints = np.unique(
            np.stack(pa.Table.from_batches(block).columns), return_inverse=True
        )
        parent = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
        yield pa.record_batch({"node": nodes, "root": nodes[parent]})
