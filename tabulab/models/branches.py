"""Storage of trees as a table of subtrees, and routing of rows through those subtrees.

A subtree ends in leaves and frontier nodes; a frontier node's key identifies the subtree rooted at it.
Rows that reach a frontier node are packed into messages under its key, which records their node
assignment. Spark routes each message to its subtree, so neither tasks nor the client need a whole tree.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulab.functions.names import quoted
from tabulab.models.growth import FRONTIER_DTYPE, GrowthResult
from tabulab.models.trees import NodeArrays, take_unchecked, leaves
from tabulab.operators.parcels import cogroup_apply, pack_by_target

# ``rows`` is a node's distinct training row count; ``largest`` is the maximum over the subtree's frontier.
# ``gains`` holds the squared error reduction per root and feature, for consecutive trees starting at ``tree``.
SUBTREE_SCHEMA = "key long, tree long, rows long, largest long, gains array<double>, nodes binary, buds binary"
MESSAGE_SCHEMA = "key long, rows long, bud binary, visits binary"
SAMPLES_PER_BLOCK = 2**19
SHUFFLE_BYTES_PER_CORE = 2**27

_TRAVERSAL_COLUMNS = ("tree", "nodes", "buds")
_MAX_DECIMALS = 8
# Serialized fields: split mask; each split's feature, threshold code and child; distinct thresholds; leaf values.
_NODE_FIELD_DTYPES = ("?", "<i2", "<i4", "<i4", "<f8", "<f4")
_FIELD_LENGTHS_FORMAT = f"<{len(_NODE_FIELD_DTYPES)}I"
# Each tree batch rescans all rows, so cap the number of batches and avoid very small ones.
_MOST_WAVES, _FEWEST_TREES_PER_WAVE = 10, 5


@dataclass
class Subtree:
    """An array of ``nodes``, roots first, and the frontier nodes (``buds``) among its leaves."""

    nodes: np.ndarray
    buds: np.ndarray
    _laid_out: tuple[NodeArrays, np.ndarray] | None = None

    @classmethod
    def of(cls, row: dict) -> Subtree:
        """Deserialize a row of the subtree table."""
        return cls(
            _deserialize_nodes(row["nodes"]), np.frombuffer(row["buds"], FRONTIER_DTYPE)
        )

    def follow(
        self, records: np.ndarray, row_indices: np.ndarray, roots: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Traverse from each row's root; return the leaf values and frontier indices (-1 for final leaves)."""
        if self._laid_out is None:
            frontier_indices = np.full(len(self.nodes), -1)
            frontier_indices[self.buds["node"]] = np.arange(len(self.buds))
            self._laid_out = NodeArrays(self.nodes), frontier_indices
        node_arrays, frontier_indices = self._laid_out
        leaf_indices = node_arrays.descend(
            np.array([*unpack_features(records)]), row_indices, roots
        )
        return take_unchecked(node_arrays.value, leaf_indices), take_unchecked(
            frontier_indices, leaf_indices
        )


class RecordLayout(NamedTuple):
    """A table's row count ``n`` and the narrowest lossless dtype for each column.

    A column is stored as fixed-point integers (value times scale) if every value round-trips exactly.
    """

    n: int
    types: dict[str, str]
    scales: dict[str, int]

    @staticmethod
    def extents(columns: Sequence[str]) -> Column:
        """Build an aggregate of the row count, then each column's maximum absolute value and required scale."""
        scales = (f"{10**decimals}D" for decimals in range(_MAX_DECIMALS + 1))
        scale_cases = " ".join(
            f"WHEN {{0}} = rint({{0}} * {scale}) / {scale} THEN {scale}"
            for scale in scales
        )
        template = f"coalesce(max(abs({{0}})), 0), coalesce(max(CASE {scale_cases} ELSE double('inf') END), 1)"
        extents = (template.format(f"double({quoted(name)})") for name in columns)
        return F.expr(f"array(count(*), {', '.join(extents)})")

    @classmethod
    def of(cls, columns: Sequence[str], extents: Sequence[float]) -> RecordLayout:
        """Infer the layout from the computed ``extents``. All column values must be finite."""
        types, scales = {}, {}
        for name, max_abs, scale in zip(columns, extents[1::2], extents[2::2]):
            dtype_index = np.searchsorted(
                [2**7, 2**15, 2**31], np.rint(max_abs * scale), "right"
            )
            types[name] = ("i1", "i2", "i4", "f8")[dtype_index]
            scales[name] = 1 if types[name] == "f8" else int(scale)
        return cls(int(extents[0]), types, scales)

    def record(self, feature_cols: Sequence[str], **extra_fields: str) -> np.dtype:
        """Return the dtype of a packed row: features named ``index/scale``, followed by the extra fields."""
        fields = (
            (f"{i}/{self.scales[name]}", self.types[name])
            for i, name in enumerate(feature_cols)
        )
        return np.dtype([*fields, *extra_fields.items()])


def unpack_features(records: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the decoded feature columns of packed rows."""
    for name in records.dtype.names:
        if "/" in name:
            yield (
                records[name]
                if _parse_field_scale(name) == 1
                else records[name] / _parse_field_scale(name)
            )


def iter_packed_blocks(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype, num_trees: int
) -> Iterator[np.ndarray]:
    """Yield a task's rows as packed blocks small enough to process for all trees at once."""
    for batch in batches:
        records = np.empty(len(batch), dtype)
        for name, column in zip(dtype.names, batch.columns):
            records[name] = (
                column
                if _parse_field_scale(name) == 1
                else np.rint(np.asarray(column, float) * _parse_field_scale(name))
            )
        yield from np.array_split(
            records, math.ceil(len(batch) / max(SAMPLES_PER_BLOCK // num_trees, 1))
        )


def make_subtree_row(root: np.ndarray, growth: GrowthResult) -> dict:
    """Build the table row for the subtree grown from a frontier node."""
    return {
        **{name: int(root[name]) for name in ("key", "tree", "rows")},
        "largest": int(growth.buds["rows"].max(initial=0)),
        "gains": growth.gains.ravel().tolist(),
        "nodes": _serialize_nodes(growth.nodes),
        "buds": growth.buds.tobytes(),
    }


def pack_messages(
    frontier: np.ndarray, frontier_indices: np.ndarray, samples: np.ndarray
) -> pa.RecordBatch:
    """Pack samples into messages, grouped by their assigned frontier node."""
    target_indices, payloads = pack_by_target(frontier_indices, samples)
    targets = frontier.take(target_indices)
    node_bytes = pa.array([node.tobytes() for node in targets], pa.binary())
    return pa.record_batch(
        {
            "key": targets["key"],
            "rows": targets["rows"],
            "bud": node_bytes,
            "visits": payloads,
        }
    )


def plan_tree_batches(
    num_trees: int, bytes_per_tree: float, budget_bytes: float
) -> list[range]:
    """Split trees into batches whose messages fit a byte budget, as far as the batch limits allow."""
    num_batches = min(
        math.ceil(num_trees * bytes_per_tree / budget_bytes),
        _MOST_WAVES,
        num_trees // _FEWEST_TREES_PER_WAVE,
    )
    return [
        range(batch[0], batch[-1] + 1)
        for batch in np.array_split(np.arange(num_trees), max(num_batches, 1))
    ]


def route_to_subtrees(
    messages_df: DataFrame,
    subtrees_df: DataFrame,
    num_samples: int,
    rows_per_replica: float,
    handler: Callable[[Subtree, int, bytes], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Cogroup messages with their subtrees, replicated once per ``rows_per_replica`` training rows.

    ``handler`` receives a subtree, its tree index and a chunk of packed samples. Each replica is
    deserialized only once.
    """

    def process_chunk(subtree_row: dict, chunk: bytes) -> Iterable[pa.RecordBatch]:
        if "branch" not in subtree_row:
            subtree_row["branch"] = Subtree.of(subtree_row)
        return handler(subtree_row["branch"], int(subtree_row["tree"]), chunk)

    num_replicas = F.ceil(F.col("rows") / rows_per_replica)
    replicas_df = subtrees_df.select(
        "key",
        F.explode(F.sequence(F.lit(0), num_replicas - 1)).alias("copy"),
        *_TRAVERSAL_COLUMNS,
    )
    salted_df = messages_df.withColumn(
        "copy", F.pmod(F.xxhash64("visits"), num_replicas)
    )
    return cogroup_apply(
        salted_df, replicas_df, ["key", "copy"], num_samples, process_chunk, schema
    )


def _serialize_nodes(nodes: np.ndarray) -> bytes:
    """Serialize the fields needed for traversal, byte-shuffled and compressed with zstd."""
    is_split = nodes["child"] != np.arange(len(nodes))
    split_nodes = nodes.compress(is_split)
    (codes, thresholds), child_deltas = pd.factorize(
        split_nodes["cut"].copy()
    ), np.diff(split_nodes["child"], prepend=0)
    fields = (
        is_split,
        split_nodes["feature"],
        codes,
        child_deltas,
        thresholds,
        nodes["value"].compress(~is_split),
    )
    byte_planes = (
        field.astype(dtype)[:, None].view("u1").T.copy()
        for field, dtype in zip(fields, _NODE_FIELD_DTYPES)
    )
    return struct.pack(_FIELD_LENGTHS_FORMAT, *map(len, fields)) + pa.compress(
        b"".join(byte_planes), "zstd", asbytes=True
    )


def _deserialize_nodes(payload: bytes) -> np.ndarray:
    widths = [np.dtype(dtype).itemsize for dtype in _NODE_FIELD_DTYPES]
    end_offsets = np.multiply(
        struct.unpack_from(_FIELD_LENGTHS_FORMAT, payload), widths
    ).cumsum()
    decompressed = np.frombuffer(
        pa.decompress(
            payload[struct.calcsize(_FIELD_LENGTHS_FORMAT) :], end_offsets[-1], "zstd"
        ),
        "u1",
    )
    is_split, features, codes, child_deltas, thresholds, values = (
        np.column_stack(byte_planes.reshape(width, -1)).ravel().view(dtype)
        for byte_planes, width, dtype in zip(
            np.split(decompressed, end_offsets), widths, _NODE_FIELD_DTYPES
        )
    )
    nodes = leaves(np.zeros(len(is_split)))
    split_indices = np.flatnonzero(is_split)
    nodes["feature"][split_indices], nodes["cut"][split_indices] = (
        features,
        thresholds.take(codes),
    )
    nodes["child"][split_indices], nodes["value"][np.flatnonzero(~is_split)] = (
        child_deltas.cumsum(),
        values,
    )
    return nodes


def _parse_field_scale(field: str) -> float:
    return float(field.partition("/")[2] or 1)
