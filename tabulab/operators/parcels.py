"""Cogroup packed records with large target rows, avoiding a join that would copy each row per record."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabulab.operators.reshape import stack

_FEWEST_VISITS_PER_TASK = 2**15
_MOST_VISITS_PER_TASK = 2**22
_CHUNK_BYTES = 4 * 2**20


def pack_by_target(
    targets: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct targets (small non-negative integers) and each one's records packed as bytes."""
    counts = np.bincount(targets)
    sorted_records = records.take(
        targets.astype(np.min_scalar_type(len(counts))).argsort(kind="stable")
    )
    offsets = pa.array(
        np.append(0, counts[counts > 0].cumsum()) * records.itemsize, pa.int32()
    )
    buffers = [None, offsets.buffers()[1], pa.py_buffer(sorted_records.tobytes())]
    return np.flatnonzero(counts), pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, buffers
    )


def dealt(df: DataFrame, num_records: float, keys: Sequence[str]) -> DataFrame:
    """Repartition by key, sizing partitions by ``num_records`` because byte size understates the work."""
    parallelism = min(
        num_records / _FEWEST_VISITS_PER_TASK,
        2 * df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.repartition(
        math.ceil(max(parallelism, num_records / _MOST_VISITS_PER_TASK, 1)), *keys
    )


def cogroup_apply(
    payloads_df: DataFrame,
    targets_df: DataFrame,
    keys: Sequence[str],
    num_records: float,
    func: Callable[[dict, bytes], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``func`` with each target row and its payloads' ``visits`` bytes, in chunks of a few megabytes.

    Every payload key must match exactly one target row. Any number of payloads may share a key.
    """
    return cogroup_apply_many(
        payloads_df,
        targets_df,
        keys,
        num_records,
        lambda rows, chunk: func(*rows, chunk),
        schema,
    )


def cogroup_apply_many(
    payloads_df: DataFrame,
    targets_df: DataFrame,
    keys: Sequence[str],
    num_records: float,
    func: Callable[[list[dict], bytes], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Like ``cogroup_apply``, but each key has one or more target rows, passed to ``func`` as a list."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, key_rows in groupby(_rows(batches), itemgetter(*keys)):
            subgroups = (
                rows for _, rows in groupby(key_rows, lambda row: row["visits"] is None)
            )
            target_rows = list(next(subgroups))
            for chunk in _concat_into_chunks(
                row["visits"] for row in next(subgroups, ())
            ):
                yield from func(target_rows, chunk)

    union_df = dealt(
        stack([targets_df, payloads_df.select(*keys, "visits")]), num_records, keys
    )
    return union_df.sortWithinPartitions(*keys, union_df.visits.isNotNull()).mapInArrow(
        process_partition, schema
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        columns = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
        yield from (dict(zip(batch.schema.names, values)) for values in zip(*columns))


def _concat_into_chunks(payloads: Iterable[bytes]) -> Iterator[bytes]:
    chunk = bytearray()
    for payload in payloads:
        chunk += payload
        if len(chunk) >= _CHUNK_BYTES:
            yield chunk
            chunk = bytearray()
    if chunk:
        yield chunk
