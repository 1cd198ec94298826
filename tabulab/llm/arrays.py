"""Vectorized helpers for batches of texts within a task, stored as flat arrays with offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard


class WordArray(NamedTuple):
    """Flattened words of a batch of texts. Text ``i`` maps to ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordArray:
        """Split texts on ASCII whitespace."""
        trimmed = pc.ascii_trim_whitespace(texts)
        # Convert empty strings to null, since Arrow would split them into one empty word.
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        return cls(word_lists.values, word_lists.offsets.to_numpy().astype(np.int64))

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)


class BoundedCache:
    """A memory-bounded cache for a vectorized function of distinct keys."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 48 * 2**20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._keys = self._results = None

    def __call__(self, keys: pa.Array) -> pa.DictionaryArray:
        """Return the result for each key, dictionary-encoded so that equal keys share one entry."""
        encoded = keys.dictionary_encode()
        unique_keys = encoded.dictionary
        if self._keys is None:
            self._keys, self._results = unique_keys, self._compute(unique_keys)
        indices = lookup_indices(self._keys, unique_keys)
        missing_keys = unique_keys.filter(indices < 0)
        indices[indices < 0] = len(self._keys) + np.arange(len(missing_keys))
        self._results = pa.concat_arrays([self._results, self._compute(missing_keys)])
        self._keys = pa.concat_arrays([self._keys, missing_keys])
        results = self._results.take(indices)
        if self._keys.nbytes + self._results.nbytes > self._max_bytes:
            self._keys, self._results = unique_keys, results
        return pa.DictionaryArray.from_arrays(encoded.indices, results, safe=False)


def lookup_indices(keys: pa.Array, queries: pa.Array) -> np.ndarray:
    """Return each query's index in ``keys``, or -1 if absent. Neither array may contain duplicates."""
    # Build the hash table on the queries, which are the smaller side.
    matches = pc.index_in(keys, value_set=queries)
    indices = np.full(len(queries), -1)
    indices[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
    return indices


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Encode values as integers in order of first appearance; return the codes and unique values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def offsets_from_counts(counts: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive segments with the given lengths."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_from_labels(labels: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of equal labels. Labels must be non-negative."""
    return np.append(np.flatnonzero(np.diff(labels, prepend=-1)), len(labels))


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that begin at ``starts[i]`` and have length ``counts[i]``."""
    offsets = offsets_from_counts(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into slices whose sizes sum to at most ``target_size``, excluding each slice's last row."""
    starts = np.flatnonzero(
        np.diff(offsets_from_counts(sizes)[:-1] // target_size, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and value offsets of a string or binary array."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from flat data and offsets, without copying the data."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        arrow_type, len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def make_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def compress_int_arrays(arrays: np.ndarray) -> bytes:
    """Byte-shuffle and compress integer arrays. The first is delta-encoded, so it should be sorted."""
    values = np.array(arrays, "<i8", order="C")
    values[0] = np.diff(values[0], prepend=0)
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).tobytes("F"), 1)


def decompress_int_arrays(data: bytes, num_arrays: int) -> np.ndarray:
    """Decode ``num_arrays`` integer arrays from the output of ``compress_int_arrays``."""
    byte_planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    values = byte_planes.flatten("F").view("<i8").reshape(num_arrays, -1)
    values[0] = values[0].cumsum()
    return values


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from field arrays of equal length."""
    return pa.record_batch(fields).to_struct_array()
