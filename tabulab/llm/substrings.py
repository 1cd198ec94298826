"""Substring deduplication (Lee et al. 2022): remove passages found in earlier documents via Rabin-Karp hashes.

Every window of consecutive words gets two rolling 64-bit hashes. One selects a bucket and the other
is compared within it. The bucket count grows with the corpus, so a window's false-positive probability
stays below 1e-12 at any size. Windows are shuffled in packed messages, at about 10 bytes per window.

Each block of texts is first deduplicated locally and emits only the earliest document of each window
for comparison. When there are so many buckets that a block would have only a few windows for each,
they are arranged in a square grid. A block then sends one message per grid row, to a bucket that
deduplicates its input and forwards the rest within that row. This keeps messages large and limits
skew: a passage shared by a third of the corpus is deduplicated twice before it reaches its bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tabulab.functions.names import unique_column_name
from tabulab.llm.arrays import (
    WordArray,
    offsets_from_counts,
    from_byte_buffer,
    make_list_array,
    factorize,
    segment_ids,
    concat_ranges,
    to_byte_buffer,
    slices_by_size,
    make_struct_array,
)
from tabulab.llm.tasks import (
    BLOCK_BYTES,
    iter_text_blocks,
    apply_text_udf,
    sanitize_text,
    expand_struct,
)
from tabulab.operators.joins import lookup_join
from tabulab.runtime import stage

# The bases are odd so that they are invertible modulo 2 ** 64.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
# Rows with the same id share one list of repeated hashes. An id with more rows gets one list per text.
_ROWS_PER_LIST = 8
# Approximate limit on the text per join task, which holds its documents' hash lists in memory.
_JOIN_BYTES = 64 * 2**20
# ``onward`` holds the destination of each window that still has to be forwarded within its grid row.
_MESSAGE_SCHEMA = (
    "bucket int, settled boolean, hashes binary, documents binary, onward binary"
)
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, stop: long>>"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    bucket_bytes: int = 4 * 2**20,
    max_fan_out: int = 2**15,
) -> DataFrame:
    """Remove from each ``text`` the words of every window that also occurs under a smaller ``doc_id``.

    Adds ``n_words`` (the input word count), ``n_removed``, and ``removed``: the maximal intervals of
    word indices, zero-based and excluding ``stop``. Windows are matched on the input, without
    normalizing words. An interval is removed with its trailing whitespace and everything else is
    preserved; a null text becomes empty. Repeats within a text, or among rows with the same id, are
    kept, and any number of rows may share an id. Rows with a null id are excluded from matching.

    Uses one bucket per ``bucket_bytes`` of text. With more than ``max_fan_out`` buckets, windows are
    shuffled in two stages. Neither setting changes the result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    # Null ids never match, but would all be shuffled to one task.
    with_id, annotated = docs.filter("doc_id IS NOT NULL"), docs.filter(
        "doc_id IS NULL"
    )
    id_stats = with_id.groupBy("doc_id").agg(
        F.expr("count(*) AS n"), F.expr("sum(octet_length(text)) AS size")
    )
    max_rows_per_id, total_bytes = (
        id_stats.agg(F.max("n"), F.sum("size")).fillna(0).first()
    )
    repeats = _find_repeated_windows(
        with_id, window, math.ceil(total_bytes / bucket_bytes), max_fan_out
    )

    hashes_col = unique_column_name("hashes", docs)
    if max_rows_per_id > _ROWS_PER_LIST:
        skewed_ids = stage(
            id_stats.filter(F.col("n") > _ROWS_PER_LIST).select("doc_id")
        )
        skewed_docs, skewed_repeats = (
            lookup_join(df, skewed_ids, ["doc_id"], "semi") for df in (with_id, repeats)
        )
        with_id, repeats = (
            lookup_join(df, skewed_ids, ["doc_id"], "anti") for df in (with_id, repeats)
        )
        skewed_annotated = _attach_matching_repeats(
            skewed_docs, skewed_repeats, window, hashes_col
        )
        annotated = annotated.unionByName(skewed_annotated, allowMissingColumns=True)
    num_partitions = max(
        math.ceil(total_bytes / _JOIN_BYTES), _get_shuffle_partitions(docs)
    )
    with_id, repeats = (
        df.repartition(num_partitions, F.col("doc_id").cast("long"))
        for df in (with_id, repeats)
    )
    hash_lists = (
        repeats.groupBy("doc_id")
        .agg(F.collect_list("hash").alias(hashes_col))
        .hint("shuffle_hash")
    )
    annotated = annotated.unionByName(
        with_id.join(hash_lists, "doc_id", "left"), allowMissingColumns=True
    )

    @F.arrow_udf(_RESULT_SCHEMA)
    def remove_repeats(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, repeated_hashes in batches:
            for rows in slices_by_size(pc.binary_length(texts).to_numpy(), BLOCK_BYTES):
                yield _remove_repeated_windows(
                    texts[rows], repeated_hashes[rows], window
                )

    return expand_struct(
        annotated, remove_repeats(sanitize_text(), hashes_col), _RESULT_SCHEMA
    ).drop(hashes_col)


def window_hashes(words: WordArray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return both hashes of every window as a two-row array, and the number of windows per text.

    A window's hash is a polynomial of its word hashes. It is computed as the difference of two prefix
    sums, rescaled by the inverse of the power of the base at which the window starts.
    """
    codes, distinct = factorize(words.values)
    digests = b"".join(
        map(xxh3_128_digest, distinct.cast(pa.binary()).to_numpy(zero_copy_only=False))
    )
    counts = np.maximum(words.counts - window + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    hashes = np.empty((2, len(starts)), np.uint64)
    for hash_row, base, word_hashes in zip(
        hashes, _HASH_BASES, np.frombuffer(digests, "<u8").reshape(-1, 2).T
    ):
        prefix_sums = np.zeros(len(codes) + window, np.uint64)
        np.cumsum(
            word_hashes[codes] * _powers(base, len(codes)),
            out=prefix_sums[1 : len(codes) + 1],
        )
        differences = prefix_sums[window:] - prefix_sums[:-window]
        hash_row[:] = (differences * _powers(pow(base, -1, 2**64), len(codes)))[starts]
    return hashes.view(np.int64), counts


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _get_shuffle_partitions(docs: DataFrame) -> int:
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _find_repeated_windows(
    docs: DataFrame, window: int, num_buckets: int, max_fan_out: int
) -> DataFrame:
    """Return the ``doc_id`` and ``hash`` of every window that also occurs in a document with a smaller id."""
    num_partitions = _get_shuffle_partitions(docs)
    width = math.isqrt(num_buckets) if num_buckets > max_fan_out else 1
    # Round the bucket count up so that every partition gets the same number of buckets.
    grid_rows = math.ceil(
        num_partitions * max(math.ceil(num_buckets / num_partitions), 1) / width
    )

    def group_by_bucket(parcels: DataFrame) -> GroupedData:
        # Hash partitioning on the bucket id would give some tasks twice their share.
        return parcels.repartitionById(num_partitions, "bucket").groupBy("bucket")

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    messages = texts.mapInArrow(
        partial(_emit_window_hashes, window, grid_rows, width), _MESSAGE_SCHEMA
    )
    if width > 1:
        messages = group_by_bucket(messages).applyInArrow(
            lambda parcels: _forward_first_occurrences(width, parcels), _MESSAGE_SCHEMA
        )
    return group_by_bucket(messages).applyInArrow(
        _find_bucket_repeats, "doc_id long, hash long"
    )


def _attach_matching_repeats(
    docs: DataFrame, repeats: DataFrame, window: int, output_col: str
) -> DataFrame:
    """Add a column listing only those ``repeats`` of a row's id that occur in the row's own text."""

    def compute_hash_lists(texts: pa.Array) -> pa.Array:
        (hashes, _), counts = window_hashes(WordArray.of(texts), window)
        return make_list_array(hashes, offsets_from_counts(counts))

    join_key = unique_column_name("digest", docs)
    digest = F.sha2(
        F.concat_ws(" ", F.col("doc_id").cast("string"), sanitize_text()), 256
    )
    keyed = docs.withColumn(join_key, F.unhex(digest))
    exploded_hash = F.explode_outer(
        F.array_distinct(apply_text_udf(lambda: compute_hash_lists, "array<long>"))
    )
    windows = keyed.dropDuplicates([join_key]).select(
        join_key, F.col("doc_id").cast("long"), exploded_hash.alias("hash")
    )
    matched = lookup_join(
        windows, stage(repeats.distinct()), ["doc_id", "hash"], "semi"
    )
    hash_lists = stage(
        matched.groupBy(join_key).agg(F.collect_list("hash").alias(output_col))
    )
    return lookup_join(keyed, hash_lists, [join_key]).drop(join_key)


def _mark_first_and_repeats(
    hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one window per hash under its smallest document id, and all windows under larger ids."""
    codes, distinct = factorize(hashes)
    min_doc_ids = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    is_repeat = doc_ids > min_doc_ids[codes]
    candidates = np.flatnonzero(~is_repeat)
    first_indices = np.empty(len(distinct), np.int64)
    first_indices[codes[candidates]] = candidates
    is_first = np.zeros(len(codes), bool)
    is_first[first_indices] = True
    return is_first, is_repeat


def _emit_window_hashes(
    window: int, lines: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        ids, texts = block.sort_by("doc_id").columns
        (hashes, routing_hashes), counts = window_hashes(WordArray.of(texts), window)
        doc_ids = np.repeat(ids.to_numpy(), counts)
        is_first, is_repeat = _mark_first_and_repeats(hashes, doc_ids)
        base_bucket = (
            xxh3_64_intdigest(ids.to_numpy().tobytes()) + int(routing_hashes.sum())
        ) % (lines * width)
        grid_row = (routing_hashes[is_first] >> 16) % lines
        forward_keys = routing_hashes[is_first].astype(np.uint16) if width > 1 else None
        yield _encode_messages(
            grid_row * width + base_bucket % width,
            False,
            hashes[is_first],
            doc_ids[is_first],
            forward_keys,
        )
        # Known repeats only pass through the buckets, so their rows are distributed round-robin.
        round_robin_buckets = (base_bucket + segment_ids(counts)[is_repeat]) % (
            lines * width
        )
        yield _encode_messages(
            round_robin_buckets, True, hashes[is_repeat], doc_ids[is_repeat]
        )


def _forward_first_occurrences(width: int, parcels: pa.Table) -> pa.Table:
    """Forward each window's first occurrence to its bucket in this grid row; known repeats stay here."""
    bucket = parcels["bucket"][0].as_py()
    pending = parcels.filter(pc.invert(parcels["settled"]))
    if not len(pending):
        return parcels
    hashes, doc_ids, _ = _decode_messages(pending)
    forward_keys = (
        to_byte_buffer(pending["onward"].combine_chunks())[0]
        .view(np.uint16)
        .astype(np.int64)
    )
    order = doc_ids.argsort(kind="stable")
    hashes = hashes[order]
    doc_ids = doc_ids[order]
    forward_keys = forward_keys[order]
    is_first, is_repeat = _mark_first_and_repeats(hashes, doc_ids)
    forwarded = _encode_messages(
        bucket - bucket % width + forward_keys[is_first] % width,
        False,
        hashes[is_first],
        doc_ids[is_first],
    )
    new_repeats = _encode_messages(
        np.full(is_repeat.sum(), bucket), True, hashes[is_repeat], doc_ids[is_repeat]
    )
    known_repeats = parcels.filter(parcels["settled"]).cast(forwarded.schema)
    return pa.Table.from_batches([forwarded, new_repeats, *known_repeats.to_batches()])


def _find_bucket_repeats(parcels: pa.Table) -> pa.Table:
    hashes, doc_ids, is_known_repeat = _decode_messages(parcels)
    is_repeat = is_known_repeat | _mark_first_and_repeats(hashes, doc_ids)[1]
    return pa.table({"doc_id": doc_ids[is_repeat], "hash": hashes[is_repeat]})


def _encode_messages(
    buckets: np.ndarray,
    is_known_repeat: bool,
    hashes: np.ndarray,
    doc_ids: np.ndarray,
    forward_keys: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Encode one row per bucket. Ascending ids are delta-encoded and split into byte planes to compress well."""
    order = pc.sort_indices(buckets).to_numpy().view(np.int64)
    buckets, doc_ids = buckets[order], doc_ids[order]
    offsets = np.append(np.flatnonzero(np.diff(buckets, prepend=-1)), len(buckets))
    deltas = np.diff(doc_ids, prepend=0)
    deltas[offsets[:-1]] = doc_ids[offsets[:-1]]
    delta_bytes = deltas.view(np.uint8).reshape(-1, 8)
    binary = pa.binary()
    planes = [
        delta_bytes[start:end].tobytes("F") for start, end in zip(offsets, offsets[1:])
    ]
    packed_keys = (
        pa.nulls(len(planes), binary)
        if forward_keys is None
        else from_byte_buffer(forward_keys[order], offsets, binary)
    )
    return pa.record_batch(
        {
            "bucket": buckets[offsets[:-1]].astype(np.int32),
            "settled": np.full(len(planes), is_known_repeat),
            "hashes": from_byte_buffer(hashes[order], offsets, binary),
            "documents": pa.array(planes, binary),
            "onward": packed_keys,
        }
    )


def _decode_messages(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's hash, its document id, and whether it is a known repeat."""
    data, offsets = to_byte_buffer(parcels["hashes"].combine_chunks())
    hashes = data.view(np.int64)
    doc_ids = np.concatenate(list(map(_unpacked, parcels["documents"].to_numpy())))
    return (
        hashes,
        doc_ids,
        np.repeat(parcels["settled"].to_numpy(), np.diff(offsets) // hashes.itemsize),
    )


def _unpacked(planes: bytes) -> np.ndarray:
    return (
        np.frombuffer(planes, np.uint8)
        .reshape(8, -1)
        .ravel("F")
        .view(np.int64)
        .cumsum()
    )


def _remove_repeated_windows(
    texts: pa.Array, repeated_hashes: pa.ListArray, window: int
) -> pa.Array:
    has_repeats = repeated_hashes.is_valid()
    (hashes, _), counts = window_hashes(WordArray.of(texts.filter(has_repeats)), window)
    spans = [[]] * len(texts)
    n_removed = np.zeros(len(texts), np.int64)
    cleaned_texts = []
    for row, row_hashes in zip(
        np.flatnonzero(has_repeats), np.split(hashes, offsets_from_counts(counts)[1:])
    ):
        intervals = _merge_windows(
            np.flatnonzero(pc.is_in(row_hashes, repeated_hashes[row].values)), window
        )
        spans[row], n_removed[row] = (
            list(map(tuple, intervals.tolist())),
            np.diff(intervals).sum(),
        )
        cleaned_texts.append(_remove_word_intervals(texts[row].as_buffer(), intervals))
    return make_struct_array(
        text=pc.replace_with_mask(
            texts, has_repeats, pa.array(cleaned_texts, texts.type)
        ),
        n_words=WordArray.of(texts).counts,
        n_removed=n_removed,
        removed=pa.array(spans, _SPANS_TYPE),
    )


def _merge_windows(starts: np.ndarray, window: int) -> np.ndarray:
    """Merge overlapping or adjacent windows, returning one (start, stop) row per interval."""
    is_gap = np.diff(starts) > window
    first = np.append(starts[:1], starts[1:][is_gap])
    last = np.append(starts[:-1][is_gap], starts[-1:])
    return np.column_stack([first, last + window])


def _remove_word_intervals(text: pa.Buffer, intervals: np.ndarray) -> bytes:
    data = np.frombuffer(text, np.uint8)
    is_space = np.append(
        True, (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
    )
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(data))
    return b"".join(np.split(data, word_starts[intervals.ravel()])[::2])
