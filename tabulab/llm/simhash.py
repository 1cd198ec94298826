"""Near-duplicate detection using SimHash (Charikar 2002) and the pigeonring principle (Qin and Xiao 2018).

Split the fingerprint into ``m`` segments arranged in a ring. If two fingerprints are within Hamming
distance ``d``, there is a starting segment from which every chain of ``l`` segments differs in at
most ``l * d / m`` bits. With ``m = d + 1``, the chain's first segment matches exactly and its second
differs in at most one bit, so one of its halves also matches. Those bits form the bucket key, and
the thresholds for longer chains prune a bucket's candidates before the full distance is computed.

Exact duplicates share a fingerprint and are searched once. Oversized buckets skip pairwise
comparison: their members are linked exactly by enumerating bit flips, at a fixed cost per fingerprint.
"""

from __future__ import annotations

from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tabulab.functions.names import array_literal, unique_column_name
from tabulab.llm.arrays import (
    WordArray,
    offsets_from_counts,
    make_list_array,
    concat_ranges,
    to_byte_buffer,
)
from tabulab.llm.bits import CODE_BITS, bit_flip_masks, mask, split_bit_segments
from tabulab.llm.components import connected_components
from tabulab.llm.tasks import apply_text_udf
from tabulab.runtime import stage

HASH_SEED = 42
MAX_DISTANCE = 4

_BLOCK_BYTES = 2**20


def fingerprint(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Compute SimHash: the bits set in more than half of a text's XXH64 shingle hashes, counting duplicates.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. A text
    with fewer words forms a single shingle, and a text with no words has fingerprint 0.
    """
    return apply_text_udf(
        lambda: partial(_compute_fingerprints, shingle_words),
        "long",
        text,
        _BLOCK_BYTES,
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its component.

    Fingerprints within Hamming distance ``max_distance`` are connected. Null and empty texts are
    linked like any other. Duplicate rows are preserved, and sharing an id does not link rows. A row
    with a null id belongs to its text's component, whose id is null only if all of its ids are null.
    """
    components = _assign_components(
        docs.select("doc_id", "text"), shingle_words, max_distance
    )
    component_ids = stage(
        components.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    return components.join(component_ids, "root").drop("root")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of ``find_near_duplicates``.

    The row with the smallest id is kept, with nulls sorted last and ties broken by text digest.
    Among rows with the same id and text, an arbitrary one is kept.
    """
    digest_col = unique_column_name("digest", docs)
    digest = F.unhex(
        F.md5(
            F.concat_ws(
                " ", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text"
            )
        )
    )
    components = _assign_components(
        docs.select("doc_id", "text", digest.alias("digest")),
        shingle_words,
        max_distance,
    )
    component_window = Window.partitionBy("root").orderBy(
        F.asc_nulls_last("doc_id"), "digest"
    )
    canonical = components.withColumn(
        "place", F.row_number().over(component_window)
    ).filter("place = 1")
    deduplicated = docs.withColumn(digest_col, digest).dropDuplicates([digest_col])
    return deduplicated.join(
        canonical.select(F.col("digest").alias(digest_col)), digest_col, "semi"
    ).drop(digest_col)


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 64
) -> DataFrame:
    """Return enough edges (``a``, ``b``) to connect every pair of fingerprints within ``max_distance``.

    Buckets with more than ``max_bucket_size`` distinct fingerprints are oversized and are linked by
    bit-flip enumeration instead of pairwise comparison.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must lie between 0 and {MAX_DISTANCE}.")
    segments = split_bit_segments(CODE_BITS, max_distance + 1)
    rotations = [segments[start:] + segments[:start] for start in range(len(segments))]
    tables = [
        (rotation, half)
        for rotation in rotations
        for half in split_bit_segments(rotation[1 % len(segments)], 2)
    ]
    key_masks = [mask([*rotation[0], *half]) for rotation, half in tables]
    bucket_keys = F.array(*(F.col("a").bitwiseAND(key_mask) for key_mask in key_masks))
    distinct_fingerprints = stage(
        fingerprints.select(F.col("fingerprint").alias("a")).distinct()
    )
    entries = distinct_fingerprints.select(
        "a", F.posexplode(bucket_keys).alias("table", "key")
    )

    # Spark also applies this limit before the shuffle. Keep one extra member to detect oversized buckets.
    row_number = F.row_number().over(Window.partitionBy("table", "key").orderBy("a"))
    capped_entries = entries.withColumn("place", row_number).filter(
        f"place <= {max_bucket_size + 1}"
    )
    buckets = capped_entries.groupBy("table", "key").agg(
        F.collect_list("a").alias("members")
    )
    buckets = stage(buckets.filter("size(members) > 1"))
    is_oversized = F.size("members") > max_bucket_size

    def is_near_duplicate(b: Column) -> Column:
        diff_bits = F.col("a").bitwiseXOR(b)
        is_candidate = F.col("a") < b
        for length in range(2, len(segments)):
            chain_masks = array_literal(
                [mask(chain(*rotation[:length])) for rotation, _ in tables], "bigint"
            )
            chain_distance = F.bit_count(
                diff_bits.bitwiseAND(chain_masks[F.col("table")])
            )
            is_candidate &= chain_distance <= length * max_distance // len(segments)
        return is_candidate & (F.bit_count(diff_bits) <= max_distance)

    members = buckets.filter(~is_oversized).withColumn("a", F.explode("members"))
    verified_edges = members.select(
        "a", F.explode(F.filter("members", is_near_duplicate)).alias("b")
    )
    oversized_members = (
        entries.join(buckets.filter(is_oversized), ["table", "key"], "semi")
        .select("a")
        .distinct()
    )
    return verified_edges.union(_edges_by_bit_flips(oversized_members, max_distance))


def _edges_by_bit_flips(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints within ``max_distance`` by flipping bits until they meet at a shared midpoint.

    Such a midpoint exists if and only if they are within that distance. All fingerprints that reach
    a midpoint are linked to one representative, which avoids generating all pairs.
    """
    flip_masks = array_literal(
        bit_flip_masks(CODE_BITS, range(-(-max_distance // 2) + 1)), "bigint"
    )
    probes = fingerprints.select("a", F.explode(flip_masks).alias("flip"))
    candidate_representative = F.when(
        F.bit_count("flip") <= max_distance // 2, F.col("a")
    )
    midpoint_window = Window.partitionBy(F.col("a").bitwiseXOR(F.col("flip")))
    return probes.select(
        "a", F.min(candidate_representative).over(midpoint_window).alias("b")
    ).filter("a != b")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Replace ``text`` with its ``fingerprint`` and add the ``root`` of its connected component.

    Both sides of the join are staged so adaptive query execution can split partitions skewed by
    a large group of exact duplicates.
    """
    fingerprinted = stage(
        docs.withColumn("fingerprint", fingerprint("text", shingle_words)).drop("text")
    )
    roots = connected_components(
        find_near_duplicate_edges(fingerprinted, max_distance)
    ).toDF("fingerprint", "root")
    joined = fingerprinted.join(roots, "fingerprint", "left")
    return stage(
        joined.select(
            *fingerprinted.columns, F.coalesce("root", "fingerprint").alias("root")
        )
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = WordArray.of(pc.ascii_lower(texts))
    all_words = make_list_array(words.values.cast(pa.binary()), words.bounds[[0, -1]])
    joined = pc.binary_join(all_words, b" ")[0].as_py()
    word_starts = to_byte_buffer(words.values)[1] + np.arange(len(words.values) + 1)

    width = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(width > 0, words.counts - width + 1, 0)
    first_word = concat_ranges(words.bounds[:-1], n_shingles)
    spans = zip(
        word_starts[first_word].tolist(),
        (word_starts[first_word + np.repeat(width, n_shingles)] - 1).tolist(),
    )
    hashes = np.array(
        [xxh64_intdigest(joined[start:end], HASH_SEED) for start, end in spans], "<u8"
    )

    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, len(CODE_BITS))
    bit_counts = np.array(
        [
            bits[start:end].sum(0, np.int32)
            for start, end in pairwise(offsets_from_counts(n_shingles))
        ]
    )
    return pa.array(np.packbits(bit_counts > n_shingles[:, None] // 2).view("<i8"))
