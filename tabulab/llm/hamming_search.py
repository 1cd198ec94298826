"""Exact nearest-neighbour search over binary codes by multi-index hashing (Norouzi et al. 2014).

Each code is split into ``m`` segments and indexed by each one. Searching all segments up to radius
``r`` finds every code at a distance below ``m * (r + 1)``. The radius increases by one per
iteration, and a query is complete once its k-th verified distance is below that bound.

The index is partitioned into cells by segment and segment prefix. A query is routed only to cells
within its radius, where it probes the remaining bits. Cells with many entries or queries are salted
into tiles of bounded size to limit skew. Each query's current k-th distance is used to prune
matches. The index is shuffled once and cached on the executors; only the queries are reshuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulab.functions.names import array_literal, as_column
from tabulab.llm.arrays import offsets_from_counts, segment_ids, concat_ranges
from tabulab.llm.bits import CODE_BITS, bit_flip_masks, mask, split_bit_segments
from tabulab.runtime import target_partition_count, cached, stage

# Caps the index at 4 * 2 ** 16 cells, so the per-cell tile counts are small enough to broadcast.
_MAX_PREFIX_BITS = 16
_MAX_SEGMENTS = 16
_QUERY_BATCH_SIZE = 64
_ENTRIES_PER_TASK = 2**22
_MATCH_SCHEMA = "query long, distance int, id long"


def sign_code(vector: Column | str) -> Column:
    """Encode a vector as 64 bits: bit ``i`` is set if components ``i``, ``i + 64``, ... sum above 0.

    Null and NaN components are treated as 0. A null or empty vector yields a null code.
    """

    @F.arrow_udf("long")
    def encode(vectors: pa.Array) -> pa.Array:
        sizes = vectors.value_lengths().fill_null(0).to_numpy()
        values = np.nan_to_num(vectors.flatten().to_numpy(zero_copy_only=False))
        bit_indices = segment_ids(sizes) * len(CODE_BITS) + concat_ranges(
            np.zeros_like(sizes), sizes
        ) % len(CODE_BITS)
        sums = np.bincount(bit_indices, values, len(vectors) * len(CODE_BITS))
        return pa.array(
            np.packbits(sums > 0, bitorder="little").view("<i8"), mask=sizes == 0
        )

    return encode(as_column(vector))


def find_nearest_codes(
    rows: DataFrame, queries: DataFrame, k: int = 10, tile_rows: int = 2**14
) -> DataFrame:
    """Find each query's ``k`` nearest rows by Hamming distance. Both inputs need ``id`` and a 64-bit ``code``.

    Returns ``query_id``, a 1-based ``rank``, ``neighbour_id`` and ``distance``. Ties are broken by
    ascending id. Self-matches (same id and code) are excluded. Rows and queries with a null id or
    code are dropped, and both inputs are deduplicated. If there are fewer than ``k`` rows, all are
    returned.
    """
    # Among rows that share a code, only the k + 1 smallest ids can appear in a result.
    rank_in_code = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    entries = stage(
        _clean_codes(rows)
        .withColumn("place", rank_in_code)
        .filter(f"place <= {k + 1}")
        .drop("place")
    )
    valid_queries = stage(_clean_codes(queries))
    nearest = _search(
        entries,
        valid_queries.select(F.col("code").alias("query")).distinct(),
        k + 1,
        tile_rows,
    )
    exclude_self_expr = "filter(best, row -> row.id != query_id OR row.distance > 0)"
    return (
        valid_queries.toDF("query_id", "query")
        .join(nearest, "query")
        .selectExpr(
            "query_id",
            f"posexplode(slice({exclude_self_expr}, 1, {k})) AS (place, row)",
        )
        .selectExpr(
            "query_id", "place + 1 AS rank", "row.id AS neighbour_id", "row.distance"
        )
    )


@dataclass(frozen=True)
class _IndexLayout:
    """The bit range of each segment, and the number of leading bits that determine its cell."""

    parts: list[range]
    prefix_bits: int

    @classmethod
    def for_rows(cls, rows: int, tile_rows: int) -> _IndexLayout:
        """Choose a layout with about ``rows`` possible values per segment and about one tile per cell."""
        num_segments = min(
            math.ceil(len(CODE_BITS) / math.log2(rows + 2)), _MAX_SEGMENTS
        )
        prefix_bits = min(
            (rows // tile_rows).bit_length(),
            _MAX_PREFIX_BITS,
            len(CODE_BITS) // num_segments,
        )
        return cls(split_bit_segments(CODE_BITS, num_segments), prefix_bits)

    def with_cells(self, df: DataFrame, code_col: str, radius: int) -> DataFrame:
        """Explode each row into one row per ``cell`` whose prefix is within ``radius`` of the code's."""
        cells_per_segment = 2**self.prefix_bits
        base_cells = (
            F.shiftright(code_col, segment.stop - self.prefix_bits).bitwiseAND(
                cells_per_segment - 1
            )
            + i * cells_per_segment
            for i, segment in enumerate(self.parts)
        )
        flip_masks = array_literal(
            bit_flip_masks(range(self.prefix_bits), range(radius + 1)), "bigint"
        )
        exploded = df.withColumn("own", F.explode(F.array(*base_cells))).withColumn(
            "move", F.explode(flip_masks)
        )
        return exploded.select(*df.columns, F.expr("own ^ move AS cell"))


def _clean_codes(df: DataFrame) -> DataFrame:
    return df.selectExpr("bigint(id) AS id", "bigint(code) AS code").dropna().distinct()


def _search(
    entries: DataFrame, queries: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Return each distinct ``query`` code with ``best``, a sorted array of its top-k (distance, id) pairs."""
    num_entries = entries.count()
    layout = _IndexLayout.for_rows(num_entries, tile_rows)
    index = _assign_tiles(layout.with_cells(entries, "code", 0), tile_rows)
    num_partitions = max(
        target_partition_count(entries.sparkSession),
        num_entries * len(layout.parts) // _ENTRIES_PER_TASK,
    )
    pending = stage(queries).withColumn(
        "best", F.array().cast("array<struct<distance: int, id: long>>")
    )
    max_distance = F.coalesce(
        F.get("best", k - 1)["distance"], F.lit(len(CODE_BITS))
    ).alias("reach")
    completed = []
    all_pages = F.expr("explode(sequence(0, last))")
    with cached(
        _collect_tiles(index.repartition(num_partitions, "cell", "page"), "entries")
    ) as index_tiles:
        last_pages = F.broadcast(
            stage(index_tiles.groupBy("cell").agg(F.max("page").alias("last")))
        )
        for radius in count():
            cell_queries = _assign_tiles(
                layout.with_cells(
                    pending.select("query", max_distance), "query", radius
                ),
                tile_rows,
            )
            query_tiles = (
                _collect_tiles(cell_queries, "visits")
                .join(last_pages, "cell")
                .withColumn("page", all_pages)
            )
            tile_pairs = index_tiles.hint("merge").join(
                query_tiles.repartition(num_partitions, "cell", "page"),
                ["cell", "page"],
            )
            matches = tile_pairs.mapInArrow(
                partial(_probe_tiles, layout, radius, k), _MATCH_SCHEMA
            )
            merged = stage(
                _best(pending.select("query", F.inline_outer("best")).union(matches), k)
            )
            within_bound_expr = f"forall(best, row -> row.distance < {len(layout.parts) * (radius + 1)})"
            is_done = F.expr(
                f"size(best) = {min(k, num_entries)} AND {within_bound_expr}"
            )
            completed.append(merged.filter(is_done))
            pending = merged.filter(~is_done)
            if pending.isEmpty():
                return reduce(DataFrame.union, completed)


def _assign_tiles(df: DataFrame, tile_rows: int) -> DataFrame:
    """Add a hash-based ``page`` salt that splits each cell into tiles of about ``tile_rows`` rows or fewer."""
    tile_counts = df.groupBy("cell").agg(
        F.ceil(F.count("*") / tile_rows).alias("pages")
    )
    salted = df.join(F.broadcast(tile_counts), "cell").withColumn(
        "page", F.pmod(F.xxhash64(*df.columns), "pages")
    )
    return salted.drop("pages")


def _collect_tiles(tiled: DataFrame, name: str) -> DataFrame:
    row = F.struct(
        *(column for column in tiled.columns if column not in ("cell", "page"))
    )
    return tiled.groupBy("cell", "page").agg(F.collect_list(row).alias(name))


def _best(matches: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query").orderBy(F.asc_nulls_last("distance"), "id")
    top_k = matches.withColumn("place", F.row_number().over(window)).filter(
        f"place <= {k}"
    )
    neighbour = F.when(F.col("id").isNotNull(), F.struct("distance", "id"))
    return top_k.groupBy("query").agg(
        F.sort_array(F.collect_list(neighbour)).alias("best")
    )


def _probe_tiles(
    layout: _IndexLayout, radius: int, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for cell, *tile_pair in zip(
            batch["cell"].to_pylist(), batch["entries"], batch["visits"]
        ):
            entries, queries = (
                pa.Table.from_struct_array(tile.values) for tile in tile_pair
            )
            yield from _probe_tile(
                layout, radius, k, cell, entries, queries
            ).to_batches()


def _probe_tile(
    layout: _IndexLayout,
    radius: int,
    k: int,
    cell: int,
    entries: pa.Table,
    visits: pa.Table,
) -> pa.Table:
    """Return the top ``k`` per query in ``visits`` among entries whose segment differs in exactly ``radius`` bits."""
    segment_index, prefix = divmod(cell, 2**layout.prefix_bits)
    segment = layout.parts[segment_index]
    suffix_bits = range(len(segment) - layout.prefix_bits)
    codes = entries["code"].to_numpy()
    ids = entries["id"].to_numpy()
    queries = visits["query"].to_numpy()

    def extract_suffixes(values: np.ndarray) -> np.ndarray:
        return values >> segment.start & mask(suffix_bits)

    suffix_order = np.argsort(extract_suffixes(codes))
    bucket_sizes = np.bincount(extract_suffixes(codes), minlength=2 ** len(suffix_bits))
    bucket_offsets = offsets_from_counts(bucket_sizes)
    prefix_distances = _popcount(
        (queries >> segment.start + len(suffix_bits) ^ prefix)
        & 2**layout.prefix_bits - 1
    )
    matches = []
    for prefix_distance in np.unique(prefix_distances).tolist():
        flip_masks = np.array(
            bit_flip_masks(suffix_bits, [radius - prefix_distance]), np.int64
        )
        for batch in visits.filter(prefix_distances == prefix_distance).to_batches(
            _QUERY_BATCH_SIZE
        ):
            query_codes = batch["query"].to_numpy()
            max_distances = batch["reach"].to_numpy()
            probes = extract_suffixes(query_codes)[:, None] ^ flip_masks
            hits = suffix_order[
                concat_ranges(
                    bucket_offsets[probes].ravel(), bucket_sizes[probes].ravel()
                )
            ]
            query_idx = segment_ids(bucket_sizes[probes].sum(axis=1))
            diff_bits = query_codes[query_idx] ^ codes[hits]
            in_range = np.flatnonzero(_popcount(diff_bits) <= max_distances[query_idx])
            new_idx = in_range[
                _is_first_match(layout, segment_index, radius, diff_bits[in_range])
            ]
            query_idx, distance, hit_ids = _top_k_per_query(
                query_idx[new_idx], _popcount(diff_bits[new_idx]), ids[hits[new_idx]], k
            )
            matches.append(
                pa.table(
                    {
                        "query": query_codes[query_idx],
                        "distance": distance,
                        "id": hit_ids,
                    }
                )
            )
    return pa.concat_tables(matches).combine_chunks()


def _is_first_match(
    layout: _IndexLayout, segment_index: int, radius: int, diff_bits: np.ndarray
) -> np.ndarray:
    """Flag pairs not matched at a smaller radius or by an earlier segment, so that each is emitted once."""
    is_first = np.ones(len(diff_bits), bool)
    for i, segment in enumerate(layout.parts):
        is_first &= _popcount(diff_bits & mask(segment)) >= radius + (i < segment_index)
    return is_first


def _top_k_per_query(
    query_idx: np.ndarray, distance: np.ndarray, ids: np.ndarray, k: int
) -> list[np.ndarray]:
    """Select each query's top ``k`` by distance and id, using a histogram cutoff to avoid a full sort."""
    num_bins = len(CODE_BITS) + 1
    histogram = np.bincount(
        query_idx * num_bins + distance, minlength=_QUERY_BATCH_SIZE * num_bins
    )
    cutoffs = (histogram.reshape(-1, num_bins).cumsum(axis=1) < k).sum(axis=1)
    candidates = np.flatnonzero(distance <= cutoffs[query_idx])
    candidates = candidates[
        np.lexsort((ids[candidates], distance[candidates], query_idx[candidates]))
    ]
    top_k = candidates[
        np.arange(len(candidates))
        - np.searchsorted(query_idx[candidates], query_idx[candidates])
        < k
    ]
    return [query_idx[top_k], distance[top_k].astype(np.int32), ids[top_k]]


def _popcount(codes: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes.view(np.uint64))
