"""Pack documents into training sequences using best-two-fit (Friesen and Langston 1991).

Bin packing depends only on piece lengths, so a single plan for the whole corpus is computed from
the fixed-size length histogram. Spark then ranks the pieces by length, and each piece's rank
determines its sequence and its offset within that sequence.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabulab.functions.names import quoted, unique_column_name
from tabulab.llm.arrays import (
    offsets_from_counts,
    from_byte_buffer,
    make_list_array,
    concat_ranges,
    make_struct_array,
)
from tabulab.llm.pretokens import with_fragment_cache
from tabulab.llm.tasks import apply_text_udf
from tabulab.operators.ordering import with_position
from tabulab.sources.files import create_literal_df, stage_columnar

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECES_TYPE = "array<struct<piece: int, start: long, length: long, ids: binary>>"
_SLOT_SCHEMA = "length long, first long, stop long, first_sequence long, copies long, first_offset long"
_FRAGMENTS_PER_CALL = 256
# Swaps can exhaust the small pieces that later sequences need. Planning takes milliseconds, so each
# of these fractions of the capacity is tried as the minimum length of a swapped-in piece.
_SWAP_THRESHOLDS = (0, 1 / 32, 1 / 16, 1 / 6, 1 / 3)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, a zero-based ``piece`` index, ``start``, ``length`` and ``ids`` (little-endian
    32-bit integers as binary). Only a document's first piece may be shorter than ``capacity``. A null
    or empty text yields one piece containing only ``end_id``. Special token strings are encoded as
    plain text. Rows with a null or duplicate ``doc_id`` are split independently like any other row.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    pieces = apply_text_udf(
        lambda: partial(_pieces, _encoder(tokenizer_json), capacity, end_id),
        _PIECES_TYPE,
    )
    return docs.select("doc_id", F.inline_outer(pieces))


def pack_pieces(
    pieces: DataFrame, capacity: int, order_by: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence based on its ``length``.

    Pieces of equal length are assigned in ``order_by`` order, and duplicate rows each get their own
    slot. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    spark = pieces.sparkSession
    row_id_col = unique_column_name("row", pieces)
    with_row_id = pieces.withColumn(row_id_col, F.monotonically_increasing_id())
    # Stage in a columnar format so the token ids are not read again until the final join.
    staged = stage_columnar(with_row_id)
    length_counts = dict(staged.groupBy("length").count().take(capacity + 1))
    plans = (
        best_two_fit(length_counts, capacity, int(capacity * fraction))
        for fraction in _SWAP_THRESHOLDS
    )
    best_plan = min(plans, key=lambda plan: sum(repeats for _, repeats in plan))
    slots = create_literal_df(
        spark, _generate_slots(best_plan, length_counts), _SLOT_SCHEMA
    )

    sort_keys = staged.select(
        "length",
        F.struct(*map(quoted, order_by)).alias("key"),
        F.col(row_id_col).alias("row"),
    )
    ranked, _ = with_position(sort_keys, sort_keys.columns)
    assignments = (
        ranked.join(F.broadcast(slots), "length")
        .filter("position >= first AND position < stop")
        .selectExpr(
            f"row AS {row_id_col}",
            "first_sequence + (position - first) div copies AS sequence_id",
            "first_offset + (position - first) % copies * length AS offset",
        )
    )
    return (
        staged.drop("sequence_id", "offset")
        .join(assignments, row_id_col)
        .drop(row_id_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the start ``offsets`` of its pieces."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, binary(''), (head, ids) -> concat(head, ids)) AS ids",
            "parts.offset AS offsets",
        )
    )


def best_two_fit(
    length_counts: Mapping[int, int], capacity: int, min_swap_length: int = 0
) -> list[tuple[Counter, int]]:
    """Build a packing plan from a length histogram, as (pattern, repeat count) pairs.

    A pattern counts the piece lengths in one sequence, which is filled greedily with the longest
    pieces that fit. If it has several, the shortest is swapped for the best-fitting pair of unpacked
    pieces of at least ``min_swap_length``, provided that reduces the unused space. The same pattern
    would be chosen again until its pieces run out, so all its repeats are applied in one step.
    """
    if not all(length in range(1, capacity + 1) for length in length_counts):
        raise ValueError(f"Every length must lie between 1 and {capacity}.")
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(length_counts)] = list(length_counts.values())
    plan = []
    while remaining.any():
        pattern = _fill_sequence(remaining.copy(), capacity, min_swap_length)
        repeats = int(
            min(remaining[length] // copies for length, copies in pattern.items())
        )
        remaining[list(pattern)] -= repeats * np.array(list(pattern.values()))
        plan.append((pattern, repeats))
    return plan


def _fill_sequence(
    remaining: np.ndarray, free_space: int, min_swap_length: int
) -> Counter:
    pattern = Counter()
    while len(candidate_lengths := np.flatnonzero(remaining[: free_space + 1])):
        length = int(candidate_lengths[-1])
        pattern[length] = copies = int(min(remaining[length], free_space // length))
        remaining[length] -= copies
        free_space -= copies * length
    shortest = min(pattern)
    if free_space and pattern.total() > 1:
        remaining[:min_swap_length] = 0
        pair = _find_best_fit_pair(remaining, free_space + shortest)
        if sum(pair) > shortest:
            return pattern - Counter([shortest]) + Counter(pair)
    return pattern


def _find_best_fit_pair(remaining: np.ndarray, gap: int) -> tuple[int, ...]:
    """Return the two lengths that best fill ``gap``. Ties go to the most balanced pair to save small pieces."""
    lengths = np.flatnonzero(remaining[:gap])
    shorter = lengths[2 * lengths <= gap][::-1]
    longer = lengths[np.searchsorted(lengths, gap - shorter, side="right") - 1]
    pair_sums = np.where(
        (longer > shorter) | (remaining[shorter] > 1), shorter + longer, 0
    )
    return (
        (int(longer[pair_sums.argmax()]), int(shorter[pair_sums.argmax()]))
        if pair_sums.any()
        else ()
    )


def _generate_slots(
    plan: list[tuple[Counter, int]], length_counts: Mapping[int, int]
) -> Iterator[tuple]:
    """Yield ``_SLOT_SCHEMA`` rows, each assigning the pieces ranked from ``first``, ``copies`` per sequence."""
    lengths = sorted(length_counts)
    next_position = dict(
        zip(
            lengths,
            offsets_from_counts([length_counts[length] for length in lengths]).tolist(),
        )
    )
    sequence_id = 0
    for pattern, repeats in plan:
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            first = next_position[length]
            next_position[length] += copies * repeats
            yield length, first, next_position[length], sequence_id, copies, offset
            offset += copies * length
        sequence_id += repeats


def _encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.ListArray]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> pa.ListArray:
        texts = texts.to_numpy(zero_copy_only=False).tolist()
        ids, token_counts = [], []
        for start in range(0, len(texts), _FRAGMENTS_PER_CALL):
            batch = texts[start : start + _FRAGMENTS_PER_CALL]
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            token_counts += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            ).tolist()
        return make_list_array(
            pa.array(ids, pa.uint32()), offsets_from_counts(token_counts)
        )

    return (
        with_fragment_cache(encode)
        if _uses_plain_byte_level_split(json.loads(tokenizer_json))
        else encode
    )


def _uses_plain_byte_level_split(config: dict) -> bool:
    """Return whether the tokenizer applies the standard byte-level split with no preprocessing."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and all(token["special"] for token in config["added_tokens"])
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )


def _pieces(
    encode: Callable[[pa.Array], pa.ListArray],
    capacity: int,
    end_id: int,
    texts: pa.Array,
) -> pa.Array:
    encoded = encode(texts)
    end_offsets = encoded.offsets.to_numpy()[1:]
    ids = np.insert(
        encoded.values.to_numpy().astype(TOKEN_ID_DTYPE, copy=False),
        end_offsets,
        end_id,
    )
    token_counts = encoded.value_lengths().to_numpy().astype(np.int64) + 1
    piece_counts = -(-token_counts // capacity)
    piece_index = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    stop = (
        np.repeat(token_counts - (piece_counts - 1) * capacity, piece_counts)
        + piece_index * capacity
    )
    length = np.minimum(stop, capacity)
    token_bytes = from_byte_buffer(ids, offsets_from_counts(length), pa.binary())
    pieces = make_struct_array(
        piece=piece_index.astype(np.int32),
        start=stop - length,
        length=length,
        ids=token_bytes,
    )
    return make_list_array(pieces, offsets_from_counts(piece_counts))
