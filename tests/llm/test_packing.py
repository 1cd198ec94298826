import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabulab.llm.packing import (
    TOKEN_ID_DTYPE,
    assemble_sequences,
    best_two_fit,
    tokenize_and_split,
    pack_pieces,
)
from tabulab.llm.pretokens import resolve_tokenizer_path
from tabulab.llm.queries import packed_pieces
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_random_texts, prose
from tests.support import collect_sorted, read_pandas_table, table, to_pandas


def expected_pieces(tokenizer_name, texts, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            TOKEN_ID_DTYPE,
        )
        stops = range(len(ids), 0, -capacity)[::-1]
        for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
            yield doc_id, piece, start, stop - start, ids[start:stop].tobytes()


def reference_packing(lengths, capacity):
    remaining = sorted(lengths, reverse=True)
    while remaining:
        packed = []
        for length in list(remaining):
            if sum(packed) + length <= capacity:
                packed.append(remaining.pop(remaining.index(length)))
        free_space = capacity - sum(packed[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if packed[-1] < sum(pair) <= free_space
        ]
        if pairs and len(packed) > 1:
            pair = max(pairs, key=lambda pair: (sum(pair), pair[1]))
            remaining = sorted(
                (Counter([*remaining, packed.pop()]) - Counter(pair)).elements(),
                reverse=True,
            )
            packed += pair
        yield Counter(packed)


def assert_no_gaps(packed_df, capacity):
    rows = to_pandas(
        packed_df.select("sequence_id", "offset", "length"), "sequence_id", "offset"
    )
    end_offsets = rows.groupby("sequence_id").length.cumsum()
    assert (
        rows.offset + rows.length == end_offsets
    ).all() and end_offsets.max() <= capacity
    return rows


def test_replacing_shortest_piece_with_a_pair_saves_a_sequence():
    # First-fit decreasing alone would need three sequences: 5 + 4, 3 + 3 + 3, and 2.
    assert best_two_fit({5: 1, 4: 1, 3: 3, 2: 1}, 10) == [
        (Counter([5, 3, 2]), 1),
        (Counter([4, 3, 3]), 1),
    ]


@given(st.lists(st.integers(1, 30), max_size=60))
@settings(deadline=None, database=None, max_examples=300)
def test_plan_matches_reference_packing(lengths):
    plan = best_two_fit(Counter(lengths), 30)
    expanded = [pattern for pattern, count in plan for _ in range(count)]
    assert expanded == list(reference_packing(lengths, 30))


def test_plan_stays_small_for_a_trillion_pieces():
    counts = dict(
        enumerate(np.random.default_rng(0).integers(1, 2 * 10**9, 1024).tolist(), 1)
    )
    assert len(best_two_fit(counts, 1024)) < 3 * 1024


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        best_two_fit({length: 1}, 10)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piece_token_ids_match_tokenizer(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(2, 3000),
        prose(0, 5000),
        " a" * 15,
        " a" * 16,
    ]
    pieces_df = tokenize_and_split(
        documents(spark, texts).coalesce(2), resolve_tokenizer_path(name), 16, end_id=2
    )
    assert collect_sorted(pieces_df) == list(expected_pieces(name, texts, 16))


def test_packs_all_rows_with_skewed_lengths_and_duplicates(spark, many_ranges):
    rows = [(None, 0, 3, b"abc", "kept")] * 500
    rows += [(i, 0, i % 10 + 1, b"x" * (i % 10 + 1), "kept") for i in range(500)]
    packed_df = pack_pieces(
        table(
            spark, "doc_id long, piece int, length long, ids binary, row string", *rows
        ),
        10,
    )
    placements = assert_no_gaps(packed_df, 10)
    assert Counter(collect_sorted(packed_df.drop("sequence_id", "offset"))) == Counter(
        rows
    )
    sequences = to_pandas(assemble_sequences(packed_df), "sequence_id")
    assert (
        sequences.ids.map(len).tolist()
        == placements.groupby("sequence_id").length.sum().tolist()
    )
    assert np.concatenate(sequences.offsets).tolist() == placements.offset.tolist()


def test_stored_documents_pack_with_minimal_padding(spark, small):
    packed_df = packed_pieces(spark, small)
    rows = assert_no_gaps(packed_df, 1024)
    assert rows.sequence_id.nunique() < 1.005 * rows.length.sum() / 1024
    expected = expected_pieces(
        "byte_bpe_50k.json", read_pandas_table(small, "documents").text, 1024
    )
    with_checksums = [(*row, zlib.crc32(ids)) for *row, ids in expected]
    assert collect_sorted(packed_df.drop("sequence_id", "offset")) == with_checksums
