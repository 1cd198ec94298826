import random
import re

import numpy as np
import pytest

from tabulab.llm import hamming_search
from tabulab.llm.bits import mask
from tabulab.llm.hamming_search import find_nearest_codes, sign_code
from tabulab.llm.queries import find_embedding_neighbours
from tabulab.runtime import stage
from tests.support import (
    NAN,
    evaluate_expression,
    collect_sorted,
    read_pandas_table,
    table,
)


def brute_force_knn(rows, queries, k):
    rows, neighbours = {row for row in rows if None not in row}, []
    for query_id, query in {row for row in queries if None not in row}:
        candidates = rows - {(query_id, query)}
        ranked = sorted(
            (((query ^ code) % 2**64).bit_count(), key) for key, code in candidates
        )
        neighbours += [
            (query_id, rank, key, distance)
            for rank, (distance, key) in enumerate(ranked[:k], 1)
        ]
    return sorted(neighbours)


def run_search(spark, rows, queries, k, **options):
    def create_df_with_conflicting_columns(data):
        return table(spark, "id long, code long", *data).selectExpr(
            "*", "1 AS cell", "2 AS query"
        )

    return collect_sorted(
        find_nearest_codes(
            *map(create_df_with_conflicting_columns, (rows, queries)), k, **options
        )
    )


def test_search_is_exact_with_duplicates_dense_cluster_and_small_tiles(spark):
    rng = random.Random(0)
    codes = [rng.getrandbits(64) - 2**63 for _ in range(600)]
    codes += [codes[0]] * 300 + [
        codes[1] ^ mask(rng.sample(range(64), 3)) for _ in range(400)
    ]
    rows = list(enumerate(rng.sample(codes, len(codes))))
    queries = [*rows[::4], (-1, 0), (-2, -1)]
    assert run_search(spark, rows, queries, 5, tile_rows=64) == brute_force_knn(
        rows, queries, 5
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, 0), (1, 0), (1, 3), (2, 0), (None, 0), (3, None), (4, -1)]]
)
def test_handles_nulls_duplicates_ties_and_fewer_than_k_rows(spark, rows):
    queries = [*rows, (9, 1)]
    assert run_search(spark, rows, queries, 10) == brute_force_knn(rows, queries, 10)


def test_handles_empty_tiles_and_does_not_reshuffle_index(spark, monkeypatch, capsys):
    monkeypatch.setattr(hamming_search, "stage", lambda df: df.explain() or stage(df))
    rng = random.Random(1)
    rows = [(key, rng.getrandbits(63)) for key in range(100)]
    assert run_search(spark, rows, rows[::5], 2, tile_rows=2) == brute_force_knn(
        rows, rows[::5], 2
    )
    index_subplans = re.findall(
        r"SortMergeJoin \[cell(.*?)InMemoryTableScan",
        capsys.readouterr().out,
        re.DOTALL,
    )
    assert len(index_subplans) > 1 and not any(
        "Exchange" in subplan for subplan in index_subplans
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_embedding_neighbours_handles_empty_and_dirty_input(spark, tmp_path, copies):
    rows = [
        (0, [1.0, None]),
        (1, [1.0, 1.0]),
        (20, None),
        (40, []),
        (None, [1.0]),
    ] * copies
    vectors_df = table(spark, "vec_id long, embedding array<float>", *rows)
    vectors_df.selectExpr("*", "7 AS id", "8 AS code").write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert (
        collect_sorted(find_embedding_neighbours(spark, str(tmp_path)))
        == [(0, 1, 1, 1)][:copies]
    )


def test_empty_query_set_returns_no_rows(spark):
    assert run_search(spark, [(1, 1)], [], 3) == []


def test_sign_codes(spark):
    vectors = [[1.0, -1.0, 0.5], [None, NAN, 0.0, 2.0], [1.0] * 64 + [-2.0], [], None]
    assert evaluate_expression(spark, sign_code("v"), "v array<float>", *vectors) == [
        5,
        8,
        -2,
        None,
        None,
    ]


def test_search_has_full_recall_on_embeddings_dataset(spark, tiny):
    embeddings = read_pandas_table(tiny, "embeddings")
    codes = (
        mask(np.flatnonzero(vector > 0).tolist()) for vector in embeddings.embedding
    )
    rows = list(zip(embeddings.vec_id.tolist(), codes))
    queries = [row for row in rows if row[0] % 20 == 0]
    assert collect_sorted(find_embedding_neighbours(spark, tiny)) == brute_force_knn(
        rows, queries, 10
    )
