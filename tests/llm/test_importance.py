import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from tabulab.llm import importance
from tabulab.llm.importance import ImportanceWeights, find_nth_row, resample
from tabulab.llm.queries import importance_draw
from tabulab.operators.ordering import with_position
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_random_texts, prose
from tests.support import read_pandas_table, table

RESULT_COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def brute_force_selection(
    rows, targets, num_buckets, max_words, percent, min_words, seed
):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text):
        tokens = tokenize(text)
        ngrams = (
            tokens[i : i + n]
            for n in range(1, max_words + 1)
            for i in range(len(tokens) - n + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % num_buckets for ngram in ngrams]

    raw_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    raw_total = raw_counts.total() + num_buckets
    target_total = target_counts.total() + num_buckets
    ratios = {
        bucket: (target_counts[bucket] + 1) * raw_total / ((n + 1) * target_total)
        for bucket, n in raw_counts.items()
    }
    log_ratios = {
        bucket: math.floor(1000 * math.log(ratio)) for bucket, ratio in ratios.items()
    }
    results, candidates = [], []
    for doc_id, text in rows:
        h = int(
            hashlib.sha256(
                f"{seed}:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        weight = sum(map(log_ratios.get, hash_ngrams(text)))
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        results.append([doc_id, len(hash_ngrams(text)), weight, score, None])
        candidates += results[-1:] * (len(tokenize(text)) >= min_words)
    candidates.sort(key=lambda row: (-row[3], math.inf if row[0] is None else row[0]))
    for rank, row in enumerate(candidates[: percent * len(candidates) // 100], 1):
        row[4] = rank
    return Counter(map(tuple, results))


@pytest.mark.parametrize(
    ("max_words", "percent", "min_words"), [(1, 40, 3), (3, 100, 0), (2, 0, 1)]
)
def test_resample_matches_full_sort_on_edge_cases(
    spark, many_ranges, max_words, percent, min_words
):
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *generate_random_texts(1, 200), prose(2, 30_000)])
    )
    rows += [(7, prose(3, 9))] * 120 + [(None, prose(3, 9))] * 2
    targets = [prose(4, 300), None, *generate_random_texts(5, 20)]
    docs_df = table(spark, "doc_id long, text string", *rows).repartition(4)
    docs_df = docs_df.selectExpr(
        "*", "1 AS row", "2 AS key", "3 AS position", "4 AS rank", "5 AS `a.b`"
    )
    weights = ImportanceWeights.fit(docs_df, documents(spark, targets), 97, max_words)
    sampled_df = resample(weights.transform(docs_df), percent, min_words, seed=5)
    expected = brute_force_selection(
        rows, targets, 97, max_words, percent, min_words, 5
    )
    assert Counter(sampled_df.select(RESULT_COLUMNS).collect()) == expected
    assert sampled_df.select(
        "row", "key", "position", "`a.b`"
    ).distinct().collect() == [(1, 2, 3, 5)]


def test_resample_breaks_ties_by_smallest_doc_id(spark):
    rows = [(doc_id, 20, 0) for doc_id in (None, 5, -3, 9, 1)]
    noise_df = resample(
        table(spark, "doc_id long, n_words long, weight long", *rows), percent=0
    )
    sampled_df = resample(
        noise_df.selectExpr("doc_id", "n_words", "-score AS weight"), percent=80
    )
    assert {row.doc_id: row["rank"] for row in sampled_df.collect()} == {
        -3: 1,
        1: 2,
        5: 3,
        9: 4,
        None: None,
    }


@pytest.mark.parametrize(("accuracy", "most_sorted"), [(10_000, 20), (3, 20_000)])
def test_find_nth_row_sorts_only_a_range_bounded_by_sketch_accuracy(
    spark, monkeypatch, accuracy, most_sorted
):
    sorted_counts = []

    def with_position_spy(*args):
        numbered_df, row_count = with_position(*args)
        sorted_counts.append(row_count)
        return numbered_df, row_count

    monkeypatch.setattr(importance, "with_position", with_position_spy)
    rng = random.Random(6)
    rows = [(rng.randrange(10**6), i) for i in range(20_000)]
    keys_df = table(spark, "loss long, place long", *rows).repartition(5)
    for n in (1, 2_000, 20_000):
        assert find_nth_row(keys_df, n, len(rows), accuracy) == sorted(rows)[n - 1]
    assert most_sorted / 100 < max(sorted_counts) <= most_sorted


def test_resample_favours_texts_similar_to_target(spark):
    other_syllables = ("zu", "sch", "ein", "ge")
    docs_df = documents(
        spark,
        [prose(i, 40, other_syllables) if i % 10 else prose(i, 40) for i in range(200)],
    )
    weights = ImportanceWeights.fit(docs_df, documents(spark, [prose(999, 20_000)]))
    sampled_df = resample(weights.transform(docs_df)).where("rank IS NOT NULL")
    assert sorted(row.doc_id for row in sampled_df.collect()) == list(range(0, 200, 10))


def test_importance_draw_matches_brute_force_on_documents_dataset(spark, small):
    rows = list(
        read_pandas_table(small, "documents")[["doc_id", "text"]].itertuples(
            index=False
        )
    )
    expected = brute_force_selection(
        rows, read_pandas_table(small, "benchmark").text, 10_000, 1, 10, 20, 2024
    )
    result_df = importance_draw(spark, small)
    assert Counter(result_df.collect()) == expected
    assert result_df.dtypes == [(name, "bigint") for name in RESULT_COLUMNS]
