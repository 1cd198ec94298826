import random
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabulab.llm.queries import repeated_passage_removal
from tabulab.llm.statements import WORDS_AFTER_PASSAGE_REMOVAL_SQL
from tabulab.llm.substrings import remove_repeated_passages
from tabulab.operators.joins import BROADCAST_BYTES_CONF
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    split_words,
)
from tests.support import (
    assert_tables_equal,
    settings,
    collect_sorted,
    read_pandas_table,
    table,
)


def expected_removed_positions(rows, doc_id, text, window):
    def extract_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    earlier_texts = [
        other_text
        for other_id, other_text in rows
        if None not in (other_id, doc_id) and other_id < doc_id
    ]
    seen_ngrams = set().union(*map(extract_ngrams, earlier_texts))
    starts = [
        start
        for start, ngram in enumerate(extract_ngrams(text))
        if ngram in seen_ngrams
    ]
    return sorted({start + offset for start in starts for offset in range(window)})


def assert_matches_brute_force(spark, rows, window, num_partitions, **options):
    docs = table(spark, "doc_id long, text string", *rows).selectExpr(
        "*", "text AS digest", "0 AS _key"
    )
    cleaned_rows = remove_repeated_passages(
        docs.repartition(num_partitions), window, **options
    ).collect()
    assert Counter((row.doc_id, row.digest) for row in cleaned_rows) == Counter(rows)
    for row in cleaned_rows:
        words, removed_positions = split_words(row.digest), expected_removed_positions(
            rows, row.doc_id, row.digest, window
        )
        assert [
            position for start, stop in row.removed for position in range(start, stop)
        ] == removed_positions
        assert all(
            left.stop < right.start for left, right in zip(row.removed, row.removed[1:])
        )
        assert split_words(row.text) == [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))


def generate_random_rows(seed, doc_ids):
    rng = random.Random(seed)
    texts = [
        " ".join(rng.choices("abcA", k=rng.randint(0, 30))) for _ in range(120)
    ] + EDGE_CASE_TEXTS * 2
    rows = [(rng.choice([None, -(2**63), 2**63 - 1, *doc_ids]), text) for text in texts]
    return rows + rows[:20]


@pytest.mark.parametrize(("window", "partitions"), [(1, 3), (5, 1), (5, 16)])
def test_matches_brute_force_with_null_and_duplicate_ids(
    spark, many_ranges, window, partitions
):
    assert_matches_brute_force(
        spark, generate_random_rows(window, range(-30, 30)), window, partitions
    )


@pytest.mark.parametrize("bucket_bytes", [10, 1000])
def test_matches_brute_force_with_two_stage_shuffle(spark, many_ranges, bucket_bytes):
    rows = generate_random_rows(bucket_bytes, range(-500, 500))
    assert_matches_brute_force(
        spark, rows, 5, 8, bucket_bytes=bucket_bytes, max_fan_out=2
    )


@pytest.mark.parametrize("broadcast_bytes", ["-1", "1000000"])
def test_matches_brute_force_with_skewed_doc_id(spark, broadcast_bytes):
    rows = (
        generate_random_rows(0, [*range(60), *[30] * 30])
        + [(1, "p q r s t u")]
        + [(30, "o p q r s t")] * 40
    )
    with settings(spark, {BROADCAST_BYTES_CONF: broadcast_bytes}):
        assert_matches_brute_force(spark, rows, 5, 4)


def test_skewed_doc_id_does_not_replicate_all_hashes_to_every_row(spark):
    # Collecting a single hash list per doc_id would attach 400,000 hashes to each of the hot key's 20,000 rows.
    words_expr = "transform(sequence(1, 21), place -> concat(id % 20000, '-', place))"
    docs = spark.range(40_000).selectExpr(
        "least(id, 20000) AS doc_id", f"array_join({words_expr}, ' ') AS text"
    )
    counts_df = (
        remove_repeated_passages(docs, window=2)
        .groupBy(F.expr("doc_id = 20000"), "n_removed")
        .count()
    )
    assert collect_sorted(counts_df) == [(False, 0, 20_000), (True, 21, 20_000)]


def test_preserves_whitespace_in_remaining_text(spark):
    texts = [" é b\tc  é b c\n", "Start:\n é  b\nc  end.\n", "é b c", "last é b c "]
    cleaned_df = remove_repeated_passages(documents(spark, texts), window=3)
    assert collect_by_doc_id(cleaned_df, "text") == [
        texts[0],
        "Start:\n end.\n",
        "",
        "last ",
    ]


def test_matches_sql_on_stored_documents_with_injected_passages(spark, tiny, tmp_path):
    passage = split_words(prose(7, 120))
    injected_texts = [
        " ".join(passage),
        *(f"\n x{n}\t" + "\n".join(passage[:n]) + "  y " for n in (49, 50, 51)),
    ]
    docs = documents(
        spark,
        [*read_pandas_table(tiny, "documents").text, *EDGE_CASE_TEXTS, *injected_texts],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = repeated_passage_removal(spark, str(tmp_path)).toArrow()
    expected = duckdb.from_arrow(docs.toArrow()).query(
        "documents", WORDS_AFTER_PASSAGE_REMOVAL_SQL
    )
    assert_tables_equal(result, pa.table(expected))
    assert result.sort_by("doc_id")["n_removed"].to_pylist()[-4:] == [0, 0, 50, 51]
