"""Test the pipeline on synthetic cases, and every query and stage on edge-case and empty tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tabulab.llm import queries
from tabulab.llm.tables import load
from tabulab.runtime import stage
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    split_words,
)
from tests.support import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Input column names chosen to collide with output and intermediate columns.
CLASHING_COLUMNS = (
    "score",
    "Digest",
    "hashes",
    "row",
    "root",
    "n_words",
    "fingerprint",
    "document",
    "held_out",
    "a.b",
    "secrets",
    "span",
    "weight",
    "rank",
    "leaf",
    "address",
    "position",
)
QUERIES = [
    queries.document_languages,
    queries.document_likelihoods,
    queries.packed_pieces,
    queries.document_token_counts,
    queries.near_duplicate_groups,
    queries.quality_rule_verdicts,
    queries.repeated_passage_removal,
    queries.quality_scores,
    queries.byte_bpe_round_trip,
    queries.secret_spans,
    queries.importance_draw,
]


def write_corpus(spark, data_dir, rows, labels):
    docs = table(spark, DOCUMENT_SCHEMA, *rows).select(
        "*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS)
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    table(spark, "doc_id long, quality int", *labels).write.parquet(
        str(data_dir / "labels.parquet")
    )
    docs.select("text").limit(3).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module", params=["odd", "empty"])
def awkward(request, spark, tmp_path_factory):
    texts = [*EDGE_CASE_TEXTS, prose(0, 60_000), *[prose(1, 70)] * 8]
    rows = [
        (i, text, "aa" if i % 4 else None, None, None) for i, text in enumerate(texts)
    ]
    rows += [rows[-1], (None, prose(2, 60), "aa", None, None), (None,) * 5]
    labels = [(10, 1), (10, 1), (11, None), (None, 0)]
    has_rows = request.param == "odd"
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), rows * has_rows, labels * has_rows
    )


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_result_for_every_edge_case_row(spark, awkward, query):
    result = query(spark, awkward).toArrow()
    doc_ids = [row["doc_id"] for row in result.to_pylist() if not row.get("piece")]
    assert Counter(doc_ids) == Counter(
        load(spark, awkward, "documents").toArrow()["doc_id"].to_pylist()
    )
    nullable_columns = {"doc_id", "component_id", "bits", "rank"}
    assert [
        name
        for name in result.column_names
        if result[name].null_count and name not in nullable_columns
    ] == []


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_and_empty_tables(spark, awkward, name):
    docs = load(spark, awkward, "documents")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, awkward)
    rows = result.collect()
    assert (10 in {row.doc_id for row in rows}) != docs.isEmpty()
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result.dtypes == docs.dtypes
        assert {row[column] for row in rows for column in CLASHING_COLUMNS} <= {"extra"}


def test_each_stage_removes_only_its_targeted_documents(spark, tmp_path):
    clean = {i: prose(i, 200) for i in range(60)} | {60: prose(60, 4000)}
    # Deliberately corrupted text.
    low_quality = {i: prose(i, 200).replace(" ", "### ") for i in range(100, 130)}
    passage = " ".join(split_words(clean[3])[20:90])
    injected = {
        200: "1234 5678",
        201: None,
        300: clean[1],
        301: clean[60] + " Ta.",
        400: f"{prose(400, 99)}\n{passage} {prose(401, 99)}",
        401: passage,
    }
    rows = [
        (i, text, "aa", "web", len(text or ""))
        for i, text in (clean | low_quality | injected).items()
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        rows + rows[:1],
        [(i, int(i in clean)) for i in clean | low_quality],
    )

    docs, removed_ids = load(spark, data_dir, "documents"), []
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, stage(stage_fn(spark, docs, data_dir))
        removed_ids.append(
            collect_by_doc_id(
                input_df.select("doc_id").exceptAll(docs.select("doc_id")), "doc_id"
            )
        )
    assert removed_ids == [[200, 201], list(low_quality), [0, 300, 301], [401]]
    expected = clean | {400: f"{prose(400, 99)}\n{prose(401, 99)}"}
    assert {row.doc_id: (row.text, row.n_chars) for row in docs.collect()} == {
        doc_id: (text, len(text)) for doc_id, text in expected.items()
    }
    pieces = corpus_pipeline.run(spark, data_dir).collect()
    assert {row.doc_id for row in pieces} == set(expected)
    assert all(
        len(row.ids) == 4 * row.length and row.offset + row.length <= 1024
        for row in pieces
    )


def test_keeps_unlabelled_text_only_if_language_is_known(spark):
    foreign_text = prose(3, 80, ("да", "ло", "мир", "су"))
    rows = [(0, prose(1, 400), "aa"), (1, prose(2, 80), None), (2, foreign_text, None)]
    docs = table(spark, "doc_id long, text string, lang string", *rows)
    assert collect_by_doc_id(
        corpus_pipeline.keep_known_languages(spark, docs, ""), "doc_id"
    ) == [0, 1]


def test_drops_mislabelled_foreign_text_and_its_duplicates(spark):
    texts = [
        *(prose(seed, 200) for seed in range(20)),
        *[prose(3, 80, ("да", "ло", "мир", "су"))] * 5,
    ]
    docs = documents(spark, texts).withColumn("lang", F.lit("aa"))
    assert collect_by_doc_id(
        corpus_pipeline.keep_known_languages(spark, docs, ""), "doc_id"
    ) == list(range(20))


def test_keeps_text_of_rare_words_as_corpus_grows(spark):
    # The words are synthetic. With 500 copies, the first text's relative frequencies are below one in a million.
    for num_copies in (1, 500):
        rows = [
            (0, "Fjög wyx", "aa"),
            *((i + 1, prose(1, 400), "aa") for i in range(num_copies)),
        ]
        docs = table(spark, "doc_id long, text string, lang string", *rows)
        filtered_df = corpus_pipeline.keep_known_languages(spark, docs, "")
        assert collect_by_doc_id(filtered_df, "doc_id") == list(range(num_copies + 1))
