import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pytest import approx

from tabulab.llm.language_id import LanguageIdentifier, cross_fit_predict_languages
from tabulab.llm.queries import document_languages
from tabulab.llm.tables import load
from tabulab.runtime import stage
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose
from tests.support import settings, table

TRAINING_ROWS = [
    ("aa", prose(1, 300)),
    ("aa", "Ta"),
    ("bb", prose(2, 200, ("zü", "sch", "ta", "é"))),
]


def reference_code_length(train_texts, text, order):
    """Compute the code length in bits, byte by byte, using PPM escape method C with exclusion."""

    def get_context_byte_pairs(text):
        data = b"\xff" * order + text.encode()
        return [(data[i - order : i], data[i]) for i in range(order, len(data))]

    context_counts = defaultdict(Counter)
    for context, byte in (
        pair for sample in train_texts for pair in get_context_byte_pairs(sample)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in get_context_byte_pairs(text):
        excluded = set()
        for counts in filter(
            None, (context_counts[context[start:]] for start in range(order + 1))
        ):
            total = len(counts) + sum(
                n for symbol, n in counts.items() if symbol not in excluded
            )
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if byte in counts:
                break
            excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def fit_identifier(spark, rows=TRAINING_ROWS, **options):
    return LanguageIdentifier.fit(
        table(spark, "lang string, text string", *rows), **options
    )


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference(spark, order):
    texts = [prose(3, 40), "Züschta é", "T", *EDGE_CASE_TEXTS[5:]]
    predictions_df = fit_identifier(spark, order=order).transform(
        documents(spark, texts)
    )
    for text, (language, bits) in zip(
        texts, collect_by_doc_id(predictions_df, "lang_pred", "bits")
    ):
        assert bits == approx(
            reference_code_length(
                [sample for label, sample in TRAINING_ROWS if label == language],
                text,
                order,
            )
        )
    assert collect_by_doc_id(predictions_df, "lang_pred")[:2] == ["aa", "bb"]


@pytest.mark.parametrize(
    ("order", "min_share"), [(0, 0.5), (2, 0.005), (4, 0.001), (6, 0.02)]
)
def test_code_lengths_match_reference_with_partially_broadcast_model(
    spark, monkeypatch, order, min_share
):
    monkeypatch.setattr("tabulab.llm.language_id._SHARD_ENTRIES", 500, raising=False)
    texts = [prose(3, 40), "Züschta é", "T", *EDGE_CASE_TEXTS[5:]]
    predictions_df = fit_identifier(spark, order=order, min_share=min_share).transform(
        documents(spark, texts)
    )
    rows = collect_by_doc_id(predictions_df, "lang_pred", "score", "bits")
    for text, (language, _, bits) in zip(texts, rows, strict=True):
        assert bits == approx(
            reference_code_length(
                [sample for label, sample in TRAINING_ROWS if label == language],
                text,
                order,
            )
        )
    expected = collect_by_doc_id(
        fit_identifier(spark, order=order).transform(documents(spark, texts)),
        "lang_pred",
        "score",
        "bits",
    )
    assert rows == [approx(row) for row in expected]


@pytest.mark.parametrize(
    "texts", [[], [None], [None, "", "12 !?", "Züschta é", "Züschta é", "Taro"]]
)
def test_join_preserves_all_rows_and_columns(spark, no_broadcast, texts):
    rows = [
        (doc_id, text, "own", "own", "replaced") for doc_id, text in enumerate(texts)
    ] * 2
    docs_df = table(
        spark,
        "doc_id long, text string, digest string, prediction string, score string",
        *rows,
    )
    joined_df = fit_identifier(spark, max_grams=5000).transform(docs_df)
    expected_df = fit_identifier(spark).transform(docs_df)
    assert joined_df.dtypes == expected_df.dtypes
    assert collect_by_doc_id(joined_df, *expected_df.columns) == [
        approx(row) for row in collect_by_doc_id(expected_df, *expected_df.columns)
    ]


def test_join_handles_identical_blocks_and_replicated_shards(spark, no_broadcast):
    texts = [prose(5, 30)] * 40 + [
        prose(seed, 30, ("zü", "ta", "ro")) for seed in range(40)
    ]
    docs_df = stage(documents(spark, texts).repartitionByRange(8, "doc_id"))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = collect_by_doc_id(
            fit_identifier(spark, max_grams=3000).transform(docs_df),
            "lang_pred",
            "score",
            "bits",
        )
    expected = collect_by_doc_id(
        fit_identifier(spark).transform(docs_df), "lang_pred", "score", "bits"
    )
    assert actual == [approx(row) for row in expected]


@pytest.mark.parametrize("max_grams", [3000, 20_000_000])
def test_cross_fitting_scores_each_text_out_of_fold(spark, max_grams):
    texts = [prose(seed // 2, 60) for seed in range(16)]
    docs_df = documents(spark, texts).selectExpr(
        "*", "'aa' AS lang", "pmod(xxhash64(text), 2) AS half"
    )
    rows = collect_by_doc_id(
        cross_fit_predict_languages(docs_df, max_grams=max_grams),
        "half",
        "bits",
        "stated_bytes",
    )
    for text, (fold, bits, stated_bytes) in zip(texts, rows, strict=True):
        train_texts = [sample for sample, row in zip(texts, rows) if row[0] != fold]
        assert text not in train_texts
        assert (bits, stated_bytes) == (
            approx(reference_code_length(train_texts, text, 4)),
            sum(map(len, train_texts)),
        )


def test_pruned_tree_is_bounded_and_probabilities_sum_to_one(spark):
    for tree in fit_identifier(spark, order=2, min_share=0.02).trees:
        assert len(tree.grams) <= 3 / 0.02
        for context in (b"ta", b" r", b"??"):
            windows = int.from_bytes(context) * 256 + np.arange(256)
            assert np.exp2(-tree.code_lengths(windows, 2)).sum() == approx(1)


def test_texts_without_letters_are_undetermined(spark):
    model = fit_identifier(
        spark, [*TRAINING_ROWS, (None, "unlabelled"), ("cc", None), ("dd", "")]
    )
    assert model.languages == ("aa", "bb")
    predictions_df = model.transform(documents(spark, [None, "", "12 !? 😀"]))
    assert (
        collect_by_doc_id(predictions_df, "lang_pred", "score", "bits")
        == [("und", 0.0, None)] * 3
    )


def test_max_grams_bounds_total_model_size_across_languages(spark):
    model = fit_identifier(
        spark, [(f"l{seed}", prose(seed, 200)) for seed in range(30)], max_grams=9000
    )
    assert (
        len(model.trees) == 30
        and 30 <= sum(len(tree.grams) for tree in model.trees) <= 9000
    )


def test_unseen_script_scores_zero(spark):
    cyrillic_text = prose(4, 60, ("да", "ло", "мир", "су"))
    predictions_df = fit_identifier(spark).transform(
        documents(spark, [cyrillic_text, prose(4, 60)])
    )
    (nearest_language, score), latin_prediction = collect_by_doc_id(
        predictions_df, "lang_pred", "score"
    )
    assert (
        nearest_language in ("aa", "bb")
        and score == 0
        and latin_prediction == ("aa", 1)
    )


def test_breaks_ties_by_alphabetical_language_order(spark):
    predictions_df = fit_identifier(spark, [("bb", "same"), ("aa", "same")]).transform(
        documents(spark, ["same"])
    )
    assert collect_by_doc_id(predictions_df, "lang_pred", "score") == [("aa", 0.5)]


def test_predicts_undetermined_without_labelled_training_data(spark):
    model = fit_identifier(spark, [(None, "text")])
    assert collect_by_doc_id(
        model.transform(documents(spark, ["text"])), "lang_pred"
    ) == ["und"]


def test_held_out_accuracy(spark, small):
    held_out_df = document_languages(spark, small).filter("held_out")
    labelled_df = held_out_df.join(load(spark, small, "documents"), "doc_id")
    row_count, accuracy = labelled_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert row_count > 200 and accuracy > 0.98
