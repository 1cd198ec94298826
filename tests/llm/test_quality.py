import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import regex
import zstandard
from pytest import approx

from tabulab.llm.compression_quality import CompressionClassifier
from tabulab.llm.quality_rules import LabelModel, Rule
from tabulab.llm.queries import quality_rule_verdicts, quality_scores
from tabulab.llm.tables import load
from tabulab.llm.text_signals import with_signals
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_random_texts,
    prose,
    split_words,
)
from tests.support import from_pandas, table, to_pandas

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_echo_words",
)


def counts_of(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(set(words)),
        sum(a == b for a, b in zip(words, words[1:])),
    )


def junk(seed, words):
    """Generate deliberately corrupted prose to use as low-quality test data."""
    return prose(seed, words).upper().replace(" ", "$$$ ")


def test_signal_counts_match_reference(spark):
    small_vocab_texts = [
        " ".join(text) for text in generate_random_texts(0, 300, "aaab")
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *small_vocab_texts,
        *generate_random_texts(1, 300, "a \n\n\r#|é"),
    ]
    texts += ["a " * 8, "a " * 9, prose(0, 20), prose(0, 20)]
    assert collect_by_doc_id(
        with_signals(documents(spark, texts)), *COUNT_COLUMNS
    ) == list(map(counts_of, texts))


def test_word_category_counts_match_reference(spark):
    predicates = {
        "n_plain_words": lambda word: regex.fullmatch(
            r"\pL[\p{Ll}\p{Lo}\pM'’-]*\pP?", word
        )
        is not None,
        "n_capital_words": str.isupper,
        "n_letterless_words": lambda word: not any(map(str.isalpha, word)),
        "n_sentence_ends": lambda word: word[-1] in ".?!。？！",
    }
    texts = [*EDGE_CASE_TEXTS, *generate_random_texts(2, 300), junk(0, 30)]
    expected = [
        tuple(
            sum(map(predicate, split_words(text))) for predicate in predicates.values()
        )
        for text in texts
    ]
    assert (
        collect_by_doc_id(with_signals(documents(spark, texts)), *predicates)
        == expected
    )


def test_posteriors_match_reference_expectation_maximisation(spark):
    samples = (
        np.random.default_rng(3).random((80, 3)) + np.linspace(-0.4, 0.5, 80)[:, None]
    )
    vote_rows = [tuple(row) for row in (np.digitize(samples, [0.35, 0.6]) - 1).tolist()]
    good_weights = [float(sum(votes) >= 0) for votes in vote_rows]

    def compute_joint(weights, wrong_vote):
        def vote_probability(rule, vote):
            weighted_count = sum(
                weight
                for weight, votes in zip(weights, vote_rows)
                if votes[rule] == vote
            )
            return (weighted_count + (0.5 if vote == wrong_vote else 2)) / (
                sum(weights) + 4.5
            )

        return {
            votes: (sum(weights) + 1)
            * math.prod(map(vote_probability, range(3), votes))
            for votes in vote_rows
        }

    for _ in range(200):
        joint_good, joint_bad = compute_joint(good_weights, -1), compute_joint(
            [1 - w for w in good_weights], 1
        )
        posteriors = [
            joint_good[votes] / (joint_good[votes] + joint_bad[votes])
            for votes in vote_rows
        ]
        good_weights = [
            posterior if -1 in votes else 1.0
            for posterior, votes in zip(posteriors, vote_rows)
        ]
    votes_df = table(spark, "a int, b int, c int", *vote_rows)
    model = LabelModel.fit(
        votes_df, {name: Rule(f"{name} < 0", f"{name} > 0") for name in "abc"}
    )
    assert [row.p_good for row in model.transform(votes_df).collect()] == approx(
        posteriors, abs=1e-6
    )


def test_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = dict(a=0.95, b=0.9, c=0.85, d=0.8, e=0.55)
    y_true = np.where(rng.random(20_000) < 0.7, 1, -1)
    votes = pd.DataFrame(
        {
            name: y_true
            * np.where(rng.random(len(y_true)) < accuracy, 1, -1)
            * (rng.random(len(y_true)) < 0.8)
            for name, accuracy in accuracies.items()
        }
    )
    rules = {name: Rule(f"{name} < 0", f"{name} > 0") for name in accuracies}
    model = LabelModel.fit(from_pandas(spark, votes), rules)
    assert model.accuracies() == approx(accuracies, abs=0.02)
    vote_rows = [(1, 1, 0, 0, -1), (-1, 0, 0, 0, 1), (None,) * 5]
    scored_df = model.transform(
        table(spark, "a int, b int, c int, d int, e int", *vote_rows)
    )
    p_accepted, p_rejected, p_abstained = (row.p_good for row in scored_df.collect())
    assert (
        p_accepted > 0.99 and p_rejected < 0.2 and p_abstained == approx(0.7, abs=0.1)
    )


def test_clean_corpus_is_classified_entirely_as_good(spark):
    signals_df = with_signals(
        documents(spark, [prose(seed, 25 + 30 * seed) for seed in range(60)])
    )
    assert (
        min(
            collect_by_doc_id(
                LabelModel.fit(signals_df).transform(signals_df), "p_good"
            )
        )
        > 0.5
    )


def test_rule_verdicts_agree_with_labels(spark, small):
    verdicts_df = quality_rule_verdicts(spark, small)
    rows = to_pandas(verdicts_df.join(load(spark, small, "labels"), "doc_id"), "doc_id")
    assert rows.base_failed.equals(
        (rows.n_words < 20) | (100 * rows.n_repeat_words > 30 * rows.n_words)
    )
    passed_base = rows[~rows.base_failed]
    assert (
        not rows.kept[rows.base_failed].any()
        and (passed_base.kept == passed_base.quality).mean() > 0.98
    )


def test_compression_scores_are_accurate_and_calibrated_on_held_out_texts(spark, small):
    scores_df = quality_scores(spark, small).where("held_out")
    rows = to_pandas(scores_df.join(load(spark, small, "labels"), "doc_id"), "doc_id")
    assert (rows.predicted == (rows.score >= 0.3)).all()
    assert (rows.predicted == rows.quality).mean() > 0.95
    assert rows.score.mean() == approx(rows.quality.mean(), abs=0.05)


def test_scores_match_calibrated_zstd_compression_savings(spark):
    texts = [prose(i, 10 + 5 * i) if i % 2 else junk(i, 10 + 5 * i) for i in range(80)]
    quality = np.arange(80) % 2 ^ (np.arange(80) % 9 == 0)
    docs = documents(spark, texts + EDGE_CASE_TEXTS)
    model = CompressionClassifier.fit(
        docs, table(spark, "doc_id long, quality int", *enumerate(quality))
    )

    def compressed_size(chunk, dictionary):
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        return len(
            zstandard.ZstdCompressor(3, zstd_dict, write_dict_id=False).compress(chunk)
        )

    def extract_features(data):
        num_chunks = math.ceil(len(data) / 512)
        chunks = [
            data[len(data) * i // num_chunks : len(data) * (i + 1) // num_chunks]
            for i in range(num_chunks)
        ]
        bad_size, good_size = (
            sum(compressed_size(chunk, d) for chunk in chunks)
            for d in model.dictionaries
        )
        return 1, (bad_size - good_size) / (len(data) + 100), 100 / (len(data) + 100)

    x = np.array(
        [extract_features((text or "").encode()) for text in texts + EDGE_CASE_TEXTS]
    )
    scores = 1 / (1 + np.exp(-x @ model.weights))
    assert collect_by_doc_id(model.transform(docs), "score") == approx(scores)
    # The weights are optimal on the calibration split if its residuals are orthogonal to the features.
    calibration_ids = collect_by_doc_id(
        docs.where("doc_id < 80 AND xxhash64(text) % 2 = 0"), "doc_id"
    )
    num_bad, num_good = np.bincount(quality[calibration_ids])
    targets = np.where(
        quality[calibration_ids], (num_good + 1) / (num_good + 2), 1 / (num_bad + 2)
    )
    assert (targets - scores[calibration_ids]) @ x[calibration_ids] == approx(
        0, abs=1e-3
    )


def test_model_fit_on_bounded_sample_scores_entire_long_text(spark):
    texts = [(prose if i % 2 else junk)(i, 150) for i in range(300)]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (3, 1), (4, 1), (999, 0)]
    labels_df = table(
        spark,
        "doc_id long, quality int",
        *((i, i % 2) for i in range(300)),
        *edge_case_labels,
    )
    model = CompressionClassifier.fit(
        documents(spark, texts), labels_df, sample_rows=100
    )
    test_texts = [
        junk(1, 300) + prose(1, 50_000),
        prose(1, 300) + junk(1, 50_000),
        None,
        "",
    ]
    good, bad, null, empty = collect_by_doc_id(
        model.transform(documents(spark, test_texts)), "score"
    )
    assert good > 0.8 and bad < 0.2 and 0 <= null == empty <= 1


@pytest.mark.parametrize(("quality", "score"), [(None, 0.5), (1, 0.95), (0, 0.05)])
def test_scores_are_constant_with_single_class_or_no_labels(spark, quality, score):
    docs = documents(spark, [prose(seed, 20 + seed) for seed in range(40)])
    labels_df = table(
        spark, "doc_id long, quality int", *((i, quality) for i in range(40))
    )
    model = CompressionClassifier.fit(docs, labels_df)
    scores = collect_by_doc_id(
        model.transform(documents(spark, [None, prose(99, 500), junk(99, 500)])),
        "score",
    )
    assert scores == approx([score] * 3, abs=0.03)
