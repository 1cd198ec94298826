import zlib
from collections import Counter
from itertools import product

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from tabulab.llm.hidden_markov import SYMBOL_DTYPE, HiddenMarkovModel
from tabulab.llm.language_model import LanguageModel
from tabulab.llm.queries import document_likelihoods
from tabulab.llm.statements import UNIGRAM_LIKELIHOODS_SQL
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    split_words,
)
from tests.support import assert_tables_equal, read_pandas_table, table

SEQUENCES = [[0, 2], [1, 1, 0, 2, 2], [2], [0, 1, 2]]


@pytest.fixture
def chain():
    dirichlet = np.random.default_rng(0).dirichlet
    return HiddenMarkovModel(
        dirichlet([1, 1]), dirichlet([1, 1], 2), dirichlet([1, 1, 1], 2).T
    )


def brute_force_expectations(hmm, sequence):
    """Return a sequence's probability and expected counts by enumerating all state paths."""
    total, counts = 0.0, np.zeros((6, 2))
    for path in product(range(2), repeat=len(sequence)):
        cells = [
            (0, path[0]),
            *zip(np.add(path, 1), path[1:]),
            *zip(np.add(sequence, 3), path),
        ]
        path_prob = np.prod(
            [
                np.vstack([hmm.start, hmm.transition, hmm.emission])[cell]
                for cell in cells
            ]
        )
        total += path_prob
        np.add.at(counts, tuple(zip(*cells)), path_prob)
    return total, counts / total


def reference_forward_backward(hmm, sequence):
    """Return a sequence's log10 probability and expected counts using sequential forward-backward."""
    alphas = []
    prior = hmm.start
    log_prob = 0.0
    num_states = len(hmm.start)
    for symbol in sequence:
        joint = prior * hmm.emission[symbol]
        alphas.append(joint / joint.sum())
        prior = alphas[-1] @ hmm.transition
        log_prob = log_prob + np.log10(joint.sum())
    counts = np.zeros((1 + num_states + len(hmm.emission), num_states))
    posterior = alphas[-1]
    for t in reversed(range(len(sequence))):
        counts[1 + num_states + sequence[t]] += posterior
        if t:
            transitions = alphas[t - 1][:, None] * hmm.transition
            counts[1 : 1 + num_states] += (
                transitions := transitions / transitions.sum(axis=0) * posterior
            )
            posterior = transitions.sum(axis=1)
    counts[0] = posterior
    return log_prob, counts


def create_sequences_df(spark, sequences):
    return table(
        spark,
        "symbols binary",
        *(np.array(sequence, SYMBOL_DTYPE).tobytes() for sequence in sequences),
    )


def flat(sequences):
    return np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])


def run_likelihood_sql(documents):
    return pa.table(duckdb.sql(UNIGRAM_LIKELIHOODS_SQL))


def test_likelihoods_and_counts_match_brute_force(spark, chain):
    probs, counts = zip(
        *(brute_force_expectations(chain, sequence) for sequence in SEQUENCES)
    )
    assert chain.log10_likelihoods(*flat(SEQUENCES)) == approx(np.log10(probs))
    for num_partitions, chunk_size in ((1, 9), (7, 9), (1, 1), (2, 2)):
        sequences_df = create_sequences_df(spark, SEQUENCES).repartition(num_partitions)
        assert chain.corpus_counts(sequences_df, chunk_size) == approx(sum(counts))


def test_long_sequence_does_not_underflow_and_is_fully_counted(spark, chain):
    long_sequence = [0, 1, 2] * 10_000
    assert -30_000 < chain.log10_likelihoods(*flat([long_sequence]))[0] < -10_000
    assert chain.corpus_counts(create_sequences_df(spark, [long_sequence]), 512)[
        3:
    ].sum(axis=1) == approx(10_000)


def test_chunked_sequences_match_sequential_forward_backward(chain, monkeypatch):
    monkeypatch.setattr("tabulab.llm.hidden_markov._BLOCK_SYMBOLS", 5000)
    sticky_hmm = HiddenMarkovModel(
        chain.start, np.array([[0.999, 0.001], [0.002, 0.998]]), chain.emission
    )
    sequences = [
        np.random.default_rng(size).integers(0, 3, size)
        for size in (3, 30_000, 512, 513, 1024)
    ]
    log_probs, counts = zip(
        *(reference_forward_backward(sticky_hmm, sequence) for sequence in sequences)
    )
    assert sticky_hmm.log10_likelihoods(*flat(sequences)) == approx(
        log_probs, rel=1e-12
    )
    assert sticky_hmm.expected_counts(*flat(sequences)) == approx(sum(counts), rel=1e-9)


def test_score_combines_hmm_likelihood_and_token_probabilities_given_symbol(spark):
    train_texts = [prose(seed, 90) for seed in range(5)]
    test_texts = [prose(9, 1200), "Unseen wörds", None]
    model = LanguageModel.fit(
        documents(spark, train_texts), states=3, passes=2, symbols=256 + 10
    )
    counts = Counter(
        token for text in train_texts for token in [*split_words(text, lower=True), " "]
    )
    top_tokens = sorted(counts, key=lambda token: (-counts[token], token))[:10]

    def to_symbol(token):
        return (
            256 + top_tokens.index(token) if token in top_tokens else token.encode()[-1]
        )

    symbol_totals = Counter(dict.fromkeys(range(256), 0.5))
    for token, n in counts.items():
        symbol_totals[to_symbol(token)] += n + 0.5

    def reference_score(tokens):
        probs = [
            (counts[token] + 0.5) / symbol_totals[to_symbol(token)] for token in tokens
        ]
        return (
            reference_forward_backward(model.chain, list(map(to_symbol, tokens)))[0]
            + np.log10(probs).sum()
        )

    expected = [
        reference_score([*split_words(text, lower=True), " "]) for text in test_texts
    ]
    assert collect_by_doc_id(
        model.score(documents(spark, test_texts)), "score"
    ) == approx(expected, rel=1e-9)


def test_each_em_iteration_increases_likelihood(spark):
    sequences = [[0, 0, 1] * 10, [2, 2, 1] * 10] * 5
    sequences_df = create_sequences_df(spark, sequences)
    models = [
        HiddenMarkovModel.fit(sequences_df, np.full(3, 1 / 3), 2, passes)
        for passes in range(3)
    ]
    assert np.all(
        np.diff([model.log10_likelihoods(*flat(sequences)).sum() for model in models])
        > 0
    )


def test_rare_word_scores_match_between_join_and_broadcast(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 80) for seed in range(12)),
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts).selectExpr("*", "doc_id % 3 = 0 AS held_out")
    train_df = docs.where("NOT held_out")
    joined_df, broadcast_df = (
        LanguageModel.fit(
            train_df, passes=1, symbols=260, max_broadcast_words=limit
        ).score(docs)
        for limit in (100, 2**20)
    )
    expected = run_likelihood_sql(docs.toArrow()).drop_columns(
        ["held_out", "train_tokens"]
    )
    assert_tables_equal(joined_df.drop("score").toArrow(), expected)
    assert collect_by_doc_id(joined_df, "score") == approx(
        collect_by_doc_id(broadcast_df, "score")
    )


def test_token_probabilities_sum_to_one(spark):
    model = LanguageModel.fit(
        documents(spark, ["a a a ba ba ca d"]), states=1, passes=1, symbols=257
    )
    scored_df = model.score(documents(spark, ["", "a", "ba", "ca", "d", "z"]))
    end_prob, *known_probs, unseen_prob = 10 ** np.array(
        collect_by_doc_id(scored_df, "score")
    )
    # There is one unseen word for each of the 256 possible final bytes, all about equally likely.
    assert end_prob + (sum(known_probs) + 256 * unseen_prob) / end_prob == approx(
        1, abs=0.01
    )


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, small):
    scored = document_likelihoods(spark, small).toArrow()
    docs = read_pandas_table(small, "documents")
    docs["held_out"] = [
        zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in docs.doc_id
    ]
    assert_tables_equal(scored.drop_columns("score"), run_likelihood_sql(docs))
    held_out = scored.to_pandas().query("held_out")
    assert (held_out.score > held_out.base_score).mean() > 0.9


def test_long_word_is_broadcast_only_if_frequent_relative_to_its_size(spark):
    frequent_word, rare_word = "c" * 200, "s" * 200
    docs = documents(spark, [f"{frequent_word} ta"] * 40 + [f"{rare_word} ro"] * 6)
    model = LanguageModel.fit(docs, passes=1, max_broadcast_words=30)
    assert set(model.lexicon.tokens.to_pylist()) == {" ", frequent_word, "ta", "ro"}
    assert collect_by_doc_id(model.score(docs), "n_known") == [3] * 46
