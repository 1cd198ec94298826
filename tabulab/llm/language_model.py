"""Text scoring with a hidden Markov language model and a unigram baseline.

Texts are tokenized into ASCII-lowercased words followed by an end-of-text token. Each state emits
a symbol: the end token, one of the most frequent words, or the last byte of any other word. In the
last case, the symbol's probability is split among all words with that last byte in proportion to
their corpus count plus 0.5, with a further 0.5 reserved for unseen words.

The vocabulary grows with the corpus, so it stays in Spark and only frequent words are broadcast.
Rare words are looked up with a join, which excludes all words that were frequent in training.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulab.functions.names import sql_double_literal
from tabulab.llm.arrays import (
    WordArray,
    offsets_from_counts,
    from_byte_buffer,
    make_list_array,
    factorize,
    lookup_indices,
    to_byte_buffer,
    segment_sums,
    make_struct_array,
)
from tabulab.llm.hidden_markov import SYMBOL_DTYPE, HiddenMarkovModel
from tabulab.llm.tasks import (
    combine_counts,
    iter_text_blocks,
    apply_text_udf,
    sanitize_text,
    expand_struct,
)
from tabulab.runtime import stage

# Words never contain a space, so the end token does not share its last byte with any other token.
_END_TOKEN = " "
_NUM_LAST_BYTE_SYMBOLS = 256
_BYTES_PER_WORD = 32
_PARTIAL_SCORE_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, rare array<string>"
)


class _EncodedTokens(NamedTuple):
    """Dictionary-encoded texts: ``codes`` index the ``distinct`` tokens and their symbols and counts."""

    codes: np.ndarray
    bounds: np.ndarray
    distinct: pa.Array
    symbols: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """Frequent tokens in descending order of count, and the smoothed count of each symbol.

    Symbols below 256 represent last bytes; higher symbols map to the leading entries of ``tokens``.
    """

    tokens: pa.Array
    counts: np.ndarray
    masses: np.ndarray

    @classmethod
    def of(
        cls, frequent: pa.Table, last_byte_masses: np.ndarray, symbols: int
    ) -> Lexicon:
        """Assign dedicated symbols to the top tokens and subtract their mass from last-byte symbols."""
        frequent = frequent.sort_by([("n", "descending"), ("token", "ascending")])
        tokens = frequent["token"].combine_chunks()
        counts = frequent["n"].to_numpy()
        top = slice(symbols - _NUM_LAST_BYTE_SYMBOLS)
        top_masses = np.bincount(
            _last_bytes(tokens[top]), counts[top] + 0.5, _NUM_LAST_BYTE_SYMBOLS
        )
        return cls(
            tokens,
            counts,
            np.concatenate([last_byte_masses - top_masses, counts[top]]) + 0.5,
        )

    def read(self, texts: pa.Array) -> _EncodedTokens:
        """Tokenize texts. Tokens missing from the lexicon get a count of 0."""
        words = WordArray.of(pc.ascii_lower(texts))
        codes, uniques = factorize(words.values)
        codes = np.insert(codes, words.bounds[1:], len(uniques))
        uniques = pa.concat_arrays([uniques, pa.array([_END_TOKEN], uniques.type)])
        indices = lookup_indices(self.tokens, uniques)
        has_symbol = (indices >= 0) & (
            indices < len(self.masses) - _NUM_LAST_BYTE_SYMBOLS
        )
        symbols = np.where(
            has_symbol, _NUM_LAST_BYTE_SYMBOLS + indices, _last_bytes(uniques)
        )
        counts = np.append(self.counts, 0)[indices]
        return _EncodedTokens(
            codes, offsets_from_counts(words.counts + 1), uniques, symbols, counts
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a binary sequence of symbols."""
        tokens = self.read(texts)
        return from_byte_buffer(
            tokens.symbols.astype(SYMBOL_DTYPE)[tokens.codes],
            tokens.bounds,
            pa.binary(),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. ``vocabulary`` holds the count ``n`` of each training ``token``."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    chain: HiddenMarkovModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        states: int = 8,
        passes: int = 3,
        symbols: int = 2**14,
        max_broadcast_words: int = 2**22,
    ) -> LanguageModel:
        """Count the tokens in ``text`` and run ``passes`` Baum-Welch iterations over the full corpus.

        A word is frequent if its relative frequency is at least ``1 / max_broadcast_words`` per 32
        bytes of length (rounded up), which bounds both the number and total size of broadcast words.
        Duplicate rows are counted each time, and a null text contributes one end token. Empty input
        produces an empty vocabulary.
        """
        if not _NUM_LAST_BYTE_SYMBOLS <= symbols <= np.iinfo(SYMBOL_DTYPE).max + 1:
            raise ValueError("There must be between 256 and 65,536 symbols.")
        counts = docs.select(sanitize_text().alias("text")).mapInArrow(
            _count_tokens, "token string, n long"
        )
        vocabulary = stage(counts.groupBy("token").agg(F.sum("n").alias("n")))
        by_last_byte = vocabulary.groupBy(F.expr("substring(binary(token), -1)"))
        totals = np.zeros((2, _NUM_LAST_BYTE_SYMBOLS), np.int64)
        for (last_byte,), *sums in by_last_byte.agg(F.sum("n"), F.count("*")).collect():
            totals[:, last_byte] = sums
        train_tokens, distinct_tokens = totals.sum(axis=1).tolist()

        size_units = F.ceil(F.octet_length("token") / _BYTES_PER_WORD)
        frequent = vocabulary.filter(
            F.col("n") >= size_units * math.ceil(train_tokens / max_broadcast_words)
        )
        lexicon = Lexicon.of(frequent.toArrow(), totals[0] + 0.5 * totals[1], symbols)
        encoded = stage(
            docs.select(
                apply_text_udf(lambda: lexicon.encode, "binary").alias("symbols")
            )
        )
        hmm = HiddenMarkovModel.fit(
            encoded, lexicon.masses / lexicon.masses.sum(), states, passes
        )
        return cls(vocabulary, train_tokens, distinct_tokens, lexicon, hmm)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities for each row.

        ``score`` comes from the HMM, and ``base_score`` from a unigram model with add-0.5 smoothing.
        ``n_known`` is the number of tokens seen in training. A null or empty text consists of only
        the end token. Rows with a null or duplicate ``doc_id`` are scored individually like any other.
        """
        lexicon, hmm = self.lexicon, self.chain
        scores = apply_text_udf(
            lambda: lambda texts: _score(lexicon, hmm, texts), _PARTIAL_SCORE_SCHEMA
        )
        scored = expand_struct(
            docs.select("doc_id", "text"), scores, _PARTIAL_SCORE_SCHEMA
        ).drop("text")
        scored = stage(scored.withColumn("row", F.monotonically_increasing_id()))
        # Rare words were scored as unseen, so correct their smoothed count from 0.5 to n + 0.5.
        corrections = (
            scored.select("row", F.explode("rare").alias("token"))
            .join(self.vocabulary, "token")
            .groupBy("row")
            .agg(F.count("*").alias("found"), F.expr("sum(log10(2 * n + 1)) AS gain"))
        )
        log_normalizer = sql_double_literal(
            math.log10(self.train_tokens + 0.5 * (self.distinct_tokens + 1))
        )
        return scored.join(corrections, "row", "left").selectExpr(
            "doc_id",
            "n_tokens",
            "n_known + coalesce(found, 0) AS n_known",
            f"base_score + coalesce(gain, 0) - n_tokens * {log_normalizer} AS base_score",
            "score + coalesce(gain, 0) AS score",
        )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_block(texts: pa.Array) -> pa.Table:
        end_tokens = pa.repeat(pa.scalar(_END_TOKEN, texts.type), len(texts))
        tokens = pa.chunked_array(
            [WordArray.of(pc.ascii_lower(texts)).values, end_tokens]
        )
        return pa.table(tokens.value_counts().flatten(), ["token", "n"])

    return combine_counts(
        count_block(block["text"]) for block in iter_text_blocks(batches)
    )


def _score(lexicon: Lexicon, hmm: HiddenMarkovModel, texts: pa.Array) -> pa.Array:
    codes, offsets, uniques, symbols, counts = lexicon.read(texts)
    log_counts = np.log10(counts + 0.5)
    log_cond_probs = log_counts - np.log10(lexicon.masses[symbols])
    is_rare = (counts == 0)[codes]
    rare_counts = segment_sums(is_rare, offsets)
    return make_struct_array(
        n_tokens=np.diff(offsets),
        n_known=np.diff(offsets) - rare_counts,
        base_score=segment_sums(log_counts[codes], offsets),
        score=hmm.log10_likelihoods(symbols[codes], offsets)
        + segment_sums(log_cond_probs[codes], offsets),
        rare=make_list_array(
            uniques.take(codes[is_rare]), offsets_from_counts(rare_counts)
        ),
    )


def _last_bytes(tokens: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffer(tokens)
    return data[offsets[1:] - 1]
