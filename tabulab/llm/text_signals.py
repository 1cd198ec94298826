"""Exact per-text counts used as inputs to quality rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tabulab.llm.arrays import (
    WordArray,
    factorize,
    segment_ids,
    concat_ranges,
    segment_sums,
    make_struct_array,
)
from tabulab.llm.tasks import apply_text_udf, expand_struct

SIGNALS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in 8-word windows that occur twice or more, the first time included",
    "n_distinct_words": "different words",
    "n_echo_words": "words that equal the word before",
    "n_plain_words": "words of letters, none but the first a capital, and at most one mark after",
    "n_capital_words": "words with capitals and no small letter",
    "n_letterless_words": "words without a letter",
    "n_sentence_ends": "words that end in a full stop, question mark or exclamation mark",
}

_SIGNALS_SCHEMA = ", ".join(f"{name} long" for name in SIGNALS)
_REPEAT_WINDOW = 8
_BLOCK_BYTES = 2**20


def with_signals(docs: DataFrame) -> DataFrame:
    """Add a column for each of the ``SIGNALS``, computed from ``text``. All are 0 for null or empty text."""
    return expand_struct(
        docs,
        apply_text_udf(lambda: _measure, _SIGNALS_SCHEMA, block_bytes=_BLOCK_BYTES),
        _SIGNALS_SCHEMA,
    )


def _measure(texts: pa.Array) -> pa.Array:
    words = WordArray.of(texts)
    codes, distinct = factorize(words.values)
    per_text_codes, n_distinct = _renumber_per_text(codes, words.counts)

    def sum_per_text(word_values: pa.Array) -> np.ndarray:
        return segment_sums(
            word_values.to_numpy(zero_copy_only=False)[codes], words.bounds
        )

    def count_matching_words(pattern: str) -> np.ndarray:
        return sum_per_text(pc.match_substring_regex(distinct, pattern))

    return make_struct_array(
        n_words=words.counts,
        word_chars=sum_per_text(pc.utf8_length(distinct)),
        n_symbols=sum_per_text(pc.count_substring_regex(distinct, "[#*$%&|<>]")),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=_count_repeated_words(per_text_codes, words),
        n_distinct_words=n_distinct,
        n_echo_words=segment_sums(
            np.diff(per_text_codes, prepend=-1) == 0, words.bounds
        ),
        n_plain_words=count_matching_words(r"^\pL[\p{Ll}\p{Lo}\pM'’-]*\pP?$"),
        n_capital_words=sum_per_text(pc.utf8_is_upper(distinct)),
        n_letterless_words=words.counts - count_matching_words(r"\pL"),
        n_sentence_ends=count_matching_words(r"[.?!。？！]$"),
    )


def _renumber_per_text(
    codes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Renumber codes so that no two texts share one, and count the distinct codes in each text."""
    renumbered, pairs = factorize(segment_ids(counts) << 32 | codes)
    return renumbered, np.bincount(pairs.to_numpy() >> 32, minlength=len(counts))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.values), "")
    counts = segment_sums(
        has_word.to_numpy(zero_copy_only=False), lines.offsets.to_numpy()
    )
    codes, _ = factorize(lines.values.filter(has_word))
    return counts - _renumber_per_text(codes, counts)[1]


def _count_repeated_words(codes: np.ndarray, words: WordArray) -> np.ndarray:
    """Count the words in repeated windows per text. Window ids come from prefix doubling, not hashing."""
    width = 1
    while width < _REPEAT_WINDOW:
        codes, _ = factorize(codes[:-width] << 32 | codes[width:])
        width *= 2
    starts = concat_ranges(words.bounds[:-1], np.maximum(words.counts - width + 1, 0))
    repeated_starts = starts[np.bincount(codes)[codes[starts]] > 1]
    coverage_deltas = np.zeros(len(words.values) + 1, np.int8)
    coverage_deltas[repeated_starts] += 1
    coverage_deltas[repeated_starts + width] -= 1
    return segment_sums(coverage_deltas.cumsum()[:-1] > 0, words.bounds)
