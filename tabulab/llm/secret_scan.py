"""Detect credentials in text using regex rules and formats learned from labelled examples.

Rules depend on a known key name or prefix. A credential pasted without one can still be recognised
by its format, so an automaton is inferred from the labelled credentials of each kind. Each candidate
is scored by the likelihood ratio between its best format and a background model of the corpus.

A candidate is a maximal run of ASCII letters, digits, ``+/_-`` and single interior dots.
Texts are never shuffled; only character bigram counts and the labelled credentials are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulab.llm.arrays import offsets_from_counts, make_list_array, to_byte_buffer
from tabulab.llm.format_automata import ALPHABET, END, NUM_SYMBOLS, Automaton
from tabulab.llm.tasks import iter_text_blocks, apply_text_udf, sanitize_text
from tabulab.operators.sampling import sample_per_group
from tabulab.runtime import stage


class Rule(NamedTuple):
    """A regex whose last group captures the secret. Secrets shorter than ``min_length`` are ignored."""

    kind: str
    pattern: str
    min_length: int = 0


# Values assigned to a sensitive key name, cloud access key ids, and long hexadecimal strings.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
    ),
    Rule("access", r"(AKIA[A-Z0-9]{16,})"),
    Rule("hex", r"([0-9a-f]{24,})"),
)
INFERRED_KIND = "format"
MAX_KINDS = 100

_SPANS_TYPE = (
    "array<struct<kind: string, start: long, end: long, format: string, bits: double>>"
)
_MATCH_SCHEMA = pa.schema(
    {
        "row": pa.int64(),
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "format": pa.string(),
        "bits": pa.float64(),
    }
)
_BYTE_TO_SYMBOL = np.array(
    [ALPHABET.index(c) if c in ALPHABET else END for c in map(chr, range(256))],
    np.uint8,
)


def extract_credentials(docs: DataFrame) -> DataFrame:
    """Extract each ``secret`` that a rule matches in ``text``, labelled with that rule's ``kind``.

    Secrets must contain both a letter and a digit, since matches such as "password: required" are
    not useful for learning a format.
    """

    def extract_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            matches = [
                {"kind": kind, "secret": secret}
                for _, kind, *_, secret in _find_rule_matches(block["text"])
            ]
            if matches:
                yield pa.RecordBatch.from_pylist(matches)

    matches_df = docs.select(sanitize_text().alias("text")).mapInArrow(
        extract_matches, "kind string, secret string"
    )
    return matches_df.filter("secret RLIKE '[0-9]' AND secret RLIKE '[A-Za-z]'")


@dataclass(frozen=True)
class SecretScanner:
    """A scanner with one automaton per credential kind and a background model, ``ordinary``."""

    formats: dict[str, Automaton]
    ordinary: Automaton

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        credentials: DataFrame | None = None,
        sample_size: int = 2000,
        max_length: int = 256,
    ) -> SecretScanner:
        """Learn formats from ``credentials`` and a background model from ``text`` that no rule matches.

        ``credentials`` has ``kind`` and ``secret`` columns and defaults to the rule matches. Each kind
        is learned from a deterministic sample of up to ``sample_size`` distinct secrets of at most
        ``max_length`` characters. Rows with nulls are ignored. With no credentials, only rules apply.
        """
        labelled = extract_credentials(docs) if credentials is None else credentials
        valid = (
            labelled.select("kind", "secret")
            .dropna()
            .filter(F.length("secret") <= max_length)
        )
        sample = sample_per_group(
            stage(valid.distinct()), ["kind"], "secret", sample_size
        )
        secrets_by_kind = (
            sample.groupBy("kind")
            .agg(F.sort_array(F.collect_list("secret")))
            .take(MAX_KINDS + 1)
        )
        if len(secrets_by_kind) > MAX_KINDS:
            raise ValueError(f"The column kind has over {MAX_KINDS} distinct values.")
        formats = {}
        for kind, secrets in sorted(secrets_by_kind):
            symbols, _, starts, ends = _find_candidates(pa.array(secrets))
            if len(starts):
                formats[kind] = Automaton.infer(
                    [symbols[start:end] for start, end in zip(starts, ends)]
                )

        partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
            _count_symbol_pairs, "pair long, n long"
        )
        pairs, totals = partial_counts.groupBy("pair").sum("n").toArrow().columns
        pair_counts = np.bincount(pairs, totals, NUM_SYMBOLS**2).reshape(
            NUM_SYMBOLS, NUM_SYMBOLS
        )
        return cls(formats, Automaton.chain(pair_counts))

    def transform(
        self, docs: DataFrame, min_bits: float = 20.0, whole_matches: bool = False
    ) -> DataFrame:
        """Add a ``secrets`` array of spans with ``kind``, ``start`` and exclusive ``end`` in code points.

        Each rule reports its leftmost non-overlapping matches. A candidate that overlaps none of their
        secrets is reported with kind 'format' if its log2 likelihood ratio ``bits`` is at least
        ``min_bits``. Its ``format`` is the most likely kind, with ties broken alphabetically. Spans are
        sorted by start, then by rule order. Null and empty texts have no spans, and rows with a null
        or duplicate ``doc_id`` are scanned like any other row.

        By default, a rule's span covers only the secret. With ``whole_matches`` it begins at the start
        of the match, so an assignment's span includes the key name.
        """
        scan = partial(
            _scan_texts, self.formats, self.ordinary, min_bits, whole_matches
        )
        return docs.withColumn("secrets", apply_text_udf(lambda: scan, _SPANS_TYPE))


def redact(scanned: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace the ``secrets`` spans in ``text`` with ``mask``, merging overlapping or adjacent spans.

    Texts without secrets, including nulls, are unchanged. Span offsets still refer to the original text.
    """

    @F.arrow_udf("string")
    def mask_secrets(texts: pa.Array, secrets: pa.Array) -> pa.Array:
        rows = ((text.as_py(), spans.as_py()) for text, spans in zip(texts, secrets))
        return pa.array(
            [
                text and mask.join(_text_outside_spans(text, spans))
                for text, spans in rows
            ],
            pa.string(),
        )

    text_to_redact = F.when(F.size("secrets") > 0, sanitize_text())
    return scanned.withColumn(
        "text", F.coalesce(mask_secrets(text_to_redact, "secrets"), "text")
    )


def _text_outside_spans(text: str, spans: list[dict]) -> Iterator[str]:
    """Yield the text before, between and after ``spans``, which must be sorted by start."""
    cursor = 0
    for span in spans:
        if span["start"] > cursor or not cursor:
            yield text[cursor : span["start"]]
        cursor = max(cursor, span["end"])
    yield text[cursor:]


def _scan_texts(
    formats: dict[str, Automaton],
    ordinary: Automaton,
    min_bits: float,
    whole_matches: bool,
    texts: pa.Array,
) -> pa.Array:
    symbols, text_offsets, starts, ends = _find_candidates(texts)
    is_matched = np.zeros(len(symbols), bool)
    matches = []
    for row, kind, match_start, start, secret in _find_rule_matches(texts):
        is_matched[text_offsets[row] + start :][: len(secret)] = True
        matches.append(
            (
                row,
                kind,
                match_start if whole_matches else start,
                start + len(secret),
                None,
                None,
            )
        )
    for index, format_name, bits in _filter_candidates(
        formats, ordinary, symbols, starts, min_bits
    ):
        start, end = starts[index], ends[index]
        if not is_matched[start:end].any():
            row = np.searchsorted(text_offsets, start, "right") - 1
            matches.append(
                (
                    row,
                    INFERRED_KIND,
                    start - text_offsets[row],
                    end - text_offsets[row],
                    format_name,
                    bits,
                )
            )
    spans = pa.RecordBatch.from_pylist(
        [dict(zip(_MATCH_SCHEMA.names, span)) for span in matches], _MATCH_SCHEMA
    )
    spans = spans.sort_by([("row", "ascending"), ("start", "ascending")])
    row_offsets = np.searchsorted(spans["row"], np.arange(len(text_offsets)))
    return make_list_array(spans.drop_columns("row").to_struct_array(), row_offsets)


def _filter_candidates(
    formats: dict[str, Automaton],
    ordinary: Automaton,
    symbols: np.ndarray,
    starts: np.ndarray,
    min_bits: float,
) -> Iterator[tuple[int, str, float]]:
    """Yield (index, best format, score) for each candidate scoring at least ``min_bits``."""
    if not formats:
        return
    format_scores = np.array(
        [automaton.log_likelihoods(symbols, starts) for automaton in formats.values()]
    )
    bits = format_scores.max(axis=0)
    format_names = list(formats)
    finite_indices = np.flatnonzero(bits > -np.inf)
    bits[finite_indices] -= ordinary.log_likelihoods(symbols, starts[finite_indices])
    for index in finite_indices[bits[finite_indices] >= min_bits]:
        yield index, format_names[format_scores[:, index].argmax()], bits[index]


def _find_rule_matches(texts: pa.Array) -> Iterator[tuple[int, str, int, int, str]]:
    """Yield (row, kind, match start, secret start, secret) for every match, in rule order."""
    for kind, pattern, min_length in RULES:
        # Prefilter with Arrow, which finds matching rows quickly but does not return match offsets.
        for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
            for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                if len(match[match.lastindex]) >= min_length:
                    yield row, kind, match.start(), match.start(match.lastindex), match[
                        match.lastindex
                    ]


def _find_candidates(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return symbols (one per code point, plus ``END`` per text), text offsets, and candidate starts and ends."""
    data, _ = to_byte_buffer(pc.binary_join_element_wise(texts, "", " "))
    symbols = _BYTE_TO_SYMBOL[data[data >> 6 != 0b10]]
    dot_indices = np.flatnonzero(symbols == ALPHABET.index("."))
    is_delimiter = np.isin(
        symbols[np.stack([dot_indices - 1, dot_indices + 1])],
        [END, ALPHABET.index(".")],
    ).any(axis=0)
    symbols[dot_indices[is_delimiter]] = END
    boundaries = np.flatnonzero(np.diff(symbols != END, prepend=False))
    return (
        symbols,
        offsets_from_counts(pc.utf8_length(texts).to_numpy() + 1),
        boundaries[::2],
        boundaries[1::2],
    )


def _count_symbol_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(NUM_SYMBOLS**2, np.int64)
    for block in iter_text_blocks(batches):
        symbols, text_offsets, _, _ = _find_candidates(block["text"])
        for row, *_, start, secret in _find_rule_matches(block["text"]):
            symbols[text_offsets[row] + start :][: len(secret)] = END
        counts += np.bincount(
            np.roll(symbols, 1) * np.uint16(NUM_SYMBOLS) + symbols,
            minlength=len(counts),
        )
    # Exclude the last pair, (END, END), which only occurs between candidates.
    observed_pairs = np.flatnonzero(counts[:-1])
    yield pa.record_batch({"pair": observed_pairs, "n": counts[observed_pairs]})
