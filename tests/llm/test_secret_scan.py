"""Secret scanner tests. All credentials are synthetic test data from a seeded generator."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import groupby, pairwise, product
from string import ascii_letters, ascii_uppercase, digits

import numpy as np
import pytest
from pytest import approx

from tabulab.llm.format_automata import ALPHABET, END, NUM_SYMBOLS, Automaton
from tabulab.llm.queries import secret_spans
from tabulab.llm.secret_scan import SecretScanner, extract_credentials, redact
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose
from tests.support import collect_sorted, read_pandas_table, table

HEX_DIGITS = digits + "abcdef"
ASSIGNMENT_PATTERN = r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def generate_random_strings(seed, count, length, alphabet=HEX_DIGITS, prefix=""):
    rng = random.Random(seed)
    return [prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def by_definition(text, whole_matches=False):
    matches = [
        (match.start(0 if whole_matches else group), rule_index, kind, match.end(group))
        for rule_index, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def coded(string):
    return np.array([ALPHABET.index(character) for character in string])


def infer_automaton(strings):
    return Automaton.infer(list(map(coded, strings)))


def string_probability(automaton, string):
    return (
        2 ** automaton.log_likelihoods(np.append(coded(string), END), np.array([0]))[0]
    )


def scan_secret_spans(scanner, spark, texts, **options):
    return collect_by_doc_id(
        scanner.transform(documents(spark, texts), **options), "secrets"
    )


def test_rules_match_reference_regexes(spark):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "\u017fecret",
        "to\u212aen",
        "AKIA",
        "AB12CD34",
        "0123456789ab",
        "abcde",
        *" =:\"'\né😀.x",
    ]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=60)) for _ in range(1500)),
        "token=token=abcdefg",
    ]
    actual = scan_secret_spans(SecretScanner.fit(documents(spark, texts)), spark, texts)
    expected = list(map(by_definition, texts))
    assert [
        [span[:3] for span in spans if span.kind != "format"] for spans in actual
    ] == expected
    assert {kind for spans in expected for kind, *_ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_redaction_masks_exactly_the_secret_spans(spark):
    def reference_redact(text):
        masked = {
            position
            for _, start, end in by_definition(text)
            for position in range(start, end)
        }
        runs = groupby(range(len(text)), masked.__contains__)
        return "".join(
            "#" if is_masked else "".join(text[i] for i in run)
            for is_masked, run in runs
        )

    rng = random.Random(1)
    fragments = ["token=", "AKIA", "AB12CD34" * 2, "0123456789ab" * 2, *" é😀x"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=12)) for _ in range(300)),
    ]
    texts.append("é token=abc123 " * 20_000)
    scanner = SecretScanner({}, Automaton.chain(np.zeros((NUM_SYMBOLS, NUM_SYMBOLS))))
    scanned_df = scanner.transform(documents(spark, texts))
    assert collect_by_doc_id(redact(scanned_df, "#"), "text") == [
        text and reference_redact(text) for text in texts
    ]
    assert redact(scanned_df.where("doc_id < 0")).collect() == []


def test_automaton_merges_states_at_random_positions_and_keeps_fixed_prefix():
    automaton = infer_automaton(generate_random_strings(1, 500, 12, prefix="tk_"))
    assert len(automaton.following) == len("tk_") + 12 + 1
    unseen_probs = [
        string_probability(automaton, string)
        for string in generate_random_strings(2, 200, 12, prefix="tk_")
    ]
    assert np.mean(np.log2(unseen_probs)) == approx(-4 * 12, abs=0.5)
    for malformed in (
        "tk_" + "a" * 11,
        "tk_" + "a" * 13,
        "tk-" + "a" * 12,
        "tk_" + "a" * 11 + "z",
    ):
        assert string_probability(automaton, malformed) == 0


def test_states_with_different_suffix_distributions_are_not_merged():
    # The two formats have identical second, third and fourth characters.
    automaton = infer_automaton(
        generate_random_strings(3, 300, 8, digits, "pkx_")
        + generate_random_strings(4, 300, 5, ascii_uppercase, "skx_")
    )
    assert (
        string_probability(automaton, "pkx_12345678") > 0
        and string_probability(automaton, "skx_QWERT") > 0
    )
    assert (
        string_probability(automaton, "skx_12345678")
        == string_probability(automaton, "pkx_QWERT")
        == 0
    )


def test_inferred_automaton_probabilities_sum_to_one():
    automaton = infer_automaton(["a1", "b", "7c", "a", "b2"] * 20 + ["3-"])
    strings = [
        "".join(chars)
        for length in (1, 2)
        for chars in product(ALPHABET, repeat=length)
    ]
    assert sum(string_probability(automaton, string) for string in strings) == approx(1)


def test_detects_bare_secrets_using_formats_learned_from_assignments(spark):
    def generate_secrets(seed, count):
        return generate_random_strings(seed, count, 18) + generate_random_strings(
            seed, count, 24, ascii_letters + digits, "zq_live_"
        )

    assignments = [
        f"{prose(i, 300)} password={secret} Ta."
        for i, secret in enumerate(generate_secrets(5, 150))
    ]
    numbers = generate_random_strings(6, 50, 16, digits) + generate_random_strings(
        6, 50, 18, digits
    )
    non_secrets = [*numbers, "10.2.33.4", "ta.ro7@mail3.example.com"]
    clean = [
        f"{prose(i, 300)} {value} token: required"
        for i, value in enumerate(non_secrets)
    ]
    bare = [f"Été 😀 ({secret})." for secret in generate_secrets(7, 50)]
    scanner = SecretScanner.fit(
        documents(spark, assignments + clean + bare).repartition(5)
    )
    assert {
        span.kind
        for spans in scan_secret_spans(scanner, spark, assignments + clean)
        for span in spans
    } == {"assign"}
    actual = [
        [span[:4] for span in spans]
        for spans in scan_secret_spans(scanner, spark, bare)
    ]
    exact_matches = [
        spans == [("format", 7, len(text) - 2, "assign")]
        for text, spans in zip(bare, actual)
    ]
    assert np.mean(exact_matches) >= 0.9


def test_candidate_likelihood_ratios_match_reference(spark):
    by_kind = {
        "pin": generate_random_strings(8, 40, 4, digits),
        "key": generate_random_strings(9, 40, 4, HEX_DIGITS + "."),
    }
    by_kind["key"] = [
        secret for secret in by_kind["key"] if re.fullmatch(r"\w+(\.\w+)*", secret)
    ]
    labelled_rows = [
        (kind, secret) for kind, secrets in by_kind.items() for secret in secrets
    ]
    invalid_rows = [(None, "1234"), ("pin", None), ("x", "?")]
    credentials_df = table(
        spark, "kind string, secret string", *labelled_rows, *invalid_rows
    )
    texts = generate_random_strings(10, 200, 40, HEX_DIGITS + "  ..=é")
    scanner = SecretScanner.fit(documents(spark, texts), credentials_df)

    candidates = [
        list(re.finditer(r"[\w+/-]+(\.[\w+/-]+)*", text, re.ASCII)) for text in texts
    ]
    bigrams = Counter(
        bigram
        for matches in candidates
        for match in matches
        for bigram in pairwise(f" {match[0]} ")
    )
    totals = Counter(prev_char for prev_char, _ in bigrams.elements())

    def expected_span(match):
        background_prob = math.prod(
            (bigrams[a, b] + 1) / (totals[a] + NUM_SYMBOLS)
            for a, b in pairwise(f" {match[0]} ")
        )
        prob, name = max(
            (string_probability(automaton, match[0]), name)
            for name, automaton in scanner.formats.items()
        )
        return prob and (
            "format",
            *match.span(),
            name,
            approx(math.log2(prob / background_prob)),
        )

    actual = scan_secret_spans(scanner, spark, texts, min_bits=-math.inf)
    assert actual == [
        list(filter(None, map(expected_span, matches))) for matches in candidates
    ]
    assert (
        {span.format for spans in actual for span in spans}
        == set(scanner.formats)
        == set(by_kind)
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(
        spark,
        [f"secret={secret}" for secret in generate_random_strings(11, 90, 20)] * 3
        + ["secret: unknown"],
    )
    assert extract_credentials(docs).count() == 270
    single_partition, multi_partition = (
        SecretScanner.fit(docs.repartition(n), sample_size=1).formats["assign"]
        for n in (1, 7)
    )
    assert np.array_equal(single_partition.log_chances, multi_partition.log_chances)
    assert (np.exp2(single_partition.log_chances).max(axis=1) > 0.5).all()


@pytest.mark.parametrize(
    "texts", [[], [None, ""], ["ab12" * 500_000 + " é " + "token=" * 100_000]]
)
def test_handles_empty_input_and_very_long_text(spark, texts):
    actual = scan_secret_spans(SecretScanner.fit(documents(spark, texts)), spark, texts)
    assert [[span[:3] for span in spans] for spans in actual] == list(
        map(by_definition, texts)
    )


def test_stored_documents_report_only_rule_matches(spark, small):
    expected = []
    for doc in read_pandas_table(small, "documents").itertuples():
        spans = by_definition(doc.text, whole_matches=True)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = Counter(s[0] for s in spans)
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected.append(
            (
                doc.doc_id,
                counts["assign"],
                counts["access"],
                counts["hex"],
                digest,
                serialized,
            )
        )
    assert collect_sorted(secret_spans(spark, small)) == sorted(expected)


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    all_unicode_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    secrets = f'Token = "{"0a" * 12}" AKIA{"B2" * 8} secret=short'
    prefixes = ["", all_unicode_chars, "é😀 "]
    docs = documents(spark, [prefix + secrets for prefix in prefixes])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for offset in map(len, prefixes):
        serialized = f"assign:{offset}:{offset + 33},hex:{offset + 9}:{offset + 33},access:{offset + 35}:{offset + 55}"
        expected.append(
            (1, 1, 1, hashlib.sha256(serialized.encode()).hexdigest(), serialized)
        )
    assert [
        row[1:] for row in collect_sorted(secret_spans(spark, str(tmp_path)))
    ] == expected
