"""Test token encoding, decoding and counting against the reference tokenizer libraries."""

import base64
import hashlib
from pathlib import Path

import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tabulab.llm.byte_bpe import ByteBpe
from tabulab.llm.piece_models import UNIGRAM, serialize_model
from tabulab.llm.pretokens import SPLIT_PATTERN, resolve_tokenizer_path
from tabulab.llm.queries import byte_bpe_round_trip, document_token_counts
from tabulab.llm.token_counts import UnigramCounter
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_random_texts,
    prose,
)
from tests.support import evaluate_expression, read_pandas_table

TEXTS = [
    *EDGE_CASE_TEXTS,
    *generate_random_texts(0, 3000),
    prose(0, 20_000),
    " " * 300 + "x",
    "=" * 1000,
]


def load_tiktoken_encoding(path):
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def write_rank_file(output_dir, tokens):
    lines = (
        b"%s %d\n" % (base64.b64encode(token), rank)
        for rank, token in enumerate(tokens)
    )
    (output_dir / "ranks").write_bytes(b"".join(lines))
    return str(output_dir / "ranks")


def reference_unigram_counts(texts):
    """Return token counts from a full Viterbi search over each entire text."""
    model = SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )
    ids = [piece for piece in range(len(model)) if not model.is_control(piece)]
    min_score = min(map(model.get_score, ids))
    normal_ids = [
        piece
        for piece in ids
        if not model.is_byte(piece) and not model.is_unknown(piece)
    ]
    vocab = [(model.id_to_piece(piece), model.get_score(piece)) for piece in normal_ids]
    unigram = Unigram([("\0unknown", min_score), *vocab], 0)
    tokenized = (unigram.tokenize(model.normalize(text or "")) for text in texts)
    return [
        sum(1 if token.id else len(token.value.encode()) for token in tokens)
        for tokens in tokenized
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_byte_bpe_matches_tiktoken_and_round_trips(spark, name):
    tokenizer = ByteBpe.from_ranks(resolve_tokenizer_path(name))
    reference = load_tiktoken_encoding(resolve_tokenizer_path(name))
    encoded_df = (
        documents(spark, TEXTS).coalesce(2).withColumn("ids", tokenizer.encode())
    )
    rows = collect_by_doc_id(
        encoded_df.withColumn("decoded", tokenizer.decode("ids")), "ids", "decoded"
    )
    assert rows == [
        (reference.encode_ordinary(text or ""), (text or "").encode()) for text in TEXTS
    ]


def test_unreachable_tokens_tied_merges_and_unknown_ids(spark, tmp_path):
    path = write_rank_file(
        tmp_path, [*(bytes([byte]) for byte in range(256)), b"aa", b"xyz"]
    )
    tokenizer = ByteBpe.from_ranks(path)
    texts = ["xyz", "xyzz", "aaa"]
    expected = [[257], [120, 121, 122, 122], [256, 97]]
    assert (
        evaluate_expression(spark, tokenizer.encode(), "text string", *texts)
        == expected
    )
    assert load_tiktoken_encoding(path).encode_ordinary_batch(texts) == expected
    ids = [[257, 255], [], None, [97, None], [258], [-1]]
    assert evaluate_expression(
        spark, tokenizer.decode("ids"), "ids array<int>", *ids
    ) == [b"xyz\xff", b"", *[None] * 4]


def test_vocabulary_must_cover_every_byte(tmp_path):
    with pytest.raises(ValueError, match="every single byte"):
        ByteBpe.from_ranks(write_rank_file(tmp_path, [b"a", b"b"]))


def test_round_trip_query_digests_match_tiktoken(spark, tiny):
    encode = load_tiktoken_encoding(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    ).encode_ordinary

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert collect_by_doc_id(
        byte_bpe_round_trip(spark, tiny), "n_tokens", "ids_sha256", "decoded_sha256"
    ) == [
        (len(encode(text)), digest(" ".join(map(str, encode(text)))), digest(text))
        for text in read_pandas_table(tiny, "documents").text
    ]


def test_token_counts_with_byte_fallback(spark, tiny):
    counter = UnigramCounter.from_file(resolve_tokenizer_path("piece_bpe_32k.model"))
    assert evaluate_expression(
        spark, counter.count(), "text string", *TEXTS
    ) == reference_unigram_counts(TEXTS)
    texts = read_pandas_table(tiny, "documents").text
    assert collect_by_doc_id(
        document_token_counts(spark, tiny), "n_tokens"
    ) == reference_unigram_counts(texts)


def test_counts_match_sentencepiece_for_ties_and_unknown_character_runs(spark):
    # Each piece's score is its negated length, so all segmentations of in-vocabulary text tie
    # even though their token counts differ.
    pieces = ["a", "b", "é", " ", "ab", "ba", "aab", "bbb", "abab", "b a", "éa", "ax"]
    model = serialize_model([(piece, -len(piece)) for piece in pieces], UNIGRAM)
    texts = generate_random_texts(1, 2000, "aaabbb éxy日")
    expected = list(map(len, SentencePieceProcessor(model_proto=model).encode(texts)))
    assert (
        evaluate_expression(spark, UnigramCounter(model).count(), "text string", *texts)
        == expected
    )


def test_two_tokenizers_in_one_projection(spark):
    models = (
        serialize_model([("a", -1), (piece, -1)], UNIGRAM) for piece in ("b", "aa")
    )
    char_counter, pair_counter = map(UnigramCounter, models)
    assert tuple(
        documents(spark, ["aaaa"])
        .select(char_counter.count(), pair_counter.count())
        .first()
    ) == (4, 2)
