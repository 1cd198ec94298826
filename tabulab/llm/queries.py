"""Queries that run each corpus operator on a full table in ``folder`` with production settings.

Models are trained with one fold held out so they can be evaluated on unseen texts. Large outputs
are reduced to digests, which are cheap to store and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulab.llm.byte_bpe import ByteBpe
from tabulab.llm.compression_quality import CompressionClassifier
from tabulab.llm.hamming_search import find_nearest_codes, sign_code
from tabulab.llm.importance import ImportanceWeights, resample
from tabulab.llm.language_id import LanguageIdentifier
from tabulab.llm.language_model import LanguageModel
from tabulab.llm.packing import tokenize_and_split, pack_pieces
from tabulab.llm.pretokens import resolve_tokenizer_path
from tabulab.llm.quality_rules import LabelModel
from tabulab.llm.secret_scan import INFERRED_KIND, RULES, SecretScanner
from tabulab.llm.simhash import find_near_duplicates
from tabulab.llm.substrings import remove_repeated_passages
from tabulab.llm.tables import in_fold, load, load_documents
from tabulab.llm.text_signals import with_signals
from tabulab.llm.token_counts import UnigramCounter
from tabulab.runtime import stage

SEQUENCE_TOKENS = 1024
END_ID = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"
MIN_QUALITY_SCORE = 0.3


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on the language labels of three of four folds."""
    docs = load_documents(spark, folder)
    is_held_out = in_fold(2, 4)
    predictions = LanguageIdentifier.fit(docs.filter(~is_held_out)).transform(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits"
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a model fit on four of five folds and its unigram baseline."""
    docs = load_documents(spark, folder)
    is_held_out = in_fold(1, 5)
    model = LanguageModel.fit(docs.filter(~is_held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's training sequence and offset, with a checksum of its token ids."""
    docs = load_documents(spark, folder)
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    pieces = tokenize_and_split(docs, tokenizer_path, SEQUENCE_TOKENS, END_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens in each document's best unigram segmentation over the 32,000-piece vocabulary."""
    counter = UnigramCounter.from_file(resolve_tokenizer_path("piece_bpe_32k.model"))
    return load_documents(spark, folder).select(
        "doc_id", counter.count().alias("n_tokens")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its connected component at Hamming distance <= 2."""
    groups = find_near_duplicates(
        load_documents(spark, folder), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and filter result. Very short or repetitive ones always fail."""
    signals = stage(
        with_signals(load_documents(spark, folder).select("doc_id", "text")).drop(
            "text"
        )
    )
    base_failed = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    return (
        LabelModel.fit(signals)
        .transform(signals)
        .select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            base_failed.alias("base_failed"),
            (~base_failed & (F.col("p_good") >= 0.5)).alias("kept"),
            "p_good",
        )
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, returning word counts and a digest of the remainder."""
    cleaned = remove_repeated_passages(
        load_documents(spark, folder).select("doc_id", "text"), window=50
    )
    # Collapse whitespace. The pattern matches every whitespace run except a single space.
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is good, training on the labels of four of five folds."""
    docs = load_documents(spark, folder)
    is_held_out = in_fold(0, 5)
    model = CompressionClassifier.fit(
        docs, load(spark, folder, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return model.transform(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def find_embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 10 nearest neighbours by sign code for each embedding whose id is divisible by 20."""
    embeddings = load(spark, folder, "embeddings")
    codes = stage(
        embeddings.select(
            F.col("vec_id").alias("id"), sign_code("embedding").alias("code")
        )
    )
    return find_nearest_codes(codes, codes.filter("id % 20 = 0"), k=10)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    tokenizer = ByteBpe.from_ranks(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    return (
        load_documents(spark, folder)
        .select("doc_id", tokenizer.round_trip().alias("both"))
        .select(
            "doc_id",
            F.size("both.ids").cast("long").alias("n_tokens"),
            F.sha2(
                F.array_join(F.col("both.ids").cast("array<string>"), " "), 256
            ).alias("ids_sha256"),
            F.sha2("both.decoded", 256).alias("decoded_sha256"),
        )
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's secrets using the regex rules and the formats inferred from their matches."""
    docs = load_documents(spark, folder)
    spans_template = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    rule_spans_expr = f"filter(secrets, span -> span.kind != '{INFERRED_KIND}')"
    return (
        SecretScanner.fit(docs)
        .transform(docs, whole_matches=True)
        .selectExpr(
            "doc_id",
            *(
                f"bigint(size(filter(secrets, span -> span.kind = '{kind}'))) AS n_{kind}"
                for kind, *_ in RULES
            ),
            f"sha2({spans_template.format(rule_spans_expr)}, 256) AS base_sha256",
            f"{spans_template.format('secrets')} AS spans",
        )
    )


def importance_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight against the benchmark, and its rank if in the 10% sample."""
    docs = load_documents(spark, folder).select("doc_id", "text")
    weights = ImportanceWeights.fit(
        docs, load(spark, folder, "benchmark"), buckets=10_000, max_words=1
    )
    resampled = resample(
        weights.transform(docs).drop("text"), percent=10, min_words=20, seed=2024
    )
    return resampled.select("doc_id", "n_features", "weight", "score", "rank")
