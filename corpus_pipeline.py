"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py TABLES OUTPUT``.

Each stage consumes the previous stage's output. All but the last preserve the document schema.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulab.llm.compression_quality import CompressionClassifier
from tabulab.llm.language_id import cross_fit_predict_languages
from tabulab.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tabulab.llm.pretokens import resolve_tokenizer_path
from tabulab.llm.queries import (
    END_ID,
    MIN_QUALITY_SCORE,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
)
from tabulab.llm.simhash import drop_near_duplicates
from tabulab.llm.substrings import remove_repeated_passages
from tabulab.llm.tables import ensure_min_partitions, load, load_documents
from tabulab.runtime import build_session, new_scratch_path
from tabulab.sources.files import write_table

MIN_LANGUAGE_SCORE = 0.65
# Shorter texts keep their label, since a few rare words can score poorly in any language.
MIN_LANGUAGE_ID_BYTES = 32
# If a retried task produces different shuffle output, Spark also reruns all downstream tasks.
SHUFFLE_CHECKSUM_CONF = {
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the corpus's labelled languages.

    Scores are out-of-fold, so a text in an unknown language is dropped even if it has a known label.
    A label is trusted only when it cannot be verified: the text is very short, or longer than all
    the training data that the scoring model has for that language.
    Null, empty and letterless texts are dropped. The result is empty if no document is labelled.
    """
    scored_df = cross_fit_predict_languages(
        _nest_document(docs).withColumn("lang", F.col("document.lang"))
    )
    is_verifiable = F.octet_length("text").between(
        MIN_LANGUAGE_ID_BYTES, F.col("stated_bytes")
    )
    is_label_trusted = (
        F.col("lang").isNotNull() & ~is_verifiable & F.col("text").rlike(r"\p{L}")
    )
    return scored_df.filter(
        (F.col("score") >= MIN_LANGUAGE_SCORE) | is_label_trusted
    ).select("document.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by compression-based quality score. Without labels, all are kept.

    A null or empty text scores like the shortest labelled texts, so it is kept only if those are good.
    """
    scored_df = CompressionClassifier.fit(
        docs, load(spark, sf_dir, "labels")
    ).transform(_nest_document(docs))
    return scored_df.filter(F.col("score") >= MIN_QUALITY_SCORE).select("document.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping the smallest id per group.

    Null, empty and blank texts all count as duplicates of each other, so one of them is kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document, and recompute ``n_chars``.

    Documents with all their words removed are dropped. Those with nothing removed, including null
    and empty texts, are returned unchanged.
    """
    deduped_df = remove_repeated_passages(_nest_document(docs), window=50)
    updated_doc = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    document = F.when(F.col("n_removed") > 0, updated_doc).otherwise(F.col("document"))
    # A filter here would make Spark evaluate the removal twice: in the predicate and in the projection.
    return deduped_df.select(
        F.inline(
            F.when(F.expr("n_removed = 0 OR n_removed < n_words"), F.array(document))
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its token ids, sequence and offset.

    A null or empty text yields a single piece containing only the end token.
    """
    pieces_df = tokenize_and_split(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return pack_pieces(pieces_df, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared scratch storage."""
    docs = load_documents(spark, sf_dir)
    scratch_path = new_scratch_path(spark, "corpus")
    for stage_name, stage_fn in STAGES:
        output_df = write_table(stage_fn(spark, docs, sf_dir), scratch_path, stage_name)
        docs = ensure_min_partitions(output_df)
    return output_df


def main() -> None:
    """Run the pipeline and write the ``sequences`` and ``pieces`` tables to the output directory."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder to write to")
    args = parser.parse_args()
    pieces_df = run(
        build_session("corpus-pipeline", SHUFFLE_CHECKSUM_CONF), args.tables
    )
    write_table(assemble_sequences(pieces_df), args.output, "sequences")
    write_table(pieces_df.drop("ids"), args.output, "pieces")


def _nest_document(docs: DataFrame) -> DataFrame:
    """Copy each row into a ``document`` struct so that operator output columns cannot overwrite it."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


if __name__ == "__main__":
    main()
