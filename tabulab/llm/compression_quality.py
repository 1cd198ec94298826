"""A text quality classifier that compares compressed sizes under two Zstandard dictionaries.

One dictionary is trained on high-quality text and one on low-quality text. Texts are compressed in
short chunks, because a dictionary's effect diminishes as the input grows. The bytes saved by the
high-quality dictionary, per input byte, are mapped to a probability by Platt scaling (Platt 1999).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulab.llm.tasks import iter_text_blocks, apply_text_udf, sanitize_text
from tabulab.runtime import run_concurrently, stage

_CHUNK_BYTES = 512
_COMPRESSION_LEVEL = 3
# Pseudo-count added to each text's length. It shrinks the scores of very short texts, whose
# compression savings are mostly noise, towards the prior.
_PRIOR_BYTES = 100
_NEWTON_STEPS = 50
_RIDGE_PENALTY = 1e-6


@dataclass(frozen=True)
class CompressionClassifier:
    """Holds the low- and high-quality dictionaries and the three calibration ``weights``."""

    dictionaries: tuple[bytes, bytes]
    weights: tuple[float, float, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = 10_000,
        sample_chunks: int = 8_000,
        dictionary_bytes: int = 110 * 1024,
    ) -> CompressionClassifier:
        """Train on at most ``sample_rows`` texts whose ``doc_id`` has a ``quality`` label of 0 or 1.

        Texts are sampled by hash. Half provide up to ``sample_chunks`` chunks per dictionary and the
        rest are used for calibration; duplicate texts fall in the same split. Duplicate labels count
        once, conflicting labels both count, and other values are ignored. With fewer than two
        classes, every text scores approximately the smoothed fraction of positive labels.
        """
        valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        sampled_labels = _sample_by_hash(
            valid_labels.selectExpr("doc_id", "int(quality) AS quality").distinct(),
            sample_rows,
        )
        texts = docs.select("doc_id", sanitize_text().alias("text")).join(
            F.broadcast(sampled_labels), "doc_id"
        )
        # Keep one text per label row so the sample size limit holds even with duplicate doc_ids.
        sample = stage(
            texts.groupBy("doc_id", "quality").agg(F.max("text").alias("text"))
        )
        is_calibration = F.xxhash64("text") % 2 == 0

        def train_dictionary(quality: int) -> bytes:
            class_texts = sample.filter(
                ~is_calibration & (F.col("quality") == quality)
            ).select("text")
            chunks = _sample_by_hash(
                class_texts.mapInArrow(_chunk_batches, "chunk binary").distinct(),
                sample_chunks,
            )
            return _build_dictionary(
                chunks.toArrow()["chunk"].to_pylist(), dictionary_bytes
            )

        dictionaries = tuple(
            run_concurrently(
                docs.sparkSession, [partial(train_dictionary, q) for q in (0, 1)]
            )
        )
        calibration_table = (
            sample.filter(is_calibration)
            .select("quality", *_features(dictionaries))
            .toArrow()
        )
        quality, *features = (column.to_numpy() for column in calibration_table.columns)
        return cls(dictionaries, _calibrate(np.column_stack(features), quality))

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that each row's text is high quality.

        Null and empty texts get the calibrated score for a text of length zero.
        """
        terms = (
            weight * feature
            for weight, feature in zip(self.weights, _features(self.dictionaries))
        )
        return docs.withColumn("score", 1 / (1 + F.exp(-sum(terms))))


def _features(dictionaries: tuple[bytes, bytes]) -> list[Column]:
    """Return the intercept, the smoothed savings per byte, and the prior's weight in that mean."""
    bytes_saved = apply_text_udf(partial(_make_bytes_saved_fn, dictionaries), "long")
    smoothed_length = F.octet_length(sanitize_text()) + _PRIOR_BYTES
    return [F.lit(1.0), bytes_saved / smoothed_length, _PRIOR_BYTES / smoothed_length]


def _make_bytes_saved_fn(
    dictionaries: tuple[bytes, bytes],
) -> Callable[[pa.Array], pa.Array]:
    compress_negative, compress_positive = (
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, zstandard.ZstdCompressionDict(data), write_dict_id=False
        ).compress
        for data in dictionaries
    )

    def count_bytes_saved(text: bytes) -> int:
        return sum(
            len(compress_negative(chunk)) - len(compress_positive(chunk))
            for chunk in _split_into_chunks(text)
        )

    return lambda texts: pa.array(map(count_bytes_saved, _as_bytes(texts)), pa.int64())


def _split_into_chunks(text: bytes) -> list[bytes]:
    """Split the text into chunks of roughly equal size."""
    num_chunks = -(-len(text) // _CHUNK_BYTES)
    return [
        text[len(text) * i // num_chunks : len(text) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        chunks = [
            chunk
            for text in _as_bytes(block["text"])
            for chunk in _split_into_chunks(text)
        ]
        yield pa.record_batch({"chunk": pa.array(chunks, pa.binary())})


def _as_bytes(texts: pa.Array) -> np.ndarray:
    return pc.cast(texts, pa.large_binary()).to_numpy(zero_copy_only=False)


def _sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    return df.orderBy(F.xxhash64(df.columns[0]), *df.columns).limit(max_rows)


def _build_dictionary(chunks: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, chunks, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few chunks, so fall back to using them as a raw-content dictionary.
        return b"".join(chunks)


def _calibrate(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression to Platt's smoothed targets, which avoid 0 and 1 so that it converges."""
    num_positive = labels.sum()
    num_negative = (1 - labels).sum()
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + _RIDGE_PENALTY * weights @ weights / 2

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = features.T * (
            probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (targets - probs) - _RIDGE_PENALTY * weights
        )
        weights = min(
            (weights + step * step_size for step_size in (0, 1, 0.25, 0.05)), key=loss
        )
    return tuple(weights.tolist())
