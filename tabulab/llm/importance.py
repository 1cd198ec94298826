"""Select documents that resemble a target corpus by importance resampling (Xie et al. 2023).

Both corpora are reduced to hashed word n-gram counts. A text's weight is the sum of its n-grams' log
ratios, looked up in one small array. Taking the top weights after adding Gumbel noise samples without
replacement. Logarithms are stored as integer thousandths so that sums are order-independent.

The cutoff is found without a global sort. Approximate quantiles give a range around it, exact counts
confirm or widen that range, and only the rows within it are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tabulab.llm.arrays import (
    BoundedCache,
    WordArray,
    offsets_from_counts,
    from_byte_buffer,
    concat_ranges,
    to_byte_buffer,
    segment_sums,
    make_struct_array,
)
from tabulab.llm.tasks import (
    broadcast_factory,
    iter_text_blocks,
    apply_text_udf,
    sanitize_text,
    expand_struct,
)
from tabulab.operators.ordering import with_position
from tabulab.runtime import run_concurrently, stage

_WEIGHT_SCHEMA = "n_words long, n_features long, weight long"
_WEIGHT_UNITS_PER_NAT = 1000
# Byte lookup table that lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_CASE_FOLD_TABLE = np.arange(256, dtype=np.uint8)
_CASE_FOLD_TABLE[:128] = [
    ord(c.lower() if c.isalnum() else " ") for c in map(chr, range(128))
]
_MARGIN_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class ImportanceWeights:
    """Per-bucket log ratios (``gains``) of smoothed feature frequency in the target to that in the corpus.

    A word is a maximal run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    A feature is a space-joined n-gram of 1 to ``max_words`` words, and its bucket is its CRC-32
    modulo the number of buckets.
    """

    gains: np.ndarray
    max_words: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        target: DataFrame,
        buckets: int = 10_000,
        max_words: int = 2,
    ) -> ImportanceWeights:
        """Fit on the ``text`` column of both DataFrames, counting repeated features and duplicate rows.

        Counts use add-one smoothing, so an input with no words yields the uniform distribution.
        """
        get_hasher = broadcast_factory(partial(_FeatureHasher, buckets, max_words))

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(buckets, np.int64)
            for block in iter_text_blocks(batches):
                counts += get_hasher().counts(block["text"])
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        def compute_smoothed_counts(df: DataFrame) -> np.ndarray:
            counts = df.select(sanitize_text().alias("text")).mapInArrow(
                count_partition, "bucket long, n long"
            )
            return (
                np.bincount(
                    *counts.groupBy("bucket").sum("n").toArrow().columns, buckets
                )
                + 1.0
            )

        corpus_counts, target_counts = run_concurrently(
            docs.sparkSession,
            (partial(compute_smoothed_counts, df) for df in (docs, target)),
        )
        ratios = (
            target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
        )
        return cls(
            np.array(
                [
                    math.floor(_WEIGHT_UNITS_PER_NAT * math.log(ratio))
                    for ratio in ratios
                ]
            ),
            max_words,
        )

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words``, ``n_features`` and ``weight`` (summed log ratios); all are 0 for a text with no words."""

        def make_weight_fn():
            return partial(
                _FeatureHasher(len(self.gains), self.max_words).weights, self.gains
            )

        return expand_struct(
            docs, apply_text_udf(make_weight_fn, _WEIGHT_SCHEMA), _WEIGHT_SCHEMA
        )


def resample(
    weighted: DataFrame, percent: float = 10, min_words: int = 20, seed: int = 0
) -> DataFrame:
    """Sample ``percent`` of the rows with at least ``min_words`` words, rounded down; add ``score`` and ``rank``.

    The score is ``weight`` plus Gumbel noise derived from the seed and ``doc_id``. The top-scoring rows
    are selected and ranked from 1; all others get a null rank. Ties are broken by ascending id. A null
    id is hashed as an empty string and sorts last among ties, and duplicate rows get distinct ranks.
    All columns are staged, so drop the text column first unless it is needed.
    """
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    scored = weighted.withColumn(
        "score",
        F.col("weight") + F.floor(-_WEIGHT_UNITS_PER_NAT * F.ln(-F.ln(uniform))),
    )
    sort_fields = {
        "loss": -F.col("score"),
        "is_unnamed": F.col("doc_id").isNull(),
        "name": F.coalesce("doc_id", F.lit(0)).cast("long"),
        "copy": F.monotonically_increasing_id(),
    }
    sort_key = F.when(
        F.col("n_words") >= min_words,
        F.struct(*(col.alias(name) for name, col in sort_fields.items())),
    )
    keyed = stage(scored.select(F.struct("*").alias("row"), sort_key.alias("key")))
    eligible_keys = keyed.filter("key IS NOT NULL").select("key.*")
    num_eligible = eligible_keys.count()
    sample_size = int(percent * num_eligible // 100)
    is_sampled = F.lit(False)
    if sample_size:
        cutoff_row = find_nth_row(eligible_keys, sample_size, num_eligible)
        cutoff = F.struct(*map(F.lit, cutoff_row)).cast(eligible_keys.schema)
        is_sampled = (F.col("key") <= cutoff).eqNullSafe(True)
    sampled, _ = with_position(
        keyed.filter(is_sampled), [f"key.{name}" for name in sort_fields]
    )
    combined = sampled.unionByName(keyed.filter(~is_sampled), allowMissingColumns=True)
    return combined.select(
        F.col("row").withField("rank", F.col("position") + 1).alias("row")
    ).select("row.*")


def find_nth_row(
    keys: DataFrame, n: int, total: int, accuracy: int = 10_000, margin: float = 2e-4
) -> Row:
    """Return the ``n``-th (1-based) of ``total`` distinct rows, ordered by all columns.

    The first column must be an integer. The quantile sketch has a relative error of about
    ``1 / accuracy``. The initial search range extends ``margin`` to either side of the target quantile
    and grows fourfold on each retry. Neither setting affects the result.
    """
    leading_col = keys[0]
    margins = margin * _MARGIN_GROWTH_FACTOR ** np.arange(
        math.ceil(-math.log(margin, _MARGIN_GROWTH_FACTOR))
    )
    quantiles = np.clip(n / total + np.concatenate([-margins, margins]), 0, 1).tolist()
    bounds = keys.select(F.percentile_approx(leading_col, quantiles, accuracy)).first()[
        0
    ]
    for low, high in [*zip(bounds, bounds[len(margins) :]), (-(2**63), 2**63 - 1)]:
        num_below, num_above = keys.select(
            F.count_if(leading_col < low), F.count_if(leading_col > high)
        ).first()
        if num_below < n <= total - num_above:
            break
    candidates, _ = with_position(
        keys.filter(leading_col.between(low, high)), keys.columns
    )
    return (
        candidates.filter(F.col("position") == n - num_below - 1)
        .drop("position")
        .first()
    )


class _FeatureHasher:
    """Hashes the word n-grams in batches of text, caching the bucket of each n-gram."""

    def __init__(self, buckets: int, max_words: int):
        def hash_features(features: pa.Array) -> pa.Array:
            checksums = map(
                zlib.crc32, features.cast(pa.binary()).to_numpy(zero_copy_only=False)
            )
            return pa.array(np.fromiter(checksums, np.int64) % buckets)

        self._buckets = buckets
        self._max_words = max_words
        self._hashed = BoundedCache(hash_features, 16 * 2**20)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Count the features in each bucket across all texts."""
        return sum(
            np.bincount(buckets, minlength=self._buckets)
            for buckets, _ in self._by_length(texts)
        )

    def weights(self, gains: np.ndarray, texts: pa.Array) -> pa.Array:
        """Return each text's word count, feature count and weight."""
        ngrams = list(self._by_length(texts))
        return make_struct_array(
            n_words=ngrams[0][1],
            n_features=sum(counts for _, counts in ngrams),
            weight=sum(
                segment_sums(gains[buckets], offsets_from_counts(counts))
                for buckets, counts in ngrams
            ),
        )

    def _by_length(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, for each n-gram length, the bucket of every n-gram and the number of n-grams per text."""
        data, offsets = to_byte_buffer(texts)
        words = WordArray.of(
            from_byte_buffer(_CASE_FOLD_TABLE[data], offsets, pa.string())
        )
        for length in range(1, self._max_words + 1):
            counts = np.maximum(words.counts - length + 1, 0)
            ngram_starts = concat_ranges(words.bounds[:-1], counts)
            ngram_words = (words.values.take(ngram_starts + i) for i in range(length))
            features = (
                pc.binary_join_element_wise(*ngram_words, " ")
                if length > 1
                else words.values
            )
            yield self._hashed(features).dictionary_decode().to_numpy(), counts
