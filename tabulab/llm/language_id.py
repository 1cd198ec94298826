"""Language identification using prediction by partial matching (PPM; Cleary and Witten 1984).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in its longest
context; if it was never observed there, an escape is encoded and the model backs off to the next
shorter context, excluding the bytes already ruled out (method C with exclusion, Moffat 1990). Counts
are not updated during scoring, and the language with the shortest code length is predicted.

No training n-grams are pruned. Small trees are broadcast in full. For larger trees, only the most
frequent contexts are broadcast. The rest are sharded in Spark, and each block of texts sends its
rare windows to each relevant shard in a single compressed message.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tabulab.functions.names import unique_column_name
from tabulab.llm.arrays import (
    BoundedCache,
    offsets_from_counts,
    compress_int_arrays,
    decompress_int_arrays,
    factorize,
    segment_ids,
    to_byte_buffer,
    offsets_from_labels,
    segment_sums,
    slices_by_size,
    make_struct_array,
)
from tabulab.llm.tasks import (
    broadcast_factory,
    combine_counts,
    iter_text_blocks,
    apply_text_udf,
    sanitize_text,
    expand_struct,
)
from tabulab.operators.joins import lookup_join
from tabulab.runtime import run_concurrently, partition_count, stage

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_PREDICTION_SCHEMA = "lang_pred string, score double, bits double"
# ``data`` holds a shard's counts, a block's partially scored texts, or a block's windows for one shard.
_MESSAGE_SCHEMA = "shard long, copy long, block binary, kind long, data binary"
_COUNTS, _TEXTS, _WINDOWS = range(3)
# Smaller than the default block size because every byte expands to a 64-bit key.
_BLOCK_BYTES = 2**20
# A byte string is keyed as a leading 1 followed by its bytes; this is the key of the empty string.
_ROOT_KEY = 1
# Approximate number of n-grams per shard.
_SHARD_ENTRIES = 2**18
# Bytes of compressed windows that a task scores per batch.
_MESSAGE_BYTES = 2**20


@dataclass(frozen=True)
class ContextTree:
    """Code lengths in bits for one language, indexed by sorted keys.

    Each entry of ``grams`` is a context followed by a byte observed in it. Exclusion only removes a
    context's own bytes from the next shorter context, so its gain is a constant that is precomputed
    into ``escape_bits``.
    """

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray, counts: np.ndarray) -> ContextTree:
        """Build a tree from sorted n-grams, which must include the suffix of every n-gram."""
        contexts, context_idx, escape_counts = np.unique(
            grams >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_idx, counts) + escape_counts
        probs = counts / totals[context_idx]
        # The empty context backs off to a uniform distribution over all 256 bytes.
        backoff_probs = np.full(len(grams), 1 / 256)
        for length in range(2, 8):
            mask = grams >> 8 * length == _ROOT_KEY
            backoff_probs[mask] = probs[
                np.searchsorted(grams, _suffix_keys(grams[mask], length - 1))
            ]
        remaining_mass = 1 - np.bincount(context_idx, backoff_probs)
        return cls(
            grams,
            -np.log2(probs),
            contexts,
            -np.log2(escape_counts / totals / remaining_mass),
        )

    def code_lengths(self, windows: np.ndarray, order: int) -> np.ndarray:
        """Return the code length in bits of the last byte of each window of ``order + 1`` bytes."""
        bits = np.zeros(len(windows))
        pending_rows = np.arange(len(windows))
        for length in range(order + 1, 0, -1):
            grams = _suffix_keys(windows[pending_rows], length)
            seen, indices = _search_sorted_keys(self.grams, grams)
            bits[pending_rows[seen]] += self.gram_bits[indices]
            pending_rows = pending_rows[~seen]
            escaped, indices = _search_sorted_keys(self.contexts, grams[~seen] >> 8)
            bits[pending_rows[escaped]] += self.escape_bits[indices]
        bits[pending_rows] += 8
        return bits


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language context trees and training sizes in bytes, sorted alphabetically by language.

    ``grams`` holds the count ``n`` and the ``context`` of each (``lang``, ``gram``) pair. A context
    is either included in ``trees`` with all its counts for all languages, or omitted entirely.
    """

    order: int
    languages: tuple[str, ...]
    sizes: tuple[int, ...]
    trees: tuple[ContextTree, ...]
    grams: DataFrame
    distinct_grams: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 4,
        min_share: float = 1e-6,
        max_grams: int = 20_000_000,
    ) -> LanguageIdentifier:
        """Count contexts of up to ``order`` bytes in every ``text`` with a non-null ``lang``.

        The broadcast trees have a budget of ``1 / min_share`` n-grams per language. With many
        languages, the share is raised to keep the total within ``max_grams``. Both parameters only
        control how much is looked up through a join; neither affects code lengths.
        Duplicate rows are counted each time. Rows with a null ``lang`` or no text are ignored.
        """
        if not 0 <= order <= 6:
            raise ValueError("The order must lie between 0 and 6.")
        labelled = docs.filter("lang IS NOT NULL").select(
            "lang", sanitize_text().alias("text")
        )
        windows = labelled.mapInArrow(
            partial(_count_windows, order), "lang string, gram long, n long"
        )
        suffix_exprs = ", ".join(
            f"gram % {256**n}L + {256**n}L" for n in range(1, order + 2)
        )
        suffixes = _sum_ngram_counts(windows).withColumn(
            "gram", F.expr(f"explode(array({suffix_exprs}))")
        )
        grams = stage(_sum_ngram_counts(suffixes)).withColumn(
            "context", F.shiftright("gram", 8)
        )

        byte_counts = (
            grams.filter(F.col("context") == _ROOT_KEY).groupBy("lang").sum("n")
        )
        sizes = dict(sorted(byte_counts.take(MAX_LANGUAGES + 1)))
        if len(sizes) > MAX_LANGUAGES:
            raise ValueError(
                f"The column lang has over {MAX_LANGUAGES} distinct values."
            )
        share = max(min_share, len(sizes) * (order + 1) / max_grams)
        languages = tuple(sizes)
        distinct_grams = grams.count()
        can_broadcast_all = distinct_grams * share <= len(sizes)
        frequent = (
            grams
            if can_broadcast_all
            else _filter_top_contexts(grams, len(sizes) / share)
        )
        trees = _trees(languages, frequent.select("lang", "gram", "n").toArrow())
        return cls(
            order, languages, tuple(sizes.values()), tuple(trees), grams, distinct_grams
        )

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its posterior probability ``score``, and the code length ``bits``.

        A language's prior is its share of the training bytes, and ties are broken alphabetically.
        If the best code is no shorter than the raw text (an unknown script or noise, for example),
        the text matches no language and gets the closest one with score 0.
        Texts that are null or contain no letters get ``und``, score 0 and null bits, as do all texts
        if the model has no languages.
        """
        if sum(len(tree.grams) for tree in self.trees) == self.distinct_grams:
            predictor = partial(
                _Predictor, self.order, self.languages, self.sizes, self.trees
            )
            return expand_struct(
                docs,
                apply_text_udf(predictor, _PREDICTION_SCHEMA, "text", _BLOCK_BYTES),
                _PREDICTION_SCHEMA,
            )
        # Join on the digest so that the text is shuffled only if the caller uses it downstream.
        key_col = unique_column_name("digest", docs)
        result_col = unique_column_name("prediction", docs)
        keyed = docs.withColumn(key_col, F.unhex(F.sha2(sanitize_text(), 256)))
        predictions = self._predictions(
            keyed.select(F.col(key_col).alias("digest"), sanitize_text().alias("text"))
        )
        joined = lookup_join(
            keyed, stage(predictions.toDF(key_col, result_col)), [key_col]
        )
        return expand_struct(joined, F.col(result_col), _PREDICTION_SCHEMA).drop(
            key_col, result_col
        )

    def _predictions(self, texts: DataFrame) -> DataFrame:
        """Return one ``prediction`` per ``digest``, using shards for contexts that are not broadcast.

        Shards are replicated until there is one replica per input partition, so the message volume
        per replica does not grow with the corpus.
        """
        num_shards = math.ceil(self.distinct_grams / _SHARD_ENTRIES)
        num_tasks = max(partition_count(texts), 1)
        lookup = _ShardedLookup(
            self.order,
            self.languages,
            self.sizes,
            num_shards,
            math.ceil(num_tasks / num_shards),
        )
        get_scorer = broadcast_factory(
            partial(_CodeLengthScorer, self.order, self.trees)
        )
        messages = texts.mapInArrow(
            partial(lookup.send, get_scorer), _MESSAGE_SCHEMA
        ).union(lookup.counts(self.grams))
        routed = messages.withColumn(
            "place", (F.col("copy") * num_shards + F.col("shard")).cast("int")
        )
        by_shard = routed.repartitionById(num_tasks, "place").groupBy("place")
        by_block = by_shard.applyInArrow(
            lambda group: lookup.answer(group), _MESSAGE_SCHEMA
        ).groupBy("block")
        schema = f"digest binary, prediction struct<{_PREDICTION_SCHEMA}>"
        return by_block.applyInArrow(
            lambda group: lookup.predict(group), schema
        ).dropDuplicates(["digest"])


def cross_fit_predict_languages(docs: DataFrame, **options) -> DataFrame:
    """Apply ``LanguageIdentifier.transform`` out of fold, so no model scores a text it was trained on.

    Texts are split into two folds by hash, which keeps duplicates together. Each fold is scored by a
    model trained on the other, so an incorrect ``lang`` label cannot leak into its own prediction.
    Unlabelled texts are scored by the model with more training data.
    Also adds ``stated_bytes``: the scoring model's number of training bytes for the row's ``lang``.
    ``options`` are passed to ``fit``.
    """
    hash_fold = F.pmod(F.xxhash64(sanitize_text()), F.lit(2))
    fit_tasks = (
        partial(LanguageIdentifier.fit, docs.filter(hash_fold != fold), **options)
        for fold in (0, 1)
    )
    models = run_concurrently(docs.sparkSession, fit_tasks)
    larger_model_idx = int(sum(models[1].sizes) > sum(models[0].sizes))
    assigned_fold = F.when(F.col("lang").isNull(), larger_model_idx).otherwise(
        hash_fold
    )

    def predict_fold(fold: int) -> DataFrame:
        model = models[fold]
        lang_pos = F.array_position(
            F.lit(list(model.languages)).cast("array<string>"), F.col("lang")
        )
        train_bytes = F.lit([0, *model.sizes]).cast("array<long>")[
            F.coalesce(lang_pos, F.lit(0)).cast("int")
        ]
        return model.transform(docs.filter(assigned_fold == fold)).withColumn(
            "stated_bytes", train_bytes
        )

    return predict_fold(0).union(predict_fold(1))


@dataclass(frozen=True)
class _ShardedLookup:
    """Distributed scoring of windows whose contexts are not broadcast.

    Contexts are sharded by their last two bytes, which colocates all of a window's backoff contexts.
    The few shorter contexts are replicated to every shard. Each window is sent with the row index of
    its text within the block.
    """

    order: int
    languages: tuple[str, ...]
    sizes: tuple[int, ...]
    shards: int
    copies: int

    def counts(self, grams: DataFrame) -> DataFrame:
        """Return one message per shard replica, containing that shard's n-gram counts."""
        home_shard = F.array(self._shard(F.col("context")))
        all_shards = F.sequence(F.lit(0).cast("long"), F.lit(self.shards - 1))
        shard_ids = F.when(F.col("context") < 256**2, all_shards).otherwise(home_shard)
        lang_idx = F.array_position(F.lit(list(self.languages)), F.col("lang")) - 1
        sharded = grams.select(
            F.explode(shard_ids).alias("shard"), lang_idx.alias("lang"), "gram", "n"
        )

        def serialize_shard(table: pa.Table) -> pa.Table:
            table = table.sort_by([("lang", "ascending"), ("gram", "ascending")])
            data = compress_int_arrays(
                np.array([table[name].to_numpy() for name in ("gram", "lang", "n")])
            )
            return pa.table({"shard": table["shard"][:1], "data": [data]})

        serialized = sharded.groupBy("shard").applyInArrow(
            serialize_shard, "shard long, data binary"
        )
        replica_expr = f"explode(sequence(0L, {self.copies - 1}))"
        return serialized.selectExpr(
            "shard", replica_expr, "X''", f"{_COUNTS}L", "data"
        )

    def send(
        self,
        get_scorer: Callable[[], _CodeLengthScorer],
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield each block's rare windows by shard; its partially scored texts pass through one shard."""
        partition_id = TaskContext.get().partitionId()
        for block_idx, block in enumerate(iter_text_blocks(batches, _BLOCK_BYTES)):
            texts = np.empty(len(block), self._text)
            round_robin_idx = partition_id + block_idx
            texts["digest"] = to_byte_buffer(block["digest"])[0].view(
                self._text["digest"]
            )
            texts["n_bytes"] = pc.binary_length(block["text"])
            texts["has_letter"] = _has_letter(block["text"])
            texts["bits"], rare_windows = get_scorer().partial_codes(block["text"])
            shard_ids = self._shard(rare_windows[0] >> 8)
            sort_idx = np.lexsort([rare_windows[0], shard_ids])
            rare_windows = rare_windows[:, sort_idx]
            shard_ids = shard_ids[sort_idx]
            messages = [(round_robin_idx % self.shards, _TEXTS, texts.tobytes())]
            for start, end in pairwise(offsets_from_labels(shard_ids)):
                messages.append(
                    (
                        shard_ids[start],
                        _WINDOWS,
                        compress_int_arrays(rare_windows[:, start:end]),
                    )
                )
            target_shards, kinds, payloads = zip(*messages)
            block_id = xxh3_128_digest(
                texts["digest"].tobytes(), seed=partition_id << 32 | block_idx
            )
            yield pa.record_batch(
                {
                    "shard": np.array(target_shards, np.int64),
                    "copy": [round_robin_idx % self.copies] * len(target_shards),
                    "block": [block_id] * len(target_shards),
                    "kind": kinds,
                    "data": payloads,
                }
            )

    def answer(self, messages: pa.Table) -> pa.Table:
        """Replace the windows in one shard's messages with their total code length per text."""
        messages = messages.drop_columns("place")
        counts, texts, requests = (
            _filter_by_kind(messages, kind) for kind in (_COUNTS, _TEXTS, _WINDOWS)
        )
        grams, lang_ids, gram_counts = decompress_int_arrays(
            counts["data"][0].as_py(), 3
        )
        trees = [
            ContextTree.of(grams[a:b], gram_counts[a:b])
            for a, b in pairwise(offsets_from_labels(lang_ids))
        ]
        scorer = _CodeLengthScorer(self.order, trees)
        payloads = []
        for rows in slices_by_size(
            pc.binary_length(requests["data"]).to_numpy(), _MESSAGE_BYTES
        ):
            payloads += self._sums(
                scorer,
                [
                    decompress_int_arrays(data, 3)
                    for data in requests["data"][rows].to_pylist()
                ],
            )
        responses = requests.drop_columns("data").append_column(
            "data", pa.array(payloads, texts["data"].type)
        )
        return pa.concat_tables([texts, responses])

    def predict(self, messages: pa.Table) -> pa.Table:
        """Add shard responses to a block's partial scores in a fixed order, then predict languages."""
        text_data, *responses = messages.sort_by(
            [("kind", "ascending"), ("shard", "ascending")]
        )["data"].to_pylist()
        texts = np.frombuffer(text_data, self._text)
        shard_sums = np.frombuffer(b"".join(responses), self._answer)
        bits = texts["bits"].copy()
        np.add.at(bits, shard_sums["row"], shard_sums["bits"])
        predictions = _predict(
            self.languages,
            self.sizes,
            bits.T,
            texts["n_bytes"],
            pa.array(texts["has_letter"]),
        )
        return pa.table({"digest": texts["digest"].tolist(), "prediction": predictions})

    def _sums(
        self, scorer: _CodeLengthScorer, requests: Sequence[np.ndarray]
    ) -> list[bytes]:
        windows, rows, counts = np.hstack(requests)
        codes, text_keys = factorize(
            segment_ids(np.array([request.shape[1] for request in requests])) << 32
            | rows
        )
        sums, text_keys = np.empty(len(text_keys), self._answer), text_keys.to_numpy()
        sums["row"] = text_keys & 2**32 - 1
        for lang_idx, bits in enumerate(scorer.window_bits(pa.array(windows))):
            sums["bits"][:, lang_idx] = np.bincount(codes, bits * counts)
        return [
            sums[start:end].tobytes()
            for start, end in pairwise(offsets_from_labels(text_keys >> 32))
        ]

    def _shard(self, contexts):
        """Return the shard ID of each context. Accepts a NumPy array or a Spark column."""
        return contexts % 256**2 * 40503 % 65537 % self.shards

    @property
    def _text(self) -> np.dtype:
        bits_field = "bits", self._answer["bits"]
        return np.dtype(
            [("digest", "V32"), ("n_bytes", "<i8"), ("has_letter", "?"), bits_field]
        )

    @property
    def _answer(self) -> np.dtype:
        return np.dtype([("row", "<i4"), ("bits", "<f8", (len(self.languages),))])


class _CodeLengthScorer:
    """Computes per-language code lengths for blocks of texts, caching the results by window."""

    def __init__(self, order: int, trees: Sequence[ContextTree]):
        def compute_window_bits(windows: pa.Array) -> pa.Array:
            bits = [tree.code_lengths(windows.to_numpy(), order) for tree in trees]
            return pa.StructArray.from_arrays(bits, [str(i) for i in range(len(trees))])

        self._order, self._trees = order, trees
        self._window_bits = BoundedCache(compute_window_bits, max_bytes=16 * 2**20)

    @cached_property
    def _contexts(self) -> np.ndarray:
        return np.unique(np.concatenate([tree.contexts for tree in self._trees]))

    def window_bits(self, windows: pa.Array) -> Iterator[np.ndarray]:
        """Yield one array of window code lengths per language."""
        encoded = self._window_bits(windows)
        indices = encoded.indices.to_numpy().astype(np.intp)
        return (
            lang_bits.to_numpy()[indices] for lang_bits in encoded.dictionary.flatten()
        )

    def bits(self, windows: pa.Array, offsets: np.ndarray) -> np.ndarray:
        """Return the total code length of each segment of windows, with one row per language."""
        return np.array(
            [
                segment_sums(lang_bits, offsets)
                for lang_bits in self.window_bits(windows)
            ]
        )

    def partial_codes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code lengths over the contexts in the trees, and the unscored windows.

        The unscored windows are an array with three rows: window, text index and occurrence count.
        """
        windows, offsets = _byte_windows(texts, self._order)
        codes, uniques = factorize(windows)
        in_trees = _search_sorted_keys(
            self._contexts, _suffix_keys(uniques.to_numpy() >> 8, self._order)
        )[0][codes]
        in_tree_counts = segment_sums(in_trees, offsets)
        pairs = segment_ids(np.diff(offsets) - in_tree_counts) << 32 | codes[~in_trees]
        pairs, counts = np.unique(pairs, return_counts=True)
        rare_windows = np.array(
            [uniques.to_numpy()[pairs & 2**32 - 1], pairs >> 32, counts]
        )
        return (
            self.bits(windows.filter(in_trees), offsets_from_counts(in_tree_counts)).T,
            rare_windows,
        )


class _Predictor:
    """Predicts languages for blocks of texts using fully broadcast trees."""

    def __init__(
        self,
        order: int,
        languages: Sequence[str],
        sizes: Sequence[int],
        trees: Sequence[ContextTree],
    ):
        self._order = order
        self._languages = languages
        self._sizes = sizes
        self._coder = _CodeLengthScorer(order, trees)

    def __call__(self, texts: pa.Array) -> pa.Array:
        if not self._languages:
            return pa.array(
                [{"lang_pred": UNDETERMINED, "score": 0.0, "bits": None}] * len(texts)
            )
        windows, offsets = _byte_windows(texts, self._order)
        bits = self._coder.bits(windows, offsets)
        return _predict(
            self._languages, self._sizes, bits, np.diff(offsets), _has_letter(texts)
        )


def _predict(
    languages: Sequence[str],
    sizes: Sequence[int],
    bits: np.ndarray,
    n_bytes: np.ndarray,
    has_letter: pa.Array,
) -> pa.Array:
    bits_with_prior = bits - np.log2(sizes)[:, None]
    best_idx = bits_with_prior.argmin(axis=0)
    posterior = 1 / np.exp2(bits_with_prior.min(axis=0) - bits_with_prior).sum(axis=0)
    best_bits = bits[best_idx, np.arange(len(n_bytes))]
    posterior[best_bits >= 8 * n_bytes] = 0
    return make_struct_array(
        lang_pred=pc.if_else(
            has_letter, pa.array(languages).take(best_idx), UNDETERMINED
        ),
        score=pc.if_else(has_letter, posterior, 0.0),
        bits=pc.if_else(has_letter, best_bits, None),
    )


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\p{L}")


def _filter_by_kind(messages: pa.Table, kind: int) -> pa.Table:
    return messages.filter(pc.equal(messages["kind"], kind))


def _trees(languages: Sequence[str], grams: pa.Table) -> Iterator[ContextTree]:
    for language in languages:
        lang_grams = grams.filter(pc.equal(grams["lang"], language)).sort_by("gram")
        yield ContextTree.of(lang_grams["gram"].to_numpy(), lang_grams["n"].to_numpy())


def _filter_top_contexts(grams: DataFrame, max_grams: float) -> DataFrame:
    """Keep all n-grams of the most frequent contexts, up to ``max_grams`` in total.

    A suffix is at least as frequent as its context, so the suffixes of kept contexts are also kept.
    """
    freq_bucket = F.floor(16 * F.log2(F.sum("n"))).alias("level")
    contexts = stage(
        grams.groupBy("context").agg(freq_bucket, F.count("*").alias("width"))
    )
    bucket_sizes = dict(
        sorted(contexts.groupBy("level").sum("width").collect(), reverse=True)
    )
    top_buckets = [
        bucket
        for bucket, total in zip(bucket_sizes, accumulate(bucket_sizes.values()))
        if total <= max_grams
    ]
    return grams.join(
        contexts.filter(F.col("level").isin(top_buckets)), "context", "semi"
    )


def _byte_windows(texts: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Return each byte and its ``order`` preceding bytes packed into an integer, plus text offsets.

    Texts are left-padded with 0xFF, which never occurs in UTF-8.
    """
    data, offsets = to_byte_buffer(texts)
    padded = np.concatenate([np.zeros(8, np.uint8), data])
    windows = (
        np.ndarray(len(data), ">i8", padded, offset=1, strides=1)
        & 256 ** (order + 1) - 1
    )
    for pos in range(order):
        windows[offsets[:-1][np.diff(offsets) > pos] + pos] |= 256 ** (
            order + 1
        ) - 256 ** (pos + 1)
    return pa.array(windows), offsets


def _count_windows(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def count_block(block: pa.RecordBatch, language: pa.Scalar) -> pa.Table:
        windows, _ = _byte_windows(
            block["text"].filter(pc.equal(block["lang"], language)), order
        )
        grams, counts = windows.value_counts().flatten()
        return pa.table(
            {"lang": pa.repeat(language, len(grams)), "gram": grams, "n": counts}
        )

    blocks = iter_text_blocks(batches, _BLOCK_BYTES)
    return combine_counts(
        count_block(block, language)
        for block in blocks
        for language in block["lang"].unique()
    )


def _sum_ngram_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _suffix_keys(keys: np.ndarray, length: int) -> np.ndarray:
    return keys & 256**length - 1 | 256**length


def _search_sorted_keys(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``keys`` found in ``sorted_keys``, and the indices of those matches."""
    indices = np.searchsorted(sorted_keys, keys)
    found = indices < len(sorted_keys)
    found[found] = sorted_keys[indices[found]] == keys[found]
    return found, indices[found]
