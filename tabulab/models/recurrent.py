"""Distributed training of a recurrent network whose one-hot input may have millions of levels.

Sequences are hash-partitioned into shards by ``level``, so each level's weights (its embedding) stay in
one shard and are never collected to the driver. In each epoch, every shard runs mini-batch RMSprop on its
own sequences, and the shared weights are then averaged (McDonald et al. 2010). Epochs need no shuffle.

Each sequence has an integer ``level`` and, per time step, a fixed number of distinct ``slots`` with their
``values``.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulab.models.lstm import Lstm
from tabulab.models.training import sum_over_partitions
from tabulab.operators.joins import lookup_join
from tabulab.runtime import stage

# RMSprop's decay rate for squared gradients, and the epsilon that prevents division by zero.
_DECAY, _EPSILON = 0.9, 1e-7
_MAX_SHARDS_PER_TASK = 32
# Per-shard state: serialised rows, embeddings (``own``), shared weights, and the number of rows trained on.
# Both sets of weights are stored with their mean squared gradients.
_STATE_SCHEMA = "rows binary, own binary, shared binary, trained long"


@dataclass(frozen=True)
class RecurrentNetwork:
    """An LSTM ``layer``, its shared ``weights``, and a lookup table of embeddings keyed by ``level``."""

    layer: Lstm
    weights: np.ndarray
    levels: DataFrame

    def transform(self, sequences: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Levels not seen in training get a zero embedding."""
        layer, weights = self.layer, self.weights

        @F.arrow_udf("double")
        def predict(
            slots: pa.Array, values: pa.Array, embeddings: pa.Array
        ) -> pa.Array:
            buffer = b"".join(
                embeddings.fill_null(
                    np.zeros(4 * layer.units, "f4").tobytes()
                ).to_pylist()
            )
            row_embeddings = np.frombuffer(buffer, "f4").reshape(len(embeddings), -1)
            return pa.array(
                layer.predict(
                    weights,
                    _to_sequence_tensor(slots),
                    _to_sequence_tensor(values),
                    row_embeddings,
                ).astype(float)
            )

        joined_df = lookup_join(sequences, self.levels, ["level"])
        return joined_df.withColumn(
            "prediction", predict("slots", "values", "_own")
        ).drop("_own")


def fit_recurrent(
    sequences: DataFrame,
    layer: Lstm,
    phases: Sequence[int],
    rate: float = 0.005,
    batch_rows: int = 128,
    shard_rows: int = 2**14,
    seed: int = 0,
) -> RecurrentNetwork:
    """Minimise the squared error on ``label``, running one epoch over the rows of each listed ``phase``.

    All sequences of a level are processed by one task, so no level should have many more than
    ``shard_rows`` sequences.
    """
    train_df = stage(sequences.filter(F.col("phase").isin(*set(phases))))
    num_shards = max(math.ceil(train_df.count() / shard_rows), 2)
    parallelism = train_df.sparkSession.sparkContext.defaultParallelism
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("level", "phase", "slots", "values", "label"))
    )
    shards_df = train_df.groupBy(
        F.pmod(F.hash("level"), F.lit(num_shards)).alias("shard")
    ).agg(sorted_rows.alias("rows"))
    num_partitions = max(
        min(num_shards, parallelism), num_shards // _MAX_SHARDS_PER_TASK
    )
    state_df = shards_df.repartitionById(num_partitions, "shard")
    weights = layer.initial(seed)
    shared_state = np.float32([weights, np.zeros_like(weights)])
    for epoch, phase in enumerate(phases):
        train_epoch = partial(
            _train_shards, layer, shared_state, phase, rate, batch_rows, [seed, epoch]
        )
        state_df = stage(state_df.mapInArrow(train_epoch, _STATE_SCHEMA))
        sums = sum_over_partitions(
            state_df.select("shared", "trained"),
            partial(_weighted_sum, shared_state.size),
        )
        if np.any(sums):
            shared_state = np.float32(sums[:-1] / sums[-1]).reshape(shared_state.shape)
    embeddings_df = state_df.mapInArrow(
        _extract_level_weights, "level long, _own binary"
    )
    return RecurrentNetwork(layer, shared_state[0], stage(embeddings_df))


def _train_shards(
    layer: Lstm,
    start: np.ndarray,
    phase: int,
    rate: float,
    batch_rows: int,
    seeds: list[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard in _iter_single_rows(batches):
        serialised = (
            shard["rows"][0].as_py()
            if "own" in shard.schema.names
            else _serialize_sequences(shard["rows"].flatten())
        )
        records = np.load(io.BytesIO(serialised))
        slots, values, labels = (
            records[name].copy() for name in ("slots", "values", "label")
        )
        (levels, level_indices), shared_state = (
            np.unique(records["level"], return_inverse=True),
            start.copy(),
        )
        embedding_state = np.zeros((2, len(levels), 4 * layer.units), "f4")
        if "own" in shard.schema.names:
            embedding_state.flat = np.frombuffer(shard["own"][0].as_py(), "f4")
        shuffled_indices = np.random.default_rng(seeds).permutation(
            np.flatnonzero(records["phase"] == phase)
        )
        for indices in filter(
            len,
            np.array_split(
                shuffled_indices, max(len(shuffled_indices) // batch_rows, 1)
            ),
        ):
            batch = (
                slots[indices],
                values[indices],
                embedding_state[0, level_indices[indices]],
                labels[indices],
            )
            (d_shared, d_rows), d_embeddings = layer.gradients(
                shared_state[0], *batch
            ), np.zeros_like(embedding_state[0])
            np.add.at(d_embeddings, level_indices[indices], d_rows)
            for (weights, mean_square), gradient in (
                (shared_state, d_shared),
                (embedding_state, d_embeddings),
            ):
                mean_square += (1 - _DECAY) * (gradient**2 + _EPSILON**2 - mean_square)
                weights -= rate * gradient / np.sqrt(mean_square)
        state = {
            "own": [embedding_state.tobytes()],
            "shared": [shared_state.tobytes()],
            "trained": [len(shuffled_indices)],
        }
        yield pa.record_batch({"rows": [serialised]} | state)


def _serialize_sequences(sequences: pa.StructArray) -> bytes:
    """Serialise a shard's sequences to one binary value, so Spark need not convert them between epochs."""
    levels, phases, slots, values, labels = sequences.flatten()
    columns = {
        "level": np.asarray(levels),
        "phase": np.asarray(phases),
        "slots": _to_sequence_tensor(slots),
        "values": np.float32(_to_sequence_tensor(values)),
        "label": np.float32(labels),
    }
    records = np.empty(
        len(levels),
        [(name, array.dtype, array.shape[1:]) for name, array in columns.items()],
    )
    for name, array in columns.items():
        records[name] = array
    np.save(buffer := io.BytesIO(), records)
    return buffer.getvalue()


def _weighted_sum(size: int, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    sums = np.zeros(size + 1)
    for shard in (row for batch in batches for row in batch.to_pylist()):
        sums += shard["trained"] * np.append(np.frombuffer(shard["shared"], "f4"), 1)
    return sums


def _extract_level_weights(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard in _iter_single_rows(batches):
        levels = np.unique(
            np.load(io.BytesIO(shard["rows"][0].as_py()))["level"]
        ).astype(np.int64)
        embedding_state = np.frombuffer(shard["own"][0].as_py(), "f4").reshape(
            2, len(levels), -1
        )
        yield pa.record_batch(
            {
                "level": levels,
                "_own": [weights.tobytes() for weights in embedding_state[0]],
            }
        )


def _iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(offset, 1) for batch in batches for offset in range(len(batch)))


def _to_sequence_tensor(nested: pa.Array) -> np.ndarray:
    return (
        nested.flatten().flatten().to_numpy().reshape(len(nested), len(nested[0]), -1)
    )
