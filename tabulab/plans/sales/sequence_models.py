"""Models that forecast next month's units using per-shop and per-item weights."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulab.functions.numbers import clip_lower
from tabulab.models.evaluation import RMSE
from tabulab.models.fixed_effects import (
    FixedEffects,
    fit_fixed_effects,
    fit_random_effects,
)
from tabulab.models.linear import INTERCEPT
from tabulab.models.lstm import Lstm
from tabulab.models.recurrent import RecurrentNetwork, fit_recurrent
from tabulab.operators.reshape import union_with_label
from tabulab.plans.sales.forecast import compute_forecast_errors
from tabulab.plans.sales.panel import (
    ANCHOR_BLOCKS,
    SERIES_KEYS,
    SEQUENCE_LENGTH,
    SequenceEncoder,
    load_sales_and_pairs,
    sales_sequences,
)
from tabulab.runtime import run_concurrently, stage
from tabulab.sources.files import create_literal_df

LABELLED_ANCHORS = ANCHOR_BLOCKS[:-1]
MEMORY_UNITS = 32
EPOCHS_PER_ANCHOR = 13
LEARNING_RATE = 0.005

_MEASURES = [
    (name, step) for name in ("price", "units") for step in range(SEQUENCE_LENGTH)
]
_FEATURE_COLUMNS = [f"{name}_{step}" for name, step in _MEASURES]
_TERMS_SCHEMA = "term string, term_id bigint, weight double"


@dataclass(frozen=True)
class OneHotSequences:
    """Sales sequences for the requested shops and items, with features and a scaled ``label``.

    The features match ``sales_sequence_vectors``, except that the item is stored separately as
    ``level``, because it is the only feature whose cardinality grows.
    """

    rows: DataFrame
    coding: SequenceEncoder

    @classmethod
    def of(cls, sales: DataFrame, pairs: DataFrame) -> OneHotSequences:
        """Aggregate sales by month and encode each sequence, imputing missing prices with the mean."""
        encoder = SequenceEncoder.of(sales, pairs)
        steps = F.col("steps")
        scaled_columns = (
            encoder.scales[name].apply(steps[step][name], f"{name}_{step}")
            for name, step in _MEASURES
        )
        base_df = encoder.coded(sales_sequences).select(
            *SERIES_KEYS,
            "anchor",
            "shop_code",
            "steps.units",
            F.col("label").alias("actual"),
            encoder.scales["units"].apply("label", "label"),
            *scaled_columns,
        )
        month_offset = encoder.shops
        price_slot = encoder.shops + SEQUENCE_LENGTH
        features_df = base_df.fillna(
            0, [f"price_{step}" for step in range(SEQUENCE_LENGTH)]
        ).withColumns(
            {
                "level": F.col("item_id"),
                "phase": F.col("anchor"),
                "slots": _array_per_step(
                    f"int(shop_code), {month_offset} + {{0}}, {price_slot}, {price_slot + 1}"
                ),
                "values": _array_per_step("1D, 1D, price_{0}, units_{0}"),
            }
        )
        return cls(stage(features_df), encoder)

    def regression(
        self, anchors: Sequence[int] = LABELLED_ANCHORS
    ) -> FixedEffects | None:
        """Fit a fixed-effects regression on the sequences at ``anchors``, or return None if there are none."""
        return fit_fixed_effects(
            self.at(anchors), _FEATURE_COLUMNS, narrow="shop_id", wide="item_id"
        )

    def shrunken_regression(
        self, anchors: Sequence[int] = LABELLED_ANCHORS
    ) -> FixedEffects | None:
        """Like ``regression``, but shrink the weights of items with few sequences towards 0."""
        return fit_random_effects(
            self.at(anchors), _FEATURE_COLUMNS, narrow="shop_id", wide="item_id"
        )

    def network(self, anchors: Sequence[int] = LABELLED_ANCHORS) -> RecurrentNetwork:
        """Train a single LSTM network on each anchor's sequences in turn."""
        phases = [anchor for anchor in anchors for _ in range(EPOCHS_PER_ANCHOR)]
        layer = Lstm(self.coding.shops + SEQUENCE_LENGTH + 2, MEMORY_UNITS)
        return fit_recurrent(self.rows, layer, phases, LEARNING_RATE)

    def at(self, anchors: Sequence[int]) -> DataFrame:
        """Return the sequences at the given anchors."""
        return self.rows.filter(F.col("anchor").isin(*anchors))

    def predicted_units(self) -> Column:
        """Convert the scaled ``prediction`` back to units, clipping negative values to 0."""
        return clip_lower(self.coding.scales["units"].undo("prediction"))


def sales_sparse_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Regress next month's units on shop, item and per-step price and units, and return the coefficients."""
    sequences = OneHotSequences.of(*load_sales_and_pairs(spark, folder))
    if (model := sequences.regression()) is None:
        return create_literal_df(
            spark, [], f"{_TERMS_SCHEMA}, n bigint, train_rmse double"
        )
    slopes = [(*term, weight) for term, weight in zip(_MEASURES, model.linear.weights)]
    linear_terms = create_literal_df(
        spark, [(INTERCEPT, 0, model.linear.intercept), *slopes], _TERMS_SCHEMA
    )
    effects_by_term = {
        key.removesuffix("_id"): df.toDF("term_id", "weight")
        for key, df in model.effects.items()
    }
    effects = union_with_label("term", effects_by_term)
    n, train_rmse = (
        model.transform(sequences.at(LABELLED_ANCHORS))
        .select(F.count("*"), RMSE.column())
        .first()
    )
    return linear_terms.union(effects).withColumns(
        {"n": F.lit(n).cast("long"), "train_rmse": F.lit(train_rmse)}
    )


def sales_recurrent_network(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the following month's units for every sequence with an LSTM network."""
    sequences = OneHotSequences.of(*load_sales_and_pairs(spark, folder))
    predicted_units = sequences.predicted_units().alias("predicted_units")
    scored = sequences.network().transform(sequences.rows)
    return scored.select(
        *SERIES_KEYS, "anchor", F.col("actual").alias("label"), predicted_units
    )


def sales_sequence_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each model, trained on the year before, and two naive baselines on last year's November."""
    sequences = OneHotSequences.of(*load_sales_and_pairs(spark, folder))
    train_anchors = LABELLED_ANCHORS[:-1]
    holdout_df = sequences.at(LABELLED_ANCHORS[-1:])
    trainers = {
        "sparse_regression": sequences.regression,
        "shrunken_regression": sequences.shrunken_regression,
        "recurrent_network": sequences.network,
    }
    fitted_models = run_concurrently(
        spark, (partial(fit, train_anchors) for fit in trainers.values())
    )
    models = {name: model for name, model in zip(trainers, fitted_models) if model}
    for name, model in models.items():
        holdout_df = model.transform(holdout_df).withColumn(
            name, sequences.predicted_units()
        )
    return compute_forecast_errors(
        holdout_df, F.col("actual"), {name: F.col(name) for name in models}
    )


def _array_per_step(template: str) -> Column:
    return F.array(
        *(F.expr(f"array({template.format(step)})") for step in range(SEQUENCE_LENGTH))
    )
