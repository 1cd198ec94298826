"""Forecast each series' next month from its last four with one least-squares model over all series."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulab.functions.numbers import clip_lower
from tabulab.models.evaluation import rmse
from tabulab.models.least_squares import fit_least_squares
from tabulab.models.linear import LinearModel
from tabulab.operators.grouping import aggregate_per_key
from tabulab.operators.joins import filter_known_keys, lookup_join
from tabulab.operators.reshape import melt
from tabulab.operators.scaling import Scale, fit_scales
from tabulab.plans.sales.panel import (
    ANCHOR_BLOCKS,
    FORECAST_ANCHOR,
    SERIES_KEYS,
    SEQUENCE_LENGTH,
    load_sales_and_pairs,
    monthly_panel,
    sales_sequences,
)
from tabulab.runtime import stage
from tabulab.sources.files import write_csv

FEATURE_COLUMNS = [
    *(
        f"{name}_{step}"
        for name in ("price", "volume")
        for step in range(SEQUENCE_LENGTH)
    ),
    "median_units",
    "shop_id_level",
    "item_id_level",
]


@dataclass(frozen=True)
class SalesHistory:
    """Sales sequences for the requested shops, with ``FEATURE_COLUMNS`` and a scaled ``label``.

    Monthly units are represented by a log-transformed volume and the sequence median, so a single
    bulk order cannot dominate a forecast. Shops and items are encoded as the mean volume of their
    sequences at the anchor, so the model size stays constant as the catalogue grows.
    """

    rows: DataFrame
    scales: dict[str, Scale]

    @classmethod
    def of(
        cls, sales: DataFrame, pairs: DataFrame, are_stored: bool = False
    ) -> SalesHistory:
        """Aggregate sales by month and build feature sequences for the shops in ``pairs``.

        If ``are_stored`` is true, the sales are counted first to bound the number of aggregation
        tasks. Otherwise they are evaluated only once.
        """
        panel = stage(
            aggregate_per_key(sales, SERIES_KEYS, monthly_panel)
            if are_stored
            else monthly_panel(sales)
        )
        scales = fit_scales(panel, ["price", "units"])
        features = [
            column
            for step in range(SEQUENCE_LENGTH)
            for column in _step_features(step, scales)
        ]
        sorted_units = F.sort_array("steps.units")
        median = (
            sorted_units[(SEQUENCE_LENGTH - 1) // 2]
            + sorted_units[SEQUENCE_LENGTH // 2]
        ) / 2
        features.append(scales["units"].apply(median, "median_units"))
        label = scales["units"].apply("label", "label")
        sequences = aggregate_per_key(
            filter_known_keys(panel, pairs, "shop_id"), SERIES_KEYS, sales_sequences
        )
        features_df = base_df = stage(
            sequences.select(*SERIES_KEYS, "anchor", "steps.units", *features, label)
        )
        volume = sum(F.col(f"volume_{step}") for step in range(SEQUENCE_LENGTH))
        for key in SERIES_KEYS:
            mean_volumes = base_df.groupBy(key, "anchor").agg(
                F.avg(volume).alias(f"{key}_level")
            )
            features_df = lookup_join(features_df, stage(mean_volumes), [key, "anchor"])
        return cls(features_df, scales)

    def fit(self, before_anchor: int = FORECAST_ANCHOR) -> LinearModel | None:
        """Fit a model on the sequences before ``before_anchor``, or return None if there are none."""
        return fit_least_squares(
            self.rows.filter(F.col("anchor") < before_anchor), FEATURE_COLUMNS
        )

    def predict(
        self, model: LinearModel | None, anchor: int = FORECAST_ANCHOR
    ) -> DataFrame:
        """Return the sequences at ``anchor`` with next month's predicted units as ``prediction``."""
        prediction = self.scales["units"].undo(model.score() if model else F.lit(0.0))
        return self.rows.filter(F.col("anchor") == anchor).withColumn(
            "prediction", prediction
        )


def join_predictions_to_pairs(pairs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join each requested pair to its ``prediction``, replacing negative or missing values with 0."""
    series_predictions = stage(predictions.select(*SERIES_KEYS, "prediction"))
    return lookup_join(pairs, series_predictions, SERIES_KEYS).select(
        "pair_id",
        *SERIES_KEYS,
        F.col("prediction").isNotNull().alias("has_history"),
        F.coalesce(clip_lower("prediction"), F.lit(0.0)).alias("item_cnt_month"),
    )


def write_submission(forecast: DataFrame, output: str) -> DataFrame:
    """Write ``pair_id`` and ``item_cnt_month`` as CSV with a header, and return the written rows."""
    return write_csv(forecast.select("pair_id", "item_cnt_month"), output, "submission")


def sales_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest a model trained on the year before and two naive baselines on last year's November."""
    history = SalesHistory.of(*load_sales_and_pairs(spark, folder), are_stored=True)
    holdout_anchor = ANCHOR_BLOCKS[-2]
    scored = history.predict(history.fit(holdout_anchor), holdout_anchor)
    return compute_forecast_errors(
        scored, history.scales["units"].undo("label"), {"model": F.col("prediction")}
    )


def compute_forecast_errors(
    sequences: DataFrame, actual: Column, forecasts: dict[str, Column]
) -> DataFrame:
    """Compute RMSE and bias per ``method``: each forecast, plus last-month and mean ``units`` baselines."""
    recent_units = [F.col("units")[step] for step in range(SEQUENCE_LENGTH)]
    methods = forecasts | {
        "last_month": recent_units[-1],
        "recent_mean": sum(recent_units) / SEQUENCE_LENGTH,
    }
    predictions = sequences.select(
        actual.alias("actual"),
        *(clip_lower(prediction).alias(name) for name, prediction in methods.items()),
    )
    return (
        melt(predictions, list(methods), ["actual"], "method")
        .groupBy("method")
        .agg(
            F.count("*").alias("n"),
            rmse("actual", "value").alias("rmse"),
            F.expr("avg(value - actual) AS bias"),
        )
    )


def _step_features(step: int, scales: dict[str, Scale]) -> list[Column]:
    price = F.col("steps")[step]["price"]
    units = F.col("steps")[step]["units"]
    return [
        scales["price"].apply(
            F.coalesce(price, F.lit(scales["price"].mean)), f"price_{step}"
        ),
        (F.signum(units) * F.log1p(F.abs(units))).alias(f"volume_{step}"),
    ]
