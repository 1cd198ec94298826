"""Build the monthly shop-item panel and the training sequences for forecasting."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulab.functions.dates import month_block_start
from tabulab.functions.numbers import finite_sum, positive_or_null
from tabulab.operators.encoding import build_label_codes
from tabulab.operators.grouping import aggregate_per_key
from tabulab.operators.joins import filter_known_keys, lookup_join
from tabulab.operators.panel import asof_join, sequences
from tabulab.operators.reshape import union_with_label
from tabulab.operators.scaling import Scale, fit_scales
from tabulab.runtime import run_concurrently, stage
from tabulab.sources.files import load_table

SERIES_KEYS = ["shop_id", "item_id"]
FIRST_MONTH = date(2013, 1, 1)
# Sequences cover July to October of each year; the forecast target is November of the final year.
ANCHOR_BLOCKS = (6, 18, 30)
SEQUENCE_LENGTH = 4
FORECAST_ANCHOR = ANCHOR_BLOCKS[-1]
FORECAST_BLOCK = FORECAST_ANCHOR + SEQUENCE_LENGTH


def load_sales_and_pairs(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Load the daily sales and the shop-item pairs to forecast."""
    return load_table(spark, folder, "daily_sales"), load_table(
        spark, folder, "forecast_pairs"
    )


def monthly_panel(sales: DataFrame) -> DataFrame:
    """Aggregate sales to total ``units`` and mean valid ``price`` per shop, item and block."""
    return sales.groupBy(*SERIES_KEYS, "date_block_num").agg(
        finite_sum("item_cnt_day").alias("units"),
        F.avg(positive_or_null("item_price")).alias("price"),
    )


def sales_sequences(panel: DataFrame) -> DataFrame:
    """Build one row of four ``steps`` per series and anchor. ``label`` is null at the forecast anchor."""
    sequences_df = sequences(
        panel,
        SERIES_KEYS,
        "date_block_num",
        "units",
        "price",
        ANCHOR_BLOCKS,
        SEQUENCE_LENGTH,
    )
    return sequences_df.withColumn(
        "label", F.when(F.col("anchor") != FORECAST_ANCHOR, F.col("label"))
    )


def sequence_steps(panel: DataFrame) -> DataFrame:
    """Build the sequences and explode them to one row per ``step``."""
    steps = sales_sequences(panel).select(
        "*", F.posexplode("steps").alias("step", "values")
    )
    block = F.col("anchor") + F.col("step")
    return steps.select(
        *SERIES_KEYS,
        "anchor",
        "step",
        block.alias("date_block_num"),
        F.month(month_block_start(block, FIRST_MONTH)).alias("block_month"),
        F.year(month_block_start(block, FIRST_MONTH)).alias("block_year"),
        "values.*",
        "label",
    )


@dataclass(frozen=True)
class SequenceEncoder:
    """The monthly panel, its fitted scales, and label encodings for the shops and items to forecast."""

    panel: DataFrame
    scales: dict[str, Scale]
    codes: dict[str, DataFrame]
    shops: int
    items: int

    @classmethod
    def of(cls, sales: DataFrame, pairs: DataFrame) -> SequenceEncoder:
        """Fit the scales on all sales and the label encodings on the requested pairs."""
        panel, (shop_codes, num_shops), (item_codes, num_items) = run_concurrently(
            sales.sparkSession,
            [
                lambda: stage(aggregate_per_key(sales, SERIES_KEYS, monthly_panel)),
                lambda: build_label_codes(pairs, "shop_id", "shop_code"),
                lambda: build_label_codes(pairs, "item_id", "item_code"),
            ],
        )
        codes = {"shop_id": shop_codes, "item_id": item_codes}
        return cls(
            panel, fit_scales(panel, ["price", "units"]), codes, num_shops, num_items
        )

    def coded(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``transform`` to the series of known shops and items, and add ``shop_code`` and ``item_code``."""

        def join_codes(df: DataFrame, how: str) -> DataFrame:
            for key, codes in self.codes.items():
                df = lookup_join(df, codes, [key], how)
            return df

        return join_codes(
            aggregate_per_key(join_codes(self.panel, "semi"), SERIES_KEYS, transform),
            "inner",
        )


def nearest_month_price(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each requested pair's price in the month nearest to each anchor and to the forecast month."""
    return _lookup_requested_prices(spark, folder, "nearest").fillna(
        {"nearest_block": -1}
    )


def latest_known_price(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``nearest_month_price``, but never uses a later month, so it is safe for backtests."""
    return _lookup_requested_prices(spark, folder, "backward")


def sales_sequence_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Build gap-filled four-month sequences per requested shop and item, with imputed prices and a label."""
    sales, pairs = load_sales_and_pairs(spark, folder)
    requested_shop_sales = filter_known_keys(sales, pairs, "shop_id")
    return aggregate_per_key(
        requested_shop_sales, SERIES_KEYS, lambda df: sequence_steps(monthly_panel(df))
    )


def forecast_label_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Label-encode the shops and items to forecast, assigning dense codes in sorted order."""
    pairs = load_table(spark, folder, "forecast_pairs")
    codes = {
        key: build_label_codes(pairs, key)[0].withColumnRenamed(key, "raw_id")
        for key in SERIES_KEYS
    }
    return union_with_label("field", codes)


def sales_sequence_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each sequence step as a sparse vector, with one row per populated slot.

    The vector layout is one-hot shop, item and month, one reserved slot, then scaled price and units.
    """
    encoder = SequenceEncoder.of(*load_sales_and_pairs(spark, folder))
    steps = encoder.coded(sequence_steps)
    scales = encoder.scales
    num_shops = encoder.shops
    num_items = encoder.items
    scaled = steps.select(
        "*", *(scales[name].apply(name, f"scaled_{name}") for name in scales)
    )
    vector_size = num_shops + num_items + SEQUENCE_LENGTH + 3
    slots_expr = f"""stack(5,
        shop_code, 1D,
        {num_shops}L + item_code, 1D,
        {num_shops + num_items}L + step, 1D,
        {vector_size - 2}L, scaled_price,
        {vector_size - 1}L, scaled_units) AS (slot, slot_value)"""
    vectors = scaled.selectExpr(
        *SERIES_KEYS, "anchor", "step", slots_expr, f"{vector_size}L AS vector_size"
    )
    return vectors.filter("slot_value IS NOT NULL")


def _lookup_requested_prices(
    spark: SparkSession, folder: str, direction: str
) -> DataFrame:
    sales, pairs = load_sales_and_pairs(spark, folder)
    probe_blocks = [*ANCHOR_BLOCKS, FORECAST_BLOCK]
    panel = aggregate_per_key(
        filter_known_keys(sales, pairs, "item_id"), SERIES_KEYS, monthly_panel
    )
    prices = asof_join(
        pairs, panel, SERIES_KEYS, "date_block_num", "price", probe_blocks, direction
    )
    return prices.selectExpr(
        "pair_id",
        "probe AS probe_block",
        *SERIES_KEYS,
        "nearest_period AS nearest_block",
        "price",
    )
