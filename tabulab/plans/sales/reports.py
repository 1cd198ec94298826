"""Enrich, aggregate and profile daily sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulab.functions.dates import parse_dotted_date
from tabulab.functions.numbers import finite_sum, positive_or_null
from tabulab.operators.binning import with_page
from tabulab.operators.bootstrap import bootstrap_mean_intervals
from tabulab.operators.joins import filter_known_keys, lookup_join
from tabulab.operators.quantiles import approximate_percentiles
from tabulab.operators.reshape import melt
from tabulab.operators.scaling import fit_scales
from tabulab.runtime import stage
from tabulab.sources.files import load_table

PRICE_PERCENTILES = (1, 5, 10, 20, 50, 80, 90, 95, 99)

# A HyperLogLog sketch with 2 ** 14 buckets has a standard error of 0.8%.
_SKETCH_BITS = 14


def sale_day() -> Column:
    """Parse ``sale_date``, returning null if it is not a valid day.month.year date."""
    return parse_dotted_date("sale_date")


def sale_month() -> Column:
    """Return the sale date truncated to the first day of its month."""
    return F.trunc(sale_day(), "month")


def with_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add the item's ``item_category_id``, which is null for unknown items."""
    return lookup_join(
        sales, products.select("item_id", "item_category_id"), ["item_id"]
    )


def shop_month_units(sales: DataFrame) -> DataFrame:
    """Sum units per shop and block, and bin the shops into ten report pages."""
    keys = ["shop_id", "date_block_num"]
    totals = sales.groupBy(keys).agg(finite_sum("item_cnt_day").alias("units"))
    return with_page(stage(totals), "shop_id").select(*keys, "page", "units")


def category_daily_units(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute mean daily units per category by block and by calendar month, with bootstrap intervals."""
    periods_df = with_category(sales, products).withColumns(
        {"block": F.col("date_block_num"), "month": F.month(sale_day())}
    )
    melted_df = melt(
        periods_df,
        ["block", "month"],
        ["item_category_id", "item_cnt_day"],
        "axis",
        "int",
    )
    melted_df = melted_df.withColumnRenamed("value", "period_no")
    intervals = bootstrap_mean_intervals(
        melted_df, "item_cnt_day", ["axis", "item_category_id", "period_no"]
    )
    return intervals.withColumnRenamed("mean", "mean_units")


def sales_with_category(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich daily sales with the item category and the month and year of the sale."""
    sales = with_category(
        _load_sales(spark, folder), load_table(spark, folder, "products")
    )
    return sales.withColumn("sale_day", sale_day()).selectExpr(
        "sale_day",
        "lpad(month(sale_day), 2, '0') AS month_text",
        "lpad(year(sale_day), 4, '0') AS year_text",
        "date_block_num",
        "shop_id",
        "item_id",
        "item_category_id",
        "item_price",
        "item_cnt_day",
    )


def sales_in_forecast_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Filter sales to the shops and items that appear in the forecast pairs."""
    pairs = load_table(spark, folder, "forecast_pairs")
    return filter_known_keys(
        filter_known_keys(_load_sales(spark, folder), pairs, "shop_id"),
        pairs,
        "item_id",
    )


def shop_month_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Sum units per shop and month, and bin the shops into ten report pages by ID range."""
    return shop_month_units(_load_sales(spark, folder))


def monthly_sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales per shop, item and month, with standardised price and units.

    The scaled columns store their mean and standard deviation. ``Scale.of_column`` recovers them
    from the result, or from a Parquet copy of it, to inverse-transform later forecasts.
    """
    sales = _load_sales(spark, folder).withColumn("sale_month", sale_month())
    keys = ["shop_id", "item_id", "date_block_num"]
    totals = sales.groupBy(*keys, "sale_month").agg(
        finite_sum("item_price").alias("price_sum"),
        finite_sum("item_cnt_day").alias("units"),
    )
    monthly_totals = stage(totals).filter("sale_month IS NOT NULL")
    scales = fit_scales(monthly_totals, ["price_sum", "units"])
    return monthly_totals.select(
        *keys,
        F.year("sale_month").alias("sale_year"),
        F.month("sale_month").alias("sale_month"),
        "price_sum",
        "units",
        scales["price_sum"].apply("price_sum", "price_scaled"),
        scales["units"].apply("units", "units_scaled"),
    )


def category_mean_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Report seasonality and trend per category as mean daily units with 95% bootstrap intervals."""
    return category_daily_units(
        _load_sales(spark, folder), load_table(spark, folder, "products")
    )


def sales_approximate_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate price percentiles per shop with sketches, for when exact ones are too expensive."""
    sales = _load_sales(spark, folder)
    percentiles = approximate_percentiles(
        sales, positive_or_null("item_price"), PRICE_PERCENTILES, ["shop_id"]
    )
    return percentiles.selectExpr("shop_id", "percent_level", "n", "value AS price")


def sales_approximate_distincts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct items and shop-item pairs sold per month, to size the panel cheaply."""

    def approx_distinct(key: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(key, _SKETCH_BITS))

    return (
        _load_sales(spark, folder)
        .groupBy("date_block_num")
        .agg(
            F.count("*").alias("row_count"),
            approx_distinct(F.col("item_id")).alias("distinct_items"),
            approx_distinct(F.xxhash64("shop_id", "item_id")).alias("distinct_pairs"),
        )
    )


def _load_sales(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "daily_sales")
