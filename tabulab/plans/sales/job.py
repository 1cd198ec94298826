"""End-to-end job that forecasts next month's sales for every requested shop-item pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulab.models.linear import coefficient_table
from tabulab.operators.joins import lookup_join
from tabulab.plans.sales.forecast import (
    SalesHistory,
    join_predictions_to_pairs,
    write_submission,
)
from tabulab.plans.sales.reports import category_daily_units, sale_day, shop_month_units
from tabulab.runtime import new_scratch_path
from tabulab.sources.files import (
    create_literal_df,
    read_and_stage_input,
    table_path,
    write_reports,
)


def run(
    spark: SparkSession,
    sales_path: str,
    products_path: str,
    pairs_path: str,
    output: str,
) -> DataFrame:
    """Aggregate sales by month, train on four-month sequences, and forecast the next month.

    Writes ``faults``, ``shop_month_units``, ``category_daily_units``, ``scales``, ``coefficients``,
    ``forecast`` and the CSV ``submission`` to the output folder, and returns the forecast.
    """
    sales = read_and_stage_input(spark, sales_path, "daily_sales")
    products = read_and_stage_input(spark, products_path, "products")
    pairs = read_and_stage_input(spark, pairs_path, "forecast_pairs")
    reports = write_reports(
        spark,
        output,
        {
            "forecast": lambda: _run_forecast(spark, sales, pairs, output),
            "faults": lambda: count_invalid_rows(sales, products),
            "shop_month_units": lambda: shop_month_units(sales),
            "category_daily_units": lambda: category_daily_units(sales, products),
        },
    )
    write_submission(reports["forecast"], output)
    return reports["forecast"]


def count_invalid_rows(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Count total rows, unparseable dates and unknown items per block."""
    known_items = products.select("item_id", F.lit(True).alias("listed"))
    return (
        lookup_join(sales, known_items, ["item_id"])
        .groupBy("date_block_num")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(sale_day().isNull()).alias("unreadable_dates"),
            F.count_if(F.col("listed").isNull()).alias("unknown_items"),
        )
    )


def monthly_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full job on the tables in ``folder`` and return the forecast."""
    paths = (
        table_path(folder, name)
        for name in ("daily_sales", "products", "forecast_pairs")
    )
    return run(spark, *paths, new_scratch_path(spark, "sales-forecast"))


def _run_forecast(
    spark: SparkSession, sales: DataFrame, pairs: DataFrame, output: str
) -> DataFrame:
    history = SalesHistory.of(sales, pairs, are_stored=True)
    model = history.fit()
    scale_rows = [
        (name, scale.mean, scale.deviation) for name, scale in history.scales.items()
    ]
    write_reports(
        spark,
        output,
        {
            "scales": lambda: create_literal_df(
                spark, scale_rows, "name string, mean double, deviation double"
            ),
            "coefficients": lambda: coefficient_table(spark, model),
        },
    )
    return join_predictions_to_pairs(pairs, history.predict(model))
