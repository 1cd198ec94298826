"""Incrementally upsert batches of sales into the monthly shop-item totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulab.functions.numbers import finite_sum
from tabulab.operators.reshape import with_pushdown_barrier
from tabulab.plans.sales.reports import sale_month
from tabulab.sources.files import read_input
from tabulab.sources.versioned import VersionedTable

_MERGE_KEYS = ["shop_id", "item_id", "sale_month"]
_SCHEMA = (
    "shop_id bigint, item_id bigint, sale_month date, row_count bigint, units double, "
    "last_block int"
)


def run(spark: SparkSession, sales_path: str, output: str, delivery: str) -> DataFrame:
    """Upsert the sales batch identified by ``delivery`` into the monthly totals in the output folder.

    Only the affected month partitions are read and rewritten. The merge is idempotent: replaying
    a batch is a no-op. Returns the current totals.
    """
    totals = monthly_totals_table(spark, output)
    upsert_sales_batch(totals, delivery, read_input(spark, sales_path, "daily_sales"))
    return totals.read()


def monthly_totals_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the versioned table of totals per shop, item and sale month."""
    return VersionedTable(spark, f"{output}/monthly_totals", _SCHEMA, "sale_month")


def upsert_sales_batch(totals: VersionedTable, delivery: str, sales: DataFrame) -> bool:
    """Merge sales into the totals for the month of their sale date, including late-arriving records."""
    sales_with_month = sales.withColumn("sale_month", sale_month()).drop(
        "sale_date", "item_price"
    )
    increments = (
        with_pushdown_barrier(sales_with_month)
        .filter("sale_month IS NOT NULL")
        .groupBy(*_MERGE_KEYS)
        .agg(
            F.count("*").alias("row_count"),
            finite_sum("item_cnt_day").alias("units"),
            F.max("date_block_num").alias("last_block"),
        )
    )
    return totals.merge(delivery, increments, _aggregate_totals)


def _aggregate_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_MERGE_KEYS).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("units").alias("units"),
        F.max("last_block").alias("last_block"),
    )
