"""Ingest raw sales files into a table partitioned by month, quarantining invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulab.functions.numbers import finite_sum, is_finite, positive_or_null
from tabulab.operators.joins import lookup_join
from tabulab.operators.reshape import stack
from tabulab.plans.sales.reports import sale_day
from tabulab.runtime import cached
from tabulab.sources.files import read_csv, read_input, write_table
from tabulab.sources.schemas import SCHEMAS

ACCEPTED = "accepted"


def run(
    spark: SparkSession,
    sales_path: str,
    products_path: str,
    shops_path: str,
    output: str,
) -> DataFrame:
    """Validate sales CSV files with headers and load them into a table partitioned by month.

    Writes valid rows to ``sales`` and invalid rows, with their ``reason``, to ``quarantine``.
    Lines that do not match the schema are also preserved verbatim in ``raw_line``. Both tables are
    rebuilt from the source files, so rerunning after a failure neither loses nor duplicates rows.
    Returns the row count and total units written per block and outcome.
    """
    schema = f"{SCHEMAS['daily_sales']}, raw_line string"
    raw_df = read_csv(
        spark,
        sales_path,
        schema,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord="raw_line",
    )
    products = read_input(spark, products_path, "products")
    shops = read_input(spark, shops_path, "shops")
    with cached(with_validation_outcome(raw_df, products, shops)) as validated_df:
        is_accepted = F.col("outcome") == ACCEPTED
        date_columns = {
            "sale_date": F.col("sale_day"),
            "sale_month": F.trunc("sale_day", "month"),
        }
        valid_df = (
            validated_df.filter(is_accepted)
            .withColumns(date_columns)
            .drop("sale_day", "outcome", "raw_line")
        )
        invalid_df = validated_df.filter(~is_accepted).select(
            *raw_df.columns, F.col("outcome").alias("reason")
        )
        accepted_df = write_table(valid_df, output, "sales", partition_by="sale_month")
        rejected_df = write_table(invalid_df, output, "quarantine")
    written_df = stack(
        [
            accepted_df.select(
                "date_block_num", F.lit(ACCEPTED).alias("outcome"), "item_cnt_day"
            ),
            rejected_df.select(
                "date_block_num", F.col("reason").alias("outcome"), "item_cnt_day"
            ),
        ]
    )
    return written_df.groupBy("date_block_num", "outcome").agg(
        F.count("*").alias("row_count"), finite_sum("item_cnt_day").alias("units")
    )


def with_validation_outcome(
    raw_df: DataFrame, products: DataFrame, shops: DataFrame
) -> DataFrame:
    """Add the parsed ``sale_day`` and an ``outcome``: the first failed check, or 'accepted'."""
    enriched_df = raw_df.withColumn("sale_day", sale_day())
    for key, lookup_df in (("shop_id", shops), ("item_id", products)):
        enriched_df = lookup_join(
            enriched_df, lookup_df.select(key, F.lit(True).alias(f"has_{key}")), [key]
        )
    outcome = (
        F.when(F.col("sale_day").isNull(), "bad_date")
        .when(F.col("has_shop_id").isNull(), "unknown_shop")
        .when(F.col("has_item_id").isNull(), "unknown_item")
        .when(
            positive_or_null("item_price").isNull() | ~is_finite("item_cnt_day"),
            "bad_number",
        )
        .when(F.col("raw_line").isNotNull(), "malformed_line")
        .otherwise(ACCEPTED)
    )
    return enriched_df.select(*raw_df.columns, "sale_day", outcome.alias("outcome"))
