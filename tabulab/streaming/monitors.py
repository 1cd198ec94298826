"""Streaming aggregations over incoming files.

Neither monitor uses a watermark, because late-arriving rows must always be counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulab.functions.numbers import finite_or_null
from tabulab.operators.reshape import with_pushdown_barrier
from tabulab.plans.sales.reports import sale_month, with_category
from tabulab.runtime import new_scratch_path
from tabulab.sources.files import read_input, table_path
from tabulab.streaming.files import write_stream_snapshots, read_stream


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream.

    Spark shuffles all duplicates of a row to one task, so deduplicate map-side first to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()


def monitor_arms(
    spark: SparkSession, players_path: str, output: str, every: str | None = None
) -> DataFrame:
    """Maintain player counts, game rounds and retention per experiment arm in the ``arms`` table.

    Duplicate records count once, however far apart they arrive. This requires one state entry
    per distinct record, which is why ``build_session`` selects the RocksDB state store.
    """
    players_df = read_stream(spark, players_path, "players").filter(
        "gate_version IS NOT NULL"
    )
    agg_df = (
        deduplicate_stream(players_df)
        .groupBy("gate_version")
        .agg(
            F.count("*").alias("n"),
            F.avg("sum_gamerounds").alias("mean_rounds"),
            F.max("sum_gamerounds").alias("max_rounds"),
            F.expr("avg(int(retention_1)) AS day1_rate"),
            F.expr("avg(int(retention_7)) AS day7_rate"),
        )
    )
    return write_stream_snapshots(agg_df, output, "arms", every)


def monitor_categories(
    spark: SparkSession,
    sales_path: str,
    products_path: str,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Maintain units sold per product category and calendar month in the ``category_months`` table."""
    sales_df = read_stream(spark, sales_path, "daily_sales")
    category_sales_df = with_category(
        sales_df, read_input(spark, products_path, "products")
    ).select(
        "item_category_id",
        sale_month().alias("sale_month"),
        finite_or_null("item_cnt_day").alias("sold"),
    )
    agg_df = (
        with_pushdown_barrier(category_sales_df)
        .dropna()
        .groupBy("item_category_id", "sale_month")
        .agg(
            F.count("*").alias("n"),
            F.sum("sold").alias("units"),
            F.avg("sold").alias("mean_units"),
        )
    )
    return write_stream_snapshots(agg_df, output, "category_months", every)


def stream_arm_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``monitor_arms`` on the players table in ``folder`` and return the final snapshot."""
    return monitor_arms(
        spark, table_path(folder, "players"), new_scratch_path(spark, "arm-monitor")
    )


def stream_category_month_units(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``monitor_categories`` on the sales table in ``folder`` and return the final snapshot."""
    paths = table_path(folder, "daily_sales"), table_path(folder, "products")
    return monitor_categories(
        spark, *paths, new_scratch_path(spark, "category-monitor")
    )
