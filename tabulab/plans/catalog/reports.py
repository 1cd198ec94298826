"""Load and key uniqueness reports for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulab.operators.profile import profile_columns, check_key_uniqueness
from tabulab.operators.reshape import union_with_label
from tabulab.sources.files import load_table
from tabulab.sources.schemas import SCHEMAS

NATURAL_KEYS = {
    "players": ["userid"],
    "promo_weeks": ["location_id", "week_no"],
    "daily_sales": ["sale_date", "shop_id", "item_id"],
    "rentals_train": ["station_id", "date_time"],
    "loans": ["loan_id"],
}


def table_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each input table's shape, and each column's type and missing and non-missing counts."""
    reports = {
        table: profile_columns(load_table(spark, folder, table)) for table in SCHEMAS
    }
    return union_with_label("table_name", reports)


def key_uniqueness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each table's natural key uniquely identifies its rows."""
    reports = {
        table: check_key_uniqueness(load_table(spark, folder, table), key_columns)
        for table, key_columns in NATURAL_KEYS.items()
    }
    return union_with_label("table_name", reports)
