"""Test grouping with a bounded number of rows per task."""

import pytest

from tabulab.operators import grouping
from tabulab.operators.profile import check_key_uniqueness
from tabulab.plans.sales.forecast import SalesHistory
from tabulab.plans.sales.panel import load_sales_and_pairs, sales_sequence_windows
from tabulab.runtime import partition_count
from tests.support import collect_sorted


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 100)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write 2,000 skewed sales rows: half in one hot series and the rest spread across 500 series."""
    path = tmp_path_factory.mktemp("sales")
    spark.range(2000).selectExpr(
        "'01.01.2013' AS sale_date",
        "int(id % 34) AS date_block_num",
        "1L AS shop_id",
        "if(id < 1000, 0, id div 2) AS item_id",
        "1D + id % 7 AS item_price",
        "1D AS item_cnt_day",
    ).toPandas().to_parquet(path / "daily_sales.parquet")
    pairs_df = spark.range(1).selectExpr(
        "id AS pair_id", "1L AS shop_id", "id AS item_id"
    )
    pairs_df.toPandas().to_parquet(path / "forecast_pairs.parquet")
    return str(path)


def test_sales_history_partition_count_scales_with_monthly_rows(spark, folder):
    history = SalesHistory.of(*load_sales_and_pairs(spark, folder), are_stored=True)
    assert history.rows.count() == 3 * 501 and partition_count(history.rows) > 10


def test_repartitions_before_counting_except_for_hot_keys(spark, capsys):
    keys_df = spark.range(2000).selectExpr(
        "CASE WHEN id < 500 THEN 7 WHEN id >= 1000 THEN id % 990 END AS key"
    )
    report_df = check_key_uniqueness(keys_df, ["key"])
    report_df.explain()
    plan = capsys.readouterr().out
    assert "20), REPARTITION_BY_NUM" in plan and "Union" in plan
    assert collect_sorted(report_df) == [(2000, 500, 990, 11, False)]
