"""Tests that each query with reference SQL matches it exactly and has a scalable physical plan."""

import re

import pytest

from tabulab.plans import get_reference_sql
from tests.support import assert_tables_equal, get_query_function, run_sql, settings

REFERENCE_SQL = get_reference_sql()
UNSCALABLE_PLAN_PATTERNS = {
    "a product of two tables": r"CartesianProduct|BroadcastNestedLoopJoin",
    "row-by-row Python": r"BatchEvalPython",
    "a window over a whole table": r"Window .*\n.*Sort .*\n.*Exchange SinglePartition",
}


@pytest.fixture
def explain_stages(spark, monkeypatch):
    """Print the plan of each checkpointed DataFrame, since checkpointing hides it from the final plan."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df):
        df.explain()
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)


def assert_query_matches_sql(spark, folder, name):
    result = get_query_function(name)(spark, folder)
    result.explain()
    assert_tables_equal(result.toArrow(), run_sql(folder, REFERENCE_SQL[name]))


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_edge_cases_with_scalable_plan(
    spark, odd, many_ranges, explain_stages, capsys, name
):
    assert_query_matches_sql(spark, odd, name)
    plans = capsys.readouterr().out
    assert [
        issue
        for issue, pattern in UNSCALABLE_PLAN_PATTERNS.items()
        if re.search(pattern, plans)
    ] == []


def test_plan_check_detects_unpartitioned_window(spark, capsys):
    spark.range(9).selectExpr("rank() OVER (ORDER BY id)").explain()
    assert re.search(
        UNSCALABLE_PLAN_PATTERNS["a window over a whole table"], capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "name",
    [
        "sales_with_category",
        "sales_sequence_vectors",
        "passenger_features",
        "loan_box_statistics",
    ],
)
def test_matches_sql_without_broadcast_joins(spark, odd, no_broadcast, name):
    assert_query_matches_sql(spark, odd, name)


@pytest.mark.parametrize(
    ("name", "step", "times"),
    [
        ("sales_with_category", r"FileScan parquet \[sale_date", 1),
        (
            "sales_sequence_vectors",
            r"Scan ExistingRDD\[shop_id#\w+,item_id#\w+,date_block_num",
            1,
        ),
        ("sales_sequence_vectors", "BroadcastExchange", 0),
    ],
)
def test_large_lookups_avoid_recomputation(
    spark, tiny, no_broadcast, capsys, name, step, times
):
    get_query_function(name)(spark, tiny).explain()
    assert len(re.findall(step, capsys.readouterr().out)) == times


def test_rounds_by_position_shuffles_once(spark, tiny, explain_stages, capsys):
    get_query_function("rounds_by_position")(spark, tiny).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


@pytest.mark.parametrize("name", ["loan_features", "monthly_sales_rollup"])
def test_matches_sql_with_ansi_disabled_and_non_utc_time_zone(spark, odd, name):
    with settings(
        spark,
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.session.timeZone": "Europe/Berlin",
        },
    ):
        assert_query_matches_sql(spark, odd, name)


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, odd, capsys):
    get_query_function("players_stopped_at_gates")(spark, odd).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<gate_version:string,sum_gamerounds:bigint>" in plan
    assert "PushedFilters: [In(sum_gamerounds, [30,40])" in plan
