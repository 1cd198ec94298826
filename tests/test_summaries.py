"""Tests for quantiles, profiling, filters, crosstabs, encoding and imputation against pandas and known values."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tabulab.operators import crosstabs, filters, profile
from tabulab.operators.encoding import one_hot_encode_long, build_label_codes
from tabulab.operators.imputation import fill_by_group, group_medians
from tabulab.operators.quantiles import summarize
from tabulab.operators.reshape import drop_columns
from tabulab.plans.catalog.reports import table_load_report
from tabulab.plans.sales.reports import (
    sales_approximate_distincts,
    sales_approximate_percentiles,
)
from tabulab.sources.files import write_table
from tabulab.sources.schemas import SCHEMAS
from tests.support import (
    INF,
    NAN,
    from_pandas,
    collect_sorted,
    read_pandas_table,
    table,
    to_pandas,
)


def test_group_summaries_match_pandas_with_skewed_key_and_large_offset(
    spark, many_ranges
):
    rng = np.random.default_rng(1)
    groups = np.where(rng.random(6000) < 0.4, 0, rng.integers(1, 900, 6000))
    pdf = pd.DataFrame({"g": groups, "x": 1e8 + rng.exponential(size=6000).round(2)})
    quantiles = {"p01": 0.01, "p50": 0.5, "p80": 0.8}
    actual = to_pandas(summarize(from_pandas(spark, pdf), "x", ["g"], quantiles), "g")
    expected = pdf.groupby("g").x.describe(list(quantiles.values()))
    np.testing.assert_allclose(actual.drop(columns="g"), expected, rtol=0, atol=1e-6)


def test_describe_numeric_handles_empty_constant_and_special_character_columns(spark):
    rows = [(1.0, None, 0.1), (2.0, NAN, 0.1), (3.0, INF, 0.1), (10.0, None, None)]
    summary = profile.describe_numeric(
        table(spark, "`it's` double, b double, `c d` double", *rows)
    )
    assert collect_sorted(summary) == [
        ("b", 0, *[None] * 7),
        ("c d", 3, 0.1, 0, 0.1, 0.1, 0.1, 0.1, 0.1),
        ("it's", 4, 4, approx(4.0824829), 1, 1.75, 2.5, 4.75, 10),
    ]


def test_mode_breaks_ties_by_smallest_value(spark):
    df = table(
        spark,
        "a string, b string",
        *[(x, None) for x in ["b", "a", "b", "a", None, ""]],
    )
    assert profile.most_frequent_value(df, "a") == "a"
    assert profile.most_frequent_value(df, "b") is None
    assert collect_sorted(profile.describe_text(df)) == [
        ("a", 5, 3, "a", 2),
        ("b", 0, 0, None, None),
    ]


def test_load_report_matches_pandas(spark, odd):
    report = to_pandas(table_load_report(spark, odd), "column_position")
    assert set(report.kind) == {"integer", "float", "boolean", "text"}
    for name in SCHEMAS:
        pdf = read_pandas_table(odd, name)
        actual = report[report.table_name == name]
        assert list(zip(actual.column_name, actual.missing)) == list(
            pdf.isna().sum().items()
        )
        assert set(zip(actual.row_count, actual.column_count)) == {pdf.shape}


def test_drop_max_rows_drops_all_ties(spark):
    assert collect_sorted(
        filters.drop_max_rows(table(spark, "x int", 1, 9, 9, None), "x")
    ) == [(1,)]


@pytest.mark.parametrize(
    "values, kept", [([0.0, 1.0] * 10 + [50.0, NAN], 20), ([0.1] * 3, 3), ([1.0], 0)]
)
def test_three_sigma_limits(spark, values, kept):
    df = table(spark, "x double", *values)
    assert df.where(filters.within_sigmas(df, "x")).count() == kept


def test_dropping_unknown_column_raises(spark):
    with pytest.raises(ValueError, match="typo"):
        drop_columns(table(spark, "x int"), ["typo"])


def test_crosstab_shares_match_pandas(spark):
    pdf = pd.DataFrame({"a": ["x", "x", "y"], "b": ["p", "q", "p"]})
    actual = to_pandas(
        crosstabs.crosstab_with_margins(from_pandas(spark, pdf), "a", "b"), "a"
    )
    for suffix, mode in {"all": "all", "row": "index", "column": "columns"}.items():
        expected = (
            pd.crosstab(pdf.a, pdf.b, margins=True, normalize=mode).stack().to_dict()
        )
        assert actual.set_index(["a", "b"])[
            f"share_of_{suffix}"
        ].dropna().to_dict() == approx(expected)


def test_label_codes_follow_numeric_order_and_one_hot_can_keep_all_levels(spark):
    codes, num_levels = build_label_codes(table(spark, "x int", 10, 9, 10, None), "x")
    assert (collect_sorted(codes), num_levels) == ([(9, 0), (10, 1)], 2)
    encoded = one_hot_encode_long(
        table(spark, "id int, x string", (1, "a"), (2, None)), ["id"], {"x": None}
    )
    assert collect_sorted(encoded) == [(1, "x", "is_a", 1), (2, "x", "is_a", 0)]


def test_imputes_with_group_medians_from_another_table(spark):
    medians = group_medians(
        table(spark, "g string, x double", ("a", 1.0), ("a", 1.6)), "x", ["g"], 0.5
    )
    df = table(
        spark, "g string, x double", ("a", NAN), ("a", 9.0), ("b", None), (None, INF)
    )
    imputed = fill_by_group(df, "x", medians)
    assert collect_sorted(imputed) == [("a", 1.5), ("a", 9), ("b", None), (None, None)]


def test_approximate_percentiles_are_within_rank_error_bound(spark, small):
    sales = read_pandas_table(small, "daily_sales").query("item_price > 0")
    actual = to_pandas(
        sales_approximate_percentiles(spark, small), "shop_id", "percent_level"
    )
    assert len(actual) == 9 * sales.shop_id.nunique()
    for row in actual.itertuples():
        prices = sales.item_price[sales.shop_id == row.shop_id]
        quantile = row.percent_level / 100
        assert row.n == len(prices) and (prices == row.price).any()
        assert (prices < row.price).sum() <= (quantile + 0.001) * row.n + 1
        assert (prices <= row.price).sum() >= (quantile - 0.001) * row.n - 1


def test_approximate_distinct_counts_are_within_five_percent(spark, small):
    sales = read_pandas_table(small, "daily_sales")
    actual = to_pandas(sales_approximate_distincts(spark, small), "date_block_num")
    monthly_pairs = sales.drop_duplicates(
        ["date_block_num", "shop_id", "item_id"]
    ).groupby("date_block_num")
    assert actual.row_count.tolist() == sales.groupby("date_block_num").size().tolist()
    np.testing.assert_allclose(
        actual.distinct_items, monthly_pairs.item_id.nunique(), rtol=0.05
    )
    np.testing.assert_allclose(actual.distinct_pairs, monthly_pairs.size(), rtol=0.05)
