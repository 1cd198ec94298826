"""Test density estimates, Q-Q plots, bootstrap intervals and sampling against brute-force references."""

from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tabulab.operators.bootstrap import VALUES_PER_SHARD, bootstrap_mean_intervals
from tabulab.operators.density import estimate_density_curves, estimate_density_surfaces
from tabulab.operators.sampling import (
    with_consecutive_folds,
    with_stratified_folds,
)
from tabulab.plans.loans.reports import loan_measure_densities
from tabulab.plans.passengers.reports import survival_by_port_intervals
from tabulab.plans.promotions.reports import promotion_qq_points
from tabulab.plans.sales.reports import category_mean_intervals
from tests.support import (
    INF,
    NAN,
    approx_row,
    from_pandas,
    collect_sorted,
    read_pandas_table,
    table,
    to_pandas,
)


def assert_exact_curve(curve, values, cut):
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(
        values.min() - cut * bandwidth, values.max() + cut * bandwidth, 100
    )
    exact = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    np.testing.assert_allclose(curve.x, grid, atol=1e-9)
    np.testing.assert_allclose(curve.density, exact, rtol=0, atol=0.001 * exact.max())
    summary = [len(values), *np.quantile(values, [0.25, 0.5, 0.75])]
    assert curve[["n", "q1", "q2", "q3"]].iloc[0].tolist() == approx(summary)


def compute_diagnosed_zscores(data_dir):
    pdf = (
        read_pandas_table(data_dir, "biopsies")
        .replace([INF, -INF], NAN)
        .set_index("diagnosis")
    )
    return (pdf - pdf.mean()) / pdf.std()


@pytest.mark.parametrize("query, source", [(loan_measure_densities, "loans")])
def test_density_curves_match_exact_kde(spark, tiny, query, source):
    actual = to_pandas(query(spark, tiny), "grid_index")
    assert len(actual) >= 200
    for column, curve in actual.groupby(actual.columns[0]):
        assert_exact_curve(
            curve, read_pandas_table(tiny, source)[column].dropna().to_numpy(), cut=3
        )


def test_density_matches_exact_kde_with_extreme_outlier(spark):
    values = np.append(np.random.default_rng(3).normal(size=5000), 1e4)
    curve = to_pandas(
        estimate_density_curves(table(spark, "v double", *values.tolist()), "v"), "x"
    )
    assert_exact_curve(curve, values, cut=3)


def test_degenerate_columns_have_no_density(spark):
    df = table(
        spark,
        "a double, b double, c double",
        *[(x, 0.3 * x + 1, 0.1) for x in (1.0, 2, 4)]
    )
    assert estimate_density_curves(df, "c").isEmpty()
    assert estimate_density_surfaces(df, [("a", "b"), ("a", "c")]).isEmpty()


def test_qq_points_match_reference(spark, odd, many_ranges):
    weeks = read_pandas_table(odd, "promo_weeks").query("promotion in (1, 2, 3)")
    weeks = weeks[np.isfinite(weeks.sales_in_thousands)]
    weeks = pd.concat(
        [weeks.assign(segment="all"), weeks.assign(segment="size=" + weeks.market_size)]
    )
    actual = to_pandas(promotion_qq_points(spark, odd), "place")
    assert len(actual) == weeks.segment.count()
    for key, values in weeks.groupby(["segment", "promotion"]).sales_in_thousands:
        ranks = np.arange(1, len(values) + 1)
        z = np.array([NormalDist().inv_cdf(rank / (len(values) + 1)) for rank in ranks])
        expected = [ranks, np.sort(values), z, values.mean() + values.std(ddof=0) * z]
        points = actual.groupby(["segment", "promotion"]).get_group(key)
        np.testing.assert_allclose(points.iloc[:, 2:].T, expected, rtol=1e-10)


def test_bootstrap_handles_tiny_constant_and_sharded_groups(spark):
    values = np.random.default_rng(4).normal(50, 2, 3 * VALUES_PER_SHARD)
    rows = [
        ("one", 7.0),
        *[("same", 0.1)] * 3,
        ("two", 0.0),
        ("two", 1.0),
        ("two", NAN),
    ]
    df = table(
        spark, "g string, x double", *rows, *[("wide", x) for x in values.tolist()]
    )
    single, constant, pair, sharded = collect_sorted(
        bootstrap_mean_intervals(df, "x", ["g"])
    )
    assert (single, constant, pair) == (
        ("one", 1, 7, 7, 7),
        ("same", 3, 0.1, 0.1, 0.1),
        ("two", 2, 0.5, 0, 1),
    )
    assert sharded[4] - sharded[3] == approx(
        3.92 * values.std() / np.sqrt(len(values)), rel=0.15
    )
    assert collect_sorted(bootstrap_mean_intervals(df.repartition(5), "x", ["g"]))[
        3
    ] == approx_row(*sharded, rel=1e-12)


def test_category_intervals_contain_exact_means(spark, tiny):
    sales = read_pandas_table(tiny, "daily_sales").merge(
        read_pandas_table(tiny, "products")
    )
    group_keys = ["item_category_id", "date_block_num"]
    units = sales.dropna(subset="item_cnt_day").groupby(group_keys).item_cnt_day
    expected = units.agg(["count", "mean", "sem", "min", "max"]).reset_index(drop=True)
    actual = to_pandas(
        category_mean_intervals(spark, tiny), "axis", "item_category_id", "period_no"
    )
    assert set(actual.query("axis == 'month'").period_no) == set(range(1, 13))
    actual = actual.query("axis == 'block'")
    np.testing.assert_allclose(actual[["n", "mean_units"]], expected[["count", "mean"]])
    ordered_stats = [
        expected["min"],
        actual.ci_low,
        actual.mean_units,
        actual.ci_high,
        expected["max"],
    ]
    assert (np.diff(ordered_stats, axis=0) >= 0).all()
    is_large_group = actual.n >= 100
    widths = (actual.ci_high - actual.ci_low)[is_large_group]
    np.testing.assert_allclose(widths, 3.92 * expected["sem"][is_large_group], rtol=0.4)


def test_survival_interval_widths_match_binomial_approximation(spark, small):
    actual = to_pandas(survival_by_port_intervals(spark, small), "n").query("n >= 200")
    std_errors = np.sqrt(actual.survival_rate * (1 - actual.survival_rate) / actual.n)
    assert len(actual) > 3
    np.testing.assert_allclose(
        actual.ci_high - actual.ci_low, 3.92 * std_errors, rtol=0.2
    )


def test_consecutive_folds_assign_extra_rows_to_first_folds(spark, many_ranges):
    folds_df, _ = with_consecutive_folds(spark.range(12), ["id"])
    assert to_pandas(folds_df, "id").fold.tolist() == [
        0,
        0,
        0,
        1,
        1,
        1,
        2,
        2,
        3,
        3,
        4,
        4,
    ]


def test_stratified_folds_distribute_each_label_evenly(spark):
    pdf = pd.DataFrame({"id": range(100), "label": [1] * 15 + [0] * 85})
    folds_df, _ = with_stratified_folds(from_pandas(spark, pdf), "label", "id")
    counts_df = folds_df.groupBy("label", "fold").count().drop("fold").distinct()
    assert collect_sorted(counts_df) == [(0, 17), (1, 3)]
