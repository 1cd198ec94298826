"""Check hypothesis tests against known values and single-machine reference implementations."""

import numpy as np
import pytest
from pytest import approx

from tabulab.operators.experiments import Experiment
from tabulab.plans.players.reports import gate_two_sample_tests
from tabulab.plans.promotions import reports as promotions
from tests import brute_force
from tests.support import approx_row, collect_sorted, read_pandas_table, table

A = [1, 2, 3, 4, 5]
B = [2, 4, 6, 8, 10]
C = [5, 6, 7, 8, 14]


def create_experiment(spark, *groups):
    rows = [
        (arm, float(value)) for arm, values in enumerate(groups) for value in values
    ]
    return Experiment(
        table(spark, "g int, x double", *rows), "g", "x", range(len(groups))
    )


@pytest.fixture(params=["small", "odd"])
def folder(request, many_ranges):
    return request.getfixturevalue(request.param)


def group_revenue_by(data_dir, group_col):
    """Map each value of the grouping column to the finite revenue values of promotions 1, 2 and 3."""
    revenue_by_key = {}
    for key, weeks in read_pandas_table(data_dir, "promo_weeks").groupby(group_col):
        revenue = weeks.sales_in_thousands
        revenue_by_key[key] = [
            revenue[np.isfinite(revenue) & (weeks.promotion == arm)].to_numpy()
            for arm in (1, 2, 3)
        ]
    return revenue_by_key


def test_shapiro_wilk_matches_original_paper_example(spark):
    weights = np.array([148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236])
    for row in (
        create_experiment(spark, weights, 1e9 + weights / 8).normality().collect()
    ):
        assert (row.w, row.p_value) == approx((0.788815, 0.006704), abs=1e-6)


def test_shapiro_wilk_matches_reference_for_small_samples(spark):
    rng = np.random.default_rng(6)
    groups = [rng.exponential(size=n) for n in range(1, 14)] + [
        [0.1] * 5,
        [1, 1, 2],
        [1, 1, 1, 9],
    ]
    for arm, *_, w, p_value in collect_sorted(
        create_experiment(spark, *groups).normality()
    ):
        assert (w, p_value) == approx_row(*brute_force.shapiro(groups[arm]))


def test_two_arm_results_match_known_values(spark):
    assert collect_sorted(create_experiment(spark, A, B).two_sample_tests()) == [
        approx(("mann_whitney", 5, 5, 5, None, 0.141238), abs=1e-6),
        approx(("student", 5, 5, -1.897367, 8, 0.094350), abs=1e-6),
        approx(("welch", 5, 5, -1.897367, 5.882353, 0.107531), abs=1e-6),
    ]


def test_three_arm_results_match_known_values(spark):
    experiment = create_experiment(spark, A, B, C)
    assert collect_sorted(experiment.omnibus_tests()) == [
        approx(("anova", 3, 15, 3.8, 0.052669), abs=1e-6),
        approx(("kruskal", 3, 15, 6.422342, 0.040309), abs=1e-6),
        approx(("levene", 3, 15, 0.553571, 0.588897), abs=1e-6),
    ]
    pairs_df = experiment.pair_differences().select(
        "arm_a", "arm_b", "statistic", "p_adjusted", "ci_low"
    )
    margin_of_error = 3.7729 * 1.290994
    assert collect_sorted(pairs_df) == [
        approx((0, 1, 2.323790, 0.2662, 3 - margin_of_error), abs=1e-4),
        approx((0, 2, 3.872983, 0.0441, 5 - margin_of_error), abs=1e-4),
        approx((1, 2, 1.549193, 0.5347, 2 - margin_of_error), abs=1e-4),
    ]


@pytest.mark.parametrize("groups", [([0.1] * 3, [0.1] * 3), (A, []), ([], [])])
def test_undefined_statistics_are_null(spark, groups):
    experiment = create_experiment(spark, *groups)
    assert collect_sorted(experiment.decision()) == [(*map(len, groups), *[None] * 7)]
    for results_df in (experiment.two_sample_tests(), experiment.omnibus_tests()):
        assert (
            collect_sorted(results_df.select("statistic", "p_value"))
            == [(None, None)] * 3
        )
    assert experiment.pair_differences().where("p_adjusted IS NOT NULL").isEmpty()


def test_levene_is_null_when_absolute_deviations_are_constant_within_arms(spark):
    results_df = create_experiment(
        spark, [0.1, 0.1, 0.3, 0.3], [2, 2, 2]
    ).omnibus_tests()
    assert [
        row.test_name for row in results_df.where("statistic IS NULL").collect()
    ] == ["levene"]


def test_two_sample_tests_raise_for_three_arms(spark):
    with pytest.raises(ValueError, match="two arms"):
        create_experiment(spark, A, B, C).two_sample_tests()


def test_ab_decisions_per_market(spark, folder):
    revenue_by_market = group_revenue_by(folder, "market_id")
    rows = promotions.market_ab_decisions(spark, folder).collect()
    assert sorted(row.market_id for row in rows) == sorted(revenue_by_market)
    for row in rows:
        a, b, _ = revenue_by_market[row.market_id]
        assert row[1:6] == approx_row(len(a), len(b), *brute_force.run_ab_test(a, b))
        if row.p_value is not None:
            assert row.decision == (
                "Reject H0" if row.p_value < 0.05 else "Fail to Reject H0"
            )
    if len(rows) > 50:
        assert {row.method for row in rows} == {
            "student",
            "welch",
            "mann_whitney",
            "untestable",
        }


def test_normality_per_market(spark, folder):
    revenue_by_market = group_revenue_by(folder, "market_id")
    rows = promotions.promotion_normality(spark, folder).collect()
    assert len(rows) == sum(
        len(values) > 0 for arms in revenue_by_market.values() for values in arms
    )
    for row in rows:
        x = revenue_by_market[row.market_id][row.promotion - 1]
        assert row[2:7] == approx_row(
            len(x), x.mean(), np.median(x), *brute_force.shapiro(x)
        )


def test_omnibus_tests_per_market(spark, folder):
    expected = []
    for market, arms in group_revenue_by(folder, "market_id").items():
        groups = [values for values in arms if len(values) >= 3]
        if len(groups) >= 2:
            sizes = len(groups), sum(map(len, groups))
            reference_tests = brute_force.anova, brute_force.kruskal, brute_force.levene
            expected += [
                approx_row(market, test.__name__, *sizes, *test(groups))
                for test in reference_tests
            ]
    assert collect_sorted(promotions.market_promotion_tests(spark, folder)) == expected


def test_pairwise_differences_per_market_size(spark, folder):
    revenue_by_size = group_revenue_by(folder, "market_size")
    rows = (
        promotions.promotion_pair_differences(spark, folder)
        .where("std_error > 0")
        .collect()
    )
    assert len(rows) >= 3
    for row in rows:
        arms = revenue_by_size[row.market_size]
        a, b, non_empty_arms = (
            arms[row.promotion_a - 1],
            arms[row.promotion_b - 1],
            list(filter(len, arms)),
        )
        pooled_variance = sum(len(x) * x.var() for x in non_empty_arms) / sum(
            len(x) - 1 for x in non_empty_arms
        )
        std_error = np.sqrt(pooled_variance / 2 * (1 / len(a) + 1 / len(b)))
        assert (row.mean_diff, row.std_error) == approx_row(
            b.mean() - a.mean(), std_error
        )
        assert (
            row.rejected
            == (row.p_adjusted < 0.05)
            == (not row.ci_low <= 0 <= row.ci_high)
        )


def test_gate_two_sample_tests_match_reference(spark, folder):
    players = read_pandas_table(folder, "players").query(
        "sum_gamerounds < sum_gamerounds.max()"
    )
    is_control = players.gate_version == "gate_30"
    a, b = (
        players.sum_gamerounds[mask].to_numpy() for mask in (is_control, ~is_control)
    )
    reference_tests = brute_force.mann_whitney, brute_force.student, brute_force.welch
    expected = [
        approx_row(test.__name__, len(a), len(b), *test(a, b))
        for test in reference_tests
    ]
    assert collect_sorted(gate_two_sample_tests(spark, folder).drop("dof")) == expected
