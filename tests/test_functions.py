import sys
from datetime import date, datetime
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F
from pytest import approx

from tabulab.functions import dates, numbers, probability, text
from tabulab.functions.custom import apply_row_udf, apply_scalar_udf
from tabulab.functions.studentized_range import StudentizedRange
from tests import brute_force
from tests.support import INF, NAN, approx_row, evaluate_expression, settings, table

NON_FINITE_VALUES = [None, NAN, INF, -INF]


def test_finite_checks_reject_null_nan_and_infinity(spark):
    assert (
        evaluate_expression(
            spark, numbers.finite_or_null("x"), "x double", -2.0, *NON_FINITE_VALUES
        )
        == [-2] + [None] * 4
    )
    all_finite_expr = numbers.all_finite(["a b", "c*d"])
    rows = [(1.0, 2), (NAN, 2), (1.0, None)]
    assert evaluate_expression(
        spark, all_finite_expr, "`a b` double, `c*d` int", *rows
    ) == [True, False, False]


def test_truncate_rounds_toward_zero_and_never_raises(spark):
    actual = evaluate_expression(
        spark, numbers.truncate("x"), "x double", 2.9, -2.9, NAN, 1e30
    )
    assert actual == [2, -2, None, None]


def test_round_to_step_rounds_half_up(spark):
    actual = evaluate_expression(
        spark, numbers.round_to_step("x", 0.5), "x double", 28.24, 28.25, 28.75
    )
    assert actual == [28.0, 28.5, 29.0]


def test_bucketize_uses_right_closed_intervals(spark):
    actual = evaluate_expression(
        spark, numbers.bucketize("x", [16, 32]), "x double", 16.0, 16.1, 32.0, 33.0, NAN
    )
    assert actual == [0, 1, 1, 2, None]


def test_replacing_and_clipping_special_values(spark):
    max_float = sys.float_info.max
    replaced = evaluate_expression(
        spark, numbers.nan_to_number("x"), "x double", *NON_FINITE_VALUES
    )
    assert replaced == [0, 0, max_float, -max_float]
    assert evaluate_expression(
        spark, numbers.clip_lower("x"), "x double", -1.0, 2.0, None
    ) == [0, 2, None]
    assert evaluate_expression(
        spark, numbers.to_number("x"), "x string", "1.5", "x", "nan"
    ) == [1.5, None, None]


def test_parse_timestamp_ignores_session_time_zone(spark):
    dst_gap_timestamp = "2022-03-27 02:30:00"
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        actual = evaluate_expression(
            spark, dates.parse_timestamp("x"), "x string", dst_gap_timestamp
        )
    assert actual == [datetime(2022, 3, 27, 2, 30)]


@pytest.mark.parametrize(
    "parse, valid, invalid",
    [
        (
            dates.parse_dotted_date,
            ["3.2.2014", "03.02.2014"],
            ["3.2.14", "30.2.2014", "3.2.2014 "],
        ),
        (
            dates.parse_leading_date,
            ["2/3/2014 x", "2014-02-03"],
            ["2014-2-3", "13/3/2014", None],
        ),
    ],
)
def test_date_parsers_are_strict(spark, parse, valid, invalid):
    actual = evaluate_expression(spark, parse("x"), "x string", *valid, *invalid)
    assert actual == [date(2014, 2, 3)] * 2 + [None] * 3


def test_calendar_arithmetic(spark):
    weekday = F.struct(dates.weekday_name("x"), dates.weekday_number("x"))
    assert evaluate_expression(spark, weekday, "x date", date(2011, 1, 2)) == [
        ("Sunday", 0)
    ]
    start_dates = evaluate_expression(
        spark, dates.month_block_start("x", date(2013, 1, 1)), "x int", 6, 18, 30
    )
    assert start_dates == [date(year, 7, 1) for year in (2013, 2014, 2015)]


def test_text_functions_propagate_nulls(spark):
    word = text.first_match("x", r"(\w+)\.")
    assert evaluate_expression(spark, word, "x string", "a, bc. d", "none", None) == [
        "bc",
        None,
        None,
    ]
    assert evaluate_expression(
        spark, text.recode("x", {"a": 1}), "x string", "a", "A", None
    ) == [1, None, None]
    label = text.composite_label("_", "a", "b")
    assert evaluate_expression(
        spark, label, "a string, b int", ("x", 1), ("x", None)
    ) == ["x_1", None]


def test_udfs_receive_exact_integers_and_none(spark):
    large_int = 2**60 + 1
    actual = evaluate_expression(
        spark,
        apply_scalar_udf(repr, "string", "x"),
        "x bigint",
        large_int,
        None,
        large_int,
    )
    assert actual == [str(large_int), "None", str(large_int)]
    pair_expr = apply_row_udf(lambda a, b: [a, b], "array<bigint>", "a", "b")
    assert evaluate_expression(
        spark, pair_expr, "a int, b bigint", (1, None), (None, 2)
    ) == [[1, None], [None, 2]]
    assert evaluate_expression(
        spark, apply_scalar_udf(len, "int", "x"), "x array<int>", [1, 2], []
    ) == [2, 0]


def test_normal_quantile_is_accurate_in_center_and_tails(spark):
    probabilities = [1e-300, 1e-14, 1e-7, 0.02, 0.075, 0.3, 0.5, 0.9, 0.99, 1 - 1e-13]
    actual_df = probability.with_normal_quantile(
        table(spark, "p double", *probabilities), F.col("p"), "z"
    )
    expected = [NormalDist().inv_cdf(p) for p in probabilities]
    assert [row.z for row in actual_df.collect()] == approx(expected, rel=1e-14, abs=0)


def test_f_sf_matches_reference(spark):
    cases = [(3.8, 2.0, 12.0), (0.0, 1.0, 5.0), (25.0, 1.0, 3000.5), (0.4, 5.0, 2.0)]
    sf_expr = probability.f_sf(F.col("f"), F.col("a"), F.col("b"))
    actual = evaluate_expression(
        spark, sf_expr, "f double, a double, b double", *cases, (None, 1.0, 1.0)
    )
    assert tuple(actual) == approx_row(
        *(brute_force.f_tail(*case) for case in cases), None, rel=1e-9
    )


def test_t_p_value_converges_to_normal_for_large_dof(spark):
    actual = evaluate_expression(
        spark,
        probability.t_two_sided_p_value(F.col("t"), F.lit(1e12)),
        "t double",
        0.1,
        3.0,
    )
    assert actual == approx([2 * brute_force.normal_sf(t) for t in (0.1, 3)], rel=1e-5)


@pytest.mark.parametrize(
    "groups, dof, tabulated",
    [(3, 1, 26.976), (3, 12, 3.773), (10, 20, 5.008), (3, 1e12, 3.3145)],
)
def test_studentized_range_matches_published_critical_values(groups, dof, tabulated):
    assert StudentizedRange().critical_value(0.05, groups, dof) == approx(
        tabulated, rel=2e-4
    )


@pytest.mark.parametrize("dof", [1, 2, 7, 500])
@pytest.mark.parametrize("q", [0, 0.5, 3, 8, 200])
def test_studentized_range_matches_t_test_for_two_groups(q, dof):
    assert StudentizedRange().tail(q, 2, dof) == approx(
        brute_force.f_tail(q * q / 2, 1, dof), abs=2e-6
    )
