"""Tests on small synthetic tables with hand-computed expected results."""

import logging
import math

import pytest
from pyspark.sql.types import StructType

from tabulab.plans.loans.features import loan_status_audit
from tabulab.plans.loans.reports import loan_payoff_timing
from tabulab.plans.passengers.features import passenger_features
from tabulab.plans.passengers.models import survival_logistic_predictions
from tabulab.plans.players.reports import arm_retention_summary
from tabulab.plans.rentals.audit import windspeed_fill_audit
from tabulab.plans.rentals.reports import (
    rental_count_unit_histogram,
    rentals_within_three_sigma,
)
from tabulab.plans.sales.panel import sales_sequence_vectors
from tabulab.plans.sales.sequence_models import (
    sales_recurrent_network,
    sales_sparse_regression,
)
from tabulab.sources.files import table_path
from tabulab.sources.schemas import SCHEMAS
from tests.support import approx_row, collect_sorted, table

LOANS = (
    "loan_id loan_status terms effective_date paid_off_time",
    ("a", "PAIDOFF", 7, "1/1/2021", "1/31/2021 23:59"),
    ("b", "PAIDOFF", 30, "2021-01-01", "02/01/2021 0:01"),
    ("c", "COLLECTION_PAIDOFF", 30, "1/1/2021", "2/1/2021 9:00"),
    ("d", "COLLECTION", 15, "1/1/2021", "3/1/2021 9:00"),
    ("e", "PAIDOFF", 15, "1/1/2021", "2/30/2021 9:00"),
)


@pytest.fixture
def store(spark, tmp_path):
    """Provide a function that writes a table, with nulls in omitted columns, and returns the data directory."""

    def write(name, columns, *rows):
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        full_rows = [
            tuple(map(record.get, StructType.fromDDL(SCHEMAS[name]).names))
            for record in records
        ]
        table(spark, SCHEMAS[name], *full_rows).write.parquet(
            table_path(tmp_path, name)
        )
        return str(tmp_path)

    return write


def test_loan_status_audit_logs_flagged_loan_count(spark, store, caplog):
    with caplog.at_level(logging.INFO, "tabulab"):
        assert [
            row.loan_id
            for row in loan_status_audit(spark, store("loans", *LOANS)).collect()
        ] == ["b"]
    assert caplog.messages == ["1 loans are marked as paid off in time but were not"]


def test_sigma_filter_logs_row_counts_before_and_after(spark, store, caplog):
    # With eleven zeros, a single nonzero value is 11 / sqrt(12) = 3.18 standard deviations from the mean.
    data_dir = store("rentals_train", "total_count", *zip([0] * 11 + [50, -1, None]))
    with caplog.at_level(logging.INFO, "tabulab"):
        assert rentals_within_three_sigma(spark, data_dir).count() == 11
    assert caplog.messages == ["12 readings before the three-sigma filter, 11 after"]


def test_payoff_timing(spark, store):
    assert collect_sorted(loan_payoff_timing(spark, store("loans", *LOANS))) == [
        ("days_to_pay", "30", "30", 0),
        ("days_to_pay", "30", "7", 1),
        ("days_to_pay", "31", "30", 1),
        ("days_to_pay", "31", "7", 0),
        ("paid_day", "2021-01-31", "COLLECTION_PAIDOFF", 0),
        ("paid_day", "2021-01-31", "PAIDOFF", 1),
        ("paid_day", "2021-02-01", "COLLECTION_PAIDOFF", 1),
        ("paid_day", "2021-02-01", "PAIDOFF", 1),
    ]


def test_retention_summary(spark, store):
    players = [
        ("a", 1, True, True),
        ("a", 3, True, None),
        ("a", 8, None, False),
        ("a", 9, True, True),
    ]
    players.append((None, 2, True, True))
    data_dir = store(
        "players", "gate_version sum_gamerounds retention_1 retention_7", *players
    )
    assert collect_sorted(arm_retention_summary(spark, data_dir)) == [
        approx_row("all", "a", "all", 3, 3.0, 4.0, math.sqrt(13), 8),
        approx_row("both_days", "a", "0", 2, 5.5, 5.5, math.sqrt(12.5), 8),
        ("both_days", "a", "1", 1, 1, 1, None, 1),
        approx_row("day_1", "a", "True", 2, 2.0, 2.0, math.sqrt(2), 3),
        ("pattern", "a", "True-True", 1, 1, 1, None, 1),
        ("pattern", "a", "True-nan", 1, 3, 3, None, 3),
        ("pattern", "a", "nan-False", 1, 8, 8, None, 8),
    ]


def test_passenger_features(spark, store):
    columns = "passenger_id pclass full_name sex age sibsp parch fare embarked"
    store(
        "passengers_train",
        f"survived {columns}",
        (1, 1, 2, "Ash, Mrs. Bo", "female", 16.9, 0, 0, 7.91, "C"),
        (0, 2, 2, "Elm, Dr. Cy", "female", 50.0, 1, 0, 40.0, "C"),
        (1, 3, 2, "Oak, Di", "female", None, 0, 2, None, None),
    )
    data_dir = store(
        "passengers_test", columns, (4, 3, "Yew, Mr. Ed", "male", None, 0, 0, 8.0, None)
    )
    # Passenger 3 is imputed with the median age (33), the median fare (23.96) and the most frequent port.
    assert collect_sorted(passenger_features(spark, data_dir)) == [
        ("test", 4, None, 3, 0, None, 1, 1, 1, 1, None),
        ("train", 1, 1, 2, 1, 0, 0, 1, 3, 1, 0),
        ("train", 2, 0, 2, 1, 3, 3, 1, 5, 0, 6),
        ("train", 3, 1, 2, 1, 2, 2, 1, 0, 0, 4),
    ]


def test_sequence_vectors(spark, store):
    store("forecast_pairs", "pair_id shop_id item_id", (0, 5, 10), (1, 5, 20))
    sales = [(5, 20, 6, 10.0, 1.0), (5, 20, 8, 30.0, 3.0)]
    data_dir = store(
        "daily_sales", "shop_id item_id date_block_num item_price item_cnt_day", *sales
    )
    # Prices are standardized with mean 20 and std 10, units with mean 2 and std 1.
    # A month without sales gets 0 units and the forward-filled price.
    scaled = [(-1, -1), (-1, -2), (1, 1), (1, -2)]
    assert collect_sorted(
        sales_sequence_vectors(spark, data_dir).filter("anchor = 6")
    ) == [
        (5, 20, 6, step, feature_index, value, 10)
        for step, (price, units) in enumerate(scaled)
        for feature_index, value in [
            (0, 1),
            (2, 1),
            (3 + step, 1),
            (8, price),
            (9, units),
        ]
    ]


@pytest.mark.parametrize(
    ("counts", "bins"),
    [
        (
            [2, 2, 4, 5, 6, 6, -1, None],
            [(2, 3, 2, 0.5), (3, 4, 0, 0.0), (4, 5, 2, 0.5)],
        ),
        ([2, 3], []),
    ],
)
def test_unit_histogram_bins_end_at_max_count_minus_one(spark, store, counts, bins):
    data_dir = store("rentals_train", "total_count", *zip(counts))
    assert collect_sorted(rental_count_unit_histogram(spark, data_dir)) == bins


def test_logistic_predictions_match_analytic_solution_for_two_passengers(spark, store):
    # By symmetry the intercept is -w / 2, and the sex coefficient solves w = 1 / (1 + exp(w / 2)): 0.444647.
    columns = "passenger_id sex pclass age sibsp parch fare embarked"
    shared = (1, 30.0, 0, 0, 9.0, "S")
    store(
        "passengers_train",
        f"{columns} survived",
        (1, "male", *shared, 0),
        (2, "female", *shared, 1),
    )
    data_dir = store(
        "passengers_test",
        columns,
        (3, "male", *shared),
        (4, "female", *shared),
        (5, None, *shared),
    )
    assert collect_sorted(survival_logistic_predictions(spark, data_dir)) == [
        approx_row(3, 0.444647, 0, rel=1e-5),
        approx_row(4, 0.555353, 1, rel=1e-5),
        (5, None, None),
    ]


def test_windspeed_imputation_adds_rows_only_to_windspeed_correlations(spark, store):
    # Windspeed is 10 * season, which every tree learns. The row with null weather cannot be imputed.
    columns = (
        "season windspeed weather date_time holiday workingday air_temp atemp humidity"
    )
    rows = [(1, 10.0, 1), (2, 20.0, 1)] * 30 + [
        (1, 0.0, 1),
        (2, None, 1),
        (2, 0.0, None),
    ]
    shared = ("2022-01-01 00:00:00", 0, 1, 5.5, 5.5, 50)
    data_dir = store("rentals_train", columns, *(row + shared for row in rows))
    actual = {
        row[:2]: row[2:] for row in windspeed_fill_audit(spark, data_dir).collect()
    }
    assert actual["season", "windspeed"] == approx_row(60, 1.0, 62, 1.0)
    assert actual["season", "season"] == approx_row(63, 1.0, 63, 1.0)
    assert actual["windspeed", "humidity"] == (60, None, 62, None)
    assert actual["windspeed", "casual"] == (0, None, 0, None)
