import numpy as np
import pandas as pd
import pytest

from tabulab.operators.moments import pairwise_statistics
from tabulab.operators.panel import asof_join, sequences
from tests.support import INF, from_pandas, settings, collect_sorted, table, to_pandas


def test_pairwise_correlations_match_pandas_across_batches_and_partitions(spark):
    rng = np.random.default_rng(5)
    centred = pd.DataFrame(
        rng.normal(size=(900, 4)) @ rng.normal(size=(4, 4)), columns=[*"abcd"]
    )
    centred = centred.mask(rng.random(centred.shape) < [0, 0.1, 0.5, 0.95])
    df = from_pandas(spark, centred + [0, 1e7, -5, 0]).repartition(3)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        actual = to_pandas(pairwise_statistics(df, df.columns), "i", "j")
    not_null = centred.notna().astype(int)
    assert actual.n.tolist() == (not_null.T @ not_null).stack().tolist()
    np.testing.assert_allclose(actual.r, centred.corr().stack(), atol=1e-8)


def test_column_constant_only_on_pairwise_complete_rows(spark):
    rows = [
        (0.1, 1.0, None),
        (0.1, 2.0, None),
        (0.1, 4.0, None),
        *[(7.3, INF, None)] * 4,
    ]
    df = table(spark, "a double, b double, c double", *rows)
    stats_by_pair = {
        row[2:4]: row[4:] for row in collect_sorted(pairwise_statistics(df, df.columns))
    }
    assert stats_by_pair["a", "b"] == (3, None, None, None)
    assert stats_by_pair["b", "a"] == (3, 0, 0.1, None)
    assert stats_by_pair["a", "c"] == (0, None, None, None)


@pytest.mark.parametrize(
    "direction, periods",
    [
        ("nearest", [18, 17, 20, None]),
        ("backward", [18, 17, 10, None]),
        ("forward", [18, 19, 20, None]),
    ],
)
def test_asof_join_follows_direction_and_prefers_earlier_period_on_ties(
    spark, direction, periods
):
    priced_months = [(0, 17), (0, 18), (1, 17), (1, 19), (2, 10), (2, 20)]
    rows = [*((key, month, month / 2) for key, month in priced_months), (1, 18, None)]
    panel = table(spark, "id bigint, month int, price double", *rows)
    actual = asof_join(spark.range(4), panel, ["id"], "month", "price", [18], direction)
    assert collect_sorted(actual) == [
        (key, 18, month, month and month / 2) for key, month in enumerate(periods)
    ]


def test_sequences_fill_gaps_with_zero_units_and_last_known_price(spark):
    rows = [(1, 5, 9.0, 1.0), (1, 7, 10.0, 2.0), (1, 8, None, 3.0), (1, 10, 12.0, 4.0)]
    panel = table(spark, "id int, month int, price double, units double", *rows)
    (actual,) = sequences(panel, ["id"], "month", "units", "price", [6], 4).collect()
    assert actual.steps == [(False, 0, 9), (True, 2, 10), (True, 3, 10), (False, 0, 10)]
    assert actual.label == 4
