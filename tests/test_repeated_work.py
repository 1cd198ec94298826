"""Tests that expensive inputs are computed once, even when no lookup table is small enough to broadcast."""

import pytest

from tabulab.plans.sales.forecast import SalesHistory, join_predictions_to_pairs
from tabulab.plans.sales.ingest import with_validation_outcome
from tabulab.sources.files import load_table

pytestmark = pytest.mark.usefixtures("no_broadcast")


def with_row_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts rows as they are computed."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), row_counter


def test_ingest_parses_each_line_once(spark, tiny):
    raw = load_table(spark, tiny, "daily_sales").selectExpr(
        "*", "string(NULL) AS raw_line"
    )
    lines, row_counter = with_row_counter(raw)
    validated = with_validation_outcome(
        lines, load_table(spark, tiny, "products"), load_table(spark, tiny, "shops")
    )
    assert len(validated.toArrow()) == row_counter.value == raw.count()


def test_forecast_scans_sales_and_sequences_once(spark, tiny, capsys):
    raw_sales = load_table(spark, tiny, "daily_sales")
    pairs = load_table(spark, tiny, "forecast_pairs")
    sales, row_counter = with_row_counter(raw_sales)
    history = SalesHistory.of(sales, pairs)
    assert (
        len(join_predictions_to_pairs(pairs, history.predict(history.fit())).toArrow())
        == pairs.count()
    )
    assert row_counter.value == raw_sales.count()
    history.rows.explain()
    plan = capsys.readouterr().out
    # Expect one scan each for the sequences, the shop levels and the item levels.
    assert plan.count("Scan ") == 3 and "Broadcast" not in plan
