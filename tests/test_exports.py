"""Test that tables exported by the library can be read back as job input."""

from tabulab.sources.files import load_table, read_input
from tests.support import export_csv, collect_sorted


def test_csv_round_trip_preserves_newlines_in_table_without_free_text(
    spark, odd, tmp_path
):
    table_name = "rentals_train"
    columns = ["reading_id", "date_time"]
    source_rows = collect_sorted(load_table(spark, odd, table_name).select(columns))
    assert any("\n" in (date_time or "") for _, date_time in source_rows)
    reloaded_df = read_input(
        spark, export_csv(spark, odd, table_name, tmp_path), table_name
    )
    assert collect_sorted(reloaded_df.select(columns)) == [
        (key, date_time or None) for key, date_time in source_rows
    ]
