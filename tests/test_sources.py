"""Tests for CSV I/O, ingest validation and incremental upserts into the monthly totals table."""

import random
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError

from tabulab.plans.sales import ingest
from tabulab.plans.sales.forecast import join_predictions_to_pairs
from tabulab.plans.sales.upsert import upsert_sales_batch, monthly_totals_table
from tabulab.sources import versioned
from tabulab.sources.files import read_csv, read_and_stage_input, write_csv, write_table
from tabulab.sources.schemas import SCHEMAS
from tests.support import INF, NO_SUCCESS_FILES, settings, collect_sorted, table


def sales(spark, *date_blocks):
    return table(
        spark,
        SCHEMAS["daily_sales"],
        *[(day, block, 1, 1, 5.0, 2.0) for day, block in date_blocks],
    )


def test_multi_file_csv_round_trips_and_rerun_overwrites(spark, tmp_path):
    # Synthetic strings covering CSV edge cases.
    texts = [
        "text",
        " a ",
        'q"q',
        "\\",
        "a,b",
        "x\ny",
        "x\r\ny",
        "x\ry",
        "007",
        "ünï",
        "#",
        None,
    ]
    df = table(
        spark, "text string, x double", *zip(texts, [0.1 + 0.2, 5e-324, -INF] * 4)
    )
    write_csv(df.repartition(7), str(tmp_path), "out")
    assert collect_sorted(
        write_csv(df.repartition(3), str(tmp_path), "out")
    ) == collect_sorted(df)


def test_writers_refuse_to_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "sales").mkdir()
    (tmp_path / "sales/raw.csv").write_text("id\n1\n")
    for write in (write_csv, write_table):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(tmp_path), "sales")
    assert (tmp_path / "sales/raw.csv").exists()


def test_random_text_round_trips_through_csv(spark, tmp_path):
    # Random strings built from characters that need special handling in CSV.
    alphabet, rng = "a ,\"'\\\n\r\t#\0\ufeff\u2028é😀", random.Random(0)
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(8000)]
    df = table(
        spark, "id int, a string, b string", *zip(range(4000), texts[::2], texts[1::2])
    )
    assert (
        set(write_csv(df, str(tmp_path), "out").collect()) ^ set(df.collect()) == set()
    )


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b"a,b,c,d\r\n1,1.5,x,True\r\n,,,\r\n")
    df = read_csv(spark, str(tmp_path))
    assert df.dtypes == [
        ("a", "int"),
        ("b", "double"),
        ("c", "string"),
        ("d", "boolean"),
    ]
    assert collect_sorted(df) == [(1, 1.5, "x", True), (None,) * 4]


def test_swapped_columns_raise(spark, tmp_path):
    (tmp_path / "in.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(spark, str(tmp_path), "a int, b int").collect()


@pytest.mark.parametrize("line", ["2,gate_30,14.0,True,False", "2,gate_30,14,True"])
def test_malformed_record_raises_instead_of_parsing_as_null(spark, tmp_path, line):
    header = "userid,gate_version,sum_gamerounds,retention_1,retention_7"
    (tmp_path / "in.csv").write_text(f"{header}\n1,gate_30,,True,False\n{line}\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD_IN_PARSING"):
        read_and_stage_input(spark, str(tmp_path), "players")


@pytest.mark.parametrize(
    ("last", "splits"), [('say ""hi"", then go', True), ("two\nlines", False)]
)
def test_csv_is_splittable_unless_it_has_multiline_values(
    spark, tmp_path, last, splits
):
    (tmp_path / "in.csv").write_text("a,b\n" + "1,x\n" * 5000 + f'2,"{last}"\n')
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        df = read_csv(spark, str(tmp_path), "a int, b string", free_text=True)
        assert (df.rdd.getNumPartitions() > 1) == splits
        assert collect_sorted(df) == [(1, "x")] * 5000 + [(2, last.replace('""', '"'))]


@pytest.mark.parametrize("free_text", [False, True])
def test_unclosed_quote_does_not_consume_following_rows(spark, tmp_path, free_text):
    (tmp_path / "in.csv").write_text('a,b\n1,x\n2,"open\n3,y\n')
    assert collect_sorted(
        read_csv(spark, str(tmp_path), "a int, b string", free_text)
    ) == [
        (1, "x"),
        (2, "open"),
        (3, "y"),
    ]


@pytest.mark.parametrize("spoiled", [{9}, {9, 700}])
def test_ingest_rejects_one_row_per_unmatched_quote(spark, tmp_path, spoiled):
    # Synthetic sales, with an unmatched quote prepended to selected lines.
    lines = ['"' * (index in spoiled) + "02.01.2013,0,1,1,5,1" for index in range(1000)]
    files = {
        "sales": [
            "sale_date,date_block_num,shop_id,item_id,item_price,item_cnt_day",
            *lines,
        ],
        "products": ["item_id,item_name,item_category_id", '1,"two', 'lines",'],
        "shops": ["shop_id,shop_name", "1,Corner"],
    }
    for name, file_lines in files.items():
        (tmp_path / name).write_text("\n".join(file_lines))
    summary = ingest.run(spark, *(str(tmp_path / name) for name in [*files, "out"]))
    counts = {row.outcome: row.row_count for row in summary.collect()}
    assert counts == {"accepted": 1000 - len(spoiled), "bad_date": len(spoiled)}


def test_ingest_quarantines_invalid_rows_with_first_failure_reason(spark, tmp_path):
    # Synthetic sales, most of them deliberately invalid.
    files = {
        "sales": [
            "sale_date,date_block_num,shop_id,item_id,item_price,item_cnt_day",
            "02.01.2013,0,1,1,5,1",
            "02.01.2013,0,1,1,5,1",
            "3.2.2013,1,1,1,5,-1",
            "31.02.2013,1,9,9,5,4",
            "02.01.2013,0,9,9,5,1",
            "02.01.2013,0,1,9,-1,1",
            "02.01.2013,0,1,1,5,NaN",
            "02.01.2013,0,1,1,five,2",
        ],
        "products": ["item_id,item_name,item_category_id", "1,,"],
        "shops": ["shop_id,shop_name", "1,Corner"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    for _ in range(2):
        summary = ingest.run(spark, *(str(tmp_path / name) for name in [*files, "out"]))
        assert collect_sorted(summary) == [
            (0, "accepted", 2, 2),
            (0, "bad_number", 2, 2),
            (0, "unknown_item", 1, 1),
            (0, "unknown_shop", 1, 1),
            (1, "accepted", 1, -1),
            (1, "bad_date", 1, 4),
        ]
    partitions = sorted(
        path.name for path in (tmp_path / "out/sales").glob("sale_month=*")
    )
    assert partitions == ["sale_month=2013-01-01", "sale_month=2013-02-01"]
    quarantine = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert quarantine.filter("reason = 'bad_date'").first()[:6] == (
        "31.02.2013",
        1,
        9,
        9,
        5,
        4,
    )
    assert collect_sorted(quarantine.select("raw_line").dropna()) == [
        ("02.01.2013,0,1,1,five,2",)
    ]


def test_pair_predictions_default_to_zero_and_are_non_negative(spark):
    pairs = table(spark, SCHEMAS["forecast_pairs"], (0, 1, 1), (1, 1, 2), (2, 1, 3))
    schema = "shop_id bigint, item_id bigint, prediction double"
    joined = join_predictions_to_pairs(
        pairs, table(spark, schema, (1, 1, 2.5), (1, 2, -1.0), (9, 9, 7.0))
    )
    assert collect_sorted(joined) == [
        (0, 1, 1, True, 2.5),
        (1, 1, 2, True, 0),
        (2, 1, 3, False, 0),
    ]


def test_upsert_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    totals = monthly_totals_table(spark, str(tmp_path))
    assert totals.read().isEmpty()
    upsert_sales_batch(
        totals, "history", sales(spark, ("1.1.2013", 0), ("1.2.2013", 1), ("junk", 1))
    )
    files_before = set(totals.read().inputFiles())
    late_and_new = sales(spark, ("9.2.2013", 2), ("1.3.2013", 2))
    assert upsert_sales_batch(totals, "march", late_and_new)
    assert not upsert_sales_batch(
        monthly_totals_table(spark, str(tmp_path)), "march", late_and_new
    )
    assert [row[2:] for row in collect_sorted(totals.read())] == [
        (date(2013, 1, 1), 1, 2, 0),
        (date(2013, 2, 1), 2, 4, 2),
        (date(2013, 3, 1), 1, 2, 2),
    ]
    (unchanged_file,) = files_before & set(totals.read().inputFiles())
    assert "2013-01-01" in unchanged_file


@pytest.mark.parametrize("name", ["plain", "run[1]"])
def test_upsert_handles_glob_characters_and_missing_success_marker(
    spark, tmp_path, name
):
    totals = monthly_totals_table(spark, str(tmp_path / name))
    batch = sales(spark, ("1.1.2013", 0))
    with settings(spark, NO_SUCCESS_FILES):
        assert [upsert_sales_batch(totals, batch_id, batch) for batch_id in "aba"] == [
            True,
            True,
            False,
        ]
    assert not list(tmp_path.rglob("_SUCCESS"))
    assert [row.row_count for row in totals.read().collect()] == [2]


def test_directory_name_is_not_treated_as_glob(spark, tmp_path):
    for write in (write_csv, write_table):
        write(spark.range(5), str(tmp_path / "run1"), "out")
        assert collect_sorted(
            write(spark.range(1), str(tmp_path / "run[1]"), "out")
        ) == [(0,)]


def test_upsert_interrupted_before_manifest_commit_is_not_visible(
    spark, tmp_path, monkeypatch
):
    totals = monthly_totals_table(spark, str(tmp_path))
    batch = sales(spark, ("1.1.2013", 0))
    upsert_sales_batch(totals, "first", batch)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(versioned, "write_version", raise_interrupted)
        upsert_sales_batch(totals, "second", batch)
    assert [row.row_count for row in totals.read().collect()] == [1]
    upsert_sales_batch(totals, "second", batch)
    assert [row.row_count for row in totals.read().collect()] == [2]


def test_legacy_log_is_migrated_to_single_file_manifest(spark, tmp_path):
    path = tmp_path / "monthly_totals"
    totals = monthly_totals_table(spark, str(tmp_path))
    batch = sales(spark, ("1.1.2013", 0))
    (shop, item), month = batch.select("shop_id", "item_id").first(), date(2013, 1, 1)
    table(spark, totals.schema, (shop, item, month, 5, 1.0, 0)).write.parquet(
        f"{path}/old/part={month}"
    )
    log_schema = "version int, delivery string, folder string, partitions array<string>"
    table(spark, log_schema, (0, "logged", "old", [str(month)])).write.parquet(
        f"{path}/log"
    )
    applied = [
        upsert_sales_batch(totals, name, batch)
        for name in ("first", "second", "logged", "first")
    ]
    assert applied == [True, True, False, False]
    assert [row.row_count for row in totals.read().collect()] == [7]
    manifest = versioned.read_latest_version(spark, str(path), "manifest")
    assert len(manifest.inputFiles()) == 1
    assert collect_sorted(manifest.selectExpr("version", "size(partitions)")) == [
        (0, 0),
        (1, 0),
        (2, 1),
    ]
