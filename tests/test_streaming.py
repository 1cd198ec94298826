"""Tests that streaming results match batch results regardless of file arrival order or restarts."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tabulab.plans import get_reference_sql
from tabulab.sources.files import load_table, read_latest_version, table_path
from tabulab.streaming import files
from tabulab.streaming.monitors import (
    monitor_arms,
    monitor_categories,
    stream_arm_retention,
    stream_category_month_units,
)
from tabulab.streaming.scoring import (
    score_arrivals,
    stream_survival_scoring,
    train_scorer,
)
from tests.support import (
    NO_SUCCESS_FILES,
    assert_tables_equal,
    export_csv,
    run_sql,
    settings,
    run_reference_sql,
    to_pandas,
)


def simulate_file_arrivals(data_dir, table_name, tmp_path, parts=3):
    """Write shuffled rows to files with decreasing mtimes, yielding the input directory after each file."""
    arrow_table = pq.read_table(table_path(data_dir, table_name))
    input_dir = tmp_path / "inbox.parquet"
    input_dir.mkdir()
    shuffled_indices = np.random.default_rng(0).permutation(len(arrow_table))
    for index, chunk in enumerate(np.array_split(shuffled_indices, parts)):
        pq.write_table(arrow_table.take(chunk), input_dir / f"{index}.parquet")
        os.utime(input_dir / f"{index}.parquet", (1e9 - 1e7 * index,) * 2)
        yield str(input_dir)


def test_deduplicates_across_restarts(spark, odd, tmp_path):
    player_counts = []
    for input_dir in simulate_file_arrivals(odd, "players", tmp_path):
        result = monitor_arms(spark, input_dir, str(tmp_path / "out")).toArrow()
        player_counts.append(sum(result["n"].to_pylist()))
    assert player_counts == sorted(set(player_counts))
    assert_tables_equal(
        result, run_sql(odd, get_reference_sql()["stream_arm_retention"])
    )


@pytest.mark.parametrize("name", ["plain", "run[1]"])
def test_monitor_handles_glob_characters_and_missing_success_marker(
    spark, tiny, tmp_path, name
):
    with settings(spark, NO_SUCCESS_FILES):
        result = monitor_arms(
            spark, table_path(tiny, "players"), str(tmp_path / name)
        ).toArrow()
    assert not list(tmp_path.rglob("_SUCCESS"))
    assert_tables_equal(
        result, run_sql(tiny, get_reference_sql()["stream_arm_retention"])
    )


def test_append_stream_rejects_path_with_glob_characters(spark, tiny, tmp_path):
    players = files.read_stream(spark, table_path(tiny, "players"), "players")
    with pytest.raises(ValueError, match="must not have"):
        files.append_stream(players, str(tmp_path / "run[1]"), "players")


def test_batch_that_fails_after_write_is_not_double_counted(
    spark, odd, tmp_path, monkeypatch, no_broadcast
):
    write_version = files.write_version

    def write_and_fail(*args):
        write_version(*args)
        raise InterruptedError

    for input_dir in simulate_file_arrivals(odd, "daily_sales", tmp_path, parts=2):
        paths = input_dir, table_path(odd, "products"), str(tmp_path / "out")
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(files, "write_version", write_and_fail)
            monitor_categories(spark, *paths)
        result = monitor_categories(spark, *paths).toArrow()
    assert_tables_equal(
        result, run_sql(odd, get_reference_sql()["stream_category_month_units"])
    )


def test_mid_write_failure_leaves_previous_version_readable(
    spark, tiny, tmp_path, monkeypatch
):
    write_version = files.write_version
    output_dir = str(tmp_path / "out")

    def write_with_task_failure(totals, *args):
        write_version(totals.selectExpr("*", "int(assert_true(n < 9)) AS fault"), *args)

    arrivals = simulate_file_arrivals(tiny, "players", tmp_path, parts=2)
    previous_result = monitor_arms(spark, next(arrivals), output_dir).toArrow()
    monkeypatch.setattr(files, "write_version", write_with_task_failure)
    with pytest.raises(StreamingQueryException):
        monitor_arms(spark, next(arrivals), output_dir)
    assert len(list((tmp_path / "out/arms").iterdir())) == 2
    assert_tables_equal(
        read_latest_version(spark, output_dir, "arms").toArrow(), previous_result
    )


@pytest.mark.parametrize(
    ("query", "name", "column"),
    [
        (stream_arm_retention, "players", "gate_version"),
        (stream_category_month_units, "daily_sales", "date_block_num"),
        (stream_survival_scoring, "passengers_test", "pclass"),
    ],
)
def test_partitioned_source_matches_single_file_source(
    spark, tiny, tmp_path, query, name, column
):
    load_table(spark, tiny, name).write.partitionBy(column).parquet(
        table_path(tmp_path, name)
    )
    for static_table in ("products", "passengers_train"):
        os.symlink(table_path(tiny, static_table), table_path(tmp_path, static_table))
    assert_tables_equal(
        query(spark, str(tmp_path)).toArrow(), query(spark, tiny).toArrow()
    )


def test_malformed_record_fails_stream(spark, tmp_path):
    header = "userid,gate_version,sum_gamerounds,retention_1,retention_7"
    (tmp_path / "in.csv").write_text(f"{header}\n2,gate_30,14.0,True,False\n")
    with pytest.raises(StreamingQueryException, match="in.csv"):
        monitor_arms(spark, str(tmp_path / "in.csv"), str(tmp_path / "out"))


def test_stream_supports_csv_source(spark, tiny, tmp_path):
    result = monitor_arms(
        spark, export_csv(spark, tiny, "players", tmp_path), str(tmp_path / "out")
    )
    assert_tables_equal(
        result.toArrow(), run_sql(tiny, get_reference_sql()["stream_arm_retention"])
    )


def test_scores_are_independent_of_batching_and_other_passengers(spark, odd, tmp_path):
    model_dir = str(tmp_path / "model")
    coefs = dict(
        train_scorer(spark, table_path(odd, "passengers_train"), model_dir)
        .drop("place")
        .collect()
    )
    for input_dir in simulate_file_arrivals(odd, "passengers_test", tmp_path):
        scores = score_arrivals(spark, model_dir, input_dir, str(tmp_path / "out"))
    assert_tables_equal(scores.toArrow(), stream_survival_scoring(spark, odd).toArrow())

    # Training rows are imputed with the same medians, so their features match the reference SQL.
    train_scores = score_arrivals(
        spark, model_dir, table_path(odd, "passengers_train"), str(tmp_path / "own")
    )
    features = (
        run_reference_sql(odd, "passenger_features")
        .query("source == 'train'")
        .assign(intercept=1)
    )
    log_odds = features.sort_values("passenger_id")[list(coefs)].to_numpy(float) @ list(
        coefs.values()
    )
    np.testing.assert_allclose(
        to_pandas(train_scores, "passenger_id").probability, 1 / (1 + np.exp(-log_odds))
    )
