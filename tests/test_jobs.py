"""End-to-end job tests, from CSV input to the output directories."""

import re
import subprocess
import sys
from pathlib import Path
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tabulab import cli
from tabulab.plans.biopsies.samples import MEASUREMENTS
from tabulab.plans.passengers.features import FEATURE_COLUMNS as PASSENGER_INPUTS
from tabulab.plans.sales.forecast import sales_forecast_backtest
from tests import brute_force
from tests.support import (
    approx_row,
    export_csv,
    collect_sorted,
    run_reference_sql,
    read_pandas_table,
    to_pandas,
)


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def run(spark, tmp_path, output):
    """Run a job on CSV exports of the tables and check that it writes the outputs listed in its docstring."""

    def run_job(name, folder, *tables, **options):
        job = cli.JOBS[name]
        paths = (export_csv(spark, folder, table, tmp_path) for table in tables)
        result = job(spark, *paths, str(output), **options)
        output_names = {path.name for path in output.glob("[a-z]*")}
        assert output_names == set(re.findall(r"``(\w+)``", job.__doc__))
        return result

    return run_job


def submission(output):
    parts = map(pd.read_csv, sorted(output.glob("submission/*.csv")))
    return pd.concat(filter(len, parts), ignore_index=True)


def test_gate_experiment(run, odd, output):
    decision = run("gate-experiment", odd, "players").first()
    players = read_pandas_table(odd, "players").query(
        "sum_gamerounds < sum_gamerounds.max()"
    )
    is_control = players.gate_version == "gate_30"
    a, b = (
        players.sum_gamerounds[mask].to_numpy() for mask in (is_control, ~is_control)
    )
    assert decision[:7] == approx_row(
        len(a), len(b), "Non-Parametric", None, *brute_force.run_ab_test(a, b)
    )
    assert (
        (decision.decision == "Reject H0")
        == ("not" in decision.remark)
        == (decision.p_value < 0.05)
    )
    assert not pd.read_parquet(output / "userid_uniqueness").is_unique[0]
    assert set(pd.read_parquet(output / "arm_summaries").stage) == {"before", "after"}


def test_cli_accepts_custom_columns(spark, tmp_path, output, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    quantiles = np.array([NormalDist().inv_cdf((i + 0.5) / 30) for i in range(30)])
    spend = [*quantiles, *(2 + 3 * quantiles), 99.0]
    layouts = ["old"] * 30 + ["new"] * 31
    players = pd.DataFrame({"userid": range(61), "layout": layouts, "spend": spend})
    players.assign(retention_1=True, retention_7=False).to_csv(
        tmp_path / "in.csv", index=False
    )
    cli.main(
        [
            "gate-experiment",
            f"--players={tmp_path}/in.csv",
            f"--output={output}",
            "--group=layout",
            "--control=old",
            "--metric=spend",
            "--schema=userid int, layout string, spend double, retention_1 boolean, retention_7 boolean",
        ]
    )
    assert tuple(pd.read_parquet(output / "decision").iloc[0]) == approx_row(
        30,
        30,
        "Parametric",
        "No",
        "welch",
        *brute_force.welch(quantiles, 2 + 3 * quantiles),
        "Reject H0",
        "A/B groups are not similar!",
    )


def test_promotion_trial(run, tiny, output):
    weeks = read_pandas_table(tiny, "promo_weeks").dropna(subset="sales_in_thousands")
    arms = [
        weeks.sales_in_thousands[weeks.promotion == arm].to_numpy() for arm in (1, 2, 3)
    ]
    rows = collect_sorted(run("promotion-trial", tiny, "promo_weeks"))
    n = sum(map(len, arms))
    assert [row[:5] for row in rows[:5]] == [
        approx_row("kruskal", "all", n, *brute_force.kruskal(arms)),
        approx_row("levene", "all", n, *brute_force.levene(arms)),
        *(
            approx_row("shapiro", str(i), len(x), *brute_force.shapiro(x))
            for i, x in enumerate(arms, 1)
        ),
    ]
    assert [row[:2] for row in rows[5:]] == [
        ("tukey", "1-2"),
        ("tukey", "1-3"),
        ("tukey", "2-3"),
    ]
    assert all(rejected == (p_value < 0.05) for *_, p_value, rejected in rows)
    assert len(pd.read_parquet(output / "pair_differences").dropna()) == 3


def test_sales_forecast(run, small, output):
    result = run("sales-forecast", small, "daily_sales", "products", "forecast_pairs")
    sales = read_pandas_table(small, "daily_sales").eval(
        "recent = item_cnt_day * (date_block_num >= 30)"
    )
    recent_sales = sales.groupby(["shop_id", "item_id"], as_index=False).recent.sum()
    actual = to_pandas(result, "pair_id").merge(recent_sales, "left")
    assert actual.pair_id.tolist() == sorted(
        read_pandas_table(small, "forecast_pairs").pair_id
    )
    assert actual.has_history.equals(actual.recent.notna())
    assert (actual.item_cnt_month >= 0).all() and not actual.item_cnt_month[
        ~actual.has_history
    ].any()
    high_volume, low_volume = (
        actual.query(f"recent {op} 4").item_cnt_month.mean() for op in (">=", "<")
    )
    assert high_volume >= 2 * low_volume
    assert 0.1 < actual.item_cnt_month.sum() / actual.recent.sum() < 0.6
    submission_df = submission(output).sort_values("pair_id", ignore_index=True)
    pd.testing.assert_frame_equal(submission_df, actual[["pair_id", "item_cnt_month"]])


def test_survival_prediction(run, small, output):
    result = run("survival", small, "passengers_train", "passengers_test")
    actual = to_pandas(result, "passenger_id").merge(
        run_reference_sql(small, "passenger_features"), "right"
    )
    feature_cols = list(PASSENGER_INPUTS)
    train_df = actual.dropna()
    assert actual.predicted.isna().equals(actual[feature_cols].isna().any(axis=1))
    assert actual.groupby(feature_cols).predicted.nunique().max() == 1
    accuracy_pct = 100 * (train_df.predicted == train_df.survived).mean()
    assert set(actual.train_accuracy) == {round(accuracy_pct, 2)}
    majority_counts = (
        train_df.value_counts([*feature_cols, "survived"]).groupby(feature_cols).max()
    )
    assert accuracy_pct >= 100 * majority_counts.sum() / len(train_df) - 3
    assert len(submission(output)) == len(read_pandas_table(small, "passengers_test"))
    assert len(pd.read_parquet(output / "unencodable")) == actual.predicted.isna().sum()


@pytest.mark.slow
def test_loan_defaults(run, small, output):
    actual = to_pandas(run("loan-defaults", small, "loans"), "model", "setting")
    valid_df = run_reference_sql(small, "loan_features").dropna()
    assert actual.groupby("model").setting.agg(" ".join).to_dict() == {
        "forest": "1 10 100 200 5 50 500",
        "linear_svm": "0.1 0.5 1 10 5",
        "network": "64-64",
        "rbf_svm": "0.001 0.01 0.1 1 10",
    }
    assert actual.runs.tolist() == [5] * 7 + [1] * 11 and set(actual.usable_rows) == {
        len(valid_df)
    }
    assert actual.std_accuracy[0] > 0
    assert actual.query("scored_on == 'holdout'").scored_rows.nunique() == 1
    baseline_accuracy = valid_df.target.value_counts(normalize=True).max()
    assert (actual.groupby("model").mean_accuracy.max() > baseline_accuracy).all()
    assert len(pd.read_parquet(output / "runs")) == 46


def load_complete_biopsies(folder):
    """Return the complete samples sorted by ID, and all measurements with infinities replaced by NaN."""
    df = (
        read_pandas_table(folder, "biopsies")
        .sort_values("sample_id")
        .replace([np.inf, -np.inf], np.nan)
    )
    return df.dropna(subset=list(MEASUREMENTS)), df[list(MEASUREMENTS)]


def test_biopsy_components(run, odd, output):
    actual = to_pandas(
        run("biopsy-components", odd, "biopsies"), "sample_id", "component"
    )
    samples, _ = load_complete_biopsies(odd)
    x = samples[list(MEASUREMENTS)].to_numpy()
    normalised = (x - x.mean(axis=0)) / np.ptp(x, axis=0)
    expected = np.linalg.svd(normalised, full_matrices=False).Vh
    axes_df = pd.read_parquet(output / "axes").pivot(
        index="component", columns="feature"
    )
    axes, means, ranges = (
        axes_df[name][list(MEASUREMENTS)].to_numpy()
        for name in ("weight", "mean", "span")
    )
    expected *= np.sign((expected * axes).sum(axis=1, keepdims=True))
    np.testing.assert_allclose(axes, expected, atol=1e-6)
    np.testing.assert_allclose((x - means[0]) / ranges[0], normalised, atol=1e-9)
    np.testing.assert_allclose(
        actual.score, (normalised @ expected.T).ravel(), atol=1e-6
    )
    assert actual.sample_id.tolist() == samples.sample_id.repeat(30).tolist()


def test_biopsy_neighbours(run, small, output):
    actual = to_pandas(
        run("biopsy-neighbours", small, "biopsies"), "sample_id", "place"
    )
    samples, measurements = load_complete_biopsies(small)
    z = (
        (samples[measurements.columns] - measurements.mean()) / measurements.std()
    ).to_numpy()
    distances = np.array([np.linalg.norm(z - row, axis=1) for row in z])
    distances[:, ~samples.diagnosis.isin(["B", "M"])] = distances[
        np.diag_indices(len(z))
    ] = np.inf
    neighbour_indices = np.searchsorted(samples.sample_id, actual.neighbour_id).reshape(
        len(z), 3
    )
    actual_distances = actual.distance.to_numpy().reshape(-1, 3)
    np.testing.assert_allclose(
        actual_distances, np.take_along_axis(distances, neighbour_indices, axis=1)
    )
    assert (np.diff(actual_distances) >= 0).all() and not actual.duplicated(
        ["sample_id", "neighbour_id"]
    ).any()
    assert (actual_distances <= np.sort(distances)[:, 2:3] + 1e-9).mean() >= 0.95
    malignant_votes = (samples.diagnosis.to_numpy()[neighbour_indices] == "M").sum(
        axis=1
    )
    assert (
        actual.predicted.tolist()
        == np.where(malignant_votes >= 2, "M", "B").repeat(3).tolist()
    )
    is_correct = actual.query("diagnosis in ('B', 'M')").eval("predicted == diagnosis")
    assert pd.read_parquet(output / "confusion").accuracy[0] == approx(
        is_correct.mean()
    )
    assert len(pd.read_parquet(output / "unusable")) == len(measurements) - len(z)
    assert pd.read_parquet(output / "search_effort").pair_share[0] < 0.6


def test_wind_audit(run, small, output):
    actual = to_pandas(
        run("wind-audit", small, "rentals_train"), "variable_x", "variable_y"
    )
    actual = actual.merge(run_reference_sql(small, "rental_correlations"))
    has_wind = (actual.variable_x == "windspeed") | (actual.variable_y == "windspeed")
    assert len(actual) == 225
    for columns in (["n_measured", "r_measured"], ["n_filled", "r_filled"]):
        np.testing.assert_allclose(
            actual[~has_wind][columns], actual[~has_wind][["n", "r"]]
        )
    measured = read_pandas_table(small, "rentals_train").query("windspeed > 0")
    (pair,) = actual.query(
        "variable_x == 'air_temp' and variable_y == 'windspeed'"
    ).itertuples()
    assert pair.n_measured == measured.air_temp.count()
    assert pair.r_measured == approx(measured.air_temp.corr(measured.windspeed))
    assert (actual.n_filled > actual.n_measured).equals(has_wind)
    assert (actual.r_filled - actual.r_measured).abs().max() < 0.04
    assert (
        actual.query("abs(r_measured) > 0.25").eval("r_filled / r_measured").min()
        >= 0.97
    )
    assert (
        pd.read_parquet(output / "lowest_windspeed").windspeed[0]
        == measured.windspeed.min()
    )
    assert (
        pd.read_parquet(output / "windspeed_histogram").n.sum()
        == actual.n_filled[has_wind].max()
    )


@pytest.mark.slow
def test_saved_rental_models_give_same_predictions_in_new_session(
    spark, run, tiny, output, tmp_path
):
    assert (
        run(
            "rental-train", tiny, "rentals_train", trees=3, max_depth=2, stages=4
        ).count()
        == 50
    )
    readings_path = export_csv(spark, tiny, "rentals_test", tmp_path)
    in_process_df = cli.JOBS["rental-score"](
        spark, readings_path, str(output), str(tmp_path / "here")
    )
    command = [
        "rental-score",
        f"--readings={readings_path}",
        f"--models={output}",
        f"--output={tmp_path}/there",
    ]
    subprocess.run(
        [sys.executable, "-m", "tabulab", *command],
        cwd=Path(__file__).parents[1],
        check=True,
    )
    expected = to_pandas(in_process_df, "reading_time", "reading_id", "model")
    columns = ["reading_id", "model", "predicted_count"]
    pd.testing.assert_frame_equal(
        submission(tmp_path / "there")[columns], expected[columns], rtol=1e-12
    )
    assert len(expected) == 2 * len(read_pandas_table(tiny, "rentals_test"))
