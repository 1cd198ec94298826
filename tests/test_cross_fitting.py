"""Test that each passenger is scored out of fold, with imputation and models fitted on the other folds."""

import duckdb
import numpy as np
import pandas as pd
import pytest
from pytest import approx
from tabulab.plans import get_reference_sql
from tabulab.plans.passengers import validation
from tabulab.plans.passengers.features import FEATURE_COLUMNS
from tabulab.plans.passengers.validation import SurvivalModels
from tabulab.sources.files import load_table
from tests import brute_force
from tests.support import export_csv, read_pandas_table, to_pandas


def impute_and_encode(train_pdf, pdf):
    """Impute missing values in pandas, then encode features with the reference SQL.

    Rows with no imputation value available are left with missing features.
    """
    median_ages = (
        np.floor(2 * train_pdf.groupby(["sex", "pclass"]).age.median() + 0.5) / 2
    )
    ages = pdf.age.fillna(
        pdf[["sex", "pclass"]].join(median_ages, on=["sex", "pclass"]).age
    )
    fill_values = {
        "fare": train_pdf.fare.median(),
        "embarked": train_pdf.embarked.mode()[0],
    }
    imputed = pdf.assign(age=ages).fillna(fill_values)
    with duckdb.connect() as connection:
        connection.register("passengers_train", imputed)
        connection.register("passengers_test", imputed[:0].drop(columns="survived"))
        encoded = connection.sql(get_reference_sql()["passenger_features"]).df()
    return (
        encoded.sort_values("passenger_id")[list(FEATURE_COLUMNS)]
        .astype(float)
        .to_numpy()
    )


@pytest.mark.slow
def test_validation_job_matches_per_fold_reference_fits(spark, small, tmp_path):
    result = validation.run(
        spark, export_csv(spark, small, "passengers_train", tmp_path), str(tmp_path)
    )
    (_, forest), (_, logistic) = to_pandas(result, "passenger_id").groupby("model")
    passengers = read_pandas_table(small, "passengers_train").sort_values(
        "passenger_id", ignore_index=True
    )
    folds = passengers.groupby("survived").cumcount().to_numpy() % 5
    y = passengers.survived.to_numpy()
    expected = {}
    for fold in range(5):
        x = impute_and_encode(passengers[folds != fold], passengers)
        train_mask = (folds != fold) & np.isfinite(x).all(axis=1)
        *weights, intercept = brute_force.logistic(x[train_mask], y[train_mask])
        expected[fold] = 1 / (1 + np.exp(-x @ weights - intercept))
    np.testing.assert_allclose(
        logistic.probability, np.choose(folds, list(expected.values())), atol=1e-6
    )

    report = (
        pd.read_parquet(tmp_path / "accuracies")
        .set_index(["model", "split_name", "fold"])
        .sort_index()
    )
    for name, actual in {"forest": forest, "logistic": logistic}.items():
        assert (
            actual.fold.tolist() == folds.tolist()
            and actual.survived.tolist() == y.tolist()
        )
        assert actual.predicted.isna().tolist() == logistic.probability.isna().tolist()
        scored = actual.dropna().eval("correct = predicted == survived")
        assert (scored.predicted == (scored.probability > 0.5)).all()
        assert actual.accuracy.tolist() == approx(
            [scored.correct.mean()] * len(passengers)
        )
        assert report.accuracy[name, "test"].tolist() == approx(
            scored.groupby("fold").correct.mean().tolist()
        )
        assert (
            1 - y.mean()
            < scored.correct.mean()
            == approx(logistic.accuracy.max(), abs=0.03)
        )
    assert (
        report.accuracy["forest", "train"].mean()
        > report.accuracy["forest", "test"].mean()
    )


def test_single_class_training_data_yields_null_predictions(spark, tiny):
    survivors_df = load_table(spark, tiny, "passengers_train").where("survived = 1")
    scored_df = SurvivalModels.learn(survivors_df).transform(survivors_df)
    assert scored_df.select(*validation.MODELS).distinct().collect() == [(None, None)]
