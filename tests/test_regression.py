"""Tests for least squares, regularisation tuning, random forests and boosting."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx
from tabulab.models.bagging import BaggingTrainer
from tabulab.models.evaluation import rmsle
from tabulab.runtime import stage
from tests.support import NAN, from_pandas, table, to_pandas


def error(x, y, params):
    return np.sqrt(np.mean((x @ params[0] + params[1] - y) ** 2))


def test_rmsle_known_values(spark):
    valid_df = table(spark, "a double, p double", (1.0, 1.0), (3.0, 7.0), (7.0, 3.0))
    assert valid_df.select(rmsle("a", "p")).first()[0] == approx(0.565952, abs=1e-6)
    invalid_df = table(spark, "a double, p double", (None, -1.0), (NAN, -7.0))
    assert invalid_df.select(rmsle("a", "p")).first()[0] == 0


def test_forest_leaf_variance_matches_full_sample_bootstrap(spark):
    rng = np.random.default_rng(10)
    pdf = pd.DataFrame({"x": rng.integers(0, 40, 6000), "label": rng.normal(size=6000)})
    forest = BaggingTrainer(100).regress(from_pandas(spark, pdf), ["x"])
    means = np.stack(
        to_pandas(forest.with_means(spark.range(40).toDF("x"), [1, 100]), "x").means
    )
    groups = pdf.groupby("x").label
    z_scores = (means.T - groups.mean().to_numpy()) / groups.sem().to_numpy()
    assert np.sqrt(np.mean(z_scores**2, axis=1)) == approx([1, 0.1], rel=0.3)
