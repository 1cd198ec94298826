"""Tests for PCA reconstruction error."""

import numpy as np
import pandas as pd
from pytest import approx
from tabulab.plans.biopsies.extraction import (
    EXPLAINED_VARIANCE_RATIO,
    biopsy_reconstruction_errors,
)
from tabulab.plans.biopsies.samples import MEASUREMENTS
from tests.support import from_pandas, read_pandas_table, to_pandas


def test_biopsy_reconstruction_errors_match_numpy_svd(spark, tiny, capsys):
    samples = (
        read_pandas_table(tiny, "biopsies")
        .set_index("sample_id")
        .sort_index()[list(MEASUREMENTS)]
    )
    samples = samples[np.isfinite(samples).all(axis=1)]
    ranges = np.ptp(samples.to_numpy(), axis=0)
    u, s, vh = np.linalg.svd((samples - samples.mean()) / ranges, full_matrices=False)
    n_components = 1 + np.argmax(
        np.cumsum(s**2) >= EXPLAINED_VARIANCE_RATIO * np.sum(s**2)
    )
    residuals = u[:, n_components:] * s[n_components:] @ vh[n_components:]
    max_residual_indices = np.abs(residuals).argmax(axis=1)

    errors = biopsy_reconstruction_errors(spark, tiny)
    actual = to_pandas(errors, "sample_id")
    assert actual.sample_id.tolist() == samples.index.tolist()
    assert actual.error.to_numpy() == approx((residuals**2).sum(axis=1))
    assert actual.feature.tolist() == samples.columns[max_residual_indices].tolist()
    assert actual.gap.to_numpy() == approx(
        (residuals * ranges)[range(len(residuals)), max_residual_indices]
    )
    errors.explain()
    assert "Exchange" not in capsys.readouterr().out
