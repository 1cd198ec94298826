"""Tests for ROC and precision-recall metrics against brute-force reference implementations."""

from fractions import Fraction

import numpy as np
import pytest

from tabulab.models.ranking import ranking_scores, threshold_curve
from tabulab.plans.passengers.validation import survival_ranking_scores
from tests.support import INF, NAN, approx_row, collect_sorted, table

SCORES_SCHEMA = "model string, score double, label int"


def reference_metrics(scores, labels):
    pos = scores[labels == 1]
    neg = scores[labels == 0]
    auc = np.mean((pos[:, None] > neg) + (pos[:, None] == neg) / 2)
    avg_precision = np.mean([labels[scores >= score].mean() for score in pos])

    def tpr_and_tnr(cutoff):
        return Fraction(int((pos >= cutoff).sum()), len(pos)), Fraction(
            int((neg < cutoff).sum()), len(neg)
        )

    best_cutoff = max(
        set(scores), key=lambda cutoff: (sum(tpr_and_tnr(cutoff)), cutoff)
    )
    return len(scores), *map(
        float, (auc, avg_precision, best_cutoff, *tpr_and_tnr(best_cutoff))
    )


def test_ranking_scores_match_brute_force(spark, many_ranges):
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=600)
    continuous = labels + rng.normal(size=600)
    models = {
        "constant": np.ones(600),
        "reversed": -continuous,
        "smooth": continuous,
        "tied": continuous.round(),
    }
    rows = [
        (name, *row)
        for name, scores in models.items()
        for row in zip(scores.tolist(), labels.tolist())
    ]
    invalid_rows = [("tied", x, 1) for x in (None, NAN, INF)] + [
        ("tied", 1.0, None),
        ("tied", 1.0, 2),
    ]
    scored = table(
        spark, SCORES_SCHEMA, *rows, *invalid_rows, (None, 1.0, 1), ("unmixed", 1.0, 1)
    ).repartition(5)
    expected = [
        approx_row(name, *reference_metrics(scores, labels))
        for name, scores in models.items()
    ]
    actual = collect_sorted(ranking_scores(scored, "score", "label", ["model"]))
    assert actual == [*expected, ("unmixed", 1, *[None] * 5)]


def test_threshold_curve_known_values_and_empty_input_scores(spark):
    scored = table(
        spark,
        SCORES_SCHEMA,
        *(("m", *row) for row in [(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)]),
    )
    curve = threshold_curve(scored, "score", "label")
    flagged_counts = curve.select("threshold", "flagged_positives", "flagged_negatives")
    assert collect_sorted(flagged_counts) == [(0.1, 2, 2), (0.5, 2, 1), (0.9, 1, 0)]
    assert collect_sorted(
        ranking_scores(table(spark, SCORES_SCHEMA), "score", "label")
    ) == [(0, *[None] * 5)]


@pytest.mark.slow
def test_survival_models_exceed_minimum_auc_on_held_out_passengers(spark, tiny):
    metrics = survival_ranking_scores(spark, tiny).collect()
    assert sorted(row.model for row in metrics) == ["forest", "logistic"]
    assert all(row.auc > 0.7 and 0 < row.threshold <= 1 for row in metrics)
