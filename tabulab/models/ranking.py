"""ROC and precision-recall metrics for binary classification scores.

Accuracy evaluates a single threshold. These metrics use every distinct score as a threshold, without
binning or sampling. Tied scores are aggregated before sorting, and running totals are computed over key
ranges, so groups can be arbitrarily large and contain any number of ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulab.functions.names import as_column
from tabulab.functions.numbers import is_finite
from tabulab.operators.ordering import with_running_total


def threshold_curve(
    df: DataFrame, score: Column | str, label: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Return label counts for each group and distinct score, with the score as ``threshold``.

    ``positives`` and ``negatives`` count the rows with exactly that score, ``flagged_*`` those at or
    above it (predicted positive), and ``total_*`` all rows in the group. Only rows with a finite score,
    a label of 0 or 1 and no nulls in ``by`` are included.
    """
    threshold = as_column(score).cast("double").alias("threshold")
    label_col = as_column(label).alias("_label")
    valid_df = (
        df.select(*by, threshold, label_col)
        .filter(is_finite("threshold"))
        .filter("_label IN (0, 1)")
        .dropna()
    )
    curve_df = valid_df.groupBy(*by, "threshold").agg(
        F.expr("count_if(_label = 1) AS positives"),
        F.expr("count_if(_label = 0) AS negatives"),
    )
    for count_col in ("positives", "negatives"):
        cumulative_df = with_running_total(
            curve_df, count_col, [F.desc("threshold")], by
        )
        curve_df = cumulative_df.withColumn(
            f"flagged_{count_col}", F.col("below") + F.col(count_col)
        ).drop("below")
    return curve_df


def ranking_scores(
    df: DataFrame, score: Column | str, label: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's valid row count ``n``, ``auc``, ``average_precision`` and optimal threshold.

    The AUC is the probability that a positive row scores higher than a negative one, with ties counted
    as half. ``threshold`` maximises ``sensitivity`` plus ``specificity`` (Youden 1950), with ties going
    to the highest threshold. All five metrics are null unless both labels are present.
    """
    has_both_labels = F.expr("total_positives > 0 AND total_negatives > 0")
    recall_step = F.expr("try_divide(positives, total_positives)")
    fraction_below = F.expr(
        "try_divide(total_negatives - flagged_negatives + negatives / 2, total_negatives)"
    )
    precision = F.expr("flagged_positives / (flagged_positives + flagged_negatives)")
    # Scale Youden's J statistic to an integer so that equally good thresholds tie exactly.
    scaled_youden_j = F.expr(
        "cast(flagged_positives AS decimal(18)) * cast(total_negatives AS decimal(18))"
        " - cast(flagged_negatives AS decimal(18)) * cast(total_positives AS decimal(18))"
    )
    operating_point = F.struct(
        scaled_youden_j.alias("merit"),
        "threshold",
        F.expr("try_divide(flagged_positives, total_positives)").alias("sensitivity"),
        F.expr("1 - try_divide(flagged_negatives, total_negatives)").alias(
            "specificity"
        ),
    )
    metrics_df = (
        threshold_curve(df, score, label, by)
        .groupBy(*by)
        .agg(
            F.expr("coalesce(sum(positives + negatives), 0) AS n"),
            F.sum(F.when(has_both_labels, recall_step * fraction_below)).alias("auc"),
            F.sum(F.when(has_both_labels, recall_step * precision)).alias(
                "average_precision"
            ),
            F.max(F.when(has_both_labels, operating_point)).alias("_best"),
        )
    )
    best_cols = (
        f"_best.{name}" for name in ("threshold", "sensitivity", "specificity")
    )
    return metrics_df.select(*by, "n", "auc", "average_precision", *best_cols)
