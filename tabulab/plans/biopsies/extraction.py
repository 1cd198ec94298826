"""PCA feature extraction: convert 30 correlated measurements to uncorrelated component scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulab.models.projection import Projection
from tabulab.plans.biopsies.samples import MEASUREMENTS
from tabulab.runtime import new_scratch_path
from tabulab.sources.files import (
    load_table,
    read_and_stage_input,
    table_path,
    write_reports,
)

EXPLAINED_VARIANCE_RATIO = 0.95


def run(spark: SparkSession, biopsies_path: str, output: str) -> DataFrame:
    """Project every biopsy with complete measurements onto the principal axes, regardless of diagnosis.

    Writes ``axes`` (each measurement's mean, range and loadings, from which the projection can be reloaded
    for new samples) and ``scores``, and returns the scores. Fewer than two samples give an empty result.
    """
    biopsies_df = read_and_stage_input(spark, biopsies_path, "biopsies")
    projection = Projection.fit(biopsies_df, MEASUREMENTS)
    return write_reports(
        spark,
        output,
        {
            "scores": lambda: projection.scores(biopsies_df, ["sample_id"]),
            "axes": lambda: projection.axis_table(spark),
        },
    )["scores"]


def biopsy_feature_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full job on the tables in ``folder`` and return the scores."""
    return run(
        spark,
        table_path(folder, "biopsies"),
        new_scratch_path(spark, "biopsy-components"),
    )


def biopsy_reconstruction_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each complete biopsy's reconstruction error from the top components, and the measurement to recheck."""
    biopsies_df = load_table(spark, folder, "biopsies")
    projection = Projection.fit(biopsies_df, MEASUREMENTS)
    num_components = projection.components_for(EXPLAINED_VARIANCE_RATIO)
    return projection.reconstruction_errors(biopsies_df, ["sample_id"], num_components)
