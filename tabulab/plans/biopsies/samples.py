"""Sample validation and feature selection for the biopsy study."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulab.functions.numbers import flag, all_columns_satisfy
from tabulab.models.tuning import Folds
from tabulab.operators.sampling import with_holdout, with_stratified_folds
from tabulab.sources.schemas import BIOPSY_MEASUREMENTS

MEASUREMENTS = BIOPSY_MEASUREMENTS
BENIGN, MALIGNANT = "B", "M"
DIAGNOSES = (BENIGN, MALIGNANT)

# Highly correlated features: radius and perimeter with area, compactness and concave
# points with concavity, and two "worst" values with their means.
REDUNDANT_FEATURES = tuple(
    name
    for name in MEASUREMENTS
    if name.startswith(("radius", "perimeter", "compactness", "concave_points"))
    or name in ("texture_worst", "area_worst")
)
CANDIDATE_FEATURES = tuple(
    name for name in MEASUREMENTS if name not in REDUNDANT_FEATURES
)

TEST_SHARE, SPLIT_SEED = 0.3, 42


def has_valid_diagnosis() -> Column:
    """Return true where the diagnosis exactly matches one of ``DIAGNOSES``."""
    return F.col("diagnosis").isin(*DIAGNOSES)


def is_valid_sample() -> Column:
    """Return true for a valid diagnosis with 30 finite, non-negative measurements, otherwise false."""
    has_valid_measurements = all_columns_satisfy(
        MEASUREMENTS, "{0} >= 0 AND {0} < double('inf')"
    )
    return has_valid_diagnosis().eqNullSafe(True) & has_valid_measurements


def prepare_samples(biopsies_df: DataFrame) -> DataFrame:
    """Filter to valid samples and add ``label`` (1 for malignant) and ``split_name``."""
    label = flag(F.col("diagnosis") == MALIGNANT)
    labelled_df = biopsies_df.filter(is_valid_sample()).withColumn("label", label)
    return with_holdout(labelled_df, "sample_id", TEST_SHARE, SPLIT_SEED)


def build_training_folds(samples_df: DataFrame) -> Folds:
    """Split the candidate features and label into five folds, stratified by diagnosis."""
    labelled_df = samples_df.select("sample_id", *CANDIDATE_FEATURES, "label")
    folds_df, row_count = with_stratified_folds(labelled_df, "label", "sample_id")
    return Folds(folds_df.drop("sample_id"), CANDIDATE_FEATURES, row_count)
