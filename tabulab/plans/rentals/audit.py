"""Audit whether imputing missing wind speeds distorts the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulab.functions.text import merge_levels
from tabulab.operators.binning import histogram
from tabulab.operators.joins import full_outer_join_all
from tabulab.operators.moments import correlation_matrix
from tabulab.plans.rentals.features import filled_wind
from tabulab.plans.rentals.reports import select_numeric_variables
from tabulab.runtime import new_scratch_path, stage
from tabulab.sources.files import read_and_stage_input, table_path, write_reports

_IMPUTED_WINDSPEED_COLUMN = "filled_windspeed"


def run(spark: SparkSession, train_path: str, output: str) -> DataFrame:
    """Compare correlations after wind speed imputation with those using only measured wind speeds.

    Writes ``correlations``, the post-imputation ``windspeed_histogram`` and ``lowest_windspeed``
    (to confirm that no zeros remain) to the output folder, and returns the correlations.
    """
    # Imputation truncates temperatures to whole degrees, so keep the original values in a struct.
    readings_df = read_and_stage_input(spark, train_path, "rentals_train").withColumn(
        "raw", F.struct("*")
    )
    imputed_df = filled_wind(readings_df).select(
        "raw.*", F.col("windspeed").alias(_IMPUTED_WINDSPEED_COLUMN)
    )
    numeric_df = stage(
        select_numeric_variables(imputed_df).withColumn(
            "windspeed", F.nullif("windspeed", F.lit(0.0))
        )
    )
    matrix_df = stage(correlation_matrix(numeric_df, numeric_df.columns))

    def select_correlations(suffix: str, excluded_column: str) -> DataFrame:
        variable_columns = (
            merge_levels(
                f"feature_{axis}", [_IMPUTED_WINDSPEED_COLUMN], "windspeed"
            ).alias(f"variable_{axis}")
            for axis in "xy"
        )
        subset_df = matrix_df.filter(
            (matrix_df.feature_x != excluded_column)
            & (matrix_df.feature_y != excluded_column)
        )
        return subset_df.select(
            *variable_columns,
            subset_df.n.alias(f"n_{suffix}"),
            subset_df.r.alias(f"r_{suffix}"),
        )

    correlation_dfs = select_correlations(
        "measured", _IMPUTED_WINDSPEED_COLUMN
    ), select_correlations("filled", "windspeed")
    return write_reports(
        spark,
        output,
        {
            "correlations": lambda: full_outer_join_all(
                ["variable_x", "variable_y"], *correlation_dfs
            ),
            "windspeed_histogram": lambda: histogram(
                numeric_df, _IMPUTED_WINDSPEED_COLUMN, 9
            ),
            "lowest_windspeed": lambda: numeric_df.select(
                F.min(_IMPUTED_WINDSPEED_COLUMN).alias("windspeed")
            ),
        },
    )["correlations"]


def windspeed_fill_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Run the job on the tables in ``folder`` and return both correlation matrices."""
    return run(
        spark,
        table_path(folder, "rentals_train"),
        new_scratch_path(spark, "wind-audit"),
    )
