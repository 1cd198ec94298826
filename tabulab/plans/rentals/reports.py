"""Exploratory reports on rental demand and weather conditions."""

from __future__ import annotations

import logging
import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulab.functions.custom import apply_row_udf, apply_scalar_udf
from tabulab.functions.dates import WEEKDAY_NAMES, parse_timestamp, weekday_name
from tabulab.functions.numbers import to_number
from tabulab.functions.text import recode
from tabulab.models.evaluation import rmsle
from tabulab.operators.binning import histogram, unit_histogram
from tabulab.operators.crosstabs import means_by_breakdown
from tabulab.operators.encoding import build_label_codes
from tabulab.operators.filters import within_sigmas
from tabulab.operators.moments import correlation_matrix
from tabulab.operators.ordering import with_position
from tabulab.operators.reshape import (
    drop_columns,
    melt,
    numeric_columns,
    union_with_label,
)
from tabulab.plans.rentals.features import load_readings
from tabulab.sources.files import load_table

DEMAND_BREAKDOWNS = [
    ["year"],
    ["month"],
    ["day"],
    ["hour"],
    ["season"],
    ["holiday"],
    ["workingday"],
    ["weather"],
    ["season", "hour"],
    ["holiday", "hour"],
    ["weekday", "hour"],
    ["weather", "hour"],
    ["weather", "month"],
]
WEATHER_MEASURES = ["air_temp", "atemp", "humidity", "windspeed"]

log = logging.getLogger(__name__)


def rentals_in_time_order(spark: SparkSession, folder: str) -> DataFrame:
    """Union the training and test readings and assign global row numbers in timestamp order."""
    readings_df = union_with_label("source", load_readings(spark, folder))
    reading_time = parse_timestamp("date_time").alias("reading_time")
    parsed_df = readings_df.select(
        "source", "reading_id", "station_id", reading_time, "total_count"
    )
    indexed_df, _ = with_position(
        parsed_df, [F.asc_nulls_last("reading_time"), "source", "reading_id"]
    )
    return indexed_df.select(*parsed_df.columns, F.expr("position + 1 AS place"))


def rental_mean_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean rentals by each calendar and weather factor, and by five factor pairs."""
    readings_df = _with_calendar_columns(_load_train_with_valid_counts(spark, folder))
    means_df = means_by_breakdown(readings_df, "total_count", DEMAND_BREAKDOWNS)
    return means_df.withColumnRenamed("mean", "mean_count")


def rental_weather_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute unit-width histograms of temperature, apparent temperature, humidity and wind speed."""
    melted_df = melt(_load_train(spark, folder), WEATHER_MEASURES, name="measure")
    return unit_histogram(melted_df, "value", ["measure"])


def rental_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 50-bin histogram of hourly rentals, whose long tail is why the models log-transform the target."""
    return histogram(_load_train_with_valid_counts(spark, folder), "total_count", 50)


def rental_count_unit_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a unit-width histogram of hourly rentals. The last edge is max - 1, so rows at the max are excluded."""
    return unit_histogram(
        _load_train_with_valid_counts(spark, folder), "total_count", short_by=1
    )


def select_numeric_variables(readings_df: DataFrame) -> DataFrame:
    """Select the numeric columns, including derived calendar columns and excluding IDs."""
    variables_df = drop_columns(
        _with_calendar_columns(readings_df), ["reading_id", "station_id"]
    )
    return variables_df.select(numeric_columns(variables_df))


def rental_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation matrix of the numeric columns using pairwise-complete rows."""
    variables_df = select_numeric_variables(_load_train(spark, folder))
    matrix_df = correlation_matrix(variables_df, variables_df.columns)
    return matrix_df.withColumnsRenamed(
        {"feature_x": "variable_x", "feature_y": "variable_y"}
    )


def rentals_within_three_sigma(spark: SparkSession, folder: str) -> DataFrame:
    """Keep readings whose count is within three standard deviations of the mean, and log the row counts."""
    readings_df = _load_train_with_valid_counts(spark, folder).select(
        "reading_id", "station_id", "date_time", "total_count"
    )
    is_inlier = within_sigmas(readings_df, "total_count")
    count_before, count_after = readings_df.select(
        F.count("*"), F.count_if(is_inlier)
    ).first()
    log.info(
        "%d readings before the three-sigma filter, %d after", count_before, count_after
    )
    return readings_df.filter(is_inlier)


def rental_rmsle_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the per-station RMSLE of using casual or registered rentals alone to predict the total."""
    id_columns = ["station_id", "total_count"]
    predictions_df = melt(
        _load_train(spark, folder), ["casual", "registered"], id_columns, "predictor"
    )
    return predictions_df.groupBy("station_id", "predictor").agg(
        F.count("*").alias("n"), rmsle("total_count", "value").alias("rmsle")
    )


def rental_time_salvage(spark: SparkSession, folder: str) -> DataFrame:
    """Return readings with an unparseable timestamp, along with any of its fields that parse as numbers."""
    malformed_df = _load_train(spark, folder).filter(
        parse_timestamp("date_time").isNull()
    )
    fields = F.split("date_time", r"[-:\s]+")
    field_names = ["year_no", "month_no", "day_no", "hour_no"]
    parsed_fields = (
        to_number(F.get(fields, index)).alias(name)
        for index, name in enumerate(field_names)
    )
    return malformed_df.select("reading_id", "date_time", *parsed_fields)


def rental_weekday_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct weekday names with their alphabetical label code and day-of-week number."""
    codes_df, _ = build_label_codes(
        _with_calendar_columns(_load_train(spark, folder)), "weekday"
    )
    weekday_numbers = {name: number for number, name in enumerate(WEEKDAY_NAMES)}
    return codes_df.withColumn("weekday_no", recode("weekday", weekday_numbers))


def apply_caller_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Derive two columns with Python UDFs: one from a single column and one from multiple columns."""
    return _load_train(spark, folder).select(
        "reading_id",
        apply_scalar_udf(_parse_weekday, "string", "date_time").alias("weekday_name"),
        apply_row_udf(_format_season_weather, "string", "season", "weather").alias(
            "pair_label"
        ),
    )


def _parse_weekday(text: str | None) -> str | None:
    match = re.fullmatch(
        r"(\d{4})-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d)", text or "", re.ASCII
    )
    try:
        return (
            match
            and WEEKDAY_NAMES[datetime(*map(int, match.groups())).isoweekday() % 7]
        )
    except ValueError:
        return None


def _format_season_weather(season: int | None, weather: int | None) -> str | None:
    return None if season is None or weather is None else f"{season}-{weather}"


def _load_train(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "rentals_train")


def _load_train_with_valid_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _load_train(spark, folder).filter("total_count >= 0")


def _with_calendar_columns(readings_df: DataFrame) -> DataFrame:
    return readings_df.withColumn(
        "reading_time", parse_timestamp("date_time")
    ).withColumns(
        {
            "year": F.year("reading_time"),
            "month": F.month("reading_time"),
            "day": F.dayofmonth("reading_time"),
            "hour": F.hour("reading_time"),
            "weekday": weekday_name("reading_time"),
        }
    )
