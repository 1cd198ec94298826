"""Loan status correction and feature encoding."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulab.functions.dates import parse_leading_date
from tabulab.functions.text import recode
from tabulab.operators.encoding import one_hot_encode_long, one_hot_columns
from tabulab.runtime import stage
from tabulab.sources.files import load_table

PAID = "PAIDOFF"
UNPAID = "COLLECTION"
PAID_LATE = "COLLECTION_PAIDOFF"
MAX_TERM_DAYS = 30

# Binary target: repaid on time, or sent to collection (whether or not it was later repaid).
TARGET_CODES = {PAID: 1, UNPAID: 2, PAID_LATE: 2}
# Levels with their own one-hot column, and the baseline levels, which are encoded as all zeros.
EDUCATION_FLAGS = {
    "is_bachelor": "Bachelor",
    "is_school": "School",
    "is_college": "college",
}
GENDER_FLAGS = {"is_male": "male"}
BASELINE_LEVELS = {"education": "Master or Above", "gender": "female"}

FEATURE_COLUMNS = ("principal", "terms", "age", *EDUCATION_FLAGS, *GENDER_FLAGS)

log = logging.getLogger(__name__)


def with_parsed_dates(loans_df: DataFrame) -> DataFrame:
    """Parse the date strings into date columns and add ``days_to_pay`` in calendar days."""
    parsed_df = loans_df.withColumns(
        {
            "effective_day": parse_leading_date("effective_date"),
            "due_day": parse_leading_date("due_date"),
            "paid_day": parse_leading_date("paid_off_time"),
        }
    )
    return parsed_df.withColumn("days_to_pay", F.datediff("paid_day", "effective_day"))


def contradictory_loans(loans_df: DataFrame) -> DataFrame:
    """Return loans marked as paid on time whose repayment took longer than the maximum term."""
    return (
        with_parsed_dates(loans_df)
        .filter(_is_mislabelled_as_paid())
        .select(
            "loan_id", "terms", "effective_day", "due_day", "paid_day", "days_to_pay"
        )
    )


def encode_loans(loans_df: DataFrame) -> DataFrame:
    """Return each loan's corrected status, ``target`` and seven features."""
    corrected_status = F.when(_is_mislabelled_as_paid(), PAID_LATE).otherwise(
        F.col("loan_status")
    )
    return (
        with_parsed_dates(loans_df)
        .withColumn("corrected_status", corrected_status)
        .select(
            "loan_id",
            "corrected_status",
            recode("corrected_status", TARGET_CODES).alias("target"),
            "principal",
            "terms",
            "age",
            *one_hot_columns("education", EDUCATION_FLAGS),
            *one_hot_columns("gender", GENDER_FLAGS),
        )
    )


def loan_status_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return loans marked as paid off but repaid over 30 days after the effective date, and log the count."""
    mislabelled_df = stage(contradictory_loans(load_table(spark, folder, "loans")))
    log.info(
        "%d loans are marked as paid off in time but were not", mislabelled_df.count()
    )
    return mislabelled_df


def loan_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return every loan with its corrected status, binary target and seven numeric features."""
    return encode_loans(load_table(spark, folder, "loans"))


def loan_dummy_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode education and gender using the observed levels, dropping each baseline level."""
    return one_hot_encode_long(
        load_table(spark, folder, "loans"), ["loan_id"], BASELINE_LEVELS
    )


def _is_mislabelled_as_paid() -> Column:
    return (F.col("loan_status") == PAID) & (F.col("days_to_pay") > MAX_TERM_DAYS)
