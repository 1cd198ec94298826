"""Descriptive reports on borrowers, loan amounts and repayment timing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulab.functions.text import composite_label
from tabulab.operators.binning import histogram_on_edges
from tabulab.operators.crosstabs import crosstab, crosstab_with_margins, crosstabs
from tabulab.operators.density import estimate_density_curves
from tabulab.operators.distributions import box_statistics
from tabulab.operators.profile import profile_missing_values, value_counts
from tabulab.operators.reshape import melt, union_with_label
from tabulab.plans.loans.features import (
    PAID,
    PAID_LATE,
    encode_loans,
    with_parsed_dates,
)
from tabulab.sources.files import load_table

COUNT_BREAKDOWNS = [
    ("terms", "loan_status"),
    ("principal", "loan_status"),
    ("effective_date", "loan_status"),
    ("education", "loan_status"),
    ("gender", "education"),
]
MEASURES = ["principal", "age"]
PRINCIPAL_EDGES = range(300, 1000, 100)


def status_by_borrower(loans_df: DataFrame) -> DataFrame:
    """Cross-tabulate loan status by gender and education, with totals and proportions."""
    labelled_df = loans_df.withColumn(
        "borrower_group", composite_label("_", "gender", "education")
    )
    crosstab_df = crosstab_with_margins(labelled_df, "loan_status", "borrower_group")
    kind_replacements = {"row_total": "status_total", "column_total": "group_total"}
    column_renames = {
        "share_of_row": "share_of_status",
        "share_of_column": "share_of_group",
    }
    return crosstab_df.replace(kind_replacements, subset=["kind"]).withColumnsRenamed(
        column_renames
    )


def loan_missing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and percentage of missing values for each loan column that has any."""
    return profile_missing_values(_load_loans(spark, folder))


def loan_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count loans for each distinct value of status, term, education and gender."""
    columns = ["loan_status", "terms", "education", "gender"]
    long_df = melt(
        _load_loans(spark, folder), columns, name="column_name", value_type="string"
    )
    return value_counts(long_df, "column_name", "value")


def loan_target_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count loans by corrected status and target to show the class balance."""
    return value_counts(
        encode_loans(_load_loans(spark, folder)), "corrected_status", "target"
    )


def loan_count_breakdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Return five two-way crosstabs of loan counts, including empty combinations."""
    return crosstabs(_load_loans(spark, folder), COUNT_BREAKDOWNS)


def loan_payoff_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Count repayments by payment date and status, and by days to pay and loan term."""
    loans_df = with_parsed_dates(_load_loans(spark, folder))

    def select_breakdown(statuses: list[str], category: str, hue: str) -> DataFrame:
        repaid_df = loans_df.filter(F.col("loan_status").isin(statuses))
        return repaid_df.selectExpr(
            f"string({category}) AS category", f"string({hue}) AS hue"
        )

    breakdowns_df = union_with_label(
        "breakdown",
        {
            "paid_day": select_breakdown([PAID, PAID_LATE], "paid_day", "loan_status"),
            "days_to_pay": select_breakdown([PAID], "days_to_pay", "terms"),
        },
    )
    return crosstab(breakdowns_df.dropna(), "category", "hue", ["breakdown"])


def loan_status_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate status by gender and education, with totals and overall, row and column proportions."""
    return status_by_borrower(_load_loans(spark, folder))


def loan_box_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the quartiles, whiskers and outlier counts of principal and age for each status."""
    long_df = melt(
        _load_loans(spark, folder), MEASURES, ["loan_status"], "measure", "int"
    )
    return box_statistics(long_df, "value", ["measure", "loan_status"])


def loan_principal_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram of principal for smaller loans, in bins of 100 from 300 to 900."""
    return histogram_on_edges(_load_loans(spark, folder), "principal", PRINCIPAL_EDGES)


def loan_measure_densities(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the density curves of principal and borrower age."""
    long_df = melt(_load_loans(spark, folder), MEASURES, name="measure")
    return estimate_density_curves(long_df, "value", ["measure"])


def _load_loans(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "loans")
