"""Player engagement and retention reports for each experiment arm."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulab.functions.names import as_column
from tabulab.functions.numbers import flag
from tabulab.functions.text import boolean_label, composite_label
from tabulab.operators.binning import histogram
from tabulab.operators.crosstabs import aligned_frequencies
from tabulab.operators.distributions import box_statistics
from tabulab.operators.experiments import Experiment
from tabulab.operators.filters import drop_max_rows
from tabulab.operators.ordering import with_sorted_position
from tabulab.operators.profile import value_counts, fill_missing_groups
from tabulab.operators.quantiles import average_rank, ranked_value_counts, summarize
from tabulab.operators.reshape import explode_labelled_groups, union_with_label
from tabulab.sources.files import load_table

VERSION, ROUNDS = "gate_version", "sum_gamerounds"
# The two arms, the level of the first gate in each, and the percentiles to report.
CONTROL, TREATMENT = "gate_30", "gate_40"
GATES = (30, 40)
PROFILE_PERCENTILES = (1, 5, 10, 20, 50, 80, 90, 95, 99)


def union_trim_stages(players_df: DataFrame, metric: str = ROUNDS) -> DataFrame:
    """Union all rows (``stage`` 'before') with those left after dropping the outlier maximum ('after')."""
    return union_with_label(
        "stage", {"before": players_df, "after": drop_max_rows(players_df, metric)}
    )


def build_control_vs_rest_experiment(
    players_df: DataFrame,
    group: str = VERSION,
    metric: str = ROUNDS,
    control: str = CONTROL,
) -> Experiment:
    """Build the experiment on trimmed data: arm A is the control, arm B all other rows, including null groups."""
    arm = F.when(as_column(group).cast("string") == control, "A").otherwise("B")
    return Experiment(drop_max_rows(players_df, metric), arm, metric, ["A", "B"])


def compute_retention_rates(players_df: DataFrame, group: str = VERSION) -> DataFrame:
    """Compute each arm's row count and day-1 and day-7 retention rates; the rates ignore null flags."""
    rate_exprs = (
        F.expr(f"avg(int(retention_{day})) AS day{day}_rate") for day in (1, 7)
    )
    return (
        players_df.dropna(subset=[group])
        .groupBy(group)
        .agg(F.count("*").alias("n"), *rate_exprs)
    )


def rounds_before_and_after_trim(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact percentiles of rounds played before and after dropping the outlier maximum."""
    trim_stages_df = union_trim_stages(load_table(spark, folder, "players"))
    percentiles = {f"p{percent:02}": percent / 100 for percent in PROFILE_PERCENTILES}
    summary_df = summarize(trim_stages_df, ROUNDS, ["stage"], percentiles)
    return fill_missing_groups(
        summary_df, "stage", ["before", "after"]
    ).withColumnsRenamed({"min_value": "min_rounds", "max_value": "max_rounds"})


def players_per_round_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count players by number of rounds played, with a gate indicator and the average rank of ties."""
    return ranked_value_counts(_load_trimmed_players(spark, folder), ROUNDS).select(
        F.col("value").alias(ROUNDS),
        F.col("ties").alias("player_count"),
        F.col("value").isin(*GATES).alias("at_gate"),
        average_rank().alias("average_rank"),
    )


def players_stopped_at_gates(spark: SparkSession, folder: str) -> DataFrame:
    """Count the players in each arm who stopped exactly at one of the two gates."""
    at_gate_df = load_table(spark, folder, "players").filter(F.col(ROUNDS).isin(*GATES))
    return value_counts(at_gate_df, VERSION, ROUNDS)


def retention_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Return day-1 and day-7 retention counts and ratios side by side."""
    retention_df = _load_trimmed_players(spark, folder).selectExpr(
        "retention_1 AS day1", "retention_7 AS day7"
    )
    return aligned_frequencies(retention_df, ["day1", "day7"]).withColumnRenamed(
        "value", "retained"
    )


def arm_retention_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute day-1 and day-7 retention rates for each arm."""
    return compute_retention_rates(_load_trimmed_players(spark, folder))


def arm_retention_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise rounds played per arm, overall and by retention segment."""
    day_1 = F.col("retention_1")
    day_7 = F.col("retention_7")
    segments = {
        "all": F.lit("all"),
        "day_1": boolean_label(day_1),
        "both_days": flag(day_1 & day_7).cast("string"),
        "pattern": composite_label(
            "-", boolean_label(day_1, "nan"), boolean_label(day_7, "nan")
        ),
    }
    segmented_df = explode_labelled_groups(
        _load_trimmed_players(spark, folder), segments, [VERSION, ROUNDS]
    )
    return summarize(segmented_df, ROUNDS, ["breakdown", VERSION, "levels"]).selectExpr(
        "breakdown",
        VERSION,
        "levels AS segment",
        "n",
        "median AS median_rounds",
        "mean AS mean_rounds",
        "std AS std_rounds",
        "max_value AS max_rounds",
    )


def rounds_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 10-bin histograms of rounds played per arm, before and after trimming."""
    return histogram(
        _load_arm_trim_stages(spark, folder), ROUNDS, 10, ["stage", VERSION]
    )


def rounds_box_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of rounds per arm, before and after trimming."""
    return box_statistics(
        _load_arm_trim_stages(spark, folder), ROUNDS, ["stage", VERSION]
    )


def rounds_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Return rounds played by sorted row position for each arm, to help detect drift and spikes."""
    columns = ["userid", VERSION, ROUNDS]
    indexed_df = with_sorted_position(load_table(spark, folder, "players"), columns)
    assigned_df = indexed_df.filter(F.col(VERSION).isin(CONTROL, TREATMENT))
    return assigned_df.select(F.col("position").alias("row_position"), *columns)


def gate_two_sample_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the two arms using Student's t-test, Welch's t-test and the Mann-Whitney U test."""
    return build_control_vs_rest_experiment(
        load_table(spark, folder, "players")
    ).two_sample_tests()


def _load_trimmed_players(spark: SparkSession, folder: str) -> DataFrame:
    return drop_max_rows(load_table(spark, folder, "players"), ROUNDS)


def _load_arm_trim_stages(spark: SparkSession, folder: str) -> DataFrame:
    trim_stages_df = union_trim_stages(load_table(spark, folder, "players"))
    return trim_stages_df.filter(F.col(VERSION).isin(CONTROL, TREATMENT))
