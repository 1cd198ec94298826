"""End-to-end job that evaluates the A/B test from the player file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulab.operators.profile import profile_columns, check_key_uniqueness
from tabulab.operators.quantiles import summarize
from tabulab.plans.players.reports import (
    CONTROL,
    ROUNDS,
    VERSION,
    union_trim_stages,
    build_control_vs_rest_experiment,
    compute_retention_rates,
)
from tabulab.runtime import new_scratch_path
from tabulab.sources.files import read_and_stage_input, table_path, write_reports


def run(
    spark: SparkSession,
    players_path: str,
    output: str,
    group: str = VERSION,
    metric: str = ROUNDS,
    control: str = CONTROL,
    schema: str | None = None,
) -> DataFrame:
    """Profile the players, drop rows at the metric's maximum, summarise each arm, and evaluate the A/B test.

    Writes ``columns``, ``userid_uniqueness``, ``arm_summaries``, ``retention`` and ``decision``
    to the output folder, and returns the decision. ``group`` and ``metric`` may be any columns; pass
    the file's ``schema`` if they are not in the default schema.
    """
    players_df = read_and_stage_input(spark, players_path, "players", schema)
    experiment = build_control_vs_rest_experiment(players_df, group, metric, control)
    trim_stages_df = union_trim_stages(players_df, metric)
    reports = write_reports(
        spark,
        output,
        {
            "decision": experiment.decision,
            "columns": lambda: profile_columns(players_df),
            "userid_uniqueness": lambda: check_key_uniqueness(players_df, ["userid"]),
            "arm_summaries": lambda: summarize(
                trim_stages_df, metric, ["stage", group]
            ),
            "retention": lambda: compute_retention_rates(experiment.df, group),
        },
    )
    return reports["decision"]


def gate_experiment_decision(spark: SparkSession, folder: str) -> DataFrame:
    """Run the job on the tables in ``folder`` and return the decision."""
    return run(
        spark, table_path(folder, "players"), new_scratch_path(spark, "gate-experiment")
    )
