"""Command-line interface with one subcommand per job, exposing the job's parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from tabulab.plans.biopsies import extraction, neighbours
from tabulab.plans.biopsies import job as biopsies
from tabulab.plans.loans import job as loans
from tabulab.plans.passengers import job as passengers
from tabulab.plans.passengers import validation
from tabulab.plans.players import job as players
from tabulab.plans.promotions import job as promotions
from tabulab.plans.rentals import audit, saved_models
from tabulab.plans.rentals import job as rentals
from tabulab.plans.sales import ingest, upsert
from tabulab.plans.sales import job as sales
from tabulab.runtime import build_session
from tabulab.streaming import monitors, scoring

JOBS = {
    "rental-demand": rentals.run,
    "rental-train": saved_models.train,
    "rental-score": saved_models.score,
    "wind-audit": audit.run,
    "biopsy-features": biopsies.run,
    "biopsy-components": extraction.run,
    "biopsy-neighbours": neighbours.run,
    "gate-experiment": players.run,
    "promotion-trial": promotions.run,
    "sales-forecast": sales.run,
    "sales-ingest": ingest.run,
    "sales-merge": upsert.run,
    "loan-defaults": loans.run,
    "survival": passengers.run,
    "survival-validation": validation.run,
    "monitor-arms": monitors.monitor_arms,
    "monitor-categories": monitors.monitor_categories,
    "train-scorer": scoring.train_scorer,
    "score-arrivals": scoring.score_arrivals,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and show the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    job_name = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tabulab").setLevel(logging.INFO)
    JOBS[job_name](build_session(job_name), **options).show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tabulab",
        description="An input path that ends in .parquet is read as Parquet, any other as CSV.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.split("\n")[0], description=description
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            required = parameter.default is parameter.empty
            is_list = isinstance(parameter.default, tuple)
            arg_type = (
                type(parameter.default)
                if isinstance(parameter.default, int | float)
                else str
            )
            subparser.add_argument(
                "--" + parameter.name.removesuffix("_path"),
                dest=parameter.name,
                type=int if is_list else arg_type,
                nargs="+" if is_list else None,
                required=required,
                default=argparse.SUPPRESS,
                help=None if required else f"default: {parameter.default}",
            )
    return parser
