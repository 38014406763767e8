"""Command-line interface: ``python -m farecraft COMMAND --output FOLDER [FILE ...]``."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from farecraft.operators.cleaning import clean_trips
from farecraft.plans import operations, stages
from farecraft.plans.full_run import clear_completion_markers, run_all_stages
from farecraft.plans.monthly_load import InconsistentLoadError, MonthlyLoader
from farecraft.plans.publishing import publish_reports
from farecraft.plans.workspace import PANEL, Workspace
from farecraft.runtime import build_session
from farecraft.settings import DEFAULTS, Settings
from farecraft.sources.trips import MissingColumnError, union_files

COMMANDS_WITH_FILES = {
    "run": "run all five stages, going on from where an earlier run stopped",
    "clean": "store the clean trips and export the quality report",
    "quarantine": "store the trips that cleaning drops, with the reason",
    "load": "instead of clean and panel: add new files to what earlier loads have stored",
    "publish": "write the five small reports into the output folder, under fixed names",
    "plan": "forecast demand and plan prices for a month, from the trips before it",
    "backtest": "plan past months from the trips before them, and compare with what happened",
    "supply": "store the supply panel: cabs coming free and cabs in use",
}
PANEL_JOBS = {
    "capacity": (
        operations.run_capacity,
        "export the price policy for a limited number of cabs",
    ),
    "surges": (operations.run_surges, "store the spells of unusually high demand"),
}
STORED_STAGES = {
    "panel": (
        stages.run_panel,
        "build the zone-by-hour panel from the stored clean trips",
    ),
    "explore": (stages.run_explore, "store the data of the four exploration charts"),
    "diagnose": (
        stages.run_diagnose,
        "fit the negative-binomial model and score the holdout",
    ),
    "price": (stages.run_price, "fit the Poisson baseline and export the price policy"),
}


def _load_settings(path: str) -> Settings:
    try:
        return Settings.from_dict(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, KeyError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error


def _parse_month_start(month: str) -> date:
    try:
        return date.fromisoformat(f"{month}-01")
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            f"{month} is not a month like 2023-04"
        ) from error


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--output", required=True, help="a folder that every executor can reach"
    )
    common.add_argument(
        "--settings",
        type=_load_settings,
        default=DEFAULTS,
        help="a JSON file of changed settings",
    )
    common.add_argument(
        "--master", help="a Spark master URL, unless spark-submit sets one"
    )

    parser = argparse.ArgumentParser(
        prog="farecraft", description="From trips to a price policy."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, help_text in COMMANDS_WITH_FILES.items():
        subparser = subparsers.add_parser(name, parents=[common], help=help_text)
        subparser.add_argument("files", nargs="+", help="Parquet trip files or folders")
        if name == "run":
            subparser.add_argument(
                "--redo", action="store_true", help="repeat finished stages too"
            )
        elif name == "plan":
            subparser.add_argument(
                "--month", type=_parse_month_start, help="default: after the period"
            )
        elif name == "backtest":
            month_help = (
                "may be repeated; default: every month of the period but the first"
            )
            subparser.add_argument(
                "--month", type=_parse_month_start, action="append", help=month_help
            )
    for name, (_, help_text) in (STORED_STAGES | PANEL_JOBS).items():
        subparsers.add_parser(name, parents=[common], help=help_text)
    return parser


def _run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    workspace = Workspace(spark, args.output)
    if args.command == "run":
        metrics = run_all_stages(
            spark, args.files, args.output, args.settings, not args.redo
        )
        metrics.show(vertical=True, truncate=False)
    elif args.command == "quarantine":
        trips = union_files(spark, args.files, keep_record=True)
        stages.run_quarantine(workspace, trips, args.settings)
    elif args.command in PANEL_JOBS:
        run_job, _ = PANEL_JOBS[args.command]
        run_job(workspace, workspace.table(PANEL), args.settings)
    elif args.command in ("clean", "load", *STORED_STAGES):
        clear_completion_markers(workspace)
        _run_stage(workspace, args)
    else:
        _run_on_trips(workspace, args)


def _run_on_trips(workspace: Workspace, args: argparse.Namespace) -> None:
    trips = union_files(workspace.spark, args.files)
    settings = args.settings
    if args.command == "publish":
        publish_reports(trips, args.output, settings)
    elif args.command == "plan":
        cutoff = args.month or settings.period_end
        operations.run_plan(workspace, trips, replace(settings, cutoff=cutoff))
    elif args.command == "backtest":
        months = (
            [f"{start:%Y-%m}" for start in args.month]
            if args.month
            else settings.months[1:]
        )
        operations.run_backtest(workspace, trips, months, settings).show(truncate=False)
    else:
        operations.run_supply(workspace, clean_trips(trips, settings))


def _run_stage(workspace: Workspace, args: argparse.Namespace) -> None:
    spark = workspace.spark
    if args.command == "load":
        loader = MonthlyLoader(spark, f"{args.output}/loaded", args.settings)
        history = loader.load_paths(args.files)
        workspace.store(PANEL, loader.panel())
        history.show(truncate=False)
    elif args.command == "clean":
        stages.run_clean(workspace, union_files(spark, args.files), args.settings)
    else:
        run_stage, _ = STORED_STAGES[args.command]
        run_stage(workspace, args.settings)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farecraft").setLevel(logging.INFO)
    try:
        _run_command(build_session(args.master), args)
    except (FileNotFoundError, InconsistentLoadError, MissingColumnError) as error:
        parser.error(str(error))
