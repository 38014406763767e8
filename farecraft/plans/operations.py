"""Fleet operations jobs: price planning, backtesting, capacity limits, supply and surges."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farecraft.models.demand import baseline_demand, fit_poisson
from farecraft.operators import (
    capacity,
    cleaning,
    features,
    planning,
    policy,
    supply,
    surges,
)
from farecraft.operators.tiers import get_core_and_mid_zones
from farecraft.plans.workspace import Workspace
from farecraft.runtime import run_concurrently, materialize
from farecraft.settings import DEFAULTS, Settings

PRICE_PLAN = "price_plan"
BACKTEST = "plan_backtest"
CONSTRAINED_POLICY = "constrained_policy"
SUPPLY_PANEL = "supply_panel"
SURGE_EVENTS = "surge_events"


def _build_plan(
    vintage: planning.Vintage, settings: Settings
) -> tuple[DataFrame, dict[str, Any]]:
    """Return the price plan and its metrics for the month starting at the vintage's cutoff."""
    settings = replace(settings, cutoff=vintage.cutoff)
    train_df = materialize(
        features.training(features.model_cells(vintage.panel, settings))
    )
    model = fit_poisson(train_df, settings)
    forecast_df = baseline_demand(
        planning.build_future_cells(train_df, settings), model, settings.demand_floor
    )
    metrics = {
        "trim_bounds": vintage.bounds._asdict(),
        "train_cells": model.train_cells,
    }
    plan_df = planning.price_plan(
        forecast_df, get_core_and_mid_zones(train_df, settings), settings
    )
    return plan_df, metrics | model.convergence


def run_plan(
    workspace: Workspace, trips: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train on trips before the cutoff, then write and export the following month's price plan."""
    historical_df = cleaning.filter_period(
        trips, settings.period_start, settings.cutoff
    )
    (vintage,) = planning.build_vintages(
        cleaning.valid_trips(historical_df, settings), [settings.cutoff], settings
    )
    plan_df, metrics = _build_plan(vintage, settings)
    stored_df = workspace.store(PRICE_PLAN, plan_df)
    workspace.export(PRICE_PLAN, stored_df)
    workspace.report(PRICE_PLAN, {"cutoff": settings.cutoff, **metrics})
    return stored_df


def run_backtest(
    workspace: Workspace,
    trips: DataFrame,
    months: Sequence[str],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Plan each ``yyyy-MM`` month from earlier trips only and write the comparison to actuals."""
    cutoffs = [date.fromisoformat(f"{month}-01") for month in months]
    vintages = planning.build_vintages(
        cleaning.valid_trips(trips, settings), cutoffs, settings
    )
    plans = run_concurrently(
        workspace.spark,
        *(partial(_build_plan, vintage, settings) for vintage in vintages),
    )
    comparison_dfs, metrics_by_month = [], {}
    for vintage, (plan_df, metrics) in zip(vintages, plans, strict=True):
        month = f"{vintage.cutoff:%Y-%m}"
        comparison_df = planning.compare_plan_to_actuals(
            plan_df, vintage.panel, settings
        )
        comparison_dfs.append(
            comparison_df.select(F.lit(month).alias("plan_month"), "*")
        )
        metrics_by_month[month] = metrics
    stored_df = workspace.store(BACKTEST, reduce(DataFrame.union, comparison_dfs))
    workspace.report(BACKTEST, metrics_by_month)
    return stored_df


def run_capacity(
    workspace: Workspace, panel: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write and export each holdout cell's optimal price factor under cab capacity limits."""
    cells_df = materialize(features.model_cells(panel, settings))
    train_df = features.training(cells_df)
    model = fit_poisson(train_df, settings)
    recommendations_df = policy.cell_recommendations(cells_df, settings)
    demand_df = baseline_demand(recommendations_df, model, settings.demand_floor)
    constrained_df = capacity.constrained_policy(
        demand_df, capacity.level_capacity(train_df), settings
    )
    stored_df = workspace.store(CONSTRAINED_POLICY, constrained_df)
    workspace.export(CONSTRAINED_POLICY, stored_df)
    workspace.report(CONSTRAINED_POLICY, model.convergence)
    return stored_df


def run_supply(workspace: Workspace, clean_trips: DataFrame) -> DataFrame:
    """Build the supply panel from cleaned trips and overwrite its table."""
    return workspace.store(SUPPLY_PANEL, supply.zone_supply_panel(clean_trips))


def run_surges(
    workspace: Workspace, panel: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect demand surges in the panel and overwrite the surge events table."""
    return workspace.store(SURGE_EVENTS, surges.surge_events(panel, settings))
