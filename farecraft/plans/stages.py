"""The five pipeline stages from trip files to a pricing policy, plus the quarantine job.

``run_panel`` depends on ``run_clean``. The other three stages read only the stored panel and can
run in any order. Each returns its main result, read back from storage.
"""

from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from farecraft.models.demand import (
    REDUNDANT_TERMS,
    DemandModel,
    baseline_demand,
    fit_poisson,
    predict_demand,
)
from farecraft.models.inference import NegbinFit
from farecraft.models.validation import model_diagnostics
from farecraft.operators import (
    cleaning,
    features,
    panel,
    policy,
    profiling,
    quality,
    scenarios,
)
from farecraft.operators.tiers import top_zones
from farecraft.plans.workspace import (
    CELL_POLICY,
    CLEANED_TRIPS,
    MODEL_METRICS,
    PANEL,
    QUARANTINE,
    Workspace,
    records,
)
from farecraft.runtime import run_concurrently, materialize
from farecraft.settings import DEFAULTS, Settings

NEGBIN_NAME = "negbin_zonehour_fe"


def run_clean(
    workspace: Workspace, trips: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the cleaned trips, export the data quality report and record the trim bounds.

    The trips are scanned twice and never shuffled. The first scan reads only six columns.
    """
    profile_df = materialize(quality.build_trip_profile(trips, settings))
    bounds = quality.compute_bounds_from_profile(profile_df, settings)

    def store_trips() -> DataFrame:
        clean_df = cleaning.trim_percentiles(
            cleaning.valid_trips(trips, settings), bounds
        )
        return workspace.store(CLEANED_TRIPS, clean_df)

    def report_quality() -> None:
        funnel_df = quality.quality_funnel(profile_df, bounds)
        workspace.export_file("quality_report", funnel_df)
        workspace.report(
            "clean", {**dict(funnel_df.collect()), "trim_bounds": bounds._asdict()}
        )

    return run_concurrently(workspace.spark, store_trips, report_quality)[0]


def run_quarantine(
    workspace: Workspace, trips: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write every row rejected during cleaning, with all its columns and the rule it failed."""
    bounds = cleaning.compute_price_bounds(
        cleaning.valid_trips(trips, settings), settings
    )
    return workspace.store(
        QUARANTINE, quality.get_rejected_trips(trips, bounds, settings)
    )


def run_panel(workspace: Workspace, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the panel from the cleaned trips table, then write, export and profile it."""
    trips = workspace.table(CLEANED_TRIPS, panel.PANEL_INPUTS)
    panel_df = workspace.store(PANEL, panel.zone_hour_panel(trips, settings))
    _, (summary,), busiest, quietest = run_concurrently(
        workspace.spark,
        partial(workspace.export, PANEL, panel_df),
        lambda: records(profiling.panel_summary(panel_df)),
        lambda: records(profiling.busiest_cells(panel_df, settings.report_rows)),
        lambda: records(profiling.quietest_cells(panel_df, settings.report_rows)),
    )
    workspace.report(
        "panel", {**summary, "busiest_cells": busiest, "quietest_cells": quietest}
    )
    return panel_df


def run_explore(workspace: Workspace, settings: Settings = DEFAULTS) -> DataFrame:
    """Write the four exploratory chart datasets as ``chart_*`` tables and return their union."""
    panel_df = workspace.table(PANEL)
    bins = settings.histogram_bins
    chart_builders = {
        "price_histogram": lambda: profiling.histogram(
            panel_df, "avg_fare_per_mile", bins
        ),
        "trips_histogram": lambda: profiling.histogram(panel_df, "trips", bins),
        "weekday_hour": lambda: profiling.demand_by_weekday_hour(panel_df),
        "top_zones": lambda: top_zones(panel_df, settings.chart_zones),
    }

    def store_chart(name: str) -> DataFrame:
        return workspace.store(f"chart_{name}", chart_builders[name]())

    chart_dfs = run_concurrently(
        workspace.spark, *(partial(store_chart, name) for name in chart_builders)
    )
    return profiling.union_charts(dict(zip(chart_builders, chart_dfs)))


def run_diagnose(workspace: Workspace, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit and save the negative-binomial model, score the holdout set and export error metrics."""
    cells_df = materialize(features.model_cells(workspace.table(PANEL), settings))
    fit = NegbinFit(features.training(cells_df), settings)
    fit.model = fit.model.materialized()
    summary, (metrics_df, prediction_stats) = run_concurrently(
        workspace.spark,
        partial(_save_negbin, workspace, fit),
        partial(_score_holdout, workspace, features.holdout(cells_df), fit.model),
    )
    workspace.report("diagnose", {**summary, "predictions": prediction_stats})
    return metrics_df


def _save_negbin(workspace: Workspace, fit: NegbinFit) -> dict[str, Any]:
    """Save the model and all coefficient significance tests, and return the fit summary."""
    tests_df, fit_stats, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.store("negbin_coefficients", fit.coefficient_tests()),
        lambda: records(fit.fit_statistics()),
        lambda: fit.model.save(workspace.model_path("negbin")),
    )
    return {
        **fit.model.convergence,
        "redundant_terms": REDUNDANT_TERMS,
        "fit_statistics": fit_stats,
        "coefficients": records(
            tests_df.filter("kind != 'level'").sort("kind", "term")
        ),
    }


def _score_holdout(
    workspace: Workspace, holdout: DataFrame, model: DemandModel
) -> tuple[DataFrame, list[dict[str, Any]]]:
    """Write and export the holdout error metrics and return them with prediction statistics."""
    scored_df = predict_demand(holdout, model, zone_fallback=True)
    scored_df = materialize(
        scored_df.select("trips", "predicted_trips", "fallback_flag")
    )

    def store_metrics() -> DataFrame:
        metrics_df = workspace.store(
            MODEL_METRICS, model_diagnostics(holdout, scored_df, model, NEGBIN_NAME)
        )
        workspace.export_file(MODEL_METRICS, metrics_df)
        return metrics_df

    def profile_predictions() -> list[dict[str, Any]]:
        return records(profiling.describe_columns(scored_df, ["predicted_trips"]))

    return run_concurrently(workspace.spark, store_metrics, profile_predictions)


def run_price(workspace: Workspace, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit and save the Poisson baseline and export the pricing policy by cell, zone and segment."""
    cells_df = materialize(features.model_cells(workspace.table(PANEL), settings))
    model = fit_poisson(features.training(cells_df), settings).materialized()
    recommendations_df = policy.cell_recommendations(cells_df, settings)
    demand_df = baseline_demand(recommendations_df, model, settings.demand_floor)

    policy_df, holdout_count, *_ = run_concurrently(
        workspace.spark,
        lambda: workspace.store(CELL_POLICY, policy.policy_granular(demand_df)),
        features.holdout(cells_df).count,
        lambda: model.save(workspace.model_path("poisson")),
        lambda: _export_assumptions(workspace, settings),
    )
    top_zone_records, (totals,), factor_shares, _ = run_concurrently(
        workspace.spark,
        lambda: records(
            export_zone_policy(workspace, policy_df).limit(settings.report_rows)
        ),
        lambda: records(policy.compute_policy_totals(policy_df)),
        lambda: records(policy.factor_distribution(policy_df)),
        lambda: workspace.export(CELL_POLICY, policy_df),
    )
    workspace.report(
        "price",
        {
            **model.convergence,
            "untrained_cells_dropped": holdout_count - totals["policy_cells"],
            **totals,
            "factor_shares": factor_shares,
            "top_zones": top_zone_records,
        },
    )
    return policy_df


def export_zone_policy(workspace: Workspace, cell_policy: DataFrame) -> DataFrame:
    """Export and return the policy per zone, sorted by descending trip volume."""
    zone_policy_df = materialize(
        policy.top_policy_zones(policy.policy_by_zone(cell_policy))
    )
    workspace.export_file("zone_policy", zone_policy_df, order=["volume_rank"])
    return zone_policy_df


def _export_assumptions(workspace: Workspace, settings: Settings) -> None:
    """Export the six segment policies and their curves, which depend only on the settings."""
    scenarios_df = scenarios.scenario_table(workspace.spark, settings)
    workspace.export_file("segment_policy", scenarios.policy_segments(scenarios_df))
    workspace.export_file(
        "scenario_curves", scenarios.build_sorted_curves(scenarios_df)
    )
