"""Queries that build and profile the zone-hour demand panel."""

from pyspark.sql import DataFrame, SparkSession

from farecraft.operators import cleaning, panel, profiling, sketches
from farecraft.plans import stages
from farecraft.plans.workspace import CLEANED_TRIPS
from farecraft.queries import inputs
from farecraft.settings import DEFAULTS


def zone_hour_panel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned trips, then aggregate prices, trip mix and payment shares per cell."""
    workspace = inputs.create_workspace(spark, output)
    clean_df = inputs.build_trip_analysis(spark, data_dir).clean
    workspace.store(CLEANED_TRIPS, clean_df.select(panel.PANEL_INPUTS))
    return stages.run_panel(workspace)


def panel_without_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel from legacy meter trips, for which payment shares are unknown."""
    legacy_df = inputs.trips(spark, data_dir, "legacy_trips")
    return panel.zone_hour_panel(cleaning.clean_trips(legacy_df))


def approx_median_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel with approximate medians in a single pass over the cleaned trips."""
    return panel.approx_median_panel(inputs.build_trip_analysis(spark, data_dir).clean)


def approx_panel_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of cells, zone-hour levels and zones for the panel and models."""
    return sketches.approx_panel_size(inputs.build_trip_analysis(spark, data_dir).valid)


def explore_panel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the exploration job: two histograms, the weekday-by-hour heat map and the top zones."""
    return stages.run_explore(
        inputs.create_workspace_with_panel(spark, data_dir, output)
    )


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's size, time range and distribution of trips per cell."""
    return profiling.panel_summary(inputs.build_trip_analysis(spark, data_dir).panel)


def busiest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cells with the most trips."""
    return profiling.busiest_cells(
        inputs.build_trip_analysis(spark, data_dir).panel, DEFAULTS.report_rows
    )


def quietest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cells with the fewest trips."""
    return profiling.quietest_cells(
        inputs.build_trip_analysis(spark, data_dir).panel, DEFAULTS.report_rows
    )


def demand_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot total trips by weekday and hour of day."""
    return profiling.demand_pivot(inputs.build_trip_analysis(spark, data_dir).panel)
