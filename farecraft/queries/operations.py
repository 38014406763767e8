"""Fleet operations queries: reports, price planning, capacity limits, supply and surges."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from farecraft.plans import operations, publishing
from farecraft.queries import inputs
from farecraft.settings import DEFAULTS


def publish_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the five small reports under fixed file names and return them in long format."""
    output_dir = inputs.resolve_output_dir(spark, output)
    reports = publishing.publish_reports(inputs.trips(spark, data_dir), output_dir)
    return publishing.unpivot_reports(reports)


def plan_next_month_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast demand and plan prices per trained zone and hour for the month after the period."""
    workspace = inputs.create_workspace(spark, output)
    trips = inputs.trips(spark, data_dir)
    return operations.run_plan(
        workspace, trips, replace(DEFAULTS, cutoff=DEFAULTS.period_end)
    )


def backtest_price_plans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest the price plan for each month after the first, training only on earlier trips."""
    workspace = inputs.create_workspace(spark, output)
    trips = inputs.trips(spark, data_dir)
    return operations.run_backtest(workspace, trips, DEFAULTS.months[1:])


def capacity_constrained_policy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find each holdout cell's optimal price factor, capping trips at its zone-hour's past peak."""
    panel_df = inputs.build_trip_analysis(spark, data_dir).panel
    return operations.run_capacity(inputs.create_workspace(spark, output), panel_df)


def zone_supply_panel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return cab inflow, occupied cabs and the drop-off-to-pickup gap per zone and hour."""
    clean_df = inputs.build_trip_analysis(spark, data_dir).clean
    return operations.run_supply(inputs.create_workspace(spark, output), clean_df)


def demand_surge_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find periods of at least twice a zone's median demand and count zones surging at each peak."""
    panel_df = inputs.build_trip_analysis(spark, data_dir).panel
    return operations.run_surges(inputs.create_workspace(spark, output), panel_df)
