"""Queries for the pricing policy under the default assumptions and for its dashboard feeds."""

from pyspark.sql import DataFrame, SparkSession

from farecraft.keys import CELL, SEGMENT
from farecraft.operators import bootstrap, features, feeds, policy, tiers
from farecraft.operators.scenarios import scenario_table
from farecraft.plans import full_run, stages
from farecraft.plans.workspace import CELL_POLICY, records
from farecraft.queries import inputs
from farecraft.runtime import materialize
from farecraft.settings import DEFAULTS
from farecraft.sources.exports import read_export


def run_all_stages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run every stage on the union of the three trip tables and return a one-row summary."""
    output_dir = inputs.resolve_output_dir(spark, output)
    return full_run.run_all_stages(spark, inputs.get_trip_paths(data_dir), output_dir)


def robust_price_policy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the pricing job.

    Returns the baseline, price factor, new price and worst-case revenue for each holdout cell.
    """
    return stages.run_price(inputs.create_workspace_with_panel(spark, data_dir, output))


def zone_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's training trip count, rank and tier."""
    return tiers.zone_tiers(inputs.build_trip_analysis(spark, data_dir).panel)


def zone_tier_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's monthly tier to identify prices that depend on an unstable rank."""
    return tiers.compute_tier_stability(
        inputs.build_trip_analysis(spark, data_dir).panel
    )


def cell_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout cell's factor, new price and recommendation flag. No model is fitted."""
    return inputs.build_trip_analysis(spark, data_dir).recommendations.select(
        *CELL,
        "trips",
        "avg_fare_per_mile",
        *SEGMENT,
        "factor_robust",
        "worst_case_multiplier",
        "price_new",
        "worst_case_uplift_pct",
        "recommend_flag",
    )


def policy_by_zone(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export and return each zone's trip-weighted price factor and worst-case uplift.

    The export is sorted by descending trip volume.
    """
    workspace = inputs.create_workspace(spark, output)
    zone_policy_df = stages.export_zone_policy(
        workspace, inputs.build_trip_analysis(spark, data_dir).recommendations
    )
    workspace.report(
        "zone_policy",
        {"top_zones": records(zone_policy_df.limit(DEFAULTS.report_rows))},
    )
    return zone_policy_df


def factor_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency distribution of recommended price factors."""
    return policy.factor_distribution(
        inputs.build_trip_analysis(spark, data_dir).recommendations
    )


def executive_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarize coverage, worst-case uplift and top zones from the exported cell policy."""
    workspace = inputs.create_workspace(spark, output)
    workspace.export(CELL_POLICY, inputs.build_trip_analysis(spark, data_dir).policy)
    exported_df = read_export(
        spark, workspace.export_path(CELL_POLICY), policy.CELL_POLICY_SCHEMA
    )
    return policy.executive_summary(exported_df, DEFAULTS.report_rows)


def uplift_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total uplift with a 95% confidence interval, bootstrapped over holdout days."""
    return bootstrap.uplift_interval(inputs.build_trip_analysis(spark, data_dir).policy)


def reprice_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holdout trip's fare under the pricing policy."""
    analysis = inputs.build_trip_analysis(spark, data_dir)
    return policy.reprice_trips(analysis.clean, analysis.recommendations)


def label_zones(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich the zone policy with borough, zone name and service zone, and export it as CSV."""
    zone_policy_df = policy.policy_by_zone(
        inputs.build_trip_analysis(spark, data_dir).recommendations
    )
    lookup_df = inputs.table(spark, data_dir, "zone_lookup")
    labelled_df = materialize(
        feeds.label_zones(policy.top_policy_zones(zone_policy_df), lookup_df)
    )
    inputs.create_workspace(spark, output).export("labelled_zone_policy", labelled_df)
    return labelled_df


def zone_map_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every map polygon with its zone's name, tier and policy."""
    analysis = inputs.build_trip_analysis(spark, data_dir)
    return feeds.build_zone_map(
        inputs.table(spark, data_dir, "zone_shapes"),
        inputs.table(spark, data_dir, "zone_lookup"),
        tiers.get_core_and_mid_zones(features.training(analysis.cells)),
        policy.policy_by_zone(analysis.recommendations),
    )


def policy_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the recommended cells' trip volume and price factor by weekday and hour."""
    return feeds.policy_by_hour(
        inputs.build_trip_analysis(spark, data_dir).recommendations
    )


def borough_policy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up coverage, price factor and uplift by borough and service zone, with totals."""
    lookup_df = inputs.table(spark, data_dir, "zone_lookup")
    return feeds.build_borough_rollup(
        inputs.build_trip_analysis(spark, data_dir).recommendations, lookup_df
    )


def zone_hour_rate_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reference, current and recommended price per mile by zone and hour of day."""
    return feeds.build_rate_card(
        inputs.build_trip_analysis(spark, data_dir).recommendations
    )


def segment_revenue_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue by segment, elasticity and price factor, flagging the selected factor."""
    return feeds.build_revenue_curves(
        inputs.build_trip_analysis(spark, data_dir).policy, scenario_table(spark)
    )
