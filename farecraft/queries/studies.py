"""Queries for analysts' pricing studies, each with its own factor grid, tiers and elasticities."""

from pyspark.sql import DataFrame, SparkSession

from farecraft.operators import features, scenarios, studies, sweeps, tiers
from farecraft.plans.scenario_store import ScenarioStore
from farecraft.queries import inputs
from farecraft.runtime import materialize


def current_scenarios(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the revision log into the stored table and return each study's current elasticities."""
    store = ScenarioStore(spark, inputs.resolve_output_dir(spark, output))
    return store.merge(inputs.table(spark, data_dir, "elasticity_scenarios"))


def validate_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply defaults to each study's settings and check whether the study is runnable."""
    latest_revisions_df = studies.get_latest_revisions(
        inputs.table(spark, data_dir, "elasticity_scenarios")
    )
    return studies.validate_studies(
        inputs.table(spark, data_dir, "pricing_studies"), latest_revisions_df
    )


def scenario_curves(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute revenue multipliers by study, segment, elasticity and factor, and export as CSV."""
    scenarios_df = materialize(
        inputs.load_study_scenarios(spark, data_dir).drop(*studies.THRESHOLD_COLUMNS)
    )
    curves_df = scenarios.scenario_curves(scenarios_df)
    inputs.create_workspace(spark, output).export("scenario_curves", curves_df)
    return curves_df


def policy_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select the factor maximizing worst-case revenue per study and segment, and export as CSV."""
    scenarios_df = inputs.load_study_scenarios(spark, data_dir).drop(
        *studies.THRESHOLD_COLUMNS
    )
    segment_policy_df = materialize(scenarios.policy_segments(scenarios_df))
    inputs.create_workspace(spark, output).export("segment_policy", segment_policy_df)
    return segment_policy_df


def study_policy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pricing policy's coverage and worst-case uplift under each study's settings."""
    analysis = inputs.build_trip_analysis(spark, data_dir)
    zone_ranks_df = tiers.rank_zones(
        tiers.zone_volume(features.training(analysis.cells))
    )
    return sweeps.run_policy_sweep(
        inputs.load_study_scenarios(spark, data_dir), analysis.policy, zone_ranks_df
    )


def policy_stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the default policy's revenue impact under each study's elasticities."""
    recommendations_df = inputs.build_trip_analysis(spark, data_dir).recommendations
    return sweeps.run_stress_test(
        inputs.load_study_scenarios(spark, data_dir), recommendations_df
    )


def zone_factor_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the studies that would raise, hold or cut prices, by zone and rush-hour flag."""
    zone_ranks_df = tiers.rank_zones(
        tiers.zone_volume(inputs.build_trip_analysis(spark, data_dir).train)
    )
    return sweeps.compute_factor_consensus(
        inputs.load_study_scenarios(spark, data_dir), zone_ranks_df
    )
