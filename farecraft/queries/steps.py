"""Queries for inspecting the intermediate results of individual pipeline steps.

Each query is named after its final operator and selects the columns relevant to that step.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farecraft.functions import numbers
from farecraft.functions.times import format_month
from farecraft.keys import CELL, LEVEL, SEGMENT, STUDY_SEGMENT, ZONE
from farecraft.models import demand, inference, validation
from farecraft.operators import (
    cleaning,
    features,
    panel,
    policy,
    profiling,
    quantiles,
    scenarios,
    tiers,
)
from farecraft.plans.workspace import PANEL
from farecraft.queries import inputs
from farecraft.queries.demand import INDEXED_CATEGORIES, SCALED_FEATURES
from farecraft.runtime import create_small_dataframe
from farecraft.settings import DEFAULTS
from farecraft.sources import exports, tables, trips
from farecraft.sources.trips import DROPOFF, PICKUP

PRICE_QUANTILES = (0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0)


# Reading and writing


def scan_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the late-arriving trips, whose schema differs, and conform them to the trip schema."""
    return inputs.trips(spark, data_dir, "late_trips")


def normalize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse string timestamps and widen numeric types in the legacy trips."""
    return trips.normalize_types(inputs.table(spark, data_dir, "legacy_trips"))


def union_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all trip files for a full run, grouping them by schema to minimize scans."""
    return trips.union_files(spark, inputs.get_trip_paths(data_dir))


def write_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned trips partitioned by ``pickup_month`` and read them back."""
    path = f"{inputs.resolve_output_dir(spark, output)}/cleaned_trips"
    clean_df = inputs.build_trip_analysis(spark, data_dir).clean
    with_month_df = clean_df.withColumn("pickup_month", format_month(PICKUP))
    tables.write_table(with_month_df, path, partition_by=["pickup_month"])
    return spark.read.schema(with_month_df.schema).parquet(path)


def scan_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read only the cell key and trip count columns from the stored panel."""
    return inputs.create_workspace_with_panel(spark, data_dir, output).table(
        PANEL, [*CELL, "trips"]
    )


def export_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the panel, excluding medians, as CSV and read it back."""
    path = inputs.create_workspace(spark, output).export_path(PANEL)
    panel_df = inputs.build_trip_analysis(spark, data_dir).panel
    exports.export_csv(panel_df, path)
    return exports.read_export(spark, path, panel_df.schema)


# Cleaning


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trips picked up within the study period."""
    raw_df = inputs.trips(spark, data_dir)
    return cleaning.filter_period(raw_df, DEFAULTS.period_start, DEFAULTS.period_end)


def filter_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trips with valid meter readings, regardless of date."""
    raw_df = inputs.trips(spark, data_dir)
    return cleaning.filter_valid_trips(
        raw_df, DEFAULTS.min_minutes, DEFAULTS.max_minutes
    )


def filter_min_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trips that meet the minimum distance for computing fare per mile."""
    return cleaning.filter_min_distance(
        inputs.trips(spark, data_dir), DEFAULTS.min_miles
    )


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw trip's duration in minutes."""
    return cleaning.trip_duration(inputs.trips(spark, data_dir).select(PICKUP, DROPOFF))


def hour_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each pickup timestamp to the hour."""
    return cleaning.hour_bucket(inputs.trips(spark, data_dir).select(PICKUP))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hour of day and day of week of each pickup."""
    return cleaning.calendar_parts(hour_bucket(spark, data_dir))


def calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add weekend and rush-hour flags to each pickup."""
    pickups_df = calendar_parts(spark, data_dir)
    return cleaning.calendar_flags(
        pickups_df, DEFAULTS.weekend_days, DEFAULTS.rush_hours
    )


def unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw trip's fare per mile, or null if its distance is zero or missing."""
    return cleaning.unit_price(
        inputs.trips(spark, data_dir).select("fare_amount", "trip_distance")
    )


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, 1st and 99th percentiles and quartiles of valid fares per mile."""
    valid_df = inputs.build_trip_analysis(spark, data_dir).valid
    quantile_values = quantiles.exact_quantiles(
        valid_df, cleaning.PRICE, PRICE_QUANTILES
    )
    return create_small_dataframe(
        spark,
        zip(PRICE_QUANTILES, quantile_values),
        f"p double, {cleaning.PRICE} double",
    )


def trim_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup time, zone and price of valid trips after trimming price outliers."""
    return inputs.build_trip_analysis(spark, data_dir).clean.select(
        PICKUP, ZONE, cleaning.PRICE
    )


# Demand panel


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of each cell's trips paid in cash and by card."""
    clean_df = inputs.build_trip_analysis(spark, data_dir).clean
    return clean_df.groupBy(*CELL).agg(*panel.payment_mix(clean_df))


def attach_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's means and payment shares, computed in one aggregation to avoid a join."""
    return inputs.build_trip_analysis(spark, data_dir).panel


def low_volume_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's trip count, flagging samples too small to be reliable."""
    return inputs.build_trip_analysis(spark, data_dir).panel.select(
        *CELL, "trips", "low_trips_flag"
    )


def panel_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's cell count, first and last hour, and total trips."""
    return inputs.build_trip_analysis(spark, data_dir).panel.agg(
        *profiling.panel_extent()
    )


def describe_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for observed and predicted holdout trips.

    Includes count, mean, standard deviation, min, max and quartiles.
    """
    return profiling.describe_columns(
        predict_demand(spark, data_dir), ["trips", "predicted_trips"]
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of fare per mile for the cleaned trips."""
    clean_df = inputs.build_trip_analysis(spark, data_dir).clean
    return profiling.histogram(clean_df, cleaning.PRICE, DEFAULTS.histogram_bins)


def demand_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total trips by day of week and hour of day."""
    return profiling.demand_by_weekday_hour(
        inputs.build_trip_analysis(spark, data_dir).panel
    )


def zone_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total trips by zone."""
    return tiers.zone_volume(inputs.build_trip_analysis(spark, data_dir).panel)


def top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 zones by trip count."""
    return tiers.top_zones(
        inputs.build_trip_analysis(spark, data_dir).panel, DEFAULTS.chart_zones
    )


def weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's mean fare per mile as the trip-weighted mean of its cells."""
    weighted_price = numbers.weighted_mean("avg_fare_per_mile", "trips").alias(
        "avg_fare_per_mile"
    )
    return (
        inputs.build_trip_analysis(spark, data_dir)
        .panel.groupBy(ZONE)
        .agg(weighted_price)
    )


# Model inputs


def speed_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cell's mean speed."""
    panel_df = inputs.build_trip_analysis(spark, data_dir).panel
    return features.speed_proxy(panel_df).select(*CELL, "avg_speed_mph")


def filter_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cells whose mean speed is within the valid range."""
    speeds_df = speed_proxy(spark, data_dir)
    return features.filter_speed(
        speeds_df, DEFAULTS.min_speed_mph, DEFAULTS.max_speed_mph
    )


def log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform each cell's price, distance, duration and speed."""
    cells_df = features.speed_proxy(inputs.build_trip_analysis(spark, data_dir).panel)
    log_features_df = features.log_features(cells_df, DEFAULTS.log_floor)
    return log_features_df.select(
        *CELL, "log_price", "log_distance", "log_duration", "log_speed"
    )


def zone_hour_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key of each cell's zone-hour level."""
    return features.zone_hour_key(
        inputs.build_trip_analysis(spark, data_dir).panel
    ).select(*CELL, "zone_hour")


def split_train_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each model cell to the training or holdout split."""
    cells_df = features.cell_features(inputs.build_trip_analysis(spark, data_dir).panel)
    return cells_df.select(*CELL, "trips", "split")


def center_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Center each model cell's log price on the training mean of its zone-hour level."""
    cells_df = features.model_cells(inputs.build_trip_analysis(spark, data_dir).panel)
    return cells_df.select(*CELL, "log_price", "mean_log_price", "log_price_zh")


def distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct zone-hour levels in the training set."""
    return features.distinct_levels(
        inputs.build_trip_analysis(spark, data_dir).train, LEVEL
    )


def keep_seen_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout cells in zones seen in training, which model diagnostics can score."""
    return features.keep_seen_zones(
        inputs.build_trip_analysis(spark, data_dir).cells
    ).select(*CELL, "trips")


def keep_seen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout cells with zone-hour levels seen in training, which the policy can price."""
    cells_df = features.model_cells(inputs.build_trip_analysis(spark, data_dir).panel)
    return features.keep_seen_levels(cells_df).select(*CELL, "trips")


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each model cell's features by their training standard deviations."""
    cells_df = inputs.build_trip_analysis(spark, data_dir).cells
    scaled_df = features.scale_features(
        cells_df, features.training(cells_df), SCALED_FEATURES
    )
    return scaled_df.select(*CELL, *SCALED_FEATURES.values())


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each model cell's zone-hour level and weekday using the training vocabularies."""
    cells_df = features.zone_hour_key(inputs.build_trip_analysis(spark, data_dir).cells)
    encoded_df = features.encode_categories(
        cells_df, features.training(cells_df), INDEXED_CATEGORIES
    )
    return encoded_df.select(*CELL, *INDEXED_CATEGORIES.values())


# Demand models


def predict_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict holdout demand at observed prices with the Poisson baseline.

    Only cells with zone-hour levels seen in training are scored.
    """
    analysis = inputs.build_trip_analysis(spark, data_dir)
    predictions_df = demand.predict_demand(
        features.holdout(analysis.cells), analysis.poisson
    )
    return predictions_df.select(*CELL, "trips", "predicted_trips")


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Poisson baseline's holdout error metrics and price coefficient."""
    analysis = inputs.build_trip_analysis(spark, data_dir)
    predictions_df = demand.predict_demand(
        features.holdout(analysis.cells), analysis.poisson
    )
    return validation.holdout_metrics(
        predictions_df, "poisson", analysis.poisson.price_slope
    )


def baseline_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each priced cell's demand at its zone-hour reference price.

    The result also includes the cell's mean fare per mile and mean distance.
    """
    analysis = inputs.build_trip_analysis(spark, data_dir)
    holdout_df = features.holdout(analysis.cells)
    baseline_df = demand.baseline_demand(
        holdout_df, analysis.poisson, DEFAULTS.demand_floor
    )
    return baseline_df.select(*CELL, "avg_fare_per_mile", "avg_distance", "q_base_pred")


def baseline_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each priced cell's revenue at its baseline demand."""
    return policy.baseline_revenue(baseline_demand(spark, data_dir))


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the negative binomial model.

    Includes coefficients, weekday effects, their significance tests and fit statistics.
    """
    return inference.NegbinFit(
        inputs.build_trip_analysis(spark, data_dir).train
    ).model_summary()


# Scenarios and pricing policy


def scenario_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elasticities and factor grid settings for each runnable study's segments."""
    return inputs.load_study_scenarios(spark, data_dir).select(
        *STUDY_SEGMENT, "eps", *scenarios.GRID
    )


def factor_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate price factors for each runnable study."""
    grids_df = (
        inputs.load_study_scenarios(spark, data_dir)
        .select("study_id", *scenarios.GRID)
        .distinct()
    )
    factors = F.posexplode(scenarios.candidate_factors()).alias(
        "factor_position", "factor"
    )
    return grids_df.select("study_id", factors)


def robust_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the robust price factor and worst-case multiplier to each study segment's scenario."""
    return scenarios.robust_factor(scenario_table(spark, data_dir))


def rank_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the zones in the training set by training trip count."""
    return tiers.rank_zones(
        tiers.zone_volume(inputs.build_trip_analysis(spark, data_dir).train)
    )


def assign_zone_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each model cell to a segment by zone tier and rush-hour flag."""
    cells_df = inputs.build_trip_analysis(spark, data_dir).cells
    core_and_mid_zones = tiers.get_core_and_mid_zones(features.training(cells_df))
    return tiers.assign_zone_tier(cells_df, core_and_mid_zones).select(*CELL, *SEGMENT)


def attach_segment_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each priced cell with its segment's price factor and worst-case multiplier."""
    recommendations_df = inputs.build_trip_analysis(spark, data_dir).recommendations
    return recommendations_df.select(
        *CELL, *SEGMENT, "factor_robust", "worst_case_multiplier"
    )


def reprice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each priced cell's current and new price per mile and its worst-case uplift."""
    recommendations_df = inputs.build_trip_analysis(spark, data_dir).recommendations
    return recommendations_df.select(
        *CELL, "avg_fare_per_mile", "price_new", "worst_case_uplift_pct"
    )


def recommend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each priced cell's recommendation flag and the trip count and tier it is based on."""
    recommendations_df = inputs.build_trip_analysis(spark, data_dir).recommendations
    return recommendations_df.select(*CELL, "trips", "zone_seg", "recommend_flag")


def filter_recommended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommended cells with their price factor and new price."""
    recommended_df = policy.filter_recommended(
        inputs.build_trip_analysis(spark, data_dir).recommendations
    )
    return recommended_df.select(*CELL, "trips", "factor_robust", "price_new")


def policy_granular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cell policy with revenue estimates directly from trips, writing no output."""
    return inputs.build_trip_analysis(spark, data_dir).policy


def top_policy_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policy for the top 10 zones by trip count in recommended cells."""
    zone_policy_df = policy.policy_by_zone(
        inputs.build_trip_analysis(spark, data_dir).recommendations
    )
    return policy.top_policy_zones(zone_policy_df).limit(DEFAULTS.report_rows)


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of priced cells that are recommended. No model is fitted."""
    return inputs.build_trip_analysis(spark, data_dir).recommendations.agg(
        *policy.recommendation_coverage()
    )


def total_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the primary metric: worst-case revenue uplift across all recommended cells."""
    return inputs.build_trip_analysis(spark, data_dir).policy.agg(
        *policy.total_uplift()
    )
