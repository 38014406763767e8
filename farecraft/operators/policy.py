"""Assign a price factor to every holdout cell and summarize the resulting policy.

Factors depend only on assumed elasticities, and baseline revenue cancels out of a cell's uplift.
Only the revenue metrics therefore need a demand model; the rest is computed without fitting one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farecraft.functions.numbers import percent_change, weighted_mean
from farecraft.functions.times import timestamp_ntz_lit
from farecraft.keys import CELL, SEGMENT, ZONE
from farecraft.operators.features import keep_seen_levels, training
from farecraft.operators.lookup import Lookup
from farecraft.operators.scenarios import robust_factor, scenario_table
from farecraft.operators.tiers import (
    assign_zone_tier,
    get_core_and_mid_zones,
    top_zones,
)
from farecraft.settings import DEFAULTS, Settings

CELL_POLICY_TYPES = {
    "pickup_hour": "timestamp_ntz",
    "pulocationid": "bigint",
    "trips": "bigint",
    "avg_fare_per_mile": "double",
    "avg_distance": "double",
    "low_trips_flag": "int",
    "hour": "int",
    "day_of_week": "int",
    "rush_hour": "int",
    "is_weekend": "int",
    "zone_seg": "string",
    "q_base_pred": "double",
    "baseline_revenue": "double",
    "factor_robust": "double",
    "price_new": "double",
    "worst_case_revenue_at_factor": "double",
    "worst_case_uplift_pct": "double",
    "recommend_flag": "int",
}
CELL_POLICY_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in CELL_POLICY_TYPES.items()
)

# Factors or multipliers closer than this differ only by floating-point noise.
FLOAT_TOLERANCE = 1e-9

IS_RECOMMENDED = "recommend_flag = 1"


def attach_segment_policy(cells: DataFrame, segments: DataFrame) -> DataFrame:
    """Join each cell to its segment's factor and worst-case multiplier, failing if unmatched.

    ``segments`` has one row per segment (at most six), so it is safe to broadcast.
    """
    policies_df = segments.select(*SEGMENT, "factor_robust", "worst_case_multiplier")
    error_message = F.format_string("no price policy for segment (%s, %s)", *SEGMENT)
    policy_check = F.when(
        F.isnull("factor_robust"), F.raise_error(error_message)
    ).otherwise(True)
    return cells.join(F.broadcast(policies_df), SEGMENT, "left").filter(policy_check)


def reprice(cells: DataFrame) -> DataFrame:
    """Add the policy's price per mile and its worst-case revenue uplift percentage."""
    return cells.selectExpr(
        "*",
        "avg_fare_per_mile * factor_robust AS price_new",
        "(worst_case_multiplier - 1) * 100 AS worst_case_uplift_pct",
    )


def recommend_flag(cells: DataFrame, min_trips: int) -> DataFrame:
    """Add ``recommend_flag``: 1 for core and mid zone cells with enough trips to be reliable."""
    is_eligible = F.expr("zone_seg != 'outer' AND low_trips_flag = 0") & (
        F.col("trips") >= min_trips
    )
    return cells.withColumn("recommend_flag", is_eligible.cast("int"))


def cell_recommendations(cells: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return holdout cells of levels seen in training, with segment, factor, new price and flag.

    ``cells`` are the model cells. They are read twice, so materialize them first.
    """
    segments = robust_factor(scenario_table(cells.sparkSession, settings))
    return (
        keep_seen_levels(cells)
        .transform(assign_zone_tier, get_core_and_mid_zones(training(cells), settings))
        .transform(attach_segment_policy, segments)
        .transform(reprice)
        .transform(recommend_flag, settings.min_recommend_trips)
    )


def baseline_revenue(cells: DataFrame) -> DataFrame:
    """Add ``baseline_revenue``: the observed fare of an average trip times baseline demand."""
    revenue = F.expr("avg_fare_per_mile * avg_distance * q_base_pred")
    return cells.withColumn("baseline_revenue", revenue)


def policy_granular(recommendations_df: DataFrame) -> DataFrame:
    """Build the cell-level policy with revenue columns from recommendations with baseline demand."""
    worst_case_revenue = F.expr("baseline_revenue * worst_case_multiplier")
    return (
        baseline_revenue(recommendations_df)
        .withColumn("worst_case_revenue_at_factor", worst_case_revenue)
        .select(*CELL_POLICY_TYPES)
    )


def filter_recommended(policy: DataFrame) -> DataFrame:
    """Return the cells recommended for a price change."""
    return policy.filter(IS_RECOMMENDED)


def policy_by_zone(policy: DataFrame) -> DataFrame:
    """Aggregate recommended cells by zone: trip-weighted factor and uplift, trips and tier."""
    zone_policy_df = (
        filter_recommended(policy)
        .groupBy(ZONE, "zone_seg")
        .agg(
            weighted_mean("factor_robust", "trips").alias("factor_zone_weighted"),
            weighted_mean("worst_case_uplift_pct", "trips").alias(
                "avg_worst_uplift_pct"
            ),
            F.expr("double(sum(trips)) AS total_trips"),
        )
    )
    return zone_policy_df.select(
        ZONE, "factor_zone_weighted", "avg_worst_uplift_pct", "total_trips", "zone_seg"
    )


def top_policy_zones(zone_policy_df: DataFrame) -> DataFrame:
    """Sort the zone policy by recommended trips, descending, and add ``volume_rank``.

    Outer zones are never recommended, so there are at most ``mid_max_rank`` rows to sort.
    """
    volume_window = Window.orderBy(F.desc("total_trips"), ZONE)
    return zone_policy_df.withColumn(
        "volume_rank", F.row_number().over(volume_window)
    ).sort("volume_rank")


def factor_distribution(policy: DataFrame) -> DataFrame:
    """Return the count and share of recommended cells per factor (rounded to two decimals)."""
    factor = F.round("factor_robust", 2).alias("factor_robust")
    counts = filter_recommended(policy).groupBy(factor).agg(F.count("*").alias("cells"))
    # There is one factor per segment, so the collected list has at most six entries.
    collected_df = counts.agg(
        F.sort_array(F.collect_list(F.struct("factor_robust", "cells"))).alias(
            "factors"
        ),
        F.sum("cells").alias("total"),
    )
    return collected_df.selectExpr("inline(factors)", "total").selectExpr(
        "factor_robust", "cells", "cells / total AS share"
    )


def recommendation_coverage() -> list[Column]:
    """Return aggregates for the total cell count and the count and percentage recommended."""
    return [
        F.count("*").alias("policy_cells"),
        F.expr(f"count_if({IS_RECOMMENDED}) AS recommended_cells"),
        F.expr("100 * avg(recommend_flag) AS coverage_pct"),
    ]


def total_uplift() -> list[Column]:
    """Return aggregates for baseline revenue, worst-case revenue and % uplift of recommended cells."""
    baseline = F.expr(f"sum(baseline_revenue) FILTER (WHERE {IS_RECOMMENDED})")
    worst_case = F.expr(
        f"sum(worst_case_revenue_at_factor) FILTER (WHERE {IS_RECOMMENDED})"
    )
    return [
        baseline.alias("baseline_revenue"),
        worst_case.alias("worst_case_revenue"),
        percent_change(worst_case, baseline).alias("uplift_total_pct"),
    ]


def compute_policy_totals(policy: DataFrame) -> DataFrame:
    """Return one row with recommendation coverage and revenue-weighted worst-case uplift."""
    return policy.agg(*recommendation_coverage(), *total_uplift())


def executive_summary(policy: DataFrame, k: int) -> DataFrame:
    """Return ``compute_policy_totals`` plus ``top_zones``, the top ``k`` by recommended trips."""
    top_zones_df = top_zones(filter_recommended(policy), k).agg(
        F.sort_array(F.collect_list(F.struct("zone_rank", ZONE)))[ZONE]
    )
    return compute_policy_totals(policy).withColumn("top_zones", top_zones_df.scalar())


def reprice_trips(
    clean_df: DataFrame, policy: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply the policy to holdout trip fares. Fares outside recommended cells are unchanged."""
    factor_lookup = Lookup(
        filter_recommended(policy).select(*CELL, "factor_robust"), CELL
    )
    passthrough_cols = ["pickup_datetime", ZONE, "trip_distance", "fare_amount"]
    holdout_df = clean_df.filter(
        F.col("pickup_datetime") >= timestamp_ntz_lit(settings.cutoff)
    )
    return factor_lookup.attach(
        holdout_df.select("pickup_hour", *passthrough_cols)
    ).selectExpr(
        *passthrough_cols,
        "int(factor_robust IS NOT NULL) AS recommend_flag",
        "coalesce(factor_robust, 1) AS applied_factor",
        "fare_amount * coalesce(factor_robust, 1) AS fare_new",
    )


def compare_zone_policies(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Full outer join two zone policies and label each zone's highest-priority ``change``."""

    def select_with_suffix(zone_policy_df: DataFrame, suffix: str) -> DataFrame:
        metrics_df = zone_policy_df.select(
            ZONE, "zone_seg", "factor_zone_weighted", "total_trips"
        )
        return metrics_df.toDF(
            ZONE, f"seg_{suffix}", f"factor_{suffix}", f"trips_{suffix}"
        )

    change_expr = f"""
        CASE WHEN seg_before IS NULL THEN 'added'
             WHEN seg_after IS NULL THEN 'removed'
             WHEN seg_before != seg_after THEN 'tier'
             WHEN abs(factor_before - factor_after) > {FLOAT_TOLERANCE} THEN 'factor'
             WHEN trips_before != trips_after THEN 'volume'
             ELSE 'same' END AS change"""
    comparison_cols = [
        f"{name}_{suffix}"
        for name in ("seg", "factor", "trips")
        for suffix in ("before", "after")
    ]
    joined_df = select_with_suffix(before_df, "before").join(
        select_with_suffix(after_df, "after"), ZONE, "full"
    )
    return joined_df.selectExpr(ZONE, *comparison_cols, change_expr)
