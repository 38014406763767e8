"""Reporting tables for the policy dashboard: by hour, by location and by scenario."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farecraft.functions.numbers import weighted_mean
from farecraft.keys import LEVEL, SEGMENT, ZONE
from farecraft.operators.policy import IS_RECOMMENDED, filter_recommended
from farecraft.operators.scenarios import robust_factor, scenario_curves


def label_zones(zones: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join each zone's labels as stored. Unmatched zones are kept, with ``in_lookup`` 0."""
    labels = lookup.selectExpr(
        f"locationid AS {ZONE}",
        "borough",
        "zone_name",
        "service_zone",
        "1 AS in_lookup",
    )
    return zones.join(labels, ZONE, "left").fillna(0, ["in_lookup"])


def build_zone_map(
    shapes: DataFrame, lookup: DataFrame, tiers: DataFrame, zone_policy: DataFrame
) -> DataFrame:
    """Join every polygon to its zone's name, tier and overall policy metrics (null if missing)."""
    metric_cols = ["factor_zone_weighted", "avg_worst_uplift_pct", "total_trips"]
    join_key_expr = f"{ZONE} AS locationid"
    return (
        shapes.join(lookup.select("locationid", "zone_name"), "locationid", "left")
        .join(tiers.selectExpr(join_key_expr, "zone_seg"), "locationid", "left")
        .join(zone_policy.selectExpr(join_key_expr, *metric_cols), "locationid", "left")
        .selectExpr(
            "shape_id",
            "locationid",
            "outline",
            "zone_name",
            "if(locationid IS NULL, NULL, coalesce(zone_seg, 'outer')) AS zone_seg",
            *metric_cols,
        )
    )


def policy_by_hour(policy: DataFrame) -> DataFrame:
    """Aggregate recommended cells, trips and the trip-weighted factor by weekday and hour."""
    return (
        filter_recommended(policy)
        .groupBy("day_of_week", "hour", "rush_hour")
        .agg(
            F.count("*").alias("cells"),
            F.sum("trips").alias("trips"),
            weighted_mean("factor_robust", "trips").alias("factor_weighted"),
        )
    )


def _with_recommended_trips(policy: DataFrame) -> DataFrame:
    return policy.withColumn("recommended_trips", F.expr("trips * recommend_flag"))


def build_borough_rollup(policy: DataFrame, lookup: DataFrame) -> DataFrame:
    """Roll up coverage, factor and uplift to service zone, borough and city ``grain``.

    Missing labels are filled with ``Unknown``, and rolled-up dimensions with ``ALL``.
    """
    zone_metrics = (
        _with_recommended_trips(policy)
        .groupBy(ZONE)
        .agg(
            F.count("*").alias("policy_cells"),
            F.sum("recommend_flag").alias("recommended_cells"),
            F.sum("recommended_trips").alias("trips"),
            weighted_mean("factor_robust", "recommended_trips").alias("factor"),
            weighted_mean("worst_case_uplift_pct", "recommended_trips").alias("uplift"),
        )
    )
    rollup_cols = ["borough", "service_zone"]
    grain = "CASE grouping_id() WHEN 0 THEN 'service_zone' WHEN 1 THEN 'borough' ELSE 'city' END"
    totals = (
        label_zones(zone_metrics, lookup)
        .fillna("Unknown", rollup_cols)
        .rollup(*rollup_cols)
        .agg(
            F.sum("policy_cells").alias("policy_cells"),
            F.sum("recommended_cells").alias("recommended_cells"),
            F.expr("count_if(recommended_cells > 0) AS zones"),
            F.sum("trips").alias("trips"),
            weighted_mean("factor", "trips").alias("factor_weighted"),
            weighted_mean("uplift", "trips").alias("uplift_weighted_pct"),
            F.expr(grain).alias("grain"),
        )
    )
    return totals.fillna("ALL", rollup_cols).selectExpr("grain", "* EXCEPT (grain)")


def build_rate_card(recommendations: DataFrame) -> DataFrame:
    """Return reference, current and recommended price per mile for levels with a recommendation."""
    return (
        _with_recommended_trips(recommendations)
        .groupBy(*LEVEL, "zone_seg", "factor_robust")
        .agg(
            F.count("*").alias("policy_cells"),
            F.expr(f"count_if({IS_RECOMMENDED}) AS recommended_cells"),
            F.exp(F.max("mean_log_price")).alias("usual_price"),
            weighted_mean("avg_fare_per_mile", "recommended_trips").alias(
                "current_price"
            ),
            weighted_mean("price_new", "recommended_trips").alias("recommended_price"),
        )
        .filter("recommended_cells > 0")
    )


def build_revenue_curves(policy: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Scale the six segments' scenario curves by baseline revenue and flag the chosen factor."""
    baselines = policy.groupBy("zone_seg", F.col("rush_hour").alias("rush_seg")).agg(
        F.sum("baseline_revenue").alias("baseline_revenue")
    )
    segments = robust_factor(scenarios).join(baselines, SEGMENT, "left")
    return scenario_curves(
        segments.fillna(0.0, ["baseline_revenue"]), partitions=1
    ).selectExpr(
        *SEGMENT,
        "eps_position",
        "factor_position",
        "eps",
        "factor",
        "revenue_multiplier",
        "int(factor = factor_robust) AS is_chosen",
        "baseline_revenue",
        "baseline_revenue * revenue_multiplier AS revenue",
    )
