"""Build price plans for a future month and compare them with actuals."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farecraft.functions.times import timestamp_ntz_lit
from farecraft.keys import CELL, LEVEL, SEGMENT
from farecraft.operators import cleaning
from farecraft.operators.cleaning import PRICE, PriceBounds
from farecraft.operators.policy import attach_segment_policy
from farecraft.operators.quality import compute_bounds_from_profile
from farecraft.operators.quantiles import value_counts
from farecraft.operators.scenarios import robust_factor, scenario_table
from farecraft.operators.tiers import assign_zone_tier
from farecraft.runtime import run_concurrently, materialize
from farecraft.settings import DEFAULTS, Settings


class Vintage(NamedTuple):
    """Trim bounds as of a cutoff date, and the full-period panel trimmed to those bounds."""

    cutoff: date
    bounds: PriceBounds
    panel: DataFrame


def _with_calendar(cells: DataFrame, settings: Settings) -> DataFrame:
    calendar_df = cleaning.calendar_parts(cells)
    return cleaning.calendar_flags(
        calendar_df, settings.weekend_days, settings.rush_hours
    )


def _compute_trim_bounds_by_cutoff(
    valid_df: DataFrame, cutoffs: Sequence[date], settings: Settings
) -> tuple[PriceBounds, ...]:
    """Compute trim bounds from the trips before each cutoff in one scan. Cutoffs must ascend."""
    cutoffs_passed = sum(
        (F.col("pickup_datetime") >= timestamp_ntz_lit(cutoff)).cast("int")
        for cutoff in cutoffs
    )
    counts = materialize(
        value_counts(
            valid_df.withColumn("passed", cutoffs_passed), PRICE, by=["passed"]
        )
    )

    def compute_bounds(cutoff_index: int) -> PriceBounds:
        before_cutoff_df = counts.filter(F.col("passed") <= cutoff_index)
        return compute_bounds_from_profile(
            materialize(before_cutoff_df.groupBy(PRICE).agg(F.sum("n").alias("n"))),
            settings,
        )

    return run_concurrently(
        valid_df.sparkSession,
        *(partial(compute_bounds, i) for i in range(len(cutoffs))),
    )


def build_vintages(
    valid_df: DataFrame, cutoffs: Sequence[date], settings: Settings = DEFAULTS
) -> list[Vintage]:
    """Build one vintage per distinct cutoff, in date order, with two scans of the valid trips.

    Trips are pre-aggregated by cell and by one in-bounds flag per cutoff. This adds few groups,
    because nearly all trips fall within every set of bounds.
    """
    if not cutoffs:
        raise ValueError("no cutoff given")
    cutoffs = sorted(set(cutoffs))
    bounds = _compute_trim_bounds_by_cutoff(valid_df, cutoffs, settings)
    in_bounds_flags = [
        cutoff_bounds.contain_price().alias(f"kept_{i}")
        for i, cutoff_bounds in enumerate(bounds)
    ]
    measures = (PRICE, "trip_distance", "trip_duration_min", "fare_amount")
    sums_df = materialize(
        valid_df.groupBy(*CELL, *in_bounds_flags).agg(
            F.count("*").alias("n"), *(F.sum(name).alias(name) for name in measures)
        )
    )
    aggs = [
        f"sum({PRICE}) / sum(n) AS avg_fare_per_mile",
        "sum(trip_distance) / sum(n) AS avg_distance",
        "sum(trip_duration_min) / sum(n) AS avg_duration_min",
        "sum(n) AS trips",
        "sum(fare_amount) AS revenue",
    ]

    def build_panel(cutoff_index: int) -> DataFrame:
        cells = (
            sums_df.filter(f"kept_{cutoff_index}")
            .groupBy(*CELL)
            .agg(*map(F.expr, aggs))
        )
        return _with_calendar(cells, settings)

    return [
        Vintage(cutoff, bounds[i], build_panel(i)) for i, cutoff in enumerate(cutoffs)
    ]


def _daily_timestamps_for_month(month_start: date) -> Column:
    """Return an array of daily timestamps at the row's ``hour``, for a month from ``month_start``."""
    num_days = F.datediff(F.add_months(F.lit(month_start), 1), F.lit(month_start))
    return F.transform(
        F.sequence(F.lit(0), num_days - 1),
        lambda day: F.timestamp_add(
            "HOUR", 24 * day + F.col("hour"), timestamp_ntz_lit(month_start)
        ),
    )


def build_future_cells(train_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build a cell per training level and date of the month from the cutoff, using level means."""
    level_means_df = train_df.groupBy(*LEVEL).agg(
        F.avg("trips").alias("mean_trips"),
        F.exp(F.avg("log_price")).alias("usual_price"),
        *(
            F.avg(name).alias(name)
            for name in ("log_distance", "log_duration", "log_speed")
        ),
    )
    future_df = level_means_df.withColumn(
        "pickup_hour", F.explode(_daily_timestamps_for_month(settings.cutoff))
    )
    future_df = future_df.withColumn("day_of_week", F.weekday("pickup_hour"))
    return cleaning.calendar_flags(
        future_df, settings.weekend_days, settings.rush_hours
    )


def price_plan(
    forecast_df: DataFrame, zone_tiers_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a price plan from ``build_future_cells`` output with baseline demand added.

    ``zone_tiers_df`` comes from ``get_core_and_mid_zones``. Future trip counts are unknown, so the
    recommendation threshold applies to the mean trip count of the cell's level.
    """
    segments = robust_factor(scenario_table(forecast_df.sparkSession, settings))
    meets_min_trips = F.col("mean_trips") >= settings.min_recommend_trips
    return (
        forecast_df.transform(assign_zone_tier, zone_tiers_df)
        .transform(attach_segment_policy, segments)
        .withColumn(
            "baseline_revenue", F.expr("usual_price * exp(log_distance) * q_base_pred")
        )
        .withColumn(
            "recommend_flag",
            (meets_min_trips & (F.col("zone_seg") != "outer")).cast("int"),
        )
        .selectExpr(
            *CELL,
            *SEGMENT,
            "usual_price",
            "q_base_pred",
            "baseline_revenue",
            "factor_robust",
            "worst_case_multiplier",
            "usual_price * factor_robust AS price_new",
            "baseline_revenue * worst_case_multiplier AS worst_case_revenue",
            "recommend_flag",
        )
    )


def compare_plan_to_actuals(
    plan_df: DataFrame, panel_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare a plan with the actuals in a vintage's panel, by segment and recommendation flag.

    Planned cells without trips count as zero. Trips outside the planned cells are ignored.
    """
    uplift_expr = "recommend_flag * (worst_case_multiplier - 1)"
    aggs = [
        "count(*) AS planned_cells",
        "count_if(trips = 0) AS empty_cells",
        f"count_if(trips >= {settings.min_recommend_trips}) AS busy_cells",
        "sum(q_base_pred) AS predicted_trips",
        "sum(trips) AS observed_trips",
        "avg(abs(q_base_pred - trips)) AS mae",
        "sum(baseline_revenue) AS baseline_revenue",
        "sum(revenue) AS observed_revenue",
        f"sum(baseline_revenue * {uplift_expr}) AS planned_gain",
        f"sum(revenue * {uplift_expr}) AS replayed_gain",
    ]
    return (
        plan_df.join(panel_df.select(*CELL, "trips", "revenue"), CELL, "left")
        .fillna(0, ["trips", "revenue"])
        .groupBy(*SEGMENT, "recommend_flag")
        .agg(*map(F.expr, aggs))
    )
