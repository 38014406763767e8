"""Incremental updates to stored tables: late-arriving trips and monthly loads."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farecraft.operators import policy
from farecraft.operators.cleaning import trim_percentiles, valid_trips
from farecraft.operators.deliveries import new_trips
from farecraft.operators.panel import (
    aggregate_cell_totals,
    build_panel_from_sums,
    price_counts,
    price_sums,
)
from farecraft.operators.quality import compute_bounds_from_profile, build_trip_profile
from farecraft.plans import late_trips
from farecraft.plans.monthly_load import MonthlyLoader
from farecraft.queries import inputs
from farecraft.runtime import run_concurrently, materialize, stored
from farecraft.settings import DEFAULTS
from farecraft.sources.trips import TRIP_COLUMNS, has_payment_type, union_trips


def merge_late_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge late-arriving trips into the raw trip table and return merge counts by pickup date."""
    table = late_trips.open_trip_table(spark, inputs.resolve_output_dir(spark, output))
    if not table.batch_count():
        table.append(inputs.trips(spark, data_dir))
    return late_trips.merge_delivery(table, inputs.trips(spark, data_dir, "late_trips"))


def upsert_panel_late_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the cells affected by new late-arriving trips and return the stored panel."""
    raw_df, late_df = (
        inputs.trips(spark, data_dir, name) for name in ("raw_trips", "late_trips")
    )
    sums_df = stored(price_sums(valid_trips(raw_df)))
    bounds = compute_bounds_from_profile(materialize(price_counts(sums_df)))
    trimmed_df = trim_percentiles(sums_df, bounds)
    totals_df = materialize(aggregate_cell_totals(trimmed_df))
    panel = late_trips.open_panel_table(spark, inputs.resolve_output_dir(spark, output))
    panel.replace(
        build_panel_from_sums(trimmed_df, has_payment_type(raw_df), DEFAULTS, totals_df)
    )
    return late_trips.upsert_panel(
        panel, raw_df, late_df, bounds, stored_sums=sums_df, stored_totals=totals_df
    )


def policy_change_after_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare zone recommendations before and after including late-arriving trips."""
    raw_df, late_df = (
        inputs.trips(spark, data_dir, name) for name in ("raw_trips", "late_trips")
    )
    raw_profile_df, new_df = run_concurrently(
        spark,
        lambda: materialize(build_trip_profile(raw_df)),
        lambda: stored(new_trips(late_df, raw_df)),
    )

    def build_zone_policy(trips_df: DataFrame, profile_df: DataFrame) -> DataFrame:
        analysis = inputs.TripAnalysis(
            trips_df, compute_bounds_from_profile(profile_df)
        )
        return policy.policy_by_zone(analysis.recommendations)

    before_df, after_df = run_concurrently(
        spark,
        partial(build_zone_policy, raw_df, raw_profile_df),
        lambda: build_zone_policy(
            union_trips([raw_df, new_df]),
            raw_profile_df.union(materialize(build_trip_profile(new_df))),
        ),
    )
    return policy.compare_zone_policies(before_df, after_df)


def load_months_incrementally(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load one ``file_month`` at a time, summarizing the stored trips and panel after each load."""
    trips_df = inputs.trips(spark, data_dir, keep_extras=True)
    trips_by_month = {
        month: trips_df.filter(F.col("file_month") == month).select(*TRIP_COLUMNS)
        for (month,) in trips_df.select("file_month").distinct().collect()
    }
    return MonthlyLoader(spark, inputs.resolve_output_dir(spark, output)).load_all(
        trips_by_month
    )
