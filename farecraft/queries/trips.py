"""Queries for reading, cleaning and auditing trips."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farecraft.operators import audits, profiling, quality, sketches
from farecraft.plans import stages
from farecraft.queries import inputs
from farecraft.runtime import materialize
from farecraft.sources.trips import REQUIRED_COLUMNS, scan_columns, union_trips

MEASURE_COLUMNS = (
    "trip_distance",
    "fare_amount",
    "total_amount",
    "passenger_count",
    "tip_amount",
    "tolls_amount",
    "congestion_surcharge",
    "airport_fee",
)
SELECTED_COLUMNS = (
    "file_month",
    "received_at",
    *REQUIRED_COLUMNS,
    "payment_type",
    "store_and_fwd_flag",
    "driver_remark",
)


def union_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three trip tables into a common schema, with the table name in ``source``."""
    return union_trips(
        [
            inputs.trips(spark, data_dir, table_name).select(
                F.lit(table_name).alias("source"), "*"
            )
            for table_name in inputs.TRIP_TABLES
        ]
    )


def scan_chosen_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the required columns and selected source-specific columns of all three trip tables."""

    def scan_table(table_name: str) -> DataFrame:
        df = scan_columns(
            spark, [inputs.table_path(data_dir, table_name)], SELECTED_COLUMNS
        )
        return df.select(F.lit(table_name).alias("source"), "*")

    return reduce(DataFrame.union, map(scan_table, inputs.TRIP_TABLES))


def clean_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop invalid trips and price outliers, then write the result and a quality report."""
    return stages.run_clean(
        inputs.create_workspace(spark, output), inputs.trips(spark, data_dir)
    )


def quality_funnel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the row counts after each cleaning stage and export them as CSV."""
    profile_df = materialize(quality.build_trip_profile(inputs.trips(spark, data_dir)))
    funnel_df = quality.quality_funnel(
        profile_df, quality.compute_bounds_from_profile(profile_df)
    )
    inputs.create_workspace(spark, output).export_file("quality_report", funnel_df)
    return funnel_df


def price_trim_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact 1st and 99th fare-per-mile percentiles and count valid trips outside them."""
    profile_df = materialize(quality.build_trip_profile(inputs.trips(spark, data_dir)))
    return quality.summarize_trim(
        profile_df, quality.compute_bounds_from_profile(profile_df)
    )


def quarantine_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the trips rejected by cleaning, each tagged with its first failed rule."""
    trips_df = inputs.trips(spark, data_dir, keep_extras=True)
    quarantined_df = stages.run_quarantine(
        inputs.create_workspace(spark, output), trips_df
    )
    return quarantined_df.select(*REQUIRED_COLUMNS, "file_month", "reason")


def trim_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retained trips across trim levels, with bounds computed with and without March."""
    valid_df = inputs.build_trip_analysis(spark, data_dir).valid
    return quality.trim_sensitivity(valid_df, training_basis="before_march")


def describe_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure column per monthly file, before cleaning."""
    trips_df = inputs.trips(spark, data_dir, keep_extras=True)
    return profiling.describe_columns(trips_df, MEASURE_COLUMNS, by=["file_month"])


def unknown_zone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zones that are referenced by trips but lack a lookup entry or a geometry."""
    lookup_df = inputs.table(spark, data_dir, "zone_lookup")
    shapes_df = inputs.table(spark, data_dir, "zone_shapes")
    return audits.find_unknown_zones(
        inputs.trips(spark, data_dir), lookup_df, shapes_df
    )


def repeated_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per zone how duplicate records inflate demand and push cells over trip thresholds."""
    return audits.audit_duplicate_trips(
        inputs.build_trip_analysis(spark, data_dir).clean
    )


def approx_trim_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trim bounds from a quantile sketch, with an exact count of the retained trips."""
    return sketches.approx_trim_bounds(
        inputs.build_trip_analysis(spark, data_dir).valid
    )


def approx_zone_price_quantiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate monthly and quarterly price quantiles per zone from stored monthly sketches."""
    sketches_df = sketches.price_sketches(
        inputs.build_trip_analysis(spark, data_dir).valid
    )
    stored_df = inputs.create_workspace(spark, output).store(
        "price_sketches", sketches_df
    )
    return sketches.estimate_price_quantiles(stored_df)
