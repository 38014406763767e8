"""Data quality checks for issues that the cleaning rules do not catch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farecraft.keys import CELL, ZONE
from farecraft.operators.cleaning import hour_bucket
from farecraft.settings import DEFAULTS, Settings
from farecraft.sources.trips import TRIP_COLUMNS


def find_unknown_zones(
    trips: DataFrame, lookup: DataFrame, shapes: DataFrame
) -> DataFrame:
    """Count pickups and drop-offs for referenced zones that lack a lookup entry or an outline."""
    endpoints = trips.selectExpr("stack(2, pulocationid, 1, 0, dolocationid, 0, 1)")
    zone_counts = (
        endpoints.toDF("locationid", "pickups", "dropoffs")
        .filter("locationid IS NOT NULL")
        .groupBy("locationid")
        .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
    )
    lookup_flags = lookup.selectExpr("locationid", "1 AS in_lookup")
    outline_flags = shapes.filter("outline IS NOT NULL").selectExpr(
        "locationid", "1 AS has_outline"
    )
    return (
        zone_counts.join(lookup_flags, "locationid", "left")
        .join(outline_flags.distinct(), "locationid", "left")
        .filter("in_lookup IS NULL OR has_outline IS NULL")
        .fillna(0, ["in_lookup", "has_outline"])
        .select("locationid", "in_lookup", "has_outline", "pickups", "dropoffs")
    )


def audit_duplicate_trips(
    clean_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how much duplicate records inflate demand in each zone.

    ``cells_lifted_to_N`` counts the cells that reach the training or the recommendation threshold
    N only because of duplicates. Duplicates are aggregated map-side, before the first shuffle.
    """
    thresholds = sorted({settings.min_train_trips, settings.min_recommend_trips})
    record_counts = clean_df.groupBy(*TRIP_COLUMNS).count()
    cells = (
        hour_bucket(record_counts)
        .groupBy(*CELL)
        .agg(
            F.sum("count").alias("trips"),
            F.count("*").alias("distinct_trips"),
            F.max("count").alias("max_copies"),
        )
    )
    return cells.groupBy(ZONE).agg(
        F.sum("trips").alias("trips"),
        F.sum("distinct_trips").alias("distinct_trips"),
        F.max("max_copies").alias("max_copies"),
        *(
            F.expr(
                f"count_if(trips >= {n} AND distinct_trips < {n}) AS cells_lifted_to_{n}"
            )
            for n in thresholds
        ),
    )
