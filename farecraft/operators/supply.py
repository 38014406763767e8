"""Supply metrics for the panel: drop-offs, busy cabs, and the time from drop-off to pickup.

The latest drop-off before a pickup and the number of active trips are both running aggregates over
a zone's events. To avoid processing a whole zone in one task, events are partitioned into short
time slices, counted per timestamp and windowed within each slice. The zone-level window then sees
only one summary row per slice. More trips increase the number of tasks rather than their size.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farecraft.functions.times import to_epoch_micros, from_epoch_micros

SLICE_SECONDS = 300
TRIPS_PER_TASK = 500_000

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_MINUTE = 60 * _MICROS_PER_SECOND
_MICROS_PER_HOUR = 60 * _MICROS_PER_MINUTE


def _count_events_by_timestamp(
    clean_df: DataFrame, slice_micros: int, num_partitions: int
) -> DataFrame:
    """Count pickups, drop-offs and the net ``change`` in busy cabs per zone and timestamp ``at``.

    Events are counted after repartitioning by zone and slice ``start``. Few events in an input
    split share a timestamp, so map-side aggregation would hold nearly all of them in a hash table.
    """
    trip_intervals = clean_df.select(
        "pulocationid",
        "dolocationid",
        to_epoch_micros("pickup_datetime").alias("begins"),
        to_epoch_micros("dropoff_datetime").alias("ends"),
    )
    events = trip_intervals.selectExpr("""stack(3, pulocationid, begins, 1,
                    pulocationid, ends, -1,
                    dolocationid, ends, 0) AS (locationid, at, change)""")
    slice_start = F.expr(f"at - pmod(at, {slice_micros})")
    agg_exprs = [
        "count_if(change = 1) AS pickups",
        "count_if(change = 0) AS dropoffs",
        "sum(change) AS change",
    ]
    return (
        events.filter("locationid IS NOT NULL")
        .repartition(num_partitions, "locationid", slice_start)
        .withColumn("start", slice_start)
        .groupBy("locationid", "start", "at")
        .agg(*map(F.expr, agg_exprs))
    )


def _aggregate_time_slices(event_counts: DataFrame) -> DataFrame:
    """Aggregate events per zone and time slice, independently of earlier slices.

    ``early_pickups`` precede the slice's first drop-off. Their gaps are measured from the slice
    ``start`` and adjusted later.
    """
    window = Window.partitionBy("locationid", "start").orderBy("at")
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_cols = {
        "rise": F.sum("change").over(window),
        "freed": F.expr("max(if(dropoffs > 0, at, NULL))").over(window),
    }
    agg_exprs = [
        "sum(pickups) AS pickups",
        "sum(dropoffs) AS dropoffs",
        "sum(change) AS change",
        "max(rise) AS rise",
        "min(at) AS first_event",
        "max(freed) AS freed",
        "sum(if(freed IS NULL, 0, pickups * double(at - freed))) AS gaps",
        "sum(if(freed IS NULL, pickups, 0)) AS early_pickups",
        "sum(if(freed IS NULL, pickups * double(at - start), 0)) AS early_gaps",
    ]
    return (
        event_counts.withColumns(running_cols)
        .groupBy("locationid", "start")
        .agg(*map(F.expr, agg_exprs))
    )


def zone_supply_panel(
    clean_df: DataFrame,
    slice_seconds: int = SLICE_SECONDS,
    trips_per_task: int = TRIPS_PER_TASK,
) -> DataFrame:
    """Compute supply metrics for each zone and clock hour with a pickup or drop-off.

    ``avg_gap_min`` is the mean time from the zone's latest drop-off to each pickup, or null if
    there is no prior drop-off. ``peak_busy_cabs`` is the maximum number of concurrent trips from
    the zone, treating drop-off times as exclusive. ``slice_seconds`` limits skew from busy zones.
    Triggers an eager count to allocate one partition per ``trips_per_task`` trips. Neither setting
    affects the result.
    """
    if slice_seconds < 1 or 3600 % slice_seconds:
        raise ValueError("slice_seconds must divide an hour")
    if trips_per_task < 1:
        raise ValueError("trips_per_task must be positive")
    default_parallelism = clean_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        default_parallelism, math.ceil(clean_df.count() / trips_per_task)
    )
    preceding_window = Window.partitionBy("locationid").orderBy("start")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover_cols = {
        "busy": F.coalesce(F.sum("change").over(preceding_window), F.lit(0)),
        "idle": F.col("start") - F.max("freed").over(preceding_window),
        "hour": F.expr(f"start - pmod(start, {_MICROS_PER_HOUR})"),
    }
    agg_exprs = [
        "sum(pickups) AS pickups",
        "sum(dropoffs) AS dropoffs",
        "sum(gaps + coalesce(early_gaps + early_pickups * double(idle), 0)) AS gaps",
        "sum(pickups - if(idle IS NULL, early_pickups, 0)) AS with_gap",
        # Trips carried over into an hour count only if they end after the hour starts.
        "max(greatest(busy + rise, if(first_event > hour, busy, 0))) AS peak_busy_cabs",
    ]
    return (
        _aggregate_time_slices(
            _count_events_by_timestamp(
                clean_df, slice_seconds * _MICROS_PER_SECOND, num_partitions
            )
        )
        .repartition(num_partitions, "locationid")
        .withColumns(carryover_cols)
        .groupBy("locationid", "hour")
        .agg(*map(F.expr, agg_exprs))
        .filter("pickups + dropoffs > 0")
        .select(
            from_epoch_micros("hour").alias("clock_hour"),
            "locationid",
            "pickups",
            "dropoffs",
            F.expr("dropoffs - pickups AS net_inflow"),
            F.expr(f"try_divide(gaps, with_gap) / {_MICROS_PER_MINUTE} AS avg_gap_min"),
            "peak_busy_cabs",
        )
    )
