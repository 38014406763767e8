"""Detect demand surges from the panel alone, as a proxy for events and weather.

These window functions are unaffected by trip skew, since a zone has at most one cell per hour.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farecraft.functions.times import timestamp_ntz_lit
from farecraft.keys import CELL, LEVEL, ZONE
from farecraft.runtime import materialize
from farecraft.settings import DEFAULTS, Settings


def _count_weekday_occurrences(settings: Settings) -> Column:
    """Return the number of dates in the period that fall on the row's weekday."""
    num_days = (settings.period_end - settings.period_start).days
    start = settings.period_start
    counts = [
        len(range((weekday - start.weekday()) % 7, num_days, 7)) for weekday in range(7)
    ]
    return F.get(F.lit(counts), "day_of_week")


def usual_trips(panel: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the period's cells with their ``trips`` and ``usual_trips`` baseline.

    The baseline is the median trip count for the same zone, hour and weekday. A date without a
    cell counts as 0.
    """
    hour = F.col("pickup_hour")
    num_dates = _count_weekday_occurrences(settings)
    in_period = (hour >= timestamp_ntz_lit(settings.period_start)) & (
        hour < timestamp_ntz_lit(settings.period_end)
    )
    trip_counts = F.collect_list("trips").over(
        Window.partitionBy(*LEVEL, "day_of_week")
    )
    median_high, median_low = (
        F.coalesce(F.get("descending", F.shiftright(position, 1)), F.lit(0))
        for position in (num_dates - 1, num_dates)
    )
    return (
        panel.filter(in_period)
        .withColumn("descending", F.sort_array(trip_counts, asc=False))
        .select(*CELL, "trips", ((median_high + median_low) / 2).alias("usual_trips"))
    )


def surge_events(panel: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per run of consecutive surge hours in a zone.

    A surge cell has at least ``surge_min_trips`` trips and at least ``surge_ratio`` times its
    baseline. ``peak_hour`` is the earliest hour with the most trips above baseline.
    ``zones_at_peak`` counts the zones surging in that hour: a low count suggests a local event,
    and a high count suggests weather.
    """
    threshold = F.greatest(
        F.col("usual_trips") * settings.surge_ratio, F.lit(settings.surge_min_trips)
    )
    surge_cells = materialize(
        usual_trips(panel, settings).filter(F.col("trips") >= threshold)
    )
    zone_counts = surge_cells.groupBy(F.col("pickup_hour").alias("peak_hour")).agg(
        F.count("*").alias("zones_at_peak")
    )
    # Gaps and islands: subtracting the row number gives consecutive hours the same grouping key.
    row_num = F.row_number().over(Window.partitionBy(ZONE).orderBy("pickup_hour"))
    events = (
        surge_cells.withColumn("place", row_num)
        .groupBy(ZONE, F.expr("timestampadd(HOUR, -place, pickup_hour) AS run"))
        .agg(
            F.min("pickup_hour").alias("first_hour"),
            F.max("pickup_hour").alias("last_hour"),
            F.count("*").alias("cells"),
            F.sum("trips").alias("trips"),
            F.sum("usual_trips").alias("usual_trips"),
            F.expr(
                "min_by(pickup_hour, struct(usual_trips - trips, pickup_hour)) AS peak_hour"
            ),
        )
        .drop("run")
    )
    return events.join(zone_counts, "peak_hour").select(
        *events.columns, "zones_at_peak"
    )
