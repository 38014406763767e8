"""Clean normalized meter records and derive calendar and price columns.

A trip is *valid* if it passes every rule, and *clean* if its price per mile also lies within the
trim bounds. Nulls fail every rule. Duplicates are kept because nothing identifies them as errors.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farecraft.functions.times import hour_floor, minutes_between, timestamp_ntz_lit
from farecraft.operators.quantiles import exact_quantiles
from farecraft.settings import DEFAULTS, Settings
from farecraft.sources.trips import DROPOFF, PICKUP, TRIP_SCHEMA

PRICE = "fare_per_mile"

CLEAN_TRIP_SCHEMA = (
    f"{TRIP_SCHEMA}, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "trip_duration_min double, pickup_hour timestamp_ntz, hour int, day_of_week int, "
    "is_weekend int, rush_hour int, fare_per_mile double"
)


class PriceBounds(NamedTuple):
    """Inclusive bounds on price per mile. Both are None if there are no valid trips."""

    lo: float | None
    hi: float | None

    def contain_price(self) -> Column:
        """Return whether a trip's price is within the bounds. Always false if they are None."""
        return (
            F.lit(False) if self.lo is None else F.col(PRICE).between(self.lo, self.hi)
        )


def _in_period(start: date, end: date) -> Column:
    pickup = F.col(PICKUP)
    return (pickup >= timestamp_ntz_lit(start)) & (pickup < timestamp_ntz_lit(end))


def _meter_rules(min_minutes: float, max_minutes: float) -> dict[str, Column]:
    return {
        "fare": F.expr("fare_amount > 0"),
        "total": F.expr("total_amount > 0"),
        "distance": F.expr("trip_distance > 0"),
        "duration": minutes_between(PICKUP, DROPOFF).between(min_minutes, max_minutes),
        "zone": F.expr("pulocationid IS NOT NULL"),
    }


def _meets_min_distance(miles: float) -> Column:
    return F.col("trip_distance") >= miles


def first_failed_rule(settings: Settings = DEFAULTS) -> Column:
    """Return the name of the first validation rule that a trip fails, or null for a valid trip."""
    rules = {
        "period": _in_period(settings.period_start, settings.period_end),
        **_meter_rules(settings.min_minutes, settings.max_minutes),
        "min_distance": _meets_min_distance(settings.min_miles),
    }
    return F.coalesce(
        *(F.when(passed, None).otherwise(name) for name, passed in rules.items())
    )


def filter_period(trips: DataFrame, start: date, end: date) -> DataFrame:
    """Keep pickups from ``start`` (inclusive) to ``end`` (exclusive). Drop-offs may be later."""
    return trips.filter(_in_period(start, end))


def filter_valid_trips(
    trips: DataFrame, min_minutes: float, max_minutes: float
) -> DataFrame:
    """Keep trips with a zone, a plausible duration and a positive fare, total and distance."""
    return trips.filter(reduce(and_, _meter_rules(min_minutes, max_minutes).values()))


def filter_min_distance(trips: DataFrame, miles: float) -> DataFrame:
    """Drop trips shorter than ``miles``, where the base fare would dominate the price per mile."""
    return trips.filter(_meets_min_distance(miles))


def trip_duration(trips: DataFrame) -> DataFrame:
    """Add ``trip_duration_min``, the wall-clock minutes between pickup and drop-off."""
    return trips.withColumn("trip_duration_min", minutes_between(PICKUP, DROPOFF))


def hour_bucket(trips: DataFrame) -> DataFrame:
    """Add ``pickup_hour``, which is null for a trip without a pickup time."""
    return trips.withColumn("pickup_hour", hour_floor(PICKUP))


def calendar_parts(rows: DataFrame) -> DataFrame:
    """Add the ``hour`` of day and the ``day_of_week`` (Monday is 0) of ``pickup_hour``."""
    return rows.withColumns(
        {"hour": F.hour("pickup_hour"), "day_of_week": F.weekday("pickup_hour")}
    )


def calendar_flags(
    rows: DataFrame, weekend_days: Sequence[int], rush_hours: Sequence[int]
) -> DataFrame:
    """Add ``is_weekend`` and ``rush_hour`` as 1 or 0. Rush hours apply on weekends too."""
    return rows.withColumns(
        {
            "is_weekend": F.col("day_of_week").isin(list(weekend_days)).cast("int"),
            "rush_hour": F.col("hour").isin(list(rush_hours)).cast("int"),
        }
    )


def unit_price(trips: DataFrame) -> DataFrame:
    """Add ``fare_per_mile``: metered fare (excluding tips and surcharges) divided by distance."""
    return trips.withColumn(PRICE, F.try_divide("fare_amount", "trip_distance"))


def valid_trips(trips: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the trips that pass every rule, with all derived columns. Supports streaming input."""
    return (
        trips.transform(filter_period, settings.period_start, settings.period_end)
        .transform(filter_valid_trips, settings.min_minutes, settings.max_minutes)
        .transform(filter_min_distance, settings.min_miles)
        .selectExpr(
            "*", f"{PICKUP} AS pickup_datetime", f"{DROPOFF} AS dropoff_datetime"
        )
        .transform(trip_duration)
        .transform(hour_bucket)
        .transform(calendar_parts)
        .transform(calendar_flags, settings.weekend_days, settings.rush_hours)
        .transform(unit_price)
    )


def compute_price_bounds(
    valid_df: DataFrame, settings: Settings = DEFAULTS
) -> PriceBounds:
    """Compute the exact trim quantiles of price per mile in one pass over the valid trips."""
    return PriceBounds(
        *exact_quantiles(valid_df, PRICE, [settings.trim_lo, settings.trim_hi])
    )


def trim_percentiles(valid_df: DataFrame, bounds: PriceBounds) -> DataFrame:
    """Drop, rather than clamp, the trips priced outside the bounds."""
    return valid_df.filter(bounds.contain_price())


def clean_trips(trips: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the valid trips, trimmed at their own price quantiles, without shuffling trip rows."""
    valid_df = valid_trips(trips, settings)
    return trim_percentiles(valid_df, compute_price_bounds(valid_df, settings))
