"""Test boundary values and edge cases of the trip cleaning rules."""

import math
from datetime import date, datetime

import pytest

from farecraft import Settings
from farecraft.operators import cleaning, quality
from farecraft.sources.trips import DROPOFF, PICKUP, normalize_types
from tests.made_up import trip, create_trips_df

REJECTION_REASON_CASES = [
    (trip("2023-01-01 00:00"), None),
    (trip("2023-03-31 23:59:59.999999"), None),
    (trip("2023-04-01 00:00"), "period"),
    (trip(**{PICKUP: None}), "period"),
    (trip("2022-12-31 23:59", fare_amount=-1.0), "period"),
    (trip(fare_amount=0.0), "fare"),
    (trip(fare_amount=math.nan), "fare"),
    (trip(fare_amount=math.inf), "fare"),
    (trip(total_amount=None), "total"),
    (trip(trip_distance=0.0), "distance"),
    (trip(seconds=59.999999), "duration"),
    (trip("2023-01-10 12:00:00.9", seconds=59.5), "duration"),
    (trip(seconds=60), None),
    (trip(seconds=10_800), None),
    (trip(seconds=10_800.000001), "duration"),
    (trip(**{DROPOFF: None}), "duration"),
    (trip(**{DROPOFF: datetime(9999, 12, 31)}), "duration"),
    (trip(pulocationid=None), "zone"),
    (trip(trip_distance=0.49), "min_distance"),
    (trip(trip_distance=0.5), None),
]


def test_rejection_reason_is_first_failed_rule(spark):
    indexed_rows = [
        row | {"dolocationid": i} for i, (row, _) in enumerate(REJECTION_REASON_CASES)
    ]
    trips = normalize_types(create_trips_df(spark, indexed_rows))
    expected = dict(enumerate(reason for _, reason in REJECTION_REASON_CASES))
    assert (
        dict(trips.select("dolocationid", cleaning.first_failed_rule()).collect())
        == expected
    )
    valid_ids = {row.dolocationid for row in cleaning.valid_trips(trips).collect()}
    assert valid_ids == {i for i, reason in expected.items() if reason is None}


def test_daylight_saving_does_not_affect_wall_clock_times(spark):
    trips = create_trips_df(
        spark, [trip("2023-03-12 01:50", 80 * 60), trip("2023-03-12 02:30", 90)]
    )
    across_gap, inside_gap = cleaning.valid_trips(trips).collect()
    assert (across_gap.trip_duration_min, inside_gap.trip_duration_min) == (80, 1.5)
    assert (inside_gap.pickup_hour, inside_gap.hour) == (datetime(2023, 3, 12, 2), 2)
    too_long_df = create_trips_df(spark, [trip("2023-03-12 01:50", 200 * 60)])
    assert cleaning.valid_trips(too_long_df).isEmpty()


def test_duration_includes_fractional_seconds(spark):
    starts = ["2023-01-10 12:00", "2023-01-10 12:00:00.25", "1969-12-31 23:59:59.5"]
    cases = [
        (start, seconds) for start in starts for seconds in (90, 90.75, 0.000001, -30)
    ]
    durations = cleaning.trip_duration(
        create_trips_df(spark, [trip(*case) for case in cases])
    )
    assert [row.trip_duration_min for row in durations.collect()] == [
        s / 60 for _, s in cases
    ]


def test_rush_hours_apply_on_weekends(spark):
    sunday = cleaning.valid_trips(
        create_trips_df(spark, [trip("2023-01-01 08:00")])
    ).first()
    assert (sunday.day_of_week, sunday.is_weekend, sunday.rush_hour) == (6, 1, 1)


def test_period_and_thresholds_are_configurable(spark):
    trips = create_trips_df(
        spark, [trip(), trip("2024-06-01 12:00", seconds=20, trip_distance=0.1)]
    )
    settings = Settings(
        date(2024, 6, 1),
        date(2024, 7, 1),
        min_minutes=0.25,
        min_miles=0.1,
        rush_hours=(12,),
    )
    (clean_trip,) = cleaning.clean_trips(trips, settings).collect()
    assert (clean_trip.fare_per_mile, clean_trip.rush_hour) == (100, 1)


@pytest.mark.parametrize(
    ("prices", "bounds", "kept"),
    [
        (range(1, 102), (2, 100), 99),
        (range(1, 5), (1.03, 3.97), 2),
        ([7] * 5, (7, 7), 5),
    ],
)
def test_trim_drops_prices_outside_inclusive_bounds(spark, prices, bounds, kept):
    trips = create_trips_df(spark, [trip(fare_amount=2.0 * price) for price in prices])
    assert cleaning.compute_price_bounds(cleaning.valid_trips(trips)) == pytest.approx(
        bounds
    )
    assert quality.compute_bounds_from_profile(
        quality.build_trip_profile(trips)
    ) == pytest.approx(bounds)
    assert cleaning.clean_trips(trips).count() == kept


def test_calendar_columns_preserve_rows_with_null_pickup(spark):
    trips = create_trips_df(
        spark, [trip("2023-01-07 08:30"), trip(**{PICKUP: None})]
    ).select(PICKUP)
    calendar_df = cleaning.calendar_parts(cleaning.hour_bucket(trips))
    actual = (
        cleaning.calendar_flags(calendar_df, [5], [8])
        .sort(PICKUP)
        .drop(PICKUP)
        .collect()
    )
    assert actual == [(None,) * 5, (datetime(2023, 1, 7, 8), 8, 5, 1, 1)]
