"""Test zone-hour panel aggregates and histograms on small inputs."""

import pytest

from farecraft.operators import medians, profiling
from farecraft.operators.cleaning import valid_trips
from farecraft.operators.panel import zone_hour_panel
from farecraft.runtime import create_small_dataframe
from tests.made_up import trip, create_trips_df
from tests.scans import with_scan_counter


def collect_panel_cells(spark, trips):
    return (
        zone_hour_panel(valid_trips(create_trips_df(spark, trips)))
        .sort("pulocationid")
        .collect()
    )


def test_price_is_a_mean_of_ratios(spark):
    (cell,) = collect_panel_cells(
        spark, [trip(trip_distance=1.0), trip(trip_distance=4.0)]
    )
    assert (cell.avg_fare_per_mile, cell.median_fare_per_mile) == (6.25, 6.25)


@pytest.mark.parametrize("gathered", [medians.MAX_GATHERED, 2])
def test_trips_are_scanned_once_even_with_skewed_cells(spark, monkeypatch, gathered):
    monkeypatch.setattr(medians, "MAX_GATHERED", gathered)
    rows = [trip(fare_amount=fare) for fare in (2.0, 2.0, 2.0, 4.0, 6.0, 8.0)]
    trips, get_scan_count = with_scan_counter(
        create_trips_df(spark, [*rows, trip(pulocationid=2)])
    )
    cells = zone_hour_panel(valid_trips(trips)).collect()
    assert sorted(cell.median_fare_per_mile for cell in cells) == [1.5, 5]
    assert get_scan_count() == 1


def test_payment_share_denominator_includes_other_and_null_types(spark):
    (cell,) = collect_panel_cells(
        spark, [trip(payment_type=code) for code in (1, 2, 3, None)]
    )
    assert (cell.share_cash, cell.share_card) == (0.25, 0.25)


def test_flags_cells_below_ten_trips_as_low_volume(spark):
    cells = collect_panel_cells(
        spark, [trip(pulocationid=1)] * 9 + [trip(pulocationid=2)] * 10
    )
    assert [cell.low_trips_flag for cell in cells] == [1, 0]


@pytest.mark.parametrize(
    ("values", "bins"),
    [
        ([0, 1, 4, None], [(0, 0, 1, 1), (1, 1, 2, 1), (2, 2, 3, 0), (3, 3, 4, 1)]),
        (
            [3, 3],
            [(0, 2.5, 2.75, 0), (1, 2.75, 3, 0), (2, 3, 3.25, 2), (3, 3.25, 3.5, 0)],
        ),
    ],
)
def test_histogram_keeps_empty_bins_and_includes_upper_bound(spark, values, bins):
    df = create_small_dataframe(spark, [[value] for value in values], "x int")
    assert sorted(profiling.histogram(df, "x", 4).collect()) == bins
