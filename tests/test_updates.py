"""Tests that merges and incremental loads are idempotent and safe to retry after interruption."""

import pyarrow.parquet as pq
import pytest

from farecraft import Settings
from farecraft.keys import CELL
from farecraft.operators import cleaning, deliveries, lookup, medians
from farecraft.operators.panel import zone_hour_panel
from farecraft.plans import late_trips
from farecraft.plans.monthly_load import MonthlyLoader
from farecraft.plans.scenario_store import ScenarioStore
from farecraft.queries import inputs, updates
from farecraft.queries.studies_sql import CURRENT_SCENARIOS
from farecraft.queries.updates_sql import (
    MERGED_TRIPS,
    NEW_LATE_TRIPS,
    UPSERT_PANEL_LATE_TRIPS,
)
from farecraft.sources import tables
from farecraft.sources.tables import KeyedTable
from farecraft.sources.trips import (
    PICKUP,
    REQUIRED_COLUMNS,
    normalize_types,
    union_trips,
)
from tests.compare import assert_same_rows, to_pandas, run_sql
from tests.made_up import trip, create_trips_df
from tests.scans import with_scan_counter, unreadable
from tests.stopping import stopped_at


@pytest.fixture
def data_dir(data_dirs):
    return data_dirs["awkward"]


@pytest.fixture
def delivery(spark, data_dir):
    return inputs.trips(spark, data_dir, "late_trips")


def test_merge_delivery_is_idempotent(spark, data_dir, delivery, tmp_path):
    table = late_trips.open_trip_table(spark, str(tmp_path))
    table.append(inputs.trips(spark, data_dir))
    with stopped_at(tables, "write_record"):
        late_trips.merge_delivery(table, delivery)
    assert to_pandas(late_trips.merge_delivery(table, delivery)).inserted.sum() > 0
    assert to_pandas(late_trips.merge_delivery(table, delivery)).inserted.sum() == 0
    assert_same_rows(table.read(), run_sql(MERGED_TRIPS, data_dir))


def test_new_trips_handles_delivery_above_broadcast_limit(
    spark, data_dir, delivery, monkeypatch
):
    monkeypatch.setattr(deliveries, "MAX_BROADCAST_ROWS", 2)
    monkeypatch.setattr(deliveries, "COPIES_PER_SALT", 1)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 2)
    actual = deliveries.new_trips(delivery, inputs.trips(spark, data_dir))
    assert_same_rows(actual, run_sql(NEW_LATE_TRIPS, data_dir))


def test_delivery_deduplication_reads_only_affected_partitions(spark, tmp_path):
    null_pickup_trip = trip(**{PICKUP: None})
    pickups = ["2023-01-05 10:00", "2023-01-06 10:00"]
    table = late_trips.open_trip_table(spark, str(tmp_path))
    table.append(create_trips_df(spark, [null_pickup_trip, *map(trip, pickups)]))
    new_rows = [trip("2023-01-05 11:00"), null_pickup_trip | {"fare_amount": 1.0}]
    late_df = create_trips_df(spark, [null_pickup_trip, trip(pickups[0]), *new_rows])
    with unreadable(tmp_path.glob("*/day=2023-01-06/*.parquet")):
        actual = deliveries.new_trips(
            late_df, late_trips.read_affected_partitions(table, late_df)
        )
        assert_same_rows(actual, create_trips_df(spark, new_rows))


@pytest.mark.parametrize(
    ("update", "times"),
    [(updates.upsert_panel_late_trips, 2), (updates.policy_change_after_late_trips, 4)],
)
def test_raw_trips_scan_count(spark, data_dir, delivery, monkeypatch, update, times):
    raw_df, scan_count = with_scan_counter(inputs.trips(spark, data_dir))
    dfs_by_name = {"raw_trips": raw_df, "late_trips": delivery}
    monkeypatch.setattr(
        inputs, "trips", lambda spark, data_dir, name: dfs_by_name[name]
    )
    assert update(spark, data_dir).collect()
    assert scan_count() == times


def test_price_sums_are_scanned_once_for_bounds_and_once_for_upsert(
    spark, data_dir, monkeypatch
):
    original_stored = updates.stored
    scan_counters = []

    def store_with_scan_counter(df):
        price_sums_df, scan_count = with_scan_counter(original_stored(df))
        scan_counters.append(scan_count)
        return price_sums_df

    monkeypatch.setattr(updates, "stored", store_with_scan_counter)
    actual = updates.upsert_panel_late_trips(spark, data_dir)
    assert_same_rows(actual, run_sql(UPSERT_PANEL_LATE_TRIPS, data_dir))
    # The other two scans compute the initial panel's totals and medians.
    assert [scan_count() for scan_count in scan_counters] == [4]


@pytest.mark.parametrize("crowded", [False, True])
def test_panel_upsert_handles_nulls_and_duplicates(
    spark, tmp_path, monkeypatch, crowded
):
    null_rows = [
        trip(**{column: None}) for column in (*REQUIRED_COLUMNS, "payment_type")
    ]
    valid_rows = [
        trip(fare_amount=float(fare), pulocationid=fare % 2) for fare in range(5, 35)
    ]
    new_rows = [
        trip(fare_amount=fare, payment_type=2)
        for fare in (5.5, 11.5, 11.5, 33.5, 900.0)
    ]
    new_rows += [
        trip(seconds=601, fare_amount=7.0),
        trip(pulocationid=9, payment_type=None),
    ]
    rows_by_table = {
        "raw_trips": null_rows + valid_rows + valid_rows[3:9],
        "late_trips": null_rows + valid_rows[:4] * 2 + new_rows,
    }
    for name, rows in rows_by_table.items():
        pq.write_table(
            create_trips_df(spark, rows).toArrow(), tmp_path / f"{name}.parquet"
        )
    if crowded:
        monkeypatch.setattr(medians, "MAX_GATHERED", 18)
        monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 1)

    actual = to_pandas(updates.upsert_panel_late_trips(spark, str(tmp_path)))
    assert sorted(actual.change) == ["inserted", "unchanged", "updated"]
    assert_same_rows(actual, run_sql(UPSERT_PANEL_LATE_TRIPS, str(tmp_path)))


def test_panel_upsert_can_be_retried_after_interruption(
    spark, data_dir, delivery, tmp_path
):
    analysis = inputs.build_trip_analysis(spark, data_dir)
    panel = late_trips.open_panel_table(spark, str(tmp_path))
    panel.replace(zone_hour_panel(analysis.clean))
    with stopped_at(KeyedTable, "_publish"):
        late_trips.upsert_panel(panel, analysis.trips, delivery, analysis.bounds)
    actual = late_trips.upsert_panel(panel, analysis.trips, delivery, analysis.bounds)
    assert_same_rows(actual, run_sql(UPSERT_PANEL_LATE_TRIPS, data_dir))


def test_panel_upsert_rewrites_only_affected_month_partition(spark, tmp_path):
    pickups = [
        "2023-01-05 10:00",
        "2023-03-12 02:00",
        "2023-03-12 02:59:59.9",
        "2023-03-12 03:00",
    ]
    existing_df = create_trips_df(spark, [trip(pickup) for pickup in pickups])
    panel = late_trips.open_panel_table(spark, str(tmp_path))
    panel.replace(zone_hour_panel(cleaning.valid_trips(existing_df)))
    january_files = set(tmp_path.glob("rows/part=2023-01/*/*"))

    late_df = create_trips_df(spark, [trip(pickups[0]), trip("2023-03-12 02:30")])
    cells_df = late_trips.upsert_panel(
        panel, existing_df, late_df, cleaning.PriceBounds(1.0, 9.0)
    )
    actual = cells_df.sort("pickup_hour").select("trips", "change").collect()
    assert actual == [(1, "unchanged"), (3, "updated"), (1, "unchanged")]
    assert (
        january_files and set(tmp_path.glob("rows/part=2023-01/*/*")) == january_files
    )


def test_older_revisions_never_replace_newer_ones(spark, data_dir, tmp_path):
    revisions_df = inputs.table(spark, data_dir, "elasticity_scenarios")
    newer_df = revisions_df.where("date(revised_at) >= '2023-04-02'")
    ScenarioStore(spark, str(tmp_path), Settings(study_buckets=3)).merge(newer_df)
    # The table keeps its three buckets when reopened with different settings.
    store = ScenarioStore(spark, str(tmp_path))
    older_df = revisions_df.where("(date(revised_at) >= '2023-04-03') IS NOT TRUE")
    with stopped_at(KeyedTable, "upsert"):
        store.merge(older_df)
    assert_same_rows(store.merge(older_df), run_sql(CURRENT_SCENARIOS, data_dir))
    fault_counts_df = store.quarantine.read().groupBy("fault").count()
    assert dict(fault_counts_df.collect()) == {"elasticities": 5, "segment": 5}


def test_monthly_loads_match_full_rebuild_when_price_bounds_shift(spark, tmp_path):
    def create_trips_with_prices(pickup, prices):
        rows = [
            trip(pickup, fare_amount=2 * p, pulocationid=int(p) % 50) for p in prices
        ]
        return create_trips_df(spark, rows)

    # February shifts the price bounds to exclude most January trips; March includes them again.
    batches = {
        "january": normalize_types(
            create_trips_with_prices("2023-01-05", range(1, 21)).drop("payment_type")
        ),
        "february": create_trips_with_prices(
            "2023-02-05", [100 + i / 100 for i in range(1500)]
        ),
        "nothing valid": create_trips_with_prices("2009-01-01", [5]),
        "march": create_trips_with_prices(
            "2023-01-05", [0.5] * 40 + [7.5] * 3 + [900] * 40
        ),
    }
    loader, loaded_batches, previous_counts = (
        MonthlyLoader(spark, str(tmp_path)),
        [],
        {},
    )
    for name, batch_df in batches.items():
        if name == "february":
            with stopped_at(KeyedTable, "upsert", after=True):
                loader.load(name, batch_df)
            with pytest.raises(RuntimeError, match="february"):
                loader.load("march", batches["march"])
        loader.load(name, batch_df)
        loader.load(name, batch_df)

        loaded_batches.append(batch_df)
        expected_trips = cleaning.clean_trips(union_trips(loaded_batches))
        expected_panel = to_pandas(zone_hour_panel(expected_trips))
        assert_same_rows(loader.cleaned_trips(), expected_trips)
        assert_same_rows(loader.panel(), expected_panel)

        counts = expected_panel.set_index(CELL).trips.to_dict()
        last_load = loader.history().collect()[-1]
        assert (last_load.file_month, last_load.cells) == (name, len(counts))
        assert last_load.cells_added == len(counts.keys() - previous_counts.keys())
        assert last_load.cells_removed == len(previous_counts.keys() - counts.keys())
        assert last_load.cells_recounted == sum(
            previous_counts.get(k, n) != n for k, n in counts.items()
        )
        previous_counts = counts
    assert loader.history().where("cells_removed > 0").count() == 1


def test_monthly_loads_do_not_rescan_unaffected_partitions(spark, tmp_path):
    # The minimum and maximum prices are frequent enough that the bounds never change.
    fares = [2.0] * 5 + [4.0, 6.0, 6.0, 8.0] + [20.0] * 5
    days = [f"2023-01-{day:02d}" for day in (*range(1, 12), 3)]
    batches = [
        create_trips_df(spark, [trip(day, fare_amount=fare) for fare in fares])
        for day in days
    ]
    loader = MonthlyLoader(spark, str(tmp_path))
    loader.load("0", batches[0])
    for index, day in list(enumerate(days))[1:]:
        trip_files = tmp_path.glob("cleaned_trips/part=[0-9]*/*.parquet")
        sum_files = tmp_path.glob("price_sums/*/*/*.parquet")
        with unreadable(
            [*trip_files, *(file for file in sum_files if day not in file.parent.name)]
        ):
            loader.load(str(index), batches[index])
    assert_same_rows(
        loader.panel(), zone_hour_panel(cleaning.clean_trips(union_trips(batches)))
    )


def test_monthly_load_scans_input_twice_and_never_reads_panel(spark, tmp_path):
    batches = [
        create_trips_df(
            spark, [trip(day, fare_amount=float(fare)) for fare in range(1, 100)]
        )
        for day in ("2023-01-05", "2023-02-05")
    ]
    loader = MonthlyLoader(spark, str(tmp_path))
    loader.load("january", batches[0])
    february_df, scan_count = with_scan_counter(batches[1])
    with unreadable(tmp_path.glob("panel/**/*.parquet")):
        loader.load("february", february_df)
    assert scan_count() == 2
    assert not list(tmp_path.glob("panel/**/deleted=true"))
    assert_same_rows(
        loader.panel(), zone_hour_panel(cleaning.clean_trips(union_trips(batches)))
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_monthly_loads_handle_empty_input_nulls_and_duplicates(
    spark, tmp_path, monkeypatch, crowded
):
    null_rows = [
        trip(**{column: None}) for column in (*REQUIRED_COLUMNS, "payment_type")
    ]
    valid_rows = [
        trip(fare_amount=float(fare), pulocationid=fare % 2) for fare in range(10, 40)
    ]
    # Zone 5's only trip passes cleaning until the last batch's higher fares raise the bounds.
    batch_rows = [
        [],
        [*null_rows, *valid_rows, trip(fare_amount=14.0, pulocationid=5)],
        valid_rows[15:] * 2,
    ]
    batches = [create_trips_df(spark, rows) for rows in batch_rows]
    settings = Settings(trim_lo=0.1, trim_hi=0.9)
    expected_trips = cleaning.clean_trips(union_trips(batches), settings)
    expected_panel = to_pandas(zone_hour_panel(expected_trips))
    if crowded:
        monkeypatch.setattr(medians, "MAX_GATHERED", 5)
        monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 1)

    loader = MonthlyLoader(spark, str(tmp_path), settings)
    batches_by_name = dict(zip("abc", batches))
    with stopped_at(tables, "publish_parts", call=4):
        loader.load_all(batches_by_name)
    changes_df = loader.load_all(batches_by_name).select(
        "cells_added", "cells_removed", "cells_recounted"
    )
    assert changes_df.collect() == [(0, 0, 0), (3, 0, 0), (0, 1, 2)]
    assert_same_rows(loader.cleaned_trips(), expected_trips)
    assert_same_rows(loader.panel(), expected_panel)
