"""Synthetic test data: individual trips and complete data directories of edge-case tables."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from farecraft.runtime import create_small_dataframe
from farecraft.settings import SEGMENTS
from farecraft.sources.trips import DROPOFF, PICKUP, TRIP_COLUMNS, TRIP_SCHEMA

TABLES = (
    "raw_trips",
    "late_trips",
    "legacy_trips",
    "zone_lookup",
    "zone_shapes",
    "pricing_studies",
    "elasticity_scenarios",
)
EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.5)
ZONES = (-4, 0, 7, 77, 300, 2**40)


def trip(
    pickup: str | datetime = "2023-01-10 12:00", seconds: float = 600, **changes
) -> dict:
    """Build a valid two-mile trip at $5 per mile, with fields overridden by ``changes``."""
    start = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    defaults = {
        PICKUP: start,
        DROPOFF: start + timedelta(seconds=seconds),
        "pulocationid": 1,
        "trip_distance": 2.0,
        "fare_amount": 10.0,
        "total_amount": 12.0,
        "payment_type": 1,
    }
    return dict.fromkeys(TRIP_COLUMNS) | defaults | changes


def create_trips_df(spark: SparkSession, trips: list[dict]) -> DataFrame:
    """Create a DataFrame from trip records using ``TRIP_SCHEMA``."""
    rows = [[row[name] for name in TRIP_COLUMNS] for row in trips]
    return create_small_dataframe(spark, rows, TRIP_SCHEMA)


def generate_random_trips(rng: np.random.Generator, count: int) -> list[dict]:
    """Generate trips across a few zones and hours, some with null or edge-case values.

    The data is skewed: about a third of the trips fall in a single zone-hour cell.
    """
    # Day 70 is the daylight saving transition, which skips the hour starting at 02:00.
    day_offsets = (0, 1, 2, 8, 9, 12, 33, 36, 37, 50, 51, 57, 59, 63, 70, 79, 89)
    trips = []
    for _ in range(count):
        is_hot_key = rng.random() < 1 / 3
        day, hour = (
            (63, 8)
            if is_hot_key
            else (rng.choice(day_offsets), rng.choice([2, 8, 8, 12, 12]))
        )
        start = datetime(2023, 1, 1) + timedelta(int(day), 3600 * (hour + rng.random()))
        miles = round(rng.uniform(0.4, 6), 1)
        row = trip(
            start,
            seconds=miles * rng.uniform(120, 420),
            pulocationid=77 if is_hot_key else int(rng.choice(ZONES)),
            dolocationid=int(rng.choice([7, 8, 9])),
            trip_distance=miles,
            fare_amount=round(3 + miles * rng.uniform(2, 4)),
            payment_type=[None, 0, 1, 1, 2][rng.integers(5)],
            tip_amount=round(rng.uniform(0, 5), 1),
        )
        if rng.random() < 0.06:
            column = rng.choice(
                ["trip_distance", "fare_amount", "total_amount", "tip_amount"]
            )
            row[str(column)] = EDGE_CASE_NUMBERS[rng.integers(len(EDGE_CASE_NUMBERS))]
        if rng.random() < 0.03:
            row[str(rng.choice(TRIP_COLUMNS[:4]))] = None
        trips.append(row)
    return trips


def _generate_raw_trips(rng: np.random.Generator) -> list[dict]:
    trips = generate_random_trips(rng, 7500)
    trips += trips[:200] + trips[:1] * 40
    trips += [trip(seconds=seconds) for seconds in (-5, 0, 59.9, 60, 10_800, 10_800.1)]
    trips += [
        trip(pickup)
        for pickup in ("2009-05-01", "2023-01-01", "2023-04-01", "2041-01-01")
    ]
    # Add a holdout-only zone, a training zone at an unseen hour, and cells with outlier speeds.
    trips += [trip("2023-03-20 08:10", pulocationid=5)] * 25
    trips += [trip("2023-03-20 23:10", pulocationid=7)] * 25
    trips += [trip("2023-03-22 08:10", 120, pulocationid=7)] * 25
    trips += [trip("2023-01-20 08:10", 7200, pulocationid=7)] * 25
    for row in (trips := [dict(row) for row in trips]):
        month = (row[PICKUP] or datetime(2023, 2, 1)).month
        row["file_month"] = f"2023-{min(month + (rng.random() < 0.1), 3):02d}"
    return trips


def _generate_legacy_trips(rng: np.random.Generator) -> list[dict]:
    # Synthetic timestamps that are deliberately malformed.
    malformed_times = [
        "",
        "n/a",
        "2023-02-30 10:00:00",
        "2023-01-05 25:00:00",
        "2023-1-5 10:00:00",
    ]
    malformed_times += [
        "2023-01-05T10:00:00",
        "2023-01-05 10:00",
        "2023-01-05 10:00:00\n",
    ]
    trips = generate_random_trips(rng, 300)
    for row in trips:
        row |= {
            col: row[col] and f" {row[col]:%Y-%m-%d %H:%M:%S}"
            for col in (PICKUP, DROPOFF)
        }
    return trips + [trips[0] | {PICKUP: timestamp} for timestamp in malformed_times]


def _generate_studies() -> list[dict]:
    overrides = [
        {},
        {"factor_lo": 0.5, "factor_hi": 0.9, "factor_points": 2},
        {"factor_points": 1001, "core_max_rank": 1, "mid_max_rank": 4, "min_trips": 3},
        {"factor_points": 8, "core_max_rank": 0, "mid_max_rank": 0},
        {"core_max_rank": 0, "mid_max_rank": 2**31 - 1, "min_trips": -1},
        {"core_max_rank": 3, "mid_max_rank": 3, "min_trips": 2**31 - 1},
        {"factor_lo": 1.1, "factor_hi": 1e9, "core_max_rank": 2, "mid_max_rank": 5},
        {"factor_lo": math.nan},
        {"factor_hi": math.inf},
        {"factor_lo": 0.0},
        {"factor_points": 1002},
        {"core_max_rank": -1},
        {"core_max_rank": 9, "mid_max_rank": 8},
    ]
    studies = [{"study_id": i - 2, **override} for i, override in enumerate(overrides)]
    return [*studies, {"study_id": 2**50}]


def _generate_revisions(rng: np.random.Generator) -> list[dict]:
    valid_eps = [
        [-1.0],
        [-0.99999],
        [-1.00001],
        [-0.4, -0.4, 0.15],
        [-1.3, -2.0],
        [-0.7, -1.25],
    ]
    invalid_eps = [None, [], [None], [-1.0, math.nan], [math.inf]]
    timestamps = [
        None,
        datetime(2023, 3, 12, 2, 30),
        datetime(2023, 4, 2),
        datetime(2023, 4, 3),
    ]
    keys = [
        (study_id, *segment)
        for study_id in [*range(-2, 11), 99]
        for segment in SEGMENTS
    ]
    rows = [
        (*key, valid_eps[rng.integers(len(valid_eps))])
        for key in keys + [keys[0]] * 60 + keys[::3]
    ]
    rows += [(*keys[i], eps) for i, eps in enumerate(invalid_eps)]
    rows += [
        (2**50, tier, rush, [-1.5])
        for tier, rush in [("core", 0), ("Core", 1), (None, 0)]
    ]
    rows += [(0, "mid ", 0, [-1.5]), (0, "mid", 2, [-1.5]), (0, "mid", None, [-1.5])]
    revisions = [
        dict(zip(["study_id", "zone_seg", "rush_seg", "eps"], row))
        | {
            "scenario_id": int(scenario_id),
            "revised_at": timestamps[rng.integers(len(timestamps))],
        }
        for scenario_id, row in zip(rng.permutation(len(rows)), rows)
    ]
    return revisions + revisions[::7]


def _write_data_dir(
    tables: dict[str, list[dict]], reference_dir: Path, output_dir: Path
) -> str:
    for name in TABLES:
        schema = pq.read_schema(reference_dir / f"{name}.parquet").remove_metadata()
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def create_empty_data_dir(reference_dir: Path, output_dir: Path) -> str:
    """Write empty tables to ``output_dir`` using the schemas in ``reference_dir``."""
    return _write_data_dir({}, reference_dir, output_dir)


def create_edge_case_data_dir(reference_dir: Path, output_dir: Path) -> str:
    """Write tables with skew, duplicates and edge cases using the schemas in ``reference_dir``."""
    rng = np.random.default_rng(7)
    raw_trips = _generate_raw_trips(rng)
    tables = {
        "raw_trips": raw_trips,
        "late_trips": raw_trips[::20]
        + generate_random_trips(rng, 400) * 2
        + [trip(payment_type=2**40)],
        "legacy_trips": _generate_legacy_trips(rng),
        "zone_lookup": [
            {
                "locationid": 77,
                "borough": "ALL",
                "zone_name": 'Café, "Quay"',
                "service_zone": "",
            },
            {"locationid": 7, "borough": "North ", "service_zone": "ALL"},
            {"locationid": 0, "borough": "Unknown", "zone_name": "Pier"},
            {"locationid": 300, "zone_name": "Pier"},
            {"locationid": 301, "borough": "North"},
        ],
        "zone_shapes": [
            {
                "shape_id": 1,
                "locationid": 77,
                "outline": "POLYGON ((0 0, 1 0, 0 1, 0 0))",
            },
            {
                "shape_id": 2,
                "locationid": 77,
                "outline": "POLYGON ((5 5, 6 5, 5 6, 5 5))",
            },
            {"shape_id": 3, "locationid": 7},
            {"shape_id": 4, "outline": ""},
            {"shape_id": 5, "locationid": 999, "outline": ""},
        ],
        "pricing_studies": _generate_studies(),
        "elasticity_scenarios": _generate_revisions(rng),
    }
    return _write_data_dir(tables, reference_dir, output_dir)
