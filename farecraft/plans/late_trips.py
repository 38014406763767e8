"""Ingest a delivery of late-arriving trips that may include duplicates of stored trips.

Upsert the panel before merging the trips. In that order, both steps are safe to interrupt or retry.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farecraft.functions.times import format_month
from farecraft.keys import CELL
from farecraft.operators.cleaning import PriceBounds, trim_percentiles, valid_trips
from farecraft.operators.deliveries import build_merge_report, new_trips
from farecraft.operators.lookup import Lookup
from farecraft.operators.panel import (
    PANEL_INPUTS,
    PANEL_TYPES,
    aggregate_cell_totals,
    merge_totals,
    build_panel_from_sums,
    price_sums,
)
from farecraft.runtime import materialize
from farecraft.settings import DEFAULTS, Settings
from farecraft.sources.tables import AppendTable, KeyedTable, collect_distinct_days
from farecraft.sources.trips import PICKUP, TRIP_SCHEMA, has_payment_type


def open_trip_table(spark: SparkSession, path: str) -> AppendTable:
    """Open the raw trip table, partitioned by pickup date with one batch per delivery."""
    return AppendTable(spark, path, TRIP_SCHEMA, by_day_of=PICKUP)


def read_affected_partitions(table: AppendTable, delivery: DataFrame) -> DataFrame:
    """Read only the partitions for the delivery's pickup dates.

    These hold every stored trip that the delivery could duplicate or share a cell with.
    """
    return table.read(collect_distinct_days(delivery, PICKUP))


def open_panel_table(
    spark: SparkSession, path: str, without: tuple[str, ...] = ()
) -> KeyedTable:
    """Open the panel table, keyed by cell for upserts and partitioned by month."""
    columns = [
        f"{name} {dtype}" for name, dtype in PANEL_TYPES.items() if name not in without
    ]
    return KeyedTable(
        spark, path, ", ".join(columns), CELL, format_month("pickup_hour")
    )


def merge_delivery(table: AppendTable, delivery: DataFrame) -> DataFrame:
    """Append the delivery's new trips and return a merge report by pickup date."""
    batch = table.append(new_trips(delivery, read_affected_partitions(table, delivery)))
    return build_merge_report(table.row_counts(), batch, delivery)


def upsert_panel(
    panel: KeyedTable,
    stored_trips: DataFrame,
    delivery: DataFrame,
    bounds: PriceBounds,
    settings: Settings = DEFAULTS,
    stored_sums: DataFrame | None = None,
    stored_totals: DataFrame | None = None,
) -> DataFrame:
    """Upsert the panel cells affected by a delivery, using fixed trim ``bounds``.

    The output of ``read_affected_partitions`` is sufficient for ``stored_trips``. These trips are
    scanned twice, or once if their ``price_sums`` are passed as ``stored_sums``. The sums are also
    scanned only once if ``stored_totals`` (``aggregate_cell_totals`` within the bounds) is given.
    Affected cells are recomputed from these inputs, never from the panel, which keeps medians exact
    and the upsert idempotent. Returns the stored panel with ``added_trips`` and ``change``.
    """

    def clean_trips(trips: DataFrame) -> DataFrame:
        return trim_percentiles(valid_trips(trips, settings), bounds)

    new_sums = materialize(price_sums(clean_trips(new_trips(delivery, stored_trips))))
    affected_cells = Lookup(aggregate_cell_totals(new_sums), CELL)
    if affected_cells.size:
        if stored_sums is None:
            existing_sums = materialize(
                price_sums(
                    affected_cells.listed(
                        clean_trips(stored_trips).select(*PANEL_INPUTS)
                    )
                )
            )
        else:
            existing_sums = affected_cells.listed(trim_percentiles(stored_sums, bounds))
        totals = None
        if stored_totals is not None:
            totals = materialize(
                merge_totals(affected_cells.listed(stored_totals), affected_cells.table)
            )
        has_payments = has_payment_type(stored_trips) or has_payment_type(delivery)
        panel.upsert(
            build_panel_from_sums(
                existing_sums.unionByName(new_sums), has_payments, settings, totals
            )
        )
    change_type_sql = """
        CASE WHEN added_trips = 0 THEN 'unchanged'
             WHEN added_trips = trips THEN 'inserted'
             ELSE 'updated' END"""
    cells = panel.read()
    cells = affected_cells.attach(cells).selectExpr(
        *cells.columns, "coalesce(size, 0) AS added_trips"
    )
    return cells.withColumn("change", F.expr(change_type_sql))
