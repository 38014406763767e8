"""Load trip files incrementally, keeping the stored tables identical to a full rebuild.

Each file shifts the trim bounds, so previously loaded trips may move in or out of range. Only
prices near the bounds are affected, so each file's valid trips are split by price:

- *Settled* trips, well inside the bounds, are written to the cleaned table once.
- The few percent in the tails are written to a staging area, the *reserve*, from which the
  cleaned table's tails partition is rebuilt after every load.

If the bounds no longer cover a file's settled range, its settled trips also move to the reserve.
The bounds are computed from stored counts by price, and the panel from stored sums by cell and
price, pruned to the affected days. Neither rereads an earlier file or its settled trips.
The new file is read twice: once to count its prices and once to split its trips.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farecraft.keys import CELL
from farecraft.operators.cleaning import (
    CLEAN_TRIP_SCHEMA,
    PRICE,
    PriceBounds,
    valid_trips,
)
from farecraft.operators.lookup import Lookup
from farecraft.operators.panel import (
    PRICE_SUMS_SCHEMA,
    aggregate_cell_totals,
    merge_totals,
    build_panel_from_sums,
    price_sums,
)
from farecraft.operators.quality import quality_funnel, build_trip_profile
from farecraft.operators.quantiles import quantiles_of_counts
from farecraft.plans.late_trips import open_panel_table
from farecraft.runtime import (
    run_concurrently,
    create_small_dataframe,
    materialize,
    stored,
)
from farecraft.settings import DEFAULTS, Settings
from farecraft.sources.files import list_canonical_paths, read_json, write_record
from farecraft.sources.tables import (
    BATCH,
    DAY,
    collect_distinct_days,
    scan_batches,
    scan_directories,
    write_batch,
    write_split,
    write_table,
)
from farecraft.sources.trips import has_payment_type, scan_tolerant

# Margin between each trim quantile and the settled range, as a fraction of the quantile range.
SAFETY_MARGIN = 0.02

HISTORY_SCHEMA = (
    "file_month string, rows_loaded bigint, rows_clean bigint, cells bigint, p01 double, "
    "p99 double, cells_added bigint, cells_removed bigint, cells_recounted bigint"
)
_CENSUS_SCHEMA = f"reason string, {PRICE} double, n bigint"
# These settings determine the stored data, so they must not change between loads.
_RULE_SETTING_NAMES = (
    "period_start period_end min_minutes max_minutes min_miles trim_lo trim_hi weekend_days "
    "rush_hours low_volume_trips"
).split()


class InconsistentLoadError(RuntimeError):
    """Raised when a load would leave the stored tables inconsistent with a full rebuild."""


@dataclass
class _LoadManifest:
    """Persisted load state. A load is committed only once its history entry is saved."""

    history: list[dict] = field(default_factory=list)
    # The settled price range of each committed load.
    settled: list[list[float | None]] = field(default_factory=list)
    # IDs of the loads whose settled trips have since moved to the reserve.
    unsettled: list[int] = field(default_factory=list)
    unfinished: str | None = None
    records_payments: bool = False
    rules: dict = field(default_factory=dict)


class MonthlyLoader:
    """Incrementally maintains the cleaned trips and panel in ``folder``, using fixed settings."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._settings = settings
        self._panel = open_panel_table(spark, f"{folder}/panel")
        self._sums_path = f"{folder}/price_sums"

    def cleaned_trips(self) -> DataFrame:
        """Read the cleaned trips table."""
        return self._cleaned(len(self._ledger().history))

    def panel(self) -> DataFrame:
        """Read the panel table."""
        return self._panel.read()

    def history(self) -> DataFrame:
        """Return one row per loaded file with the resulting totals, bounds and cell changes."""
        entries = [list(entry.values()) for entry in self._ledger().history]
        return create_small_dataframe(self._spark, entries, HISTORY_SCHEMA)

    def load_paths(self, patterns: Sequence[str]) -> DataFrame:
        """Load new files and folders, deduplicated by canonical path, and return the ``history``.

        A folder counts as one load, so descendants and ancestors of a loaded path are rejected.
        """
        paths = {
            path
            for pattern in patterns
            for path in list_canonical_paths(self._spark, pattern)
        }
        known_paths = paths | {entry["file_month"] for entry in self._ledger().history}
        for path in known_paths:
            ancestor = path
            while ancestor := ancestor.rpartition("/")[0]:
                if ancestor in known_paths:
                    raise InconsistentLoadError(
                        f"{path} is also loaded as a part of {ancestor}"
                    )
        return self.load_all({path: scan_tolerant(self._spark, path) for path in paths})

    def load_all(self, files: Mapping[str, DataFrame]) -> DataFrame:
        """Load the files in name order and return the ``history``."""
        for name in sorted(files):
            self.load(name, files[name])
        return self.history()

    def load(self, name: str, trips: DataFrame) -> None:
        """Load one file's normalized trips, unless a file with that name is already loaded."""
        manifest = self._ledger()
        self._agree_on_rules(manifest)
        if any(entry["file_month"] == name for entry in manifest.history):
            return
        if manifest.unfinished not in (None, name):
            raise InconsistentLoadError(
                f"the load of {manifest.unfinished} was stopped; repeat it first"
            )
        load_id = len(manifest.history)
        last_entry = (
            manifest.history[-1] if load_id else {"cells": 0, "p01": None, "p99": None}
        )
        trip_profile, bounds, settled_bounds = self._count_prices(load_id, trips)

        # No table has changed up to this point, so an unreadable file does not block other loads.
        manifest.unfinished = name
        self._save(manifest)
        self._unsettle(manifest, bounds)
        valid_df = self._split(
            load_id, valid_trips(trips, self._settings), settled_bounds
        )
        funnel, *_ = run_concurrently(
            self._spark,
            lambda: dict(quality_funnel(trip_profile, bounds).collect()),
            *self._trip_writes(manifest, valid_df, bounds),
        )

        adds_payment_type = has_payment_type(trips) and not manifest.records_payments
        manifest.records_payments |= adds_payment_type
        old_bounds = PriceBounds(last_entry["p01"], last_entry["p99"])
        changes = self._update_panel(
            manifest, old_bounds, bounds, adds_payment_type or not last_entry["cells"]
        )

        manifest.history.append(
            {
                "file_month": name,
                "rows_loaded": funnel["rows_original"],
                "rows_clean": funnel["rows_after_fpmile_clip"],
                "cells": last_entry["cells"]
                + changes["cells_added"]
                - changes["cells_removed"],
                "p01": bounds.lo,
                "p99": bounds.hi,
                **changes,
            }
        )
        manifest.settled.append(list(settled_bounds))
        manifest.unfinished = None
        self._save(manifest)

    def _agree_on_rules(self, manifest: _LoadManifest) -> None:
        """Record the settings of the first load, and raise if a later load changes them."""
        current_rules = {
            name: getattr(self._settings, name) for name in _RULE_SETTING_NAMES
        }
        saved_settings = (
            Settings.from_dict(manifest.rules) if manifest.rules else self._settings
        )
        if changed := [
            name
            for name, value in current_rules.items()
            if getattr(saved_settings, name) != value
        ]:
            raise InconsistentLoadError(
                f"earlier loads used another {', '.join(changed)}"
            )
        manifest.rules = current_rules

    def _count_prices(
        self, load_id: int, trips: DataFrame
    ) -> tuple[DataFrame, PriceBounds, PriceBounds]:
        """Write this load's profile; return the cumulative profile, trim bounds and settled range."""
        paths = [f"{self._folder}/census/load={i}" for i in range(load_id + 1)]
        write_table(build_trip_profile(trips, self._settings), paths[load_id])
        trip_profile = scan_directories(self._spark, paths, _CENSUS_SCHEMA)
        lo = self._settings.trim_lo
        hi = self._settings.trim_hi
        margin = SAFETY_MARGIN * (hi - lo)
        quantiles = quantiles_of_counts(
            trip_profile, PRICE, [lo, hi, lo + margin, hi - margin]
        )
        return trip_profile, PriceBounds(*quantiles[:2]), PriceBounds(*quantiles[2:])

    def _unsettle(self, manifest: _LoadManifest, bounds: PriceBounds) -> None:
        """Move each load's settled trips to the reserve if their range exceeds the trim bounds."""
        for load_id, (lo, hi) in enumerate(manifest.settled):
            if lo is None or (bounds.lo <= lo and hi <= bounds.hi):
                continue
            partition_path = self._cleaned_part(load_id)
            if load_id not in manifest.unsettled:
                write_table(
                    self._trips([partition_path]),
                    self._reserve_part(f"{load_id}-settled"),
                )
                manifest.unsettled.append(load_id)
                self._save(manifest)
            write_table(self._trips([]), partition_path)

    def _split(
        self, load_id: int, valid_df: DataFrame, settled_bounds: PriceBounds
    ) -> DataFrame:
        """Write a file's valid trips to its settled and reserve partitions, then read them back."""
        paths = [self._cleaned_part(load_id), self._reserve_part(load_id)]
        write_split(valid_df, settled_bounds.contain_price(), *paths, root=self._folder)
        return self._trips(paths)

    def _trip_writes(
        self, manifest: _LoadManifest, valid_df: DataFrame, bounds: PriceBounds
    ) -> list[Callable[[], None]]:
        """Return independent write actions for the price sums and the cleaned tails partition."""
        load_id = len(manifest.history)
        reserve_df = self._trips(
            [*self._earlier_reserve(manifest), self._reserve_part(load_id)]
        )
        tails_df = reserve_df.filter(bounds.contain_price())
        return [
            partial(
                write_batch,
                price_sums(valid_df),
                self._sums_path,
                load_id,
                "pickup_hour",
            ),
            partial(write_table, tails_df, self._cleaned_part("tails")),
        ]

    def _moves(
        self,
        manifest: _LoadManifest,
        new_sums: DataFrame,
        old_bounds: PriceBounds,
        new_bounds: PriceBounds,
    ) -> DataFrame:
        """Return each cell affected by this load, with its net change in trips (``gain``).

        Also includes the ``aggregate_cell_totals`` of its ``new_sums``, or nulls if it has none.
        """
        was_in_bounds, is_in_bounds = (
            bounds.contain_price().cast("int") for bounds in (old_bounds, new_bounds)
        )
        reserve_df = self._trips(self._earlier_reserve(manifest))
        reserve_deltas = reserve_df.select(
            *CELL, (is_in_bounds - was_in_bounds).alias("gain")
        ).filter("gain != 0")
        deltas = new_sums.selectExpr("*", "n AS gain").unionByName(
            reserve_deltas, allowMissingColumns=True
        )
        return aggregate_cell_totals(deltas, F.sum("gain").alias("gain"))

    def _update_panel(
        self,
        manifest: _LoadManifest,
        old_bounds: PriceBounds,
        new_bounds: PriceBounds,
        full_rebuild: bool,
    ) -> dict[str, int]:
        """Recompute the affected cells (all cells if ``full_rebuild``) and return change counts.

        A cell's previous size is derived as its new size minus its gain. It cannot be read from
        the stored panel, which an interrupted attempt at this load may already have updated.
        """
        load_id = len(manifest.history)
        new_sums, existing_sums = (
            self._sums(load_ids).filter(new_bounds.contain_price())
            for load_ids in (range(load_id, load_id + 1), range(load_id))
        )
        affected_cells = Lookup(
            self._moves(manifest, new_sums, old_bounds, new_bounds), CELL
        )
        if not full_rebuild:
            partition_filter = F.col(DAY).isin(
                collect_distinct_days(affected_cells.table, "pickup_hour")
            )
            existing_sums = stored(
                affected_cells.listed(
                    existing_sums.filter(partition_filter).drop(BATCH, DAY)
                )
            )
        totals = affected_cells.table
        if load_id:
            gain = F.sum("gain").alias("gain")
            totals = materialize(
                merge_totals(totals, aggregate_cell_totals(existing_sums), gain)
            )

        changes = totals.selectExpr(
            "count_if(size = gain) AS cells_added",
            "count_if(size IS NULL) AS cells_removed",
            "count_if(size != gain AND gain != 0) AS cells_recounted",
        ).first()
        non_empty_cells = totals.filter("size IS NOT NULL")
        empty_cells = totals.filter("size IS NULL")
        sums = new_sums.unionByName(existing_sums, allowMissingColumns=True)
        cells = build_panel_from_sums(
            sums, manifest.records_payments, self._settings, non_empty_cells
        )
        self._panel.upsert(
            cells, outdated=empty_cells if changes.cells_removed else None
        )
        return changes.asDict()

    def _cleaned_part(self, name: int | str) -> str:
        return f"{self._folder}/cleaned_trips/part={name}"

    def _reserve_part(self, name: int | str) -> str:
        return f"{self._folder}/reserve/part={name}"

    def _cleaned(self, num_loads: int) -> DataFrame:
        partitions = [*range(num_loads), "tails"] if num_loads else []
        return self._trips([self._cleaned_part(name) for name in partitions])

    def _earlier_reserve(self, manifest: _LoadManifest) -> list[str]:
        partitions = [
            *range(len(manifest.history)),
            *(f"{load_id}-settled" for load_id in manifest.unsettled),
        ]
        return [self._reserve_part(name) for name in partitions]

    def _trips(self, paths: list[str]) -> DataFrame:
        return scan_directories(self._spark, paths, CLEAN_TRIP_SCHEMA)

    def _sums(self, load_ids: range) -> DataFrame:
        return scan_batches(self._spark, self._sums_path, load_ids, PRICE_SUMS_SCHEMA)

    def _ledger(self) -> _LoadManifest:
        return _LoadManifest(
            **read_json(self._spark, f"{self._folder}/_ledger.json", {})
        )

    def _save(self, manifest: _LoadManifest) -> None:
        write_record(self._spark, f"{self._folder}/_ledger.json", asdict(manifest))
