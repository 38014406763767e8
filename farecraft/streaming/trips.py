"""Streaming jobs for trip cleaning, panel aggregation and data quality counts."""

from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farecraft.operators import cleaning
from farecraft.operators.panel import MEDIAN, build_mean_panel
from farecraft.operators.quality import count_validation_outcomes
from farecraft.plans.late_trips import open_panel_table
from farecraft.sources.files import read_json, write_record
from farecraft.sources.tables import KeyedTable, scan_directories
from farecraft.streaming.job import AggregateJob, StreamJob


class CalibratedJob(StreamJob):
    """Base class for streaming jobs over cleaned trips.

    Price bounds are precomputed because the quantiles cannot be computed on a stream.
    """

    def calibrate(self, history_df: DataFrame) -> Self:
        """Calibrate the job on historical trips, unless it has already been calibrated."""
        if self._bounds() is None:
            valid_df = cleaning.valid_trips(history_df, self.settings)
            bounds = cleaning.compute_price_bounds(valid_df, self.settings)
            self._learn(cleaning.trim_percentiles(valid_df, bounds))
            write_record(self.spark, f"{self.folder}/bounds.json", bounds._asdict())
        return self

    def _learn(self, clean_df: DataFrame) -> None:
        """Persist any additional calibration artifacts. Most jobs need only the price bounds."""

    def _bounds(self) -> cleaning.PriceBounds | None:
        saved_bounds = read_json(self.spark, f"{self.folder}/bounds.json")
        return saved_bounds and cleaning.PriceBounds(**saved_bounds)

    def _clean(self, source_df: DataFrame) -> DataFrame:
        bounds = self._bounds()
        if bounds is None:
            raise RuntimeError(
                f"calibrate the job in {self.folder} before its first start"
            )
        return cleaning.trim_percentiles(
            cleaning.valid_trips(source_df, self.settings), bounds
        )


class CleanTripStream(CalibratedJob):
    """Appends cleaned trips to a Parquet table. The query is stateless and requires no shuffle."""

    def result(self) -> DataFrame:
        return scan_directories(
            self.spark, [f"{self.folder}/cleaned_trips"], cleaning.CLEAN_TRIP_SCHEMA
        )

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        writer = self._clean(source_df).writeStream.format("parquet")
        return writer.option("path", f"{self.folder}/cleaned_trips")


class PanelStream(CalibratedJob, AggregateJob):
    """Incrementally updates the panel, excluding medians. Accepts arbitrarily late trips."""

    @cached_property
    def _panel(self) -> KeyedTable:
        return open_panel_table(self.spark, f"{self.folder}/panel", without=(MEDIAN,))

    def result(self) -> DataFrame:
        return self._panel.read()

    def _aggregate(self, source_df: DataFrame) -> DataFrame:
        return build_mean_panel(self._clean(source_df), self.settings)

    def _store(self, updates_df: DataFrame) -> None:
        self._panel.upsert(updates_df)


class QualityCountStream(AggregateJob):
    """Maintains per-file counts of each rule's violations and of rows outside the file's month."""

    @cached_property
    def _counts(self) -> KeyedTable:
        schema = (
            "file_month string, outcome string, row_count bigint, off_month_rows bigint, "
            "first_pickup timestamp_ntz, last_pickup timestamp_ntz"
        )
        keys = ["file_month", "outcome"]
        return KeyedTable(
            self.spark, f"{self.folder}/counts", schema, keys, F.lit("all")
        )

    def result(self) -> DataFrame:
        return self._counts.read()

    def _aggregate(self, source_df: DataFrame) -> DataFrame:
        return count_validation_outcomes(source_df, self.settings)

    def _store(self, updates_df: DataFrame) -> None:
        self._counts.upsert(updates_df)
