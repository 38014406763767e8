"""Output directory layout and I/O helpers."""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from farecraft.sources.exports import export_csv, export_csv_file
from farecraft.sources.files import read_json, write_record
from farecraft.sources.tables import scan_table, write_table

log = logging.getLogger(__name__)

CLEANED_TRIPS = "cleaned_trips"
QUARANTINE = "quarantined_trips"
PANEL = "panel"
MODEL_METRICS = "model_metrics"
CELL_POLICY = "cell_policy"


@dataclass(frozen=True)
class Workspace:
    """A directory of Parquet ``tables/``, CSV ``exports/``, ``models/`` and JSON ``reports/``.

    Jobs share no other state, so each can run in its own process. All writes overwrite.
    """

    spark: SparkSession
    root: str

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back from storage."""
        path = f"{self.root}/tables/{name}"
        write_table(df, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def table(self, name: str, columns: list[str] | None = None) -> DataFrame:
        """Read a table written by a job."""
        return scan_table(self.spark, f"{self.root}/tables/{name}", columns)

    def export_path(self, name: str) -> str:
        """Return the directory of an export."""
        return f"{self.root}/exports/{name}"

    def export(self, name: str, df: DataFrame) -> None:
        """Overwrite a directory of CSV part files. Use for exports that grow with the data."""
        export_csv(df, self.export_path(name))

    def export_file(self, name: str, df: DataFrame, order: Sequence[str] = ()) -> None:
        """Overwrite ``exports/<name>.csv``. Use for exports whose size is bounded by settings."""
        export_csv_file(df, f"{self.root}/exports", f"{name}.csv", order)

    def model_path(self, name: str) -> str:
        """Return the directory of a saved model."""
        return f"{self.root}/models/{name}"

    def report(self, name: str, metrics: dict[str, Any]) -> None:
        """Log a job's summary metrics and write them to ``reports/<name>.json``."""
        log.info("%s: %s", name, json.dumps(metrics, default=str))
        write_record(self.spark, f"{self.root}/reports/{name}.json", metrics)

    def read_report(self, name: str) -> dict[str, Any] | None:
        """Return a job's most recently reported metrics, or None if there is no report."""
        return read_json(self.spark, f"{self.root}/reports/{name}.json")


def records(df: DataFrame) -> list[dict[str, Any]]:
    """Collect a small DataFrame, such as a summary or top-N result, as dicts for a report."""
    return [row.asDict() for row in df.collect()]
