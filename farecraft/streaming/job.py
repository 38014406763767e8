"""Shared streaming infrastructure: file sources, state directories and restartable jobs.

No job sets a watermark. Trips arrive weeks late and invalid pickup times can be years in the
future, so any watermark would drop valid trips. State is bounded without one: it is keyed by cell
within the study period, by file or by study, and rows are pre-aggregated before the state store.
"""

import re
from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from farecraft.operators.studies import REVISION_SCHEMA
from farecraft.settings import DEFAULTS, Settings
from farecraft.sources.files import is_file, get_total_bytes
from farecraft.sources.trips import (
    REQUIRED_COLUMNS,
    TRIP_SCHEMA,
    TRIP_TYPES,
    normalize_types,
)

# Soft limit on micro-batch input size. Each batch reads at least one file, so none is skipped.
MAX_BYTES_PER_TRIGGER = 64 << 30
MIN_BACKLOG_BATCHES = 4

# Sentinels read when a file lacks a required column: arbitrary values never seen in real trips.
_MISSING_SENTINELS = {
    "timestamp_ntz": "TIMESTAMP_NTZ '1601-02-03 04:05:06.789012'",
    "bigint": "-8642097531864209753L",
    "double": "-8.642097531E299D",
}


def get_backlog_rate_limits(spark: SparkSession, path: str) -> dict[str, int]:
    """Return source options that split the backlog at ``path`` across several micro-batches."""
    bytes_per_batch = max(get_total_bytes(spark, path) // MIN_BACKLOG_BATCHES, 1)
    return {"maxBytesPerTrigger": min(bytes_per_batch, MAX_BYTES_PER_TRIGGER)}


def _read_file_stream(
    spark: SparkSession, path: str, schema: StructType | str, **options: Any
) -> DataFrame:
    if is_file(spark, path):
        # The file source accepts only directories and globs, so turn the file name into a glob.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    if "maxFilesPerTrigger" not in options:
        options.setdefault("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER)
    return spark.readStream.schema(schema).options(**options).parquet(path)


def trip_stream(spark: SparkSession, path: str, **options: Any) -> DataFrame:
    """Stream normalized trips from Parquet files with the trip schema plus ``file_month``.

    A file missing a required column fails its micro-batch, whenever it arrives, and is reprocessed
    once replaced. ``options``, such as ``maxBytesPerTrigger``, are passed to Spark's file source.
    """
    schema = StructType.fromDDL(f"{TRIP_SCHEMA}, file_month string")
    sentinels = {
        name: _MISSING_SENTINELS[TRIP_TYPES[name]] for name in REQUIRED_COLUMNS
    }
    for name, value in sentinels.items():
        schema[name].metadata = {"EXISTS_DEFAULT": value}
    missing_column_checks = (
        f"WHEN {name} = {value} "
        f"THEN raise_error(_metadata.file_path || ' lacks required column {name}')"
        for name, value in sentinels.items()
    )
    raw_df = _read_file_stream(spark, path, schema, **options)
    validated_df = raw_df.filter(
        F.expr(f"CASE {' '.join(missing_column_checks)} ELSE true END")
    )
    return normalize_types(validated_df, path, keep=["file_month"])


def revision_stream(spark: SparkSession, path: str, **options: Any) -> DataFrame:
    """Stream elasticity revisions from Parquet files."""
    return _read_file_stream(spark, path, REVISION_SCHEMA, **options)


class StreamJob(ABC):
    """Base class for streaming jobs that maintain a result table. All state is kept in ``folder``.

    Restarting with the same ``folder`` resumes processing without data loss or duplicates.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.settings = settings

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the result table."""

    @abstractmethod
    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        """Build the streaming query over ``source_df`` and configure its sink."""

    def start(self, source_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the stream with a Spark trigger, such as ``processingTime="1 minute"``."""
        writer = self._writer(source_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, source_df: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(source_df, availableNow=True).awaitTermination()
        return self.result()


class AggregateJob(StreamJob):
    """A streaming aggregation that writes its updated rows after each micro-batch."""

    @abstractmethod
    def _aggregate(self, source_df: DataFrame) -> DataFrame:
        """Build the streaming aggregation."""

    @abstractmethod
    def _store(self, updates_df: DataFrame) -> None:
        """Write updated rows. They contain cumulative totals, so the write is idempotent."""

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        writer = self._aggregate(source_df).writeStream.outputMode("update")
        return writer.foreachBatch(lambda updates_df, _: self._store(updates_df))
