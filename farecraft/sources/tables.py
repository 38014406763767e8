"""Parquet table utilities, including append and upsert tables that are safe to retry on failure.

Each table supports only one writer at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farecraft.runtime import create_small_dataframe
from farecraft.sources.files import (
    exists,
    publish_parts,
    read_json,
    staging_folder,
    write_record,
)

BATCH, DAY = "batch", "day"
_PART, _DELETED = "part", "deleted"

# Covers over a year of monthly partitions. Each open file buffers at most one compressed row group.
OPEN_FILES_PER_TASK = 16


def _enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output file writers, unless the session already configures a limit.

    By default, each task sorts all its rows by partition, buffering them uncompressed. With
    concurrent writers, it sorts only the rows remaining after it reaches the open file limit. The
    setting is not restored afterwards because other threads may still be writing.
    """
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, OPEN_FILES_PER_TASK)


def write_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the entire table at ``path``, ignoring the session's partition overwrite mode."""
    if partition_by:
        _enable_concurrent_writers(rows.sparkSession)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by) or None)


def write_split(
    rows: DataFrame,
    condition: Column,
    matched_path: str,
    unmatched_path: str,
    root: str,
) -> None:
    """Split rows by ``condition`` and overwrite two tables under ``root`` in a single pass."""
    spark = rows.sparkSession
    tagged_df = rows.withColumn("_side", F.when(condition, 0).otherwise(1))
    with staging_folder(spark, root) as staging_dir:
        write_table(tagged_df, staging_dir, ["_side"])
        for side, path in enumerate((matched_path, unmatched_path)):
            staged_path = f"{staging_dir}/_side={side}"
            # Write an empty table to clear existing rows and keep an empty split readable.
            if exists(spark, path) or not exists(spark, staged_path):
                write_table(rows.limit(0), path)
            publish_parts(spark, staged_path, path)


def scan_table(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a Parquet table, optionally selecting ``columns``. Missing columns are ignored."""
    df = spark.read.parquet(path)
    if columns is None:
        return df
    return df.select(*(name for name in columns if name in df.columns))


def scan_directories(
    spark: SparkSession, paths: Sequence[str], schema: str
) -> DataFrame:
    """Read Parquet directories with an explicit schema. The result is empty if ``paths`` is."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_small_dataframe(spark, [], schema)
    )


def day_label(timestamp_col: str) -> Column:
    """Format a local timestamp as ``yyyy-MM-dd``, or ``unknown`` if it is null."""
    return F.expr(f"coalesce(string(date(`{timestamp_col}`)), 'unknown')")


def collect_distinct_days(rows: DataFrame, timestamp_col: str) -> list[str]:
    """Collect the distinct ``day_label`` values. The result is bounded at one value per day."""
    return [
        day for (day,) in rows.select(day_label(timestamp_col)).distinct().collect()
    ]


def write_batch(
    rows: DataFrame, path: str, number: int, by_day_of: str | None = None
) -> None:
    """Overwrite one batch of a table, partitioned by the date of ``by_day_of`` if set."""
    if by_day_of:
        # Rebalance so that small partitions get one file and large ones are split across tasks.
        rows = rows.withColumn(DAY, day_label(by_day_of)).hint("rebalance", DAY)
    write_table(rows, f"{path}/{BATCH}={number}", [DAY] if by_day_of else [])


def scan_batches(
    spark: SparkSession, path: str, numbers: Sequence[int], schema: str
) -> DataFrame:
    """Read the given batches, including ``batch`` and ``day`` columns for partition pruning."""
    schema = f"{schema}, {BATCH} int, {DAY} string"
    if not numbers:
        return create_small_dataframe(spark, [], schema)
    batch_paths = (f"{path}/{BATCH}={number}" for number in numbers)
    return spark.read.schema(schema).option("basePath", path).parquet(*batch_paths)


@dataclass(frozen=True)
class AppendTable:
    """An append-only table of batches, each partitioned by the date of ``by_day_of`` if set.

    A batch becomes visible once committed. The next append overwrites any uncommitted output.
    """

    spark: SparkSession
    path: str
    schema: str
    by_day_of: str | None = None

    def batch_count(self) -> int:
        """Return the number of committed batches."""
        return read_json(self.spark, f"{self.path}/_batches.json", 0)

    def read(self, days: Sequence[str] | None = None) -> DataFrame:
        """Read a snapshot, optionally filtered to ``days``. Later appends are not visible in it."""
        df = (
            self._scan()
            if days is None
            else self._scan().filter(F.col(DAY).isin(list(days)))
        )
        return df.drop(BATCH, DAY)

    def row_counts(self) -> DataFrame:
        """Return the row ``count`` per ``batch`` and ``day`` without reading any data columns."""
        return self._scan().groupBy(BATCH, DAY).count()

    def append(self, rows: DataFrame) -> int:
        """Append a batch and return its number."""
        number = self.batch_count()
        write_batch(rows, self.path, number, self.by_day_of)
        write_record(self.spark, f"{self.path}/_batches.json", number + 1)
        return number

    def _scan(self) -> DataFrame:
        return scan_batches(
            self.spark, self.path, range(self.batch_count()), self.schema
        )


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A merge-on-read table with one row per non-null key. Upserts never rewrite existing data.

    Base rows are stored under ``path/rows``. Each upsert adds a numbered batch under
    ``path/changes``, and reads return the latest row per key. A batch becomes visible only once
    committed, so interrupted upserts have no effect and concurrent readers are isolated.
    ``partition`` derives a row's partition from its keys and must produce simple values, such as
    months or hash buckets.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: list[str]
    partition: Column

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Call again to see later writes."""
        batches = self._batches()
        if batches is None:
            return create_small_dataframe(self.spark, [], self.schema)
        schema = f"{self.schema}, {_PART} string, {_DELETED} boolean"
        base_df = scan_directories(self.spark, [f"{self.path}/rows"], schema).drop(
            _PART, _DELETED
        )
        if not batches:
            return base_df
        # Within a batch, an upserted row takes precedence over a tombstone for the same key.
        version = F.struct(BATCH, ~F.col(_DELETED))
        latest_df = (
            scan_batches(self.spark, f"{self.path}/changes", batches, schema)
            .select(*base_df.columns, BATCH, _DELETED)
            .unionByName(base_df.withColumns({BATCH: F.lit(0), _DELETED: F.lit(False)}))
            .groupBy(*self.keys)
            .agg(
                F.max_by(F.struct(*base_df.columns, _DELETED), version).alias("latest")
            )
        )
        return latest_df.select("latest.*").filter(~F.col(_DELETED)).drop(_DELETED)

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` by partition. Use when every task would write to every partition.

        Small partitions then get one file, and large ones are split across tasks.
        """
        # Rebalancing requires AQE, which Spark disables in a stateful streaming query's session.
        # A union uses its left side's session, so start from an empty DataFrame in ours.
        rows = create_small_dataframe(self.spark, [], self.schema).unionByName(rows)
        return (
            rows.withColumn(_PART, self.partition).hint("rebalance", _PART).drop(_PART)
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        if self._batches() is not None:
            self._publish(None)
        write_table(
            self._placed(rows, deleted=False), f"{self.path}/rows", [_PART, _DELETED]
        )
        self._publish([])

    def upsert(self, rows: DataFrame, outdated: DataFrame | None = None) -> None:
        """Upsert ``rows`` by key and delete any keys in ``outdated`` that are not in ``rows``."""
        batches = self._batches()
        if batches is None:
            self.replace(rows)
            return

        changes_df = self._placed(rows, deleted=False)
        if outdated is not None:
            tombstones_df = self._placed(outdated.select(*self.keys), deleted=True)
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        # Skip directories left by interrupted upserts; they are never committed.
        number = max(batches, default=0) + 1
        while exists(self.spark, batch_path := f"{self.path}/changes/{BATCH}={number}"):
            number += 1
        _enable_concurrent_writers(changes_df.sparkSession)
        changes_df.write.parquet(batch_path, partitionBy=[_PART, _DELETED])
        self._publish([*batches, number])

    def _batches(self) -> list[int] | None:
        """Return the batch numbers of committed upserts, or None if the table does not exist."""
        if exists(self.spark, f"{self.path}/copies.json"):
            raise RuntimeError(
                f"{self.path} has an older layout; rebuild it in a new folder"
            )
        return read_json(self.spark, f"{self.path}/_batches.json")

    def _publish(self, batches: list[int] | None) -> None:
        write_record(self.spark, f"{self.path}/_batches.json", batches)

    def _placed(self, rows: DataFrame, deleted: bool) -> DataFrame:
        return rows.withColumns(
            {_PART: self.partition.cast("string"), _DELETED: F.lit(deleted)}
        )
