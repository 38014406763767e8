"""Read Parquet files whose schemas may differ, with one scan per schema.

Spark infers a directory's schema from one file, and silently returns nulls or drops columns where
the others differ. This module reads every footer first, on executors if there are many files.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import closing
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farecraft.runtime import run_concurrently, create_small_dataframe
from farecraft.sources.files import is_file, is_directory, literal_pattern

# Up to this many files, reading footers on the driver is faster than launching tasks.
MAX_DRIVER_FOOTER_READS = 32


class Scan(NamedTuple):
    """A DataFrame over files that share a schema, along with their URIs."""

    rows: DataFrame
    files: list[str]

    @property
    def source(self) -> str:
        """A short description of the files for error messages."""
        other_count = len(self.files) - 1
        return self.files[0] + (
            f" (and {other_count} more like it)" if other_count else ""
        )


def _list_data_files(
    spark: SparkSession, paths: Sequence[str], nested: bool
) -> list[str]:
    """List the files Spark would read, including non-partition subdirectories if ``nested``."""
    df = spark.read.schema("unread int").parquet(*paths, recursiveFileLookup=nested)
    # Join in the JVM, since ``DataFrame.inputFiles`` would fetch the names one at a time.
    joined = spark._jvm.org.apache.hadoop.util.StringUtils.join(
        "\n", df._jdf.inputFiles()
    )
    return sorted(joined.split("\n")) if joined else []


def _read_footer_schema(spark: SparkSession, uri: str) -> str:
    parquet = spark._jvm.org.apache.parquet.hadoop
    path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    input_file = parquet.util.HadoopInputFile.fromPath(
        path, spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getFileMetaData().getSchema().toString()


def _group_by_schema_on_executors(
    spark: SparkSession, files: list[str]
) -> dict[str | None, list[str]]:
    """Group files by schema on executors. Files that Arrow cannot open are grouped under None.

    Only the distinct schemas and the input file URIs are collected to the driver.
    """

    def try_read_schema(uri: str) -> str | None:
        try:
            return pq.read_schema(uri).to_string(show_schema_metadata=False)
        except (OSError, pa.ArrowException):
            return None

    def add_schema_column(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schemas = pa.array(
                map(try_read_schema, batch["file"].to_pylist()), pa.string()
            )
            yield batch.append_column("layout", schemas)

    return dict(
        create_small_dataframe(spark, zip(files), "file string")
        .repartition(spark.sparkContext.defaultParallelism, "file")
        .mapInArrow(add_schema_column, "file string, layout string")
        .groupBy("layout")
        .agg(F.sort_array(F.collect_list("file")))
        .collect()
    )


def _group_files_by_schema(spark: SparkSession, files: list[str]) -> list[list[str]]:
    if len(files) == 1:
        return [files]
    files_by_schema = defaultdict(list)
    if len(files) > MAX_DRIVER_FOOTER_READS:
        files_by_schema.update(_group_by_schema_on_executors(spark, files))
        files = files_by_schema.pop(None, [])
    schemas = run_concurrently(
        spark, *(partial(_read_footer_schema, spark, file) for file in files)
    )
    for file, schema in zip(files, schemas):
        files_by_schema[schema].append(file)
    return sorted(files_by_schema.values())


def _build_scans(spark: SparkSession, paths: Sequence[str]) -> list[Scan]:
    files = _list_data_files(spark, paths, nested=True)
    if not files:
        raise FileNotFoundError(f"no Parquet files in {', '.join(paths)}")
    groups = _group_files_by_schema(spark, files)
    if len(groups) == 1 and files == _list_data_files(spark, paths, nested=False):
        return [Scan(spark.read.parquet(*paths), files)]
    # Set basePath to preserve the partition columns encoded in subdirectory names.
    options = {"basePath": paths[0]} if is_directory(spark, paths[0]) else {}
    reader = spark.read.options(**options)
    return [
        Scan(reader.parquet(*map(literal_pattern, group)), group) for group in groups
    ]


def scan_by_schema(spark: SparkSession, paths: Sequence[str]) -> list[Scan]:
    """Build scans over files, directories and globs so each file is read with its own schema."""
    is_file_flags = run_concurrently(
        spark, *(partial(is_file, spark, path) for path in paths)
    )
    files = [path for path, flag in zip(paths, is_file_flags) if flag]
    # Each directory may have its own partitioning scheme, so scan it separately.
    sources = [files] * bool(files) + [
        [path] for path, flag in zip(paths, is_file_flags) if not flag
    ]
    scan_groups = run_concurrently(
        spark, *(partial(_build_scans, spark, source) for source in sources)
    )
    return [scan for scans in scan_groups for scan in scans]
