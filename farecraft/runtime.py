"""Spark session helpers for shared scratch space, checkpointing and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_ACTIONS = 8

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A full run compiles more than the 100 classes that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site adds milliseconds to every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The library also works with any session."""
    builder = SparkSession.builder.appName("farecraft")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(config or {})}).getOrCreate()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="farecraft-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but as Parquet for compactness, column pruning and filter pushdown."""
    spark = rows.sparkSession
    path = make_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any]
) -> tuple[Any, ...]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return tuple(future.result() for future in futures)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
