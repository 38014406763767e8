"""Apply a vectorized function to a text column in batches of bounded byte size."""

import gc
import math
import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20
ARROW_BATCH_BYTES = 4 << 20
# Fixed overhead added to each row's size, which also caps the number of rows per slice.
ROW_BYTES = 64

Kernel = Callable[..., Sequence[Any]]


def sanitize_text(column: str) -> Column:
    """Convert a column to valid UTF-8 text, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def balanced_slices(values: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split an array of strings or integer lists into slices of roughly equal byte size.

    A slice may exceed ``target_bytes``, but by less than the size of one of its values.
    """
    if not len(values):
        return
    if pa.types.is_list(values.type):
        sizes = (
            pc.list_value_length(values).to_numpy() * values.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(values).to_numpy()
    end_offsets = np.cumsum(sizes.astype(np.int64) + ROW_BYTES)
    target_offsets = np.linspace(
        0, end_offsets[-1], math.ceil(end_offsets[-1] / target_bytes) + 1
    )
    boundaries = np.unique(
        np.searchsorted(end_offsets, target_offsets, side="right")
    ).tolist()
    for start, stop in pairwise(boundaries):
        yield slice(start, stop)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Each task holds several off-heap copies of a batch, so Spark's 64 MB default is expensive.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, ARROW_BATCH_BYTES)


def with_kernel_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    output_ddl: str,
    kernel_factory: Callable[[], Kernel],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns computed by a vectorized kernel to ``df``, without a shuffle.

    Each task calls ``kernel_factory`` once. The kernel takes one Arrow array per input, sliced by
    the byte size of the first input, and returns one sequence per field in ``output_ddl``.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_type(schema))

    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or kernel_factory()
            columns = batch.flatten()
            for row_slice in balanced_slices(columns[0], slice_bytes):
                results = kernel(*(column[row_slice] for column in columns))
                arrays = [
                    pa.array(r, field.type)
                    for r, field in zip(results, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        # Python workers are reused and would otherwise hold this memory through all later stages.
        del kernel
        gc.collect()
        pa.default_memory_pool().release_unused()

    # Mark as nondeterministic so a downstream filter on an output does not run the kernel twice.
    kernel_udf = F.arrow_udf(run_kernel, schema).asNondeterministic()
    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    result_column = f"result_{uuid.uuid4().hex}"
    return (
        df.withColumn(result_column, kernel_udf(input_struct))
        .withColumns({name: F.col(result_column)[name] for name in schema.names})
        .drop(result_column)
    )
