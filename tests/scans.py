"""Test helpers for checking whether, and how many times, a job scans its input."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame


def with_scan_counter(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """Return an instrumented copy of ``df`` and a function that reports its scan count."""
    row_count = df.count()
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / row_count


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt ``files`` so that any scan of them fails, restoring them on exit."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, data in original_contents.items():
        file.write_bytes(bytes(len(data)))
    try:
        yield
    finally:
        for file, data in original_contents.items():
            file.write_bytes(data)
