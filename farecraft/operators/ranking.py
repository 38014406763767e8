"""Distributed ranking and cumulative sums that avoid sorting a whole table or group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farecraft.operators.lookup import Lookup
from farecraft.runtime import create_small_dataframe, materialize

Ordering = Sequence[Column | str]


def get_top_k_rows(
    df: DataFrame, order_by: Ordering, k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows with a leading 1-based rank. Each task emits at most ``k`` rows."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias(rank_col), "*")


def add_exclusive_cumsum(
    df: DataFrame, order_by: Ordering, weight: Column, output_col: str
) -> DataFrame:
    """Add the sum of the integer ``weight`` over all preceding rows. ``order_by`` must have no ties.

    Rows are range-partitioned. Each partition adds its own running sum to an offset derived from
    the partition totals. Range boundaries are sampled, so the partitioned data is materialized to
    keep them stable.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    partition_totals = dict(
        sorted(partitioned_df.groupBy("_range").agg(F.sum(weight)).collect())
    )
    offsets_df = create_small_dataframe(
        df.sparkSession,
        zip(partition_totals, accumulate(partition_totals.values(), initial=0)),
        "_range int, _offset bigint",
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.join(F.broadcast(offsets_df), "_range")
        .withColumn(
            output_col, F.col("_offset") + F.sum(weight).over(running_window) - weight
        )
        .drop("_range", "_offset")
    )


def add_row_numbers(
    df: DataFrame, order_by: Ordering, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers ordered by ``order_by``, restarting for each ``by`` group."""
    numbered_df = add_exclusive_cumsum(df, [*by, *order_by], F.lit(1), output_col)
    if not by:
        return numbered_df.withColumn(output_col, F.expr(f"int(`{output_col}` + 1)"))
    offset_lookup = Lookup(
        numbered_df.groupBy(*by).agg(F.min(output_col).alias("_start")), by
    )
    group_row_number = F.expr(f"int(`{output_col}` - _start + 1)")
    return (
        offset_lookup.attach(numbered_df)
        .withColumn(output_col, group_row_number)
        .drop("_start")
    )
