"""Exact medians for a large number of groups, some of which may be far too large for one task.

The input holds (value, count) rows, so duplicate values add no cost. A small group is sorted by a
single task. For an oversized group, histograms first narrow down the *bracket* (value range) that
contains its median, and only that bracket is sorted. Each histogram pass reads only the oversized
groups, shuffles bin counts, and shrinks a bracket by a factor of about 1000.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farecraft.operators.lookup import Lookup
from farecraft.runtime import materialize

# Maximum number of (value, count) rows of one group that a single task sorts.
MAX_GATHERED = 100_000
BINS = 1024

# Whether the ``n`` sorted values at offset ``start`` include one of the two middle values.
_HOLDS_MIDDLE = "start <= size div 2 AND (size - 1) div 2 < start + n"


def value_range_aggregates(column: str) -> list[Column]:
    """Return the ``size``, ``listings``, ``lo`` and ``hi`` aggregates over value counts."""
    return [
        F.sum("n").alias("size"),
        F.count(column).alias("listings"),
        F.min(column).alias("lo"),
        F.max(column).alias("hi"),
    ]


def exact_medians(
    counts: DataFrame, column: str, keys: list[str], spans: DataFrame
) -> DataFrame:
    """Compute the ``median`` per ``keys`` from materialized counts (``n``) of non-null values.

    A value may appear in multiple rows. ``spans`` holds each group's ``value_range_aggregates``,
    so the caller can compute them as part of an aggregation that it already needs.
    """
    values = counts.select(*keys, F.col(column).alias("x"), "n")
    oversized = spans.filter(F.col("listings") > MAX_GATHERED)
    if oversized.isEmpty():
        return _median_by_sorting(values, keys)

    brackets = Lookup(
        oversized.selectExpr(
            *keys, "size", "lo", "hi", "0L AS below", "listings AS inside"
        ),
        keys,
    )
    small_group_values = brackets.unlisted(values)
    values = materialize(brackets.listed(values))
    over_limit = F.col("inside") > MAX_GATHERED
    while not brackets.table.filter(over_limit).isEmpty():
        candidates = (
            brackets.attach(values).filter(over_limit).filter("x BETWEEN lo AND hi")
        )
        brackets = Lookup(
            brackets.table.filter(~over_limit).unionByName(
                _narrow_brackets(candidates, keys)
            ),
            keys,
        )

    bracketed_values = brackets.attach(values).filter(
        "inside > 0 AND x BETWEEN lo AND hi"
    )
    return (
        brackets.table.filter("inside = 0")
        .selectExpr(*keys, "(lo + hi) / 2 AS median")
        .unionByName(_median_by_sorting(bracketed_values, keys, bracketed=True))
        .unionByName(_median_by_sorting(small_group_values, keys))
    )


def _narrow_brackets(candidates: DataFrame, keys: list[str]) -> DataFrame:
    """Narrow each bracket to the histogram bin that contains the group's median.

    If that bin has one distinct value, or the median falls between two bins, the search ends:
    ``lo`` and ``hi`` are then the middle values, and ``inside`` is 0.
    """
    bin_index = F.expr(
        f"if(x = hi, {BINS}, floor((x - lo) / (hi - lo) * {BINS - 1})) AS slot"
    )
    histogram = candidates.groupBy(*keys, "size", "below", bin_index).agg(
        F.sum("n").alias("n"),
        F.count("*").alias("listings"),
        F.min("x").alias("least"),
        F.max("x").alias("greatest"),
    )
    cumulative_count = F.sum("n").over(Window.partitionBy(*keys).orderBy("slot"))
    return (
        histogram.withColumn("start", F.col("below") + cumulative_count - F.col("n"))
        .filter(_HOLDS_MIDDLE)
        .groupBy(*keys, "size")
        .agg(
            F.expr("if(count(*) = 1, min(least), min(greatest)) AS lo"),
            F.expr("if(count(*) = 1, max(greatest), max(least)) AS hi"),
            F.expr("min(start) AS below"),
            F.expr(
                "if(count(*) = 1 AND min(least) < max(greatest), sum(listings), 0) AS inside"
            ),
        )
    )


def _median_by_sorting(
    values: DataFrame, keys: list[str], bracketed: bool = False
) -> DataFrame:
    """Compute each group's median by sorting its value counts.

    If ``bracketed``, rows carry the full group ``size`` and the value count ``below`` the bracket.
    """
    window = Window.partitionBy(*keys).orderBy("x")
    cumulative_count, total_count = (
        F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, frame_end))
        for frame_end in (Window.currentRow, Window.unboundedFollowing)
    )
    size, offset = (
        (F.col("size"), F.col("below")) if bracketed else (total_count, F.lit(0))
    )
    return (
        values.withColumns(
            {"size": size, "start": offset + cumulative_count - F.col("n")}
        )
        .filter(_HOLDS_MIDDLE)
        .groupBy(*keys)
        .agg(F.expr("(min(x) + max(x)) / 2 AS median"))
    )
