"""Compute exact quantiles over arbitrarily large inputs.

Spark's built-in ``percentile`` collects all distinct values of a group in one task. Here the input
is read once into a table of value counts, and the search over that table stays distributed.

Quantiles are linearly interpolated as ``a + f * (b - a)``, where ``a`` and ``b`` are the sorted
values on either side of the zero-based position ``p * (n - 1)``, and ``f`` is its fractional part.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farecraft.operators.lookup import Lookup
from farecraft.operators.ranking import add_exclusive_cumsum
from farecraft.runtime import materialize

# Doubles span 2,098 octaves (powers of two) per sign, which bounds the initial histogram's size.
BINS_PER_OCTAVE = 32
BINS_PER_REFINEMENT = 8192


class _Bin(NamedTuple):
    """A histogram bin covering ranks ``[start, end)``, built from ``listings`` value-count rows."""

    least: float
    greatest: float
    start: int
    end: int
    listings: int


def value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Count occurrences (``n``) of each value. Duplicates are aggregated before the shuffle."""
    return df.groupBy(*by, column).agg(F.count("*").alias("n"))


def exact_quantiles(
    df: DataFrame, column: str, probs: Sequence[float]
) -> list[float | None]:
    """Return a column's exact quantiles, ignoring null and NaN. All are None if no values remain."""
    return quantiles_of_counts(materialize(value_counts(df, column)), column, probs)


def quantiles_of_counts(
    counts: DataFrame, column: str, probs: Sequence[float]
) -> list[float | None]:
    """Compute ``exact_quantiles`` from stored value counts, which may have several rows per value.

    A coarse histogram locates the bins containing the target ranks. Only those are refined, until
    each contains one distinct value. This usually takes one extra pass, and at most four.
    """
    if not all(0 <= p <= 1 for p in probs):
        raise ValueError(f"quantiles lie between 0 and 1, got {list(probs)}")
    values_df = counts.selectExpr(f"double(`{column}`) AS value", "n").dropna()
    log_bin_expr = f"struct(signum(value), floor(log2(abs(value)) * {BINS_PER_OCTAVE}))"
    bins = _build_histogram(
        values_df, F.expr(f"struct(0L AS start, {log_bin_expr} AS slot)")
    )
    if not bins:
        return [None] * len(probs)

    positions = [p * (bins[-1].end - 1) for p in probs]
    target_ranks = {
        round_fn(pos) for pos in positions for round_fn in (math.floor, math.ceil)
    }
    value_by_rank: dict[int, float] = {}
    while True:
        bin_by_rank = {
            i: next(b for b in bins if b.start <= i < b.end)
            for i in target_ranks - value_by_rank.keys()
        }
        value_by_rank |= {
            i: b.least for i, b in bin_by_rank.items() if b.least == b.greatest
        }
        bins_to_refine = {b for i, b in bin_by_rank.items() if i not in value_by_rank}
        if not bins_to_refine:
            break
        bins = _build_histogram(values_df, _split(bins_to_refine))

    intervals = [
        (value_by_rank[math.floor(pos)], value_by_rank[math.ceil(pos)], pos % 1)
        for pos in positions
    ]
    return [a if a == b else a + fraction * (b - a) for a, b, fraction in intervals]


def _split(bins: set[_Bin]) -> Column:
    """Return a value's sub-bin key (parent ``start``, ``slot``), or null if outside ``bins``."""
    value = F.col("value")
    cases = []
    for b in sorted(bins):
        sub_bin = value
        if b.listings > BINS_PER_REFINEMENT:
            sub_bin = F.rint(
                (value - b.least) / (b.greatest - b.least) * BINS_PER_REFINEMENT
            )
        bin_key = F.struct(
            F.lit(b.start).cast("long").alias("start"), sub_bin.alias("slot")
        )
        cases.append(F.when(value.between(b.least, b.greatest), bin_key))
    return F.coalesce(*cases)


def _build_histogram(values_df: DataFrame, bin_key: Column) -> list[_Bin]:
    """Collect the non-empty bins in ascending order, each with the rank range it covers."""
    rows = (
        values_df.withColumn("place", bin_key)
        .filter("place IS NOT NULL")
        .groupBy("place")
        .agg(F.min("value").alias("least"), F.max("value"), F.sum("n"), F.count("*"))
        .collect()
    )
    bins, next_start_by_parent = [], {}
    for (parent_start, _), min_value, max_value, n, row_count in sorted(
        rows, key=lambda row: row.least
    ):
        start = next_start_by_parent.get(parent_start, parent_start)
        next_start_by_parent[parent_start] = start + n
        bins.append(_Bin(min_value, max_value, start, start + n, row_count))
    return bins


def rank_values(counts: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Prepare value counts for ``ranked_quantile``, for groups of any size.

    Adds ``below`` (the count of smaller values in the group), and the ``group_size`` and
    ``group_mean`` of the group's non-null values. Rows that count nulls are kept with zero weight.
    """
    weight = F.expr(f"if(`{column}` IS NULL, 0, n)")
    cumulative_df = add_exclusive_cumsum(counts, [*by, column], weight, "below")
    mean = F.expr(f"sum(`{column}` * n)") / F.sum(weight)
    group_stats_df = cumulative_df.groupBy(*by).agg(
        F.min("below").alias("_start"),
        F.sum(weight).alias("group_size"),
        F.when(F.count(column) > 1, mean).otherwise(F.min(column)).alias("group_mean"),
    )
    ranked_df = Lookup(group_stats_df, by).attach(cumulative_df)
    return ranked_df.withColumn("below", F.expr("below - _start")).drop("_start")


def ranked_quantile(column: str, p: float) -> Column:
    """Return a constant-memory aggregate for the exact quantile of a ``rank_values`` group."""
    position = F.lit(float(p)) * F.expr("group_size - 1")
    a, b = (
        F.max(F.when(F.col("below") <= round_fn(position), F.col(column)))
        for round_fn in (F.floor, F.ceil)
    )
    return F.when(a == b, a).otherwise(a + F.max(position % 1) * (b - a))
