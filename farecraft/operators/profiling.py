"""Summary statistics and chart data. All results are DataFrames; nothing is plotted here."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farecraft.functions.numbers import finite_or_null, sum_or_zero
from farecraft.keys import CELL, ZONE
from farecraft.operators.quantiles import rank_values, ranked_quantile, value_counts
from farecraft.operators.ranking import get_top_k_rows
from farecraft.runtime import create_small_dataframe

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
HISTOGRAM_SCHEMA = "slot int, bin_lo double, bin_hi double, value bigint"


def describe_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute missing counts, mean, sample stddev, min, max and exact quartiles of numeric columns.

    Returns one row per ``by`` group and ``column_name``, using one pass over ``df``. Non-finite
    values count as missing.
    """
    group_keys = [*by, "column_name"]
    finite_values = F.array(
        *(finite_or_null(F.col(name).cast("double")) for name in columns)
    )
    values_df = df.select(*by, F.posexplode(finite_values).alias("position", "value"))
    counts = value_counts(values_df, "value", by=[*by, "position"])
    labeled_df = counts.withColumn(
        "column_name", F.get(F.lit(list(columns)), "position")
    )
    sum_of_squares = "sum(n * (value - group_mean) * (value - group_mean))"
    return (
        rank_values(labeled_df, "value", by=group_keys)
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(n) - max(group_size) AS n_missing"),
            F.max("group_size").alias("n_present"),
            F.max("group_mean").alias("mean"),
            F.expr(f"sqrt(try_divide({sum_of_squares}, max(group_size) - 1)) AS std"),
            F.min("value").alias("minimum"),
            *(ranked_quantile("value", p).alias(name) for name, p in QUARTILES.items()),
            F.max("value").alias("maximum"),
        )
    )


def panel_extent() -> list[Column]:
    """Return aggregates for the cell count, first and last pickup hour, and total trips."""
    return [
        F.count("*").alias("cells"),
        F.min("pickup_hour").alias("first_hour"),
        F.max("pickup_hour").alias("last_hour"),
        sum_or_zero("trips").alias("total_trips"),
    ]


def panel_summary(panel_df: DataFrame) -> DataFrame:
    """Return one row with the panel's size, time range and distribution of trips per cell.

    ``percentile`` is safe here: N trips produce at most sqrt(2 N) distinct cell sizes.
    """
    quartiles = F.percentile("trips", list(QUARTILES.values()))
    return panel_df.agg(
        *panel_extent(),
        F.avg("trips").alias("mean"),
        F.stddev_samp("trips").alias("std"),
        F.expr("double(min(trips)) AS minimum"),
        *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
        F.expr("double(max(trips)) AS maximum"),
    )


def busiest_cells(panel_df: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` cells with the most trips, breaking ties by ascending hour, then zone."""
    cells = panel_df.select(*CELL, "trips", "avg_fare_per_mile")
    return get_top_k_rows(cells, [F.desc("trips"), *CELL], k, "cell_rank")


def quietest_cells(panel_df: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` cells with the fewest trips, breaking ties by ascending hour, then zone."""
    cells = panel_df.select(*CELL, "trips", "avg_fare_per_mile", "low_trips_flag")
    return get_top_k_rows(cells, ["trips", *CELL], k, "cell_rank")


def histogram(df: DataFrame, column: str, num_bins: int) -> DataFrame:
    """Count rows (``value``) in equal-width bins from the column's minimum to its maximum.

    The last bin includes its upper edge and empty bins are kept. For a constant column, the range
    is widened by 0.5 on each side.
    """
    spark = df.sparkSession
    values_df = df.selectExpr(f"double(`{column}`) AS x").filter("x IS NOT NULL")
    lo, hi = values_df.agg(F.min("x"), F.max("x")).first()
    if lo is None:
        return create_small_dataframe(spark, [], HISTOGRAM_SCHEMA)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    bin_expr = F.least(
        F.floor(num_bins * (F.col("x") - lo) / (hi - lo)), F.lit(num_bins - 1)
    )
    binned_df = values_df.select(bin_expr.alias("slot"), F.lit(1).alias("value"))
    all_bins_df = spark.range(num_bins, numPartitions=1).selectExpr(
        "id AS slot", "0 AS value"
    )
    bin_index = F.col("slot")
    bin_width = (hi - lo) / num_bins
    return (
        binned_df.unionByName(all_bins_df)
        .groupBy("slot")
        .agg(F.sum("value").alias("value"))
        .select(
            bin_index.cast("int"),
            (lo + bin_index * bin_width).alias("bin_lo"),
            F.when(bin_index == num_bins - 1, hi)
            .otherwise(lo + (bin_index + 1) * bin_width)
            .alias("bin_hi"),
            "value",
        )
    )


def demand_by_weekday_hour(panel_df: DataFrame) -> DataFrame:
    """Sum trips for each observed combination of weekday and hour of day."""
    return panel_df.groupBy("day_of_week", "hour").agg(F.sum("trips").alias("trips"))


def demand_pivot(panel_df: DataFrame) -> DataFrame:
    """Pivot total trips to a row per weekday and columns ``h0`` to ``h23``, null if unobserved."""
    hours = range(24)
    pivoted_df = panel_df.groupBy("day_of_week").pivot("hour", list(hours)).sum("trips")
    return pivoted_df.toDF("day_of_week", *(f"h{hour}" for hour in hours))


def union_charts(charts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the four exploratory charts into a long table keyed by ``chart`` and ``slot``."""
    normalized_charts = {
        **charts,
        "weekday_hour": charts["weekday_hour"].selectExpr(
            "24 * day_of_week + hour AS slot", "trips AS value"
        ),
        "top_zones": charts["top_zones"].selectExpr(
            "zone_rank AS slot", ZONE, "trips AS value"
        ),
    }
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (df.withColumn("chart", F.lit(name)) for name, df in normalized_charts.items()),
    )
    return combined_df.select("chart", "slot", "bin_lo", "bin_hi", ZONE, "value")
