"""Bootstrap confidence interval for the total uplift, resampling holdout days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farecraft.functions.numbers import percent_change
from farecraft.operators.policy import filter_recommended
from farecraft.runtime import create_small_dataframe

_SCHEMA = "days bigint, uplift_total_pct double, ci_lo double, ci_hi double"


def uplift_interval(
    policy: DataFrame, resamples: int = 10_000, confidence: float = 0.95, seed: int = 0
) -> DataFrame:
    """Return one row with the worst-case uplift and its percentile bootstrap interval.

    Whole days are resampled because cells on the same day share weather and events. Cells are first
    aggregated to one row per holdout day. Sampling is hash-based, so it is the same on any cluster.
    """
    spark = policy.sparkSession
    daily_totals = (
        filter_recommended(policy)
        .groupBy(F.to_date("pickup_hour"))
        .agg(F.sum("baseline_revenue"), F.sum("worst_case_revenue_at_factor"))
        .collect()
    )
    if not daily_totals:
        return create_small_dataframe(spark, [(0, None, None, None)], _SCHEMA)
    day_rows = [
        (day, *revenues) for day, (_, *revenues) in enumerate(sorted(daily_totals))
    ]
    days = create_small_dataframe(
        spark, day_rows, "day bigint, baseline double, worst_case double"
    )

    draws = spark.range(resamples * len(daily_totals)).select(
        (F.col("id") % resamples).alias("resample"),
        F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(len(daily_totals))).alias("day"),
    )
    uplift = percent_change(F.sum("worst_case"), F.sum("baseline")).alias(
        "uplift_total_pct"
    )
    resampled = draws.join(F.broadcast(days), "day").groupBy("resample").agg(uplift)
    tail_prob = (1 - confidence) / 2
    interval = resampled.agg(
        F.percentile("uplift_total_pct", [tail_prob, 1 - tail_prob])
    )
    return (
        days.agg(F.count("*").alias("days"), uplift)
        .withColumn("ci", interval.scalar())
        .selectExpr("days", "uplift_total_pct", "ci[0] AS ci_lo", "ci[1] AS ci_hi")
    )
