"""Data quality reports: rejected rows, rejection reasons and sensitivity to the trim bounds."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farecraft.functions.numbers import sum_or_zero
from farecraft.functions.times import format_month, timestamp_ntz_lit
from farecraft.keys import CELL
from farecraft.operators.cleaning import (
    PRICE,
    PriceBounds,
    first_failed_rule,
    unit_price,
)
from farecraft.operators.quantiles import quantiles_of_counts, value_counts
from farecraft.runtime import run_concurrently, materialize
from farecraft.settings import DEFAULTS, Settings
from farecraft.sources.trips import PICKUP

TAILS_PERMILLE = (0, 5, 10, 25, 50)


def build_trip_profile(trips_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count (``n``) invalid trips by ``reason`` and valid trips by price.

    Both the trim bounds and the quality report derive from this small table, so they share one
    pass over the trips. Profiles are additive across files.
    """
    validated_df = unit_price(trips_df).withColumn(
        "reason", first_failed_rule(settings)
    )
    masked_df = validated_df.withColumn(
        PRICE, F.expr(f"if(reason IS NULL, {PRICE}, NULL)")
    )
    return value_counts(masked_df, PRICE, by=["reason"])


def compute_bounds_from_profile(
    profile_df: DataFrame, settings: Settings = DEFAULTS
) -> PriceBounds:
    """Compute the price trim bounds from a stored trip profile."""
    return PriceBounds(
        *quantiles_of_counts(profile_df, PRICE, [settings.trim_lo, settings.trim_hi])
    )


def quality_funnel(profile_df: DataFrame, bounds: PriceBounds) -> DataFrame:
    """Count the rows remaining after each cleaning stage, as ``metric`` and ``value``."""
    stage_filters = {
        "rows_original": F.lit(True),
        "rows_after_base_rules": F.expr("reason IS NULL OR reason = 'min_distance'"),
        "rows_after_min_dist": F.expr("reason IS NULL"),
        "rows_after_fpmile_clip": bounds.contain_price(),
    }
    aggs = [
        sum_or_zero(F.when(condition, F.col("n"))).alias(name)
        for name, condition in stage_filters.items()
    ]
    return profile_df.agg(*aggs).unpivot([], list(stage_filters), "metric", "value")


def summarize_trim(profile_df: DataFrame, bounds: PriceBounds) -> DataFrame:
    """Return one row with the valid trip count, the bounds and the trip count beyond each bound."""
    lo, hi = (F.lit(bound).cast("double") for bound in bounds)
    return profile_df.filter("reason IS NULL").agg(
        sum_or_zero("n").alias("valid_trips"),
        lo.alias("p01"),
        hi.alias("p99"),
        sum_or_zero(F.when(F.col(PRICE) < lo, F.col("n"))).alias("trips_below"),
        sum_or_zero(F.when(F.col(PRICE) > hi, F.col("n"))).alias("trips_above"),
    )


def get_rejected_trips(
    trips_df: DataFrame, bounds: PriceBounds, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rows dropped by cleaning, with the first failed rule as ``reason``."""
    price = F.col(PRICE)
    outlier_reason = F.when(price < bounds.lo, "price_low").when(
        price > bounds.hi, "price_high"
    )
    return (
        unit_price(trips_df)
        .withColumn("reason", F.coalesce(first_failed_rule(settings), outlier_reason))
        .filter("reason IS NOT NULL")
        .drop(PRICE)
    )


def count_validation_outcomes(
    trips_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return total and out-of-month row counts and pickup range per ``file_month`` and outcome."""
    outcome = F.coalesce(first_failed_rule(settings), F.lit("valid"))
    return trips_df.groupBy("file_month", outcome.alias("outcome")).agg(
        F.count("*").alias("row_count"),
        F.count_if(format_month(PICKUP) != F.col("file_month")).alias("off_month_rows"),
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
    )


def trim_sensitivity(
    valid_df: DataFrame,
    settings: Settings = DEFAULTS,
    tails_permille: Sequence[int] = TAILS_PERMILLE,
    training_basis: str = "before_cutoff",
) -> DataFrame:
    """Count the trips and cells retained after trimming, one row per ``basis`` and tail size.

    Bounds are computed from all valid trips (basis ``all``) and from those before the cutoff, which
    avoids leaking holdout prices. All variants are counted in the same pass.
    """
    flagged_df = valid_df.withColumn(
        "early", F.col(PICKUP) < timestamp_ntz_lit(settings.cutoff)
    )
    counts = materialize(value_counts(flagged_df, PRICE, by=["early"]))
    counts_by_basis = {"all": counts, training_basis: counts.filter("early")}
    probs = [
        permille / 1000 for tail in tails_permille for permille in (tail, 1000 - tail)
    ]
    quantile_jobs = [
        partial(quantiles_of_counts, df, PRICE, probs)
        for df in counts_by_basis.values()
    ]
    variants = [
        (basis, tail, PriceBounds(lo, hi))
        for basis, quantiles in zip(
            counts_by_basis, run_concurrently(valid_df.sparkSession, *quantile_jobs)
        )
        for tail, lo, hi in zip(tails_permille, quantiles[::2], quantiles[1::2])
    ]

    cell_aggs, variant_aggs = [], []
    for i, (basis, tail, bounds) in enumerate(variants):
        in_bounds_price = F.when(bounds.contain_price(), F.col(PRICE))
        cell_aggs += [
            F.count(in_bounds_price).alias(f"n{i}"),
            F.sum(in_bounds_price).alias(f"sum{i}"),
        ]
        variant_aggs.append(
            F.struct(
                F.lit(basis).alias("basis"),
                F.lit(tail).alias("tail_permille"),
                F.lit(bounds.lo).cast("double").alias("price_lo"),
                F.lit(bounds.hi).cast("double").alias("price_hi"),
                sum_or_zero(f"n{i}").alias("kept_trips"),
                F.try_divide(F.sum(f"sum{i}"), F.sum(f"n{i}")).alias(
                    "avg_fare_per_mile"
                ),
                F.count_if(F.col(f"n{i}") > 0).alias("cells"),
                F.count_if(F.col(f"n{i}") >= settings.min_train_trips).alias(
                    "cells_of_ten"
                ),
            )
        )
    cells = valid_df.groupBy(*CELL).agg(*cell_aggs)
    return cells.agg(F.array(*variant_aggs).alias("variants")).select(
        F.inline("variants")
    )
