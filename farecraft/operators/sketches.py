"""Approximate statistics of the valid trips, computed from mergeable KLL and HLL sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farecraft.functions.times import format_month
from farecraft.keys import CELL, LEVEL, ZONE
from farecraft.operators.cleaning import PRICE, PriceBounds
from farecraft.settings import DEFAULTS, Settings

WHOLE_PERIOD = "all"
PRICE_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

# KLL sketches of these sizes have rank errors below 0.14% and 0.02% at 99% confidence.
ZONE_SKETCH_SIZE = 2048
TRIM_SKETCH_SIZE = 16_384

# A HyperLogLog sketch with 2 ** 14 buckets has a standard error of 0.8%.
HLL_LOG_BUCKETS = 14

MERGE_SALT_BUCKETS = 256


def _pickup_month() -> Column:
    return F.expr("trunc(date(pickup_hour), 'month') AS month")


def _merge_salt() -> Column:
    """Return a salt for the grouping key, so that no single task has to merge every sketch."""
    return (F.spark_partition_id() % MERGE_SALT_BUCKETS).alias("lane")


def _sketch_prices(valid_df: DataFrame, keys: list[str], sketch_size: int) -> DataFrame:
    salted_sketches = valid_df.groupBy(*keys, _merge_salt()).agg(
        F.count("*").alias("trips"),
        F.kll_sketch_agg_double(PRICE, sketch_size).alias("sketch"),
    )
    return _merge_sketches(salted_sketches, keys, sketch_size)


def _merge_sketches(
    sketches: DataFrame, keys: list[str], sketch_size: int
) -> DataFrame:
    return sketches.groupBy(*keys).agg(
        F.sum("trips").alias("trips"),
        F.kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
    )


def _quantile(p: float) -> Column:
    return F.kll_sketch_get_quantile_double("sketch", F.lit(float(p)))


def approx_trim_bounds(valid_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row with approximate trim bounds and the exact number of trips within them."""
    sketch = _sketch_prices(valid_df, [], TRIM_SKETCH_SIZE).filter("trips > 0")
    quantiles = sketch.select(
        _quantile(settings.trim_lo), _quantile(settings.trim_hi)
    ).first()
    bounds = PriceBounds(*(quantiles or (None, None)))
    return valid_df.agg(
        F.count("*").alias("valid_trips"),
        F.lit(bounds.lo).cast("double").alias("p01"),
        F.lit(bounds.hi).cast("double").alias("p99"),
        F.count_if(bounds.contain_price()).alias("kept_trips"),
    )


def price_sketches(valid_df: DataFrame) -> DataFrame:
    """Return a trip count and a price quantile ``sketch`` per zone and month (``period``)."""
    sketches = _sketch_prices(
        valid_df.select("*", _pickup_month()), [ZONE, "month"], ZONE_SKETCH_SIZE
    )
    return sketches.select(
        ZONE, format_month("month").alias("period"), "trips", "sketch"
    )


def estimate_price_quantiles(sketches: DataFrame) -> DataFrame:
    """Estimate each zone's price quantiles per month, and overall by merging its sketches."""
    merged = _merge_sketches(sketches, [ZONE], ZONE_SKETCH_SIZE)
    all_sketches = sketches.unionByName(
        merged.withColumn("period", F.lit(WHOLE_PERIOD))
    )
    quantiles = [_quantile(p).alias(name) for name, p in PRICE_QUANTILES.items()]
    return all_sketches.select(ZONE, "period", "trips", *quantiles)


def approx_panel_size(valid_df: DataFrame) -> DataFrame:
    """Count trips exactly and estimate distinct cells, levels and zones, per month and overall."""
    grains = {"cells": CELL, "levels": LEVEL, "zones": [ZONE]}
    monthly_sketches = valid_df.groupBy(_pickup_month(), _merge_salt()).agg(
        F.count("*").alias("trips"),
        *(
            F.hll_sketch_agg(F.xxhash64(*key), HLL_LOG_BUCKETS).alias(name)
            for name, key in grains.items()
        ),
    )
    totals = monthly_sketches.rollup("month").agg(
        F.sum("trips").alias("trips"),
        *(F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in grains),
    )
    period = F.coalesce(format_month("month"), F.lit(WHOLE_PERIOD))
    return totals.select(period.alias("period"), "trips", *grains)
