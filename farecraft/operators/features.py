"""Feature engineering: transform panel cells into model inputs.

Fitted statistics (reference prices, scaling divisors, vocabularies) come from training cells only.
Window partitions are bounded regardless of trip skew: a level has at most one cell per date, and a
zone at most one per hour of the period.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farecraft.functions.numbers import clip_lower, sum_or_zero
from farecraft.functions.times import timestamp_ntz_lit
from farecraft.keys import LEVEL, ZONE
from farecraft.operators.lookup import Lookup
from farecraft.operators.panel import MEDIAN, PAYMENT_CODES
from farecraft.operators.ranking import add_row_numbers
from farecraft.runtime import run_concurrently
from farecraft.settings import DEFAULTS, Settings

# A feature with a smaller standard deviation is treated as constant and is not scaled.
MIN_DEVIATION = 1e-12

_IS_TRAINING = "split = 'train'"


def speed_proxy(panel: DataFrame) -> DataFrame:
    """Add ``avg_speed_mph``: mean distance divided by mean duration, a proxy for congestion."""
    speed = F.expr("try_divide(avg_distance, avg_duration_min / 60)")
    return panel.withColumn("avg_speed_mph", speed)


def is_plausible_speed(lo: float, hi: float) -> Column:
    """Return whether a cell's speed lies strictly between ``lo`` and ``hi``."""
    speed = F.col("avg_speed_mph")
    return (speed > lo) & (speed < hi)


def filter_speed(cells: DataFrame, lo: float, hi: float) -> DataFrame:
    """Drop cells with an implausible speed, which indicates a meter fault."""
    return cells.filter(is_plausible_speed(lo, hi))


def log_features(cells: DataFrame, floor: float) -> DataFrame:
    """Add the log of price, and of distance, duration and speed clipped below at ``floor``."""
    input_cols = {
        "log_distance": "avg_distance",
        "log_duration": "avg_duration_min",
        "log_speed": "avg_speed_mph",
    }
    logs = {
        name: F.log(clip_lower(F.col(column), floor))
        for name, column in input_cols.items()
    }
    return cells.withColumns({"log_price": F.log("avg_fare_per_mile"), **logs})


def split_train_holdout(cells: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``split``: ``train`` before the cutoff and ``holdout`` at or after it.

    Low-volume cells before the cutoff are dropped as too noisy. All holdout cells are kept.
    """
    split = F.when(
        F.col("pickup_hour") >= timestamp_ntz_lit(settings.cutoff), "holdout"
    ).when(F.col("trips") >= settings.min_train_trips, "train")
    return cells.withColumn("split", split).filter("split IS NOT NULL")


def training(cells: DataFrame) -> DataFrame:
    """Return the training cells."""
    return cells.filter(_IS_TRAINING)


def holdout(cells: DataFrame) -> DataFrame:
    """Return the holdout cells."""
    return cells.filter("split = 'holdout'")


def zone_hour_key(cells: DataFrame) -> DataFrame:
    """Add ``zone_hour``, a level label such as ``77_8``. Joins use the two numeric keys instead."""
    return cells.withColumn("zone_hour", F.concat_ws("_", *LEVEL))


def center_price(cells: DataFrame) -> DataFrame:
    """Add ``log_price_zh``: log price minus the level's ``mean_log_price``, or 0 if it is null."""
    return cells.withColumn(
        "log_price_zh", F.expr("coalesce(log_price - mean_log_price, 0)")
    )


def cell_features(panel: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the training and holdout cells with their row-level features.

    No model uses the median or the payment shares. Dropping them saves computing and storing them.
    """
    return (
        panel.drop(MEDIAN, *PAYMENT_CODES)
        .transform(speed_proxy)
        .transform(filter_speed, settings.min_speed_mph, settings.max_speed_mph)
        .transform(split_train_holdout, settings)
        .transform(log_features, settings.log_floor)
    )


def model_cells(panel: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the training and holdout cells, with log price centred on the level's training mean.

    ``mean_log_price`` is null exactly for the levels that have no training cell.
    """
    mean = F.expr(f"avg(if({_IS_TRAINING}, log_price, NULL))").over(
        Window.partitionBy(*LEVEL)
    )
    return center_price(
        cell_features(panel, settings).withColumn("mean_log_price", mean)
    )


def reference_price(train: DataFrame) -> DataFrame:
    """Compute each level's reference price: the unweighted geometric mean over training cells."""
    levels = train.groupBy(*LEVEL).agg(
        F.count("*").alias("train_cells"),
        F.sum("trips").alias("train_trips"),
        F.avg("log_price").alias("mean_log_price"),
    )
    return levels.withColumn("usual_price", F.exp("mean_log_price"))


def distinct_levels(train: DataFrame, keys: list[str]) -> DataFrame:
    """Return the distinct values of ``keys`` in the training data."""
    return train.select(*keys).distinct()


def keep_seen_zones(cells: DataFrame) -> DataFrame:
    """Return the holdout cells whose zone has a training cell at any hour of day."""
    return holdout(cells).join(
        distinct_levels(training(cells), [ZONE]), ZONE, "left_semi"
    )


def keep_seen_levels(cells: DataFrame) -> DataFrame:
    """Return the holdout cells whose zone has a training cell at the same hour of day."""
    return holdout(cells).filter("mean_log_price IS NOT NULL")


def unseen_cell_count(cells: DataFrame) -> DataFrame:
    """Count holdout data dropped by ``keep_seen_zones`` and ``keep_seen_levels``, one row each."""
    level_counts = cells.groupBy(*LEVEL).agg(
        F.expr(f"bool_or({_IS_TRAINING}) AS trained"),
        F.expr(f"count_if(NOT {_IS_TRAINING}) AS cells"),
        F.expr(f"sum(if({_IS_TRAINING}, 0, trips)) AS trips"),
    )
    totals = level_counts.groupingSets([[ZONE], LEVEL], *LEVEL).agg(
        F.expr("if(grouping(hour) = 1, 'zone', 'level') AS match_on"),
        F.bool_or("trained").alias("trained"),
        F.sum("cells").alias("cells"),
        F.sum("trips").alias("trips"),
    )

    def count_dropped(match_on: str) -> Column:
        at_grain = F.col("match_on") == match_on
        is_dropped = at_grain & ~F.col("trained")
        return F.struct(
            F.lit(match_on).alias("match_on"),
            F.count_if(at_grain & F.col("trained")).alias("trained_keys"),
            sum_or_zero(F.when(at_grain, F.col("cells"))).alias("holdout_cells"),
            sum_or_zero(F.when(is_dropped, F.col("cells"))).alias("dropped_cells"),
            sum_or_zero(F.when(is_dropped, F.col("trips"))).alias("dropped_trips"),
        )

    return totals.agg(
        F.array(count_dropped("zone"), count_dropped("level")).alias("rows")
    ).select(F.inline("rows"))


def feature_divisor(feature: str) -> Column:
    """Aggregate to the population standard deviation, or 1 for a constant or empty feature."""
    stddev = F.stddev_pop(feature)
    return F.when(stddev >= MIN_DEVIATION, stddev).otherwise(1.0)


def scale_features(
    cells: DataFrame, train: DataFrame, outputs: Mapping[str, str]
) -> DataFrame:
    """Add each feature divided by its training stddev, uncentred, under its name in ``outputs``."""
    divisors = train.agg(
        *(feature_divisor(feature).alias(feature) for feature in outputs)
    ).first()
    return cells.withColumns(
        {name: F.col(feature) / divisors[feature] for feature, name in outputs.items()}
    )


def encode_categories(
    cells: DataFrame, train: DataFrame, outputs: Mapping[str, str]
) -> DataFrame:
    """Add each category's zero-based index among its sorted training values, null if unseen.

    The index represents a one-hot vector, and null represents the all-zero vector.
    """

    def build_vocabulary(category: str, name: str) -> Lookup:
        indexed = add_row_numbers(distinct_levels(train, [category]), [category], name)
        return Lookup(indexed.withColumn(name, F.col(name) - 1), [category])

    builders = [
        partial(build_vocabulary, category, name) for category, name in outputs.items()
    ]
    for vocabulary in run_concurrently(cells.sparkSession, *builders):
        cells = vocabulary.attach(cells)
    return cells
