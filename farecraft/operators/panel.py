"""Build the demand panel: one row (cell) per zone and pickup hour with at least one clean trip."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farecraft.keys import CELL
from farecraft.operators.cleaning import PRICE, calendar_flags, calendar_parts
from farecraft.operators.medians import exact_medians, value_range_aggregates
from farecraft.runtime import materialize, stored
from farecraft.settings import DEFAULTS, Settings
from farecraft.sources.trips import has_payment_type

MEDIAN = "median_fare_per_mile"

PANEL_TYPES = {
    "pickup_hour": "timestamp_ntz",
    "pulocationid": "bigint",
    "avg_fare_per_mile": "double",
    MEDIAN: "double",
    "avg_distance": "double",
    "avg_duration_min": "double",
    "hour": "int",
    "day_of_week": "int",
    "is_weekend": "int",
    "rush_hour": "int",
    "trips": "bigint",
    "share_cash": "double",
    "share_card": "double",
    "low_trips_flag": "int",
}
PANEL_INPUTS = [*CELL, PRICE, "trip_distance", "trip_duration_min", "payment_type"]
PRICE_SUMS_SCHEMA = (
    f"pickup_hour timestamp_ntz, pulocationid bigint, {PRICE} double, n bigint, miles double, "
    "minutes double, n_share_cash bigint, n_share_card bigint"
)

# Maps each payment share column to the meter's payment_type code.
PAYMENT_CODES = {"share_cash": 2, "share_card": 1}
_MEASURES = ["miles", "minutes", *(f"n_{share_col}" for share_col in PAYMENT_CODES)]


def payment_mix(trips_df: DataFrame) -> list[Column]:
    """Return aggregates for cash and card shares of all trips, null if no source has payments."""
    if not has_payment_type(trips_df):
        return [F.expr(f"double(NULL) AS {share_col}") for share_col in PAYMENT_CODES]
    return [
        F.expr(f"count_if(payment_type = {code}) / count(*) AS {share_col}")
        for share_col, code in PAYMENT_CODES.items()
    ]


def low_volume_flag(cells: DataFrame, threshold: int) -> DataFrame:
    """Add ``low_trips_flag``: 1 for cells with too few trips for reliable means."""
    return cells.withColumn("low_trips_flag", (F.col("trips") < threshold).cast("int"))


def _with_flags(cells: DataFrame, settings: Settings) -> DataFrame:
    """Add the calendar columns (computed per cell, not per trip) and the low-volume flag."""
    return (
        cells.transform(calendar_parts)
        .transform(calendar_flags, settings.weekend_days, settings.rush_hours)
        .transform(low_volume_flag, settings.low_volume_trips)
    )


def _cells(trips_df: DataFrame, settings: Settings, *extra_aggs: Column) -> DataFrame:
    """Aggregate trips into cells with every panel column except the median."""
    cells = trips_df.groupBy(*CELL).agg(
        F.avg(PRICE).alias("avg_fare_per_mile"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("trip_duration_min").alias("avg_duration_min"),
        F.count("*").alias("trips"),
        *payment_mix(trips_df),
        *extra_aggs,
    )
    return _with_flags(cells, settings)


def build_mean_panel(trips_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the panel without the median, which the models and the policy do not need.

    Only partial aggregates are shuffled, so cells can be any size. Also supports streaming input.
    """
    return _cells(trips_df, settings).select(
        *(name for name in PANEL_TYPES if name != MEDIAN)
    )


def approx_median_panel(
    trips_df: DataFrame, settings: Settings = DEFAULTS, rank_error: float = 0.005
) -> DataFrame:
    """Build the panel in one pass, with approximate medians within ``rank_error`` in rank."""
    median = F.percentile_approx(PRICE, 0.5, round(1 / rank_error))
    return _cells(trips_df, settings, median.alias(MEDIAN)).select(*PANEL_TYPES)


def price_sums(trips_df: DataFrame) -> DataFrame:
    """Pre-aggregate trips by cell and price into the counts and sums the full panel needs.

    The result can still be trimmed by price, and results from separate batches can be unioned.
    """
    aggs = [
        "count(*) AS n",
        "sum(trip_distance) AS miles",
        "sum(trip_duration_min) AS minutes",
    ]
    payment_expr = "payment_type" if has_payment_type(trips_df) else "NULL"
    aggs += [
        f"count_if({payment_expr} = {code}) AS n_{share_col}"
        for share_col, code in PAYMENT_CODES.items()
    ]
    return trips_df.groupBy(*CELL, PRICE).agg(*map(F.expr, aggs))


def price_counts(sums_df: DataFrame) -> DataFrame:
    """Roll up ``price_sums`` to the trip count (``n``) per price, used to compute trim bounds."""
    return sums_df.groupBy(PRICE).agg(F.sum("n").alias("n"))


def aggregate_cell_totals(sums_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Roll up ``price_sums`` to cell totals, including ``value_range_aggregates`` of the price."""
    return sums_df.groupBy(*CELL).agg(
        F.expr(f"sum({PRICE} * n) AS prices"),
        *(F.sum(name).alias(name) for name in _MEASURES),
        *value_range_aggregates(PRICE),
        *extra_aggs,
    )


def merge_totals(
    totals_df: DataFrame, other_totals_df: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Merge two ``aggregate_cell_totals`` results into totals for the combined trips."""
    combined_df = totals_df.unionByName(other_totals_df, allowMissingColumns=True)
    return combined_df.groupBy(*CELL).agg(
        *(
            F.sum(name).alias(name)
            for name in ("prices", *_MEASURES, "size", "listings")
        ),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        *extra_aggs,
    )


def build_panel_from_sums(
    sums_df: DataFrame,
    has_payment_data: bool,
    settings: Settings,
    totals_df: DataFrame | None = None,
) -> DataFrame:
    """Build the full panel from stored ``price_sums``, with exact medians for any cell size.

    If ``totals_df`` (a materialized ``aggregate_cell_totals`` result) is provided, ``sums_df`` is
    read only to compute the medians.
    """
    if totals_df is None:
        totals_df = materialize(aggregate_cell_totals(sums_df))
    share_denominator = "size" if has_payment_data else "double(NULL)"
    cells = totals_df.selectExpr(
        *CELL,
        "prices / size AS avg_fare_per_mile",
        "miles / size AS avg_distance",
        "minutes / size AS avg_duration_min",
        "size AS trips",
        *(
            f"n_{share_col} / {share_denominator} AS {share_col}"
            for share_col in PAYMENT_CODES
        ),
    )
    medians_df = exact_medians(sums_df, PRICE, CELL, totals_df).withColumnRenamed(
        "median", MEDIAN
    )
    return _with_flags(cells.join(medians_df, CELL), settings).select(*PANEL_TYPES)


def zone_hour_panel(trips_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the full panel with a single scan of the trips."""
    return build_panel_from_sums(
        stored(price_sums(trips_df)), has_payment_type(trips_df), settings
    )
