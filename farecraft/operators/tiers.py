"""Rank zones by demand and assign them to the core, mid and outer tiers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farecraft.functions.numbers import sum_or_zero
from farecraft.functions.times import format_month, timestamp_ntz_lit
from farecraft.keys import ZONE
from farecraft.operators.features import is_plausible_speed, speed_proxy
from farecraft.operators.ranking import add_row_numbers, get_top_k_rows
from farecraft.settings import DEFAULTS, Settings


def zone_volume(cells: DataFrame) -> DataFrame:
    """Sum ``trips`` per zone."""
    return cells.groupBy(ZONE).agg(F.sum("trips").alias("trips"))


def top_zones(cells: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` zones by trips, with their ``zone_rank``. Ties go to the smaller id."""
    return get_top_k_rows(zone_volume(cells), [F.desc("trips"), ZONE], k, "zone_rank")


def rank_zones(volumes: DataFrame, *partition_cols: str) -> DataFrame:
    """Add ``zone_rank`` using the ``top_zones`` ordering. Zones with no trips get a null rank."""
    ranked = add_row_numbers(
        volumes, [F.desc("trips"), ZONE], "zone_rank", partition_cols
    )
    return ranked.withColumn("zone_rank", F.expr("if(trips > 0, zone_rank, NULL)"))


def _tier(settings: Settings) -> Column:
    rank = F.col("zone_rank")
    return (
        F.when(rank <= settings.core_max_rank, "core")
        .when(rank <= settings.mid_max_rank, "mid")
        .otherwise("outer")
    )


def get_core_and_mid_zones(
    train: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the core and mid zones with their ``zone_seg`` (at most ``mid_max_rank`` rows)."""
    return top_zones(train, settings.mid_max_rank).select(
        ZONE, _tier(settings).alias("zone_seg")
    )


def assign_zone_tier(cells: DataFrame, leaders: DataFrame) -> DataFrame:
    """Add each cell's segment. Zones not in ``get_core_and_mid_zones`` default to outer."""
    return cells.join(F.broadcast(leaders), ZONE, "left").withColumns(
        {
            "zone_seg": F.expr("coalesce(zone_seg, 'outer')"),
            "rush_seg": F.col("rush_hour"),
        }
    )


def _sum_eligible_trips(
    panel: DataFrame, period_filters: dict[str, Column], settings: Settings
) -> DataFrame:
    """Sum each zone's trips in cells eligible for training, with one column per period."""
    is_eligible = (F.col("trips") >= settings.min_train_trips) & is_plausible_speed(
        settings.min_speed_mph, settings.max_speed_mph
    )
    agg_exprs = [
        sum_or_zero(F.when(is_eligible & in_period, F.col("trips"))).alias(name)
        for name, in_period in period_filters.items()
    ]
    return speed_proxy(panel).groupBy(ZONE).agg(*agg_exprs)


def _before_cutoff(settings: Settings) -> Column:
    return F.col("pickup_hour") < timestamp_ntz_lit(settings.cutoff)


def zone_tiers(panel: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the training trip count, rank and tier of every zone in the panel."""
    volumes = _sum_eligible_trips(panel, {"trips": _before_cutoff(settings)}, settings)
    return rank_zones(volumes).select(
        ZONE,
        F.col("trips").alias("train_trips"),
        "zone_rank",
        _tier(settings).alias("zone_seg"),
    )


def compute_tier_stability(
    panel: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each zone's tier per month, with the previous month's tier and the policy tier."""
    period_filters = {
        month: format_month("pickup_hour") == month for month in settings.months
    }
    period_filters["training"] = _before_cutoff(settings)
    volumes = _sum_eligible_trips(panel, period_filters, settings).unpivot(
        ZONE, list(period_filters), "span", "trips"
    )
    zone_window = Window.partitionBy(ZONE)
    return (
        rank_zones(volumes, "span")
        .withColumn("zone_seg", _tier(settings))
        .withColumn(
            "policy_seg",
            F.expr("max(if(span = 'training', zone_seg, NULL))").over(zone_window),
        )
        .filter("span != 'training'")
        .select(
            ZONE,
            F.col("span").alias("pickup_month"),
            "trips",
            "zone_rank",
            "zone_seg",
            F.lag("zone_seg").over(zone_window.orderBy("span")).alias("previous_seg"),
            "policy_seg",
        )
    )
