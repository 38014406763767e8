"""Choose price factors from assumed elasticities. No trip data is involved.

A *scenario table* has one row per segment, or per study and segment. Besides those keys, it holds
the elasticity array ``eps`` and the grid of candidate factors: ``factor_lo``, ``factor_hi`` and
``factor_points``. The operators pass all other columns through as keys.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farecraft.functions.revenue import (
    maximin_choice_if_peak,
    factor_grid,
    estimate_peak_position,
    maximin_choice,
    revenue_multiplier,
)
from farecraft.keys import SEGMENT
from farecraft.runtime import create_small_dataframe
from farecraft.settings import DEFAULTS, Settings

GRID = ["factor_lo", "factor_hi", "factor_points"]


def with_factor_grid(
    elasticities: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a scenario table by adding the configured factor grid to every row."""
    return elasticities.withColumns(
        {
            "factor_lo": F.lit(float(settings.factor_lo)),
            "factor_hi": F.lit(float(settings.factor_hi)),
            "factor_points": F.lit(settings.factor_points),
        }
    )


def scenario_table(spark: SparkSession, settings: Settings = DEFAULTS) -> DataFrame:
    """Build a scenario table from the six configured scenarios."""
    schema = "zone_seg string, rush_seg int, eps array<double>"
    return with_factor_grid(
        create_small_dataframe(spark, settings.scenarios, schema), settings
    )


def candidate_factors() -> Column:
    """Return the array of candidate factors for a scenario table row."""
    return factor_grid(*map(F.col, GRID))


def _keys(scenarios: DataFrame) -> list[str]:
    return [name for name in scenarios.columns if name not in ("eps", *GRID)]


def robust_factor(scenarios: DataFrame) -> DataFrame:
    """Add the maximin ``factor_robust`` and its ``worst_case_multiplier``, without a shuffle."""
    grid_cols = [F.col(name) for name in GRID]
    eps_bounds = F.col("extremes")
    # The fold over the full grid runs without codegen, so it is only a fallback for near ties.
    choice = F.coalesce(
        maximin_choice_if_peak(*grid_cols, eps_bounds, F.col("_peak")),
        maximin_choice(candidate_factors(), eps_bounds),
    )
    # Only the min and max elasticity matter. Compute them once per row rather than per factor.
    return (
        scenarios.withColumn(
            "extremes", F.array(F.array_min("eps"), F.array_max("eps"))
        )
        .withColumn("_peak", estimate_peak_position(*grid_cols, eps_bounds))
        .withColumn("choice", choice)
        .selectExpr(
            "*",
            "choice.factor AS factor_robust",
            "choice.worst AS worst_case_multiplier",
        )
        .drop("extremes", "_peak", "choice")
    )


def policy_segments(scenarios: DataFrame) -> DataFrame:
    """Return each segment's policy, with its elasticities as a comma-separated ``eps_list``."""
    return robust_factor(scenarios).select(
        *_keys(scenarios),
        F.expr("array_join(CAST(eps AS array<string>), ',') AS eps_list"),
        "factor_robust",
        "worst_case_multiplier",
    )


def scenario_curves(scenarios: DataFrame, partitions: int | None = None) -> DataFrame:
    """Compute the revenue multiplier for every elasticity and candidate factor of each row.

    Spark cannot estimate the explode's fan-out from the input size, so the elasticities are first
    repartitioned. ``partitions`` defaults to one per core.
    """
    keys = _keys(scenarios)
    partitions = partitions or scenarios.sparkSession.sparkContext.defaultParallelism
    return (
        scenarios.select(*keys, *GRID, F.posexplode("eps").alias("eps_position", "eps"))
        .repartition(partitions, *keys, "eps_position")
        .select(
            "*", F.posexplode(candidate_factors()).alias("factor_position", "factor")
        )
        .select(*keys, "eps_position", "factor_position", "eps", "factor")
        .withColumn(
            "revenue_multiplier", revenue_multiplier(F.col("factor"), F.col("eps"))
        )
    )


def build_sorted_curves(scenarios: DataFrame) -> DataFrame:
    """Build the six segments' curves in one partition, sorted by segment, elasticity and factor."""
    position_cols = ["eps_position", "factor_position"]
    curves_df = scenario_curves(scenarios, partitions=1)
    return curves_df.sortWithinPartitions(*SEGMENT, *position_cols).drop(*position_cols)
