"""Capacity-constrained pricing: demand gained from a price cut is capped at what cabs can serve."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farecraft.functions.revenue import maximize_worst_case, worst_multiplier
from farecraft.keys import CELL, LEVEL, SEGMENT
from farecraft.operators.scenarios import candidate_factors, scenario_table
from farecraft.settings import DEFAULTS, Settings


def level_capacity(train: DataFrame) -> DataFrame:
    """Compute each level's ``capacity`` as the maximum trip count over its training cells."""
    return train.groupBy(*LEVEL).agg(F.max("trips").alias("capacity"))


def _worst_case_multiplier(factor: Column) -> Column:
    """Return worst-case revenue at ``factor``, relative to served revenue at the current price."""
    unconstrained = worst_multiplier(factor, F.col("eps")) * F.expr(
        "q_base_pred / served"
    )
    return F.least(unconstrained, factor * F.expr("capacity / served"))


def constrained_policy(
    recommendations: DataFrame, capacities: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each cell's capacity-constrained maximin factor and compare it with its segment's.

    ``recommendations`` must include baseline demand, and ``capacities`` must have a row for each
    of their levels. Where capacity is never reached, the two factors are equal.
    """
    scenarios = scenario_table(recommendations.sparkSession, settings)
    return (
        recommendations.join(capacities, LEVEL)
        .join(F.broadcast(scenarios), SEGMENT)
        .withColumn("served", F.least("q_base_pred", "capacity"))
        .withColumns(
            {
                "served_revenue": F.expr("avg_fare_per_mile * avg_distance * served"),
                "choice": maximize_worst_case(
                    candidate_factors(), _worst_case_multiplier
                ),
                "worst_robust": _worst_case_multiplier(F.col("factor_robust")),
            }
        )
        .selectExpr(
            *CELL,
            "zone_seg",
            "recommend_flag",
            "q_base_pred",
            "capacity",
            "factor_robust",
            "choice.factor AS factor_constrained",
            "avg_fare_per_mile * choice.factor AS price_constrained",
            "served_revenue",
            "served_revenue * choice.worst AS worst_revenue_constrained",
            "served_revenue * worst_robust AS worst_revenue_robust",
        )
    )
