"""Compare the price policies of many studies without cross joining studies to cells or zones.

A study's tier is a range of zone ranks. Studies and zones are joined on rank blocks (see
``functions.rank_blocks``), so the cost scales with the sum of their sizes, not the product.
Every operator takes the ``scenarios`` returned by ``studies.build_runnable_scenarios``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farecraft.functions.numbers import percent_change, sum_or_zero, weighted_mean
from farecraft.functions.rank_blocks import blocks_containing, blocks_covering
from farecraft.functions.revenue import best_multiplier, worst_multiplier
from farecraft.keys import SEGMENT, ZONE
from farecraft.operators.lookup import Lookup
from farecraft.operators.policy import FLOAT_TOLERANCE, filter_recommended
from farecraft.operators.scenarios import robust_factor
from farecraft.runtime import materialize
from farecraft.settings import DEFAULTS, Settings


def _tier_blocks(max_rank: int) -> Column:
    """Return the rank blocks that cover a scenario's tier, using its study's rank thresholds."""
    lower = "CASE zone_seg WHEN 'core' THEN 0 WHEN 'mid' THEN core_max_rank ELSE mid_max_rank END"
    upper = (
        "CASE zone_seg WHEN 'core' THEN core_max_rank WHEN 'mid' THEN mid_max_rank END"
    )
    return blocks_covering(
        F.expr(lower), F.coalesce(F.expr(upper), F.lit(max_rank)), max_rank
    )


def _zone_blocks(max_rank: int) -> Column:
    return F.explode(blocks_containing(F.col("zone_rank"), max_rank))


def run_policy_sweep(
    scenarios: DataFrame,
    policy: DataFrame,
    ranks: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the cell policy's coverage and worst-case uplift under each study's settings.

    ``ranks`` provides each zone's ``zone_rank``. Within a rank block, a cumulative sum in
    descending order of cell size evaluates every study's trip threshold in one pass.
    """
    totals_by_size = materialize(
        policy.join(ranks.select(ZONE, "zone_rank"), ZONE)
        .groupBy(
            "zone_rank",
            F.col("rush_hour").alias("rush_seg"),
            F.col("trips").alias("size"),
        )
        .agg(
            F.count("*").alias("cells"),
            F.sum("trips").alias("trips"),
            F.sum("baseline_revenue").alias("revenue"),
        )
    )
    max_rank, total_cells = totals_by_size.agg(
        F.max("zone_rank"), sum_or_zero("cells")
    ).first()
    max_rank = max_rank or 0

    join_keys = ["block", "rush_seg", "size"]
    threshold = F.greatest("min_trips", F.lit(settings.low_volume_trips)).cast("long")
    study_blocks = materialize(
        robust_factor(scenarios.filter("zone_seg != 'outer'")).select(
            "study_id",
            "worst_case_multiplier",
            F.explode_outer(_tier_blocks(max_rank)).alias("block"),
            "rush_seg",
            threshold.alias("size"),
        )
    )
    # Each window partition has one row per distinct cell size or threshold, not per cell or study.
    cumulative_window = Window.partitionBy("block", "rush_seg").orderBy(F.desc("size"))
    cumulative_totals = (
        totals_by_size.withColumn("block", _zone_blocks(max_rank))
        .unionByName(
            study_blocks.selectExpr(*join_keys, "true AS asked"),
            allowMissingColumns=True,
        )
        .groupBy(*join_keys)
        .agg(
            F.bool_or("asked").alias("asked"),
            *(
                F.sum(F.sum(name)).over(cumulative_window).alias(name)
                for name in ("cells", "trips", "revenue")
            ),
        )
        .filter("asked")
    )

    baseline = F.sum("revenue")
    worst_case = F.expr("sum(revenue * worst_case_multiplier)")
    study_block_totals = Lookup(cumulative_totals, join_keys).attach(study_blocks)
    return study_block_totals.groupBy("study_id").agg(
        sum_or_zero("cells").alias("recommended_cells"),
        sum_or_zero("trips").alias("recommended_trips"),
        F.try_divide(100 * sum_or_zero("cells"), F.lit(total_cells)).alias(
            "coverage_pct"
        ),
        baseline.alias("baseline_revenue"),
        worst_case.alias("worst_case_revenue"),
        percent_change(worst_case, baseline).alias("uplift_total_pct"),
    )


def run_stress_test(scenarios: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Compute the revenue impact of the recommended factors under each study's elasticities."""
    segments = (
        filter_recommended(recommendations)
        .groupBy(*SEGMENT)
        .agg(F.max("factor_robust").alias("factor"), F.sum("trips").alias("trips"))
    )
    worst = worst_multiplier(F.col("factor"), F.col("eps"))
    best = best_multiplier(F.col("factor"), F.col("eps"))
    outcomes = scenarios.join(F.broadcast(segments), SEGMENT, "left").withColumns(
        {
            "worst_pct": (worst - 1) * 100,
            "best_pct": (best - 1) * 100,
            "loses": worst < 1 - FLOAT_TOLERANCE,
        }
    )
    return outcomes.groupBy("study_id").agg(
        weighted_mean("worst_pct", "trips").alias("worst_uplift_pct"),
        weighted_mean("best_pct", "trips").alias("best_uplift_pct"),
        F.expr("sum(if(loses, trips, 0)) AS trips_at_risk"),
    )


def compute_factor_consensus(scenarios: DataFrame, ranks: DataFrame) -> DataFrame:
    """Count studies that would raise, hold or cut the price, per ranked zone and ``rush_seg``."""
    zones = materialize(ranks.filter("zone_rank IS NOT NULL").select(ZONE, "zone_rank"))
    max_rank = zones.count()
    predicates = {
        "studies_raise": f"factor - 1 > {FLOAT_TOLERANCE}",
        "studies_hold": f"abs(factor - 1) <= {FLOAT_TOLERANCE}",
        "studies_cut": f"1 - factor > {FLOAT_TOLERANCE}",
        "studies_outer": "factor IS NULL",
    }
    block_stats = (
        robust_factor(scenarios)
        .select(
            F.explode(_tier_blocks(max_rank)).alias("block"),
            "rush_seg",
            F.expr("if(zone_seg = 'outer', NULL, factor_robust) AS factor"),
        )
        .groupBy("block", "rush_seg")
        .agg(
            *(
                F.expr(f"count_if({predicate}) AS {name}")
                for name, predicate in predicates.items()
            ),
            F.avg("factor").alias("factor"),
            F.count("factor").alias("voters"),
        )
    )
    return (
        zones.withColumn("rush_seg", F.explode(F.lit([0, 1])))
        .withColumn("block", _zone_blocks(max_rank))
        .join(block_stats, ["block", "rush_seg"], "left")
        .groupBy(ZONE, "rush_seg")
        .agg(
            *(sum_or_zero(name).alias(name) for name in predicates),
            weighted_mean("factor", "voters").alias("mean_factor"),
        )
    )
