"""Estimate price elasticities by segment and by zone, to compare with the policy's assumptions.

The estimates measure association between price and demand and do not establish causation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farecraft.keys import SEGMENT, ZONE
from farecraft.models.demand import NEGBIN_FEATURES, PRICE_FEATURE, DemandModel
from farecraft.models.training import TrainingSet
from farecraft.models.zone_terms import Objective
from farecraft.operators.policy import FLOAT_TOLERANCE
from farecraft.operators.tiers import assign_zone_tier, get_core_and_mid_zones
from farecraft.runtime import create_small_dataframe
from farecraft.settings import DEFAULTS, Settings


def segment_elasticities(train: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit one negative-binomial model with a price slope per segment and all other terms shared.

    ``elasticity`` is null for a segment whose prices never deviate from their level's mean.
    ``train`` is read more than once, so materialize it first.
    """
    cells = assign_zone_tier(train, get_core_and_mid_zones(train, settings))
    scenarios_by_feature = {
        f"price_{s.zone_seg}_{s.rush_seg}": s for s in settings.scenarios
    }
    price_cols = {
        name: F.expr(
            f"if((zone_seg, rush_seg) = ('{tier}', {rush}), {PRICE_FEATURE}, 0)"
        )
        for name, (tier, rush, _) in scenarios_by_feature.items()
    }
    controls = [name for name in NEGBIN_FEATURES if name != PRICE_FEATURE]
    data = TrainingSet.pack(cells.withColumns(price_cols), [*price_cols, *controls])
    model = DemandModel.from_estimate(
        data, *data.fit([Objective(settings.dispersion)], settings)
    )

    slopes_df = create_small_dataframe(
        train.sparkSession,
        [
            (tier, rush, model.slopes[name], min(elasticities), max(elasticities))
            for name, (tier, rush, elasticities) in scenarios_by_feature.items()
        ],
        "zone_seg string, rush_seg int, slope double, assumed_min double, assumed_max double",
    )
    segment_stats_df = cells.groupBy(*SEGMENT).agg(
        F.count("*").alias("cells"), F.max(F.abs(PRICE_FEATURE)).alias("widest_move")
    )
    return slopes_df.join(segment_stats_df, SEGMENT, "left").selectExpr(
        *SEGMENT,
        "coalesce(cells, 0) AS train_cells",
        f"if(widest_move > {FLOAT_TOLERANCE}, slope, NULL) AS elasticity",
        "assumed_min",
        "assumed_max",
    )


def fit_zone_slopes(
    train: DataFrame, settings: Settings = DEFAULTS, tau: float = 0.3
) -> DemandModel:
    """Fit a negative-binomial model with a per-zone deviation ``d`` from the common price slope.

    Each deviation incurs a log-likelihood penalty of ``d ** 2 / (2 * tau ** 2)``, which shrinks
    zones with little data toward the common slope.
    """
    data = TrainingSet.pack(train, NEGBIN_FEATURES)
    objective = Objective(settings.dispersion, zone_slope_ridge=1 / tau**2)
    return DemandModel.from_estimate(data, *data.fit([objective], settings))


def zone_elasticities(model: DemandModel) -> DataFrame:
    """Return the cell count, common elasticity and zone-specific elasticity per trained zone."""
    common_slope = F.lit(model.slopes[PRICE_FEATURE])
    return model.levels.groupBy(ZONE).agg(
        F.sum("train_cells").alias("train_cells"),
        common_slope.alias("common_elasticity"),
        (common_slope + F.max("zone_slope")).alias("elasticity"),
    )
