"""Fitting, persistence and prediction for the Poisson and negative-binomial demand models.

Expected trips are the exponential of the sum of an intercept, feature terms, a weekday effect and
a level (zone and hour of day) effect. A model stores its few shared parameters as Python values
and its level effects as a DataFrame.
"""

from dataclasses import dataclass, fields, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farecraft.functions.numbers import clip_lower
from farecraft.keys import LEVEL, ZONE
from farecraft.models.training import Estimate, TrainingSet
from farecraft.models.zone_terms import Objective, ZoneFit
from farecraft.operators.features import center_price, zone_hour_key
from farecraft.runtime import create_small_dataframe, materialize
from farecraft.settings import DEFAULTS, Settings
from farecraft.sources.files import read_json, write_record
from farecraft.sources.tables import scan_directories, write_table

PRICE_FEATURE = "log_price_zh"
NEGBIN_FEATURES = [PRICE_FEATURE, "log_distance", "log_duration"]
POISSON_FEATURES = [*NEGBIN_FEATURES, "log_speed", "rush_hour", "is_weekend"]

# Collinear terms that are not identifiable in an unpenalised model. Dropping them changes neither
# its predictions nor its price slope.
REDUNDANT_TERMS = {
    "intercept": "the sum of the level indicators",
    "log_speed": "log_distance less log_duration, plus a constant",
    "rush_hour": "fixed by the level's hour of day",
    "is_weekend": "fixed by the weekday",
}

LEVEL_SCHEMA = (
    "pulocationid bigint, hour int, train_cells bigint, mean_log_price double, "
    "level_effect double, zone_slope double"
)


@dataclass(frozen=True)
class DemandModel:
    """A fitted demand model. ``slopes`` are per unit of each unscaled feature."""

    intercept: float | None
    slopes: dict[str, float]
    divisors: dict[str, float]
    # Seven entries, Monday first. None for a weekday with no training cells.
    weekday_effects: list[float | None]
    levels: DataFrame
    train_cells: int
    iterations: int
    converged: bool

    @classmethod
    def from_estimate(cls, dataset: TrainingSet, estimate: Estimate) -> Self:
        """Build a model from an estimate, converting coefficients to the original feature scale."""
        design = dataset.design
        coefficients = iter(estimate.shared.tolist())
        divisors = dict(zip(design.features, design.divisors))
        slopes = {
            name: next(coefficients) / divisor for name, divisor in divisors.items()
        }
        weekdays = dict.fromkeys(dataset.weekdays, 0.0) | dict(
            zip(design.weekdays, coefficients)
        )
        centring_offset = sum(
            slope * shift for slope, shift in zip(slopes.values(), design.shifts)
        )
        return cls(
            intercept=(
                next(coefficients) - centring_offset if design.intercept else None
            ),
            slopes=slopes,
            divisors=divisors,
            weekday_effects=[weekdays.get(day) for day in range(7)],
            levels=dataset.tabulate(ZoneFit.levels, estimate, LEVEL_SCHEMA),
            train_cells=dataset.cells,
            iterations=estimate.iterations,
            converged=estimate.converged,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by ``save``."""
        params = read_json(spark, f"{folder}/shared.json")
        if params is None:
            raise FileNotFoundError(f"no complete model in {folder}")
        return cls(
            levels=scan_directories(spark, [f"{folder}/levels"], LEVEL_SCHEMA), **params
        )

    def materialized(self) -> Self:
        """Return a copy with ``levels`` materialized, to avoid recomputing them on every read."""
        return replace(self, levels=materialize(self.levels))

    def save(self, folder: str) -> None:
        """Write the level table and shared parameters. A partially written model will not load."""
        spark = self.levels.sparkSession
        params_path = f"{folder}/shared.json"
        params = {
            f.name: getattr(self, f.name) for f in fields(self) if f.name != "levels"
        }
        write_record(spark, params_path, None)
        write_table(self.levels, f"{folder}/levels")
        write_record(spark, params_path, params)

    @property
    def price_slope(self) -> float | None:
        """The fitted price elasticity, or None if there were no training cells."""
        return self.slopes.get(PRICE_FEATURE) if self.train_cells else None

    @property
    def convergence(self) -> dict[str, bool | int]:
        """The convergence status and iteration count, for reporting."""
        return {"converged": self.converged, "iterations": self.iterations}

    def coefficients(self) -> DataFrame:
        """Return one row per coefficient: ``kind``, ``term``, scaling ``divisor`` and ``coef``."""
        terms = [("intercept", "intercept", 1.0, self.intercept)]
        terms += [
            ("feature", f, d, self.slopes[f] * d) for f, d in self.divisors.items()
        ]
        terms += [
            ("weekday", str(day), 1.0, x) for day, x in enumerate(self.weekday_effects)
        ]
        shared_df = create_small_dataframe(
            self.levels.sparkSession,
            [term for term in terms if self.train_cells and term[-1] is not None],
            "kind string, term string, divisor double, coef double",
        )
        levels_df = zone_hour_key(self.levels)
        return shared_df.union(
            levels_df.selectExpr("'level'", "zone_hour", "1D", "level_effect")
        )

    def expected_trips(self) -> Column:
        """Return the prediction expression. It requires the feature and level columns."""
        weekday_effects = F.lit([effect or 0.0 for effect in self.weekday_effects])
        log_mean = F.expr(f"level_effect + zone_slope * {PRICE_FEATURE}") + (
            self.intercept or 0.0
        )
        for feature, slope in self.slopes.items():
            log_mean += F.col(feature) * slope
        return F.exp(log_mean + F.get(weekday_effects, "day_of_week"))


def fit_poisson_path(
    train: DataFrame, alphas: list[float], settings: Settings = DEFAULTS
) -> list[DemandModel]:
    """Fit the ``fit_poisson`` model for several ridge strengths, sharing passes over the data."""
    dataset = TrainingSet.pack(train, POISSON_FEATURES, penalised=True)
    objectives = [
        Objective(dispersion=0.0, ridge=alpha * dataset.cells) for alpha in alphas
    ]
    return [
        DemandModel.from_estimate(dataset, est)
        for est in dataset.fit(objectives, settings)
    ]


def fit_poisson(train: DataFrame, settings: Settings = DEFAULTS) -> DemandModel:
    """Fit the pricing baseline: a Poisson model on features scaled to unit standard deviation.

    Minimises half the mean deviance plus ``alpha / 2`` times the sum of squared coefficients,
    excluding the intercept.
    """
    return fit_poisson_path(train, [settings.alpha], settings)[0]


def fit_negbin(train: DataFrame, settings: Settings = DEFAULTS) -> DemandModel:
    """Fit the diagnostic model: an unpenalised negative binomial without ``REDUNDANT_TERMS``."""
    data = TrainingSet.pack(train, NEGBIN_FEATURES)
    return DemandModel.from_estimate(
        data, *data.fit([Objective(settings.dispersion)], settings)
    )


def _with_fallback_levels(levels: DataFrame) -> DataFrame:
    """Expand each trained zone to 24 levels, imputing unseen ones with the zone's mean effect."""
    hour_entries = F.collect_list(
        F.struct("hour", F.struct("mean_log_price", "level_effect"))
    )
    zones_df = levels.groupBy(ZONE).agg(
        F.map_from_entries(hour_entries).alias("trained"),
        F.avg("level_effect").alias("mean_effect"),
        F.max("zone_slope").alias("zone_slope"),
    )
    return zones_df.selectExpr("*", "explode(sequence(0, 23)) AS hour").selectExpr(
        *LEVEL,
        "trained[hour].mean_log_price AS mean_log_price",
        "coalesce(trained[hour].level_effect, mean_effect) AS level_effect",
        "zone_slope",
        "int(trained[hour] IS NULL) AS fallback_flag",
    )


def _join_levels(cells: DataFrame, levels: DataFrame) -> DataFrame:
    return cells.drop("mean_log_price").join(levels.drop("train_cells"), LEVEL)


def predict_demand(
    cells: DataFrame, model: DemandModel, zone_fallback: bool = False
) -> DataFrame:
    """Add ``predicted_trips`` at the observed price, centred on the model's own level means.

    Cells whose level was not seen in training are dropped. With ``zone_fallback``, only unseen
    zones are dropped; other unseen levels use their zone's mean effect and get ``fallback_flag`` 1.
    """
    levels = _with_fallback_levels(model.levels) if zone_fallback else model.levels
    return (
        center_price(_join_levels(cells, levels))
        .withColumn("predicted_trips", model.expected_trips())
        .drop("level_effect", "zone_slope")
    )


def baseline_demand(
    cells: DataFrame, model: DemandModel, min_demand: float
) -> DataFrame:
    """Add ``q_base_pred``, the demand at the level's mean log price. Unseen levels are dropped."""
    return (
        _join_levels(cells, model.levels)
        .withColumn(PRICE_FEATURE, F.lit(0.0))
        .withColumn("q_base_pred", clip_lower(model.expected_trips(), min_demand))
        .drop(PRICE_FEATURE, "level_effect", "zone_slope")
    )
