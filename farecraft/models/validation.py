"""Out-of-time validation of the demand models. Cells are weighted equally, regardless of size."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farecraft.functions.times import timestamp_ntz_lit
from farecraft.keys import LEVEL
from farecraft.models.demand import (
    DemandModel,
    fit_negbin,
    fit_poisson,
    fit_poisson_path,
    predict_demand,
)
from farecraft.operators.features import (
    holdout,
    keep_seen_levels,
    model_cells,
    training,
)
from farecraft.runtime import run_concurrently, create_small_dataframe, materialize
from farecraft.settings import DEFAULTS, Settings


def forecast_errors(prediction_col: str = "predicted_trips") -> list[Column]:
    """Return aggregates: ``cells``, ``observed_trips``, ``predicted_trips``, ``mae``, ``rmse``."""
    residual = f"(trips - `{prediction_col}`)"
    return [
        F.count("*").alias("cells"),
        F.sum("trips").alias("observed_trips"),
        F.sum(prediction_col).alias("predicted_trips"),
        F.expr(f"avg(abs({residual})) AS mae"),
        F.expr(f"sqrt(avg({residual} * {residual})) AS rmse"),
    ]


def holdout_metrics(
    scored_df: DataFrame, name: str, price_slope: float | None
) -> DataFrame:
    """Return one row with the model's name, ``forecast_errors`` and price slope."""
    slope_col = F.lit(price_slope).cast("double").alias("coef_log_price_zh")
    return scored_df.agg(F.lit(name).alias("model"), *forecast_errors(), slope_col)


def model_diagnostics(
    input_df: DataFrame, scored_df: DataFrame, model: DemandModel, name: str
) -> DataFrame:
    """Return one row with the model's error metrics and scored, dropped and fallback counts."""
    input_count = input_df.agg(F.count("*")).scalar()
    fallback_count = F.expr("count_if(fallback_flag = 1) AS fallback_cells")
    return scored_df.agg(*forecast_errors(), fallback_count).select(
        F.lit(name).alias("model"),
        "mae",
        "rmse",
        F.lit(model.price_slope).cast("double").alias("coef_log_price_zh"),
        F.lit(model.train_cells).cast("long").alias("train_cells"),
        F.col("cells").alias("scored_cells"),
        (input_count - F.col("cells")).alias("dropped_cells"),
        "fallback_cells",
    )


def compare_models(cells: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Evaluate both models and a level-mean baseline on holdout cells of levels seen in training.

    ``cells`` holds the model cells and is read several times, so materialize it first.
    """
    fit_fns = {"poisson": fit_poisson, "negbin": fit_negbin}
    fit_tasks = [
        partial(fit_fn, training(cells), settings) for fit_fn in fit_fns.values()
    ]
    metrics = [
        holdout_metrics(predict_demand(holdout(cells), model), name, model.price_slope)
        for name, model in zip(
            fit_fns, run_concurrently(cells.sparkSession, *fit_tasks)
        )
    ]
    mean_trips = F.expr("avg(if(split = 'train', trips, NULL))").over(
        Window.partitionBy(*LEVEL)
    )
    baseline = keep_seen_levels(cells.withColumn("predicted_trips", mean_trips))
    return reduce(
        DataFrame.unionByName, [*metrics, holdout_metrics(baseline, "level_mean", None)]
    )


def baseline_error_by_segment(policy_df: DataFrame) -> DataFrame:
    """Compare the cell policy's baseline demand and revenue with observed values, by segment."""
    return policy_df.groupBy("zone_seg", "rush_hour", "recommend_flag").agg(
        *forecast_errors("q_base_pred"),
        F.expr("sum(avg_fare_per_mile * avg_distance * trips) AS observed_revenue"),
        F.sum("baseline_revenue").alias("baseline_revenue"),
    )


def _build_fold(
    panel: DataFrame, cutoff: date, end: date, settings: Settings
) -> DataFrame:
    """Build model cells with ``[cutoff, end)`` as the holdout, without leaking it into training."""
    fold_df = panel.filter(F.col("pickup_hour") < timestamp_ntz_lit(end))
    return materialize(model_cells(fold_df, replace(settings, cutoff=cutoff)))


def rolling_origin(
    panel: DataFrame,
    cutoffs: Sequence[date],
    horizon_days: int,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refit the Poisson baseline on cells before each cutoff and score the next ``horizon_days``.

    ``panel`` is read once per cutoff, so it should be materialized or read from storage.
    """

    def evaluate_fold(cutoff: date) -> DataFrame:
        cells = _build_fold(
            panel, cutoff, cutoff + timedelta(days=horizon_days), settings
        )
        model = fit_poisson(training(cells), settings)
        scored_df = predict_demand(holdout(cells), model)
        return holdout_metrics(scored_df, "poisson", model.price_slope).select(
            timestamp_ntz_lit(cutoff).cast("date").alias("cutoff"),
            F.lit(model.train_cells).cast("long").alias("train_cells"),
            F.col("cells").alias("scored_cells"),
            "mae",
            "rmse",
            "coef_log_price_zh",
        )

    metrics = run_concurrently(
        panel.sparkSession, *(partial(evaluate_fold, c) for c in cutoffs)
    )
    return reduce(DataFrame.unionByName, metrics)


def tune_penalty(
    panel: DataFrame,
    tuning_cutoff: date,
    exponents: Sequence[int],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate each ridge strength ``10 ** exponent`` on a validation period.

    The period runs from ``tuning_cutoff`` to ``settings.cutoff``, so the final holdout stays
    unseen. ``is_best`` marks the lowest deviance, with ties going to the stronger penalty.
    """
    cells = _build_fold(panel, tuning_cutoff, settings.cutoff, settings)
    models = fit_poisson_path(training(cells), [10.0**x for x in exponents], settings)
    deviance = "2 * (trips * ln(trips / predicted_trips) - trips + predicted_trips)"
    metrics = [
        predict_demand(holdout(cells), model).agg(
            F.lit(exponent).alias("exponent"),
            F.count("*").alias("cells"),
            F.expr(f"avg({deviance}) AS deviance"),
            F.expr("avg(abs(trips - predicted_trips)) AS mae"),
        )
        for exponent, model in zip(exponents, models)
    ]
    scores = reduce(DataFrame.unionByName, metrics).collect()
    valid_scores = [score for score in scores if score.cells]
    best = min(
        valid_scores, key=lambda score: (score.deviance, -score.exponent), default=None
    )
    return create_small_dataframe(
        panel.sparkSession,
        [(*score, int(score is best)) for score in scores],
        "alpha_exponent int, scored_cells bigint, mean_deviance double, mae double, is_best int",
    )
