"""Publish five small reports as single CSV files with stable names for dashboards.

Report sizes are bounded by the settings: four stages, one model, ``mid_max_rank`` zones, six
segments, and one point per elasticity and price factor.
"""

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farecraft.keys import SEGMENT
from farecraft.models.demand import fit_negbin, predict_demand
from farecraft.models.validation import holdout_metrics
from farecraft.operators import cleaning, features, policy, quality, scenarios
from farecraft.operators.panel import build_mean_panel
from farecraft.plans.stages import NEGBIN_NAME
from farecraft.runtime import run_concurrently, materialize
from farecraft.settings import DEFAULTS, Settings
from farecraft.sources.exports import export_csv_file, read_export

log = logging.getLogger(__name__)


def _compute_model_metrics(cells_df: DataFrame, settings: Settings) -> DataFrame:
    model = fit_negbin(features.training(cells_df), settings)
    log.info("%s: %s", NEGBIN_NAME, model.convergence)
    scored_df = predict_demand(features.holdout(cells_df), model, zone_fallback=True)
    metrics_df = holdout_metrics(scored_df, NEGBIN_NAME, model.price_slope)
    return metrics_df.select("model", "mae", "rmse", "coef_log_price_zh")


def _build_zone_policy(cells_df: DataFrame, settings: Settings) -> DataFrame:
    zone_policy_df = policy.policy_by_zone(
        policy.cell_recommendations(cells_df, settings)
    )
    return policy.top_policy_zones(zone_policy_df).drop("volume_rank")


def publish_reports(
    trips: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> dict[str, DataFrame]:
    """Overwrite only the five report files in ``output_dir`` and return each as read back."""
    spark = trips.sparkSession
    profile_df = materialize(quality.build_trip_profile(trips, settings))
    bounds = quality.compute_bounds_from_profile(profile_df, settings)
    clean_df = cleaning.trim_percentiles(cleaning.valid_trips(trips, settings), bounds)
    cells_df = materialize(
        features.model_cells(build_mean_panel(clean_df, settings), settings)
    )
    scenarios_df = scenarios.scenario_table(spark, settings)
    report_builders = {
        "quality_report_step1.csv": lambda: quality.quality_funnel(profile_df, bounds),
        "glm_zonehour_fe_metrics.csv": lambda: _compute_model_metrics(
            cells_df, settings
        ),
        "pricing_policy_zone_agg.csv": lambda: _build_zone_policy(cells_df, settings),
        "pricing_policy_segments.csv": lambda: scenarios.policy_segments(
            scenarios_df
        ).sort(*SEGMENT),
        "pricing_policy_sim_segment.csv": lambda: scenarios.build_sorted_curves(
            scenarios_df
        ),
    }

    def publish_report(
        file_name: str, build_report: Callable[[], DataFrame]
    ) -> DataFrame:
        report_df = build_report()
        export_csv_file(report_df, output_dir, file_name)
        return read_export(
            spark, f"{output_dir}/{file_name}", report_df.schema, line_breaks=True
        )

    published_dfs = run_concurrently(
        spark, *(partial(publish_report, *item) for item in report_builders.items())
    )
    log.info("published %d reports in %s", len(published_dfs), output_dir)
    return dict(zip(report_builders, published_dfs, strict=True))


def _unpivot_report(file_name: str, report_df: DataFrame) -> DataFrame:
    fields = [
        F.struct(
            F.lit(name).alias("column_name"),
            (F.col(name) if dtype == "string" else F.lit(None))
            .cast("string")
            .alias("text_value"),
            (F.lit(None) if dtype == "string" else F.col(name))
            .cast("double")
            .alias("number_value"),
        )
        for name, dtype in report_df.dtypes
    ]
    # A single task reads the file, so the generated IDs preserve line order.
    indexed_df = report_df.select(
        F.monotonically_increasing_id().alias("line"), F.array(fields).alias("row")
    )
    return (
        indexed_df.agg(
            F.sort_array(F.collect_list(F.struct("line", "row")))["row"].alias("rows")
        )
        .select(
            F.lit(file_name).alias("file_name"),
            F.posexplode("rows").alias("place", "row"),
        )
        .selectExpr("file_name", "place + 1 AS row_position", "inline(row)")
    )


def unpivot_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Return one row per file, data row and column, with its ``text_value`` or ``number_value``."""
    return reduce(
        DataFrame.union, (_unpivot_report(name, df) for name, df in reports.items())
    )
