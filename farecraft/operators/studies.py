"""Build pricing study scenarios from per-study settings and a log of elasticity revisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farecraft.functions.numbers import finite_or_null, is_finite
from farecraft.keys import STUDY_SEGMENT
from farecraft.operators.scenarios import GRID
from farecraft.settings import DEFAULTS, MAX_FACTOR_POINTS, SEGMENTS, TIERS, Settings

REVISION_SCHEMA = (
    "scenario_id bigint, study_id bigint, zone_seg string, rush_seg int, eps array<double>, "
    "revised_at timestamp_ntz"
)
THRESHOLD_COLUMNS = ["core_max_rank", "mid_max_rank", "min_trips"]


def revision_rejection_reason() -> Column:
    """Return a revision's rejection reason (``segment`` or ``elasticities``), or null if valid."""
    has_valid_segment = F.col("zone_seg").isin(*TIERS) & F.col("rush_seg").isin(0, 1)
    has_valid_elasticities = (F.size("eps") > 0) & F.forall("eps", is_finite)
    return (
        F.when(has_valid_segment & has_valid_elasticities, None)
        .when(has_valid_segment, "elasticities")
        .otherwise("segment")
    )


def filter_valid_revisions(revisions: DataFrame) -> DataFrame:
    """Keep revisions with a known segment and a non-empty array of finite elasticities."""
    return revisions.filter(revision_rejection_reason().isNull())


def get_latest_revisions(revisions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest valid revision per study and segment, with any extra aggregates.

    Null timestamps sort first and ties go to the highest ``scenario_id``, so arrival order and
    duplicates do not matter. Using an aggregate reduces heavily revised studies before the
    shuffle, and also works on streaming DataFrames.
    """
    latest = F.max(F.struct("revised_at", "scenario_id", "eps"))
    fields = [latest[name].alias(name) for name in ("scenario_id", "eps", "revised_at")]
    return (
        filter_valid_revisions(revisions)
        .groupBy(*STUDY_SEGMENT)
        .agg(*fields, *extra_aggs)
    )


def current_scenarios(revisions: DataFrame) -> DataFrame:
    """Return ``get_latest_revisions`` with a count of distinct valid ``revisions`` per row."""
    return get_latest_revisions(
        revisions, F.count_distinct("scenario_id").alias("revisions")
    )


def _with_current_scenarios(
    studies: DataFrame, latest_revisions: DataFrame, defaults: Settings
) -> DataFrame:
    """Fill in each study's default settings and add its ``scenarios`` (up to six) and ``status``."""
    default_values = {
        "factor_lo": defaults.factor_lo,
        "factor_hi": defaults.factor_hi,
        "factor_points": defaults.factor_points,
        "core_max_rank": defaults.core_max_rank,
        "mid_max_rank": defaults.mid_max_rank,
        "min_trips": defaults.min_recommend_trips,
    }
    studies_with_defaults = studies.select(
        "study_id",
        *(F.coalesce(name, F.lit(x)).alias(name) for name, x in default_values.items()),
    ).withColumns(
        {bound: finite_or_null(F.col(bound)) for bound in ("factor_lo", "factor_hi")}
    )
    scenarios = latest_revisions.groupBy("study_id").agg(
        F.collect_list(F.struct("zone_seg", "rush_seg", "eps")).alias("scenarios")
    )
    status_sql = f"""
        CASE WHEN (0 < factor_lo AND factor_lo < factor_hi
                   AND factor_points BETWEEN 2 AND {MAX_FACTOR_POINTS}) IS NOT TRUE THEN 'bad_grid'
             WHEN core_max_rank NOT BETWEEN 0 AND mid_max_rank THEN 'bad_tiers'
             WHEN segments < {len(SEGMENTS)} THEN 'missing_segment'
             ELSE 'ok' END"""
    return (
        studies_with_defaults.join(scenarios, "study_id", "left")
        .withColumn("segments", F.expr("coalesce(array_size(scenarios), 0)"))
        .withColumn("status", F.expr(status_sql))
    )


def validate_studies(
    studies: DataFrame, latest_revisions: DataFrame, defaults: Settings = DEFAULTS
) -> DataFrame:
    """Fill null study settings with defaults and add a ``status``: ``ok`` or the failure reason."""
    return _with_current_scenarios(studies, latest_revisions, defaults).drop(
        "scenarios"
    )


def build_runnable_scenarios(
    studies: DataFrame, latest_revisions: DataFrame, defaults: Settings = DEFAULTS
) -> DataFrame:
    """Return six scenario rows for each ``ok`` study, including that study's thresholds."""
    runnable = _with_current_scenarios(studies, latest_revisions, defaults).filter(
        "status = 'ok'"
    )
    return runnable.select("study_id", F.inline("scenarios"), *GRID, *THRESHOLD_COLUMNS)
