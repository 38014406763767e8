"""Queries that run each streaming job until all available source data is processed."""

from pyspark.sql import DataFrame, SparkSession

from farecraft.operators.cleaning import filter_period
from farecraft.queries import inputs
from farecraft.settings import DEFAULTS
from farecraft.streaming.job import (
    get_backlog_rate_limits,
    revision_stream,
    trip_stream,
)
from farecraft.streaming.pricing import (
    AnnouncementStream,
    ForecastErrorStream,
    SegmentPolicyStream,
)
from farecraft.streaming.trips import CleanTripStream, PanelStream, QualityCountStream


def _read_trip_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    path = inputs.table_path(data_dir, "raw_trips")
    return trip_stream(spark, path, **get_backlog_rate_limits(spark, path))


def stream_clean_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean incoming trips using fixed price bounds computed from the training months."""
    train_df = filter_period(
        inputs.trips(spark, data_dir), DEFAULTS.period_start, DEFAULTS.cutoff
    )
    job = CleanTripStream(spark, inputs.resolve_output_dir(spark, output)).calibrate(
        train_df
    )
    return job.catch_up(_read_trip_stream(spark, data_dir))


def stream_zone_hour_panel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the panel, excluding medians, from the trip stream."""
    job = PanelStream(spark, inputs.resolve_output_dir(spark, output))
    return job.calibrate(inputs.trips(spark, data_dir)).catch_up(
        _read_trip_stream(spark, data_dir)
    )


def stream_quality_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running counts of violations by rule and of out-of-month rows per monthly file."""
    job = QualityCountStream(spark, inputs.resolve_output_dir(spark, output))
    return job.catch_up(_read_trip_stream(spark, data_dir))


def stream_recommended_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit one price announcement per cell when it reaches the recommendation threshold."""
    job = AnnouncementStream(spark, inputs.resolve_output_dir(spark, output))
    return job.calibrate(inputs.trips(spark, data_dir)).catch_up(
        _read_trip_stream(spark, data_dir)
    )


def stream_forecast_error(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the saved Poisson baseline's forecast error by day and tier as trips arrive."""
    job = ForecastErrorStream(spark, inputs.resolve_output_dir(spark, output))
    return job.calibrate(inputs.trips(spark, data_dir)).catch_up(
        _read_trip_stream(spark, data_dir)
    )


def stream_policy_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each study's segment price factors, handling late and duplicate revisions."""
    job = SegmentPolicyStream(spark, inputs.resolve_output_dir(spark, output))
    path = inputs.table_path(data_dir, "elasticity_scenarios")
    return job.catch_up(
        revision_stream(spark, path, **get_backlog_rate_limits(spark, path))
    )
