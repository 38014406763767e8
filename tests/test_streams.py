"""Test that streams match batch results regardless of arrival order, batch size and restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from farecraft.operators.cleaning import filter_period
from farecraft.operators.studies import REVISION_SCHEMA
from farecraft.queries import inputs, streams, streams_sql
from farecraft.runtime import create_small_dataframe
from farecraft.settings import DEFAULTS, Settings
from farecraft.streaming.job import AggregateJob, revision_stream, trip_stream
from farecraft.streaming.pricing import (
    AnnouncementStream,
    ForecastErrorStream,
    SegmentPolicyStream,
)
from farecraft.streaming.trips import CleanTripStream, PanelStream, QualityCountStream
from tests.compare import assert_same_rows, run_sql
from tests.made_up import trip, create_trips_df
from tests.stopping import stopped_at


@pytest.fixture
def data_dir(data_dirs):
    return data_dirs["awkward"]


@pytest.fixture
def history(spark, data_dir):
    return inputs.trips(spark, data_dir)


@pytest.fixture
def new_job(spark, tmp_path):
    return lambda job_class: job_class(spark, str(tmp_path / "state"))


@pytest.fixture
def feed(spark, data_dir, tmp_path):
    """Stream a table in random order as three files, restarting the job after the first.

    Aggregate jobs also have to recover from an injected failure.
    """

    def run(job, table_name="raw_trips", reader=trip_stream):
        rows = pq.read_table(inputs.table_path(data_dir, table_name))
        chunks = np.array_split(np.random.default_rng(5).permutation(len(rows)), 3)
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        source = reader(spark, str(input_dir), maxFilesPerTrigger=1)

        pq.write_table(rows.take(chunks[0]), input_dir / "0.parquet")
        assert not job.catch_up(source).isEmpty()
        for file_idx in (1, 2):
            pq.write_table(
                rows.take(chunks[file_idx]), input_dir / f"{file_idx}.parquet"
            )
        if isinstance(job, AggregateJob):
            with stopped_at(type(job), "_store", after=True):
                job.catch_up(source)
        return job.catch_up(source)

    return run


def test_clean_trip_stream_keeps_initial_calibration_bounds(
    new_job, feed, history, data_dir
):
    train_trips = filter_period(history, DEFAULTS.period_start, DEFAULTS.cutoff)
    new_job(CleanTripStream).calibrate(train_trips)
    job = new_job(CleanTripStream).calibrate(history.filter("fare_amount > 15"))
    assert_same_rows(feed(job), run_sql(streams_sql.STREAM_CLEAN_TRIPS, data_dir))


def test_panel(new_job, feed, history, data_dir):
    actual = feed(new_job(PanelStream).calibrate(history))
    assert_same_rows(actual, run_sql(streams_sql.STREAM_ZONE_HOUR_PANEL, data_dir))


def test_quality_counts(new_job, feed, data_dir):
    actual = feed(new_job(QualityCountStream))
    assert_same_rows(actual, run_sql(streams_sql.STREAM_QUALITY_COUNTS, data_dir))


def test_recommended_cells_are_emitted_exactly_once(new_job, feed, history, data_dir):
    actual = feed(new_job(AnnouncementStream).calibrate(history))
    assert_same_rows(actual, run_sql(streams_sql.STREAM_RECOMMENDED_CELLS, data_dir))


def test_backlog_is_emitted_in_multiple_micro_batches(spark, data_dir, tmp_path):
    rows = pq.read_table(inputs.table_path(data_dir, "raw_trips")).sort_by(
        "pulocationid"
    )
    (backlog_dir := tmp_path / "raw_trips.parquet").mkdir()
    for file_idx, chunk in enumerate(np.array_split(np.arange(len(rows)), 3)):
        pq.write_table(rows.take(chunk), backlog_dir / f"{file_idx}.parquet")
    actual = streams.stream_recommended_cells(
        spark, str(tmp_path), str(tmp_path / "state")
    )
    assert_same_rows(actual, run_sql(streams_sql.STREAM_RECOMMENDED_CELLS, data_dir))
    assert len(list(tmp_path.glob("state/announcements/batch=*"))) > 1


@pytest.mark.parametrize(
    "column", ["tpep_pickup_datetime", "pulocationid", "fare_amount"]
)
def test_stream_fails_on_late_file_missing_required_column(
    spark, new_job, tmp_path, column
):
    trips = create_trips_df(spark, [trip()])
    (input_dir := tmp_path / "inbox").mkdir()
    job = new_job(CleanTripStream).calibrate(trips)
    source = trip_stream(spark, str(input_dir))
    pq.write_table(trips.drop(column).toArrow(), input_dir / "late.parquet")
    with pytest.raises(
        Exception, match=rf"late\.parquet lacks required column {column}"
    ):
        job.catch_up(source)
    pq.write_table(trips.toArrow(), input_dir / "late.parquet")
    assert job.catch_up(source).count() == 1


def test_segment_policies(new_job, feed, data_dir):
    actual = feed(new_job(SegmentPolicyStream), "elasticity_scenarios", revision_stream)
    assert_same_rows(actual, run_sql(streams_sql.STREAM_POLICY_SEGMENTS, data_dir))


@pytest.fixture
def revision_dir(spark, tmp_path):
    """Write two revision files for 200 studies, including nulls, empty arrays and duplicates."""
    (input_dir := tmp_path / "elasticity_scenarios.parquet").mkdir()
    for file_idx in range(2):
        rows = [
            [1000 * file_idx + n, n, "core", 0, [file_idx - n / 70], None]
            for n in range(200)
        ]
        edge_cases = [("mid", None), ("mid", []), ("mid", [None]), (None, [-1.0])]
        rows += [
            [5000 + n, n, tier, 0, eps, None]
            for n, (tier, eps) in enumerate(edge_cases)
        ]
        revisions = create_small_dataframe(spark, rows * 2, REVISION_SCHEMA)
        pq.write_table(revisions.toArrow(), input_dir / f"{file_idx}.parquet")
    return str(tmp_path)


def test_small_policy_batch_writes_one_file_per_bucket(spark, revision_dir, tmp_path):
    actual = streams.stream_policy_segments(
        spark, revision_dir, str(tmp_path / "state")
    )
    assert_same_rows(actual, run_sql(streams_sql.STREAM_POLICY_SEGMENTS, revision_dir))
    assert len(actual.inputFiles()) == 2 * DEFAULTS.study_buckets


def test_large_policy_bucket_is_split_across_tasks(spark, revision_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    job = SegmentPolicyStream(
        session, str(tmp_path / "state"), Settings(study_buckets=1)
    )
    path = inputs.table_path(revision_dir, "elasticity_scenarios")
    actual = job.catch_up(revision_stream(session, path))
    assert_same_rows(actual, run_sql(streams_sql.STREAM_POLICY_SEGMENTS, revision_dir))
    assert len(actual.inputFiles()) > 1


def test_late_trips_update_forecast_errors(
    spark, new_job, feed, history, data_dir, tmp_path
):
    job = new_job(ForecastErrorStream).calibrate(history)
    single_batch_df = streams.stream_forecast_error(spark, data_dir)
    assert_same_rows(feed(job), single_batch_df)

    def ingest_trip(row):
        input_dir = str(tmp_path / "inbox")
        create_trips_df(spark, [row]).write.mode("append").parquet(input_dir)
        return job.catch_up(trip_stream(spark, input_dir))

    # A new day's only cell is inserted, then deleted when a late trip makes its speed implausible.
    assert (
        ingest_trip(trip("2023-03-29 08:00", pulocationid=7)).count()
        == single_batch_df.count() + 1
    )
    speed_outlier = trip(
        "2023-03-29 08:30", 60, pulocationid=7, trip_distance=90.0, fare_amount=400.0
    )
    assert_same_rows(ingest_trip(speed_outlier), single_batch_df)


def test_uncalibrated_job_raises(spark, new_job, data_dir):
    with pytest.raises(RuntimeError, match="calibrate"):
        new_job(PanelStream).catch_up(
            trip_stream(spark, inputs.table_path(data_dir, "raw_trips"))
        )
