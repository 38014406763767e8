"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from farecraft.runtime import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Test jobs are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with a DST gap in March to catch any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Chicago",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def given_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the data set sf0.01",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def data_dirs(given_dir, tmp_path_factory) -> dict[str, str]:
    """Return the directories of the provided, edge-case and empty datasets."""
    return {
        "given": str(given_dir),
        "awkward": made_up.create_edge_case_data_dir(
            given_dir, tmp_path_factory.mktemp("awkward")
        ),
        "empty": made_up.create_empty_data_dir(
            given_dir, tmp_path_factory.mktemp("empty")
        ),
    }


@pytest.fixture(scope="module")
def result_of(request, spark, data_dirs):
    """Yield a function that returns a query's result on one of the ``data_dirs`` as an Arrow table.

    Planning dominates the runtime of small queries, so every ``query`` parameter of the module's
    selected tests is submitted up front and run concurrently.
    """
    queries = dict.fromkeys(
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module and "query" in item.fixturenames
    )

    def run_query(query, dataset):
        return query(spark, data_dirs[dataset]).toArrow()

    pool = ThreadPoolExecutor(os.cpu_count())
    futures = {
        (q, dataset): pool.submit(run_query, q, dataset)
        for q in queries
        for dataset in data_dirs
    }
    yield lambda query, dataset: futures[query, dataset].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles span multiple tasks, as large ones do."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
