"""Corpus fixtures for the LLM tests."""

import pytest

from farecraft.llm import tables
from tests.llm import made_up


@pytest.fixture(scope="session")
def data_dirs(given_dir, tmp_path_factory) -> dict[str, str]:
    """Return the directories of the provided, edge-case and empty corpora."""
    return {
        "given": str(given_dir),
        "awkward": made_up.write_edge_case_corpus(
            tmp_path_factory.mktemp("awkward_corpus")
        ),
        "empty": made_up.write_corpus(tmp_path_factory.mktemp("empty_corpus")),
    }


@pytest.fixture
def nothing_small(spark, many_partitions, monkeypatch):
    """Disable size-based broadcast joins so queries are planned as they are on a large corpus."""
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
