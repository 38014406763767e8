"""Test that tables reach the same final state whether or not a write is interrupted."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from farecraft.runtime import create_small_dataframe
from farecraft.sources import tables
from farecraft.sources.files import read_json
from farecraft.sources.tables import AppendTable, KeyedTable
from tests.stopping import stopped_at

SCHEMA = "id int, label string"


@pytest.fixture
def rows(spark):
    return lambda labels_by_id: create_small_dataframe(
        spark, labels_by_id.items(), SCHEMA
    )


@pytest.fixture
def keyed(spark, tmp_path, rows):
    table = KeyedTable(
        spark, str(tmp_path / "table"), SCHEMA, ["id"], F.expr("id div 10")
    )
    assert table.read().isEmpty()
    table.upsert(rows({1: "a", 2: "b", 11: "c", 21: "d"}))
    return table


def test_upsert_updates_only_affected_partitions_in_one_write(
    tmp_path, keyed, rows, monkeypatch
):
    files_before = set(tmp_path.rglob("*.parquet"))
    writes = []
    original_write = DataFrameWriter.parquet

    def track_write(*args, **kwargs):
        writes.append(original_write(*args, **kwargs))

    monkeypatch.setattr(DataFrameWriter, "parquet", track_write)
    keyed.upsert(rows({2: "B", 31: "e"}))
    assert dict(keyed.read().collect()) == {1: "a", 2: "B", 11: "c", 21: "d", 31: "e"}
    files_after = set(tmp_path.rglob("*.parquet"))
    assert len(writes) == 1 and files_before <= files_after
    assert {file.parts[-3] for file in files_after - files_before} == {
        "part=0",
        "part=3",
    }


def test_upsert_writes_only_incoming_rows(spark, tmp_path, keyed, rows):
    files_before = set(tmp_path.rglob("*.parquet"))
    keyed.upsert(rows({2: "B"}))
    new_files = set(tmp_path.rglob("*.parquet")) - files_before
    assert spark.read.parquet(*map(str, new_files)).collect() == [(2, "B")]


def test_upsert_takes_precedence_over_delete_for_same_key(keyed, rows):
    keyed.upsert(rows({}))
    keyed.upsert(rows({2: None}), outdated=rows({1: "", 2: ""}))
    assert dict(keyed.read().collect()) == {2: None, 11: "c", 21: "d"}


def test_upsert_rejects_legacy_table_layout(tmp_path, keyed, rows):
    (tmp_path / "table" / "copies.json").write_text("{}")
    with pytest.raises(RuntimeError, match="older layout"):
        keyed.upsert(rows({2: "B"}))


def test_read_returns_only_latest_row_per_key(keyed, rows):
    for label in "xyz":
        keyed.upsert(rows({2: label}))
        assert sorted(keyed.read().collect()) == [
            (1, "a"),
            (2, label),
            (11, "c"),
            (21, "d"),
        ]


def test_upsert_deletes_outdated_keys_even_if_partition_becomes_empty(keyed, rows):
    keyed.upsert(rows({}), outdated=rows({2: "", 21: ""}))
    assert dict(keyed.read().collect()) == {1: "a", 11: "c"}
    keyed.upsert(rows({22: "f"}))
    assert dict(keyed.read().collect()) == {1: "a", 11: "c", 22: "f"}


def test_upsert_interrupted_before_commit_leaves_table_unchanged(keyed, rows):
    with stopped_at(KeyedTable, "_publish"):
        keyed.upsert(rows({2: "B", 31: "e"}))
    assert dict(keyed.read().collect()) == {1: "a", 2: "b", 11: "c", 21: "d"}
    keyed.upsert(rows({1: "A"}))
    assert sorted(keyed.read().collect()) == [(1, "A"), (2, "b"), (11, "c"), (21, "d")]


def test_read_snapshot_is_isolated_from_upsert(keyed, rows):
    snapshot = keyed.read()
    keyed.upsert(rows({2: "B"}))
    assert dict(snapshot.collect()) == {1: "a", 2: "b", 11: "c", 21: "d"}


def test_interrupted_append_is_not_visible_or_duplicated_on_retry(
    spark, tmp_path, rows
):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.append(rows({1: "a"}))
    with stopped_at(tables, "write_record"):
        table.append(rows({2: "b"}))
    assert table.read().count() == 1
    table.append(rows({2: "b"}))
    assert sorted(table.read().collect()) == [(1, "a"), (2, "b")]


def test_read_json_recovers_from_interrupted_rename(spark, tmp_path):
    json_path = str(tmp_path / "count.json")
    draft_path = tmp_path / "count.json.draft"
    draft_path.write_text('{"batches": ')
    assert read_json(spark, json_path, default="absent") == "absent"
    draft_path.write_text('{"batches": 7}')
    assert read_json(spark, json_path) == {"batches": 7}


@pytest.mark.parametrize("folders", [3, 40])
def test_single_task_writes_all_rows_with_one_file_per_partition(
    spark, tmp_path, folders
):
    df = spark.range(0, 400, 1, 1).withColumn(
        "folder", F.expr(f"nullif(id % {folders}, 0)")
    )
    tables.write_table(df, str(tmp_path / "table"), ["folder"])
    actual = tables.scan_table(spark, str(tmp_path / "table"))
    assert len(actual.inputFiles()) == folders
    assert actual.sort("id").collect() == df.collect()


@pytest.mark.parametrize("write", ["replace", "upsert"])
@pytest.mark.parametrize("session_wants_sort", [False, True])
def test_partitioned_writes_skip_sort_by_default(
    spark, tmp_path, write, session_wants_sort
):
    def open_table(session):
        return KeyedTable(
            session, str(tmp_path / "table"), "id long", ["id"], F.expr("id % 3")
        )

    open_table(spark).replace(spark.range(3))
    session = spark.newSession()
    if session_wants_sort:
        session.conf.set("spark.sql.maxConcurrentOutputFileWriters", 0)
    getattr(open_table(session), write)(session.range(1000))
    assert sorted(row.id for row in open_table(session).read().collect()) == list(
        range(1000)
    )
    tables.scan_table(session, str(tmp_path / "table/rows")).createTempView("folders")
    plan = session.sql("EXPLAIN INSERT INTO folders SELECT * FROM folders").first().plan
    assert "WriteFiles" in plan and ("Sort [" in plan) == session_wants_sort
