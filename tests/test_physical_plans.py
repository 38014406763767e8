"""Test physical plan properties that affect performance at scale."""

import re
from types import SimpleNamespace

import pytest

from farecraft.operators import cleaning, deliveries, features, supply, sweeps, tiers
from farecraft.queries import inputs
from farecraft.runtime import make_scratch_path
from farecraft.sources.trips import REQUIRED_COLUMNS
from tests.made_up import trip, create_trips_df


@pytest.fixture(scope="module")
def analysis(spark, data_dirs):
    return inputs.build_trip_analysis(spark, data_dirs["given"])


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan with auto-broadcast disabled."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "10000",
    }
    for name, value in overrides.items():
        spark.conf.set(name, value)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    yield explain
    for name in overrides:
        spark.conf.unset(name)


def test_cleaning_scans_once_without_shuffle(analysis, plan_of):
    plan = plan_of(analysis.clean)
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_panel_prunes_columns_and_shuffles_partial_aggregates_once(analysis, plan_of):
    plan = plan_of(analysis.panel)
    columns = re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
    assert columns == [*REQUIRED_COLUMNS, "payment_type"]
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2023-01-01T00:00)" in plan
    assert plan.count("Exchange") == 1
    assert "partial_avg" in plan and "ObjectHashAggregate" not in plan


def test_training_cutoff_filter_is_pushed_down(analysis, plan_of):
    assert "LessThan(tpep_pickup_datetime,2023-03-01T00:00)" in plan_of(analysis.train)


def test_small_delivery_deduplication_avoids_hash_shuffle(
    spark, data_dirs, analysis, plan_of
):
    delivery = inputs.trips(spark, data_dirs["given"], "late_trips")
    assert "hashpartitioning" not in plan_of(
        deliveries.new_trips(delivery, analysis.trips)
    )


def test_factor_consensus_uses_only_equi_joins(spark, data_dirs, analysis, plan_of):
    zone_ranks = tiers.rank_zones(tiers.zone_volume(features.training(analysis.cells)))
    scenarios = inputs.load_study_scenarios(spark, data_dirs["given"])
    plan = plan_of(sweeps.compute_factor_consensus(scenarios, zone_ranks))
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan)


def test_supply_events_shuffle_once_without_map_side_aggregate_or_sort(
    analysis, plan_of
):
    stages = plan_of(supply.zone_supply_panel(analysis.clean)).split("Exchange")
    assert "FileScan" in stages[-1] and not re.search("Aggregate|Sort", stages[-1])
    assert len(stages) == 3


def test_supply_partitions_scale_with_trip_count_without_changing_results(
    spark, plan_of
):
    num_partitions = spark.sparkContext.defaultParallelism + 3
    trips = [
        trip(f"2023-01-10 12:{n * 7 % 60:02}", pulocationid=n % 3, dolocationid=n % 2)
        for n in range(4 * num_partitions)
    ]
    valid_df = cleaning.valid_trips(create_trips_df(spark, trips))
    supply_df = supply.zone_supply_panel(valid_df, trips_per_task=4)
    assert (
        re.findall(r"hashpartitioning\(.*, (\d+)\), ", plan_of(supply_df))
        == [str(num_partitions)] * 2
    )
    assert sorted(supply_df.collect()) == sorted(
        supply.zone_supply_panel(valid_df).collect()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "anything")
