"""Edge-case tests for price factor selection, feature preparation and the pricing policy."""

import math
from datetime import datetime
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from farecraft import DEFAULTS, Settings
from farecraft.functions.numbers import weighted_mean
from farecraft.functions.rank_blocks import blocks_containing, blocks_covering
from farecraft.functions.revenue import maximin_choice
from farecraft.operators import bootstrap, features, policy, scenarios, tiers
from farecraft.operators.cleaning import valid_trips
from farecraft.operators.panel import build_mean_panel
from farecraft.runtime import create_small_dataframe
from tests.made_up import trip, create_trips_df

# Expected policy for the default scenarios: (elasticities, factor, worst-case multiplier).
DEFAULT_POLICY = {
    ("core", 0): ("-0.3,-0.6,-0.9", 1.2, 1.0183993761470242),
    ("core", 1): ("-1.2,-1.4,-1.6", 0.8, 1.0456395525912732),
    ("mid", 0): ("-0.5,-0.8,-1.1", 1.0, 1.0),
    ("mid", 1): ("-1.0,-1.2,-1.4", 1.0, 1.0),
    ("outer", 0): ("-1.3,-1.5,-1.7", 0.8, 1.069234599991188),
    ("outer", 1): ("-1.3,-1.5,-1.7", 0.8, 1.069234599991188),
}

# Expected revenue multipliers on the default curves, keyed by segment, elasticity and factor.
CURVE_POINTS = {
    ("core", 0, -0.3, 0.8): 0.8553876799929505,
    ("core", 0, -0.3, 0.8200000000000001): 0.8703014291033819,
    ("core", 1, -1.6, 1.2): 0.8963781307771418,
    ("outer", 1, -1.7, 1.2): 0.8801833070327152,
}


def panel_of(spark, trips):
    return build_mean_panel(valid_trips(create_trips_df(spark, trips)))


def test_default_segment_policy(spark):
    rows = scenarios.policy_segments(scenarios.scenario_table(spark)).collect()
    assert {row[:2]: row[2:] for row in rows} == DEFAULT_POLICY


def test_default_scenario_curves(spark):
    rows = scenarios.scenario_curves(scenarios.scenario_table(spark)).collect()
    points = {(*row[:2], row.eps, row.factor): row.revenue_multiplier for row in rows}
    assert len(points) == len(rows) == 378
    assert {key: points[key] for key in CURVE_POINTS} == pytest.approx(
        CURVE_POINTS, abs=1e-12
    )


def test_robust_factor_prefers_strict_gain_and_breaks_ties_toward_one(spark):
    eps_df = create_small_dataframe(
        spark, [[[-1.0]], [[-0.99999]], [[-1.00001]]], "eps array<double>"
    )
    rows = scenarios.robust_factor(scenarios.with_factor_grid(eps_df)).collect()
    assert [row.factor_robust for row in rows] == [1.0, 1.2, 1.0]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.floats(-5, 2), min_size=1), min_size=1))
def test_robust_factor_maximizes_worst_case_within_tolerance(spark, lists):
    eps_df = create_small_dataframe(
        spark, [[eps] for eps in lists], "eps array<double>"
    )
    grid = np.linspace(0.8, 1.2, 21)
    for row in scenarios.robust_factor(scenarios.with_factor_grid(eps_df)).collect():
        exponents = 1 + np.array(row.eps)
        optimum = np.power.outer(grid, exponents).min(axis=1).max()
        assert row.worst_case_multiplier == pytest.approx(
            (row.factor_robust**exponents).min()
        )
        assert row.worst_case_multiplier >= max(1, optimum * (1 - len(grid) * 1e-5))


def test_robust_factor_exactly_matches_full_grid_search(spark):
    perturbed = [
        -1 + sign * delta
        for sign in (-1, 1)
        for delta in (1e-12, 1e-5, 4e-4, 7e-4, 2e-3, 0.3, 4)
    ]
    eps_values = [-1.0, *perturbed, -1e300, 1e300, -500.0, math.nan, math.inf, None]
    eps_lists = [None, [], *map(list, combinations_with_replacement(eps_values, 2))]
    factor_bounds = [
        (0.8, 1.2),
        (0.5, 0.9),
        (1.1, 3.0),
        (1.0, 1.5),
        (0.01, 90.0),
        (0.999999, 1.000001),
    ]
    rows = [
        [eps, *bounds, n]
        for eps in eps_lists
        for bounds in factor_bounds
        for n in (2, 3, 20, 21, 1001)
    ]
    schema = "eps array<double>, factor_lo double, factor_hi double, factor_points int"
    result_df = scenarios.robust_factor(
        create_small_dataframe(spark, rows, schema)
    ).select(
        F.struct("factor_robust", "worst_case_multiplier"),
        maximin_choice(scenarios.candidate_factors(), F.col("eps")),
    )
    actual, expected = (np.array(column, float) for column in zip(*result_df.collect()))
    np.testing.assert_array_equal(actual, expected)


def test_only_near_ties_fall_back_to_full_grid_search(spark, monkeypatch):
    null_choice = F.lit(None).cast("struct<factor:double,worst:double>")
    monkeypatch.setattr(
        scenarios, "maximin_choice", lambda grid, elasticities: null_choice
    )
    eps_lists = [[-0.3, -0.9], [-1.2, -1.6], [-0.5, -1.1], [-0.99999], [-1.0, -1.4]]
    eps_df = create_small_dataframe(spark, zip(eps_lists), "eps array<double>")
    rows = scenarios.robust_factor(scenarios.with_factor_grid(eps_df)).collect()
    assert [row.factor_robust for row in rows] == [1.2, 0.8, 1.0, None, None]


def test_speed_filter_bounds_are_exclusive(spark):
    trips = [
        trip(seconds=seconds, pulocationid=seconds)
        for seconds in (120, 121, 7199, 7200)
    ]
    cells = features.filter_speed(features.speed_proxy(panel_of(spark, trips)), 1, 60)
    assert {cell.pulocationid for cell in cells.collect()} == {121, 7199}


def test_train_holdout_split_and_unseen_levels(spark):
    trips = [trip("2023-02-27 00:00")] * 10 + [trip("2023-02-28 23:59")] * 9
    trips += [
        trip(f"2023-03-01 {hour}", fare_amount=20.0) for hour in ("00:00", "23:00")
    ]
    trips += [trip("2023-03-01 00:00", pulocationid=2)]
    cells = features.model_cells(panel_of(spark, trips))
    actual = cells.sort("pulocationid", "pickup_hour").select(
        "split", F.exp("log_price_zh")
    )
    assert actual.collect() == [
        ("train", pytest.approx(1)),
        ("holdout", pytest.approx(2)),
        ("holdout", 1),
        ("holdout", 1),
    ]
    assert features.keep_seen_zones(cells).count() == 2
    assert features.keep_seen_levels(cells).count() == 1


def test_tiers_and_recommendations_change_at_thresholds(spark):
    trips = [trip("2023-02-01 12:00", pulocationid=zone) for zone in range(1, 102)] * 10
    for zone, count in [(29, 19), (30, 20), (31, 20), (100, 20), (101, 500)]:
        trips += [trip("2023-03-01 12:00", pulocationid=zone)] * count
    panel = panel_of(spark, [*trips, trip(pulocationid=0)])

    tiers_by_zone = {
        row.pulocationid: row[2:] for row in tiers.zone_tiers(panel).collect()
    }
    assert (tiers_by_zone[0], tiers_by_zone[30], tiers_by_zone[101]) == (
        (None, "outer"),
        (30, "core"),
        (101, "outer"),
    )

    def collect_recommendations(policy_settings):
        cells = policy.cell_recommendations(
            features.model_cells(panel), policy_settings
        )
        sorted_cells = cells.sort("pulocationid")
        return sorted_cells.select("zone_seg", "price_new", "recommend_flag").collect()

    assert collect_recommendations(DEFAULTS) == [
        ("core", 6, 0),
        ("core", 6, 1),
        ("mid", 5, 1),
        ("mid", 5, 1),
        ("outer", 4, 0),
    ]
    relaxed_settings = Settings(
        core_max_rank=101, mid_max_rank=101, min_recommend_trips=19, factor_hi=2
    )
    assert collect_recommendations(relaxed_settings) == [("core", 10, 1)] * 5


def test_missing_segment_policy_raises(spark):
    cells = create_small_dataframe(
        spark, [("core", 0), ("mid", 1)], "zone_seg string, rush_seg int"
    )
    segments = scenarios.robust_factor(scenarios.scenario_table(spark)).filter(
        "zone_seg = 'core'"
    )
    with pytest.raises(
        SparkRuntimeException, match=r"no price policy for segment \(mid, 1\)"
    ):
        policy.attach_segment_policy(cells, segments).count()


def test_weighted_mean_is_null_when_weights_sum_to_zero(spark):
    df = create_small_dataframe(spark, [(1.0, 2), (5.0, -2)], "x double, w int")
    assert df.agg(weighted_mean("x", "w")).first()[0] is None


@pytest.mark.parametrize("max_rank", [1, 8, 13])
def test_rank_and_range_share_one_block_iff_rank_in_range(spark, max_rank):
    bounds = range(max_rank + 3)
    cases = [
        (a, b, rank) for a in bounds for b in bounds for rank in range(1, max_rank + 1)
    ]
    shared_blocks = F.array_intersect(
        blocks_covering(F.col("a"), F.col("b"), max_rank),
        blocks_containing(F.col("rank"), max_rank),
    )
    rows = (
        create_small_dataframe(spark, cases, "a int, b int, rank int")
        .select(F.size(shared_blocks))
        .collect()
    )
    assert [size for (size,) in rows] == [int(a < rank <= b) for a, b, rank in cases]


def test_bootstrap_interval_is_independent_of_partitioning(spark):
    cells = create_small_dataframe(
        spark,
        [(datetime(2023, 3, day), 1, 100.0, 100.0 + day % 7) for day in range(1, 32)],
        "pickup_hour timestamp_ntz, recommend_flag int, baseline_revenue double, "
        "worst_case_revenue_at_factor double",
    )
    single_partition, multi_partition = (
        bootstrap.uplift_interval(cells.repartition(n)).first() for n in (1, 5)
    )
    assert single_partition == multi_partition
    assert (
        single_partition.ci_lo
        < single_partition.uplift_total_pct
        < single_partition.ci_hi
    )
