"""Test that approximate queries stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from farecraft.keys import CELL
from farecraft.queries import panel, trips
from farecraft.queries.panel_sql import ZONE_HOUR_PANEL
from farecraft.queries.trips_sql import CLEAN_TRIPS, VALID_TRIPS
from tests.compare import assert_same_rows, to_pandas, run_sql


@pytest.fixture(params=["given", "awkward"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


@pytest.fixture
def valid_by_period(data_dir):
    valid = to_pandas(run_sql(VALID_TRIPS, data_dir))
    monthly = valid.assign(period=valid.pickup_hour.dt.strftime("%Y-%m"))
    return pd.concat([monthly, valid.assign(period="all")])


def assert_within_rank_error(estimate, prices, quantile, rank_error):
    prices = np.asarray(prices)
    assert prices.min() <= estimate <= prices.max()
    assert (prices < estimate).sum() <= (quantile + rank_error) * len(prices) + 1
    assert (prices <= estimate).sum() >= (quantile - rank_error) * len(prices) - 1


def test_approx_trim_bounds_are_within_rank_error(spark, data_dir):
    prices = to_pandas(run_sql(VALID_TRIPS, data_dir)).fare_per_mile
    actual = trips.approx_trim_bounds(spark, data_dir).first()
    assert actual.valid_trips == len(prices)
    assert actual.kept_trips == prices.between(actual.p01, actual.p99).sum()
    assert_within_rank_error(actual.p01, prices, 0.01, 0.0005)
    assert_within_rank_error(actual.p99, prices, 0.99, 0.0005)


def test_approx_panel_medians_are_within_rank_error(spark, data_dir):
    actual = to_pandas(panel.approx_median_panel(spark, data_dir))
    exact = to_pandas(run_sql(ZONE_HOUR_PANEL, data_dir))
    assert_same_rows(
        *(cells.drop(columns="median_fare_per_mile") for cells in (actual, exact))
    )
    medians = actual.set_index(CELL).median_fare_per_mile.to_dict()
    for cell, prices in (
        to_pandas(run_sql(CLEAN_TRIPS, data_dir)).groupby(CELL).fare_per_mile
    ):
        assert_within_rank_error(medians[cell], prices, 0.5, 0.01)


def test_approx_zone_price_quantiles_are_within_rank_error(
    spark, data_dir, valid_by_period
):
    keys = ["pulocationid", "period"]
    actual = to_pandas(trips.approx_zone_price_quantiles(spark, data_dir)).set_index(
        keys
    )
    groups = valid_by_period.groupby(keys).fare_per_mile
    assert actual.trips.to_dict() == groups.size().to_dict()
    for key, prices in groups:
        for column, quantile in [("p01", 0.01), ("p50", 0.5), ("p99", 0.99)]:
            assert_within_rank_error(actual.at[key, column], prices, quantile, 0.005)


def test_approx_panel_size_is_within_tolerance(spark, data_dir, valid_by_period):
    actual = to_pandas(panel.approx_panel_size(spark, data_dir)).set_index("period")
    assert actual.trips.to_dict() == valid_by_period.groupby("period").size().to_dict()
    grains = {
        "cells": CELL,
        "levels": ["pulocationid", "hour"],
        "zones": ["pulocationid"],
    }
    for period, period_df in valid_by_period.groupby("period"):
        for column, keys in grains.items():
            exact_count = len(period_df.drop_duplicates(keys))
            assert actual.at[period, column] == pytest.approx(
                exact_count, rel=0.05, abs=3
            )


def test_approx_queries_handle_empty_input(spark, data_dirs):
    empty_dir = data_dirs["empty"]
    assert tuple(trips.approx_trim_bounds(spark, empty_dir).first()) == (
        0,
        None,
        None,
        0,
    )
    assert trips.approx_zone_price_quantiles(spark, empty_dir).isEmpty()
    assert panel.approx_median_panel(spark, empty_dir).isEmpty()
    assert panel.approx_panel_size(spark, empty_dir).isEmpty()
