"""Test distributed quantiles, medians and ranks against in-memory reference results."""

import math
import statistics

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farecraft.operators import lookup, medians, quantiles
from farecraft.operators.profiling import describe_columns
from farecraft.operators.quantiles import exact_quantiles
from farecraft.operators.ranking import add_row_numbers
from farecraft.runtime import create_small_dataframe, materialize
from tests.compare import assert_same_rows

PROBS = [0, 0.01, 0.25, 0.5, 0.99, 1]


def compute_reference_quantile(values, p):
    sorted_values = sorted(values)
    position = p * (len(values) - 1)
    lower = sorted_values[math.floor(position)]
    upper = sorted_values[math.ceil(position)]
    return lower + (position - math.floor(position)) * (upper - lower)


def generate_edge_case_samples() -> dict[str, list[float]]:
    rng = np.random.default_rng(3)
    samples = {
        "single": [4.0],
        "small": [1.0, 9.0, 2.0, 2.5],
        "even": rng.lognormal(size=4000),
        "odd": rng.normal(size=4001),
        "constant": [5.5] * 300,
        "two values": [1.0, 2.0] * 150,
        "mostly equal": [3.0] * 500 + list(rng.uniform(2.999, 3.001, 100)),
        "adjacent doubles": [-1e12, 1e12, *(1 + np.arange(3000) * 2.0**-52)],
        "powers": 2.0 ** np.arange(-40, 40),
    }
    return {name: list(map(float, values)) for name, values in samples.items()}


@pytest.fixture
def samples(spark):
    rows = [
        (name, x)
        for name, values in generate_edge_case_samples().items()
        for x in values
    ]
    return create_small_dataframe(spark, rows, "name string, x double").repartition(4)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.floats(-1e300, 1e300) | st.sampled_from([0.0, -0.0, 1.0]), min_size=1)
)
def test_quantiles_match_reference_for_arbitrary_floats(spark, values):
    df = create_small_dataframe(
        spark, [[x] for x in [*values, None, math.nan]], "x double"
    )
    assert exact_quantiles(df, "x", PROBS) == [
        compute_reference_quantile(values, p) for p in PROBS
    ]


@pytest.mark.parametrize("name", ["odd", "mostly equal", "adjacent doubles"])
@pytest.mark.parametrize("bins", [quantiles.BINS_PER_REFINEMENT, 8])
def test_quantiles_are_exact_when_values_cluster_in_one_bin(
    samples, monkeypatch, name, bins
):
    monkeypatch.setattr(quantiles, "BINS_PER_REFINEMENT", bins)
    actual = exact_quantiles(samples.where(F.col("name") == name), "x", PROBS)
    assert actual == [
        compute_reference_quantile(generate_edge_case_samples()[name], p) for p in PROBS
    ]


@pytest.mark.parametrize(
    ("gathered", "broadcast"), [(100_000, 1000), (20, 1000), (2500, 0)]
)
def test_medians_are_exact_with_and_without_skewed_groups(
    samples, monkeypatch, gathered, broadcast
):
    monkeypatch.setattr(medians, "MAX_GATHERED", gathered)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", broadcast)
    # Count per partition so the input has both counts above one and values repeated across rows.
    partitioned_df = samples.repartition(4).withColumn("part", F.spark_partition_id())
    counts = materialize(
        quantiles.value_counts(partitioned_df, "x", by=["name", "part"])
    )
    value_ranges = counts.groupBy("name").agg(*medians.value_range_aggregates("x"))
    actual = medians.exact_medians(counts, "x", ["name"], value_ranges).collect()
    assert sorted(actual) == sorted(
        (k, statistics.median(v)) for k, v in generate_edge_case_samples().items()
    )


def test_group_profiles_match_pandas_across_partitions(samples, many_partitions):
    expected = pd.DataFrame(
        {k: pd.Series(v).describe() for k, v in generate_edge_case_samples().items()}
    ).T
    actual = describe_columns(samples, ["x"], by=["name"]).drop(
        "column_name", "n_missing"
    )
    expected = expected.reset_index().set_axis(actual.columns, axis=1)
    assert_same_rows(actual, expected)


def test_row_numbers_continue_across_partitions_and_restart_per_group(
    spark, many_partitions
):
    df = spark.range(900).selectExpr("id", "if(id < 600, 'hot', NULL) AS kind")
    overall = add_row_numbers(df, [F.desc("id")], "n").select("id", "n")
    assert dict(overall.collect()) == {i: 900 - i for i in range(900)}
    grouped = add_row_numbers(df, ["id"], "n", by=["kind"]).select("id", "n")
    assert dict(grouped.collect()) == {i: i % 600 + 1 for i in range(900)}
