"""Test model fits on synthetic cells: parameter recovery, high cardinality and degenerate data."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression

from farecraft import Settings
from farecraft.models import demand, zone_terms
from farecraft.models.demand import DemandModel, fit_negbin, fit_poisson, predict_demand
from farecraft.models.dispersion import estimate_dispersion
from tests.compare import assert_same_rows, to_pandas
from tests.dense import NEGBIN_FEATURES, DenseModel
from tests.stopping import stopped_at

TRUE_SLOPE = -0.7
TRUE_DISPERSION = 0.05


def generate_synthetic_cells(zones, hours, days, usual_trips=40.0, slope=TRUE_SLOPE):
    rng = np.random.default_rng(11)
    grid = pd.MultiIndex.from_product(map(range, (zones, hours, days)))
    cells = grid.to_frame(index=False, name=["pulocationid", "hour", "day"])
    cells = cells.assign(
        hour=cells.hour.astype("int32"),
        zone_hour=cells.pulocationid.astype(str) + "_" + cells.hour.astype(str),
        day_of_week=(cells.day % 7).astype("int32"),
        is_weekend=(cells.day % 7 >= 5).astype("int32"),
        rush_hour=(cells.hour % 3 == 0).astype("int32"),
        mean_log_price=1.5,
        log_price=rng.normal(1.5, 0.2, len(cells)),
        log_distance=rng.normal(1, 0.3, len(cells)),
        log_duration=rng.normal(2.5, 0.3, len(cells)),
    )
    cells["log_price_zh"] = cells.log_price - 1.5
    cells["log_speed"] = cells.log_distance - cells.log_duration + np.log(60)
    level_effects = np.repeat(rng.normal(0, 0.5, zones * hours), days)
    mu = usual_trips * np.exp(
        level_effects + slope * cells.log_price_zh + 0.2 * cells.is_weekend
    )
    intensity = rng.gamma(1 / TRUE_DISPERSION, TRUE_DISPERSION * mu)
    return cells.assign(trips=rng.poisson(intensity).clip(min=1))


def table(spark, cells):
    return spark.createDataFrame(pa.Table.from_pandas(cells, preserve_index=False))


def assert_likelihood_maximized(cells, model):
    """Assert convergence and a near-zero gradient for every level, weekday and feature."""
    predictions = to_pandas(predict_demand(cells, model))
    score = (predictions.trips - predictions.predicted_trips) / (
        1 + predictions.predicted_trips
    )
    assert model.converged
    assert score.groupby(predictions.zone_hour).sum().abs().max() < 1e-6
    assert score.groupby(predictions.day_of_week).sum().abs().max() < 1e-6
    assert (score @ predictions[NEGBIN_FEATURES]).abs().max() < 1e-6


def test_recovers_true_slope_with_6000_levels(spark, many_partitions):
    cells = table(spark, generate_synthetic_cells(zones=250, hours=24, days=14)).cache()
    negbin = fit_negbin(cells)
    poisson = fit_poisson(cells)
    assert negbin.levels.count() == poisson.levels.count() == 6000
    assert negbin.price_slope == pytest.approx(TRUE_SLOPE, abs=0.02)
    assert poisson.price_slope == pytest.approx(TRUE_SLOPE, abs=0.02)
    assert_likelihood_maximized(cells, negbin)
    cells.unpersist()


def test_recovers_true_dispersion(spark):
    estimate = estimate_dispersion(
        table(spark, generate_synthetic_cells(zones=5, hours=4, days=300))
    ).first()
    assert estimate.converged
    assert estimate.dispersion == pytest.approx(TRUE_DISPERSION, rel=0.1)


def test_poisson_fit_matches_mllib(spark):
    cells = generate_synthetic_cells(zones=5, hours=5, days=60)
    design = (
        DenseModel(cells, alpha=1e-3).design(cells).drop(columns="intercept", level=0)
    )
    terms = [term for _, term in design.columns]
    train_df = table(spark, design.set_axis(terms, axis=1).assign(label=cells.trips))
    # MLlib scales its penalty by the sum of weights, which equals total trips at the optimum.
    penalty = 1e-3 / cells.trips.mean()
    glm = GeneralizedLinearRegression(family="poisson", regParam=penalty, tol=1e-10)
    mllib_model = glm.fit(
        VectorAssembler(inputCols=terms, outputCol="features").transform(train_df)
    )
    actual = dict(
        fit_poisson(table(spark, cells)).coefficients().select("term", "coef").collect()
    )
    expected = dict(
        zip(terms, mllib_model.coefficients), intercept=mllib_model.intercept
    )
    assert actual == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(("usual_trips", "slope"), [(1e8, -0.7), (1e4, -12.0)])
def test_fits_converge_with_large_counts_and_steep_slopes(spark, usual_trips, slope):
    cells = generate_synthetic_cells(
        zones=4, hours=3, days=40, usual_trips=usual_trips, slope=slope
    )
    train_df = table(spark, cells)
    assert_likelihood_maximized(train_df, fit_negbin(train_df))

    poisson = fit_poisson(train_df)
    assert poisson.converged and poisson.iterations < 30
    assert poisson.price_slope == pytest.approx(slope, rel=0.2)
    # The unpenalized intercept absorbs any common offset, so the penalized effects sum to zero.
    coef_sums = dict(poisson.coefficients().groupBy("kind").sum("coef").collect())
    assert (coef_sums["level"], coef_sums["weekday"]) == pytest.approx((0, 0), abs=1e-4)


@pytest.mark.parametrize(
    "kept", ["day == hour", "day == 0 or (day == 1 and zone_hour == '0_0')"]
)
def test_fits_reach_optimum_with_rank_deficient_design(spark, kept):
    cells = generate_synthetic_cells(zones=3, hours=4, days=4).query(kept)
    assert_likelihood_maximized(table(spark, cells), fit_negbin(table(spark, cells)))
    actual = fit_poisson(table(spark, cells)).coefficients().drop("divisor")
    assert_same_rows(actual, DenseModel(cells, alpha=1e-3).table(), tolerance=1e-6)


def test_fit_reports_nonconvergence_at_iteration_limit(spark, caplog):
    model = fit_poisson(
        table(spark, generate_synthetic_cells(2, 2, 20)), Settings(max_iterations=2)
    )
    assert (model.converged, model.iterations) == (False, 2)
    assert "unconverged" in caplog.text


def test_fit_reports_nonconvergence_at_zone_step_limit(spark, monkeypatch):
    cells = table(spark, generate_synthetic_cells(2, 2, 20))
    settings = Settings(max_iterations=12)
    assert fit_negbin(cells, settings).converged
    monkeypatch.setattr(zone_terms, "_MAX_LOCAL_STEPS", 1)
    assert not fit_negbin(cells, settings).converged


def test_saved_model_round_trips_and_partial_save_fails_to_load(spark, tmp_path):
    cells = table(spark, generate_synthetic_cells(zones=3, hours=2, days=5))
    model = fit_poisson(cells)
    model.save(str(tmp_path))
    loaded = DemandModel.load(spark, str(tmp_path))
    assert replace(loaded, levels=None) == replace(model, levels=None)
    assert_same_rows(predict_demand(cells, loaded), predict_demand(cells, model))

    with stopped_at(demand, "write_table", after=True):
        model.save(str(tmp_path))
    with pytest.raises(FileNotFoundError):
        DemandModel.load(spark, str(tmp_path))
