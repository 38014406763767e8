"""Compare model-fitting queries against dense reference models fitted on cells built in SQL."""

from datetime import timedelta
from functools import cached_property

import numpy as np
import pandas as pd
import pytest

from farecraft.queries import demand, pricing, steps, streams, studies
from farecraft.queries.demand_sql import build_model_cells_sql
from farecraft.queries.panel_sql import ZONE_HOUR_PANEL, build_panel_sql
from farecraft.queries.pricing_sql import ZONE_TIERS, build_recommendations_sql
from farecraft.queries.studies_sql import POLICY_SEGMENTS, RUNNABLE_STUDIES
from farecraft.queries.trips_sql import (
    UNION_TRIP_FILES,
    build_trimmed_trips_sql,
    build_valid_trips_sql,
)
from farecraft.settings import DEFAULTS
from tests.compare import assert_same_rows, to_pandas, run_sql
from tests.dense import NEGBIN_FEATURES, DenseModel, errors
from tests.schemas import assert_expected_schema


class ReferenceResults:
    """Brute-force reference results for one data directory."""

    def __init__(self, data_dir, panel=ZONE_HOUR_PANEL, cutoff=DEFAULTS.cutoff):
        self.data_dir = data_dir
        self.cells_sql = build_model_cells_sql(panel, cutoff)
        cells = self.sql(self.cells_sql)
        self.train, self.holdout = (
            cells[cells.split == split] for split in ("train", "holdout")
        )
        self.seen = self.holdout.dropna(subset="mean_log_price")

    def sql(self, statement):
        return to_pandas(run_sql(statement, self.data_dir))

    @cached_property
    def poisson(self):
        return DenseModel(self.train, alpha=1e-3)

    @cached_property
    def negbin(self):
        return DenseModel(self.train)

    @cached_property
    def fit_statistics(self):
        y, mu = self.negbin.y, self.negbin.mu
        return {
            "train_cells": len(y),
            "levels": len(self.negbin.levels),
            "df_resid": len(y) - len(self.negbin.coef),
            "deviance": 2
            * sum(y * np.log(y / mu) - (y + 1) * np.log((y + 1) / (mu + 1))),
            "pearson_chi2": sum((y - mu) ** 2 / (mu + mu**2)),
            "log_likelihood": sum(y * np.log(mu) - (y + 1) * np.log(1 + mu)),
        }

    @cached_property
    def predictions(self):
        cells = self.holdout[self.holdout.pulocationid.isin(self.train.pulocationid)]
        fixed_effects = self.negbin.coef["level"]
        zone_means = fixed_effects.groupby(
            lambda level: int(level.split("_")[0])
        ).mean()
        is_fallback = cells.mean_log_price.isna()
        fallback_effect = cells.pulocationid.map(zone_means) * is_fallback
        predicted = self.negbin.predict(cells) * np.exp(fallback_effect)
        return cells.assign(
            predicted_trips=predicted, fallback_flag=is_fallback.astype(int)
        )

    @cached_property
    def policy(self):
        cells = self.sql(build_recommendations_sql(self.cells_sql))
        cells["predicted_trips"] = self.poisson.predict(cells)
        cells["q_base_pred"] = self.poisson.predict(cells.assign(log_price_zh=0.0))
        cells["baseline_revenue"] = cells.eval(
            "avg_fare_per_mile * avg_distance * q_base_pred"
        )
        return cells.eval(
            "worst_case_revenue_at_factor = baseline_revenue * worst_case_multiplier"
        )

    @cached_property
    def recommended(self):
        return self.policy[self.policy.recommend_flag == 1]

    @cached_property
    def summary(self):
        baseline = self.recommended.baseline_revenue.sum()
        worst_case = self.recommended.worst_case_revenue_at_factor.sum()
        return {
            "policy_cells": len(self.policy),
            "recommended_cells": len(self.recommended),
            "coverage_pct": 100 * len(self.recommended) / len(self.policy),
            "baseline_revenue": baseline,
            "worst_case_revenue": worst_case,
            "uplift_total_pct": 100 * (worst_case / baseline - 1),
        }


@pytest.fixture(scope="module", params=["given", "awkward"])
def data(request):
    return request.param


@pytest.fixture(scope="module")
def expected(data, data_dirs):
    return ReferenceResults(data_dirs[data])


@pytest.fixture
def found(result_of, query, data):
    assert_expected_schema(query, result_of(query, data))
    return to_pandas(result_of(query, data))


def parametrize_queries(*queries):
    return pytest.mark.parametrize("query", queries)


def assert_matches(actual, expected_rows):
    assert_same_rows(
        actual, pd.DataFrame(expected_rows)[actual.columns], tolerance=1e-6
    )


@parametrize_queries(demand.fit_poisson)
def test_poisson_coefficients(found, expected):
    coefficients = expected.poisson.table()
    divisors = coefficients.term.map(expected.poisson.divisors).fillna(1.0)
    assert_matches(found, coefficients.assign(divisor=divisors))


@parametrize_queries(demand.fit_negbin)
def test_negbin_coefficients(found, expected):
    reference_weekday = {
        "kind": "weekday",
        "term": str(expected.train.day_of_week.min()),
        "coef": 0.0,
    }
    assert_matches(
        found, [*expected.negbin.table().to_dict("records"), reference_weekday]
    )


@parametrize_queries(demand.negbin_coefficient_tests)
def test_coefficient_significance(found, expected):
    assert_matches(found, expected.negbin.tests())


@parametrize_queries(demand.negbin_fit_statistics)
def test_fit_statistics(found, expected):
    assert_matches(found, [expected.fit_statistics])


@parametrize_queries(steps.model_summary)
def test_model_summary(found, expected):
    shared_terms = expected.negbin.tests().query("kind != 'level'")
    assert_matches(found, shared_terms.assign(**expected.fit_statistics))


@parametrize_queries(demand.estimate_dispersion)
def test_estimated_dispersion_maximizes_log_likelihood(found, expected):
    (found,) = found.itertuples()
    model = DenseModel(expected.train, dispersion=found.dispersion)
    assert found.train_cells == len(expected.train)
    assert found.log_likelihood == pytest.approx(model.log_likelihood())
    assert found.coef_log_price_zh == pytest.approx(model.slope())
    assert found.log_likelihood_at_one == pytest.approx(
        expected.negbin.log_likelihood()
    )
    nearby_dispersions = [max(found.dispersion * 0.999, 1e-4), found.dispersion * 1.001]
    for candidate in (1e-4, 0.003, 0.3, 10, *nearby_dispersions):
        candidate_loglik = DenseModel(
            expected.train, dispersion=candidate
        ).log_likelihood()
        assert candidate_loglik <= model.log_likelihood() + 1e-7


@parametrize_queries(demand.predict_holdout_demand)
def test_holdout_predictions(found, expected):
    assert expected.predictions.fallback_flag.any()
    assert_matches(found, expected.predictions)


@parametrize_queries(demand.diagnose_demand_model)
def test_model_diagnostics(found, expected):
    scored = expected.predictions
    row = errors(scored, scored.predicted_trips) | {
        "model": "negbin_zonehour_fe",
        "coef_log_price_zh": expected.negbin.slope(),
        "train_cells": len(expected.train),
        "scored_cells": len(scored),
        "dropped_cells": len(expected.holdout) - len(scored),
        "fallback_cells": scored.fallback_flag.sum(),
    }
    assert_matches(found, [row])


@parametrize_queries(demand.compare_demand_models)
def test_model_comparison(found, expected):
    seen = expected.seen
    rows = [
        errors(seen, model.predict(seen))
        | {"model": name, "coef_log_price_zh": model.slope()}
        for name, model in [("poisson", expected.poisson), ("negbin", expected.negbin)]
    ]
    level_means = seen.zone_hour.map(expected.train.groupby("zone_hour").trips.mean())
    assert_matches(found, [*rows, errors(seen, level_means) | {"model": "level_mean"}])


@parametrize_queries(demand.holdout_error_by_segment)
def test_baseline_error_by_segment(found, expected):
    group_cols = ["zone_seg", "rush_hour", "recommend_flag"]
    rows = [
        {
            **dict(zip(group_cols, key)),
            **errors(cells, cells.q_base_pred),
            "observed_revenue": cells.eval(
                "avg_fare_per_mile * avg_distance * trips"
            ).sum(),
            "baseline_revenue": cells.baseline_revenue.sum(),
        }
        for key, cells in expected.policy.groupby(group_cols)
    ]
    assert_matches(found, rows)


@parametrize_queries(demand.rolling_origin_validation)
def test_rolling_origin(found, expected):
    rows = []
    for cutoff in demand.ROLLING_CUTOFFS:
        fold = ReferenceResults(expected.data_dir, cutoff=cutoff)
        scored = fold.seen[fold.seen.pickup_hour.dt.date < cutoff + timedelta(days=14)]
        rows.append(
            errors(scored, fold.poisson.predict(scored))
            | {
                "cutoff": cutoff,
                "train_cells": len(fold.train),
                "scored_cells": len(scored),
            }
            | {"coef_log_price_zh": fold.poisson.slope()}
        )
    assert_matches(found, rows)


@parametrize_queries(demand.tune_poisson_penalty)
def test_penalty_tuning(found, expected):
    fold = ReferenceResults(expected.data_dir, cutoff=demand.TUNING_CUTOFF)
    scored = fold.seen[fold.seen.pickup_hour < "2023-03-01"]
    rows = []
    for exponent in range(-4, 1):
        y = scored.trips
        mu = DenseModel(fold.train, alpha=10.0**exponent).predict(scored)
        deviance = (2 * (y * np.log(y / mu) - y + mu)).mean()
        rows.append((exponent, len(y), deviance, (y - mu).abs().mean()))
    metrics = pd.DataFrame(
        rows, columns=["alpha_exponent", "scored_cells", "mean_deviance", "mae"]
    )
    is_best = metrics.mean_deviance == metrics.mean_deviance.min()
    assert_matches(found, metrics.assign(is_best=is_best))


@parametrize_queries(demand.segment_price_elasticity)
def test_segment_elasticities(found, expected):
    train = expected.train.merge(expected.sql(ZONE_TIERS), on="pulocationid")
    segment = train.zone_seg + train.rush_hour.astype(str)
    price_terms = pd.get_dummies(segment).mul(train.log_price_zh, axis=0)
    varying_cols = list(price_terms.columns[price_terms.abs().max() > 1e-9])
    model = DenseModel(
        train.join(price_terms), [*varying_cols, "log_distance", "log_duration"]
    )
    rows = [
        {
            "zone_seg": tier,
            "rush_seg": rush,
            "train_cells": sum(segment == f"{tier}{rush}"),
            "elasticity": (
                model.slope(f"{tier}{rush}")
                if f"{tier}{rush}" in varying_cols
                else None
            ),
            "assumed_min": min(eps),
            "assumed_max": max(eps),
        }
        for tier, rush, eps in DEFAULTS.scenarios
    ]
    assert_matches(found, rows)


@parametrize_queries(demand.zone_elasticity_shrinkage)
def test_zone_elasticities(found, expected):
    train = expected.train
    price_terms = pd.get_dummies(train.pulocationid, prefix="price").mul(
        train.log_price_zh, axis=0
    )
    penalties = dict.fromkeys(price_terms.columns, 1 / 0.3**2)
    model = DenseModel(
        train.join(price_terms), [*NEGBIN_FEATURES, *price_terms], penalties=penalties
    )
    zones = train.groupby("pulocationid").size().reset_index(name="train_cells")
    zones["common_elasticity"] = model.slope()
    zones["elasticity"] = [
        model.slope() + model.slope(f"price_{z}") for z in zones.pulocationid
    ]
    assert_matches(found, zones)


@parametrize_queries(
    pricing.robust_price_policy,
    steps.policy_granular,
    steps.baseline_demand,
    steps.baseline_revenue,
    steps.predict_demand,
)
def test_cell_level_policy_outputs(found, expected):
    assert_matches(found, expected.policy)


@parametrize_queries(steps.holdout_metrics)
def test_poisson_metrics(found, expected):
    model_info = {"model": "poisson", "coef_log_price_zh": expected.poisson.slope()}
    assert_matches(
        found, [errors(expected.policy, expected.policy.predicted_trips) | model_info]
    )


@parametrize_queries(steps.describe_column)
def test_prediction_summary_statistics(found, expected):
    profile = expected.policy[["trips", "predicted_trips"]].describe().T
    profile.columns = [
        "n_present",
        "mean",
        "std",
        "minimum",
        "q25",
        "q50",
        "q75",
        "maximum",
    ]
    assert_matches(found, profile.assign(column_name=profile.index, n_missing=0))


@parametrize_queries(pricing.executive_summary, steps.total_uplift)
def test_executive_summary(found, expected):
    trips_by_zone = expected.recommended.groupby("pulocationid").trips.sum()
    top_zones = (
        trips_by_zone.sort_values(ascending=False, kind="stable").index[:10].to_numpy()
    )
    assert_matches(found, [expected.summary | {"top_zones": top_zones}])


@parametrize_queries(pricing.segment_revenue_curves)
def test_revenue_curves(found, expected):
    baselines = expected.policy.groupby(["zone_seg", "rush_seg"]).baseline_revenue.sum()
    chosen_positions = {("core", 0): 20, ("mid", 0): 10, ("mid", 1): 10}
    rows = [
        {
            "zone_seg": tier,
            "rush_seg": rush,
            "eps_position": i,
            "factor_position": j,
            "eps": eps,
            "factor": factor,
            "revenue_multiplier": factor ** (1 + eps),
            "is_chosen": j == chosen_positions.get((tier, rush), 0),
            "baseline_revenue": baselines.get((tier, rush), 0),
            "revenue": baselines.get((tier, rush), 0) * factor ** (1 + eps),
        }
        for tier, rush, elasticities in DEFAULTS.scenarios
        for i, eps in enumerate(elasticities)
        for j, factor in enumerate(np.linspace(0.8, 1.2, 21))
    ]
    assert_matches(found, rows)


@parametrize_queries(studies.study_policy_sweep)
def test_study_sweep(found, expected):
    cells = expected.policy.merge(
        expected.sql(ZONE_TIERS)[["pulocationid", "zone_rank"]]
    )
    policies = expected.sql(POLICY_SEGMENTS).set_index(
        ["study_id", "zone_seg", "rush_seg"]
    )
    multipliers = policies.worst_case_multiplier.to_dict()
    rows = []
    for study in expected.sql(RUNNABLE_STUDIES).itertuples():
        meets_min_trips = cells.trips >= max(10, study.min_trips)
        recommended = cells[meets_min_trips & (cells.zone_rank <= study.mid_max_rank)]
        tiers = np.where(recommended.zone_rank <= study.core_max_rank, "core", "mid")
        cell_multipliers = [
            multipliers[study.study_id, *key]
            for key in zip(tiers, recommended.rush_hour)
        ]
        baseline = recommended.baseline_revenue.sum(min_count=1)
        worst_case = (recommended.baseline_revenue * cell_multipliers).sum(min_count=1)
        rows.append(
            {
                "study_id": study.study_id,
                "recommended_cells": len(recommended),
                "recommended_trips": recommended.trips.sum(),
                "coverage_pct": 100 * len(recommended) / len(cells),
                "baseline_revenue": baseline,
                "worst_case_revenue": worst_case,
                "uplift_total_pct": 100 * (worst_case / baseline - 1),
            }
        )
    assert_matches(found, rows)


@parametrize_queries(pricing.uplift_bootstrap_interval)
def test_bootstrap_interval_has_nominal_coverage(found, expected):
    (found,) = found.itertuples()
    cells = expected.recommended
    days = cells.groupby(cells.pickup_hour.dt.date)
    baseline = days.baseline_revenue.sum()
    worst_case = days.worst_case_revenue_at_factor.sum()
    draws = np.random.default_rng(1).integers(len(days), size=(200_000, len(days)))
    uplifts = 100 * (
        worst_case.values[draws].sum(1) / baseline.values[draws].sum(1) - 1
    )
    quantiles = np.quantile(uplifts, [0.01, 0.045, 0.955, 0.99]) + [
        -1e-6,
        1e-6,
        -1e-6,
        1e-6,
    ]
    assert found.days == len(days)
    assert found.uplift_total_pct == pytest.approx(expected.summary["uplift_total_pct"])
    assert quantiles[0] <= found.ci_lo <= quantiles[1]
    assert quantiles[2] <= found.ci_hi <= quantiles[3]


@parametrize_queries(streams.stream_forecast_error)
def test_streaming_forecast_error(found, expected):
    cells = expected.policy
    rows = [
        errors(group, group.predicted_trips) | {"pickup_date": day, "zone_seg": tier}
        for (day, tier), group in cells.groupby([cells.pickup_hour.dt.date, "zone_seg"])
    ]
    assert_matches(found, rows)


@parametrize_queries(pricing.run_all_stages)
def test_all_stages(found, expected):
    panel_sql = build_panel_sql(
        build_trimmed_trips_sql(build_valid_trips_sql(UNION_TRIP_FILES))
    )
    reference = ReferenceResults(expected.data_dir, panel_sql)
    row = (
        errors(reference.predictions, reference.predictions.predicted_trips)
        | reference.summary
    )
    row |= {
        "rows_original": len(reference.sql(UNION_TRIP_FILES)),
        "rows_clean": reference.sql(panel_sql).trips.sum(),
        "cells": len(reference.sql(panel_sql)),
        "coef_log_price_zh": reference.negbin.slope(),
        "policy_zones": reference.recommended.pulocationid.nunique(),
    }
    assert_matches(found, [row])


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (demand.fit_poisson, []),
        (demand.fit_negbin, []),
        (demand.negbin_coefficient_tests, []),
        (demand.negbin_fit_statistics, []),
        (demand.estimate_dispersion, []),
        (demand.predict_holdout_demand, []),
        (demand.holdout_error_by_segment, []),
        (demand.zone_elasticity_shrinkage, []),
        (
            demand.diagnose_demand_model,
            [("negbin_zonehour_fe", None, None, None, 0, 0, 0, 0)],
        ),
        (demand.tune_poisson_penalty, [(x, 0, None, None, 0) for x in range(-4, 1)]),
        (
            demand.compare_demand_models,
            [(name, 0, *[None] * 5) for name in ("level_mean", "negbin", "poisson")],
        ),
        (
            demand.rolling_origin_validation,
            [(cutoff, 0, 0, None, None, None) for cutoff in demand.ROLLING_CUTOFFS],
        ),
        (
            demand.segment_price_elasticity,
            [
                (tier, rush, 0, None, min(eps), max(eps))
                for tier, rush, eps in DEFAULTS.scenarios
            ],
        ),
        (pricing.robust_price_policy, []),
        (pricing.executive_summary, [(0, 0, None, None, None, None, [])]),
        (pricing.uplift_bootstrap_interval, [(0, None, None, None)]),
        (pricing.run_all_stages, [(0, 0, 0, None, None, None, 0, 0, None, None)]),
        (studies.study_policy_sweep, []),
        (streams.stream_forecast_error, []),
    ],
)
def test_empty_input(result_of, query, rows):
    assert_expected_schema(query, result_of(query, "empty"))
    assert (
        sorted(tuple(row.values()) for row in result_of(query, "empty").to_pylist())
        == rows
    )
