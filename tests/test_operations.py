"""Test price plans, backtests, capacity constraints, supply, surges and report publishing."""

import csv
from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farecraft import cli
from farecraft.operators import cleaning, panel, supply, surges
from farecraft.plans import operations as jobs
from farecraft.plans.workspace import PANEL, Workspace
from farecraft.queries import inputs, operations
from farecraft.queries.panel_sql import build_panel_sql
from farecraft.queries.pricing_sql import POLICY_BY_ZONE
from farecraft.queries.trips_sql import (
    QUALITY_FUNNEL,
    VALID_TRIPS,
    build_trim_bounds_sql,
    build_trimmed_trips_sql,
)
from farecraft.settings import DEFAULTS
from farecraft.sources.trips import MissingColumnError, scan_columns
from tests.compare import assert_same_rows, to_pandas, run_sql
from tests.made_up import trip, create_trips_df
from tests.schemas import assert_expected_schema
from tests.test_queries_against_dense_models import (
    ReferenceResults,
    assert_matches,
    parametrize_queries,
)

PRICE_FACTOR_GRID = np.linspace(0.8, 1.2, 21)
ELASTICITIES = {(tier, rush): np.array(eps) for tier, rush, eps in DEFAULTS.scenarios}
parametrize_nonempty_datasets = pytest.mark.parametrize("data", ["given", "awkward"])


@pytest.fixture
def found(result_of, query, data):
    assert_expected_schema(query, result_of(query, data))
    return to_pandas(result_of(query, data))


def find_grid_optimum(worst_cases):
    best_idx = 0
    for idx, worst in enumerate(worst_cases):
        tied = abs(worst - worst_cases[best_idx]) <= 1e-8 + 1e-5 * worst_cases[best_idx]
        if worst > worst_cases[best_idx] or (
            tied
            and abs(PRICE_FACTOR_GRID[idx] - 1) < abs(PRICE_FACTOR_GRID[best_idx] - 1)
        ):
            best_idx = idx
    return PRICE_FACTOR_GRID[best_idx], worst_cases[best_idx]


def build_clean_trips_sql(cutoff):
    return build_trimmed_trips_sql(
        VALID_TRIPS,
        build_trim_bounds_sql(f"FROM valid WHERE pickup_datetime < '{cutoff}'"),
    )


def compute_reference_plan(data_dir, cutoff):
    expected = ReferenceResults(
        data_dir, build_panel_sql(build_clean_trips_sql(cutoff)), cutoff
    )
    train = expected.train
    mean_cols = ["trips", "log_price", "log_distance", "log_duration"]
    levels = train.groupby(["pulocationid", "hour", "zone_hour"])[
        [*mean_cols, "log_speed"]
    ].mean()
    days = pd.date_range(cutoff, periods=pd.Timestamp(cutoff).days_in_month, name="day")
    plan = levels.reset_index().merge(days.to_frame(), how="cross")
    plan["pickup_hour"] = plan.day + pd.to_timedelta(plan.hour, "h")
    plan["day_of_week"] = plan.day.dt.weekday
    plan["is_weekend"] = (plan.day_of_week >= 5).astype(int)
    plan["rush_seg"] = plan["rush_hour"] = plan.hour.isin(DEFAULTS.rush_hours).astype(
        int
    )
    zone_ranks = (
        train.groupby("pulocationid").trips.sum().rank(method="first", ascending=False)
    )
    rank = plan.pulocationid.map(zone_ranks)
    plan["zone_seg"] = np.select([rank <= 30, rank <= 100], ["core", "mid"], "outer")
    plan["q_base_pred"] = expected.poisson.predict(plan.assign(log_price_zh=0.0))
    segment_optima = {
        segment: find_grid_optimum(
            (PRICE_FACTOR_GRID[:, None] ** (1 + eps)).min(axis=1)
        )
        for segment, eps in ELASTICITIES.items()
    }
    cell_optima = [
        segment_optima[segment] for segment in zip(plan.zone_seg, plan.rush_seg)
    ]
    plan[["factor_robust", "worst_case_multiplier"]] = cell_optima
    plan["usual_price"] = np.exp(plan.log_price)
    plan["baseline_revenue"] = (
        plan.usual_price * np.exp(plan.log_distance) * plan.q_base_pred
    )
    return plan.assign(
        price_new=plan.usual_price * plan.factor_robust,
        worst_case_revenue=plan.baseline_revenue * plan.worst_case_multiplier,
        recommend_flag=((rank <= 100) & (plan.trips >= 20)).astype(int),
    )


@parametrize_nonempty_datasets
@parametrize_queries(operations.plan_next_month_prices)
def test_price_plan_matches_dense_reference(found, data_dirs, data):
    assert_matches(found, compute_reference_plan(data_dirs[data], date(2023, 4, 1)))


@parametrize_nonempty_datasets
@parametrize_queries(operations.backtest_price_plans)
def test_backtest_matches_dense_reference(found, data_dirs, data):
    expected_rows = []
    keys = ["zone_seg", "rush_seg", "recommend_flag"]
    for cutoff in date(2023, 2, 1), date(2023, 3, 1):
        observed_sql = f"""SELECT pickup_hour, pulocationid, count(*) AS n, sum(fare_amount) AS fares
                     FROM ({build_clean_trips_sql(cutoff)}) GROUP BY ALL"""
        plan = compute_reference_plan(data_dirs[data], cutoff)
        plan = plan.merge(to_pandas(run_sql(observed_sql, data_dirs[data])), how="left")
        for key, cells in plan.fillna({"n": 0, "fares": 0}).groupby(keys):
            gain = cells.recommend_flag * (cells.worst_case_multiplier - 1)
            metrics = {
                "plan_month": f"{cutoff:%Y-%m}",
                "planned_cells": len(cells),
                "empty_cells": sum(cells.n == 0),
                "busy_cells": sum(cells.n >= 20),
                "predicted_trips": cells.q_base_pred.sum(),
                "observed_trips": cells.n.sum(),
                "mae": (cells.q_base_pred - cells.n).abs().mean(),
                "baseline_revenue": cells.baseline_revenue.sum(),
                "observed_revenue": cells.fares.sum(),
                "planned_gain": cells.baseline_revenue @ gain,
                "replayed_gain": cells.fares @ gain,
            }
            expected_rows.append(dict(zip(keys, key)) | metrics)
    assert_matches(found, expected_rows)


@parametrize_nonempty_datasets
@parametrize_queries(operations.capacity_constrained_policy)
def test_constrained_factors_match_grid_search(found, data_dirs, data):
    expected = ReferenceResults(data_dirs[data])
    expected_rows = []
    capacities = expected.train.groupby("zone_hour").trips.max()

    def compute_worst_case_revenue(cell, factors):
        factors = np.reshape(factors, (-1, 1))
        eps = ELASTICITIES[cell.zone_seg, cell.rush_hour]
        served_trips = np.minimum(
            cell.q_base_pred * factors**eps, capacities[cell.zone_hour]
        )
        return (
            cell.avg_fare_per_mile * cell.avg_distance * factors * served_trips
        ).min(axis=1)

    for cell in expected.policy.itertuples():
        baseline_revenue, robust_revenue = compute_worst_case_revenue(
            cell, [1.0, cell.factor_robust]
        )
        factor, multiplier = find_grid_optimum(
            compute_worst_case_revenue(cell, PRICE_FACTOR_GRID) / baseline_revenue
        )
        metrics = {
            "capacity": capacities[cell.zone_hour],
            "factor_constrained": factor,
            "price_constrained": cell.avg_fare_per_mile * factor,
            "served_revenue": baseline_revenue,
            "worst_revenue_constrained": baseline_revenue * multiplier,
            "worst_revenue_robust": robust_revenue,
        }
        expected_rows.append(cell._asdict() | metrics)
    assert_matches(found, expected_rows)
    assert (found.factor_constrained != found.factor_robust).any()


@pytest.mark.parametrize("data", ["empty"])
@parametrize_queries(
    operations.plan_next_month_prices,
    operations.backtest_price_plans,
    operations.capacity_constrained_policy,
)
def test_empty_input_returns_no_rows(found):
    assert found.empty


def published(fields, file_name):
    file_fields = fields[fields.file_name == file_name]
    values = file_fields.text_value.astype(object).where(
        file_fields.text_value.notna(), file_fields.number_value
    )
    table = file_fields.assign(value=values).pivot(
        index="row_position", columns="column_name"
    )["value"]
    assert list(table.index) == list(range(1, len(table) + 1))
    return table.infer_objects().rename_axis(columns=None)


@parametrize_nonempty_datasets
@parametrize_queries(operations.publish_reports)
def test_published_reports_contain_expected_rows_in_order(found, data_dirs, data):
    expected = ReferenceResults(data_dirs[data])
    funnel = published(found, "quality_report_step1.csv")
    assert_matches(funnel, expected.sql(QUALITY_FUNNEL))
    assert funnel.value.is_monotonic_decreasing
    zones = published(found, "pricing_policy_zone_agg.csv")
    assert_matches(zones.assign(volume_rank=zones.index), expected.sql(POLICY_BY_ZONE))
    (metrics,) = published(found, "glm_zonehour_fe_metrics.csv").itertuples()
    residuals = expected.predictions.eval("trips - predicted_trips")
    expected_metrics = (
        residuals.abs().mean(),
        (residuals**2).mean() ** 0.5,
        expected.negbin.slope(),
    )
    assert (metrics.mae, metrics.rmse, metrics.coef_log_price_zh) == pytest.approx(
        expected_metrics
    )
    segments = published(found, "pricing_policy_segments.csv")
    assert list(segments.eps_list) == [
        ",".join(map(str, s.eps)) for s in DEFAULTS.scenarios
    ]
    curves = published(found, "pricing_policy_sim_segment.csv")
    assert list(curves.eps) == list(
        np.repeat(list(ELASTICITIES.values()), len(PRICE_FACTOR_GRID))
    )
    assert list(curves.factor) == pytest.approx(np.tile(PRICE_FACTOR_GRID, 18))


def test_republishing_overwrites_only_report_files(spark, data_dirs, tmp_path):
    (tmp_path / "mine.csv").write_text("kept")
    operations.publish_reports(spark, data_dirs["awkward"], str(tmp_path))
    fields = to_pandas(
        operations.publish_reports(spark, data_dirs["empty"], str(tmp_path))
    )
    files = {
        path.name: path.read_text().splitlines() for path in tmp_path.glob("[!.]*")
    }
    assert len(files) == 6 and files["mine.csv"] == ["kept"]
    assert files["pricing_policy_zone_agg.csv"] == [
        "pulocationid,factor_zone_weighted,avg_worst_uplift_pct,total_trips,zone_seg"
    ]
    assert {len(row) for row in csv.reader(files["pricing_policy_segments.csv"])} == {5}
    mae_field = fields[fields.column_name == "mae"]
    assert mae_field[["text_value", "number_value"]].isna().values.tolist() == [
        [True, True]
    ]


def test_price_plan_ignores_trips_on_or_after_cutoff(spark, tmp_path):
    training_trips = [
        trip(f"2023-01-{day} 08:10", fare_amount=float(day + i % 5))
        for day in range(10, 20)
        for i in range(40 - day)
    ]
    future_trips = [trip("2023-02-01 00:00", fare_amount=500.0)] * 200
    settings = replace(DEFAULTS, cutoff=date(2023, 2, 1))
    workspace = Workspace(spark, str(tmp_path))
    before, after = (
        to_pandas(jobs.run_plan(workspace, create_trips_df(spark, trips), settings))
        for trips in (training_trips, training_trips + future_trips)
    )
    assert len(before) == 28 and before.q_base_pred.nunique() == 7
    assert_same_rows(after, before)


@pytest.mark.parametrize("slice_seconds", [1, 300, 3600])
def test_supply_panel_handles_hour_boundaries(spark, slice_seconds):
    # Daylight saving time skips 02:00-03:00 on this date in the session time zone.
    trips = [trip("2023-03-12 01:30", 1800, dolocationid=1)] * 3 + [
        trip("2023-03-12 02:00", 9000, dolocationid=None),
        trip("2023-03-12 02:50", 1200, pulocationid=2, dolocationid=1),
        trip("2023-03-14 03:10:30.600", 60, dolocationid=None),
    ]
    cells = supply.zone_supply_panel(
        cleaning.valid_trips(create_trips_df(spark, trips)), slice_seconds
    )
    assert cells.sort("locationid", "clock_hour").collect() == [
        (datetime(2023, 3, 12, 1), 1, 3, 0, -3, None, 3),
        (datetime(2023, 3, 12, 2), 1, 1, 3, 2, 0.0, 1),
        (datetime(2023, 3, 12, 3), 1, 0, 1, 1, None, 1),
        (datetime(2023, 3, 14, 3), 1, 1, 0, -1, pytest.approx(2880.51, abs=1e-9), 1),
        (datetime(2023, 3, 12, 2), 2, 1, 0, -1, None, 1),
    ]


def test_surge_spans_months_and_breaks_peak_ties_by_earliest_hour(spark):
    counts = {
        "01-31 22": 10,
        "01-31 23": 15,
        "02-01 00": 15,
        "02-01 01": 9,
        "02-01 02": 10,
    }
    trips = [
        trip(f"2023-{hour}:05") for hour, count in counts.items() for _ in range(count)
    ]
    trips += [trip("2023-01-31 23:05", pulocationid=2)] * 10
    cells = panel.build_mean_panel(cleaning.valid_trips(create_trips_df(spark, trips)))
    peak_hour = datetime(2023, 1, 31, 23)
    second_surge_hour = datetime(2023, 2, 1, 2)
    assert surges.surge_events(cells).sort("pulocationid", "first_hour").collect() == [
        (1, datetime(2023, 1, 31, 22), datetime(2023, 2, 1), 3, 40, 0.0, peak_hour, 2),
        (1, second_surge_hour, second_surge_hour, 1, 10, 0.0, second_surge_hour, 1),
        (2, peak_hour, peak_hour, 1, 10, 0.0, peak_hour, 2),
    ]
    one_week = replace(
        DEFAULTS, period_start=date(2023, 1, 30), period_end=date(2023, 2, 6)
    )
    assert surges.surge_events(cells, one_week).isEmpty()


def test_scan_columns_resolves_schema_per_file(spark, tmp_path):
    pq.write_table(
        pa.table({"Fare_Amount": [3], "A.Note": [" é\n"]}), tmp_path / "a.parquet"
    )
    pq.write_table(
        pa.table({"fare_amount": [np.nan], "other": [1]}), tmp_path / "b.parquet"
    )
    files = sorted(map(str, tmp_path.iterdir()), reverse=True)
    for paths in files, [str(tmp_path)], [f"{tmp_path}/*.parquet"]:
        df = scan_columns(spark, paths, ["a.NOTE", "FARE_AMOUNT", "payment_type"])
        assert df.columns == ["a.note", "fare_amount", "payment_type"]
        assert set(df.collect()) == {(" é\n", 3.0, None), (None, None, None)}
    with pytest.raises(
        MissingColumnError, match=r"a\.parquet lacks required column pulocationid"
    ):
        scan_columns(spark, [str(tmp_path)], ["PULocationID"])


def test_cli_runs_operations_jobs(spark, data_dirs, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    output_args = ["--output", str(tmp_path)]
    trips_path = inputs.table_path(data_dirs["awkward"], "raw_trips")
    workspace.store(
        PANEL, inputs.build_trip_analysis(spark, data_dirs["awkward"]).panel
    )
    for command in (
        ["plan"],
        ["backtest", "--month", "2023-03"],
        ["supply"],
        ["publish"],
    ):
        cli.main([*command, *output_args, trips_path])
    for name in cli.PANEL_JOBS:
        cli.main([name, *output_args])
    assert workspace.read_report(jobs.PRICE_PLAN)["cutoff"] == "2023-04-01"
    assert workspace.read_report(jobs.BACKTEST)["2023-03"]["converged"]
    assert len(list(tmp_path.glob("*.csv"))) == 5
    for name in jobs.PRICE_PLAN, jobs.CONSTRAINED_POLICY:
        exported = spark.read.csv(workspace.export_path(name), header=True)
        assert exported.count() == workspace.table(name).count() > 0
    assert (
        workspace.table(jobs.SUPPLY_PANEL).count()
        and workspace.table(jobs.SURGE_EVENTS).count()
    )
