"""Test the batch pipeline end to end: outputs, failure recovery and reruns."""

import json
from pathlib import Path

import pandas as pd
import pytest

from farecraft import Settings, cli
from farecraft.plans import full_run, stages
from farecraft.plans.full_run import run_all_stages
from farecraft.plans.workspace import PANEL, QUARANTINE, Workspace
from farecraft.queries import inputs, trips
from farecraft.sources.trips import MissingColumnError
from tests.compare import assert_same_rows, to_pandas
from tests.made_up import trip, create_trips_df
from tests.stopping import stopped_at


def read_exports(output: Path) -> dict[str, pd.DataFrame]:
    multipart_exports = {
        folder.name: pd.concat(
            map(pd.read_csv, sorted(folder.glob("*.csv"))), ignore_index=True
        )
        for folder in output.glob("exports/*/")
    }
    assert set(multipart_exports) == {"panel", "cell_policy"}
    return multipart_exports | {
        file.stem: pd.read_csv(file) for file in output.glob("exports/*.csv")
    }


def report(output: Path, name: str) -> dict:
    return json.loads((output / "reports" / f"{name}.json").read_text())


@pytest.fixture(scope="module")
def files(data_dirs):
    return inputs.get_trip_paths(data_dirs["awkward"])


@pytest.fixture(scope="module")
def whole_run(spark, files, tmp_path_factory):
    output = tmp_path_factory.mktemp("whole")
    return output, to_pandas(run_all_stages(spark, files, str(output)))


def test_exports_match_summary_metrics(whole_run):
    output, metrics = whole_run
    exports = read_exports(output)
    metrics = metrics.iloc[0]
    assert {name: len(df) for name, df in exports.items()} == {
        "quality_report": 4,
        "panel": metrics.cells,
        "model_metrics": 1,
        "cell_policy": metrics.policy_cells,
        "zone_policy": metrics.policy_zones,
        "segment_policy": 6,
        "scenario_curves": 378,
    }
    assert exports["quality_report"].value.is_monotonic_decreasing
    assert exports["panel"].trips.sum() == metrics.rows_clean
    assert exports["zone_policy"].total_trips.is_monotonic_decreasing
    assert exports["segment_policy"].eps_list[0] == "-0.3,-0.6,-0.9"
    first_point = exports["scenario_curves"].iloc[0].to_dict()
    assert first_point == {
        "zone_seg": "core",
        "rush_seg": 0,
        "eps": -0.3,
        "factor": 0.8,
        "revenue_multiplier": pytest.approx(0.8**0.7),
    }


def test_each_stage_reports_its_checks(whole_run):
    output, metrics = whole_run
    bounds = report(output, "clean")["trim_bounds"]
    panel = report(output, "panel")
    diagnostics = report(output, "diagnose")
    pricing = report(output, "price")
    assert 0 < bounds["lo"] < bounds["hi"]
    assert panel["busiest_cells"][0]["trips"] == panel["maximum"]
    assert diagnostics["converged"] and pricing["converged"]
    coefficients = {row["term"]: row["coef"] for row in diagnostics["coefficients"]}
    assert list(coefficients)[:3] == ["log_distance", "log_duration", "log_price_zh"]
    assert coefficients["log_price_zh"] == metrics.coef_log_price_zh[0]
    assert diagnostics["predictions"][0]["minimum"] > 0
    assert pricing["untrained_cells_dropped"] == 2
    assert sum(entry["share"] for entry in pricing["factor_shares"]) == pytest.approx(1)
    assert len(list(output.glob("tables/chart_*"))) == 4


def test_failed_run_resumes_from_last_completed_stage(
    spark, files, whole_run, tmp_path
):
    with stopped_at(stages, "export_zone_policy", after=True):
        run_all_stages(spark, files, str(tmp_path))
    written_files = set(tmp_path.glob("tables/cleaned_trips/*")) | set(
        tmp_path.glob("tables/panel/*")
    )

    assert_same_rows(run_all_stages(spark, files, str(tmp_path)), whole_run[1])
    assert all(path.exists() for path in written_files)

    # A run with other settings fails after overwriting the cleaned trips, which must not be reused.
    with stopped_at(stages, "run_clean", after=True):
        run_all_stages(spark, files, str(tmp_path), Settings(min_miles=3))
    assert_same_rows(run_all_stages(spark, files, str(tmp_path)), whole_run[1])
    resumed_exports = read_exports(tmp_path)
    for name, expected in read_exports(whole_run[0]).items():
        assert_same_rows(resumed_exports[name], expected)


def test_stages_rerun_only_when_input_or_output_changes(spark, tmp_path, monkeypatch):
    stage_calls = []
    for stage in full_run.STAGES:
        monkeypatch.setattr(stages, f"run_{stage}", lambda *_: stage_calls.append(1))
    monkeypatch.setattr(full_run, "headline_figures", lambda _: None)
    input_dir = str(tmp_path / "inbox")
    writer = create_trips_df(spark, [trip()]).write.mode("append")

    def run_and_count_stages(**options):
        stage_calls.clear()
        run_all_stages(spark, [input_dir], str(tmp_path / "output"), **options)
        return len(stage_calls)

    writer.parquet(input_dir)
    assert [
        run_and_count_stages(),
        run_and_count_stages(),
        run_and_count_stages(resume=False),
    ] == [5, 0, 5]
    writer.parquet(input_dir)
    assert run_and_count_stages() == 5
    cli.main(["clean", input_dir, "--output", str(tmp_path / "output")])
    assert run_and_count_stages() == 5


def test_missing_column_fails_before_any_write(spark, data_dirs, files, tmp_path):
    zone_lookup_path = inputs.table_path(data_dirs["awkward"], "zone_lookup")
    with pytest.raises(MissingColumnError, match="zone_lookup"):
        run_all_stages(spark, [*files, zone_lookup_path], str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_cli_runs_individual_stages(spark, data_dirs, tmp_path):
    (tmp_path / "settings.json").write_text('{"period_end": "2023-02-01"}')
    options = ["--output", str(tmp_path), "--settings", str(tmp_path / "settings.json")]
    legacy_path = inputs.table_path(data_dirs["awkward"], "legacy_trips")
    for command in (["clean", legacy_path], ["quarantine", legacy_path], ["panel"]):
        cli.main([*command, *options])

    workspace = Workspace(spark, str(tmp_path))
    cells = to_pandas(workspace.table(PANEL))
    assert set(cells.pickup_hour.dt.month) == {1}
    assert cells.share_cash.isna().all()
    rejected = to_pandas(workspace.table(QUARANTINE))
    assert cells.trips.sum() + len(rejected) == len(pd.read_parquet(legacy_path))
    assert list(rejected.reason[rejected.source_record.str.contains("2023-02-30")]) == [
        "period"
    ]

    cli.main(["load", legacy_path, *options])
    assert_same_rows(workspace.table(PANEL), cells)


def test_load_is_idempotent_and_rejects_conflicting_loads(spark, tmp_path, capsys):
    january = tmp_path / "inbox" / "january"
    output_args = ["--output", str(tmp_path / "output")]
    create_trips_df(spark, [trip()] * 3).write.parquet(str(january))
    (tmp_path / "link").symlink_to(january)
    cli.main(["load", str(january), f"file://{january}/", *output_args])
    path_aliases = [
        f"{january}/../january",
        f"{january.parent}/jan*",
        str(tmp_path / "link"),
    ]
    cli.main(["load", *path_aliases, *output_args])
    assert to_pandas(Workspace(spark, output_args[1]).table(PANEL)).trips.sum() == 3

    (tmp_path / "settings.json").write_text('{"min_miles": 3}')
    error_cases = {
        "also loaded": [str(january.parent)],
        "another min_miles": [
            str(january),
            "--settings",
            str(tmp_path / "settings.json"),
        ],
    }
    for expected_error, arguments in error_cases.items():
        with pytest.raises(SystemExit):
            cli.main(["load", *arguments, *output_args])
        assert expected_error in capsys.readouterr().err


def test_query_writes_to_given_output_path(spark, data_dirs, tmp_path, caplog):
    caplog.set_level("INFO", "farecraft")
    funnel = trips.quality_funnel(spark, data_dirs["awkward"], output=str(tmp_path))
    assert_same_rows(funnel, pd.read_csv(tmp_path / "exports" / "quality_report.csv"))
    assert str(tmp_path) in caplog.text


def test_cli_rejects_unknown_settings(tmp_path, capsys):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text('{"cutof": "2023-02-01"}')
    with pytest.raises(SystemExit):
        cli.main(["price", "--output", str(tmp_path), "--settings", str(settings_path)])
    assert "cutof" in capsys.readouterr().err
