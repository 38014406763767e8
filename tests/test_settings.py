"""Tests for Settings, which is validated on construction to fail before any job runs."""

from datetime import date

import pytest

from farecraft import DEFAULTS, Scenario, Settings


@pytest.mark.parametrize(
    "change",
    [
        {"period_end": date(2022, 1, 1)},
        {"trim_lo": 0.6, "trim_hi": 0.4},
        {"alpha": 0},
        {"core_max_rank": 101},
        {"factor_lo": float("nan")},
        {"factor_points": 1},
        {"scenarios": DEFAULTS.scenarios[:5]},
        {"scenarios": (*DEFAULTS.scenarios[:5], Scenario("outer", 1, ()))},
    ],
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError, match="settings need"):
        Settings(**change)


def test_from_dict_overrides_only_specified_fields():
    scenarios = [{**s._asdict(), "eps": list(s.eps)} for s in DEFAULTS.scenarios]
    parsed = Settings.from_dict(
        {"cutoff": "2023-02-15", "rush_hours": [8], "scenarios": scenarios}
    )
    assert parsed == Settings(cutoff=date(2023, 2, 15), rush_hours=(8,))


def test_months_lists_every_month_overlapping_period():
    assert DEFAULTS.months == ["2023-01", "2023-02", "2023-03"]
    settings = Settings(period_start=date(2022, 12, 31), period_end=date(2023, 1, 2))
    assert settings.months == ["2022-12", "2023-01"]
