"""Validated configuration for all thresholds and assumptions used by the jobs."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any, NamedTuple, Self

TIERS = ("core", "mid", "outer")
SEGMENTS = tuple((tier, rush) for tier in TIERS for rush in (0, 1))
MAX_FACTOR_POINTS = 1001


class Scenario(NamedTuple):
    """Assumed price elasticities for one segment (zone tier and rush-hour flag)."""

    zone_seg: str
    rush_seg: int
    eps: tuple[float, ...]


# Assumed price elasticities of demand per zone tier, for off-peak (0) and rush hours (1).
DEFAULT_SCENARIOS = (
    Scenario("core", 0, (-0.3, -0.6, -0.9)),
    Scenario("core", 1, (-1.2, -1.4, -1.6)),
    Scenario("mid", 0, (-0.5, -0.8, -1.1)),
    Scenario("mid", 1, (-1.0, -1.2, -1.4)),
    Scenario("outer", 0, (-1.3, -1.5, -1.7)),
    Scenario("outer", 1, (-1.3, -1.5, -1.7)),
)


@dataclass(frozen=True)
class Settings:
    """Parameters for cleaning, the panel, the demand models and the pricing policy."""

    # Cleaning. The period start is inclusive and the end is exclusive; Monday is day 0.
    period_start: date = date(2023, 1, 1)
    period_end: date = date(2023, 4, 1)
    min_minutes: float = 1.0
    max_minutes: float = 180.0
    min_miles: float = 0.5
    trim_lo: float = 0.01
    trim_hi: float = 0.99
    weekend_days: tuple[int, ...] = (5, 6)
    rush_hours: tuple[int, ...] = (7, 8, 9, 16, 17, 18)

    # Panel, charts and the top-N limit for reports.
    low_volume_trips: int = 10
    histogram_bins: int = 60
    chart_zones: int = 15
    report_rows: int = 10

    # Demand models. Cells before the cutoff are the training set; the rest are the holdout set.
    cutoff: date = date(2023, 3, 1)
    min_train_trips: int = 10
    min_speed_mph: float = 1.0
    max_speed_mph: float = 60.0
    log_floor: float = 1e-3
    alpha: float = 1e-3
    dispersion: float = 1.0
    max_iterations: int = 8000
    tolerance: float = 1e-6

    # Pricing policy.
    core_max_rank: int = 30
    mid_max_rank: int = 100
    min_recommend_trips: int = 20
    factor_lo: float = 0.8
    factor_hi: float = 1.2
    factor_points: int = 21
    demand_floor: float = 1e-6
    scenarios: tuple[Scenario, ...] = DEFAULT_SCENARIOS

    # Surge detection. A cell must reach both this trip count and this multiple of its baseline.
    surge_min_trips: int = 10
    surge_ratio: float = 2.0

    # Partition count for new tables keyed by study. Upserts rewrite every affected partition,
    # so use about one per 100,000 studies. Existing tables keep their partition count.
    study_buckets: int = 8

    def __post_init__(self) -> None:
        segments = sorted(
            (scenario.zone_seg, scenario.rush_seg) for scenario in self.scenarios
        )
        constraints = {
            "period_start < period_end": self.period_start < self.period_end,
            "0 < min_minutes <= max_minutes": 0 < self.min_minutes <= self.max_minutes,
            "0 <= trim_lo <= trim_hi <= 1": 0 <= self.trim_lo <= self.trim_hi <= 1,
            "histogram_bins >= 1": self.histogram_bins >= 1,
            "study_buckets >= 1": self.study_buckets >= 1,
            "surge_ratio > 0": self.surge_ratio > 0,
            "log_floor > 0": self.log_floor > 0,
            "alpha > 0": self.alpha > 0,
            "dispersion > 0": self.dispersion > 0,
            "max_iterations >= 1": self.max_iterations >= 1,
            "tolerance > 0": self.tolerance > 0,
            "0 <= core_max_rank <= mid_max_rank": 0
            <= self.core_max_rank
            <= self.mid_max_rank,
            "0 < factor_lo < factor_hi": 0 < self.factor_lo < self.factor_hi < math.inf,
            f"2 <= factor_points <= {MAX_FACTOR_POINTS}": (
                2 <= self.factor_points <= MAX_FACTOR_POINTS
            ),
            f"exactly one scenario for each of {SEGMENTS}": segments
            == sorted(SEGMENTS),
            "one or more finite elasticities in each scenario": all(
                scenario.eps and all(map(math.isfinite, scenario.eps))
                for scenario in self.scenarios
            ),
        }
        violations = [
            constraint for constraint, satisfied in constraints.items() if not satisfied
        ]
        if violations:
            raise ValueError("settings need " + "; ".join(violations))

    @classmethod
    def from_dict(cls, overrides: Mapping[str, Any]) -> Self:
        """Build settings from parsed JSON, using defaults for omitted fields."""
        values = dict(overrides)
        for name in values.keys() & {"period_start", "period_end", "cutoff"}:
            values[name] = date.fromisoformat(values[name])
        for name in values.keys() & {"weekend_days", "rush_hours"}:
            values[name] = tuple(values[name])
        if "scenarios" in values:
            values["scenarios"] = tuple(
                Scenario(
                    item["zone_seg"], item["rush_seg"], tuple(map(float, item["eps"]))
                )
                for item in values["scenarios"]
            )
        return cls(**values)

    @property
    def months(self) -> list[str]:
        """The calendar months that overlap the period, formatted as ``yyyy-MM``."""
        start = 12 * self.period_start.year + self.period_start.month - 1
        end = (
            12 * self.period_end.year
            + self.period_end.month
            - (self.period_end.day == 1)
        )
        return [
            f"{month // 12:04d}-{month % 12 + 1:02d}" for month in range(start, end)
        ]


DEFAULTS = Settings()
