"""Estimate the negative-binomial dispersion, which the diagnostic model treats as fixed."""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from farecraft.models.demand import NEGBIN_FEATURES, DemandModel
from farecraft.models.training import Estimate, TrainingSet
from farecraft.models.zone_terms import Objective, ZoneFit
from farecraft.runtime import create_small_dataframe
from farecraft.settings import DEFAULTS, Settings

# Initial search grid. Its range also bounds the estimate.
GRID = (0.0001, 0.001, 0.01, 0.1, 1.0, 10.0)
MAX_STEPS = 100
RELATIVE_TOLERANCE = 1e-5

_SCHEMA = (
    "train_cells bigint, dispersion double, log_likelihood double, log_likelihood_at_one double, "
    "coef_log_price_zh double, steps int, converged boolean"
)


class _ProfilePoint(NamedTuple):
    """The best fit at a fixed dispersion.

    ``rise`` is the derivative of the log-likelihood with respect to the log dispersion.
    """

    dispersion: float
    estimate: Estimate
    log_likelihood: float
    rise: float


def _fit_profile_points(
    data: TrainingSet,
    dispersions: list[float],
    settings: Settings,
    start: np.ndarray | None = None,
) -> list[_ProfilePoint]:
    estimates = data.fit(
        [Objective(dispersion) for dispersion in dispersions], settings, start
    )
    log_likelihoods, gradients = data.add_up(
        ZoneFit.likelihood_terms, estimates
    ).T.tolist()
    return list(map(_ProfilePoint, dispersions, estimates, log_likelihoods, gradients))


def _maximize_profile_likelihood(
    data: TrainingSet, grid: list[_ProfilePoint], settings: Settings
) -> tuple[_ProfilePoint, int, bool]:
    """Refine the best grid point and return the optimum, step count and convergence flag.

    Finds the root of the log-likelihood's derivative with the Illinois false-position method.
    """
    best_idx = max(range(len(grid)), key=lambda i: grid[i].log_likelihood)
    curr = grid[best_idx]
    neighbour_idx = best_idx + (1 if grid[best_idx].rise > 0 else -1)
    if neighbour_idx not in range(len(grid)) or curr.rise == 0:
        return curr, 0, True
    bound = grid[neighbour_idx]
    if bound.rise * curr.rise > 0:
        return curr, 0, False
    for step in range(1, MAX_STEPS + 1):
        delta = (
            math.log(bound.dispersion / curr.dispersion)
            * curr.rise
            / (curr.rise - bound.rise)
        )
        next_dispersion = curr.dispersion * math.exp(delta)
        (candidate,) = _fit_profile_points(
            data, [next_dispersion], settings, curr.estimate.shared
        )
        bound = (
            curr
            if candidate.rise * curr.rise < 0
            else bound._replace(rise=bound.rise / 2)
        )
        curr = candidate
        if abs(delta) <= RELATIVE_TOLERANCE:
            return curr, step, True
    return curr, MAX_STEPS, False


def estimate_dispersion(train: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Estimate the dispersion by maximum likelihood and compare it with a dispersion of 1.

    Returns one row, or no rows if ``train`` is empty. All ``GRID`` values are fitted in shared
    passes before the best one is refined.
    """
    data = TrainingSet.pack(train, NEGBIN_FEATURES)
    if not data.cells:
        return create_small_dataframe(train.sparkSession, [], _SCHEMA)
    grid = _fit_profile_points(data, list(GRID), settings)
    optimum, steps, converged = _maximize_profile_likelihood(data, grid, settings)
    row = (
        data.cells,
        optimum.dispersion,
        optimum.log_likelihood,
        grid[GRID.index(1.0)].log_likelihood,
        DemandModel.from_estimate(data, optimum.estimate).price_slope,
        steps,
        converged and optimum.estimate.converged,
    )
    return create_small_dataframe(train.sparkSession, [row], _SCHEMA)
