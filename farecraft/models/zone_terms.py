"""Executor-side model fitting: the likelihood contribution of a batch of zones.

Given the shared coefficients, each zone's effects are independent of other zones, so they are
solved within the task that holds the zone. Spark then only aggregates one small gradient and
Hessian in the shared coefficients, regardless of the number of levels (a profile likelihood).

Counts have mean ``mu`` and variance ``mu + dispersion * mu ** 2``; dispersion 0 is Poisson.
This module is shipped to the executors, so it imports nothing else from the package.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_MAX_LOCAL_STEPS = 200
_LOCAL_TOLERANCE = 1e-9


class Objective(NamedTuple):
    """The likelihood's dispersion and the L2 penalties on its coefficients."""

    dispersion: float
    ridge: float = 0.0
    # L2 penalty on each zone's deviation from the shared price slope. Infinity fixes it at zero.
    zone_slope_ridge: float = math.inf


class Design(NamedTuple):
    """The shared regressors: shifted and scaled features, weekday flags, then any intercept."""

    features: list[str]
    shifts: list[float]
    divisors: list[float]
    weekdays: list[int]
    intercept: bool

    @property
    def width(self) -> int:
        """The number of shared coefficients."""
        return len(self.features) + len(self.weekdays) + self.intercept


class ZoneBatch:
    """The training cells of a batch of complete zones as arrays, sorted by zone and hour of day."""

    def __init__(self, batch: pa.RecordBatch, design: Design) -> None:
        cell_lists = batch.column("cells")
        cells = pa.RecordBatch.from_struct_array(cell_lists.flatten())
        self.column = {
            name: cells.column(name).to_numpy() for name in cells.schema.names
        }
        self.trips, self.price = (
            self.column["trips"].astype(float),
            self.column["log_price_zh"],
        )

        scaling = zip(design.features, design.shifts, design.divisors)
        regressors = [
            (self.column[name] - shift) / divisor for name, shift, divisor in scaling
        ]
        regressors += [self.column["day_of_week"] == day for day in design.weekdays]
        regressors += [np.ones_like(self.trips)] * design.intercept
        self.regressors = np.column_stack(regressors)

        self.zone = np.repeat(
            np.arange(len(cell_lists)), cell_lists.value_lengths().to_numpy()
        )
        level_key = 24 * self.zone + self.column["hour"]
        _, self.level_starts, self.level = np.unique(level_key, True, True)
        self.zone_starts = np.unique(self.zone, return_index=True)[1]
        self.level_zone = self.zone[self.level_starts]
        self.level_zone_id = batch.column("pulocationid").to_numpy()[self.level_zone]

    def per_level(self, values: np.ndarray) -> np.ndarray:
        """Sum rows of cell values by level."""
        return np.add.reduceat(values, self.level_starts)

    def per_zone(self, values: np.ndarray) -> np.ndarray:
        """Sum rows of cell values by zone."""
        return np.add.reduceat(values, self.zone_starts)


class ZoneFit:
    """A batch's optimal level ``effects`` and zone ``slopes`` for fixed shared coefficients.

    ``unfinished_zones`` counts the zones that did not converge within the iteration limit.
    """

    def __init__(
        self, cells: ZoneBatch, objective: Objective, shared_coefs: np.ndarray
    ) -> None:
        self.cells, self.objective = cells, objective
        offset = cells.regressors @ shared_coefs
        level_sizes = np.bincount(cells.level)
        self.effects = cells.per_level(np.log(cells.trips) - offset) / level_sizes
        self.slopes = np.zeros(len(cells.zone_starts))
        log_mu = offset + self.effects[cells.level]
        for _ in range(_MAX_LOCAL_STEPS):
            self.mu = np.exp(log_mu)
            effect_step, slope_step = self._newton_step()
            delta = effect_step[cells.level] + slope_step[cells.zone] * cells.price
            # Damping a step of max norm r to log(1 + r) never overshoots (Sun and Tran-Dinh, 2019).
            step_norm = np.maximum.reduceat(np.abs(delta), cells.zone_starts).clip(
                min=1e-300
            )
            damping = np.log1p(step_norm) / step_norm
            self.effects += damping[cells.level_zone] * effect_step
            self.slopes += damping * slope_step
            log_mu += damping[cells.zone] * delta
            self.unfinished_zones = np.count_nonzero(step_norm > _LOCAL_TOLERANCE)
            if not self.unfinished_zones:
                break
        self.mu = np.exp(log_mu)

    def _score_and_curvature(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each cell's first and negated second log-likelihood derivative w.r.t. log(mu)."""
        y = self.cells.trips
        alpha = self.objective.dispersion
        inflation = 1 + alpha * self.mu
        return (y - self.mu) / inflation, self.mu * (1 + alpha * y) / inflation**2

    def _newton_step(self) -> tuple[np.ndarray, np.ndarray]:
        cells, (_, ridge, slope_ridge) = self.cells, self.objective
        score, weight = self._score_and_curvature()
        total_weight = cells.per_level(weight) + ridge
        effect_step = (cells.per_level(score) - ridge * self.effects) / total_weight
        if slope_ridge == math.inf:
            return effect_step, np.zeros_like(self.slopes)
        mean_price = cells.per_level(weight * cells.price) / total_weight
        slope_score = cells.per_zone(
            cells.price * (score - weight * effect_step[cells.level])
        )
        curvature = cells.per_zone(
            weight * cells.price * (cells.price - mean_price[cells.level])
        )
        slope_step = (slope_score - slope_ridge * self.slopes) / (
            curvature + slope_ridge
        )
        return effect_step - mean_price * slope_step[cells.level_zone], slope_step

    def _level_means(self, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each level's total weight (including ridge) and weighted mean regressors."""
        total = self.cells.per_level(weight) + self.objective.ridge
        return (
            total,
            self.cells.per_level(weight[:, None] * self.cells.regressors)
            / total[:, None],
        )

    def _shared_curvature(self, weight: np.ndarray) -> np.ndarray:
        """Return the shared coefficients' Hessian after profiling out per-zone coefficients."""
        cells, (_, ridge, slope_ridge) = self.cells, self.objective
        _, means = self._level_means(weight)
        centred = cells.regressors - means[cells.level]
        weighted = weight[:, None] * centred
        hessian = weighted.T @ centred + ridge * means.T @ means
        if slope_ridge == math.inf:
            return hessian
        # With zone slopes, the price is the first shared regressor and is not scaled.
        cross_terms = cells.per_zone(cells.price[:, None] * weighted)
        return hessian - cross_terms.T @ (
            cross_terms / (cross_terms[:, :1] + slope_ridge)
        )

    def _expected_weight(self) -> np.ndarray:
        return self.mu / (1 + self.objective.dispersion * self.mu)

    def deviance(self) -> float:
        """Return twice the log-likelihood difference between the saturated and fitted models."""
        y = self.cells.trips
        mu = self.mu
        alpha = self.objective.dispersion
        excess = (
            (y + 1 / alpha) * (np.log1p(alpha * y) - np.log1p(alpha * mu))
            if alpha
            else y - mu
        )
        return 2 * np.sum(y * np.log(y / mu) - excess)

    def newton_terms(self) -> np.ndarray:
        """Flatten penalised loss, negative gradient, Hessian and unconverged zone count."""
        _, ridge, slope_ridge = self.objective
        penalty = ridge * self.effects @ self.effects
        if slope_ridge < math.inf:
            penalty += slope_ridge * self.slopes @ self.slopes
        score, weight = self._score_and_curvature()
        loss = (self.deviance() + penalty) / 2
        neg_gradient = score @ self.cells.regressors
        hessian = self._shared_curvature(weight)
        return np.r_[loss, neg_gradient, hessian.ravel(), self.unfinished_zones]

    def information(self) -> np.ndarray:
        """Return the shared coefficients' Fisher information, adjusted for the level effects."""
        return self._shared_curvature(self._expected_weight()).ravel()

    def likelihood_terms(self) -> np.ndarray:
        """Return the negative-binomial log-likelihood and its derivative w.r.t. log(dispersion)."""
        y = self.cells.trips
        mu = self.mu
        alpha = self.objective.dispersion
        size = 1 / alpha
        log_inflation = np.log1p(alpha * mu)
        counts, freqs = np.unique(y, return_counts=True)
        log_binom = [
            math.lgamma(n + size) - math.lgamma(size) - math.lgamma(n + 1)
            for n in counts
        ]
        log_likelihood = freqs @ log_binom - np.sum(
            y * np.log1p(size / mu) + size * log_inflation
        )
        gradient_term = log_inflation.sum() - freqs @ (
            _digamma(counts + size) - _digamma(size)
        )
        return np.array(
            [log_likelihood, size * gradient_term + np.sum((y - mu) / (1 + alpha * mu))]
        )

    def goodness(self) -> dict[str, list]:
        """Return one row of additive goodness-of-fit statistics for a negative-binomial fit."""
        y = self.cells.trips
        mu = self.mu
        alpha = self.objective.dispersion
        return {
            "train_cells": [len(y)],
            "levels": [len(self.effects)],
            "deviance": [self.deviance()],
            "pearson_chi2": [np.sum((y - mu) ** 2 / (mu + alpha * mu**2))],
            "log_likelihood": [self.likelihood_terms()[0]],
        }

    def levels(self) -> dict[str, np.ndarray]:
        """Return one row per level with the fields persisted in a saved model."""
        cells = self.cells
        return {
            "pulocationid": cells.level_zone_id,
            "hour": cells.column["hour"][cells.level_starts],
            "train_cells": np.bincount(cells.level),
            "mean_log_price": cells.column["mean_log_price"][cells.level_starts],
            "level_effect": self.effects,
            "zone_slope": self.slopes[cells.level_zone],
        }

    def levels_with_errors(self, covariance: np.ndarray) -> dict[str, np.ndarray]:
        """Add each effect's ``std_err`` to ``levels``, using the shared coefficient covariance."""
        total_weight, means = self._level_means(self._expected_weight())
        variance = 1 / total_weight + np.sum((means @ covariance) * means, axis=1)
        return {**self.levels(), "std_err": np.sqrt(variance)}


def _digamma(x: np.ndarray | float) -> np.ndarray:
    """Compute the derivative of ``lgamma`` using ten recurrence steps and an asymptotic series."""
    shifted = x + 10
    series = (
        np.log(shifted)
        - 1 / (2 * shifted)
        - 1 / (12 * shifted**2)
        + 1 / (120 * shifted**4)
    )
    return series - 1 / (252 * shifted**6) - sum(1 / (x + k) for k in range(10))
