"""Distributed model training with Newton's method.

MLlib's generalised linear model has no negative-binomial family and is limited to 4,096 features,
which 171 zones already exceed. Here the cells are shuffled once, into one row per zone. Each
iteration is then a single shuffle-free pass that evaluates any number of objectives at once.
"""

import logging
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farecraft.keys import ZONE
from farecraft.models import zone_terms
from farecraft.models.zone_terms import Design, Objective, ZoneBatch, ZoneFit
from farecraft.operators.features import feature_divisor
from farecraft.runtime import materialize
from farecraft.settings import Settings

log = logging.getLogger(__name__)

# Pickle the numerical code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(zone_terms)

# Each task returns under 2 kB per objective, so this bounds the data collected to the driver.
MAX_TASKS_PER_PASS = 4096

# Eigenvalues this small relative to the largest mark directions that are not identifiable.
SINGULARITY_TOLERANCE = 1e-12


@dataclass
class Estimate:
    """The shared coefficients and convergence status for one objective."""

    objective: Objective
    shared: np.ndarray
    iterations: int = 0
    converged: bool = False


@dataclass(frozen=True)
class TrainingSet:
    """Training cells grouped by zone. A zone has at most one cell per hour of the period."""

    zones: DataFrame
    design: Design
    cells: int
    mean_trips: float
    weekdays: list[int]

    @classmethod
    def pack(
        cls, train: DataFrame, features: Sequence[str], penalised: bool = False
    ) -> Self:
        """Group model cells by zone for fitting on ``features``, weekday effects and level effects.

        A ``penalised`` fit standardises its features and includes an intercept and every weekday.
        Otherwise the intercept and first weekday are dropped as collinear with the level effects.
        """
        base_cols = ["hour", "day_of_week", "trips", "mean_log_price", "log_price_zh"]
        cell_struct = F.struct(*dict.fromkeys([*base_cols, *features]))
        zones_df = materialize(
            train.groupBy(ZONE).agg(
                F.sort_array(F.collect_list(cell_struct)).alias("cells")
            )
        )
        cell_count, mean_trips, weekdays, means, divisors = (
            zones_df.select(F.inline("cells"))
            .agg(
                F.count("*"),
                F.expr("coalesce(avg(trips), 1)"),
                F.expr("coalesce(bit_or(shiftleft(1, day_of_week)), 0)"),
                F.array(*(F.expr(f"coalesce(avg(`{name}`), 0)") for name in features)),
                F.array(*map(feature_divisor, features)),
            )
            .first()
        )
        weekdays = [day for day in range(7) if weekdays >> day & 1]
        names = list(features)
        if penalised:
            # The intercept is unpenalised, so centring only affects numerical conditioning.
            design = Design(names, means, divisors, weekdays, intercept=True)
        else:
            design = Design(
                names, [0.0] * len(names), [1.0] * len(names), weekdays[1:], False
            )
        return cls(zones_df, design, cell_count, mean_trips, weekdays)

    def add_up(
        self, terms_fn: Callable[[ZoneFit], np.ndarray], estimates: Sequence[Estimate]
    ) -> np.ndarray:
        """Sum ``terms_fn`` over all zones in a single pass, returning one row per estimate."""
        design = self.design
        fit_args = [(estimate.objective, estimate.shared) for estimate in estimates]

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # A trial step may overflow. Its loss is then NaN, which triggers step halving.
            with np.errstate(all="ignore"):
                partial_sums = [
                    [terms_fn(ZoneFit(zone_batch, *args)) for args in fit_args]
                    for zone_batch in (ZoneBatch(batch, design) for batch in batches)
                ]
            if partial_sums:
                yield pa.record_batch({"total": [np.sum(partial_sums, axis=0).ravel()]})

        coalesced_df = self.zones.coalesce(MAX_TASKS_PER_PASS)
        partition_sums = coalesced_df.mapInArrow(
            sum_partition, "total array<double>"
        ).collect()
        return np.sum([row.total for row in partition_sums], axis=0).reshape(
            len(fit_args), -1
        )

    def tabulate(
        self,
        columns_fn: Callable[[ZoneFit], Mapping[str, Any]],
        estimate: Estimate,
        schema: str,
    ) -> DataFrame:
        """Apply ``columns_fn`` to each batch of zones and return the results as a DataFrame."""
        design = self.design
        fit_args = (estimate.objective, estimate.shared)

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    columns_fn(ZoneFit(ZoneBatch(batch, design), *fit_args))
                )

        return self.zones.mapInArrow(map_partition, schema)

    def fit(
        self,
        objectives: Sequence[Objective],
        settings: Settings,
        start: np.ndarray | None = None,
    ) -> list[Estimate]:
        """Minimise each objective, from ``start`` if given, halving steps that raise the loss."""
        if start is None:
            start = np.zeros(self.design.width)
            if self.design.intercept:
                start[-1] = math.log(self.mean_trips)
        optimizers = [
            _Optimizer(self, Estimate(objective, start)) for objective in objectives
        ]
        active = optimizers if self.cells else []
        while active:
            totals = self.add_up(ZoneFit.newton_terms, [opt.estimate for opt in active])
            active = [
                opt
                for opt, terms in zip(active, totals)
                if opt.advance(terms, settings)
            ]
        return [opt.estimate for opt in optimizers]

    def invert(self, hessian: np.ndarray) -> np.ndarray:
        """Return the pseudoinverse, which is 0 in directions that the data do not identify."""
        eigvals, eigvecs = np.linalg.eigh(hessian)
        identifiable = eigvals > SINGULARITY_TOLERANCE * max(eigvals[-1], self.cells)
        return (eigvecs[:, identifiable] / eigvals[identifiable]) @ eigvecs[
            :, identifiable
        ].T


class _Optimizer:
    """Newton optimizer for a single estimate, taking one step per pass over the data."""

    def __init__(self, data: TrainingSet, estimate: Estimate) -> None:
        self.estimate = estimate
        self._data = data
        self._ridge = np.full(data.design.width, estimate.objective.ridge)
        if data.design.intercept:
            self._ridge[-1] = 0
        self._best = estimate.shared
        self._best_loss = math.inf

    def advance(self, terms: np.ndarray, settings: Settings) -> bool:
        """Take one step using ``terms`` summed at the current estimate. Return False when done."""
        estimate = self.estimate
        coefs = self.estimate.shared
        n_coefs = len(self._ridge)
        estimate.iterations += 1
        loss = terms[0] + self._ridge @ coefs**2 / 2
        scale = self._data.cells + abs(self._best_loss)

        if (
            np.isfinite(terms).all()
            and loss <= self._best_loss + settings.tolerance * scale
        ):
            self._best, self._best_loss = coefs, loss
            neg_gradient = terms[1 : 1 + n_coefs] - self._ridge * coefs
            hessian = terms[1 + n_coefs : -1].reshape(n_coefs, n_coefs) + np.diag(
                self._ridge
            )
            invert = np.linalg.inv if estimate.objective.ridge else self._data.invert
            step = invert(hessian) @ neg_gradient
            estimate.shared = coefs + step
            # The squared Newton decrement approximates the squared change in all log predictions.
            decrement_sq = step @ neg_gradient
            within_tol = bool(
                decrement_sq <= settings.tolerance**2 * (self._data.cells + loss)
            )
        else:
            estimate.shared, within_tol = (self._best + coefs) / 2, False

        unconverged_zones = int(terms[-1])
        estimate.converged = within_tol and not unconverged_zones
        stalled = np.array_equal(estimate.shared, coefs)
        if not (
            within_tol or stalled or estimate.iterations >= settings.max_iterations
        ):
            return True
        if not estimate.converged:
            estimate.shared = self._best
            message = "a fit stopped unconverged after %d iterations, with %d zones unfinished"
            log.warning(message, estimate.iterations, unconverged_zones)
        return False
