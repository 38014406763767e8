"""Revenue under constant price elasticity, and maximin price factor selection.

Scaling the price by ``f`` scales demand by ``f ** eps`` and revenue by ``f ** (1 + eps)``.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Worst-case multipliers within the combined absolute and relative tolerance count as a tie.
TIE_ABS_TOLERANCE = 1e-8
TIE_REL_TOLERANCE = 1e-5


def _factor_at(position: Column, lo: Column, hi: Column, last_index: Column) -> Column:
    step = (hi - lo) / last_index
    return F.when(position == last_index, hi).otherwise(position * step + lo)


def factor_grid(lo: Column, hi: Column, num_points: Column) -> Column:
    """Return an array of evenly spaced price factors with exact endpoints ``lo`` and ``hi``."""
    last_index = num_points - 1
    return F.transform(
        F.sequence(F.lit(0), last_index), lambda i: _factor_at(i, lo, hi, last_index)
    )


def revenue_multiplier(factor: Column, eps: Column) -> Column:
    """Return the revenue multiplier for a price factor at elasticity ``eps``."""
    return F.pow(factor, 1 + eps)


def _extreme_multipliers(factor: Column, elasticities: Column) -> list[Column]:
    """Return the multipliers at the min and max elasticity; by monotonicity they bound the rest."""
    return [
        revenue_multiplier(factor, fn(elasticities))
        for fn in (F.array_min, F.array_max)
    ]


def worst_multiplier(factor: Column, elasticities: Column) -> Column:
    """Return the minimum revenue multiplier over an array of elasticities."""
    return F.least(*_extreme_multipliers(factor, elasticities))


def best_multiplier(factor: Column, elasticities: Column) -> Column:
    """Return the maximum revenue multiplier over an array of elasticities."""
    return F.greatest(*_extreme_multipliers(factor, elasticities))


def maximize_worst_case(grid: Column, worst_case: Callable[[Column], Column]) -> Column:
    """Return a struct of the grid's maximin ``factor`` and its worst-case multiplier, ``worst``.

    Any strict improvement is accepted, and ties favour the smaller price change. Ties are not
    transitive, so the result depends on grid order and requires a fold instead of ``max_by``.
    """

    def select_better(best: Column, candidate: Column) -> Column:
        gain = candidate["worst"] - best["worst"]
        is_tie = F.abs(gain) <= TIE_ABS_TOLERANCE + TIE_REL_TOLERANCE * best["worst"]
        is_smaller_change = F.abs(candidate["factor"] - 1) < F.abs(best["factor"] - 1)
        is_better = (
            best.isNull()
            | (candidate["worst"] > best["worst"])
            | (is_tie & is_smaller_change)
        )
        return F.when(is_better, candidate).otherwise(best)

    candidates = F.transform(
        grid, lambda f: F.struct(f.alias("factor"), worst_case(f).alias("worst"))
    )
    return F.aggregate(
        candidates,
        F.lit(None).cast("struct<factor:double,worst:double>"),
        select_better,
    )


def maximin_choice(grid: Column, elasticities: Column) -> Column:
    """Apply ``maximize_worst_case`` over an array of elasticities, assuming unlimited capacity."""
    return maximize_worst_case(
        grid, lambda factor: worst_multiplier(factor, elasticities)
    )


def estimate_peak_position(
    lo: Column, hi: Column, num_points: Column, elasticities: Column
) -> Column:
    """Estimate the ``factor_grid`` index that maximizes the worst-case multiplier.

    The worst case increases with price if all elasticities are above -1, decreases if all are
    below, and otherwise peaks at a factor of 1.
    """
    last_index = num_points - 1
    unit_factor_index = F.rint(F.try_divide(1 - lo, hi - lo) * last_index)
    return (
        F.when(F.array_min(elasticities) > -1, last_index)
        .when(F.array_max(elasticities) < -1, 0)
        .otherwise(F.least(F.greatest(unit_factor_index, F.lit(0)), last_index))
    )


def maximin_choice_if_peak(
    lo: Column, hi: Column, num_points: Column, elasticities: Column, position: Column
) -> Column:
    """Return the ``maximin_choice`` if ``position`` is a clear local maximum, otherwise null.

    The worst case is unimodal over positive factors. A factor that beats both neighbours by well
    over the tie tolerance therefore beats all others by that margin, regardless of grid order.
    """
    last_index = num_points - 1
    factors = [
        _factor_at(i, lo, hi, last_index)
        for i in (position - 1, position, position + 1)
    ]
    prev_worst, worst, next_worst = (
        worst_multiplier(factor, elasticities) for factor in factors
    )
    neighbour_max = F.greatest(
        F.when(position > 0, prev_worst), F.when(position < last_index, next_worst)
    )
    is_peak = (
        neighbour_max + 2 * (TIE_ABS_TOLERANCE + TIE_REL_TOLERANCE * worst) < worst
    )
    choice = F.struct(factors[1].alias("factor"), worst.alias("worst"))
    return F.when((lo > 0) & (hi > lo) & is_peak, choice)
