"""Arithmetic helpers that return null for undefined results instead of an error or NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Constants of the normal tail approximation 26.2.17 in Abramowitz and Stegun (1964).
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def is_finite(value: Column) -> Column:
    """Check that the value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def clip_lower(value: Column, lower_bound: float) -> Column:
    """Clip the value at ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < lower_bound, lower_bound).otherwise(value)


def weighted_mean(value: str, weight: str) -> Column:
    """Aggregate to the weighted mean, or null if the total weight is not positive."""
    return F.expr(
        f"if(sum(`{weight}`) > 0, sum(`{value}` * `{weight}`) / sum(`{weight}`), NULL)"
    )


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate to the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def percent_change(new: Column | str, old: Column | str) -> Column:
    """Return the percentage change from ``old`` to ``new``."""
    return (F.try_divide(new, old) - 1) * 100


def two_sided_normal_tail(z: Column) -> Column:
    """Approximate the two-sided standard normal p-value of ``z`` to within 2e-7."""
    t = 1 / (1 + _TAIL_SCALE * F.abs(z))
    polynomial = F.lit(0.0)
    for coefficient in reversed(_TAIL_COEFFICIENTS):
        polynomial = (polynomial + coefficient) * t
    return polynomial * F.exp(-z * z / 2) * math.sqrt(2 / math.pi)
