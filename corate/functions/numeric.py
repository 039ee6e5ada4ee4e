"""Numeric column expressions: finiteness, safe division and fixed-point sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = 1_000_000_000
"""Values are summed as integer multiples of 1e-9."""

_LARGE = 9.0e9
"""From this magnitude on, ``x * 1e9`` leaves the long range."""


def is_finite(col: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, null when the denominator is zero."""
    return F.try_divide(numerator, denominator)


def exact_sum(value: Column) -> Column:
    """The sum of a double column, each value first rounded to the nearest 1e-9.

    Whole parts and fractions are summed as longs, which is exact and
    independent of the order in which partitions arrive, so scores and ranks
    are reproducible. Values of 9e9 or more, whose doubles are coarser than
    that rounding, are summed as they are.
    """
    large = F.abs(value) >= F.lit(_LARGE)
    units = F.when(~large, F.floor(value * F.lit(float(_SCALE)) + F.lit(0.5)).cast("long")).otherwise(F.lit(0).cast("long"))
    fraction = F.pmod(units, F.lit(_SCALE))
    whole = F.sum(F.call_function("div", units - fraction, F.lit(_SCALE)))
    rest = F.sum(fraction)
    carried = F.when(
        (F.abs(whole) < F.lit(int(_LARGE) - 1)) & (rest < F.lit(_SCALE * 200_000_000)),
        (whole * F.lit(_SCALE) + rest).cast("double") / F.lit(float(_SCALE)),
    ).otherwise(whole.cast("double") + rest.cast("double") / F.lit(float(_SCALE)))
    return carried + F.sum(F.when(large, value).otherwise(F.lit(0.0)))
