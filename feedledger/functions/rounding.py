"""Rounding of double products to whole minor units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_round(x: Column) -> Column:
    """Nearest 64-bit integer to a double, ties toward positive infinity.

    This is the rounding of ``Math.round`` on the JVM: 0.5 -> 1, -0.5 -> 0,
    -1.5 -> -1.  Spark's ``round`` rounds ties away from zero and ``bround``
    to even, so neither fits.  ``floor`` is exact and ``x - floor(x)`` is
    exact for every double below 2**52 in magnitude; larger doubles are whole
    numbers, so their fraction is 0 and ``floor`` alone is the answer.
    """
    whole = F.floor(x)
    return whole + F.when(x - whole >= F.lit(0.5), F.lit(1)).otherwise(F.lit(0))


def times_rate(amount: Column, rate: float) -> Column:
    """``amount * rate`` as an IEEE double product (not a decimal one)."""
    return amount.cast("double") * F.lit(float(rate))
