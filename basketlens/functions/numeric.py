"""Rounding and guarded arithmetic shared by the metric operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, decimals: int) -> Column:
    """Scale, round half to even, unscale: the rounding of array libraries.

    ``bround`` works on the decimal expansion and differs from this at values such
    as 1.015, whose binary value lies just below the halfway point.
    """
    scale = float(10**decimals)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def round_half_up(c: Column, decimals: int) -> Column:
    """Round half away from zero, as a display format does."""
    return F.round(c, decimals)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when the denominator is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))
