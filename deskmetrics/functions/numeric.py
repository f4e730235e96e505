"""Rounding and ratio helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c: Column) -> Column:
    """Round to a whole number, halves away from zero (2.5 -> 3.0)."""
    return F.round(c, 0)


def ceil_to_multiple(c: Column, step: int, guard_decimals: int = 9) -> Column:
    """Round up to a multiple of ``step``.

    The value is first rounded to ``guard_decimals`` so that a last-bit error
    in a floating-point sum cannot push an exact multiple to the next step.
    """
    return (F.ceil(F.round(c, guard_decimals) / F.lit(float(step))) * F.lit(step)).cast(
        "bigint"
    )


def pct(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as a double; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
