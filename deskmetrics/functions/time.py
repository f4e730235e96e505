"""Time arithmetic on zone-less (``TIMESTAMP_NTZ``) ticket timestamps.

Durations are computed as exact integer microseconds and turned into
fractional minutes only at the end, so sums, medians and comparisons against
the service limits do not depend on floating-point summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Signed microseconds from ``start`` to ``end``; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def micros_to_minutes(micros: Column | str) -> Column:
    return _col(micros) / F.lit(MICROS_PER_MINUTE)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Signed fractional minutes from ``start`` to ``end``."""
    return micros_to_minutes(micros_between(start, end))


def wait_micros() -> Column:
    """Time from arrival to pick-up."""
    return micros_between("request_time", "start_time")


def handling_micros() -> Column:
    """Time from pick-up to completion."""
    return micros_between("start_time", "finish_time")


def hour_of(ts: Column | str) -> Column:
    """Wall-clock hour 0-23 as a bigint."""
    return F.hour(_col(ts)).cast("bigint")


def date_of(ts: Column | str) -> Column:
    return F.to_date(_col(ts))
