"""Column expressions shared by the analyses; all are built-in Spark functions."""

from deskmetrics.functions.digest import record_digest
from deskmetrics.functions.numeric import ceil_to_multiple, pct, round_half_up
from deskmetrics.functions.time import (
    MICROS_PER_MINUTE,
    date_of,
    handling_micros,
    hour_of,
    micros_between,
    micros_to_minutes,
    minutes_between,
    wait_micros,
)
from deskmetrics.functions.slots import slot_of_hour, slot_rank

__all__ = [
    "MICROS_PER_MINUTE",
    "ceil_to_multiple",
    "date_of",
    "handling_micros",
    "hour_of",
    "micros_between",
    "micros_to_minutes",
    "minutes_between",
    "pct",
    "record_digest",
    "round_half_up",
    "slot_of_hour",
    "slot_rank",
    "wait_micros",
]
