"""Mapping of hours to forecast slots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmetrics.config import DEFAULT, DeskConfig


def slot_of_hour(hour: Column, config: DeskConfig = DEFAULT) -> Column:
    """Slot label of an hour; NULL for a NULL hour or one outside every slot."""
    expr = None
    for slot in config.slots:
        if slot.first_hour <= slot.last_hour:
            cond = hour.between(slot.first_hour, slot.last_hour)
        else:
            cond = (hour >= slot.first_hour) | (hour <= slot.last_hour)
        expr = F.when(cond, F.lit(slot.label)) if expr is None else expr.when(
            cond, F.lit(slot.label)
        )
    return expr


def slot_rank(label: Column, config: DeskConfig = DEFAULT) -> Column:
    """Report order of a slot label; NULL labels have no rank and sort last."""
    expr = None
    for slot in config.slots:
        cond = label == F.lit(slot.label)
        expr = F.when(cond, F.lit(slot.rank)) if expr is None else expr.when(
            cond, F.lit(slot.rank)
        )
    return expr
