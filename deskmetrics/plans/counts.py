"""The desk's tickets as three small tables of counts that all reports share.

The reports need to know how many tickets were picked up or requested per hour,
and how long they took; none of them needs the tickets themselves. Counting once
therefore replaces a scan of the tickets per figure. Counts of two sets of tickets
add up to the counts of both, so a growing ticket table never has to be read again.

Report functions take a ``TicketSource``: the ticket rows, or their ``DeskCounts``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.config import DEFAULT, DeskConfig
from deskmetrics.functions import date_of, handling_micros, hour_of, wait_micros

PICKUP_KEYS = ["moderator", "team", "date", "hour"]
ARRIVAL_KEYS = ["team", "date", "hour"]
DURATION_KEYS = ["moderator", "measure", "micros"]
WAIT, HANDLING = "wait", "handling"


@dataclass(frozen=True)
class DeskCounts:
    """``pickups``: ``tickets`` per moderator, team and hour of ``start_time``;
    ``arrivals``: ``tickets`` per team and hour of ``request_time``. A missing time
    has a NULL date and hour.

    ``durations``: per non-NULL moderator, measure (``wait`` or ``handling``) and
    exact length in microseconds (NULL if unknown) the number of ``tickets``, of
    those requested in working hours (``in_hours``) and of those picked up in the
    representative period (``recent``), both as the configuration has them.
    """

    pickups: DataFrame
    arrivals: DataFrame
    durations: DataFrame

    KEYS: ClassVar[dict[str, list[str]]] = {"pickups": PICKUP_KEYS, "arrivals": ARRIVAL_KEYS, "durations": DURATION_KEYS}

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.KEYS}


TicketSource = DataFrame | DeskCounts


def count_tickets(
    tickets: DataFrame, config: DeskConfig = DEFAULT, measures: Sequence[str] = (WAIT, HANDLING)
) -> DeskCounts:
    """The counts of a ticket table, one scan for each of the three tables."""
    return DeskCounts(
        pickups(tickets, *PICKUP_KEYS), arrivals(tickets, *ARRIVAL_KEYS), durations(tickets, measures, config)
    )


def stored_counts(counts: DeskCounts, folder: str, names: Sequence[str] = tuple(DeskCounts.KEYS)) -> DeskCounts:
    """``counts`` with the named tables written under ``folder`` and read back, so
    that reports built on them never count the tickets again."""
    stored = {}
    for name in names:
        table, path = getattr(counts, name), os.path.join(folder, name)
        table.write.parquet(path)
        stored[name] = table.sparkSession.read.schema(table.schema).parquet(path)
    return replace(counts, **stored)


def _per_hour(source: DataFrame, time: str, keys: Sequence[str]) -> DataFrame:
    hours = source.select("moderator", "team", date_of(time).alias("date"), hour_of(time).alias("hour"))
    return hours.groupBy(*keys).agg(F.count("*").alias("tickets"))


def pickups(source: TicketSource, *keys: str) -> DataFrame:
    """``tickets`` per combination of ``keys``, of moderator, team, date and hour of pick-up."""
    if isinstance(source, DeskCounts):
        return source.pickups.groupBy(*keys).agg(F.sum("tickets").alias("tickets"))
    return _per_hour(source, "start_time", keys)


def arrivals(source: TicketSource, *keys: str) -> DataFrame:
    """``tickets`` per combination of ``keys``, of team, date and hour of the request."""
    if isinstance(source, DeskCounts):
        return source.arrivals.groupBy(*keys).agg(F.sum("tickets").alias("tickets"))
    return _per_hour(source, "request_time", keys)


def durations(source: TicketSource, measures: Sequence[str], config: DeskConfig = DEFAULT) -> DataFrame:
    """The ``durations`` table, cut to ``measures``."""
    if isinstance(source, DeskCounts):
        return source.durations.where(F.col("measure").isin(*measures))
    lengths = {WAIT: wait_micros(), HANDLING: handling_micros()}
    rows = source.where(F.col("moderator").isNotNull()).select(
        "moderator",
        F.hour("request_time").between(config.first_working_hour, config.last_working_hour).alias("in_hours"),
        (date_of("start_time") >= F.lit(config.moderator_cutoff)).alias("recent"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), lengths[m].alias("micros")) for m in measures])).alias("d"),
    )
    return rows.groupBy("moderator", "d.measure", "d.micros").agg(
        F.count("*").alias("tickets"), F.count_if("in_hours").alias("in_hours"), F.count_if("recent").alias("recent")
    )


def added_up(counts: DeskCounts) -> DeskCounts:
    """Counts whose keys may repeat, as those of several batches do, with each key once."""
    return DeskCounts(
        **{
            name: table.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in table.columns if c not in keys])
            for (name, table), keys in zip(counts.tables().items(), DeskCounts.KEYS.values())
        }
    )
