"""How many requests arrive and get picked up, per day, slot and team.

Every function takes the ticket DataFrame and returns a lazy DataFrame. Counts
are grouped aggregates, so a busy team or day is combined map-side before any
shuffle; joins only ever meet already-aggregated tables.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.config import DEFAULT, DeskConfig
from deskmetrics.functions import date_of, hour_of, minutes_between, pct, slot_of_hour
from deskmetrics.plans import counts
from deskmetrics.plans.counts import TicketSource



def enrich_tickets(tickets: DataFrame) -> DataFrame:
    """The six ticket columns plus wait and handling minutes and the request
    and start hours. Every row is kept; a missing timestamp gives NULL in what
    is derived from it."""
    return tickets.select(
        "id_request",
        "moderator",
        "team",
        "request_time",
        "start_time",
        "finish_time",
        minutes_between("request_time", "start_time").alias("time_req_to_start"),
        minutes_between("start_time", "finish_time").alias("time_start_end"),
        hour_of("request_time").alias("hour_of_request"),
        hour_of("start_time").alias("hour_of_start"),
    )


def duplicate_id_audit(tickets: DataFrame) -> DataFrame:
    """One row: distinct non-NULL request ids against non-NULL id rows."""
    return tickets.agg(
        F.count_distinct("id_request").alias("distinct_ids"),
        F.count("id_request").alias("non_null_ids"),
    )


def _requests_per_day(tickets: TicketSource) -> DataFrame:
    return counts.arrivals(tickets, "date", "team").withColumnRenamed("tickets", "num_of_req")


def _handled_per_day(tickets: DataFrame, on: str, config: DeskConfig) -> DataFrame:
    return (
        tickets.where(F.col("moderator").isNotNull() & F.col("team").isin(*config.teams))
        .groupBy(date_of(on).alias("s_date"), F.col("team").alias("s_team"))
        .agg(F.count("*").alias("s_count"))
    )


def daily_volume(tickets: TicketSource, config: DeskConfig = DEFAULT) -> DataFrame:
    """Requests per (request date, team) beside pick-ups per (start date, team),
    paired on the date alone, as the desk's first report sheet shows them.

    With two teams a day therefore has four rows; a request group without any
    pick-up that day keeps one row with ``solved_count`` 0. Days with pick-ups
    but no requests are absent. See ``daily_volume_by_team`` for the pairing
    within a team.
    """
    req = _requests_per_day(tickets)
    solved = (
        counts.pickups(tickets, "moderator", "date", "team")
        .where(F.col("moderator").isNotNull() & F.col("team").isin(*config.teams))
        .groupBy(F.col("date").alias("s_date"), F.col("team").alias("s_team"))
        .agg(F.sum("tickets").alias("s_count"))
    )
    return (
        req.join(solved, req["date"] == solved["s_date"], "left")
        .select(
            "date",
            "num_of_req",
            F.col("team").alias("department"),
            F.coalesce("s_count", F.lit(0)).cast("bigint").alias("solved_count"),
            F.coalesce("s_team", "team").alias("team"),
        )
        .orderBy(F.col("date").asc_nulls_last())
    )


def _volume_within_team(tickets: DataFrame, on: str, name: str, config: DeskConfig) -> DataFrame:
    req = _requests_per_day(tickets)
    handled = _handled_per_day(tickets, on, config)
    cond = (req["date"] == handled["s_date"]) & (req["team"] == handled["s_team"])
    return (
        req.join(handled, cond, "left")
        .select(
            "date",
            F.col("team").alias("department"),
            "num_of_req",
            F.coalesce("s_count", F.lit(0)).cast("bigint").alias(name),
        )
        .orderBy(F.col("date").asc_nulls_last(), F.col("department").asc_nulls_last())
    )


def daily_volume_by_team(tickets: DataFrame, config: DeskConfig = DEFAULT) -> DataFrame:
    """Requests per (request date, team) against pick-ups of the same team on that date."""
    return _volume_within_team(tickets, "start_time", "solved_count", config)


def daily_volume_finished(tickets: DataFrame, config: DeskConfig = DEFAULT) -> DataFrame:
    """Requests per (request date, team) against tickets of that team finished on that date."""
    return _volume_within_team(tickets, "finish_time", "finished_count", config)


def unassigned_tickets_by_day(tickets: DataFrame) -> DataFrame:
    """Per (request date, team as stored): requests nobody took or nobody started."""
    return tickets.groupBy(date_of("request_time").alias("date"), F.col("team")).agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("moderator").isNull()).alias("unassigned"),
        F.count_if(F.col("start_time").isNull()).alias("not_started"),
    ).withColumn("unassigned_pct", pct(F.col("unassigned"), F.col("requests")))


def _team_requests(tickets: DataFrame, config: DeskConfig) -> DataFrame:
    return tickets.where(F.col("team").isin(*config.teams) & F.col("request_time").isNotNull())


def daily_slot_volume(tickets: DataFrame, config: DeskConfig = DEFAULT) -> DataFrame:
    """Requests per calendar day, forecast slot and team; a slot belongs to
    the request's own date (00:30 on 11-05 is the night slot of 11-05)."""
    return (
        _team_requests(tickets, config)
        .groupBy(
            date_of("request_time").alias("date"),
            slot_of_hour(hour_of("request_time"), config).alias("time_slot"),
            F.col("team"),
        )
        .agg(F.count("*").alias("requests"))
    )


def team_weekday_hour_heatmap(tickets: DataFrame, config: DeskConfig = DEFAULT) -> DataFrame:
    """Mean requests per ISO weekday (1 = Monday) and hour for each team,
    over every date of the team's first-to-last request span, quiet days
    counting as zero. The 168 cells per team come from an ``explode`` of a
    fixed sequence, not from a cross join."""
    base = _team_requests(tickets, config).select(
        "team",
        date_of("request_time").alias("d"),
        (F.weekday(date_of("request_time")) + 1).alias("weekday"),
        F.hour("request_time").alias("hour"),
    )
    totals = base.groupBy("team", "weekday", "hour").agg(F.count("*").alias("total_requests"))
    span = base.groupBy("team").agg(F.min("d").alias("first"), F.max("d").alias("last"))
    cells = span.select(
        "team",
        (F.datediff("last", "first") + 1).alias("n_days"),
        (F.weekday("first") + 1).alias("first_weekday"),
        F.explode(F.sequence(F.lit(0), F.lit(167))).alias("cell"),
    ).select(
        "team",
        "n_days",
        "first_weekday",
        (F.floor(F.col("cell") / 24) + 1).cast("int").alias("weekday"),
        (F.col("cell") % 24).cast("int").alias("hour"),
    )
    offset = (F.col("weekday") - F.col("first_weekday") + 7) % 7
    days = F.when(offset >= F.col("n_days"), F.lit(0)).otherwise(
        F.floor((F.col("n_days") - 1 - offset) / 7) + 1
    )
    return (
        cells.join(totals, ["team", "weekday", "hour"], "left")
        .select(
            "team",
            F.col("weekday").cast("int").alias("weekday"),
            F.col("hour").cast("int").alias("hour"),
            F.coalesce("total_requests", F.lit(0)).cast("bigint").alias("total_requests"),
            days.cast("bigint").alias("days"),
        )
        .withColumn(
            "avg_requests",
            F.when(F.col("days") > 0, F.col("total_requests") / F.col("days")),
        )
    )


HOUR_MICROS = 3_600_000_000.0


def queue_backlog_by_hour(
    tickets: DataFrame,
    config: DeskConfig = DEFAULT,
    first_instant: datetime = datetime(2020, 11, 1, 0, 0),
    last_instant: datetime = datetime(2020, 11, 30, 23, 0),
) -> DataFrame:
    """Requests waiting to be picked up at every full hour, per team.

    A row waits at ``t`` when ``request_time <= t`` and it was not started by
    ``t``. Instead of pairing every ticket with every hour it waits (a range
    join whose output grows with the wait), each ticket adds +1 at the first
    grid hour it waits and -1 at the first grid hour it no longer waits; a
    running sum over the calendar grid gives the backlog. The aggregated
    deltas and the grid hold at most hours x teams rows.
    """
    n = int((last_instant - first_instant).total_seconds() // 3600) + 1
    # As text: a datetime literal would be read in the machine's time zone.
    origin = F.lit(str(first_instant)).cast("timestamp_ntz")

    def first_grid_index_at_or_after(ts: str):
        return F.ceil(F.timestamp_diff("MICROSECOND", origin, F.col(ts)) / F.lit(HOUR_MICROS))

    rows = _team_requests(tickets, config).select(
        "team",
        F.greatest(first_grid_index_at_or_after("request_time"), F.lit(0)).alias("a"),
        first_grid_index_at_or_after("start_time").alias("b"),
    )
    waiting = rows.where((F.col("a") < n) & (F.col("b").isNull() | (F.col("b") > F.col("a"))))
    deltas = (
        waiting.select(
            "team",
            F.explode(
                F.array(
                    F.struct(F.col("a").alias("idx"), F.lit(1).alias("d")),
                    F.struct(
                        F.when(F.col("b") < n, F.col("b")).alias("idx"), F.lit(-1).alias("d")
                    ),
                )
            ).alias("e"),
        )
        .where(F.col("e.idx").isNotNull())
        .groupBy("team", F.col("e.idx").cast("bigint").alias("idx"))
        .agg(F.sum("e.d").alias("delta"))
    )
    grid = (
        tickets.sparkSession.range(0, n)
        .withColumnRenamed("id", "idx")
        .withColumn("team", F.explode(F.array(*[F.lit(t) for t in config.teams])))
    )
    running = Window.partitionBy("team").orderBy("idx").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        grid.join(deltas, ["team", "idx"], "left")
        .withColumn("waiting", F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("bigint"))
        .select(
            F.timestamp_add("HOUR", F.col("idx"), origin).alias("at"),
            "team",
            "waiting",
        )
    )


def hourly_staffing_ratio(tickets: DataFrame, config: DeskConfig = DEFAULT) -> DataFrame:
    """Requests arriving per active moderator in every working (date, hour)."""
    lo, hi = config.first_working_hour, config.last_working_hour
    req = (
        tickets.where(F.hour("request_time").between(lo, hi))
        .groupBy(date_of("request_time").alias("date"), F.hour("request_time").alias("hour"))
        .agg(F.count("*").alias("requests"))
    )
    active = (
        tickets.where(F.col("moderator").isNotNull() & F.hour("start_time").between(lo, hi))
        .groupBy(date_of("start_time").alias("date"), F.hour("start_time").alias("hour"))
        .agg(F.count_distinct("moderator").alias("active_moderators"))
    )
    return (
        req.join(active, ["date", "hour"], "full_outer")
        .select(
            "date",
            F.col("hour").cast("int").alias("hour"),
            F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
            F.coalesce("active_moderators", F.lit(0)).cast("bigint").alias("active_moderators"),
        )
        .where((F.col("requests") > 0) | (F.col("active_moderators") > 0))
        .withColumn(
            "requests_per_moderator",
            F.when(
                F.col("active_moderators") > 0,
                F.col("requests") / F.col("active_moderators"),
            ),
        )
    )


def request_count_revisions(tickets: DataFrame) -> DataFrame:
    """How the request count of each date and team grew with every day of loading:
    the requests that came new, all known by then, and their share of those ever
    loaded. A report run at the end of ``load_date`` would have shown
    ``known_requests``; load dates that brought nothing have no row.

    Rows without a request time are left out; the NULL team is a team and copies
    count each. The running sum goes over counted rows, one per load date.
    """
    new = (
        tickets.where(F.col("request_time").isNotNull())
        .groupBy(date_of("request_time").alias("date"), "team", date_of("loaded_at").alias("load_date"))
        .agg(F.count("*").alias("new_requests"))
    )
    ever = Window.partitionBy("date", "team")
    return new.withColumn("known_requests", F.sum("new_requests").over(ever.orderBy("load_date"))).withColumn(
        "known_share", F.col("known_requests") / F.sum("new_requests").over(ever)
    )
