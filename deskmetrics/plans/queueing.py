"""Missing staff or unfair order? Empty queue or slow pick-up?

Both reports follow the whole queue of a team through time. They cut the calendar
into hours or minutes, fold what happened before into one row per piece, and look
at single tickets only within a piece, so that neither a busy team nor a busy
moderator is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.config import DEFAULT, DeskConfig
from deskmetrics.functions import date_of, micros_between, micros_to_minutes
from deskmetrics.operators.joins import join_null_safe
from deskmetrics.operators.ranks import global_rank

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000
LONGEST_GAP_HOURS = 8


def _micros(time: str) -> Column:
    """Microseconds from the start of 1970 on the desk's clock."""
    return micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), time)


def waits_in_arrival_order(tickets: DataFrame, config: DeskConfig = DEFAULT) -> DataFrame:
    """Per team and date of request: limit breaches and the longest wait, as they
    were and as they would have been had the same pick-ups served the requests in
    order of arrival.

    The k-th request of a team is paired with its k-th pick-up, over the whole
    table. If waits hardly change, too few people were there; if breaches vanish,
    requests were picked out of turn. Rows of other teams, or without a request or
    start time, are left out; copies count each.
    """
    rows = tickets.where(
        F.col("team").isin(*config.teams) & F.col("request_time").isNotNull() & F.col("start_time").isNotNull()
    ).select("team", _micros("request_time").alias("requested"), _micros("start_time").alias("started"))
    limit = F.lit(config.wait_limit_minutes * MICROS_PER_MINUTE)

    def summary(waits: DataFrame, suffix: str) -> DataFrame:
        wait = F.col("started") - F.col("requested")
        day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("requested") / (24 * MICROS_PER_HOUR)).cast("int"))
        return waits.groupBy("team", day.alias("date")).agg(
            F.count("*").alias("tickets"),
            F.count_if(wait > limit).alias(f"breaches{suffix}"),
            micros_to_minutes(F.max(wait)).alias(f"longest_wait{suffix}"),
        )

    by_arrival = global_rank(rows.select("team", "requested"), ["team"], "requested", MICROS_PER_MINUTE)
    by_pickup = global_rank(rows.select("team", "started"), ["team"], "started", MICROS_PER_MINUTE)
    in_order = summary(by_arrival.join(by_pickup, ["team", "rank"]), "_in_order").drop("tickets")
    return (
        summary(rows, "")
        .join(in_order, ["team", "date"])
        .select("team", "date", "tickets", "breaches", "breaches_in_order", "longest_wait", "longest_wait_in_order")
    )


def _gaps(pickups: DataFrame) -> DataFrame:
    """Idle time before each pick-up (``moderator``, ``work_date``, ``idle_from``,
    ``idle_to``): from the latest end of all tickets that the moderator picked up
    earlier, if that was on the same date and less than a shift ago."""
    hour = F.floor(F.col("idle_to") / MICROS_PER_HOUR)
    starts = pickups.groupBy("moderator", "work_date", F.col("started").alias("idle_to")).agg(F.max("ended").alias("ended"))
    starts = starts.withColumn("hour", hour)
    past = Window.partitionBy("moderator").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        starts.groupBy("moderator", "hour")
        .agg(F.max("ended").alias("ended"))
        .select("moderator", "hour", F.max("ended").over(past).alias("ended_before"))
    )
    within = Window.partitionBy("moderator", "hour").orderBy("idle_to").rowsBetween(Window.unboundedPreceding, -1)
    last_end = F.greatest("ended_before", F.max("ended").over(within))
    day = 24 * MICROS_PER_HOUR
    return (
        starts.join(before, ["moderator", "hour"])
        .select("moderator", "work_date", last_end.alias("idle_from"), "idle_to")
        .where(
            (F.col("idle_from") < F.col("idle_to"))
            & (F.floor(F.col("idle_from") / day) == F.floor(F.col("idle_to") / day))
            & (F.col("idle_to") - F.col("idle_from") < LONGEST_GAP_HOURS * MICROS_PER_HOUR)
        )
    )


def _queue_changes(tickets: DataFrame) -> DataFrame:
    """When each team's queue stops being empty (``change`` 1) and when it is empty
    again (-1), each hour told by itself: a queue that lasts into an hour opens at
    its start."""
    waiting = tickets.select("team", _micros("request_time").alias("a"), _micros("start_time").alias("b")).where("a < b")
    events = (
        waiting.select("team", F.explode(F.expr("array(struct(a AS at, 1L AS n), struct(b AS at, -1L AS n))")).alias("e"))
        .groupBy("team", "e.at")
        .agg(F.sum("e.n").alias("n"))
        .withColumn("hour", F.floor(F.col("at") / MICROS_PER_HOUR))
    )
    up_to = Window.partitionBy("team").orderBy("hour")
    left_over = (
        events.groupBy("team", "hour")
        .agg(F.sum("n").alias("n"))
        .select("team", "hour", F.sum("n").over(up_to).alias("n"), F.lead("hour").over(up_to).alias("next"))
        .where("n > 0")
        .select("team", F.explode(F.sequence(F.col("hour") + 1, "next")).alias("hour"), "n")
        .select("team", (F.col("hour") * MICROS_PER_HOUR).alias("at"), "n", "hour")
    )
    in_hour = Window.partitionBy("team", "hour").orderBy("at")
    return (
        events.unionByName(left_over)
        .groupBy("team", "hour", "at")
        .agg(F.sum("n").alias("n"))
        .withColumn("length", F.sum("n").over(in_hour))
        .withColumn("before", F.coalesce(F.lag("length").over(in_hour), F.lit(0)))
        .withColumn("change", (F.col("length") > 0).cast("int") - (F.col("before") > 0).cast("int"))
        .where("change != 0")
        .select("team", "hour", "at", "change")
    )


def moderator_idle_gaps(tickets: DataFrame) -> DataFrame:
    """Per moderator and working day: the idle gaps between finishing tickets and
    the next pick-up, and their minutes, told apart by whether any request of the
    moderator's teams waited meanwhile (``slow_minutes``) or none (``empty_minutes``).

    A ticket ends at its finish, or at its start if the finish is missing or
    earlier. A moderator's teams are those they picked up from on that date, NULL
    being a team. Days without gaps have zeros; rows without a moderator or start
    time only matter as waiting requests. Copies change nothing.
    """
    pickups = tickets.where(F.col("moderator").isNotNull() & F.col("start_time").isNotNull()).select(
        "moderator",
        "team",
        date_of("start_time").alias("work_date"),
        _micros("start_time").alias("started"),
        F.greatest(_micros("start_time"), _micros("finish_time")).alias("ended"),
    )
    days = pickups.groupBy("moderator", "work_date").agg(F.array_sort(F.collect_set(F.struct("team"))).alias("teams"))
    # Gaps are cut at full hours; each piece asks twice how long the queue had
    # waited in its hour: at its end, and, to be taken off, at its start.
    first, last = (F.floor(F.col(c) / MICROS_PER_HOUR) for c in ("idle_from", "idle_to"))
    gaps = _gaps(pickups)
    asked = (
        gaps.join(days, ["moderator", "work_date"])
        .withColumn("hour", F.explode(F.sequence(first, last)))
        .withColumn("ends", F.least("idle_to", (F.col("hour") + 1) * MICROS_PER_HOUR))
        .withColumn("starts", F.greatest("idle_from", F.col("hour") * MICROS_PER_HOUR))
        .withColumn("q", F.explode(F.expr("array(struct(starts AS at, -1 AS sign), struct(ends AS at, 1 AS sign))")))
        .select("teams", "hour", "q.at", F.lit(0).alias("change"), "moderator", "work_date", "q.sign")
    )
    # Few sets of teams occur, and a queue is empty far less often than it changes.
    members = days.select("teams").distinct().select("teams", F.explode("teams.team").alias("team"))
    queues = join_null_safe(_queue_changes(tickets), members, ["team"]).select(
        "teams", "hour", "at", "change", *[F.lit(None).cast(t).alias(c) for c, t in asked.dtypes[4:]]
    )
    in_hour = Window.partitionBy("teams", "hour").orderBy("at")
    by_row = in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    waited = (
        queues.union(asked)
        .withColumn("busy_teams", F.sum("change").over(by_row))
        .withColumn("step", F.when(F.lag("busy_teams").over(in_hour) > 0, F.col("at") - F.lag("at").over(in_hour)))
        .withColumn("waited", F.coalesce(F.sum("step").over(by_row), F.lit(0)))
        .where("moderator IS NOT NULL")
        .groupBy("moderator", "work_date")
        .agg(F.sum(F.col("waited") * F.col("sign")).alias("slow"))
    )
    idle = gaps.groupBy("moderator", "work_date").agg(
        F.count("*").alias("gaps"), F.sum(F.col("idle_to") - F.col("idle_from")).alias("idle")
    )
    zero = F.lit(0)
    return (
        days.join(idle, ["moderator", "work_date"], "left")
        .join(waited, ["moderator", "work_date"], "left")
        .select(
            "moderator",
            "work_date",
            F.coalesce("gaps", zero).cast("bigint").alias("gaps"),
            micros_to_minutes(F.coalesce("idle", zero) - F.coalesce("slow", zero)).alias("empty_minutes"),
            micros_to_minutes(F.coalesce("slow", zero)).alias("slow_minutes"),
        )
    )
