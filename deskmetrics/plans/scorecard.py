"""Per-moderator workload, tenure and the combined scorecards.

All inputs here are already aggregated per moderator (or per moderator and
team), so the joins meet roster-sized tables; none is forced to broadcast,
because the roster grows with the data. Adaptive execution broadcasts them at
run time when they turn out small.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.config import DEFAULT, DeskConfig
from deskmetrics.functions import date_of
from deskmetrics.plans import counts
from deskmetrics.plans.counts import TicketSource


SCORECARD_JOIN_COLUMNS = ["moderator_1", "moderator_2", "team_1", "shift_1"]


def moderator_workload(tickets: TicketSource, throughput: DataFrame) -> DataFrame:
    """Days worked and tickets per day for every moderator value, NULL
    included (a NULL start date counts as a day), with the in-shift daily
    output and hourly rate from ``shift_throughput`` where there is one."""
    per_moderator = (
        counts.pickups(tickets, "moderator", "date")
        .groupBy("moderator")
        .agg(F.avg("tickets").alias("avg_num_of_answ_per_day"), F.count("*").alias("num_work_days"))
    )
    return per_moderator.join(throughput, "moderator", "left").select(
        "moderator",
        "avg_num_of_answ_per_day",
        "num_work_days",
        F.coalesce("avg_req_per_day_as_avg_by_date", "avg_num_of_answ_per_day").alias("tot_per_day"),
        "avg_per_hour",
    )


def moderator_tenure(tickets: DataFrame, cutoff: date | None = None, config: DeskConfig = DEFAULT) -> DataFrame:
    """Moderators whose last working day falls before ``cutoff``, with their
    first and last working dates. A missing start time makes the last date
    unknown (it sorts last), so such a moderator is never listed."""
    cutoff = cutoff or config.moderator_cutoff
    per = tickets.groupBy("moderator").agg(
        F.min(date_of("start_time")).alias("start_date"),
        F.max(date_of("start_time")).alias("latest"),
        F.count_if(F.col("start_time").isNull()).alias("undated"),
    )
    return per.select(
        "moderator",
        "start_date",
        F.when(F.col("undated") == 0, F.col("latest")).alias("last_date"),
    ).where(F.col("last_date") < F.lit(cutoff))


def active_after(tickets: DataFrame, cutoff: date) -> DataFrame:
    """Distinct moderators who started a ticket on a date after ``cutoff``."""
    return (
        tickets.where(F.col("moderator").isNotNull() & (date_of("start_time") > F.lit(cutoff)))
        .select("moderator")
        .distinct()
    )


def moderator_tenure_active(scorecard: DataFrame, tickets: DataFrame, cutoff: date | None = None, config: DeskConfig = DEFAULT) -> DataFrame:
    """For every scorecard row, repeats included: the moderator, and the same
    id in ``active_id`` if they still worked after ``cutoff``, else 0."""
    cutoff = cutoff or config.moderator_cutoff
    after = active_after(tickets, cutoff).withColumn("active_id", F.col("moderator"))
    return scorecard.select("moderator").join(after, "moderator", "left").select(
        "moderator", F.coalesce("active_id", F.lit(0)).cast("bigint").alias("active_id")
    )


def moderator_scorecard(workload: DataFrame, wait: DataFrame, handling: DataFrame, match_team: bool = False) -> DataFrame:
    """Workload, wait and handling figures side by side (5 + 16 + 11 columns).

    Wait rows join on the moderator alone, and handling rows too, so a
    moderator in k teams gets k*k rows, as the desk's report has them. With
    ``match_team`` a handling row joins only the wait row of the same team and
    shift (NULLs matching nothing), giving k rows.
    """
    w = wait.withColumnRenamed("moderator", "moderator_1")
    h = (
        handling.withColumnRenamed("moderator", "moderator_2")
        .withColumnRenamed("team", "team_1")
        .withColumnRenamed("shift", "shift_1")
    )
    out = workload.join(w, workload["moderator"] == w["moderator_1"], "left")
    cond = out["moderator"] == h["moderator_2"]
    if match_team:
        cond = (
            (out["moderator_1"] == h["moderator_2"])
            & (out["team"] == h["team_1"])
            & (out["shift"] == h["shift_1"])
        )
    return out.join(h, cond, "left")


def representative_scorecard(scorecard: DataFrame, excluded: DataFrame) -> DataFrame:
    """The scorecard without excluded moderators and the repeated join columns.

    ``excluded`` has a ``moderator`` column; its NULL entries exclude nothing
    and the NULL-moderator scorecard row always stays.
    """
    ids = excluded.where(F.col("moderator").isNotNull()).select("moderator").distinct()
    return scorecard.join(ids, "moderator", "left_anti").drop(*SCORECARD_JOIN_COLUMNS)


def excluded_ids_frame(spark, ids) -> DataFrame:
    """A one-column ``moderator`` table from a list of ids."""
    return spark.createDataFrame([(int(i),) for i in ids], "moderator bigint")


def exclusion_list_audit(excluded: DataFrame, tickets: DataFrame, tenure: DataFrame) -> DataFrame:
    """Check the hand-kept exclusion list against the tickets: how often each
    id is listed, whether it has tickets, when it last worked, and whether it
    departed before the cutoff."""
    listed = excluded.where(F.col("moderator").isNotNull()).groupBy("moderator").agg(
        F.count("*").alias("entries"), F.min("listed_on").alias("first_listed")
    )
    worked = (
        tickets.join(listed.select("moderator"), "moderator", "left_semi")
        .groupBy("moderator")
        .agg(F.count("*").alias("tickets"), F.max(date_of("start_time")).alias("last_start_date"))
    )
    departed = tenure.where(F.col("moderator").isNotNull()).select("moderator").distinct().withColumn(
        "departed", F.lit(True)
    )
    return listed.join(worked, "moderator", "left").join(departed, "moderator", "left").select(
        "moderator",
        "entries",
        "first_listed",
        F.coalesce("tickets", F.lit(0)).cast("bigint").alias("tickets"),
        "last_start_date",
        F.coalesce("departed", F.lit(False)).alias("departed"),
    )
