"""Staffing from the shift forecast, and how far that forecast can be trusted.

Both reports work on counts per hour, so their cost beyond one pass over the
tickets does not depend on how many tickets there are.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.config import DEFAULT, DeskConfig
from deskmetrics.functions import ceil_to_multiple, date_of, slot_of_hour


def shift_staffing_need(
    forecast: DataFrame, throughput: DataFrame, labels: DataFrame, config: DeskConfig = DEFAULT
) -> DataFrame:
    """Moderators needed per shift and team: the requests that ``shift_load_forecast``
    expects, divided by what a moderator of that shift handles in it on a day.

    ``throughput`` and ``labels`` are the results of ``shift_throughput`` and
    ``shift_assignment``. Every moderator of a shift weighs the same, whatever the
    team. A shift without a forecast or without moderators has a NULL need.
    """
    slots = {(s.first_hour, s.last_hour): s.label for s in config.slots}
    shifts = [F.struct(F.lit(slots[w.first_hour, w.last_hour]).alias("time_slot"), F.lit(w.label).alias("shift")) for w in config.shifts]
    wanted = forecast.sparkSession.range(1).select(F.explode(F.array(*shifts)).alias("s")).select("s.*")
    output = (
        throughput.join(labels, "moderator")
        .groupBy("shift")
        .agg(F.avg("avg_req_per_day_as_avg_by_date").alias("output_per_moderator"))
    )
    expected = [
        F.struct(F.lit(team).alias("team"), F.col(column).alias("expected_requests"))
        for team, column in ((config.retail, "expected_req_ret"), (config.wholesale, "expected_req_ws"))
    ]
    need = F.ceil(F.round(F.try_divide(F.col("expected_requests").cast("double"), F.col("output_per_moderator")), 6))
    return (
        wanted.join(forecast, "time_slot", "left")
        .join(output, "shift", "left")
        .select("time_slot", F.explode(F.array(*expected)).alias("e"), "output_per_moderator")
        .select("time_slot", "e.*", "output_per_moderator")
        .withColumn("moderators_needed", need.cast("bigint"))
    )


def forecast_backtest(tickets: DataFrame, last: date = date(2020, 11, 30), config: DeskConfig = DEFAULT) -> DataFrame:
    """The shift forecast as it stood on the morning of each day, against that day's requests.

    One row per team, slot and date, from the day after the team's representative
    period begins to ``last``. ``expected`` uses only records loaded before the date,
    NULL where these give no forecast; ``actual`` counts all requests of the date.
    Tickets are counted once per hour and day of loading; only these counts are
    repeated for the days on which they were known.
    """
    teams = {"retail": config.retail, "wholesale": config.wholesale}
    start = {name: config.representative_from(team) for name, team in teams.items()}
    counted = (
        tickets.where(F.col("team").isin(*config.teams) & F.col("request_time").isNotNull())
        .groupBy(date_of("loaded_at").alias("loaded"), date_of("request_time").alias("date"), F.hour("request_time").alias("hour"))
        .agg(*[F.count_if(F.col("team") == team).alias(name) for name, team in teams.items()])
    )

    first = min(start.values()) + timedelta(days=1)
    known_on = F.sequence(F.greatest(F.date_add("loaded", 1), F.lit(first)), F.lit(last))
    known = (
        counted.where(F.col("loaded") < F.lit(last))
        .withColumn("known_on", F.explode(known_on))
        .groupBy("known_on", "date", "hour")
        .agg(*[F.sum(name).alias(name) for name in teams])
    )
    # As in the forecast itself: days without a request in an hour do not count towards its
    # mean, and only hours in which retail requests came at all have a profile.
    busy = {name: F.when((F.col("date") >= F.lit(start[name])) & (F.col(name) > 0), F.col(name)) for name in teams}
    hours = (
        known.groupBy("known_on", "hour")
        .agg(F.sum("retail").alias("seen"), *[(F.avg(n) + F.max(n)).alias(name) for name, n in busy.items()])
        .where("seen > 0")
    )
    expected = hours.groupBy(F.col("known_on").alias("date"), slot_of_hour(F.col("hour"), config).alias("time_slot")).agg(
        *[ceil_to_multiple(F.sum(name) / 2, config.forecast_step).alias(f"expected_{name}") for name in teams]
    )
    actual = counted.groupBy("date", slot_of_hour(F.col("hour"), config).alias("time_slot")).agg(*[F.sum(n).alias(n) for n in teams])

    days = [
        F.struct(F.lit(team).alias("team"), F.lit(name).alias("name"), F.sequence(F.lit(start[name] + timedelta(days=1)), F.lit(last)).alias("dates"))
        for name, team in teams.items()
    ]
    calendar = (
        tickets.sparkSession.range(1)
        .select(F.explode(F.array(*days)).alias("d"))
        .select("d.team", "d.name", F.explode("d.dates").alias("date"))
        .select("*", F.explode(F.array(*[F.lit(s.label) for s in config.slots])).alias("time_slot"))
    )

    def own(prefix: str = ""):
        return F.when(F.col("name") == "retail", F.col(f"{prefix}retail")).otherwise(F.col(f"{prefix}wholesale"))

    return (
        calendar.join(expected, ["date", "time_slot"], "left")
        .join(actual, ["date", "time_slot"], "left")
        .select("team", "date", "time_slot", own("expected_").alias("expected"), F.coalesce(own(), F.lit(0)).cast("bigint").alias("actual"))
        .withColumn("error", F.col("expected") - F.col("actual"))
    )
