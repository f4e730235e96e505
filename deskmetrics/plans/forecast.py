"""Learned analyses: when demand became steady, what demand to expect per
shift slot, and which shift patterns moderators actually follow.

Each one first aggregates the tickets to a calendar- or roster-sized table
(per team and day, per team, day and slot, per moderator and hour); models
are fitted on that table, never on raw tickets, so their cost does not grow
with the ticket volume beyond the first aggregate.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.config import DEFAULT, DeskConfig
from deskmetrics.functions import date_of, slot_of_hour


def _daily_team_requests(tickets: DataFrame, config: DeskConfig, first: date | None, last: date | None) -> DataFrame:
    """Requests per team and date, zero-filled over each team's span (its
    first to last request date, clipped to ``first``..``last``)."""
    rows = tickets.where(F.col("team").isin(*config.teams) & F.col("request_time").isNotNull()).select(
        "team", date_of("request_time").alias("date")
    )
    if first:
        rows = rows.where(F.col("date") >= F.lit(first))
    if last:
        rows = rows.where(F.col("date") <= F.lit(last))
    counts = rows.groupBy("team", "date").agg(F.count("*").alias("requests"))
    spans = counts.groupBy("team").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    days = spans.select("team", F.explode(F.sequence("first", "last")).alias("date"))
    return days.join(counts, ["team", "date"], "left").select(
        "team", "date", F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests")
    )


def representative_period_detection(
    tickets: DataFrame,
    config: DeskConfig = DEFAULT,
    tolerance: float = 0.15,
    min_days: int = 3,
    first: date | None = None,
    last: date | None = None,
    drift: float | None = 0.03,
) -> DataFrame:
    """Per team, the earliest date from which daily volume stays steady.

    A run of days from ``d`` to the team's last date is steady when every
    day lies within ``tolerance`` of the run's mean. ``steady_from`` is the
    earliest ``d`` such that every run starting on or after it (of at least
    ``min_days`` days) is steady, and whose first ``min_days`` days differ from the
    later ones by no more than ``drift`` or by what chance does to counts (two
    standard errors). Volume that still climbs or falls thus has no steady period
    yet; ``drift`` None leaves that test out. Runs are running windows from the last day
    backwards, one row per date, so no pairs of dates are formed.
    """
    daily = _daily_team_requests(tickets, config, first, last)
    backwards = Window.partitionBy("team").orderBy(F.col("date").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    runs = (
        daily.withColumn("run_mean", F.avg("requests").over(backwards))
        .withColumn("run_min", F.min("requests").over(backwards))
        .withColumn("run_max", F.max("requests").over(backwards))
        .withColumn("run_days", F.count("*").over(backwards))
    )
    steady = (F.col("run_days") < min_days) | (
        (F.col("run_max") <= (1 + tolerance) * F.col("run_mean"))
        & (F.col("run_min") >= (1 - tolerance) * F.col("run_mean"))
    )
    flagged = runs.withColumn("_steady", steady.cast("int")).withColumn(
        "_all_later_steady", F.min("_steady").over(backwards)
    )
    level = F.lit(True)
    if drift is not None:
        onwards = Window.partitionBy("team").orderBy("date")
        head = onwards.rowsBetween(Window.currentRow, min_days - 1)
        rest = onwards.rowsBetween(min_days, Window.unboundedFollowing)
        flagged = flagged.withColumns({"_head": F.avg("requests").over(head), "_rest": F.avg("requests").over(rest)})
        later = F.col("run_days") - min_days
        chance = 2 * F.sqrt(F.col("_rest") * (F.lit(1 / min_days) + F.try_divide(F.lit(1.0), later)))
        level = (later >= min_days) & (F.abs(F.col("_head") - F.col("_rest")) <= F.greatest(drift * F.col("_rest"), chance))
    starts = flagged.where((F.col("_all_later_steady") == 1) & (F.col("run_days") >= min_days) & level).groupBy("team").agg(
        F.min("date").alias("steady_from")
    )
    summary = daily.join(starts, "team", "left").groupBy("team", "steady_from").agg(
        F.max("date").alias("last_date"),
        F.avg(F.when(F.col("date") >= F.col("steady_from"), F.col("requests"))).alias("mean_daily_requests"),
        F.min(F.when(F.col("date") >= F.col("steady_from"), F.col("requests"))).alias("min_daily_requests"),
        F.max(F.when(F.col("date") >= F.col("steady_from"), F.col("requests"))).alias("max_daily_requests"),
    )
    return summary.select(
        "team",
        "steady_from",
        "last_date",
        (F.datediff("last_date", "steady_from") + 1).cast("bigint").alias("steady_days"),
        "mean_daily_requests",
        "min_daily_requests",
        "max_daily_requests",
    )


def _calendar(tickets: DataFrame, config: DeskConfig, first: date, last: date) -> DataFrame:
    """(team, date, time_slot) for every team, date and slot of the span."""
    base = tickets.sparkSession.range(1).select(F.explode(F.array(*[F.lit(t) for t in config.teams])).alias("team"))
    with_dates = base.select("team", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"))
    return with_dates.select(
        "team", "date", F.explode(F.array(*[F.lit(s.label) for s in config.slots])).alias("time_slot")
    )


def _rotation_phase(d) -> object:
    """Position in a two-day rotation, as desks often alternate shift crews."""
    return F.datediff(d, F.lit(date(1970, 1, 1))) % 2


def slot_demand_forecast(
    tickets: DataFrame,
    config: DeskConfig = DEFAULT,
    train_from: date = date(2020, 11, 1),
    train_to: date = date(2020, 11, 23),
    forecast_from: date = date(2020, 11, 24),
    forecast_to: date = date(2020, 11, 30),
    tolerance: float = 0.15,
    min_steady_days: int = 2,
) -> DataFrame:
    """Daily requests per team and shift slot for the forecast days.

    Training uses only each team's steady period inside the training window
    (see ``representative_period_detection``), so a ramp-up or a level shift
    does not drag the forecast. The prediction for a day is the mean of the
    same slot on steady training days in the same position of a two-day
    rotation, or of all steady days of the slot if that position has none.
    Missing (team, date, slot) combinations count as 0.
    """
    requests = tickets.where(F.col("team").isin(*config.teams) & F.col("request_time").isNotNull())
    counts = requests.groupBy(
        "team", date_of("request_time").alias("date"), slot_of_hour(F.hour("request_time"), config).alias("time_slot")
    ).agg(F.count("*").alias("requests"))
    history = _calendar(tickets, config, train_from, train_to).join(counts, ["team", "date", "time_slot"], "left").select(
        "team", "date", "time_slot", F.coalesce("requests", F.lit(0)).alias("requests")
    )
    steady = representative_period_detection(
        tickets, config, tolerance, min_steady_days, first=train_from, last=train_to, drift=None
    ).select(
        "team", "steady_from"
    )
    training = history.join(steady, "team", "left").where(
        F.col("date") >= F.coalesce("steady_from", F.lit(train_from))
    ).withColumn("phase", _rotation_phase(F.col("date")))
    by_phase = training.groupBy("team", "time_slot", "phase").agg(F.avg("requests").alias("phase_mean"))
    by_slot = training.groupBy("team", "time_slot").agg(F.avg("requests").alias("slot_mean"))
    target = _calendar(tickets, config, forecast_from, forecast_to).withColumn("phase", _rotation_phase(F.col("date")))
    return (
        target.join(by_phase, ["team", "time_slot", "phase"], "left")
        .join(by_slot, ["team", "time_slot"], "left")
        .select(
            "team",
            "date",
            "time_slot",
            F.greatest(F.coalesce("phase_mean", "slot_mean", F.lit(0.0)), F.lit(0.0)).cast("double").alias("predicted"),
        )
    )


def hour_profiles(tickets: DataFrame) -> DataFrame:
    """Per moderator: tickets picked up and the share of them in each hour
    0-23, as a 24-element array. Collecting at most 24 (hour, count) pairs
    per moderator keeps each row small."""
    per_hour = (
        tickets.where(F.col("moderator").isNotNull() & F.col("start_time").isNotNull())
        .groupBy("moderator", F.hour("start_time").alias("hour"))
        .agg(F.count("*").alias("n"))
    )
    grouped = per_hour.groupBy("moderator").agg(
        F.sum("n").alias("tickets"), F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("_by_hour")
    )
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda h: (F.coalesce(F.element_at("_by_hour", h), F.lit(0)) / F.col("tickets")).cast("double"),
    )
    return grouped.select("moderator", "tickets", shares.alias("profile"))


def shift_clustering(tickets: DataFrame, config: DeskConfig = DEFAULT, k: int = 4, seed: int = 7) -> DataFrame:
    """Moderators grouped by their hourly activity profile with k-means.

    Each cluster is named after where its centre's activity lies: a shift
    window or the night slot when it holds at least 60% of the centre's
    mass, ``mixed`` otherwise. Output per moderator: tickets, cluster,
    pattern, and the moderator's own early, late and night shares.
    """
    profiles = hour_profiles(tickets).withColumn("features", array_to_vector("profile"))
    n = profiles.count()
    if n == 0:
        return tickets.sparkSession.createDataFrame(
            [], "moderator bigint, tickets bigint, cluster int, pattern string, early_share double, late_share double, night_share double"
        )
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(profiles)
    windows = [(w.label, set(w.hours)) for w in config.shifts]
    night = next(s for s in config.slots if s.first_hour > s.last_hour)
    night_hours = set(range(night.first_hour, 24)) | set(range(0, night.last_hour + 1))
    names = []
    for i, centre in enumerate(model.clusterCenters()):
        total = float(sum(centre)) or 1.0
        masses = [(label, sum(centre[h] for h in hours) / total) for label, hours in windows]
        masses.append((night.label, sum(centre[h] for h in night_hours) / total))
        label, mass = max(masses, key=lambda x: x[1])
        names.append((i, label if mass >= 0.6 else "mixed"))
    patterns = tickets.sparkSession.createDataFrame(names, "cluster int, pattern string")

    def share(hours: set[int]):
        return F.aggregate(
            F.filter(F.transform("profile", lambda v, i: F.struct(v.alias("v"), i.alias("i"))), lambda x: x["i"].isin(*hours)),
            F.lit(0.0),
            lambda acc, x: acc + x["v"],
        )

    assigned = model.transform(profiles).join(patterns, "cluster", "left")
    return assigned.select(
        "moderator",
        "tickets",
        F.col("cluster").cast("int").alias("cluster"),
        "pattern",
        share(windows[0][1]).alias("early_share"),
        share(windows[1][1]).alias("late_share"),
        share(night_hours).alias("night_share"),
    )
