"""Wait and handling times against the desk's service limits.

Durations are exact integer microseconds (see ``deskmetrics.functions.time``);
limits are compared in microseconds and results turned into minutes last.
Means are exact integer sums divided once, so they do not depend on the order
rows are summed in. Medians and quartiles come from ``series_quantiles``, which
stays distributed even when one moderator, team or channel holds a third of
all tickets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.config import DEFAULT, DeskConfig
from deskmetrics.functions import (
    MICROS_PER_MINUTE,
    date_of,
    handling_micros,
    micros_to_minutes,
    pct,
    slot_of_hour,
    wait_micros,
)
from deskmetrics.operators.joins import join_null_safe
from deskmetrics.operators.quantiles import counted_quantiles, exact_quantiles, series_quantiles
from deskmetrics.plans import counts
from deskmetrics.plans.counts import HANDLING, WAIT, TicketSource


def _limit_micros(minutes: int) -> Column:
    return F.lit(int(minutes * MICROS_PER_MINUTE))


def _exact_mean_minutes(micros: Column) -> Column:
    """Mean in minutes from an exact (decimal) sum; NULL without values."""
    total = F.sum(micros.cast("decimal(38,0)")).cast("double")
    return micros_to_minutes(F.try_divide(total, F.count(micros).cast("double")))


def duration_summary(
    df: DataFrame,
    keys: Sequence[str],
    series: Mapping[str, tuple[str, Column | None]],
    quantiles: Mapping[str, Mapping[str, float]],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Per group of ``keys``: for each series ``s`` (a microsecond column and an
    optional row condition) the columns ``s_avg``, ``s_max`` and one column
    ``s_<name>`` per requested quantile, all in minutes, plus ``extra_aggs``.

    Plain statistics come from one grouped aggregate; the quantiles of all
    series over the same column are found together.
    """
    keys = list(keys)
    aggs = list(extra_aggs)
    by_column: dict[str, dict[str, tuple[Column | None, Mapping[str, float]]]] = {}
    for name, (column, cond) in series.items():
        v = F.col(column) if cond is None else F.when(cond, F.col(column))
        aggs += [_exact_mean_minutes(v).alias(f"{name}_avg"), micros_to_minutes(F.max(v)).alias(f"{name}_max")]
        if quantiles.get(name):
            by_column.setdefault(column, {})[name] = (cond, quantiles[name])
    result = df.groupBy(*keys).agg(*aggs)
    for column, wanted in by_column.items():
        found = series_quantiles(df, keys, column, wanted).select(
            *keys, *[micros_to_minutes(F.col(f"{s}_{q}")).alias(f"{s}_{q}") for s, (_, qs) in wanted.items() for q in qs]
        )
        result = join_null_safe(result, found, keys, "left")
    return result


def _moderator_team_shift(tickets: TicketSource, assignment: DataFrame, config: DeskConfig) -> DataFrame:
    """Distinct (moderator, team) pairs with the moderator's shift label."""
    return (
        counts.pickups(tickets, "moderator", "team")
        .join(assignment, "moderator", "left")
        .select("moderator", "team", F.coalesce("shift", F.lit(config.no_shift_label)).alias("shift"))
    )


# Series of the per-moderator summary: (measure, column of its ticket counts).
MODERATOR_SERIES = {
    "wait": (WAIT, "tickets"),
    "wait_wh": (WAIT, "in_hours"),
    "wait_rep": (WAIT, "recent"),
    "handling": (HANDLING, "tickets"),
    "handling_wh": (HANDLING, "in_hours"),
}
QUARTILES = {"q1": 0.25, "med": 0.5, "q3": 0.75}
MEDIAN = {"med": 0.5}


def moderator_duration_summary(
    tickets: TicketSource, config: DeskConfig = DEFAULT, measures: Sequence[str] = (WAIT, HANDLING)
) -> DataFrame:
    """Per non-NULL moderator, over all their rows: row count, breaches of the
    limits, and mean, maximum and quantiles (minutes) of the wait and handling
    series. ``_wh`` keeps requests that arrived in working hours, ``_rep``
    pick-ups on or after ``config.moderator_cutoff``.

    ``wait_time_sla`` and ``handling_time_sla`` accept this table, so a
    report needing both computes every quantile once.
    """
    lengths = counts.durations(tickets, measures, config)
    micros, chosen = F.col("micros"), {s: v for s, v in MODERATOR_SERIES.items() if v[0] in measures}
    limits = {WAIT: config.wait_limit_minutes, HANDLING: config.handling_limit_minutes}

    def of(measure: str, value: Column) -> Column:
        return F.when(F.col("measure") == measure, value)

    aggs = [F.sum(of(measures[0], F.col("tickets"))).alias("tickets")]
    for measure in measures:
        over = micros > _limit_micros(limits[measure])
        aggs.append(F.coalesce(F.sum(of(measure, F.when(over, F.col("tickets")))), F.lit(0)).alias(f"{measure}_breaches"))
    for s, (measure, column) in chosen.items():
        known = F.when(micros.isNotNull(), F.col(column))
        total = F.sum(of(measure, micros.cast("decimal(19,0)") * F.col(column).cast("decimal(19,0)"))).cast("double")
        mean = F.try_divide(total, F.sum(of(measure, known)).cast("double"))
        aggs.append(micros_to_minutes(mean).alias(f"{s}_avg"))
        aggs.append(micros_to_minutes(F.max(of(measure, F.when(F.col(column) > 0, micros)))).alias(f"{s}_max"))
    stats = lengths.groupBy("moderator").agg(*aggs)

    columns = {"tickets": QUARTILES, "in_hours": MEDIAN, "recent": MEDIAN}
    found = counted_quantiles(lengths, ["moderator", "measure"], "micros", columns)
    quantiles = found.groupBy("moderator").agg(
        *[
            micros_to_minutes(F.max(of(measure, F.col(f"{column}_{q}")))).alias(f"{s}_{q}")
            for s, (measure, column) in chosen.items()
            for q in columns[column]
        ]
    )
    return stats.join(quantiles, "moderator", "left")


def handling_time_sla(
    tickets: TicketSource, assignment: DataFrame, config: DeskConfig = DEFAULT, summary: DataFrame | None = None
) -> DataFrame:
    """One row per distinct (moderator, team, shift); handling statistics per
    moderator across all their rows. The breach share counts rows with a NULL
    handling time in the denominator and is NULL (not 0) when nothing breached;
    ``_wh`` figures keep requests that arrived in working hours. The NULL
    moderator's statistics are all NULL."""
    if summary is None:
        summary = moderator_duration_summary(tickets, config, [HANDLING])
    keys = _moderator_team_shift(tickets, assignment, config)
    return keys.join(summary, "moderator", "left").select(
        "moderator",
        F.col("tickets").alias("tot_num_solv"),
        F.when(F.col("handling_breaches") > 0, F.col("handling_breaches") / F.col("tickets") * 100).alias(
            "handling_breach_pct"
        ),
        F.col("handling_avg").alias("avg_time_solv"),
        F.col("handling_med").alias("med_time_solv"),
        F.col("handling_max").alias("max_time_solv"),
        F.col("handling_wh_avg").alias("avg_time_solv_wh"),
        F.col("handling_wh_med").alias("med_time_solv_wh"),
        F.col("handling_wh_max").alias("max_time_solv_wh"),
        "team",
        "shift",
    )


def wait_time_sla(
    tickets: TicketSource, assignment: DataFrame, config: DeskConfig = DEFAULT, summary: DataFrame | None = None
) -> DataFrame:
    """As ``handling_time_sla`` for the wait from arrival to pick-up, with
    quartiles, a working-hours series and a representative series of tickets
    picked up on or after ``config.moderator_cutoff``. Negative waits are kept."""
    if summary is None:
        summary = moderator_duration_summary(tickets, config, [WAIT])
    keys = _moderator_team_shift(tickets, assignment, config)
    return keys.join(summary, "moderator", "left").select(
        "moderator",
        F.col("tickets").alias("tot_num_start"),
        F.when(F.col("wait_breaches") > 0, F.col("wait_breaches") / F.col("tickets") * 100).alias("wait_breach_pct"),
        F.col("wait_avg").alias("avg_time_start"),
        F.col("wait_q1").alias("quart1_time_start"),
        F.col("wait_med").alias("med_time_start"),
        F.col("wait_q3").alias("quart3_time_start"),
        F.col("wait_max").alias("max_time_start"),
        F.col("wait_wh_avg").alias("avg_time_start_wh"),
        F.col("wait_wh_med").alias("med_time_start_wh"),
        F.col("wait_wh_max").alias("max_time_start_wh"),
        F.col("wait_rep_avg").alias("avg_time_start_rep"),
        F.col("wait_rep_med").alias("med_time_start_rep"),
        F.col("wait_rep_max").alias("max_time_start_rep"),
        "team",
        "shift",
    )


def _wait_and_handling(tickets: DataFrame, *keys: Column) -> DataFrame:
    return tickets.select(*keys, wait_micros().alias("w"), handling_micros().alias("h"))


def moderator_team_sla(tickets: DataFrame, config: DeskConfig = DEFAULT) -> DataFrame:
    """Per (moderator, team as stored): breach shares of both limits, 0 when
    nothing breached, and median wait and handling minutes."""
    rows = _wait_and_handling(tickets.where(F.col("moderator").isNotNull()), F.col("moderator"), F.col("team"))
    s = duration_summary(
        rows,
        ["moderator", "team"],
        {"wait": ("w", None), "handling": ("h", None)},
        {"wait": {"med": 0.5}, "handling": {"med": 0.5}},
        extra_aggs=[
            F.count("*").alias("tickets"),
            F.count_if(F.col("w") > _limit_micros(config.wait_limit_minutes)).alias("wb"),
            F.count_if(F.col("h") > _limit_micros(config.handling_limit_minutes)).alias("hb"),
        ],
    )
    return s.select(
        "moderator",
        "team",
        "tickets",
        pct(F.col("wb"), F.col("tickets")).alias("wait_breach_pct"),
        pct(F.col("hb"), F.col("tickets")).alias("handling_breach_pct"),
        F.col("wait_med").alias("med_wait"),
        F.col("handling_med").alias("med_handling"),
    )


def _started_by_team(tickets: DataFrame, config: DeskConfig) -> DataFrame:
    return tickets.where(F.col("start_time").isNotNull() & F.col("team").isin(*config.teams))


def team_daily_sla(tickets: DataFrame, config: DeskConfig = DEFAULT) -> DataFrame:
    """Per (pick-up date, team): pick-ups, breaches of both limits and the
    median wait, to track service levels day by day."""
    rows = _wait_and_handling(_started_by_team(tickets, config), date_of("start_time").alias("date"), F.col("team"))
    s = duration_summary(
        rows,
        ["date", "team"],
        {"wait": ("w", None)},
        {"wait": {"med": 0.5}},
        extra_aggs=[
            F.count("*").alias("started"),
            F.count_if(F.col("w") > _limit_micros(config.wait_limit_minutes)).alias("wait_breaches"),
            F.count_if(F.col("h") > _limit_micros(config.handling_limit_minutes)).alias("handling_breaches"),
        ],
    )
    return s.select(
        "date",
        "team",
        "started",
        "wait_breaches",
        "handling_breaches",
        pct(F.col("wait_breaches"), F.col("started")).alias("wait_breach_pct"),
        pct(F.col("handling_breaches"), F.col("started")).alias("handling_breach_pct"),
        F.col("wait_med").alias("med_wait"),
    )


def hourly_breach_rates(tickets: DataFrame, config: DeskConfig = DEFAULT) -> DataFrame:
    """Breach shares of both limits by pick-up hour and team."""
    rows = _wait_and_handling(_started_by_team(tickets, config), F.col("team"), F.hour("start_time").alias("hour"))
    return rows.groupBy("team", "hour").agg(
        F.count("*").alias("started"),
        F.count_if(F.col("w") > _limit_micros(config.wait_limit_minutes)).alias("wb"),
        F.count_if(F.col("h") > _limit_micros(config.handling_limit_minutes)).alias("hb"),
    ).select(
        "team",
        F.col("hour").cast("int").alias("hour"),
        "started",
        pct(F.col("wb"), F.col("started")).alias("wait_breach_pct"),
        pct(F.col("hb"), F.col("started")).alias("handling_breach_pct"),
    )


def wait_quartiles_by_slot(tickets: DataFrame, config: DeskConfig = DEFAULT) -> DataFrame:
    """Exact wait quartiles per team and arrival slot. Each group can hold a
    sizeable share of all tickets, so the quantiles are found on counts."""
    rows = tickets.where(F.col("team").isin(*config.teams)).select(
        "team",
        slot_of_hour(F.hour("request_time"), config).alias("time_slot"),
        wait_micros().alias("w"),
    ).where(F.col("w").isNotNull())
    s = duration_summary(
        rows,
        ["team", "time_slot"],
        {"wait": ("w", None)},
        {"wait": {"q1": 0.25, "median": 0.5, "q3": 0.75}},
        extra_aggs=[F.count("*").alias("n")],
    )
    return s.select(
        "team",
        "time_slot",
        "n",
        F.col("wait_q1").alias("q1"),
        F.col("wait_median").alias("median"),
        F.col("wait_q3").alias("q3"),
        F.col("wait_max").alias("max_wait"),
    )


def channel_sla_breakdown(tickets: DataFrame, config: DeskConfig = DEFAULT) -> DataFrame:
    """Service levels per contact channel as stored (NULL is a channel)."""
    rows = _wait_and_handling(tickets, F.col("channel"))
    s = duration_summary(
        rows,
        ["channel"],
        {"wait": ("w", None), "handling": ("h", None)},
        {"wait": {"med": 0.5}, "handling": {"med": 0.5}},
        extra_aggs=[
            F.count("*").alias("tickets"),
            F.count_if(F.col("w") > _limit_micros(config.wait_limit_minutes)).alias("wb"),
            F.count_if(F.col("h") > _limit_micros(config.handling_limit_minutes)).alias("hb"),
        ],
    )
    return s.select(
        "channel",
        "tickets",
        F.col("wait_med").alias("med_wait"),
        F.col("handling_med").alias("med_handling"),
        pct(F.col("wb"), F.col("tickets")).alias("wait_breach_pct"),
        pct(F.col("hb"), F.col("tickets")).alias("handling_breach_pct"),
    )


def slowest_waits_top_k(tickets: DataFrame, k: int = 100, config: DeskConfig = DEFAULT) -> DataFrame:
    """The ``k`` longest-waiting tickets of each team, ties broken by id,
    request time and moderator (NULL last).

    ``row_number() <= k`` lets Spark insert a per-task group limit before the
    shuffle, so each task forwards at most ``k`` rows per team.
    """
    rows = tickets.where(F.col("team").isin(*config.teams)).select(
        "team", "id_request", "moderator", "request_time", "start_time", wait_micros().alias("w")
    ).where(F.col("w").isNotNull())
    order = Window.partitionBy("team").orderBy(
        F.col("w").desc(),
        F.col("id_request").asc_nulls_last(),
        F.col("request_time").asc_nulls_last(),
        F.col("moderator").asc_nulls_last(),
    )
    return (
        rows.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(
            "team",
            F.col("rank").cast("int").alias("rank"),
            "id_request",
            "moderator",
            "request_time",
            "start_time",
            micros_to_minutes(F.col("w")).alias("wait_minutes"),
        )
    )


def moderator_daily_activity(tickets: DataFrame) -> DataFrame:
    """Per moderator and working day: tickets started, first and last pick-up,
    distinct start hours and the median handling time."""
    rows = tickets.where(F.col("moderator").isNotNull() & F.col("start_time").isNotNull()).select(
        "moderator",
        date_of("start_time").alias("date"),
        "start_time",
        handling_micros().alias("h"),
    )
    counts = rows.groupBy("moderator", "date").agg(
        F.count("*").alias("tickets"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
        F.count_distinct(F.hour("start_time")).alias("distinct_hours"),
    )
    med = exact_quantiles(rows, ["moderator", "date"], "h", {"med": 0.5}).select(
        "moderator", "date", micros_to_minutes(F.col("med")).alias("med_handling")
    )
    return counts.join(med, ["moderator", "date"], "left")


def weekly_sla_trend(tickets: DataFrame, config: DeskConfig = DEFAULT) -> DataFrame:
    """Per (ISO week of pick-up, team), every team and the NULL team included:
    pick-ups, distinct moderators who picked up, pick-ups per moderator, the
    breach shares of both limits and the change in each share since the
    team's previous week with pick-ups (NULL for its first).

    Set beside the staffing count, the trend shows whether service levels
    move with the number of people on the desk. The grouped aggregate combines
    map-side, so a team holding most tickets is spread over all tasks; the
    week-over-week step runs on the aggregated rows, a few per team and week.
    """
    rows = tickets.where(F.col("start_time").isNotNull()).select(
        F.to_date(F.date_trunc("week", "start_time")).alias("week_start"),
        "team",
        "moderator",
        wait_micros().alias("w"),
        handling_micros().alias("h"),
    )
    weekly = rows.groupBy("week_start", "team").agg(
        F.count("*").alias("started"),
        F.count_distinct("moderator").alias("moderators"),
        F.count_if(F.col("w") > _limit_micros(config.wait_limit_minutes)).alias("wait_breaches"),
        F.count_if(F.col("h") > _limit_micros(config.handling_limit_minutes)).alias("handling_breaches"),
    )
    prev = Window.partitionBy("team").orderBy("week_start")
    wait_pct = pct(F.col("wait_breaches"), F.col("started"))
    handling_pct = pct(F.col("handling_breaches"), F.col("started"))
    return (
        weekly.select(
            "week_start",
            "team",
            "started",
            "moderators",
            F.try_divide(F.col("started").cast("double"), F.col("moderators").cast("double")).alias(
                "tickets_per_moderator"
            ),
            wait_pct.alias("wait_breach_pct"),
            handling_pct.alias("handling_breach_pct"),
        )
        .withColumn("wait_breach_pct_change", F.col("wait_breach_pct") - F.lag("wait_breach_pct").over(prev))
        .withColumn(
            "handling_breach_pct_change", F.col("handling_breach_pct") - F.lag("handling_breach_pct").over(prev)
        )
    )


def moderator_peer_comparison(tickets: DataFrame, config: DeskConfig = DEFAULT) -> DataFrame:
    """Each moderator's late pick-ups and slow tickets beside what colleagues would
    have had on the same team, day and shift slot.

    ``late_expected`` and ``slow_expected`` add up, over the moderator's tickets that
    have peers, the share of the peers' tickets that were late or slow. Someone who
    works hard shifts has a high expected count, someone slower than the colleagues
    exceeds it. A missing time is no breach; all figures are 0 without any peers.
    """
    rows = _wait_and_handling(
        tickets.where(F.col("moderator").isNotNull() & F.col("start_time").isNotNull()),
        F.col("moderator"),
        F.col("team"),
        date_of("start_time").alias("date"),
        slot_of_hour(F.hour("start_time"), config).alias("time_slot"),
    )
    own = rows.groupBy("moderator", "team", "date", "time_slot").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("w") > _limit_micros(config.wait_limit_minutes)).alias("late"),
        F.count_if(F.col("h") > _limit_micros(config.handling_limit_minutes)).alias("slow"),
    )
    everyone = Window.partitionBy("team", "date", "time_slot")
    beside = own.select("*", *[(F.sum(c).over(everyone) - F.col(c)).alias(f"peer_{c}") for c in ("n", "late", "slow")])

    def total(value: Column, zero: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("peer_n") > 0, value)), zero)

    def breaches(name: str) -> list[Column]:
        expected = F.col("n") * F.col(f"peer_{name}") / F.col("peer_n")
        return [total(F.col(name), F.lit(0)).alias(name), total(expected, F.lit(0.0)).alias(f"{name}_expected")]

    return beside.groupBy("moderator").agg(total(F.col("n"), F.lit(0)).alias("compared"), *breaches("late"), *breaches("slow"))
