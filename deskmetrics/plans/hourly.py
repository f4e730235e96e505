"""Hourly load profile per team and the shift-slot demand forecast built on it.

The profile has eight series: (requests, pick-ups) x (retail, wholesale), each
overall and from the team's representative date. Rather than scanning the
tickets once per series and joining eight summaries, the tickets are unpivoted
once into (kind, team, timestamp) events, counted per (kind, team, date, hour)
with map-side combining, and folded into one row per hour by a single
conditional aggregate over that small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.config import DEFAULT, DeskConfig
from deskmetrics.functions import ceil_to_multiple, date_of, hour_of, slot_of_hour, slot_rank
from deskmetrics.plans import counts
from deskmetrics.plans.counts import DeskCounts, TicketSource

REQ, START = "req", "start"

# (output infix, event kind, team attribute of the config)
_SERIES = [
    ("req_retail", REQ, "retail"),
    ("start_retail", START, "retail"),
    ("req_wholesale", REQ, "wholesale"),
    ("start_wholesale", START, "wholesale"),
]
_REP_SERIES = [("ret", "retail"), ("ws", "wholesale")]

PROFILE_COLUMNS = [
    "hour_of_request",
    *[f"{s}_num_of_{n}" for n, _, _ in _SERIES for s in ("total", "avg", "max")],
    "avg_req_ret_rep",
    "max_req_ret_rep",
    "avg_start_ret_rep",
    "avg_req_ws_rep",
    "max_req_ws_rep",
    "avg_start_ws_rep",
]


def _daily_event_counts(tickets: TicketSource, config: DeskConfig, keep_null_retail_requests: bool) -> DataFrame:
    if isinstance(tickets, DeskCounts):
        per_kind = [
            found(tickets, "team", "date", "hour").select(F.lit(kind).alias("kind"), "team", "date", "hour", F.col("tickets").alias("n"))
            for kind, found in ((REQ, counts.arrivals), (START, counts.pickups))
        ]
        keep = F.col("date").isNotNull()
        if keep_null_retail_requests:
            keep = keep | _is(REQ, config.retail)
        return per_kind[0].union(per_kind[1]).where(F.col("team").isin(*config.teams) & keep)
    events = tickets.where(F.col("team").isin(*config.teams)).select(
        "team",
        F.explode(
            F.array(
                F.struct(F.lit(REQ).alias("kind"), F.col("request_time").alias("ts")),
                F.struct(F.lit(START).alias("kind"), F.col("start_time").alias("ts")),
            )
        ).alias("e"),
    )
    keep = F.col("e.ts").isNotNull()
    if keep_null_retail_requests:
        keep = keep | ((F.col("e.kind") == REQ) & (F.col("team") == config.retail))
    return (
        events.where(keep)
        .groupBy(
            F.col("e.kind").alias("kind"),
            "team",
            date_of("e.ts").alias("date"),
            hour_of("e.ts").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _rep_from(config: DeskConfig) -> Column:
    return F.when(F.col("team") == config.retail, F.lit(config.retail_representative_from)).otherwise(
        F.lit(config.wholesale_representative_from)
    )


def _is(kind: str, team: str) -> Column:
    return (F.col("kind") == kind) & (F.col("team") == team)


def hourly_profile(tickets: TicketSource, config: DeskConfig = DEFAULT) -> DataFrame:
    """Total, mean and peak daily count per hour for each series.

    Means and peaks cover only days with an event in that hour. Rows are the
    hours present in the retail request series (a NULL hour included when a
    retail row lacks ``request_time``); unmatched pick-up series and
    representative pick-up means read 0, unmatched wholesale request and
    representative request figures read NULL.
    """
    daily = _daily_event_counts(tickets, config, keep_null_retail_requests=True)
    rep = F.col("date") >= _rep_from(config)
    aggs = []
    for name, kind, team_attr in _SERIES:
        cond = _is(kind, getattr(config, team_attr))
        v = F.when(cond, F.col("n"))
        aggs += [F.sum(v).alias(f"total_num_of_{name}"), F.avg(v).alias(f"avg_num_of_{name}"), F.max(v).alias(f"max_num_of_{name}")]
    for short, team_attr in _REP_SERIES:
        team = getattr(config, team_attr)
        req = F.when(_is(REQ, team) & rep, F.col("n"))
        start = F.when(_is(START, team) & rep, F.col("n"))
        aggs += [F.avg(req).alias(f"avg_req_{short}_rep"), F.max(req).alias(f"max_req_{short}_rep"), F.avg(start).alias(f"avg_start_{short}_rep")]
    aggs.append(F.bool_or(_is(REQ, config.retail)).alias("_has_retail_requests"))
    hourly = daily.groupBy(F.col("hour").alias("hour_of_request")).agg(*aggs)

    zero_if_missing = {f"{s}_num_of_start_{t}" for s in ("total", "avg", "max") for t in ("retail", "wholesale")}
    zero_if_missing |= {"avg_start_ret_rep", "avg_start_ws_rep"}
    out = []
    for c in PROFILE_COLUMNS:
        col = F.col(c)
        if c in zero_if_missing:
            col = F.coalesce(col, F.lit(0.0) if c.startswith("avg") else F.lit(0).cast("bigint"))
        out.append(col.alias(c))
    return (
        hourly.where("_has_retail_requests")
        .select(*out)
        .orderBy(F.col("hour_of_request").asc_nulls_last())
    )


def hourly_profile_full(tickets: DataFrame, config: DeskConfig = DEFAULT) -> DataFrame:
    """The hourly profile for exactly the hours 0-23, with quiet days counted.

    Each series' means and peaks run over every date from its first to its
    last event date (for the representative series: within the period), a
    day without events in that hour counting 0. Rows with a NULL event time
    are left out; an empty series reads 0 throughout.
    """
    daily = _daily_event_counts(tickets, config, keep_null_retail_requests=False)
    rep = F.col("date") >= _rep_from(config)
    per_hour = daily.groupBy("kind", "team", "hour").agg(
        F.sum("n").alias("total"),
        F.max("n").alias("peak"),
        F.sum(F.when(rep, F.col("n"))).alias("rep_total"),
        F.max(F.when(rep, F.col("n"))).alias("rep_peak"),
    )
    spans = daily.groupBy("kind", "team").agg(
        (F.datediff(F.max("date"), F.min("date")) + 1).alias("days"),
        (F.datediff(F.max(F.when(rep, F.col("date"))), F.min(F.when(rep, F.col("date")))) + 1).alias("rep_days"),
    )
    stats = per_hour.join(spans, ["kind", "team"]).select(
        "kind",
        "team",
        "hour",
        "total",
        "peak",
        (F.col("total") / F.col("days")).alias("avg"),
        F.coalesce("rep_peak", F.lit(0)).alias("rep_peak"),
        F.coalesce(F.col("rep_total") / F.col("rep_days"), F.lit(0.0)).alias("rep_avg"),
    )
    aggs = []
    for name, kind, team_attr in _SERIES:
        cond = _is(kind, getattr(config, team_attr))
        aggs += [
            F.max(F.when(cond, F.col("total"))).alias(f"total_num_of_{name}"),
            F.max(F.when(cond, F.col("avg"))).alias(f"avg_num_of_{name}"),
            F.max(F.when(cond, F.col("peak"))).alias(f"max_num_of_{name}"),
        ]
    for short, team_attr in _REP_SERIES:
        team = getattr(config, team_attr)
        aggs += [
            F.max(F.when(_is(REQ, team), F.col("rep_avg"))).alias(f"avg_req_{short}_rep"),
            F.max(F.when(_is(REQ, team), F.col("rep_peak"))).alias(f"max_req_{short}_rep"),
            F.max(F.when(_is(START, team), F.col("rep_avg"))).alias(f"avg_start_{short}_rep"),
        ]
    wide = stats.groupBy(F.col("hour").alias("hour_of_request")).agg(*aggs)
    hours = tickets.sparkSession.range(0, 24).select(F.col("id").alias("hour_of_request"))
    out = [F.col("hour_of_request")]
    for c in PROFILE_COLUMNS[1:]:
        zero = F.lit(0.0) if c.startswith("avg") else F.lit(0).cast("bigint")
        out.append(F.coalesce(F.col(c), zero).alias(c))
    return hours.join(wide, "hour_of_request", "left").select(*out).orderBy("hour_of_request")


def shift_load_forecast(profile: DataFrame, config: DeskConfig = DEFAULT) -> DataFrame:
    """Expected requests per forecast slot and team from an hourly profile.

    Sums the representative hourly means and peaks of each slot; the forecast
    is the midpoint of the two sums rounded up to ``config.forecast_step``.
    Peaks may come from different days, which makes this a cautious figure.
    """
    by_slot = (
        profile.groupBy(slot_of_hour(F.col("hour_of_request"), config).alias("time_slot"))
        .agg(
            F.sum("avg_req_ret_rep").alias("total_avg_ret_per_shift"),
            F.sum("max_req_ret_rep").alias("total_max_ret_per_shift"),
            F.sum("avg_req_ws_rep").alias("total_avg_ws_per_shift"),
            F.sum("max_req_ws_rep").alias("total_max_ws_per_shift"),
        )
    )
    step = config.forecast_step
    return by_slot.select(
        "time_slot",
        "total_avg_ret_per_shift",
        F.col("total_max_ret_per_shift").cast("bigint").alias("total_max_ret_per_shift"),
        "total_avg_ws_per_shift",
        F.col("total_max_ws_per_shift").cast("bigint").alias("total_max_ws_per_shift"),
        ceil_to_multiple((F.col("total_avg_ret_per_shift") + F.col("total_max_ret_per_shift")) / 2, step).alias("expected_req_ret"),
        ceil_to_multiple((F.col("total_avg_ws_per_shift") + F.col("total_max_ws_per_shift")) / 2, step).alias("expected_req_ws"),
    ).orderBy(slot_rank(F.col("time_slot"), config).asc_nulls_last())
