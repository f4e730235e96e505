"""One-pass approximate statistics for very large groups.

All of these merge small sketches map-side (Greenwald-Khanna quantile
summaries, HyperLogLog++ registers, frequent-item counters), so a group
holding a third of all tickets costs one sketch per task, not a shuffle of its
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.config import DEFAULT, DeskConfig
from deskmetrics.functions import date_of, handling_micros, micros_to_minutes, wait_micros
from deskmetrics.operators.joins import join_null_safe

# Relative rank error of percentile_approx is 1 / accuracy; 10_000 keeps it
# at 0.01%, well inside a 1% rank-error budget.
QUANTILE_ACCURACY = 10_000


def _approx_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float], accuracy: int) -> DataFrame:
    q = F.percentile_approx(value, list(probs.values()), accuracy)
    out = df.groupBy(*keys).agg(F.count("*").alias("n"), q.alias("_q"))
    return out.select(
        *keys, "n", *[micros_to_minutes(F.col("_q")[i]).alias(name) for i, name in enumerate(probs)]
    )


def approx_wait_quartiles(tickets: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate wait quartiles per moderator; each is an observed wait."""
    rows = tickets.where(F.col("moderator").isNotNull()).select("moderator", wait_micros().alias("w"))
    return _approx_quantiles(
        rows.where(F.col("w").isNotNull()), ["moderator"], "w", {"q1": 0.25, "median": 0.5, "q3": 0.75}, accuracy
    )


def approx_handling_percentiles(
    tickets: DataFrame, config: DeskConfig = DEFAULT, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median, 90th and 95th percentile handling time per
    (pick-up date, team)."""
    rows = tickets.where(F.col("team").isin(*config.teams)).select(
        date_of("start_time").alias("date"), "team", handling_micros().alias("h")
    )
    return _approx_quantiles(
        rows.where(F.col("h").isNotNull()), ["date", "team"], "h", {"p50": 0.5, "p90": 0.9, "p95": 0.95}, accuracy
    )


def approx_distinct_requests(tickets: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Approximate distinct request ids per (request date, team as stored).

    HyperLogLog++ gives about ``rsd`` relative error. Groups whose estimate is
    below ``exact_below`` are recounted exactly from their own rows (a semi
    join on those few keys), so small groups are always exact.
    """
    keys = ["date", "team"]
    rows = tickets.select(date_of("request_time").alias("date"), "team", "id_request")
    est = rows.groupBy(*keys).agg(
        F.count("*").alias("rows"), F.approx_count_distinct("id_request", rsd).alias("estimate")
    )
    small = est.where(F.col("estimate") < exact_below).select(*keys)
    exact = (
        join_null_safe(rows, small, keys, "left_semi")
        .groupBy(*keys)
        .agg(F.count_distinct("id_request").alias("exact"))
    )
    return join_null_safe(est, exact, keys, "left").select(
        *keys, "rows", F.coalesce("exact", "estimate").cast("bigint").alias("distinct_ids_estimate")
    )


def approx_hot_moderators(tickets: DataFrame, min_share: float = 0.05, slack: float = 0.01) -> DataFrame:
    """Moderator values (NULL included) that carry at least ``min_share`` of
    all tickets.

    A frequent-items pass with support ``min_share - slack`` returns a short
    candidate list (at most 1 / support values, every heavy hitter among
    them); one aggregate then counts the candidates exactly, and values below
    ``min_share - slack / 2`` are dropped.
    """
    support = min_share - slack
    candidates = tickets.select("moderator").stat.freqItems(["moderator"], support).first()[0]
    counts = [F.count("*").alias("total")]
    for i, m in enumerate(candidates):
        cond = F.col("moderator").isNull() if m is None else F.col("moderator") == F.lit(int(m))
        counts.append(F.count_if(cond).alias(f"c{i}"))
    agg = tickets.agg(*counts)
    entries = [
        F.struct(F.lit(None if m is None else int(m)).cast("bigint").alias("moderator"), F.col(f"c{i}").alias("n"))
        for i, m in enumerate(candidates)
    ]
    if not entries:
        return tickets.sparkSession.createDataFrame([], "moderator bigint, share_estimate double")
    return (
        agg.select("total", F.explode(F.array(*entries)).alias("e"))
        .select(F.col("e.moderator").alias("moderator"), (F.col("e.n") / F.col("total")).alias("share_estimate"))
        .where(F.col("share_estimate") >= min_share - slack / 2)
    )
