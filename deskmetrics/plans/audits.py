"""Data-quality checks on the ticket export and the merge of repeated requests.

Exact copies are counted by grouping on every column: partial aggregation
folds a set of copies into one row inside each task, so even a set holding a
third of all rows never reaches one task whole. Everything after that works on
distinct rows with a ``copies`` weight. Reports on repeated requests compare the
columns they don't use by a digest, so that long subjects are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.config import DEFAULT, DeskConfig
from deskmetrics.functions import record_digest
from deskmetrics.sources.tables import TICKET_COLUMNS, TICKET_SCHEMA

EXPORT_COLUMNS = [f.name for f in TICKET_SCHEMA.fields]

# Issue names in report order.
ISSUES = [
    "exact_copy",
    "repeated_id",
    "null_moderator",
    "null_request_time",
    "null_start_time",
    "null_finish_time",
    "unknown_team",
    "negative_wait",
    "negative_handling",
    "finish_without_start",
    "start_without_moderator",
]


def distinct_rows(tickets: DataFrame) -> DataFrame:
    """Each distinct record once, with ``copies`` = how many times it occurs."""
    return tickets.groupBy(*EXPORT_COLUMNS).agg(F.count("*").alias("copies"))


def distinct_records(tickets: DataFrame) -> DataFrame:
    """As ``distinct_rows``, without the columns that only pass through."""
    others = [c for c in EXPORT_COLUMNS if c not in TICKET_COLUMNS]
    records = tickets.select(*TICKET_COLUMNS, record_digest(*others).alias("others"))
    return records.groupBy(*records.columns).agg(F.count("*").alias("copies")).drop("others")


def _row_issues(config: DeskConfig) -> dict[str, Column]:
    c = F.col
    return {
        "null_moderator": c("moderator").isNull(),
        "null_request_time": c("request_time").isNull(),
        "null_start_time": c("start_time").isNull(),
        "null_finish_time": c("finish_time").isNull(),
        "unknown_team": c("team").isNull() | ~c("team").isin(*config.teams),
        "negative_wait": c("start_time") < c("request_time"),
        "negative_handling": c("finish_time") < c("start_time"),
        "finish_without_start": c("finish_time").isNotNull() & c("start_time").isNull(),
        "start_without_moderator": c("start_time").isNotNull() & c("moderator").isNull(),
    }


def ticket_quality_audit(tickets: DataFrame, config: DeskConfig = DEFAULT) -> DataFrame:
    """One row per issue (all eleven always present): rows showing it and
    their share of all rows. A row can show several issues; for exact copies
    all but one of each set are counted."""
    rows = distinct_records(tickets)
    flags = _row_issues(config)
    row_counts = rows.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("total"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("exact_copy"),
        *[F.coalesce(F.sum(F.when(cond, F.col("copies"))), F.lit(0)).alias(name) for name, cond in flags.items()],
    )
    id_counts = (
        rows.where(F.col("id_request").isNotNull())
        .groupBy("id_request")
        .agg(F.sum("copies").alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") >= 2, F.col("n"))), F.lit(0)).alias("repeated_id"))
    )
    stacked_rows = row_counts.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(n).alias("issue"), F.col(n).cast("bigint").alias("rows")) for n in ["total", "exact_copy", *flags]]
            )
        ).alias("e")
    )
    stacked_ids = id_counts.select(F.struct(F.lit("repeated_id").alias("issue"), F.col("repeated_id").cast("bigint").alias("rows")).alias("e"))
    # Eleven issue rows plus the total: a bounded table, fine in one window.
    all_rows = stacked_rows.unionByName(stacked_ids).select("e.issue", "e.rows")
    total = F.max(F.when(F.col("issue") == "total", F.col("rows"))).over(Window.partitionBy())
    order = F.array_position(F.array(*[F.lit(i) for i in ISSUES]), F.col("issue"))
    return (
        all_rows.withColumn("_total", total)
        .where(F.col("issue") != "total")
        .select(
            "issue",
            "rows",
            F.when(F.col("_total") > 0, F.col("rows") / F.col("_total")).alias("share"),
        )
        .orderBy(order)
    )


def flagged_tickets(tickets: DataFrame, config: DeskConfig = DEFAULT) -> DataFrame:
    """Every row showing any issue, with how many copies of it there are and the
    names of its issues: the quarantine table of the audit."""
    rows = distinct_rows(tickets)
    per_id = rows.where(F.col("id_request").isNotNull()).groupBy("id_request").agg(F.sum("copies").alias("id_rows"))
    joined = rows.join(per_id, "id_request", "left")
    named = [F.when(F.col("copies") > 1, F.lit("exact_copy")), F.when(F.col("id_rows") >= 2, F.lit("repeated_id"))]
    named += [F.when(cond, F.lit(name)) for name, cond in _row_issues(config).items()]
    flagged = joined.select(
        *EXPORT_COLUMNS, "copies", F.filter(F.array(*named), lambda x: x.isNotNull()).alias("issues")
    ).where(F.size("issues") > 0)
    each = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return flagged.withColumn("_copy", each).drop("_copy")


def merge_repeated_requests(tickets: DataFrame) -> DataFrame:
    """One record per non-NULL request id: how many distinct records it has,
    its first arrival and pick-up, its last completion, and the moderators
    and teams involved (sorted; empty lists if none)."""
    rows = distinct_records(tickets).where(F.col("id_request").isNotNull())
    return rows.groupBy("id_request").agg(
        F.count("*").alias("records"),
        F.min("request_time").alias("first_request_time"),
        F.min("start_time").alias("first_start_time"),
        F.max("finish_time").alias("last_finish_time"),
        F.array_sort(F.collect_set("moderator")).alias("moderators"),
        F.array_sort(F.collect_set("team")).alias("teams"),
    )


def reopened_requests(tickets: DataFrame) -> DataFrame:
    """Request ids with two or more distinct records, and the time they span."""
    rows = distinct_records(tickets).where(F.col("id_request").isNotNull())
    return (
        rows.groupBy("id_request")
        .agg(
            F.count("*").alias("distinct_records"),
            F.min("request_time").alias("first_request_time"),
            F.max("request_time").alias("last_request_time"),
            F.count_distinct("moderator").alias("moderators"),
        )
        .where(F.col("distinct_records") >= 2)
    )


def multi_team_moderators(tickets: DataFrame) -> DataFrame:
    """Moderators whose rows carry two or more team spellings, which
    multiplies their scorecard rows."""
    return (
        tickets.where(F.col("moderator").isNotNull() & F.col("team").isNotNull())
        .groupBy("moderator")
        .agg(F.array_sort(F.collect_set("team")).alias("teams"), F.count("*").alias("rows"))
        .where(F.size("teams") >= 2)
    )


def reopen_rate_by_team(tickets: DataFrame) -> DataFrame:
    """Per (ISO week of arrival, team), NULL week and team kept as groups:
    the distinct request ids seen there, how many of them come back anywhere
    with a different record (two or more distinct records in all), and that
    share in percent.

    An id seen in several weeks or teams counts in each. Records are first
    made distinct, then the per-id record count and the (week, team, id)
    pairs are both grouped with map-side combining and joined on the id, so
    an id repeated many times is reduced before it is shuffled.
    """
    rows = distinct_records(tickets).where(F.col("id_request").isNotNull())
    per_id = rows.groupBy("id_request").agg((F.count("*") >= 2).alias("reopened"))
    seen = rows.select(
        F.to_date(F.date_trunc("week", "request_time")).alias("week_start"), "team", "id_request"
    ).distinct()
    return (
        seen.join(per_id, "id_request")
        .groupBy("week_start", "team")
        .agg(F.count("*").alias("requests"), F.count_if("reopened").alias("reopened_requests"))
        .withColumn("reopen_pct", F.col("reopened_requests").cast("double") * 100.0 / F.col("requests").cast("double"))
    )


# Spellings of the team names, apart from letter case and outer white space.
TEAM_SPELLINGS = {"retail": "retail", "wholesale": "wholesale", "гурт": "wholesale"}


def _repaired_team() -> Column:
    plain = F.lower(F.regexp_replace("team", r"(?U)^\s+|\s+$", ""))
    repaired = F.lit(None)
    for spelling, team in TEAM_SPELLINGS.items():
        repaired = F.when(plain == spelling, F.lit(team)).otherwise(repaired)
    return F.coalesce(repaired, "team")


def checked_tickets(tickets: DataFrame) -> DataFrame:
    """Each distinct ticket once, with the spelling of its team repaired, and
    ``reason``: which of its steps come before an earlier one, NULL if none do.

    Missing times are no fault, nor are equal ones. Teams of other names stay as
    stored, NULL included. Checking the result again changes nothing.
    """
    rows = distinct_rows(tickets.withColumn("team", _repaired_team())).drop("copies")
    faults = [
        F.when(F.col(f"{later}_time") < F.col(f"{earlier}_time"), F.lit(f"{later} before {earlier}"))
        for earlier, later in (("request", "start"), ("start", "finish"), ("request", "finish"))
    ]
    return rows.withColumn("reason", F.nullif(F.concat_ws(", ", *faults), F.lit("")))
