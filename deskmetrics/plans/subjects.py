"""What customers write about."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.functions import date_of, handling_micros, micros_to_minutes, pct
from deskmetrics.operators.quantiles import exact_median

# Letters of any script with their combining marks; an apostrophe may join two letters.
WORD = r"\p{L}[\p{L}\p{M}]*(?:'\p{L}[\p{L}\p{M}]*)*"


def contact_reasons(tickets: DataFrame) -> DataFrame:
    """Per week of request and subject word: the tickets that name it, their share
    of the week's tickets, that share a week earlier and their median handling time.

    A word that rises points to a new problem, one with long handling to a costly
    one. Words are compared in lower case and count once per ticket. The week before
    has share 0 if only the word was missing, and NULL if there were no tickets at
    all. Rows without a subject or request time are left out; copies count each.
    """
    day = date_of("request_time")
    rows = tickets.where(F.col("subject").isNotNull() & F.col("request_time").isNotNull()).select(
        F.date_sub(day, F.weekday(day)).alias("week"), F.lower("subject").alias("subject"), handling_micros().alias("handling")
    )
    named = rows.select(
        "week", F.explode(F.array_distinct(F.regexp_extract_all("subject", F.lit(WORD), F.lit(0)))).alias("word"), "handling"
    )
    weeks = rows.groupBy("week").agg(F.count("*").alias("all_tickets"))
    earlier = weeks.select(F.date_add("week", 7).alias("week"), F.lit(True).alias("has_earlier"))
    shares = (
        named.groupBy("week", "word")
        .agg(F.count("*").alias("tickets"))
        .join(weeks.join(earlier, "week", "left"), "week")
        .withColumn("share_pct", pct(F.col("tickets"), F.col("all_tickets")))
    )
    by_week = Window.partitionBy("word").orderBy("week")
    last_share = F.when(F.lag("week").over(by_week) == F.date_sub("week", 7), F.lag("share_pct").over(by_week))
    shares = shares.withColumn("previous_share_pct", F.when(F.col("has_earlier"), F.coalesce(last_share, F.lit(0.0))))
    return shares.join(exact_median(named, ["week", "word"], "handling"), ["week", "word"], "left").select(
        "week", "word", "tickets", "share_pct", "previous_share_pct", micros_to_minutes("median").alias("med_handling")
    )
