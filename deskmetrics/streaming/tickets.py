"""Structured Streaming jobs over ticket records as the export delivers them.

Every job reads a folder (or file) of ticket Parquet files as a stream, keeps
its progress in ``<out>/_checkpoint`` and writes through the idempotent sinks
of ``deskmetrics.streaming.sinks``, so it can be stopped and restarted at any
point: a restart resumes after the last committed batch and a replayed batch
replaces its own partial output. Each ``run_*`` function processes what is
available and returns the job's current result table.

Running aggregates keep state only per key of the result (day and team, hour
and team, moderator and hour, moderator and half-hour), never per ticket, so
state grows with the calendar and the roster, not with the ticket volume.
The two deduplicating jobs necessarily remember every distinct record or
alert they passed; on a cluster, run them with the RocksDB state store.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from deskmetrics.config import DEFAULT, DeskConfig
from deskmetrics.functions import (
    date_of,
    handling_micros,
    micros_between,
    micros_to_minutes,
    record_digest,
    wait_micros,
)
from deskmetrics.plans.bundle import current_manifest, write_report_bundle
from deskmetrics.plans.counts import DeskCounts, added_up, count_tickets
from deskmetrics.sources.tables import TICKET_SCHEMA, ticket_stream
from deskmetrics.storage import OwnFolders
from deskmetrics.streaming.sinks import latest_per_key, read_batches, run_available, write_batch

TICKET_COLUMNS = [f.name for f in TICKET_SCHEMA.fields]
HOUR_MICROS = 3_600_000_000


def _paths(out_root: str) -> dict[str, str]:
    return {
        name: os.path.join(out_root, name)
        for name in ("_checkpoint", "_checkpoint_late", "tickets", "quarantine", "changes", "late", "closed", "alerts", "counts", "reports")
    }


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


# Late-record quarantine ----------------------------------------------------------

LATE_SCHEMA = StructType([*TICKET_SCHEMA.fields, StructField("lateness_minutes", DoubleType())])


def run_late_ticket_quarantine(
    spark: SparkSession, source: str, out_root: str, late_after_hours: int = 48, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Divert records that reached the export more than ``late_after_hours``
    after their request (or have no request time) to ``<out>/quarantine``;
    on-time records are appended to ``<out>/tickets``. Returns the quarantine."""
    p = _paths(out_root)
    limit = F.lit(late_after_hours * HOUR_MICROS)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        lateness = micros_between("request_time", "loaded_at")
        late = F.col("request_time").isNull() | (lateness > limit)
        write_batch(batch.where(~late), p["tickets"], batch_id)
        write_batch(
            batch.where(late).withColumn("lateness_minutes", micros_to_minutes(lateness)), p["quarantine"], batch_id
        )

    run_available(ticket_stream(spark, source, max_files_per_trigger), on_batch, p["_checkpoint"])
    return read_batches(spark, p["quarantine"], LATE_SCHEMA).drop("batch_id")


# Deduplication ------------------------------------------------------------------


def run_ticket_dedup(spark: SparkSession, source: str, out_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Pass every distinct record once (all columns equal, NULLs equal, is a
    copy) to ``<out>/tickets``; double-exported copies are dropped whatever
    batch they arrive in. The state keeps a 32-byte digest per record."""
    p = _paths(out_root)
    records = ticket_stream(spark, source, max_files_per_trigger).withColumn("record", record_digest(*TICKET_COLUMNS))
    run_available(records.dropDuplicates(["record"]).drop("record"), lambda b, i: write_batch(b, p["tickets"], i), p["_checkpoint"])
    return read_batches(spark, p["tickets"], TICKET_SCHEMA).drop("batch_id")


# Running counts --------------------------------------------------------------------

DAILY_VOLUME_CHANGES = _struct(("date", DateType()), ("team", StringType()), ("num_of_req", LongType()), ("solved_count", LongType()))


def run_daily_volume(
    spark: SparkSession, source: str, out_root: str, config: DeskConfig = DEFAULT, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Requests per (request date, team) and pick-ups of that team on that
    date, kept current as records stream in; late records update their own
    date. Each record becomes a request event and, when it counts as solved,
    a pick-up event, so one grouped state per (date, team) holds both."""
    p = _paths(out_root)
    tickets = ticket_stream(spark, source, max_files_per_trigger)
    solved = F.col("moderator").isNotNull() & F.col("team").isin(*config.teams) & F.col("start_time").isNotNull()
    events = tickets.select(
        "team",
        F.explode(
            F.array(
                F.struct(date_of("request_time").alias("date"), F.lit(1).alias("req"), F.lit(0).alias("solved"), F.lit(True).alias("keep")),
                F.struct(date_of("start_time").alias("date"), F.lit(0).alias("req"), F.lit(1).alias("solved"), solved.alias("keep")),
            )
        ).alias("e"),
    ).where("e.keep")
    counts = events.groupBy(F.col("e.date").alias("date"), "team").agg(
        F.sum("e.req").cast("bigint").alias("num_of_req"), F.sum("e.solved").cast("bigint").alias("solved_count")
    )
    run_available(counts, lambda b, i: write_batch(b, p["changes"], i), p["_checkpoint"], output_mode="update")
    current = latest_per_key(read_batches(spark, p["changes"], DAILY_VOLUME_CHANGES), ["date", "team"])
    return current.where(F.col("num_of_req") > 0).select(
        "date", F.col("team").alias("department"), "num_of_req", "solved_count"
    )


SLA_CHANGES = _struct(
    ("date", DateType()), ("team", StringType()), ("started", LongType()), ("wait_breaches", LongType()), ("handling_breaches", LongType())
)


def run_sla_breach_counts(
    spark: SparkSession, source: str, out_root: str, config: DeskConfig = DEFAULT, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running pick-ups and limit breaches per (pick-up date, team)."""
    p = _paths(out_root)
    tickets = ticket_stream(spark, source, max_files_per_trigger).where(
        F.col("start_time").isNotNull() & F.col("team").isin(*config.teams)
    )
    counts = tickets.groupBy(date_of("start_time").alias("date"), "team").agg(
        F.count("*").alias("started"),
        F.count_if(wait_micros() > F.lit(config.wait_limit_minutes * 60_000_000)).alias("wait_breaches"),
        F.count_if(handling_micros() > F.lit(config.handling_limit_minutes * 60_000_000)).alias("handling_breaches"),
    )
    run_available(counts, lambda b, i: write_batch(b, p["changes"], i), p["_checkpoint"], output_mode="update")
    return latest_per_key(read_batches(spark, p["changes"], SLA_CHANGES), ["date", "team"])


LOAD_CHANGES = _struct(("moderator", LongType()), ("window_start", TimestampNTZType()), ("started", LongType()))


def run_moderator_hourly_load(
    spark: SparkSession, source: str, out_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Tickets each moderator picks up per clock hour, for a live desk board."""
    p = _paths(out_root)
    tickets = ticket_stream(spark, source, max_files_per_trigger).where(
        F.col("moderator").isNotNull() & F.col("start_time").isNotNull()
    )
    counts = tickets.groupBy("moderator", F.window("start_time", "1 hour").start.alias("window_start")).agg(
        F.count("*").alias("started")
    )
    run_available(counts, lambda b, i: write_batch(b, p["changes"], i), p["_checkpoint"], output_mode="update")
    return latest_per_key(read_batches(spark, p["changes"], LOAD_CHANGES), ["moderator", "window_start"])


ARRIVALS = (("team", StringType()), ("window_start", TimestampNTZType()), ("arrivals", LongType()))
ARRIVAL_SCHEMA = _struct(*ARRIVALS)
ARRIVAL_CHANGES = _struct(*ARRIVALS, ("last_loaded", TimestampNTZType()))
HOUR_KEYS = ["team", "window_start"]


def _arrival_rows(tickets: DataFrame, close_after_hours: int, config: DeskConfig) -> DataFrame:
    """All records with their hour, whether they count (``_counts``) and whether
    they would but came after the hour had closed (``_late``)."""
    rows = tickets.withColumn("window_start", F.window("request_time", "1 hour").start)
    closes_at = F.timestamp_add("HOUR", F.lit(close_after_hours + 1), F.col("window_start"))
    wanted = F.coalesce(F.col("request_time").isNotNull() & F.col("team").isin(*config.teams), F.lit(False))
    late = F.coalesce(F.col("loaded_at") > closes_at, F.lit(False))
    return rows.withColumns({"_counts": wanted & ~late, "_late": wanted & late})


def run_hourly_arrivals(
    spark: SparkSession,
    source: str,
    out_root: str,
    close_after_hours: int = 72,
    config: DeskConfig = DEFAULT,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Arrivals per clock hour and team. An hour closes ``close_after_hours``
    after it ends, judged by the latest ``loaded_at`` of any record read; a record
    loaded after its hour closed is not counted and is written to ``<out>/late``
    instead. Lateness is decided from the record's own timestamps, so counts do not
    depend on how records are batched.

    Once an hour has closed, its count is written to ``<out>/closed``. A record that
    was loaded in time may still be read later; the new count then follows there.
    ``read_closed_hours`` gives the newest count of each closed hour.
    """
    p = _paths(out_root)
    rows = _arrival_rows(ticket_stream(spark, source, max_files_per_trigger), close_after_hours, config)
    late = rows.where("_late").drop("_late", "_counts", "window_start")
    run_available(late, lambda b, i: write_batch(b, p["late"], i), p["_checkpoint_late"])
    # Records that don't count share one group without a team: they move the clock.
    counts = rows.groupBy(*[F.when(F.col("_counts"), F.col(k)).alias(k) for k in HOUR_KEYS]).agg(
        F.count_if("_counts").alias("arrivals"), F.max("loaded_at").alias("last_loaded")
    )
    run_available(counts, lambda b, i: write_batch(b, p["changes"], i), p["_checkpoint"], output_mode="update")
    hours = latest_per_key(read_batches(spark, p["changes"], ARRIVAL_CHANGES), HOUR_KEYS)
    written = read_batches(spark, p["closed"], ARRIVAL_SCHEMA)
    known = latest_per_key(written, HOUR_KEYS)
    news = closed_hours(hours, close_after_hours).join(known, [*HOUR_KEYS, "arrivals"], "left_anti")
    write_batch(news, p["closed"], (written.agg(F.max("batch_id")).first()[0] or 0) + 1)
    return hours.where(F.col("team").isNotNull()).drop("last_loaded")


def closed_hours(hours: DataFrame, close_after_hours: int = 72) -> DataFrame:
    """The arrival counts of hours that have closed, judged by the latest
    ``last_loaded`` so far."""
    now = hours.select(F.max("last_loaded")).scalar()
    closes_at = F.timestamp_add("HOUR", F.lit(close_after_hours + 1), F.col("window_start"))
    return hours.where(F.col("team").isNotNull() & (closes_at < now)).select(*HOUR_KEYS, "arrivals")


def read_closed_hours(spark: SparkSession, out_root: str) -> DataFrame:
    """The newest count of every closed hour that ``run_hourly_arrivals`` wrote."""
    return latest_per_key(read_batches(spark, _paths(out_root)["closed"], ARRIVAL_SCHEMA), HOUR_KEYS)


# Alerts ---------------------------------------------------------------------------

ALERT_SCHEMA = _struct(
    ("id_request", LongType()),
    ("moderator", LongType()),
    ("team", StringType()),
    ("request_time", TimestampNTZType()),
    ("start_time", TimestampNTZType()),
    ("wait_minutes", DoubleType()),
)


def run_wait_breach_alerts(
    spark: SparkSession, source: str, out_root: str, config: DeskConfig = DEFAULT, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One alert per ticket picked up after the wait limit, appended to
    ``<out>/alerts``; copies of a record, in any batch, alert once."""
    p = _paths(out_root)
    tickets = ticket_stream(spark, source, max_files_per_trigger)
    alerts = (
        tickets.where(wait_micros() > F.lit(config.wait_limit_minutes * 60_000_000))
        .select("id_request", "moderator", "team", "request_time", "start_time", micros_to_minutes(wait_micros()).alias("wait_minutes"))
        .dropDuplicates()
    )
    run_available(alerts, lambda b, i: write_batch(b, p["alerts"], i), p["_checkpoint"])
    return read_batches(spark, p["alerts"], ALERT_SCHEMA).drop("batch_id")


# Work sessions -----------------------------------------------------------------------

BUCKET_CHANGES = _struct(
    ("moderator", LongType()),
    ("bucket", LongType()),
    ("first_start", TimestampNTZType()),
    ("last_start", TimestampNTZType()),
    ("tickets", LongType()),
)


def session_buckets(tickets: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Pick-ups folded per (moderator, gap-wide time bucket): first and last
    start and count. Inside one bucket consecutive pick-ups are less than a
    gap apart, so a bucket never splits a session."""
    gap = gap_minutes * 60_000_000
    origin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    bucket = F.floor(micros_between(origin, F.col("start_time")) / F.lit(float(gap))).cast("bigint")
    return (
        tickets.where(F.col("moderator").isNotNull() & F.col("start_time").isNotNull())
        .groupBy("moderator", bucket.alias("bucket"))
        .agg(F.min("start_time").alias("first_start"), F.max("start_time").alias("last_start"), F.count("*").alias("tickets"))
    )


def sessions_from_buckets(buckets: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Work sessions from per-bucket pick-ups: a new session starts after a
    gap of ``gap_minutes`` or more. The window per moderator sorts at most
    one row per bucket (48 a day), however many tickets the moderator has."""
    order = Window.partitionBy("moderator").orderBy("bucket")
    gap = F.lit(gap_minutes * 60_000_000)
    starts_new = F.coalesce(micros_between(F.lag("last_start").over(order), F.col("first_start")) >= gap, F.lit(True))
    numbered = buckets.withColumn("_new", starts_new.cast("int")).withColumn(
        "_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("moderator", "_session").agg(
        F.min("first_start").alias("session_start"),
        F.max("last_start").alias("session_last"),
        F.sum("tickets").cast("bigint").alias("tickets"),
    ).select(
        "moderator",
        "session_start",
        "session_last",
        "tickets",
        micros_to_minutes(micros_between("session_start", "session_last")).alias("span_minutes"),
    )


def run_moderator_sessions(
    spark: SparkSession, source: str, out_root: str, gap_minutes: int = 30, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Work sessions of each moderator from the ticket stream. The stream keeps
    per-bucket state; sessions are derived from the current buckets, so the
    result depends only on the records received, not on their batching."""
    p = _paths(out_root)
    buckets = session_buckets(ticket_stream(spark, source, max_files_per_trigger), gap_minutes)
    run_available(buckets, lambda b, i: write_batch(b, p["changes"], i), p["_checkpoint"], output_mode="update")
    current = latest_per_key(read_batches(spark, p["changes"], BUCKET_CHANGES), ["moderator", "bucket"])
    return sessions_from_buckets(current, gap_minutes)


# Incremental report refresh ------------------------------------------------------------


def run_report_refresh(
    spark: SparkSession,
    source: str,
    excluded: DataFrame,
    out_root: str,
    config: DeskConfig = DEFAULT,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the eight desk reports in ``<out>/reports`` equal to the report
    bundle over every record received so far.

    A batch is counted by itself and added to the counts of all earlier ones,
    which are kept in ``<out>/counts``; earlier tickets are never read again. Counts
    and reports of the newest two batches stay, so that a replayed batch finds the
    counts it builds on. Returns the manifest of the last refresh.
    """
    p = _paths(out_root)
    own_runs, own_counts = OwnFolders(spark, keep=2), OwnFolders(spark, keep=2 * len(DeskCounts.KEYS))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh, totals = count_tickets(batch, config), {}
        for name, table in fresh.tables().items():
            folder = os.path.join(p["counts"], name)
            earlier = read_batches(spark, folder, table.schema).where(F.col("batch_id") == batch_id - 1)
            totals[name] = earlier.drop("batch_id").union(table)
        for name, table in added_up(DeskCounts(**totals)).tables().items():
            folder = os.path.join(p["counts"], name)
            write_batch(table, folder, batch_id)
            own_counts.add(os.path.join(folder, f"batch_id={batch_id}"))
            totals[name] = spark.read.schema(table.schema).parquet(os.path.join(folder, f"batch_id={batch_id}"))
        write_report_bundle(DeskCounts(**totals), excluded, p["reports"], config, own_runs=own_runs)

    run_available(ticket_stream(spark, source, max_files_per_trigger), on_batch, p["_checkpoint"])
    return current_manifest(spark, p["reports"])
