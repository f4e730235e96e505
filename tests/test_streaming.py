"""Streaming jobs: records delivered in several files and two runs (a stop and
a restart from the saved progress) end with the same result as the whole
table, as stated by each job's reference SQL."""

from __future__ import annotations

import os
import random
import tempfile
from datetime import timedelta

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from deskmetrics import jobs
from deskmetrics.plans import bundle, reference_sql
from deskmetrics.sources.tables import read_excluded_moderators, read_sheet_cells, read_tickets
from deskmetrics.sources.workbook import workbook_rows
from deskmetrics.streaming import tickets as streams
from deskmetrics.streaming import workbooks
from tests.helpers import assert_same_rows, duck_connection, duck_result, spark_result

PARTS = 6


def deliver(table, landing, parts, seed=3):
    """Write the rows of ``table`` in shuffled order as ``parts`` files."""
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    shuffled = table.take(order)
    step = -(-table.num_rows // PARTS)
    for k in parts:
        pq.write_table(shuffled.slice(k * step, step), os.path.join(landing, f"part-{k:02d}.parquet"))


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def run_twice(spark, odd, runner):
    """Deliver half the files, run, deliver the rest and run again from the
    same output folder; returns the final result."""
    root = tempfile.mkdtemp(prefix="deskmetrics-stream-")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    os.makedirs(landing)
    table = pq.read_table(os.path.join(odd, "tickets.parquet"))
    deliver(table, landing, range(PARTS // 2))
    runner(spark, landing, out)
    deliver(table, landing, range(PARTS // 2, PARTS))
    return runner(spark, landing, out)


CASES = {
    "late_ticket_quarantine": lambda s, src, out: streams.run_late_ticket_quarantine(s, src, out, max_files_per_trigger=1),
    "streaming_ticket_dedup": lambda s, src, out: streams.run_ticket_dedup(s, src, out, max_files_per_trigger=1),
    "streaming_daily_volume": lambda s, src, out: streams.run_daily_volume(s, src, out, max_files_per_trigger=1),
    "streaming_sla_breach_counts": lambda s, src, out: streams.run_sla_breach_counts(s, src, out, max_files_per_trigger=1),
    "streaming_moderator_hourly_load": lambda s, src, out: streams.run_moderator_hourly_load(s, src, out, max_files_per_trigger=1),
    "streaming_hourly_arrivals": lambda s, src, out: streams.run_hourly_arrivals(s, src, out, max_files_per_trigger=1),
    "streaming_wait_breach_alerts": lambda s, src, out: streams.run_wait_breach_alerts(s, src, out, max_files_per_trigger=1),
    "moderator_sessions": lambda s, src, out: streams.run_moderator_sessions(s, src, out, max_files_per_trigger=1),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_after_restart_equals_whole_table(spark, odd, name):
    got = run_twice(spark, odd, CASES[name])
    expected = duck_result(duck_connection(odd), reference_sql(name))
    assert_same_rows(spark_result(got), expected)


def test_report_refresh_after_restart(spark, odd):
    excluded = read_excluded_moderators(spark, odd)
    outs = []

    def refresh(s, src, out):
        outs.append(out)
        return streams.run_report_refresh(s, src, excluded, out, max_files_per_trigger=1)

    got = run_twice(spark, odd, refresh)
    assert_same_rows(spark_result(got), spark_result(jobs.report_bundle(spark, odd)))
    reports = os.path.join(outs[-1], "reports")
    for name in bundle.REPORTS:
        written = bundle.read_report(spark, reports, name)
        assert_same_rows(spark_result(written), spark_result(getattr(jobs, name)(spark, odd)))
    # Each of the two runs keeps the reports of its newest two batches.
    assert len([d for d in os.listdir(reports) if d.startswith("run=")]) == 4


def test_late_rows_of_hourly_arrivals_are_written(spark, odd):
    root = tempfile.mkdtemp(prefix="deskmetrics-stream-")
    streams.run_hourly_arrivals(spark, os.path.join(odd, "tickets.parquet"), root)
    late = spark.read.parquet(os.path.join(root, "late"))
    closed = spark.read.parquet(os.path.join(root, "closed"))
    assert closed.count() == closed.select("team", "window_start").distinct().count() > 0
    t = spark.read.parquet(os.path.join(odd, "tickets.parquet"))
    expected = t.where(
        F.col("request_time").isNotNull()
        & F.col("team").isin("retail", "wholesale")
        & (F.col("loaded_at") > F.timestamp_add("HOUR", F.lit(73), F.window("request_time", "1 hour").start))
    ).count()
    assert late.count() == expected


def test_workbooks_are_ingested_once(spark, odd):
    root = tempfile.mkdtemp(prefix="deskmetrics-cells-")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    os.makedirs(landing)
    cells = pq.read_table(os.path.join(odd, "sheet_cells.parquet"))
    names = sorted(set(cells.column("file_name").to_pylist()))
    def land(i, name):
        pq.write_table(cells.filter(pc.equal(cells["file_name"], name)), os.path.join(landing, f"wb-{i:03d}.parquet"))

    for i, name in enumerate(names[: len(names) // 2 + 1]):
        land(i, name)
    workbooks.run_incremental_ingest(spark, landing, out, max_files_per_trigger=1)
    for i, name in enumerate(names[len(names) // 2 + 1 :], start=100):
        land(i, name)
    land(999, names[0])  # the same workbook delivered a second time
    got = workbooks.run_incremental_ingest(spark, landing, out, max_files_per_trigger=1)
    expected = duck_result(duck_connection(odd), reference_sql("workbook_ingest"))
    assert_same_rows(spark_result(got), expected)
    assert_same_quarantine(spark, odd, out)


def assert_same_quarantine(spark, odd, out):
    _, rejected = workbook_rows(read_sheet_cells(spark, odd))
    assert_same_rows(spark_result(workbooks.quarantined_rows(spark, out)), spark_result(rejected))


def test_a_workbook_in_two_parts_ends_complete(spark, odd):
    root = tempfile.mkdtemp(prefix="deskmetrics-stream-")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    cells = spark.read.parquet(os.path.join(odd, "sheet_cells.parquet"))
    for part in (1, 0):  # the half with the headers arrives last
        half = cells.where((F.col("row_num") % 2) == part) if part == 0 else cells.where((F.col("row_num") % 2 == 1) & (F.col("row_num") > 1))
        if part == 0:
            half = half.union(cells.where("row_num = 1"))
        half.coalesce(1).write.mode("append").parquet(landing)
        got = workbooks.run_incremental_ingest(spark, landing, out)
    expected = duck_result(duck_connection(odd), reference_sql("workbook_ingest"))
    assert_same_rows(spark_result(got), expected)
    assert_same_quarantine(spark, odd, out)


def test_closed_hours_are_corrected_by_late_deliveries(spark, odd):
    outs = []

    def arrivals(s, src, out):
        outs.append(out)
        return streams.run_hourly_arrivals(s, src, out, max_files_per_trigger=2)

    counted = {(r["team"], r["window_start"]): r["arrivals"] for r in run_twice(spark, odd, arrivals).collect()}
    closed = streams.read_closed_hours(spark, outs[-1]).collect()
    last_loaded = spark.read.parquet(os.path.join(odd, "tickets.parquet")).agg(F.max("loaded_at")).first()[0]
    expected = {k: n for k, n in counted.items() if k[1] + timedelta(hours=73) < last_loaded}
    assert {(r["team"], r["window_start"]): r["arrivals"] for r in closed} == expected
    batches = spark.read.parquet(os.path.join(outs[-1], "closed"))
    assert batches.count() > len(expected)  # some counts grew after their hour had closed


def test_on_time_records_are_kept(spark, odd):
    out = tempfile.mkdtemp(prefix="deskmetrics-stream-")
    streams.run_late_ticket_quarantine(spark, os.path.join(odd, "tickets.parquet"), out)
    tickets = read_tickets(spark, odd)
    on_time = tickets.where("loaded_at <= request_time + INTERVAL 48 HOURS")
    written = spark.read.parquet(os.path.join(out, "tickets")).select(*tickets.columns)
    assert_same_rows(spark_result(written), spark_result(on_time))
