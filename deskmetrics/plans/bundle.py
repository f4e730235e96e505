"""The desk's eight reports, computed from one ticket table and written as
one dataset each.

The tickets are counted once (see ``deskmetrics.plans.counts``); every report is
built from the written counts, so a run reads the tickets three times in all.

Each run writes into its own folder ``<out>/run=<id>/`` and then commits: it claims
the next number by creating ``<out>/_commits/<number>.json``, which one writer only
can do. Readers follow the highest number, so a rerun replaces what they see at
once, in the order of the commits and whatever the writers' clocks say.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.config import DEFAULT, DeskConfig
from deskmetrics.plans import hourly, scorecard, shifts, sla, volume
from deskmetrics.plans.counts import DeskCounts, TicketSource, count_tickets, stored_counts
from deskmetrics.storage import OwnFolders, create_once

# Report datasets in the order of the desk's workbook sheets.
REPORTS = [
    "daily_volume",
    "hourly_profile",
    "moderator_scorecard",
    "shift_load_forecast",
    "wait_time_sla",
    "handling_time_sla",
    "moderator_workload",
    "representative_scorecard",
]

MANIFEST_SCHEMA = "report string, rows bigint, columns int"
COMMIT_SCHEMA = """number bigint, path string, format string,
    reports array<struct<report: string, rows: bigint, columns: int>>"""


def write_report_bundle(
    tickets: TicketSource,
    excluded: DataFrame,
    out_root: str,
    config: DeskConfig = DEFAULT,
    fmt: str = "parquet",
    own_runs: OwnFolders | None = None,
) -> DataFrame:
    """Compute, write and commit the eight reports; returns the run's manifest
    (report, rows, columns), counted from the written datasets.

    A writer that makes many runs passes the same ``own_runs`` each time, and its
    older runs are removed once a newer one is committed. Runs of other writers
    stay; ``superseded_runs`` names them.
    """
    spark = excluded.sparkSession
    run_dir = os.path.join(out_root, f"run={uuid.uuid4().hex}")

    def save(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(run_dir, name)
        df.write.format(fmt).option("header", "true").save(path)
        return _read(spark, path, fmt, df.schema)

    counts = tickets
    if not isinstance(tickets, DeskCounts):
        counts = stored_counts(count_tickets(tickets, config), os.path.join(run_dir, "_work"))
    labels = save(shifts.shift_assignment(counts, config), "_work/shift_labels")
    summary = save(sla.moderator_duration_summary(counts, config), "_work/moderator_durations")
    out: dict[str, DataFrame] = {}
    out["daily_volume"] = save(volume.daily_volume(counts, config), "daily_volume")
    out["hourly_profile"] = save(hourly.hourly_profile(counts, config), "hourly_profile")
    out["shift_load_forecast"] = save(hourly.shift_load_forecast(out["hourly_profile"], config), "shift_load_forecast")
    out["wait_time_sla"] = save(sla.wait_time_sla(counts, labels, config, summary), "wait_time_sla")
    out["handling_time_sla"] = save(sla.handling_time_sla(counts, labels, config, summary), "handling_time_sla")
    out["moderator_workload"] = save(
        scorecard.moderator_workload(counts, shifts.shift_throughput(counts, labels, config)), "moderator_workload"
    )
    out["moderator_scorecard"] = save(
        scorecard.moderator_scorecard(out["moderator_workload"], out["wait_time_sla"], out["handling_time_sla"]),
        "moderator_scorecard",
    )
    out["representative_scorecard"] = save(
        scorecard.representative_scorecard(out["moderator_scorecard"], excluded), "representative_scorecard"
    )
    manifest = [(name, out[name].count(), len(out[name].columns)) for name in REPORTS]
    _commit(spark, out_root, run_dir, fmt, manifest)
    if own_runs is not None:
        own_runs.add(run_dir)
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


def _commit(spark: SparkSession, out_root: str, run_dir: str, fmt: str, manifest: list[tuple[str, int, int]]) -> None:
    """Make a written run the current one, under the first number still free."""
    reports = [dict(zip(("report", "rows", "columns"), entry)) for entry in manifest]
    number = (commits(spark, out_root).agg(F.max("number")).first()[0] or 0) + 1
    while True:
        entry = json.dumps({"number": number, "path": run_dir, "format": fmt, "reports": reports})
        if create_once(spark, os.path.join(out_root, "_commits", f"{number:012d}.json"), entry):
            return
        number += 1


def commits(spark: SparkSession, out_root: str) -> DataFrame:
    """Every committed run under ``out_root``: its number, folder, format and reports."""
    try:
        found = spark.read.schema(COMMIT_SCHEMA).json(os.path.join(out_root, "_commits"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], COMMIT_SCHEMA)
    # A file that is still being written has no readable number yet.
    return found.where(F.col("number").isNotNull() & F.col("reports").isNotNull())


def _current(spark: SparkSession, out_root: str):
    run = commits(spark, out_root).orderBy(F.desc("number")).first()
    if run is None:
        raise FileNotFoundError(f"no committed reports under {out_root}")
    return run


def superseded_runs(spark: SparkSession, out_root: str, keep: int = 2) -> list[str]:
    """Folders of all committed runs but the newest ``keep``: what a clean-up of the
    storage may remove, once no reader is busy with them."""
    newest = commits(spark, out_root).orderBy(F.desc("number")).select("path")
    return [r["path"] for r in newest.offset(keep).collect()]


def _read(spark: SparkSession, path: str, fmt: str, schema=None) -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    elif fmt == "csv":
        reader = reader.option("inferSchema", "true")
    return reader.option("header", "true").load(path)


def current_manifest(spark: SparkSession, out_root: str) -> DataFrame:
    """Manifest of the current run under ``out_root``, in report order."""
    reports = _current(spark, out_root)["reports"]
    return spark.createDataFrame([tuple(r) for r in reports], MANIFEST_SCHEMA)


def read_report(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """A report dataset of the current run under ``out_root``."""
    run = _current(spark, out_root)
    if name not in {r["report"] for r in run["reports"]}:
        raise FileNotFoundError(f"no report {name!r} under {out_root}")
    return _read(spark, os.path.join(run["path"], name), run["format"])
