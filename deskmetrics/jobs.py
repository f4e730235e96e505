"""Ready-to-run jobs: each takes a session and the folder holding the desk's
tables (``tickets.parquet``, ``excluded_moderators.parquet``,
``sheet_cells.parquet``) and returns the job's result as a DataFrame.

These are the entry points a scheduler or the command line calls
(``python -m deskmetrics JOB TABLES_DIR``). Jobs that must also write tables
(labelled tickets, quarantines, report datasets, streaming outputs) write them
under the session's shared folder, see ``deskmetrics.session``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from deskmetrics.plans import approx, audits, bundle, forecast, hourly, planning, queueing, scorecard, shifts, sla, subjects, volume
from deskmetrics.plans.counts import HANDLING, WAIT, DeskCounts, count_tickets, stored_counts
from deskmetrics.session import fresh_dir, job_dir
from deskmetrics.sources import workbook
from deskmetrics.sources.tables import read_excluded_moderators, read_sheet_cells, read_tickets, table_path
from deskmetrics.streaming import tickets as ticket_streams
from deskmetrics.streaming import workbooks as workbook_streams


def _tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_tickets(spark, tables_dir)


def _moderator_counts(spark: SparkSession, tables_dir: str, measures: Sequence[str] = (WAIT, HANDLING)) -> DeskCounts:
    """What reports per moderator are built on, written so that all their parts
    share two scans of the tickets."""
    counted = count_tickets(_tickets(spark, tables_dir), measures=measures)
    return stored_counts(counted, fresh_dir(spark, "moderator_counts"), ["pickups", "durations"])


# Ticket enrichment and volume ------------------------------------------------


def enrich_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volume.enrich_tickets(_tickets(spark, tables_dir))


def duplicate_id_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volume.duplicate_id_audit(_tickets(spark, tables_dir))


def daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volume.daily_volume(_tickets(spark, tables_dir))


def daily_volume_by_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volume.daily_volume_by_team(_tickets(spark, tables_dir))


def daily_volume_finished(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volume.daily_volume_finished(_tickets(spark, tables_dir))


def request_count_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volume.request_count_revisions(_tickets(spark, tables_dir))


def unassigned_tickets_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volume.unassigned_tickets_by_day(_tickets(spark, tables_dir))


def daily_slot_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volume.daily_slot_volume(_tickets(spark, tables_dir))


def team_weekday_hour_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volume.team_weekday_hour_heatmap(_tickets(spark, tables_dir))


def queue_backlog_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volume.queue_backlog_by_hour(_tickets(spark, tables_dir))


def hourly_staffing_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volume.hourly_staffing_ratio(_tickets(spark, tables_dir))


# Hourly profile and forecasts ------------------------------------------------


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly.hourly_profile(_tickets(spark, tables_dir))


def hourly_profile_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly.hourly_profile_full(_tickets(spark, tables_dir))


def shift_load_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly.shift_load_forecast(hourly.hourly_profile(_tickets(spark, tables_dir)))


def shift_load_forecast_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly.shift_load_forecast(hourly.hourly_profile_full(_tickets(spark, tables_dir)))


def shift_staffing_need(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pick-ups are counted once, for the shift labels and the output alike."""
    t = _tickets(spark, tables_dir)
    counts = stored_counts(count_tickets(t), fresh_dir(spark, "shift_staffing_need"), ["pickups", "arrivals"])
    labels = shifts.shift_assignment(counts)
    forecast = hourly.shift_load_forecast(hourly.hourly_profile(counts))
    return planning.shift_staffing_need(forecast, shifts.shift_throughput(counts, labels), labels)


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.forecast_backtest(_tickets(spark, tables_dir))


# Shifts ----------------------------------------------------------------------


def moderator_hourly_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shifts.moderator_hourly_rate(_tickets(spark, tables_dir))


def activity_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shifts.activity_matrix(shifts.moderator_hourly_rate(_tickets(spark, tables_dir)))


def shift_activity_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tickets(spark, tables_dir)
    matrix = shifts.activity_matrix(shifts.moderator_hourly_rate(t))
    return shifts.shift_activity_matrix(matrix, shifts.shift_members(t))


def activity_matrix_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tickets(spark, tables_dir)
    matrix = shifts.activity_matrix(shifts.moderator_hourly_rate(t))
    return shifts.activity_matrix_margins(shifts.shift_activity_matrix(matrix, shifts.shift_members(t)))


def shift_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shift label per moderator; also writes every ticket with its label to
    ``labelled_tickets`` in a new run folder under the shared folder."""
    t = _tickets(spark, tables_dir)
    labels = shifts.shift_assignment(t)
    out = os.path.join(fresh_dir(spark, "shift_assignment"), "labelled_tickets")
    shifts.label_tickets(t, labels).write.parquet(out)
    return labels


def dual_shift_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tickets(spark, tables_dir)
    return shifts.dual_shift_hours(t, shifts.shift_assignment(t))


def shift_hour_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tickets(spark, tables_dir)
    return shifts.shift_hour_grid(t, shifts.shift_assignment(t))


def shift_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tickets(spark, tables_dir)
    return shifts.shift_throughput(t, shifts.shift_assignment(t))


def shift_throughput_idle_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tickets(spark, tables_dir)
    return shifts.shift_throughput_idle_hours(t, shifts.shift_assignment(t))


def weekly_shift_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shifts.weekly_shift_assignment(_tickets(spark, tables_dir))


# Service levels ----------------------------------------------------------------


def handling_time_sla(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = _moderator_counts(spark, tables_dir, [HANDLING])
    return sla.handling_time_sla(counts, shifts.shift_assignment(counts))


def wait_time_sla(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = _moderator_counts(spark, tables_dir, [WAIT])
    return sla.wait_time_sla(counts, shifts.shift_assignment(counts))


def moderator_team_sla(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sla.moderator_team_sla(_tickets(spark, tables_dir))


def team_daily_sla(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sla.team_daily_sla(_tickets(spark, tables_dir))


def weekly_sla_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sla.weekly_sla_trend(_tickets(spark, tables_dir))


def hourly_breach_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sla.hourly_breach_rates(_tickets(spark, tables_dir))


def wait_quartiles_by_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sla.wait_quartiles_by_slot(_tickets(spark, tables_dir))


def channel_sla_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sla.channel_sla_breakdown(_tickets(spark, tables_dir))


def moderator_peer_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sla.moderator_peer_comparison(_tickets(spark, tables_dir))


def contact_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subjects.contact_reasons(_tickets(spark, tables_dir))


def slowest_waits_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sla.slowest_waits_top_k(_tickets(spark, tables_dir))


def moderator_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sla.moderator_daily_activity(_tickets(spark, tables_dir))


# Workload and scorecards -------------------------------------------------------


def _scorecard(spark: SparkSession, tables_dir: str, match_team: bool = False) -> DataFrame:
    """The duration figures are written, because two parts of the scorecard need them."""
    counts = _moderator_counts(spark, tables_dir)
    summary = sla.moderator_duration_summary(counts)
    out = fresh_dir(spark, "moderator_durations")
    summary.write.parquet(out)
    summary = spark.read.schema(summary.schema).parquet(out)
    labels = shifts.shift_assignment(counts)
    return scorecard.moderator_scorecard(
        scorecard.moderator_workload(counts, shifts.shift_throughput(counts, labels)),
        sla.wait_time_sla(counts, labels, summary=summary),
        sla.handling_time_sla(counts, labels, summary=summary),
        match_team=match_team,
    )


def moderator_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tickets(spark, tables_dir)
    return scorecard.moderator_workload(t, shifts.shift_throughput(t, shifts.shift_assignment(t)))


def moderator_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shifts.moderator_utilisation(_tickets(spark, tables_dir))


def moderator_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecard.moderator_tenure(_tickets(spark, tables_dir))


def moderator_tenure_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecard.moderator_tenure_active(_scorecard(spark, tables_dir), _tickets(spark, tables_dir))


def moderator_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scorecard(spark, tables_dir)


def moderator_scorecard_by_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scorecard(spark, tables_dir, match_team=True)


def representative_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    card = _scorecard(spark, tables_dir)
    return scorecard.representative_scorecard(card, read_excluded_moderators(spark, tables_dir))


def exclusion_list_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tickets(spark, tables_dir)
    return scorecard.exclusion_list_audit(
        read_excluded_moderators(spark, tables_dir), t, scorecard.moderator_tenure(t)
    )


# Data quality --------------------------------------------------------------------


def ticket_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect counts; also writes the flagged records with their issue names
    to ``quarantine`` in a new run folder under the shared folder."""
    t = _tickets(spark, tables_dir)
    out = os.path.join(fresh_dir(spark, "ticket_quality_audit"), "quarantine")
    audits.flagged_tickets(t).write.parquet(out)
    return audits.ticket_quality_audit(t)


def merge_repeated_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged requests, written to ``requests`` in a new run folder under the
    shared folder; returns the written table."""
    out = os.path.join(fresh_dir(spark, "merge_repeated_requests"), "requests")
    audits.merge_repeated_requests(_tickets(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def reopened_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.reopened_requests(_tickets(spark, tables_dir))


def reopen_rate_by_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.reopen_rate_by_team(_tickets(spark, tables_dir))


def multi_team_moderators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.multi_team_moderators(_tickets(spark, tables_dir))



def clean_ticket_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A ticket table that reports can rely on, written as ``tickets`` to a new run
    folder and returned; tickets with impossible times go to ``quarantine`` there,
    with the reason."""
    out = fresh_dir(spark, "clean_ticket_table")
    checked = os.path.join(out, "_checked")
    audits.checked_tickets(_tickets(spark, tables_dir)).write.parquet(checked)
    rows = spark.read.parquet(checked)
    rows.where("reason IS NOT NULL").write.parquet(os.path.join(out, "quarantine"))
    rows.where("reason IS NULL").drop("reason").write.parquet(os.path.join(out, "tickets"))
    return spark.read.parquet(os.path.join(out, "tickets"))


# Queueing ----------------------------------------------------------------------


def waits_in_arrival_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queueing.waits_in_arrival_order(_tickets(spark, tables_dir))


def moderator_idle_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queueing.moderator_idle_gaps(_tickets(spark, tables_dir))


# Workbook ingest -------------------------------------------------------------------


def _ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every workbook's first sheet, written with the quarantine
    to a new run folder; returns the written typed rows."""
    out = fresh_dir(spark, "workbook_ingest")
    good, bad = workbook.workbook_rows(read_sheet_cells(spark, tables_dir))
    good.write.parquet(os.path.join(out, "tickets"))
    bad.write.parquet(os.path.join(out, "quarantine"))
    return spark.read.parquet(os.path.join(out, "tickets"))


def workbook_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir)


def skip_leading_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workbook.skip_leading_rows(_ingest(spark, tables_dir))


def incremental_workbook_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the landed cells, one workbook at most once, into a new run folder."""
    return workbook_streams.run_incremental_ingest(
        spark, table_path(tables_dir, "sheet_cells"), fresh_dir(spark, "incremental_workbook_ingest")
    )


# Report bundle -----------------------------------------------------------------------


def report_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the eight reports under ``<shared>/deskmetrics/report_bundle``
    (each run in its own folder, readers see the latest) and returns the manifest."""
    return bundle.write_report_bundle(
        _tickets(spark, tables_dir), read_excluded_moderators(spark, tables_dir), job_dir(spark, "report_bundle")
    )


def incremental_report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticket_streams.run_report_refresh(
        spark,
        table_path(tables_dir, "tickets"),
        read_excluded_moderators(spark, tables_dir),
        fresh_dir(spark, "incremental_report_refresh"),
    )


# Ticket streams ----------------------------------------------------------------------


def _stream_args(spark: SparkSession, tables_dir: str, job: str) -> tuple[SparkSession, str, str]:
    return spark, table_path(tables_dir, "tickets"), fresh_dir(spark, job)


def late_ticket_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticket_streams.run_late_ticket_quarantine(*_stream_args(spark, tables_dir, "late_ticket_quarantine"))


def streaming_ticket_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticket_streams.run_ticket_dedup(*_stream_args(spark, tables_dir, "streaming_ticket_dedup"))


def streaming_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticket_streams.run_daily_volume(*_stream_args(spark, tables_dir, "streaming_daily_volume"))


def streaming_sla_breach_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticket_streams.run_sla_breach_counts(*_stream_args(spark, tables_dir, "streaming_sla_breach_counts"))


def streaming_moderator_hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticket_streams.run_moderator_hourly_load(*_stream_args(spark, tables_dir, "streaming_moderator_hourly_load"))


def streaming_hourly_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticket_streams.run_hourly_arrivals(*_stream_args(spark, tables_dir, "streaming_hourly_arrivals"))


def streaming_wait_breach_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticket_streams.run_wait_breach_alerts(*_stream_args(spark, tables_dir, "streaming_wait_breach_alerts"))


def moderator_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticket_streams.run_moderator_sessions(*_stream_args(spark, tables_dir, "moderator_sessions"))


# Approximate statistics -----------------------------------------------------------------


def approx_wait_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_wait_quartiles(_tickets(spark, tables_dir))


def approx_handling_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_handling_percentiles(_tickets(spark, tables_dir))


def approx_distinct_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_requests(_tickets(spark, tables_dir))


def approx_hot_moderators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_hot_moderators(_tickets(spark, tables_dir))


# Learned analyses ----------------------------------------------------------------------


def representative_period_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.representative_period_detection(_tickets(spark, tables_dir))


def slot_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.slot_demand_forecast(_tickets(spark, tables_dir))


def shift_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.shift_clustering(_tickets(spark, tables_dir))
