"""Physical-plan properties: filters and column pruning reach the Parquet
scan, no Python evaluation in the reports, per-task limits for top-k, and a
single ticket scan for the hourly profile."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from deskmetrics import jobs


def formatted_plan(df) -> str:
    df.collect()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


REPORTS = [
    "daily_volume", "hourly_profile", "shift_load_forecast", "wait_time_sla", "handling_time_sla",
    "moderator_workload", "moderator_scorecard", "representative_scorecard", "team_daily_sla",
    "moderator_daily_activity", "queue_backlog_by_hour", "ticket_quality_audit",
    "weekly_sla_trend", "moderator_utilisation", "reopen_rate_by_team",
]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_evaluation(spark, tables, name):
    plan = formatted_plan(getattr(jobs, name)(spark, tables))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, tables):
    plan = formatted_plan(jobs.team_daily_sla(spark, tables))
    pushed = " ".join(re.findall(r"PushedFilters: \[(.*?)\]", plan))
    assert "IsNotNull(start_time)" in pushed and "In(team" in pushed
    for schema in re.findall(r"ReadSchema: struct<(.*?)>", plan):
        assert "subject" not in schema and "channel" not in schema


@pytest.mark.parametrize("name", ["wait_time_sla", "handling_time_sla", "moderator_scorecard", "representative_scorecard"])
def test_reports_per_moderator_are_built_on_counts(spark, tables, name):
    plan = formatted_plan(getattr(jobs, name)(spark, tables))
    assert "moderator_counts" in plan and "tickets.parquet" not in plan


def test_shift_labels_read_tickets_once(spark, tables):
    df = jobs.shift_assignment(spark, tables)
    df.collect()
    # The hours that anyone staffed come from the same shuffled rows as the roster.
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")
    assert "ReusedExchange" in final[0]


def test_hourly_profile_reads_tickets_once(spark, tables):
    plan = formatted_plan(jobs.hourly_profile(spark, tables))
    scans = set(re.findall(r"Scan parquet.*?\n.*?Location: .*?\[(.*?)\]", plan))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)) == 1, scans


@pytest.mark.parametrize("name", ["slowest_waits_top_k", "skip_leading_rows"])
def test_top_k_is_limited_per_task(spark, tables, name):
    assert "WindowGroupLimit" in formatted_plan(getattr(jobs, name)(spark, tables))
