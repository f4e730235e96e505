"""Boundary behaviour of the shift rule, service limits, rounding and empty input."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from deskmetrics.functions import ceil_to_multiple
from deskmetrics.plans import audits, hourly, shifts, sla, volume
from deskmetrics.sources.tables import SHEET_CELL_SCHEMA, TICKET_SCHEMA, read_tickets
from deskmetrics.sources.workbook import workbook_rows

DAY = datetime(2020, 11, 10)


def tickets_from(spark, rows):
    """rows: (id, moderator, team, request, start, finish); the rest is filler."""
    full = [r + ("chat", None, DAY + timedelta(days=5)) for r in rows]
    return spark.createDataFrame(full, TICKET_SCHEMA)


def start_at(i, moderator, hour, minute=0, day=DAY):
    t = day.replace(hour=hour, minute=minute)
    return (i, moderator, "retail", t - timedelta(minutes=10), t, t + timedelta(minutes=2))


def labels_of(spark, rows):
    return {r["moderator"]: r["shift"] for r in shifts.shift_assignment(tickets_from(spark, rows)).collect()}


def test_member_needs_all_but_five_staffed_hours(spark):
    rows = [start_at(h, 1, h) for h in range(7, 15)]  # moderator 1 staffs all 8 early hours
    rows += [start_at(100 + h, 2, h) for h in (7, 8)]  # 2 of 8: 6 idle hours
    rows += [start_at(200 + h, 3, h) for h in (7, 8, 9)]  # 3 of 8: 5 idle hours
    got = labels_of(spark, rows)
    assert got[2] == "Not found" and got[3] == "7-14" and got[1] == "7-14"


def test_fewer_staffed_hours_lower_the_bar(spark):
    rows = [start_at(h, 1, h) for h in range(7, 13)]  # only 6 early hours staffed
    rows += [start_at(100, 2, 7)]  # one of them: 6 - 1 <= 5
    assert labels_of(spark, rows)[2] == "7-14"


def test_hours_of_the_null_moderator_do_not_count(spark):
    rows = [start_at(h, 1, h) for h in range(7, 10)]
    rows += [start_at(100 + h, None, h) for h in range(10, 15)]
    rows += [start_at(200, 2, 7)]
    # H = 3 from moderator 1 alone, so moderator 2 (1 of 3) is a member.
    assert labels_of(spark, rows)[2] == "7-14"


def test_window_boundaries(spark):
    rows = [start_at(1, 1, 6, 59), start_at(2, 2, 7, 0), start_at(3, 3, 14, 59), start_at(4, 4, 15, 0),
            start_at(5, 5, 22, 59), start_at(6, 6, 23, 0)]
    got = labels_of(spark, rows)
    assert got == {1: "Not found", 2: "7-14", 3: "7-14", 4: "15-22", 5: "15-22", 6: "Not found"}


def test_limits_are_strict(spark):
    s = DAY.replace(hour=10)
    rows = [
        (1, 1, "retail", s - timedelta(minutes=45), s, s + timedelta(minutes=5)),
        (2, 1, "retail", s - timedelta(minutes=45, seconds=1), s, s + timedelta(minutes=5, seconds=1)),
    ]
    t = tickets_from(spark, rows)
    labels = shifts.shift_assignment(t)
    h = sla.handling_time_sla(t, labels).first()
    w = sla.wait_time_sla(t, labels).first()
    assert h["handling_breach_pct"] == 50.0 and w["wait_breach_pct"] == 50.0


def test_negative_wait_is_kept_and_null_finish_counts_in_denominator(spark):
    s = DAY.replace(hour=10)
    rows = [(1, 1, "retail", s + timedelta(minutes=3), s, None), (2, 1, "retail", s, s, s + timedelta(minutes=6))]
    t = tickets_from(spark, rows)
    labels = shifts.shift_assignment(t)
    w = sla.wait_time_sla(t, labels).first()
    h = sla.handling_time_sla(t, labels).first()
    assert w["avg_time_start"] == -1.5
    assert h["avg_time_solv"] == 6.0 and h["handling_breach_pct"] == 50.0


def test_hourly_rate_rounds_half_up(spark):
    d1, d2 = DAY, DAY + timedelta(days=1)
    rows = [start_at(1, 1, 9, 1, d1), start_at(2, 1, 9, 2, d1)]
    rows += [start_at(3, 1, 9, 1, d2), start_at(4, 1, 9, 2, d2), start_at(5, 1, 9, 3, d2)]
    rate = shifts.moderator_hourly_rate(tickets_from(spark, rows)).first()
    assert rate["avg_num_of_made_req"] == 3.0


def test_null_request_time_gives_null_hour_and_slot(spark):
    s = DAY.replace(hour=10)
    rows = [(1, 1, "retail", None, s, s), (2, 1, "retail", s, s, s)]
    profile = hourly.hourly_profile(tickets_from(spark, rows))
    hours = [r["hour_of_request"] for r in profile.collect()]
    assert hours == [10, None]
    slots = [r["time_slot"] for r in hourly.shift_load_forecast(profile).collect()]
    assert slots == ["07-14", None]


def test_forecast_rounding(spark):
    df = spark.createDataFrame([(20.0,), (20.5,), (20.0000000001,)], "m double")
    got = [r[0] for r in df.select(ceil_to_multiple(F.col("m"), 10)).collect()]
    assert got == [20, 30, 20]


def test_empty_input_keeps_schemas(spark):
    empty = spark.createDataFrame([], TICKET_SCHEMA)
    audit = volume.duplicate_id_audit(empty).first()
    assert (audit["distinct_ids"], audit["non_null_ids"]) == (0, 0)
    labels = shifts.shift_assignment(empty)
    assert sla.wait_time_sla(empty, labels).count() == 0
    assert len(sla.wait_time_sla(empty, labels).columns) == 16
    assert len(hourly.hourly_profile(empty).columns) == 19


def test_weekly_sla_trend_counts_staff_and_week_over_week_change(spark):
    monday = datetime(2020, 11, 9)
    rows = [
        # Week 1, retail: two moderators, one wait breach (50 > 45 minutes).
        (1, 1, "retail", monday.replace(hour=9), monday.replace(hour=9, minute=50), monday.replace(hour=9, minute=52)),
        (2, 2, "retail", monday.replace(hour=10), monday.replace(hour=10, minute=5), None),
        (3, 2, "retail", monday.replace(hour=11), monday.replace(hour=11, minute=1), monday.replace(hour=11, minute=3)),
        # Sunday closes week 1; a NULL moderator is not staff.
        (4, None, "retail", DAY + timedelta(days=5), DAY + timedelta(days=5, minutes=1), DAY + timedelta(days=5, minutes=20)),
        # Week 2, retail: no breaches.
        (5, 1, "retail", monday + timedelta(days=7), monday + timedelta(days=7, minutes=3), monday + timedelta(days=7, minutes=4)),
        # No pick-up: left out; NULL team is its own group.
        (6, 1, "retail", monday, None, None),
        (7, 3, None, monday, monday + timedelta(minutes=1), monday + timedelta(minutes=2)),
    ]
    got = {(r["week_start"].isoformat(), r["team"]): r for r in sla.weekly_sla_trend(tickets_from(spark, rows)).collect()}
    assert set(got) == {("2020-11-09", "retail"), ("2020-11-16", "retail"), ("2020-11-09", None)}
    w1, w2 = got[("2020-11-09", "retail")], got[("2020-11-16", "retail")]
    assert (w1["started"], w1["moderators"], w1["tickets_per_moderator"]) == (4, 2, 2.0)
    assert w1["wait_breach_pct"] == 25.0 and w1["handling_breach_pct"] == 25.0
    assert w1["wait_breach_pct_change"] is None
    assert w2["wait_breach_pct_change"] == -25.0 and w2["handling_breach_pct_change"] == -25.0
    assert got[("2020-11-09", None)]["moderators"] == 1


def test_utilisation_splits_handling_over_clock_hours(spark):
    at = DAY.replace(hour=9)
    rows = [
        # 09:30 -> 11:15 spans three clock hours: 30, 60 and 15 minutes.
        (1, 1, "retail", at, at + timedelta(minutes=30), at + timedelta(hours=2, minutes=15)),
        # 09:40 -> 10:00 ends on the hour edge, so it adds nothing to 10:00.
        (2, 1, "retail", at, at + timedelta(minutes=40), at + timedelta(hours=1)),
        # A finish before the start, a NULL finish and the NULL moderator do not count.
        (3, 1, "retail", at, at + timedelta(minutes=10), at + timedelta(minutes=5)),
        (4, 1, "retail", at, at + timedelta(minutes=10), None),
        (5, None, "retail", at, at, at + timedelta(minutes=30)),
    ]
    got = {
        r["hour_start"].hour: (r["tickets"], r["handled_minutes"], r["utilisation"])
        for r in shifts.moderator_utilisation(tickets_from(spark, rows)).collect()
    }
    assert got == {9: (2, 50.0, 50 / 60), 10: (1, 60.0, 1.0), 11: (1, 15.0, 0.25)}


def test_reopen_rate_counts_ids_with_a_different_record(spark):
    week1, week2 = DAY, DAY + timedelta(days=7)
    one = (1, 1, "retail", week1, week1, week1)
    rows = [
        one, one,  # the same record twice is a copy, not a reopened request
        (2, 1, "retail", week1, week1, week1),
        (2, 2, "retail", week2, week2, week2),  # id 2 comes back a week later
        (3, 1, "wholesale", week1, week1, None),
        (None, 1, "retail", week1, week1, week1),
    ]
    got = {
        (r["week_start"].isoformat(), r["team"]): (r["requests"], r["reopened_requests"], r["reopen_pct"])
        for r in audits.reopen_rate_by_team(tickets_from(spark, rows)).collect()
    }
    assert got == {
        ("2020-11-09", "retail"): (2, 1, 50.0),
        ("2020-11-16", "retail"): (1, 1, 100.0),
        ("2020-11-09", "wholesale"): (1, 0, 0.0),
    }


@pytest.mark.parametrize("zone", ["UTC", "Europe/Kyiv", "America/New_York"])
def test_backlog_hours_do_not_depend_on_the_time_zone(spark, data_root, zone):
    tickets = read_tickets(spark, os.path.join(data_root, "sf0.001"))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        hours = volume.queue_backlog_by_hour(tickets).selectExpr("string(min(at))", "string(max(at))", "sum(waiting)").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    total = volume.queue_backlog_by_hour(tickets).selectExpr("sum(waiting)").first()[0]
    assert tuple(hours) == ("2020-11-01 00:00:00", "2020-11-30 23:00:00", total)


def test_long_ids_in_number_cells_keep_every_digit(spark):
    cells = [("a", "s", 0, 1, "A", "s", "id_request", False), ("a", "s", 0, 2, "A", "n", "9007199254740993", False), ("a", "s", 0, 3, "A", "n", "1.2E5", False)]
    good, _ = workbook_rows(spark.createDataFrame(cells, SHEET_CELL_SCHEMA))
    assert {r["id_request"] for r in good.collect()} == {9007199254740993, 120000}


def test_the_quarantine_holds_every_flagged_row(spark, data_root):
    tickets = read_tickets(spark, os.path.join(data_root, "sf0.001"))
    copies = audits.flagged_tickets(tickets).where("copies > 1")
    assert copies.count() == copies.distinct().selectExpr("sum(copies)").first()[0] > 0
