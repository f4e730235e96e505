"""The queue reports against plain Python over made-up tickets, and the repaired
ticket table with its quarantine."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

from deskmetrics import jobs, session
from deskmetrics.plans import audits, queueing
from deskmetrics.sources.tables import TICKET_SCHEMA, read_tickets
from tests.helpers import assert_same_rows, spark_result

DAY = datetime(2020, 11, 10)


def tickets_from(spark, rows):
    """rows: (moderator, team, request, start, finish); the rest is filler."""
    return spark.createDataFrame([(i, *r, "chat", None, DAY) for i, r in enumerate(rows)], TICKET_SCHEMA)


def idle_by_hand(rows):
    """Gaps, empty and slow minutes per moderator and date, minute by minute."""
    minute = timedelta(minutes=1)
    result = {}
    for moderator, day in {(r[0], r[3].date()) for r in rows if r[0] is not None and r[3]}:
        own = [r for r in rows if r[0] == moderator and r[3]]
        teams = {r[1] for r in own if r[3].date() == day}
        gaps = empty = slow = 0
        for s in {r[3] for r in own if r[3].date() == day}:
            e = max((max(r[3], r[4] or r[3]) for r in own if r[3] < s), default=None)
            if e is None or e >= s or e.date() != day or s - e >= timedelta(hours=8):
                continue
            gaps += 1
            for k in range((s - e) // minute):
                at = e + k * minute
                if any(r[1] in teams and r[2] and r[3] and r[2] <= at < r[3] for r in rows):
                    slow += 1
                else:
                    empty += 1
        result[moderator, day] = (gaps, float(empty), float(slow))
    return result


def test_idle_gaps_equal_those_counted_by_the_minute(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(120):
        start = DAY + timedelta(minutes=rng.randint(0, 3 * 24 * 60))
        request = start - timedelta(minutes=rng.choice([0, 1, 5, 5, 30, 30, 150, -4]))
        finish = start + timedelta(minutes=rng.choice([0, 2, 10, 90, 700, -3]))
        rows.append((
            rng.choice([1, 2, 3, None]),
            rng.choice(["retail", "wholesale", "Retail", None]),
            request if rng.random() > 0.05 else None,
            start if rng.random() > 0.05 else None,
            finish if rng.random() > 0.1 else None,
        ))
    rows += rows[:10]
    found = queueing.moderator_idle_gaps(tickets_from(spark, rows)).collect()
    assert {(r["moderator"], r["work_date"]): tuple(r)[2:] for r in found} == idle_by_hand(rows)
    assert len(found) == len(idle_by_hand(rows))
    assert sum(r["slow_minutes"] for r in found) > 0 < sum(r["empty_minutes"] for r in found)


def test_a_request_passed_over_counts_as_a_breach_out_of_order(spark):
    at = lambda m: DAY + timedelta(minutes=m)
    rows = [
        (1, "retail", at(0), at(60), None),  # served last: 60 minutes
        (1, "retail", at(10), at(20), None),
        (1, "retail", at(15), at(30), None),
        (1, "Retail", at(0), at(500), None),  # another team
        (1, "retail", at(0), None, None),
    ]
    found = queueing.waits_in_arrival_order(tickets_from(spark, rows)).collect()
    # In order of arrival the pick-ups at 20, 30 and 60 serve 0, 10 and 15.
    assert [tuple(r) for r in found] == [("retail", DAY.date(), 3, 1, 0, 60.0, 45.0)]


def test_no_tickets(spark):
    empty = tickets_from(spark, [(1, "retail", DAY, DAY, DAY)]).limit(0)
    assert queueing.moderator_idle_gaps(empty).count() == queueing.waits_in_arrival_order(empty).count() == 0


def test_clean_and_quarantined_tickets_are_all_distinct_ones(spark, data_root, monkeypatch):
    made = []
    monkeypatch.setattr(jobs, "fresh_dir", lambda s, job: made.append(session.fresh_dir(s, job)) or made[-1])
    odd = os.path.join(data_root, "odd")
    clean = jobs.clean_ticket_table(spark, odd)
    quarantine = spark.read.parquet(os.path.join(made[-1], "quarantine"))
    checked = audits.checked_tickets(read_tickets(spark, odd))
    assert_same_rows(spark_result(clean.selectExpr("*", "CAST(NULL AS STRING) AS reason").union(quarantine)), spark_result(checked))
    reasons = {r["reason"] for r in quarantine.select("reason").distinct().collect()}
    assert "start before request" in reasons and None not in reasons
    again = audits.checked_tickets(clean)
    assert again.where("reason IS NOT NULL").count() == 0
    assert_same_rows(spark_result(again.drop("reason")), spark_result(clean))


def test_team_spellings(spark):
    names = [" Retail\t", "ГУРТ ", " WholeSale", "re tail", "partner ", None]
    rows = [(i, name, DAY, DAY, DAY) for i, name in enumerate(names)]
    found = {r["moderator"]: r["team"] for r in audits.checked_tickets(tickets_from(spark, rows)).collect()}
    assert [found[i] for i in range(6)] == ["retail", "wholesale", "wholesale", "re tail", "partner ", None]
