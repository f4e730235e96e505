"""Ten hand-checked tickets and the figures each report must give for them."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from deskmetrics.plans import hourly, scorecard, shifts, sla, volume
from deskmetrics.sources.tables import TICKET_SCHEMA


def ts(day: int, hh: int, mm: int) -> datetime:
    return datetime(2020, 11, day, hh, mm)


# (id, moderator, team, request, start, finish), all in November 2020.
ROWS = [
    (1, 101, "retail", ts(21, 6, 50), ts(21, 7, 0), ts(21, 7, 2)),
    (2, 101, "retail", ts(21, 7, 0), ts(21, 7, 45), ts(21, 7, 50)),
    (3, 101, "retail", ts(21, 7, 10), ts(21, 8, 10), ts(21, 8, 16)),
    (4, 101, "retail", ts(22, 7, 0), ts(22, 7, 20), ts(22, 7, 23)),
    (5, 101, "retail", ts(22, 9, 0), ts(22, 9, 5), ts(22, 9, 9)),
    (6, 110, "wholesale", ts(21, 15, 0), ts(21, 15, 10), ts(21, 15, 11)),
    (7, 110, "wholesale", ts(21, 16, 0), ts(21, 16, 20), ts(21, 16, 22)),
    (7, 110, "wholesale", ts(21, 17, 0), ts(21, 17, 30), ts(21, 17, 33)),
    (9, 190, "retail", ts(22, 23, 30), ts(23, 0, 30), ts(23, 0, 40)),
    (10, None, "wholesale", ts(22, 9, 30), None, None),
]


@pytest.fixture(scope="module")
def tickets(spark):
    rows = [r + ("chat", "made-up subject for the test", ts(30, 0, 5)) for r in ROWS]
    return spark.createDataFrame(rows, TICKET_SCHEMA)


@pytest.fixture(scope="module")
def labels(tickets):
    return shifts.shift_assignment(tickets)


def by_moderator(df):
    return {r["moderator"]: r for r in df.collect()}


def test_duplicate_id_audit(tickets):
    row = volume.duplicate_id_audit(tickets).first()
    assert (row["distinct_ids"], row["non_null_ids"]) == (9, 10)


def test_daily_volume_pairs_on_date_only(tickets):
    rows = volume.daily_volume(tickets).collect()
    assert len(rows) == 6
    assert sum(r["date"] == date(2020, 11, 21) for r in rows) == 4
    on_22 = [r for r in rows if r["date"] == date(2020, 11, 22)]
    assert len(on_22) == 2
    ws = [r for r in on_22 if r["department"] == "wholesale"][0]
    assert (ws["num_of_req"], ws["team"], ws["solved_count"]) == (1, "retail", 2)


def test_hourly_profile_hours_and_hour_7(tickets):
    rows = {r["hour_of_request"]: r for r in hourly.hourly_profile(tickets).collect()}
    assert sorted(rows) == [6, 7, 9, 23]
    h7 = rows[7]
    assert (h7["total_num_of_req_retail"], h7["avg_num_of_req_retail"], h7["max_num_of_req_retail"]) == (3, 1.5, 2)
    assert (h7["total_num_of_start_retail"], h7["avg_num_of_start_retail"], h7["max_num_of_start_retail"]) == (3, 1.5, 2)


def test_shift_labels(labels):
    got = {r["moderator"]: r["shift"] for r in labels.collect()}
    assert got == {101: "7-14", 110: "15-22", 190: "Not found", None: "Not found"}


def test_shift_hour_grid(tickets, labels):
    grid = [r for r in shifts.shift_hour_grid(tickets, labels).collect() if r["shift"] == "7-14"]
    assert len(grid) == 16
    zeros = [r for r in grid if r["num_of_made_req"] == 0]
    assert len(zeros) == 12 and all(r["moderator"] is None for r in zeros)


def test_shift_throughput(tickets, labels):
    got = by_moderator(shifts.shift_throughput(tickets, labels))
    assert (got[101]["avg_req_per_day_as_avg_by_date"], got[101]["tot_per_day_as_sum_per_hour"]) == (2.5, 4.0)
    assert got[101]["avg_per_hour"] == pytest.approx(4 / 3)
    assert tuple(got[110][c] for c in ("avg_req_per_day_as_avg_by_date", "tot_per_day_as_sum_per_hour", "avg_per_hour")) == (3.0, 3.0, 1.0)
    idle = by_moderator(shifts.shift_throughput_idle_hours(tickets, labels))
    assert idle[101]["avg_per_hour"] == 0.5 and idle[110]["avg_per_hour"] == 0.375


def test_handling_sla(tickets, labels):
    got = by_moderator(sla.handling_time_sla(tickets, labels))
    m = got[101]
    assert (m["tot_num_solv"], m["handling_breach_pct"]) == (5, 20.0)
    assert (m["avg_time_solv"], m["med_time_solv"], m["max_time_solv"]) == (4.0, 4.0, 6.0)
    assert (m["avg_time_solv_wh"], m["med_time_solv_wh"], m["max_time_solv_wh"]) == (4.5, 4.5, 6.0)
    assert got[110]["handling_breach_pct"] is None
    assert got[None]["tot_num_solv"] is None


def test_wait_sla(tickets, labels):
    m = by_moderator(sla.wait_time_sla(tickets, labels))[101]
    assert m["wait_breach_pct"] == 20.0
    assert (m["avg_time_start"], m["quart1_time_start"], m["med_time_start"], m["quart3_time_start"], m["max_time_start"]) == (
        28.0, 10.0, 20.0, 45.0, 60.0,
    )
    assert (m["avg_time_start_wh"], m["med_time_start_wh"], m["max_time_start_wh"]) == (32.5, 32.5, 60.0)
    assert (m["avg_time_start_rep"], m["med_time_start_rep"], m["max_time_start_rep"]) == (12.5, 12.5, 20.0)


def test_shift_load_forecast(tickets):
    rows = {r["time_slot"]: r for r in hourly.shift_load_forecast(hourly.hourly_profile(tickets)).collect()}
    assert sorted(rows) == ["07-14", "23-06"]
    early = rows["07-14"]
    assert tuple(early[c] for c in early.__fields__[1:]) == (2.5, 3, 1.0, 1, 10, 10)
    night = rows["23-06"]
    assert tuple(night[c] for c in night.__fields__[1:]) == (2.0, 2, None, None, 10, None)


def test_workload(tickets, labels):
    got = by_moderator(scorecard.moderator_workload(tickets, shifts.shift_throughput(tickets, labels)))
    cols = ["avg_num_of_answ_per_day", "num_work_days", "tot_per_day", "avg_per_hour"]
    assert [got[101][c] for c in cols[:3]] == [2.5, 2, 2.5] and got[101]["avg_per_hour"] == pytest.approx(4 / 3)
    assert [got[110][c] for c in cols] == [3.0, 1, 3.0, 1.0]
    assert [got[190][c] for c in cols] == [1.0, 1, 1.0, None]
    assert [got[None][c] for c in cols] == [1.0, 1, 1.0, None]


def test_tenure(tickets):
    departed = scorecard.moderator_tenure(tickets).collect()
    assert [(r["moderator"], r["start_date"], r["last_date"]) for r in departed] == [
        (110, date(2020, 11, 21), date(2020, 11, 21))
    ]
    active = {r["moderator"] for r in scorecard.active_after(tickets, date(2020, 11, 22)).collect()}
    assert active == {190}


def test_scorecards(spark, tickets, labels):
    workload = scorecard.moderator_workload(tickets, shifts.shift_throughput(tickets, labels))
    card = scorecard.moderator_scorecard(workload, sla.wait_time_sla(tickets, labels), sla.handling_time_sla(tickets, labels))
    assert len(card.columns) == 32 and card.count() == 4
    rep = scorecard.representative_scorecard(card, scorecard.excluded_ids_frame(spark, [110]))
    assert len(rep.columns) == 28
    assert sorted(rep.select("moderator").collect(), key=lambda r: (r[0] is None, r[0])) == [(101,), (190,), (None,)]
