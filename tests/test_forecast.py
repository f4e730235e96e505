"""The learned analyses on made-up volumes and profiles, and the forecast on regular tickets."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

from deskmetrics import jobs
from deskmetrics.plans import forecast
from deskmetrics.sources.tables import TICKET_SCHEMA

FIRST = datetime(2020, 11, 1, 9)


def daily(spark, volumes):
    """One retail request per unit of each day's volume."""
    rows = [(1, 1, "retail", FIRST + timedelta(days=d), None, None, None, None, FIRST) for d, n in enumerate(volumes) for _ in range(n)]
    return spark.createDataFrame(rows, TICKET_SCHEMA)


def steady_from(spark, volumes):
    (row,) = forecast.representative_period_detection(daily(spark, volumes)).collect()
    return row["steady_from"]


def test_days_that_still_climb_are_left_out(spark):
    volumes = [210, 240, 285, 328, 371, 398, 419, 445, 450, 419, 446, 448, 452, 465, 447, 424, 441, 440, 436]
    (by_spread,) = forecast.representative_period_detection(daily(spark, volumes), drift=None).collect()
    # 5 November is near enough to the mean, but the three days from it on lie 10% below the later ones.
    assert by_spread["steady_from"] == date(2020, 11, 5)
    assert steady_from(spark, volumes) == date(2020, 11, 6)


def test_a_ramp_is_never_steady(spark):
    assert steady_from(spark, [int(100 * 1.07**d) for d in range(25)]) is None


def test_forecast_is_close_to_what_came(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    predicted = {tuple(r)[:3]: r["predicted"] for r in jobs.slot_demand_forecast(spark, tables).collect()}
    actual = {(r["team"], r["date"], r["time_slot"]): r["requests"] for r in jobs.daily_slot_volume(spark, tables).collect()}
    assert len(predicted) == 42
    assert sum(abs(p - actual.get(k, 0)) for k, p in predicted.items()) <= 0.3 * sum(actual.get(k, 0) for k in predicted)


def test_clusters_follow_the_hours_worked(spark):
    hours = {"7-14": [8, 10, 12], "15-22": [16, 18, 21], "23-06": [23, 1, 4]}
    rows, pattern = [], {}
    for i in range(30):
        label = list(hours)[i % 3]
        pattern[i] = label
        rows += [(1, i, "retail", None, FIRST.replace(hour=h), None, None, None, FIRST) for h in hours[label]]
    found = forecast.shift_clustering(spark.createDataFrame(rows, TICKET_SCHEMA), k=3).collect()
    assert {r["moderator"]: r["pattern"] for r in found} == pattern
