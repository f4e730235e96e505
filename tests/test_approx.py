"""Approximate queries checked against exact answers and their stated error bounds."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from deskmetrics.functions import date_of, handling_micros, micros_to_minutes, wait_micros
from deskmetrics.plans import approx
from deskmetrics.sources.tables import read_tickets


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tickets(request, spark, data_root):
    return read_tickets(spark, os.path.join(data_root, request.param))


def check_rank_bound(values_by_group, estimates, probs):
    for key, values in values_by_group.items():
        v = sorted(values)
        n = len(v)
        for name, p in probs.items():
            est = estimates[key][name]
            ranks = [i + 1 for i, x in enumerate(v) if x == pytest.approx(est, abs=1e-9)]
            assert ranks, (key, name, est)
            target = math.ceil(p * n)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1, (key, name)


def test_wait_quartiles_within_rank_error(tickets):
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    est = {r["moderator"]: r for r in approx.approx_wait_quartiles(tickets).collect()}
    rows = tickets.where(F.col("moderator").isNotNull()).select("moderator", micros_to_minutes(wait_micros()).alias("w"))
    groups = {}
    for r in rows.where(F.col("w").isNotNull()).collect():
        groups.setdefault(r["moderator"], []).append(r["w"])
    assert set(est) == set(groups)
    assert all(est[k]["n"] == len(v) for k, v in groups.items())
    check_rank_bound(groups, est, probs)


def test_handling_percentiles_within_rank_error(tickets):
    probs = {"p50": 0.5, "p90": 0.9, "p95": 0.95}
    est = {(r["date"], r["team"]): r for r in approx.approx_handling_percentiles(tickets).collect()}
    rows = tickets.where(F.col("team").isin("retail", "wholesale")).select(
        date_of("start_time").alias("d"), "team", micros_to_minutes(handling_micros()).alias("h")
    )
    groups = {}
    for r in rows.where(F.col("h").isNotNull()).collect():
        groups.setdefault((r["d"], r["team"]), []).append(r["h"])
    assert set(est) == set(groups)
    check_rank_bound(groups, est, probs)


def test_distinct_ids_within_five_percent_and_exact_when_small(tickets):
    got = {(r["date"], r["team"]): r for r in approx.approx_distinct_requests(tickets).collect()}
    exact = tickets.groupBy(date_of("request_time").alias("date"), "team").agg(
        F.count("*").alias("rows"), F.count_distinct("id_request").alias("d")
    )
    for r in exact.collect():
        g = got[(r["date"], r["team"])]
        assert g["rows"] == r["rows"]
        if r["d"] < 100:
            assert g["distinct_ids_estimate"] == r["d"]
        else:
            assert abs(g["distinct_ids_estimate"] - r["d"]) <= 0.05 * r["d"]


def test_hot_moderators(tickets):
    got = {r["moderator"]: r["share_estimate"] for r in approx.approx_hot_moderators(tickets).collect()}
    total = tickets.count()
    shares = {r["moderator"]: r["count"] / total for r in tickets.groupBy("moderator").count().collect()}
    for m, s in shares.items():
        if s >= 0.05:
            assert m in got
        if s < 0.04:
            assert m not in got
    for m, s in got.items():
        assert abs(s - shares[m]) <= 0.005
