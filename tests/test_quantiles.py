"""The quantile operator against a brute-force sort, including NULL
keys, repeated values, negatives and one group holding most rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from deskmetrics.operators.quantiles import exact_quantiles, series_quantiles

PROBS = {"q0": 0.0, "q1": 0.25, "med": 0.5, "q3": 0.75, "p95": 0.95, "top": 1.0}


def brute(values, p):
    v = sorted(values)
    pos = (len(v) - 1) * p
    lo, hi = v[math.floor(pos)], v[math.ceil(pos)]
    return lo + (pos - math.floor(pos)) * (hi - lo)


def make_rows(seed):
    rnd = random.Random(seed)
    rows = []
    for g, n, spread in [("hot", 3000, 10**10), ("small", 7, 100), (None, 40, 10**6), ("neg", 200, 5 * 10**8), ("one", 1, 5)]:
        for _ in range(n):
            v = rnd.randint(-spread, spread) if rnd.random() > 0.2 else rnd.choice([0, 7, -7, spread])
            rows.append((g, v))
    rows += [("hot", None), ("only_null", None)]
    return rows


@pytest.mark.parametrize("bucket_bits", [0, 4, 20, 32])
def test_matches_sorting(spark, bucket_bits):
    rows = make_rows(11)
    df = spark.createDataFrame(rows, "g string, v bigint").repartition(5)
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", PROBS, bucket_bits=bucket_bits).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert got[g]["n"] == len(values)
        for name, p in PROBS.items():
            assert got[g][name] == pytest.approx(brute(values, p), rel=1e-12, abs=1e-9), (g, name)


def test_discrete_and_continuous_quartile(spark):
    df = spark.createDataFrame([(1, v) for v in (1, 2, 3, 4)], "g int, v bigint")
    assert exact_quantiles(df, ["g"], "v", {"q3": 0.75}).first()["q3"] == 3.25
    disc = df.selectExpr("percentile_disc(0.75) WITHIN GROUP (ORDER BY v) AS d").first()["d"]
    assert disc == 3


def test_series_over_one_value_are_told_apart(spark):
    rows = [(g, v, i % 3 == 0) for i, (g, v) in enumerate(make_rows(5)) if g != "one"] + [("never", 4, False), ("never", 6, None)]
    df = spark.createDataFrame(rows, "g string, v bigint, early boolean").repartition(5)
    series = {"all": (None, {"med": 0.5}), "early": (F.col("early"), {"q1": 0.25, "q3": 0.75})}
    got = {r["g"]: r for r in series_quantiles(df, ["g"], "v", series).collect()}
    for g in {r[0] for r in rows} - {"only_null"}:
        every = [v for key, v, _ in rows if key == g and v is not None]
        early = [v for key, v, is_early in rows if key == g and v is not None and is_early]
        assert (got[g]["all_n"], got[g]["early_n"]) == (len(every), len(early))
        assert got[g]["all_med"] == pytest.approx(brute(every, 0.5), rel=1e-12)
        for name, p in {"early_q1": 0.25, "early_q3": 0.75}.items():
            assert got[g][name] == (pytest.approx(brute(early, p), rel=1e-12) if early else None)
    assert "only_null" not in got


def test_only_counts_are_joined(spark):
    """Without broadcasts, both sides of the join are grouped counts: every
    row that leaves a scan is aggregated before it is shuffled."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = spark.range(5000).select((F.col("id") % 3).alias("g"), (F.col("id") % 50).alias("v"))
        plan = exact_quantiles(df, ["g"], "v", {"med": 0.5})._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    lines = plan.splitlines()
    scans = [i for i, line in enumerate(lines) if "Range (" in line]
    assert len(scans) == 2 and "SortMergeJoin" in plan
    for at in scans:
        above = next(line for line in reversed(lines[:at]) if "Project" not in line and "Filter" not in line)
        assert "HashAggregate" in above and "partial_count" in above


def test_wide_values_stay_exact(spark):
    rows = [("g", v) for v in (-(2**50), 3, 2**45, 2**45 + 1, 7 * 2**44)] + [("h", 5)]
    df = spark.createDataFrame(rows, "g string, v bigint")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", PROBS).collect()}
    values = [v for g, v in rows if g == "g"]
    for name, p in PROBS.items():
        assert got["g"][name] == pytest.approx(brute(values, p), rel=1e-12), name
    assert got["h"]["med"] == 5.0
