from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from deskmetrics.llm import vector_search
from deskmetrics.llm.centroid_graph import CentroidGraph, balanced_centres

SCHEMA = "vec_id long, embedding array<double>, list string"


def by_hand(rows: list[tuple[int, list[float]]], k: int) -> list[tuple]:
    found = []
    for i, (own, vector) in enumerate(rows):
        if own % 10 == 0:
            scores = sorted((-float(np.dot(vector, v)), other) for j, (other, v) in enumerate(rows) if j != i)
            found += [(own, rank, other, round(-score, 9)) for rank, (score, other) in enumerate(scores[:k], 1)]
    return sorted(found)


def search(spark, rows, k):
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    found = vector_search.nearest_vectors(vectors, F.col("vec_id") % 10 == 0, k).collect()
    return sorted((r["query_id"], r["rank"], r["vec_id"], round(r["score"], 9)) for r in found)


def test_neighbours_with_copies_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 4)]) for i in range(150)]
    rows += [(i, [1.0, 2.0, 0.0, 1.0]) for i in range(200, 260)] + [(210, [1.0, 2.0, 0.0, 1.0]), (20, [9.0, 0.0, 0.0, 0.0])]
    rows = [(i, v) for i, v in rows if any(v)]
    odd = [(300, None), (310, [0.0] * 4), (320, [1.0, None, 0.0, 0.0]), (330, [float("nan"), 1.0, 0.0, 0.0]), (340, [float("inf"), 0.0, 0.0, 1.0]), (350, []), (None, [1.0] * 4)]
    assert search(spark, rows + odd, 5) == by_hand(rows, 5)


def test_few_or_no_vectors(spark):
    assert search(spark, [(10, [1.0, 0.0]), (11, [0.5, 0.5])], 5) == [(10, 1, 11, 0.5)]
    assert search(spark, [(10, [1.0, 0.0])], 5) == []
    assert search(spark, [(10, None)], 5) == []


def test_most_neighbours_are_found_among_many_lists(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16))
    given = centres[rng.integers(0, 30, 6000)] + 0.5 * rng.normal(size=(6000, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(given)]
    found = {(q, v) for q, _, v, _ in search(spark, rows, 20)}
    scores = given[::10] @ given.T
    scores[np.arange(600), np.arange(0, 6000, 10)] = -np.inf
    best = {(10 * q, int(v)) for q, row in enumerate(np.argsort(-scores, axis=1)[:, :20]) for v in row}
    assert len(found & best) / len(best) > 0.9


def test_more_lists_are_read_where_neighbours_are_spread(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LIST_VECTORS", 8)
    given = np.random.default_rng(6).normal(size=(6000, 32))
    found = {(q, v) for q, _, v, _ in search(spark, [(i, v.tolist()) for i, v in enumerate(given)], 20)}
    scores = given[::10] @ given.T
    scores[np.arange(600), np.arange(0, 6000, 10)] = -np.inf
    best = {(10 * q, int(v)) for q, row in enumerate(np.argsort(-scores, axis=1)[:, :20]) for v in row}
    assert len(found & best) / len(best) > 0.9


def test_queries_in_small_tight_groups_get_all_their_rows(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LIST_VECTORS", 5)
    rng = np.random.default_rng(8)
    given = rng.normal(size=(2000, 8))
    given /= np.linalg.norm(given, axis=1, keepdims=True)
    given[:50] = np.repeat(given[:10], 5, axis=0) + 1e-4 * rng.normal(size=(50, 8))
    found = search(spark, [(i, v.tolist()) for i, v in enumerate(given)], 20)
    assert len(found) == 200 * 20


def test_graph_finds_the_nearest_centres():
    points = np.random.default_rng(5).normal(size=(4000, 8)).astype(np.float32)
    centres = balanced_centres(points, 200)
    near, far = CentroidGraph(centres).nearest(points, 5)
    true = np.linalg.norm(points[:, None] - centres[None], axis=2)
    assert (near[:, 0] == true.argmin(axis=1)).mean() > 0.98
    assert np.allclose(far, np.take_along_axis(true, near, axis=1), atol=1e-2)
    assert np.bincount(true.argmin(axis=1), minlength=200).max() < 80


def test_fitting_centres_takes_little_memory():
    points = np.random.default_rng(9).normal(size=(20_000, 8)).astype(np.float32)
    tracemalloc.start()
    balanced_centres(points, 1000, rounds=2)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < points.nbytes * 1000 / 8 / 2  # half of all distances


def test_more_lists_are_read_where_the_graph_misses_some():
    class Forgetful:
        """Finds the centre next to each point only when asked for 50 or more."""

        centres = np.zeros((200, 2))

        def nearest(self, points, count):
            near = np.tile(np.arange(1, count + 1), (len(points), 1))
            near[:, -1] = 0 if count >= 50 else count
            return near, np.ones(near.shape)

    true = pd.DataFrame({"query": [0, 1, 1], "id": [7, 8, 8], "list": [0, 0, 199]})
    assert 50 <= vector_search._until_found(Forgetful(), np.zeros((2, 2)), true, 10, 1.5) < 80
    assert vector_search._until_found(Forgetful(), np.zeros((2, 2)), true, 60, 1.5) == 60
