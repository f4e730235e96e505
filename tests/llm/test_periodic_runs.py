from __future__ import annotations

import random

from deskmetrics.llm import periodic_runs

WORDS = ["a", "b", "ü", "ccc"]


def runs_by_hand(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by comparing all distances."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((a, b - a, p) for (a, b), p in found.items()), key=lambda run: (run[0], run[2]))


def collapsed_by_hand(words: list[str]) -> str:
    dropped = {i for start, length, p in runs_by_hand(words) for i in range(start + p, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def repetitive(rng: random.Random) -> list[str]:
    """Words that repeat on purpose: made up for the test."""
    words: list[str] = []
    for _ in range(rng.randint(0, 8)):
        unit = rng.choices(WORDS[: rng.randint(1, 4)], k=rng.choice([1, 2, 3, 7, 8, 9, 16, 31]))
        words += (unit * rng.randint(1, 9))[: rng.randint(1, 150)]
    return words


def test_runs_equal_those_found_by_comparing_all_distances(spark):
    rng = random.Random(11)
    fibonacci = ["a"], ["a", "b"]
    while len(fibonacci[1]) < 300:
        fibonacci = fibonacci[1], fibonacci[1] + fibonacci[0]
    cases = [repetitive(rng) for _ in range(300)] + [fibonacci[1], ["a"] * 5000, ["a", "b"] * 12, ["a"] * 23]
    docs = spark.createDataFrame([(i, "\n ".join(words)) for i, words in enumerate(cases)], "doc_id int, text string")
    found = {r["doc_id"]: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert len(found) == len(cases)
    for i, words in enumerate(cases):
        assert [tuple(run) for run in found[i]["runs"]] == runs_by_hand(words)
        assert found[i]["collapsed"] == collapsed_by_hand(words)


def test_odd_rows(spark):
    rows = [(1, None, 5), (2, "", 5), (None, "\t a  b\x0b\n", 5), (3, "x " * 30, 5), (3, "x " * 30, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = sorted(map(tuple, periodic_runs.collapse_runs(docs).collect()), key=str)
    assert found == [(1, [], ""), (2, [], ""), (3, [(0, 30, 1)], "x"), (3, [(0, 30, 1)], "x"), (None, [], "a b")]
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
