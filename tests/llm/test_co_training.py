from __future__ import annotations

import random

from deskmetrics.llm import co_training

SCHEMA = "doc_id long, text string, lang string, source string, score int"


def made_up_pages(n: int) -> tuple[list[tuple], dict[int, bool]]:
    """Plain prose; pages of shouting; and prose with made-up words that stand for insults."""
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefghilmnorst", k=rng.randrange(2, 9))) for _ in range(400)]
    pages, good = [], {}
    for i in range(n):
        text = [rng.choice(vocabulary) for _ in range(rng.randrange(20, 200))]
        kind = rng.random()
        if kind < 0.15:
            text = [w.upper() + "!!" for w in text]
        elif kind < 0.35:
            text[rng.randrange(len(text))] = rng.choice(["grumblefoot", "snotwhistle"])
        pages.append((i, " ".join(text), rng.choice(["en", None]), f"s{i % 3}", 1))
        good[i] = kind >= 0.35
    return pages, good


def test_held_out_pages_are_told_apart(spark):
    pages, good = made_up_pages(2400)
    docs = spark.createDataFrame(pages + [(9000, None, None, None, None), (9001, "", "en", "s1", 2)], SCHEMA)
    labels = spark.createDataFrame([(i, good[i]) for i in range(1600)] + [(3, None), (99999, True)], "doc_id long, good boolean")
    found = {r["doc_id"]: r for r in co_training.classify(docs, labels).collect()}
    assert len(found) == len(pages) + 2
    right = [found[i]["kept"] == good[i] for i in range(1600, 2400)]
    assert sum(right) / len(right) > 0.95
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame(made_up_pages(20)[0], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, good boolean")
    assert {round(r["score"], 6) for r in co_training.classify(docs, labels).collect()} == {0.5}
    assert co_training.classify(docs.limit(0), labels).count() == 0
