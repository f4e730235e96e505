from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from deskmetrics.llm import class_model
from deskmetrics.llm.word_classes import exchange_classes


def words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), "</s>"]


def made_up_documents() -> list[tuple[int, str | None, bool | None]]:
    """Sentences that alternate two kinds of words, and odd rows."""
    rng = random.Random(3)
    kinds = [[f"n{i}" for i in range(20)], [f"v{i}" for i in range(20)]]
    rows = [(i, " ".join(rng.choice(kinds[k % 2]) for k in range(rng.randrange(2, 30))), i % 5 == 0) for i in range(300)]
    return rows + [(900, None, False), (901, "", True), (902, "Never seen É", True), (None, "n1 v1", None), (5, "N1\tV1", False)]


def test_base_scores_equal_plain_counting(spark):
    rows = made_up_documents()
    counts = Counter(w for _, t, held in rows if not held for w in words(t))
    n, distinct = sum(counts.values()), len(counts)
    expected = sorted(
        (-1 if i is None else i, bool(held), len(words(t)), sum(w in counts for w in words(t)), n,
         round(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (distinct + 1))) for w in words(t)), 6))
        for i, t, held in rows
    )
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(3)
    scored = class_model.score_texts(docs).collect()
    found = sorted(
        (-1 if r["doc_id"] is None else r["doc_id"], r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6))
        for r in scored
    )
    assert found == expected
    unseen = [r for r in scored if r["held_out"]]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", True)], "doc_id long, text string, held_out boolean")
    (row,) = class_model.score_texts(docs).collect()
    assert (row["n_tokens"], row["n_known"], row["base_score"], row["score"]) == (3, 0, 0.0, 0.0)
    assert class_model.score_texts(docs.limit(0)).count() == 0


def test_exchange_separates_two_kinds_of_words():
    pairs = np.zeros((41, 41))
    rng = np.random.default_rng(1)
    for _ in range(20_000):
        a, b = rng.integers(0, 20, 2)
        pairs[a, 20 + b] += 1
        pairs[20 + b, a] += 1
    classes = exchange_classes(pairs, 2)
    assert len({*classes[:20]}) == len({*classes[20:]}) == 1 and classes[0] != classes[20]


def test_classes_are_chosen_without_all_contexts_at_once():
    rng, count, blocks = np.random.default_rng(3), 150_000, 20
    gains = rng.normal(size=(class_model.CONTEXTS, class_model.CLASSES)).astype(np.float32)
    rows, places, total = {"sizes": [], "contexts": [], "times": []}, [], np.zeros((count, class_model.CONTEXTS), np.float32)
    for _ in range(blocks):
        place = np.sort(rng.choice(count, count // 2, replace=False))
        sizes = rng.integers(0, 20, len(place)).astype(np.uint8)
        contexts = rng.integers(0, class_model.CONTEXTS, sizes.sum()).astype(np.uint8)
        times = rng.integers(1, 9, len(contexts)).astype("<u4")
        np.add.at(total, (np.repeat(place, sizes), contexts), times.astype(np.float32))
        places.append(place)
        for name, value in (("sizes", sizes), ("contexts", contexts), ("times", times)):
            rows[name].append(value.tobytes())
    asked, place = pa.table(rows), np.concatenate(places)
    tracemalloc.start()
    best = class_model._best_classes(asked, place, count, gains)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (best == np.argmax(total @ gains, axis=1)).mean() > 0.9999
    assert most < 8 * sum(map(len, rows["contexts"]))  # one number for each context
