from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from deskmetrics.llm import near_duplicates as near
from deskmetrics.llm.components import connected_components


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def by_hand(rows: list[tuple[int, str | None]]) -> dict[int, int]:
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in sets}


def made_up_texts(seed: int) -> list[tuple[int, str | None]]:
    """Families of edited copies, texts around one shared passage, short and empty ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts: list[str | None] = [None, "", " \n", "one", "One", "one two", "a b c d e", "A b c d e"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([12, 40, 150]))]
        for _ in range(rng.choice([1, 4, 12])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
            base = rng.choice([base, copy])
    passage = [word() for _ in range(60)]
    texts += [" ".join(passage + [word() for _ in range(rng.randrange(5, 60))]) for _ in range(40)]
    rng.shuffle(texts)
    return [(7 * i + 3, t) for i, t in enumerate(texts)]


def test_components_equal_comparing_all_pairs(spark):
    rows = made_up_texts(1)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in near.near_duplicates(docs).collect()}
    expected = by_hand(rows)
    assert {i: r["component_id"] for i, r in found.items()} == expected
    assert all(r["kept"] == (i == expected[i]) for i, r in found.items())
    assert all(found[i]["n_shingles"] == len(shingles(t)) for i, t in rows)


def test_no_documents_and_other_columns(spark):
    docs = spark.createDataFrame([(1, "a b c", "x"), (2, "a b c", "y"), (None, "a b c", "z")], "doc_id long, text string, component string")
    kept = near.without_near_duplicates(docs)
    assert sorted(r["component"] for r in kept.collect()) == ["x", "z"]
    assert near.near_duplicates(docs.limit(0)).count() == 0


def test_register_estimate_is_close():
    rng = np.random.default_rng(5)
    errors = []
    for size in (30, 300, 3000):
        for _ in range(30):
            values = rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
            cut = size // 8
            a, b = np.sort(values[: size - cut]), np.sort(values[cut:])
            true = (size - 2 * cut) / size
            errors.append(near.estimated_similarity(near.registers(a), near.registers(b), len(a), len(b)) - true)
    assert abs(np.mean(errors)) < 0.03
    assert np.std(errors) < 0.09


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(200)] + [(900, 500), (500, 500), (None, 3), (900, 500)]
    links = spark.createDataFrame(chain, "a long, b long")
    found = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(201)}, 500: 500, 900: 500}


def test_one_row_stays_of_those_with_the_same_id(spark):
    text = " ".join(f"word{i}" for i in range(30))
    rows = [(1, text, "a"), (1, text, "a"), (2, text, "b"), (3, "", "c"), (3, "", "c"), (None, "x", "d"), (None, "x", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    left = near.without_near_duplicates(docs)
    assert sorted(map(tuple, left.collect()), key=str) == [(1, text, "a"), (3, "", "c"), (None, "x", "d"), (None, "x", "d")]


def test_texts_too_different_for_any_link_are_not_compared_in_blocks(spark, monkeypatch):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    base = [word() for _ in range(300)]
    rows = []
    for i in range(60):
        copy = list(base)
        for at in rng.sample(range(0, 300, 5), 2 if i < 30 else 14):
            copy[at] = word()
        rows.append((i, " ".join(copy)))
    compared = []
    in_blocks = near._in_blocks
    monkeypatch.setattr(near, "_in_blocks", lambda members, *more: compared.append(members.count()) or in_blocks(members, *more))
    found = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = by_hand(rows)
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
    assert len(set(expected.values())) == 31
    assert sum(compared) == 0


def test_reach_admits_every_link(spark):
    rows = [(i, t) for i, t in made_up_texts(2) if t and t.strip()]
    rows.append((rows[0][0], "another text with the same id as one before"))
    sets = [(i, next(near.shingle_sets(pa.array([t])))) for i, t in rows]
    members = spark.createDataFrame([(i, len(s)) for i, s in sets], "id long, n_shingles long")
    table = spark.createDataFrame([(i, bytearray(s.tobytes())) for i, s in sets], "id long, shingles binary")
    reach = {(r["id"], r["n_shingles"]): r["reach"] for r in near._with_reach(members, table).collect()}
    for i, a in sets:
        for k, b in sets:
            if i != k and near.similar_sets(a.tobytes(), b.tobytes()):
                assert len(b) <= reach[i, len(a)]
    assert any(most < size * 3 // 4 for (_, size), most in reach.items())
