from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np

from deskmetrics.llm import source_divergence as sd

SCHEMA = "text string, lang string, source string, value string"


def by_hand(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        sources[lang].add(source)
        counts[lang, source].update(terms)
        counts[lang, None].update(terms)
        docs[lang].update(set(terms))
    result = set()
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= least]
        share = {}
        for source in (*names, None):
            seen = counts[lang, source]
            total = sum(seen[t] for t in kept)
            share[source] = {t: 1 + 10**9 * (seen[t] + 5) // (total + 5 * len(kept)) for t in kept}
        for source in names:
            found = [("pair", o, sum(abs(share[source][t] - share[o][t]) for t in kept)) for o in names - {source}]
            found += [
                ("term", t, share[source][t] - share[None][t])
                for t in kept
                if counts[lang, source][t] and share[source][t] > share[None][t]
            ]
            found.sort(key=lambda f: (f[0], -f[2], f[1].encode()))
            for part, ranked in groupby(found, key=lambda f: f[0]):
                for rank, (_, item, value) in enumerate(ranked, 1):
                    if part == "pair" or rank <= top:
                        result.add((lang, source, part, item, value, rank))
    return result


def made_up_texts() -> list[tuple]:
    rng = random.Random(3)
    words = ["The", "the", "über", "x-ray", "é9", "A", "b", "c_d", "日本", "zz", "q"]
    rows = [
        (" ".join(rng.choices(words[: rng.randint(2, 11)], k=rng.randint(0, 30))), rng.choice("de"), f"s{rng.randint(0, 5)}", "x")
        for _ in range(300)
    ]
    return rows + [(None, None, None, None), ("the the", None, "s1", None), ("", "d", None, ""), ("1 2", "d", "empty", ""), ("solo", "lone", "s", "")] * 2


def test_result_equals_plain_python(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, SCHEMA)
    found = [tuple(r) for r in sd.source_divergence(docs, least_documents=4, top_terms=3).collect()]
    assert len(found) == len(set(found))
    assert set(found) == by_hand(rows, 4, 3)


def test_blocks_of_terms_add_up(spark, monkeypatch):
    monkeypatch.setattr(sd, "BLOCK_TERMS", 2)
    rows = made_up_texts()
    found = sd.source_divergence(spark.createDataFrame(rows, SCHEMA), least_documents=4).collect()
    assert {tuple(r) for r in found} == by_hand(rows, 4, 50)


def test_no_documents(spark):
    assert sd.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_galloping_finds_all_shared_values():
    rng = np.random.default_rng(1)
    for short, long in ((0, 5), (3, 4000), (500, 600), (300, 0), (1000, 1000)):
        a, b = (np.sort(rng.choice(5000, n, replace=False)) for n in (short, long))
        in_a, in_b = sd.gallop(a, b)
        assert (a[in_a] == b[in_b]).all() and list(a[in_a]) == list(np.intersect1d(a, b))


def test_shares_stay_exact_for_very_frequent_terms():
    n, total, terms = 8 * 10**14, 9 * 10**15 // 1000 * 999, 10**7
    assert sd._shares(n, total, terms) == 1 + 10**9 * (n + 5) // (total + 5 * terms)
