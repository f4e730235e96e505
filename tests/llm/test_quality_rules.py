from __future__ import annotations

import re
from collections import Counter

from deskmetrics.llm import quality_rules as rules

PROSE = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    PROSE,
    None,
    "",
    "a b c a b c a",
    "one line\n\none line\n one line\nüber | $x <b>\n",
    "x y " * 40,
    PROSE.upper(),
    PROSE + "\n" + PROSE + "\nend",
    "\t\x0b \n",
]


def by_hand(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    triples = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, t in enumerate(zip(words, words[1:], words[2:])) if triples[t] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_measures_equal_plain_python(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    ledger = {r["doc_id"]: r for r in rules.rule_ledger(docs).collect()}
    assert len(ledger) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert tuple(ledger[i][m] for m in rules.MEASURES[:5]) == by_hand(text)


def test_policies_and_ablations_read_only_the_bits(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    ledger = rules.rule_ledger(docs)
    kept = {r["doc_id"] for r in ledger.filter(rules.passes("base")).collect()}
    assert kept == {0, 6}  # 7 repeats itself, the others are short
    assert {r["doc_id"] for r in ledger.filter(rules.passes("v1")).collect()} == {0}
    effect = {r["rule"]: r for r in rules.ablations(ledger, "v1").collect()}
    assert set(effect) == set(rules.RULES)
    assert effect["capitals"]["n_failed_alone"] == 1
    assert all(r["n_kept"] == 1 for r in effect.values())


def test_repeated_lines_count_by_their_characters(spark):
    framed = f"My page\n{PROSE}\nMy page"
    again = " ".join(f"again{i}" for i in range(20))
    repeated = f"{again}\n" * 3 + " ".join(f"other{i}" for i in range(65))
    docs = spark.createDataFrame([(1, framed), (2, repeated)], "doc_id long, text string")
    ledger = {r["doc_id"]: r for r in rules.rule_ledger(docs).collect()}
    assert [ledger[i]["dup_line_chars"] for i in (1, 2)] == [6, 2 * len(again.replace(" ", ""))]
    assert [r["doc_id"] for r in rules.keep_passing(docs, "v1").collect()] == [1]


def test_filtering_keeps_every_column(spark):
    docs = spark.createDataFrame([(1, PROSE, 5, "x"), (2, "short", 6, None)], "doc_id int, text string, failed int, n_words string")
    assert [tuple(r) for r in rules.keep_passing(docs, "v1").collect()] == [(1, PROSE, 5, "x")]
    assert rules.keep_passing(docs.limit(0), "v1").count() == 0
