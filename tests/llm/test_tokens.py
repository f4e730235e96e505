from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from deskmetrics.llm import packing, token_counts

TEXTS = [
    None,
    "",
    "Hello  world\n\n  it's <|endoftext|> 12345 ",
    "É clair é CAFÉ au lait\x1cx   ΣΑΣ",
    "word " * 3000,
    "x" * 5000,
    "tab\tand\r\nline   end\n",
    "<|startoftext|>a<|endoftext|>",
    "word " * 3000,
]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)


def test_counts_equal_the_tokenizer(docs):
    whole = Tokenizer.from_file(path("word_bpe_49k.json"))
    found = {r["doc_id"]: r for r in token_counts.token_counts(docs, path("word_bpe_49k.json")).collect()}
    for i, text in enumerate(TEXTS):
        n = len(whole.encode(text or "", add_special_tokens=False))
        assert (found[i]["n_tokens"], found[i]["n_bytes"]) == (n, len((text or "").encode()))
        assert found[i]["over_limit"] == (n > 2048)


def test_packing_places_every_token_once(docs):
    whole = Tokenizer.from_file(path("byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, path("byte_bpe_50k.tiktoken")).collect()
    for i, text in enumerate(TEXTS):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        at = 0
        for p in own:
            assert (p["start"], p["doc_tokens"]) == (at, len(ids))
            assert p["ids_crc32"] == zlib.crc32(ids[at : at + p["length"]])
            at += p["length"]
        assert at == len(ids)
    check_sequences([(p["sequence_id"], p["offset"], p["length"]) for p in pieces], 2048)
    assert packing.pack_documents(docs.limit(0), path("byte_bpe_50k.tiktoken")).count() == 0


def check_sequences(places: list[tuple[int, int, int]], size: int) -> int:
    ends: dict[int, int] = {}
    for sequence, offset, length in sorted(places):
        assert ends.get(sequence, 0) == offset
        ends[sequence] = offset + length
    assert max(ends.values()) <= size
    return len(ends)


@pytest.mark.parametrize(
    "histogram",
    [{1: 1}, {10: 1000}, {100: 1, 99: 5, 1: 7000}, {60: 50, 40: 50}, {n: 1 + n % 7 for n in range(1, 101)}],
)
def test_plans_use_each_rank_once_and_pad_little(histogram):
    plan = packing.plan_packs(histogram, 100)
    places = []
    for length, count in histogram.items():
        own = [p for p in plan if p.length == length]
        for rank in range(count):
            p = max((p for p in own if p.rank <= rank), key=lambda p: p.rank)
            nth = rank - p.rank
            places.append((p.sequence + nth // p.each, p.offset + nth % p.each * length, length))
    used = check_sequences(places, 100)
    total = sum(k * v for k, v in histogram.items())
    assert used <= 1 + 1.05 * total / 100
