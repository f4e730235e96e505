from __future__ import annotations

import os

import numpy as np

from deskmetrics.llm import binary_output as out
from deskmetrics.llm.packing import byte_encoding, token_ids

TEXTS = [None, "", "Hello  world\n", "word " * 3000, "it's <|endoftext|>", "x", "word " * 3000, "É"]


def test_matrices_hold_every_document_once(spark, tmp_path):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(i, t, "m") for i, t in enumerate(TEXTS)], "doc_id long, text string, matrix string")
    path = str(tmp_path / "packed")
    out.write_packed(docs.repartition(2), vocabulary, path, size=512)
    found: dict[int, dict[int, np.ndarray]] = {}
    for row in spark.read.parquet(path).collect():
        ids = np.frombuffer(row["ids"], "<u2")
        assert len(ids) == 512 * row["n_sequences"]
        lengths = np.diff(row["cumulative_lengths"])
        for doc, start, at, length in zip(row["doc_ids"], row["doc_starts"], row["position_resets"], lengths):
            assert at // 512 == (at + length - 1) // 512
            found.setdefault(doc, {})[start] = ids[at : at + length]
    for i, text in enumerate(TEXTS):
        pieces = [found[i][start] for start in sorted(found[i])]
        assert np.array_equal(np.concatenate(pieces), token_ids(byte_encoding(vocabulary), text or ""))
    segments = out.read_segments(spark, path)
    assert segments.groupBy().sum("length").first()[0] == sum(len(p) for d in found.values() for p in d.values())
    out.write_packed(docs.limit(0), vocabulary, str(tmp_path / "none"))
    assert out.read_segments(spark, str(tmp_path / "none")).count() == 0


def test_best_fit_chooses_the_fullest_sequence():
    lengths = np.array([60, 50, 40, 45, 5, 10])
    rows = [sorted(lengths[row].tolist()) for row in out.best_fit(lengths, 100)]
    assert sorted(rows) == [[5, 45, 50], [10], [40, 60]]
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 513, 3000)
    rows = out.best_fit(lengths, 512)
    assert sorted(p for row in rows for p in row) == list(range(3000))
    assert max(lengths[row].sum() for row in rows) <= 512
    fewest = max(lengths.sum() / 512, (lengths > 256).sum())
    assert len(rows) <= 1.01 * fewest + 1
