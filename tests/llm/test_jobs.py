"""Every corpus job and every stage of the pipeline over a small folder of tables
with NULL, empty and repeated rows, and over empty tables."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest

import corpus_pipeline
from deskmetrics.llm import jobs

# Made-up prose, a few words per language.
WORDS = {
    "en": "the river runs past old mills and people walk there every evening with their dogs talking about work".split(),
    "de": "der fluss fließt an alten mühlen vorbei und leute gehen dort jeden abend mit ihren hunden spazieren".split(),
    "fr": "la rivière passe devant les vieux moulins et les gens y marchent chaque soir avec leurs chiens".split(),
    "es": "el río pasa junto a los viejos molinos y la gente camina allí cada tarde con sus perros".split(),
}
SECRET = "token = abcdefghijkl0123"  # made up


def prose(i: int, lang: str) -> str:
    words = WORDS[lang]
    return " ".join(f"{words[(i * 7 + k * k) % len(words)]}{'' if k % 3 else i * 100 + k}" for k in range(70 + i % 9))


def documents() -> list[tuple]:
    rows = [(i, prose(i, lang), lang, f"s{i % 3}") for i, lang in enumerate(["en", "de", "fr", "es", "en"] * 16)]
    rows += [(100, None, "en", None), (101, "", None, "s1"), (102, prose(3, "es"), "es", "s0"), (103, f"{prose(91, 'en')} {SECRET}", "en", "s2")]
    return rows + [rows[5]]


@pytest.fixture(scope="module", params=["rows", "no rows"])
def tables(request, spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(documents(), "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0), int(i % 7 == 0)) for i in range(40)], "doc_id long, quality int, toxic int")
    vectors = [(i, [float(i % 5), float(i % 3), 1.0]) for i in range(60)] + [(60, None), (61, [0.0, 0.0, 0.0]), (62, [None, 1.0, 1.0])]
    vectors = spark.createDataFrame(vectors, "vec_id long, vec array<float>")
    for name, table in {"documents": docs, "labels": labels, "embeddings": vectors}.items():
        (table if request.param == "rows" else table.limit(0)).write.parquet(f"{folder}/{name}.parquet")
    return folder, len(documents()) if request.param == "rows" else 0


PER_DOCUMENT = ["language_mix", "document_token_counts", "duplicate_groups", "document_secrets", "language_model_scores", "quality_verdicts"]


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_jobs_answer_every_row(spark, tables, name):
    folder, count = tables
    found = [r["doc_id"] for r in getattr(jobs, name)(spark, folder).collect()]
    assert sorted(found) == (sorted(r[0] for r in documents()) if count else [])


def test_secret_counts_and_digest(spark, tables):
    folder, count = tables
    found = {r["doc_id"]: r for r in jobs.document_secrets(spark, folder).collect()}
    if count:
        start = documents()[83][1].index(SECRET)
        span = f"assign:{start}:{start + len(SECRET)}"
        assert tuple(found[103])[1:4] == (1, 0, 0) and found[103]["spans"].startswith(span)
        assert found[100]["base_sha256"] == hashlib.sha256(b"").hexdigest()


def test_a_tenth_is_held_out_and_every_text_has_a_score(spark, tables):
    folder, _ = tables
    for row in jobs.language_model_scores(spark, folder).collect():
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 10 == 0)
        assert row["score"] < 0


def test_verdicts_come_after_the_base_measures(spark, tables):
    folder, _ = tables
    verdicts = jobs.quality_verdicts(spark, folder)
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    assert verdicts.columns[:8] == first
    texts = {r[0]: r[1] or "" for r in documents()}
    for row in verdicts.collect():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", texts[row["doc_id"]]))
        assert row["n_words"] == words and (words >= 50 or not row["kept"])


def test_all_stages(spark, tables):
    folder, count = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), kept.schema)
        sizes.append(docs.count())
    texts = [r["text"] for r in docs.collect()]
    if count:
        # Two short texts go, then a repeated row and a copy under another id.
        assert sizes[:4] == [85, 83, 81, 81] and sizes[4] >= 81
        assert not any(SECRET in t for t in texts) and sum("[secret]" in t for t in texts) >= 1
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p["doc_id"] for p in pieces} == {r["doc_id"] for r in docs.collect()}
