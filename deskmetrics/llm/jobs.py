"""The corpus operations on a folder of tables: ``(spark, tables_dir) -> DataFrame``.

Vocabulary files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.llm import (
    binary_output,
    class_model,
    co_training,
    mixing,
    near_duplicates,
    packing,
    quality_rules,
    secrets,
    source_divergence,
    token_counts,
    vector_search,
)
from deskmetrics.llm.tables import read_table
from deskmetrics.session import fresh_dir

# Shares of the words by language.
LANGUAGE_TARGETS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading rates that bring the languages of all documents to their target shares.

    The reviewed documents (those in ``labels``) are the labelled table; a text
    in several languages counts towards each of them.
    """
    docs = read_table(spark, tables_dir, "documents")
    reviewed = read_table(spark, tables_dir, "labels").select("doc_id").distinct()
    labelled = docs.join(reviewed, "doc_id", "left_semi").withColumn("domain", F.col("lang"))
    return mixing.mixing_rates(docs, labelled, LANGUAGE_TARGETS)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed 2048 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return token_counts.token_counts(docs, vocabulary("word_bpe_49k.json"))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents and which of each group to keep."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts per base kind, a digest of the base spans,
    and all spans as text, each as ``kind:start:end``.

    Each run keeps its own ledger, so it scans every distinct text once.
    """
    found = secrets.scan_secrets(read_table(spark, tables_dir, "documents"), fresh_dir(spark, "secret-ledger"))
    spans = F.coalesce("spans", F.array().cast(secrets.SPANS_TYPE))
    base = F.filter(spans, lambda s: s["kind"].isin(*secrets.BASE_KINDS))

    def count(kind: str):
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(which):
        return F.array_join(F.transform(which, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *map(count, secrets.BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each document is good: well written and not toxic, as reviewers would judge."""
    labels = read_table(spark, tables_dir, "labels")
    labels = labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    return co_training.classify(read_table(spark, tables_dir, "documents"), labels)


def token_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as packed token-id matrices; where each piece lies in the files."""
    path = fresh_dir(spark, "token-matrices")
    binary_output.write_packed(read_table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"), path)
    return binary_output.read_segments(spark, path)


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one among all others."""
    return vector_search.nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a class bigram model.

    A tenth of the documents, by a checksum of their ids, is held out from training.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    return class_model.score_texts(read_table(spark, tables_dir, "documents"), held_out)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    ledger = quality_rules.rule_ledger(read_table(spark, tables_dir, "documents"))
    verdict = [(~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes("v1").alias("kept")]
    first = ["doc_id", *quality_rules.MEASURES[:5]]
    return ledger.select(*first, *verdict, *[c for c in ledger.columns if c not in first])


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the words typical of each."""
    return source_divergence.source_divergence(read_table(spark, tables_dir, "documents"))
