"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a table; ``run``
writes it to the shared folder and hands what it reads back to the next stage.
An empty table passes through all stages.

Whoever writes a stage's table runs its last step, so stages that end in Python
lower the session's limit on the size of batches sent there, and leave it so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.llm import jobs, mixing, near_duplicates, packing, quality_rules, secrets
from deskmetrics.llm.tables import limit_batches, read_table, stored
from deskmetrics.session import fresh_dir


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Only the documents that pass the current quality policy.

    NULL, empty and very short texts fail it; repeated rows are judged alike.
    """
    limit_batches(spark)
    return quality_rules.keep_passing(docs, "v1")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates.

    Rows that share a ``doc_id`` are one document; NULL and empty texts all stay.
    """
    return near_duplicates.without_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mark.

    NULL and empty texts stay as they are. ``n_chars`` is counted anew, if present.
    """
    limit_batches(spark)
    clean = secrets.redact(docs, secrets.scan_secrets(docs, fresh_dir(spark, "secret-ledger")))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, those of scarce languages repeated until the target shares are met.

    Rows of the same text are repeated alike; NULL and empty texts have no tokens
    and stay.
    """
    limit_batches(spark)
    return mixing.mix_documents(docs, docs.withColumn("domain", F.col("lang")), jobs.LANGUAGE_TARGETS)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens.

    A NULL or empty text is its end mark alone; repeated rows are packed each.
    """
    limit_batches(spark)
    return packing.pack_documents(docs, jobs.vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", reject_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("language mix", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
