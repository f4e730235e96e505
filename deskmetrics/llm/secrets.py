"""Secret scanning over every version of every file, each content read once.

Texts are addressed by the SHA-256 of their bytes. A ledger folder records
which contents were scanned with which version of the rules; a run scans only
contents that the ledger lacks for the current version, adds them, and joins
the findings back to every document that holds the content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from deskmetrics.llm.key_map import map_keys
from deskmetrics.llm.tables import stored, texts

RULES_VERSION = 2
# Kind -> pattern, group whose length counts, least length. Order breaks ties of start.
RULES: dict[str, tuple[re.Pattern[str], int, int]] = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        12,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
    # A key's lines of 40 characters or more after its header; prose has no such words.
    "pem": (
        re.compile(
            r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----(?:\s+[A-Za-z0-9+/]{40,}+={0,2})+"
            r"(?:(?:\s+[A-Za-z0-9+/]+={0,2})?\s*-----END [A-Z ]{0,30}PRIVATE KEY-----)?"
        ),
        0,
        40,
    ),
    "jwt": (
        re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+"),
        0,
        30,
    ),
    "hosted": (re.compile(r"\b(?:gh[pousr]_[A-Za-z0-9]{30,}|xox[abprs]-[A-Za-z0-9-]{20,})"), 0, 24),
}
BASE_KINDS = ("assign", "access", "hex")
SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"
LEDGER_SCHEMA = f"blob string, version int, spans {SPANS_TYPE}"


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start, then kind; end is exclusive."""
    found = [
        (m.start(), order, kind, m.end())
        for order, (kind, (pattern, group, least)) in enumerate(RULES.items())
        for m in pattern.finditer(text)
        if m.end(group) - m.start(group) >= least
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        spans = [[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t)] for t in batch["text"]]
        yield pd.DataFrame({"blob": batch["blob"], "version": RULES_VERSION, "spans": spans})


def scan_secrets(docs: DataFrame, ledger_path: str) -> DataFrame:
    """``doc_id``, ``blob`` and ``spans`` (kind, start, end in characters) of every document.

    ``ledger_path`` is a folder all executors share; it is created by the first
    run and grows by the contents that are new, or new to this rule version.
    NULL text counts as empty and has no spans. Copies of a text are scanned
    once and all get its findings. If a run fails while it adds to the ledger,
    the next one scans those contents again.
    """
    spark = docs.sparkSession
    addressed = texts(docs).withColumn("blob", F.sha2("text", 256))
    unseen = addressed
    try:
        known = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        unseen = unseen.join(known.filter(F.col("version") == RULES_VERSION), "blob", "left_anti")
    # Copies are dropped within each task first, so a content many rows share is sent few times.
    unseen = unseen.select("blob", "text").dropDuplicates(["blob"])
    unseen.mapInPandas(_scan, LEDGER_SCHEMA).write.mode("append").parquet(ledger_path)

    # Stored, so that the join alone reads the copies of a text and can be split.
    findings = stored(
        spark.read.schema(LEDGER_SCHEMA)
        .parquet(ledger_path)
        .filter((F.col("version") == RULES_VERSION) & (F.size("spans") > 0))
        .groupBy("blob")
        .agg(F.first("spans").alias("spans")),
        "secret-findings",
    )
    return addressed.select("doc_id", "blob").join(findings, "blob", "left")


@F.pandas_udf(StringType())
def _without(text: pd.Series, starts: pd.Series, ends: pd.Series, mark: pd.Series) -> pd.Series:
    def one(t: str, starts: list[int], ends: list[int], mark: str) -> str:
        kept, at = [], 0
        for start, end in zip(starts, ends):
            if start >= at:
                kept += [t[at:start], mark]
            at = max(at, end)
        return "".join([*kept, t[at:]])

    return pd.Series(list(map(one, text, starts, ends, mark)), dtype=object)


def redact(docs: DataFrame, findings: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every span that ``scan_secrets`` found replaced by ``mark``.

    Overlapping spans leave one mark. Other columns and NULL texts stay as they are,
    and repeated rows are each cleaned. Texts without findings stay where they are
    read; only those that may have some are joined with them by content.
    """
    by_content = stored(
        findings.filter(F.col("spans").isNotNull())
        .groupBy(F.col("blob").alias("__blob"))
        .agg(F.first("spans").alias("__spans")),
        "secret-contents",
    )
    contents = map_keys(by_content, "__blob")

    @F.pandas_udf(BooleanType())
    def listed(slots: pd.Series) -> pd.Series:
        return pd.Series(contents.holds(slots.to_numpy()))

    text = F.col("text")
    addressed = docs.withColumn("__blob", F.sha2(F.coalesce(text, F.lit("")), 256))
    addressed = addressed.withColumn("__listed", listed(contents.slot(F.col("__blob"))))
    # Texts move to their spans, however few those are: a broadcast would leave both Python
    # functions in one task, and each would keep a Python process of its own on the executor.
    joined = addressed.filter("__listed").join(by_content.hint("merge"), "__blob", "left")
    clean = _without(text, F.col("__spans.start"), F.col("__spans.end"), F.lit(mark))
    # The function sees only rows with findings; the rest stay outside Python.
    found = joined.filter(F.col("__spans").isNotNull()).withColumn("text", clean)
    rest = joined.filter(F.col("__spans").isNull())
    parts = [part.select(*docs.columns) for part in (addressed.filter("NOT __listed"), found, rest)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
