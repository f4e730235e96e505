"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores one bit per failed
rule beside the measurements, so a policy (a named set of rules) is a bit mask:
applying another policy, or finding what each rule alone removes, reads the
small ledger and never the texts again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from deskmetrics.llm.tables import texts
from deskmetrics.llm.words import IS_SPACE, TextSlice, slices, windows

MEASURES = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_marked_words",
    "dup_line_chars",
]

# Rule name -> the condition that fails a document. The position is the rule's bit.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * dup_line_chars > 30 * word_chars",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "capitals": "100 * n_capitals > 60 * n_letters",
    "marked_words": "100 * n_marked_words > 50 * n_words",
}
# Policy version -> the rules it applies.
POLICIES: dict[str, Sequence[str]] = {
    "base": ("few_words", "repeated_phrases"),
    "v1": tuple(RULES),
}


def _table(characters: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(characters)] = True
    return found


_SYMBOLS = _table(b"#*$%&|<>")
_ENDS_MARKED = _table(b"#*$%&|<>!?~^=+")
_CAPITALS = _table(bytes(range(ord("A"), ord("Z") + 1)))
_LETTERS = _CAPITALS | _table(bytes(range(ord("a"), ord("z") + 1)))


def _repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: how often its owner has it, and whether it is the first one there."""
    order = np.lexsort((np.arange(len(keys)), keys, owner))
    k, o = keys[order], owner[order]
    new = np.ones(len(k), bool)
    new[1:] = (k[1:] != k[:-1]) | (o[1:] != o[:-1])
    group = np.cumsum(new) - 1
    count, first = np.empty(len(k), np.int64), np.empty(len(k), bool)
    count[order], first[order] = np.bincount(group)[group] if len(k) else 0, new
    return count, first


def _measure(part: TextSlice) -> dict[str, np.ndarray]:
    texts_here = part.last - part.first
    hashes, starts, ends, bounds = part.words()
    n_words = np.diff(bounds)
    word_of = np.repeat(np.arange(texts_here), n_words)
    characters = ~IS_SPACE[part.data] & ((part.data & 0xC0) != 0x80)

    triples, within = windows(hashes, bounds, 3)
    at = np.flatnonzero(within)
    count, _ = _repeats(triples[at], word_of[at])
    repeated = np.zeros(len(hashes), bool)
    for k in range(3):
        repeated[at[count > 1] + k] = True

    line_starts, line_ends = part.pieces(part.data != ord("\n"))
    first_word = np.searchsorted(starts, line_starts)
    has_word = np.append(starts, len(part.data) + 1)[first_word] < line_ends
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_of = np.searchsorted(part.offsets, line_starts, side="right") - 1
    _, first_line = _repeats(part.hashes(line_starts, line_ends), line_of)

    before = np.append(0, np.cumsum(characters))
    line_chars = before[line_ends] - before[line_starts]

    def per_text(owner: np.ndarray) -> np.ndarray:
        return np.bincount(owner, minlength=texts_here)

    return {
        "n_words": n_words,
        "word_chars": part.totals(characters),
        "n_symbols": part.totals(_SYMBOLS[part.data]),
        "n_dup_lines": per_text(line_of[~first_line]),
        "n_repeat_words": per_text(word_of[repeated]),
        "n_lines": per_text(line_of),
        "n_letters": part.totals(_LETTERS[part.data]),
        "n_capitals": part.totals(_CAPITALS[part.data]),
        "n_marked_words": per_text(word_of[_ENDS_MARKED[part.data[ends - 1]]]),
        "dup_line_chars": np.bincount(line_of[~first_line], line_chars[~first_line], texts_here).astype(np.int64),
    }


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures of ``text`` added, in one pass and without a join."""
    added = [(f"__{m}", LongType()) for m in MEASURES]
    schema = StructType([*docs.schema.fields, *(StructField(name, kind) for name, kind in added)])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("text").fill_null("")
            for part in slices(text, lower=False):
                found = _measure(part)
                own = batch.slice(part.first, part.last - part.first)
                columns = [*own.columns, *(pa.array(found[m], pa.int64()) for m in MEASURES)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    measured = docs.mapInArrow(measure, schema)
    rules = [F.expr(re.sub(r"\b(word_chars|dup_line_chars|n_\w+)", r"__\1", rule)) for rule in RULES.values()]
    bits = [F.when(rule, F.lit(1 << i)).otherwise(0) for i, rule in enumerate(rules)]
    return measured.withColumn("__failed", sum(bits[1:], bits[0]).cast("long"))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per document: its measurements and ``failed``, the bits of the rules it fails.

    NULL and empty texts have no words, so they fail ``few_words``. Repeated
    rows each get their own row. A line counts as repeated if it holds a word
    and equals an earlier line of the same text. Repeated lines are judged by their
    characters, so a short header and footer do not fail a text of few lines.
    """
    return _measured(texts(docs)).select("doc_id", *[F.col(f"__{m}").alias(m) for m in [*MEASURES, "failed"]])


def policy_mask(policy: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str, failed: str = "failed") -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col(failed).bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents that fail it, that fail it alone
    (they would stay without it), and that are kept by the whole policy.

    Documents are first counted per combination of failure bits.
    """
    combinations = (
        ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy_mask(policy))).alias("bits"))
        .agg(F.count("*").alias("n"))
    )
    names = list(RULES)
    rules = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(1 << names.index(rule)).cast("long").alias("bit"))
        for rule in POLICIES[policy]
    ]))
    at = combinations.select("bits", "n", rules.alias("r"))

    def count(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    return at.groupBy(F.col("r.rule").alias("rule")).agg(
        count(F.col("bits").bitwiseAND(F.col("r.bit")) != 0).alias("n_failed"),
        count(F.col("bits") == F.col("r.bit")).alias("n_failed_alone"),
        count(F.col("bits") == 0).alias("n_kept"),
    )


def keep_passing(docs: DataFrame, policy: str) -> DataFrame:
    """The rows of ``docs`` whose text passes the policy, with all their columns."""
    return _measured(docs).filter(passes(policy, "__failed")).select(*docs.columns)
