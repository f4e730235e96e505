"""Exact token counts of whole texts with two tiers of remembered words.

White space never joins a token with its neighbours in this kind of
vocabulary, so a text has as many tokens as its words have together. Lengths of
the corpus's most frequent words are counted once and sent to every executor;
other words go through the tokenizer and a bounded memory in each worker. Words
themselves are never shuffled: each task reports only its own most frequent ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.tables import texts
from tokenizers import Tokenizer

FREQUENT_WORDS = 50_000
REPORTED_PER_TASK = 20_000
REMEMBERED_WORDS = 200_000
LONGEST_REMEMBERED = 64  # characters; longer words are rare and go through the tokenizer each time
# White space that is neither a plain separator nor part of a word everywhere:
# texts holding it are split by the tokenizer itself.
_RARE_SPACE = re.compile("[\x1c-\x1f\x85\xa0  -     　]")


@lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    loaded = Tokenizer.from_file(path)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


class WordLengths(dict):
    """Tokens per word: the shared frequent words, then those met by this worker."""

    def __init__(self, path: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self._encode, self._frequent = tokenizer(path).encode, frequent

    def __missing__(self, word: str) -> int:
        if len(word) > LONGEST_REMEMBERED:
            return len(self._encode(word, add_special_tokens=False))
        if len(self) >= len(self._frequent) + REMEMBERED_WORDS:
            self.clear()
            self.update(self._frequent)
        length = self[word] = len(self._encode(word, add_special_tokens=False))
        return length

    def count(self, text: str) -> int:
        if _RARE_SPACE.search(text):
            return len(self._encode(text, add_special_tokens=False))
        return sum(map(self.__getitem__, text.split()))


def frequent_words(docs: DataFrame, top: int = FREQUENT_WORDS) -> list[str]:
    """The most frequent words of all texts that are short enough to be remembered,
    found from each task's own summary.

    The summaries are bounded, so a word spread thinly may be missing; it is
    then counted by the workers, and no result depends on it.
    """

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                seen.update(w for w in text.as_py().split() if len(w) <= LONGEST_REMEMBERED)
                if len(seen) > 20 * REPORTED_PER_TASK:
                    seen = Counter(dict(seen.most_common(2 * REPORTED_PER_TASK)))
        words, counts = zip(*seen.most_common(REPORTED_PER_TASK)) if seen else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts, pa.int64())], ["word", "n"])

    found = texts(docs).select("text").mapInArrow(summary, "word string, n long")
    best = found.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(top)
    return [r["word"] for r in best.select("word").collect()]


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every document.

    ``vocabulary`` is a ``tokenizers`` file that every executor can open, of the
    kind that drops white space. NULL text counts as empty: no bytes, no tokens.
    Repeated rows are counted each.
    """
    encode = tokenizer(vocabulary).encode
    lengths = {w: len(encode(w, add_special_tokens=False)) for w in frequent_words(docs)}
    shared = docs.sparkSession.sparkContext.broadcast(lengths)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordLengths(vocabulary, shared.value)
        for batch in batches:
            counts = [known.count(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    sized = texts(docs).select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text")
    counted = sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
