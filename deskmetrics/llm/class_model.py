"""A class-based bigram language model of a corpus, and the score of every text in it.

Each word belongs to one class; a text's probability is that of each word's
class after the class before it, times that of the word within its class.

Texts are turned once into blocks of about a million tokens: the block's
distinct words as 64-bit hashes, and every token as an index into them. From
then on a block sends each distinct word once to the part of the vocabulary
that owns it, with its count and the classes seen beside it, and gets the word's
class and corpus-wide count back. No part of the vocabulary is ever broadcast
or gathered as a whole, and a word that fills the corpus costs one entry a block.

The classes of the most frequent words are found by exchange on their own
bigram counts; then every other word takes the class that makes its neighbours
across the whole corpus most likely.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.tables import small_batches, stored, texts
from deskmetrics.llm.word_classes import exchange_classes
from deskmetrics.llm.words import slices

CLASSES = 64
CLUSTERED_WORDS = 2048
BLOCK_TOKENS = 1 << 20
SHARD_ENTRIES = 1 << 20
WORDS_AT_ONCE = 1 << 14
PRIOR_TOKENS = 10.0  # weight of the overall class shares in each class's transitions
END = np.uint64(0)  # closes every text; the least hash, so it is word 0 of every block
UNSEEN = CLASSES  # stands for a word that training texts lack
CONTEXTS = 2 * (CLASSES + 1)  # the class before a word, then the class after it

BLOCK_SCHEMA = (
    "block long, n_words long, doc_ids array<long>, held_out array<boolean>, lengths array<long>, words binary, tokens binary"
)
REPLY_SCHEMA = "block long, shard long, words binary, counts binary, classes binary"
SCORED_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, within_classes double, classes binary"
)


def _numbers(value: pa.Scalar, kind: str) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), kind)


@dataclass
class Block:
    """Consecutive texts as indices into their distinct words."""

    words: np.ndarray
    tokens: np.ndarray
    trained: np.ndarray  # whether each token belongs to a training text

    @classmethod
    def of(cls, row: dict[str, pa.Scalar]) -> Block:
        held_out, lengths = (np.array(row[c].values) for c in ("held_out", "lengths"))
        return cls(_numbers(row["words"], "<u8"), _numbers(row["tokens"], "<u4"), np.repeat(~held_out, lengths))

    @property
    def before(self) -> np.ndarray:
        """The word before each token; a text starts after an end."""
        return np.append(0, self.tokens[:-1].astype(np.int64))

    def counts(self) -> np.ndarray:
        """How often each word occurs in training texts."""
        return np.bincount(self.tokens[self.trained], minlength=len(self.words))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: column[i] for name, column in zip(batch.schema.names, batch.columns)}


def _table(columns: dict[str, list], schema: str) -> pa.RecordBatch:
    kinds = {
        "long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "binary": pa.binary(),
        "array<long>": pa.list_(pa.int64()), "array<boolean>": pa.list_(pa.bool_()),
    }
    fields = dict(f.split(" ") for f in schema.split(", "))
    return pa.RecordBatch.from_arrays([pa.array(columns[c], kinds[k]) for c, k in fields.items()], list(fields))


def _make_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 32
    hashes: list[np.ndarray] = []
    docs: list[tuple[np.ndarray, ...]] = []

    def block() -> pa.RecordBatch:
        words, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
        doc_ids, held_out, lengths = (list(np.concatenate(c)) for c in zip(*docs))
        row = (number, len(words), doc_ids, held_out, lengths, words.tobytes(), tokens.astype("<u4").tobytes())
        return _table(dict(zip([f.split(" ")[0] for f in BLOCK_SCHEMA.split(", ")], [[v] for v in row])), BLOCK_SCHEMA)

    for batch in batches:
        ids, held = (np.array(batch.column(c).to_pylist(), object) for c in ("doc_id", "held_out"))
        for part in slices(batch.column("text"), lower=True):
            found, _, _, bounds = part.words()
            hashes.append(np.insert(found, bounds[1:], END))
            docs.append((ids[part.first : part.last], held[part.first : part.last], np.diff(bounds) + 1))
            if sum(map(len, hashes)) >= BLOCK_TOKENS:
                yield block()
                number, hashes, docs = number + 1, [], []
    if docs:
        yield block()


def _clustered_words(blocks: DataFrame, wanted: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent words, their classes, and how often one follows another.

    Every block reports its own most frequent words, twice as many as are
    wanted. The bigram counts that come to the driver are at most one per pair
    of clustered words.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block.of(row)
            counts = block.counts()
            most = np.argsort(-counts, kind="stable")[: 2 * wanted]
            yield _table({"word": block.words[most].view(np.int64), "n": counts[most]}, "word long, n long")

    reported = blocks.mapInArrow(report, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = reported.filter("n > 0").orderBy(F.desc("n"), "word").limit(wanted).collect()
    words = np.sort(np.array([r["word"] for r in top], np.int64).view(np.uint64))
    size = len(words) + 1

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for row in _rows(batches):
            block = Block.of(row)
            number = _positions(words, block.words)
            np.add.at(total, (number[block.before] * size + number[block.tokens])[block.trained], 1)
        seen = np.flatnonzero(total)
        yield _table({"pair": seen, "n": total[seen]}, "pair long, n long")

    counts = np.zeros(size * size, np.int64)
    found = blocks.mapInArrow(pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    counts = counts.reshape(size, size)
    classes = exchange_classes(counts, CLASSES)
    return words, np.append(classes, CLASSES), counts


def _positions(words: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted word stands in the sorted ``words``; their number if it doesn't."""
    at = np.searchsorted(words, wanted)
    found = at < len(words)
    found[found] = words[at[found]] == wanted[found]
    return np.where(found, at, len(words))


def _context_gains(classes: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """For each context and class, what a word seen there once adds to the text's
    likelihood (log, up to a constant) by being in that class."""
    table = np.full((CLASSES + 1, CLASSES + 1), 0.5)
    np.add.at(table, (classes[:, None], classes[None]), pairs)
    after = np.log(table / table.sum(axis=0))  # class after context, over the class's own size
    before = np.log(table.T / table.sum(axis=1))
    return np.concatenate([after[:, :CLASSES], before[:, :CLASSES]])


def _best_classes(asked: pa.Table, place: np.ndarray, count: int, gains: np.ndarray) -> np.ndarray:
    """The class that suits the contexts of each of ``count`` words best.

    Each row of ``asked`` holds the words of a block in order, with the contexts of
    each; ``place`` numbers the words of all rows. Contexts are many times the words,
    so only those of some words are put together at a time.
    """
    parts, at = [], 0
    for sizes, contexts, times in zip(*(asked.column(c) for c in ("sizes", "contexts", "times"))):
        sizes = _numbers(sizes, np.uint8)
        ends = np.append(0, np.cumsum(sizes, dtype=np.int64))
        parts.append((place[at : at + len(sizes)], sizes, ends, _numbers(contexts, np.uint8), _numbers(times, "<u4")))
        at += len(sizes)
    best = np.empty(count, np.uint8)
    for first in range(0, count, WORDS_AT_ONCE):
        last = min(first + WORDS_AT_ONCE, count)
        keys, weights = [], []
        for own, sizes, ends, contexts, times in parts:
            a, b = np.searchsorted(own, [first, last])
            keys.append(np.repeat((own[a:b] - first) * CONTEXTS, sizes[a:b]) + contexts[ends[a] : ends[b]])
            weights.append(times[ends[a] : ends[b]])
        seen = np.bincount(np.concatenate(keys), np.concatenate(weights), (last - first) * CONTEXTS)
        best[first:last] = np.argmax(seen.reshape(-1, CONTEXTS).astype(np.float32) @ gains, axis=1)
    return best


def _vocabulary(blocks: DataFrame, clustered: np.ndarray, classes: np.ndarray, pairs: np.ndarray) -> DataFrame:
    """Count and class of each word, as answers to the blocks that hold it.

    Rows without a ``block`` hold the vocabulary itself, a part in each.
    """
    entries = blocks.agg(F.sum("n_words")).first()[0] or 0
    shards = 1 + entries // SHARD_ENTRIES
    starts = np.array([(s << 64) // shards for s in range(shards)], np.uint64)
    gains = _context_gains(classes, pairs).astype(np.float32)
    schema = "shard long, block long, words binary, counts binary, sizes binary, contexts binary, times binary"

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block.of(row)
            near = classes[_positions(clustered, block.words)]
            kind = np.min_scalar_type(len(block.words) * CONTEXTS)
            before, here = block.before[block.trained].astype(kind), block.tokens[block.trained].astype(kind)
            keys = np.concatenate([here * CONTEXTS + near[before], before * CONTEXTS + CLASSES + 1 + near[here]])
            keys, times = np.unique(keys, return_counts=True)
            sizes = np.bincount(keys // CONTEXTS, minlength=len(block.words))
            at = np.append(np.searchsorted(block.words, starts), len(block.words))
            ends = np.concatenate([[0], np.cumsum(sizes)])[at]
            counts = block.counts()
            for shard in np.flatnonzero(np.diff(at)):
                own, seen = slice(at[shard], at[shard + 1]), slice(ends[shard], ends[shard + 1])
                yield _table(
                    {
                        "shard": [shard],
                        "block": [row["block"].as_py()],
                        "words": [block.words[own].tobytes()],
                        "counts": [counts[own].astype("<u4").tobytes()],
                        "sizes": [sizes[own].astype(np.uint8).tobytes()],
                        "contexts": [(keys[seen] % CONTEXTS).astype(np.uint8).tobytes()],
                        "times": [times[seen].astype("<u4").tobytes()],
                    },
                    schema,
                )

    def answer(asked: pa.Table) -> pa.Table:
        def joined(name: str, kind: str) -> np.ndarray:
            return np.concatenate([_numbers(v, kind) for v in asked.column(name)])

        words, place = np.unique(joined("words", "<u8"), return_inverse=True)
        counts = np.bincount(place, joined("counts", "<u4"), len(words)).astype(np.int64)
        best = _best_classes(asked, place, len(words), gains)
        known = _positions(clustered, words)
        best = np.where(known < len(clustered), classes[known], best).astype(np.uint8)
        best[counts == 0] = UNSEEN

        shard = asked.column("shard")[0].as_py()

        def reply(block: int | None, words: bytes | None, counts: np.ndarray, classes: np.ndarray) -> pa.RecordBatch:
            row = {"block": block, "shard": shard, "words": words, "counts": counts.astype("<i8").tobytes(), "classes": classes.tobytes()}
            return _table({name: [value] for name, value in row.items()}, REPLY_SCHEMA)

        replies, at = [reply(None, words.tobytes(), counts, best)], 0
        for block, own in zip(asked.column("block").to_pylist(), asked.column("words")):
            mine = place[at : at + len(own.as_buffer()) // 8]
            at += len(mine)
            replies.append(reply(block, None, counts[mine], best[mine]))
        return pa.Table.from_batches(replies)

    return stored(blocks.mapInArrow(ask, schema).groupBy("shard").applyInArrow(answer, REPLY_SCHEMA), "vocabulary")


@dataclass
class WordTotals:
    """Sums over the vocabulary: by class, tokens and distinct words; overall, the
    tokens, the distinct words and the share of a count that unseen words are given."""

    tokens: np.ndarray
    words: np.ndarray
    discount: float

    @classmethod
    def of(cls, vocabulary: DataFrame) -> WordTotals:
        schema = "class long, tokens long, words long, once long, twice long"

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in _rows(batches):
                counts, classes = _numbers(row["counts"], "<i8"), _numbers(row["classes"], np.uint8)
                sums = [np.bincount(classes, w, CLASSES + 1).astype(np.int64) for w in (counts, counts > 0, counts == 1, counts == 2)]
                names = ["tokens", "words", "once", "twice"]
                yield _table({"class": range(CLASSES + 1), **dict(zip(names, sums))}, schema)

        own = vocabulary.filter("block IS NULL").select("counts", "classes").mapInArrow(add, schema)
        rows = own.groupBy("class").agg(*[F.sum(c).alias(c) for c in ("tokens", "words", "once", "twice")]).collect()
        tokens, words = np.zeros(CLASSES), np.zeros(CLASSES)
        for r in rows:
            if r["class"] < CLASSES:
                tokens[r["class"]], words[r["class"]] = r["tokens"], r["words"]
        once, twice = (sum(r[c] for r in rows) for c in ("once", "twice"))
        return cls(tokens, words, once / (once + 2 * twice) if once and twice else 0.5)


def _score_words(blocks: DataFrame, vocabulary: DataFrame, totals: WordTotals) -> DataFrame:
    """Per text: its tokens' classes, and the parts of its scores that need no transitions."""
    n, distinct = totals.tokens.sum(), totals.words.sum()

    def score(block_rows: pa.Table, replies: pa.Table) -> pa.Table:
        (row,) = _rows(block_rows.to_batches())
        order = np.argsort(replies.column("shard").to_numpy())
        counts = np.concatenate([_numbers(replies.column("counts")[i], "<i8") for i in order.tolist()])
        classes = np.concatenate([_numbers(replies.column("classes")[i], np.uint8) for i in order.tolist()])
        base = np.log10((counts + 0.1) / (n + 0.1 * (distinct + 1)))
        known = counts > 0
        within = np.zeros(len(counts))
        within[known] = np.log10((counts[known] - totals.discount) / totals.tokens[classes[known]])
        tokens, lengths = _numbers(row["tokens"], "<u4"), np.array(row["lengths"].values)
        first = np.cumsum(lengths) - lengths
        sequence = classes[tokens].tobytes()
        return pa.Table.from_batches([_table(
            {
                "doc_id": row["doc_ids"].values,
                "held_out": row["held_out"].values,
                "n_tokens": lengths,
                "n_known": np.add.reduceat(known[tokens].astype(np.int64), first),
                "base_score": np.add.reduceat(base[tokens], first),
                "within_classes": np.add.reduceat(within[tokens], first),
                "classes": [sequence[a : a + k] for a, k in zip(first.tolist(), lengths.tolist())],
            },
            SCORED_SCHEMA,
        )])

    answers = vocabulary.filter("block IS NOT NULL").select("block", "shard", "counts", "classes")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, SCORED_SCHEMA)


def _steps(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Class pairs (before, here) of all tokens as one number, and where each text starts.

    Every text ends with the same token, so the class before a text's first word
    is the last one of any text.
    """
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset :][: len(column) + 1]
    here = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].astype(np.int64)
    return np.roll(here, 1) * (CLASSES + 1) + here, offsets[:-1] - offsets[0]


def _transitions(scored: DataFrame, totals: WordTotals) -> np.ndarray:
    """log10 probability of each class, and of an unseen word, after each class."""
    cells = (CLASSES + 1) ** 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.int64)
        for batch in batches:
            if batch.num_rows:
                total += np.bincount(_steps(batch.column("classes"))[0], minlength=cells)
        yield _table({"pair": range(cells), "n": total}, "pair long, n long")

    trained = scored.filter("NOT held_out").select("classes").mapInArrow(count, "pair long, n long")
    table = np.zeros(cells)
    for r in trained.groupBy("pair").agg(F.sum("n").alias("n")).collect():
        table[r["pair"]] = r["n"]
    table = table.reshape(CLASSES + 1, CLASSES + 1)[:, :CLASSES]
    if not totals.tokens.sum():
        return np.zeros((CLASSES + 1, CLASSES + 1))
    overall = totals.tokens / totals.tokens.sum()
    follows = (table + PRIOR_TOKENS * overall) / (table.sum(axis=1, keepdims=True) + PRIOR_TOKENS)
    unseen = totals.discount * totals.words / np.maximum(totals.tokens, 1)
    return np.log10(np.maximum(np.column_stack([follows, follows @ unseen]), 1e-300))


def score_texts(docs: DataFrame, held_out: Column | str = "held_out", clustered_words: int = CLUSTERED_WORDS) -> DataFrame:
    """Scores of every text under a model of the texts that are not held out.

    ``held_out`` is a boolean column of ``docs``; NULL counts as false. Texts are
    split into lower-cased words and one end; NULL text has the end alone. So many
    of the most frequent words as ``clustered_words`` says take part in the exchange.

    ======================= ==================================================
    ``doc_id, held_out``    as given
    ``n_tokens, n_known``   tokens of the text, and those that training texts hold
    ``train_tokens``        tokens of all training texts
    ``base_score``          log10 probability under single word counts
    ``score, perplexity``   log10 probability under the class model, and per token
    ======================= ==================================================

    Without any training text nothing is learnt and every score is 0.
    """
    held = F.coalesce(F.col(held_out) if isinstance(held_out, str) else held_out, F.lit(False))
    read = texts(docs.withColumn("__held", held), F.col("__held").alias("held_out"))
    with small_batches(docs.sparkSession):
        blocks = stored(read.mapInArrow(_make_blocks, BLOCK_SCHEMA), "blocks")
        vocabulary = _vocabulary(blocks, *_clustered_words(blocks, clustered_words))
        totals = WordTotals.of(vocabulary)
        scored = stored(_score_words(blocks, vocabulary, totals), "scored")
        transitions = _transitions(scored, totals).ravel()
    train_tokens = int(totals.tokens.sum())
    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double, perplexity double"
    )

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            steps, first = _steps(batch.column("classes"))
            score = np.add.reduceat(transitions[steps], first) + batch.column("within_classes").to_numpy()
            columns = {c: batch.column(c) for c in ("doc_id", "held_out", "n_tokens", "n_known", "base_score")}
            perplexity = 10 ** (-score / batch.column("n_tokens").to_numpy())
            columns |= {"train_tokens": [train_tokens] * len(score), "score": score, "perplexity": perplexity}
            yield _table(columns, schema)

    return scored.mapInArrow(finish, schema)
