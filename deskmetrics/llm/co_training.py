"""A quality classifier from few labels: two views of a page that teach each other.

One classifier reads the words of a text, the other only what surrounds them:
the page's metadata and layout. In each round, what one view is sure about
becomes a label for the other. Both are then calibrated on labelled pages kept
out of training, and one score combines them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.words import TextSlice, slices

LABELLED_PAGES = 8_000  # used for training at most, about
POOL_PAGES = 4_000  # unlabelled pages that the views label for each other; more of them drown the given labels
ROUNDS = 3
SURE = 0.98
FEATURE_BITS = 18
TELLING = 4.0
BIASES = 24
WORD_STARTS = (4, 5)  # bytes of each word that also count, so that inflected forms share a weight
METADATA_FEATURES = 64


def _bytes(text: bytes | range) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(text)] = True
    return found


_CAPITALS = _bytes(range(ord("A"), ord("Z") + 1))
_LETTERS = _CAPITALS | _bytes(range(ord("a"), ord("z") + 1)) | _bytes(range(0x80, 0x100))
_SPACES = _bytes(b" \t\n\r\x0b\x0c")
_DIGITS = _bytes(b"0123456789")
_SIGNS = ~(_LETTERS | _SPACES | _DIGITS | _bytes(b".,;:'\""))
_LAYOUT = [_CAPITALS, _DIGITS, _SIGNS, _SPACES, _bytes(b"\n")]


@dataclass
class Rows:
    """Sparse rows: the features of row ``i`` start at ``starts[i]``."""

    features: np.ndarray
    values: np.ndarray
    starts: np.ndarray

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Weighted sum of each row; every row has at least one feature."""
        return np.add.reduceat(weights[self.features] * self.values, self.starts)

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts)), np.diff(np.append(self.starts, len(self.features))))

    def take(self, rows: np.ndarray) -> Rows:
        ends = np.append(self.starts, len(self.features))
        sizes = ends[rows + 1] - ends[rows]
        starts = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(ends[rows] - starts, sizes)
        return Rows(self.features[at], self.values[at], starts)


def _word_features(part: TextSlice) -> Rows:
    """The distinct words, word beginnings and runs of signs of each text."""
    shift = np.uint64(64 - FEATURE_BITS)
    starts, ends = part.pieces(_LETTERS[part.data])
    found = [(starts, ends), part.pieces(_SIGNS[part.data])]
    for size in WORD_STARTS:
        longer = ends - starts > size
        found.append((starts[longer], starts[longer] + size))
    # One feature for each doubling of the length gives every size of text its own bias.
    text = np.arange(len(part.offsets) - 1) << FEATURE_BITS
    keys = [text | np.minimum(np.log2(np.diff(part.offsets) + 1).astype(np.int64), BIASES - 1)]
    for a, b in found:
        owner = np.searchsorted(part.offsets, a, side="right") - 1
        keys.append((owner << FEATURE_BITS) | (part.hashes(a, b) >> shift).astype(np.int64))
    keys = np.unique(np.concatenate(keys))
    return Rows(keys & ((1 << FEATURE_BITS) - 1), np.ones(len(keys)), np.searchsorted(keys, text))


def _metadata_features(part: TextSlice, layout: TextSlice, metadata: np.ndarray) -> Rows:
    """A bias, hashed metadata values, and the length and layout of each page: shares of
    kinds of characters, and of words that repeat the one before."""
    count = len(metadata)
    size = np.diff(layout.offsets)
    shares = [layout.totals(mark[layout.data]) / np.maximum(size, 1) for mark in _LAYOUT]
    hashes, _, _, bounds = part.words()
    again = np.concatenate([[0], np.cumsum(hashes[1:] == hashes[:-1]), [0]])[: len(hashes) + 1]
    last = np.maximum(bounds[1:] - 1, bounds[:-1])
    stutter = (again[last] - again[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)
    measured = [np.ones(count), np.log1p(size) / 10, *(np.sqrt(s) for s in (*shares, stutter))]
    width = len(measured) + metadata.shape[1]
    features = np.empty((count, width), np.int64)
    values = np.ones((count, width))
    features[:, : len(measured)] = np.arange(len(measured))
    values[:, : len(measured)] = np.column_stack(measured)
    features[:, len(measured) :] = len(measured) + metadata % (METADATA_FEATURES - len(measured))
    return Rows(features.ravel(), values.ravel(), np.arange(count) * width)


def _views(batch: pa.RecordBatch, metadata: Sequence[str]) -> Iterator[tuple[int, int, Rows, Rows]]:
    """First and last row of each slice of the batch, and its two views."""
    text = batch.column("text")
    hashed = np.column_stack([batch.column(m).to_numpy() for m in metadata]) if metadata else np.zeros((len(text), 0), np.int64)
    for part, layout in zip(slices(text, lower=True), slices(text, lower=False)):
        own = slice(part.first, part.last)
        yield part.first, part.last, _word_features(part), _metadata_features(part, layout, hashed[own])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _telling(rows: Rows, labels: np.ndarray, size: int) -> np.ndarray:
    """Features found clearly more often with one label: the log of the ratio is at
    least TELLING standard errors from zero. The biases always count."""
    seen = np.bincount(rows.features, minlength=size)
    good = np.bincount(rows.features, labels[rows.owners], size)
    bad, n_good = seen - good, labels.sum()
    ratio = np.log((good + 0.5) / (n_good + 1)) - np.log((bad + 0.5) / (len(labels) - n_good + 1))
    telling = np.abs(ratio) >= TELLING * np.sqrt(1 / (good + 0.5) + 1 / (bad + 0.5))
    telling[:BIASES] = True
    return telling


def _fit_words(rows: Rows, labels: np.ndarray) -> np.ndarray:
    """Weights of the word features; those that tell nothing stay zero."""
    size = 1 << FEATURE_BITS
    chosen = _telling(rows, labels, size)
    number, keep = np.cumsum(chosen) - 1, chosen[rows.features]
    sizes = np.bincount(rows.owners[keep], minlength=len(rows.starts))
    few = Rows(number[rows.features[keep]], rows.values[keep], np.cumsum(sizes) - sizes)
    weights = np.zeros(size)
    weights[chosen] = _fit(few, labels, int(chosen.sum()), 1e-5)
    return weights


def _fit_metadata(rows: Rows, labels: np.ndarray) -> np.ndarray:
    return _fit(rows, labels, METADATA_FEATURES, 1e-6)


def _fit(rows: Rows, labels: np.ndarray, size: int, strength: float, steps: int = 300) -> np.ndarray:
    """Weights of a logistic regression, by gradient steps scaled to each weight (Adam)."""
    weights, speed, scale = np.zeros(size), np.zeros(size), np.zeros(size)
    owners = rows.owners
    for step in range(1, steps + 1):
        error = (_sigmoid(rows.sums(weights)) - labels) / len(labels)
        slope = np.bincount(rows.features, error[owners] * rows.values, size) + strength * weights
        speed += 0.1 * (slope - speed)
        scale += 0.01 * (slope**2 - scale)
        weights -= 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    return weights


def _calibrate(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Bias and weights that turn columns of scores into log-odds of the label (Newton steps)."""
    x = np.column_stack([np.ones(len(scores)), scores])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = _sigmoid(x @ w)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-4 * len(x) * np.eye(len(w))
        w -= np.linalg.solve(curve, x.T @ (p - labels) + 1e-4 * len(x) * w)
    return w


@dataclass
class TwoViews:
    """Weights of both views and of their combination."""

    words: np.ndarray
    metadata: np.ndarray
    combined: np.ndarray

    def raw(self, words: Rows, metadata: Rows) -> np.ndarray:
        return np.column_stack([words.sums(self.words), metadata.sums(self.metadata)])

    def score(self, words: Rows, metadata: Rows) -> np.ndarray:
        raw = self.raw(words, metadata)
        return _sigmoid(self.combined[0] + raw @ self.combined[1:])


def co_train(views: tuple[Rows, Rows], labels: np.ndarray) -> TwoViews:
    """Train on rows labelled 1 or 0; rows labelled -1 form the pool.

    Every fourth labelled row only calibrates. Without labels of both kinds there
    is nothing to tell apart, and every score is the share of good labels (one
    half without any).
    """
    labelled, pool = np.flatnonzero(labels >= 0), np.flatnonzero(labels < 0)
    share = labels[labelled].mean() if len(labelled) else 0.5
    held, known = labelled[::4], np.setdiff1d(labelled, labelled[::4])
    if len({*labels[held]}) < 2 or len({*labels[known]}) < 2:
        bias = np.log((share + 1e-3) / (1 - share + 1e-3))
        return TwoViews(np.zeros(1 << FEATURE_BITS), np.zeros(METADATA_FEATURES), np.array([bias, 0.0, 0.0]))
    taught = [(np.zeros(0, np.int64), np.zeros(0))] * 2
    for _ in range(ROUNDS):
        weights, lessons = [], []
        for view, fit, (rows, given) in zip(views, (_fit_words, _fit_metadata), taught):
            w = fit(view.take(np.concatenate([known, rows])), np.concatenate([labels[known], given]))
            weights.append(w)
            slope = _calibrate(view.take(held).sums(w)[:, None], labels[held])
            sure = _sigmoid(slope[0] + slope[1] * view.take(pool).sums(w)) if len(pool) else np.zeros(0)
            certain = (sure >= SURE) | (sure <= 1 - SURE)
            lessons.append((pool[certain], (sure[certain] > 0.5).astype(float)))
        if all(np.array_equal(a[0], b[0]) for a, b in zip(taught, reversed(lessons))):
            break
        taught = lessons[::-1]  # each view learns what the other is sure of
    model = TwoViews(*weights, np.zeros(3))
    model.combined = _calibrate(model.raw(*(v.take(held) for v in views)), labels[held])
    return model


def _sampled(rows: DataFrame, wanted: int) -> DataFrame:
    """About ``wanted`` rows, chosen by a hash of text and id."""
    draw = F.pmod(F.xxhash64("text", "doc_id", F.lit(1)), F.lit(1 << 30))
    return rows.filter(draw < min(1.0, wanted / max(1, rows.count())) * (1 << 30))


def _read(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    hashed = [F.pmod(F.xxhash64(F.lit(m), F.col(m)), F.lit(1 << 30)).alias(f"__{m}") for m in metadata]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), *hashed)


def train(docs: DataFrame, labels: DataFrame, metadata: Sequence[str], pool_pages: int = POOL_PAGES) -> TwoViews:
    """Train on a bounded sample of ``docs`` and the 0/1 ``good`` that ``labels`` gives for ``doc_id``.

    Where labels of an id disagree, the worst counts; NULL labels are left out.
    """
    known = labels.groupBy("doc_id").agg(F.min(F.col("good").cast("int")).alias("good")).filter("good IS NOT NULL")
    pages, names = _read(docs, metadata), [f"__{m}" for m in metadata]
    given = _sampled(pages.join(known, "doc_id"), LABELLED_PAGES)
    pool = _sampled(pages.join(known, "doc_id", "left_anti"), pool_pages).withColumn("good", F.lit(-1))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words, about in _views(batch, names):
                values = [
                    batch.column("doc_id").slice(first, last - first),
                    batch.column("good").slice(first, last - first),
                    pa.ListArray.from_arrays(np.append(words.starts, len(words.features)).astype(np.int32), words.features.astype(np.int32)),
                    pa.array(about.features.reshape(last - first, -1).tolist(), pa.list_(pa.int32())),
                    pa.array(about.values.reshape(last - first, -1).tolist(), pa.list_(pa.float64())),
                ]
                yield pa.RecordBatch.from_arrays(values, ["doc_id", "good", "words", "about", "measured"])

    schema = "doc_id long, good int, words array<int>, about array<int>, measured array<double>"
    rows = given.unionByName(pool).mapInArrow(features, schema).toArrow().sort_by("doc_id").combine_chunks()

    def sparse(column: str, values: str | None = None) -> Rows:
        lists = rows.column(column).combine_chunks()
        flat = lists.flatten().to_numpy().astype(np.int64)
        weights = rows.column(values).combine_chunks().flatten().to_numpy() if values else np.ones(len(flat))
        sizes = np.array(lists.value_lengths())
        return Rows(flat, weights, np.cumsum(sizes) - sizes)

    return co_train((sparse("words"), sparse("about", "measured")), rows.column("good").to_numpy().astype(float))


def classify(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = ("lang", "source")) -> DataFrame:
    """``doc_id``, ``word_score``, ``metadata_score``, ``score`` and ``kept`` of every document.

    The first two are each view's log-odds; ``score`` is the combined probability
    that the document is good, and ``kept`` tells whether it reaches one half.
    ``metadata`` names the columns of ``docs`` that describe the page; NULL is a
    value like any other. NULL and empty texts are scored by the rest.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels, metadata))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words, about in _views(batch, [f"__{m}" for m in metadata]):
                raw, total = model.value.raw(words, about), model.value.score(words, about)
                columns = [batch.column("doc_id").slice(first, last - first), *map(pa.array, (*raw.T, total, total >= 0.5))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "word_score", "metadata_score", "score", "kept"])

    schema = "doc_id long, word_score double, metadata_score double, score double, kept boolean"
    return _read(docs, metadata).mapInArrow(score, schema)
