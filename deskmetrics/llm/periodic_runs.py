"""Stretches of text that repeat themselves, found as their words arrive.

Words are numbered as they are appended. Whenever a block of ``2 ** k`` words is
complete, a catcher takes it over and listens while the words after the next
block's start arrive: with each appended word, the newest ``2 ** k`` words are
compared with the block. If they are equal, the distance between the two is the
period ``q`` of a square, ``2 ** k <= q < 2 ** (k + 1)``. A stretch of three or
more periods always holds such a block whose copy lies inside the stretch, so one
catcher per size and word finds every one of them.

Squares of one period caught by neighbouring blocks merge into a run; its two
ends lie less than a block away and are found by comparing ever shorter suffixes.
Blocks are compared by 64-bit hashes built from those of their halves. All texts
of a slice are worked through together, a size at a time, each text closed by a
word that occurs nowhere else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deskmetrics.llm.tables import texts
from deskmetrics.llm.word_codes import coded_words
from deskmetrics.llm.words import IS_SPACE, mix, slices

LEAST_WORDS = 24
LEAST_PERIODS = 3
RUNS_TYPE = "array<struct<start:long,length:long,period:long>>"

_STEP = np.uint64(0x9E3779B97F4A7C15)
# Hashes of longer blocks are not kept; ends are then found in steps of this size.
_LONGEST_KEPT = 12


def _extend(kept: list[np.ndarray], left: np.ndarray, right: np.ndarray, forward: bool) -> np.ndarray:
    """How many words from ``left`` on equal those from ``right`` on; without
    ``forward``, how many words before them do."""
    found = np.zeros(len(left), np.int64)
    for level in range(len(kept) - 1, -1, -1):
        hashes, size = kept[level], 1 << level
        active = np.arange(len(left))
        while len(active):
            shift = found[active] if forward else -found[active] - size
            a, b = left[active] + shift, right[active] + shift
            inside = (a >= 0) & (b < len(hashes))
            active, a, b = active[inside], a[inside], b[inside]
            active = active[hashes[a] == hashes[b]]
            found[active] += size
    return found


def find_runs(
    words: np.ndarray, longest: int, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS
) -> np.ndarray:
    """Rows of start, end and smallest period, by start and period, of every run.

    ``words`` are numbers standing for words and ``longest`` is the length of the
    longest text in them. Only runs of ``least_words`` words and ``least_periods``
    (three or more) periods count.
    """
    hashes = mix(words.astype(np.uint64))
    kept: list[np.ndarray] = []
    runs = [np.zeros((0, 3), np.int64)]
    size = 1
    while least_periods * size <= longest:
        # The catcher of block i compares it with what starts in block i + 1.
        heard = hashes[size:]
        caught = np.flatnonzero(heard == np.repeat(hashes[::size], size)[: len(heard)])
        if len(caught):
            block = caught // size * size
            period = caught + size - block
            order = np.lexsort((block, period))
            block, period = block[order], period[order]
            opens = np.ones(len(block) + 1, bool)
            opens[1:-1] = (np.diff(period) != 0) | (np.diff(block) != size)
            first, last, period = block[opens[:-1]], block[opens[1:]] + size, period[opens[:-1]]
            start = first - _extend(kept, first, first + period, forward=False)
            end = last + _extend(kept, last, last + period, forward=True) + period
            long_enough = end - start >= np.maximum(least_words, least_periods * period)
            runs.append(np.stack([start, end, period], 1)[long_enough])
        if size <= 1 << _LONGEST_KEPT:
            kept.append(hashes)
        if len(hashes) <= size:
            break
        hashes = mix(hashes[:-size] * _STEP + hashes[size:])
        size *= 2
    found = np.concatenate(runs)
    # A run also repeats at multiples of its period: keep the smallest.
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    new = np.ones(len(found), bool)
    new[1:] = (np.diff(found[:, :2], axis=0) != 0).any(1)
    found = found[new]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in batches:
        for piece in slices(batch.column("text"), lower=False):
            words = coded_words(piece, ~IS_SPACE[piece.data])
            bounds, count = words.bounds, len(words.codes)
            texts_here = piece.last - piece.first
            # Each text is closed by a word of its own.
            text_of = np.repeat(np.arange(texts_here), np.diff(bounds))
            closed = np.empty(count + texts_here, np.int64)
            closed[np.arange(count) + text_of] = words.codes
            closed[bounds[1:] + np.arange(texts_here)] = len(words.names) + np.arange(texts_here)
            start, end, period = find_runs(closed, int(np.diff(bounds).max(initial=0))).T
            owner = np.searchsorted(bounds[1:] + np.arange(texts_here), start)
            start, end = start - owner, end - owner

            change = np.zeros(count + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, end, -1)
            keep = np.cumsum(change[:-1]) == 0
            letters = np.zeros(len(piece.data) + 1, np.int64)
            np.add.at(letters, words.starts[keep], 1)
            np.add.at(letters, words.ends[keep], -1)
            stays = np.cumsum(letters[:-1]) > 0
            # One space after every kept word but the last of its text.
            followed = np.flatnonzero(keep)
            followed = followed[:-1][text_of[followed[:-1]] == text_of[followed[1:]]]
            data = piece.data.copy()
            data[words.ends[followed]] = 0x20
            stays[words.ends[followed]] = True
            ends = np.concatenate([[0], np.cumsum(stays, dtype=np.int64)])[piece.offsets]
            collapsed = pa.Array.from_buffers(
                pa.large_string(), texts_here, [None, pa.py_buffer(ends), pa.py_buffer(data[stays])]
            )
            rows = pa.StructArray.from_arrays(
                [start - bounds[owner], end - start, period], names=["start", "length", "period"]
            )
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(owner, np.arange(texts_here + 1)), pa.int32()), rows
            )
            yield pa.record_batch(
                [
                    batch.column("doc_id").slice(piece.first, texts_here),
                    lists.cast(run_type),
                    collapsed.cast(pa.string()),
                ],
                names=["doc_id", "runs", "collapsed"],
            )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``runs``, by start and period,
    and ``collapsed``, the text with each run cut to its first period.

    Words are separated by white space and compared exactly. A run is a stretch
    of words that repeats with smallest period ``q``, at least three times and 24
    words long, and that no neighbouring word continues; start, length and period
    are in words. A word stays unless some run holds it after that run's first
    ``q`` words; the kept words are joined by single spaces.

    NULL and empty texts have no runs and an empty ``collapsed``. Repeated rows are
    each answered, other columns are ignored, and an empty table gives an empty
    one. A task holds the hashes of one slice of texts, or of one long text: about
    25 times its size.
    """
    return texts(docs).mapInArrow(_collapse, f"doc_id long, runs {RUNS_TYPE}, collapsed string")
