"""Words of many texts at once, as 64-bit hashes.

A word is a run of bytes other than space and the control characters 9 to 13,
so words, lines and windows of words can be counted and compared with numpy
over a whole slice of texts instead of one Python string at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_STEP = 0x9E3779B97F4A7C15 | 1
_U64 = np.uint64

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a one-to-one mapping)."""
    z = values + _U64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> _U64(27))) * _U64(0x94D049BB133111EB)
    return z ^ (z >> _U64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=_U64))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def rising(base: int) -> np.ndarray:
        steps = np.full(size, base, _U64)
        steps[0] = 1
        return np.cumprod(steps)

    return rising(_STEP), rising(pow(_STEP, -1, 1 << 64))


@dataclass
class TextSlice:
    """Some consecutive texts of a batch: rows ``first`` to ``last`` (exclusive)."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    @cached_property
    def _sums(self) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, _U64)
        np.cumsum(_BYTE_VALUE[self.data] * _powers(self._size)[0][: len(self.data)], out=sums[1:])
        return sums

    @property
    def _size(self) -> int:
        return 1 << max(20, int(len(self.data)).bit_length())

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of each byte range, the same wherever the bytes stand."""
        whole = (self._sums[ends] - self._sums[starts]) * _powers(self._size)[1][starts]
        return mix(whole ^ (ends - starts).astype(_U64))

    def pieces(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of ``inside`` bytes, cut where a text ends."""
        size = len(self.data)
        cut = np.zeros(size + 1, bool)
        cut[self.offsets] = True
        before = np.empty(size + 1, bool)
        before[0], before[1:] = False, inside
        after = np.empty(size + 1, bool)
        after[-1], after[:-1] = False, inside
        starts = np.flatnonzero(after & (cut | ~before))
        ends = np.flatnonzero(before & (cut | ~after))
        return starts, ends

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hashes, starts and ends of all words, and where each text's words begin
        in them (one more entry than texts)."""
        starts, ends = self.pieces(~IS_SPACE[self.data])
        return self.hashes(starts, ends), starts, ends, np.searchsorted(starts, self.offsets)

    def count_words(self) -> np.ndarray:
        starts, _ = self.pieces(~IS_SPACE[self.data])
        return np.diff(np.searchsorted(starts, self.offsets))

    def totals(self, marks: np.ndarray) -> np.ndarray:
        """Sum of a per-byte mark over each text."""
        sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def slices(column: pa.Array, lower: bool, size: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The column's texts in slices of about ``size`` bytes, never cutting a text.

    With ``lower``, the letters A to Z are read as a to z.
    """
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset :][: len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        part = data[offsets[first] : offsets[last]]
        yield TextSlice(first, last, _LOWER[part] if lower else part, offsets[first : last + 1] - offsets[first])
        first = last


def windows(hashes: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words, and a mask of those within one text.

    Entry ``i`` covers words ``i`` to ``i + length - 1``.
    """
    count = max(0, len(hashes) - length + 1)
    joined = np.zeros(count, _U64)
    for k in range(length):
        joined = joined * _U64(_STEP) + hashes[k : k + count]
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return mix(joined), text[:count] == text[length - 1 :] if count else np.zeros(0, bool)
