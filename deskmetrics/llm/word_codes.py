"""Words of many texts at once, as small numbers that stand for them exactly."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from deskmetrics.llm.words import TextSlice


@dataclass
class CodedWords:
    """Words of a slice of texts: ``names[codes[i]]`` is word ``i``, which covers
    the bytes ``starts[i]`` to ``ends[i]``; text ``t`` has the words ``bounds[t]``
    to ``bounds[t + 1]``."""

    codes: np.ndarray
    names: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def coded_words(piece: TextSlice, inside: np.ndarray) -> CodedWords:
    """The runs of ``inside`` bytes, equal ones under equal codes."""
    starts, ends = piece.pieces(inside)
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=offsets[1:])
    letters = piece.data[inside]
    words = pa.Array.from_buffers(
        pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]
    ).dictionary_encode()
    codes = words.indices.to_numpy().astype(np.int64)
    return CodedWords(codes, words.dictionary, starts, ends, np.searchsorted(starts, piece.offsets))
