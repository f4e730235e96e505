from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from deskmetrics.llm.words import slices, windows

TEXTS = ["", "One two  TWO\n", "two", "\t \x0b", "über ÜBER\x1cx one", "a" * 3000, "one two two", " two"]


def expected(text: str) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def test_words_equal_the_pattern_for_any_slice_size():
    for size in (1, 20, 1 << 20):
        seen: dict[int, str] = {}
        for part in slices(pa.array(TEXTS), lower=True, size=size):
            hashes, starts, ends, bounds = part.words()
            for i in range(part.last - part.first):
                own = range(bounds[i], bounds[i + 1])
                found = [part.data[starts[k] : ends[k]].tobytes().decode() for k in own]
                assert found == expected(TEXTS[part.first + i])
                for k, word in zip(own, found):
                    assert seen.setdefault(int(hashes[k]), word) == word
        assert len(seen) == len({w for t in TEXTS for w in expected(t)})


def test_sliced_columns_and_windows():
    column = pa.array(TEXTS).slice(6)
    (part,) = slices(column, lower=False)
    hashes, _, _, bounds = part.words()
    joined, within = windows(hashes, bounds, 2)
    assert list(within) == [True, True, False]
    assert len(np.unique(joined)) == 2
