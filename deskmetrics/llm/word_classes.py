"""Word classes by exchange: words that stand between the same neighbours share a class."""

from __future__ import annotations

import numpy as np


def _entropy_terms(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1.0))


def exchange_classes(pairs: np.ndarray, classes: int, rounds: int = 20) -> np.ndarray:
    """The class of each word, from how often each word follows each other.

    ``pairs[v, w]`` counts ``w`` right after ``v``. The last row and column stand
    for all words that are not clustered; they keep a class of their own, with
    number ``classes``, from which the others start too. Each word in turn, the most
    frequent first, moves to the class that makes the class bigrams of the text
    most likely, until no word moves.
    """
    pairs = pairs.astype(float)
    words = len(pairs) - 1
    own = np.full(words + 1, classes)
    table = np.zeros((classes + 1, classes + 1))
    np.add.at(table, (own[:, None], own[None]), pairs)

    def shift(at: int, after: np.ndarray, before: np.ndarray, itself: float, sign: int) -> None:
        table[at] += sign * after
        table[:, at] += sign * before
        table[at, at] += sign * itself

    for _ in range(rounds):
        moved = False
        for w in np.argsort(-pairs[:, :-1].sum(axis=0), kind="stable"):
            old, itself = own[w], pairs[w, w]
            after = np.bincount(own, pairs[w], classes + 1)
            before = np.bincount(own, pairs[:, w], classes + 1)
            after[old] -= itself
            before[old] -= itself
            shift(old, after, before, itself, -1)

            now, each = _entropy_terms(table), np.diag(table)
            gain = (_entropy_terms(table + after) - now).sum(axis=1)
            gain += (_entropy_terms(table + before[:, None]) - now).sum(axis=0)
            # The class's pairs with itself were counted once as a row and once as a column.
            gain += _entropy_terms(each + after + before + itself) + _entropy_terms(each)
            gain -= _entropy_terms(each + after) + _entropy_terms(each + before)
            for totals, more in ((table.sum(axis=1), after), (table.sum(axis=0), before)):
                gain -= _entropy_terms(totals + more.sum() + itself) - _entropy_terms(totals)
            best = int(np.argmax(gain[:classes]))
            if old < classes and gain[best] <= gain[old] + 1e-6:
                best = old
            moved |= best != old
            own[w] = best
            shift(best, after, before, itself, 1)
        if not moved:
            break
    return own[:-1]
