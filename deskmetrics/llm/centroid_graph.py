"""Balanced cluster centres, and a graph over them that finds the nearest ones."""

from __future__ import annotations

import numpy as np

LINKS = 16
AT_ONCE = 4  # centres whose links one search step follows
LOOKED_AT = 32  # centres that a search looks at, at least, for each one it returns
STEP_ROWS = 1024


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * points @ centres.T


def balanced_centres(points: np.ndarray, count: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """``count`` centres with about as many points each.

    Each round moves every centre to the mean of its points; a centre with more
    points than its share is made to look farther away in the next round.
    """
    centres = points[np.random.default_rng(seed).choice(len(points), count, replace=False)]
    handicap = np.zeros(count, points.dtype)
    near, least = np.empty(len(points), np.int64), np.empty(len(points), points.dtype)
    for _ in range(rounds):
        # All distances at once would take points times centres of memory.
        for first in range(0, len(points), STEP_ROWS):
            far = _squared_distances(points[first : first + STEP_ROWS], centres)
            least[first : first + STEP_ROWS] = far.min(axis=1)
            near[first : first + STEP_ROWS] = np.argmin(far + handicap, axis=1)
        sizes = np.bincount(near, minlength=count)
        handicap += 0.1 * least.mean() * (sizes * count / len(points) - 1)
        order = np.argsort(near, kind="stable")
        filled = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[filled]
        centres[filled] = np.add.reduceat(points[order], starts) / sizes[filled, None]
    return centres


class CentroidGraph:
    """Centres linked to their nearest ones and to a few far ones."""

    def __init__(self, centres: np.ndarray):
        self.centres = centres
        count, near = len(centres), min(LINKS, len(centres))
        self.links = np.empty((count, 2 * near), np.int64)
        for first in range(0, count, STEP_ROWS):
            far = _squared_distances(centres[first : first + STEP_ROWS], centres)
            self.links[first : first + STEP_ROWS, :near] = np.argpartition(far, near - 1, axis=1)[:, :near]
        # Links that double their reach lead from any centre to any other in few steps.
        leaps = count // 2 ** np.arange(1, near + 1)
        self.links[:, near:] = (np.arange(count)[:, None] + leaps) % count

    def nearest(self, points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """About the ``count`` nearest centres of each point, nearest first, and their distances."""
        count = min(count, len(self.centres))
        search = self._search if LOOKED_AT * count < len(self.centres) else self._compare
        parts = [search(points[i : i + STEP_ROWS], count) for i in range(0, len(points), STEP_ROWS)]
        if not parts:
            return np.empty((0, count), np.int64), np.empty((0, count))
        return tuple(np.concatenate(side)[:, :count] for side in zip(*parts))

    def _compare(self, points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centres by looking at all of them."""
        far = _squared_distances(points, self.centres)
        near = np.argpartition(far, count - 1, axis=1)[:, :count]
        near = np.take_along_axis(near, np.argsort(np.take_along_axis(far, near, axis=1), axis=1), axis=1)
        return near, np.sqrt(np.maximum(np.take_along_axis(far, near, axis=1), 0))

    def _search(self, points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search of all points at once: follow the links of the best centres
        found so far until all of those kept were followed."""
        total, rows = len(self.centres), np.arange(len(points))[:, None]
        kept = min(total, max(2 * count, 2 * LINKS))
        found = np.broadcast_to(np.linspace(0, total - 1, kept).astype(np.int64), (len(points), kept))
        norms = (self.centres**2).sum(1)

        def distances(nodes: np.ndarray) -> np.ndarray:
            shared = np.einsum("pnd,pd->pn", self.centres[nodes], points)
            return norms[nodes] - 2 * shared

        far, followed = distances(found), np.zeros(found.shape, bool)
        while not followed.all():
            best = np.argsort(np.where(followed, np.inf, far), axis=1)[:, :AT_ONCE]
            followed = followed.copy()
            followed[rows, best] = True
            more = np.sort(self.links[found[rows, best]].reshape(len(points), -1), axis=1)
            known = (more[:, :, None] == found[:, None]).any(axis=2)
            known[:, 1:] |= more[:, 1:] == more[:, :-1]
            found = np.concatenate([found, more], axis=1)
            far = np.concatenate([far, np.where(known, np.inf, distances(more))], axis=1)
            followed = np.concatenate([followed, known], axis=1)
            keep = np.argpartition(far, kept - 1, axis=1)[:, :kept]
            found, far, followed = found[rows, keep], far[rows, keep], followed[rows, keep]
        order = np.argsort(far, axis=1)[:, :count]
        squared = far[rows, order] + (points**2).sum(1)[:, None]
        return found[rows, order], np.sqrt(np.maximum(squared, 0))
