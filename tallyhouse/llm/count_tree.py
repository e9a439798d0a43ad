"""An R-tree over count vectors that finds the pairs which may overlap enough.

A set whose tokens are dealt to groups by a hash is a point: its token
counts per group.  The overlap of two sets is at most the sum of the
smaller counts of each group, and the overlap with anything in a box is at
most that sum against the box's upper corner.  Boxes that stay below what
a similarity needs are left out with all they hold.
"""

from __future__ import annotations

import numpy as np

#: Points or boxes in a box.
FANOUT = 16
#: Coordinates of the searches that descend together.
_TOGETHER = 2048


def _tiled(points: np.ndarray) -> np.ndarray:
    """An order that puts similar points side by side: by size in slabs, then by the coordinate that varies most."""
    order = np.argsort(points.sum(axis=1), kind="stable")
    slab = FANOUT * max(1, int(np.sqrt(len(points) / FANOUT)))
    for at in range(0, len(points), slab):
        part = order[at : at + slab]
        widest = int(points[part].var(axis=0).argmax())
        order[at : at + slab] = part[np.argsort(points[part, widest], kind="stable")]
    return order


class CountTree:
    """Boxes over ``points``, one row of group counts for each set."""

    def __init__(self, points: np.ndarray) -> None:
        self.order = _tiled(points)
        corner, least = points[self.order], points.sum(axis=1)[self.order]
        self.levels = [(corner, least)]
        while len(corner) > FANOUT:
            cuts = np.arange(0, len(corner), FANOUT)
            corner, least = np.maximum.reduceat(corner, cuts), np.minimum.reduceat(least, cuts)
            self.levels.append((corner, least))

    def pairs(self, share: float, parts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of points (by number, each once) whose sets may have a Jaccard similarity of ``share``.

        Pairs of points with equal ``parts`` are known to belong together and are left out.
        One point of each other pair is outside the largest part, so only those points search.
        """
        points, sizes = self.levels[0]
        parts = np.unique(self.order if parts is None else parts[self.order], return_inverse=True)[1]
        asks = parts != np.bincount(parts).argmax()
        asking = np.flatnonzero(asks)
        together = max(1, _TOGETHER // points.shape[1])
        firsts, seconds = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for begin in range(0, len(asking), together):
            top = len(self.levels[-1][0])
            query = np.repeat(asking[begin : begin + together], top)
            node = np.tile(np.arange(top), len(query) // top)
            for depth in reversed(range(len(self.levels))):
                corner, least = self.levels[depth]
                bound = np.minimum(points[query], corner[node]).sum(axis=1)
                # overlap >= share * union, where union = both sizes - overlap
                fits = bound * (1 + share) >= share * (sizes[query] + least[node]) - 1e-6
                query, node = query[fits], node[fits]
                if depth:
                    below = len(self.levels[depth - 1][0])
                    query = np.repeat(query, FANOUT)
                    node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                    query, node = query[node < below], node[node < below]
            once = ((query < node) | ~asks[node]) & (parts[query] != parts[node])
            firsts.append(self.order[query[once]])
            seconds.append(self.order[node[once]])
        return np.concatenate(firsts), np.concatenate(seconds)
