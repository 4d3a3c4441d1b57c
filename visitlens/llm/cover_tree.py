"""Exact search for the highest inner products with two cover trees.

A node's centre is one of its own points and stays the centre of one child;
sibling centres lie more than half the node's radius apart.  Two nodes,
one of queries and one of candidates, bound every inner product between their
points.  A pair of nodes is passed over once that bound is below the worst of
the queries' current k-th scores.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Children of a node at most; a node that needs more to halve its radius is split again one level below.
FAN = 8
LEAF = 256
#: Leaves of the tree over queries are smaller: all queries of a leaf share one bound.
QUERY_LEAF = 16
#: Added to bounds, as a share of the largest product they can hold: far more than rounding can change.
SLACK = 1e-9


def spread(points: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Centres among the points, each farther than half the first one's radius from those before it,
    until ``most`` are chosen or all points are that near to one; with each point's nearest centre."""
    centres, owner = [0], np.zeros(len(points), np.int64)
    far = np.linalg.norm(points - points[0], axis=1)
    enough = far.max() / 2
    while len(centres) < most and (far > enough).any():
        new = int((far > enough).argmax())
        d = np.linalg.norm(points - points[new], axis=1)
        closer = d < far
        owner[closer], far[closer] = len(centres), d[closer]
        centres.append(new)
    return np.array(centres), owner


@dataclass
class Node:
    centre: np.ndarray
    radius: float
    start: int
    end: int
    children: list["Node"] = field(default_factory=list)

    def __post_init__(self):
        self.norm = float(np.linalg.norm(self.centre))


@dataclass
class CoverTree:
    """Points (whole numbers held as floats) in the order of the tree's leaves, with their identifiers."""

    ids: np.ndarray
    points: np.ndarray
    leaf: int = LEAF

    def __post_init__(self):
        self.order = np.arange(len(self.ids))
        self.root = self._grow(0, len(self.ids), 0)
        self.ids, self.points = self.ids[self.order], self.points[self.order]

    def _grow(self, start: int, end: int, centre: int) -> Node:
        """The node of the rows from start to end, with the given one of them as its centre."""
        rows = self.order[start:end]
        rows[[0, centre]] = rows[[centre, 0]]
        here = self.points[rows]
        radius = float(np.linalg.norm(here - here[0], axis=1).max())
        node = Node(here[0], radius, start, end)
        if end - start > self.leaf and radius > 0:
            centres, owner = spread(here, FAN)
            by_owner = np.argsort(owner, kind="stable")
            self.order[start:end] = rows[by_owner]
            sizes = np.bincount(owner, minlength=len(centres))
            for c, size in enumerate(sizes):
                place = int(np.flatnonzero(by_owner[start - node.start:start - node.start + size] == centres[c])[0])
                node.children.append(self._grow(start, start + int(size), place))
                start += int(size)
        return node


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers held as floats."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


class Best:
    """The k best candidates of each query so far, best first, ties to the smaller identifier."""

    def __init__(self, queries: np.ndarray, k: int, floor: np.ndarray):
        """``floor``: a score that at least k candidates of each query are known to reach."""
        self.queries, self.k, self.floor = queries, k, floor
        self.scores = np.full((len(queries), k), np.iinfo(np.int64).min)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def worst(self, start: int, end: int) -> int:
        return int(np.maximum(self.scores[start:end, -1], self.floor[start:end]).min())

    def offer(self, start: int, end: int, ids: np.ndarray, scores: np.ndarray) -> None:
        """Candidates for the queries from start to end; a query is no candidate of its own."""
        lowest = np.iinfo(np.int64).min
        scores = np.where(self.queries[start:end, None] == ids, lowest, scores)
        rows = start + np.flatnonzero((scores.max(axis=1) >= np.maximum(self.scores[start:end, -1], self.floor[start:end])))
        if len(rows):
            s = np.hstack([self.scores[rows], scores[rows - start]])
            i = np.hstack([self.ids[rows], np.where(scores[rows - start] == lowest, np.iinfo(np.int64).max, ids)])
            order = np.lexsort((i, -s.astype(float), ), axis=1)[:, :self.k] if np.abs(s[s > lowest]).max(initial=0) < 2**53 else \
                np.stack([np.lexsort((b, ~a))[:self.k] for a, b in zip(s, i)])
            self.scores[rows], self.ids[rows] = np.take_along_axis(s, order, axis=1), np.take_along_axis(i, order, axis=1)


def search(queries: CoverTree, data: CoverTree, best: Best) -> int:
    """Offers every candidate that can be among the best of a query; returns how many products were taken."""
    taken, open_ = 0, [(queries.root, data.root)]
    while open_:
        q, d = open_.pop()
        reach = q.radius * d.norm + d.radius * q.norm + q.radius * d.radius
        if float(q.centre @ d.centre) + reach + SLACK * (q.norm + q.radius) * (d.norm + d.radius) < best.worst(q.start, q.end):
            continue
        if not q.children and not d.children:
            best.offer(q.start, q.end, data.ids[d.start:d.end], products(queries.points[q.start:q.end], data.points[d.start:d.end]))
            taken += (q.end - q.start) * (d.end - d.start)
        elif not d.children or q.children and q.radius > d.radius:
            open_ += [(child, d) for child in q.children]
        else:
            near = np.array([c.centre for c in d.children]) @ q.centre
            open_ += [(q, d.children[i]) for i in np.argsort(near, kind="stable")]  # the most promising is looked at first
    return taken
