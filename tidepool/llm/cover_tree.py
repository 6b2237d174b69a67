"""Cover trees of unit vectors, and the traversal of two trees at once.

A node is a vector and everything below it, which lies within the node's
radius. Its children are vectors of the node at least half that radius apart,
the node's own vector first, and each other vector goes below a child within
half the radius. Levels are therefore nested, and radii at least halve from
level to level. Radii are the measured ones, so a vector that stands alone has
radius 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

CHUNK = 256  # vectors compared at once with all others
LEAST_RADIUS = 0.01  # nodes within it have every vector as a child
SINGLE = 1e-5  # more than single-precision products of unit vectors are off by
DOUBLE = 1e-12  # the same for distances in double precision


@dataclass
class Tree:
    """``points`` in tree order, where each node's stand together, its own first.

    Node ``k`` holds ``points[start[k]:end[k]]`` and has the children
    ``child[k]`` to ``until[k]`` (excluded). The first ``tops`` nodes have no parent.
    """
    points: np.ndarray
    order: np.ndarray
    start: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    until: np.ndarray
    tops: int


def net(points: np.ndarray, radius: float) -> np.ndarray:
    """For each of ``points`` the index of its leader, which lies within ``radius``; leaders lead themselves.

    No two leaders are within ``radius`` of each other, and the first point is one.
    """
    near, n = 1 - radius * radius / 2, len(points)
    leader, leaders, found = np.arange(n), np.empty_like(points), []
    for at in range(0, n, CHUNK):
        chunk = points[at:at + CHUNK]
        rest = np.arange(len(chunk))
        if found:
            likeness = chunk @ leaders[:len(found)].T
            best = likeness.argmax(axis=1)
            covered = likeness[rest, best] >= near
            leader[at:at + CHUNK][covered] = np.array(found)[best[covered]]
            rest = rest[~covered]
        close = chunk[rest] @ chunk[rest].T >= near
        free = np.ones(len(rest), bool)
        for i in range(len(rest)):
            if free[i]:
                leaders[len(found)] = chunk[rest[i]]
                found.append(at + rest[i])
                led = free & close[i]
                leader[at + rest[led]] = leader[at + rest[i]] = found[-1]
                free &= ~led
    return leader


def build(points: np.ndarray, radius: float) -> Tree:
    """A tree whose top nodes are a net of ``radius``."""
    single, order = points.astype(np.float32), np.arange(len(points))
    start, end, radii, child, until = [], [], [], [], []

    def add(lo: int, hi: int, within: float) -> None:
        """Nodes for a net of the points at ``lo`` to ``hi`` of the order."""
        members = order[lo:hi]
        leader = net(single[members], within) if within > LEAST_RADIUS / 2 else np.arange(hi - lo)
        by = np.lexsort((leader != np.arange(hi - lo), leader))
        far = np.linalg.norm(points[members] - points[members[leader]], axis=1)[by]
        first = np.flatnonzero(np.diff(leader[by], prepend=-1))
        order[lo:hi] = members[by]
        start.extend((lo + first).tolist())
        end.extend((lo + np.append(first[1:], hi - lo)).tolist())
        radii.extend(np.maximum.reduceat(far, first).tolist())

    if len(points):
        add(0, len(points), radius)
    tops = len(start)
    k = 0
    while k < len(start):
        child.append(len(start))
        if radii[k] > 0:
            add(start[k], end[k], radii[k] / 2)
        until.append(len(start))
        k += 1
    return Tree(points[order], order, *map(np.array, (start, end, radii, child, until)), tops)


def linked_nodes(a: Tree, b: Tree, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Node pairs ``(i of a, j of b)`` that together hold every pair of vectors of ``cosine`` or more, each once.

    Going down both trees, a pair of nodes is dropped if their radii leave no
    room for a link, is taken whole if they leave room for nothing else, and
    is otherwise replaced by the children of the wider node. Pairs of single
    vectors are decided by their cosine in double precision.
    """
    reach, most = float(np.sqrt(2 - 2 * cosine)), max(1024, (1 << 21) // max(a.points.shape[1], 1))
    heads = [t.points[t.start[:t.tops]].astype(np.float32) for t in (a, b)]
    wide = b.radius[:b.tops].astype(np.float32) + np.float32(reach)
    for at in range(0, a.tops, CHUNK):
        room = a.radius[at:min(at + CHUNK, a.tops), None].astype(np.float32) + wide
        i, j = np.nonzero(heads[0][at:at + CHUNK] @ heads[1].T + room * room / 2 >= 1 - SINGLE)
        stack = [(i + at, j)]
        while stack:
            i, j = stack.pop()
            if len(i) > most:
                stack += [(i[:most], j[:most]), (i[most:], j[most:])]
                continue
            p, q = a.points[a.start[i]], b.points[b.start[j]]
            apart, radii = np.linalg.norm(p - q, axis=1), a.radius[i] + b.radius[j]
            linked = np.where(radii == 0, np.einsum("ij,ij->i", p, q) >= cosine, apart + radii <= reach - DOUBLE)
            yield i[linked], j[linked]
            open_ = ~linked & (radii > 0) & (apart - radii <= reach + DOUBLE)
            i, j = i[open_], j[open_]
            first = a.radius[i] >= b.radius[j]
            stack += _halves(a, i[first], j[first], most) + [(y, x) for x, y in _halves(b, j[~first], i[~first], most)]


def _halves(tree: Tree, nodes: np.ndarray, others: np.ndarray, most: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The pairs with every node of ``tree`` replaced by its children, in runs of about ``most``."""
    out, n = [], tree.until[nodes] - tree.child[nodes]
    cuts = np.flatnonzero(np.diff(n.cumsum() // most, prepend=0))
    for lo, hi in zip([0, *cuts], [*cuts, len(nodes)]):
        if hi > lo:
            m = n[lo:hi]
            ahead = np.arange(m.sum()) - np.repeat(m.cumsum() - m, m)
            out.append((np.repeat(tree.child[nodes[lo:hi]], m) + ahead, np.repeat(others[lo:hi], m)))
    return out
