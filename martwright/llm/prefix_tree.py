"""Groups of similar n-gram sets, found with a prefix tree.

The n-grams of all sets are put in one order, most widely held first, and each
set is stored as a path of the tree; n-grams held by exactly the same sets form
one edge with a weight.  A set is compared with all others by walking the tree
level by level: sets that begin alike share the overlap counted so far, and a
subtree is left as soon as the n-grams that remain cannot reach the wanted
similarity.  Sets that share none of their rarest n-grams cannot be
linked and go into different trees.
"""

from __future__ import annotations

import numpy as np


def _paths(sets: list[np.ndarray]) -> tuple[list[list[int]], np.ndarray]:
    """Each set as increasing edge numbers, and the number of n-grams of every edge."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    grams, gram = np.unique(np.concatenate(sets), return_inverse=True)
    by_gram = np.argsort(gram, kind="stable")
    starts = np.searchsorted(gram[by_gram], np.arange(len(grams)))
    # The sum of random numbers of its holders tells which sets hold an n-gram.
    marks = np.random.default_rng(11).integers(1, 1 << 63, len(sets), dtype=np.uint64)
    holders = np.add.reduceat(marks[owner[by_gram]], starts)
    held = np.diff(np.append(starts, len(gram)))
    _, first, edge = np.unique(holders, return_index=True, return_inverse=True)
    rank = np.empty(len(first), dtype=np.int64)
    rank[np.argsort(-held[first], kind="stable")] = np.arange(len(first))
    steps = np.unique(owner * len(rank) + rank[edge[gram]])
    cuts = np.searchsorted(steps, np.arange(1, len(sets)) * len(rank))
    return [part.tolist() for part in np.split(steps % len(rank), cuts)], np.bincount(rank[edge])


class PrefixTree:
    """The paths of ``sets`` as arrays over nodes; node 0 is the root."""

    def __init__(self, sets: list[np.ndarray]):
        self.paths, self.weight = _paths(sets)
        sizes = [len(s) for s in sets]
        parent, edge, level, size, ends = [0], [0], [0], [0], []
        trail: list[int] = []
        before: list[int] = []
        for member in sorted(range(len(sets)), key=self.paths.__getitem__):
            path = self.paths[member]
            same = next((k for k, (a, b) in enumerate(zip(path, before)) if a != b), min(len(path), len(before)))
            del trail[same:]
            for k in range(same, len(path)):
                parent.append(trail[-1] if trail else 0)
                edge.append(path[k])
                level.append(k + 1)
                size.append(sizes[member])
                trail.append(len(parent) - 1)
            ends.append((member, trail[-1]))
            before = path
        self.parent, self.edge = np.array(parent), np.array(edge)
        order = np.argsort(level, kind="stable")
        self.levels = np.split(order, np.flatnonzero(np.diff(np.array(level)[order])) + 1)[1:]
        self.members, self.end = map(np.array, zip(*ends))
        self.sizes = np.array(sizes)
        # Sizes of the smallest and largest set below each node, and n-grams on the way to it.
        self.smallest = np.full(len(parent), np.iinfo(np.int64).max)
        self.largest = np.zeros(len(parent), dtype=np.int64)
        np.minimum.at(self.smallest, self.end, self.sizes[self.members])
        np.maximum.at(self.largest, self.end, self.sizes[self.members])
        self.depth = np.zeros(len(parent), dtype=np.int64)
        for nodes in self.levels:
            self.depth[nodes] = self.depth[self.parent[nodes]] + self.weight[self.edge[nodes]]
        for nodes in reversed(self.levels):
            np.minimum.at(self.smallest, self.parent[nodes], self.smallest[nodes])
            np.maximum.at(self.largest, self.parent[nodes], self.largest[nodes])

    def similar(self, member: int, percent: int) -> np.ndarray:
        """Members whose sets share ``percent`` % of the union with the set of ``member``."""
        size, path = self.sizes[member], self.paths[member]
        own = np.zeros(len(self.weight), dtype=np.int64)
        own[path] = self.weight[path]
        left = size - np.cumsum(own)
        shared = np.full(len(self.parent), -1)
        shared[0] = 0
        for nodes in self.levels:
            nodes = nodes[shared[self.parent[nodes]] >= 0]
            if not len(nodes):
                break
            edges = self.edge[nodes]
            overlap = shared[self.parent[nodes]] + own[edges]
            most = overlap + np.minimum(left[edges], self.largest[nodes] - self.depth[nodes])
            open_ = (100 + percent) * most >= percent * (size + np.maximum(self.smallest[nodes], most))
            shared[nodes[open_]] = overlap[open_]
        met = shared[self.end]
        return self.members[(met >= 0) & ((100 + percent) * met >= percent * (size + self.sizes[self.members]))]


def _classes(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """Members of each class of sets that may be linked, those that share most first.

    With n-grams in one order, rarest first, two linked sets have one in common
    among the first of both; how many of these count follows from the sizes.
    """
    sizes = np.array([len(s) for s in sets])
    lengths = np.sort(sizes)
    # The smallest partner that is not too small for a link, and the overlap with it.
    partner = lengths[np.searchsorted(lengths, -(-percent * sizes // 100))]
    overlap = -(-percent * (sizes + partner) // (100 + percent))
    owner = np.repeat(np.arange(len(sets)), sizes)
    gram = np.unique(np.concatenate(sets), return_inverse=True)[1]
    held = np.bincount(gram)[gram]
    order = np.lexsort((gram, held, owner))
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    first = order[(place <= (sizes - overlap)[owner]) & (held[order] > 1)]
    owners, grams = owner[first], gram[first]
    label = np.arange(len(sets))
    while True:
        least = np.full(gram.max() + 1, len(sets))
        np.minimum.at(least, grams, label[owners])
        met = label.copy()
        np.minimum.at(met, owners, least[grams])
        met = met[met]
        if (met == label).all():
            break
        label = met
    common = np.bincount(owner, weights=held) / sizes
    members = np.lexsort((-common, label))
    return np.split(members, np.flatnonzero(np.diff(label[members])) + 1)


def similar_groups(sets: list[np.ndarray], percent: int = 80) -> np.ndarray:
    """For each non-empty set, a number that stands for its group.

    Two sets are linked when 100 * intersection >= ``percent`` * union; groups
    are the sets connected by links.  Every set holds distinct values.  In each
    class sets are compared with all others until each one outside the largest
    group has been: a link between two groups always has an end outside the largest.
    """
    groups = np.arange(len(sets))
    for members in _classes(sets, percent):
        if len(members) > 1:
            groups[members] = members[_class_groups([sets[k] for k in members], percent)]
    return groups


def _class_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    tree, waiting = PrefixTree(sets), np.ones(len(sets), dtype=bool)
    group = np.arange(len(sets))
    while True:
        largest = np.bincount(group).argmax()
        outside = np.flatnonzero(waiting & (group != largest))
        if not len(outside):
            return group
        member = outside[0]
        waiting[member] = False
        met = np.unique(group[np.append(tree.similar(member, percent), member)])
        group[np.isin(group, met)] = met[0]
