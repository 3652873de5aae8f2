"""BK-trees over 64-bit fingerprints, built and searched level by level in NumPy.

A node's children are keyed by their Hamming distance to it. By the triangle
inequality, a search at distance ``d`` from a node only follows the edges from
``d - radius`` to ``d + radius``.
"""

from __future__ import annotations

import numpy as np


class BKForest:
    """One tree for each shard; ``shards`` numbers the shard of every value."""

    def __init__(self, values: np.ndarray, shards: np.ndarray):
        self.values, self.shards = values, shards
        parents, edges, nodes = [], [], []
        members = np.argsort(shards, kind="stable")
        group = shards[members]
        parent, edge = np.full(len(members), -1), np.zeros(len(members), np.int64)
        while len(members):
            first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            nodes.append(members[first])
            parents.append(parent[first])
            edges.append(edge[first])
            node = np.repeat(members[first], np.diff(np.append(first, len(members))))
            rest = np.ones(len(members), bool)
            rest[first] = False
            members, parent = members[rest], node[rest]
            edge = distance(values[members], values[parent])
            order = np.lexsort((edge, parent))
            members, parent, edge = members[order], parent[order], edge[order]
            group = parent * 65 + edge
        self.roots = nodes[0] if nodes else np.zeros(0, np.int64)
        node, parent, edge = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (nodes, parents, edges))
        order = np.argsort(parent * 65 + edge, kind="stable")
        self.children, self.keys = node[order], (parent * 65 + edge)[order]

    def neighbours(self, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of different positions in one shard within ``radius``, each in both orders."""
        root_of = np.zeros(int(self.shards.max(initial=0)) + 1, np.int64)
        root_of[self.shards[self.roots]] = self.roots
        query = np.arange(len(self.values))
        node = root_of[self.shards]
        found: list[tuple[np.ndarray, np.ndarray]] = []
        while len(query):
            apart = distance(self.values[query], self.values[node])
            near = (apart <= radius) & (query != node)
            found.append((query[near], node[near]))
            low = np.searchsorted(self.keys, node * 65 + np.maximum(apart - radius, 0))
            high = np.searchsorted(self.keys, node * 65 + np.minimum(apart + radius, 64), "right")
            counts = high - low
            offsets = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
            node = self.children[np.repeat(low, counts) + offsets]
            query = np.repeat(query, counts)
        left, right = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (query, node)
        return left, right


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Bits that differ; of a signed number NumPy would count those of its absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def lowest_reachable(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each position the smallest one reachable over links given in both orders."""
    lowest = np.arange(size)
    while True:
        before = lowest.copy()
        np.minimum.at(lowest, left, lowest[right])
        lowest = lowest[lowest]
        if (lowest == before).all():
            return lowest
