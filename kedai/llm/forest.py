"""Random-projection trees over vectors: fitting, leaf lookup and search by priority."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Tree:
    """Inner nodes with a plane each; a negative child ``-k - 1`` is leaf ``k``."""

    directions: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    leaves: int

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        node = np.zeros(len(vectors), np.int64) if len(self.thresholds) else np.full(len(vectors), -1)
        while (inner := np.flatnonzero(node >= 0)).size:
            at = node[inner]
            side = np.einsum("ij,ij->i", vectors[inner], self.directions[at]) > self.thresholds[at]
            node[inner] = self.children[at, side.astype(np.int64)]
        return -node - 1


def fit_tree(sample: np.ndarray, leaf_rows: int, rng: np.random.Generator) -> Tree:
    """Split the sample at the median along the line between two random members until leaves are small."""
    directions, thresholds, children = [], [], []
    leaves = 0

    def grow(rows: np.ndarray) -> int:
        nonlocal leaves
        if len(rows) > leaf_rows:
            a, b = sample[rng.choice(rows, 2, replace=False)]
            along = sample[rows] @ (a - b)
            middle = np.median(along)
            upper = along > middle
            if upper.any() and not upper.all():
                node = len(directions)
                directions.append(a - b)
                thresholds.append(middle)
                children.append([0, 0])
                children[node] = [grow(rows[~upper]), grow(rows[upper])]
                return node
        leaves += 1
        return -leaves

    grow(np.arange(len(sample)))
    width = sample.shape[1] if sample.ndim == 2 else 0
    return Tree(np.array(directions).reshape(len(directions), width), np.array(thresholds),
                np.array(children, np.int64).reshape(-1, 2), leaves)


def search_leaves(trees: list[Tree], query: np.ndarray, wanted: int, sizes: list[np.ndarray],
                  enough: int) -> list[tuple[int, int]]:
    """The ``wanted`` most promising (tree, leaf) pairs of all trees together, or more.

    Goes on until the leaves of one tree hold ``enough`` vectors, which are
    distinct because a tree files each vector once, or until no leaf is left.
    ``sizes`` has the number of vectors in every leaf of every tree.

    One queue holds the open branches of every tree. A branch's priority is the
    smallest distance to a plane that the query lies on the wrong side of.
    """
    margins = [tree.directions @ query - tree.thresholds for tree in trees]
    queue = [(-np.inf, number, 0 if len(tree.thresholds) else -1) for number, tree in enumerate(trees)]
    found: list[tuple[int, int]] = []
    held = [0] * len(trees)
    while queue and (len(found) < wanted or max(held) < enough):
        priority, number, node = heapq.heappop(queue)
        while node >= 0:
            margin = margins[number][node]
            near, far = trees[number].children[node][::-1 if margin > 0 else 1]
            heapq.heappush(queue, (max(priority, abs(margin)), number, int(far)))
            node = int(near)
        found.append((number, -node - 1))
        held[number] += int(sizes[number][-node - 1])
    return found
