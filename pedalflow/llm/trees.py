"""Trees of Spark ML models as plain values: nodes to evaluate, paths to read as rules."""

from __future__ import annotations

from math import isqrt
from typing import NamedTuple

import numpy as np


class Node(NamedTuple):
    """A split (go left if the feature is at most ``threshold``), or a leaf with ``feature`` -1."""

    feature: int
    threshold: float
    left: int
    right: int
    value: float


def max_bins(rows: int) -> int:
    """The ``maxBins`` with which Spark takes split values from all of so many rows.

    It reads 10,000 rows for them, or ``maxBins`` squared if that is more.  The square has to
    be a 32-bit integer, so beyond two billion rows it reads two billion.
    """
    return 32 if rows <= 10_000 else min(isqrt(rows) + 1, 46_340)


def nodes(tree) -> list[Node]:
    """The nodes of a fitted Spark ML tree; the root comes first."""
    out: list[Node | None] = []

    def add(node) -> int:
        at = len(out)
        out.append(None)
        if node.getClass().getSimpleName() == "LeafNode":
            out[at] = Node(-1, 0.0, -1, -1, node.prediction())
        else:
            split = node.split()
            out[at] = Node(split.featureIndex(), split.threshold(), add(node.leftChild()), add(node.rightChild()), 0.0)
        return at

    add(tree._call_java("rootNode"))
    return out


def paths(tree: list[Node]) -> list[tuple[tuple[int, bool, float], ...]]:
    """The conditions (feature, at most, threshold) on the way to every node but the root.

    Conditions on the same feature and side are merged into the narrower one.
    """
    found = []

    def walk(at: int, way: dict[tuple[int, bool], float]) -> None:
        if way:
            found.append(tuple(sorted((feature, below, limit) for (feature, below), limit in way.items())))
        node = tree[at]
        if node.feature >= 0:
            for below, child in ((True, node.left), (False, node.right)):
                old = way.get((node.feature, below), node.threshold)
                limit = min(old, node.threshold) if below else max(old, node.threshold)
                walk(child, way | {(node.feature, below): limit})

    walk(0, {})
    return found


def evaluate(tree: list[Node], features: np.ndarray) -> np.ndarray:
    """The leaf value that each row of ``features`` reaches."""
    feature, threshold, left, right, value = (np.array(x) for x in zip(*tree))
    at = np.zeros(len(features), np.int64)
    while (on := np.flatnonzero(feature[at] >= 0)).size:
        here = at[on]
        at[on] = np.where(features[on, feature[here]] <= threshold[here], left[here], right[here])
    return value[at]
