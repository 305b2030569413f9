"""A small classification tree, grown by Gini impurity."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Node:
    share: float  # of positive rows
    column: int = -1
    threshold: float = 0.0
    below: Node | None = None
    above: Node | None = None


def grow(x: np.ndarray, y: np.ndarray, depth: int = 5, least: int = 1) -> Node:
    """Tree over ``x`` (rows by features) for 0/1 ``y``; splits fall midway between neighbouring values."""
    node = Node(float(y.mean()))
    best = (2 * node.share * (1 - node.share) * len(y) - 1e-9, -1, 0.0)
    if depth and len(set(y)) > 1:
        for c in range(x.shape[1]):
            values = np.unique(x[:, c])
            for t in (values[1:] + values[:-1]) / 2:
                left = x[:, c] <= t
                if min(left.sum(), (~left).sum()) < least:
                    continue
                impurity = sum(2 * y[s].mean() * (1 - y[s].mean()) * s.sum() for s in (left, ~left))
                if impurity < best[0]:
                    best = (impurity, c, float(t))
    _, c, t = best
    if c < 0:
        return node
    left = x[:, c] <= t
    return Node(node.share, c, t, grow(x[left], y[left], depth - 1, least), grow(x[~left], y[~left], depth - 1, least))


def predict(node: Node, x: np.ndarray) -> np.ndarray:
    """Share of positive training rows in the leaf that each row of ``x`` reaches."""
    if node.column < 0:
        return np.full(len(x), node.share)
    left = x[:, node.column] <= node.threshold
    out = np.empty(len(x))
    out[left], out[~left] = predict(node.below, x[left]), predict(node.above, x[~left])
    return out
