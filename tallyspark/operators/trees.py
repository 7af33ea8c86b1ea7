"""Regression trees, random forests and boosted trees on NumPy arrays, for fits within one task.

A daily series has about a thousand rows, too few to spread one tree over a cluster.  So a
tree is grown in one task, all nodes of a level at once, and Spark runs many trees or many
series side by side.  Splits are exact: every boundary between two different values of a
predictor is considered.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Trees whose values add up: for each tree its arrays of split column, threshold, first child and value."""

    start: float
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    #: Squared error that each column's splits removed.
    gains: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.start + _values(self.trees, x).sum(axis=1)


def _values(trees: list[tuple[np.ndarray, ...]], x: np.ndarray) -> np.ndarray:
    """Each tree's value for each row; all trees are descended together."""
    column, threshold, child, value = trees[0] if len(trees) == 1 else map(np.concatenate, zip(*trees, strict=True))
    root = np.cumsum([0, *(len(tree[0]) for tree in trees[:-1])])
    node, rows = np.zeros((len(x), len(trees)), np.int64) + root, np.arange(len(x))[:, None]
    while (inner := child[node] > 0).any():
        right = x[rows, column[node]] > threshold[node]
        node = np.where(inner, root + child[node] + right, node)
    return value[node]


def grow_tree(x: np.ndarray, order: np.ndarray, y: np.ndarray, weight: np.ndarray, columns: np.ndarray, depth: int,
              shrink: float = 0.0) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """One tree on rows with the given weights, and the squared error that each column removed.

    ``order`` has the rows in ascending order of each column of ``x``.  Only ``columns`` are
    split on.  A leaf's value is the weighted sum of ``y`` divided by its weight plus ``shrink``.
    """
    column, threshold, child = [np.zeros(1, np.int64)], [np.zeros(1)], [np.zeros(1, np.int64)]
    total, mass = [np.array([y @ weight])], [np.array([weight.sum()])]
    gains = np.zeros(x.shape[1])
    rows = order.T[columns]
    rows = rows[weight[rows] > 0].reshape(len(columns), -1)
    # Nodes of the present level are numbered from ``first``; rows lie in order of node, then value.
    node, first, size = np.zeros(len(x), np.int64), 0, 1
    for _ in range(depth):
        at = node[rows[0]]
        if not len(at):
            break
        ends = np.flatnonzero(np.diff(at, append=-1))
        starts = np.r_[0, ends[:-1] + 1]
        segment = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(at)]))
        here = at[starts]
        w, wy, values = weight[rows], (weight * y)[rows], x[rows, columns[:, None]]
        left_y, left_w = np.cumsum(wy, 1), np.cumsum(w, 1)
        left_y -= (left_y[:, starts] - wy[:, starts])[:, segment]
        left_w -= (left_w[:, starts] - w[:, starts])[:, segment]
        sum_y, sum_w = total[-1][here - first][segment], mass[-1][here - first][segment]
        inside = np.ones(len(at), bool)
        inside[ends] = False
        inside = inside & (values < np.roll(values, -1, axis=1))
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = left_y ** 2 / (left_w + shrink) + (sum_y - left_y) ** 2 / (sum_w - left_w + shrink) - sum_y ** 2 / (sum_w + shrink)
        gain = np.where(inside, gain, -1.0)
        best = np.maximum.reduceat(gain, starts, axis=1)
        choice = best.argmax(axis=0)
        best = best[choice, np.arange(len(starts))]
        places = np.where(gain[choice[segment], np.arange(len(at))] == best[segment], np.arange(len(at)), len(at))
        place = np.minimum.reduceat(places, starts)
        split = best > 1e-12 * np.maximum(np.abs(sum_y[starts]), 1)
        here, choice, place, best = here[split], choice[split], place[split], best[split]
        if not len(here):
            break
        np.add.at(gains, columns[choice], best)
        column[-1][here - first] = columns[choice]
        threshold[-1][here - first] = (values[choice, place] + values[choice, place + 1]) / 2
        # Between neighbouring numbers the middle may be rounded up to the upper one.
        threshold[-1][here - first] = np.where(threshold[-1][here - first] < values[choice, place + 1], threshold[-1][here - first], values[choice, place])
        child[-1][here - first] = first + size + 2 * np.arange(len(here))
        inner = np.zeros(size, bool)
        inner[here - first] = True
        live = node >= first
        live[live] = inner[node[live] - first]
        parent = node[live] - first
        node[live] = child[-1][parent] + (x[live, column[-1][parent]] > threshold[-1][parent])
        first, size = first + size, 2 * len(here)
        of_level = np.where(node >= first, node - first, 0)
        now = np.where(node >= first, weight, 0)
        total.append(np.bincount(of_level, now * y, size))
        mass.append(np.bincount(of_level, now, size))
        column.append(np.zeros(size, np.int64))
        threshold.append(np.zeros(size))
        child.append(np.zeros(size, np.int64))
        rows = rows[node[rows] >= first].reshape(len(columns), -1)
        rows = np.take_along_axis(rows, np.argsort(node[rows], axis=1, kind="stable"), 1)
    value = np.concatenate(total) / np.maximum(np.concatenate(mass) + shrink, 1e-12)
    return (np.concatenate(column), np.concatenate(threshold), np.concatenate(child), value), gains


def fit_forest(x: np.ndarray, y: np.ndarray, seeds: list[int], depth: int) -> Trees:
    """A tree on a bootstrap sample for each seed, with every predictor considered at each split.

    The trees' values are summed, so divide predictions by their number.
    """
    order, columns = np.argsort(x, axis=0, kind="stable"), np.arange(x.shape[1])
    trees, gains = [], np.zeros(x.shape[1])
    for seed in seeds:
        weight = np.bincount(np.random.default_rng(seed).integers(len(y), size=len(y)), minlength=len(y)).astype(float)
        tree, gain = grow_tree(x, order, y, weight, columns, depth)
        trees.append(tree)
        gains += gain / max(gain.sum(), 1e-300)
    return Trees(0.0, trees, gains)


def fit_boosted(x: np.ndarray, y: np.ndarray, rounds: int = 500, rate: float = 0.05, depth: int = 6, row_share: float = 0.8,
                predictor_share: float = 0.8, shrink: float = 1.0, seed: int = 42) -> Trees:
    """Trees fitted one after another to what is left of ``y`` around its mean.

    Each tree, the first included, sees a new share of the rows and of the predictors and
    adds ``rate`` times its values.
    """
    draw = np.random.default_rng(seed)
    order, start = np.argsort(x, axis=0, kind="stable"), float(y.mean())
    left, trees, gains = y - start, [], np.zeros(x.shape[1])
    n_rows, n_columns = max(1, round(len(y) * row_share)), max(1, round(x.shape[1] * predictor_share))
    for _ in range(rounds):
        weight = np.zeros(len(y))
        weight[draw.permutation(len(y))[:n_rows]] = 1
        columns = np.sort(draw.permutation(x.shape[1])[:n_columns])
        (column, threshold, child, value), gain = grow_tree(x, order, left, weight, columns, depth, shrink)
        trees.append((column, threshold, child, rate * value))
        left = left - _values(trees[-1:], x)[:, 0]
        gains += gain
    return Trees(start, trees, gains)
