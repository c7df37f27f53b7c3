"""A generalised additive model of feature lookup tables, with tables for pairs of features.

Every feature is cut into bins and has one table of log-odds by bin. The tables
are grown by boosting one feature after the other, over and over, each time with
a shallow tree on the feature's bins. Then the pairs of features that explain
most of what is left get two-dimensional tables in the same way. A score is the
sum of the looked-up values.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class AdditiveModel:
    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edge, features[:, k], side="right") for k, edge in enumerate(self.edges)], 1)

    def probability(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        total = np.full(len(features), self.base)
        for k, table in enumerate(self.tables):
            total += table[bins[:, k]]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-total))


def _best_cut(gradient: np.ndarray, weight: np.ndarray, smoothing: float) -> tuple[float, int]:
    """Gain and position of the best cut of a row of bins in two."""
    left_g, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    right_g, right_w = gradient.sum() - left_g, weight.sum() - left_w
    gain = left_g ** 2 / (left_w + smoothing) + right_g ** 2 / (right_w + smoothing)
    if not len(gain):
        return 0.0, 0
    best = int(np.argmax(gain))
    return float(gain[best] - gradient.sum() ** 2 / (weight.sum() + smoothing)), best + 1


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int, smoothing: float) -> np.ndarray:
    """Values per bin of a regression tree of ``depth`` levels over one- or two-dimensional bins."""
    if depth:
        cuts = [_best_cut(gradient.sum(tuple(a for a in range(gradient.ndim) if a != axis)),
                          weight.sum(tuple(a for a in range(weight.ndim) if a != axis)), smoothing)
                for axis in range(gradient.ndim)]
        axis = int(np.argmax([gain for gain, _ in cuts]))
        gain, at = cuts[axis]
        if gain > 1e-9:
            parts = zip(np.split(gradient, [at], axis), np.split(weight, [at], axis))
            return np.concatenate([_shallow_tree(g, w, depth - 1, smoothing) for g, w in parts], axis)
    return np.full(gradient.shape, gradient.sum() / (weight.sum() + smoothing))


def fit_additive(features: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 120, rate: float = 0.15,
                 pairs: int = 6, smoothing: float = 5.0) -> AdditiveModel:
    """Fit the model to 0/1 labels. Without examples of both classes it scores the smoothed share of ones."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(column) else np.empty(0)
             for column in features.T]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(edge) + 1) for edge in edges])
    if labels.min(initial=1) == labels.max(initial=0):
        return model
    binned = model.bins(features)
    total = np.full(len(labels), model.base)

    def grouped(cells: np.ndarray, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return (np.bincount(cells, labels - chance, int(np.prod(shape))).reshape(shape),
                np.bincount(cells, chance * (1 - chance), int(np.prod(shape))).reshape(shape))

    def boost(columns: list[np.ndarray], tables: list[np.ndarray]) -> None:
        nonlocal total
        for _ in range(rounds):
            for cells, table in zip(columns, tables):
                step = rate * _shallow_tree(*grouped(cells, table.shape), 2, smoothing)
                table += step
                total = total + step.ravel()[cells]

    boost(list(binned.T), model.tables)
    cells_of = lambda a, b: binned[:, a] * len(model.tables[b]) + binned[:, b]
    gains = []
    for a in range(len(edges)):
        for b in range(a + 1, len(edges)):
            gradient, weight = grouped(cells_of(a, b), (len(model.tables[a]), len(model.tables[b])))
            gains.append((float((_shallow_tree(gradient, weight, 2, smoothing) * gradient).sum()), a, b))
    model.pairs = [(a, b) for _, a, b in sorted(gains, reverse=True)[:pairs]]
    model.pair_tables = [np.zeros((len(model.tables[a]), len(model.tables[b]))) for a, b in model.pairs]
    boost([cells_of(a, b) for a, b in model.pairs], model.pair_tables)
    return model
