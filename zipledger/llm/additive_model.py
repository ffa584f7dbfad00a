"""A generalised additive model with pairwise interactions, for two classes.

Features are cut into bins by quantiles.  Boosting goes round the features in
a cycle.  Each turn fits one shallow tree to the current gradients over the
bins of a single feature and adds it to that feature's lookup table, so the
model stays a sum of tables that can be read and plotted.  The pairs of
features whose joint tables explain most of what is left then get tables of
their own in the same way.  A score adds up one entry of each table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

BINS = 64
PAIR_BINS = 8
ROUNDS = 150
PAIR_ROUNDS = 60
PAIRS = 8
RATE = 0.1
DEPTH = 2
SMOOTHING = 5.0


def best_cut(gradients: np.ndarray, weights: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut between neighbouring bins."""
    left_g, left_w = np.cumsum(gradients)[:-1], np.cumsum(weights)[:-1]
    all_g, all_w = gradients.sum(), weights.sum()
    gains = (
        left_g**2 / (left_w + SMOOTHING)
        + (all_g - left_g) ** 2 / (all_w - left_w + SMOOTHING)
        - all_g**2 / (all_w + SMOOTHING)
    )
    if not len(gains):
        return 0.0, 0
    place = int(np.argmax(gains))
    return float(gains[place]), place + 1


def shallow_tree(gradients: np.ndarray, weights: np.ndarray, depth: int = DEPTH) -> np.ndarray:
    """The value of each bin under a tree of at most ``depth`` cuts above a leaf."""
    gain, cut = best_cut(gradients, weights) if depth else (0.0, 0)
    if gain <= 1e-9:
        return np.full(len(gradients), gradients.sum() / (weights.sum() + SMOOTHING))
    return np.concatenate(
        [shallow_tree(gradients[:cut], weights[:cut], depth - 1), shallow_tree(gradients[cut:], weights[cut:], depth - 1)]
    )


def pair_tree(gradients: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree over two features' bins: a cut of one, then of the other on each side."""
    best = (0.0, np.zeros_like(gradients))
    for turned in (False, True):
        g, w = (gradients.T, weights.T) if turned else (gradients, weights)
        for cut in range(1, len(g)):
            values, gain = np.zeros_like(g), 0.0
            for rows in (slice(None, cut), slice(cut, None)):
                own_g, own_w = g[rows].sum(axis=0), w[rows].sum(axis=0)
                leaf = shallow_tree(own_g, own_w, 1)
                values[rows] = leaf
                gain += float((leaf * own_g).sum())
            if gain > best[0]:
                best = (gain, values.T if turned else values)
    return best


@dataclass
class AdditiveModel:
    """``cuts[f]`` bounds feature ``f``'s bins; tables hold log-odds."""

    cuts: list[np.ndarray]
    intercept: float
    tables: list[np.ndarray]
    pair_cuts: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``features``."""
        total = np.full(len(features), self.intercept)
        for at, table in enumerate(self.tables):
            total += table[np.searchsorted(self.cuts[at], features[:, at], side="right")]
        coarse = {
            at: np.searchsorted(self.pair_cuts[at], features[:, at], side="right")
            for at in {at for pair in self.pairs for at in pair}
        }
        for (first, second), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[first], coarse[second]]
        return 1 / (1 + np.exp(-total))


def quantile_cuts(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins))


def fit_additive(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit to rows of ``features`` with labels 0 or 1.

    Without rows, or with one class alone, every score is near that class's
    share (one half without rows).
    """
    count = len(labels)
    share = (labels.sum() + 0.5) / (count + 1)
    intercept = float(np.log(share / (1 - share)))
    if count == 0 or labels.min() == labels.max():
        return AdditiveModel([np.zeros(0)] * features.shape[1], intercept, [np.zeros(1)] * features.shape[1])
    columns = range(features.shape[1])
    cuts = [quantile_cuts(features[:, at], BINS) for at in columns]
    bins = [np.searchsorted(cuts[at], features[:, at], side="right") for at in columns]
    tables = [np.zeros(len(cut) + 1) for cut in cuts]
    total = np.full(count, intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(ROUNDS):
        for at in columns:
            gradient, weight = slopes()
            size = len(tables[at])
            step = RATE * shallow_tree(np.bincount(bins[at], gradient, size), np.bincount(bins[at], weight, size))
            tables[at] += step
            total += step[bins[at]]

    pair_cuts = [quantile_cuts(features[:, at], PAIR_BINS) for at in columns]
    coarse = [np.searchsorted(pair_cuts[at], features[:, at], side="right") for at in columns]

    def joint(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        shape = tuple(len(pair_cuts[at]) + 1 for at in pair)
        cell = np.ravel_multi_index([coarse[at] for at in pair], shape)
        gradient, weight = slopes()
        sums = (np.bincount(cell, values, shape[0] * shape[1]).reshape(shape) for values in (gradient, weight))
        return pair_tree(*sums)

    gains = {pair: joint(pair)[0] for pair in combinations(columns, 2)}
    pairs = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    pair_tables = [np.zeros([len(pair_cuts[at]) + 1 for at in pair]) for pair in pairs]
    for _ in range(PAIR_ROUNDS):
        for at, pair in enumerate(pairs):
            step = RATE * joint(pair)[1]
            pair_tables[at] += step
            total += step[coarse[pair[0]], coarse[pair[1]]]
    return AdditiveModel(cuts, intercept, tables, pair_cuts, pairs, pair_tables)
