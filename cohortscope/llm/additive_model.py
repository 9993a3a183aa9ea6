"""A generalised additive model with pairwise interactions, fitted by cyclic boosting.

See Lou et al., "Accurate Intelligible Models with Pairwise Interactions" (KDD 2013). The log-odds
are a sum of lookups: one table per feature, and one per selected feature pair. Boosting adds a
shallow tree to each table in round-robin order, which spreads an effect across correlated features.
"""

from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np

from cohortscope.llm.arrays import sigmoid

MAX_BINS = 128
# An interaction table merges this many adjacent bins of each feature.
PAIR_COARSENING = 4
LEARNING_RATE = 0.05
LEAF_PENALTY = 2.0
TREE_DEPTH = 2


class Term(NamedTuple):
    """A lookup table of log-odds, with one axis for each of its features."""

    features: tuple[int, ...]
    table: np.ndarray

    @classmethod
    def flat(cls, features: tuple[int, ...]) -> "Term":
        """Create a zero-initialised term for the given features."""
        n_bins = MAX_BINS if len(features) == 1 else MAX_BINS // PAIR_COARSENING
        return cls(features, np.zeros((n_bins,) * len(features)))

    def cells(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        term_bins = bins[list(self.features)] // (MAX_BINS // len(self.table))
        return np.ravel_multi_index(term_bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: per-feature bin edges, the prior log-odds and the lookup tables."""

    edges: list[np.ndarray]
    intercept: float
    terms: list[Term]

    @classmethod
    def fit(
        cls,
        x: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        n_cycles: int,
        n_pairs: int,
    ) -> "AdditiveModel":
        """Fit the main effects, then the `n_pairs` interactions that best explain the residuals.

        If either class is missing, the model predicts the smoothed positive rate.
        """
        intercept = np.log((weights @ labels + 1) / (weights @ (1 - labels) + 1))
        model = cls([_bin_edges(values) for values in x.T], float(intercept), [])
        if len(np.unique(labels)) < 2:
            return model
        booster = _Booster(
            model.bins(x), labels, weights, np.full(len(labels), intercept)
        )
        main_effects = [Term.flat((feature,)) for feature in range(x.shape[1])]
        booster.boost(main_effects, n_cycles)
        candidates = map(Term.flat, combinations(range(x.shape[1]), 2))
        interactions = sorted(candidates, key=booster.gain, reverse=True)[:n_pairs]
        booster.boost(interactions, n_cycles)
        return cls(model.edges, model.intercept, main_effects + interactions)

    def bins(self, x: np.ndarray) -> np.ndarray:
        """Return the bin indices of `x`, with shape (n_features, n_rows)."""
        return np.array(
            [np.searchsorted(edges, values) for edges, values in zip(self.edges, x.T)]
        )

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        bins = self.bins(x)
        logits = np.full(len(x), self.intercept)
        for term in self.terms:
            logits += term.table.take(term.cells(bins))
        return sigmoid(logits)


@dataclass
class _Booster:
    bins: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    logits: np.ndarray

    def boost(self, terms: list[Term], n_cycles: int) -> None:
        cells_by_term = [term.cells(self.bins) for term in terms]
        for _ in range(n_cycles):
            for term, cells in zip(terms, cells_by_term):
                hist = self._derivatives(term, cells)
                tree = (
                    _fit_interval_tree(hist)
                    if term.table.ndim == 1
                    else _fit_quadrant_tree(hist)
                )
                term.table[...] += LEARNING_RATE * tree
                self.logits += LEARNING_RATE * tree.take(cells)

    def gain(self, interaction: Term) -> float:
        hist = self._derivatives(interaction, interaction.cells(self.bins))
        return float((_fit_quadrant_tree(hist) * hist[0]).sum())

    def _derivatives(self, term: Term, cells: np.ndarray) -> np.ndarray:
        """Build histograms of the log loss's negative gradient and Hessian over the table cells."""
        probs = sigmoid(self.logits)
        derivatives = (self.labels - probs, probs * (1 - probs))
        hist = [
            np.bincount(cells, self.weights * d, term.table.size) for d in derivatives
        ]
        return np.reshape(hist, (2, *term.table.shape))


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges midway between adjacent values, at quantiles and in the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    n_gaps = MAX_BINS // 16
    ranks = np.linspace(0, len(values), MAX_BINS - n_gaps - 1, endpoint=False)
    widest_gaps = np.argsort(np.diff(distinct))[-n_gaps:]
    lower_indices = np.union1d(np.searchsorted(np.cumsum(counts), ranks), widest_gaps)
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + LEAF_PENALTY)


def _best_split(*child_sums: np.ndarray) -> tuple[int, ...]:
    """Return the highest-gain split. On ties, pick the middle one for a margin on both sides."""
    gains = sum(sums[0] * _leaf_value(sums) for sums in child_sums)
    best_splits = np.argwhere(gains == gains.max())
    return tuple(best_splits[len(best_splits) // 2] + 1)


def _fit_interval_tree(hist: np.ndarray, depth: int = TREE_DEPTH) -> np.ndarray:
    if depth == 0 or hist.shape[1] == 1:
        return np.full(hist.shape[1], _leaf_value(hist.sum(1)))
    left_sums = hist.cumsum(1)
    (split,) = _best_split(left_sums[:, :-1], left_sums[:, -1:] - left_sums[:, :-1])
    return np.concatenate(
        [_fit_interval_tree(child, depth - 1) for child in np.hsplit(hist, [split])]
    )


def _fit_quadrant_tree(hist: np.ndarray) -> np.ndarray:
    """Fit one split per axis, chosen jointly because neither may yield any gain on its own."""
    top_left = hist.cumsum(1).cumsum(2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:]
    total = top_left[:, -1:, -1:]
    row, col = _best_split(
        top_left, top - top_left, left - top_left, total - top - left + top_left
    )
    tree = np.empty(hist.shape[1:])
    for rows in (slice(row), slice(row, None)):
        for cols in (slice(col), slice(col, None)):
            tree[rows, cols] = _leaf_value(hist[:, rows, cols].sum((1, 2)))
    return tree
