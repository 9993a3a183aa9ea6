"""Regression trees on binned features, and the per-block aggregations used to train them."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark import cloudpickle

BITS_PER_BIN = 5
MAX_BINS = 2**BITS_PER_BIN

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Tree:
    """A regression tree stored as node values and (node, feature, split bin) triples.

    Node 0 is the root, and split k has child nodes 2k + 1 (bin <= split bin) and 2k + 2.
    """

    splits: Sequence[Sequence[int]] = ()
    values: Sequence[float] = (0.0,)

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf node index for each column of `bins`."""
        node_ids = np.zeros(bins.shape[1], np.min_scalar_type(len(self.values)))
        for split_index, (node, feature, split_bin) in enumerate(self.splits):
            left_child_offset = node_ids.dtype.type(2 * split_index + 1 - node)
            node_ids += (node_ids == node) * (
                left_child_offset + (bins[feature] > split_bin)
            )
        return node_ids.astype(np.intp)

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """Return the predicted value for each column of `bins`."""
        return np.take(self.values, self.leaves(bins))

    def scaled(self, factor: float) -> Self:
        """Return a copy with all node values multiplied by `factor`."""
        return replace(self, values=[value * factor for value in self.values])


@dataclass(frozen=True)
class Block:
    """A batch of cells, one per column, with counts of records (row 0) and positive cases (row 1).

    `margins` holds the current boosting predictions as half the log odds.
    """

    number: int
    bins: np.ndarray
    training: np.ndarray
    validation: np.ndarray
    margins: np.ndarray | float = 0.0

    @classmethod
    def unpack(cls, row: Sequence) -> Self:
        """Build a block from a row of block ID, feature count, cell keys and four count arrays."""
        block_id, n_features, keys, *counts = row
        shifts = BITS_PER_BIN * np.arange(n_features)[:, None]
        bins = ((np.array(keys) >> shifts) % MAX_BINS).astype(np.uint8)
        counts = np.array(counts, np.min_scalar_type(max(map(max, counts))))
        return cls(block_id, bins, counts[:2], counts[2:])

    def histograms(self, tree: Tree, first_node: int, stats: np.ndarray) -> np.ndarray:
        """Sum per-cell `stats` by (node, feature, statistic, bin), starting at `first_node`."""
        # Cells in earlier leaves accumulate in an extra leading slot, which is discarded.
        offsets = np.maximum(tree.leaves(self.bins) - (first_node - 1), 0) * MAX_BINS
        n_slots = len(tree.values) - first_node + 1
        sums = np.empty((n_slots, len(self.bins), len(stats), MAX_BINS))
        for feature, bins in enumerate(self.bins):
            flat_indices = offsets + bins
            for stat_index, weights in enumerate(stats):
                bin_sums = np.bincount(flat_indices, weights, n_slots * MAX_BINS)
                sums[:, feature, stat_index] = bin_sums.reshape(n_slots, MAX_BINS)
        return sums[1:]

    def bootstrap(self, seed: Sequence[int]) -> np.ndarray:
        """Return per-cell record and case counts for a Poisson bootstrap sample.

        The sum of n Poisson(1) weights is Poisson(n), so one draw covers n records.
        """
        records, cases = self.training
        sampled = np.random.default_rng([*seed, self.number]).poisson(
            [records - cases, cases]
        )
        return np.array([sampled.sum(axis=0), sampled[1]], float)

    def boosted(self, trees: Sequence[Tree]) -> Self:
        """Return a copy with the predictions of `trees` added to its margins."""
        return replace(
            self, margins=sum((tree.predict(self.bins) for tree in trees), self.margins)
        )

    def gradients(self, trees: Sequence[Tree]) -> np.ndarray:
        """Return record counts and summed negative deviance gradients after adding `trees`."""
        stats = self.training.astype(float)
        stats[1] = 4 * (
            stats[1] - stats[0] * margin_to_probability(self.boosted(trees).margins)
        )
        return stats

    def deviances(self, trees: Sequence[Tree]) -> np.ndarray:
        """Return the validation record count, then the validation deviance after each tree."""
        records, cases = self.validation.astype(float)
        sums, margins = [records.sum()], self.margins
        for tree in trees:
            margins = margins + tree.predict(self.bins)
            sums.append(
                2 * (records * np.logaddexp(0, 2 * margins) - cases * 2 * margins).sum()
            )
        return np.array(sums)


def margin_to_probability(margins: np.ndarray) -> np.ndarray:
    """Convert margins (half the log odds) to probabilities."""
    return 1 / (1 + np.exp(-2 * margins))
