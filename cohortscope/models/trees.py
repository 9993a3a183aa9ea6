"""Histogram-based tree ensembles, trained without downsampling the input.

The algorithms follow MLlib, which keeps several objects per record and scans them for every level
of every tree. Here records are aggregated into cells once, and each level sums cell histograms.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add, methodcaller
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.models.cells import count_cells, find_thresholds
from cohortscope.models.features import FEATURES, LABEL
from cohortscope.models.histograms import Block, Tree, margin_to_probability
from cohortscope.models.logistic import Logistic, LogisticModel
from cohortscope.runtime import get_shared_dir, create_small_dataframe

MIN_RECORDS_PER_LEAF = 30
# Boosting stops early once the relative improvement in validation loss falls below this.
MIN_LOSS_IMPROVEMENT = 1e-6
# Floor on the loss used for the relative improvement, so boosting also stops on separable data.
MIN_LOSS = 0.01
# Variance reductions below this are treated as rounding error.
MIN_SPLIT_GAIN = 1e-18
# Tree input columns: the features, with nulls replaced by a sentinel below all valid values.
FILLED_COLUMNS = tuple(f"{name}_filled" for name in FEATURES)
MISSING_SENTINEL = -1.0
VALIDATION_COLUMN = "is_validation"
# Clip predictions, since a pure leaf doesn't imply a probability of exactly 0 or 1.
MIN_RISK = 0.001
SEED = 1
# Boosting intervals for refreshing cached margins and for checkpointing to truncate lineage.
TREES_PER_UPDATE = 10
TREES_PER_CHECKPOINT = 50
# Above this many node histograms (5 kB each), pre-aggregate on the executors with treeReduce.
MAX_COLLECTED_NODES = 2000
MODEL_SCHEMA = (
    "thresholds array<array<double>>, splits array<array<array<bigint>>>, "
    "node_values array<array<double>>, is_boosted boolean"
)


@dataclass(frozen=True)
class TreeModel:
    """A fitted ensemble. Tree outputs sum to the probability, or half its log odds if boosted."""

    thresholds: Sequence[Sequence[float]]
    trees: Sequence[Tree]
    is_boosted: bool

    def score(self, features: DataFrame, name: str = "risk") -> DataFrame:
        """Add the predicted probability as column `name`."""
        thresholds = self.thresholds
        trees = self.trees
        is_boosted = self.is_boosted

        @F.arrow_udf("double")
        def predict_risk(*columns: pa.Array) -> pa.Array:
            bins = np.array(list(map(np.searchsorted, thresholds, columns)), np.uint8)
            raw_prediction = sum(tree.predict(bins) for tree in trees)
            if is_boosted:
                return pa.array(margin_to_probability(raw_prediction))
            return pa.array(raw_prediction.clip(MIN_RISK, 1 - MIN_RISK))

        return _filled(features).select(
            *features.columns, predict_risk(*FILLED_COLUMNS).alias(name)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single Parquet row to a new directory."""
        splits, values = zip(*((tree.splits, tree.values) for tree in self.trees))
        row = (self.thresholds, splits, values, self.is_boosted)
        create_small_dataframe(spark, [row], MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        row = spark.read.parquet(path).first()
        return cls(
            row.thresholds, list(map(Tree, row.splits, row.node_values)), row.is_boosted
        )


class Ensemble(ABC):
    """Base class for tree ensemble estimators, which train on unscaled features."""

    depth: int
    min_records_per_leaf: int

    @abstractmethod
    def fit_cells(
        self, blocks: RDD[Block], thresholds: Sequence[Sequence[float]]
    ) -> TreeModel:
        """Fit on pre-aggregated cell counts."""

    def is_validation(self) -> Column:
        """Return a predicate for the records held out for early stopping."""
        return F.lit(False)

    def fit(self, training: DataFrame) -> TreeModel | LogisticModel:
        """Fit on labelled data. Fall back to `Logistic` if the label or all features are constant."""
        flagged_df = _filled(
            training.withColumn(VALIDATION_COLUMN, self.is_validation())
        )
        train_df = flagged_df.filter(~F.col(VALIDATION_COLUMN))
        variance_checks = (
            F.min(name) < F.max(name) for name in (LABEL, *FILLED_COLUMNS)
        )
        n_rows, has_both_labels, *has_variance = train_df.agg(
            F.count("*"), *variance_checks
        ).first()
        if not (has_both_labels and any(has_variance)):
            return Logistic().fit(training)
        thresholds = find_thresholds(train_df.select(*FILLED_COLUMNS), n_rows, SEED)
        blocks = count_cells(
            flagged_df, FILLED_COLUMNS, thresholds, F.col(VALIDATION_COLUMN)
        )
        try:
            return self.fit_cells(blocks, thresholds)
        finally:
            blocks.unpersist()

    def _grow(
        self,
        blocks: RDD[Block],
        targets: Sequence[Callable[[Block], np.ndarray]],
        choose_feature: Callable[[np.ndarray], int] = np.argmax,
    ) -> list[Tree]:
        """Grow one tree per function in `targets`; each returns per-cell counts and target sums.

        Each pass over the blocks adds one level to all trees. At each node, `choose_feature`
        receives the best split gain for every feature.
        """
        trees = [Tree()] * len(targets)
        first_nodes = dict.fromkeys(range(len(targets)), 0)
        for _ in range(self.depth):
            levels = [
                (trees[index], node, targets[index])
                for index, node in first_nodes.items()
            ]
            for index, histograms in zip(
                list(first_nodes), _aggregate_histograms(blocks, levels)
            ):
                previous_tree = trees[index]
                first_node = first_nodes.pop(index)
                trees[index] = self._split(
                    previous_tree, first_node, histograms, choose_feature
                )
                if len(trees[index].splits) > len(previous_tree.splits):
                    first_nodes[index] = len(previous_tree.values)
            if not first_nodes:
                break
        return trees

    def _split(
        self,
        tree: Tree,
        first_node: int,
        histograms: np.ndarray,
        choose_feature: Callable[[np.ndarray], int],
    ) -> Tree:
        """Split each node in the deepest level to maximize variance reduction."""
        splits = list(tree.splits)
        values = list(tree.values)
        for node, histogram in enumerate(histograms, first_node):
            left = histogram.cumsum(axis=-1)
            counts, sums = np.moveaxis(np.array([left, left[..., -1:] - left]), 2, 0)
            means = sums / np.maximum(counts, 1)
            n_records = max(counts[0, 0, -1], 1)
            gains = counts.prod(axis=0) * ((means[0] - means[1]) / n_records) ** 2
            gains[counts.min(axis=0) < self.min_records_per_leaf] = 0
            feature = int(choose_feature(gains.max(axis=1)))
            split_bin = int(gains[feature].argmax())
            values[node] = float(means[0, 0, -1])
            if gains[feature, split_bin] > MIN_SPLIT_GAIN:
                splits.append([node, feature, split_bin])
                values += means[:, feature, split_bin].tolist()
        return Tree(splits, values)


@dataclass(frozen=True)
class Forest(Ensemble):
    """A random forest of regression trees on the 0/1 label."""

    trees: int
    depth: int
    min_records_per_leaf: int = MIN_RECORDS_PER_LEAF

    def fit_cells(
        self, blocks: RDD[Block], thresholds: Sequence[Sequence[float]]
    ) -> TreeModel:
        """Fit each tree on its own bootstrap sample, with a random feature subset per node."""
        splittable = [feature for feature, edges in enumerate(thresholds) if edges] or [
            0
        ]
        rng = np.random.default_rng(SEED)
        subset_size = math.ceil(len(splittable) / 2)

        def choose_feature(gains: np.ndarray) -> int:
            """Pick the best feature in a random half, falling back to the next with a valid split."""
            order = rng.permutation(splittable)
            candidates = order[
                : max(subset_size, np.argmax(gains[order] > MIN_SPLIT_GAIN) + 1)
            ]
            return candidates[gains[candidates].argmax()]

        samplers = [
            methodcaller("bootstrap", (SEED, index + 1)) for index in range(self.trees)
        ]
        trees = self._grow(blocks, samplers, choose_feature)
        return TreeModel(
            thresholds, [tree.scaled(1 / self.trees) for tree in trees], False
        )


@dataclass(frozen=True)
class Boosting(Ensemble):
    """Gradient-boosted trees with early stopping on a 20% validation split."""

    depth: int
    step: float = 0.15
    max_trees: int = 500
    min_records_per_leaf: int = MIN_RECORDS_PER_LEAF

    def fit_cells(
        self, blocks: RDD[Block], thresholds: Sequence[Sequence[float]]
    ) -> TreeModel:
        """Add trees until one fails to reduce validation loss. A large `step` stops prematurely."""
        trees, best_loss = [], math.inf
        try:
            while True:
                new_trees = self._next_trees(blocks, len(trees))
                n_records, *deviances = blocks.map(
                    methodcaller("deviances", new_trees)
                ).reduce(add)
                for tree, loss in zip(new_trees, np.divide(deviances, n_records)):
                    if best_loss - loss < MIN_LOSS_IMPROVEMENT * max(loss, MIN_LOSS):
                        return TreeModel(thresholds, trees, True)
                    trees.append(tree)
                    best_loss = loss
                if len(trees) >= self.max_trees:
                    return TreeModel(thresholds, trees, True)
                blocks = _update_margins(
                    blocks, new_trees, len(trees) % TREES_PER_CHECKPOINT == 0
                )
        finally:
            blocks.unpersist()

    def is_validation(self) -> Column:
        """Select 20% of records by row hash, so that duplicates stay in the same split."""
        return F.pmod(F.xxhash64(F.lit(VALIDATION_COLUMN), "*"), F.lit(5)) == 0

    def fit(self, training: DataFrame) -> TreeModel | LogisticModel:
        """Extend `Ensemble.fit` to also fall back to `Logistic` if the validation set is empty."""
        if (
            training.withColumn(VALIDATION_COLUMN, self.is_validation())
            .filter(VALIDATION_COLUMN)
            .isEmpty()
        ):
            return Logistic().fit(training)
        # Long fits need a checkpoint directory to truncate RDD lineage.
        get_shared_dir(training.sparkSession)
        return super().fit(training)

    def _next_trees(self, blocks: RDD[Block], n_fitted: int) -> list[Tree]:
        new_trees = []
        for index in range(n_fitted, min(n_fitted + TREES_PER_UPDATE, self.max_trees)):
            (tree,) = self._grow(blocks, [methodcaller("gradients", new_trees)])
            # The first tree fits the -1/+1 labels (half the initial gradients) without shrinkage.
            new_trees.append(tree.scaled(self.step if index else 0.5))
        return new_trees


def _aggregate_histograms(
    blocks: RDD[Block], levels: Sequence[tuple]
) -> list[np.ndarray]:
    """Sum `Block.histograms` over all blocks for each (tree, first node, target) in `levels`."""

    def compute_histograms(block: Block) -> np.ndarray:
        histograms = [
            block.histograms(tree, node, target(block)) for tree, node, target in levels
        ]
        return np.concatenate(histograms)

    end_offsets = np.cumsum([len(tree.values) - node for tree, node, _ in levels])
    partials = blocks.map(compute_histograms)
    is_small = end_offsets[-1] * blocks.getNumPartitions() <= MAX_COLLECTED_NODES
    return np.split(
        partials.reduce(add) if is_small else partials.treeReduce(add), end_offsets[:-1]
    )


def _update_margins(
    blocks: RDD[Block], trees: Sequence[Tree], checkpoint: bool
) -> RDD[Block]:
    """Add the trees' predictions to the margins, persist the result and unpersist the old RDD."""
    updated = blocks.map(methodcaller("boosted", trees)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    if checkpoint:
        updated.checkpoint()
    updated.count()
    blocks.unpersist()
    return updated


def _filled(features: DataFrame) -> DataFrame:
    values = (F.ifnull(F.col(name), F.lit(MISSING_SENTINEL)) for name in FEATURES)
    return features.withColumns(dict(zip(FILLED_COLUMNS, values)))
