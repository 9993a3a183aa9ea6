"""Sampling of labelled documents for classifier training."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.expressions import any_of
from cohortscope.llm.arrays import from_list_array
from cohortscope.runtime import cached, materialize

N_FOLDS = 5


class TrainingSample(NamedTuple):
    """Encoded documents as a ragged array. `weights` restore the original class proportions."""

    values: np.ndarray
    lengths: np.ndarray
    labels: np.ndarray
    weights: np.ndarray


def is_held_out(doc_id: Column) -> Column:
    """Return whether the id is in the deterministic 20% holdout set used for evaluation."""
    return F.crc32(doc_id.cast("string").cast("binary")) % N_FOLDS == 0


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one `doc_id, label` row per id labelled 0 or 1. Conflicting labels resolve to 1."""
    label = F.col(label_col).try_cast("int")
    valid_labels = labels.where(label.isin(0, 1) & F.col("doc_id").isNotNull())
    return valid_labels.groupBy("doc_id").agg(F.max(label).alias("label"))


def draw_sample(
    docs: DataFrame, labels: DataFrame, features: Column, max_docs: int, max_values: int
) -> TrainingSample:
    """Collect the `features` array for a reproducible sample of the documents in `binary_labels`.

    Up to `max_docs` whole documents are sampled per class, in id hash order, and only these are
    encoded, on the executors. Collection stops early once a class reaches `max_values` values.
    Rows are deduplicated by id.
    """
    matched_labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    candidates = materialize(
        matched_labels.withColumn("draw", F.xxhash64(F.lit("sample"), "doc_id"))
    )
    class_counts = {0: 0, 1: 0} | dict(candidates.groupBy("label").count().collect())
    negatives, positives = (
        _first(candidates.where(candidates.label == k), n, max_docs)
        for k, n in class_counts.items()
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(negatives.union(positives)), "doc_id"
    )
    examples = (
        sampled_docs.withColumn("x", features)
        .groupBy("label", "draw")
        .agg(F.min("x").alias("x"))
    )
    with cached(examples):
        sizes = (
            examples.select("label", "draw", F.size("x").alias("n"))
            .toArrow()
            .to_pandas()
        )
        sizes = sizes.sort_values("draw")
        within_budget = sizes[sizes.groupby("label").n.cumsum() - sizes.n < max_values]
        cutoffs = within_budget.groupby("label").draw.max().items()
        is_selected = any_of(
            (examples.label == k) & (examples.draw <= cutoff) for k, cutoff in cutoffs
        )
        table = examples.where(is_selected).toArrow().sort_by("draw")
    classes = table["label"].to_numpy()
    weights = (
        np.array([class_counts[0], class_counts[1]])[classes]
        / np.bincount(classes)[classes]
    )
    return TrainingSample(
        *from_list_array(table["x"]),
        classes,
        weights * len(weights) / max(weights.sum(), 1)
    )


def _first(df: DataFrame, n_rows: int, limit: int) -> DataFrame:
    """Return the rows with the smallest `draw`. A conservative prefilter keeps the sort small."""
    fraction = min(1, (2 * limit + 100) / max(n_rows, 1))
    return (
        df.where(F.col("draw") <= (2 * fraction - 1) * 2.0**63)
        .orderBy("draw")
        .limit(limit)
    )
