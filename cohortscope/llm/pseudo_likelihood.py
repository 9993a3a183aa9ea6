"""Document scoring by masked pseudo-likelihood, using a model trained on the whole corpus.

See Salazar et al., "Masked Language Model Scoring" (ACL 2020). Each word is masked in turn and
predicted from its left and right context. The document's score is the sum of the log-probabilities.

The network's vocabulary covers the frequent words; all others map to one out-of-vocabulary (OOV)
token. An OOV word's probability is that token's probability times the word's share of all OOV
occurrences. The word counts grow with the corpus, so they are kept in a DataFrame and joined.
"""

import copy
import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.arrays import to_list_array
from cohortscope.llm.batches import apply_text_udf, iter_text_batches
from cohortscope.llm.frames import with_struct_fields
from cohortscope.llm.window_net import WindowNet
from cohortscope.llm.words import NON_ALPHANUMERIC, Words
from cohortscope.runtime import materialize

OOV_TOKEN_ID = 0
BATCH_WORDS = 1024
LEVELS_PER_DOUBLING = 16


@dataclass(frozen=True)
class MaskedModel:
    """A trained network, its vocabulary of word hashes, and the corpus-wide `word, n` counts."""

    net: WindowNet
    vocabulary: pd.Index
    counts: DataFrame
    rare_total: int


def train_masked_model(
    docs: DataFrame,
    max_vocabulary: int = 65_536,
    context_radius: int = 2,
    width: int = 16,
    epochs: int = 2,
    mask_share: float = 0.15,
) -> MaskedModel:
    """Count all words in `docs` and train a network using `context_radius` words on each side.

    In each epoch, every task trains a replica on its partition, masking a new `mask_share` of the
    words, and Spark averages the replicas. Only the average is collected; `max_vocabulary` and
    `width` bound its size. The weights therefore vary slightly with input partitioning.
    """
    texts = docs.select(F.col("text").cast("string"))
    partial_counts = texts.mapInArrow(_count_words, "word bigint, n bigint")
    counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    frequent_words, oov_total = _split_vocabulary(counts, max_vocabulary)
    vocabulary = pd.Index(frequent_words["word"].to_numpy())
    # The tree needs at least two leaves, so add a placeholder if there are no frequent words.
    leaf_counts = [oov_total, *(frequent_words["n"].to_pylist() or [1])]
    net = WindowNet(np.array(leaf_counts), context_radius, width)
    for epoch in range(epochs):
        net = _train_epoch(texts, net, vocabulary, mask_share, epoch)
    return MaskedModel(net, vocabulary, counts, oov_total)


def score_pseudo_likelihood(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return `doc_id, n_tokens, log_likelihood, pseudo_perplexity` for each input row.

    Tokens are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Every token is
    scored, including unseen ones, and texts are never truncated. A null or empty text has no
    tokens, log-likelihood 0 and null perplexity. Rows with null or duplicate ids are preserved.
    Other columns are ignored. Empty input returns no rows.
    """
    net, vocabulary = model.net, model.vocabulary

    def score_batch(texts: pa.Array) -> dict:
        words, hashes, tokens = _encode(texts, vocabulary)
        contexts = net.contexts(tokens, words.counts)
        log_probs = np.empty(len(tokens))
        for start in range(0, len(tokens), BATCH_WORDS):
            batch = slice(start, start + BATCH_WORDS)
            log_probs[batch] = net.log_probabilities(contexts[batch], tokens[batch])
        text_indices = words.texts()
        is_oov = tokens == OOV_TOKEN_ID
        return {
            "n_tokens": words.counts,
            "by_network": np.bincount(text_indices, log_probs, len(texts)),
            "rare": to_list_array(
                hashes[is_oov], np.bincount(text_indices[is_oov], minlength=len(texts))
            ),
        }

    partial_scores = apply_text_udf(
        score_batch, "n_tokens bigint, by_network double, rare array<bigint>"
    )
    scored_docs = with_struct_fields(docs.select("doc_id", "text"), partial_scores)
    # Duplicate rows share a join key, so their OOV scores are summed and divided by the row count.
    scored_docs = materialize(
        scored_docs.withColumn("key", F.xxhash64("doc_id", "text")).drop("text")
    )

    # This join has no hot keys, since frequent words are in the network's vocabulary.
    oov_words = scored_docs.select("key", F.posexplode("rare").alias("place", "word"))
    smoothed_log_prob = F.log1p(F.zeroifnull("n")) - math.log(model.rare_total)
    oov_log_likelihood = (
        F.sum(smoothed_log_prob) / F.count_if(F.col("place") == 0)
    ).alias("by_counts")
    oov_scores = (
        oov_words.join(model.counts, "word", "left")
        .groupBy("key")
        .agg(oov_log_likelihood)
    )

    log_likelihood = F.col("by_network") + F.zeroifnull("by_counts")
    return scored_docs.join(oov_scores, "key", "left").select(
        "doc_id",
        "n_tokens",
        log_likelihood.alias("log_likelihood"),
        F.exp(F.try_divide(-log_likelihood, "n_tokens")).alias("pseudo_perplexity"),
    )


def _encode(
    texts: pa.Array, vocabulary: pd.Index
) -> tuple[Words, np.ndarray, np.ndarray]:
    words = Words(texts, NON_ALPHANUMERIC)
    hashes = words.hashes().view(np.int64)
    return words, hashes, vocabulary.get_indexer(hashes) + 1


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        hashes = [
            Words(texts, NON_ALPHANUMERIC).hashes()
            for texts in iter_text_batches(batch["text"])
        ]
        words, counts = np.unique(
            np.concatenate(hashes).view(np.int64), return_counts=True
        )
        yield pa.record_batch({"word": words, "n": counts})


def _split_vocabulary(counts: DataFrame, max_words: int) -> tuple[pa.Table, int]:
    """Return the most frequent words and the add-one smoothed OOV total, including one unseen word.

    The cutoff comes from a log-scale histogram of the counts, which has a few hundred rows for any
    corpus. All words in the bucket that would exceed `max_words` are treated as OOV.
    """
    bucket = F.floor(F.log2("n") * LEVELS_PER_DOUBLING)
    histogram = (
        counts.groupBy(bucket).agg(F.count("*"), F.sum(F.col("n") + 1)).collect()
    )
    n_words, oov_total, max_oov_bucket = 0, 1, -1
    for bucket_id, bucket_size, occurrences in sorted(histogram, reverse=True):
        n_words += bucket_size
        if n_words > max_words:
            oov_total = oov_total + occurrences
            max_oov_bucket = max(max_oov_bucket, bucket_id)
    frequent_words = counts.where(bucket > max_oov_bucket).toArrow()
    return (
        frequent_words.sort_by([("n", "descending"), ("word", "ascending")]),
        oov_total,
    )


def _train_epoch(
    texts: DataFrame,
    initial_net: WindowNet,
    vocabulary: pd.Index,
    mask_share: float,
    epoch: int,
) -> WindowNet:
    """Update each weight row by its mean delta across tasks, weighted by their step counts."""
    delta_cols = [f"change_{index}" for index in range(initial_net.weights.shape[1])]

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = copy.deepcopy(initial_net)
        squared_grads, steps = np.zeros((2, len(net.weights)), np.float32)
        for text_batch in (
            text_batch
            for batch in batches
            for text_batch in iter_text_batches(batch["text"])
        ):
            words, _, tokens = _encode(text_batch, vocabulary)
            contexts = net.contexts(tokens, words.counts)
            # Seed from the text so that a retried task masks the same words.
            rng = np.random.default_rng([epoch, zlib.crc32(words.raw)])
            masked_indices = rng.choice(
                len(tokens), math.ceil(mask_share * len(tokens)), replace=False
            )
            for start in range(0, len(masked_indices), BATCH_WORDS):
                minibatch = masked_indices[start : start + BATCH_WORDS]
                steps[
                    net.learn(contexts[minibatch], tokens[minibatch], squared_grads)
                ] += 1
        updated_rows = np.flatnonzero(steps)
        weighted_deltas = (
            net.weights[updated_rows] - initial_net.weights[updated_rows]
        ) * steps[updated_rows, None]
        yield pa.record_batch(
            [updated_rows, steps[updated_rows], *weighted_deltas.T.copy()],
            ["row", "steps", *delta_cols],
        )

    schema = ", ".join(
        ["row bigint", "steps float", *(f"{name} float" for name in delta_cols)]
    )
    weighted_means = [
        (F.sum(name) / F.sum("steps")).cast("float").alias(name) for name in delta_cols
    ]
    mean_deltas = (
        texts.mapInArrow(train_partition, schema)
        .groupBy("row")
        .agg(*weighted_means)
        .toArrow()
    )
    trained_net = copy.deepcopy(initial_net)
    trained_net.weights[mean_deltas["row"].to_numpy()] += np.column_stack(
        mean_deltas.select(delta_cols).columns
    )
    return trained_net
