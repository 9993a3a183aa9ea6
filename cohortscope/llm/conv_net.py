"""A convolutional text classifier: hashed embeddings, filters of several widths, max pooling.

See Kim, "Convolutional Neural Networks for Sentence Classification" (EMNLP 2014).
"""

import math

import numpy as np
import pyarrow as pa

from cohortscope.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    lengths_to_row_indices,
    sigmoid,
)
from cohortscope.llm.words import NON_ALPHANUMERIC, Words

ROW_BITS = 19
DIMENSIONS = 8
# A word's embedding is the sum of two rows for the word and one for its stem. Many rare words have
# a hash collision with an offensive word on one row, which alone is then too weak to confuse them.
ROWS_PER_WORD = 3
STEM_BYTES = 5
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)

BATCH_DOCS = 32
MIN_STEPS = 400
DENSE_LEARNING_RATE = 0.01
EMBEDDING_LEARNING_RATE = 0.5
WORD_DROPOUT = 0.1
PRIOR_DOCS = 10


def embedding_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding row indices of every word and the word count of each text."""
    words = Words(texts, NON_ALPHANUMERIC)
    word_hashes = words.hashes()
    hashes = np.column_stack(
        [word_hashes, word_hashes >> 32, mix64(words.hashes(STEM_BYTES))]
    )
    return (hashes % 2**ROW_BITS).astype(np.int32), words.counts


class ConvNet:
    """A text CNN with embeddings, convolution filters, global max pooling and an output layer."""

    def __init__(self, seed: int = 0):
        self._random = np.random.default_rng(seed)
        widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
        # All filters are stored at the maximum width; narrower ones are zero-padded by this mask.
        self._in_width = (
            np.arange(MAX_FILTER_WIDTH * DIMENSIONS) < widths[:, None] * DIMENSIONS
        )
        self.embeddings = self._noise((2**ROW_BITS, DIMENSIONS), 0.02)
        self.filters = self._noise(self._in_width.shape, 0.2) * self._in_width
        self.filter_bias = np.zeros(len(widths), np.float32)
        self.output = np.zeros(len(widths), np.float32)
        self.output_bias = np.zeros(1, np.float32)

    def probabilities(self, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each text from the output of `embedding_rows`."""
        pooled = self._pool(rows, counts)[0]
        return sigmoid((pooled @ self.output + self.output_bias).astype(np.float64))

    def fit(
        self,
        docs: list[np.ndarray],
        labels: np.ndarray,
        weights: np.ndarray,
        epochs: int,
    ):
        """Train on each document's `embedding_rows`: Adam for dense layers, SGD for embeddings.

        If either class is missing, the model predicts the smoothed positive rate.
        """
        prior = math.log((weights @ labels + 1) / (weights @ (1 - labels) + 1))
        if len(np.unique(labels)) == 2:
            doc_weights = _inverse_duplicate_weights(docs)
            ratios, leakages = _log_count_ratios(docs, labels, doc_weights)
            self.embeddings[:, 0] += ratios
            # Use class-balanced sampling; the prior is added back afterwards.
            sample_probs = doc_weights / np.bincount(labels, doc_weights)[labels] / 2
            n_steps = max(MIN_STEPS, epochs * len(docs) // BATCH_DOCS)
            batches = self._random.choice(
                len(docs), (n_steps, BATCH_DOCS), p=sample_probs
            )
            self._descend(docs, leakages, labels, batches)
        self.output_bias += prior

    def _descend(
        self, docs: list, leakages: list, labels: np.ndarray, batches: np.ndarray
    ) -> None:
        params = (self.filters, self.filter_bias, self.output, self.output_bias)
        moments = [np.zeros((2, *param.shape)) for param in params]
        for step, batch in enumerate(batches, 1):
            words, leakage = (
                np.concatenate([per_doc[i] for i in batch])
                for per_doc in (docs, leakages)
            )
            mask = self._random.random(len(words)) >= WORD_DROPOUT
            counts = np.bincount(
                lengths_to_row_indices([len(docs[i]) for i in batch])[mask],
                minlength=len(batch),
            )
            grads, rows, row_grads = self.gradients(
                words[mask], counts, labels[batch], leakage[mask]
            )
            np.subtract.at(
                self.embeddings, rows, EMBEDDING_LEARNING_RATE * row_grads[:, None]
            )
            step_size = (
                DENSE_LEARNING_RATE * math.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            )
            for param, grad, (exp_avg, exp_avg_sq) in zip(params, grads, moments):
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.001 * (grad**2 - exp_avg_sq)
                param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)

    def gradients(
        self,
        rows: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        leakage: np.ndarray | float = 0,
    ) -> tuple:
        """Compute mean log loss gradients for the dense parameters and words in pooled windows."""
        pooled, argmax, windows, word_indices = self._pool(rows, counts, leakage)
        errors = (sigmoid(pooled @ self.output + self.output_bias) - labels) / len(
            labels
        )
        pooled_grads = errors[:, None] * self.output * (pooled > 0)
        filter_grads = (
            np.einsum("tf,tfw->fw", pooled_grads, windows[argmax]) * self._in_width
        )
        words = word_indices[argmax[:, :, None] + np.arange(MAX_FILTER_WIDTH)].ravel()
        word_grads = (pooled_grads[:, :, None] * self.filters).reshape(-1, DIMENSIONS)
        grads = (
            filter_grads,
            pooled_grads.sum(0),
            errors @ pooled,
            errors.sum(keepdims=True),
        )
        return grads, rows[words[words >= 0]], word_grads[words >= 0].astype(np.float32)

    def _pool(
        self, rows: np.ndarray, counts: np.ndarray, leakage: np.ndarray | float = 0
    ) -> tuple:
        """Compute each filter's maximum ReLU activation and its position per zero-padded text.

        `leakage` is the contribution of the text's own label to each word's log-count ratio.
        """
        offsets = lengths_to_offsets(counts + MAX_FILTER_WIDTH)
        positions = concat_ranges(offsets[:-1], counts)
        word_indices = np.full(offsets[-1] + MAX_FILTER_WIDTH, -1)
        word_indices[positions] = np.arange(len(rows))
        embedded = np.zeros((len(word_indices), DIMENSIONS), np.float32)
        embedded[positions] = sum(
            self.embeddings.take(column, axis=0) for column in rows.T
        )
        embedded[positions, 0] -= leakage
        windows = np.hstack(
            [
                embedded[shift : shift - MAX_FILTER_WIDTH]
                for shift in range(MAX_FILTER_WIDTH)
            ]
        )
        responses = self.filters @ windows.T
        spans = zip(offsets[:-1].tolist(), np.maximum(counts, 1).tolist())
        argmax = np.array(
            [start + responses[:, start : start + n].argmax(1) for start, n in spans]
        )
        pooled = responses[np.arange(len(self.filters)), argmax] + self.filter_bias
        return np.maximum(pooled, 0), argmax, windows, word_indices

    def _noise(self, shape: tuple, scale: float) -> np.ndarray:
        return scale * self._random.standard_normal(shape, np.float32)


def _inverse_duplicate_weights(docs: list[np.ndarray]) -> np.ndarray:
    """Weight each document by 1 / its number of copies, identified by a MinHash of word bigrams.

    Otherwise every word of a heavily duplicated text would look like evidence for its label.
    """
    word_ids = (doc[:, 0].astype(np.uint64) for doc in docs)
    hashes = [
        mix64(ids * GOLDEN_GAMMA + np.roll(ids, 1)).min(initial=2**64 - 1)
        for ids in word_ids
    ]
    _, group_ids, group_sizes = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    return 1 / group_sizes[group_ids]


def _log_count_ratios(
    docs: list[np.ndarray], labels: np.ndarray, doc_weights: np.ndarray
) -> tuple:
    """Compute each embedding row's log-count ratio for label 1, smoothed for rare rows.

    Max pooling passes gradients only to the words it selects, so these ratios initialise the
    embeddings. The second result is each document's own contribution to the ratios of its words.
    It is subtracted when training on that document (leave-one-out) to prevent target leakage.
    """
    totals = np.bincount(labels, doc_weights)
    counts = np.repeat(PRIOR_DOCS * totals[:, None] / totals.sum(), 2**ROW_BITS, axis=1)
    for doc, label, weight in zip(docs, labels, doc_weights):
        counts[label, doc.ravel()] += weight
    leakages = [
        (1 - 2 * label)
        * np.log1p(-weight / counts[label, doc]).mean(1).astype(np.float32)
        for doc, label, weight in zip(docs, labels.tolist(), doc_weights)
    ]
    return (
        np.log(counts[1] / counts[0] * totals[0] / totals[1]) / ROWS_PER_WORD,
        leakages,
    )
