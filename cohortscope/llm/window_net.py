"""A neural network that predicts a masked token from its left and right context.

The context embeddings feed one hidden layer. The output is a hierarchical softmax over a Huffman
tree (Morin and Bengio, 2005; Mikolov et al., 2013), so an exactly normalised probability costs
about a dozen dot products instead of one per vocabulary entry.
"""

import heapq

import numpy as np

from cohortscope.llm.arrays import lengths_to_offsets, concat_ranges, sigmoid

LEARNING_RATE = 0.05


class WindowNet:
    """A network over token IDs 0 to n - 1, initialised to the unigram distribution of `counts`.

    All trainable parameters are rows of `weights`, so replicas trained by different tasks can be
    averaged row by row. The layout is n embeddings, one padding embedding, the tree nodes and then
    the hidden layer.
    """

    def __init__(self, counts: np.ndarray, reach: int, width: int, seed: int = 0):
        self.reach, self.padding = reach, len(counts)
        nodes, self._signs, self._priors, self._depths = _huffman_paths(counts)
        self._path_rows = nodes + len(counts) + 1
        self._path_starts = lengths_to_offsets(self._depths)[:-1]
        self._hidden_rows = 2 * len(counts) + np.arange(2 * reach * width)
        shape = (self._hidden_rows[-1] + 1, width)
        self.weights = 0.1 * np.random.default_rng(seed).standard_normal(
            shape, np.float32
        )
        self.weights[self._path_rows] = 0

    def contexts(self, tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the context window of each token in a batch, padded at text boundaries."""
        bounds = lengths_to_offsets(counts + self.reach) + self.reach
        positions = concat_ranges(bounds[:-1], counts)
        padded = np.full(bounds[-1], self.padding, np.int32)
        padded[positions] = tokens
        shifts = [shift for shift in range(-self.reach, self.reach + 1) if shift]
        return np.column_stack([padded[positions + shift] for shift in shifts])

    def log_probabilities(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each token given its context."""
        margins = self._margins(self._hidden(contexts)[1], tokens)[0]
        log_sigmoids = np.minimum(margins, 0) - np.log1p(np.exp(-np.abs(margins)))
        return np.add.reduceat(
            log_sigmoids, lengths_to_offsets(self._depths[tokens])[:-1]
        )

    def gradients(
        self, contexts: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse log-likelihood gradient as `weights` row indices and their values."""
        inputs, hidden = self._hidden(contexts)
        margins, branches, nodes, branch_hidden = self._margins(hidden, tokens)
        errors = (self._signs[branches] * sigmoid(-margins))[:, None]
        token_indices = np.repeat(np.arange(len(tokens)), self._depths[tokens])
        grad_hidden = _sum_by_group(token_indices, errors * nodes) * (1 - hidden**2)
        grad_inputs = grad_hidden @ self.weights[self._hidden_rows].T
        rows = np.concatenate(
            [self._path_rows[branches], contexts.ravel(), self._hidden_rows]
        )
        grads = [
            errors * branch_hidden,
            grad_inputs.reshape(contexts.size, -1),
            inputs.T @ grad_hidden,
        ]
        unique_rows, groups = np.unique(rows, return_inverse=True)
        return unique_rows, _sum_by_group(groups, np.vstack(grads))

    def learn(
        self, contexts: np.ndarray, tokens: np.ndarray, grad_sq_sums: np.ndarray
    ) -> np.ndarray:
        """Take an AdaGrad step with per-row `grad_sq_sums` and return the updated row indices."""
        rows, grads = self.gradients(contexts, tokens)
        grad_sq_sums[rows] += np.square(grads).mean(1)
        self.weights[rows] += (
            LEARNING_RATE * grads / np.sqrt(grad_sq_sums[rows, None] + 1e-2)
        )
        return rows

    def _hidden(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = self.weights.take(contexts, axis=0).reshape(len(contexts), -1)
        return inputs, np.tanh(inputs @ self.weights[self._hidden_rows])

    def _margins(self, hidden: np.ndarray, tokens: np.ndarray) -> tuple:
        """Return the branch log-odds along each token's path, plus intermediates for backprop."""
        depths = self._depths[tokens]
        branches = concat_ranges(self._path_starts[tokens], depths)
        nodes = self.weights.take(self._path_rows[branches], axis=0)
        branch_hidden = np.repeat(hidden, depths, axis=0)
        margins = (
            np.einsum("tw,tw->t", nodes, branch_hidden) * self._signs[branches]
            + self._priors[branches]
        )
        return margins, branches, nodes, branch_hidden


def _sum_by_group(groups: np.ndarray, rows: np.ndarray) -> np.ndarray:
    width = rows.shape[1]
    flat_indices = (groups[:, None] * width + np.arange(width)).ravel()
    return np.bincount(flat_indices, rows.ravel()).reshape(-1, width).astype(np.float32)


def _huffman_paths(counts: np.ndarray) -> tuple:
    """Return the node, sign (1 or -1) and prior log-odds of each branch on each token's path.

    The paths are concatenated; the fourth return value holds their lengths.
    """
    heap = [(count, token, [token]) for token, count in enumerate(counts.tolist())]
    heapq.heapify(heap)
    paths = [[] for _ in heap]
    for node in range(len(counts) - 1):
        (left_count, tiebreaker, left), (right_count, _, right) = heapq.heappop(
            heap
        ), heapq.heappop(heap)
        for sign, tokens in ((-1, left), (1, right)):
            branch = (node, sign, sign * np.log(right_count / left_count))
            for token in tokens:
                paths[token].append(branch)
        heapq.heappush(heap, (left_count + right_count, tiebreaker, left + right))
    nodes, signs, priors = np.array([branch for path in paths for branch in path]).T
    depths = np.array([len(path) for path in paths])
    return (
        nodes.astype(np.int32),
        signs.astype(np.float32),
        priors.astype(np.float32),
        depths,
    )
