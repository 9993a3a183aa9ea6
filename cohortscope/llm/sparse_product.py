"""Memory-bounded multiplication of two blocks of a sparse binary matrix."""

from typing import NamedTuple

import numpy as np
import pandas as pd

from cohortscope.llm.arrays import lengths_to_offsets, concat_ranges, batch_slices

# Approximate number of dense multiplications that cost as much as one scatter-add.
DENSE_SPEEDUP = 256
VALUES_PER_BATCH = 2**21


class Block(NamedTuple):
    """A block of `n_rows` rows of a binary matrix, in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray

    def entries(self, mask: np.ndarray) -> "Block":
        """Return a block with the same row count and only the entries selected by `mask`."""
        return Block(self.n_rows, self.rows[mask], self.columns[mask])

    def dense(self, start: int, width: int) -> np.ndarray:
        """Return `width` columns beginning at `start` as a dense matrix."""
        panel = self.entries((self.columns >= start) & (self.columns < start + width))
        matrix = np.zeros((self.n_rows, width), np.float32)
        matrix[panel.rows, panel.columns - start] = 1
        return matrix


def overlap_counts(left: Block, right: Block) -> np.ndarray:
    """Compute `left @ right.T`, the number of columns shared by each pair of rows.

    Sparse columns are scatter-added to only the row pairs that share them. Dense columns are
    multiplied in panels, whose sums are small enough to be exact in float32.
    """
    codes, distinct = pd.factorize(np.concatenate([left.columns, right.columns]))
    left = left._replace(columns=codes[: len(left.columns)])
    right = right._replace(columns=codes[len(left.columns) :])
    left_nnz, right_nnz = (
        np.bincount(b.columns, minlength=len(distinct)) for b in (left, right)
    )
    is_dense = left_nnz * right_nnz * DENSE_SPEEDUP >= max(
        1, left.n_rows * right.n_rows
    )

    counts = np.zeros((left.n_rows, right.n_rows), np.int64)
    _add_sparse_overlaps(
        counts, left.entries(~is_dense[left.columns]), right, right_nnz
    )

    n_dense = int(is_dense.sum())
    dense_index = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    left, right = (
        block._replace(columns=dense_index[block.columns]) for block in (left, right)
    )
    width = max(1, min(n_dense, VALUES_PER_BATCH // max(left.n_rows, right.n_rows, 1)))
    for start in range(0, n_dense, width):
        counts += (left.dense(start, width) @ right.dense(start, width).T).astype(
            np.int32
        )
    return counts


def _add_sparse_overlaps(
    counts: np.ndarray, left: Block, right: Block, right_nnz: np.ndarray
) -> None:
    if len(left.rows) == 0:
        return
    rows_by_column = right.rows[np.argsort(right.columns)]
    starts = lengths_to_offsets(right_nnz)[left.columns]
    n_matches = right_nnz[left.columns]
    for batch in batch_slices(n_matches, VALUES_PER_BATCH):
        right_rows = rows_by_column[concat_ranges(starts[batch], n_matches[batch])]
        flat_indices = (
            np.repeat(left.rows[batch], n_matches[batch]) * right.n_rows + right_rows
        )
        np.add.at(counts.reshape(-1), flat_indices, 1)
