"""Vectorised word splitting for a batch of texts, without allocating a Python object per word."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortscope.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    lengths_to_row_indices,
)

# The two sets of word separators. Non-ASCII characters are always part of a word.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_SPACE = ord(" ")
_BLOCK_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [256**count - 1 for count in range(_BLOCK_BYTES + 1)], np.uint64
)


class Words:
    """The words in a batch of texts, with ASCII letters lowercased. Null text has no words.

    `raw` holds the UTF-8 texts, each followed by a space, and `offsets` holds their byte offsets.
    Word `i` spans bytes `starts[i]` to `ends[i]`. Text `t` has `counts[t]` words, starting at word
    index `bounds[t]`.
    """

    def __init__(self, texts: pa.Array, separators: bytes):
        encoded = pc.fill_null(texts.cast(pa.large_binary()), b"")
        self.offsets = lengths_to_offsets(pc.binary_length(encoded).to_numpy() + 1)
        self.raw = b" ".join([*encoded.to_pylist(), b""])
        fold_table = bytes.maketrans(
            string.ascii_uppercase.encode() + separators,
            string.ascii_lowercase.encode() + b" " * len(separators),
        )
        self._folded = np.frombuffer(
            self.raw.translate(fold_table) + b" " * _BLOCK_BYTES, np.uint8
        )
        edges = np.flatnonzero(np.diff(self._folded != _SPACE, prepend=False))
        self.starts = edges[::2].copy()
        self.ends = edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def spelled(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        word_bytes = self._folded[self._folded != _SPACE]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.ends - self.starts)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a platform-independent 64-bit hash of each word, or of its first `max_bytes`."""
        lengths = self.ends - self.starts
        if max_bytes is not None:
            lengths = np.minimum(lengths, max_bytes)
        sums = (
            mix64(self._blocks(self.starts, lengths))
            + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(lengths > _BLOCK_BYTES)
        n_extra_blocks = (lengths[long_words] - 1) // _BLOCK_BYTES
        word_indices = np.repeat(long_words, n_extra_blocks)
        offsets = concat_ranges(1, n_extra_blocks) * _BLOCK_BYTES
        extra_blocks = self._blocks(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        np.add.at(
            sums, word_indices, mix64(extra_blocks ^ mix64(offsets.astype(np.uint64)))
        )
        return mix64(sums)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `size`-word shingles and the shingle count per text.

        A text with at least one but fewer than `size` words produces a single shingle.
        """
        # Zero-pad after each text so that shingles never cross text boundaries.
        padded_starts = self.bounds[:-1] + size * np.arange(len(self.counts))
        padded = np.zeros(len(self.starts) + size * (len(self.counts) + 1), np.uint64)
        padded[concat_ranges(padded_starts, self.counts)] = self.hashes()
        window_hashes = padded[:-size].copy()
        for shift in range(1, size):
            window_hashes *= GOLDEN_GAMMA
            window_hashes += padded[shift : shift - size]
        counts = np.maximum(self.counts - size + 1, self.counts > 0)
        return mix64(window_hashes[concat_ranges(padded_starts, counts)]), counts

    def texts(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return lengths_to_row_indices(self.counts)

    def _blocks(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian uint64."""
        unaligned_view = np.ndarray(
            len(self._folded) - _BLOCK_BYTES + 1, "<u8", self._folded, strides=(1,)
        )
        return (
            unaligned_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, _BLOCK_BYTES)]
        )
