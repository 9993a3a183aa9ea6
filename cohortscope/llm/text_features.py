"""Surface text features that need no dictionary and work for any whitespace-delimited language."""

import string

import numpy as np
import pyarrow as pa

from cohortscope.llm.arrays import lengths_to_row_indices, find_runs
from cohortscope.llm.words import WHITESPACE, Words

BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "full_stop_share": b".",
    "comma_share": b",;:",
    "exclamation_share": b"!?",
    "separator_share": b"|/\\<>",
    "symbol_share": b"#*$%&@^~=+_{}[]",
    "non_ascii_share": bytes(range(128, 256)),
    "line_break_share": b"\n",
}
FEATURES = (
    *BYTE_CLASSES,
    "log_words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
    "top_trigram_share",
)
SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 20


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text, without truncation. Null or empty text gives zeros."""
    words = Words(texts, WHITESPACE)
    sizes = np.diff(words.offsets)
    word_bytes = words.ends - words.starts
    text_indices = words.texts()

    n_classes = len(BYTE_CLASSES) + 1
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, members in enumerate(BYTE_CLASSES.values(), 1):
        byte_to_class[list(members)] = class_id
    flat_indices = lengths_to_row_indices(sizes) * n_classes + np.frombuffer(
        words.raw.translate(byte_to_class), np.uint8
    )
    class_counts = np.bincount(flat_indices, minlength=len(sizes) * n_classes).reshape(
        -1, n_classes
    )

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(sizes)) / np.maximum(
            words.counts, 1
        )

    return np.column_stack(
        [
            class_counts[:, 1:] / sizes[:, None],
            np.log1p(words.counts),
            average_over_words(word_bytes),
            average_over_words(word_bytes <= SHORT_WORD_BYTES),
            average_over_words(word_bytes >= LONG_WORD_BYTES),
            *_diversity_ratios(words.hashes(), words.counts),
            *_diversity_ratios(*words.shingles(3)),
        ]
    )


def _diversity_ratios(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct-hash ratio and the relative frequency of its most common hash."""
    # Pack the text index into the high bits so that one sort orders the hashes within every text.
    text_indices = lengths_to_row_indices(counts)
    bits = len(counts).bit_length()
    starts, lengths = find_runs(
        np.sort(text_indices.astype(np.uint64) << (64 - bits) | hashes >> bits)
    )
    max_counts = np.zeros(len(counts), np.int64)
    np.maximum.at(max_counts, text_indices[starts], lengths)
    total = np.maximum(counts, 1)
    return (
        np.bincount(text_indices[starts], minlength=len(counts)) / total,
        max_counts / total,
    )
