"""The document-shingle incidence matrix, pruned to candidates that can reach a Jaccard threshold.

The matrix is hash-partitioned into row blocks by document and into column blocks by shingle. Each
row block sends its distinct columns with pre-aggregated counts to the column blocks, which return
their corpus frequencies. A shingle that occurs in every document therefore isn't a hot key.

A set of n shingles must share at least t * n of them to reach the threshold t, so a row with more
than (1 - t) * n singleton columns has no matches. For the same reason, two matching rows overlap in
their first n - ceil(t * n) + 1 columns when sorted by ascending frequency (prefix filtering; see
Bayardo et al., "Scaling Up All Pairs Similarity Search", WWW 2007).
"""

import hashlib
import math
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cohortscope.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    lengths_to_row_indices,
    find_runs,
)
from cohortscope.llm.batches import iter_text_batches
from cohortscope.llm.tasks import repartition_by_block
from cohortscope.llm.words import WHITESPACE, Words

MAX_BYTE = 255
LEVELS_PER_DOUBLING = 8
CELL_SCHEMA = "row_block int, column_block int, keys binary, counts binary"
LEVELS_SCHEMA = "row_block int, column_block int, levels binary"
ROW_SCHEMA = "doc_id long, size long, digest binary, prefix array<long>, columns array<long>, rarity long"


def build_incidence_rows(
    docs: DataFrame, shingle_words: int, min_percent: int, block_bytes: int
) -> DataFrame:
    """Return one row per document, with the `size` of its shingle set.

    A candidate document also has the `columns` that it shares with any other, the shared columns in
    its `prefix`, and a `digest` of its columns and size, which fully determine its matches. For
    other documents these are null. `rarity`, from 0 to 255, is lowest for the most representative
    of many near-duplicates. A block holds about `block_bytes` of text, regardless of corpus size.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    total_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(parallelism, math.ceil(total_bytes / block_bytes))

    def count_columns(block: pa.Table) -> pa.Table:
        return _cells(block, _shingle_sets(block, shingle_words)[0], n_blocks)

    def prune_rows(block: pa.Table, levels: pa.Table) -> pa.Table:
        columns, sizes = _shingle_sets(block, shingle_words)
        return _rows(
            block["doc_id"],
            columns,
            sizes,
            _lookup_levels(columns, levels),
            min_percent,
        )

    def group_by_block(block_col: str, df: DataFrame) -> GroupedData:
        return repartition_by_block(df, block_col, n_blocks).groupBy(block_col)

    row_block = F.pmod(F.hash("doc_id", "text"), F.lit(n_blocks))
    # Both uses of `blocks` below reuse this single shuffle of the texts.
    blocks = group_by_block("row_block", texts.withColumn("row_block", row_block))
    cells = blocks.applyInArrow(count_columns, CELL_SCHEMA)
    levels = group_by_block("column_block", cells).applyInArrow(
        _compute_frequency_levels, LEVELS_SCHEMA
    )
    return blocks.cogroup(group_by_block("row_block", levels)).applyInArrow(
        prune_rows, ROW_SCHEMA
    )


def _shingle_sets(block: pa.Table, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated shingle hashes and the size of each set."""
    sets, sizes = [], []
    for texts in iter_text_batches(block["text"].combine_chunks()):
        hashes, counts = Words(texts, WHITESPACE).shingles(shingle_words)
        for start, end in pairwise(lengths_to_offsets(counts).tolist()):
            hashes[start:end].sort()
        row_indices = lengths_to_row_indices(counts)
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = (hashes[1:] != hashes[:-1]) | (
            row_indices[1:] != row_indices[:-1]
        )
        sets.append(hashes[is_first])
        sizes.append(np.bincount(row_indices[is_first], minlength=len(texts)))
    return np.concatenate(sets), np.concatenate(sizes)


def _cells(block: pa.Table, columns: np.ndarray, n_blocks: int) -> pa.Table:
    """Return a row block's sorted distinct columns and their counts, grouped by column block.

    A column's high 32 bits determine its block, and its low 32 bits are its key within the block.
    Columns that collide on block and key are counted together. That can only raise frequencies, and
    does so consistently for all rows, so it adds a few false candidates but never misses a match.
    """
    distinct, counts = np.unique(columns, return_counts=True)
    column_blocks = ((distinct >> 32) * n_blocks >> 32).astype(np.int32)
    starts, lengths = find_runs(column_blocks)
    cells = {
        "row_block": pa.repeat(block["row_block"][0], len(starts)),
        "column_block": column_blocks[starts],
        "keys": to_binary_array(distinct.astype(np.uint32), lengths),
        "counts": to_binary_array(counts.clip(max=MAX_BYTE).astype(np.uint8), lengths),
    }
    return pa.table(cells)


def _compute_frequency_levels(cells: pa.Table) -> pa.Table:
    """Quantise the total count of each key in a column block to a one-byte, log-scale level.

    Level 0 marks exactly the columns that occur in one row; other levels only provide an ordering.
    """
    keys, lengths = from_binary_array(cells["keys"], np.uint32)
    group_ids = pd.factorize(keys)[0]
    totals = np.bincount(group_ids, from_binary_array(cells["counts"], np.uint8)[0])
    levels = (LEVELS_PER_DOUBLING * np.log2(totals)).clip(max=MAX_BYTE).astype(np.uint8)
    block_ids = cells.select(["row_block", "column_block"])
    return block_ids.append_column(
        "levels", to_binary_array(levels[group_ids], lengths)
    )


def _lookup_levels(columns: np.ndarray, cell_levels: pa.Table) -> np.ndarray:
    """Look up each row block entry's frequency level in the levels computed for its `_cells`."""
    levels = from_binary_array(cell_levels.sort_by("column_block")["levels"], np.uint8)[
        0
    ]
    return levels[np.unique(columns, return_inverse=True)[1]]


def _rows(
    ids: pa.ChunkedArray,
    columns: np.ndarray,
    sizes: np.ndarray,
    levels: np.ndarray,
    min_percent: int,
) -> pa.Table:
    n_singletons = np.bincount(
        lengths_to_row_indices(sizes)[levels == 0], minlength=len(sizes)
    )
    prefix_lengths = sizes * (100 - min_percent) // 100 + 1
    is_candidate = (
        (sizes > 0) & (n_singletons < prefix_lengths) & ids.is_valid().to_numpy()
    )
    offsets = lengths_to_offsets(sizes)
    digests, prefixes, shared = ([None] * len(sizes) for _ in range(3))
    rarities = np.full(len(sizes), MAX_BYTE)
    for row in np.flatnonzero(is_candidate):
        freq_order = offsets[row] + np.argsort(
            levels[offsets[row] : offsets[row + 1]], stable=True
        )
        shared[row] = columns[freq_order[n_singletons[row] :]].view(np.int64)
        prefixes[row] = shared[row][: prefix_lengths[row] - n_singletons[row]]
        digests[row] = hashlib.blake2b(
            np.append(shared[row], sizes[row]), digest_size=16
        ).digest()
        rarities[row] -= round(levels[freq_order[: prefix_lengths[row]]].mean())
    rows = {
        "doc_id": ids,
        "size": sizes,
        "digest": pa.array(digests, pa.binary()),
        "prefix": pa.array(prefixes, pa.list_(pa.int64())),
        "columns": pa.array(shared, pa.list_(pa.int64())),
        "rarity": rarities,
    }
    return pa.table(rows)
