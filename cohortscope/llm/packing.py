"""Best-fit packing of documents into training sequences, with conflict constraints.

See Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024). Only documents longer
than a sequence are split. No sequence contains two documents from the same source or duplicate
cluster. Texts are tokenised map-side, and only their lengths are shuffled.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortscope.functions.expressions import column, alias_columns
from cohortscope.llm.arrays import concat_ranges, lengths_to_row_indices
from cohortscope.llm.batches import apply_text_udf
from cohortscope.llm.tasks import repartition_by_block
from cohortscope.llm.tokenizer import Tokenizer
from cohortscope.runtime import materialize

PLACEMENT_SCHEMA = "piece bigint, token_start bigint, n_tokens bigint, bin_id bigint, bin_offset bigint"
# Low bits of a bin id, which hold the bin number. The pool id is stored above them.
BIN_BITS = 32


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = 2048,
    source: str | None = "source",
    cluster: str | None = None,
    docs_per_pool: int = 8192,
) -> DataFrame:
    """Pack all document tokens into bins of size `capacity`, returning one row per piece.

    A piece covers `n_tokens` of a document's `doc_tokens`, starting at `token_start`, and is placed
    at `bin_offset` in `bin_id`. `source` and `cluster` name the two conflict columns. Without
    `source`, sources don't conflict; without `cluster`, documents are clustered by identical text.

    Documents are hash-partitioned into pools of about `docs_per_pool`, each packed by one task.
    Large sources, large clusters and heavily duplicated rows are spread evenly across pools, and
    the result is independent of input partitioning. Ties in size are broken by `doc_id`.

    A null source or cluster never conflicts, and null ids are packed like any other. A null or
    empty text yields only the end-of-text token. Duplicate rows are all packed and distinguished by
    `copy`. Other columns are ignored. Empty input returns no rows.
    """
    if capacity < 1 or docs_per_pool < 1:
        raise ValueError("capacity and docs_per_pool must be positive")

    def count_tokens(texts: pa.Array) -> dict:
        return {"n": [len(tokens) for tokens in _tokenise(texts, tokenizer)]}

    text_hash = F.xxhash64("text")
    metadata_cols = {
        "text_hash": text_hash,
        "source": (column(source) if source else F.lit(None)).cast("string"),
        "cluster": (column(cluster) if cluster else text_hash).cast("string"),
        "doc_tokens": apply_text_udf(count_tokens, "n bigint")["n"],
    }
    doc_sizes = materialize(docs.select("doc_id", *alias_columns(metadata_cols)))
    pooled_docs = _assign_pools(
        doc_sizes, max(1, math.ceil(doc_sizes.count() / docs_per_pool))
    )
    schema = StructType(
        [*pooled_docs.drop("pool").schema, *StructType.fromDDL(PLACEMENT_SCHEMA)]
    ).toNullable()
    return pooled_docs.groupBy("pool").applyInArrow(
        lambda pool: _pack_pool(pool, capacity), schema
    )


def assemble_sequences(
    docs: DataFrame, pieces: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Build one `bin_id, input_ids, doc_ids, offsets` row for each bin from `pack_documents`.

    Each text and its tokens are shuffled once. Additional copies of a duplicate row are split by
    separate tasks, each handling the placements in one pool.
    """

    def encode_batch(texts: pa.Array) -> dict:
        return {"ids": _tokenise(texts, tokenizer)}

    join_key = F.struct("doc_id", "text_hash").alias("key")
    texts = docs.withColumn("text_hash", F.xxhash64("text")).select(join_key, "text")
    placements = F.collect_list(
        F.struct("bin_id", "bin_offset", "doc_id", "token_start", "n_tokens")
    )
    by_pool = pieces.groupBy(join_key, F.shiftright("bin_id", BIN_BITS).alias("pool"))
    pool_placements = by_pool.agg(
        placements.alias("places"), (F.min("copy") == 0).alias("has_first")
    )
    joined = texts.dropDuplicates(["key"]).join(pool_placements, "key")
    repartitioned = joined.filter("has_first").union(
        joined.filter("NOT has_first").repartition("pool")
    )
    tokenised = repartitioned.select(
        apply_text_udf(encode_batch, "ids array<int>")["ids"].alias("ids"), "places"
    )
    start = F.col("token_start").cast("int") + 1
    length = F.col("n_tokens").cast("int")
    piece = F.struct("bin_offset", "doc_id", F.slice("ids", start, length).alias("ids"))
    sorted_pieces = F.sort_array(F.collect_list(piece))
    sequence_cols = {
        "input_ids": F.flatten(sorted_pieces["ids"]),
        "doc_ids": sorted_pieces["doc_id"],
        "offsets": sorted_pieces["bin_offset"],
    }
    return (
        tokenised.select("ids", F.inline("places"))
        .groupBy("bin_id")
        .agg(*alias_columns(sequence_cols))
    )


@dataclass
class Bin:
    """A sequence being filled, with bitmasks of the sources and clusters it contains."""

    number: int
    residual: int
    sources: int = 0
    clusters: int = 0


class OpenBins:
    """Open bins sorted by remaining capacity, for finding the best fit without a conflict."""

    def __init__(self, capacity: int):
        self._capacity, self._n_bins = capacity, 0
        self._residuals: list[int] = []
        # Group bins of equal remaining capacity by source mask, so one check can skip a group.
        self._shelves: dict[int, dict[int, list[Bin]]] = {}

    def place(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """Place a piece with the given conflict masks and return its bin number and offset."""
        best_bin = self._take_successor(size, source, cluster)
        if best_bin is None:
            best_bin = Bin(self._n_bins, self._capacity)
            self._n_bins += 1
        offset = self._capacity - best_bin.residual
        best_bin.residual -= size
        best_bin.sources |= source
        best_bin.clusters |= cluster
        if best_bin.residual > 0:
            if best_bin.residual not in self._shelves:
                self._shelves[best_bin.residual] = {}
                insort(self._residuals, best_bin.residual)
            self._shelves[best_bin.residual].setdefault(best_bin.sources, []).append(
                best_bin
            )
        return best_bin.number, offset

    def _take_successor(self, size: int, source: int, cluster: int) -> Bin | None:
        for rank in range(bisect_left(self._residuals, size), len(self._residuals)):
            for source_mask, bins in self._shelves[self._residuals[rank]].items():
                if not source_mask & source:
                    for index, candidate in enumerate(bins):
                        if not candidate.clusters & cluster:
                            return self._take(rank, source_mask, index)
        return None

    def _take(self, rank: int, source_mask: int, index: int) -> Bin:
        bins_by_mask = self._shelves[self._residuals[rank]]
        removed_bin = bins_by_mask[source_mask].pop(index)
        if not bins_by_mask[source_mask]:
            del bins_by_mask[source_mask]
        if not bins_by_mask:
            del self._shelves[self._residuals.pop(rank)]
        return removed_bin


def _tokenise(texts: pa.Array, tokenizer: Tokenizer) -> Iterator[list[int]]:
    return map(tokenizer.encode, texts.cast(pa.large_binary()).to_pylist())


def _assign_pools(doc_sizes: DataFrame, n_pools: int) -> DataFrame:
    """Add each row's `copy` number and `pool`, and repartition by pool.

    Duplicate rows are assigned round-robin. They are shuffled as counts and exploded afterwards.
    """
    pool_offset, count = F.col("turn"), F.col("count")
    pool_offsets = F.explode(F.sequence(F.lit(0), F.least(count, F.lit(n_pools)) - 1))
    salted_counts = (
        doc_sizes.groupBy(*doc_sizes.columns).count().withColumn("turn", pool_offsets)
    )
    pool = (
        F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(n_pools)) + pool_offset
    ) % n_pools
    repartitioned = repartition_by_block(
        salted_counts.withColumn("pool", pool.cast("int")), "pool", n_pools
    )
    copy_numbers = F.explode(F.sequence(pool_offset, count - 1, F.lit(n_pools)))
    return repartitioned.select(*doc_sizes.columns, copy_numbers.alias("copy"), "pool")


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    """Split a pool's documents into pieces and pack them using best-fit decreasing."""
    first_bin_id = pool["pool"][0].as_py() << BIN_BITS
    docs = pool.sort_by(
        [(name, "ascending") for name in pool.column_names]
    ).drop_columns("pool")
    n_pieces = -(-docs["doc_tokens"].to_numpy() // capacity)
    pieces = docs.take(lengths_to_row_indices(n_pieces))
    piece_indices = concat_ranges(0, n_pieces)
    sizes = np.minimum(
        pieces["doc_tokens"].to_numpy() - piece_indices * capacity, capacity
    )

    items = list(
        zip(
            sizes.tolist(),
            _conflict_masks(pieces["source"]),
            _conflict_masks(pieces["cluster"]),
        )
    )
    bins = OpenBins(capacity)
    placements = np.empty((2, len(items)), np.int64)
    for index in np.argsort(-sizes, kind="stable"):
        placements[:, index] = bins.place(*items[index])
    placement_cols = {
        "piece": piece_indices,
        "token_start": piece_indices * capacity,
        "n_tokens": sizes,
        "bin_id": first_bin_id + placements[0],
        "bin_offset": placements[1],
    }
    return pa.table(dict(zip(pieces.column_names, pieces.columns)) | placement_cols)


def _conflict_masks(groups: pa.ChunkedArray) -> list[int]:
    """Assign a unique bit to each repeated group. Nulls and singletons can't conflict and get 0."""
    counts = pc.value_counts(groups.drop_null()).to_pylist()
    repeated_groups = (entry["values"] for entry in counts if entry["counts"] > 1)
    mask_by_group = {group: 1 << bit for bit, group in enumerate(repeated_groups)}
    return [mask_by_group.get(group, 0) for group in groups.to_pylist()]
