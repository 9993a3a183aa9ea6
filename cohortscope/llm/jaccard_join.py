"""Exact Jaccard self-join of documents using a blocked product of the shingle incidence matrix.

Multiplying the matrix by its transpose gives the overlap of every document pair. Only blocks whose
set sizes can meet the similarity threshold are computed:

1. Prune rows that can't reach the threshold (see `incidence`). Deduplicate rows of equal size that
   differ only in shingles unique to them, such as copies of a page with different serial numbers.
2. Group the remaining rows into blocks by their rarest columns, split each block's product into
   tiles of bounded size, and distribute the tiles across the cluster (see `product_blocks`).
3. In each tile, compute overlaps, filter out pairs below the threshold for their sizes, and return
   only per-row link counts and a spanning forest. Pairs are never shuffled.
"""

from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.expressions import column
from cohortscope.llm.arrays import from_list_array, lengths_to_row_indices
from cohortscope.llm.incidence import build_incidence_rows
from cohortscope.llm.product_blocks import MIN_SIDE_ROWS, assign_blocks, tiles
from cohortscope.llm.sparse_product import Block, overlap_counts
from cohortscope.operators.components import connected_components
from cohortscope.operators.salting import lookup_join
from cohortscope.runtime import (
    ROWS_PER_TASK,
    broadcast_if_small,
    materialize,
    get_shuffle_partitions,
)

# Low bits of a row id, enough for Spark's ids over two million partitions. Rarity is stored above.
ID_BITS = 54

Numbers = TypeVar("Numbers", Column, np.ndarray)


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    count_links: bool = True,
    block_bytes: int = 8 * 1024**2,
) -> DataFrame:
    """Return `doc_id, n_shingles, component_id` and optionally `n_links` for each input row.

    Text is split on ASCII whitespace and A-Z is lowercased. Each document is represented by the
    64-bit hashes of its distinct shingles of `shingle_words` words; a shorter text is one shingle.
    Two documents are linked if their intersection is at least `min_percent` of their union.
    `component_id` is the smallest id in the document's connected component, including its own.

    Near-duplicates linked to their block leader already share a component, so they aren't compared
    with each other. With `count_links`, this only applies within half the threshold distance, where
    the triangle inequality guarantees pairwise links. Other rows are compared with the whole block.

    Null or wordless texts have no links. Rows with a null id have no links and a null component.
    Texts are never truncated. Duplicate rows are linked to each other, and rows with the same id
    share a component. Other columns are ignored. Empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError("shingle_words must be positive and min_percent from 1 to 100")
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    rows = materialize(
        build_incidence_rows(docs, shingle_words, min_percent, block_bytes)
    )
    sets = materialize(_distinct_sets(rows))
    core_permille = 5 * (100 + min_percent) if count_links else 10 * min_percent
    members = assign_blocks(sets, core_permille, n_partitions)
    tile_links = _multiply_tiles(tiles(members, sets, n_partitions), min_percent)
    links = materialize(tile_links.union(_core_links(members)))

    doc_digests = rows.select("doc_id", "size", "digest")
    set_links = _linked_sets(sets, links, min_percent)
    doc_links = materialize(
        lookup_join(doc_digests, set_links, ["digest"], "doc_id", n_partitions, "left")
    )
    edges = doc_links.select("doc_id", "node").union(links.select("doc_id", "root"))
    edges_per_task = max(MIN_SIDE_ROWS, links.count() // n_partitions)
    components = connected_components(
        edges, "doc_id", "node", min(edges_per_task, ROWS_PER_TASK)
    )
    result = doc_links.join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.ifnull("component", "doc_id").alias("component_id"),
        F.zeroifnull("n_links").alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each `jaccard_join` component, with all columns.

    Rows are also deduplicated on id and text; only rows with a duplicate id are grouped for that
    step. All rows with a null id are kept.
    """
    components = jaccard_join(docs, shingle_words, min_percent, count_links=False)
    near_duplicate_ids = components.filter(
        F.col("doc_id") != F.col("component_id")
    ).select("doc_id")
    result = docs.join(broadcast_if_small(near_duplicate_ids), "doc_id", "left_anti")
    id_counts = docs.groupBy("doc_id").agg(F.count("doc_id").alias("n_rows"))
    duplicate_ids = broadcast_if_small(id_counts.filter("n_rows > 1").select("doc_id"))
    if not duplicate_ids.isEmpty():
        deduplicated = result.join(duplicate_ids, "doc_id", "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
        result = result.join(duplicate_ids, "doc_id", "left_anti").union(deduplicated)
    return result.select(*map(column, docs.columns))


def _distinct_sets(rows: DataFrame) -> DataFrame:
    """Return each distinct candidate set with its smallest `doc_id`, `copies` count and `row` id.

    Sets with the lowest rarity get the lowest row ids, so they become the block leaders.
    """
    first_values = [
        F.first(name).alias(name) for name in ("size", "prefix", "columns", "rarity")
    ]
    by_digest = rows.filter(F.col("digest").isNotNull()).groupBy("digest")
    sets = by_digest.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), *first_values
    )
    row_id = F.shiftleft("rarity", ID_BITS) + F.monotonically_increasing_id()
    return sets.withColumn("row", row_id).drop("rarity")


def _core_links(members: DataFrame) -> DataFrame:
    """Return link counts and roots for the pairs within each core, which the tiles skip."""
    settled = F.col("settled")
    core_members = members.filter(
        F.col("is_settled") & (settled["group"] == F.col("leader"))
    )
    return core_members.select(
        "row", "doc_id", settled["root"], settled["copies"] - F.col("copies")
    )


def _linked_sets(sets: DataFrame, links: DataFrame, min_percent: int) -> DataFrame:
    """Return each linked `digest` with its smallest document id as `node` and its `n_links`."""
    external_links = links.groupBy("row").agg(F.sum("n_links").alias("n_others"))
    copies_are_linked = _meets_overlap_threshold(
        F.size("columns").cast("bigint"), 2 * F.col("size"), min_percent
    )
    n_internal = (
        F.when(copies_are_linked, F.col("copies") - 1).otherwise(0).alias("n_own")
    )
    internal_links = sets.select(
        "row", "digest", F.col("doc_id").alias("node"), n_internal
    )
    n_links = (F.col("n_own") + F.zeroifnull("n_others")).alias("n_links")
    return (
        internal_links.join(external_links, "row", "left")
        .select("digest", "node", n_links)
        .filter("n_links > 0")
    )


def _multiply_tiles(tile_rows: DataFrame, min_percent: int) -> DataFrame:
    """Return the linked document count and component root for each linked row in each tile."""

    def multiply_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        low_rows, high_rows = (
            np.flatnonzero(pc.equal(tile["part"], tile[side]))
            for side in ("low", "high")
        )
        left_idx, right_idx = np.nonzero(
            _link_mask(tile.take(low_rows), tile.take(high_rows), min_percent)
        )
        edges = np.array([low_rows[left_idx], high_rows[right_idx]], np.int32)
        copies = tile["copies"].to_numpy()
        n_links = np.zeros(len(tile), np.int64)
        for src, dst in (edges, edges[::-1]):
            np.add.at(n_links, src, copies[dst])
        roots = tile["doc_id"].take(_component_roots(edges, len(tile)))
        result = {
            "row": tile["row"],
            "doc_id": tile["doc_id"],
            "root": roots,
            "n_links": n_links,
        }
        return pa.table(result).filter(n_links > 0)

    by_tile = tile_rows.groupBy("task", "leader", "low", "high")
    return by_tile.applyInArrow(
        multiply_tile, "row long, doc_id long, root long, n_links long"
    )


def _link_mask(left: pa.Table, right: pa.Table, min_percent: int) -> np.ndarray:
    """Return a boolean mask of the tile's linked pairs, excluding those counted by another tile."""
    if len(left) == 0 or len(right) == 0:
        return np.zeros((0, 0), bool)

    def get_shingles(side: pa.Table) -> Block:
        columns, lengths = from_list_array(side["columns"])
        return Block(len(side), lengths_to_row_indices(lengths), columns)

    def get_earlier_blocks(side: pa.Table) -> Block:
        leaders, lengths = from_list_array(side["leaders"])
        block = Block(len(side), lengths_to_row_indices(lengths), leaders)
        return block.entries(leaders < side["leader"][0].as_py())

    summed_sizes = np.add.outer(left["size"].to_numpy(), right["size"].to_numpy())
    is_linked = _meets_overlap_threshold(
        overlap_counts(get_shingles(left), get_shingles(right)),
        summed_sizes,
        min_percent,
    )
    is_linked &= (
        overlap_counts(get_earlier_blocks(left), get_earlier_blocks(right)) == 0
    )
    return np.triu(is_linked, 1) if left["part"][0] == right["part"][0] else is_linked


def _meets_overlap_threshold(
    overlap: Numbers, summed_sizes: Numbers, min_percent: int
) -> Numbers:
    """Return whether two sets have a Jaccard similarity of at least `min_percent`."""
    return (100 + min_percent) * overlap >= min_percent * summed_sizes


def _component_roots(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's connected component."""
    roots = np.arange(n_nodes, dtype=np.int32)
    while (is_unmerged := roots[edges[0]] != roots[edges[1]]).any():
        edges = roots[edges[:, is_unmerged]]
        np.minimum.at(roots, edges.max(0), edges.min(0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots
