"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
edges never grows, and a chain of n nodes takes about log2(n) iterations. At convergence, every
component is a star centred on its smallest node.

Edges are directed from the larger `node` to the smaller `other`.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.operators.salting import (
    lookup_join,
    compute_num_salts,
    with_group_aggregates,
)
from cohortscope.runtime import ROWS_PER_TASK, materialize


def connected_components(
    edges: DataFrame, left: str, right: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Label each non-isolated `node` with its `component`, identified by its smallest node.

    While the graph has more than `rows_per_task` edges, high-degree nodes are salted and converged
    components are set aside, so a few long chains don't force the rest to be reprocessed.
    """
    directed_edges = edges.filter(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("other")
    )
    graph = materialize(directed_edges.distinct())
    converged_dfs = []
    num_salts = compute_num_salts(graph.count(), rows_per_task)
    while not _unsettled_nodes(graph).isEmpty():
        if num_salts > 1:
            active_df = _unfinished_star_centres(
                graph, num_salts, rows_per_task
            ).withColumn("busy", F.lit(True))
            flagged_df = lookup_join(
                graph, active_df, ["other"], "node", num_salts, "left", rows_per_task
            )
            converged_dfs.append(flagged_df.filter(F.isnull("busy")).drop("busy"))
            graph = materialize(flagged_df.filter("busy").drop("busy"))
            num_salts = compute_num_salts(graph.count(), rows_per_task)
        graph = materialize(_small_star(_large_star(graph, num_salts), num_salts))
    star_edges = reduce(DataFrame.unionByName, converged_dfs, graph)
    endpoints = F.explode(F.array("node", "other")).alias("node")
    return star_edges.select(endpoints, F.col("other").alias("component")).distinct()


def _large_star(graph: DataFrame, num_salts: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges = _with_smallest_neighbour(_symmetrize_edges(graph), num_salts)
    larger_neighbours = edges.filter(F.col("other") > F.col("node"))
    return (
        larger_neighbours.select("other", F.least("node", "smallest"))
        .toDF("node", "other")
        .distinct()
    )


def _small_star(graph: DataFrame, num_salts: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    other = F.col("other")
    smallest = F.col("smallest")
    source = F.when(other == smallest, F.col("node")).otherwise(other)
    edges = _with_smallest_neighbour(graph, num_salts)
    return edges.select(source, smallest).toDF("node", "other").distinct()


def _unsettled_nodes(graph: DataFrame) -> DataFrame:
    """Return unconverged nodes: those with degree above 1 and at least one smaller neighbour."""
    is_unconverged = (F.count("*") > 1) & (F.min("other") < F.col("node"))
    nodes = (
        _symmetrize_edges(graph).groupBy("node").agg(is_unconverged.alias("unsettled"))
    )
    return nodes.filter("unsettled").select("node")


def _unfinished_star_centres(
    graph: DataFrame, num_salts: int, max_broadcast: int
) -> DataFrame:
    """Return unconverged nodes and the targets of their edges in the column `other`."""
    unconverged_df = _unsettled_nodes(graph)
    edges = lookup_join(
        graph, unconverged_df, ["node"], "other", num_salts, "left_semi", max_broadcast
    )
    return edges.select(F.explode(F.array("node", "other")).alias("other")).distinct()


def _symmetrize_edges(graph: DataFrame) -> DataFrame:
    return graph.select(
        F.stack(F.lit(2), "node", "other", "other", "node").alias("node", "other")
    )


def _with_smallest_neighbour(edges: DataFrame, num_salts: int) -> DataFrame:
    agg_inputs = {"smallest": F.col("other")}
    return with_group_aggregates(edges, ["node"], F.min, agg_inputs, "other", num_salts)
