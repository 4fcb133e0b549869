"""Connected components of the row similarity graph."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.operators.matrix import RatingMatrix
from starweave.operators.neighbor_graph import (
    HUB_SIZE_THRESHOLD,
    NeighborGraph,
    is_canonical_link,
    node_leader,
)
from starweave.plans.scratch import materialize
from starweave.plans.skew import lookup


def similarity_groups(
    matrix: RatingMatrix, threshold: float, crowd: int = HUB_SIZE_THRESHOLD
) -> DataFrame:
    """Return ``row, root, group_size, link_count`` for every row with at least one link.

    Two rows are linked if their Jaccard similarity is at least ``threshold``. ``root`` is the
    smallest row in the connected component. All members of a linked node are connected, so
    components are computed over the node leaders only.
    """
    graph = NeighborGraph.of(matrix, threshold, crowd=crowd)
    neighbor_count = F.col("copies_2") - (F.col("node_1") == F.col("node_2")).cast(
        "int"
    )
    links_by_node = (
        graph.directed()
        .filter(is_canonical_link())
        .groupBy(F.col("node_1").alias("node"))
    )
    row_stats = materialize(
        lookup(
            graph.members,
            links_by_node.agg(F.sum(neighbor_count).alias("partners")),
            "node",
        )
        .groupBy("row")
        .agg(
            F.sum("partners").alias("link_count"),
            F.collect_set(node_leader("node")).alias("all"),
        )
        .withColumn("leader", F.array_min("all"))
    )
    node_edges = graph.links.filter(is_canonical_link()).select(
        node_leader("node_1"), node_leader("node_2")
    )
    layer_edges = (
        row_stats.filter(F.size("all") > 1)
        .select("leader", F.explode("all"))
        .distinct()
    )
    roots = component_roots(layer_edges.union(node_edges)).toDF("leader", "root")
    labeled = lookup(row_stats, roots, "leader", "left").withColumn(
        "root", F.coalesce("root", "leader")
    )
    group_sizes = labeled.groupBy("root").agg(F.count("*").alias("group_size"))
    return lookup(labeled, group_sizes, "root").select(
        "row", "root", "group_size", "link_count"
    )


def component_roots(
    edges: DataFrame, checkpoint: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Map each node of an undirected edge list to the smallest node in its connected component.

    Returns ``node, root`` for every non-root node. Alternating large-star and small-star steps
    (Kiveris et al. 2014) converge in about log n iterations on a chain of n nodes. Both steps need
    only each node's minimum neighbor, so no single task collects all edges of a hub. Self-loops and
    edges with a null endpoint are ignored. ``checkpoint`` persists the edges after each iteration.
    """
    endpoint_cols = edges.columns
    links = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    links = checkpoint(links.filter(F.col("high") != F.col("low")).distinct())
    while not _has_converged(links):
        links = checkpoint(_small_star(_large_star(links)))
    return links.toDF("node", "root")


def _min_neighbors(links: DataFrame, node_col: str) -> DataFrame:
    return links.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbors to the minimum of the node and its neighbors."""
    joined = lookup(links, _min_neighbors(links, "low"), "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbors to its minimum neighbor."""
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup(links, _min_neighbors(links, "high"), "high")
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _has_converged(links: DataFrame) -> bool:
    """Return True if every node with an edge to a smaller node has no other edge."""
    endpoints = links.select(
        F.posexplode(F.array("low", "high")).alias("points_down", "node")
    )
    is_unconverged = (F.max("points_down") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
