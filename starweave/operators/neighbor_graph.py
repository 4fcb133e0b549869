"""Thresholded Jaccard similarity graph, compressed to stay small despite very active users.

A *hub* is a user who alone makes n small businesses similar, producing n * (n - 1) / 2 links.
However, if two rows share only hubs, their similarity is determined by their sizes and hubs, so the
graph is built in layers. In each layer, rows with the same size and columns are deduplicated into
one *node*, and nodes are linked only if they share a non-hub column. The next layer keeps only the
hub columns, which merges far more rows into each node, and covers the remaining pairs. If its nodes
are still skewed on a larger hub, another layer is added. A graph without hubs has a single layer.

A link represents all pairs of distinct members of its nodes. Its ``similarity`` is computed over
the columns of its own layer, and ``replaced`` is the next layer's similarity for the same pairs, or
0 if that is below the threshold. A pair's deltas ``similarity - replaced`` therefore sum to its
exact Jaccard similarity, and every linked pair has exactly one link with ``replaced = 0``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.pairs import mirrored
from starweave.operators.copies import DuplicateGroups
from starweave.operators.matrix import SIZED_PAIR_COLUMNS, RatingMatrix, jaccard
from starweave.operators.similarity import (
    PrefixIndex,
    validate_threshold,
    jaccard_pairs,
    jaccard_pairs_for_rows,
    verify_jaccard,
)
from starweave.plans.scratch import materialize
from starweave.plans.skew import salted_join_by_key, lookup

# A column is a hub if joining on it would pair each row with more than this many others.
HUB_SIZE_THRESHOLD = 256

# The minimum hub size grows by this factor per layer, which keeps the number of layers small.
_HUB_GROWTH_FACTOR = 4
_MAX_LAYERS = 32


@dataclass(frozen=True)
class NeighborGraph:
    """A similarity graph over the matrix rows, with ``depth`` layers.

    ``members`` has ``row, node, copies`` for each layer that contains the row. ``links`` has
    ``node_1 <= node_2, copies_1, copies_2, similarity, replaced``. A node is either fully contained
    in one node of the next layer or absent from that layer. Nodes sort by their lowest row.
    """

    members: DataFrame
    links: DataFrame
    depth: int

    @classmethod
    def of(
        cls,
        matrix: RatingMatrix,
        threshold: float,
        query_rows: DataFrame | None = None,
        crowd: int = HUB_SIZE_THRESHOLD,
    ) -> NeighborGraph:
        """Build the graph. If ``query_rows`` is given, only those rows' links are complete.

        ``crowd`` is the hub size threshold. It affects the number of layers, but never which rows
        are linked.
        """
        validate_threshold(threshold)
        members, links = [], []
        layer = _Layer.of(matrix.with_columns_from(2), threshold, crowd, least_hub=0)
        while layer:
            node = (F.col("leader") * _MAX_LAYERS + len(members)).alias("node")
            members.append(layer.copies.members.select("row", node, "copies"))
            pairs = layer.pairs(query_rows)
            for side in (1, 2):
                nodes = members[-1].toDF(
                    f"row_{side}", f"node_{side}", f"copies_{side}"
                )
                pairs = lookup(pairs, nodes, f"row_{side}").drop(f"row_{side}")
            links.append(materialize(pairs))
            layer = layer.next(crowd)
        return cls(
            reduce(DataFrame.union, members), reduce(DataFrame.union, links), len(links)
        )

    def directed(self) -> DataFrame:
        """Return the links in both directions, with self-loops included only once."""
        inter_node_links = self.links.filter(F.col("node_1") != F.col("node_2"))
        return self.links.union(
            inter_node_links.select(*map(mirrored, self.links.columns))
        )

    def linked_rows(self) -> DataFrame:
        """Return each ``row`` that has a link in any layer."""
        nodes = self.links.select(
            F.explode(F.array("node_1", "node_2")).alias("node")
        ).distinct()
        return lookup(self.members, nodes, "node", "left_semi").select("row").distinct()

    def follow(self, requests: DataFrame) -> DataFrame:
        """Join each request to every outgoing link of its ``node_1``."""
        return salted_join_by_key(requests, self.directed(), "node_1", member="node_2")

    def ancestry(self) -> DataFrame:
        """Pair each ``node`` with each of its ancestors in later layers, as ``above``."""
        leaders = self.members.filter(F.col("row") == node_leader("node")).select(
            "row", "node"
        )
        ancestors = self.members.select("row", F.col("node").alias("above"))
        return (
            leaders.join(ancestors, "row")
            .filter(node_layer("above") > node_layer("node"))
            .drop("row")
        )


def node_layer(node: str) -> Column:
    return F.col(node) % _MAX_LAYERS


def node_leader(node: str) -> Column:
    """Return the node's leader, which is its lowest row code."""
    return F.expr(f"{node} DIV {_MAX_LAYERS}")


def similarity_delta() -> Column:
    """Return a link's contribution to the Jaccard similarity of each of its pairs."""
    return F.col("similarity") - F.col("replaced")


def is_canonical_link() -> Column:
    """Return true for exactly one link per pair, so that pairs are not double-counted."""
    return F.col("replaced") == 0


def pair_count(prefix: str = "node") -> Column:
    """Count the pairs between two groups of ``copies`` rows, or within a self-paired group."""
    within = F.expr("copies_1 * (copies_1 - 1) DIV 2")
    between = F.expr("copies_1 * copies_2")
    return F.when(F.col(f"{prefix}_1") == F.col(f"{prefix}_2"), within).otherwise(
        between
    )


@dataclass(frozen=True)
class _Layer:
    """One graph layer. Columns with at least ``hub_size`` rows are deferred to the next layer.

    The last layer has no hubs. ``prefixes`` indexes only the columns large enough to be hubs.
    """

    matrix: RatingMatrix
    copies: DuplicateGroups
    prefixes: PrefixIndex
    hub_size: int | None

    @classmethod
    def of(
        cls, matrix: RatingMatrix, threshold: float, crowd: int, least_hub: int
    ) -> _Layer:
        duplicates = DuplicateGroups.of(matrix)
        # A row's suffix from a given column depends only on columns of about that size or larger.
        prefixes = PrefixIndex.of(
            duplicates.leaders.with_columns_from(crowd // 2), threshold
        )
        hubs = prefixes.crowded(crowd).filter(F.col("col_size") >= least_hub)
        return cls(matrix, duplicates, prefixes, hubs.agg(F.min("col_size")).first()[0])

    def pairs(self, query_rows: DataFrame | None) -> DataFrame:
        """Return the links between node leaders as ``row_1, row_2, similarity, replaced``."""
        members = self.copies.members
        leaders = self.copies.leaders
        threshold = self.threshold
        if query_rows is not None:
            query_rows = lookup(query_rows, members, "row").select(
                F.col("leader").alias("row")
            )
        multi_row_nodes = members.filter(
            (F.col("row") == F.col("leader")) & (F.col("copies") > 1)
        )
        if not self.hub_size:
            return self._last_pairs(multi_row_nodes, query_rows)
        prefixes = leaders.while_paging(lambda: PrefixIndex.of(leaders, threshold))
        candidates = prefixes.below(self.hub_size).candidates(query_rows)
        self_pairs = multi_row_nodes.select("row", "row_size", "row", "row_size")
        similar_pairs = verify_jaccard(leaders, candidates.union(self_pairs), threshold)
        similar_pairs = materialize(similar_pairs)
        hub_matrix = leaders.with_columns_from(self.hub_size)
        hub_pairs = verify_jaccard(
            hub_matrix, similar_pairs.select(*SIZED_PAIR_COLUMNS), threshold
        )
        hub_similarities = hub_pairs.select(
            "row_1", "row_2", F.col("similarity").alias("replaced")
        )
        return (
            similar_pairs.select("row_1", "row_2", "similarity")
            .join(hub_similarities, ["row_1", "row_2"], "left")
            .fillna({"replaced": 0.0})
            .filter(similarity_delta() > 0)
        )

    def _last_pairs(
        self, multi_row_nodes: DataFrame, query_rows: DataFrame | None
    ) -> DataFrame:
        """Return the last layer's links: similar leaders and self-loops of ``multi_row_nodes``."""
        leaders = self.copies.leaders
        threshold = self.threshold
        if query_rows is None:
            inter_node_pairs = jaccard_pairs(leaders, threshold)
        else:
            inter_node_pairs = jaccard_pairs_for_rows(leaders, query_rows, threshold)
        cell_counts = (
            self.matrix.cells.groupBy("row").count().join(multi_row_nodes, "row")
        )
        self_pairs = (
            cell_counts.select("row", "row_size", "row", "row_size", "count")
            .toDF(*SIZED_PAIR_COLUMNS, "shared")
            .withColumn("similarity", jaccard())
            .filter(F.col("similarity") >= threshold)
        )
        similar_pairs = inter_node_pairs.unionByName(self_pairs)
        return similar_pairs.select(
            "row_1", "row_2", "similarity", F.lit(0.0).alias("replaced")
        )

    def next(self, crowd: int) -> _Layer | None:
        """Build the next layer from the hub columns, or return None if there are no hubs.

        Only rows with a hub in their prefix are kept, as no others can be linked by hubs alone.
        """
        if not self.hub_size:
            return None
        hub_prefix_cells = self.prefixes.cells.filter(
            F.col("col_size") >= self.hub_size
        )
        leaders = hub_prefix_cells.select(F.col("row").alias("leader")).distinct()
        rows = lookup(self.copies.members, leaders, "leader", "left_semi")
        matrix = (
            self.matrix.with_columns_from(self.hub_size).restricted_to(rows).stored()
        )
        return _Layer.of(
            matrix, self.threshold, crowd, self.hub_size * _HUB_GROWTH_FACTOR
        )

    @property
    def threshold(self) -> float:
        return self.prefixes.threshold
