"""Similar pairs found by LSH, represented without enumerating the pairs in oversized buckets.

A row's *pattern* is the list of oversized buckets it belongs to. Pairs that share only small
buckets are enumerated and verified individually. All other pairs are the neighbor graph links
whose patterns overlap, so members with the same node and pattern are counted as a group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.pairs import explode_both_directions
from starweave.operators.matrix import SIZED_PAIR_COLUMNS, RatingMatrix
from starweave.operators.minhash import (
    BUCKET_KEYS,
    ROWS_PER_BAND,
    buckets,
    candidate_pairs,
    promising_pairs,
)
from starweave.operators.neighbor_graph import (
    HUB_SIZE_THRESHOLD,
    NeighborGraph,
    is_canonical_link,
    pair_count,
)
from starweave.operators.similarity import (
    validate_threshold,
    passes_size_filter,
    verify_jaccard,
)
from starweave.plans.concurrency import run_together
from starweave.plans.ranking import number_rows
from starweave.plans.scratch import materialize
from starweave.plans.skew import salted_join_by_key, lookup
from starweave.plans.spans import SegmentTree

RUN_LENGTH = 256
# Neighbors more than roughly this many rows from the query row are joined as merged runs.
LEAF_ROWS = 1 << 18

_RUN_COLUMNS = ("first", "length", "total")


@dataclass(frozen=True)
class SharedBuckets:
    """LSH bucket collisions, split by bucket size.

    ``listed`` holds the pairs that share only small buckets, with their row sizes. ``patterns``
    holds ``row, pattern`` for the rows in oversized buckets, or is None if there are none.
    """

    listed: DataFrame
    patterns: DataFrame | None

    @classmethod
    def of(
        cls,
        signatures: DataFrame,
        rows_per_band: int,
        crowd: int,
        generate_pairs: Callable[[DataFrame], DataFrame] | None = None,
    ) -> SharedBuckets:
        """Bucket the signatures, treating buckets with more than ``crowd`` rows as oversized.

        ``generate_pairs`` selects candidate pairs from the small buckets; the default is all pairs.
        """
        with_size = signatures.select(
            "row", F.col("row_size").alias("size"), "signature"
        )
        bucketed = materialize(
            buckets(with_size, rows_per_band).filter(F.col("bucket_size") > 1)
        )
        is_oversized = F.col("bucket_size") > crowd
        small_buckets = bucketed.filter(~is_oversized)
        pairs = (
            generate_pairs(small_buckets)
            if generate_pairs
            else candidate_pairs(small_buckets, "row", "size")
        )
        if bucketed.filter(is_oversized).isEmpty():
            return cls(pairs.select(*SIZED_PAIR_COLUMNS), None)
        pattern = F.sort_array(F.collect_list(F.xxhash64(*BUCKET_KEYS))).alias(
            "pattern"
        )
        patterns = materialize(
            bucketed.filter(is_oversized).groupBy("row").agg(pattern)
        )
        for side in (1, 2):
            side_patterns = patterns.toDF(f"row_{side}", f"pattern_{side}")
            pairs = lookup(pairs, side_patterns, f"row_{side}", "left")
        is_disjoint = ~F.arrays_overlap("pattern_1", "pattern_2").eqNullSafe(True)
        return cls(pairs.filter(is_disjoint).select(*SIZED_PAIR_COLUMNS), patterns)

    def similar(self, matrix: RatingMatrix, threshold: float) -> DataFrame:
        """Return ``row_1, row_2, similarity`` for the ``listed`` pairs that meet the threshold."""
        verified = verify_jaccard(
            matrix, self.listed.filter(passes_size_filter(threshold)), threshold
        )
        return verified.select("row_1", "row_2", "similarity")


def count_overlapping_pairs(links: DataFrame, members: DataFrame) -> DataFrame:
    """Split links by member ``pattern`` and count the ``pairs`` whose patterns overlap.

    Two patterns join once per shared bucket, so only the first is kept to avoid double counting.
    """
    groups = members.groupBy("node", "pattern").agg(
        F.min("row").alias("part"), F.count("*").alias("copies")
    )
    groups = materialize(groups.withColumn("bucket", F.explode("pattern")))
    pairs = links.drop("copies_1", "copies_2")
    for side, extra_keys in ((1, []), (2, ["bucket"])):
        renames = {
            name: f"{name}_{side}" for name in groups.columns if name != "bucket"
        }
        side_groups = groups.withColumnsRenamed(renames)
        join_keys = [renames["node"], *extra_keys]
        pairs = salted_join_by_key(
            pairs, side_groups, join_keys, renames["part"], pinned=side == 2
        )
    is_ordered = (F.col("node_1") != F.col("node_2")) | (
        F.col("part_1") <= F.col("part_2")
    )
    is_first_bucket = F.array_min(F.array_intersect("pattern_1", "pattern_2")) == F.col(
        "bucket"
    )
    return pairs.filter(is_ordered & is_first_bucket).withColumn(
        "pairs", pair_count("part")
    )


@dataclass(frozen=True)
class LshGraph:
    """Graph of the similar pairs found by LSH.

    ``listed`` holds the enumerated pairs as ``row_1, row_2, similarity``, with ``row_1 < row_2``.
    ``crowded`` is the neighbor graph of the rows in oversized buckets, with a ``pattern`` column on
    its members. It is None if those rows have no links.
    """

    matrix: RatingMatrix
    listed: DataFrame
    crowded: NeighborGraph | None

    @classmethod
    def of(
        cls,
        matrix: RatingMatrix,
        signatures: DataFrame,
        threshold: float,
        crowd: int = HUB_SIZE_THRESHOLD,
    ) -> LshGraph:
        """Build the graph from ``signatures``, which has columns ``row, row_size, signature``.

        ``crowd`` affects only the execution plan, not the result.
        """
        validate_threshold(threshold)
        generate_pairs = partial(
            promising_pairs, matrix, signatures, threshold, ROWS_PER_BAND
        )
        shared_buckets = matrix.while_paging(
            lambda: SharedBuckets.of(signatures, ROWS_PER_BAND, crowd, generate_pairs)
        )

        def build_neighbor_graph() -> NeighborGraph | None:
            if shared_buckets.patterns is None:
                return None
            submatrix = matrix.restricted_to(shared_buckets.patterns).stored()
            graph = NeighborGraph.of(submatrix, threshold, crowd=crowd)
            if graph.links.isEmpty():
                return None
            return replace(
                graph,
                members=materialize(graph.members.join(shared_buckets.patterns, "row")),
            )

        def verify_pairs() -> DataFrame:
            return materialize(shared_buckets.similar(matrix, threshold))

        return cls(
            matrix,
            *run_together(signatures.sparkSession, verify_pairs, build_neighbor_graph),
        )

    def pair_count(self) -> int:
        count = self.listed.count()
        if self.crowded:
            pairs = count_overlapping_pairs(
                self.crowded.links.filter(is_canonical_link()), self.crowded.members
            )
            count += pairs.agg(F.sum("pairs")).first()[0] or 0
        return count

    def partners(self, rows: DataFrame) -> DataFrame:
        """Return ``row_1, row_2, similarity`` for each neighbor of the given distinct rows."""
        queries = rows.select(F.col("row").alias("row_1"))
        listed_pairs = lookup(self._directed(), queries, "row_1", "left_semi")
        if not self.crowded:
            return listed_pairs
        candidates = self.crowded.members.select("row", "node", "pattern")
        matches = self._meet(
            queries, candidates.toDF("row_2", "node_2", "pattern_2"), [], "row_2"
        )
        # The first layer that links a pair covers its full intersection, so take the maximum.
        by_pair = matches.filter(F.col("row_1") != F.col("row_2")).groupBy(
            "row_1", "row_2"
        )
        return listed_pairs.union(by_pair.agg(F.max("similarity")))

    def runs(
        self, queries: DataFrame, values: DataFrame, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate the neighbors of each query's ``row_1`` into runs entirely before or after it.

        ``values`` has ``row, value`` and the ``keys`` columns. Only neighbors that appear in it with
        the query's keys are included. Each run has its ``first`` row, the count (``length``) and
        sum (``total``) of its values, and the ``similarity`` and ``replaced`` of its link.

        Near the query row, members with the same node and pattern form runs of ``RUN_LENGTH``, and
        only the run that spans the query row is exploded. Farther away, run width doubles with
        distance, so doubling the number of neighbors adds only one run per query and pattern.
        """
        link_cols = [*queries.columns, "similarity", "replaced"]

        def to_singleton_runs(df: DataFrame) -> DataFrame:
            return df.select(*link_cols, "row", F.lit(1), "value").toDF(
                *link_cols, *_RUN_COLUMNS
            )

        listed = salted_join_by_key(queries, self._directed(), "row_1", "row_2")
        listed = listed.withColumns({"row": F.col("row_2"), "replaced": F.lit(0.0)})
        listed = to_singleton_runs(lookup(listed, values, [*keys, "row"]))
        if not self.crowded:
            return listed
        runs = _merge_runs_by_span(
            lookup(values, self.crowded.members, "row"), keys, self._spans
        )
        query_spans = self._spans.in_covering_spans(
            self._spans.in_leaves(queries, "row_1")
        )
        matches = self._meet(query_spans, runs, [*keys, "span"], "first")
        spans_query = F.col("row_1").between(F.col("first"), F.col("last"))
        exploded = (
            matches.filter(spans_query)
            .select(*link_cols, F.inline("members"))
            .filter("row <> row_1")
        )
        return listed.union(to_singleton_runs(exploded)).union(
            matches.filter(~spans_query).select(*link_cols, *_RUN_COLUMNS)
        )

    @cached_property
    def _spans(self) -> SegmentTree:
        return SegmentTree.over(self.crowded.members, "row", LEAF_ROWS)

    def _directed(self) -> DataFrame:
        return self.listed.select(explode_both_directions(self.listed.columns))

    def _meet(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        keys: Sequence[str],
        member: str,
    ) -> DataFrame:
        """Join each ``row_1`` to the ``candidates`` in linked nodes with an overlapping pattern."""
        members = self.crowded.members.select("row", "node", "pattern")
        query_nodes = lookup(
            queries, members.toDF("row_1", "node_1", "pattern_1"), "row_1"
        )
        linked = self.crowded.follow(query_nodes)
        joined = salted_join_by_key(
            linked, candidates, [*keys, "node_2"], member, pinned=True
        )
        same_first_bucket = F.col("pattern_1")[0] == F.col("pattern_2")[0]
        return joined.filter(
            same_first_bucket | F.arrays_overlap("pattern_1", "pattern_2")
        )


def _merge_runs_by_span(
    values: DataFrame, keys: Sequence[str], tree: SegmentTree
) -> DataFrame:
    """Return each leaf's short runs with their ``members``, plus one merged run per larger span."""
    group_cols = [*keys, "node_2", "pattern_2", "span"]
    renamed = values.withColumnsRenamed({"node": "node_2", "pattern": "pattern_2"})
    members = F.collect_list(F.struct("row", "value"))
    leaf_runs = materialize(
        number_rows(tree.in_leaves(renamed, "row"), ["row"], within=group_cols)
        .groupBy(*group_cols, F.floor(F.col("position") / RUN_LENGTH))
        .agg(F.min("row"), F.count("*"), F.sum("value"), F.max("row"), members)
        .toDF(*group_cols, "run", *_RUN_COLUMNS, "last", "members")
    )
    if tree.height < 2:
        return leaf_runs
    merged_runs = materialize(
        tree.in_larger_spans(leaf_runs)
        .groupBy(*group_cols)
        .agg(F.min("first"), F.sum("length"), F.sum("total"), F.max("last"))
        .toDF(*group_cols, *_RUN_COLUMNS, "last")
    )
    return leaf_runs.unionByName(merged_runs, allowMissingColumns=True)
