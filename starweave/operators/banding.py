"""Recall and cost of MinHash band widths, computed without enumerating the pairs in hot buckets.

Rows with the same pattern of hot buckets have the same candidates, and rows in the same node of
the neighbour graph have the same similar rows, so those counts are products of group sizes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.hashing import HashFamily
from starweave.operators.lsh_graph import SharedBuckets, count_overlapping_pairs
from starweave.operators.matrix import RatingMatrix
from starweave.operators.minhash import build_matrix_and_signatures
from starweave.operators.neighbor_graph import (
    HUB_SIZE_THRESHOLD,
    NeighborGraph,
    pair_count,
)
from starweave.plans.concurrency import run_together
from starweave.sources.tables import create_small_dataframe

_SWEEP_KEYS = ["rows_per_band", "threshold_pct"]
_COUNT_COLUMNS = ["candidate_pairs", "true_pairs", "found_pairs"]


def banding_sweep(
    ratings: DataFrame,
    family: HashFamily,
    band_widths: Sequence[int],
    percents: Sequence[int],
    crowd: int = HUB_SIZE_THRESHOLD,
) -> DataFrame:
    """For each band width and threshold, count the candidate, true and found pairs."""
    spark = ratings.sparkSession
    min_threshold = min(percents) / 100
    matrix, signatures = build_matrix_and_signatures(ratings, family)
    graph_job = partial(NeighborGraph.of, matrix, min_threshold, crowd=crowd)
    banding_jobs = (
        partial(SharedBuckets.of, signatures, width, crowd) for width in band_widths
    )
    graph, *bandings = matrix.while_paging(
        partial(run_together, spark, graph_job, *banding_jobs)
    )

    def count_by_width(count_fn: Callable[[SharedBuckets], DataFrame]) -> DataFrame:
        frames = run_together(
            spark, *(partial(count_fn, shared) for shared in bandings)
        )
        frames_with_widths = zip(frames, band_widths, strict=True)
        labelled = (
            df.withColumn("rows_per_band", F.lit(width))
            for df, width in frames_with_widths
        )
        return reduce(DataFrame.union, labelled)

    def count_by_threshold(edges: DataFrame, output_col: str, *keys: str) -> DataFrame:
        threshold = F.col("threshold_pct") / 100
        return (
            edges.withColumn("threshold_pct", F.explode(F.lit(list(percents))))
            .filter(
                (F.col("similarity") >= threshold) & (F.col("replaced") < threshold)
            )
            .groupBy(*keys)
            .agg(F.sum("pairs").alias(output_col))
        )

    true_counts = count_by_threshold(
        graph.links.withColumn("pairs", pair_count()), "true_pairs", _SWEEP_KEYS[1]
    )
    found_counts = count_by_threshold(
        count_by_width(partial(_count_found_pairs, matrix, graph, min_threshold)),
        "found_pairs",
        *_SWEEP_KEYS,
    )
    grid = [
        dict(zip(_SWEEP_KEYS, (width, percent)))
        for width in band_widths
        for percent in percents
    ]
    return (
        create_small_dataframe(spark, grid, "rows_per_band INT, threshold_pct INT")
        .join(count_by_width(_count_candidate_pairs), "rows_per_band", "left")
        .join(true_counts, "threshold_pct", "left")
        .join(found_counts, _SWEEP_KEYS, "left")
        .select(*_SWEEP_KEYS, *_COUNT_COLUMNS)
        .fillna(0)
        .withColumn("recall", F.try_divide("found_pairs", "true_pairs"))
        .withColumn("hit_rate", F.try_divide("found_pairs", "candidate_pairs"))
    )


def _count_candidate_pairs(shared: SharedBuckets) -> DataFrame:
    counts = shared.listed.agg(F.count("*").alias("pairs"))
    if shared.patterns is not None:
        # Candidates need not be similar, so treat all rows as a single node with a self-loop.
        self_loop = shared.listed.sparkSession.sql("SELECT 0 AS node_1, 0 AS node_2")
        members = shared.patterns.withColumn("node", F.lit(0))
        counts = counts.union(
            count_overlapping_pairs(self_loop, members).select("pairs")
        )
    return counts.agg(F.sum("pairs").alias("candidate_pairs"))


def _count_found_pairs(
    matrix: RatingMatrix, graph: NeighborGraph, threshold: float, shared: SharedBuckets
) -> DataFrame:
    """Return ``similarity, replaced, pairs`` for the similar pairs that are also LSH candidates."""
    single_pair_cols = {"replaced": F.lit(0.0), "pairs": F.lit(1)}
    found = (
        shared.similar(matrix, threshold)
        .select("similarity")
        .withColumns(single_pair_cols)
    )
    if shared.patterns is None:
        return found
    members = graph.members.join(shared.patterns, "row")
    return found.union(
        count_overlapping_pairs(graph.links, members).select(found.columns)
    )
