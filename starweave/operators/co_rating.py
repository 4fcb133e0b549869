"""Pearson correlation and top-k Jaccard over all overlapping rows, with no similarity threshold."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.pairs import (
    explode_both_directions,
    first_sorts_before,
    swap_sides_unless,
)
from starweave.functions.scores import settle
from starweave.operators.copies import DuplicateGroups, column_set_fingerprint
from starweave.operators.matrix import (
    SIZED_PAIR_COLUMNS,
    SUMMATION_EPSILON,
    RatingMatrix,
    cosine_from_sums,
    deviation,
    jaccard,
)
from starweave.operators.neighborhoods import CROWD
from starweave.operators.overlaps import Overlaps
from starweave.operators.similarity import count_shared
from starweave.plans.ranking import top_k
from starweave.plans.scratch import materialize
from starweave.plans.skew import salted_join, lookup

_OVERLAP_COLUMNS = (*SIZED_PAIR_COLUMNS, "shared")


def correlated_pairs(
    matrix: RatingMatrix, crowd: int = CROWD, named: bool = False
) -> DataFrame:
    """Find pairs of rows with two or more shared columns. ``crowd`` affects only the query plan.

    Returns ``row_1 < row_2`` with ``size_1, size_2, shared`` and the Pearson ``weight``. If
    ``named`` is set, ``id_1 < id_2`` replace the row and size columns, which is cheaper than
    joining the ids to the result.
    """
    overlaps = Overlaps.of(matrix, crowd)
    pairs = overlaps.pairs("stars")
    rows = matrix.rows.select("row", "row_size", "row_mean", matrix.row_key)
    for side in (2, 1):
        names = (f"{name}_{side}" for name in ("row", "size", "mean", "id"))
        pairs = lookup(pairs, rows.toDF(*names), f"row_{side}")
    pair_cols = ("id_1", "id_2") if named else SIZED_PAIR_COLUMNS
    weight = _pearson_from_arrays("values_1", "mean_1", "values_2", "mean_2")
    ordered_cols = swap_sides_unless(F.col("row_1") < F.col("row_2"), pair_cols)
    scored_pairs = pairs.select(*ordered_cols, "shared", settle(weight).alias("weight"))
    if not (skewed_matrix := overlaps.left_over()):
        return scored_pairs
    skewed_pairs = _correlated_pairs_by_anchors(skewed_matrix)
    if named:
        skewed_pairs = matrix.name_rows(skewed_pairs, row_1="id_1", row_2="id_2")
    return scored_pairs.union(skewed_pairs.select(scored_pairs.columns))


def _pearson_from_arrays(*input_cols: str) -> Column:
    """Compute the Pearson weight of two rows from each row's shared stars and overall mean."""

    def mean_center(
        stars: pa.Array, means: pa.Array, pair_idx: np.ndarray
    ) -> np.ndarray:
        values = (
            stars.flatten().to_numpy() - means.to_numpy(zero_copy_only=False)[pair_idx]
        )
        return np.where(np.abs(values) < SUMMATION_EPSILON, 0.0, values)

    @F.arrow_udf("double")
    def pearson_udf(
        stars_1: pa.Array, mean_1: pa.Array, stars_2: pa.Array, mean_2: pa.Array
    ) -> pa.Array:
        pair_idx = np.arange(len(stars_1)).repeat(stars_1.value_lengths().to_numpy())
        x = mean_center(stars_1, mean_1, pair_idx)
        y = mean_center(stars_2, mean_2, pair_idx)
        products, squares_1, squares_2 = (
            np.bincount(pair_idx, terms) for terms in (x * y, x * x, y * y)
        )
        norms = np.sqrt(squares_1) * np.sqrt(squares_2)
        return pa.array(
            np.divide(products, norms, out=np.zeros_like(norms), where=norms > 0)
        )

    return pearson_udf(*input_cols)


def _correlated_pairs_by_anchors(
    matrix: RatingMatrix, apart: DataFrame | None = None
) -> DataFrame:
    """Find correlated pairs for rows and columns of any size, skipping pairs within ``apart``.

    A row's *anchor* is its most popular column. Every correlated pair shares a column that is not
    the anchor of either row, so anchors are excluded from the self-join and a dominant column
    generates no pairs. Only the less popular of a pair's two anchors can be shared, and it is
    looked up afterwards.
    """
    cells = matrix.cells.withColumn("value", deviation())
    anchor_lookup = cells.select("row", "col", "value", F.lit(True)).toDF(
        "row_2", "anchor_1", "value_2", "has_anchor"
    )
    x, y = F.col("anchor_value_1"), F.col("value_2")

    def add_anchor_term(partial_sum: str, term: Column) -> Column:
        return F.col(partial_sum) + F.when(F.col("has_anchor"), term).otherwise(0)

    weight = cosine_from_sums(
        add_anchor_term("products", x * y),
        add_anchor_term("squares_1", x * x),
        add_anchor_term("squares_2", y * y),
    )
    return (
        _sums_without_anchors(cells, matrix.anchors(), apart)
        .join(anchor_lookup, ["row_2", "anchor_1"], "left")
        .withColumn("shared", add_anchor_term("shared", F.lit(1)))
        .filter(F.col("shared") >= 2)
        .select(
            *swap_sides_unless(F.col("row_1") < F.col("row_2"), SIZED_PAIR_COLUMNS),
            "shared",
            settle(weight).alias("weight"),
        )
    )


def _sums_without_anchors(
    cells: DataFrame, anchors: DataFrame, apart: DataFrame | None
) -> DataFrame:
    """Sum over each pair's shared non-anchor columns; side 1 has the less popular anchor."""
    attributes = ("value", "row", "size", "anchor", "anchor_size", "anchor_value")
    non_anchor_cells = materialize(
        lookup(cells.withColumnRenamed("row_size", "size"), anchors, "row")
        .filter(F.col("col") != F.col("anchor"))
        .select("col", "col_size", *attributes)
    )

    def join_on_col(left: DataFrame, right: DataFrame) -> DataFrame:
        side_1, side_2 = (
            df.select(non_anchor_cells.columns).withColumnsRenamed(
                {a: f"{a}_{side}" for a in attributes}
            )
            for side, df in ((1, left), (2, right))
        )
        return salted_join(side_1, side_2, "col", size="col_size", member="row_2")

    if apart is None:
        cell_pairs = join_on_col(non_anchor_cells, non_anchor_cells)
    else:
        restricted, unrestricted = (
            lookup(non_anchor_cells, apart, "row", how)
            for how in ("left_semi", "left_anti")
        )
        cell_pairs = join_on_col(non_anchor_cells, unrestricted).union(
            join_on_col(unrestricted, restricted)
        )
    x, y = F.col("value_1"), F.col("value_2")
    return (
        cell_pairs.filter(first_sorts_before("anchor_size", "anchor", "row"))
        .groupBy(*SIZED_PAIR_COLUMNS, "anchor_1", "anchor_value_1")
        .agg(
            F.count("*").alias("shared"),
            F.sum(x * y).alias("products"),
            F.sum(x * x).alias("squares_1"),
            F.sum(y * y).alias("squares_2"),
        )
    )


def top_k_similar(matrix: RatingMatrix, k: int, crowd: int = CROWD) -> DataFrame:
    """Find each row's exact top ``k`` overlapping rows by Jaccard, breaking ties by lower id.

    Returns ``row_1, place, row_2, shared, similarity``. Only the first ``k + 1`` rows of a
    duplicate group can appear in any top ``k``, so the rest are excluded from the search and get
    the first ``k`` rows of their group as neighbours.
    """
    members = DuplicateGroups.of(matrix).members
    large_group_members = members.filter(F.col("copies") > k + 1)
    retained = materialize(top_k(large_group_members, ["leader"], ["row"], k + 1))
    pruned = materialize(large_group_members.join(retained, "row", "left_anti"))
    first_k = retained.filter(F.col("place") <= k)
    group_neighbors = first_k.select("leader", "place", F.col("row").alias("row_2"))
    duplicate_pairs = lookup(pruned, group_neighbors, "leader").select(
        F.col("row").alias("row_1"),
        "place",
        "row_2",
        F.col("row_size").alias("shared"),
        F.lit(1.0).alias("similarity"),
    )
    search_matrix = replace(
        matrix, cells=lookup(matrix.cells, pruned.select("row"), "row", "left_anti")
    )
    return duplicate_pairs.unionByName(_search_top_k(search_matrix, k, crowd))


def _multi_overlap_pairs(matrix: RatingMatrix, k: int, crowd: int) -> DataFrame:
    """Return the top-``k`` candidate pairs that share two or more columns."""
    overlaps = Overlaps.of(matrix, crowd)
    sizes = {f"size_{side}": F.col(f"values_{side}")[0].cast("long") for side in (1, 2)}
    pairs = overlaps.pairs("row_size").withColumns(sizes).select(*_OVERLAP_COLUMNS)
    skewed_matrix = overlaps.left_over()
    return (
        pairs.union(_multi_overlap_pairs_skewed(skewed_matrix, k, crowd))
        if skewed_matrix
        else pairs
    )


def _multi_overlap_pairs_skewed(matrix: RatingMatrix, k: int, crowd: int) -> DataFrame:
    """Like ``_multi_overlap_pairs``, but for rows and columns of any size.

    Among rows with the same high-degree columns, the ``k + 1`` shortest outrank the rest whenever
    no other column is shared. Two such *dominated* rows therefore only need to be joined on
    low-degree columns.
    """
    is_high_degree = F.col("col_size") > crowd
    profiles = (
        matrix.cells.filter(is_high_degree)
        .groupBy("row", "row_size")
        .agg(
            column_set_fingerprint(is_high_degree).alias("profile"),
            F.count("*").alias("crowded"),
        )
        .filter(F.col("crowded") > 1)
    )
    shortest = top_k(profiles, ["profile"], ["row_size", "row"], k + 1)
    dominated = materialize(profiles.join(shortest, "row", "left_anti").select("row"))
    if dominated.isEmpty():
        return _correlated_pairs_by_anchors(matrix).select(*_OVERLAP_COLUMNS)
    low_degree_cells = matrix.restricted_to(dominated).cells.filter(~is_high_degree)
    side_1, side_2 = (
        low_degree_cells.select("col", "col_size", "row", "row_size").toDF(
            "col", "col_size", *names
        )
        for names in (SIZED_PAIR_COLUMNS[:2], SIZED_PAIR_COLUMNS[2:])
    )
    candidates = salted_join(
        side_1, side_2, "col", size="col_size", member="row_2"
    ).filter("row_1 < row_2")
    dominated_pairs = count_shared(
        matrix, candidates.select(*SIZED_PAIR_COLUMNS).distinct()
    )
    return (
        _correlated_pairs_by_anchors(matrix, apart=dominated)
        .select(*_OVERLAP_COLUMNS)
        .union(dominated_pairs)
    )


def _search_top_k(matrix: RatingMatrix, k: int, crowd: int) -> DataFrame:
    """Rank pairs sharing several columns, then merge in single-column pairs that can outrank them.

    Among rows sharing one column the shortest have the highest Jaccard, so each column only needs
    to contribute its ``k + 1`` shortest rows as candidates.
    """

    def top_k_by_jaccard(pairs: DataFrame) -> DataFrame:
        scored = pairs.withColumn("similarity", jaccard())
        return top_k(scored, ["row_1"], [F.desc("similarity"), "row_2"], k)

    overlaps = _multi_overlap_pairs(matrix, k, crowd)
    multi_overlap = materialize(
        top_k_by_jaccard(overlaps.select(explode_both_directions(_OVERLAP_COLUMNS)))
    )
    kth_neighbors = multi_overlap.filter(F.col("place") == k)
    cutoffs = kth_neighbors.select("row_1", F.col("similarity").alias("bar"))
    cells = matrix.cells.select("col", "row", "row_size")
    query_cells = lookup(
        cells.toDF("col", "row_1", "size_1"), cutoffs, "row_1", "left"
    ).fillna({"bar": 0})
    eligible_cells = query_cells.filter(1 / F.col("size_1") >= F.col("bar"))
    shortest = top_k(cells, ["col"], ["row_size", "row"], k + 1).drop("place")
    single_overlap = (
        lookup(eligible_cells, shortest.toDF("col", "row_2", "size_2"), "col")
        .withColumn("shared", F.lit(1))
        .filter((F.col("row_1") != F.col("row_2")) & (jaccard() >= F.col("bar")))
    )
    candidates = multi_overlap.select(*_OVERLAP_COLUMNS).union(
        single_overlap.select(*_OVERLAP_COLUMNS)
    )
    deduplicated = candidates.groupBy(*SIZED_PAIR_COLUMNS).agg(
        F.max("shared").alias("shared")
    )
    return top_k_by_jaccard(deduplicated).drop("size_1", "size_2")
