"""Exact similarity joins between the rows of a rating matrix.

The joins use prefix filtering (Bayardo, Ma and Srikant 2007; Xiao, Wang, Lin and Yu 2008). Columns
are binned by frequency, rarest first. All columns that two rows share fall in or after the bin of
their rarest shared column, so the rows only need to be joined on columns where both have enough
remaining weight to reach the threshold. A hot column sorts last and yields almost no candidates.

Prefix filtering pays off for hot columns. Verifying its candidates takes several shuffles of whole
rows, so pairs with a row that is in no hot column are aggregated directly by ``overlaps``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.functions.pairs import first_sorts_before, swap_sides_unless
from starweave.functions.scores import settle
from starweave.operators.bitmaps import count_shared_columns
from starweave.operators.matrix import SIZED_PAIR_COLUMNS, RatingMatrix, jaccard
from starweave.operators.overlaps import Overlaps
from starweave.plans.scratch import materialize
from starweave.plans.skew import salted_join, lookup

# Minimum Jaccard similarity for two businesses to count as similar, or as prediction neighbours.
SIMILARITY_THRESHOLD = 0.5
NEIGHBOR_THRESHOLD = 0.3

_BINS_PER_DOUBLING = 8
_SIZE_BITS = 64
# Filters use a slightly lower threshold than the final check, so rounding never drops a pair.
_TOLERANCE_FACTOR = 1 - 1e-7


def validate_threshold(threshold: float) -> None:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )


def jaccard_pairs(
    matrix: RatingMatrix, threshold: float, min_shared: int = 1
) -> DataFrame:
    """Return all row pairs with Jaccard >= ``threshold`` and at least ``min_shared`` shared columns.

    The output has ``row_1 < row_2`` and ``size_1, size_2, shared, similarity``.
    """
    return _jaccard_join(matrix, threshold, min_shared).filter(
        F.col("shared") >= min_shared
    )


def jaccard_pairs_for_rows(
    matrix: RatingMatrix, rows: DataFrame, threshold: float
) -> DataFrame:
    """Return the similar pairs that include at least one of ``rows``."""
    return _jaccard_join(matrix, threshold, around=rows)


def jaccard_pairs_without_skew(overlaps: Overlaps, threshold: float) -> DataFrame:
    """Return the similar pairs in which at most one row is skewed, as defined by ``Overlaps``."""
    relaxed = threshold * _TOLERANCE_FACTOR
    overlap_ratio = relaxed / (1 + relaxed)
    sizes = {f"size_{side}": F.col(f"extent_{side}").cast("long") for side in (1, 2)}
    return (
        overlaps.sums(
            "row_size", lambda a, b: overlap_ratio * (a + b), least_ratio=relaxed
        )
        .withColumns(sizes)
        .select(
            *swap_sides_unless(F.col("row_1") < F.col("row_2"), SIZED_PAIR_COLUMNS),
            "shared",
        )
        .withColumn("similarity", jaccard())
        .filter(F.col("similarity") >= threshold)
    )


def _jaccard_join(
    matrix: RatingMatrix,
    threshold: float,
    min_shared: int = 1,
    around: DataFrame | None = None,
) -> DataFrame:
    def join_with_prefix_filter(submatrix: RatingMatrix) -> DataFrame:
        find_candidates = partial(
            jaccard_candidates, submatrix, threshold, min_shared, around
        )
        return verify_jaccard(
            submatrix, submatrix.while_paging(find_candidates), threshold
        )

    validate_threshold(threshold)
    overlaps = Overlaps.of(matrix)
    if not overlaps.serves_most_rows():
        return join_with_prefix_filter(matrix)
    pairs = jaccard_pairs_without_skew(overlaps, threshold)
    if around is not None:
        flags = around.select("row", F.lit(True)).distinct()
        for side in (1, 2):
            pairs = lookup(
                pairs, flags.toDF(f"row_{side}", f"asks_{side}"), f"row_{side}", "left"
            )
        pairs = pairs.filter("asks_1 OR asks_2").drop("asks_1", "asks_2")
    skewed = overlaps.left_over()
    return (
        pairs.unionByName(join_with_prefix_filter(skewed.stored())) if skewed else pairs
    )


def filter_relevant_raters(
    raters: DataFrame, businesses: DataFrame, threshold: float
) -> DataFrame:
    """Filter ``raters`` (distinct pairs) to the rows needed to find matches for ``businesses``.

    Keeps the full rater set of every business that shares a rater with a requested business and is
    close enough in size. A business far larger than all others adds no rows when requested.
    The search shuffles hashes instead of ids; a hash collision can only add rows to the result.
    """
    validate_threshold(threshold)
    # The scale is the bit length of a set's size; similar sets differ by at most max_diff.
    scale = F.col("scale")
    max_diff = math.ceil(-math.log2(threshold))
    bit_length = F.length(F.bin(F.count("*"))).alias("scale")
    scales = materialize(raters.groupBy("business_id").agg(bit_length))
    histogram = scales.groupBy("scale").count().take(_SIZE_BITS)
    outliers = [
        a
        for a, _ in histogram
        if sum(n for b, n in histogram if abs(b - a) <= max_diff) == 1
    ]
    queries = materialize(
        scales.filter(~scale.isin(outliers)).join(businesses, "business_id", "semi")
    )
    bounds = {"lowest": scale - max_diff, "highest": scale + max_diff}
    bound_aggs = F.min("lowest").alias("lowest"), F.max("highest").alias("highest")
    business_hash = F.xxhash64("business_id").alias("business")
    hashed = raters.select(F.xxhash64("user_id").alias("user"), business_hash)
    query_bounds = queries.withColumns(bounds).select(business_hash, *bounds)
    by_user = lookup(hashed, query_bounds, "business").groupBy("user")
    candidates = (
        lookup(hashed, materialize(by_user.agg(*bound_aggs)), "user")
        .groupBy("business")
        .agg(*bound_aggs)
    )
    in_range = scale.between(F.col("lowest"), F.col("highest"))
    relevant_ids = (
        candidates.join(scales.select("*", business_hash), "business")
        .filter(in_range)
        .select("business_id")
    )
    return lookup(raters, materialize(relevant_ids), "business_id", "left_semi")


@dataclass(frozen=True)
class PrefixIndex:
    """The prefix ``cells`` to join rows on, each with its row's remaining cell count in ``left``."""

    cells: DataFrame
    threshold: float

    @classmethod
    def of(
        cls, matrix: RatingMatrix, threshold: float, min_shared: int = 1
    ) -> PrefixIndex:
        validate_threshold(threshold)
        min_overlap = F.greatest(
            F.col("row_size") * (threshold * _TOLERANCE_FACTOR), F.lit(min_shared)
        )
        cells = _with_remaining_weight(matrix, F.lit(1)).filter(
            F.col("left") >= min_overlap
        )
        prefixes = materialize(
            cells.select("col", "col_size", "row", "row_size", "left")
        )
        return cls(prefixes, threshold)

    def below(self, col_size: int) -> PrefixIndex:
        """Restrict the index to find similar pairs sharing a column of under ``col_size`` rows."""
        return replace(self, cells=self.cells.filter(F.col("col_size") < col_size))

    def crowded(self, crowd: int) -> DataFrame:
        """Return ``col, col_size`` of hot columns, where each row would join over ``crowd`` rows."""
        counts = (
            self.cells.filter(self._as_shorter()).groupBy("col", "col_size").count()
        )
        return counts.filter(F.col("count") > crowd).drop("count")

    def candidates(self, around: DataFrame | None = None) -> DataFrame:
        """Return unverified candidates: a small superset of the pairs that reach the threshold.

        If ``around``, a DataFrame of rows, is given, only pairs with one of those rows are built.
        """
        cells = self.cells
        in_short_prefix = self._as_shorter()
        attributes = ["row", "size", "left"]
        if around is None:
            joined = _join_prefixes(cells.filter(in_short_prefix), cells, attributes)
        else:
            query_cells = lookup(
                cells, around.select("row").distinct(), "row", "left_semi"
            )
            joined = _join_prefixes(
                query_cells.filter(in_short_prefix), cells, attributes
            ).unionByName(
                _join_prefixes(cells.filter(in_short_prefix), query_cells, attributes)
            )
        min_overlap = self._overlap_needed(F.col("size_1") + F.col("size_2"))
        is_feasible = F.least("left_1", "left_2") >= min_overlap
        return _distinct_pairs(
            joined.filter(first_sorts_before("size", "row") & is_feasible)
        )

    def _overlap_needed(self, size_sum: Column) -> Column:
        relaxed = self.threshold * _TOLERANCE_FACTOR
        return size_sum * (relaxed / (1 + relaxed))

    def _as_shorter(self) -> Column:
        """True for cells that are in the prefix when their row is the shorter of a pair.

        The shorter row must share a larger fraction of its cells, so its prefix is shorter.
        """
        return F.col("left") >= self._overlap_needed(2 * F.col("row_size"))


def jaccard_candidates(
    matrix: RatingMatrix,
    threshold: float,
    min_shared: int = 1,
    around: DataFrame | None = None,
) -> DataFrame:
    return PrefixIndex.of(matrix, threshold, min_shared).candidates(around)


def passes_size_filter(threshold: float) -> Column:
    """True for pairs that would reach the threshold if one row were a subset of the other."""
    return F.least("size_1", "size_2") / F.greatest("size_1", "size_2") >= threshold


def count_shared(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    """Add the ``shared`` column count to distinct row pairs, dropping pairs with no overlap."""
    return count_shared_columns(matrix.bitmaps, pairs)


def verify_jaccard(
    matrix: RatingMatrix, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Keep the candidates whose exact Jaccard similarity reaches the threshold."""
    scored = count_shared(matrix, candidates).withColumn("similarity", jaccard())
    return scored.filter(F.col("similarity") >= threshold)


def cosine_pairs(matrix: RatingMatrix, threshold: float) -> DataFrame:
    """Return all row pairs whose rating vectors have a cosine similarity >= ``threshold``.

    The output has ``row_1 < row_2`` and ``shared, cosine``.
    """
    validate_threshold(threshold)
    relaxed = threshold * _TOLERANCE_FACTOR
    stars_squared = F.col("stars") * F.col("stars")
    totals = (
        matrix.cells.groupBy("row")
        .agg(F.sum(stars_squared).alias("total"))
        .filter("total > 0")
    )
    overlaps = Overlaps.of(matrix)
    with_totals = replace(
        overlaps, matrix=replace(matrix, cells=lookup(matrix.cells, totals, "row"))
    )
    cosine = settle(F.col("product") / (F.sqrt("extent_1") * F.sqrt("extent_2"))).alias(
        "cosine"
    )
    ordered_cols = swap_sides_unless(
        F.col("row_1") < F.col("row_2"), ["row_1", "row_2"]
    )
    pairs = (
        with_totals.sums(
            "total", lambda a, b: relaxed * np.sqrt(a) * np.sqrt(b), "stars"
        )
        .select(*ordered_cols, "shared", cosine)
        .filter(F.col("cosine") >= threshold)
    )
    skewed = overlaps.left_over()
    return (
        pairs.union(_cosine_pairs_by_prefixes(skewed.stored(), threshold))
        if skewed
        else pairs
    )


def _cosine_pairs_by_prefixes(matrix: RatingMatrix, threshold: float) -> DataFrame:
    """Compute ``cosine_pairs`` with prefix filtering, which handles rows and columns of any size.

    By the Cauchy-Schwarz inequality, the squared cosine is at most the product of the two rows'
    remaining fractions of squared norm.
    """
    relaxed = threshold * _TOLERANCE_FACTOR
    prefixes = materialize(
        _with_remaining_weight(matrix, F.col("stars") * F.col("stars"))
        .withColumn("left", F.try_divide("left", "total"))
        .filter(F.col("left") >= relaxed**2)
        .select(
            "col", "col_size", "row", "row_size", "left", F.sqrt("total").alias("norm")
        )
    )
    short_prefixes = prefixes.filter(F.col("left") >= relaxed)
    joined = _join_prefixes(short_prefixes, prefixes, ["row", "size", "left", "norm"])
    feasible = joined.filter(F.col("left_1") * F.col("left_2") >= relaxed**2)
    candidates = _distinct_pairs(feasible, "norm_1", "norm_2")
    product = F.col("stars_1") * F.col("stars_2") / (F.col("norm_1") * F.col("norm_2"))
    return (
        matrix.shared_cells(candidates)
        .groupBy("row_1", "row_2")
        .agg(F.count("*").alias("shared"), settle(F.sum(product)).alias("cosine"))
        .filter(F.col("cosine") >= threshold)
    )


def score_requests(matrix: RatingMatrix, requests: DataFrame) -> DataFrame:
    """Add ``size_1, size_2, shared, similarity`` to requested id pairs, given in either order.

    A null or unknown id is treated as the empty set; the similarity of two empty sets is null.
    """
    with_sizes = requests
    for side in (1, 2):
        key = f"{matrix.row_key}_{side}"
        rows = matrix.rows.select(matrix.row_key, "row", "row_size")
        with_sizes = lookup(
            with_sizes, rows.toDF(key, f"row_{side}", f"size_{side}"), key, "left"
        )
    with_sizes = materialize(with_sizes)
    non_self_pairs = with_sizes.filter(F.col("row_1") != F.col("row_2")).select(
        *SIZED_PAIR_COLUMNS
    )
    overlaps = count_shared(matrix, non_self_pairs.distinct()).drop("size_1", "size_2")
    shared = F.when(F.col("row_1") == F.col("row_2"), F.col("size_1")).otherwise(
        F.col("shared")
    )
    return (
        lookup(with_sizes, overlaps, ["row_1", "row_2"], "left")
        .withColumn("shared", shared)
        .fillna(0, ["size_1", "size_2", "shared"])
        .select(
            *requests.columns,
            "size_1",
            "size_2",
            "shared",
            jaccard().alias("similarity"),
        )
    )


def _distinct_pairs(pairs: DataFrame, *extra_cols: str) -> DataFrame:
    is_sorted = F.col("row_1") < F.col("row_2")
    return pairs.select(
        swap_sides_unless(is_sorted, [*SIZED_PAIR_COLUMNS, *extra_cols])
    ).distinct()


def _with_remaining_weight(matrix: RatingMatrix, weight: Column) -> DataFrame:
    """Add each row's ``total`` weight and the weight ``left`` from the cell's frequency bin onward.

    Each window partition has one record per bin, a few hundred at most, regardless of row size.
    """
    frequency_bin = F.floor(F.log2("col_size") * _BINS_PER_DOUBLING)
    cells = matrix.cells.withColumn("grade", frequency_bin)
    row_window = Window.partitionBy("row")
    bin_weights = (
        cells.groupBy("row", "grade")
        .agg(F.sum(weight).alias("weight"))
        .select(
            "row",
            "grade",
            F.sum("weight").over(row_window.orderBy(F.desc("grade"))).alias("left"),
            F.sum("weight").over(row_window).alias("total"),
        )
    )
    return lookup(cells, bin_weights, ["row", "grade"])


def _join_prefixes(
    first: DataFrame, second: DataFrame, attributes: list[str]
) -> DataFrame:
    """Join two tables of prefix cells on ``col``, suffixing ``attributes`` with their side."""
    first, second = (
        cells.toDF("col", "col_size", *(f"{name}_{side}" for name in attributes))
        for side, cells in ((1, first), (2, second))
    )
    joined = salted_join(first, second, "col", size="col_size", member="row_2")
    return joined.filter(F.col("row_1") != F.col("row_2"))
