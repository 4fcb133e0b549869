"""Sparse rating matrix representation used by the similarity and correlation joins."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.pairs import make_column_selector
from starweave.operators.bitmaps import build_bitmap_pages
from starweave.operators.coding import encode_axis
from starweave.operators.ratings import RATING_KEYS, has_both_ids
from starweave.plans.concurrency import run_together
from starweave.plans.scratch import materialize
from starweave.plans.skew import salted_join, lookup, salt_count

SIZED_PAIR_COLUMNS = ("row_1", "size_1", "row_2", "size_2")

# Rows with up to MAX_UNPAGED_ROW_SIZE cells use one page; longer rows are split into small pages.
MAX_UNPAGED_ROW_SIZE = 2048
_PAGE_SIZE = 32

# Deviations from the mean below this tolerance are floating-point error and are treated as zero.
SUMMATION_EPSILON = 1e-12

_Found = TypeVar("_Found")


@dataclass(frozen=True)
class RatingMatrix:
    """A sparse matrix stored as three tables. Rows are the compared entities: users or businesses.

    * ``rows``: the id column, ``row, row_size, row_mean``
    * ``cols``: the id column, ``col, col_size, col_mean``
    * ``cells``: ``row, col, stars`` and the size and mean of both the row and the column

    ``row`` and ``col`` are order-preserving 64-bit encodings of the ids, so large joins avoid
    shuffling strings and still break ties by id. The sizes let a join start from its cheaper
    side and salt only the skewed keys.
    """

    row_key: str
    col_key: str
    rows: DataFrame
    cols: DataFrame
    cells: DataFrame

    @classmethod
    def by_business(cls, ratings: DataFrame) -> RatingMatrix:
        """Build a business-by-user matrix from the ratings that have both ids.

        Without ``stars``, each matrix row is a plain set. Ratings are deduplicated by user and
        business, keeping the one with the highest ``seq``.
        """
        valid_ratings = ratings.filter(has_both_ids())
        if "stars" in ratings.columns:
            stars = F.col("stars").cast("double").alias("stars")
            valid_ratings = valid_ratings.select(
                *RATING_KEYS, stars, *({"seq"} & {*ratings.columns})
            )
        else:
            valid_ratings = valid_ratings.select(
                *RATING_KEYS, F.lit(None).cast("double").alias("stars")
            )
        cols, col_encoded = encode_axis(valid_ratings, "user_id", "business_id", "col")
        rows, cells = encode_axis(col_encoded, "business_id", "col", "row")
        return cls("business_id", "user_id", rows, cols, cells)

    @classmethod
    def by_user(cls, ratings: DataFrame) -> RatingMatrix:
        return cls.by_business(ratings).transposed()

    def transposed(self) -> RatingMatrix:
        renames = {f"row{suffix}": f"col{suffix}" for suffix in ("", "_size", "_mean")}
        renames |= {new: old for old, new in renames.items()}
        rows, cols, cells = (
            df.toDF(*(renames.get(name, name) for name in df.columns))
            for df in (self.cols, self.rows, self.cells)
        )
        return RatingMatrix(self.col_key, self.row_key, rows, cols, cells)

    def restricted_to(self, rows: DataFrame) -> RatingMatrix:
        """Filter the cells to the given rows. Sizes and means still describe the full matrix."""
        return replace(
            self, cells=lookup(self.cells, rows.select("row"), "row", "left_semi")
        )

    def with_columns_from(self, min_col_size: int) -> RatingMatrix:
        """Filter the cells to columns with at least ``min_col_size`` rows.

        Sizes and means still describe the full matrix.
        """
        return replace(self, cells=self.cells.filter(F.col("col_size") >= min_col_size))

    def stored(self) -> RatingMatrix:
        """Materialize the cells, to avoid recomputing a filtered matrix that is read repeatedly."""
        return replace(self, cells=materialize(self.cells))

    def locate(self, probes: DataFrame) -> DataFrame:
        """Add the code, size and mean of each probe's row and column; null for unknown ids."""
        with_rows = lookup(probes, self.rows, self.row_key, "left")
        return lookup(with_rows, self.cols, self.col_key, "left")

    def name_rows(self, df: DataFrame, **id_columns: str) -> DataFrame:
        """Decode row codes to ids: ``name_rows(pairs, row_1="user_id", row_2="neighbor_id")``."""
        for code_column, id_column in id_columns.items():
            ids = self.rows.select("row", self.row_key).toDF(code_column, id_column)
            df = lookup(df, ids, code_column).drop(code_column)
        return df

    def name_pairs(self, pairs: DataFrame) -> DataFrame:
        return self.name_rows(
            pairs, row_1=f"{self.row_key}_1", row_2=f"{self.row_key}_2"
        )

    def name_cols(self, df: DataFrame) -> DataFrame:
        return lookup(df, self.cols.select("col", self.col_key), "col").drop("col")

    def anchors(self) -> DataFrame:
        """Return each row's most popular column as ``row, anchor_size, anchor, anchor_value``.

        ``anchor_value`` is the row's mean-centred rating in that column.
        """
        cell = F.struct(
            F.col("col_size").alias("anchor_size"),
            F.col("col").alias("anchor"),
            deviation().alias("anchor_value"),
        )
        return (
            self.cells.groupBy("row")
            .agg(F.max(cell).alias("top"))
            .select("row", "top.*")
        )

    @cached_property
    def pages(self) -> DataFrame:
        """The rows as arrays of bounded length: ``row, page, pages, mean, cols, stars``."""
        row_size = F.col("row_size")
        grouped = self.cells.groupBy(
            "row",
            _page_index(F.col("col"), row_size).alias("page"),
            _page_count(row_size).alias("pages"),
            F.col("row_mean").alias("mean"),
        )
        packed = grouped.agg(F.collect_list(F.struct("col", "stars")).alias("cells"))
        arrays = {"cols": F.col("cells.col"), "stars": F.col("cells.stars")}
        return materialize(packed.withColumns(arrays).drop("cells"))

    @cached_property
    def bitmaps(self) -> DataFrame:
        """The rows as bitmap pages, for computing intersection sizes (see ``bitmaps``)."""
        return materialize(build_bitmap_pages(self.cells))

    def while_paging(
        self, find_pairs: Callable[[], _Found], with_stars: bool = False
    ) -> _Found:
        """Run ``find_pairs`` while concurrently materializing the data used to compare pairs.

        Materializes ``pages`` if ``with_stars`` is set, and ``bitmaps`` otherwise.
        """

        def materialize_pages() -> DataFrame:
            return self.pages if with_stars else self.bitmaps

        return run_together(self.cells.sparkSession, find_pairs, materialize_pages)[0]

    def shared_cells(self, pairs: DataFrame, longer_than: int = 0) -> DataFrame:
        """Return one row per pair and shared ``col``, with ``stars_1, mean_1, stars_2, mean_2``.

        ``pairs`` has ``row_1, size_1, row_2, size_2``; other columns pass through. The shorter row
        is shuffled to the longer one: whole if the longer row has a single page, otherwise cell by
        cell to the matching page. A very long row therefore does not increase the cost of a pair.
        If every pair is known to have a row with more than ``longer_than`` cells, the long side of
        the join is pruned to those rows.
        """
        select_side = make_column_selector(F.col("size_1") <= F.col("size_2"))
        short_size = F.least("size_1", "size_2")
        long_size = F.greatest("size_1", "size_2")

        def alias_pages(side: str, size_threshold: int = 0) -> DataFrame:
            value_columns = (f"{side}_{name}" for name in ("mean", "cols", "stars"))
            pages = self.pages.filter(
                (F.col("pages") > 1) | (F.size("cols") > size_threshold)
            )
            return pages.toDF(side, "page", "pages", *value_columns)

        def stars_at_col(side: str) -> Column:
            return F.col(f"{side}_stars")[
                F.array_position(f"{side}_cols", F.col("col")) - 1
            ]

        keyed_pairs = pairs.withColumns(
            {"short": select_side("row_1", "row_2"), "pages": _page_count(short_size)}
        )
        chunk_size = F.when(
            long_size <= MAX_UNPAGED_ROW_SIZE, F.size("short_cols")
        ).otherwise(1)
        chunks = (
            salted_join(
                keyed_pairs, alias_pages("short"), "short", size="pages", member="page"
            )
            .withColumn("length", chunk_size)
            .withColumn(
                "start", F.explode(F.sequence(F.lit(1), F.size("short_cols"), "length"))
            )
            .select(
                *pairs.columns,
                select_side("row_2", "row_1").alias("long"),
                _page_index(
                    F.element_at("short_cols", F.col("start")), long_size
                ).alias("page"),
                "short_mean",
                F.slice("short_cols", "start", "length").alias("short_cols"),
                F.slice("short_stars", "start", "length").alias("short_stars"),
            )
        )
        # explode_outer stops Spark from inferring a filter that computes each intersection twice.
        shared_col = F.explode_outer(F.array_intersect("long_cols", "short_cols"))
        return (
            chunks.join(alias_pages("long", longer_than), ["long", "page"])
            .withColumn("col", shared_col)
            .filter(F.col("col").isNotNull())
            .withColumns(
                {f"{side}_stars": stars_at_col(side) for side in ("short", "long")}
            )
            .select(
                *pairs.columns,
                "col",
                select_side("short_stars", "long_stars").alias("stars_1"),
                select_side("short_mean", "long_mean").alias("mean_1"),
                select_side("long_stars", "short_stars").alias("stars_2"),
                select_side("long_mean", "short_mean").alias("mean_2"),
            )
        )


def deviation(stars: str = "stars", mean: str = "row_mean") -> Column:
    """Return a cell's rating minus the mean of its full row."""
    difference = F.col(stars) - F.col(mean)
    return F.when(F.abs(difference) < SUMMATION_EPSILON, 0.0).otherwise(difference)


def pearson_correlation() -> Column:
    """Aggregate shared cells into the cosine of both rows' deviations, or 0 if either norm is 0.

    This Pearson weight is centred on each row's overall mean; ``corr`` would centre on the shared
    cells only.
    """
    dev_1 = deviation("stars_1", "mean_1")
    dev_2 = deviation("stars_2", "mean_2")
    return cosine_from_sums(
        F.sum(dev_1 * dev_2), F.sum(dev_1 * dev_1), F.sum(dev_2 * dev_2)
    )


def cosine_from_sums(
    dot_product: Column, sum_squares_1: Column, sum_squares_2: Column
) -> Column:
    return F.coalesce(
        F.try_divide(dot_product, F.sqrt(sum_squares_1) * F.sqrt(sum_squares_2)),
        F.lit(0.0),
    )


def jaccard() -> Column:
    """Compute intersection over union from ``shared``, ``size_1`` and ``size_2``."""
    return F.try_divide("shared", F.col("size_1") + F.col("size_2") - F.col("shared"))


def _page_count(row_size: Column) -> Column:
    return F.when(row_size <= MAX_UNPAGED_ROW_SIZE, 1).otherwise(
        salt_count(row_size, _PAGE_SIZE)
    )


def _page_index(col: Column, row_size: Column) -> Column:
    return F.pmod(F.xxhash64(col), _page_count(row_size))
