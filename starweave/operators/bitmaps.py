"""Set encodings of matrix rows, for counting overlaps without emitting a row per shared column.

As in Roaring bitmaps (Chambi, Lemire, Kaser and Godin 2016), a set has one of two encodings. A
short row is a single page holding an array of its columns. A long row has one page per non-empty
word of 64 consecutive column codes, with one bit per column, so two very long rows are compared 64
columns at a time across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.pairs import make_column_selector
from starweave.plans.skew import salted_join, lookup

MAX_ARRAY_SIZE = 2048

_WORD_BITS = 6


def build_bitmap_pages(cells: DataFrame) -> DataFrame:
    """Return ``row, pages, page, cols, bits``; ``pages`` is an upper bound on a row's page count."""
    size = F.col("row_size")
    is_short = size <= MAX_ARRAY_SIZE
    page = F.when(is_short, 0).otherwise(_word_index("col")).alias("page")
    return cells.groupBy("row", _max_page_count(size).alias("pages"), page).agg(
        F.collect_list(F.when(is_short, F.col("col"))).alias("cols"),
        F.bit_or(F.when(~is_short, _bit_mask("col"))).alias("bits"),
    )


def count_shared_columns(pages: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``shared`` to distinct ``row_1, size_1, row_2, size_2`` pairs, dropping disjoint ones.

    The shorter row is joined to the longer one. Two arrays are intersected whole; otherwise each
    column or word is joined to the page that could contain it. The cost of a pair therefore does
    not grow with a very long row.
    """
    pick = make_column_selector(F.col("size_1") <= F.col("size_2"))
    are_arrays = F.greatest("size_1", "size_2") <= MAX_ARRAY_SIZE
    keyed_pairs = pairs.withColumns(
        {
            "row": pick("row_1", "row_2"),
            "pages": _max_page_count(F.least("size_1", "size_2")),
        }
    )
    short_side = (
        salted_join(keyed_pairs, pages, "row", size="pages", member="page")
        .withColumn("col", F.explode_outer(F.when(~are_arrays, F.col("cols"))))
        .select(
            *pairs.columns,
            pick("row_2", "row_1").alias("long"),
            F.coalesce(_word_index("col"), "page").alias("long_page"),
            F.when(are_arrays, F.col("cols")).alias("short_cols"),
            F.coalesce(_bit_mask("col"), "bits").alias("short_bits"),
        )
    )
    long_side = pages.drop("pages").toDF("long", "long_page", "long_cols", "long_bits")
    array_overlap = F.size(F.array_intersect("long_cols", "short_cols"))
    bitmap_overlap = F.bit_count(F.col("long_bits").bitwiseAND(F.col("short_bits")))
    return (
        lookup(short_side, long_side, ["long", "long_page"])
        .groupBy(*pairs.columns)
        .agg(
            F.sum(F.when(are_arrays, array_overlap).otherwise(bitmap_overlap)).alias(
                "shared"
            )
        )
        .filter(F.col("shared") > 0)
    )


def _max_page_count(size: Column) -> Column:
    return F.when(size <= MAX_ARRAY_SIZE, 1).otherwise(size)


def _word_index(col: str) -> Column:
    return F.shiftright(col, _WORD_BITS)


def _bit_mask(col: str) -> Column:
    return F.expr(f"shiftleft(1L, CAST({col} & {2**_WORD_BITS - 1} AS INT))")
