"""A segment tree that turns range joins over all preceding or following rows into equi-joins.

Values are bucketed into *leaves* of equal width, and two adjacent spans form their parent span.
Every value outside a leaf lies in exactly one sibling on the path from that leaf to the root.
Joining a row to the aggregates of those spans covers all other rows at logarithmic cost.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.plans.ranking import number_rows
from starweave.plans.scratch import materialize
from starweave.plans.skew import lookup


@dataclass(frozen=True)
class SegmentTree:
    """A tree of spans with heap indexing: the root is 1, and span n has children 2n and 2n + 1."""

    leaves: DataFrame
    width: int
    height: int

    @classmethod
    def over(cls, df: DataFrame, value_col: str, width: int) -> SegmentTree:
        """Build the tree from non-empty leaves only, so gaps in the values add no height."""
        buckets = df.select(_range_bucket(value_col, width)).distinct()
        leaves = materialize(number_rows(buckets, ["_stretch"]))
        height = max(leaves.count() - 1, 0).bit_length()
        span = (F.col("position") + (1 << height)).alias("span")
        return cls(leaves.select("_stretch", span), width, height)

    def in_leaves(self, df: DataFrame, value_col: str) -> DataFrame:
        """Add each row's leaf as ``span``, dropping rows that fall in no leaf."""
        bucketed = df.select("*", _range_bucket(value_col, self.width))
        return lookup(bucketed, self.leaves, "_stretch").drop("_stretch")

    def in_larger_spans(self, leaf_rows: DataFrame) -> DataFrame:
        """Replicate each row for every ancestor of its leaf, excluding the root."""
        ancestors = (F.shiftright("span", level) for level in range(1, self.height))
        return leaf_rows.withColumn(
            "span", F.explode(F.array(*ancestors).cast("array<bigint>"))
        )

    def in_covering_spans(self, leaf_rows: DataFrame) -> DataFrame:
        """Replicate each row for its leaf and for every sibling on the path to the root.

        Each sibling lies entirely before or after the leaf.
        """
        siblings = (
            F.shiftright("span", level).bitwiseXOR(1) for level in range(self.height)
        )
        return leaf_rows.withColumn("span", F.explode(F.array("span", *siblings)))


def _range_bucket(value_col: str, width: int) -> Column:
    return F.expr(f"`{value_col}` DIV {width}").alias("_stretch")
