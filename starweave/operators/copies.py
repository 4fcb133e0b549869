"""Deduplication of matrix rows that have identical column sets.

A group of n duplicates has n * (n - 1) / 2 equally similar pairs. Operators whose output is
smaller than that compare only one representative (``leader``) per group and propagate its result
to the other members.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.operators.matrix import RatingMatrix
from starweave.plans.scratch import materialize
from starweave.plans.skew import lookup


@dataclass(frozen=True)
class DuplicateGroups:
    """The rows of a matrix, grouped by column set.

    ``members`` holds ``row, row_size, leader, copies`` for every row. The leader is the group's
    lowest row, and ``leaders`` is the matrix restricted to those rows.
    """

    members: DataFrame
    leaders: RatingMatrix

    @classmethod
    def of(cls, matrix: RatingMatrix) -> DuplicateGroups:
        """Group the rows that have the same size and the same set of columns."""
        fingerprints = matrix.cells.groupBy("row", "row_size").agg(
            column_set_fingerprint(F.lit(True)).alias("print")
        )
        groups = fingerprints.groupBy("row_size", "print").agg(
            F.min("row").alias("leader"), F.count("*").alias("copies")
        )
        members = materialize(
            lookup(fingerprints, groups, ["row_size", "print"]).drop("print")
        )
        # Most rows are unique, so the anti join can often remove duplicates without a shuffle.
        duplicates = materialize(
            members.filter(F.col("row") != F.col("leader")).select("row")
        )
        return cls(
            members,
            replace(matrix, cells=lookup(matrix.cells, duplicates, "row", "anti")),
        )


def column_set_fingerprint(condition: Column) -> Column:
    """Aggregate cells into a 128-bit hash of the set of columns where ``condition`` holds."""
    hashes = (F.when(condition, F.xxhash64(F.lit(seed), "col")) for seed in (1, 2))
    return F.struct(*map(F.bit_xor, hashes))
