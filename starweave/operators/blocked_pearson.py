"""Votes for users with more crowded businesses than anchors can stand for, by matrix products.

Such a user overlaps with most raters of a crowded target, each in a way of their own, so all these
pairs must be weighed. The users and the raters of a target are dealt into blocks, and a task
multiplies the sparse rows of one block of each: columns that many on both sides have as dense
matrices, the others cell by cell. It sends on each user's sums or best few raters, and no row per
pair.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.scores import DECIMALS
from starweave.operators.matrix import (
    MAX_UNPAGED_ROW_SIZE,
    SUMMATION_EPSILON,
    RatingMatrix,
    deviation,
)
from starweave.plans.scratch import materialize
from starweave.plans.skew import explode_salts, lookup, shuffle_partitions, salt_count

ROWS_PER_BLOCK = 1024

# A dense product is the cheaper one for a column that one pair in so many shares.
_DENSE_THRESHOLD = 128
_COLUMN_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 1 << 20
_TILE_KEYS = ("target", "user_block", "rater_block")
_VOTES_SCHEMA = "row_1 BIGINT, target BIGINT, pull DOUBLE, mass DOUBLE"
_NEIGHBORS_SCHEMA = (
    "row_1 BIGINT, target BIGINT, row_2 BIGINT, vote DOUBLE, weight DOUBLE"
)


def sum_votes_by_block(
    matrix: RatingMatrix, targets: DataFrame, least_weight: float
) -> DataFrame:
    """Partial sums of weighted votes (``pull``) and absolute weights (``mass``) for each target.

    ``targets`` has distinct ``row_1, target``. Only rows that fit one page take part.
    """

    def vote(users: pa.Table, raters: pa.Table) -> pa.Table:
        weights = _pearson_matrix(_SparseBlock.of(users), _SparseBlock.of(raters))
        weights[np.abs(weights) < least_weight] = 0
        mass = np.abs(weights).sum(axis=1)
        columns = [
            users["row"],
            users["target"],
            weights @ raters["vote"].to_numpy(),
            mass,
        ]
        return pa.table(columns, ["row_1", "target", "pull", "mass"]).filter(mass > 0)

    return _apply_per_tile(matrix, targets, vote, _VOTES_SCHEMA)


def top_neighbors_by_block(
    matrix: RatingMatrix, targets: DataFrame, k: int
) -> DataFrame:
    """Of each block, the ``k`` raters (``row_2``) with the highest positive settled ``weight``.

    Ties go to the lower row, so a target's best ``k`` of all blocks are among these.
    """

    def choose(users: pa.Table, raters: pa.Table) -> pa.Table:
        raters = raters.sort_by("row")
        weights = _pearson_matrix(
            _SparseBlock.of(users), _SparseBlock.of(raters)
        ).round(DECIMALS)
        best = np.argsort(-weights, axis=1, kind="stable")[:, :k]
        user, place = np.nonzero(np.take_along_axis(weights, best, axis=1) > 0)
        rater = best[user, place]
        asking = users.select(["row", "target"]).take(user)
        chosen = raters.select(["row", "vote"]).take(rater)
        columns = [*asking.columns, *chosen.columns, weights[user, rater]]
        return pa.table(columns, ["row_1", "target", "row_2", "vote", "weight"])

    return _apply_per_tile(matrix, targets, choose, _NEIGHBORS_SCHEMA)


def _apply_per_tile(
    matrix: RatingMatrix,
    targets: DataFrame,
    summarize: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``summarize`` to each block of a target's users with each block of its raters."""
    grid = materialize(
        targets.groupBy("target").agg(
            salt_count(F.count("*"), ROWS_PER_BLOCK).alias("user_blocks"),
            salt_count(F.max("target_size"), ROWS_PER_BLOCK).alias("rater_blocks"),
        )
    )
    whole_rows = matrix.pages.filter(F.col("pages") == 1).select(
        "row", "mean", "cols", "stars"
    )
    tasks = shuffle_partitions(targets.sparkSession)

    def tiles(rows: DataFrame, own: str, other: str) -> DataFrame:
        blocks = {
            own: F.pmod(F.xxhash64("row"), f"{own}s"),
            other: explode_salts(F.col(f"{other}s")),
        }
        dealt = lookup(lookup(rows, grid, "target"), whole_rows, "row").withColumns(
            blocks
        )
        # Fresh names for the same columns, since both sides of the cogroup read one table.
        return dealt.toDF(*dealt.columns).repartition(tasks, *_TILE_KEYS)

    users = targets.select(F.col("row_1").alias("row"), "target")
    raters = matrix.cells.filter(F.col("row_size") <= MAX_UNPAGED_ROW_SIZE).select(
        "row", F.col("col").alias("target"), deviation().alias("vote")
    )
    by_users = tiles(users, "user_block", "rater_block").groupBy(*_TILE_KEYS)
    by_raters = tiles(raters, "rater_block", "user_block").groupBy(*_TILE_KEYS)
    return by_users.cogroup(by_raters).applyInArrow(summarize, schema)


@dataclass(frozen=True)
class _SparseBlock:
    """The deviations of a block of ``height`` rows, by ascending column."""

    height: int
    rows: np.ndarray
    cols: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, pages: pa.Table) -> _SparseBlock:
        rows = np.arange(pages.num_rows).repeat(
            pc.list_value_length(pages["cols"]).to_numpy()
        )
        cols, stars = (
            pc.list_flatten(pages[name]).to_numpy() for name in ("cols", "stars")
        )
        values = stars - pages["mean"].to_numpy()[rows]
        values[np.abs(values) < SUMMATION_EPSILON] = 0
        order = np.argsort(cols)
        return cls(pages.num_rows, rows[order], cols[order], values[order])

    def counts(self, cols: np.ndarray) -> np.ndarray:
        return self.cols.searchsorted(cols, "right") - self.cols.searchsorted(cols)

    def find(self, cols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cells in the given columns, and for each the place of its column among those."""
        counts = self.counts(cols)
        places = np.arange(len(cols)).repeat(counts)
        shifts = self.cols.searchsorted(cols) - (counts.cumsum() - counts)
        return np.arange(len(places)) + shifts[places], places

    def dense(self, cols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values in the given columns, and a 1 wherever there is one."""
        (cells, places), both = self.find(cols), np.zeros((2, self.height, len(cols)))
        both[:, self.rows[cells], places] = self.values[cells], np.ones(len(cells))
        return both[0], both[1]


def _pearson_matrix(first: _SparseBlock, second: _SparseBlock) -> np.ndarray:
    """The Pearson weight of every row of one block with every row of another."""
    products, squares_1, squares_2 = np.zeros((3, first.height, second.height))
    shared = np.intersect1d(first.cols, second.cols)
    pairs = first.counts(shared) * second.counts(shared)
    is_dense = pairs * _DENSE_THRESHOLD >= products.size
    dense = shared[is_dense]
    for start in range(0, len(dense), _COLUMN_BATCH_SIZE):
        cols = dense[start : start + _COLUMN_BATCH_SIZE]
        (x, has_x), (y, has_y) = first.dense(cols), second.dense(cols)
        products += x @ y.T
        squares_1 += (x * x) @ has_y.T
        squares_2 += has_x @ (y * y).T
    cuts = np.flatnonzero(np.diff(pairs[~is_dense].cumsum() // _PAIR_BATCH_SIZE)) + 1
    for cols in np.split(shared[~is_dense], cuts):
        ones, _ = first.find(cols)
        others, places = second.find(first.cols[ones])
        x = first.values[ones[places]]
        y = second.values[others]
        at = first.rows[ones[places]] * second.height + second.rows[others]
        for sums, terms in ((products, x * y), (squares_1, x * x), (squares_2, y * y)):
            np.add.at(sums.reshape(-1), at, terms)
    norms = np.sqrt(squares_1) * np.sqrt(squares_2)
    return np.divide(products, norms, out=np.zeros_like(norms), where=norms > 0)
