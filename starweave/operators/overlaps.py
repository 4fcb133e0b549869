"""What pairs of rows share, found without shuffling a row for each column in which they meet.

This is the row-wise sparse product of Gustavson (1978). A column sends each of its rows the list of
those that follow it, packed as bytes. A row thereby learns all that it shares with any later one,
and the many pairs that share too little never leave its task.

A row is *busy* if it is crowded or has a crowded column. Busy rows come last and are sent nothing,
which bounds both a list and what one row receives. Pairs of two of them are left to the caller.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.packing import pack_cells, unpack_cells
from starweave.operators.matrix import RatingMatrix
from starweave.plans.batches import expand_ranges, map_groups
from starweave.plans.scratch import materialize
from starweave.plans.skew import lookup, shuffle_partitions

MAX_LIST_LENGTH = 1000

_COOCCURRENCES_PER_TASK = 4_000_000
_COOCCURRENCE_BATCH_SIZE = 1 << 18
_PAIR_SCHEMA = (
    "row_1 BIGINT, row_2 BIGINT, values_1 ARRAY<DOUBLE>, values_2 ARRAY<DOUBLE>"
)
_SUMS_SCHEMA = "row_1 LONG, extent_1 DOUBLE, row_2 LONG, extent_2 DOUBLE, shared LONG, product DOUBLE"


@dataclass(frozen=True)
class Overlaps:
    """Rows and columns of over ``crowd`` cells are crowded, and ``busy`` has the busy rows."""

    matrix: RatingMatrix
    crowd: int
    busy: DataFrame

    @classmethod
    def of(cls, matrix: RatingMatrix, crowd: int = MAX_LIST_LENGTH) -> Overlaps:
        crowded = matrix.cells.filter(F.greatest("row_size", "col_size") > crowd)
        return cls(matrix, crowd, materialize(crowded.select("row").distinct()))

    def serves_most_rows(self) -> bool:
        return 2 * self.busy.count() <= self.matrix.rows.count()

    def left_over(self) -> RatingMatrix | None:
        """The matrix of the busy rows; None if there is no pair of them."""
        return (
            self.matrix.restricted_to(self.busy)
            if len(self.busy.take(2)) == 2
            else None
        )

    def pairs(self, value: str) -> DataFrame:
        """Each other pair with two or more ``shared`` columns once, in either order.

        ``values_1`` and ``values_2`` list the ``value`` of both rows' cells in those columns, with
        0 for null.
        """
        pairs = self._report(
            {"value": F.coalesce(value, F.lit(0.0))},
            _Cooccurrences.repeated,
            _PAIR_SCHEMA,
        )
        return pairs.withColumn("shared", F.size("values_1").cast("long"))

    def sums(
        self,
        extent: str,
        needed: Callable[[np.ndarray, np.ndarray], np.ndarray],
        value: str | None = None,
        least_ratio: float = 0.0,
    ) -> DataFrame:
        """Each other pair whose ``product`` is what is ``needed`` for its ``extent_1, extent_2``.

        An ``extent`` is equal in all cells of a row. The product is the dot product of the cells'
        ``value``, by default 1, over the ``shared`` columns. Two rows do not meet at all if one
        extent is under ``least_ratio`` times the other.
        """
        numbers = {"extent": F.col(extent)} | ({"value": F.col(value)} if value else {})
        return self._report(
            numbers,
            partial(_Cooccurrences.summed, needed=needed),
            _SUMS_SCHEMA,
            least_ratio,
        )

    def _report(
        self,
        numbers: dict[str, Column],
        describe: Callable,
        schema: str,
        least_ratio: float = 0.0,
    ) -> DataFrame:
        def is_near(other: Column) -> Column:
            extents = other["extent"], F.col("own.extent")
            return F.least(*extents) >= least_ratio * F.greatest(*extents)

        size, names = F.col("col_size"), list(numbers)
        later = F.slice("all", F.col("pos") + 2, self.crowd)
        later = F.filter(later, is_near) if least_ratio else later
        is_listed = size.between(2, self.crowd)
        marks = self.busy.withColumn("busy", F.lit(True))
        cells = lookup(self.matrix.cells.filter(is_listed), marks, "row", "left")
        fields = (number.cast("double").alias(name) for name, number in numbers.items())
        packed = (
            pack_cells("later.row", f"later.{name}").alias(f"{name}s")
            for name in numbers
        )
        lists = (
            cells.select("col", F.struct("busy", "row", *fields).alias("cell"))
            .repartition("col")
            .groupBy("col")
            .agg(F.sort_array(F.collect_list("cell")).alias("all"))
            .select("all", F.posexplode("all").alias("pos", "own"))
            .filter(F.col("own.busy").isNull())
            # As the output of a generator, each list is computed once for all of its uses.
            .withColumn("later", F.explode(F.array(later)))
            .withColumn("length", F.size("later"))
            .filter(F.col("length") > 0)
            .select("own.row", "length", *(f"own.{name}" for name in numbers), *packed)
        )
        meetings = (
            self.matrix.cols.filter(is_listed).agg(F.sum(size * size / 2)).first()[0]
            or 0
        )
        least_tasks = shuffle_partitions(cells.sparkSession)
        tasks = max(least_tasks, math.ceil(meetings / _COOCCURRENCES_PER_TASK))

        def report(some: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            return map(describe, _Cooccurrences.among(some, names))

        return map_groups(lists, ["row"], report, schema, tasks)


@dataclass(frozen=True)
class _Cooccurrences:
    """The ``row`` and the numbers of the two sides of each meeting, sorted by pair.

    The meetings of a pair start at its place in ``firsts``, and ``counts`` has their number.
    """

    own: dict[str, np.ndarray]
    other: dict[str, np.ndarray]
    firsts: np.ndarray
    counts: np.ndarray

    @classmethod
    def among(cls, lists: pa.RecordBatch, names: list[str]) -> Iterator[_Cooccurrences]:
        """All meetings, in portions that keep the lists of a row together."""
        groups = lists["group"].to_numpy()
        portions = (
            np.bincount(groups, lists["length"].to_numpy()).cumsum()
            // _COOCCURRENCE_BATCH_SIZE
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(portions[groups])) + 1, len(lists)]
        ):
            other = {}
            for name in names:
                sizes, other["row"], other[name] = unpack_cells(
                    lists[f"{name}s"][start:end]
                )
            sources = np.arange(start, end).repeat(sizes)
            partners = pa.array(other["row"]).dictionary_encode().indices.to_numpy()
            keys = groups[sources] * len(partners) + partners
            order = np.argsort(keys, kind="stable")
            firsts = np.flatnonzero(np.diff(keys[order], prepend=-1))
            own = {name: lists[name].to_numpy()[sources[order]] for name in other}
            other = {name: values[order] for name, values in other.items()}
            yield cls(own, other, firsts, np.diff(firsts, append=len(order)))

    def repeated(self) -> pa.RecordBatch:
        firsts = self.firsts[self.counts > 1]
        counts = self.counts[self.counts > 1]
        offsets = np.append(0, counts.cumsum()).astype(np.int32)
        cells = expand_ranges(firsts, counts)
        sides = (self.own, self.other)
        rows = [side["row"][firsts] for side in sides]
        values = [
            pa.ListArray.from_arrays(offsets, side["value"][cells]) for side in sides
        ]
        return pa.record_batch(
            rows + values, names=["row_1", "row_2", "values_1", "values_2"]
        )

    def summed(
        self, needed: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> pa.RecordBatch:
        found = {
            f"{name}_{number}": side[name][self.firsts]
            for number, side in ((1, self.own), (2, self.other))
            for name in ("row", "extent")
        }
        found |= {"shared": self.counts, "product": self.counts.astype(np.float64)}
        if "value" in self.own:
            found["product"] = np.add.reduceat(
                self.own["value"] * self.other["value"], self.firsts
            )
        is_enough = found["product"] >= needed(found["extent_1"], found["extent_2"])
        return pa.record_batch(found).filter(is_enough)
