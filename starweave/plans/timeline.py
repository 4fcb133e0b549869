"""Running aggregates over time-ordered rows, without shuffling a key's full history to one task.

A single range sort splits the rows into *epochs* of about one partition each. A window function
aggregates within each epoch, and totals from earlier epochs are joined in from a summary table
with one row per key and epoch.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.plans.scratch import materialize

CLOCK_COLUMNS = ("epoch", "tick")


def with_logical_clock(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``epoch`` and ``tick`` columns, both monotonic in ``order_by``, and materialize."""
    clock_cols = dict(
        zip(CLOCK_COLUMNS, (F.spark_partition_id(), F.monotonically_increasing_id()))
    )
    return materialize(df.orderBy(*order_by).withColumns(clock_cols))


@dataclass(frozen=True)
class Timeline:
    """Builder for running aggregates.

    ``history`` is a materialized table with logical clock columns; ``rows`` is the same table
    with the aggregate columns added so far.
    """

    history: DataFrame
    rows: DataFrame

    @classmethod
    def of(cls, history: DataFrame) -> Timeline:
        return cls(history, history)

    def with_earlier_sums(self, within: Sequence[str], **source_cols: str) -> Timeline:
        """Add the sum over each group's preceding rows, or 0 if there are none.

        ``source_cols`` maps each output column name to the column to aggregate.
        """

        def null_safe_add(*sums: Column) -> Column:
            return operator.add(*map(F.zeroifnull, sums))

        return self._with_earlier(within, source_cols, F.sum, null_safe_add)

    def with_earlier_maxima(
        self, within: Sequence[str], **source_cols: str
    ) -> Timeline:
        """Add the maximum over each group's preceding rows, or null if there are none."""
        return self._with_earlier(within, source_cols, F.max, F.greatest)

    def _with_earlier(
        self,
        within: Sequence[str],
        source_cols: dict[str, str],
        aggregate: Callable[[str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> Timeline:
        def agg_preceding(column: str, keys: Sequence[str], order_col: str) -> Column:
            window = Window.partitionBy(*keys).orderBy(order_col)
            return aggregate(column).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        keys = [*within, "epoch"]
        col_pairs = source_cols.items()
        epoch_totals = self.history.groupBy(*keys).agg(
            *(aggregate(src).alias(name) for name, src in col_pairs)
        )
        prior_totals = epoch_totals.withColumns(
            {name: agg_preceding(name, within, "epoch") for name in source_cols}
        )
        totals = {
            name: combine(F.col(name), agg_preceding(src, keys, "tick"))
            for name, src in col_pairs
        }
        return Timeline(
            self.history, self.rows.join(prior_totals, keys).withColumns(totals)
        )
