"""Process many small groups per batch, where per-group call overhead would dominate."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    num_partitions: int,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, numbered in ascending order in ``group``.

    The keys must be non-null integers, and each group must be of bounded size.
    """

    def assign_group_ids(
        batches: Sequence[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        (rows,) = pa.Table.from_batches(batches).combine_chunks().to_batches()
        key_changed = np.any(
            [np.diff(rows[key].to_numpy()) != 0 for key in keys], axis=0
        )
        return rows, np.append(0, key_changed.cumsum())

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            rows, group_ids = assign_group_ids([*pending, batch])
            end = int(group_ids.searchsorted(group_ids[-1]))
            pending = [rows[end:]]
            if end:
                yield from func(
                    rows[:end].append_column("group", pa.array(group_ids[:end]))
                )
        if pending:
            rows, group_ids = assign_group_ids(pending)
            yield from func(rows.append_column("group", pa.array(group_ids)))

    return (
        df.repartition(num_partitions, *keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` for each start and count."""
    return np.arange(counts.sum()) + (starts - (counts.cumsum() - counts)).repeat(
        counts
    )
