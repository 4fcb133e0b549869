"""Depth-first ordering for reply trees of any size."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.tables import store
from starweave.plans.ranking import number_rows
from starweave.plans.skew import lookup

NO_PARENT = -1


def depth_first_positions(
    replies: DataFrame, max_messages_per_task: int = 100_000
) -> DataFrame:
    """Return ``thread``, ``number`` and preorder ``position``, with siblings ordered by number.

    ``replies`` must have each message's ``thread``, its ``number`` (consecutive from 0 within the
    thread) and its ``parent`` (a smaller number or ``NO_PARENT``). A thread of up to
    ``max_messages_per_task`` messages is ordered in memory as a single array. Larger threads are
    ordered with joins, which gives the same result.
    """
    replies = replies.select("thread", "number", "parent")
    large_threads_df = store(
        replies.groupBy("thread").count().filter(F.col("count") > max_messages_per_task)
    )
    max_thread_size = large_threads_df.agg(F.max("count")).first()[0]
    if max_thread_size is None:
        return _order_with_arrays(replies)
    small_positions_df = _order_with_arrays(
        lookup(replies, large_threads_df, "thread", "left_anti")
    )
    return small_positions_df.unionByName(
        _order_with_euler_tour(
            lookup(replies, large_threads_df, "thread", "left_semi"), max_thread_size
        )
    )


def _order_with_arrays(replies: DataFrame) -> DataFrame:
    @F.arrow_udf("ARRAY<BIGINT>")
    def preorder_udf(parent_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_preorder_positions, parent_lists.to_pylist()), pa.list_(pa.int64())
        )

    parents = F.sort_array(F.collect_list(F.struct("number", "parent")))["parent"]
    threads_df = replies.groupBy("thread").agg(parents.alias("parents"))
    return threads_df.select(
        "thread", F.posexplode(preorder_udf("parents")).alias("number", "position")
    )


def _preorder_positions(parents: Sequence[int]) -> list[int]:
    # Both lists have an extra last entry, a virtual root indexed by NO_PARENT (-1).
    subtree_sizes = [1] * (len(parents) + 1)
    next_position = [0] * (len(parents) + 1)
    for number in reversed(range(len(parents))):
        subtree_sizes[parents[number]] += subtree_sizes[number]
    positions = []
    for number, parent in enumerate(parents):
        positions.append(next_position[parent])
        next_position[number] = next_position[parent] + 1
        next_position[parent] += subtree_sizes[number]
    return positions


def _order_with_euler_tour(replies: DataFrame, max_thread_size: int) -> DataFrame:
    """Rank the Euler tour of each thread by pointer doubling, in a logarithmic number of joins.

    The tour enters message n at step 2n and exits it at step 2n + 1. A message's position is the
    number of messages entered before it.
    """
    siblings_df = store(number_rows(replies, ["number"], ["thread", "parent"], "rank"))
    prev_siblings_df = siblings_df.select(
        "thread",
        "parent",
        (F.col("rank") + 1).alias("rank"),
        F.col("number").alias("elder"),
    )
    last_children_df = siblings_df.groupBy("thread", F.col("parent").alias("of")).agg(
        F.max("number").alias("youngest")
    )
    nodes_df = siblings_df.join(
        prev_siblings_df, ["thread", "parent", "rank"], "left"
    ).join(
        last_children_df.withColumnRenamed("of", "number"), ["thread", "number"], "left"
    )
    number = F.col("number")
    parent = F.nullif("parent", F.lit(NO_PARENT))
    enter_step = (
        2 * number,
        F.coalesce(2 * F.col("elder") + 1, 2 * parent),
        F.lit(1).cast("long"),
    )
    exit_predecessor = F.coalesce(2 * F.col("youngest") + 1, 2 * number)
    exit_step = (2 * number + 1, exit_predecessor, F.lit(0).cast("long"))
    tour = F.stack(F.lit(2), *enter_step, *exit_step).alias("step", "before", "entered")
    steps_df = store(nodes_df.select("thread", tour))
    for _ in range((2 * max_thread_size).bit_length()):
        predecessors_df = steps_df.toDF(
            "thread", "before", "further", "entered_earlier"
        )
        jumped_df = steps_df.join(predecessors_df, ["thread", "before"]).select(
            "thread", "step", "further", F.col("entered") + F.col("entered_earlier")
        )
        steps_df = store(steps_df.filter(F.col("before").isNull()).union(jumped_df))
    return steps_df.filter(F.col("step") % 2 == 0).select(
        "thread",
        F.shiftright("step", 1).alias("number"),
        (F.col("entered") - 1).alias("position"),
    )
