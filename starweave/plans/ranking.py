"""Distributed ranking that never moves a whole table or group into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.plans.scratch import materialize


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Number the rows of each ``within`` group from 0, without gaps, by ascending ``order_by``.

    Range partitioning lets a large group span many partitions. Rows are numbered locally in each
    partition, and the only window runs over one summary row per group and partition.
    """
    sorted_df = materialize(
        df.orderBy(*within, *order_by).withColumns(
            {"_range": F.spark_partition_id(), "_tick": F.monotonically_increasing_id()}
        )
    )
    return number_rows_from_runs(sorted_df, ["_range"], "_tick", within, name).drop(
        "_range"
    )


def number_rows_from_runs(
    df: DataFrame,
    run_keys: Sequence[str],
    index_col: str,
    within: Sequence[str],
    name: str,
) -> DataFrame:
    """Convert indexes that are consecutive within each run into row numbers across all runs."""
    runs = df.groupBy(*within, *run_keys).agg(
        F.count("*").alias("_length"), F.min(index_col).alias("_first")
    )
    window = Window.partitionBy(*within).orderBy(*run_keys)
    offset = F.sum("_length").over(window) - F.col("_length") - F.col("_first")
    offsets = runs.select(*within, *run_keys, offset.alias("_shift"))
    # A run is at most one partition or file, so this join has no hot keys.
    joined = df.join(offsets, [*within, *run_keys]).select(*df.columns, "_shift")
    return joined.withColumn(name, F.col(index_col) + F.col("_shift")).drop(
        index_col, "_shift"
    )


def top_k(
    df: DataFrame, within: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``place``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000) Spark also applies the
    limit before the shuffle, so each task shuffles only ``k`` rows of a hot group.
    """
    rank = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def with_ordered_code(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add a unique 64-bit id that preserves the order of ``key``. Cheaper than ``number_rows``.

    The ids depend on partitioning, so the result must be materialized before they are used.
    """
    return df.orderBy(key).withColumn(name, F.monotonically_increasing_id())
