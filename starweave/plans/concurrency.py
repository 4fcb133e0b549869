"""Run independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from starweave.plans.scratch import materialize
from starweave.sources.tables import write_table


def run_together(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def materialize_together(*dfs: DataFrame) -> list[DataFrame]:
    return run_together(dfs[0].sparkSession, *(partial(materialize, df) for df in dfs))


def write_tables(folder: str, **tables: DataFrame) -> list[DataFrame]:
    """Write each DataFrame to ``folder/<name>`` concurrently and return the tables read back."""
    spark = next(iter(tables.values())).sparkSession
    writes = (
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    )
    return run_together(spark, *writes)
