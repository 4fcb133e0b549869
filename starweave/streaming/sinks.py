"""Restartable streaming sinks backed by plain Parquet.

Every streaming job stores its tables and its ``checkpoint`` in one output directory. Without an
``interval`` it processes the available data and stops, which suits scheduled runs; with one, such
as ``"1 minute"``, it keeps running. Restarting on the same directory resumes from the checkpoint.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starweave.session import ROCKSDB_PROVIDER, STATE_PROVIDER_SETTING
from starweave.sources import filesystem
from starweave.sources.tables import empty_table
from starweave.sources.versions import VersionedFolder

_BATCH_PREFIX = "batch_id="


def _build_stream_writer(
    stream: DataFrame, output_path: str, interval: str | None
) -> DataStreamWriter:
    # State grows with the feed, so keep it off-heap in RocksDB unless a provider is already set.
    conf = stream.sparkSession.conf
    if conf.get(STATE_PROVIDER_SETTING, None) is None:
        conf.set(STATE_PROVIDER_SETTING, ROCKSDB_PROVIDER)
    writer = stream.writeStream.option(
        "checkpointLocation", f"{output_path}/checkpoint"
    )
    if interval:
        return writer.trigger(processingTime=interval)
    return writer.trigger(availableNow=True)


def start_append_sink(
    stream: DataFrame,
    output_path: str,
    table_name: str,
    interval: str | None,
    *partition_by: str,
) -> StreamingQuery:
    """Append each row exactly once; Spark's file sink hides the files of uncommitted batches."""
    writer = (
        _build_stream_writer(stream, output_path, interval)
        .format("parquet")
        .partitionBy(*partition_by)
    )
    return writer.start(f"{output_path}/{table_name}")


def start_foreach_batch_sink(
    stream: DataFrame,
    output_mode: str,
    handler: Callable[[DataFrame, int], None],
    output_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Pass each micro-batch to ``handler``. An interrupted batch is replayed on restart."""
    return (
        _build_stream_writer(stream, output_path, interval)
        .outputMode(output_mode)
        .foreachBatch(handler)
        .start()
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key.

    Each batch appends only its changed rows and readers take the latest row per key, so replaying a
    batch is idempotent. Periodic snapshots limit the number of batches to read.
    """

    name: str
    keys: tuple[str, ...]
    schema: str
    snapshot_every: int = 50

    def follow(
        self, updates: DataFrame, output_path: str, interval: str | None
    ) -> StreamingQuery:
        """Start a query that keeps the table in sync with a streaming aggregate."""

        def upsert_batch(batch: DataFrame, batch_id: int) -> None:
            self.upsert(batch, batch_id, output_path)

        return start_foreach_batch_sink(
            updates, "update", upsert_batch, output_path, interval
        )

    def upsert(self, updates: DataFrame, batch_id: int, output_path: str) -> DataFrame:
        """Write a batch's rows and read them back, including duplicates if it was replayed."""
        spark = updates.sparkSession
        if batch_id and batch_id % self.snapshot_every == 0:
            # Snapshot only completed batches, so a replay of this one can still read the prior state.
            with self._snapshots(spark, output_path).publish() as snapshot_path:
                self.read(spark, output_path, before=batch_id).write.parquet(
                    f"{snapshot_path}/rows"
                )
                filesystem.write_json(
                    spark, f"{snapshot_path}/position.json", {"before": batch_id}
                )
        batch_path = f"{self._changes_path(output_path)}/{_BATCH_PREFIX}{batch_id}"
        updates.write.mode("append").parquet(batch_path)
        return spark.read.schema(self.schema).parquet(batch_path)

    def read(
        self, spark: SparkSession, output_path: str, before: float = math.inf
    ) -> DataFrame:
        """Return the current rows or, within a batch handler, the state prior to batch ``before``."""
        snapshot, first_batch_id = self._last_snapshot(spark, output_path)
        changes_path = self._changes_path(output_path)
        batch_paths = [
            f"{changes_path}/{name}"
            for name in filesystem.list_child_names(spark, changes_path)
            if first_batch_id <= int(name.removeprefix(_BATCH_PREFIX)) < before
        ]
        if not batch_paths:
            return snapshot
        reader = spark.read.schema(f"{self.schema}, batch_id BIGINT")
        value_columns = [name for name in snapshot.columns if name not in self.keys]
        return (
            reader.option("basePath", changes_path)
            .parquet(*batch_paths)
            .unionByName(snapshot.withColumn("batch_id", F.lit(first_batch_id - 1)))
            .groupBy(*self.keys)
            .agg(*(F.max_by(name, "batch_id").alias(name) for name in value_columns))
        )

    def _last_snapshot(
        self, spark: SparkSession, output_path: str
    ) -> tuple[DataFrame, int]:
        """Return the latest snapshot and the ID of the first batch it does not include."""
        snapshots = self._snapshots(spark, output_path)
        if not snapshots.is_published():
            return empty_table(spark, self.schema), 0
        snapshot_path = snapshots.current()
        snapshot = spark.read.schema(self.schema).parquet(f"{snapshot_path}/rows")
        return (
            snapshot,
            filesystem.read_json(spark, f"{snapshot_path}/position.json")["before"],
        )

    def _changes_path(self, output_path: str) -> str:
        return f"{output_path}/{self.name}/changes"

    def _snapshots(self, spark: SparkSession, output_path: str) -> VersionedFolder:
        return VersionedFolder(spark, f"{output_path}/{self.name}/snapshots")
