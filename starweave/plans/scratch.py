"""Intermediate tables in the folder that the cluster shares as ``spark.checkpoint.dir``."""

from __future__ import annotations

import functools
import re
import tempfile
import threading
import uuid
from collections import Counter, deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starweave.sources.filesystem import OwnedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
_folders: dict[str, OwnedFolder] = {}
_folders_lock = threading.Lock()
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = threading.Lock()
_active_cleanup_writes: Counter[SparkSession] = Counter()


@functools.cache
def _create_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="starweave-", ignore_cleanup_errors=True)


def checkpoint_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, and set it on the SparkContext if that has none.

    Only a local session falls back to a temporary folder when none is configured.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = _create_temp_folder().name
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch folder."""
    app_id = spark.sparkContext.applicationId
    with _folders_lock:
        if app_id not in _folders:
            path = f"{checkpoint_folder(spark)}/starweave-{uuid.uuid4().hex}"
            _folders[app_id] = OwnedFolder(spark, path)
        return f"{_folders[app_id].path}/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Return a new folder for tables that should be deleted before the application ends."""
    return OwnedFolder(spark, scratch_path(spark, prefix))


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet, by default in the scratch folder, and read it back.

    This truncates the lineage, freezes values that depend on partitioning, survives executor loss,
    and gives the optimizer an actual size instead of an estimate. Upstream shuffle files are
    deleted immediately, so a job only needs enough disk for its largest step.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, "table")
    with shuffle_cleanup(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(
    df: DataFrame, key: str, num_buckets: int, path: str | None = None
) -> DataFrame:
    """Like ``materialize``, but bucketed so that grouping or joining on ``key`` needs no shuffle.

    Spark supports bucketing only through its catalog, so the files are registered as an external
    table in the current database until their layout has been read. Dropping it keeps the files.
    """
    path = path or scratch_path(df.sparkSession, "buckets")
    return _write_bucketed([df], key, num_buckets, path)


@contextmanager
def rolling_tables(
    keep: int,
) -> Iterator[Callable[[Sequence[DataFrame], str, int], DataFrame]]:
    """Yield a function that writes loop states as bucketed tables, retaining the last ``keep``.

    The retained tables are deleted on exit. Each state is passed in parts that are written
    sequentially, so only one part's shuffle files are on disk at a time. The oldest state is
    evicted before a new one is written, so a state may depend only on the last ``keep - 1``.
    """
    folders: deque[OwnedFolder] = deque()

    def write_state(
        parts: Sequence[DataFrame], key: str, num_buckets: int
    ) -> DataFrame:
        if len(folders) == keep:
            folders.popleft().remove()
        folders.append(scratch_folder(parts[0].sparkSession, "state"))
        return _write_bucketed(parts, key, num_buckets, f"{folders[-1].path}/buckets")

    try:
        yield write_state
    finally:
        for folder in folders:
            folder.remove()


def _write_bucketed(
    parts: Sequence[DataFrame], key: str, num_buckets: int, path: str
) -> DataFrame:
    spark = parts[0].sparkSession
    table_name = f"starweave_{uuid.uuid4().hex}"
    try:
        for index, part in enumerate(parts):
            writer = part.write.format("parquet").bucketBy(num_buckets, key)
            with shuffle_cleanup(spark):
                mode = "append" if index else "error"
                writer.saveAsTable(table_name, mode=mode, path=path, compression="zstd")
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup while any thread is writing, unless the caller configured it."""
    with _cleanup_lock:
        owns_conf = (
            _active_cleanup_writes[spark] > 0
            or spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
        )
        if owns_conf:
            _active_cleanup_writes[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            if owns_conf:
                _active_cleanup_writes[spark] -= 1
                if not _active_cleanup_writes[spark]:
                    del _active_cleanup_writes[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def release_scratch(spark: SparkSession) -> None:
    """Delete this application's intermediate tables. DataFrames built on them become unreadable."""
    with _folders_lock:
        folder = _folders.pop(spark.sparkContext.applicationId, None)
    if folder:
        folder.remove()
