"""Helpers for inspecting the shuffle and scratch files written by a Spark action."""

import os
from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq

from starweave.plans.scratch import CHECKPOINT_DIR_KEY
from tests.support import LARGE_TABLE_SETTINGS, spark_settings

_KEEP_SHUFFLE_FILES_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "false"
}


def _sizes(root_dirs, suffix):
    sizes = {}
    for directory, _, file_names in (
        entry for root in root_dirs for entry in os.walk(root)
    ):
        for path in (
            Path(directory, name) for name in file_names if name.endswith(suffix)
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


def get_shuffle_file_sizes(spark):
    manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return _sizes([local_dir.getPath() for local_dir in manager.localDirs()], ".data")


def measure_shuffle_bytes(spark, action):
    existing_files = get_shuffle_file_sizes(spark)
    with spark_settings(spark, LARGE_TABLE_SETTINGS | _KEEP_SHUFFLE_FILES_SETTINGS):
        action()
    return sum(
        size
        for path, size in get_shuffle_file_sizes(spark).items()
        if path not in existing_files
    )


def get_scratch_file_columns(spark, action):
    scratch_dirs = [spark.conf.get(CHECKPOINT_DIR_KEY)]
    existing_files = _sizes(scratch_dirs, ".parquet")
    action()
    new_files = _sizes(scratch_dirs, ".parquet").keys() - existing_files.keys()
    return {name for path in new_files for name in pq.read_schema(path).names}
