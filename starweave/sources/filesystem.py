"""File utilities that work on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(filesystem.globStatus(hadoop_path))


def require_inputs(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileNotFoundError`` if any path or glob pattern has no match."""
    for path in paths:
        if not glob_exists(spark, path):
            raise FileNotFoundError(f"no such input: {path}")


def fingerprint(spark: SparkSession, path: str) -> int | None:
    """Hash the file metadata under ``path`` to detect added, removed or rewritten files."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def write_json(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Write a small JSON document such as a report. Fails if the file exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(f"{json.dumps(content, indent=2)}\n".encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


class OwnedFolder:
    """A folder that this process creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._filesystem, self._location = _resolve_hadoop_path(spark, path)
        if self._filesystem.exists(self._location):
            raise FileExistsError(path)
        self._filesystem.mkdirs(self._location)

    def remove(self) -> None:
        self._filesystem.delete(self._location, True)
