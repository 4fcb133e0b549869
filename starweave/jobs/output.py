"""Access to the tables and reports published by a job."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starweave.sources import filesystem
from starweave.sources.buckets import BucketedTable
from starweave.sources.versions import VersionedFolder

_log = logging.getLogger(__name__)

_REPORT_FILENAME = "report.json"


@dataclass(frozen=True)
class JobOutput:
    """A single committed version of a job's output."""

    spark: SparkSession
    folder: str

    @classmethod
    def current(cls, spark: SparkSession, output_path: str) -> JobOutput:
        return cls(spark, VersionedFolder(spark, output_path).current())

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> DataFrame:
        if BucketedTable.exists(self.spark, self.folder, name):
            return BucketedTable.load(self.spark, self.folder, name).read()
        return self.spark.read.parquet(self.path(name))

    def report(self) -> dict[str, Any]:
        return filesystem.read_json(self.spark, self.path(_REPORT_FILENAME))


def write_report(spark: SparkSession, version_dir: str, report: dict[str, Any]) -> None:
    _log.info("%s: %s", version_dir, report)
    filesystem.write_json(spark, f"{version_dir}/{_REPORT_FILENAME}", report)
