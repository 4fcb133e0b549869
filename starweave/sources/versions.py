"""Atomic replacement of a job's output.

Every run writes a new numbered version and marks it as published when it is complete::

    output/v000001/_PUBLISHED
    output/v000002/              (a run that was killed; readers never see it)
    output/v000003/_PUBLISHED    (current)

No rename is involved, so this is as safe on an object store as on HDFS, and readers of the
previous version are unaffected. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starweave.sources import filesystem

_VERSION_NAME_PATTERN = re.compile(r"v(\d{6,})")
_PUBLISHED_MARKER = "_PUBLISHED"
_PUBLISHED_WITH_MARKER = "_PUBLISHED_WITH"


@dataclass(frozen=True)
class VersionedFolder:
    spark: SparkSession
    path: str

    def published(self) -> Iterator[str]:
        """Yield the paths of published versions, newest first."""
        for number in sorted(self._numbers(), reverse=True):
            if self._is_complete(self._version_path(number)):
                yield self._version_path(number)

    def is_published(self) -> bool:
        return any(self.published())

    def current(self) -> str:
        """Return the path of the latest published version."""
        for version in self.published():
            return version
        raise FileNotFoundError(f"nothing has been published in {self.path}")

    def read_all(self, table: str) -> DataFrame:
        """Read an append-only Parquet table as the union of all published versions."""
        versions = {self.current(), *self.published()}
        return self.spark.read.parquet(
            *(f"{version}/{table}" for version in sorted(versions))
        )

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield an empty folder that becomes the current version if the block exits normally."""
        with self.publish_with() as (folder,):
            yield folder

    @contextmanager
    def publish_with(self, *others: VersionedFolder) -> Iterator[list[str]]:
        """Like ``publish``, but commit new versions of several outputs atomically.

        All outputs get the same version number. Before the commit, each of the others gets a
        pointer to this output's version (the leader) and counts as published as soon as the leader
        does. A crash between marker writes therefore cannot expose versions from different runs.
        """
        outputs = self, *others
        number = (
            max((n for output in outputs for n in output._numbers()), default=0) + 1
        )
        versions: list[filesystem.OwnedFolder] = []
        try:
            for output in outputs:
                versions.append(
                    filesystem.OwnedFolder(self.spark, output._version_path(number))
                )
            yield [version.path for version in versions]
        except Exception:
            for version in versions:
                version.remove()
            raise
        for version in versions[1:]:
            pointer = {"leader": filesystem.qualify_path(self.spark, versions[0].path)}
            filesystem.write_json(
                self.spark, f"{version.path}/{_PUBLISHED_WITH_MARKER}", pointer
            )
        for version in versions:
            filesystem.write_json(
                self.spark, f"{version.path}/{_PUBLISHED_MARKER}", {"version": number}
            )

    def _is_complete(self, version: str) -> bool:
        if filesystem.exists(self.spark, f"{version}/{_PUBLISHED_MARKER}"):
            return True
        pointer_path = f"{version}/{_PUBLISHED_WITH_MARKER}"
        if not filesystem.exists(self.spark, pointer_path):
            return False
        try:
            return self._is_complete(
                filesystem.read_json(self.spark, pointer_path)["leader"]
            )
        except ValueError:
            # A truncated pointer file means the run stopped before writing any _PUBLISHED marker.
            return False

    def _numbers(self) -> list[int]:
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch,
            filesystem.list_child_names(self.spark, self.path),
        )
        return [int(match[1]) for match in matches if match]

    def _version_path(self, number: int) -> str:
        return f"{self.path}/v{number:06d}"
