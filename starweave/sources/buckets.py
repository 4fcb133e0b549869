"""Versioned, hash-bucketed tables where each update rewrites only the affected buckets.

Each version contains the buckets it wrote and a manifest that maps every bucket to a version::

    store/v000001/ratings/bucket=0 ... bucket=7
    store/v000002/ratings/bucket=5
    store/v000002/ratings.manifest.json    (bucket 5 from v000002, the others from v000001)

Readers resolve buckets only through the manifest of a published version, so updates are atomic.
Files are immutable, and earlier versions stay readable.

An update with more rows than there are buckets affects nearly all buckets, even if it is a small
fraction of the table. A table with a ``patch_share`` therefore uses merge-on-read: each bucket's
changed rows are stored in a single *patch*, and the bucket is rewritten only when they exceed that
fraction of its rows. Until the table is compacted, reads require an anti-join of the patched
buckets against their patches.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starweave.sources import filesystem

ROWS_PER_BUCKET = 2_000_000
MIN_BUCKETS = 8
# Caps the manifest size. Beyond this limit, buckets grow in size instead of in number.
MAX_BUCKETS = 65_536

_PATCHES_SUFFIX = ".patches"


@dataclass(frozen=True)
class Manifest:
    """Table metadata, including each bucket's row count (``rows``) and version (``versions``).

    ``patch_rows`` and ``patch_versions`` record the same for each bucket's patch. The counts in
    ``rows`` are taken with patches applied.
    """

    keys: list[str]
    schema: dict[str, Any]
    rows_per_bucket: int
    versions: list[str | None]
    rows: list[int]
    patch_share: float
    patch_versions: list[str | None]
    patch_rows: list[int]


@dataclass(frozen=True)
class BucketedTable:
    """A snapshot of table ``name`` at the version in ``folder``. Keys are unique and non-null."""

    spark: SparkSession
    folder: str
    name: str
    manifest: Manifest

    @classmethod
    def create(
        cls,
        df: DataFrame,
        folder: str,
        name: str,
        keys: Sequence[str],
        expected_rows: int,
        rows_per_bucket: int = ROWS_PER_BUCKET,
        patch_share: float = 0.0,
    ) -> BucketedTable:
        if not 0 <= patch_share < 1:
            raise ValueError("patch_share must be at least 0 and under 1")
        num_buckets = min(
            max(math.ceil(expected_rows / rows_per_bucket), MIN_BUCKETS), MAX_BUCKETS
        )
        schema = df.schema.jsonValue()
        defaults = [None] * num_buckets, [0] * num_buckets
        manifest = Manifest(
            list(keys), schema, rows_per_bucket, *defaults, patch_share, *defaults
        )
        return cls(df.sparkSession, folder, name, manifest)._write(
            df, range(num_buckets), folder
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str, name: str) -> BucketedTable:
        if not cls.exists(spark, folder, name):
            raise FileNotFoundError(f"{folder} has no bucketed table {name}")
        stored = filesystem.read_json(spark, _manifest_path(folder, name))
        count = len(stored["rows"])
        # Manifests written by earlier releases have no patch fields.
        defaults = {
            "patch_share": 0.0,
            "patch_versions": [None] * count,
            "patch_rows": [0] * count,
        }
        return cls(spark, folder, name, Manifest(**defaults | stored))

    @staticmethod
    def exists(spark: SparkSession, folder: str, name: str) -> bool:
        return filesystem.exists(spark, _manifest_path(folder, name))

    @property
    def row_count(self) -> int:
        return sum(self.manifest.rows)

    def summary(self) -> dict[str, Any]:
        """Return the table size, this version's write counts and the versions to retain."""
        versions = self.manifest.versions
        patch_versions = self.manifest.patch_versions
        current_version = _split_version_path(self.folder)[1]
        return {
            "rows": self.row_count,
            "buckets": len(versions),
            "buckets_written": versions.count(current_version),
            "patches_written": patch_versions.count(current_version),
            "patch_rows": sum(self.manifest.patch_rows),
            "versions_in_use": sorted(set(filter(None, [*versions, *patch_versions]))),
        }

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """Read the whole table or only the given buckets, skipping file listing for the rest."""
        requested = set(range(len(self.manifest.rows)) if buckets is None else buckets)
        patched_buckets = requested & self._patched()
        unpatched_df = self._bases(requested - patched_buckets)
        if not patched_buckets:
            return unpatched_df
        patches = self._patches(patched_buckets)
        unchanged_df = self._bases(patched_buckets).join(
            patches, self.manifest.keys, "left_anti"
        )
        return unpatched_df.unionByName(unchanged_df).unionByName(patches)

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the sorted IDs of the buckets that the keys in ``df`` hash to."""
        return sorted(self._counts(df))

    def update(
        self,
        changes: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        folder: str,
    ) -> BucketedTable:
        """Write the next version. ``merge`` receives the stored rows and the changes, and upserts
        one row per change. That row must depend only on the change.

        A bucket is rewritten if its patch rows plus its incoming rows exceed ``patch_share``. This
        is checked before merging, so a key present in both counts twice.
        The table is rebucketed when its average bucket size exceeds twice the target.
        """
        manifest = self.manifest
        num_buckets = len(manifest.rows)
        rows_per_bucket = manifest.rows_per_bucket
        if (
            self.row_count > 2 * rows_per_bucket * num_buckets
            and num_buckets < MAX_BUCKETS
        ):
            layout = (
                manifest.keys,
                self.row_count,
                rows_per_bucket,
                manifest.patch_share,
            )
            return self.create(merge(self.read(), changes), folder, self.name, *layout)
        change_counts = self._counts(changes)
        to_patch = {
            bucket
            for bucket, count in change_counts.items()
            if manifest.patch_rows[bucket] + count
            <= manifest.patch_share * manifest.rows[bucket]
        }
        table = self
        to_rewrite = change_counts.keys() - to_patch
        if to_patch:
            patches = merge(self._patches(to_patch), self._within(changes, to_patch))
            table = self._patch(patches, to_patch, folder)
            changes = self._within(changes, to_rewrite)
        return table._write(merge(self.read(to_rewrite), changes), to_rewrite, folder)

    def compact(self, folder: str) -> BucketedTable:
        """Write the next version with the same rows, merging every patch into its base bucket."""
        return self._write(self.read(self._patched()), self._patched(), folder)

    def _bucket(self) -> Column:
        key_hash = F.xxhash64(*self.manifest.keys)
        return (
            F.pmod(key_hash, F.lit(len(self.manifest.rows))).cast("int").alias("bucket")
        )

    def _counts(self, df: DataFrame) -> dict[int, int]:
        return _count_rows_by_bucket(df.select(self._bucket()))

    def _within(self, df: DataFrame, buckets: set[int]) -> DataFrame:
        # Use a single SQL predicate, since a Column expression needs one JVM call per literal.
        predicate = (
            f"bucket IN ({', '.join(map(str, buckets))})" if buckets else "false"
        )
        return df.select("*", self._bucket()).filter(predicate).drop("bucket")

    def _patched(self) -> set[int]:
        return {
            bucket for bucket, count in enumerate(self.manifest.patch_rows) if count
        }

    def _bases(self, buckets: set[int]) -> DataFrame:
        return self._scan(self.name, self.manifest.versions, buckets)

    def _patches(self, buckets: set[int]) -> DataFrame:
        return self._scan(
            f"{self.name}{_PATCHES_SUFFIX}", self.manifest.patch_versions, buckets
        )

    def _scan(
        self, subdir: str, versions: list[str | None], buckets: set[int]
    ) -> DataFrame:
        root = _split_version_path(self.folder)[0]
        paths = [
            f"{root}/{versions[n]}/{subdir}/bucket={n}"
            for n in sorted(buckets)
            if versions[n]
        ]
        schema = StructType.fromJson(self.manifest.schema)
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def _deal(self, df: DataFrame, path: str) -> dict[int, int]:
        """Write rows partitioned by bucket and return the row count of each bucket."""
        bucketed_df = df.select("*", self._bucket()).hint("rebalance", "bucket")
        bucketed_df.write.partitionBy("bucket").parquet(path)
        return _count_rows_by_bucket(
            self.spark.read.schema(bucketed_df.schema).parquet(path)
        )

    def _patch(
        self, patches: DataFrame, buckets: set[int], folder: str
    ) -> BucketedTable:
        """Replace the patches of the given buckets. ``_write`` persists the manifest afterwards."""
        patch_counts = self._deal(patches, f"{folder}/{self.name}{_PATCHES_SUFFIX}")
        versions = dict.fromkeys(patch_counts, _split_version_path(folder)[1])
        table = self._with_entries(patch_rows=patch_counts, patch_versions=versions)
        return table._with_entries(rows=self._counts(table.read(buckets)))

    def _write(
        self, df: DataFrame, buckets: Iterable[int], folder: str
    ) -> BucketedTable:
        """Rewrite the given buckets, drop their patches and persist the manifest."""
        row_counts = dict.fromkeys(buckets, 0) | self._deal(df, f"{folder}/{self.name}")
        version = _split_version_path(folder)[1]
        table = self._with_entries(
            rows=row_counts,
            versions={
                bucket: version if count else None
                for bucket, count in row_counts.items()
            },
            patch_rows=dict.fromkeys(row_counts, 0),
            patch_versions=dict.fromkeys(row_counts),
        )
        filesystem.write_json(
            self.spark, _manifest_path(folder, self.name), asdict(table.manifest)
        )
        return replace(table, folder=folder)

    def _with_entries(self, **updates: dict[int, Any]) -> BucketedTable:
        """Return a copy with per-bucket updates applied to the named manifest fields."""
        fields = {
            name: [
                new.get(bucket, old)
                for bucket, old in enumerate(getattr(self.manifest, name))
            ]
            for name, new in updates.items()
        }
        return replace(self, manifest=replace(self.manifest, **fields))


def _count_rows_by_bucket(bucketed_df: DataFrame) -> dict[int, int]:
    return dict(
        zip(*bucketed_df.groupBy("bucket").count().toArrow().to_pydict().values())
    )


def _manifest_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.manifest.json"


def _split_version_path(folder: str) -> list[str]:
    """Split a version path into the store path and the version name."""
    return folder.rsplit("/", 1)
