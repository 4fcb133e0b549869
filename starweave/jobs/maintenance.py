"""Incremental maintenance of stored tables from a feed of new ratings.

Each ``create_`` job publishes the first version of a store, and each ``refresh_`` job publishes the
next. Related tables are updated in the same version. Refreshes are idempotent: reapplying a feed
leaves the data unchanged.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.jobs.output import JobOutput, write_report
from starweave.operators import feed as feeds
from starweave.operators.matrix import RatingMatrix
from starweave.operators.ratings import (
    RATING_KEYS,
    is_usable,
    rated_pairs,
    rating_stats,
)
from starweave.operators.similarity import (
    SIMILARITY_THRESHOLD,
    jaccard_pairs,
    jaccard_pairs_for_rows,
    filter_relevant_raters,
)
from starweave.plans.concurrency import run_together, write_tables
from starweave.plans.scratch import materialize
from starweave.plans.skew import lookup
from starweave.sources.buckets import ROWS_PER_BUCKET, BucketedTable
from starweave.sources.tables import write_table
from starweave.sources.versions import VersionedFolder

_BUSINESS_PAIR_KEYS = ["business_id_1", "business_id_2"]


def create_rating_store(
    ratings: DataFrame,
    store_path: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    patch_share: float = 0.0,
) -> JobOutput:
    """Publish ``ratings`` (the latest rating per user and business) and ``business_stats``.

    Both tables are hash-bucketed. Ratings are bucketed on the composite key, so a hot id does not
    skew any bucket. With a ``patch_share`` such as 0.01, a bucket is rewritten only after feeds have
    changed that fraction of its rows. This suits stores that are refreshed more often than read.
    """
    spark = ratings.sparkSession
    num_rows, num_businesses = ratings.agg(
        F.count("*"), F.approx_count_distinct("business_id")
    ).first()
    with VersionedFolder(spark, store_path).publish() as version_dir:
        bucket_options = {
            "rows_per_bucket": rows_per_bucket,
            "patch_share": patch_share,
        }
        create_table = partial(BucketedTable.create, **bucket_options)
        ratings_table = create_table(
            feeds.initial_table(ratings), version_dir, "ratings", RATING_KEYS, num_rows
        )
        stats = rating_stats(ratings_table.read(), "business_id")
        stats_table = create_table(
            stats, version_dir, "business_stats", ["business_id"], num_businesses
        )
        write_report(
            spark,
            version_dir,
            {table.name: table.summary() for table in (ratings_table, stats_table)},
        )
    return JobOutput(spark, version_dir)


def refresh_rating_store(feed: DataFrame, store_path: str) -> JobOutput:
    """Merge a feed into both tables, updating the statistics incrementally from the changed rows.

    Only buckets referenced by the feed are read, and only changed buckets are written. The report
    counts the written buckets and lists the earlier versions that still hold the rest. The new
    version also contains ``rating_changes``, ``stats_changes`` and the ``ignored`` events.
    """
    spark = feed.sparkSession
    store = VersionedFolder(spark, store_path)
    load_table = partial(BucketedTable.load, spark, store.current())
    ratings_table = load_table("ratings")
    stats_table = load_table("business_stats")
    existing_ratings = ratings_table.read(
        ratings_table.buckets_of(feed.filter(is_usable()))
    )
    with store.publish() as version_dir:
        changes, _ = write_tables(
            version_dir,
            rating_changes=feeds.feed_changes(existing_ratings, feed),
            ignored=feed.filter(~is_usable()),
        )

        def update_stats() -> BucketedTable:
            stats_changes = feeds.stats_changes(
                stats_table.read(stats_table.buckets_of(changes)), changes
            )
            stats_changes = write_table(stats_changes, f"{version_dir}/stats_changes")
            return stats_table.update(
                stats_changes, feeds.apply_stats_changes, version_dir
            )

        update_ratings = partial(
            ratings_table.update, changes, feeds.apply_changes, version_dir
        )
        tables = run_together(spark, update_ratings, update_stats)
        write_report(
            spark, version_dir, {table.name: table.summary() for table in tables}
        )
    return JobOutput(spark, version_dir)


def compact_rating_store(spark: SparkSession, store_path: str) -> JobOutput:
    """Compact both tables, merging patches into their buckets so that reads are plain scans."""
    store = VersionedFolder(spark, store_path)
    load_table = partial(BucketedTable.load, spark, store.current())
    current_tables = load_table("ratings"), load_table("business_stats")
    with store.publish() as version_dir:
        tables = run_together(
            spark, *(partial(table.compact, version_dir) for table in current_tables)
        )
        write_report(
            spark, version_dir, {table.name: table.summary() for table in tables}
        )
    return JobOutput(spark, version_dir)


def create_pair_store(
    ratings: DataFrame, store_path: str, threshold: float = SIMILARITY_THRESHOLD
) -> JobOutput:
    """Publish all similar business ``pairs`` and the ``raters`` table they are computed from."""
    spark = ratings.sparkSession
    with VersionedFolder(spark, store_path).publish() as version_dir:
        matrix = RatingMatrix.by_business(
            write_table(rated_pairs(ratings), f"{version_dir}/raters")
        )
        write_table(
            _decode_pair_ids(matrix, jaccard_pairs(matrix, threshold)),
            f"{version_dir}/pairs",
        )
        write_report(
            spark,
            version_dir,
            {"threshold": threshold, "rater_versions": [_basename(version_dir)]},
        )
    return JobOutput(spark, version_dir)


def refresh_pair_store(feed: DataFrame, store_path: str) -> JobOutput:
    """Add the feed's raters and record added, removed and changed pairs in ``pair_changes``.

    Pairs are recomputed only for businesses with a new rater, using a matrix restricted to those
    businesses and their candidate matches. The new version stores only the new ``raters``; its
    report lists the versions that hold the rest and includes a ``raters_compared`` count.
    """
    spark = feed.sparkSession
    previous = JobOutput.current(spark, store_path)
    report = previous.report()
    old_pairs = previous.table("pairs")
    threshold = report["threshold"]
    versions = report.get("rater_versions", [_basename(previous.folder)])
    raters = spark.read.parquet(
        *(f"{store_path}/{version}/raters" for version in versions)
    )
    new_raters = materialize(
        rated_pairs(feed).join(raters, list(RATING_KEYS), "left_anti")
    )
    affected_ids = new_raters.select("business_id").distinct()
    with VersionedFolder(spark, store_path).publish() as version_dir:
        raters = raters.unionByName(write_table(new_raters, f"{version_dir}/raters"))
        matrix = RatingMatrix.by_business(
            filter_relevant_raters(raters, affected_ids, threshold)
        )
        recomputed = jaccard_pairs_for_rows(
            matrix, matrix.rows.join(affected_ids, "business_id"), threshold
        )
        unaffected = old_pairs
        for key in _BUSINESS_PAIR_KEYS:
            unaffected = lookup(unaffected, affected_ids.toDF(key), key, "left_anti")
        new_pairs = write_table(
            unaffected.unionByName(_decode_pair_ids(matrix, recomputed)),
            f"{version_dir}/pairs",
        )
        write_table(_diff_pairs(old_pairs, new_pairs), f"{version_dir}/pair_changes")
        report["rater_versions"] = [*versions, _basename(version_dir)]
        write_report(
            spark, version_dir, report | {"raters_compared": matrix.cells.count()}
        )
    return JobOutput(spark, version_dir)


def _basename(path: str) -> str:
    return path.rpartition("/")[2]


def _decode_pair_ids(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    return matrix.name_pairs(pairs).select(*_BUSINESS_PAIR_KEYS, "similarity")


def _diff_pairs(old_pairs: DataFrame, new_pairs: DataFrame) -> DataFrame:
    old = F.col("similarity_before")
    new = F.col("similarity_after")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        old_pairs.withColumnRenamed("similarity", "similarity_before")
        .join(
            new_pairs.withColumnRenamed("similarity", "similarity_after"),
            _BUSINESS_PAIR_KEYS,
            "full",
        )
        .filter(~old.eqNullSafe(new))
        .select(*_BUSINESS_PAIR_KEYS, change_type.alias("outcome"), old, new)
    )
