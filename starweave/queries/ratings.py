"""Queries for ID indexes, membership sets and statistics of the ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.jobs.reporting import publish_rater_sketches
from starweave.operators import ids, ratings
from starweave.operators.sketches import estimate_raters
from starweave.plans.scratch import scratch_path
from starweave.sources.tables import read_table


def index_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign zero-based indices to users and businesses in order of first appearance."""
    return ids.index_users_and_businesses(read_table(spark, data_dir, "ratings"))


def dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest usable rating for each user-business pair."""
    return ratings.dedupe_ratings(read_table(spark, data_dir, "ratings"))


def business_rater_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's distinct raters in sorted pages of 1,000."""
    pages = ratings.member_pages(
        read_table(spark, data_dir, "ratings"), "business_id", "user_id"
    )
    return pages.withColumnsRenamed(
        {"members": "raters", "member_count": "rater_count"}
    )


def user_business_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sorted array of the distinct businesses that each user rated."""
    return ratings.user_business_sets(read_table(spark, data_dir, "ratings"))


def user_business_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's distinct businesses in the imported ratings, in sorted pages of 1,000."""
    imported = read_table(spark, data_dir, "imported_ratings")
    pages = ratings.member_pages(imported, "user_id", "business_id")
    return pages.withColumnsRenamed(
        {"members": "businesses", "member_count": "business_count"}
    )


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum and mean of each user's latest ratings."""
    latest = ratings.latest_ratings(read_table(spark, data_dir, "ratings"))
    return ratings.rating_stats(latest, "user_id")


def business_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum and mean of each business's latest ratings, and flag low support."""
    latest = ratings.latest_ratings(read_table(spark, data_dir, "ratings"))
    stats = ratings.rating_stats(latest, "business_id")
    return stats.withColumn("low_support", F.col("rating_count") < ratings.MIN_SUPPORT)


def rating_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the rating matrix's sparsity and skew by binning users and businesses by degree."""
    return ratings.degree_profile(read_table(spark, data_dir, "ratings"))


def approx_business_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct raters per business in the table, feed and both, from stored sketches."""
    sources = {
        "stored": read_table(spark, data_dir, "ratings"),
        "feed": read_table(spark, data_dir, "rating_feed"),
    }
    output = publish_rater_sketches(sources, scratch_path(spark, "sketches"))
    return estimate_raters(output.table("sketches"), list(sources))
