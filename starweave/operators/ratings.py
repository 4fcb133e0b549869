"""Cleaning and describing a rating table: ``seq, user_id, business_id, stars``.

``seq`` is unique and gives the order of arrival. Ids are opaque and compare exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.scores import is_finite
from starweave.plans.ranking import number_rows
from starweave.plans.scratch import materialize
from starweave.plans.skew import lookup

RATING_KEYS = ("user_id", "business_id")
ID_COLUMNS = {"user": "user_id", "business": "business_id"}

# Minimum number of raters for a business's own ratings to be preferred over the catalogue.
MIN_SUPPORT = 4


def has_both_ids() -> Column:
    return F.col("user_id").isNotNull() & F.col("business_id").isNotNull()


def is_usable() -> Column:
    return has_both_ids() & is_finite("stars")


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Filter to rows with both ids and finite stars. Duplicates and out-of-range stars are kept."""
    return ratings.filter(is_usable())


def dedupe_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate usable ratings by user and business, keeping the latest stars.

    Also returns each pair's first and last ``seq`` and its number of versions.
    """
    return (
        usable_ratings(ratings)
        .groupBy(*RATING_KEYS)
        .agg(
            F.max_by("stars", "seq").alias("stars"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count("*").alias("versions"),
        )
    )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest usable rating per user and business, in the ratings table schema."""
    return dedupe_ratings(ratings).select(
        F.col("last_seq").alias("seq"), *RATING_KEYS, "stars"
    )


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct pairs of non-null user and business ids, regardless of stars."""
    return ratings.filter(has_both_ids()).select(*RATING_KEYS).distinct()


def explode_by_kind(df: DataFrame, *columns: str) -> DataFrame:
    """Unpivot each row into a user row and a business row, keyed by ``kind`` and ``entity_id``."""
    entities = [
        F.struct(F.lit(kind).alias("kind"), F.col(key).alias("entity_id"))
        for kind, key in ID_COLUMNS.items()
    ]
    return df.select(F.inline(F.array(*entities)), *columns)


def rating_stats(deduped_ratings: DataFrame, key: str) -> DataFrame:
    """Compute the count, sum and mean of the stars per user or business."""
    return deduped_ratings.groupBy(key).agg(
        F.count("*").alias("rating_count"),
        F.sum("stars").alias("stars_total"),
        (F.sum("stars") / F.count("*")).alias("mean_stars"),
    )


def overall_mean(ratings: DataFrame) -> Column:
    """Return the global mean rating as a scalar subquery that any DataFrame can use."""
    return ratings.agg(F.avg("stars")).scalar()


def business_support(ratings: DataFrame) -> DataFrame:
    """Compute each business's ``support``: its number of distinct raters with a usable rating."""
    raters = rated_pairs(usable_ratings(ratings))
    return raters.groupBy("business_id").agg(F.count("*").alias("support"))


def with_support(df: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add the ``support`` of each row's business, or 0 if the business is null or unrated."""
    return lookup(df, business_support(ratings), "business_id", "left").fillna(
        {"support": 0}
    )


def user_business_sets(ratings: DataFrame) -> DataFrame:
    """Collect each user's businesses into one row. Use ``member_pages`` for unbounded histories."""
    return (
        ratings.filter(has_both_ids())
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_set("business_id")).alias("businesses"))
        .withColumn("business_count", F.size("businesses").cast("long"))
    )


def member_pages(
    ratings: DataFrame, key: str, member: str, page_size: int = 1000
) -> DataFrame:
    """Paginate each key's distinct members in ascending order, so that array sizes stay bounded.

    Returns ``key, page_no, members, member_count``, where the count is the total across all pages.
    """
    numbered = number_rows(rated_pairs(ratings), [member], within=[key])
    page_no = F.floor(F.col("position") / page_size).cast("int").alias("page_no")
    members = F.sort_array(F.collect_list(member)).alias("members")
    pages = numbered.groupBy(key, page_no).agg(members)
    return lookup(
        pages, numbered.groupBy(key).agg(F.count("*").alias("member_count")), key
    )


def degree_profile(ratings: DataFrame) -> DataFrame:
    """Bin users and businesses by degree (number of distinct neighbours), in powers of two."""
    degrees = explode_by_kind(rated_pairs(ratings)).groupBy("kind", "entity_id").count()
    highest_bit = F.expr("shiftleft(1L, length(bin(`count`)) - 1)")
    bins = materialize(
        degrees.groupBy("kind", highest_bit.alias("degree_from")).agg(
            F.count("*").alias("entity_count"),
            F.sum("count").alias("pair_count"),
            F.max("count").alias("max_degree"),
        )
    )
    total_pairs = bins.filter(F.col("kind") == "user").agg(F.sum("pair_count")).scalar()
    return bins.withColumn("pair_share", F.col("pair_count") / total_pairs)
