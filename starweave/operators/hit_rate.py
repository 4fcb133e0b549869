"""Top-k ranking metrics for recommendations, evaluated against held-out liked businesses."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.operators.matrix import RatingMatrix
from starweave.operators.ratings import RATING_KEYS, latest_ratings
from starweave.plans.ranking import number_rows, top_k
from starweave.plans.scratch import materialize
from starweave.plans.skew import join_first_n

MIN_LIKED_STARS = 4.0


def liked_businesses(
    matrix: RatingMatrix, probes: DataFrame, min_stars: float = MIN_LIKED_STARS
) -> DataFrame:
    """Return the user-business pairs whose latest probe rating is at least ``min_stars``.

    Users with no ratings in ``matrix`` and pairs already rated in ``matrix`` are excluded.
    """
    liked = matrix.locate(
        latest_ratings(probes).filter(F.col("stars") >= min_stars).select(*RATING_KEYS)
    )
    known_user_likes = liked.filter(F.col("col").isNotNull())
    return known_user_likes.join(matrix.cells, ["row", "col"], "left_anti").select(
        *RATING_KEYS
    )


def recommend_popular(matrix: RatingMatrix, users: DataFrame, k: int = 10) -> DataFrame:
    """Recommend the ``k`` most-rated businesses that each user has not rated.

    Returns ``user_id, place, business_id``. A user with n ratings needs only the top n + k
    businesses as candidates, so the cost scales with the number of ratings.
    """
    popularity = matrix.rows.select(
        "row", "business_id", (-F.col("row_size")).alias("order")
    )
    ranked = number_rows(popularity, ["order", "row"]).withColumn(
        "standing", F.col("position")
    )
    target_users = matrix.cols.join(users, "user_id", "left_semi")
    candidates = join_first_n(target_users, ranked, [], F.col("col_size") + k)
    unrated = candidates.join(matrix.cells, ["row", "col"], "left_anti")
    return top_k(unrated, ["user_id"], ["standing"], k).select(
        "user_id", "place", "business_id"
    )


def hit_rates(
    recs_by_name: Mapping[str, DataFrame], liked: DataFrame, k: int = 10
) -> DataFrame:
    """Compute one row of ranking metrics per recommender.

    ``recs_by_name`` maps each recommender's name to its ``user_id, place, business_id`` rows.
    Metrics are averaged over all users in ``liked``, including those with no recommendations.
    """
    users = liked.groupBy("user_id").agg(F.count("*").alias("liked"))

    def compute_metrics(name: str, recs: DataFrame) -> DataFrame:
        user_recs = recs.select(*RATING_KEYS, "place").join(
            users, "user_id", "left_semi"
        )
        ground_truth = liked.withColumn("hit", F.lit(True))
        labeled = materialize(user_recs.join(ground_truth, list(RATING_KEYS), "left"))
        user_hits = labeled.groupBy("user_id").agg(
            F.count("hit").alias("hits"),
            F.min(F.when(F.col("hit"), F.col("place"))).alias("first"),
        )
        hits = F.coalesce("hits", F.lit(0))
        metrics = users.join(user_hits, "user_id", "left").agg(
            F.count("*").alias("user_count"),
            F.count("hits").alias("served_count"),
            F.coalesce(F.sum(hits), F.lit(0)).alias("hit_count"),
            F.avg(hits / k).alias("mean_precision"),
            F.avg(hits / F.col("liked")).alias("mean_recall"),
            F.avg(F.coalesce(1 / F.col("first"), F.lit(0.0))).alias(
                "mean_reciprocal_rank"
            ),
        )
        coverage = (
            labeled.agg(F.count_distinct("business_id"))
            .scalar()
            .alias("business_count")
        )
        user_count_cols = metrics.columns[:2]
        metric_cols = metrics.columns[2:]
        return metrics.select(
            F.lit(name).alias("recommender"), *user_count_cols, coverage, *metric_cols
        )

    return reduce(
        DataFrame.unionByName,
        (compute_metrics(name, recs) for name, recs in recs_by_name.items()),
    )
