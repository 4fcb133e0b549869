"""Simple item-based collaborative filtering with binary (0 or 1) weights.

To weight by actual correlations between businesses, use ``pearson_cf`` on a matrix by business.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.operators.matrix import deviation
from starweave.operators.pearson_cf import COLD_START_STARS
from starweave.operators.ratings import rating_stats
from starweave.plans.ranking import top_k
from starweave.plans.scratch import materialize
from starweave.plans.skew import lookup


def predict(
    ratings: DataFrame, probes: DataFrame, default: float = COLD_START_STARS
) -> DataFrame:
    """Add ``prediction``: the user's mean rating, excluding leading uninformative ratings.

    ``ratings`` holds the latest rating per user-business pair. Ordered by business ID, a user's
    leading ratings that equal the probed business's mean get weight 0 and all others get weight 1.
    If none remain, the business's mean is predicted. Only the length of the user's leading run of
    equal ratings matters, which avoids joining each probe to the user's full history.
    """
    ratings = materialize(ratings)
    business_means = rating_stats(ratings, "business_id").select(
        "business_id", "mean_stars"
    )
    enriched = lookup(probes, business_means, "business_id", "left")
    enriched = lookup(enriched, _leading_run_stats(ratings), "user_id", "left")
    mean = F.col("mean_stars")
    count = F.col("rating_count")
    starts_at_mean = deviation("opening_stars", "mean_stars") == 0
    num_skipped = F.when(starts_at_mean, F.col("opening_length")).otherwise(0)
    remaining_mean = F.try_divide(
        F.col("stars_total") - num_skipped * mean, count - num_skipped
    )
    prediction = F.when(mean.isNull() | count.isNull(), default).otherwise(
        F.coalesce(remaining_mean, mean)
    )
    return enriched.select(*probes.columns, prediction.alias("prediction"))


def _leading_run_stats(ratings: DataFrame) -> DataFrame:
    """Return each user's rating count and sum, and the stars and length of their leading run."""
    first_occurrences = ratings.groupBy("user_id", "stars").agg(
        F.min("business_id").alias("debut")
    )
    leading_runs = (
        top_k(first_occurrences, ["user_id"], ["debut"], 2)
        .groupBy("user_id")
        .agg(
            F.max(F.when(F.col("place") == 1, F.col("stars"))).alias("opening_stars"),
            F.max(F.when(F.col("place") == 2, F.col("debut"))).alias("first_change"),
        )
    )
    in_leading_run = F.col("first_change").isNull() | (
        F.col("business_id") < F.col("first_change")
    )
    return (
        lookup(ratings, leading_runs, "user_id")
        .groupBy("user_id", "opening_stars")
        .agg(
            F.count("*").alias("rating_count"),
            F.sum("stars").alias("stars_total"),
            F.count_if(in_leading_run).alias("opening_length"),
        )
    )
