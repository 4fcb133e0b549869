"""Input loaders shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starweave.operators.matrix import RatingMatrix
from starweave.operators.ratings import RATING_KEYS, latest_ratings, usable_ratings
from starweave.sources.profiles import read_catalog_stars
from starweave.sources.tables import read_table, table_path


def load_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_ratings(read_table(spark, data_dir, "ratings"))


def load_training_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the usable ratings.

    Model fitting scans them only a few times, which is cheaper than materializing a copy.
    """
    return usable_ratings(read_table(spark, data_dir, "ratings"))


def load_rater_matrix(spark: SparkSession, data_dir: str) -> RatingMatrix:
    """Load the binary business-by-user interaction matrix, ignoring star values."""
    return RatingMatrix.by_business(
        read_table(spark, data_dir, "ratings").select(*RATING_KEYS)
    )


def load_star_matrix(spark: SparkSession, data_dir: str) -> RatingMatrix:
    """Load the business-by-user matrix with the latest usable rating in each cell."""
    return RatingMatrix.by_business(
        usable_ratings(read_table(spark, data_dir, "ratings"))
    )


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_catalog_stars(spark, table_path(data_dir, "business_lines"))
