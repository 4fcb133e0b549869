"""Business and user similarity queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.hashing import CLASSIC_HASHES, WIDE_HASHES
from starweave.operators import banding, co_rating, minhash, similarity, vector_search
from starweave.operators.groups import similarity_groups
from starweave.operators.jaccard_cf import one_sided_neighbors
from starweave.operators.ratings import rated_pairs
from starweave.plans.scratch import materialize
from starweave.queries import inputs
from starweave.sources.tables import read_table, read_tables

FEATURE_COUNT = 16

_BUSINESS_PAIR_COLUMNS = ("business_id_1", "business_id_2")


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-value MinHash signature of each business's raters with the classic hashes."""
    ratings = read_table(spark, data_dir, "ratings")
    counts = (
        rated_pairs(ratings)
        .groupBy("business_id")
        .agg(F.count("*").alias("rater_count"))
    )
    return counts.join(minhash.signatures(ratings, CLASSIC_HASHES), "business_id")


def lsh_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's LSH bucket and its size for each of the 15 bands."""
    hashes = (
        F.col("hashes")[i].alias(f"hash_{i + 1}") for i in range(minhash.ROWS_PER_BAND)
    )
    return _build_wide_buckets(spark, data_dir).select(
        "business_id", "band", *hashes, "bucket_size"
    )


def lsh_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all business pairs that share an LSH bucket, without verifying their similarity."""
    return minhash.candidate_pairs(_build_wide_buckets(spark, data_dir), "business_id")


def lsh_banding_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure LSH recall and cost for 2, 3 and 5 rows per band against the exact similar pairs."""
    ratings = read_table(spark, data_dir, "ratings")
    return banding.banding_sweep(
        ratings, WIDE_HASHES, band_widths=(2, 3, 5), percents=(30, 50)
    )


def minhash_similarity_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Jaccard similarity of each requested pair from its MinHash signatures."""
    requests, ratings = read_tables(spark, data_dir, "pair_requests", "ratings")
    return minhash.estimate_similarity(requests, minhash.signatures(ratings))


def pair_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Jaccard similarity of each requested pair's rater sets."""
    requests = read_table(spark, data_dir, "pair_requests")
    scored = similarity.score_requests(
        inputs.load_rater_matrix(spark, data_dir), requests
    )
    renames = {"size_1": "raters_1", "size_2": "raters_2", "shared": "shared_raters"}
    return scored.drop(*_BUSINESS_PAIR_COLUMNS).withColumnsRenamed(renames)


def pair_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of each requested pair's feature vectors."""
    vectors, requests = read_tables(
        spark, data_dir, "business_vectors", "pair_requests"
    )
    return vector_search.score_requests(vectors, requests)


def vector_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each business's top 5 neighbours by feature cosine similarity; needs no ratings."""
    vectors = read_table(spark, data_dir, "business_vectors")
    return vector_search.nearest_neighbors(vectors, FEATURE_COUNT)


def similar_businesses_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all business pairs whose rater sets have a Jaccard similarity of at least 0.5."""
    matrix = inputs.load_rater_matrix(spark, data_dir)
    pairs = matrix.name_pairs(
        similarity.jaccard_pairs(matrix, similarity.SIMILARITY_THRESHOLD)
    )
    union_size = (F.col("size_1") + F.col("size_2") - F.col("shared")).alias(
        "all_raters"
    )
    return pairs.select(
        *_BUSINESS_PAIR_COLUMNS,
        F.col("shared").alias("shared_raters"),
        union_size,
        "similarity",
    )


def similar_businesses_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all business pairs whose rating vectors have a cosine similarity of at least 0.5."""
    matrix = inputs.load_star_matrix(spark, data_dir)
    pairs = matrix.name_pairs(
        similarity.cosine_pairs(matrix, similarity.SIMILARITY_THRESHOLD)
    )
    return pairs.select(
        *_BUSINESS_PAIR_COLUMNS, F.col("shared").alias("shared_raters"), "cosine"
    )


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all user pairs with at least three co-rated businesses and Jaccard similarity >= 0.5."""
    matrix = inputs.load_rater_matrix(spark, data_dir).transposed()
    pairs = similarity.jaccard_pairs(
        matrix, similarity.SIMILARITY_THRESHOLD, min_shared=3
    )
    return matrix.name_pairs(pairs).select(
        "user_id_1",
        "user_id_2",
        F.col("shared").alias("shared_businesses"),
        "similarity",
    )


def similar_business_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of similar businesses, each labelled with its smallest ID."""
    matrix = inputs.load_rater_matrix(spark, data_dir)
    components = similarity_groups(matrix, similarity.SIMILARITY_THRESHOLD)
    decoded = matrix.name_rows(components, row="business_id", root="group_id")
    return decoded.select("business_id", "group_id", "group_size", "link_count")


def business_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the strict Jaccard predictor's one-sided neighbour lists from exact pairs."""
    matrix = inputs.load_rater_matrix(spark, data_dir)
    pairs = matrix.name_pairs(
        similarity.jaccard_pairs(matrix, similarity.NEIGHBOR_THRESHOLD)
    )
    return one_sided_neighbors(materialize(pairs))


def top_similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most similar businesses for each business, for a "people also rated" list."""
    matrix = inputs.load_rater_matrix(spark, data_dir)
    top_k = co_rating.top_k_similar(matrix, k=10)
    return matrix.name_rows(top_k, row_1="business_id", row_2="neighbor_id").select(
        "business_id",
        "place",
        "neighbor_id",
        F.col("shared").alias("shared_raters"),
        "similarity",
    )


def business_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of every business pair with at least two shared raters."""
    matrix = inputs.load_star_matrix(spark, data_dir)
    pairs = co_rating.correlated_pairs(matrix, named=True)
    return pairs.toDF(*_BUSINESS_PAIR_COLUMNS, "shared_raters", "weight")


def _build_wide_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = read_table(spark, data_dir, "ratings")
    return minhash.buckets(materialize(minhash.signatures(ratings, WIDE_HASHES)))
