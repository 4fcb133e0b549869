"""MinHash signatures of rater sets, and locality-sensitive hashing (LSH) over them.

Two sets have the same MinHash value with probability equal to their Jaccard similarity s
(Broder 1997). With b bands of r values, they share a bucket with probability 1 - (1 - s^r)^b.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.hashing import SEEDED_HASHES, AffineHashes, HashFamily, minhash
from starweave.operators.ids import index_ids
from starweave.operators.matrix import SIZED_PAIR_COLUMNS, RatingMatrix
from starweave.operators.overlaps import Overlaps
from starweave.operators.ratings import RATING_KEYS, has_both_ids
from starweave.operators.similarity import (
    validate_threshold,
    jaccard_candidates,
    jaccard_pairs_without_skew,
    passes_size_filter,
    verify_jaccard,
)
from starweave.plans.concurrency import run_together
from starweave.plans.scratch import materialize
from starweave.plans.skew import salted_join, lookup

ROWS_PER_BAND = 2
MAX_PAIRED_BUCKET_SIZE = 256

BUCKET_KEYS = ("band", "hashes")

# Verifying one candidate shuffles about as many bytes as two cells do in an exact join.
_CANDIDATES_PER_CELL = 0.5
_FEW_CANDIDATES = 1 << 18


def signatures(ratings: DataFrame, family: HashFamily = SEEDED_HASHES) -> DataFrame:
    """Compute ``business_id, signature``. Duplicate ratings do not affect a MinHash signature.

    Affine families hash each user's index, assigned in order of first appearance. Seeded families
    need no index lookup.
    """
    raters = ratings.filter(has_both_ids())
    if isinstance(family, AffineHashes):
        user_index = (
            index_ids(ratings, "user_id")
            .select("entity_id", "idx")
            .toDF("user_id", "number")
        )
        raters = lookup(raters, user_index, "user_id")
    else:
        raters = raters.withColumn("number", F.xxhash64("user_id"))
    if not raters.isStreaming:
        # A partial signature is far larger than a rating, so keep each business in few partitions.
        raters = raters.select("business_id", "number").repartitionByRange(
            "business_id", "number"
        )
    return raters.groupBy("business_id").agg(
        minhash("number", family).alias("signature")
    )


def buckets(signature_df: DataFrame, rows_per_band: int = ROWS_PER_BAND) -> DataFrame:
    """Explode each ``signature`` into one row per band: ``band, hashes, bucket_size``."""
    exploded_bands = F.posexplode(bands(F.col("signature"), rows_per_band)).alias(
        *BUCKET_KEYS
    )
    return with_bucket_size(signature_df.select("*", exploded_bands).drop("signature"))


def bands(signature: Column, rows_per_band: Column | int) -> Column:
    """Split the signature into consecutive bands of ``rows_per_band`` values."""
    starts = F.sequence(
        F.lit(1), F.size(signature) - rows_per_band + 1, F.lit(rows_per_band)
    )
    return F.transform(starts, lambda start: F.slice(signature, start, rows_per_band))


def with_bucket_size(band_df: DataFrame) -> DataFrame:
    return lookup(
        band_df,
        band_df.groupBy(*BUCKET_KEYS).agg(F.count("*").alias("bucket_size")),
        BUCKET_KEYS,
    )


def candidate_pairs(bucket_df: DataFrame, key: str, *attributes: str) -> DataFrame:
    """Return the pairs that share a bucket, lower key first, with their ``shared_bands`` count.

    The key and attribute columns of the two sides are suffixed with ``_1`` and ``_2``. Large
    buckets are salted so that their pairs are generated across many tasks.
    """
    collisions = bucket_df.select(*BUCKET_KEYS, "bucket_size", key, *attributes).filter(
        "bucket_size > 1"
    )
    names_1, names_2 = (
        [f"{name}_{side}" for name in (key, *attributes)] for side in (1, 2)
    )
    left, right = (
        collisions.toDF(*BUCKET_KEYS, "bucket_size", *names)
        for names in (names_1, names_2)
    )
    return (
        salted_join(left, right, BUCKET_KEYS, size="bucket_size", member=f"{key}_2")
        .filter(F.col(f"{key}_1") < F.col(f"{key}_2"))
        .groupBy(*names_1, *names_2)
        .agg(F.count("*").cast("int").alias("shared_bands"))
    )


def promising_pairs(
    matrix: RatingMatrix,
    signature_df: DataFrame,
    threshold: float,
    rows_per_band: int,
    bucket_df: DataFrame,
) -> DataFrame:
    """Return candidate pairs that share a band, with their sizes.

    The result includes every similar pair in the materialized ``bucket_df``. A hash family with a
    small modulus causes many random collisions, so the candidate count grows quadratically with
    the row count. If there are too many to enumerate, the filter order is reversed: similar pairs
    are found first and then checked for a matching band. Only pairs of two skewed rows (see
    ``Overlaps``) are still generated from the buckets.
    """

    def enumerate_pairs(bucket_members: DataFrame) -> DataFrame:
        pairs = candidate_pairs(bucket_members, "row", "size")
        return pairs.filter(passes_size_filter(threshold)).select(*SIZED_PAIR_COLUMNS)

    num_candidates = (
        bucket_df.agg(F.sum((F.col("bucket_size") - 1) / 2)).first()[0] or 0
    )
    if (
        num_candidates <= _FEW_CANDIDATES
        or num_candidates <= _CANDIDATES_PER_CELL * matrix.cells.count()
    ):
        return enumerate_pairs(bucket_df)
    overlaps = Overlaps.of(matrix)
    similar_pairs = jaccard_pairs_without_skew(overlaps, threshold)
    band_matches = _with_signatures(similar_pairs, signature_df, "row").filter(
        _has_matching_band(rows_per_band)
    )
    skewed_pairs = enumerate_pairs(lookup(bucket_df, overlaps.busy, "row", "left_semi"))
    return materialize(band_matches.select(*SIZED_PAIR_COLUMNS).union(skewed_pairs))


def similar_businesses(
    ratings: DataFrame,
    threshold: float,
    family: HashFamily = SEEDED_HASHES,
    rows_per_band: int = ROWS_PER_BAND,
    max_paired_bucket: int = MAX_PAIRED_BUCKET_SIZE,
) -> DataFrame:
    """Rows of ``business_id_1 < business_id_2, similarity`` for the pairs that LSH finds.

    Those are the pairs that share a band and reach the threshold on their true sets, so no pair is
    false, and equal sets are always found. ``max_paired_bucket`` changes only the plan.
    """
    validate_threshold(threshold)
    matrix, signature_df = build_matrix_and_signatures(ratings, family)
    candidates = matrix.while_paging(
        lambda: _find_lsh_pairs(
            matrix, signature_df, threshold, rows_per_band, max_paired_bucket
        )
    )
    verified_pairs = verify_jaccard(matrix, candidates, threshold)
    return matrix.name_pairs(verified_pairs).select(
        "business_id_1", "business_id_2", "similarity"
    )


def _find_lsh_pairs(
    matrix: RatingMatrix,
    signature_df: DataFrame,
    threshold: float,
    rows_per_band: int,
    max_paired_bucket: int,
) -> DataFrame:
    """Generate LSH candidates, expanding only the small buckets into pairs.

    For oversized buckets, such as those caused by a very active user, the exact join generates
    candidates among their members, and these are filtered to the pairs that share a band.
    """
    sized_signatures = signature_df.select(
        "row", F.col("row_size").alias("size"), "signature"
    )
    bucket_df = materialize(
        buckets(sized_signatures, rows_per_band).filter(F.col("bucket_size") > 1)
    )
    is_oversized = F.col("bucket_size") > max_paired_bucket
    candidates = promising_pairs(
        matrix, signature_df, threshold, rows_per_band, bucket_df.filter(~is_oversized)
    )
    oversized_buckets = bucket_df.filter(is_oversized)
    if not oversized_buckets.isEmpty():
        join_candidates = jaccard_candidates(
            matrix.restricted_to(oversized_buckets), threshold
        )
        band_matches = _with_signatures(join_candidates, signature_df, "row").filter(
            _has_matching_band(rows_per_band)
        )
        candidates = candidates.union(
            band_matches.select(*SIZED_PAIR_COLUMNS)
        ).distinct()
    return candidates


def estimate_similarity(requests: DataFrame, signature_df: DataFrame) -> DataFrame:
    """Add the fraction of matching MinHash values to each request as ``estimate``.

    Requests with an unknown business are dropped.
    """
    signature_pairs = _with_signatures(requests, signature_df, "business_id")
    matches = F.zip_with(
        "signature_1", "signature_2", lambda left, right: left == right
    )
    estimate = F.size(F.array_remove(matches, False)) / F.size("signature_1")
    return signature_pairs.select(*requests.columns, estimate.alias("estimate"))


def build_matrix_and_signatures(
    ratings: DataFrame, family: HashFamily
) -> tuple[RatingMatrix, DataFrame]:
    """Build the matrix of rater sets and the ``signature`` of each of its rows."""
    matrix, signature_df = run_together(
        ratings.sparkSession,
        lambda: RatingMatrix.by_business(ratings.select(*RATING_KEYS)),
        lambda: materialize(signatures(ratings, family)),
    )
    return matrix, signatures_by_row(matrix, signature_df)


def signatures_by_row(matrix: RatingMatrix, signature_df: DataFrame) -> DataFrame:
    """Key the output of ``signatures`` by row code: ``row, row_size, signature``."""
    return matrix.rows.join(signature_df, "business_id").select(
        "row", "row_size", "signature"
    )


def _has_matching_band(rows_per_band: int) -> Column:
    bands_1, bands_2 = (
        bands(F.col(f"signature_{side}"), rows_per_band) for side in (1, 2)
    )
    return F.array_contains(
        F.zip_with(bands_1, bands_2, lambda left, right: left == right), True
    )


def _with_signatures(pairs: DataFrame, signature_df: DataFrame, key: str) -> DataFrame:
    for side in (1, 2):
        lookup_df = signature_df.select(key, "signature").toDF(
            f"{key}_{side}", f"signature_{side}"
        )
        pairs = lookup(pairs, lookup_df, f"{key}_{side}")
    return pairs
