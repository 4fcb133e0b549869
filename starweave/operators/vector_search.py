"""Cosine similarity search over dense business feature vectors: ``seq, business_id, features``."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.scores import DECIMALS, settle
from starweave.functions.vectors import (
    top_k_per_row,
    dot,
    from_matrix,
    is_valid_norm,
    mean_vector,
    norm,
    to_matrix,
)
from starweave.plans.ranking import top_k, with_ordered_code
from starweave.plans.scratch import materialize
from starweave.plans.skew import explode_salts, lookup, salt_count
from starweave.sources.tables import empty_table

_MATCHES_SCHEMA = "point BIGINT, neighbor BIGINT, cosine DOUBLE"
# Vectors are shuffled as given, usually in single precision, and normalized only where used.
_POINT_COLUMNS = ("point", "features", "norm")
_INITIAL_TABLE_COUNT = 8
# A bucket is split again once it exceeds this multiple of the target size.
_BUCKET_SLACK = 8


def latest_vectors(vectors: DataFrame) -> DataFrame:
    """Return each business's latest ``features`` and their ``norm``, dropping invalid norms."""
    return (
        vectors.filter(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(F.max_by("features", "seq").alias("features"))
        .withColumn("norm", norm("features"))
        .filter(is_valid_norm(F.col("norm")))
    )


def score_requests(vectors: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``cosine`` to business pairs; null unless both have vectors of the same dimension."""
    latest = materialize(latest_vectors(vectors))
    pairs = requests
    for side in (1, 2):
        renamed = latest.toDF(*(f"{name}_{side}" for name in latest.columns))
        pairs = lookup(pairs, renamed, f"business_id_{side}", "left")
    cosine = dot("features_1", "features_2") / (F.col("norm_1") * F.col("norm_2"))
    return pairs.select(*requests.columns, settle(cosine).alias("cosine"))


def nearest_neighbors(
    vectors: DataFrame,
    dimensions: int,
    k: int = 5,
    recall: float = 0.96,
    bucket_size: int = 256,
    control_points: int = 400,
    max_cuts: int = 12,
) -> DataFrame:
    """Find each business's ``k`` nearest neighbours: ``business_id, neighbor_id, place, cosine``.

    Random hyperplane LSH (Charikar 2002) splits the vectors into buckets, each searched by brute
    force. A bucket that is still too large after ``max_cuts`` splits is searched in block pairs.
    Hash tables are added until the target ``recall`` is reached. Recall is measured against exact
    results for ``control_points`` vectors sampled by hash; 400 give a standard error of at most
    about 0.01. If more tables would cost more than comparing all blocks, the search falls back to
    that, so the target is always met. Cosines are exact and results are deterministic.
    """
    if bucket_size <= k:
        raise ValueError("a bucket must have room for a point and its k neighbours")
    valid_vectors = latest_vectors(vectors).filter(F.size("features") == dimensions)
    points = materialize(with_ordered_code(valid_vectors, "business_id", "point"))
    unit = _unit_vector(dimensions)
    # Hyperplanes cannot separate identical directions, and only the first k + 1 can be neighbours.
    normalized = points.select(
        *_POINT_COLUMNS, unit.cast("array<float>").alias("direction")
    )
    indexed = materialize(top_k(normalized, ["direction"], ["point"], k + 1))
    normalized, indexed = (df.withColumn("unit", unit) for df in (normalized, indexed))
    ground_truth = materialize(
        _sample_ground_truth(indexed.select("point", "unit"), k, control_points)
    )
    candidates = indexed.select(*_POINT_COLUMNS)
    knn = _search_until_recall(
        candidates, ground_truth, dimensions, k, recall, bucket_size, max_cuts
    )
    matches = knn.unionByName(_matches_for_duplicates(normalized, indexed, k))
    ids = points.select("point", "business_id")
    with_ids = lookup(
        lookup(matches, ids, "point"), ids.toDF("neighbor", "neighbor_id"), "neighbor"
    )
    return with_ids.select("business_id", "neighbor_id", "place", "cosine")


def _unit_vector(dimensions: int) -> Column:
    return F.array(*(F.col("features")[i] / F.col("norm") for i in range(dimensions)))


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_k(matches, ["point"], [F.desc("cosine"), "neighbor"], k)


def _matches_for_duplicates(points: DataFrame, indexed: DataFrame, k: int) -> DataFrame:
    first_k = indexed.filter(F.col("place") <= k).select("direction", "point", "unit")
    duplicates = points.join(indexed, "point", "left_anti")
    pairs = lookup(
        duplicates, first_k.toDF("direction", "neighbor", "other"), "direction"
    )
    cosine = settle(dot("unit", "other"))
    return _top_k_matches(pairs.select("point", "neighbor", cosine.alias("cosine")), k)


def _search_until_recall(
    points: DataFrame,
    ground_truth: DataFrame,
    dimensions: int,
    k: int,
    recall: float,
    bucket_size: int,
    max_cuts: int,
) -> DataFrame:
    top_matches = empty_table(points.sparkSession, _MATCHES_SCHEMA)
    table_ids = range(_INITIAL_TABLE_COUNT)

    def search_bucket(bucket: pa.Table) -> pa.Table:
        unit_vectors = (
            to_matrix(bucket["features"]) / bucket["norm"].to_numpy()[:, None]
        )
        sorted_points = bucket.append_column("unit", from_matrix(unit_vectors)).sort_by(
            "point"
        )
        return pa.Table.from_batches(
            [_brute_force_knn(sorted_points, sorted_points, k)]
        )

    while True:
        bucketed = _assign_buckets(points, table_ids, dimensions, bucket_size, max_cuts)
        matches = bucketed.groupBy("bucket").applyInArrow(
            search_bucket, _MATCHES_SCHEMA
        )
        # Repartition by point so that deduplication and ranking share one shuffle.
        by_point = matches.unionByName(top_matches.drop("place")).repartition("point")
        by_pair = by_point.groupBy("point", "neighbor")
        top_matches = materialize(
            _top_k_matches(by_pair.agg(F.max("cosine").alias("cosine")), k)
        )
        if max_cuts == 0 or _measure_recall(top_matches, ground_truth) >= recall:
            return top_matches
        if 2 * table_ids.stop * bucket_size < points.count():
            table_ids = range(table_ids.stop, 2 * table_ids.stop)
        else:
            table_ids, max_cuts = range(1), 0


def _brute_force_knn(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, k: int
) -> pa.RecordBatch:
    query_ids = queries["point"].to_numpy()
    candidate_ids = candidates["point"].to_numpy()
    cosines = (to_matrix(queries["unit"]) @ to_matrix(candidates["unit"]).T).round(
        DECIMALS
    )
    cosines[query_ids[:, None] == candidate_ids] = -np.inf
    rows, cols, values = top_k_per_row(cosines, k)
    return pa.record_batch(
        {"point": query_ids[rows], "neighbor": candidate_ids[cols], "cosine": values}
    )


def _sample_ground_truth(points: DataFrame, k: int, sample_size: int) -> DataFrame:
    """Return the exact neighbour count and lowest neighbour cosine for a sample of points."""
    # Ordering by the vector's hash makes the sample deterministic.
    sample = points.orderBy(F.xxhash64("unit"), "point").limit(sample_size).toArrow()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _brute_force_knn(sample, batch, k) for batch in batches if batch.num_rows
        )

    exact = _top_k_matches(points.mapInArrow(search_partition, _MATCHES_SCHEMA), k)
    return exact.groupBy("point").agg(
        F.count("*").alias("wanted"), F.min("cosine").alias("bar")
    )


def _measure_recall(matches: DataFrame, ground_truth: DataFrame) -> float:
    is_hit = F.col("cosine") >= F.col("bar") - 10**-DECIMALS
    expected, hits = (
        ground_truth.join(
            matches.join(ground_truth, "point", "left_semi"), "point", "left"
        )
        .groupBy("point", "wanted")
        .agg(F.count_if(is_hit).alias("hits"))
        .agg(F.sum("wanted"), F.sum("hits"))
        .first()
    )
    return hits / expected if expected else 1.0


def _assign_buckets(
    points: DataFrame,
    table_ids: range,
    dimensions: int,
    bucket_size: int,
    max_cuts: int,
) -> DataFrame:
    """Assign each point to a ``bucket`` of bounded size in every hash table.

    Each table starts as a single bucket. An oversized bucket is split by hyperplanes through its
    centroid, so dense clusters are partitioned as well as uniformly distributed vectors.
    """
    pending = points.withColumn(
        "bucket", F.explode(F.lit(list(table_ids)).cast("array<long>"))
    )
    centroid = F.transform(mean_vector("unit", dimensions), settle)
    num_splits = salt_count(F.col("size"), bucket_size)
    assigned = []
    for depth in itertools.count():
        oversized = materialize(
            pending.withColumn("unit", _unit_vector(dimensions))
            .groupBy("bucket")
            .agg(F.count("*").alias("size"), centroid.alias("centre"))
            .filter(F.col("size") > bucket_size * _BUCKET_SLACK)
        )
        if oversized.isEmpty():
            break
        if depth:
            assigned.append(lookup(pending, oversized, "bucket", "left_anti"))
        to_split = lookup(pending, oversized, "bucket").withColumn(
            "unit", _unit_vector(dimensions)
        )
        if depth == max_cuts:
            pending = _split_into_block_pairs(to_split, num_splits).select(
                pending.columns
            )
            break
        rehashed = to_split.withColumn(
            "bucket", F.xxhash64("bucket", _hyperplane_hash(num_splits))
        )
        pending = materialize(rehashed.select(pending.columns))
    return reduce(DataFrame.unionByName, assigned, pending)


def _split_into_block_pairs(points: DataFrame, num_blocks: Column) -> DataFrame:
    """Split each bucket into one bucket per pair of blocks, so all its points are still compared."""
    block = F.pmod(F.xxhash64("point"), num_blocks)
    pair_hash = F.xxhash64(
        "bucket", F.least(block, "other"), F.greatest(block, "other")
    )
    return points.withColumn("other", explode_salts(num_blocks)).withColumn(
        "bucket", pair_hash
    )


def _hyperplane_hash(num_splits: Column) -> Column:
    """Return a hash with one bit per random hyperplane. The bucket id seeds the hyperplanes."""

    @F.arrow_udf("long")
    def hash_vectors(
        buckets: pa.Array, vectors: pa.Array, centroids: pa.Array, num_planes: pa.Array
    ) -> pa.Array:
        centered = to_matrix(vectors) - to_matrix(centroids)
        seeds = buckets.to_numpy().view(np.uint64)
        plane_counts = num_planes.to_numpy()
        order = seeds.argsort()
        hashes = np.empty(len(seeds), dtype=np.int64)
        for indices in np.split(order, np.flatnonzero(np.diff(seeds[order])) + 1):
            rng = np.random.default_rng(seeds[indices[0]])
            num_bits = plane_counts[indices[0]]
            normals = rng.standard_normal((centered.shape[1], num_bits))
            hashes[indices] = (centered[indices] @ normals > 0) @ (
                1 << np.arange(num_bits)
            )
        return pa.array(hashes)

    return hash_vectors("bucket", "unit", "centre", F.ceil(F.log2(num_splits)))
