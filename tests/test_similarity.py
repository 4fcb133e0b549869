"""Test similarity joins against brute-force all-pairs comparison."""

import random
from collections import defaultdict
from functools import partial
from itertools import combinations
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from starweave.functions.hashing import CLASSIC_HASHES, SEEDED_HASHES, WIDE_HASHES
from starweave.operators import co_rating, minhash, similarity, vector_search
from starweave.operators.bitmaps import MAX_ARRAY_SIZE
from starweave.operators.groups import component_roots, similarity_groups
from starweave.operators.matrix import MAX_UNPAGED_ROW_SIZE, RatingMatrix
from starweave.operators.ratings import rated_pairs
from starweave.plans.concurrency import run_together
from starweave.queries import ratings as rating_queries
from starweave.queries import similarity as queries
from starweave.sources.tables import SCHEMAS, read_table
from tests.support import (
    LARGE_TABLE_SETTINGS,
    get_executed_plan,
    create_df,
    is_finite,
    jaccard,
    parametrize_query,
    build_rater_sets,
    create_ratings_df,
    collect_records,
    brute_force_similar_pairs,
    spark_settings,
    read_table_records,
)


def collect_similarities(pairs):
    return {
        (row.business_id_1, row.business_id_2): row.similarity
        for row in pairs.collect()
    }


@pytest.fixture(scope="module")
def odd_matrix(spark, odd_dir):
    return RatingMatrix.by_business(rated_pairs(read_table(spark, odd_dir, "ratings")))


@pytest.mark.parametrize("threshold", [0.1, 1 / 3, 0.7, 1.0])
def test_jaccard_pairs_match_brute_force(odd_matrix, odd_dir, threshold):
    actual = collect_similarities(
        odd_matrix.name_pairs(similarity.jaccard_pairs(odd_matrix, threshold))
    )
    assert actual == brute_force_similar_pairs(
        build_rater_sets(read_table_records(odd_dir, "ratings")), threshold
    )


@pytest.mark.parametrize("threshold", [0, 1.5])
def test_rejects_out_of_range_threshold(odd_matrix, threshold):
    with pytest.raises(ValueError, match="threshold"):
        similarity.jaccard_pairs(odd_matrix, threshold)


def test_score_requests_handles_paged_and_unpaged_rows(spark):
    paged_size = MAX_UNPAGED_ROW_SIZE + 1
    bounds = {
        "a": (0, paged_size),
        "b": (500, paged_size + 900),
        "c": (490, 520),
        "d": (0, paged_size - 1),
    }
    user_ranges = {
        business: range(*endpoints) for business, endpoints in bounds.items()
    }
    rows = [
        (f"u{n}", business, 4.0)
        for business, user_range in user_ranges.items()
        for n in user_range
    ]
    matrix = RatingMatrix.by_business(create_ratings_df(spark, rows))
    request_pairs = [(left, right) for left in user_ranges for right in user_ranges]
    requests = create_df(
        spark, "business_id_1 STRING, business_id_2 STRING", request_pairs
    )
    expected = {
        (a, b): jaccard(set(user_ranges[a]), set(user_ranges[b]))
        for a, b in request_pairs
    }
    assert collect_similarities(similarity.score_requests(matrix, requests)) == expected
    assert matrix.pages.agg(F.max(F.size("cols"))).first()[0] <= MAX_UNPAGED_ROW_SIZE


def test_large_rows_are_compared_as_64_bit_bitmap_words(spark):
    rng = random.Random(5)
    sizes = {
        "dense": 9000,
        "half": 5000,
        "thin": MAX_ARRAY_SIZE + 1,
        "array": MAX_ARRAY_SIZE,
        "one": 1,
    }
    rater_sets = {
        business: set(rng.sample(range(10_000), size))
        for business, size in sizes.items()
    }
    rows = [
        (f"u{n}", business, 4.0)
        for business, raters in rater_sets.items()
        for n in raters
    ]
    with spark_settings(spark, LARGE_TABLE_SETTINGS):
        matrix = RatingMatrix.by_business(create_ratings_df(spark, rows))
        pairs = matrix.name_pairs(similarity.jaccard_pairs(matrix, 1e-5))
        assert collect_similarities(pairs) == brute_force_similar_pairs(
            rater_sets, 1e-5
        )
    assert matrix.bitmaps.count() < 3 * 10_000 / 60
    assert "explode(array_intersect" not in get_executed_plan(pairs)


@pytest.mark.parametrize("family", [SEEDED_HASHES, WIDE_HASHES, CLASSIC_HASHES])
def test_lsh_has_high_recall_and_no_false_positives(spark, medium_dir, family):
    true_pairs = brute_force_similar_pairs(
        build_rater_sets(read_table_records(medium_dir, "ratings")), 0.5
    )
    ratings = read_table(spark, medium_dir, "ratings")
    actual = collect_similarities(minhash.similar_businesses(ratings, 0.5, family))
    assert actual.items() <= true_pairs.items()
    assert len(actual) >= 0.95 * len(true_pairs)
    assert all(pair in actual for pair, value in true_pairs.items() if value == 1)


def test_lsh_matches_naive_banding_for_any_bucket_size(spark):
    rng = random.Random(8)
    regular_users = [f"u{n}" for n in range(400)]
    raters = {"first": regular_users[:8]}
    raters |= {f"m{n:04}": ["busy", *rng.sample(regular_users, 2)] for n in range(900)}
    rows = [
        (user, business, 4.0) for business, users in raters.items() for user in users
    ]
    user_index = {
        user: n for n, user in enumerate(dict.fromkeys(row[0] for row in rows))
    }
    buckets = defaultdict(list)
    for business, users in raters.items():
        signature = [
            min((a * user_index[user] + b) % CLASSIC_HASHES.modulus for user in users)
            for a, b in zip(CLASSIC_HASHES.multipliers, CLASSIC_HASHES.offsets)
        ]
        for band in range(0, 30, 2):
            buckets[band, signature[band], signature[band + 1]].append(business)
    candidates = {
        pair for members in buckets.values() for pair in combinations(members, 2)
    }
    true_pairs = brute_force_similar_pairs(
        {business: set(users) for business, users in raters.items()}, 0.5
    )
    expected = {pair: value for pair, value in true_pairs.items() if pair in candidates}
    assert (
        sum(len(members) > 256 for members in buckets.values()) > 2
        and expected != true_pairs
    )

    def run(bucket_limit):
        ratings = create_ratings_df(spark, rows)
        return collect_similarities(
            minhash.similar_businesses(ratings, 0.5, CLASSIC_HASHES, 2, bucket_limit)
        )

    for actual in run_together(
        spark, *(partial(run, bucket_limit) for bucket_limit in (3, 256, 10**9))
    ):
        assert actual == expected


@parametrize_query(queries.minhash_similarity_estimate, "medium_dir", "odd_dir")
def test_minhash_signatures_approximate_jaccard_similarity(data_dir, rows):
    rater_sets = build_rater_sets(read_table_records(data_dir, "ratings"))
    expected = {
        row["request_id"]: jaccard(
            rater_sets[row["business_id_1"]], rater_sets[row["business_id_2"]]
        )
        for row in read_table_records(data_dir, "pair_requests")
        if row["business_id_1"] in rater_sets and row["business_id_2"] in rater_sets
    }
    estimates = {row.request_id: row.estimate for row in rows}
    assert len(rows) == len(expected) and estimates.keys() == expected.keys()
    assert all(
        estimates[key] == value for key, value in expected.items() if value in (0, 1)
    )
    abs_errors = [
        abs(estimates[key] - value) for key, value in expected.items() if value
    ]
    assert (
        mean(abs_errors) < 0.08 and mean(error <= 0.25 for error in abs_errors) >= 0.95
    )


@parametrize_query(rating_queries.approx_business_support, "small_dir", "odd_dir")
def test_sketches_are_exact_at_low_cardinality(data_dir, rows):
    stored_raters, feed_raters = (
        build_rater_sets(read_table_records(data_dir, name))
        for name in ("ratings", "rating_feed")
    )
    raters_by_business = {
        key: (stored_raters.get(key, set()), feed_raters.get(key, set()))
        for key in stored_raters | feed_raters
    }
    expected = [
        (key, len(old), len(new), len(old | new))
        for key, (old, new) in raters_by_business.items()
    ]
    assert sorted(map(tuple, rows)) == sorted(expected)


def test_finds_connected_components_of_long_shuffled_chains(spark):
    nodes = random.Random(3).sample(range(10_000), 600)
    chains = [nodes[:500], nodes[500:598], nodes[598:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    edges += [(nodes[0], nodes[0]), edges[0], edges[1][::-1]]
    roots = component_roots(create_df(spark, "a BIGINT, b BIGINT", edges)).collect()
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert sorted(map(tuple, roots)) == sorted(expected)


@pytest.mark.parametrize(("k", "crowd"), [(1, 1000), (3, 1000), (1, 15), (2, 6)])
def test_top_k_similar_is_exact_for_small_k(odd_matrix, odd_dir, k, crowd):
    rater_sets = build_rater_sets(read_table_records(odd_dir, "ratings"))
    expected = []
    for business, raters in rater_sets.items():
        neighbors = [
            neighbor
            for neighbor in rater_sets
            if neighbor != business and raters & rater_sets[neighbor]
        ]
        ranked = sorted(
            (-jaccard(raters, rater_sets[neighbor]), neighbor) for neighbor in neighbors
        )
        expected += [
            (business, rank, neighbor)
            for rank, (_, neighbor) in enumerate(ranked[:k], 1)
        ]
    top_neighbors = co_rating.top_k_similar(odd_matrix, k, crowd)
    actual = odd_matrix.name_rows(top_neighbors, row_1="one", row_2="other")
    assert sorted(
        map(tuple, actual.select("one", "place", "other").collect())
    ) == sorted(expected)


def test_identical_rater_sets_form_group_without_other_neighbors(spark):
    rows = [(user, business, 4.0) for user in "uv" for business in "abc"] + [
        ("w", "d", 1.0)
    ]
    matrix = RatingMatrix.by_business(create_ratings_df(spark, rows))
    groups = matrix.name_rows(
        similarity_groups(matrix, 0.5), row="business", root="group"
    )
    assert sorted(map(tuple, groups.collect())) == [
        (3, 2, business, "a") for business in "abc"
    ]


def check_neighbors_and_get_recall(vector_rows, neighbor_rows, k=5):
    """Validate neighbor ranks, check cosines against the exact matrix, and return recall@k."""
    sorted_rows = sorted(vector_rows, key=lambda row: row["seq"])
    latest_vectors = {row["business_id"]: row["features"] or [] for row in sorted_rows}
    valid_vectors = {
        key: vector
        for key, vector in latest_vectors.items()
        if key is not None
        and len(vector) == 16
        and all(map(is_finite, vector))
        and any(vector)
    }
    index = {key: n for n, key in enumerate(valid_vectors)}
    unit_vectors = np.array(list(valid_vectors.values()), dtype=np.float32).astype(
        float
    )
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -2)
    kth_cosines = np.sort(cosines, axis=1)[:, -k]
    neighbor_lists = {key: [] for key in valid_vectors}
    for row in sorted(neighbor_rows, key=lambda r: r["place"]):
        exact_cosine = cosines[index[row["business_id"]], index[row["neighbor_id"]]]
        assert abs(row["cosine"] - exact_cosine) < 1e-9
        neighbor_lists[row["business_id"]].append((-row["cosine"], row["neighbor_id"]))
        assert row["place"] == len(neighbor_lists[row["business_id"]]) <= k
    assert all(entries == sorted(set(entries)) for entries in neighbor_lists.values())
    hits = sum(
        row["cosine"] >= kth_cosines[index[row["business_id"]]] - 1e-9
        for row in neighbor_rows
    )
    return hits / (k * len(valid_vectors))


@parametrize_query(queries.vector_neighbors, "medium_dir", "odd_dir")
def test_vector_neighbors_query_meets_recall_target(data_dir, rows):
    assert (
        check_neighbors_and_get_recall(
            read_table_records(data_dir, "business_vectors"), rows
        )
        >= 0.9
    )


def test_vector_search_handles_noise_dense_cluster_and_duplicates(spark):
    rng = np.random.default_rng(5)
    noise = rng.normal(size=(600, 16))
    cluster = 1 + rng.normal(size=(600, 16)) / 100
    duplicates = np.tile(noise[0], (600, 1))
    features = np.vstack([noise, cluster, duplicates]).tolist()
    rows = [(n, f"b{n}", vector) for n, vector in enumerate(features)]
    vectors = create_df(spark, SCHEMAS["business_vectors"], rows)

    def search(df):
        neighbors = vector_search.nearest_neighbors(df, 16, bucket_size=32)
        return collect_records(neighbors.orderBy("business_id", "place"))

    inputs = vectors, vectors.repartition(3)
    result, repartitioned_result = run_together(
        spark, *(partial(search, df) for df in inputs)
    )
    assert check_neighbors_and_get_recall(collect_records(vectors), result) >= 0.9
    assert result == repartitioned_result


@pytest.mark.parametrize(
    "limits",
    [
        {"bucket_size": 16, "max_cuts": 0},
        {"bucket_size": 6, "recall": 1.0, "control_points": 150},
    ],
    ids=["a bucket that stays oversized", "a recall that tables do not reach"],
)
def test_vector_search_falls_back_to_blocked_brute_force(spark, limits):
    features = np.random.default_rng(6).normal(size=(150, 16)).tolist()
    rows = [(n, f"b{n}", vector) for n, vector in enumerate(features)]
    vectors = create_df(spark, SCHEMAS["business_vectors"], rows)
    neighbors = vector_search.nearest_neighbors(vectors, 16, **limits)
    assert (
        check_neighbors_and_get_recall(
            collect_records(vectors), collect_records(neighbors)
        )
        == 1
    )
