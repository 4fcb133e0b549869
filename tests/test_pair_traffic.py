"""Test that pairwise operators return exact results without shuffling a row per co-occurrence."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starweave.functions.hashing import AffineHashes
from starweave.operators import co_rating, hit_rate, jaccard_cf, minhash, similarity
from starweave.operators.lsh_graph import LshGraph
from starweave.operators.matrix import RatingMatrix
from starweave.operators.neighbor_graph import NeighborGraph
from tests.disk import measure_shuffle_bytes
from tests.support import (
    build_rater_sets,
    create_ratings_df,
    collect_records,
    brute_force_similar_pairs,
)


@pytest.fixture(scope="module")
def ratings(spark):
    """Generate ratings where each user rates 4 of 40 businesses and most also rate a hub."""
    rng = random.Random(3)
    pairs = [
        (f"u{n}", f"b{business_idx}")
        for n in range(60)
        for business_idx in rng.sample(range(40), 4)
    ]
    pairs += [(f"u{n}", "hub") for n in range(50)]
    return create_ratings_df(
        spark, [(*pair, float(rng.randint(1, 5))) for pair in pairs]
    )


@pytest.fixture(scope="module")
def matrix(ratings):
    return RatingMatrix.by_business(ratings)


@pytest.fixture(scope="module")
def hub_probes(spark):
    return create_ratings_df(spark, [(f"u{n}", "hub", 4.0) for n in range(50, 60)])


def fail_if_called(monkeypatch, target, name):
    monkeypatch.setattr(
        target, name, lambda *_: pytest.fail(f"{name} shuffles rows for each pair")
    )


@pytest.fixture(scope="module")
def strangers(spark):
    """Give each business one rater from each of two groups, so 990,000 pairs co-occur only once."""
    user_id_expr = (
        "explode(array(concat('a', id % 100), concat('b', id DIV 100))) AS user_id"
    )
    cells = spark.range(10_000).selectExpr(user_id_expr, "string(id) AS business_id")
    stars = F.pmod(F.hash("user_id", "business_id"), F.lit(5)) + 1.0
    return RatingMatrix.by_business(cells.withColumn("stars", stars))


def test_correlation_does_not_shuffle_pairs_with_one_shared_rater(spark, strangers):
    def correlate():
        assert co_rating.correlated_pairs(strangers).collect() == []

    assert measure_shuffle_bytes(spark, correlate) < 6 * 990_000


def test_jaccard_pairs_skip_verification_without_hot_keys(ratings, matrix, monkeypatch):
    def collect_similarities(pairs):
        rows = matrix.name_pairs(pairs).collect()
        return {(row.business_id_1, row.business_id_2): row.similarity for row in rows}

    fail_if_called(monkeypatch, similarity, "count_shared")
    expected = brute_force_similar_pairs(
        build_rater_sets(collect_records(ratings)), 0.1
    )
    assert collect_similarities(similarity.jaccard_pairs(matrix, 0.1)) == expected
    hub_pairs = similarity.jaccard_pairs_for_rows(
        matrix, matrix.rows.filter("row_size = 50"), 0.1
    )
    assert (
        collect_similarities(hub_pairs)
        == {pair: value for pair, value in expected.items() if "hub" in pair}
        != {}
    )


def test_jaccard_pairs_with_hot_key_on_one_or_both_sides_are_emitted_once(spark):
    base_ratings = spark.range(3000).selectExpr("string(id % 1500)", "string(id)")
    guest_businesses = spark.range(3000).filter("id % 1500 < 400 OR id < 700")
    all_ratings = base_ratings.union(
        guest_businesses.selectExpr("'guest'", "string(id)")
    ).toDF("user_id", "business_id")
    pairs = similarity.jaccard_pairs(
        RatingMatrix.by_business(all_ratings), 0.5
    ).collect()
    actual = Counter((row.shared, row.similarity) for row in pairs)
    assert actual == {(2, 1.0): 400, (1, 0.5): 300, (1, 1.0): 800}


def test_top_k_does_not_shuffle_pairs_with_one_shared_rater(spark, strangers):
    def search():
        top_neighbors = co_rating.top_k_similar(strangers, 1).collect()
        assert Counter(row.similarity for row in top_neighbors) == {1 / 3: 10_000}

    assert measure_shuffle_bytes(spark, search) < 6 * 990_000


NARROW_HASHES = AffineHashes((3, 5, 7, 11), (1, 2, 3, 4), 13)


@pytest.fixture
def banded_pairs(ratings, monkeypatch):
    """Return expected LSH pairs for narrow hashes; fail if any bucket's pairs are enumerated."""
    signatures = dict(minhash.signatures(ratings, NARROW_HASHES).collect())
    true_pairs = brute_force_similar_pairs(
        build_rater_sets(collect_records(ratings)), 0.1
    )
    original_candidate_pairs = minhash.candidate_pairs

    def guarded_candidate_pairs(members, *columns):
        assert members.isEmpty()
        return original_candidate_pairs(members, *columns)

    monkeypatch.setattr(minhash, "_FEW_CANDIDATES", 0)
    monkeypatch.setattr(minhash, "_CANDIDATES_PER_CELL", 0.1)
    monkeypatch.setattr(minhash, "candidate_pairs", guarded_candidate_pairs)
    expected = {
        (left, right): value
        for (left, right), value in true_pairs.items()
        if signatures[left][:2] == signatures[right][:2]
        or signatures[left][2:] == signatures[right][2:]
    }
    assert 0 < len(expected) < len(true_pairs)
    return expected


def test_lsh_graph_does_not_enumerate_buckets_inflated_by_collisions(
    ratings, banded_pairs
):
    graph = LshGraph.of(
        *minhash.build_matrix_and_signatures(ratings, NARROW_HASHES), 0.1
    )
    rows = graph.matrix.name_pairs(graph.listed).collect()
    actual = [((row.business_id_1, row.business_id_2), row.similarity) for row in rows]
    assert sorted(actual) == sorted(banded_pairs.items())


def test_liked_businesses_filters_probes_using_matrix(spark, matrix):
    liked = [("u55", "hub"), ("u1", "unrated")]
    excluded = [("u1", "hub"), ("stranger", "hub"), (None, "hub"), ("u56", "hub")]
    probes = create_ratings_df(
        spark, [(*pair, 5.0) for pair in liked + excluded] + [("u56", "hub", 1.0)]
    )
    assert sorted(
        map(tuple, hit_rate.liked_businesses(matrix, probes).collect())
    ) == sorted(liked)


def test_cosine_pairs_skip_verification_without_hot_keys(spark, monkeypatch):
    vectors = {
        "a": (3, 4, 0),
        "b": (4, 3, 0),
        "c": (1, 5, 2),
        "d": (0, 1, 5),
        "e": (0, 0, 0),
    }
    cells = [
        (f"u{n}", key, float(vector[n]))
        for key, vector in vectors.items()
        for n in range(3)
    ]
    small_matrix = RatingMatrix.by_business(create_ratings_df(spark, cells))
    fail_if_called(monkeypatch, RatingMatrix, "shared_cells")
    rows = small_matrix.name_pairs(similarity.cosine_pairs(small_matrix, 0.5)).collect()
    unit_vectors = {
        key: np.divide(vectors[key], np.linalg.norm(vectors[key])) for key in "abcd"
    }
    cosines = {
        (left, right): unit_vectors[left] @ unit_vectors[right]
        for left, right in combinations(unit_vectors, 2)
    }
    expected = {pair: value for pair, value in cosines.items() if value >= 0.5}
    assert [row.shared for row in rows] == [3] * len(expected)
    actual = {(row.business_id_1, row.business_id_2): row.cosine for row in rows}
    assert actual == pytest.approx(expected, abs=1e-9)


def test_lsh_join_does_not_enumerate_buckets_inflated_by_collisions(
    ratings, banded_pairs
):
    rows = minhash.similar_businesses(ratings, 0.1, NARROW_HASHES).collect()
    assert sorted((row[:2], row.similarity) for row in rows) == sorted(
        banded_pairs.items()
    )


def test_relaxed_predictions_skip_verification_without_hot_keys(
    ratings, matrix, monkeypatch
):
    fail_if_called(monkeypatch, similarity, "count_shared")
    raters = build_rater_sets(collect_records(ratings))
    edges = [*brute_force_similar_pairs(raters, 0.2)]
    edges += [edge[::-1] for edge in edges]
    rows = jaccard_cf.predict_relaxed(matrix, ratings, 0.2).collect()
    assert any(row.rated_neighbors for row in rows)
    for row in rows:
        neighbors = [dst for src, dst in edges if src == row.business_id]
        assert row.rated_neighbors == sum(
            row.user_id in raters[neighbor] for neighbor in neighbors
        )


def test_recommendations_skip_verification_without_hot_keys(
    ratings, matrix, monkeypatch
):
    fail_if_called(monkeypatch, similarity, "count_shared")
    raters = build_rater_sets(collect_records(ratings))
    edges = [
        edge
        for pair in brute_force_similar_pairs(raters, 0.2)
        for edge in (pair, pair[::-1])
    ]
    expected = {(user, dst) for src, dst in edges for user in raters[src] - raters[dst]}
    rows = jaccard_cf.recommend(matrix, k=41, threshold=0.2).collect()
    assert (
        sorted((row.user_id, row.business_id) for row in rows) == sorted(expected) != []
    )


def test_recommendations_do_not_aggregate_ratings_of_isolated_businesses(
    spark, monkeypatch
):
    isolated_ratings = [(f"u{n}", f"b{n // 4}", 3.0) for n in range(200)]
    connected_ratings = [
        ("u0", "inn", 5.0),
        ("u4", "inn", 2.0),
        ("u4", "pub", 1.0),
        ("u8", "pub", 4.0),
    ]
    request_counts = []
    original_follow = NeighborGraph.follow

    def follow_spy(graph, requests):
        request_counts.append(requests.count())
        return original_follow(graph, requests)

    monkeypatch.setattr(NeighborGraph, "follow", follow_spy)
    recommendations = jaccard_cf.recommend(
        RatingMatrix.by_business(
            create_ratings_df(spark, isolated_ratings + connected_ratings)
        )
    )
    expected = [("u0", 1, "pub", 5.0, 0.333333333), ("u8", 1, "inn", 4.0, 0.333333333)]
    assert sorted(map(tuple, recommendations.collect())) == expected
    assert request_counts == [len(connected_ratings)]
