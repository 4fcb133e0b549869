"""Test operators built on the layered neighbor graph against brute-force set comparison."""

import random
from collections import Counter, defaultdict
from functools import partial
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starweave.functions.hashing import AffineHashes, make_wide_hashes
from starweave.operators import jaccard_cf, lsh_graph
from starweave.operators.banding import banding_sweep
from starweave.operators.groups import similarity_groups
from starweave.operators.matrix import RatingMatrix
from starweave.operators.neighbor_graph import NeighborGraph
from starweave.plans.concurrency import run_together
from starweave.sources.tables import empty_table
from tests.support import (
    create_df,
    jaccard,
    create_ratings_df,
    brute_force_similar_pairs,
)

# These thresholds give the test graph three and two layers, respectively.
HOT_KEY_THRESHOLDS = (3, 60)
# A small modulus forces frequent hash collisions between users.
COLLIDING_HASHES = AffineHashes(
    make_wide_hashes().multipliers, make_wide_hashes().offsets, 97
)


@pytest.fixture(scope="module")
def stars():
    """Generate a few ratings per business from two guests, bulk accounts and occasional users."""
    rng, stars_by_pair = random.Random(4), {}
    for business_idx in rng.sample(range(1000), 420):
        guests = [
            guest
            for guest, probability in (("a", 0.8), ("z", 0.3))
            if rng.random() < probability
        ]
        bulk_users = [f"bulk{rng.randrange(12)}" for _ in range(rng.choice([0, 0, 1]))]
        count = rng.choice([0, 1, 1, 3])
        occasional_users = [
            f"{rng.choice('du')}{rng.randrange(150)}" for _ in range(count)
        ]
        for user in (*guests, *bulk_users, *occasional_users):
            stars_by_pair[user, f"m{business_idx:03}"] = rng.choice(
                [1.0, 2.5, 3.7, 5.0]
            )
    return stars_by_pair


@pytest.fixture(scope="module")
def sets(stars):
    raters = defaultdict(set)
    for user, business in stars:
        raters[business].add(user)
    return dict(raters)


@pytest.fixture(scope="module")
def ratings(spark, stars):
    return create_ratings_df(spark, [(*pair, value) for pair, value in stars.items()])


@pytest.fixture(scope="module")
def matrix(ratings):
    return RatingMatrix.by_business(ratings)


@pytest.fixture(scope="module")
def probes(spark, stars, sets):
    probe_pairs = [
        *stars,
        *((user, business) for business in sets for user in ("a", "bulk1")),
    ]
    probe_pairs += [
        ("a", "unseen"),
        ("unseen", min(sets)),
        (None, min(sets)),
        ("a", None),
    ]
    return create_ratings_df(spark, [(*pair, None) for pair in probe_pairs])


def build_adjacency_map(pairs):
    adjacency = defaultdict(dict)
    for (left, right), weight in pairs.items():
        adjacency[left][right] = adjacency[right][left] = weight
    return adjacency


def find_lsh_candidate_pairs(stars, rater_sets, hash_family, rows_per_band):
    user_index = {
        user: n for n, user in enumerate(dict.fromkeys(user for user, _ in stars))
    }
    buckets = defaultdict(list)
    for business in sorted(rater_sets):
        signature = [
            min(
                (a * user_index[user] + b) % hash_family.modulus
                for user in rater_sets[business]
            )
            for a, b in zip(hash_family.multipliers, hash_family.offsets)
        ]
        for start in range(0, len(signature), rows_per_band):
            buckets[(start, *signature[start : start + rows_per_band])].append(business)
    return {pair for members in buckets.values() for pair in combinations(members, 2)}


def weighted_mean(user, neighbors, stars):
    return sum(stars[user, n] * weight for n, weight in neighbors.items()) / sum(
        neighbors.values()
    )


def run_for_each_threshold(spark, func):
    return run_together(
        spark,
        *(partial(func, hot_key_threshold) for hot_key_threshold in HOT_KEY_THRESHOLDS),
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5])
def test_layer_deltas_sum_to_jaccard_similarity(spark, matrix, sets, threshold):
    business_ids = {row.row: row.business_id for row in matrix.rows.collect()}
    graphs = run_for_each_threshold(
        spark,
        lambda hot_key_threshold: NeighborGraph.of(
            matrix, threshold, crowd=hot_key_threshold
        ),
    )
    assert graphs[0].depth > 2 and graphs[1].depth <= 2
    expected = brute_force_similar_pairs(sets, threshold)
    for graph in graphs:
        members = defaultdict(list)
        totals = Counter()
        pair_counts = Counter()
        for row in graph.members.collect():
            members[row.node].append(business_ids[row.row])
        for edge in graph.links.collect():
            left_members, right_members = members[edge.node_1], members[edge.node_2]
            assert (len(left_members), len(right_members)) == (
                edge.copies_1,
                edge.copies_2,
            )
            for pair in {
                tuple(sorted((a, b)))
                for a in left_members
                for b in right_members
                if a != b
            }:
                totals[pair] += edge.similarity - edge.replaced
                pair_counts[pair] += edge.replaced == 0
        assert totals == pytest.approx(expected) and set(pair_counts.values()) == {1}


def test_similarity_groups_match_connected_components_and_degrees(spark, matrix, sets):
    adjacency = build_adjacency_map(brute_force_similar_pairs(sets, 0.5))
    expected = {}
    for root in sorted(adjacency):
        component = [] if root in expected else [root]
        for business in component:
            component += adjacency[business].keys() - component
        expected |= {
            business: (root, len(component), len(adjacency[business]))
            for business in component
        }

    def run(hot_key_threshold):
        groups = matrix.name_rows(
            similarity_groups(matrix, 0.5, hot_key_threshold), row="id", root="group"
        )
        return {
            row.id: (row.group, row.group_size, row.link_count)
            for row in groups.collect()
        }

    assert run_for_each_threshold(spark, run) == [expected] * len(HOT_KEY_THRESHOLDS)


def test_relaxed_predictions_match_brute_force(spark, matrix, probes, stars, sets):
    adjacency = build_adjacency_map(brute_force_similar_pairs(sets, 0.3))
    probe_subset = probes.filter(F.coalesce(F.col("business_id") < "m500", F.lit(True)))

    def run(hot_key_threshold):
        return jaccard_cf.predict_relaxed(
            matrix, probe_subset, crowd=hot_key_threshold
        ).collect()

    for rows in run_for_each_threshold(spark, run):
        assert len(rows) == probe_subset.count()
        for row in rows:
            neighbors = adjacency[row.business_id]
            rated_neighbors = {
                n: weight
                for n, weight in neighbors.items()
                if (row.user_id, n) in stars
            }
            expected = (
                weighted_mean(row.user_id, rated_neighbors, stars)
                if rated_neighbors
                else 3.75
            )
            assert (row.rated_neighbors, row.prediction) == (
                len(rated_neighbors),
                pytest.approx(expected),
            )


def test_recommendations_match_brute_force(spark, matrix, stars, sets):
    candidates_by_user = defaultdict(lambda: defaultdict(dict))
    for business, neighbors in build_adjacency_map(
        brute_force_similar_pairs(sets, 0.3)
    ).items():
        for neighbor, weight in neighbors.items():
            for user in sets[neighbor] - sets[business]:
                candidates_by_user[user][business][neighbor] = weight
    expected = {}
    for user, candidates in candidates_by_user.items():
        ranked = sorted(
            (
                -round(weighted_mean(user, weights, stars), 9),
                -round(sum(weights.values()), 9),
                business,
            )
            for business, weights in candidates.items()
        )
        for rank, (neg_prediction, neg_total, business) in enumerate(ranked[:4], 1):
            expected[user, rank] = (
                business,
                pytest.approx(-neg_prediction),
                pytest.approx(-neg_total),
            )

    def run(hot_key_threshold):
        return {
            row[:2]: row[2:]
            for row in jaccard_cf.recommend(
                matrix, 4, crowd=hot_key_threshold
            ).collect()
        }

    assert run_for_each_threshold(spark, run) == [expected] * len(HOT_KEY_THRESHOLDS)


def test_runs_per_request_grow_logarithmically_with_neighbor_count(spark, monkeypatch):
    monkeypatch.setattr(lsh_graph, "RUN_LENGTH", 4)
    monkeypatch.setattr(lsh_graph, "LEAF_ROWS", 8)

    def get_max_run_count(size):
        rows = spark.range(size).toDF("row")
        members = rows.selectExpr(
            "row", "0L AS node", f"{size}L AS copies", "array(7L) AS pattern"
        )
        schema = "node_1 BIGINT, node_2 BIGINT, similarity DOUBLE, replaced DOUBLE"
        hot_key_graph = NeighborGraph(
            members, create_df(spark, schema, [(0, 0, 0.5, 0.0)]), 1
        )
        explicit_pairs = empty_table(
            spark, "row_1 BIGINT, row_2 BIGINT, similarity DOUBLE"
        )
        values = rows.withColumn("value", F.col("row").cast("double"))
        runs = lsh_graph.LshGraph(None, explicit_pairs, hot_key_graph).runs(
            rows.toDF("row_1"), values
        )
        suffix_sum = F.sum(
            F.when(F.col("first") > F.col("row_1"), F.col("total")).otherwise(0)
        )
        actual = (
            runs.groupBy("row_1")
            .agg(F.sum("length"), suffix_sum, F.count("*"))
            .collect()
        )
        expected = [(row, size - 1, sum(range(row + 1, size))) for row in range(size)]
        assert sorted(row[:3] for row in actual) == expected
        return max(row[3] for row in actual)

    tasks = (partial(get_max_run_count, size) for size in (500, 1000, 4000))
    assert run_together(spark, *tasks) == [11, 12, 14]


def test_banding_sweep_matches_brute_force(spark, ratings, stars, sets):
    expected = set()
    for rows_per_band in (2, 5):
        candidates = find_lsh_candidate_pairs(
            stars, sets, COLLIDING_HASHES, rows_per_band
        )
        for threshold_pct in (30, 50):
            true_positives = sum(
                jaccard(sets[left], sets[right]) >= threshold_pct / 100
                for left, right in candidates
            )
            true_pairs = brute_force_similar_pairs(sets, threshold_pct / 100)
            expected.add(
                (
                    rows_per_band,
                    threshold_pct,
                    len(candidates),
                    len(true_pairs),
                    true_positives,
                )
            )

    def run(hot_key_threshold):
        sweep = banding_sweep(
            ratings, COLLIDING_HASHES, (2, 5), (30, 50), hot_key_threshold
        )
        return {row[:5] for row in sweep.collect()}

    assert run_for_each_threshold(spark, run) == [expected] * len(HOT_KEY_THRESHOLDS)
