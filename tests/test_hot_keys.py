"""Tests on skewed tables, where one hot key accounts for a third of all rows.

The tables are large enough that a self-join on that key (about 10^9 pairs) would not finish.
"""

from functools import partial

import pytest
from pyspark.sql import functions as F

from starweave.functions.hashing import make_wide_hashes
from starweave.operators import co_rating, jaccard_cf, minhash, similarity, sketches
from starweave.operators.banding import banding_sweep
from starweave.operators.groups import similarity_groups
from starweave.operators.matrix import RatingMatrix
from starweave.operators.neighbor_graph import NeighborGraph
from starweave.operators.ratings import latest_ratings, member_pages, rated_pairs
from starweave.plans.concurrency import run_together

HOT_KEY_SIZE = 40_000


def label(prefix, number_col):
    return F.format_string(f"{prefix}%06d", number_col.cast("long"))


@pytest.fixture(scope="module")
def crowd(spark):
    """Return ratings where each user rates the hot business and two more shared with one other user."""
    pair_id = F.floor(F.col("id") / 2)
    businesses = F.array(F.lit("dominant"), label("x", pair_id), label("y", pair_id))
    exploded_ratings = F.explode(F.map_from_arrays(businesses, F.lit([5.0, 1.0, 3.0])))
    ratings_df = spark.range(HOT_KEY_SIZE).select(
        label("u", F.col("id")), exploded_ratings
    )
    return ratings_df.toDF("user_id", "business_id", "stars")


@pytest.fixture(scope="module")
def by_user(crowd):
    return RatingMatrix.by_user(crowd)


@pytest.fixture(scope="module")
def copies(spark):
    """Return a matrix where all businesses share the same two raters and one also has a third."""
    raters = F.explode(F.lit(["a", "b"])).alias("user_id")
    pairs_df = spark.range(HOT_KEY_SIZE).select(
        raters, label("m", F.col("id")).alias("business_id")
    )
    extra_rater_df = spark.sql("SELECT 'c', 'm000000'")
    return RatingMatrix.by_business(
        pairs_df.union(extra_rater_df).withColumn("stars", F.lit(4.0))
    )


def counts(df, *columns):
    return {tuple(row[:-1]): row[-1] for row in df.groupBy(*columns).count().collect()}


def test_exact_similarity_join_handles_hot_key(by_user):
    assert counts(similarity.jaccard_pairs(by_user, 0.5), "similarity") == {
        (1.0,): HOT_KEY_SIZE // 2
    }


def test_correlated_pairs_handles_hot_key(by_user):
    assert counts(co_rating.correlated_pairs(by_user), "shared", "weight") == {
        (3, 1.0): HOT_KEY_SIZE // 2
    }


def test_top_k_similar_limits_candidates_from_hot_key(by_user):
    top_k_df = co_rating.top_k_similar(by_user, 2)
    assert counts(top_k_df, "place", "similarity") == {
        (1, 1.0): HOT_KEY_SIZE,
        (2, 0.2): HOT_KEY_SIZE,
    }


def test_lsh_handles_user_who_rated_every_business(crowd):
    pairs_df = minhash.similar_businesses(
        crowd.toDF("business_id", "user_id", "stars"), 0.5
    )
    assert counts(pairs_df, "similarity") == {(1.0,): HOT_KEY_SIZE // 2}


def test_hot_business_raters_are_split_into_full_pages(crowd):
    pages_df = member_pages(crowd, "business_id", "user_id").filter(
        F.col("business_id") == "dominant"
    )
    assert counts(pages_df, F.size("members"), "member_count") == {
        (1000, HOT_KEY_SIZE): HOT_KEY_SIZE // 1000
    }


def test_hot_business_sketch_is_compact_and_accurate(crowd):
    sketches_df = sketches.rater_sketches(
        crowd.filter(F.col("business_id") == "dominant"), "one"
    )
    assert len(sketches_df.first().sketch) < 9 * 2**sketches.PRECISION
    two_sources_df = sketches_df.union(sketches_df.withColumn("source", F.lit("two")))
    estimates = sketches.estimate_raters(two_sources_df, ["one", "two"]).first()
    assert (
        estimates.one_raters
        == estimates.all_raters
        == pytest.approx(HOT_KEY_SIZE, rel=0.05)
    )


def test_similarity_groups_count_links_between_duplicates_without_materializing_them(
    copies,
):
    groups_df = similarity_groups(copies, 0.5)
    assert counts(groups_df, "group_size", "link_count") == {
        (HOT_KEY_SIZE, HOT_KEY_SIZE - 1): HOT_KEY_SIZE
    }


def test_top_k_similar_with_duplicates(copies):
    top_k_df = co_rating.top_k_similar(copies, 2)
    assert counts(top_k_df, "similarity") == {(1.0,): 2 * HOT_KEY_SIZE - 2, (2 / 3,): 2}


def test_recommendations_with_duplicates(copies):
    recommendations = jaccard_cf.recommend(copies, k=2).orderBy("place").collect()
    assert [row.user_id for row in recommendations] == ["c", "c"]
    assert [row.business_id for row in recommendations] == ["m000001", "m000002"]


def create_two_rater_ratings(spark, second_rater):
    raters = F.explode(F.array(F.lit("busy"), second_rater)).alias("user_id")
    ratings_df = spark.range(HOT_KEY_SIZE).select(
        "id", raters, label("m", F.col("id")), F.lit(4.0)
    )
    return ratings_df.toDF("seq", "user_id", "business_id", "stars")


@pytest.fixture(scope="module")
def near_copies(spark):
    """Return ratings with one shared and one unique rater per business (pairwise Jaccard of 1/3)."""
    return create_two_rater_ratings(spark, label("u", F.col("id")))


@pytest.fixture(scope="module")
def near_matrix(near_copies):
    return RatingMatrix.by_business(near_copies)


def test_similarity_groups_with_near_duplicates(near_matrix):
    groups_df = similarity_groups(near_matrix, 0.3)
    assert counts(groups_df, "group_size", "link_count") == {
        (HOT_KEY_SIZE, HOT_KEY_SIZE - 1): HOT_KEY_SIZE
    }
    assert similarity_groups(near_matrix, 0.5).isEmpty()


def test_predictions_and_recommendations_with_near_duplicates(near_copies, near_matrix):
    predictions_df = jaccard_cf.predict_relaxed(near_matrix, near_copies)
    expected = {(HOT_KEY_SIZE - 1, 4.0): HOT_KEY_SIZE, (0, 3.75): HOT_KEY_SIZE}
    assert counts(predictions_df, "rated_neighbors", "prediction") == expected
    recommendations_df = jaccard_cf.recommend(near_matrix, k=1)
    assert counts(recommendations_df, "business_id") == {
        ("m000000",): HOT_KEY_SIZE - 1,
        ("m000001",): 1,
    }


def test_banding_sweep_counts_near_duplicate_pairs_without_materializing_them(
    near_copies,
):
    loose, strict = sorted(
        banding_sweep(near_copies, make_wide_hashes(), [3], [30, 50]).collect()
    )
    assert (loose.true_pairs, strict.true_pairs) == (
        HOT_KEY_SIZE * (HOT_KEY_SIZE - 1) // 2,
        0,
    )
    assert (
        loose.found_pairs
        == loose.candidate_pairs
        == strict.candidate_pairs
        > HOT_KEY_SIZE**2 / 20
    )


def test_computes_pairs_only_for_changed_business(near_matrix):
    changed_df = near_matrix.rows.filter(F.col("business_id") == "m020000")
    assert (
        similarity.jaccard_pairs_for_rows(near_matrix, changed_df, 0.3).count()
        == HOT_KEY_SIZE - 1
    )


def create_hot_user_ratings(spark, num_businesses):
    """Create ratings where each small business is rated by the hot user and a second user.

    The second user also rates a duplicate of that business and one popular business.
    """
    pair_id = F.floor(F.col("id") / 2)
    base_df = create_two_rater_ratings(spark, label("u", pair_id)).filter(
        F.col("seq") < num_businesses
    )
    popular_df = base_df.filter(F.col("user_id") != "busy").withColumns(
        {
            "seq": F.col("seq") + HOT_KEY_SIZE,
            "business_id": label("x", F.floor(F.col("seq") / 40)),
        }
    )
    return base_df.union(popular_df)


def test_neighbor_graph_with_hot_user_grows_linearly_with_business_count(spark):
    def count_links(size):
        matrix = RatingMatrix.by_business(
            rated_pairs(create_hot_user_ratings(spark, size))
        )
        return NeighborGraph.of(matrix, 0.3).links.count()

    sizes = 1000, 2000, HOT_KEY_SIZE
    link_counts = run_together(spark, *(partial(count_links, size) for size in sizes))
    assert link_counts == [size // 2 + 1 for size in sizes]
