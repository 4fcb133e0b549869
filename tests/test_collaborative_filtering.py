"""Tests for the neighborhood predictors, covering a hand-computed example and each code path."""

import random
from functools import partial

import pytest
from starweave.operators import blocked_pearson, item_cf, jaccard_cf, similarity
from starweave.operators.matrix import RatingMatrix
from starweave.operators.ratings import latest_ratings
from starweave.queries import inputs
from starweave.sources.tables import read_table
from tests.support import create_ratings_df

# User, business and stars, in order of arrival. The last rating replaces the second.
RATINGS = """
    a m1 5, a m2 3, a m3 4, b m1 4, b m2 2, b m3 5, b m4 1, z m1 3, z m2 5, z m3 4,
    c m2 4, c m3 2, c m4 4, e m3 1, e m4 4, d m5 4, d m6 4, f m6 2, a m2 1
"""
PROBES = "c m1 3, a m4 1, z m4 5, e m2 4, f m5 2, d m2 5, a m9 5, q m3 1"


def parse_ratings(spark, text):
    fields = (entry.split() for entry in text.split(","))
    return create_ratings_df(
        spark, [(user, business, float(stars)) for user, business, stars in fields]
    )


def assert_predictions_match(predictions_df, expected):
    predictions = [row.prediction for row in predictions_df.orderBy("seq").collect()]
    assert predictions == pytest.approx(expected, abs=1e-6)


@pytest.fixture(scope="module")
def latest(spark):
    return latest_ratings(parse_ratings(spark, RATINGS))


@pytest.fixture(scope="module")
def probes(spark):
    return parse_ratings(spark, PROBES)


@pytest.fixture(scope="module")
def matrix(latest):
    return RatingMatrix.by_business(latest)


def test_simple_item_predictor_skips_leading_ratings_equal_to_the_mean(latest, probes):
    assert_predictions_match(
        item_cf.predict(latest, probes), [3, 10 / 3, 4.5, 2.5, 2, 4, 3.5, 3.5]
    )


def test_strict_jaccard_predictor_falls_back_to_default_for_late_sorting_user_id(
    latest, matrix, probes
):
    pairs_df = matrix.name_pairs(similarity.jaccard_pairs(matrix, 0.3))
    neighbors_df = jaccard_cf.one_sided_neighbors(pairs_df)
    predictions_df = jaccard_cf.predict_strict(latest, probes, neighbors_df)
    assert_predictions_match(
        predictions_df, [3.111111, 2.8, 3.75, 2, 2, 3.75, 3.75, 3.75]
    )


def test_relaxed_jaccard_predictor_ignores_id_sort_order(matrix, probes):
    expected = [3.111111, 2.8, 4.4, 2, 2, 3.75, 3.75, 3.75]
    assert_predictions_match(jaccard_cf.predict_relaxed(matrix, probes), expected)


def test_leading_ratings_match_mean_despite_floating_point_error(spark):
    ratings_df = parse_ratings(spark, "x t 3.7, y t 3.7, z t 3.7, u a 3.7, u b 1")
    assert_predictions_match(
        item_cf.predict(ratings_df, parse_ratings(spark, "u t 3")), [1.0]
    )


@pytest.fixture(scope="module")
def odd_matrix(spark, odd_dir):
    return inputs.load_star_matrix(spark, odd_dir)


@pytest.fixture(scope="module")
def odd_probes(spark, odd_dir):
    return read_table(spark, odd_dir, "probes").drop("stars")


SMALL_HOT_KEY_THRESHOLDS = (4, 15)


@pytest.mark.parametrize("rows_per_block", [1, 12])
def test_each_block_emits_only_top_neighbors_and_breaks_ties_by_lower_id(
    spark, rows_per_block, monkeypatch
):
    monkeypatch.setattr(blocked_pearson, "ROWS_PER_BLOCK", rows_per_block)
    stars_by_user = {f"u{n:02}": (1.0, 5.0) if n else (5.0, 1.0) for n in range(12)}
    rows = [
        (user, *rating)
        for user, stars in stars_by_user.items()
        for rating in zip("ab", stars)
    ]
    user_matrix = RatingMatrix.by_user(create_ratings_df(spark, rows))
    probes_df = user_matrix.locate(
        create_ratings_df(spark, [("u09", "a", None), ("u00", "a", None)])
    )
    targets_df = probes_df.select("row", "col", "col_size").toDF(
        "row_1", "target", "target_size"
    )
    neighbors_df = blocked_pearson.top_neighbors_by_block(user_matrix, targets_df, 3)
    decoded_df = user_matrix.name_rows(neighbors_df, row_1="user", row_2="ally").select(
        "user", "ally", "weight"
    )
    actual = sorted(map(tuple, decoded_df.collect()))
    assert actual[:4] == [
        ("u00", "u00", 1.0),
        *(("u09", f"u0{n}", 1.0) for n in (1, 2, 3)),
    ]
    assert (len(actual) == 4) == (rows_per_block == 12)
