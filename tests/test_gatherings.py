"""Tests for pair comparisons grouped by target: correctness against plain Python and shuffle size."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from starweave.functions import packing
from starweave.operators.matrix import RatingMatrix
from tests.disk import measure_shuffle_bytes
from tests.support import create_ratings_df

GROUP_SIZE = 700


@pytest.fixture(scope="module")
def town(spark):
    """Return a matrix, probes and required user pairs. One business spans two slices on each side."""
    rng = random.Random(4)
    ratings_by_user = defaultdict(dict)
    for n in range(280):
        for business in ["inn"] * (n < 270) + [
            f"b{rng.randrange(40)}" for _ in range(n % 9 + 1)
        ]:
            ratings_by_user[f"u{n}"][business] = rng.choice([1.0, 2.5, 3.7, 5.0])
    probe_pairs = [(user, "inn") for user in list(ratings_by_user)[15:]] + [
        ("u0", f"b{n}") for n in range(9)
    ]
    probe_pairs += [
        (f"u{rng.randrange(60)}", f"b{rng.randrange(45)}") for _ in range(150)
    ]
    rows = [
        (user, *cell)
        for user, cells in ratings_by_user.items()
        for cell in cells.items()
    ]
    user_pairs = {
        (user, rater)
        for user, target in probe_pairs
        for rater in ratings_by_user
        if target in ratings_by_user[rater]
    }
    ratings_by_pair = {
        (user, rater): (ratings_by_user[user], ratings_by_user[rater])
        for user, rater in user_pairs
    }
    probes_df = create_ratings_df(spark, [(*pair, None) for pair in probe_pairs])
    return (
        RatingMatrix.by_user(create_ratings_df(spark, rows)),
        probes_df,
        ratings_by_pair,
    )


@pytest.fixture(scope="module")
def club(spark):
    """Return ratings and probes, where the probes pair one business with each of its raters."""
    rows = [
        (f"u{n}", *cell)
        for n in range(GROUP_SIZE)
        for cell in (("club", 5.0), (f"b{n % 50}", 1.0))
    ]
    ratings_df = create_ratings_df(spark, rows)
    return ratings_df, ratings_df.filter("business_id = 'club'")


def measure_shuffle_bytes_per_pair(spark, club, operator):
    ratings_df, probes_df = club

    def run_operator():
        operator(RatingMatrix.by_user(ratings_df), probes_df).toArrow()

    return measure_shuffle_bytes(spark, run_operator) / GROUP_SIZE**2


def test_cell_packing_is_compact_and_lossless():
    sizes = np.array([0, 4, 2, 0, 3])
    codes = np.array([-1, 2**63 - 1, 0, 7, 0, 0, 1, 2, 1 << 33])
    values = np.array([-0.0, 3.7, 1e300, -5e-324, 0.5, 0.5, 1.0, 4.5, 5.0])
    packed = packing.pack_cell_arrays(sizes, codes, values)
    for actual, expected in zip(
        packing.unpack_cells(packed), (sizes, codes, values), strict=True
    ):
        assert actual.tobytes() == expected.tobytes()
    assert len(packed[-1].as_py()) == 11
    packed_empty = packing.pack_cell_arrays(sizes[:1], codes[:0], values[:0])
    assert packing.unpack_cells(packed_empty)[0].tolist() == [0]
