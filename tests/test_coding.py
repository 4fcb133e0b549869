"""Tests for the rating matrix, which encodes IDs in sorted batches."""

import random
from statistics import fmean

import pytest

from starweave.operators.matrix import RatingMatrix
from tests.support import LARGE_TABLE_SETTINGS, create_ratings_df, spark_settings


def test_encoding_handles_ids_and_duplicates_spanning_batches_and_partitions(spark):
    rng = random.Random(7)
    pairs = [(f"u{rng.randrange(90)}", f"b{rng.randrange(70)}") for _ in range(300)]
    pairs += [("guest", f"b{n % 80}") for n in range(200)] + [
        (f"ü{n}", "hub") for n in range(150)
    ]
    pairs += [("guest", "hub")] * 200 + [(None, "hub"), ("guest", None)]
    rows = [(*pair, rng.randint(2, 10) / 2) for pair in rng.sample(pairs, len(pairs))]
    latest = {
        (user, business): stars for user, business, stars in rows if user and business
    }
    small_batch_settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    with spark_settings(spark, LARGE_TABLE_SETTINGS | small_batch_settings):
        matrix = RatingMatrix.by_business(create_ratings_df(spark, rows))

    stats_by_axis = []
    for axis, axis_df in enumerate((matrix.cols, matrix.rows)):
        entries = sorted(axis_df.collect(), key=lambda entry: entry[1])
        assert [entry[0] for entry in entries] == sorted(
            {pair[axis] for pair in latest}
        )
        assert len({entry[1] for entry in entries}) == len(entries)
        for key, _, count, mean in entries:
            key_ratings = [stars for pair, stars in latest.items() if pair[axis] == key]
            assert (count, mean) == (
                len(key_ratings),
                pytest.approx(fmean(key_ratings), abs=1e-12),
            )
        stats_by_axis.append({key: stats for key, *stats in entries})
    user_stats, business_stats = stats_by_axis
    expected = [
        (*user_stats[user], *business_stats[business], stars)
        for (user, business), stars in latest.items()
    ]
    cells_df = matrix.cells.select(
        *matrix.cols.columns[1:], *matrix.rows.columns[1:], "stars"
    )
    assert sorted(map(tuple, cells_df.collect())) == sorted(expected)
