"""Test windowed score-rating match counts against a brute-force reference."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import product

from pyspark.sql import functions as F

from starweave.operators.window_matches import count_new_matches
from tests.support import create_df

COMMON_COLUMNS_SCHEMA = (
    "user_id STRING, business_id STRING, at BIGINT, copies BIGINT, is_new BOOLEAN"
)


def test_counts_match_brute_force_reference(spark):
    rng = random.Random(5)

    def generate_event(*values):
        hour = 6 * rng.randrange(-8, 40)
        is_new = rng.random() < 0.4
        return (
            rng.choice("uuv"),
            rng.choice("mn"),
            hour,
            rng.randint(1, 3),
            is_new,
            *values,
        )

    def create_events_df(value_schema, rows):
        df = create_df(spark, f"{COMMON_COLUMNS_SCHEMA}, {value_schema}", rows)
        return df.withColumn("at", F.timestamp_seconds(3600 * F.col("at")))

    scores = [
        generate_event(rng.choice("ab"), rng.choice([0.5, 3.25, 9.0]))
        for _ in range(150)
    ]
    ratings = [generate_event(rng.choice([1.0, 4.5, 5.0])) for _ in range(150)]
    expected = Counter()
    for score, rating in product(scores, ratings):
        if (
            score[:2] == rating[:2]
            and 0 <= rating[2] - score[2] <= 54
            and (score[4] or rating[4])
        ):
            day = date(1970, 1, 1) + timedelta(days=rating[2] // 24)
            expected[score[5], day, score[6] - rating[5]] += score[3] * rating[3]
    input_dfs = create_events_df(
        "scorer STRING, score DOUBLE", scores
    ), create_events_df("stars DOUBLE", ratings)
    actual = count_new_matches(*input_dfs, timedelta(hours=54)).collect()
    assert {row[:3]: row.matches for row in actual} == expected


def test_counts_billions_of_matches_for_single_join_key(spark):
    num_rows = 100_000
    events_df = spark.range(num_rows).selectExpr(
        *("'u' AS user_id", "'m' AS business_id", "timestamp_seconds(id) AS at"),
        *("1L AS copies", "true AS is_new", "double(id % 2) AS value"),
    )
    scores_df = events_df.withColumnRenamed("value", "score").withColumn(
        "scorer", F.lit("a")
    )
    match_counts_df = count_new_matches(
        scores_df, events_df.withColumnRenamed("value", "stars"), timedelta(days=7)
    )
    assert (
        sum(row.matches for row in match_counts_df.collect())
        == num_rows * (num_rows + 1) // 2
    )
