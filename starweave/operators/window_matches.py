"""Count matches between scores and subsequent ratings without producing a row per match.

Ratings with the same pair, day and stars form a *rating group*, and a score has the same error
against all of them. The number that fall in the score's window is the difference between the
group's running counts at the window's end and start. The row count per pair therefore grows with
the sum of its scores and ratings rather than their product, and the running counts are distributed
across many tasks (see ``plans.timeline``).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.times import to_micros, utc_day
from starweave.operators.ratings import RATING_KEYS
from starweave.plans.scratch import materialize
from starweave.plans.skew import salted_join_by_key, lookup
from starweave.plans.timeline import Timeline, with_logical_clock

_RATING_GROUP_KEYS = (*RATING_KEYS, "rated_day", "stars")
# Sort order of events with the same timestamp, and the sign applied to the running count.
_OPENS, _RATED, _CLOSES = -1, 0, 1


def count_new_matches(
    scores: DataFrame, ratings: DataFrame, window: timedelta
) -> DataFrame:
    """Count ``matches`` with a new score or rating, by ``scorer``, UTC ``rated_day`` and ``error``.

    A score matches the ratings of its pair from its timestamp to ``window`` later, inclusive.
    Both inputs have the pair keys, ``at``, ``copies`` and ``is_new``, with no nulls. Scores also
    have ``scorer`` and ``score``, and ratings have ``stars``. ``ratings`` is read twice.
    """
    ratings = ratings.withColumn("rated_day", utc_day("at"))
    rating_events = ratings.groupBy(*_RATING_GROUP_KEYS, "at").agg(
        F.lit(_RATED).alias("edge"),
        F.sum("copies").alias("rated"),
        F.sum(F.when(F.col("is_new"), F.col("copies"))).alias("newly_rated"),
    )
    boundaries = _window_boundaries(
        scores, materialize(ratings.select(*_RATING_GROUP_KEYS).distinct()), window
    )
    sort_keys = [*_RATING_GROUP_KEYS, "at", "edge", "scorer", "score"]
    events = with_logical_clock(
        boundaries.unionByName(rating_events, allowMissingColumns=True), sort_keys
    )
    timeline = Timeline.of(events).with_earlier_sums(
        _RATING_GROUP_KEYS, seen="rated", newly_seen="newly_rated"
    )
    running_count = F.when(F.col("is_new"), F.col("seen")).otherwise(
        F.col("newly_seen")
    )
    return (
        timeline.rows.filter(F.col("edge") != _RATED)
        .groupBy(
            "scorer", "rated_day", (F.col("score") - F.col("stars")).alias("error")
        )
        .agg(F.sum(F.col("edge") * F.col("copies") * running_count).alias("matches"))
        .filter(F.col("matches") > 0)
    )


def _window_boundaries(
    scores: DataFrame, groups: DataFrame, window: timedelta
) -> DataFrame:
    """Emit the start and end of each score's window for every rating group on a day it overlaps."""
    start = F.col("at")
    end = F.timestamp_micros(F.unix_micros("at") + to_micros(window))
    days = F.explode(F.sequence(utc_day(start), utc_day(end))).alias("rated_day")
    score_days = lookup(
        scores, groups.select(*RATING_KEYS).distinct(), RATING_KEYS, "left_semi"
    ).select("*", days)
    boundaries = F.stack(F.lit(2), start, F.lit(_OPENS), end, F.lit(_CLOSES)).alias(
        "at", "edge"
    )
    joined = salted_join_by_key(
        score_days, groups, [*RATING_KEYS, "rated_day"], member="stars"
    )
    return joined.select(
        *_RATING_GROUP_KEYS, "scorer", "score", "copies", "is_new", boundaries
    )
