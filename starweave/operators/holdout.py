"""Predictor evaluation without look-ahead bias: temporal holdout and feed replay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.scores import clip
from starweave.operators.feed import EVENT
from starweave.operators.pearson_cf import COLD_START_STARS
from starweave.operators.ratings import (
    RATING_KEYS,
    latest_ratings,
    rating_stats,
    usable_ratings,
)
from starweave.plans.concurrency import run_together
from starweave.plans.ranking import number_rows
from starweave.plans.scratch import materialize
from starweave.plans.skew import lookup
from starweave.plans.timeline import CLOCK_COLUMNS, Timeline, with_logical_clock

HOLDOUT_DIVISOR = 5


def hold_out_latest(ratings: DataFrame, divisor: int = HOLDOUT_DIVISOR) -> DataFrame:
    """Deduplicate ratings and split them into train and probe sets.

    Keeps the latest row by ``line_no`` for each user-business pair and adds ``dataset`` and
    ``support``. The last ``n // divisor`` of a user's n pairs are labeled ``probe`` and the rest
    ``train``, so the sets are disjoint and every probed user has training data. ``support`` is the
    business's number of training rows. Other columns are passed through.
    """
    if divisor < 2:
        raise ValueError("at most one rating in two can be held out")
    latest_row = F.max_by(
        F.struct(*ratings.drop(*RATING_KEYS).columns), "line_no"
    ).alias("last")
    deduped = materialize(
        ratings.groupBy(*RATING_KEYS).agg(latest_row).select(*RATING_KEYS, "last.*")
    )
    numbered = number_rows(deduped, ["line_no"], within=["user_id"])
    is_held_out = F.expr(f"position >= history - history DIV {divisor}")
    split = materialize(
        lookup(
            numbered,
            deduped.groupBy("user_id").agg(F.count("*").alias("history")),
            "user_id",
        )
        .withColumn("dataset", F.when(is_held_out, "probe").otherwise("train"))
        .select(*ratings.columns, "dataset")
    )
    support = F.count_if(F.col("dataset") == "train").alias("support")
    return lookup(split, split.groupBy("business_id").agg(support), "business_id")


def replay_feed(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """Predict each valid event from the point-in-time means just before it arrived.

    Returns ``event_id, stars, user_count, user_mean, support, business_mean, global_mean`` and the
    clipped ``prediction``: the global mean plus the user and business biases. Each event is
    converted to a count delta and a sum delta, so every mean can be computed from running sums
    added to the totals of the stored ratings.
    """
    events = usable_ratings(feed).select(*RATING_KEYS, *EVENT, "received_at").distinct()
    snapshot, events = run_together(
        feed.sparkSession,
        lambda: materialize(latest_ratings(ratings).drop("seq")),
        lambda: with_logical_clock(events, ["received_at", "event_id"]),
    )
    timeline = Timeline.of(materialize(_event_deltas(snapshot, events)))
    for scope, partition_cols in (
        ("global", []),
        ("user", ["user_id"]),
        ("business", ["business_id"]),
    ):
        running_sums = {f"{scope}_count": "added", f"{scope}_total": "gained"}
        timeline = timeline.with_earlier_sums(partition_cols, **running_sums)

    def add_running_mean(
        df: DataFrame, scope: str, count: Column, total: Column
    ) -> DataFrame:
        count = F.col(f"{scope}_count") + F.zeroifnull(count)
        mean = F.try_divide(F.col(f"{scope}_total") + F.zeroifnull(total), count)
        return df.withColumns({f"{scope}_count": count, f"{scope}_mean": mean})

    snapshot_count, snapshot_total = snapshot.agg(F.count("*"), F.sum("stars")).first()
    enriched = add_running_mean(
        timeline.rows, "global", F.lit(snapshot_count), F.lit(snapshot_total or 0.0)
    )
    for scope, key in (("user", "user_id"), ("business", "business_id")):
        joined = lookup(
            enriched, rating_stats(snapshot, key).drop("mean_stars"), key, "left"
        )
        enriched = add_running_mean(
            joined, scope, F.col("rating_count"), F.col("stars_total")
        )
        enriched = enriched.drop("rating_count", "stars_total")
    global_mean = F.coalesce("global_mean", F.lit(COLD_START_STARS))
    user_mean, business_mean = (
        F.coalesce(name, global_mean) for name in ("user_mean", "business_mean")
    )
    return enriched.select(
        *("event_id", "stars", "user_count", "user_mean"),
        F.col("business_count").alias("support"),
        "business_mean",
        global_mean.alias("global_mean"),
        clip(user_mean + business_mean - global_mean).alias("prediction"),
    )


def _event_deltas(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each event's change to the rating count (``added``) and star total (``gained``).

    Both are zero for an out-of-order event that arrives after a newer one for the same pair.
    """
    timeline = Timeline.of(events.withColumn("event", F.struct(*EVENT)))
    with_previous = timeline.with_earlier_maxima(RATING_KEYS, newest="event").rows
    joined = lookup(
        with_previous,
        snapshot.withColumnRenamed("stars", "stored_stars"),
        RATING_KEYS,
        "left",
    )
    previous_stars = F.coalesce("newest.stars", "stored_stars")
    is_latest = F.col("newest").isNull() | (F.col("event") > F.col("newest"))
    return joined.select(
        *(*CLOCK_COLUMNS, *RATING_KEYS, "event_id", "stars"),
        previous_stars.isNull().cast("long").alias("added"),
        F.when(is_latest, F.col("stars") - F.zeroifnull(previous_stars))
        .otherwise(0.0)
        .alias("gained"),
    )
