"""Tables maintained incrementally from the rating event stream.

Late events are never dropped, so there is no watermark and state is never evicted. Run these jobs
with the RocksDB state store, as ``build_session`` does, to keep that state off the heap.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starweave.functions.hashing import WIDE_HASHES, HashFamily, minhash
from starweave.functions.times import to_micros, micros_between, utc_day
from starweave.operators.feed import newest_event
from starweave.operators.ratings import (
    MIN_SUPPORT,
    RATING_KEYS,
    has_both_ids,
    rated_pairs,
    usable_ratings,
)
from starweave.plans.ranking import top_k
from starweave.plans.scratch import materialize
from starweave.plans.skew import lookup
from starweave.streaming.sinks import KeyedTable, start_foreach_batch_sink

WATERMARK_DELAY = timedelta(hours=1)

LATEST_RATINGS = KeyedTable(
    "latest_ratings",
    RATING_KEYS,
    "user_id STRING, business_id STRING, stars DOUBLE, rated_at TIMESTAMP, event_id BIGINT, "
    "versions BIGINT",
)
DAILY_STATS = KeyedTable(
    "daily_stats",
    ("business_id", "rated_day"),
    "business_id STRING, rated_day DATE, rating_count BIGINT, stars_total DOUBLE, "
    "mean_stars DOUBLE, late_count BIGINT",
)
SIGNATURES = KeyedTable(
    "signatures",
    ("business_id",),
    "business_id STRING, signature ARRAY<BIGINT>, last_event_id BIGINT",
)
PROMOTIONS = KeyedTable(
    "promotions",
    ("business_id",),
    "business_id STRING, raters_before BIGINT, raters_after BIGINT, promoted_at TIMESTAMP",
)
_NEW_RATERS = KeyedTable(
    "new_raters",
    RATING_KEYS,
    "user_id STRING, business_id STRING, raters_before BIGINT, first_rated_at TIMESTAMP",
)


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Return valid rating events, deduplicated by ``event_id``."""
    return usable_ratings(feed).dropDuplicates(["event_id"])


def track_latest_ratings(
    feed: DataFrame, output_path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``LATEST_RATINGS``: the latest event and event count per user-business pair."""
    updates = (
        deduplicate_events(feed)
        .groupBy(*RATING_KEYS)
        .agg(newest_event().alias("event"), F.count("*").alias("versions"))
        .select(
            *RATING_KEYS, "event.stars", "event.rated_at", "event.event_id", "versions"
        )
    )
    return LATEST_RATINGS.follow(updates, output_path, interval)


def track_daily_stats(
    feed: DataFrame,
    output_path: str,
    interval: str | None = None,
    late_after: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Maintain ``DAILY_STATS``: rating aggregates per business and UTC day of ``rated_at``."""
    is_late = micros_between("rated_at", "received_at") > to_micros(late_after)
    updates = (
        deduplicate_events(feed.filter(F.col("rated_at").isNotNull()))
        .groupBy("business_id", utc_day("rated_at").alias("rated_day"))
        .agg(
            F.count("*").alias("rating_count"),
            F.sum("stars").alias("stars_total"),
            (F.sum("stars") / F.count("*")).alias("mean_stars"),
            F.count_if(is_late).alias("late_count"),
        )
    )
    return DAILY_STATS.follow(updates, output_path, interval)


def track_signatures(
    feed: DataFrame,
    output_path: str,
    interval: str | None = None,
    family: HashFamily = WIDE_HASHES,
) -> StreamingQuery:
    """Maintain ``SIGNATURES``: each business's MinHash over the CRC-32 of its raters' IDs.

    Duplicates do not affect a minimum, so the state is one row per business and no ID dictionary
    is needed.
    """
    updates = (
        feed.filter(has_both_ids())
        .withColumn("number", F.crc32(F.col("user_id").cast("binary")))
        .groupBy("business_id")
        .agg(
            minhash("number", family).alias("signature"),
            F.max("event_id").alias("last_event_id"),
        )
    )
    return SIGNATURES.follow(updates, output_path, interval)


def track_promotions(
    feed: DataFrame,
    ratings: DataFrame,
    output_path: str,
    interval: str | None = None,
    min_support: int = MIN_SUPPORT,
) -> StreamingQuery:
    """Maintain ``PROMOTIONS``: businesses that reach ``min_support`` raters via the feed, and when.

    Only new raters of businesses below ``min_support`` in ``ratings`` are stored. They are kept in
    a table rather than in streaming state because Spark splits skewed join keys only in stateless
    queries. A late event can move a promotion earlier.
    """
    raters = materialize(rated_pairs(usable_ratings(ratings)))
    support = materialize(
        raters.groupBy("business_id").agg(F.count("*").alias("raters_before"))
    )
    has_low_support = F.col("raters_before") < min_support
    existing_raters = materialize(
        lookup(raters, support.filter(has_low_support), "business_id", "left_semi")
    )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        spark = events.sparkSession
        events_with_support = lookup(events, support, "business_id", "left").fillna(
            {"raters_before": 0}
        )
        new_rater_events = lookup(
            events_with_support.filter(has_low_support),
            existing_raters,
            RATING_KEYS,
            "left_anti",
        )
        known_raters = _NEW_RATERS.read(spark, output_path, before=batch_id)
        upserted_raters = _NEW_RATERS.upsert(
            _find_new_or_earlier_raters(new_rater_events, known_raters),
            batch_id,
            output_path,
        )
        affected_businesses = upserted_raters.select("business_id").distinct()
        new_raters = lookup(
            _NEW_RATERS.read(spark, output_path),
            affected_businesses,
            "business_id",
            "left_semi",
        )
        PROMOTIONS.upsert(
            _compute_promotions(new_raters, min_support), batch_id, output_path
        )

    valid_events = usable_ratings(feed).filter(F.col("rated_at").isNotNull())
    return start_foreach_batch_sink(
        valid_events, "append", process_batch, output_path, interval
    )


def _find_new_or_earlier_raters(
    events: DataFrame, known_raters: DataFrame
) -> DataFrame:
    """Return raters that are new or have an earlier ``first_rated_at`` than the stored one."""
    first_ratings = events.groupBy(*RATING_KEYS, "raters_before").agg(
        F.min("rated_at").alias("first_rated_at")
    )
    stored_timestamps = known_raters.select(
        *RATING_KEYS, F.col("first_rated_at").alias("so_far")
    )
    is_new_or_earlier = F.col("so_far").isNull() | (
        F.col("first_rated_at") < F.col("so_far")
    )
    return (
        first_ratings.join(stored_timestamps, list(RATING_KEYS), "left")
        .filter(is_new_or_earlier)
        .drop("so_far")
    )


def _compute_promotions(new_raters: DataFrame, min_support: int) -> DataFrame:
    earliest_raters = top_k(
        new_raters, ["business_id"], ["first_rated_at"], min_support
    )
    threshold_raters = earliest_raters.filter(
        F.col("raters_before") + F.col("place") == min_support
    )
    return threshold_raters.join(
        new_raters.groupBy("business_id").count(), "business_id"
    ).select(
        "business_id",
        "raters_before",
        (F.col("raters_before") + F.col("count")).alias("raters_after"),
        F.col("first_rated_at").alias("promoted_at"),
    )
