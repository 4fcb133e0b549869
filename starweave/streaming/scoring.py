"""Streaming rating prediction and error monitoring for logged scores."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starweave.functions.scores import BAND_COLUMNS, error_band, is_finite
from starweave.models import biases
from starweave.models.base import RatingModel
from starweave.operators.ratings import RATING_KEYS
from starweave.operators.scorers import has_score_keys
from starweave.operators.window_matches import count_new_matches
from starweave.plans.scratch import materialize
from starweave.plans.skew import lookup
from starweave.streaming.feed import deduplicate_events
from starweave.streaming.sinks import (
    KeyedTable,
    start_append_sink,
    start_foreach_batch_sink,
)

MATCH_WINDOW = timedelta(days=7)

_PREDICTIONS_SCHEMA = (
    "seq BIGINT, user_id STRING, business_id STRING, prediction DOUBLE"
)
ERROR_SUMS = KeyedTable(
    "daily_errors",
    ("scorer", "rated_day"),
    "scorer STRING, rated_day DATE, match_count BIGINT, squared_errors DOUBLE, "
    + ", ".join(f"{band} BIGINT" for band in BAND_COLUMNS),
)
# Scores and ratings, tagged with the ID of the batch they arrived in. Ratings have a null scorer.
_ARRIVALS = KeyedTable(
    "arrivals",
    (*RATING_KEYS, "scorer", "value", "at", "arrived"),
    "user_id STRING, business_id STRING, scorer STRING, value DOUBLE, at TIMESTAMP, "
    "arrived BIGINT, copies BIGINT",
)


def score_probes(
    probes: DataFrame, model_path: str, output_path: str, interval: str | None = None
) -> StreamingQuery:
    """Append a prediction for each probe, using the bias model loaded when the query starts."""
    model = RatingModel.load(probes.sparkSession, model_path)
    scored_probes = biases.predict(model, probes.select("seq", *RATING_KEYS))
    return start_append_sink(scored_probes, output_path, "predictions", interval)


def predictions(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.schema(_PREDICTIONS_SCHEMA).parquet(f"{output_path}/predictions")


def monitor_errors(
    scores: DataFrame,
    feed: DataFrame,
    output_path: str,
    interval: str | None = None,
    window: timedelta = MATCH_WINDOW,
) -> StreamingQuery:
    """Match each score to subsequent ratings of the same user-business pair within ``window``.

    Either side may arrive arbitrarily late, so both are stored in a table that each batch scans for
    its own keys. Matches are counted rather than enumerated, so heavily skewed keys are tolerated.
    """
    valid_scores = scores.filter(
        has_score_keys() & is_finite("score") & F.col("scored_at").isNotNull()
    )
    events = deduplicate_events(feed.filter(F.col("rated_at").isNotNull()))
    arrivals = valid_scores.select(*RATING_KEYS, "scorer", "score", "scored_at").union(
        events.select(*RATING_KEYS, F.lit(None).cast("string"), "stars", "rated_at")
    )

    def update_error_totals(batch: DataFrame, batch_id: int) -> None:
        error, matches = F.col("error"), F.col("matches")
        band_counts = (
            F.sum(F.when(error_band(error) == band_index, matches).otherwise(0)).alias(
                name
            )
            for band_index, name in enumerate(BAND_COLUMNS)
        )
        new_matches = count_new_matches(
            *_store_batch_and_read_history(batch, batch_id, output_path), window
        )
        batch_totals = new_matches.groupBy(*ERROR_SUMS.keys).agg(
            F.sum(matches).alias("match_count"),
            F.sum(matches * error * error).alias("squared_errors"),
            *band_counts,
        )
        previous_totals = ERROR_SUMS.read(
            batch.sparkSession, output_path, before=batch_id
        )
        sum_exprs = (
            F.sum(name).alias(name)
            for name in batch_totals.drop(*ERROR_SUMS.keys).columns
        )
        totals = (
            batch_totals.unionByName(previous_totals)
            .groupBy(*ERROR_SUMS.keys)
            .agg(*sum_exprs)
        )
        ERROR_SUMS.upsert(totals, batch_id, output_path)

    return start_foreach_batch_sink(
        arrivals, "append", update_error_totals, output_path, interval
    )


def _store_batch_and_read_history(
    batch: DataFrame, batch_id: int, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Store a batch and return the full score and rating history of its user-business pairs."""
    tagged_batch = batch.select("*", F.lit(batch_id).cast("long")).toDF(*_ARRIVALS.keys)
    arrival_counts = tagged_batch.groupBy(*_ARRIVALS.keys).agg(
        F.count("*").alias("copies")
    )
    affected_keys = (
        _ARRIVALS.upsert(arrival_counts, batch_id, output_path)
        .select(*RATING_KEYS)
        .distinct()
    )
    history = _ARRIVALS.read(batch.sparkSession, output_path, before=batch_id + 1)
    history = materialize(lookup(history, affected_keys, RATING_KEYS, "left_semi"))
    history = history.withColumn("is_new", F.col("arrived") == batch_id)
    return (
        history.filter(F.isnotnull("scorer")).withColumnRenamed("value", "score"),
        history.filter(F.isnull("scorer")).withColumnRenamed("value", "stars"),
    )


def daily_errors(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the current match count, RMSE and error band counts per scorer and UTC rating day."""
    rmse = F.sqrt(F.col("squared_errors") / F.col("match_count")).alias("rmse")
    totals = ERROR_SUMS.read(spark, output_path)
    return totals.select(*ERROR_SUMS.keys, "match_count", rmse, *BAND_COLUMNS)
