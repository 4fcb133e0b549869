"""Queries that run each streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starweave.models import biases
from starweave.plans.scratch import scratch_path
from starweave.queries import inputs
from starweave.sources.tables import read_table, stream_table
from starweave.streaming import feed, ingest, scoring


def stream_ingest_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming ingestion and return loaded, skipped and quarantined line counts per file."""
    lines = stream_table(spark, data_dir, "train_lines")
    output = scratch_path(spark, "ingest")
    ingest.ingest_rating_lines(lines, output).awaitTermination()
    return ingest.summarize_files(spark, output)


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating per user and business, handling duplicate and late events."""
    output = scratch_path(spark, "latest")
    feed.track_latest_ratings(
        _read_rating_stream(spark, data_dir), output
    ).awaitTermination()
    return feed.LATEST_RATINGS.read(spark, output)


def stream_business_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rating count, mean rating and late event count for each business."""
    output = scratch_path(spark, "daily")
    feed.track_daily_stats(
        _read_rating_stream(spark, data_dir), output
    ).awaitTermination()
    return feed.DAILY_STATS.read(spark, output)


def stream_support_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return businesses that gain their fourth rater in the feed, with that event's timestamp."""
    ratings = read_table(spark, data_dir, "ratings")
    output = scratch_path(spark, "promotions")
    feed.track_promotions(
        _read_rating_stream(spark, data_dir), ratings, output
    ).awaitTermination()
    return feed.PROMOTIONS.read(spark, output)


def stream_minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's MinHash signature from its raters in the feed."""
    output = scratch_path(spark, "signatures")
    feed.track_signatures(
        _read_rating_stream(spark, data_dir), output
    ).awaitTermination()
    return feed.SIGNATURES.read(spark, output)


def stream_score_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a bias model, then use it to score a stream of probes."""
    model_path = scratch_path(spark, "model")
    output = scratch_path(spark, "answers")
    biases.fit(inputs.load_training_ratings(spark, data_dir)).save(model_path)
    probes = stream_table(spark, data_dir, "probes")
    scoring.score_probes(probes, model_path, output).awaitTermination()
    return scoring.predictions(spark, output)


def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorer's daily RMSE and error bands, measured against subsequent ratings."""
    scores = stream_table(spark, data_dir, "outside_scores")
    output = scratch_path(spark, "monitor")
    scoring.monitor_errors(
        scores, _read_rating_stream(spark, data_dir), output
    ).awaitTermination()
    return scoring.daily_errors(spark, output)


def _read_rating_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "rating_feed")
