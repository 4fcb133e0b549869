"""Queries that evaluate prediction accuracy and the quality of the underlying data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.scores import cap_abs_score
from starweave.jobs import validation
from starweave.jobs.reporting import publish_evaluation
from starweave.operators import evaluation, scorers
from starweave.operators.fallback import catalog_gap
from starweave.plans.scratch import scratch_path
from starweave.queries import inputs
from starweave.sources.tables import read_table, read_tables, table_path


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every probe to each scorer's latest prediction for it, or null if there is none."""
    joined = scorers.attach_predictions(*_load_probes_and_scores(spark, data_dir))
    return joined.select("scorer", "seq", "user_id", "business_id", "prediction")


def bound_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw score's absolute value capped at 5, and flag the scores that changed."""
    prediction = cap_abs_score("score")
    was_changed = prediction.isNotNull() & (prediction != F.col("score"))
    return read_table(spark, data_dir, "outside_scores").select(
        "score_id", prediction.alias("prediction"), was_changed.alias("was_changed")
    )


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the report of each scorer's RMSE and five error bands."""
    probes, scores = read_tables(spark, data_dir, "probes", "outside_scores")
    return publish_evaluation(probes, scores, scratch_path(spark, "report")).table(
        "evaluation"
    )


def error_histogram_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorer's error histogram for unseen, low- and sufficient-support businesses."""
    ratings = read_table(spark, data_dir, "ratings")
    return scorers.error_histogram_by_support(
        *_load_probes_and_scores(spark, data_dir), ratings
    )


def support_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's RMSE for catalogue fallback thresholds of 0 to 10 raters."""
    ratings = read_table(spark, data_dir, "ratings")
    catalog = inputs.catalog(spark, data_dir)
    return scorers.support_threshold_sweep(
        *_load_probes_and_scores(spark, data_dir), ratings, catalog
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each scorer's absolute error."""
    return scorers.error_quantiles(*_load_probes_and_scores(spark, data_dir))


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each scorer ranks a user's held-out businesses, which RMSE does not show."""
    return scorers.ranking_quality(*_load_probes_and_scores(spark, data_dir))


def compare_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare user-based and item-based CF with three mean baselines on the same probes."""
    probes = read_table(spark, data_dir, "probes")
    return evaluation.compare_predictors(
        inputs.load_latest_ratings(spark, data_dir), probes
    )


def probe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count probes by status, such as cold start, low support or already in the training set."""
    return evaluation.probe_coverage(*read_tables(spark, data_dir, "ratings", "probes"))


def catalog_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each business's catalogue stars with its mean rating and flag missing fallbacks."""
    return catalog_gap(
        inputs.load_latest_ratings(spark, data_dir), inputs.catalog(spark, data_dir)
    )


def holdout_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the last training line per user-business pair and hold out each user's latest 20%."""
    split_paths = (scratch_path(spark, split) for split in ("train", "probe"))
    output = validation.split_rating_files(
        spark, table_path(data_dir, "train_lines"), *split_paths
    )
    return output.table("split").drop("stars_text")


def backtest_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each feed event from the point-in-time means just before its arrival."""
    tables = read_tables(spark, data_dir, "ratings", "rating_feed")
    return validation.backtest_feed(*tables, scratch_path(spark, "backtest")).table(
        "predictions"
    )


def _load_probes_and_scores(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    probes, scores = read_tables(spark, data_dir, "probes", "outside_scores")
    return probes, scorers.latest_scores(scores)
