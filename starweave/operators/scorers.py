"""Evaluation of logged scores: ``score_id, scorer, user_id, business_id, score``.

Most functions take ``predictions``, the output of ``latest_scores``. Every scorer in that table
appears in the reports, even if it never produced a usable score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.functions.scores import (
    BAND_COLUMNS,
    ERROR_BANDS,
    band_counts,
    error_band,
    is_finite,
    rmse,
)
from starweave.operators.fallback import takes_catalog, with_fallback_inputs
from starweave.operators.ratings import (
    MIN_SUPPORT,
    RATING_KEYS,
    has_both_ids,
    latest_ratings,
    usable_ratings,
    with_support,
)
from starweave.plans.ranking import top_k
from starweave.plans.scratch import materialize
from starweave.plans.skew import lookup, blocked_cross_join

SUPPORT_CLASSES = ("unseen", "low", "enough")


def has_score_keys() -> Column:
    return F.col("scorer").isNotNull() & has_both_ids()


def latest_scores(scores: DataFrame) -> DataFrame:
    """Return each scorer's latest score per pair as ``prediction``, or null if it is not finite."""
    latest_score = F.max_by("score", "score_id")
    grouped = scores.filter(has_score_keys()).groupBy("scorer", *RATING_KEYS)
    return grouped.agg(
        F.when(is_finite(latest_score), latest_score).alias("prediction")
    )


def attach_predictions(probes: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return one row per scorer and probe, with the scorer's ``prediction`` or null."""
    scorer_probes = blocked_cross_join(probes, _distinct_scorers(predictions), "seq")
    return lookup(scorer_probes, predictions, ["scorer", *RATING_KEYS], "left")


def scored_probes(probes: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return one row per scorer and probe that has both ground-truth stars and a prediction."""
    return lookup(
        usable_ratings(probes), predictions.dropna(subset=["prediction"]), RATING_KEYS
    )


def evaluation_report(probes: DataFrame, predictions: DataFrame) -> DataFrame:
    """Report each scorer's scored and unscored probe counts, RMSE and count per error band."""
    metrics = (
        scored_probes(probes, predictions)
        .groupBy("scorer")
        .agg(
            F.count("*").alias("scored_count"),
            rmse(_prediction_error()).alias("rmse"),
            *band_counts(_prediction_error()),
        )
    )
    unscored_count = probes.agg(F.count("*")).scalar() - F.col("scored_count")
    return (
        _distinct_scorers(predictions)
        .join(metrics, "scorer", "left")
        .fillna(0, ["scored_count", *BAND_COLUMNS])
        .select(
            "scorer",
            "scored_count",
            unscored_count.alias("unscored_count"),
            "rmse",
            *BAND_COLUMNS,
        )
    )


def error_histogram_by_support(
    probes: DataFrame, predictions: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Compute the count and share of probes per scorer, support class and error band.

    Empty bins are included.
    """
    unseen, low, sufficient = SUPPORT_CLASSES
    support = F.col("support")
    support_class = (
        F.when(support == 0, unseen)
        .when(support < MIN_SUPPORT, low)
        .otherwise(sufficient)
    )
    counts = (
        with_support(scored_probes(probes, predictions), ratings)
        .groupBy(
            "scorer",
            support_class.alias("support_class"),
            error_band(_prediction_error()).alias("band"),
        )
        .agg(F.count("*").alias("probe_count"))
    )
    class_total = F.sum("probe_count").over(
        Window.partitionBy("scorer", "support_class")
    )
    return (
        _distinct_scorers(predictions)
        .withColumn("support_class", _explode_literals(SUPPORT_CLASSES))
        .withColumn("band", _explode_literals(range(ERROR_BANDS)))
        .join(counts, ["scorer", "support_class", "band"], "left")
        .fillna({"probe_count": 0})
        .withColumn("class_share", F.try_divide("probe_count", class_total))
    )


def support_threshold_sweep(
    probes: DataFrame,
    predictions: DataFrame,
    ratings: DataFrame,
    catalog: DataFrame,
    max_supports: Sequence[int] = range(11),
) -> DataFrame:
    """Compute each scorer's RMSE with a catalogue fallback for up to ``max_support`` raters."""
    uses_fallback = takes_catalog(F.col("max_support") + 1)
    final_prediction = F.when(uses_fallback, F.col("catalog_stars")).otherwise(
        F.col("prediction")
    )
    metrics = (
        with_fallback_inputs(scored_probes(probes, predictions), ratings, catalog)
        .withColumn("max_support", _explode_literals(max_supports))
        .groupBy("scorer", "max_support")
        .agg(
            F.count("*").alias("scored_count"),
            F.count_if(uses_fallback).alias("fallback_count"),
            rmse(final_prediction - F.col("stars")).alias("rmse"),
        )
    )
    return (
        _distinct_scorers(predictions)
        .withColumn("max_support", _explode_literals(max_supports))
        .join(metrics, ["scorer", "max_support"], "left")
        .fillna(0, ["scored_count", "fallback_count"])
    )


def error_quantiles(
    probes: DataFrame,
    predictions: DataFrame,
    percentiles: Sequence[int] = (50, 90, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate each scorer's absolute error quantiles, with rank error at most ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        F.abs(_prediction_error()), [pct / 100 for pct in percentiles], accuracy
    )
    return (
        scored_probes(probes, predictions)
        .groupBy("scorer")
        .agg(F.count("*").alias("scored_count"), quantiles.alias("abs_error"))
        .withColumn("pct", F.lit(list(percentiles)))
        .select("scorer", "scored_count", F.inline(F.arrays_zip("pct", "abs_error")))
        .select("scorer", "pct", "scored_count", "abs_error")
    )


def ranking_quality(probes: DataFrame, predictions: DataFrame, k: int = 5) -> DataFrame:
    """Compute each scorer's mean NDCG at ``k`` and top-1 hit rate.

    Uses the latest probe with positive stars per user and business, and includes only users with
    at least two such probes scored. Only the top of each list is sorted within a single task.
    """
    scored_df = materialize(
        scored_probes(latest_ratings(probes.filter(F.col("stars") > 0)), predictions)
    )
    group_keys = ["scorer", "user_id"]

    def summarize_ranking(order_by: list[Column | str], prefix: str) -> DataFrame:
        discounted_gain = F.when(
            F.col("place") <= k, F.col("stars") / F.log2(F.col("place") + 1)
        )
        return (
            top_k(scored_df, group_keys, order_by, max(k, 2))
            .groupBy(*group_keys)
            .agg(
                F.count("*").alias("length"),
                F.sum(discounted_gain).alias(f"{prefix}_gain"),
                F.min_by("stars", "place").alias(f"{prefix}_first"),
            )
            .filter(F.col("length") >= 2)
            .drop("length")
        )

    is_top_hit = F.col("actual_first") == F.col("ideal_first")
    return (
        summarize_ranking([F.desc("prediction"), "business_id"], "actual")
        .join(summarize_ranking([F.desc("stars")], "ideal"), group_keys)
        .groupBy("scorer")
        .agg(
            F.count("*").alias("user_count"),
            F.avg(F.col("actual_gain") / F.col("ideal_gain")).alias("mean_ndcg"),
            F.avg(is_top_hit.cast("int")).alias("top_hit_rate"),
        )
    )


def _distinct_scorers(predictions: DataFrame) -> DataFrame:
    return predictions.select("scorer").distinct()


def _prediction_error() -> Column:
    return F.col("prediction") - F.col("stars")


def _explode_literals(values: Sequence[int | str]) -> Column:
    return F.explode(F.lit(list(values)))
