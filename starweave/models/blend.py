"""A linear blend of the user's mean rating, the business's mean rating and the catalog stars."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.scores import clip
from starweave.operators.ratings import ID_COLUMNS, overall_mean
from starweave.plans.scratch import materialize
from starweave.plans.skew import lookup

FEATURE_COLUMNS = ("user_mean", "business_mean", "catalog_stars")


@dataclass(frozen=True)
class LinearBlend:
    """A fitted linear model. Without training rows it has no intercept and always predicts null."""

    intercept: float | None
    weights: dict[str, float]

    def prediction(self) -> Column:
        terms = (weight * F.col(feature) for feature, weight in self.weights.items())
        return clip(sum(terms, F.lit(self.intercept).cast("double")))


def add_features(
    pairs_df: DataFrame, latest_ratings_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Add the feature columns to user-business pairs.

    Missing means default to the global mean, and missing catalog stars to the business's mean.
    """
    latest_ratings_df = materialize(latest_ratings_df)
    for entity, id_col in ID_COLUMNS.items():
        mean_col = f"{entity}_mean"
        pairs_df = lookup(
            pairs_df,
            latest_ratings_df.groupBy(id_col).agg(F.avg("stars").alias(mean_col)),
            id_col,
            "left",
        )
        pairs_df = pairs_df.withColumn(
            mean_col, F.coalesce(mean_col, overall_mean(latest_ratings_df))
        )
    joined_df = lookup(pairs_df, catalog_df, "business_id", "left")
    return joined_df.withColumn(
        "catalog_stars", F.coalesce("catalog_stars", "business_mean")
    )


def fit(training_df: DataFrame, l2_penalty: float = 1.0) -> LinearBlend:
    """Fit a ridge regression of ``stars`` on the unscaled features, with an unpenalized intercept."""
    columns = (*FEATURE_COLUMNS, "stars")
    row_count, means, covariances = training_df.agg(
        F.count("*"),
        F.array(*map(F.avg, columns)),
        F.array(
            *(
                F.array(*(F.covar_pop(feature, column) for column in columns))
                for feature in FEATURE_COLUMNS
            )
        ),
    ).first()
    if not row_count:
        return LinearBlend(None, {})
    scatter_matrix = row_count * np.array(covariances)
    weights = np.linalg.solve(
        scatter_matrix[:, :-1] + l2_penalty * np.eye(len(FEATURE_COLUMNS)),
        scatter_matrix[:, -1],
    )
    intercept = float(means[-1] - weights @ means[:-1])
    return LinearBlend(
        intercept, dict(zip(FEATURE_COLUMNS, weights.tolist(), strict=True))
    )
