"""Convergence metrics for ALS, using a deterministic initialization other tools can reproduce."""

from __future__ import annotations

from functools import reduce
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.scores import cap_abs_score, rmse
from starweave.models import als
from starweave.models.base import RatingModel
from starweave.models.tiles import RATINGS_PER_TILE, SquaredError, Tiles
from starweave.operators.ratings import usable_ratings
from starweave.plans.scratch import materialize, rolling_tables

_INIT_MODULI = (7, 11)
_RANK = 1 + len(_INIT_MODULI)
_FACTOR_COLUMNS = ("user_factors", "business_factors")
_MAX_SEQ = 2**63 - 1


def loss_curve(
    ratings: DataFrame,
    probes: DataFrame,
    iterations: int = als.DEFAULTS.iterations,
    regularization: float = als.DEFAULTS.regularization,
    ratings_per_tile: int = RATINGS_PER_TILE,
) -> DataFrame:
    """Return the loss, training RMSE and held-out RMSE after each iteration of a rank-3 fit.

    A user whose first ``seq`` is s is initialized to (1, (s mod 7) / 7, (s mod 11) / 11). The
    ratings are tiled once, and each user tile sums its training errors as it is solved.
    """
    ratings_with_seq = ratings.withColumn("seq", F.coalesce("seq", F.lit(_MAX_SEQ)))
    tiles = Tiles.of(
        ratings_with_seq, ratings_per_tile, labels={"user": "seq"}, rank=_RANK
    )
    initial = tiles.users.assign(_initial_factors)
    objective = SquaredError(_RANK, regularization)
    with rolling_tables(keep=2 * iterations) as store:
        steps = islice(
            tiles.iterate(initial, objective, _compute_loss_terms, store), iterations
        )
        user_factors, business_factors, metric_getters = zip(*steps, strict=True)
        loss_terms = (
            get_metrics().withColumn("iteration", F.lit(iteration))
            for iteration, get_metrics in enumerate(metric_getters, 1)
        )
        squared_errors, squared_norms = (
            F.sum(F.col("sums")[index]) for index in range(2)
        )
        train_metrics = (
            reduce(DataFrame.union, loss_terms)
            .groupBy("iteration")
            .agg(
                (squared_errors + regularization * squared_norms).alias("loss"),
                F.sqrt(squared_errors / tiles.rating_count).alias("train_rmse"),
            )
        )
        history = RatingModel(
            {"rank": _RANK},
            tiles.users.histories(user_factors, _RANK),
            tiles.businesses.histories(business_factors, _RANK),
        )
        iteration_range = ratings.sparkSession.range(1, iterations + 1, numPartitions=1)
        all_iterations = iteration_range.select(
            F.col("id").cast("int").alias("iteration")
        )
        train_curve = all_iterations.join(train_metrics, "iteration", "left").fillna(
            {"loss": 0.0}
        )
        held_out_curve = _held_out_errors(history, probes, iterations)
        return materialize(train_curve.join(held_out_curve, "iteration", "left"))


def _initial_factors(first_seq: np.ndarray) -> np.ndarray:
    fractions = (first_seq % modulus / modulus for modulus in _INIT_MODULI)
    return np.column_stack([np.ones(len(first_seq)), *fractions])


def _compute_loss_terms(tile: dict, own: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Sum the squared errors and the squared user and business factor norms over the ratings."""
    errors = (own * others).sum(axis=1) - tile["stars"]
    return np.array(
        [np.square(errors).sum(), np.square(own).sum() + np.square(others).sum()]
    )


def _held_out_errors(
    history: RatingModel, probes: DataFrame, iterations: int
) -> DataFrame:
    """Return the held-out RMSE of each iteration.

    Each id stores the factors of all iterations in one array, so a single join covers them all.
    """
    slice_start = (F.col("iteration") - 1) * _RANK + 1
    return (
        history.attach(usable_ratings(probes))
        .withColumn("iteration", F.explode(F.sequence(F.lit(1), F.lit(iterations))))
        .withColumns(
            {name: F.slice(name, slice_start, _RANK) for name in _FACTOR_COLUMNS}
        )
        .groupBy("iteration")
        .agg(
            rmse(cap_abs_score(als.interaction(history)) - F.col("stars")).alias(
                "probe_rmse"
            )
        )
    )
