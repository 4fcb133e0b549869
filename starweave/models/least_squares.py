"""One ridge regression per user or business: the half-step of alternating least squares."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.vectors import from_matrix, to_matrix
from starweave.operators.ratings import RATING_KEYS
from starweave.plans.skew import lookup


@dataclass(frozen=True)
class RidgeSolver:
    """Minimizes squared errors plus ``regularization * rating_count`` times the squared norm."""

    rank: int
    regularization: float

    def solve(self, ratings: DataFrame, fixed_factors: DataFrame) -> DataFrame:
        """Solve for the user or business ``factors``, given the other side's ``fixed_factors``.

        The normal equations are plain sums, which are partially aggregated before the shuffle, so
        even an id with a third of all ratings causes no skew.
        """
        key, fixed_key = (
            RATING_KEYS if "business_id" in fixed_factors.columns else RATING_KEYS[::-1]
        )
        rank = self.rank
        penalty = self.regularization * np.eye(self.rank)
        rows, columns = np.triu_indices(rank)
        gram = (
            f"sum(factors[{i}] * factors[{j}])"
            for i, j in zip(rows, columns, strict=True)
        )
        moment = (f"sum(factors[{i}] * stars)" for i in range(rank))

        @F.arrow_udf("array<double>")
        def solve_batch(
            counts: pa.Array, grams: pa.Array, moments: pa.Array
        ) -> pa.Array:
            systems = np.empty((len(counts), rank, rank))
            systems[:, rows, columns] = systems[:, columns, rows] = to_matrix(grams)
            systems += counts.to_numpy()[:, None, None] * penalty
            return from_matrix(
                np.linalg.solve(systems, to_matrix(moments)[:, :, None])[:, :, 0]
            )

        return (
            lookup(ratings, fixed_factors.select(fixed_key, "factors"), fixed_key)
            .groupBy(key)
            .agg(
                F.count("*").alias("rating_count"),
                F.expr(f"array({', '.join(gram)})").alias("gram"),
                F.expr(f"array({', '.join(moment)})").alias("moment"),
            )
            .withColumn("factors", solve_batch("rating_count", "gram", "moment"))
            .drop("gram", "moment")
        )
