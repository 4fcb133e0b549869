"""Mergeable sketches of each business's distinct raters.

A theta sketch keeps the smallest ``2 ** precision`` hashes. It is exact below that many raters, has
a relative error of about ``2 ** (-precision / 2)`` above, and does not depend on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.operators.ratings import has_both_ids

PRECISION = 13


def rater_sketches(
    ratings: DataFrame, source: str, precision: int = PRECISION
) -> DataFrame:
    """Build a theta sketch of each business's raters, as ``business_id, source, sketch``."""
    # Sketches skip empty strings, so the id is hashed first.
    sketch = F.theta_sketch_agg(F.xxhash64("user_id"), precision)
    by_business = ratings.filter(has_both_ids()).groupBy("business_id")
    return by_business.agg(F.lit(source).alias("source"), sketch.alias("sketch"))


def estimate_raters(
    sketches: DataFrame, sources: Sequence[str], precision: int = PRECISION
) -> DataFrame:
    """Estimate the distinct raters per business, as ``<source>_raters`` and ``all_raters``."""

    def estimate(sketch: Column) -> Column:
        return F.theta_sketch_estimate(F.theta_union_agg(sketch, precision))

    sketch = F.col("sketch")
    by_source = (
        estimate(F.when(F.col("source") == source, sketch)).alias(f"{source}_raters")
        for source in sources
    )
    return sketches.groupBy("business_id").agg(
        *by_source, estimate(sketch).alias("all_raters")
    )
