"""Column expressions for star ratings, predictions and error metrics."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_STARS = 1.0
MAX_STARS = 5.0
ERROR_BANDS = 5
BAND_COLUMNS = tuple(f"band_{band}" for band in range(ERROR_BANDS))
DECIMALS = 9


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers and false for null, NaN and infinities."""
    return F.isnotnull(value) & (F.abs(value) < math.inf)


def settle(value: Column | str) -> Column:
    """Round to ``DECIMALS`` places to remove floating-point noise caused by summation order."""
    return F.round(value, DECIMALS)


def cap_abs_score(score: Column | str) -> Column:
    """Cap the absolute value at ``MAX_STARS``, with no lower bound. Null and NaN return null."""
    return F.when(
        F.isnotnull(score) & ~F.isnan(score), F.least(F.abs(score), F.lit(MAX_STARS))
    )


def clip(score: Column) -> Column:
    """Clamp a score to the rating scale, preserving nulls."""
    return (
        F.when(score < MIN_STARS, MIN_STARS)
        .when(score > MAX_STARS, MAX_STARS)
        .otherwise(score)
    )


def error_band(error: Column) -> Column:
    """Bin an error by the floor of its absolute value, preserving nulls. The last band is unbounded."""
    last_band = ERROR_BANDS - 1
    return (
        F.when(F.abs(error) >= last_band, last_band)
        .otherwise(F.floor(F.abs(error)))
        .cast("int")
    )


def band_counts(error: Column) -> list[Column]:
    """Return aggregate expressions that count the errors in each band."""
    band = error_band(error)
    return [
        F.count_if(band == index).alias(name) for index, name in enumerate(BAND_COLUMNS)
    ]


def rmse(error: Column) -> Column:
    """Aggregate non-null errors into their root mean square, or null if there are none."""
    return F.sqrt(F.avg(error * error))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate values into their weighted mean, or null if the weights sum to zero."""
    return F.try_divide(F.sum(value * weight), F.sum(weight))
