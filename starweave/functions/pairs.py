"""Column expressions for pair rows, whose two sides use the suffixes ``_1`` and ``_2``."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPPOSITE_SUFFIX = {"_1": "_2", "_2": "_1"}


def make_column_selector(condition: Column) -> Callable[[str, str], Column]:
    """Return a function that selects the first of two columns if ``condition`` holds, else the second."""
    return lambda first, second: F.when(condition, F.col(first)).otherwise(
        F.col(second)
    )


def first_sorts_before(sort_key: str, *tie_breakers: str) -> Column:
    """Return true where side 1 sorts before side 2 by ``sort_key``, then by each tie-breaker."""
    first = F.col(f"{sort_key}_1")
    second = F.col(f"{sort_key}_2")
    if not tie_breakers:
        return first < second
    return (first < second) | ((first == second) & first_sorts_before(*tie_breakers))


def mirrored(name: str) -> str:
    """Swap a column name's ``_1`` or ``_2`` suffix. Other names are returned unchanged."""
    return name[:-2] + _OPPOSITE_SUFFIX.get(name[-2:], name[-2:])


def swap_sides_unless(condition: Column, columns: Sequence[str]) -> list[Column]:
    """Return the given columns, swapping the two sides where ``condition`` does not hold."""
    select_column = make_column_selector(condition)
    return [select_column(name, mirrored(name)).alias(name) for name in columns]


def explode_both_directions(columns: Sequence[str]) -> Column:
    """Explode each pair into two rows: the original and a copy with its sides swapped."""
    swapped = (F.col(mirrored(name)).alias(name) for name in columns)
    return F.inline(F.array(F.struct(*columns), F.struct(*swapped)))
