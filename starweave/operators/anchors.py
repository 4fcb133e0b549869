"""Neighbours that overlap with a user only on high-degree businesses, the user's *anchors*.

The weight of such a pair depends only on each side's normalized deviations at the anchors (the
``leaning`` columns). Users with the same target, anchors and normalized deviations form an
equivalence class, as do neighbours, and the weight is computed once per pair of classes. Neighbours
with any further overlap are already enumerated individually (see ``neighborhoods``), so they are
subtracted from the class totals.

With one anchor there are three possible normalized vectors. With several, their number depends on
the number of distinct stars and means, not on the number of users.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.functions.pairs import make_column_selector
from starweave.functions.scores import settle
from starweave.operators.matrix import RatingMatrix, cosine_from_sums, deviation
from starweave.operators.neighborhoods import TARGET, Neighborhoods
from starweave.plans.ranking import number_rows
from starweave.plans.scratch import materialize
from starweave.plans.skew import salted_join, join_first_n, lookup

_GROUP_KEYS = ["target", "anchors"]
_USER_CLASS_KEYS = [*_GROUP_KEYS, "leaning_1"]
_NEIGHBOR_CLASS_KEYS = [*_GROUP_KEYS, "leaning_2"]


@dataclass(frozen=True)
class AnchorNeighbors:
    """Computes votes and top neighbours from raters that share only anchors with a user.

    ``users`` holds the anchored targets with their ``leaning_1``. ``raters`` holds everyone who
    rated a target and any of its anchors, with ``row_2, vote`` and a ``leaning_2`` that is null at
    unrated anchors. ``listed`` holds the neighbours whose weights are computed individually.
    """

    users: DataFrame
    raters: DataFrame
    listed: DataFrame

    @classmethod
    def of(cls, neighborhoods: Neighborhoods) -> AnchorNeighbors | None:
        """Return None if no target skipped an anchor at which its user has a nonzero deviation."""
        values = F.col("chosen.value")
        users = neighborhoods.targets.filter(
            F.col("anchored") & F.exists(values, lambda value: value != 0)
        )
        if users.isEmpty():
            return None
        raters = materialize(_find_anchor_raters(neighborhoods.matrix, users))
        normalized = _normalize_by_max(values).alias("leaning_1")
        return cls(
            users.select("row_1", *_GROUP_KEYS, normalized),
            raters,
            neighborhoods.detoured,
        )

    def votes(self, min_weight: float) -> DataFrame:
        """Sum the weighted votes (``pull``) and absolute weights (``mass``) for each target."""

        def sum_votes(weighted: DataFrame, keys: list[str]) -> DataFrame:
            return (
                weighted.filter(F.abs("weight") >= min_weight)
                .groupBy(*keys)
                .agg(
                    F.sum(F.col("weight") * F.col("vote")).alias("pull"),
                    F.sum(F.abs("weight") * F.col("members")).alias("mass"),
                    F.sum("members").alias("members"),
                )
            )

        totals = lookup(
            self.users,
            sum_votes(self._class_pairs(), _USER_CLASS_KEYS),
            _USER_CLASS_KEYS,
        )
        listed = lookup(self.listed.select(*TARGET, "row_2"), self.users, TARGET)
        corrections = lookup(listed, self.raters, [*_GROUP_KEYS, "row_2"]).withColumns(
            {"weight": _cosine_weight(), "vote": -F.col("vote"), "members": F.lit(-1)}
        )
        return (
            totals.drop("anchors", "leaning_1")
            .unionByName(sum_votes(corrections, list(TARGET)))
            .groupBy(*TARGET)
            .agg(*(F.sum(name).alias(name) for name in ("pull", "mass", "members")))
            .filter(F.col("members") > 0)
            .drop("members")
        )

    def allies(self, k: int) -> DataFrame:
        """Return at least the top ``k`` positive-weight neighbours per target, by weight then id."""
        listed_counts = self.listed.groupBy(*TARGET).count()
        limits = self.users.join(listed_counts, list(TARGET), "left").select(
            *self.users.columns, (F.coalesce("count", F.lit(0)) + k).alias("wanted")
        )
        weight_window = Window.partitionBy(*_USER_CLASS_KEYS).orderBy(F.desc("weight"))
        tie_window = weight_window.rangeBetween(Window.currentRow, Window.currentRow)
        classes = (
            self._class_pairs()
            .select(
                *_USER_CLASS_KEYS,
                "leaning_2",
                "members",
                settle("weight").alias("weight"),
            )
            .filter(F.col("weight") > 0)
            .withColumn(
                "ahead",
                F.sum("members").over(weight_window)
                - F.sum("members").over(tie_window),
            )
        )
        max_limits = limits.groupBy(*_USER_CLASS_KEYS).agg(
            F.max("wanted").alias("most")
        )
        top_classes = lookup(classes, max_limits, _USER_CLASS_KEYS).filter(
            F.col("ahead") < F.col("most")
        )
        requests = lookup(limits, top_classes, _USER_CLASS_KEYS).filter(
            F.col("ahead") < F.col("wanted")
        )
        ranked_raters = number_rows(self.raters, ["row_2"], within=_NEIGHBOR_CLASS_KEYS)
        return (
            join_first_n(
                requests,
                ranked_raters,
                _NEIGHBOR_CLASS_KEYS,
                F.col("wanted") - F.col("ahead"),
            )
            .join(self.listed, [*TARGET, "row_2"], "left_anti")
            .select(*TARGET, "row_2", "vote", "weight")
        )

    def _class_pairs(self) -> DataFrame:
        """Return each class pair's ``weight``, neighbour count (``members``) and summed ``vote``."""
        neighbor_classes = self.raters.groupBy(*_NEIGHBOR_CLASS_KEYS).agg(
            F.count("*").alias("members"), F.sum("vote").alias("vote")
        )
        class_counts = neighbor_classes.groupBy(*_GROUP_KEYS).agg(
            F.count("*").alias("classes")
        )
        user_classes = lookup(
            self.users.select(*_USER_CLASS_KEYS).distinct(), class_counts, _GROUP_KEYS
        )
        pairs = salted_join(
            user_classes,
            lookup(neighbor_classes, class_counts, _GROUP_KEYS),
            _GROUP_KEYS,
            "classes",
            "leaning_2",
        )
        return pairs.withColumn("weight", _cosine_weight())


def _normalize_by_max(values: Column) -> Column:
    max_abs = F.array_max(F.transform(values, lambda value: F.abs(value)))
    return F.transform(
        values, lambda value: F.when(value != 0, value / max_abs).otherwise(value)
    )


def _cosine_weight() -> Column:
    """Return the cosine similarity of two deviation vectors over the anchors the neighbour rated."""

    def dot_product(left: str, right: str) -> Column:
        zipped = F.arrays_zip("leaning_1", "leaning_2")
        shared = F.filter(zipped, lambda x: x["leaning_2"].isNotNull())
        return F.aggregate(shared, F.lit(0.0), lambda acc, x: acc + x[left] * x[right])

    user, neighbor = "leaning_1", "leaning_2"
    return cosine_from_sums(
        dot_product(user, neighbor),
        dot_product(user, user),
        dot_product(neighbor, neighbor),
    )


def _find_anchor_raters(matrix: RatingMatrix, users: DataFrame) -> DataFrame:
    """Intersect the raters of each anchor and its target, starting from the smaller set."""
    groups = users.select(
        *_GROUP_KEYS, "target_size", F.col("chosen.size").alias("sizes")
    ).distinct()
    slots = groups.select("*", F.posexplode("sizes").alias("slot", "anchor_size"))
    pick = make_column_selector(F.col("anchor_size") <= F.col("target_size"))
    smaller_first = slots.withColumn("anchor", F.col("anchors")[F.col("slot")]).select(
        *(*_GROUP_KEYS, "slot", "anchor_size", "target_size"),
        pick("anchor", "target").alias("col"),
        pick("anchor_size", "target_size").alias("col_size"),
        pick("target", "anchor").alias("other"),
    )
    cells = matrix.cells.select("col", "col_size", "row", deviation().alias("here"))
    anchor_deviation = pick("here", "there")
    target_deviation = pick("there", "here")
    values_by_slot = F.transform("anchors", lambda _, slot: F.col("values")[slot])
    return (
        salted_join(smaller_first, cells, "col", size="col_size", member="row")
        .join(cells.drop("col_size").toDF("other", "row", "there"), ["other", "row"])
        .groupBy(
            *_GROUP_KEYS, F.col("row").alias("row_2"), target_deviation.alias("vote")
        )
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("slot", anchor_deviation))
            ).alias("values")
        )
        .select(
            *_GROUP_KEYS,
            "row_2",
            "vote",
            _normalize_by_max(values_by_slot).alias("leaning_2"),
        )
    )
