"""Dictionary encoding of IDs as dense integers, with schema ``entity_id, first_seq, idx``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.operators.ratings import explode_by_kind
from starweave.plans.ranking import number_rows
from starweave.plans.skew import lookup


def _first_seq_by_id(df: DataFrame, *group_cols: str) -> DataFrame:
    non_null = df.filter(F.col("entity_id").isNotNull())
    return non_null.groupBy(*group_cols, "entity_id").agg(
        F.min("seq").alias("first_seq")
    )


def _ids_of(df: DataFrame, id_col: str) -> DataFrame:
    return _first_seq_by_id(df.select(F.col(id_col).alias("entity_id"), "seq"))


def index_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Assign zero-based indices to the non-null values of ``id_col`` in order of first appearance.

    This ordering keeps existing indices stable when new rows are appended.
    """
    return number_rows(_ids_of(df, id_col), ["first_seq"], name="idx")


def index_users_and_businesses(ratings: DataFrame) -> DataFrame:
    """Build the user and business dictionaries in one pass, distinguished by ``kind``."""
    first_seen = _first_seq_by_id(explode_by_kind(ratings, "seq"), "kind")
    return number_rows(first_seen, ["first_seq"], within=["kind"], name="idx")


def index_new_ids(dictionary: DataFrame, df: DataFrame, id_col: str) -> DataFrame:
    """Return entries for IDs missing from the dictionary, continuing from its highest index."""
    new_ids = _ids_of(df, id_col).join(dictionary, "entity_id", "left_anti")
    next_idx = dictionary.agg(F.coalesce(F.max("idx") + 1, F.lit(0))).scalar()
    return number_rows(new_ids, ["first_seq"]).select(
        "entity_id", "first_seq", (F.col("position") + next_idx).alias("idx")
    )


def encode_ids(df: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Replace both ID columns with ``user_idx`` and ``business_idx``; unknown IDs become null."""
    for kind, dictionary in (("user", users), ("business", businesses)):
        df = lookup(df, _entries(dictionary, kind), f"{kind}_id", "left").drop(
            f"{kind}_id"
        )
    return df


def decode_ids(df: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Add ``user_id`` and ``business_id`` by looking up ``user_idx`` and ``business_idx``."""
    for kind, dictionary in (("user", users), ("business", businesses)):
        df = lookup(df, _entries(dictionary, kind), f"{kind}_idx", "left")
    return df


def _entries(dictionary: DataFrame, kind: str) -> DataFrame:
    return dictionary.select("entity_id", "idx").toDF(f"{kind}_id", f"{kind}_idx")
