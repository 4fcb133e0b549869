"""Helpers for reading corpus tables, building join keys and checkpointing large DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.plans.scratch import scratch_path, shuffle_cleanup
from starweave.sources.tables import table_path

TEXT_KEY_TYPE = "STRUCT<doc_id: BIGINT, text_hash: BIGINT>"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def select_id_and_text(docs_df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, to avoid column name collisions."""
    return docs_df.select(
        F.col(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )


def text_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Build a key that joins spans to their source text, even if the id is null or duplicated."""
    return F.struct(
        F.col(id_col).cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty(text_col)).alias("text_hash"),
    )


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet, by default in the shared checkpoint directory, and read it back.

    The copy survives executor loss, so upstream shuffle files are released immediately instead of
    at the next garbage collection. A job then only needs enough disk for its largest step.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, "corpus")
    with shuffle_cleanup(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
