"""Persistent id dictionaries and dictionary encoding of rating tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.jobs.output import JobOutput
from starweave.operators import ids
from starweave.operators.ratings import ID_COLUMNS
from starweave.plans.concurrency import write_tables
from starweave.sources.versions import VersionedFolder


def extend_dictionary(df: DataFrame, key_col: str, dictionary_path: str) -> DataFrame:
    """Append new values of ``key_col`` to the stored dictionary, creating it if necessary.

    Existing entries are never rewritten. Returns the full dictionary.
    """
    spark = df.sparkSession
    store = VersionedFolder(spark, dictionary_path)
    if store.is_published():
        new_entries = ids.index_new_ids(
            read_dictionary(spark, dictionary_path), df, key_col
        )
    else:
        new_entries = ids.index_ids(df, key_col)
    with store.publish() as version_dir:
        new_entries.write.parquet(f"{version_dir}/entries")
    return read_dictionary(spark, dictionary_path)


def read_dictionary(spark: SparkSession, dictionary_path: str) -> DataFrame:
    return VersionedFolder(spark, dictionary_path).read_all("entries")


def encode_datasets(
    ratings: DataFrame, probes: DataFrame, output_path: str
) -> JobOutput:
    """Publish the ``users`` and ``businesses`` dictionaries and the ``encoded`` ratings and probes.

    Businesses that appear only in the probes are assigned an index; probe-only users are not.
    """
    spark = ratings.sparkSession
    entries = ids.index_users_and_businesses(ratings)
    users, rated_businesses = (
        entries.filter(F.col("kind") == kind).drop("kind") for kind in ID_COLUMNS
    )
    combined = ratings.withColumn("dataset", F.lit("train")).unionByName(
        probes.withColumn("dataset", F.lit("probe"))
    )
    with VersionedFolder(spark, output_path).publish() as version_dir:
        businesses = rated_businesses.unionByName(
            ids.index_new_ids(rated_businesses, probes, "business_id")
        )
        users, businesses = write_tables(
            version_dir, users=users, businesses=businesses
        )
        write_tables(version_dir, encoded=ids.encode_ids(combined, users, businesses))
    return JobOutput(spark, version_dir)


def decode_datasets(encoded_output: JobOutput) -> DataFrame:
    """Return the encoded rows with their original string ids restored."""
    return ids.decode_ids(
        *map(encoded_output.table, ("encoded", "users", "businesses"))
    )
