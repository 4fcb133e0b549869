"""Queries that ingest input files into tables and incrementally update stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.jobs import dictionaries, ingest, maintenance, reporting
from starweave.plans.scratch import scratch_path
from starweave.sources.csv_files import read_scorer_csvs
from starweave.sources.lines import read_lines
from starweave.sources.rating_files import audit_lines
from starweave.sources.tables import read_table, read_tables, table_path


def load_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid training lines into a typed table and quarantine malformed lines."""
    store_path = scratch_path(spark, "loaded-ratings")
    ingest.load_rating_files(spark, table_path(data_dir, "train_lines"), store_path)
    return ingest.read_loaded_table(spark, store_path)


def audit_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each input file by status: valid, blank, header or error type."""
    train_audit, probe_audit = (
        audit_lines(read_lines(spark, table_path(data_dir, f"{dataset}_lines"))).select(
            F.lit(dataset).alias("dataset"), "*"
        )
        for dataset in ("train", "probe")
    )
    return train_audit.unionByName(probe_audit)


def load_business_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog into a table, keeping the latest record for each business."""
    input_path = table_path(data_dir, "business_lines")
    store_path = scratch_path(spark, "catalog")
    return ingest.load_catalog(spark, input_path, store_path).table("businesses")


def export_predictions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each scorer's predictions to CSV in probe order and read them back line by line."""
    probes, scores = read_tables(spark, data_dir, "probes", "outside_scores")
    output = reporting.export_predictions(probes, scores, scratch_path(spark, "export"))
    return read_scorer_csvs(spark, output.path("predictions"))


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored ratings and return every row with its merge outcome."""
    merged = _refreshed_rating_store(spark, data_dir, "ratings")
    return merged.select("user_id", "business_id", "stars", "previous_stars", "outcome")


def refresh_business_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each affected business's rating count and mean before and after applying the feed."""
    return _refreshed_rating_store(spark, data_dir, "stats_changes").drop("total_after")


def refresh_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored similar business pairs and return those added, removed or changed."""
    ratings, feed = read_tables(spark, data_dir, "ratings", "rating_feed")
    store_path = scratch_path(spark, "pair-store")
    maintenance.create_pair_store(ratings, store_path)
    return maintenance.refresh_pair_store(feed, store_path).table("pair_changes")


def extend_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored business dictionary after appending IDs that appear only in probes."""
    store_path = scratch_path(spark, "dictionary")
    initial, extended = (
        dictionaries.extend_dictionary(
            read_table(spark, data_dir, name), "business_id", store_path
        )
        for name in ("ratings", "probes")
    )
    is_new = F.col("idx") >= initial.agg(F.count("*")).scalar()
    return extended.select(
        F.col("entity_id").alias("business_id"), "idx", is_new.alias("is_new")
    )


def encode_decode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary-encode training and probe rows, then return their indices and decoded IDs."""
    ratings, probes = read_tables(spark, data_dir, "ratings", "probes")
    encoding = dictionaries.encode_datasets(
        ratings, probes, scratch_path(spark, "encoded")
    )
    return dictionaries.decode_datasets(encoding).select(
        "dataset",
        "seq",
        "user_idx",
        "business_idx",
        F.col("user_id").alias("decoded_user_id"),
        F.col("business_id").alias("decoded_business_id"),
    )


def _refreshed_rating_store(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    ratings, feed = read_tables(spark, data_dir, "ratings", "rating_feed")
    store_path = scratch_path(spark, "rating-store")
    maintenance.create_rating_store(ratings, store_path)
    return maintenance.refresh_rating_store(feed, store_path).table(table)
