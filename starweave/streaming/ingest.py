"""Streaming ingestion of rating files, with exactly-once processing of each line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starweave.sources import rating_files
from starweave.streaming.sinks import start_append_sink

_TABLE_NAME = "lines"
_SCHEMA = (
    "line_no BIGINT, file_name STRING, line STRING, user_id STRING, business_id STRING, "
    "stars DOUBLE, status STRING, outcome STRING"
)
_OUTCOMES = ("loaded", "skipped", "rejected")


def stream_text_files(spark: SparkSession, input_path: str) -> DataFrame:
    """Stream lines from text files in a directory. Line numbers are unavailable when streaming."""
    raw_lines = spark.readStream.schema("line STRING").text(input_path, lineSep="\n")
    return raw_lines.select(
        F.lit(None).cast("long").alias("line_no"), "_metadata.file_name", "line"
    )


def ingest_rating_lines(
    lines: DataFrame, output_path: str, interval: str | None = None
) -> StreamingQuery:
    """Append valid lines to the typed table and quarantine invalid ones.

    Both outputs are partitions of one sink, so each batch is read once and committed atomically.
    """
    parsed = rating_files.drop_loaded_text(rating_files.parse_rating_lines(lines))
    routed = parsed.withColumn("outcome", rating_files.line_outcome())
    return start_append_sink(routed, output_path, _TABLE_NAME, interval, "outcome")


def read_loaded_ratings(spark: SparkSession, output_path: str) -> DataFrame:
    return rating_files.valid_lines(
        _read_ingested_lines(spark, output_path).filter(F.col("outcome") == "loaded")
    )


def read_quarantined_lines(spark: SparkSession, output_path: str) -> DataFrame:
    rejected = _read_ingested_lines(spark, output_path).filter(
        F.col("outcome") == "rejected"
    )
    return rating_files.rejected_lines(rejected)


def summarize_files(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the loaded, skipped and rejected line counts and the sum of loaded stars per file."""
    outcome = F.col("outcome")
    return (
        _read_ingested_lines(spark, output_path)
        .groupBy("file_name")
        .agg(
            *(F.count_if(outcome == name).alias(f"{name}_count") for name in _OUTCOMES),
            F.sum(F.when(outcome == "loaded", F.col("stars")).otherwise(0.0)).alias(
                "stars_total"
            ),
        )
    )


def _read_ingested_lines(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(f"{output_path}/{_TABLE_NAME}")
