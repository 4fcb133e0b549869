"""Input table schemas and helpers for batch and streaming Parquet access."""

from __future__ import annotations

from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

RATINGS_SCHEMA = "seq BIGINT, user_id STRING, business_id STRING, stars DOUBLE"
LINES_SCHEMA = "line_no BIGINT, file_name STRING, line STRING"

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "probes": RATINGS_SCHEMA,
    "imported_ratings": RATINGS_SCHEMA,
    "train_lines": LINES_SCHEMA,
    "probe_lines": LINES_SCHEMA,
    "business_lines": LINES_SCHEMA,
    "user_lines": LINES_SCHEMA,
    "rating_feed": (
        "event_id BIGINT, user_id STRING, business_id STRING, stars DOUBLE, "
        "rated_at TIMESTAMP, received_at TIMESTAMP"
    ),
    "outside_scores": (
        "score_id BIGINT, scorer STRING, user_id STRING, business_id STRING, "
        "score DOUBLE, scored_at TIMESTAMP"
    ),
    "pair_requests": "request_id BIGINT, business_id_1 STRING, business_id_2 STRING",
    "business_vectors": "seq BIGINT, business_id STRING, features ARRAY<FLOAT>",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that processes each file once."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory; a glob can also match a single file.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def create_small_dataframe(
    spark: SparkSession, records: list[dict[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few summary records, ignoring keys that are not in the schema."""
    struct_type = DataType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty and prunes from query plans."""
    return spark.createDataFrame([], schema).limit(0)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
