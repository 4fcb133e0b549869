"""Read numbered lines from text files or a Parquet table, and write them as text."""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.plans.ranking import number_rows_from_runs
from starweave.plans.scratch import materialize
from starweave.plans.skew import lookup, ensure_parallelism
from starweave.sources.filesystem import glob_exists
from starweave.sources.tables import LINES_SCHEMA, create_small_dataframe
from starweave.sources.versions import VersionedFolder

# Subfolder of a published version that contains text files for downstream jobs.
PUBLISHED_LINES_TABLE = "lines"

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines into a DataFrame with columns ``line_no, file_name, line``.

    A path ending in ``.parquet`` is read as a table with those columns. Any other path is a text
    file, a folder of text files, a glob pattern or a job's published lines. Text lines are numbered
    from 1, continuing across files in path order.
    """
    if _is_parquet_path(path):
        return ensure_parallelism(
            spark.read.schema(LINES_SCHEMA).parquet(path), "line_no"
        )
    return _read_text_files(spark, [_resolve_current_path(spark, path)]).drop("source")


def read_lines_with_lineage(
    spark: SparkSession, path: str, file_uris: Sequence[str] | None = None
) -> DataFrame:
    """Read lines with ``source`` and ``position`` columns that identify each line across loads.

    For text files these are the full path and the line's index in that file; for a table, the file
    name and the line number. ``file_uris`` limits the read to those text files, in the format
    returned by ``list_files``. A table is always read in full, since any part file may contain
    lines from any source.
    """
    if _is_parquet_path(path):
        lineage_cols = {
            "source": F.coalesce("file_name", F.lit("")),
            "position": F.col("line_no"),
        }
        return read_lines(spark, path).withColumns(lineage_cols)
    escaped_paths = [
        _GLOB_CHARACTER.sub(r"\\\g<0>", unquote(uri)) for uri in file_uris or ()
    ]
    lines = _read_text_files(
        spark, escaped_paths or [_resolve_current_path(spark, path)]
    )
    first_line_numbers = lines.groupBy("source").agg(F.min("line_no").alias("first"))
    position = F.col("line_no") - F.col("first")
    return (
        lookup(lines, first_line_numbers, "source")
        .withColumn("position", position)
        .drop("first")
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the current ``file_path, file_size, file_modification_time`` without opening files."""
    files = spark.read.format("binaryFile").load(_resolve_current_path(spark, path))
    return files.select("_metadata.*").select(
        "file_path", "file_size", "file_modification_time"
    )


def write_lines(lines: DataFrame, path: str, header: str) -> None:
    """Write the header, then the lines sorted by ``line_no``, across text files in name order."""
    header_df = create_small_dataframe(
        lines.sparkSession, [{"line": header}], "line_no BIGINT, line STRING"
    )
    header_df.union(lines.select(header_df.columns)).orderBy("line_no").select(
        "line"
    ).write.text(path)


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _resolve_current_path(spark: SparkSession, path: str) -> str:
    if glob_exists(spark, f"{path}/v{'[0-9]' * 6}/{PUBLISHED_LINES_TABLE}"):
        return f"{VersionedFolder(spark, path).current()}/{PUBLISHED_LINES_TABLE}"
    return path


def _read_text_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    # Split on line feeds only; carriage returns are left for the parser to strip.
    raw_lines = spark.read.schema("line STRING").text(paths, lineSep="\n")
    # One task reads each split sequentially, so numbering needs only a per-split offset, no sort.
    with_ids = materialize(
        raw_lines.select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            "_metadata.file_name",
            "line",
            F.monotonically_increasing_id().alias("tick"),
        )
    )
    numbered = number_rows_from_runs(
        with_ids, ["file_path", "file_block_start"], "tick", (), "position"
    )
    line_no = (F.col("position") + 1).alias("line_no")
    return numbered.select(
        line_no, "file_name", "line", F.col("file_path").alias("source")
    )
