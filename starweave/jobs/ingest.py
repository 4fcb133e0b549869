"""Ingest raw files into typed tables and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.jobs.output import JobOutput
from starweave.plans.concurrency import write_tables
from starweave.plans.scratch import materialize
from starweave.plans.skew import lookup
from starweave.sources import profiles, rating_files
from starweave.sources.filesystem import exists, require_inputs
from starweave.sources.lines import list_files, read_lines, read_lines_with_lineage
from starweave.sources.versions import VersionedFolder


def load_rating_files(
    spark: SparkSession, input_path: str, table_path: str, recheck: bool = False
) -> None:
    """Incrementally load rating files, appending only lines that have not been loaded yet.

    Text files are identified by full path, and lines from a table by file name and line number. If
    a file has grown, only its new lines are loaded. If previously loaded lines have changed, the
    entire batch is rejected with a ``ValueError``. Files whose size and modification time are
    unchanged since they were loaded are skipped unless ``recheck`` is set.

    Each load publishes ``ratings``, ``quarantine``, ``ledger`` (line counts by file and status),
    ``extents`` (the loaded position ranges) and ``files`` (a manifest of new or changed files). If
    the batch's line numbers overlap those already used, all are shifted past the current maximum.
    """
    require_inputs(spark, input_path)
    store = VersionedFolder(spark, table_path)
    # List files before reading them so that a file that grows in between is reread by the next load.
    files = list_files(spark, input_path)
    paths_to_read = None
    if store.is_published() and not recheck:
        files = _filter_new_files(files, store)
        # Safe to collect: the driver lists every file in a scan anyway, and these are only the
        # files to be read.
        paths_to_read = files.select("file_path").toArrow()["file_path"].to_pylist()
        if not paths_to_read:
            return
    lines = read_lines_with_lineage(spark, input_path, paths_to_read)
    lines = lines.withColumn("print", F.xxhash64("position", "line"))
    if store.is_published():
        ledger = read_loaded_table(spark, table_path, "ledger")
        lines = _filter_new_lines(
            lines, read_loaded_table(spark, table_path, "extents")
        )
        min_line_no = lines.agg(F.min("line_no")).first()[0] or 0
        next_line_no = ledger.agg(
            F.greatest(F.max("last_line_no") + 1, F.lit(min_line_no))
        ).first()[0]
        lines = lines.withColumn(
            "line_no", F.col("line_no") + (next_line_no - min_line_no)
        )

    parsed = materialize(
        rating_files.drop_loaded_text(rating_files.parse_headers_first(lines))
    )
    with store.publish() as version_dir:
        write_tables(
            version_dir,
            files=files,
            ratings=rating_files.valid_lines(parsed),
            quarantine=rating_files.rejected_lines(parsed),
            ledger=parsed.groupBy("file_name", "status").agg(
                F.count("*").alias("line_count"), F.max("line_no").alias("last_line_no")
            ),
            extents=parsed.groupBy("source").agg(
                F.min("position").alias("first"),
                F.max("position").alias("last"),
                _content_fingerprint(),
            ),
        )


def _content_fingerprint() -> Column:
    """Aggregate lines into a count and a fingerprint of their text and positions."""
    return F.struct(
        F.count("*").alias("lines"), F.bit_xor("print").alias("print")
    ).alias("content")


def _filter_new_files(files: DataFrame, store: VersionedFolder) -> DataFrame:
    """Return new or modified files according to the load manifests. Older loads have no manifest."""
    manifest_paths = (f"{version}/files" for version in store.published())
    manifests = [path for path in manifest_paths if exists(store.spark, path)]
    return (
        files.join(store.spark.read.parquet(*manifests), files.columns, "anti")
        if manifests
        else files
    )


def _filter_new_lines(lines: DataFrame, extents: DataFrame) -> DataFrame:
    """Return lines outside all loaded extents, after validating that those inside are unchanged."""
    extent = F.struct("first", "last", "content")
    extents_by_source = extents.groupBy("source").agg(
        F.collect_list(extent).alias("extents")
    )
    position = F.col("position")
    matching_extents = F.filter(
        "extents", lambda x: position.between(x["first"], x["last"])
    )
    joined = lookup(lines, extents_by_source, "source", "left").withColumn(
        "extent", F.get(matching_extents, 0)
    )
    already_loaded = joined.filter(F.col("extent").isNotNull()).groupBy(
        "source", "extent"
    )
    if (
        mismatch := already_loaded.agg(_content_fingerprint())
        .filter("content <> extent.content")
        .first()
    ):
        raise ValueError(
            f"{mismatch.source} differs from what was loaded under that name"
        )
    return joined.filter(F.col("extent").isNull()).select(lines.columns)


def read_loaded_table(
    spark: SparkSession, table_path: str, table_name: str = "ratings"
) -> DataFrame:
    """Read one of the published tables across all completed loads."""
    return VersionedFolder(spark, table_path).read_all(table_name)


def load_catalog(spark: SparkSession, input_path: str, table_path: str) -> JobOutput:
    """Publish the ``businesses`` table (the current record per business) and ``quarantine``."""
    require_inputs(spark, input_path)
    parsed = profiles.parse_business_lines(read_lines(spark, input_path))
    text_if_rejected = F.when(F.col("reason").isNotNull(), F.col("line"))
    parsed = materialize(parsed.withColumn("line", text_if_rejected))
    with VersionedFolder(spark, table_path).publish() as version_dir:
        write_tables(
            version_dir,
            businesses=profiles.current_businesses(parsed),
            quarantine=profiles.rejected_business_lines(parsed),
        )
    return JobOutput(spark, version_dir)
