"""Holdout split and backtest jobs for evaluating predictors without look-ahead bias."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.jobs.output import JobOutput, write_report
from starweave.operators.evaluation import accuracy
from starweave.operators.holdout import HOLDOUT_DIVISOR, hold_out_latest, replay_feed
from starweave.plans.concurrency import run_together, write_tables
from starweave.plans.scratch import materialize
from starweave.sources import rating_files
from starweave.sources.filesystem import require_inputs
from starweave.sources.lines import PUBLISHED_LINES_TABLE, read_lines, write_lines
from starweave.sources.tables import write_table
from starweave.sources.versions import VersionedFolder


def split_rating_files(
    spark: SparkSession,
    input_path: str,
    train_path: str,
    probe_path: str,
    holdout_divisor: int = HOLDOUT_DIVISOR,
) -> JobOutput:
    """Split the input ratings into training and probe files that prediction jobs can read directly.

    Both outputs are published atomically. The training output is returned and also contains the
    ``split`` and ``rejected`` tables and a report. A record with a newline in an id (only possible
    with table input) appears in ``split`` but in neither file; the report counts it as unwritable.
    """
    require_inputs(spark, input_path)
    parsed = rating_files.parse_headers_first(read_lines(spark, input_path))
    parsed = parsed.withColumn("stars_text", rating_files.stars_text())
    parsed = materialize(rating_files.drop_loaded_text(parsed))
    valid = parsed.filter(F.col("status") == "valid")
    valid = valid.select("line_no", "user_id", "business_id", "stars", "stars_text")
    publish_context = VersionedFolder(spark, train_path).publish_with(
        VersionedFolder(spark, probe_path)
    )
    with publish_context as (train_folder, probe_folder):
        split, rejected = write_tables(
            train_folder,
            split=hold_out_latest(valid, holdout_divisor),
            rejected=rating_files.rejected_lines(parsed),
        )
        lines = split.withColumn(
            "line", F.concat_ws(",", "user_id", "business_id", "stars_text")
        )
        has_newline = F.col("line").contains("\n")

        def write_dataset(dataset: str, output_folder: str) -> int:
            dataset_lines = lines.filter((F.col("dataset") == dataset) & ~has_newline)
            write_lines(
                dataset_lines,
                f"{output_folder}/{PUBLISHED_LINES_TABLE}",
                rating_files.HEADER_TEXT,
            )
            return dataset_lines.count()

        actions = {
            "train_count": partial(write_dataset, "train", train_folder),
            "probe_count": partial(write_dataset, "probe", probe_folder),
            "rejected_count": rejected.count,
            "unwritable_count": lines.filter(has_newline).count,
        }
        write_report(
            spark,
            train_folder,
            dict(zip(actions, run_together(spark, *actions.values()))),
        )
    return JobOutput(spark, train_folder)


def backtest_feed(ratings: DataFrame, feed: DataFrame, output_path: str) -> JobOutput:
    """Replay a feed and publish the ``predictions`` table and a report of error metrics."""
    spark = feed.sparkSession
    replayed = replay_feed(ratings, feed)
    with VersionedFolder(spark, output_path).publish() as folder:
        predictions = write_table(replayed, f"{folder}/predictions")
        write_report(spark, folder, accuracy(predictions).first().asDict())
    return JobOutput(spark, folder)
