"""Jobs that publish exports, reports and summaries."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from starweave.jobs.output import JobOutput
from starweave.operators import scorers
from starweave.operators.ratings import has_both_ids
from starweave.operators.sketches import rater_sketches
from starweave.sources.csv_files import write_scorer_csvs
from starweave.sources.versions import VersionedFolder


def export_predictions(
    probes: DataFrame, scores: DataFrame, output_path: str
) -> JobOutput:
    """Publish ``predictions``: one CSV directory per scorer, with a row per probe that has both ids."""
    spark = probes.sparkSession
    predictions = scorers.attach_predictions(
        probes.filter(has_both_ids()), scorers.latest_scores(scores)
    )
    with VersionedFolder(spark, output_path).publish() as version_dir:
        write_scorer_csvs(predictions, f"{version_dir}/predictions")
    return JobOutput(spark, version_dir)


def publish_evaluation(
    probes: DataFrame, scores: DataFrame, output_path: str
) -> JobOutput:
    """Publish the ``evaluation`` table with each scorer's RMSE and error bands."""
    spark = probes.sparkSession
    report = scorers.evaluation_report(probes, scorers.latest_scores(scores))
    with VersionedFolder(spark, output_path).publish() as version_dir:
        report.write.parquet(f"{version_dir}/evaluation")
    return JobOutput(spark, version_dir)


def publish_rater_sketches(
    sources: Mapping[str, DataFrame], output_path: str
) -> JobOutput:
    """Publish the ``sketches`` table with one bounded-size rater sketch per business and source."""
    sketches_by_source = (rater_sketches(df, name) for name, df in sources.items())
    sketches = reduce(DataFrame.unionByName, sketches_by_source)
    with VersionedFolder(sketches.sparkSession, output_path).publish() as version_dir:
        sketches.write.parquet(f"{version_dir}/sketches")
    return JobOutput(sketches.sparkSession, version_dir)
