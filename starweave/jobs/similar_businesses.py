"""Find businesses with near-identical rater sets in raw rating files and write a sorted CSV."""

from __future__ import annotations

from pyspark.sql import SparkSession

from starweave.functions.hashing import SEEDED_HASHES, HashFamily
from starweave.jobs.output import JobOutput, write_report
from starweave.operators.minhash import similar_businesses
from starweave.operators.similarity import SIMILARITY_THRESHOLD
from starweave.plans.concurrency import run_together
from starweave.plans.scratch import materialize
from starweave.sources import rating_files
from starweave.sources.csv_files import write_pairs_csv
from starweave.sources.filesystem import require_inputs
from starweave.sources.lines import read_lines
from starweave.sources.tables import write_table
from starweave.sources.versions import VersionedFolder


def find_similar_businesses(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    threshold: float = SIMILARITY_THRESHOLD,
    hash_family: HashFamily = SEEDED_HASHES,
    spaced_header: bool = False,
) -> JobOutput:
    """Publish the ``pairs`` CSV folder, the ``rejected`` table and a report of their row counts."""
    require_inputs(spark, input_path)
    lines = read_lines(spark, input_path)
    parsed = materialize(
        rating_files.drop_loaded_text(rating_files.parse_rater_lines(lines))
    )
    pairs = materialize(
        similar_businesses(rating_files.valid_ratings(parsed), threshold, hash_family)
    )
    with VersionedFolder(spark, output_path).publish() as folder:
        _, pair_count, rejected_count = run_together(
            spark,
            lambda: write_pairs_csv(pairs, f"{folder}/pairs", spaced_header),
            pairs.count,
            lambda: write_table(
                rating_files.rejected_lines(parsed), f"{folder}/rejected"
            ).count(),
        )
        counts = {"pair_count": pair_count, "rejected_count": rejected_count}
        write_report(spark, folder, {"threshold": threshold, **counts})
    return JobOutput(spark, folder)
