"""Corpus pipeline stages, published independently so that an interrupted run can resume.

Each stage's report records the fingerprints of its input files. The stage is skipped while those
are unchanged; rerunning it also reruns all downstream stages.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from starweave.jobs.output import JobOutput, write_report
from starweave.llm.tables import store
from starweave.plans.skew import ensure_parallelism
from starweave.sources.filesystem import fingerprint, require_inputs
from starweave.sources.tables import table_path
from starweave.sources.versions import VersionedFolder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

RESULT_TABLE = "result"


def publish_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    side_tables: Mapping[str, Sequence[str]],
    data_dir: str,
    output_path: str,
    resume: bool = True,
) -> dict[str, JobOutput]:
    """Run the named stages in order on ``documents``, publishing each to ``output_path/<name>``.

    Each stage publishes a ``result`` table and a report with ``rows_in`` and ``rows_out``.
    ``side_tables`` lists the additional tables that each stage reads. Only input files are checked
    for changes, so disable ``resume`` after changing a stage's logic.
    """
    source_path = table_path(data_dir, "documents")
    side_paths = {
        name: [table_path(data_dir, table) for table in side_tables.get(name, ())]
        for name, _ in stages
    }
    require_inputs(
        spark, source_path, *(path for paths in side_paths.values() for path in paths)
    )
    outputs = {}
    for name, stage in stages:
        versions = VersionedFolder(spark, f"{output_path}/{name}")
        input_fingerprints = [
            fingerprint(spark, path) for path in (source_path, *side_paths[name])
        ]
        if not (resume and _is_up_to_date(versions, input_fingerprints)):
            docs_df = spark.read.parquet(source_path)
            with versions.publish() as version_dir:
                result_df = store(
                    stage(spark, ensure_parallelism(docs_df, "doc_id"), data_dir),
                    f"{version_dir}/{RESULT_TABLE}",
                )
                row_counts = {"rows_in": docs_df.count(), "rows_out": result_df.count()}
                write_report(
                    spark, version_dir, row_counts | {"inputs": input_fingerprints}
                )
        outputs[name] = JobOutput(spark, versions.current())
        source_path = outputs[name].path(RESULT_TABLE)
    return outputs


def _is_up_to_date(
    versions: VersionedFolder, input_fingerprints: list[int | None]
) -> bool:
    if not versions.is_published():
        return False
    return (
        JobOutput(versions.spark, versions.current()).report().get("inputs")
        == input_fingerprints
    )
