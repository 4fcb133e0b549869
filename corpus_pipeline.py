"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns, including any extra ones. All stages
process texts of any length without truncation and return an empty result for empty input.

``python corpus_pipeline.py <tables> <output>`` publishes each stage and resumes an interrupted run.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm import (
    decontamination,
    language,
    near_duplicates,
    packing,
    secrets,
    tokenizing,
)
from starweave.llm.queries import SEQUENCE_LENGTH
from starweave.llm.stages import RESULT_TABLE, publish_stages
from starweave.llm.tables import read_corpus_table, store
from starweave.plans.scratch import release_scratch
from starweave.plans.skew import ensure_parallelism
from starweave.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters or match none of the languages in ``lang``.

    Rows are filtered on their text only, including duplicates and rows with a null id or label.
    If no row is labelled, all texts that contain letters are kept.
    """
    return language.filter_identified_languages(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Rows are deduplicated by id, and rows with a null id are dropped. Null and blank texts are
    never treated as near-duplicates.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Rows are filtered on their text only, regardless of id. Null and empty texts are kept.
    """
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets except widely copied examples, and recompute ``n_chars`` if present.

    All rows are kept regardless of id, and null texts stay null. Null sources count as a single
    owner, as do all rows of a table with no ``source`` column.
    """
    docs_with_source = (
        docs if "source" in docs.columns else docs.withColumn("source", F.lit(""))
    )
    secrets_to_redact = secrets.find_secrets(docs_with_source).filter(
        F.col("verdict") != "example"
    )
    redacted = secrets.redact_secrets(docs, secrets_to_redact)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk, with its assigned sequence and offset.

    Every row is packed regardless of id. A null or empty text yields only the separator token.
    """
    chunks = tokenizing.tokenize_pieces(docs, SEQUENCE_LENGTH)
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_LENGTH
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]
SIDE_TABLES = {"decontamination": ["benchmark"]}


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet."""
    docs = ensure_parallelism(read_corpus_table(spark, sf_dir, "documents"), "doc_id")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with the Parquet tables documents and benchmark"
    )
    parser.add_argument("output", help="folder in which each stage is published")
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    parser.add_argument(
        "--fresh", action="store_true", help="run finished stages again"
    )
    args = parser.parse_args(argv)

    spark = spark or build_session(args.master)
    try:
        paths = args.tables, args.output
        outputs = publish_stages(
            spark, STAGES, SIDE_TABLES, *paths, resume=not args.fresh
        )
    finally:
        release_scratch(spark)
    for name, output in outputs.items():
        report = output.report()
        print(
            f"{name}: {report['rows_in']} rows to {report['rows_out']} in {output.path(RESULT_TABLE)}"
        )


if __name__ == "__main__":
    main()
