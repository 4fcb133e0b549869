"""Command-line entry point: ``python -m starweave.llm <query> <tables> <output>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starweave.llm import queries
from starweave.plans.scratch import release_scratch
from starweave.session import build_session
from starweave.sources.versions import VersionedFolder


def get_corpus_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: func
        for name, func in inspect.getmembers(queries, inspect.isfunction)
        if func.__module__ == queries.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m starweave.llm")
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in get_corpus_queries().items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("tables", help="folder of Parquet tables")
        subparser.add_argument(
            "output", help="folder in which a new version is published"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    spark = spark or build_session(args.master)
    try:
        with VersionedFolder(spark, args.output).publish() as folder:
            args.query(spark, args.tables).write.parquet(f"{folder}/result")
    finally:
        release_scratch(spark)
    print(f"{folder}/result")


if __name__ == "__main__":
    main()
