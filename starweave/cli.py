"""Command-line interface: ``python -m starweave <command> ...``. Use ``--help`` to list commands."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starweave.functions.hashing import CLASSIC_HASHES, SEEDED_HASHES, WIDE_HASHES
from starweave.jobs import ingest, maintenance, prediction, training, validation
from starweave.jobs.output import JobOutput
from starweave.jobs.similar_businesses import find_similar_businesses
from starweave.models import als, biased_mf, biases
from starweave.operators.holdout import HOLDOUT_DIVISOR
from starweave.operators.similarity import SIMILARITY_THRESHOLD
from starweave.plans.scratch import release_scratch
from starweave.queries.listing import discover_queries
from starweave.session import build_session
from starweave.sources.tables import SCHEMAS
from starweave.sources.versions import VersionedFolder
from starweave.streaming import feed

_HASH_FAMILIES = {
    "seeded": SEEDED_HASHES,
    "wide": WIDE_HASHES,
    "classic": CLASSIC_HASHES,
}
_MODEL_TRAINERS = {"biases": biases.fit, "als": als.fit, "biased": biased_mf.fit}
_STORE_OPERATIONS = {
    "ratings": (maintenance.create_rating_store, maintenance.refresh_rating_store),
    "pairs": (maintenance.create_pair_store, maintenance.refresh_pair_store),
}
_TRACKERS = {
    "latest-ratings": feed.track_latest_ratings,
    "daily-stats": feed.track_daily_stats,
    "signatures": feed.track_signatures,
}

Command = Callable[[SparkSession, argparse.Namespace], Any]


def _run_similar(spark: SparkSession, args: argparse.Namespace) -> Any:
    """Find pairs of businesses with similar sets of raters."""
    options = args.threshold, _HASH_FAMILIES[args.hashes], args.hashes == "classic"
    return _summarize_output(
        find_similar_businesses(spark, args.train, args.output, *options)
    )


def _run_split(spark: SparkSession, args: argparse.Namespace) -> Any:
    """Split rating files into training and probe sets, holding out each user's latest ratings."""
    paths = args.files, args.train, args.probes
    return _summarize_output(validation.split_rating_files(spark, *paths, args.one_in))


def _run_backtest(spark: SparkSession, args: argparse.Namespace) -> Any:
    """Replay a feed and predict each rating from the means known before it arrived."""
    tables = _read_table(spark, "ratings", args.ratings), _read_table(
        spark, "rating_feed", args.feed
    )
    return _summarize_output(validation.backtest_feed(*tables, args.output))


def _run_predict(spark: SparkSession, args: argparse.Namespace) -> Any:
    """Predict held-out ratings by case: 1 ALS, 2 user-based, 3 item-based, 4 LSH neighbours."""
    cases = args.case or list(prediction.CASES)
    outputs = prediction.predict_cases(
        spark, args.train, args.probes, cases, args.output, resume=not args.again
    )
    return {case_no: _summarize_output(output) for case_no, output in outputs.items()}


def _run_predict_classic(spark: SparkSession, args: argparse.Namespace) -> Any:
    """Run case 4 with the classic hashes and the spaced header used by existing prediction files."""
    return _summarize_output(
        prediction.predict_classic(spark, args.train, args.probes, args.output)
    )


def _run_hybrid(spark: SparkSession, args: argparse.Namespace) -> Any:
    """Predict with biased matrix factorization, using the catalog for rarely rated businesses."""
    paths = args.train, args.probes, args.catalog, args.output
    return _summarize_output(prediction.predict_hybrid(spark, *paths))


def _run_load_ratings(spark: SparkSession, args: argparse.Namespace) -> Any:
    """Incrementally load rating files into a typed table."""
    ingest.load_rating_files(spark, args.files, args.table, args.recheck)
    table_names = ("ratings", "quarantine")
    return {
        name: ingest.read_loaded_table(spark, args.table, name).count()
        for name in table_names
    }


def _run_load_catalog(spark: SparkSession, args: argparse.Namespace) -> Any:
    """Load the business catalog from JSON Lines files."""
    return {"folder": ingest.load_catalog(spark, args.files, args.table).folder}


def _run_create_store(spark: SparkSession, args: argparse.Namespace) -> Any:
    """Create a store of current ratings and their statistics, or of all similar business pairs."""
    create_store, _ = _STORE_OPERATIONS[args.kind]
    if args.patch_share:
        if args.kind != "ratings":
            raise ValueError("only a store of ratings keeps patches")
        create_store = partial(create_store, patch_share=args.patch_share)
    return _summarize_output(
        create_store(_read_table(spark, "ratings", args.ratings), args.store)
    )


def _run_refresh_store(spark: SparkSession, args: argparse.Namespace) -> Any:
    """Merge a feed of rating events into an existing rating or pair store."""
    _, refresh_store = _STORE_OPERATIONS[args.kind]
    return _summarize_output(
        refresh_store(_read_table(spark, "rating_feed", args.feed), args.store)
    )


def _run_compact_store(spark: SparkSession, args: argparse.Namespace) -> Any:
    """Compact a rating store by merging its patches into its buckets."""
    return _summarize_output(maintenance.compact_rating_store(spark, args.store))


def _run_train(spark: SparkSession, args: argparse.Namespace) -> Any:
    """Fit a model on a rating table and save it."""
    return (
        _MODEL_TRAINERS[args.kind](_read_table(spark, "ratings", args.ratings))
        .save(args.model)
        .settings
    )


def _run_recommend(spark: SparkSession, args: argparse.Namespace) -> Any:
    """Recommend each user's top unrated businesses with a saved biased matrix factorization model."""
    ratings = _read_table(spark, "ratings", args.ratings)
    paths = args.model, args.output
    return _summarize_output(
        training.publish_recommendations(ratings, *paths, args.top, args.exact)
    )


def _run_track(spark: SparkSession, args: argparse.Namespace) -> Any:
    """Update a table by streaming rating events from a directory of Parquet files."""
    events = spark.readStream.schema(SCHEMAS["rating_feed"]).parquet(args.feed)
    _TRACKERS[args.table](events, args.output, args.interval).awaitTermination()
    return {"folder": args.output}


def _run_query(spark: SparkSession, args: argparse.Namespace) -> Any:
    """Run a named query on a directory of tables and publish the result as Parquet."""
    with VersionedFolder(spark, args.output).publish() as version_dir:
        discover_queries()[args.name](spark, args.tables).write.parquet(
            f"{version_dir}/result"
        )
    return {"folder": version_dir}


def _read_table(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def _summarize_output(output: JobOutput) -> dict[str, Any]:
    return {"folder": output.folder, **output.report()}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starweave")
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    similar = add_command("similar", _run_similar, "train", "output")
    similar.add_argument("--threshold", type=float, default=SIMILARITY_THRESHOLD)
    similar.add_argument("--hashes", choices=_HASH_FAMILIES, default="seeded")
    predict = add_command("predict", _run_predict, "train", "probes", "output")
    predict.add_argument("--case", type=int, choices=prediction.CASES, action="append")
    predict.add_argument(
        "--again", action="store_true", help="also redo finished cases"
    )
    add_command("predict-classic", _run_predict_classic, "train", "probes", "output")
    add_command("hybrid", _run_hybrid, "train", "probes", "catalog", "output")
    split = add_command("split", _run_split, "files", "train", "probes")
    split.add_argument(
        "--one-in",
        type=int,
        default=HOLDOUT_DIVISOR,
        help="hold out one rating in so many",
    )
    add_command("backtest", _run_backtest, "ratings", "feed", "output")
    load = add_command("load-ratings", _run_load_ratings, "files", "table")
    load.add_argument(
        "--recheck", action="store_true", help="also read files that look unchanged"
    )
    add_command("load-catalog", _run_load_catalog, "files", "table")
    create = add_command("create-store", _run_create_store, "ratings", "store")
    create.add_argument(
        "--patch-share",
        type=float,
        default=0.0,
        help="patch a bucket until this share has changed",
    )
    for store_parser in (
        create,
        add_command("refresh-store", _run_refresh_store, "feed", "store"),
    ):
        store_parser.add_argument(
            "--kind", choices=_STORE_OPERATIONS, default="ratings"
        )
    add_command("compact-store", _run_compact_store, "store")
    train = add_command("train", _run_train, "ratings", "model")
    train.add_argument("--kind", choices=_MODEL_TRAINERS, default="biased")
    recommend = add_command("recommend", _run_recommend, "ratings", "model", "output")
    recommend.add_argument("--top", type=int, default=10)
    recommend.add_argument(
        "--exact", action="store_true", help="miss nothing, at a higher cost"
    )
    track = add_command("track", _run_track, "feed", "output")
    track.add_argument("--table", choices=_TRACKERS, default="latest-ratings")
    track.add_argument(
        "--interval", help='such as "1 minute"; by default stop when caught up'
    )
    query = add_command("query", _run_query)
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("tables")
    query.add_argument("output")
    subparsers.add_parser("queries", help="List the named queries.").set_defaults(
        run=None
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.run is None:
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = spark or build_session(args.master)
    try:
        print(json.dumps(args.run(spark, args), indent=2))
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"starweave: {error}") from error
    finally:
        release_scratch(spark)
