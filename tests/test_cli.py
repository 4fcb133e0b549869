"""End-to-end tests for the command-line interface."""

import json
import shutil

import pytest

from starweave.cli import main
from starweave.jobs.output import JobOutput
from starweave.queries.listing import discover_queries
from starweave.queries.storage_sql import MERGED_RATINGS
from starweave.streaming.feed import DAILY_STATS
from tests.support import assert_same_rows, read_csv_lines, collect_records, run_sql


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main([str(arg) for arg in args], spark)
        return json.loads(capsys.readouterr().out)

    return run_command


def test_every_query_is_listed_with_a_description(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()
    assert all(text.endswith(".") for text in descriptions.values())


def test_predict_rejects_unknown_case():
    with pytest.raises(SystemExit):
        main(["predict", "train", "probes", "out", "--case", "5"])


def test_missing_input_exits_with_error_message(run, tmp_path):
    with pytest.raises(SystemExit, match="no such input"):
        run("similar", tmp_path / "missing.csv", tmp_path / "pairs")


def test_commands_on_raw_files(run, tmp_path):
    ratings_path = tmp_path / "ratings.csv"
    catalog_path = tmp_path / "catalog.json"
    ratings_path.write_text("a,m1,5\na,m2,3\n")
    catalog_path.write_text(json.dumps({"business_id": "m2", "stars": 1.5}))
    report = run("similar", ratings_path, tmp_path / "pairs", "--hashes", "classic")
    assert report["pair_count"] == 1
    assert (
        read_csv_lines(f"{report['folder']}/pairs")[0]
        == "business_id_1, business_id_2, similarity"
    )
    split_dirs = tmp_path / "train", tmp_path / "probes"
    assert run("split", ratings_path, *split_dirs, "--one-in", 2)["probe_count"] == 1
    output_dir = run(
        "predict", ratings_path, ratings_path, tmp_path / "cases", "--case", 3
    )["3"]["folder"]
    assert read_csv_lines(f"{output_dir}/predictions")[1] == ["a,m1,3.0", "a,m2,4.0"]
    assert run("load-ratings", ratings_path, tmp_path / "typed") == {
        "ratings": 2,
        "quarantine": 0,
    }
    output_dir = run(
        "hybrid", ratings_path, ratings_path, catalog_path, tmp_path / "hybrid"
    )["folder"]
    assert read_csv_lines(f"{output_dir}/predictions")[1][1] == "a,m2,1.5"


def test_commands_on_tables(spark, run, small_dir, tmp_path):
    ratings_path = f"{small_dir}/ratings.parquet"
    feed_path = f"{small_dir}/rating_feed.parquet"
    run("create-store", ratings_path, tmp_path / "store")
    assert run("refresh-store", feed_path, tmp_path / "store")["folder"].endswith(
        "v000002"
    )
    assert (
        0 < run("backtest", ratings_path, feed_path, tmp_path / "backtest")["rmse"] < 2
    )
    assert run("train", ratings_path, tmp_path / "model")["rank"] == 20
    recommendations_dir = run(
        "recommend", ratings_path, tmp_path / "model", tmp_path / "best", "--top", 1
    )["folder"]
    stats_dir = run("query", "user_stats", small_dir, tmp_path / "stats")["folder"]
    user_count = spark.read.parquet(f"{stats_dir}/result").count()
    assert (
        spark.read.parquet(f"{recommendations_dir}/recommendations").count()
        == user_count
    )


def test_patched_store_contains_merged_ratings(spark, run, small_dir, tmp_path):
    ratings_path = f"{small_dir}/ratings.parquet"
    store_dir = tmp_path / "store"
    with pytest.raises(SystemExit, match="only a store of ratings"):
        run(
            "create-store",
            ratings_path,
            store_dir,
            "--kind",
            "pairs",
            "--patch-share",
            0.5,
        )
    with pytest.raises(SystemExit, match="under 1"):
        run("create-store", ratings_path, store_dir, "--patch-share", 1)
    run("create-store", ratings_path, store_dir, "--patch-share", 0.5)
    refresh_report = run("refresh-store", f"{small_dir}/rating_feed.parquet", store_dir)
    compaction_report = run("compact-store", store_dir)
    assert (
        refresh_report["ratings"]["buckets_written"]
        == compaction_report["ratings"]["patch_rows"]
        == 0
    )
    expected = run_sql(MERGED_RATINGS, small_dir)
    for report in (refresh_report, compaction_report):
        stored_df = (
            JobOutput(spark, report["folder"])
            .table("ratings")
            .select(*expected.column_names)
        )
        assert_same_rows(collect_records(stored_df), expected.to_pylist())


def test_track_writes_daily_stats_from_feed(spark, run, small_dir, tmp_path):
    (tmp_path / "landing").mkdir()
    shutil.copy(f"{small_dir}/rating_feed.parquet", tmp_path / "landing")
    paths = tmp_path / "landing", tmp_path / "live"
    output_dir = run("track", *paths, "--table", "daily-stats")["folder"]
    assert not DAILY_STATS.read(spark, output_dir).isEmpty()
