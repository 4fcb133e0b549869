"""End-to-end tests for batch jobs, including reruns and mid-job failures."""

import os
from collections import defaultdict
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starweave.jobs import dictionaries, ingest, maintenance
from starweave.jobs.output import JobOutput
from starweave.jobs.similar_businesses import find_similar_businesses
from starweave.operators.ratings import rating_stats
from starweave.queries import storage_sql
from starweave.sources.tables import LINES_SCHEMA, read_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_csv_lines,
    create_df,
    is_valid_rating,
    collect_records,
    read_table_records,
)

# The malformed lines in these files are synthetic test data.
TRAIN_FILES = {
    "1.csv": "user_id, business_id, stars\na,m1,5\na,m2,1\nb,m1,4\nb,m2,'2.0'\r\nbroken\n",
    "2.csv": "user_id, business_id, stars\n\nc,m3,3\nc,m4,4\na,m2,3\nd,m5,four\n",
}
PROBE_FILE = "user_id, business_id, stars\nc,m1,4\na,m9,2\n,m1,3\na,m1,5\n"


@pytest.fixture
def files(tmp_path):
    """Write the input files and return the training directory, probe file and output paths."""
    (tmp_path / "train").mkdir()
    for name, text in TRAIN_FILES.items():
        (tmp_path / "train" / name).write_text(text)
    (tmp_path / "probes.csv").write_text(PROBE_FILE)
    return [str(tmp_path / name) for name in ("train", "probes.csv", "out")]


def test_finds_similar_businesses_from_text_files(spark, files):
    train_dir, _, output_dir = files
    output = find_similar_businesses(spark, train_dir, output_dir)
    header, lines = read_csv_lines(output.path("pairs"))
    assert (header, lines) == (
        "business_id_1,business_id_2,similarity",
        ["m1,m2,1.0", "m3,m4,1.0"],
    )
    assert output.report()["pair_count"] == 2
    assert output.table("rejected").collect() == [
        (6, "1.csv", "broken", "too_few_fields")
    ]


def test_incremental_load_adds_only_new_files_and_reconciles_line_counts(spark, files):
    train_dir, _, table_path = files
    for _ in range(2):
        ingest.load_rating_files(spark, train_dir, table_path)
        assert ingest.read_loaded_table(spark, table_path).count() == 7
    Path(train_dir, "0.csv").write_text("e,m1,2\n")
    ingest.load_rating_files(spark, train_dir, table_path)
    loaded = ingest.read_loaded_table(spark, table_path).orderBy("line_no").collect()
    assert len(loaded) == 8 and tuple(loaded[-1]) == (13, "0.csv", "e", "m1", 2.0)
    quarantine = ingest.read_loaded_table(spark, table_path, "quarantine").collect()
    reasons = {row.line: row.reason for row in quarantine}
    assert reasons == {"broken": "too_few_fields", "d,m5,four": "bad_stars"}
    assert (
        sum(
            row.line_count
            for row in ingest.read_loaded_table(spark, table_path, "ledger").collect()
        )
        == 13
    )


def get_loaded_users(spark, table_path):
    """Reconcile row counts with the ledger and return the user IDs concatenated in line order."""
    rows = ingest.read_loaded_table(spark, table_path).orderBy("line_no").collect()
    ledger = ingest.read_loaded_table(spark, table_path, "ledger").collect()
    assert (
        sum(row.line_count for row in ledger)
        == len({row.line_no for row in rows})
        == len(rows)
    )
    return "".join(row.user_id for row in rows)


def test_load_tracks_files_by_path_and_allows_only_appends(spark, tmp_path):
    table_path = str(tmp_path / "table")

    def write_and_load(folder, users):
        (tmp_path / folder).mkdir(exist_ok=True)
        (tmp_path / folder / "train.csv").write_text(
            "".join(f"{user},m1,5\n" for user in users)
        )
        ingest.load_rating_files(spark, str(tmp_path / folder), table_path)
        return get_loaded_users(spark, table_path)

    assert write_and_load("first", "a") == "a"
    assert write_and_load("second", "bc") == "abc"
    assert write_and_load("first", "ade") == write_and_load("first", "ade") == "abcde"
    with pytest.raises(ValueError, match="second/train.csv differs"):
        write_and_load("second", "bxy")
    assert get_loaded_users(spark, table_path) == "abcde"


def test_reload_reads_only_new_and_modified_files(spark, tmp_path):
    table_path = str(tmp_path / "table")
    landing_dir = tmp_path / "in 100%"
    old_file, appended_file, new_file = (
        landing_dir / name for name in ("old.csv", "g[1]*.csv", "n{e,w} é+%20.csv")
    )

    def load(**options):
        ingest.load_rating_files(spark, str(landing_dir), table_path, **options)
        return JobOutput.current(spark, table_path)

    landing_dir.mkdir()
    old_file.write_text("a,m1,5\n")
    appended_file.write_text("b,m1,5\n")
    initial_output = load()
    # Edit the file but preserve its size and mtime to detect whether it is read again.
    original_times = old_file.stat().st_atime_ns, old_file.stat().st_mtime_ns
    old_file.write_text("x,m1,5\n")
    os.utime(old_file, ns=original_times)
    assert load() == initial_output
    appended_file.write_text("b,m1,5\nc,m1,5\n")
    new_file.write_text("d,m1,5\n")
    assert (
        load().table("files").count() == 2
        and get_loaded_users(spark, table_path) == "bacd"
    )
    os.utime(new_file, (0, 0))
    assert load() == load() and get_loaded_users(spark, table_path) == "bacd"
    with pytest.raises(ValueError, match="old.csv differs"):
        load(recheck=True)
    os.utime(old_file, (0, 0))
    with pytest.raises(ValueError, match="old.csv differs"):
        load()


def test_parquet_load_appends_only_new_lines_for_known_file_name(spark, tmp_path):
    table_path = str(tmp_path / "table")
    lines = [(n, "1.csv", f"{u},m1,5") for n, u in enumerate("abc")]
    batches = [(lines[:2], "ab"), (lines, "abc"), (lines, "abc")]
    for batch_id, (batch, expected) in enumerate(batches):
        create_df(spark, LINES_SCHEMA, batch).write.parquet(
            f"{tmp_path}/{batch_id}.parquet"
        )
        ingest.load_rating_files(spark, f"{tmp_path}/{batch_id}.parquet", table_path)
        assert get_loaded_users(spark, table_path) == expected


def test_loads_catalog_from_json_file(spark, tmp_path):
    lines = ['{"business_id": "m1", "stars": 4}', "{cut", '{"business_id": "m1"}']
    (tmp_path / "catalog.json").write_text("\n".join(lines))
    output = ingest.load_catalog(spark, f"{tmp_path}/catalog.json", f"{tmp_path}/table")
    assert list(map(tuple, output.table("businesses").collect())) == [
        ("m1", None, None, 3, 2)
    ]
    assert output.table("quarantine").select("line_no", "line").collect() == [
        (2, "{cut")
    ]


def test_incremental_merge_matches_full_merge_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    ratings, feed = read_tables(spark, odd_dir, "ratings", "rating_feed")
    maintenance.create_rating_store(ratings, str(tmp_path))
    for remainder in (0, 1):
        batch = feed.filter(F.pmod("event_id", F.lit(2)) == remainder)
        merged = maintenance.refresh_rating_store(batch, str(tmp_path))
    stored_ratings = merged.table("ratings")
    query = f"SELECT user_id, business_id, stars FROM ({storage_sql.MERGED_RATINGS})"
    assert_matches_sql(
        stored_ratings.select("user_id", "business_id", "stars"), query, odd_dir
    )
    recomputed_stats = rating_stats(stored_ratings, "business_id")
    assert_same_rows(
        collect_records(merged.table("business_stats")),
        collect_records(recomputed_stats),
    )

    replayed = maintenance.refresh_rating_store(feed, str(tmp_path))
    for name in ("ratings", "business_stats"):
        assert_same_rows(
            collect_records(replayed.table(name)), collect_records(merged.table(name))
        )
    invalid_rows = [
        row
        for row in read_table_records(odd_dir, "rating_feed")
        if not is_valid_rating(row)
    ]
    assert replayed.table("ignored").count() == len(invalid_rows)


def test_failed_merge_leaves_store_unchanged(spark, odd_dir, tmp_path, monkeypatch):
    ratings, feed = read_tables(spark, odd_dir, "ratings", "rating_feed")
    initial_output = maintenance.create_rating_store(ratings, str(tmp_path))
    failing_stats = spark.range(1).select(
        F.raise_error("stop").cast("string").alias("business_id")
    )
    monkeypatch.setattr(
        maintenance.feeds, "apply_stats_changes", lambda *_: failing_stats
    )
    with pytest.raises(Exception, match="stop"):
        maintenance.refresh_rating_store(feed, str(tmp_path))
    assert JobOutput.current(spark, str(tmp_path)) == initial_output


def test_pair_refresh_matches_full_recompute_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    ratings, feed = read_tables(spark, odd_dir, "ratings", "rating_feed")
    maintenance.create_pair_store(ratings, f"{tmp_path}/kept")
    refreshed, replayed = (
        maintenance.refresh_pair_store(feed, f"{tmp_path}/kept") for _ in range(2)
    )
    all_ratings = ratings.unionByName(feed, allowMissingColumns=True)
    recomputed = maintenance.create_pair_store(all_ratings, f"{tmp_path}/fresh")
    expected = collect_records(recomputed.table("pairs"))
    assert_same_rows(collect_records(refreshed.table("pairs")), expected)
    assert_same_rows(collect_records(replayed.table("pairs")), expected)
    assert (
        replayed.table("pair_changes").isEmpty() and replayed.table("raters").isEmpty()
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5])
def test_small_feed_compares_only_affected_neighborhood(spark, tmp_path, threshold):
    schema = "user_id STRING, business_id STRING"
    rows = [
        (f"u{n}", business)
        for n in range(600)
        for business in ("dominant", f"b{n // 3}")
    ]
    rows += [("u0", "small"), *((f"u{n}", "wide") for n in range(6)), ("u9", "other")]
    new_rows = [("u1", "small"), ("new", "dominant")]
    maintenance.create_pair_store(
        create_df(spark, schema, rows), f"{tmp_path}/kept", threshold
    )
    refreshed = maintenance.refresh_pair_store(
        create_df(spark, schema, new_rows), f"{tmp_path}/kept"
    )

    raters = defaultdict(set)
    for user, business in rows + new_rows:
        raters[business].add(user)
    similarities = {
        (left, right): len(raters[left] & raters[right])
        / len(raters[left] | raters[right])
        for left, right in combinations(sorted(raters), 2)
    }
    actual = {
        (left, right): value
        for left, right, value in refreshed.table("pairs").collect()
    }
    assert actual == {
        pair: value for pair, value in similarities.items() if value >= threshold
    }
    expected_rater_count = sum(
        len(raters[business]) for business in ("small", "b0", "wide")
    )
    assert refreshed.report()["raters_compared"] == expected_rater_count


def test_extend_dictionary_is_idempotent(spark, odd_dir, tmp_path):
    ratings, probes = read_tables(spark, odd_dir, "ratings", "probes")
    initial, extended, replayed = (
        collect_records(dictionaries.extend_dictionary(df, "user_id", str(tmp_path)))
        for df in (ratings, probes, probes)
    )
    assert all(entry in extended for entry in initial)
    assert sorted(entry["idx"] for entry in extended) == list(range(len(extended)))
    assert_same_rows(replayed, extended)
