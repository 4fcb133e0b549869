"""Test that streaming jobs match batch results across micro-batches, restarts and replays."""

import zlib
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starweave.functions.hashing import WIDE_HASHES
from starweave.queries import streams, streams_sql
from starweave.session import STATE_PROVIDER_SETTING
from starweave.sources.tables import read_table, stream_table
from starweave.streaming import feed, ingest, scoring
from starweave.streaming.sinks import KeyedTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    build_rater_sets,
    collect_records,
    read_table_records,
)

NUM_PARTS = 3


@pytest.fixture
def deliver(spark, odd_dir, tmp_path):
    """Run a streaming job on incremental input, simulating a pre-commit crash in the first run."""
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"

    def write_input_part(table_names, part_index):
        for name in table_names:
            table = pq.read_table(f"{odd_dir}/{name}.parquet")
            table_dir = landing_dir / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            part = table.take(list(range(part_index, len(table), NUM_PARTS)))
            pq.write_table(part, table_dir / f"{part_index}.parquet")

    def run_with_restart(start_query, *table_names):
        def process_available_files():
            sources = (
                stream_table(spark, str(landing_dir), name, files_per_batch=1)
                for name in table_names
            )
            start_query(*sources, str(output_dir)).awaitTermination()

        write_input_part(table_names, 0)
        write_input_part(table_names, 1)
        process_available_files()
        for name in ("1", ".1.crc"):
            (output_dir / "checkpoint" / "commits" / name).unlink()
        write_input_part(table_names, 2)
        process_available_files()
        return str(output_dir)

    return run_with_restart


def test_ingest(spark, odd_dir, deliver):
    output_dir = deliver(ingest.ingest_rating_lines, "train_lines")
    summary_df = ingest.summarize_files(spark, output_dir)
    assert_matches_sql(summary_df, streams_sql.INGESTED_FILES, odd_dir)
    totals = summary_df.groupBy().sum("loaded_count", "rejected_count").first()
    loaded_df = ingest.read_loaded_ratings(spark, output_dir)
    quarantined_df = ingest.read_quarantined_lines(spark, output_dir)
    assert (loaded_df.count(), quarantined_df.count()) == totals


def test_ingest_text_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    for name, text in (
        ("a.csv", "user_id, business_id, stars\nu,m,4\n"),
        ("b.csv", "u,m,2\nu\n"),
    ):
        Path(landing_dir, name).write_text(text)
        lines_df = ingest.stream_text_files(spark, str(landing_dir))
        ingest.ingest_rating_lines(lines_df, output_dir).awaitTermination()
    summary = sorted(map(tuple, ingest.summarize_files(spark, output_dir).collect()))
    assert summary == [("a.csv", 1, 1, 0, 4.0), ("b.csv", 1, 0, 1, 2.0)]


def test_latest_ratings(spark, odd_dir, deliver):
    output_dir = deliver(feed.track_latest_ratings, "rating_feed")
    assert_matches_sql(
        feed.LATEST_RATINGS.read(spark, output_dir), streams_sql.LATEST_RATINGS, odd_dir
    )


def test_daily_stats(spark, odd_dir, deliver):
    output_dir = deliver(feed.track_daily_stats, "rating_feed")
    assert_matches_sql(
        feed.DAILY_STATS.read(spark, output_dir), streams_sql.DAILY_STATS, odd_dir
    )


def test_promotions(spark, odd_dir, deliver):
    ratings_df = read_table(spark, odd_dir, "ratings")
    output_dir = deliver(
        lambda feed_df, path: feed.track_promotions(feed_df, ratings_df, path),
        "rating_feed",
    )
    assert_matches_sql(
        feed.PROMOTIONS.read(spark, output_dir), streams_sql.PROMOTIONS, odd_dir
    )


def test_signatures(spark, odd_dir, deliver):
    events = [
        row
        for row in read_table_records(odd_dir, "rating_feed")
        if row["user_id"] is not None
    ]
    expected = [
        {
            "business_id": business_id,
            "signature": [
                min(
                    (a * zlib.crc32(user_id.encode()) + b) % WIDE_HASHES.modulus
                    for user_id in user_ids
                )
                for a, b in zip(WIDE_HASHES.multipliers, WIDE_HASHES.offsets)
            ],
            "last_event_id": max(
                e["event_id"] for e in events if e["business_id"] == business_id
            ),
        }
        for business_id, user_ids in build_rater_sets(events).items()
    ]
    output_dir = deliver(feed.track_signatures, "rating_feed")
    assert_same_rows(collect_records(feed.SIGNATURES.read(spark, output_dir)), expected)
    assert_same_rows(
        collect_records(streams.stream_minhash_signatures(spark, odd_dir)), expected
    )


def test_error_monitor(spark, odd_dir, deliver, monkeypatch):
    for table_attr in ("ERROR_SUMS", "_ARRIVALS"):
        monkeypatch.setattr(
            scoring, table_attr, replace(getattr(scoring, table_attr), snapshot_every=1)
        )
    output_dir = deliver(scoring.monitor_errors, "outside_scores", "rating_feed")
    assert_matches_sql(
        scoring.daily_errors(spark, output_dir), streams_sql.DAILY_ERRORS_CTE, odd_dir
    )


def test_keyed_table_returns_latest_rows_across_snapshots_and_replays(spark, tmp_path):
    table = KeyedTable("table", ("key",), "key STRING, value INT", snapshot_every=2)
    batches = {
        0: [("a", 1), ("b", 1)],
        1: [("a", 2), ("c", 2)],
        2: [("c", None)],
        3: [("d", 4)],
    }
    assert table.read(spark, str(tmp_path)).isEmpty()
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.upsert(
            create_df(spark, table.schema, batches[batch_id]), batch_id, str(tmp_path)
        )
    assert dict(table.read(spark, str(tmp_path)).collect()) == {
        "a": 2,
        "b": 1,
        "c": None,
        "d": 4,
    }
    assert dict(table.read(spark, str(tmp_path), before=2).collect()) == {
        "a": 2,
        "b": 1,
        "c": 2,
    }


def test_state_store_defaults_to_rocksdb(spark, odd_dir, tmp_path):
    session = spark.newSession()
    session.conf.unset(STATE_PROVIDER_SETTING)
    query = feed.track_daily_stats(
        stream_table(session, odd_dir, "rating_feed"), str(tmp_path)
    )
    query.awaitTermination()
    assert "rocksdbGetCount" in query.recentProgress[0].stateOperators[0].customMetrics
