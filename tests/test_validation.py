"""Tests for the holdout split and feed replay. Malformed lines are synthetic."""

from pathlib import Path

import pytest
from starweave.jobs.validation import split_rating_files
from starweave.operators.holdout import replay_feed
from starweave.queries.evaluation_sql import FEED_BACKTEST
from starweave.sources import filesystem
from starweave.sources.tables import read_tables
from starweave.sources.versions import VersionedFolder
from tests.support import LARGE_TABLE_SETTINGS, assert_matches_sql, spark_settings

TRAIN_LINES = ['a,"m1 ,0.00001', "a, m2,4", "b,m1,123456789", "a,m3,2.5", "a,m4,1"]


@pytest.mark.parametrize("writes_before_the_stop", range(4))
def test_paired_outputs_are_published_atomically(
    spark, tmp_path, monkeypatch, writes_before_the_stop
):
    train_store, probe_store = (
        VersionedFolder(spark, str(tmp_path / name)) for name in ("train", "probes")
    )
    with train_store.publish_with(probe_store):
        pass
    writers = [filesystem.write_json] * writes_before_the_stop + [lambda *_: None] * 3
    monkeypatch.setattr(filesystem, "write_json", lambda *args: writers.pop(0)(*args))
    with train_store.publish_with(probe_store):
        pass
    expected = "v000002" if writes_before_the_stop > 1 else "v000001"
    assert (
        Path(train_store.current()).name == Path(probe_store.current()).name == expected
    )


def test_replay_preserves_sums_and_latest_events_across_epochs(spark, odd_dir):
    with spark_settings(spark, LARGE_TABLE_SETTINGS):
        replayed_df = replay_feed(
            *read_tables(spark, odd_dir, "ratings", "rating_feed")
        )
        assert_matches_sql(replayed_df, FEED_BACKTEST, odd_dir)
