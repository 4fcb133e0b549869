"""Tests for skew handling, ranking, concurrency and scratch directory utilities."""

import random
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starweave.plans import scratch
from starweave.plans.concurrency import run_together
from starweave.plans.ranking import number_rows, top_k
from starweave.plans.skew import (
    ROWS_PER_SALT,
    salted_join,
    join_first_n,
    lookup,
    blocked_cross_join,
)
from tests.disk import get_shuffle_file_sizes
from tests.support import (
    LARGE_TABLE_SETTINGS,
    get_executed_plan,
    create_df,
    spark_settings,
)


def plain_join(facts, table, key):
    return facts.join(table, key)


@pytest.mark.parametrize(("join", "split_joins"), [(plain_join, 0), (lookup, 2)])
def test_only_lookup_triggers_aqe_skew_join_between_aggregations_on_join_key(
    spark, join, split_joins
):
    key = F.when(F.col("id") % 3 > 0, -1).otherwise(F.col("id"))
    facts = spark.range(60_000, numPartitions=8).withColumn("key", key)
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    joined = facts
    for agg_expr in (F.min("id").alias("low"), F.max("id").alias("high")):
        joined = join(joined, facts.groupBy("key").agg(agg_expr), "key")
    result = joined.groupBy("key").agg(
        F.sum(F.col("high") - F.col("low") + F.col("id"))
    )
    with spark_settings(spark, LARGE_TABLE_SETTINGS | skew_settings):
        assert get_executed_plan(result).count("skew=true") == split_joins


def test_salted_join_distributes_hot_key_across_partitions(spark):
    size = 40 * ROWS_PER_SALT
    group_cols = [F.lit("hot").alias("key"), F.lit(size).alias("size")]
    members = scratch.materialize(
        spark.range(size).select(F.col("id").alias("member"), *group_cols)
    )
    requests = scratch.materialize(spark.range(3).select("id", *group_cols))
    with spark_settings(spark, LARGE_TABLE_SETTINGS):
        joined = salted_join(requests, members, "key", size="size", member="member")
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert joined.distinct().count() == sum(partition_sizes) == 3 * size
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_join_first_n_respects_per_request_limit(spark):
    members = spark.range(1000).select(
        F.lit("g").alias("key"), F.col("id").alias("position"), "id"
    )
    requests = create_df(
        spark, "key STRING, wanted INT", [("g", n) for n in (0, 2, 700, 5000)]
    )
    joined = join_first_n(requests, members, "key", F.col("wanted"))
    actual = joined.groupBy("wanted").agg(F.count("*"), F.max("id")).collect()
    assert sorted(map(tuple, actual)) == [(2, 2, 1), (700, 700, 699), (5000, 1000, 999)]


def test_blocked_cross_join_avoids_cartesian_and_nested_loop_plans(spark):
    joined = blocked_cross_join(spark.range(100), spark.range(3).toDF("label"), "id")
    assert joined.distinct().count() == joined.count() == 300
    plan = get_executed_plan(joined)
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_number_rows_handles_groups_spanning_partitions(spark):
    values = random.Random(1).sample(range(-(10**12), 10**12), 900)
    rows = [("hot" if n % 3 else f"g{n % 7}", value) for n, value in enumerate(values)]
    with spark_settings(spark, LARGE_TABLE_SETTINGS):
        numbered = number_rows(
            create_df(spark, "key STRING, value BIGINT", rows), ["value"], ["key"]
        )
        result = numbered.collect()
    assert len(result) == len(rows)
    for key, value, position in result:
        assert position == sum(
            other_key == key and other_value < value for other_key, other_value in rows
        )


def test_top_k_is_applied_before_shuffle(spark):
    top_rows = top_k(
        spark.range(1000).withColumn("key", F.col("id") % 2), ["key"], [F.desc("id")], 2
    )
    assert {row.id: row.place for row in top_rows.collect()} == {
        996: 2,
        997: 2,
        998: 1,
        999: 1,
    }
    plan_lines = get_executed_plan(top_rows).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan_lines)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get(scratch.CHECKPOINT_DIR_KEY)).as_uri()
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(path.startswith(checkpoint_uri) for path in files)


def test_materialize_cleans_up_upstream_shuffle_files(spark):
    files_before = get_shuffle_file_sizes(spark).keys()
    materialized = scratch.materialize(spark.range(1000).repartition(3, "id"))
    deadline = time.monotonic() + 10
    while (
        get_shuffle_file_sizes(spark).keys() - files_before
        and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    assert not get_shuffle_file_sizes(spark).keys() - files_before
    assert materialized.count() == 1000


def test_release_scratch_preserves_unrelated_directories(spark):
    unrelated_dir = Path(spark.conf.get(scratch.CHECKPOINT_DIR_KEY)) / "someone-else"
    unrelated_dir.mkdir()
    scratch_dir = Path(scratch.scratch_path(spark, "table")).parent
    assert scratch_dir.exists()
    scratch.release_scratch(spark)
    assert unrelated_dir.exists() and not scratch_dir.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_together_preserves_order_and_propagates_exceptions(spark):
    assert run_together(spark, spark.range(5).count, lambda: "second") == [5, "second"]
    with pytest.raises(ZeroDivisionError):
        run_together(spark, spark.range(5).count, lambda: 1 / 0)
