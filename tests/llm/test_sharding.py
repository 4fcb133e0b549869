"""Tests for jump consistent hashing, using the published algorithm as a reference."""

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starweave.llm import queries, sharding
from tests.llm.corpus import create_documents_df, collect_sorted_tuples
from tests.support import get_executed_plan, create_df


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(1)
    seeds = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(300)),
    ]
    shard_counts = (1, 2, 16, 1000, 2**31 - 1)
    shard_cols = (sharding.jump_hash(F.col("seed"), count) for count in shard_counts)
    for seed, *actual in (
        create_df(spark, "seed BIGINT", zip(seeds))
        .select("seed", *shard_cols)
        .collect()
    ):
        assert actual == [reference_jump_hash(seed, count) for count in shard_counts]


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    ids_df = spark.range(17_000).toDF("doc_id")
    moved_rows = sharding.find_rows_to_move(ids_df, 16, 17).collect()
    assert {row.grown_shard for row in moved_rows} == {16}
    assert len(moved_rows) == pytest.approx(1000, rel=0.1)
    assert len({row.shard for row in moved_rows}) == 16


def test_assigns_slot_to_every_row_including_null_and_hot_keys(spark):
    keys = [None, None, *[7] * 100, *range(200)]
    docs_df = create_documents_df(spark, [(key, "a") for key in keys])
    sharded_df = sharding.assign_shards(docs_df.withColumn("shard", F.lit("old")), 4)
    assert collect_sorted_tuples(sharded_df, *docs_df.columns) == collect_sorted_tuples(
        docs_df
    )
    rows = sharded_df.collect()
    assert len({(row.doc_id, row.shard) for row in rows}) == len(set(keys))
    for shard, size in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(size)
        )
    assert sharding.assign_shards(docs_df.limit(0), 4).count() == 0


def test_manifest_computes_full_text_size_and_checksum_without_python_udfs(
    spark, as_tables
):
    rows = [(1, None), (2, ""), (3, "é" * 500_000), (4, "same"), (5, "same")]
    manifest_df = queries.document_shards(
        spark, as_tables(documents=create_documents_df(spark, rows))
    )
    encoded = [(key, (text or "").encode()) for key, text in rows]
    expected = [(key, len(data) + 1, zlib.crc32(data), "key") for key, data in encoded]
    assert (
        collect_sorted_tuples(manifest_df, "doc_id", "size", "text_crc32", "law")
        == expected
    )
    assert all(row.grown_shard in (row.shard, 16) for row in manifest_df.collect())
    assert "Python" not in get_executed_plan(
        manifest_df
    ) and "Arrow" not in get_executed_plan(manifest_df)


def test_written_shards_contain_assigned_rows(spark, tmp_path):
    docs_df = create_documents_df(spark, [(key, f"text {key}") for key in range(50)])
    sharding.write_shards(
        docs_df.withColumn("shard", F.lit("old")), f"{tmp_path}/shards", 3
    )
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    columns = ("doc_id", "text", "shard")
    assert collect_sorted_tuples(written_df, *columns) == collect_sorted_tuples(
        sharding.assign_shards(docs_df, 3), *columns
    )
    stale_df = written_df.withColumn("grown_shard", F.lit("old"))
    moved_dfs = (sharding.find_rows_to_move(df, 4, 6) for df in (stale_df, docs_df))
    assert (
        len(
            {
                repr(collect_sorted_tuples(df, *columns, "grown_shard"))
                for df in moved_dfs
            }
        )
        == 1
    )
