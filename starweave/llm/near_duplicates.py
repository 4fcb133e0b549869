"""Near-duplicate detection with MinHash LSH, without materializing all pairs in a bucket.

1. Documents with identical shingle sets are deduplicated.
2. Signatures are split into bands. Each bucket picks its most connected member as the pivot, and
   buckets with the same pivot form a *candidate group*. Any two documents that share a bucket also
   share a candidate group.
3. Groups are split into blocks of bounded size, each starting with the pivot. A task compares the
   signatures in a block, verifies matches on the full shingle sets, and returns only a spanning
   forest.
4. A group with several blocks may also have cross-block edges. Members that share too few shingles
   with other components to have such an edge are pruned, which removes documents that only have
   boilerplate in common. The remaining pairs are compared in tiles, unless both documents are in
   the group's largest component. No candidate is lost, regardless of block size.
5. The large-star/small-star algorithm computes connected components from the edges.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.llm.batches import build_list_array, map_text_batches, lengths_to_offsets
from starweave.llm.shingles import MINHASH_DTYPE, MinHashConfig
from starweave.llm.tables import TEXT_KEY_TYPE, select_id_and_text, store, text_key
from starweave.operators.groups import component_roots
from starweave.plans.skew import explode_salts, lookup

# A document counts as one block member per this many shingles, which bounds a block's size in bytes.
_SHINGLES_PER_MEMBER = 2048


def find_near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    block_size: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``n_shingles``, ``component_id``, ``kept`` and the text ``key`` for each ``doc_id``.

    Words are split on ASCII whitespace, with A-Z lowercased. Two documents are connected if the
    Jaccard similarity of their shingle sets meets the threshold. ``component_id`` is the smallest
    id in the connected component, and ``kept`` is true only for that document. Null or blank texts
    match nothing, and long texts are not truncated. Rows that share an id are treated as one
    document, represented by the text with the most shingles. Rows with a null id are dropped, other
    columns are ignored, and empty input returns an empty DataFrame. ``block_size`` affects only the
    execution plan, never the result.
    """
    valid_docs = select_id_and_text(docs, id_col, text_col).filter(
        F.col("doc_id").isNotNull()
    )
    texts = valid_docs.select(text_key().alias("key"), "text")
    sketches = store(_compute_signatures(texts, minhash))
    non_empty = sketches.filter(F.col("n_shingles") > 0)
    first_doc = F.min(F.struct("doc_id", "key", "n_shingles", "signature")).alias(
        "first"
    )
    distinct_sets = store(
        non_empty.groupBy("fingerprint").agg(first_doc).select("fingerprint", "first.*")
    )

    groups = store(_build_candidate_groups(distinct_sets, minhash))
    candidates = distinct_sets.join(groups, "doc_id", "left_semi")
    shingle_sets = store(_compute_shingle_sets(texts, candidates, minhash))
    components = connected_components(
        _compare_tiles(_assign_blocks(groups, block_size), shingle_sets, minhash)
    )
    tiles = _build_cross_block_tiles(
        groups, components, shingle_sets, minhash, block_size
    )
    if tiles is not None:
        components = connected_components(
            components.union(_compare_tiles(tiles, shingle_sets, minhash))
        )

    nodes = distinct_sets.select("fingerprint", F.col("doc_id").alias("node"))
    labeled = lookup(
        sketches, nodes.join(components, "node", "left"), "fingerprint", "left"
    )
    component_id = F.coalesce("component", "node", "doc_id")
    is_canonical = component_id == F.col("doc_id")
    return labeled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one unmodified input row per group found by :func:`find_near_duplicate_groups`."""
    groups = find_near_duplicate_groups(docs, minhash, id_col=id_col, text_col=text_col)
    keyed_docs = docs.select(
        F.struct("*").alias("row"), text_key(id_col, text_col).alias("key")
    )
    return _deduplicate_by_key(
        keyed_docs.join(groups.filter("kept"), "key", "left_semi")
    ).select("row.*")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable node. Root nodes are omitted."""
    return component_roots(edges, store).withColumnRenamed("root", "component")


def _deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep one row per ``key``. This needs no extra shuffle after a join on the same key."""
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (
        df.withColumn("number", row_number).filter(F.col("number") == 1).drop("number")
    )


def _compute_signatures(texts: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Compute each document's shingle count, 128-bit shingle set fingerprint and MinHash signature."""

    def sketch_batch(batch: pa.RecordBatch) -> tuple:
        shingle_sets = minhash.shingle_sets(batch["text"])
        fingerprints = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
        signatures = [row.tobytes() for row in minhash.signatures(shingle_sets)]
        return (
            [len(shingles) for shingles in shingle_sets],
            batch["key"],
            fingerprints,
            signatures,
        )

    schema = (
        f"n_shingles BIGINT, key {TEXT_KEY_TYPE}, fingerprint BINARY, signature BINARY"
    )
    by_id = map_text_batches(texts, sketch_batch, schema).groupBy(
        F.col("key.doc_id").alias("doc_id")
    )
    return by_id.agg(F.max(F.struct("*")).alias("largest")).select(
        "doc_id", "largest.*"
    )


def _build_candidate_groups(
    distinct_sets: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return ``pivot``, ``doc_id`` and ``n_shingles`` for each member of each candidate group."""
    band_bytes = minhash.rows * MINHASH_DTYPE.itemsize
    bucket_keys = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(minhash.bands)
    ]
    doc_buckets = distinct_sets.select(
        "doc_id", "n_shingles", F.explode(F.array(bucket_keys)).alias("bucket")
    )
    shared_buckets = doc_buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    total_bucket_size = F.sum("count").over(Window.partitionBy("doc_id"))
    members = store(
        lookup(doc_buckets, shared_buckets, "bucket").withColumn(
            "reach", total_bucket_size
        )
    )
    pivot = F.max_by("doc_id", F.struct("reach", "doc_id")).alias("pivot")
    with_pivot = lookup(members, members.groupBy("bucket").agg(pivot), "bucket")
    return with_pivot.select("pivot", "doc_id", "n_shingles").distinct()


def _compute_shingle_sets(
    texts: DataFrame, candidates: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return each candidate's signature and shingles. Other shingle sets are never materialized."""

    def shingle_batch(batch: pa.RecordBatch) -> tuple:
        shingle_sets = minhash.shingle_sets(batch["text"])
        offsets = lengths_to_offsets([len(shingles) for shingles in shingle_sets])
        return (
            batch["doc_id"],
            batch["signature"],
            build_list_array(np.concatenate(shingle_sets), offsets),
        )

    candidate_texts = _deduplicate_by_key(
        texts.join(candidates.select("key", "doc_id", "signature"), "key")
    )
    return map_text_batches(
        candidate_texts,
        shingle_batch,
        "doc_id BIGINT, signature BINARY, shingles ARRAY<BIGINT>",
    )


def _block_count(block_size: int, condition: Column | None = None) -> Column:
    """Return an aggregate for the number of blocks needed by group members matching ``condition``."""
    weight = F.ceil(F.col("n_shingles") / _SHINGLES_PER_MEMBER)
    return F.ceil(
        F.sum(weight if condition is None else F.when(condition, weight)) / block_size
    )


def _block_id(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(block_count_col))


def _assign_blocks(groups: DataFrame, block_size: int) -> DataFrame:
    """Hash each member into one block of its group, and replicate the pivot to every block."""
    block_counts = groups.groupBy("pivot").agg(_block_count(block_size).alias("blocks"))
    all_blocks = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    is_pivot = F.col("doc_id") == F.col("pivot")
    assigned_block = F.array(_block_id("blocks"))
    return lookup(groups, block_counts, "pivot").select(
        "pivot",
        F.explode(F.when(is_pivot, all_blocks).otherwise(assigned_block)).alias("tile"),
        "doc_id",
        F.col("doc_id").alias("label"),
        F.lit(True).alias("probe"),
    )


def _build_cross_block_tiles(
    groups: DataFrame,
    components: DataFrame,
    shingle_sets: DataFrame,
    minhash: MinHashConfig,
    block_size: int,
) -> DataFrame | None:
    """Build tiles for the remaining cross-block comparisons, or return None if there are none.

    After pruning, members outside a group's largest component are compared with all of the group's
    members.
    """
    block_counts = groups.groupBy("pivot").agg(_block_count(block_size).alias("blocks"))
    multi_block = (
        lookup(
            groups, block_counts.filter(F.col("blocks") > 1).select("pivot"), "pivot"
        )
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "pivot",
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("label"),
        )
    )
    unresolved = store(
        lookup(multi_block, _keys_with_multiple_labels(multi_block, "pivot"), "pivot")
    )
    if unresolved.isEmpty():
        return None
    members = store(
        _filter_linkable_members(unresolved, shingle_sets, minhash.threshold_percent)
    )
    if members.isEmpty():
        return None

    main_label = F.max_by("label", F.struct("count", "label")).alias("main")
    main_labels = (
        members.groupBy("pivot", "label").count().groupBy("pivot").agg(main_label)
    )
    with_main_label = lookup(members, main_labels, "pivot")
    is_outside_main = F.col("label") != F.col("main")
    grid = with_main_label.groupBy("pivot").agg(
        _block_count(block_size, is_outside_main).alias("rows"),
        _block_count(block_size).alias("columns"),
    )
    with_grid = lookup(with_main_label, grid.filter(F.col("rows").isNotNull()), "pivot")
    probes = with_grid.filter(is_outside_main).withColumns(
        {
            "row": _block_id("rows"),
            "column": explode_salts(F.col("columns")),
            "probe": F.lit(True),
        }
    )
    targets = with_grid.withColumns(
        {
            "row": explode_salts(F.col("rows")),
            "column": _block_id("columns"),
            "probe": F.lit(False),
        }
    )
    tile_id = (F.col("row") * F.col("columns") + F.col("column")).alias("tile")
    return probes.unionByName(targets).select(
        "pivot", tile_id, "doc_id", "label", "probe"
    )


def _keys_with_multiple_labels(df: DataFrame, key_col: str) -> DataFrame:
    has_multiple_labels = (F.min("label") != F.max("label")).alias("mixed")
    return df.groupBy(key_col).agg(has_multiple_labels).filter("mixed").select(key_col)


def _filter_linkable_members(
    members: DataFrame, shingle_sets: DataFrame, threshold_percent: int
) -> DataFrame:
    """Keep the members that share enough shingles with other components to form an edge.

    With t = ``threshold_percent``, an edge between sets of sizes n and m requires an overlap of
    t / (100 + t) * (n + m) shingles, and m is at least the size of the smallest remaining candidate.
    """
    documents = (
        members.select("doc_id", "label").distinct().join(shingle_sets, "doc_id")
    )
    shingles = documents.select(
        "doc_id", "label", F.explode("shingles").alias("shingle")
    )
    shared_shingles = lookup(
        shingles, _keys_with_multiple_labels(shingles, "shingle"), "shingle"
    )
    with_overlap = members.join(
        shared_shingles.groupBy("doc_id").agg(F.count("*").alias("common")), "doc_id"
    )
    candidates = store(
        with_overlap.filter(
            100 * F.col("common") >= threshold_percent * F.col("n_shingles")
        )
    )
    min_sizes = candidates.groupBy("pivot").agg(F.min("n_shingles").alias("smallest"))
    scaled_min_overlap = threshold_percent * (F.col("n_shingles") + F.col("smallest"))
    return lookup(candidates, min_sizes, "pivot").filter(
        (100 + threshold_percent) * F.col("common") >= scaled_min_overlap
    )


def _compare_tiles(
    tiles: DataFrame, shingle_sets: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return the edges between labels within each tile, at most one per input row."""

    def find_edges(tile: pa.Table) -> pa.Table:
        is_probe = tile["probe"].to_numpy()
        is_pivot = tile["is_pivot"].to_numpy()
        order = np.lexsort((~is_pivot, ~is_probe))
        labels = tile["label"].to_numpy()[order]
        signatures = np.frombuffer(
            b"".join(tile["signature"].to_pylist()), MINHASH_DTYPE
        )
        merged = minhash.merge_labels(
            labels,
            signatures.reshape(len(order), -1)[order],
            tile["shingles"].to_numpy()[order],
            is_probe.sum(),
        )
        return pa.table(
            {"node": labels[merged != labels], "component": merged[merged != labels]}
        )

    with_shingles = lookup(tiles, shingle_sets, "doc_id").withColumn(
        "is_pivot", F.col("doc_id") == F.col("pivot")
    )
    return with_shingles.groupBy("pivot", "tile").applyInArrow(
        find_edges, "node BIGINT, component BIGINT"
    )
