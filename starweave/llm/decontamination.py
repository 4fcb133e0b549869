"""Detect and drop documents that contain exact or fuzzy matches of benchmark items.

1. Items are split into passages, which are hash-partitioned into blocks. A passage that allows e
   edits has e + 1 *seeds* (non-overlapping word n-grams), so every match has at least one intact.
2. The corpus is scanned once, regardless of benchmark size. A Bloom filter of all seeds selects the
   candidate *regions* that could contain a passage, and only their word hashes go downstream.
3. A join on the seeds routes each region to the relevant blocks, where its item-sized windows are
   embedded, looked up in the block's LSH tables and verified (see ``edit_index``).

Texts are compared word by word, ignoring case and punctuation; each Chinese or Japanese character
counts as a word. In all functions, a null text has no words and long texts are searched in full.
Each corpus row is evaluated on its own text, even if its id is null or duplicated. Duplicate items
count once, and items with a null id are treated as one item. Other columns are ignored. An empty
benchmark matches nothing, and an empty corpus returns no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.batches import (
    ddl_to_arrow_schema,
    rows_to_columns,
    concat_ranges,
    build_list_array,
    map_text_batches,
    get_bytes_and_offsets,
)
from starweave.llm.bloom import BloomFilter
from starweave.llm.edit_index import (
    MAX_PASSAGE_WORDS,
    RECALL_TRIALS,
    EditDistanceIndex,
    CGKHasher,
    allowed_edits,
    calibrate_hasher,
)
from starweave.llm.tables import TEXT_KEY_TYPE, select_id_and_text, store, text_key
from starweave.llm.words import (
    LOWER_ALPHANUMERIC_TABLE,
    TokenizedTexts,
    ngram_hashes,
    split_words,
)
from starweave.plans.skew import (
    explode_salts,
    salted_join_by_key,
    lookup,
    shuffle_partitions,
    salt_count,
)
from starweave.sources.tables import empty_table

# Maximum contaminated rows to filter with an in-memory list of hashes; above this, use an anti join.
MAX_LISTED_ROWS = 4_000_000

_MAX_SEED_WORDS = 5
_MAX_REGION_WORDS = 4096
_WORD_BREAK = r"[^\x00-\x7F\pL\pN\pM]|([\p{Han}\p{Hiragana}\p{Katakana}])"
_MATCH_FIELDS = (
    "start BIGINT, end BIGINT, edits BIGINT, whole_lines BOOLEAN, decisive BOOLEAN"
)
_REGIONS_SCHEMA = (
    f"key {TEXT_KEY_TYPE}, origin BIGINT, words BINARY, breaks BINARY, "
    "first_hit BIGINT, last_hit BIGINT, seeds ARRAY<BIGINT>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for deciding whether a document contains a benchmark item.

    Items longer than 64 words are split into passages of exactly 64 words. One matching passage is
    enough, so the required overlap never decreases with item length. A match may have a word-level
    edit distance of up to ``max_edit_share`` of the passage length. Exact matches are always found,
    and matches at that limit are found with ``target_recall``. Passages overlap with a stride no
    larger than the allowed edits, so a verbatim excerpt matches wherever it starts in the item.

    Items of any length are searched and reported. However, items shorter than ``min_words`` words
    occur in clean text by chance, so they only contaminate a document when they match whole lines.

    ``block_passages`` is the number of passages per index. It affects performance, not the criteria.
    """

    max_edit_share: float = 0.2
    target_recall: float = 0.99
    min_words: int = 5
    block_passages: int = 512

    def __post_init__(self) -> None:
        if not (0 <= self.max_edit_share <= 0.3 and 0 < self.target_recall < 1):
            raise ValueError("need max_edit_share <= 0.3 and target_recall < 1")

    def edits(self, size: int) -> int:
        return int(allowed_edits(np.int64(size), self.max_edit_share))

    def seeds(self, size: int) -> list[tuple[int, int]]:
        """Return the offset and length of each seed in a passage of ``size`` words."""
        num_seeds = self.edits(size) + 1
        segments = pairwise(i * size // num_seeds for i in range(num_seeds + 1))
        return [(start, min(end - start, _MAX_SEED_WORDS)) for start, end in segments]


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per match: text ``key``, ``item_id``, word span ``start``/``end`` and ``edits``.

    ``whole_lines`` is true if the match starts and ends on line boundaries, and ``decisive`` if it
    marks the text as contaminated. ``benchmark`` must have ``item_id`` and ``text``. When
    occurrences of a passage that allows edits overlap or are adjacent, the one with the fewest edits
    is returned, with ties broken by earliest end and then shortest span. Matches of different
    passages may overlap.
    """
    passages = store(_passages(benchmark, config).distinct())
    size_counts = passages.groupBy("size").count().take(MAX_PASSAGE_WORDS)
    if not size_counts:
        return empty_table(
            docs.sparkSession, f"key {TEXT_KEY_TYPE}, item_id BIGINT, {_MATCH_FIELDS}"
        )
    sizes, counts = zip(*size_counts)
    block_id = F.pmod("passage", F.lit(math.ceil(sum(counts) / config.block_passages)))
    passage_blocks = passages.select(block_id.alias("block"), "passage", "words")
    seeds = store(_build_seed_table(passage_blocks, config).distinct())

    texts = select_id_and_text(docs, id_col, text_col).select(
        text_key().alias("key"), _valid_utf8_text()
    )
    regions = _find_candidate_regions(
        texts, BloomFilter.of(seeds.select("seed")), sizes, config
    )
    regions = regions.withColumn("seeds", F.array_distinct("seeds"))
    regions = store(regions.withColumn("region", F.monotonically_increasing_id()))
    hits = regions.select("region", F.explode("seeds").alias("seed"))
    candidate_pairs = store(
        salted_join_by_key(hits, seeds, "seed", "block").drop("seed").distinct()
    )
    passage_matches = _search_regions(
        candidate_pairs,
        regions,
        passage_blocks,
        _calibrate_hasher(passages, config),
        config,
    )
    matches = salted_join_by_key(
        passage_matches, passages.select("passage", "item_id"), "passage", "item_id"
    )
    return store(
        matches.select(
            "key", "item_id", *ddl_to_arrow_schema(_MATCH_FIELDS).names
        ).distinct()
    )


def build_contamination_report(
    docs: DataFrame, matches: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, decisive ``item_ids`` and ``min_edits``.

    ``n_embedded`` counts the non-decisive matches, i.e. short items embedded within a line.
    """
    decisive = F.col("decisive")
    # Wrap the id in a struct so that collect_set does not drop null ids.
    item_ids = F.sort_array(F.collect_set(F.when(decisive, F.struct("item_id"))))[
        "item_id"
    ]
    match_stats = matches.groupBy("key").agg(
        item_ids.alias("item_ids"),
        F.min(F.when(decisive, F.col("edits"))).alias("min_edits"),
        F.count_if(~decisive).alias("n_embedded"),
    )
    doc_keys = docs.select(text_key(id_col, text_col).alias("key"))
    return lookup(doc_keys, match_stats, "key", "left").select(
        "key.doc_id",
        F.col("min_edits").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        "min_edits",
        F.zeroifnull("n_embedded").alias("n_embedded"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Drop rows with a decisive :func:`find_benchmark_passages` match, leaving the rest unchanged."""
    matches = find_benchmark_passages(docs, benchmark, config, id_col, text_col)
    contaminated_keys = store(matches.filter("decisive").select("key").distinct())
    key = text_key(id_col, text_col)
    if contaminated_keys.count() > MAX_LISTED_ROWS:
        keyed_docs = docs.select(F.struct("*").alias("row"), key.alias("key"))
        return lookup(keyed_docs, contaminated_keys, "key", "left_anti").select("row.*")
    blocklist = np.sort(
        contaminated_keys.select(F.xxhash64("key")).toArrow()[0].to_numpy()
    )

    def is_clean(hashes: pa.Array) -> pa.Array:
        return pa.array(
            blocklist.searchsorted(hashes) == blocklist.searchsorted(hashes, "right")
        )

    return docs.filter(F.arrow_udf(is_clean, "BOOLEAN")(F.xxhash64(key)))


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8("text").alias("text")


def _split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    return split_words(
        pc.replace_substring_regex(casefolded, _WORD_BREAK, r" \1 "),
        LOWER_ALPHANUMERIC_TABLE,
    )


def _line_break_masks(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield a line-boundary mask per text, with an entry before each word and one after the last."""
    lines = pc.split_pattern(pc.replace_substring(texts, "\r", "\n"), "\n")
    bounds = _split_normalized_words(lines.values).bounds
    for start, end in pairwise(lines.offsets.to_numpy()):
        yield np.bincount(bounds[start : end + 1] - bounds[start]) > 0


def _passages(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Split items into passages with ``item_id``, packed word hashes, ``size`` and ``passage`` hash."""
    stride = max(1, config.edits(MAX_PASSAGE_WORDS))

    def split_items(batch: pa.RecordBatch) -> Sequence:
        words = _split_normalized_words(batch["text"])
        passages = []
        hashes = words.hashes()
        for item_id, (start, end) in zip(
            batch["doc_id"].to_pylist(), pairwise(words.bounds)
        ):
            if size := min(end - start, MAX_PASSAGE_WORDS):
                offsets = *range(start, end - size, stride), end - size
                passages += [
                    (item_id, hashes[offset : offset + size].tobytes(), size)
                    for offset in offsets
                ]
        return rows_to_columns(passages, 3)

    items = select_id_and_text(benchmark, "item_id", "text").select(
        "doc_id", _valid_utf8_text()
    )
    passages = map_text_batches(
        items, split_items, "item_id BIGINT, words BINARY, size BIGINT"
    )
    return passages.withColumn("passage", F.xxhash64("words"))


def _extract_seeds(packed: pa.Array, config: MatchConfig) -> np.ndarray:
    """Return an array with four rows: seed hash, seed offset, passage size and passage index."""
    hashes, bounds = _unpack_word_hashes(packed)
    ngrams = [
        ngram_hashes(hashes, n + 1).view(np.int64) for n in range(_MAX_SEED_WORDS)
    ]
    sizes, seeds = np.diff(bounds), []
    for size in np.unique(sizes).tolist():
        passage_indices = np.flatnonzero(sizes == size)
        for offset, length in config.seeds(size):
            columns = (
                ngrams[length - 1][bounds[passage_indices] + offset],
                offset,
                size,
                passage_indices,
            )
            seeds.append(np.broadcast_arrays(*columns))
    return np.hstack(seeds)


def _build_seed_table(passage_blocks: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each ``seed`` with the ``block`` of its passage."""

    def extract_batch_seeds(batch: pa.RecordBatch) -> Sequence:
        seeds, _, _, passage_indices = _extract_seeds(batch["text"], config)
        return seeds, batch["block"].take(passage_indices)

    return map_text_batches(
        passage_blocks.withColumnRenamed("words", "text"),
        extract_batch_seeds,
        "seed BIGINT, block BIGINT",
    )


def _candidate_alignments(
    hashes: np.ndarray,
    bounds: np.ndarray,
    first_hits: np.ndarray,
    last_hits: np.ndarray,
    seeds: np.ndarray,
) -> np.ndarray:
    """Return the passage alignment implied by each seed hit, as rows of region, start and size.

    Each region's hits lie between its ``first_hits`` and ``last_hits`` positions. Recomputing them
    is cheaper than shuffling them to every block, since repetitive text has a hit at every word.
    """
    seed_hashes, offsets, sizes = np.unique(seeds[:3], axis=1)
    positions = concat_ranges(first_hits, last_hits - first_hits + 1)
    regions = np.arange(len(first_hits)).repeat(last_hits - first_hits + 1)
    alignments = []
    for length in range(1, _MAX_SEED_WORDS + 1):
        ngrams = ngram_hashes(hashes, length).view(np.int64)[
            bounds[regions] + positions
        ]
        starts = seed_hashes.searchsorted(ngrams)
        counts = seed_hashes.searchsorted(ngrams, "right") - starts
        seed_indices = concat_ranges(starts, counts)
        alignments.append(
            [
                regions.repeat(counts),
                positions.repeat(counts) - offsets[seed_indices],
                sizes[seed_indices],
            ]
        )
    return np.hstack(alignments)


def _find_candidate_regions(
    texts: DataFrame,
    seed_filter: BloomFilter,
    sizes: Sequence[int],
    config: MatchConfig,
) -> DataFrame:
    """Return a region per cluster of hits: its ``origin`` offset, ``words`` and matched ``seeds``."""
    seed_lengths = sorted(
        {length for size in sizes for _, length in config.seeds(size)}
    )
    margin = max(sizes) + 2 * config.edits(max(sizes))

    def find_seed_hits(hashes: np.ndarray, length: int) -> np.ndarray:
        ngrams = ngram_hashes(hashes, length).view(np.int64)
        positions = seed_filter.find(ngrams)
        return np.array([ngrams[positions], positions])

    def scan_batch(batch: pa.RecordBatch) -> Sequence:
        words = _split_normalized_words(batch["text"])
        hashes = words.hashes()
        hits = np.hstack([find_seed_hits(hashes, length) for length in seed_lengths])
        hit_seeds, positions = hits[:, np.argsort(hits[1])]
        rows = words.text_of(positions)
        positions = positions - words.bounds[rows]
        is_region_start = (np.diff(rows, prepend=-1) != 0) | (
            np.diff(positions, prepend=0) > 2 * margin
        )
        is_region_start |= np.diff(positions // _MAX_REGION_WORDS, prepend=0) != 0
        offsets = np.append(np.flatnonzero(is_region_start), len(is_region_start))
        rows_with_hits = np.unique(rows)
        breaks_by_row = dict(
            zip(rows_with_hits, _line_break_masks(batch["text"].take(rows_with_hits)))
        )
        regions = []
        for start, end in pairwise(offsets):
            doc_hashes = hashes[slice(*words.bounds[rows[start] :][:2])]
            low = max(positions[start] - margin, 0)
            high = min(positions[end - 1] + margin, len(doc_hashes))
            region_breaks = breaks_by_row[rows[start]][low : high + 1]
            regions.append(
                (low, doc_hashes[low:high].tobytes(), region_breaks.tobytes())
            )
            positions[start:end] -= low
        hits = (
            positions[offsets[:-1]],
            positions[offsets[1:] - 1],
            build_list_array(pa.array(hit_seeds), offsets),
        )
        return (
            batch["key"].take(rows[is_region_start]),
            *rows_to_columns(regions, 3),
            *hits,
        )

    return map_text_batches(texts, scan_batch, _REGIONS_SCHEMA)


def _calibrate_hasher(passages: DataFrame, config: MatchConfig) -> CGKHasher:
    """Tune the number of CGK walks to reach the target recall on sample passages that allow edits."""
    editable_sizes = [
        size for size in range(MAX_PASSAGE_WORDS + 1) if config.edits(size)
    ]
    sample = (
        passages.filter(F.col("size").isin(editable_sizes))
        .orderBy("passage")
        .take(RECALL_TRIALS)
    )
    sample_passages = [np.frombuffer(row.words, np.uint64) for row in sample]
    return calibrate_hasher(
        sample_passages, config.max_edit_share, config.target_recall
    )


def _search_regions(
    candidate_pairs: DataFrame,
    regions: DataFrame,
    passage_blocks: DataFrame,
    hasher: CGKHasher,
    config: MatchConfig,
) -> DataFrame:
    """Find passage matches by indexing each block and querying it with salted slices of its regions."""
    schema = f"key {TEXT_KEY_TYPE}, passage BIGINT, {_MATCH_FIELDS}"
    arrow_schema = ddl_to_arrow_schema(schema)

    def search_block(candidates: pa.Table, block: pa.Table) -> pa.Table:
        if not candidates.num_rows:
            return arrow_schema.empty_table()
        passages = [
            np.frombuffer(words, np.uint64) for words in block["words"].to_pylist()
        ]
        index = EditDistanceIndex(passages, config.max_edit_share, hasher)
        seeds = _extract_seeds(block["words"].combine_chunks(), config)
        words = _unpack_word_hashes(candidates["words"].combine_chunks())
        alignments = _candidate_alignments(
            *words,
            candidates["first_hit"].to_numpy(),
            candidates["last_hit"].to_numpy(),
            seeds,
        )
        matches = list(index.search(*words, alignments))
        breaks = candidates["breaks"].to_pylist()
        whole_lines = [
            bool(breaks[row][start] and breaks[row][end])
            for row, _, start, end, _ in matches
        ]
        rows, passage_indices, starts, ends, edits = (
            np.array(matches, np.int64).reshape(-1, 5).T
        )
        origins = candidates["origin"].to_numpy()[rows]
        decisive = [
            is_whole or len(passages[i]) >= config.min_words
            for is_whole, i in zip(whole_lines, passage_indices)
        ]
        match_columns = origins + starts, origins + ends, edits, whole_lines, decisive
        key_columns = candidates["key"].take(rows), block["passage"].take(
            passage_indices
        )
        return pa.table([*key_columns, *match_columns], schema=arrow_schema)

    salt_counts = store(
        candidate_pairs.groupBy("block").agg(salt_count(F.count("*")).alias("slices"))
    )
    candidates = lookup(
        lookup(candidate_pairs, salt_counts, "block"), regions.drop("seeds"), "region"
    )
    candidates = candidates.withColumn(
        "slice", F.pmod(F.xxhash64("region"), "slices")
    ).drop("slices")
    blocks = lookup(passage_blocks, salt_counts, "block").distinct()
    blocks = blocks.withColumn("slice", explode_salts(F.col("slices"))).drop("slices")
    # Regions are small but CPU-intensive, so fix the partition count to prevent AQE coalescing.
    num_partitions = shuffle_partitions(candidate_pairs.sparkSession)
    keys = ("block", "slice")
    candidates, blocks = (
        df.repartition(num_partitions, *keys).groupBy(*keys)
        for df in (candidates, blocks)
    )
    return candidates.cogroup(blocks).applyInArrow(search_block, schema)


def _unpack_word_hashes(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of all rows and the offsets that delimit the rows."""
    data, offsets = get_bytes_and_offsets(packed)
    return np.frombuffer(data.tobytes(), np.uint64), offsets // 8
